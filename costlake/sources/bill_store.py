"""Bills stored by source and billing month.

A stored bill is a partitioned Parquet table. A delivery is merged into it: only the months that it
touches are read and written again, each as a whole, so that running a delivery twice changes nothing
and all other months stay as they are.

Usage is mostly billed to the month it falls in, but not always. So next to the bill lies a small
table with the first and last usage day of every partition. A report on a period looks its partitions
up there and reads no others.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costlake.session import path_exists
from costlake.sources.sinks import write_partitioned


class BillStore:
    """One provider's stored bill under ``path``, partitioned by the columns declared in ``partitions``.

    ``resolve`` takes all stored and delivered rows of some partitions and returns those that stay. With
    ``line_id``, a delivery may also bill a line to another month than before: the partition that the
    line leaves is then rewritten as well.
    """

    def __init__(self, spark: SparkSession, path: str, partitions: str, resolve: Callable[[DataFrame], DataFrame], line_id: str | None = None):
        self.spark, self.resolve, self.line_id = spark, resolve, line_id
        self.declared = StructType.fromDDL(partitions)
        self.partitions = self.declared.names
        self.bill, self.days = f"{path}/bill", f"{path}/usage_days"

    def table(self, path: str) -> DataFrame:
        """A stored table with its partition columns in their declared types."""
        found = self.spark.read.parquet(path).schema
        schema = StructType([f for f in found if f.name not in self.partitions] + self.declared.fields)
        return self.spark.read.schema(schema).parquet(path)

    def in_partitions(self, chosen: DataFrame) -> Column:
        """A filter by constants that prunes the scan to the partitions in ``chosen``, few rows."""
        same = lambda row: reduce(and_, [F.col(name).eqNullSafe(F.lit(row[name])) for name in self.partitions])
        return reduce(or_, map(same, chosen.collect()), F.lit(False))

    def merge(self, delivered: DataFrame) -> None:
        """Store the rows of a delivery, which have the partition columns, ``manifest_id`` and ``usage_date``."""
        touched, rows = delivered.select(*self.partitions), delivered
        if path_exists(self.spark, self.bill):
            stored = self.table(self.bill).where("manifest_id is not null")
            if self.line_id:
                touched = touched.union(stored.join(delivered.select(self.line_id), self.line_id, "left_semi").select(*self.partitions))
            rows = stored.where(self.in_partitions(touched.distinct())).select(*delivered.columns).unionByName(delivered)
        # Kept apart first, as the partitions that the rows were read from are about to be replaced.
        merged = self.resolve(rows).select(*delivered.columns).checkpoint(eager=True)
        # A partition that all lines have left gets a row without a delivery, which replaces them.
        left = rows.select(*self.partitions).distinct().join(merged.select(*self.partitions).distinct(), self.partitions, "left_anti")
        merged = merged.unionByName(left.checkpoint(eager=True), allowMissingColumns=True)
        write_partitioned(merged, self.bill, self.partitions)
        days = merged.groupBy(*self.partitions).agg(F.min("usage_date").alias("first_day"), F.max("usage_date").alias("last_day"))
        write_partitioned(days, self.days, self.partitions)

    def read(self, start: str | None = None, end: str | None = None) -> DataFrame:
        """The stored rows, or only those used from day ``start`` to day ``end``."""
        bill = self.table(self.bill).where("manifest_id is not null")
        if start is None or end is None:
            return bill
        first, last = F.to_date(F.lit(start)), F.to_date(F.lit(end))
        days = self.table(self.days).where((F.col("first_day") <= last) & (F.col("last_day") >= first))
        return bill.where(self.in_partitions(days) & F.col("usage_date").between(first, last))
