"""Keep daily pod usage aggregates current as delivery files arrive.

A delivery may reach the stream in several files, spread over several micro-batches, and a day
may be delivered again. So the rows of all deliveries are stored by source and day. Each micro-batch
merges its rows into the days it touches, copies left out, and recomputes those days with the rule of the batch job: the
delivery covering the most hours counts, the earliest among equals. The result doesn't depend on
how files are cut or on the order in which they arrive. Only the touched days are read again.

Every write replaces whole days, so a replayed batch changes nothing, and what is stored grows with
the days and the rows delivered for them, not with the number of batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from costlake.operators.deliveries import POD_MEASURES, ROW_KEYS, keep_delivery, not_anomalous, with_usage_date
from costlake.plans.cluster import GIB
from costlake.session import path_exists
from costlake.sources.tables import POD_USAGE

DAILY_COLUMNS = ["source", "usage_date", "namespace", "node", "cpu_usage_core_hours", "cpu_request_core_hours",
                 "memory_usage_gb_hours", "memory_request_gb_hours"]

REPORT_COLUMNS = [*ROW_KEYS["pod_usage"], "node", *POD_MEASURES]


def daily_usage(rows: DataFrame) -> DataFrame:
    """Daily usage of already-selected delivery rows: copies, empty nodes and impossible
    measures removed."""
    r = (rows.dropDuplicates(ROW_KEYS["pod_usage"])
         .filter(F.col("node").isNotNull() & (F.col("node") != "")).filter(not_anomalous(POD_MEASURES)))
    return (r.groupBy("source", "usage_date", "namespace", "node")
            .agg((F.sum("pod_usage_cpu_core_seconds") / 3600).alias("cpu_usage_core_hours"),
                 (F.sum("pod_request_cpu_core_seconds") / 3600).alias("cpu_request_core_hours"),
                 (F.sum("pod_usage_memory_byte_seconds") / 3600 / GIB).alias("memory_usage_gb_hours"),
                 (F.sum("pod_request_memory_byte_seconds") / 3600 / GIB).alias("memory_request_gb_hours")))


def process_batch(batch: DataFrame, batch_id: int, manifests: DataFrame, store: str) -> None:
    """Store one micro-batch of pod report rows and recompute the days it touches."""
    spark = batch.sparkSession
    stored_rows = os.path.join(store, "rows")
    replace = lambda df, path: (
        df.repartition("source", "usage_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source", "usage_date").parquet(path))
    rows = with_usage_date(batch.select(*REPORT_COLUMNS))
    days = rows.select("source", "usage_date").distinct()
    if days.isEmpty():
        return
    if path_exists(spark, stored_rows):
        schema = StructType([f for f in POD_USAGE if f.name in REPORT_COLUMNS]).add("usage_date", DateType())
        rows = rows.unionByName(spark.read.schema(schema).parquet(stored_rows).join(days, ["source", "usage_date"], "left_semi"))
    # Kept apart first, as the days that the rows were read from are about to be replaced.
    rows = rows.dropDuplicates(ROW_KEYS["pod_usage"]).checkpoint(eager=True)
    replace(rows, stored_rows)
    daily = daily_usage(keep_delivery(rows.select(*REPORT_COLUMNS), manifests))
    # A day left without usage gets one row without a node, which replaces what was stored for it.
    replace(days.join(daily, ["source", "usage_date"], "left"), os.path.join(store, "daily"))


def start(spark: SparkSession, landing: str, manifests: DataFrame, store: str, checkpoint: str,
          max_files_per_trigger: int | None = None):
    """Start the stream over parquet delivery files under ``landing`` (globs allowed) and run
    it until all available files are processed. Returns the finished streaming query."""
    reader = spark.readStream.schema(POD_USAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(landing).writeStream
         .foreachBatch(lambda df, bid: process_batch(df, bid, manifests, store))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def read_daily(spark: SparkSession, store: str) -> DataFrame:
    """The stored daily aggregates."""
    return spark.read.parquet(os.path.join(store, "daily")).filter("node IS NOT NULL").select(*DAILY_COLUMNS)
