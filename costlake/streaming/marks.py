"""Emit AWS instance lines past each resource's high-water mark, and advance the marks.

A line is emitted when its usage start is later than its resource's mark: the latest start in
any earlier delivery. A late line older than the mark is never emitted. What counts is the
delivery, not the micro-batch: a delivery cut into several files emits the same lines as in one.

Each micro-batch adds the marks of the resources it saw, per delivery, and leaves older ones
alone. Marks and emitted lines are written per batch id, so a replayed batch rewrites its own
partitions with the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions.cloud import nonempty
from costlake.session import path_exists
from costlake.sources.tables import AWS_BILL


MARKS = "resource_id string, delivery struct<created:timestamp,manifest_id:bigint>, latest timestamp, emitted bigint, batch_id bigint"
EMITTED = "resource_id string, identity_line_item_id string, start timestamp, manifest_id bigint, batch_id bigint"


def emit(lines: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``lines`` (resource_id, identity_line_item_id, start, delivery) against the ``marks`` of earlier
    batches (resource_id, delivery, latest). Returns the emitted lines and the marks to add."""
    seen = lines.groupBy("resource_id", "delivery").agg(F.max("start").alias("latest"))
    earlier = Window.partitionBy("resource_id").orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    thresholds = (seen.unionByName(marks.select("resource_id", "delivery", "latest").join(seen.select("resource_id").distinct(), "resource_id", "left_semi"))
                  .groupBy("resource_id", "delivery").agg(F.max("latest").alias("latest"))
                  .select("resource_id", "delivery", F.max("latest").over(earlier).alias("mark")))
    out = (lines.join(thresholds, ["resource_id", "delivery"]).filter(F.col("mark").isNull() | (F.col("start") > F.col("mark")))
           .select("resource_id", "identity_line_item_id", "start", "delivery"))
    counts = out.groupBy("resource_id", "delivery").agg(F.count(F.lit(1)).alias("emitted"))
    return out, seen.join(counts, ["resource_id", "delivery"], "left").withColumn("emitted", F.coalesce("emitted", F.lit(0)).cast("bigint"))


def _earlier_batches(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).filter(F.col("batch_id") < before)


def process_batch(batch: DataFrame, batch_id: int, manifests: DataFrame, store: str) -> None:
    spark = batch.sparkSession
    marks_path, emitted_path = os.path.join(store, "marks"), os.path.join(store, "emitted")
    created = manifests.select("manifest_id", "manifest_creation_datetime")
    lines = (batch.filter(nonempty(F.col("product_instance_type")).isNotNull())
             .withColumn("resource_id", nonempty(F.col("line_item_resource_id"))).filter(F.col("resource_id").isNotNull())
             .join(created, "manifest_id", "left")
             .select("resource_id", "identity_line_item_id", F.col("line_item_usage_start_date").alias("start"), "manifest_id",
                     F.struct(F.col("manifest_creation_datetime").alias("created"), "manifest_id").alias("delivery")))
    # A line counts once, in its first delivery. A copy in a later delivery starts no later than the
    # mark by then; a copy in another file of the same delivery is known by its ID.
    first_copy = Window.partitionBy("identity_line_item_id").orderBy("delivery")
    emitted_before = _earlier_batches(spark, emitted_path, EMITTED, batch_id).select("identity_line_item_id", "manifest_id")
    fresh = (lines.withColumn("_rn", F.row_number().over(first_copy)).filter("_rn = 1").drop("_rn")
             .join(emitted_before, ["identity_line_item_id", "manifest_id"], "left_anti"))
    out, new_marks = emit(fresh, _earlier_batches(spark, marks_path, MARKS, batch_id))
    replace = lambda df, path, *partitions: (
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions).parquet(path))
    replace(out.select("resource_id", "identity_line_item_id", "start", "delivery.manifest_id"), emitted_path, "manifest_id", "batch_id")
    replace(new_marks, marks_path, "batch_id")


def start(spark: SparkSession, landing: str, manifests: DataFrame, store: str, checkpoint: str,
          max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(AWS_BILL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(landing).writeStream
         .foreachBatch(lambda df, bid: process_batch(df, bid, manifests, store))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def read_marks(spark: SparkSession, store: str) -> DataFrame:
    """``resource_id``, its ``mark`` and the number of lines ``emitted`` so far."""
    marks = _earlier_batches(spark, os.path.join(store, "marks"), MARKS, 1 << 62)
    return marks.groupBy("resource_id").agg(F.max("latest").alias("mark"), F.sum("emitted").alias("emitted"))
