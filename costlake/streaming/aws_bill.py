"""Ingest AWS deliveries as they arrive, replacing restated lines.

The stored bill is partitioned by (source, usage month). A micro-batch reads the stored
rows of the months its lines touch, keeps the copy of each line from the latest delivery
(greatest creation time, then highest manifest_id) and rewrites exactly those months. Late
lines are never dropped: a restated October line in a November delivery rewrites October.
The merged months are checkpointed before they overwrite the partitions they were read from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions.labels import aws_tags
from costlake.functions.times import utc_date
from costlake.operators.deliveries import latest_copy
from costlake.session import path_exists
from costlake.sources.tables import AWS_BILL

STORED_COLUMNS = ["identity_line_item_id", "source", "manifest_id", "created", "usage_date", "tags", "unblended_cost"]


def shape(batch: DataFrame, manifests: DataFrame) -> DataFrame:
    created = manifests.select("manifest_id", F.col("manifest_creation_datetime").alias("created"))
    return (batch.join(created, "manifest_id", "left")
            .select("identity_line_item_id", "source", "manifest_id", "created",
                    utc_date(F.col("line_item_usage_start_date")).alias("usage_date"),
                    aws_tags(batch.columns).alias("tags"), F.col("line_item_unblended_cost").alias("unblended_cost")))


def process_batch(batch: DataFrame, batch_id: int, manifests: DataFrame, store: str) -> None:
    spark = batch.sparkSession
    new = shape(batch, manifests).withColumn("month", F.date_format("usage_date", "yyyy-MM"))
    months = new.select("source", "month").distinct()
    bill = os.path.join(store, "bill")
    if path_exists(spark, bill):
        old = spark.read.parquet(bill).join(months, ["source", "month"], "left_semi")
    else:
        old = new.limit(0)
    merged = latest_copy(old.select(*STORED_COLUMNS, "month").unionByName(new.select(*STORED_COLUMNS, "month")),
                         ["identity_line_item_id"], [F.col("created").desc_nulls_last(), F.col("manifest_id").desc()])
    merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source", "month").parquet(bill))


def start(spark: SparkSession, landing: str, manifests: DataFrame, store: str, checkpoint: str):
    q = (spark.readStream.schema(AWS_BILL).parquet(landing).writeStream
         .foreachBatch(lambda df, bid: process_batch(df, bid, manifests, store))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def read_bill(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(os.path.join(store, "bill")).select(
        "identity_line_item_id", "manifest_id", "usage_date", "tags", "unblended_cost")
