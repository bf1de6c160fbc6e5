"""Restated deliveries.

Cluster operators re-send a day: a 12-hour delivery, then a full one, sometimes
a second full one. Per (source, day) the stored delivery is replaced only by
one covering strictly more hours, so the kept delivery is the earliest among
those with the most distinct hours. That rule does not depend on arrival
order, so batch and streaming runs agree.

Cloud bills restate by line: the copy from the latest delivery wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlake.functions.times import cluster_date
from costlake.session import materialize

POD_MEASURES = [
    "pod_usage_cpu_core_seconds", "pod_request_cpu_core_seconds", "pod_limit_cpu_core_seconds",
    "pod_usage_memory_byte_seconds", "pod_request_memory_byte_seconds", "pod_limit_memory_byte_seconds",
    "node_capacity_cpu_cores", "node_capacity_cpu_core_seconds", "node_capacity_memory_bytes",
    "node_capacity_memory_byte_seconds",
]
STORAGE_MEASURES = [
    "persistentvolumeclaim_capacity_bytes", "persistentvolumeclaim_capacity_byte_seconds",
    "volume_request_storage_byte_seconds", "persistentvolumeclaim_usage_byte_seconds",
]
# A measure above this is impossible for any cluster and marks a corrupt row.
ANOMALY_LIMIT = 1e18

# Columns that identify one report row; rows equal on them are copies.
ROW_KEYS = {
    "pod_usage": ["source", "manifest_id", "interval_start", "namespace", "pod"],
    "storage_usage": ["source", "manifest_id", "interval_start", "namespace", "persistentvolumeclaim", "pod"],
    "node_labels": ["source", "manifest_id", "interval_start", "node"],
    "namespace_labels": ["source", "manifest_id", "interval_start", "namespace"],
    "gpu_usage": ["source", "manifest_id", "interval_start", "namespace", "pod"],
}


def with_usage_date(df: DataFrame) -> DataFrame:
    return df.withColumn("usage_date", cluster_date(F.col("interval_start")))


def delivery_stats(report: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per (source, usage_date, manifest_id): distinct hours, rows and whether it is kept.

    The aggregation runs on three narrow columns, so it shuffles little; the
    result has one row per delivery-day.
    """
    stats = (
        with_usage_date(report.select("source", "manifest_id", "interval_start"))
        .groupBy("source", "usage_date", "manifest_id")
        .agg(F.count_distinct("interval_start").alias("hours"), F.count(F.lit(1)).alias("rows"))
    )
    created = manifests.select("manifest_id", F.col("manifest_creation_datetime").alias("_created"))
    w = Window.partitionBy("source", "usage_date").orderBy(
        F.col("hours").desc(), F.col("_created").asc_nulls_last(), F.col("manifest_id").asc())
    return (stats.join(created, "manifest_id", "left")
            .withColumn("kept", F.row_number().over(w) == 1)
            .drop("_created"))


def keep_delivery(report: DataFrame, manifests: DataFrame) -> DataFrame:
    """Rows of each source-day's kept delivery, with a ``usage_date`` column.

    The kept-delivery table has one row per source-day. It is computed first, so that Spark knows
    its size and filters the report where it lies instead of shuffling it, unless the table is large.
    """
    kept = materialize(delivery_stats(report, manifests).filter("kept").select("source", "usage_date", "manifest_id"))
    return with_usage_date(report).join(kept, ["source", "usage_date", "manifest_id"], "left_semi")


def not_anomalous(columns: list[str]) -> F.Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~F.coalesce(F.col(c) > ANOMALY_LIMIT, F.lit(False))
    return cond


def clean_pods(pods: DataFrame, manifests: DataFrame, drop_empty_node: bool = True, dedupe: bool = True) -> DataFrame:
    """Pod rows of the kept delivery, without copies, empty nodes or impossible measures.

    ``dedupe=False`` keeps exact copies; that is enough, and saves a full shuffle, for
    consumers that only take maxima (node capacity per node-hour). Otherwise the rows come
    dealt by source, hour and namespace, so that steps by these columns need no further shuffle."""
    p = distinct_pods(pods, manifests) if dedupe else keep_delivery(pods, manifests)
    return usable_pods(p, drop_empty_node)


def distinct_pods(pods: DataFrame, manifests: DataFrame) -> DataFrame:
    """Pod rows of the kept delivery without copies, dealt by source, hour and namespace."""
    return keep_delivery(pods, manifests).repartition("source", "interval_start", "namespace").dropDuplicates(ROW_KEYS["pod_usage"])


def usable_pods(p: DataFrame, drop_empty_node: bool = True) -> DataFrame:
    """Pod rows without empty nodes or impossible measures."""
    if drop_empty_node:
        p = p.filter(F.col("node").isNotNull() & (F.col("node") != ""))
    return p.filter(not_anomalous(POD_MEASURES))


def clean_storage(storage: DataFrame, manifests: DataFrame) -> DataFrame:
    return (keep_delivery(storage, manifests).dropDuplicates(ROW_KEYS["storage_usage"])
            .filter(not_anomalous(STORAGE_MEASURES)))


def clean_report(report: DataFrame, manifests: DataFrame, name: str) -> DataFrame:
    """Kept delivery without copies, for the label and GPU reports."""
    return keep_delivery(report, manifests).dropDuplicates(ROW_KEYS[name])


def latest_copy(df: DataFrame, keys: list[str], order: list[F.Column]) -> DataFrame:
    """One row per key: the first in ``order``. One shuffle on the key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_aws_lines(aws: DataFrame, manifests: DataFrame) -> DataFrame:
    """One copy per ``identity_line_item_id``: the one from the latest delivery.

    Latest means greatest ``manifest_creation_datetime``, ties to the highest manifest_id.
    """
    created = manifests.select("manifest_id", F.col("manifest_creation_datetime").alias("_created"))
    out = latest_copy(aws.join(created, "manifest_id", "left"), ["identity_line_item_id"],
                      [F.col("_created").desc_nulls_last(), F.col("manifest_id").desc()])
    return out.drop("_created")


def distinct_azure(azure: DataFrame) -> DataFrame:
    """Azure rows equal in every column but ``manifest_id`` count once (highest manifest kept)."""
    others = [c for c in azure.columns if c != "manifest_id"]
    return azure.groupBy(*others).agg(F.max("manifest_id").alias("manifest_id")).select(*azure.columns)


def distinct_gcp(gcp: DataFrame) -> DataFrame:
    """Exact repeated GCP rows count once."""
    return gcp.dropDuplicates()
