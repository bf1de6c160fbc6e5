"""Ingest: raw hourly cluster reports -> clean, typed, restatement-resolved line items,
stored by source and day; and idempotent replacement of a source's days in a ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions.labels import overlay, parse_cluster_labels
from costlake.functions.times import cluster_time
from costlake.operators.deliveries import (
    POD_MEASURES, ROW_KEYS, STORAGE_MEASURES, keep_delivery, not_anomalous,
)
from costlake.plans.cluster import cluster_ids
from costlake.sources.sinks import with_date_parts, write_partitioned
from costlake.sources.tables import Tables


def ingest_cluster_usage(pods: DataFrame, manifests: DataFrame) -> DataFrame:
    """Hourly pod line items: kept delivery per source-day, no copies, no empty node, no
    impossible measures; typed times, parsed labels and effective usage per hour."""
    p = keep_delivery(pods, manifests).dropDuplicates(ROW_KEYS["pod_usage"])
    p = p.filter(F.col("node").isNotNull() & (F.col("node") != "")).filter(not_anomalous(POD_MEASURES))
    eff = lambda a, b: F.when(F.col(a).isNull() | F.col(b).isNull(), F.lit(None).cast("double")).otherwise(F.greatest(a, b))
    return p.join(cluster_ids(manifests), "manifest_id", "left").select(
        "source", "cluster_id", cluster_time(F.col("interval_start")).alias("usage_start"), "namespace", "pod", "node",
        "resource_id", parse_cluster_labels(F.col("pod_labels")).alias("pod_labels"),
        F.col("pod_usage_cpu_core_seconds").alias("cpu_usage_core_seconds"),
        F.col("pod_request_cpu_core_seconds").alias("cpu_request_core_seconds"),
        eff("pod_usage_cpu_core_seconds", "pod_request_cpu_core_seconds").alias("cpu_effective_core_seconds"),
        F.col("pod_usage_memory_byte_seconds").alias("memory_usage_byte_seconds"),
        F.col("pod_request_memory_byte_seconds").alias("memory_request_byte_seconds"),
        eff("pod_usage_memory_byte_seconds", "pod_request_memory_byte_seconds").alias("memory_effective_byte_seconds"),
        "node_capacity_cpu_cores", "node_capacity_memory_bytes")


def ingest_drop_counts(pods: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per source and day of the kept delivery: rows dropped for an empty node and as anomalous."""
    p = keep_delivery(pods, manifests).dropDuplicates(ROW_KEYS["pod_usage"])
    no_node = F.col("node").isNull() | (F.col("node") == "")
    return (p.groupBy("source", "usage_date")
            .agg(F.count(F.when(no_node, 1)).alias("dropped_no_node"),
                 F.count(F.when(~no_node & ~not_anomalous(POD_MEASURES), 1)).alias("dropped_anomalous")))


def pod_nodes_by_hour(pods: DataFrame) -> DataFrame:
    """(source, interval_start, namespace, pod) -> node, from any delivery."""
    return (pods.filter(F.col("node").isNotNull() & (F.col("node") != ""))
            .groupBy("source", "interval_start", "namespace", "pod").agg(F.max("node").alias("_pod_node")))


def ingest_storage_usage(storage: DataFrame, pods: DataFrame, manifests: DataFrame) -> DataFrame:
    """Hourly claim line items with the node found through the pod and merged volume labels."""
    s = keep_delivery(storage, manifests).dropDuplicates(ROW_KEYS["storage_usage"]).filter(not_anomalous(STORAGE_MEASURES))
    s = s.join(pod_nodes_by_hour(pods), ["source", "interval_start", "namespace", "pod"], "left")
    node = F.when(F.col("node").isNotNull() & (F.col("node") != ""), F.col("node")).otherwise(F.col("_pod_node"))
    return s.select(
        "source", cluster_time(F.col("interval_start")).alias("usage_start"), "namespace", "pod", "persistentvolumeclaim",
        "persistentvolume", "storageclass", node.alias("node"), "csi_volume_handle",
        overlay(parse_cluster_labels(F.col("persistentvolume_labels")),
                parse_cluster_labels(F.col("persistentvolumeclaim_labels"))).alias("volume_labels"),
        F.col("persistentvolumeclaim_capacity_bytes").alias("capacity_bytes"),
        F.col("persistentvolumeclaim_capacity_byte_seconds").alias("capacity_byte_seconds"),
        F.col("volume_request_storage_byte_seconds").alias("request_byte_seconds"),
        F.col("persistentvolumeclaim_usage_byte_seconds").alias("usage_byte_seconds"))


def store_hourly(df: DataFrame, path: str, ts_col: str = "usage_start") -> None:
    """Store line items by source, year, month and day. A day present in ``df`` is rewritten
    whole, so a better delivery of that day replaces the previous one."""
    parts = with_date_parts(df.withColumn("_d", F.to_date(ts_col)), "_d").drop("_d")
    write_partitioned(parts, path, ["source", "year", "month", "day"])


def replace_source_days(stored: DataFrame, recomputed: DataFrame, source: str, start: str, end: str,
                        date_col: str = "usage_date") -> DataFrame:
    """The ledger after recomputing ``source`` over [start, end]: that source's old rows in the
    range are removed and the recomputed rows added, so days that became empty are cleared and
    running it again changes nothing. Rows of other sources and days pass through untouched."""
    in_range = (F.col("source") == source) & F.col(date_col).between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    kept = stored.filter(~in_range)
    new = recomputed.filter(in_range)
    return kept.unionByName(new)


# ---------------------------------------------------------------- jobs

def ingest_cluster_usage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest_cluster_usage(t.pod_usage, t.manifests)


def ingest_storage_usage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest_storage_usage(t.storage_usage, t.pod_usage, t.manifests)


# ---------------------------------------------------------------- reference SQL (DuckDB, views named after the raw tables)

from costlake.plans.cluster import KEPT_PODS_SQL, kept_delivery_sql, labels_sql

INGEST_CLUSTER_USAGE_SQL = f"""
WITH p AS ({KEPT_PODS_SQL})
SELECT source, m.cluster_id, strptime(substr(interval_start, 1, 19), '%Y-%m-%d %H:%M:%S') AS usage_start, namespace, pod, node,
       resource_id, {labels_sql('pod_labels')} AS pod_labels,
       pod_usage_cpu_core_seconds AS cpu_usage_core_seconds, pod_request_cpu_core_seconds AS cpu_request_core_seconds,
       greatest(pod_usage_cpu_core_seconds, pod_request_cpu_core_seconds) AS cpu_effective_core_seconds,
       pod_usage_memory_byte_seconds AS memory_usage_byte_seconds, pod_request_memory_byte_seconds AS memory_request_byte_seconds,
       greatest(pod_usage_memory_byte_seconds, pod_request_memory_byte_seconds) AS memory_effective_byte_seconds,
       node_capacity_cpu_cores, node_capacity_memory_bytes
FROM p LEFT JOIN (SELECT manifest_id, cluster_id FROM manifests) m USING (manifest_id)
"""

INGEST_STORAGE_USAGE_SQL = f"""
WITH s AS (
  SELECT DISTINCT ON (su.source, su.manifest_id, su.interval_start, su.namespace, su.persistentvolumeclaim, su.pod) su.*
  FROM storage_usage su JOIN ({kept_delivery_sql('storage_usage')}) k ON k.kept AND k.source = su.source
   AND k.manifest_id = su.manifest_id AND k.usage_date = CAST(substr(su.interval_start, 1, 10) AS DATE)
  WHERE NOT coalesce(persistentvolumeclaim_capacity_bytes > 1e18, false)
    AND NOT coalesce(persistentvolumeclaim_capacity_byte_seconds > 1e18, false)
    AND NOT coalesce(volume_request_storage_byte_seconds > 1e18, false)
    AND NOT coalesce(persistentvolumeclaim_usage_byte_seconds > 1e18, false)),
pn AS (SELECT source, interval_start, namespace, pod, max(node) AS pod_node FROM pod_usage
       WHERE node IS NOT NULL AND node <> '' GROUP BY ALL)
SELECT s.source, strptime(substr(s.interval_start, 1, 19), '%Y-%m-%d %H:%M:%S') AS usage_start, s.namespace, s.pod,
       persistentvolumeclaim, persistentvolume, storageclass,
       CASE WHEN s.node IS NOT NULL AND s.node <> '' THEN s.node ELSE pn.pod_node END AS node, csi_volume_handle,
       map_concat({labels_sql('persistentvolume_labels')}, {labels_sql('persistentvolumeclaim_labels')}) AS volume_labels,
       persistentvolumeclaim_capacity_bytes AS capacity_bytes, persistentvolumeclaim_capacity_byte_seconds AS capacity_byte_seconds,
       volume_request_storage_byte_seconds AS request_byte_seconds, persistentvolumeclaim_usage_byte_seconds AS usage_byte_seconds
FROM s LEFT JOIN pn USING (source, interval_start, namespace, pod)
"""
