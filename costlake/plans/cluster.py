"""Cluster usage: hourly reports -> daily ledgers, capacity, idle capacity and topology."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions.labels import empty_map, bad_label_pieces, keep_keys, only_labels, overlay, parse_cluster_labels
from costlake.functions.times import cluster_date, days_in_month
from costlake.operators.deliveries import (
    POD_MEASURES, clean_pods, clean_report, clean_storage, delivery_stats, with_usage_date,
)
from costlake.sources.tables import Tables

GIB = float(1 << 30)
# Namespaces that run the cluster itself.
PLATFORM_NAMESPACE_RULE = "namespace = 'openshift' OR namespace LIKE 'openshift-%' OR namespace LIKE 'kube-%'"
# Namespaces that hold cost belonging to no workload.
SYNTHETIC_NAMESPACES = ["Platform unallocated", "Worker unallocated", "GPU unallocated",
                        "Storage unattributed", "Network unattributed"]


def is_platform(ns: Column) -> Column:
    return (ns == "openshift") | ns.startswith("openshift-") | ns.startswith("kube-")


def gb_months(byte_seconds: Column, usage_date: Column) -> Column:
    """Byte-seconds of one day -> GB-months of that day's month."""
    return byte_seconds / (F.lit(86400.0) * days_in_month(usage_date)) / GIB


# Label keys that reports group by, and the key that names a virtual machine, which always stays.
ENABLED_KEYS = ["app", "env", "team"]
VM_NAME_KEY = "vm_kubevirt_io_name"


# ---------------------------------------------------------------- pod quantities

def pod_quantities(pods: DataFrame) -> DataFrame:
    """Hourly pod rows with core-hour and GB-hour quantities (effective = max(usage, request) per hour)."""
    return pods.select(
        "*",
        (F.col("pod_usage_cpu_core_seconds") / 3600).alias("cpu_usage_core_hours"),
        (F.col("pod_request_cpu_core_seconds") / 3600).alias("cpu_request_core_hours"),
        (F.greatest("pod_usage_cpu_core_seconds", "pod_request_cpu_core_seconds") / 3600).alias("cpu_effective_core_hours"),
        (F.col("pod_usage_memory_byte_seconds") / 3600 / GIB).alias("memory_usage_gb_hours"),
        (F.col("pod_request_memory_byte_seconds") / 3600 / GIB).alias("memory_request_gb_hours"),
        (F.greatest("pod_usage_memory_byte_seconds", "pod_request_memory_byte_seconds") / 3600 / GIB).alias("memory_effective_gb_hours"),
    )


QUANTITIES = ["cpu_usage_core_hours", "cpu_request_core_hours", "cpu_effective_core_hours",
              "memory_usage_gb_hours", "memory_request_gb_hours", "memory_effective_gb_hours"]


def node_capacity_daily(pods: DataFrame) -> DataFrame:
    """Per (source, usage_date, node): capacity taken once per node-hour (max over pod rows),
    summed over the day; cluster capacity is the sum over the source's nodes that day."""
    hourly = (pods.groupBy("source", "usage_date", "node", "interval_start")
              .agg(F.max("node_capacity_cpu_core_seconds").alias("cpu_s"),
                   F.max("node_capacity_memory_byte_seconds").alias("mem_bs"),
                   F.max("node_capacity_cpu_cores").alias("cores")))
    daily = (hourly.groupBy("source", "usage_date", "node")
             .agg(F.max("cores").alias("node_cores"),
                  (F.sum("cpu_s") / 3600).alias("node_cpu_core_hours"),
                  (F.sum("mem_bs") / 3600 / GIB).alias("node_memory_gb_hours"),
                  F.count_distinct("interval_start").alias("hours_up")))
    cluster = (daily.groupBy("source", "usage_date")
               .agg(F.sum("node_cpu_core_hours").alias("cluster_cpu_core_hours"),
                    F.sum("node_memory_gb_hours").alias("cluster_memory_gb_hours")))
    return daily.join(cluster, ["source", "usage_date"])


def pod_ledger(pods: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Daily pod quantities per ``keys`` (default source, usage_date, namespace, node)."""
    keys = keys or ["source", "usage_date", "namespace", "node"]
    return pod_quantities(pods).groupBy(*keys).agg(*[F.sum(q).alias(q) for q in QUANTITIES])


def hourly_label_texts(report: DataFrame, key: str, text_col: str) -> DataFrame:
    """(source, interval_start, key) -> label text; the highest manifest wins on conflict."""
    return (report.groupBy("source", "interval_start", key)
            .agg(F.max_by(text_col, "manifest_id").alias(f"{key}_text")))


def hourly_label_maps(report: DataFrame, key: str, text_col: str) -> DataFrame:
    """(source, interval_start, key) -> parsed labels; the highest manifest wins on conflict."""
    return hourly_label_texts(report, key, text_col).select(
        "source", "interval_start", key, parse_cluster_labels(F.col(f"{key}_text")).alias(f"{key}_map"))


def labelled_pod_ledger(pods: DataFrame, node_labels: DataFrame, namespace_labels: DataFrame,
                        manifests: DataFrame) -> DataFrame:
    """Daily pod quantities per (source, usage_date, namespace, node, merged labels).

    Labels are node labels overlaid by namespace labels overlaid by pod labels of the
    same source and hour. Pod quantities are summed per (hour, namespace, node, pod label
    text) before the label joins. Quantities are then summed per distinct combination of the
    three label texts, so labels are parsed and merged once per combination and day instead of
    once per pod-hour.

    Pod rows are shuffled twice: by hour and namespace, where copies are dropped and namespace
    labels joined, and by day and node, where the rest is done. For that a node's label texts
    of a day are one row, a map by hour.
    """
    p = clean_pods(pods, manifests)
    nl = hourly_label_texts(clean_report(node_labels, manifests, "node_labels"), "node", "node_labels")
    nsl = hourly_label_texts(clean_report(namespace_labels, manifests, "namespace_labels"), "namespace", "namespace_labels")
    nl = (with_usage_date(nl.filter(F.col("interval_start").isNotNull())).groupBy("source", "usage_date", "node")
          .agg(F.map_from_entries(F.collect_list(F.struct("interval_start", "node_text"))).alias("node_texts")))
    hourly = (pod_quantities(p).groupBy("source", "interval_start", "usage_date", "namespace", "node", "pod_labels")
              .agg(*[F.sum(q).alias(q) for q in QUANTITIES]))
    by_text = (hourly
               .join(nsl, ["source", "interval_start", "namespace"], "left")
               .repartition("source", "usage_date", "node")
               .join(nl, ["source", "usage_date", "node"], "left")
               .withColumn("node_text", F.try_element_at("node_texts", F.col("interval_start")))
               .groupBy("source", "usage_date", "namespace", "node", "node_text", "namespace_text", "pod_labels")
               .agg(*[F.sum(q).alias(q) for q in QUANTITIES]))
    merged = by_text.withColumn("labels", overlay(parse_cluster_labels(F.col("node_text")),
                                                  parse_cluster_labels(F.col("namespace_text")),
                                                  parse_cluster_labels(F.col("pod_labels"))))
    return (merged.groupBy("source", "usage_date", "namespace", "node", "labels")
            .agg(*[F.sum(q).alias(q) for q in QUANTITIES]))


def enabled_label_ledger(ledger: DataFrame, enabled: list[str]) -> DataFrame:
    """The labelled pod ledger grouped anew by its ``enabled`` label keys alone.

    The name of a virtual machine always stays. Rows left without labels have an empty map, so
    that all sums are kept.
    """
    kept = ledger.withColumn("labels", keep_keys(F.col("labels"), [*enabled, VM_NAME_KEY]))
    return (kept.groupBy("source", "usage_date", "namespace", "node", "labels")
            .agg(*[F.sum(q).alias(q) for q in QUANTITIES]))


def pod_daily_summary(pods: DataFrame, node_labels: DataFrame, namespace_labels: DataFrame,
                      manifests: DataFrame) -> DataFrame:
    """The labelled pod ledger with node and cluster capacity, which come from per-node-hour maxima."""
    daily = labelled_pod_ledger(pods, node_labels, namespace_labels, manifests)
    cap = node_capacity_daily(clean_pods(pods, manifests, dedupe=False)).select(
        "source", "usage_date", "node", F.col("node_cpu_core_hours").alias("node_capacity_cpu_core_hours"),
        F.col("cluster_cpu_core_hours").alias("cluster_capacity_cpu_core_hours"))
    return daily.join(cap, ["source", "usage_date", "node"], "left").select(
        "source", "usage_date", "namespace", "node", "labels", F.lit("Pod").alias("data_source"),
        *QUANTITIES, "node_capacity_cpu_core_hours", "cluster_capacity_cpu_core_hours")


# ---------------------------------------------------------------- storage

def pod_nodes_by_day(pods: DataFrame) -> DataFrame:
    """(source, usage_date, namespace, pod) -> node, from any delivery; one node per pod-day."""
    return (with_usage_date(pods.select("source", "interval_start", "namespace", "pod", "node"))
            .filter((F.col("node").isNotNull()) & (F.col("node") != ""))
            .groupBy("source", "usage_date", "namespace", "pod").agg(F.max("node").alias("pod_node")))


def storage_with_nodes(storage: DataFrame, pods: DataFrame, manifests: DataFrame) -> DataFrame:
    """Kept storage rows with their node: the row's own, else the node its pod ran on that day."""
    s = clean_storage(storage, manifests)
    return (s.join(pod_nodes_by_day(pods), ["source", "usage_date", "namespace", "pod"], "left")
            .withColumn("node", F.when(F.col("node").isNotNull() & (F.col("node") != ""), F.col("node"))
                        .otherwise(F.col("pod_node")))
            .drop("pod_node")
            .filter(F.col("node").isNotNull()))


def storage_daily_summary(storage: DataFrame, pods: DataFrame, manifests: DataFrame) -> DataFrame:
    """Daily volume ledger per claim and node in GB-months.

    Request and usage are divided by the number of nodes mounting the volume that
    day; capacity is not.
    """
    s = storage_with_nodes(storage, pods, manifests)
    nodes_per_volume = (s.groupBy("source", "usage_date", "persistentvolume")
                        .agg(F.count_distinct("node").alias("n_nodes")))
    keys = ["source", "usage_date", "namespace", "node", "persistentvolumeclaim", "persistentvolume", "storageclass"]
    g = (s.groupBy(*keys).agg(
        F.sum("volume_request_storage_byte_seconds").alias("_req"),
        F.sum("persistentvolumeclaim_usage_byte_seconds").alias("_use"),
        F.sum("persistentvolumeclaim_capacity_byte_seconds").alias("_cap"),
        F.max("persistentvolumeclaim_capacity_bytes").alias("_cap_bytes"))
        .join(nodes_per_volume, ["source", "usage_date", "persistentvolume"]))
    d = F.col("usage_date")
    return g.select(
        *keys, F.lit("Storage").alias("data_source"),
        (F.col("_cap_bytes") / GIB).alias("capacity_gb"),
        gb_months(F.col("_cap"), d).alias("capacity_gb_months"),
        gb_months(F.col("_req") / F.col("n_nodes"), d).alias("request_gb_months"),
        gb_months(F.col("_use") / F.col("n_nodes"), d).alias("usage_gb_months"))


# ---------------------------------------------------------------- roles and idle capacity

def _label_role(text: Column) -> Column:
    keys = F.map_keys(parse_cluster_labels(text))
    return (F.when(F.array_contains(keys, "node_role_kubernetes_io_master"), F.lit("master"))
            .when(F.array_contains(keys, "node_role_kubernetes_io_infra"), F.lit("infra")))


def node_roles(pods: DataFrame, node_labels: DataFrame, keys: list[str]) -> DataFrame:
    """Role per ``keys`` (which include source and node): reported role, else master/infra by
    node label, else master if it runs openshift-kube-apiserver, else worker."""
    p = (pods.groupBy(*keys).agg(
        F.max("node_role").alias("_reported"),
        F.bool_or(F.col("namespace") == "openshift-kube-apiserver").alias("_apiserver")))
    lab = (node_labels.select(*keys, _label_role(F.col("node_labels")).alias("_lr"))
           .groupBy(*keys).agg(F.max(F.when(F.col("_lr") == "master", 2).when(F.col("_lr") == "infra", 1)).alias("_lr")))
    j = p.join(lab, keys, "left")
    role = (F.coalesce(F.col("_reported"),
                       F.when(F.col("_lr") == 2, F.lit("master")).when(F.col("_lr") == 1, F.lit("infra")),
                       F.when(F.col("_apiserver"), F.lit("master")), F.lit("worker")))
    return j.select(*keys, role.alias("node_role"))


def unallocated_capacity(pods: DataFrame, node_labels: DataFrame, manifests: DataFrame, clean: DataFrame | None = None,
                         used: DataFrame | None = None) -> DataFrame:
    """Per (source, usage_date, node): capacity minus pod usage, request and effective,
    not clamped, booked to Platform unallocated (master, infra) or Worker unallocated.

    ``clean`` may pass already cleaned pod rows shared with other steps, and ``used`` their
    quantities per node and day."""
    p = clean if clean is not None else clean_pods(pods, manifests, dedupe=used is None)
    cap = node_capacity_daily(p)
    used = used if used is not None else pod_ledger(p, ["source", "usage_date", "node"])
    nl = with_usage_date(node_labels)
    roles = node_roles(p, nl, ["source", "usage_date", "node"])
    j = cap.join(used, ["source", "usage_date", "node"]).join(roles, ["source", "usage_date", "node"], "left")
    cpu, mem = F.col("node_cpu_core_hours"), F.col("node_memory_gb_hours")
    return j.select(
        "source", "usage_date", "node", "node_role",
        F.when(F.col("node_role").isin("master", "infra"), F.lit("Platform unallocated"))
        .otherwise(F.lit("Worker unallocated")).alias("namespace"),
        (cpu - F.col("cpu_usage_core_hours")).alias("unallocated_cpu_usage_core_hours"),
        (cpu - F.col("cpu_request_core_hours")).alias("unallocated_cpu_request_core_hours"),
        (cpu - F.col("cpu_effective_core_hours")).alias("unallocated_cpu_effective_core_hours"),
        (mem - F.col("memory_usage_gb_hours")).alias("unallocated_memory_usage_gb_hours"),
        (mem - F.col("memory_request_gb_hours")).alias("unallocated_memory_request_gb_hours"),
        (mem - F.col("memory_effective_gb_hours")).alias("unallocated_memory_effective_gb_hours"))


def cluster_ids(manifests: DataFrame) -> DataFrame:
    """manifest_id -> cluster_id."""
    return manifests.select("manifest_id", "cluster_id")


def source_clusters(manifests: DataFrame) -> DataFrame:
    """source -> cluster_id (any non-NULL of its manifests)."""
    return manifests.filter(F.col("cluster_id").isNotNull()).groupBy("source").agg(F.max("cluster_id").alias("cluster_id"))


def cluster_topology(pods: DataFrame, node_labels: DataFrame, storage: DataFrame, manifests: DataFrame) -> DataFrame:
    """Each cluster's nodes (role, cores, architecture), volumes and projects, over all deliveries."""
    cid = cluster_ids(manifests)
    p = pods.join(cid, "manifest_id", "left")
    nl = node_labels.join(cid, "manifest_id", "left")
    st = storage.join(cid, "manifest_id", "left")
    keys = ["cluster_id", "node"]
    pod_nodes = p.filter(F.col("node").isNotNull() & (F.col("node") != ""))
    lab_nodes = nl.filter(F.col("node").isNotNull() & (F.col("node") != ""))
    all_nodes = pod_nodes.select(*keys).unionByName(lab_nodes.select(*keys)).distinct()
    facts = pod_nodes.groupBy(*keys).agg(
        F.max("node_role").alias("_reported"),
        F.bool_or(F.col("namespace") == "openshift-kube-apiserver").alias("_apiserver"),
        F.max("node_capacity_cpu_cores").alias("cores"))
    lab = lab_nodes.select(*keys, _label_role(F.col("node_labels")).alias("_lr"),
                           F.try_element_at(parse_cluster_labels(F.col("node_labels")), F.lit("kubernetes_io_arch")).alias("_arch")) \
        .groupBy(*keys).agg(F.max(F.when(F.col("_lr") == "master", 2).when(F.col("_lr") == "infra", 1)).alias("_lr"),
                            F.max("_arch").alias("arch"))
    role = F.coalesce(F.col("_reported"),
                      F.when(F.col("_lr") == 2, F.lit("master")).when(F.col("_lr") == 1, F.lit("infra")),
                      F.when(F.col("_apiserver"), F.lit("master")), F.lit("worker"))
    def null_safe(left: DataFrame, right: DataFrame) -> DataFrame:
        # A NULL cluster (rows of an unknown delivery) is a group of its own.
        r = right.withColumnRenamed("cluster_id", "_c").withColumnRenamed("node", "_n")
        cond = left["cluster_id"].eqNullSafe(r["_c"]) & (left["node"] == r["_n"])
        return left.join(r, cond, "left").drop("_c", "_n")
    nodes = (null_safe(null_safe(all_nodes, facts), lab)
             .select("cluster_id", F.lit("node").alias("kind"), F.col("node").alias("name"), role.alias("role"),
                     "cores", "arch"))
    nulls = [F.lit(None).cast("string").alias("role"), F.lit(None).cast("double").alias("cores"),
             F.lit(None).cast("string").alias("arch")]
    volumes = (st.filter(F.col("persistentvolume").isNotNull()).select("cluster_id", F.col("persistentvolume").alias("name"))
               .distinct().select("cluster_id", F.lit("volume").alias("kind"), "name", *nulls))
    projects = (p.select("cluster_id", F.col("namespace").alias("name"))
                .unionByName(st.select("cluster_id", F.col("namespace").alias("name")))
                .filter(F.col("name").isNotNull()).distinct()
                .select("cluster_id", F.lit("project").alias("kind"), "name", *nulls))
    return nodes.unionByName(volumes).unionByName(projects)


# ---------------------------------------------------------------- labels

def inherit_labels(pods: DataFrame, node_labels: DataFrame, namespace_labels: DataFrame) -> DataFrame:
    """Per distinct pod-hour, node labels overlaid by namespace labels overlaid by pod labels."""
    # A pod-hour reported on two nodes by different deliveries keeps the highest manifest's node.
    # Dealt first, the rows are sorted in many small parts instead of one for each large stretch of a file.
    pod_maps = (pods.repartition("source", "interval_start", "namespace").groupBy("source", "interval_start", "namespace", "pod")
                .agg(F.max_by(F.struct("node", "pod_labels"), "manifest_id").alias("_p"))
                .select("source", "interval_start", "namespace", "pod", F.col("_p.node").alias("node"),
                        F.col("_p.pod_labels").alias("_pl")))
    nl = hourly_label_maps(node_labels, "node", "node_labels")
    nsl = hourly_label_maps(namespace_labels, "namespace", "namespace_labels")
    return (pod_maps.join(nsl, ["source", "interval_start", "namespace"], "left")
            .join(nl, ["source", "interval_start", "node"], "left")
            .select("source", "interval_start", "namespace", "pod",
                    overlay(F.col("node_map"), F.col("namespace_map"), parse_cluster_labels(F.col("_pl"))).alias("merged")))


def parse_label_texts(pods: DataFrame) -> DataFrame:
    """Each distinct non-empty label text with its map, entry count, malformed pieces and row count."""
    t = (pods.filter(F.col("pod_labels").isNotNull() & (F.col("pod_labels") != ""))
         .groupBy("pod_labels").agg(F.count(F.lit(1)).alias("rows")))
    m = parse_cluster_labels(F.col("pod_labels"))
    return t.select("pod_labels", m.alias("labels"), F.size(m).alias("entry_count"),
                    bad_label_pieces(F.col("pod_labels")).alias("bad_pieces"), "rows")


# ---------------------------------------------------------------- data quality on reports

def anomalous_usage(pods: DataFrame) -> DataFrame:
    """Per source-day with removed rows: removed and kept row counts and the largest offending value."""
    over = [F.when(F.col(c) > 1e18, F.col(c)) for c in POD_MEASURES]
    bad = F.greatest(*over)
    p = with_usage_date(pods).select("source", "usage_date", bad.alias("_bad"))
    return (p.groupBy("source", "usage_date")
            .agg(F.count("_bad").alias("removed_rows"),
                 F.count(F.when(F.col("_bad").isNull(), 1)).alias("kept_rows"),
                 F.max("_bad").alias("max_value"))
            .filter("removed_rows > 0"))


def latest_cluster_delivery(reports: dict[str, DataFrame], manifests: DataFrame) -> DataFrame:
    """Per (report, source, usage_date, manifest_id): hours, rows and whether that delivery is kept."""
    out = None
    for name, df in reports.items():
        s = delivery_stats(df, manifests).select(
            F.lit(name).alias("report"), "source", "usage_date", "manifest_id",
            F.col("hours").cast("int").alias("hours"), "rows", "kept")
        out = s if out is None else out.unionByName(s)
    return out


# ---------------------------------------------------------------- jobs

def pod_daily_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pod_daily_summary(t.pod_usage, t.node_labels, t.namespace_labels, t.manifests)


def enabled_label_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily pod quantities by the labels that are enabled for reports.

    Other labels leave the texts first, so that rows which differ in them alone are summed early."""
    t = Tables(spark, root)
    enabled = lambda report, name: report.withColumn(name, only_labels(F.col(name), [*ENABLED_KEYS, VM_NAME_KEY]))
    ledger = labelled_pod_ledger(enabled(t.pod_usage, "pod_labels"), enabled(t.node_labels, "node_labels"),
                                 enabled(t.namespace_labels, "namespace_labels"), t.manifests)
    return enabled_label_ledger(ledger, ENABLED_KEYS)


def storage_daily_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return storage_daily_summary(t.storage_usage, t.pod_usage, t.manifests)


def node_capacity_daily_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return node_capacity_daily(clean_pods(t.pod_usage, t.manifests, dedupe=False)).select(
        "source", "usage_date", "node", "node_cores", "node_cpu_core_hours", "node_memory_gb_hours",
        "cluster_cpu_core_hours", "cluster_memory_gb_hours")


def unallocated_capacity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unallocated_capacity(t.pod_usage, t.node_labels, t.manifests)


def cluster_topology_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cluster_topology(t.pod_usage, t.node_labels, t.storage_usage, t.manifests)


def inherit_labels_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inherit_labels(t.pod_usage, t.node_labels, t.namespace_labels)


def parse_cluster_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_label_texts(Tables(spark, root).pod_usage)


def drop_anomalous_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return anomalous_usage(Tables(spark, root).pod_usage)


def latest_cluster_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    reports = {n: getattr(t, n) for n in ("pod_usage", "storage_usage", "node_labels", "namespace_labels", "gpu_usage")}
    return latest_cluster_delivery(reports, t.manifests)


def volume_usage_rollup(storage_summary: DataFrame, manifests: DataFrame) -> DataFrame:
    """Daily volume usage, request and capacity per cluster and project in GB-months.

    A volume mounted on several nodes has one ledger row per node, each carrying the full
    capacity; capacity is therefore taken once per volume-day (its maximum) before summing."""
    clusters = source_clusters(manifests)
    s = storage_summary.join(clusters, "source", "left")
    keys = ["cluster_id", "usage_date", "namespace"]
    use = s.groupBy(*keys).agg(F.sum("usage_gb_months").alias("usage_gb_months"),
                               F.sum("request_gb_months").alias("request_gb_months"))
    cap = (s.groupBy(*keys, "persistentvolume").agg(F.max("capacity_gb_months").alias("_c"))
           .groupBy(*keys).agg(F.sum("_c").alias("capacity_gb_months")))
    return use.join(cap, keys)


def volume_usage_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return volume_usage_rollup(storage_daily_summary(t.storage_usage, t.pod_usage, t.manifests), t.manifests)


# ---------------------------------------------------------------- reference SQL (DuckDB, views named after the raw tables)

# The kept delivery of each (source, day) of a cluster report: most distinct hours, then earliest created.
def kept_delivery_sql(table: str) -> str:
    return f"""
SELECT source, usage_date, manifest_id, hours, rows, rn = 1 AS kept FROM (
  SELECT d.*, row_number() OVER (PARTITION BY d.source, d.usage_date
                                 ORDER BY d.hours DESC, m.manifest_creation_datetime ASC NULLS LAST, d.manifest_id) AS rn
  FROM (SELECT source, CAST(substr(interval_start, 1, 10) AS DATE) AS usage_date, manifest_id,
               count(DISTINCT interval_start) AS hours, count(*) AS rows
        FROM {table} GROUP BY ALL) d LEFT JOIN manifests m USING (manifest_id))
"""


# Pod rows of the kept deliveries without copies, empty nodes or measures above 1e18.
KEPT_PODS_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT ON (pu.source, pu.manifest_id, pu.interval_start, pu.namespace, pu.pod) pu.*,
         CAST(substr(pu.interval_start, 1, 10) AS DATE) AS usage_date
  FROM pod_usage pu JOIN ({kept_delivery_sql('pod_usage')}) k
    ON k.kept AND k.source = pu.source AND k.manifest_id = pu.manifest_id
   AND k.usage_date = CAST(substr(pu.interval_start, 1, 10) AS DATE))
WHERE node IS NOT NULL AND node <> ''
  AND NOT coalesce(pod_usage_cpu_core_seconds > 1e18, false) AND NOT coalesce(pod_request_cpu_core_seconds > 1e18, false)
  AND NOT coalesce(pod_limit_cpu_core_seconds > 1e18, false) AND NOT coalesce(pod_usage_memory_byte_seconds > 1e18, false)
  AND NOT coalesce(pod_request_memory_byte_seconds > 1e18, false) AND NOT coalesce(pod_limit_memory_byte_seconds > 1e18, false)
  AND NOT coalesce(node_capacity_cpu_cores > 1e18, false) AND NOT coalesce(node_capacity_cpu_core_seconds > 1e18, false)
  AND NOT coalesce(node_capacity_memory_bytes > 1e18, false) AND NOT coalesce(node_capacity_memory_byte_seconds > 1e18, false)
"""

NODE_CAPACITY_DAILY_SQL = f"""
WITH p AS ({KEPT_PODS_SQL}),
h AS (SELECT source, usage_date, node, interval_start, max(node_capacity_cpu_core_seconds) AS c,
             max(node_capacity_memory_byte_seconds) AS m, max(node_capacity_cpu_cores) AS cores FROM p GROUP BY ALL),
d AS (SELECT source, usage_date, node, max(cores) AS node_cores, sum(c) / 3600 AS node_cpu_core_hours,
             sum(m) / 3600 / 1073741824 AS node_memory_gb_hours FROM h GROUP BY ALL)
SELECT *, sum(node_cpu_core_hours) OVER (PARTITION BY source, usage_date) AS cluster_cpu_core_hours,
          sum(node_memory_gb_hours) OVER (PARTITION BY source, usage_date) AS cluster_memory_gb_hours
FROM d
"""

DROP_ANOMALOUS_USAGE_SQL = """
WITH r AS (SELECT source, CAST(substr(interval_start, 1, 10) AS DATE) AS usage_date,
  greatest(CASE WHEN pod_usage_cpu_core_seconds > 1e18 THEN pod_usage_cpu_core_seconds END,
           CASE WHEN pod_request_cpu_core_seconds > 1e18 THEN pod_request_cpu_core_seconds END,
           CASE WHEN pod_limit_cpu_core_seconds > 1e18 THEN pod_limit_cpu_core_seconds END,
           CASE WHEN pod_usage_memory_byte_seconds > 1e18 THEN pod_usage_memory_byte_seconds END,
           CASE WHEN pod_request_memory_byte_seconds > 1e18 THEN pod_request_memory_byte_seconds END,
           CASE WHEN pod_limit_memory_byte_seconds > 1e18 THEN pod_limit_memory_byte_seconds END,
           CASE WHEN node_capacity_cpu_cores > 1e18 THEN node_capacity_cpu_cores END,
           CASE WHEN node_capacity_cpu_core_seconds > 1e18 THEN node_capacity_cpu_core_seconds END,
           CASE WHEN node_capacity_memory_bytes > 1e18 THEN node_capacity_memory_bytes END,
           CASE WHEN node_capacity_memory_byte_seconds > 1e18 THEN node_capacity_memory_byte_seconds END) AS bad
  FROM pod_usage)
SELECT source, usage_date, count(bad) AS removed_rows, count(*) - count(bad) AS kept_rows, max(bad) AS max_value
FROM r GROUP BY ALL HAVING count(bad) > 0
"""

LATEST_CLUSTER_DELIVERY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS report, source, usage_date, manifest_id, CAST(hours AS INTEGER) AS hours, rows, kept "
    f"FROM ({kept_delivery_sql(t)})"
    for t in ("pod_usage", "storage_usage", "node_labels", "namespace_labels", "gpu_usage"))


STORAGE_DAILY_SUMMARY_SQL = f"""
WITH k AS ({kept_delivery_sql('storage_usage')}),
s AS (SELECT DISTINCT ON (su.source, su.manifest_id, su.interval_start, su.namespace, su.persistentvolumeclaim, su.pod)
             su.*, CAST(substr(su.interval_start, 1, 10) AS DATE) AS usage_date
      FROM storage_usage su JOIN k ON k.kept AND k.source = su.source AND k.manifest_id = su.manifest_id
       AND k.usage_date = CAST(substr(su.interval_start, 1, 10) AS DATE)),
pn AS (SELECT source, CAST(substr(interval_start, 1, 10) AS DATE) AS usage_date, namespace, pod, max(node) AS pod_node
       FROM pod_usage WHERE node IS NOT NULL AND node <> '' GROUP BY ALL),
r AS (SELECT s.* EXCLUDE (node), CASE WHEN s.node IS NOT NULL AND s.node <> '' THEN s.node ELSE pn.pod_node END AS node
      FROM s LEFT JOIN pn USING (source, usage_date, namespace, pod)),
c AS (SELECT * FROM r WHERE node IS NOT NULL),
n AS (SELECT source, usage_date, persistentvolume, count(DISTINCT node) AS n FROM c GROUP BY ALL),
g AS (SELECT source, usage_date, namespace, node, persistentvolumeclaim, persistentvolume, storageclass,
             sum(volume_request_storage_byte_seconds) AS req, sum(persistentvolumeclaim_usage_byte_seconds) AS use,
             sum(persistentvolumeclaim_capacity_byte_seconds) AS cap, max(persistentvolumeclaim_capacity_bytes) AS cap_b
      FROM c GROUP BY ALL)
SELECT g.source, g.usage_date, namespace, node, persistentvolumeclaim, g.persistentvolume, storageclass, 'Storage' AS data_source,
       cap_b / 1073741824 AS capacity_gb,
       cap / (86400.0 * dayofmonth(last_day(g.usage_date))) / 1073741824 AS capacity_gb_months,
       req / n / (86400.0 * dayofmonth(last_day(g.usage_date))) / 1073741824 AS request_gb_months,
       use / n / (86400.0 * dayofmonth(last_day(g.usage_date))) / 1073741824 AS usage_gb_months
FROM g JOIN n USING (source, usage_date, persistentvolume)
"""

UNALLOCATED_CAPACITY_SQL = f"""
WITH p AS ({KEPT_PODS_SQL}),
h AS (SELECT source, usage_date, node, interval_start, max(node_capacity_cpu_core_seconds) AS c,
             max(node_capacity_memory_byte_seconds) AS m FROM p GROUP BY ALL),
cap AS (SELECT source, usage_date, node, sum(c) / 3600 AS cpu, sum(m) / 3600 / 1073741824 AS mem FROM h GROUP BY ALL),
u AS (SELECT source, usage_date, node,
             sum(pod_usage_cpu_core_seconds) / 3600 AS cu, sum(pod_request_cpu_core_seconds) / 3600 AS cr,
             sum(greatest(pod_usage_cpu_core_seconds, pod_request_cpu_core_seconds)) / 3600 AS ce,
             sum(pod_usage_memory_byte_seconds) / 3600 / 1073741824 AS mu,
             sum(pod_request_memory_byte_seconds) / 3600 / 1073741824 AS mr,
             sum(greatest(pod_usage_memory_byte_seconds, pod_request_memory_byte_seconds)) / 3600 / 1073741824 AS me,
             max(node_role) AS reported, bool_or(namespace = 'openshift-kube-apiserver') AS api
      FROM p GROUP BY ALL),
l AS (SELECT source, CAST(substr(interval_start, 1, 10) AS DATE) AS usage_date, node,
             bool_or(regexp_matches(node_labels, '(^|\\|)(label_)?node_role_kubernetes_io_master:[^|:]*(\\||$)')) AS lm,
             bool_or(regexp_matches(node_labels, '(^|\\|)(label_)?node_role_kubernetes_io_infra:[^|:]*(\\||$)')) AS li
      FROM node_labels GROUP BY ALL),
j AS (SELECT cap.*, u.* EXCLUDE (source, usage_date, node),
             coalesce(reported, CASE WHEN lm THEN 'master' WHEN li THEN 'infra' END, CASE WHEN api THEN 'master' END, 'worker') AS node_role
      FROM cap JOIN u USING (source, usage_date, node) LEFT JOIN l USING (source, usage_date, node))
SELECT source, usage_date, node, node_role,
       CASE WHEN node_role IN ('master', 'infra') THEN 'Platform unallocated' ELSE 'Worker unallocated' END AS namespace,
       cpu - cu AS unallocated_cpu_usage_core_hours, cpu - cr AS unallocated_cpu_request_core_hours,
       cpu - ce AS unallocated_cpu_effective_core_hours, mem - mu AS unallocated_memory_usage_gb_hours,
       mem - mr AS unallocated_memory_request_gb_hours, mem - me AS unallocated_memory_effective_gb_hours
FROM j
"""

VOLUME_USAGE_ROLLUP_SQL = f"""
WITH s AS ({STORAGE_DAILY_SUMMARY_SQL}),
c AS (SELECT source, max(cluster_id) AS cluster_id FROM manifests WHERE cluster_id IS NOT NULL GROUP BY 1),
x AS (SELECT c.cluster_id, s.* FROM s LEFT JOIN c USING (source)),
u AS (SELECT cluster_id, usage_date, namespace, sum(usage_gb_months) AS usage_gb_months,
             sum(request_gb_months) AS request_gb_months FROM x GROUP BY ALL),
v AS (SELECT cluster_id, usage_date, namespace, persistentvolume, max(capacity_gb_months) AS c FROM x GROUP BY ALL),
k AS (SELECT cluster_id, usage_date, namespace, sum(c) AS capacity_gb_months FROM v GROUP BY ALL)
SELECT * FROM u JOIN k USING (cluster_id, usage_date, namespace)
"""


def labels_sql(expr: str) -> str:
    """DuckDB expression parsing a cluster label text into a map: pieces with exactly one ':',
    one leading 'label_' off the key, the last value of a repeated key, empty map for NULL or ''."""
    pieces = f"list_filter(string_split(coalesce({expr}, ''), '|'), lambda p: len(string_split(p, ':')) = 2)"
    entries = (f"list_transform({pieces}, lambda p: {{'key': regexp_replace(string_split(p, ':')[1], '^label_', ''), "
               f"'value': string_split(p, ':')[2]}})")
    last = (f"list_filter({entries}, lambda e, i: NOT list_contains(list_transform(list_slice({entries}, i + 1, "
            f"len({entries})), lambda x: x.key), e.key))")
    return f"coalesce(map_from_entries({last}), MAP {{}}::MAP(VARCHAR, VARCHAR))"


PARSE_CLUSTER_LABELS_SQL = f"""
SELECT pod_labels, {labels_sql('pod_labels')} AS labels, CAST(len(map_keys({labels_sql('pod_labels')})) AS INTEGER) AS entry_count,
       CAST(len(string_split(pod_labels, '|')) - len(list_filter(string_split(pod_labels, '|'),
            lambda p: len(string_split(p, ':')) = 2)) AS INTEGER) AS bad_pieces,
       count(*) AS rows
FROM pod_usage WHERE pod_labels IS NOT NULL AND pod_labels <> '' GROUP BY pod_labels
"""


def _kept_rows_sql(table: str, keys: str) -> str:
    return f"""
SELECT DISTINCT ON ({keys}) r.*, CAST(substr(r.interval_start, 1, 10) AS DATE) AS usage_date
FROM {table} r JOIN ({kept_delivery_sql(table)}) k ON k.kept AND k.source = r.source AND k.manifest_id = r.manifest_id
 AND k.usage_date = CAST(substr(r.interval_start, 1, 10) AS DATE)
"""


POD_DAILY_SUMMARY_SQL = f"""
WITH p AS ({KEPT_PODS_SQL}),
nl AS (SELECT source, interval_start, node, arg_max(node_labels, manifest_id) AS t
       FROM ({_kept_rows_sql('node_labels', 'r.source, r.manifest_id, r.interval_start, r.node')}) GROUP BY ALL),
ns AS (SELECT source, interval_start, namespace, arg_max(namespace_labels, manifest_id) AS t
       FROM ({_kept_rows_sql('namespace_labels', 'r.source, r.manifest_id, r.interval_start, r.namespace')}) GROUP BY ALL),
h AS (SELECT p.*, map_concat({labels_sql('nl.t')}, {labels_sql('ns.t')}, {labels_sql('p.pod_labels')}) AS labels
      FROM p LEFT JOIN nl USING (source, interval_start, node) LEFT JOIN ns USING (source, interval_start, namespace)),
d AS (SELECT source, usage_date, namespace, node, labels,
             sum(pod_usage_cpu_core_seconds) / 3600 AS cpu_usage_core_hours,
             sum(pod_request_cpu_core_seconds) / 3600 AS cpu_request_core_hours,
             sum(greatest(pod_usage_cpu_core_seconds, pod_request_cpu_core_seconds)) / 3600 AS cpu_effective_core_hours,
             sum(pod_usage_memory_byte_seconds) / 3600 / 1073741824 AS memory_usage_gb_hours,
             sum(pod_request_memory_byte_seconds) / 3600 / 1073741824 AS memory_request_gb_hours,
             sum(greatest(pod_usage_memory_byte_seconds, pod_request_memory_byte_seconds)) / 3600 / 1073741824 AS memory_effective_gb_hours
      FROM h GROUP BY ALL),
cap AS ({NODE_CAPACITY_DAILY_SQL})
SELECT d.source, d.usage_date, d.namespace, d.node, d.labels, 'Pod' AS data_source, cpu_usage_core_hours, cpu_request_core_hours,
       cpu_effective_core_hours, memory_usage_gb_hours, memory_request_gb_hours, memory_effective_gb_hours,
       cap.node_cpu_core_hours AS node_capacity_cpu_core_hours, cap.cluster_cpu_core_hours AS cluster_capacity_cpu_core_hours
FROM d LEFT JOIN cap USING (source, usage_date, node)
"""

ENABLED_LABEL_LEDGER_SQL = f"""
SELECT source, usage_date, namespace, node,
       map_from_entries(list_sort(list_filter(map_entries(labels), lambda e: e.key IN ('app', 'env', 'team', 'vm_kubevirt_io_name')))) AS labels,
       sum(cpu_usage_core_hours) AS cpu_usage_core_hours, sum(cpu_request_core_hours) AS cpu_request_core_hours,
       sum(cpu_effective_core_hours) AS cpu_effective_core_hours, sum(memory_usage_gb_hours) AS memory_usage_gb_hours,
       sum(memory_request_gb_hours) AS memory_request_gb_hours, sum(memory_effective_gb_hours) AS memory_effective_gb_hours
FROM ({POD_DAILY_SUMMARY_SQL}) GROUP BY ALL
"""

INHERIT_LABELS_SQL = f"""
WITH p AS (SELECT source, interval_start, namespace, pod, arg_max(node, manifest_id) AS node, arg_max(pod_labels, manifest_id) AS t
           FROM pod_usage GROUP BY ALL),
nl AS (SELECT source, interval_start, node, arg_max(node_labels, manifest_id) AS t FROM node_labels GROUP BY ALL),
ns AS (SELECT source, interval_start, namespace, arg_max(namespace_labels, manifest_id) AS t FROM namespace_labels GROUP BY ALL)
SELECT p.source, p.interval_start, p.namespace, p.pod,
       map_concat({labels_sql('nl.t')}, {labels_sql('ns.t')}, {labels_sql('p.t')}) AS merged
FROM p LEFT JOIN nl USING (source, interval_start, node) LEFT JOIN ns USING (source, interval_start, namespace)
"""

CLUSTER_TOPOLOGY_SQL = f"""
WITH c AS (SELECT manifest_id, cluster_id FROM manifests),
p AS (SELECT c.cluster_id, pu.* FROM pod_usage pu LEFT JOIN c USING (manifest_id)),
l AS (SELECT c.cluster_id, nl.* FROM node_labels nl LEFT JOIN c USING (manifest_id)),
s AS (SELECT c.cluster_id, su.* FROM storage_usage su LEFT JOIN c USING (manifest_id)),
nodes AS (SELECT DISTINCT cluster_id, node FROM p WHERE node IS NOT NULL AND node <> ''
          UNION SELECT DISTINCT cluster_id, node FROM l WHERE node IS NOT NULL AND node <> ''),
pf AS (SELECT cluster_id, node, max(node_role) AS reported, bool_or(namespace = 'openshift-kube-apiserver') AS api,
              max(node_capacity_cpu_cores) AS cores FROM p WHERE node <> '' GROUP BY ALL),
lf AS (SELECT cluster_id, node,
              bool_or(map_contains({labels_sql('node_labels')}, 'node_role_kubernetes_io_master')) AS lm,
              bool_or(map_contains({labels_sql('node_labels')}, 'node_role_kubernetes_io_infra')) AS li,
              max({labels_sql('node_labels')}['kubernetes_io_arch']) AS arch
       FROM l WHERE node <> '' GROUP BY ALL)
SELECT nodes.cluster_id, 'node' AS kind, nodes.node AS name,
       coalesce(reported, CASE WHEN lm THEN 'master' WHEN li THEN 'infra' END, CASE WHEN api THEN 'master' END, 'worker') AS role,
       cores, arch
FROM nodes LEFT JOIN pf ON pf.cluster_id IS NOT DISTINCT FROM nodes.cluster_id AND pf.node = nodes.node
           LEFT JOIN lf ON lf.cluster_id IS NOT DISTINCT FROM nodes.cluster_id AND lf.node = nodes.node
UNION ALL SELECT DISTINCT cluster_id, 'volume', persistentvolume, NULL, NULL::DOUBLE, NULL FROM s WHERE persistentvolume IS NOT NULL
UNION ALL SELECT DISTINCT cluster_id, 'project', namespace, NULL, NULL::DOUBLE, NULL FROM
  (SELECT cluster_id, namespace FROM p UNION SELECT cluster_id, namespace FROM s) WHERE namespace IS NOT NULL
"""
