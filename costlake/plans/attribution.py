"""Attribute cloud bills to the clusters that caused them.

Each AWS line takes exactly one route: data transfer of a node (network), a disk
backing a cluster volume (storage), a node instance (compute, split by usage), or,
without a resource match, a shared cluster tag (split evenly). Resource matches
are resolved on distinct IDs first (``containment_pairs``) and then equi-joined,
so no fact table is compared with another row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions.cloud import azure_vm_name
from costlake.operators.deliveries import clean_pods, with_usage_date
from costlake.operators.matching import containment_pairs
from costlake.plans.cloud import AWS_LATEST_LINES_SQL, AWS_TAGS_MAP_SQL, aws_lines, azure_lines, gcp_lines, infer_disk_capacity
from costlake.plans.cluster import (
    GIB, KEPT_PODS_SQL, UNALLOCATED_CAPACITY_SQL, labels_sql, node_capacity_daily, node_roles, pod_ledger, source_clusters,
)
from costlake.plans.rating import with_price_list
from costlake.sources.tables import Tables


def cluster_nodes(pods: DataFrame) -> DataFrame:
    """Distinct (source, node, resource_id) of the usage reports, empty values left out."""
    return (pods.select("source", "node", "resource_id")
            .filter(F.col("node").isNotNull() & (F.col("node") != "")
                    & F.col("resource_id").isNotNull() & (F.col("resource_id") != ""))
            .distinct())


def node_days(pods: DataFrame) -> DataFrame:
    """Distinct (usage_date, source, node, resource_id) present in the usage reports, any delivery."""
    return (with_usage_date(pods.select("source", "interval_start", "node", "resource_id"))
            .filter(F.col("node").isNotNull() & (F.col("node") != "")
                    & F.col("resource_id").isNotNull() & (F.col("resource_id") != ""))
            .select("usage_date", "source", "node", "resource_id").distinct())


def aws_node_matches(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """(line_item_resource_id, node resource_id) pairs where the line's ID contains the node's."""
    return containment_pairs(lines, "line_item_resource_id", nodes, "resource_id")


# ---------------------------------------------------------------- infrastructure map

def match_infrastructure(pods: DataFrame, aws: DataFrame, azure: DataFrame, gcp: DataFrame,
                         manifests: DataFrame) -> DataFrame:
    """Which cloud source runs each cluster, and how many of its nodes matched."""
    nodes = cluster_nodes(pods)
    aws_pairs = aws_node_matches(aws, nodes)
    aws_src = aws.select(F.col("source").alias("cloud_source"), "line_item_resource_id").distinct()
    a = (aws_pairs.join(aws_src, "line_item_resource_id").join(nodes, "resource_id")
         .select(F.col("source").alias("cluster_source"), "cloud_source", "node", F.lit("AWS").alias("provider")))
    az_names = (azure.select(F.col("source").alias("cloud_source"), azure_vm_name(F.col("ResourceId")).alias("_vm"))
                .filter(F.col("_vm") != "").distinct())
    z = (nodes.withColumn("_vm", F.lower("node")).join(az_names, "_vm")
         .select(F.col("source").alias("cluster_source"), "cloud_source", "node", F.lit("Azure").alias("provider")))
    gcp_pairs = containment_pairs(gcp, "resource_name", nodes, "node")
    gcp_src = gcp.select(F.col("source").alias("cloud_source"), "resource_name").distinct()
    g = (gcp_pairs.join(gcp_src, "resource_name").join(nodes, "node")
         .select(F.col("source").alias("cluster_source"), "cloud_source", "node", F.lit("GCP").alias("provider")))
    m = a.unionByName(z).unionByName(g)
    clusters = source_clusters(manifests).withColumnRenamed("source", "cluster_source")
    return (m.groupBy("cluster_source", "cloud_source", "provider").agg(F.count_distinct("node").alias("matched_nodes"))
            .join(clusters, "cluster_source", "left")
            .select("cluster_source", "cluster_id", "cloud_source", "provider", "matched_nodes"))


# ---------------------------------------------------------------- network

def transfer_direction(usage_type: F.Column) -> F.Column:
    return (F.when(usage_type.contains("In-Bytes"), F.lit("IN"))
            .when(usage_type.contains("Out-Bytes"), F.lit("OUT")))


def network_unattributed(lines: DataFrame, pods: DataFrame) -> DataFrame:
    """Data-transfer lines of cluster nodes, whole, one row per line and matched node."""
    net = lines.filter(F.col("product_product_family") == "Data Transfer").select(
        "identity_line_item_id", "usage_date", "line_item_resource_id", "line_item_usage_type",
        "line_item_usage_amount", "line_item_unblended_cost")
    days = node_days(pods)
    pairs = aws_node_matches(net, days)
    return (net.join(pairs, "line_item_resource_id")
            .join(days, ["usage_date", "resource_id"])
            .select("identity_line_item_id", "usage_date", "node", F.col("source").alias("cluster_source"),
                    F.lit("Network unattributed").alias("namespace"),
                    transfer_direction(F.col("line_item_usage_type")).alias("direction"),
                    F.col("line_item_usage_amount").alias("data_transfer_gb"),
                    F.col("line_item_unblended_cost").alias("unblended_cost")))


def network_rollup(net: DataFrame, manifests: DataFrame) -> DataFrame:
    """Daily inbound and outbound transfer of cluster nodes and its cost, per direction."""
    clusters = source_clusters(manifests).withColumnRenamed("source", "cluster_source")
    return (net.filter(F.col("direction").isNotNull()).join(clusters, "cluster_source", "left")
            .groupBy("cluster_id", "usage_date", "node", "direction")
            .agg(F.sum("data_transfer_gb").alias("data_transfer_gb"), F.sum("unblended_cost").alias("cost")))


# ---------------------------------------------------------------- compute

def attribute_node_cost(lines: DataFrame, pods: DataFrame, node_labels: DataFrame, manifests: DataFrame,
                        clean: DataFrame | None = None) -> DataFrame:
    """Node compute cost split over namespaces by effective CPU ÷ node capacity; the idle
    remainder goes to Platform unallocated (master, infra) or Worker unallocated.

    ``clean`` may pass already cleaned pod rows shared with other steps."""
    p = clean if clean is not None else clean_pods(pods, manifests)
    cap = node_capacity_daily(p)
    led = pod_ledger(p)
    compute = (lines.filter(~F.coalesce(F.col("product_product_family").isin("Data Transfer", "Storage"), F.lit(False)))
               .select("usage_date", "line_item_resource_id", "line_item_unblended_cost", "amortized_cost"))
    nodes = cluster_nodes(p)
    pairs = aws_node_matches(compute, nodes)
    node_ids = p.select("source", "usage_date", "node", "resource_id").distinct()
    billed = (compute.join(pairs, "line_item_resource_id")
              .join(node_ids, ["usage_date", "resource_id"])
              .groupBy("usage_date", "source", "node")
              .agg(F.sum("line_item_unblended_cost").alias("unblended"), F.sum("amortized_cost").alias("amortized")))
    shares = (led.join(cap.select("source", "usage_date", "node", "node_cpu_core_hours"), ["source", "usage_date", "node"])
              .select("source", "usage_date", "node", "namespace",
                      F.try_divide(F.col("cpu_effective_core_hours"), F.col("node_cpu_core_hours")).alias("share")))
    roles = node_roles(p, with_usage_date(node_labels), ["source", "usage_date", "node"])
    rest = (shares.groupBy("source", "usage_date", "node").agg((1 - F.sum("share")).alias("share"))
            .join(roles, ["source", "usage_date", "node"], "left")
            .select("source", "usage_date", "node",
                    F.when(F.col("node_role").isin("master", "infra"), F.lit("Platform unallocated"))
                    .otherwise(F.lit("Worker unallocated")).alias("namespace"), "share"))
    all_shares = shares.unionByName(rest)
    return (all_shares.join(billed, ["source", "usage_date", "node"])
            .select("usage_date", F.col("source").alias("cluster_source"), "node", "namespace", "share",
                    (F.col("share") * F.col("unblended")).alias("unblended_cost"),
                    (F.col("share") * F.col("amortized")).alias("amortized_cost")))


# ---------------------------------------------------------------- storage

def attribute_volume_cost(lines: DataFrame, storage: DataFrame, disk_capacity: DataFrame) -> DataFrame:
    """Disk cost split over its claims by claim capacity ÷ disk capacity; the remainder goes to
    Storage unattributed, divided evenly among the clusters using the disk."""
    handles = (with_usage_date(storage).filter(F.col("csi_volume_handle").isNotNull() & (F.col("csi_volume_handle") != ""))
               .groupBy("usage_date", F.col("csi_volume_handle").alias("resource_id"), "source", "namespace",
                        "persistentvolumeclaim")
               .agg((F.max("persistentvolumeclaim_capacity_bytes") / GIB).alias("claim_gb")))
    disk_cost = (lines.join(handles.select("resource_id").distinct(), "resource_id", "left_semi")
                 .groupBy("usage_date", "resource_id").agg(F.sum("line_item_unblended_cost").alias("cost"))
                 .withColumn("month", F.trunc("usage_date", "month"))
                 .join(disk_capacity.filter(F.col("provider") == "AWS").select("resource_id", "month", "capacity_gb"),
                       ["resource_id", "month"])
                 .filter(F.col("capacity_gb") > 0))
    claims = handles.join(disk_cost, ["usage_date", "resource_id"])
    claim_rows = claims.select("usage_date", "resource_id", "source", "namespace", "persistentvolumeclaim",
                               (F.col("cost") * F.col("claim_gb") / F.col("capacity_gb")).alias("unblended_cost"))
    per_disk = (claims.groupBy("usage_date", "resource_id")
                .agg(F.sum("claim_gb").alias("claimed_gb"), F.first("cost").alias("cost"),
                     F.first("capacity_gb").alias("capacity_gb"), F.count_distinct("source").alias("n_clusters")))
    sources = claims.select("usage_date", "resource_id", "source").distinct()
    rest = (per_disk.join(sources, ["usage_date", "resource_id"])
            .select("usage_date", "resource_id", "source", F.lit("Storage unattributed").alias("namespace"),
                    F.lit(None).cast("string").alias("persistentvolumeclaim"),
                    (F.col("cost") * (F.col("capacity_gb") - F.col("claimed_gb")) / F.col("capacity_gb")
                     / F.col("n_clusters")).alias("unblended_cost")))
    return claim_rows.unionByName(rest)


# ---------------------------------------------------------------- tags

SPECIAL_TAGS = {"openshift_project": "namespace", "openshift_node": "node", "openshift_cluster": "cluster_id"}


def namespace_days(pods: DataFrame, manifests: DataFrame) -> DataFrame:
    """(usage_date, cluster_id, namespace, node) present in the usage reports, any delivery."""
    clusters = source_clusters(manifests)
    return (with_usage_date(pods.select("source", "interval_start", "namespace", "node"))
            .join(clusters, "source", "left")
            .select("usage_date", "cluster_id", "namespace", "node").distinct())


def attribute_tagged_cost(lines: DataFrame, pods: DataFrame, storage: DataFrame, manifests: DataFrame) -> DataFrame:
    """Lines without a resource match split evenly over the (cluster, namespace) pairs that
    share their openshift_project, openshift_node or openshift_cluster tag that day.

    Lines with the same day and tags have the same matches, so they are summed first
    and matched once per distinct tag combination."""
    nodes = cluster_nodes(pods)
    matched_ids = aws_node_matches(lines, nodes).select("line_item_resource_id")
    vol = storage.select(F.col("csi_volume_handle").alias("line_item_resource_id")).distinct()
    free = (lines.join(matched_ids, "line_item_resource_id", "left_anti")
            .join(vol, "line_item_resource_id", "left_anti"))
    tag = lambda k: F.lower(F.try_element_at(F.col("tags"), F.lit(k)))
    combos = (free.groupBy("usage_date", tag("openshift_project").alias("t_project"), tag("openshift_node").alias("t_node"),
                           tag("openshift_cluster").alias("t_cluster"))
              .agg(F.sum("line_item_unblended_cost").alias("cost"), F.count(F.lit(1)).alias("lines"))
              .filter(F.col("t_project").isNotNull() | F.col("t_node").isNotNull() | F.col("t_cluster").isNotNull()))
    ns = namespace_days(pods, manifests).withColumn("l_ns", F.lower("namespace")) \
        .withColumn("l_node", F.lower("node")).withColumn("l_cluster", F.lower("cluster_id"))
    ns_pairs = ns.select("usage_date", "cluster_id", "namespace", "l_ns", "l_node", "l_cluster")
    by_project = combos.join(ns_pairs.select("usage_date", "cluster_id", "namespace", F.col("l_ns").alias("t_project")).distinct(),
                             ["usage_date", "t_project"])
    by_node = combos.join(ns_pairs.select("usage_date", "cluster_id", "namespace", F.col("l_node").alias("t_node")).distinct(),
                          ["usage_date", "t_node"])
    by_cluster = combos.join(ns_pairs.select("usage_date", "cluster_id", "namespace", F.col("l_cluster").alias("t_cluster")).distinct(),
                             ["usage_date", "t_cluster"])
    keys = ["usage_date", "t_project", "t_node", "t_cluster", "cost", "lines", "cluster_id", "namespace"]
    matches = by_project.select(*keys).unionByName(by_node.select(*keys)).unionByName(by_cluster.select(*keys)).distinct()
    combo_key = ["usage_date", "t_project", "t_node", "t_cluster"]
    # Window partitions treat a NULL tag as one value, as the combination key needs.
    counted = matches.withColumn("n_pairs", F.count(F.lit(1)).over(Window.partitionBy(*combo_key)))
    return (counted.groupBy("usage_date", "cluster_id", "namespace")
            .agg(F.sum(F.col("cost") / F.col("n_pairs")).alias("unblended_cost"), F.sum("lines").alias("lines")))


ENABLED_TAG_KEYS = ["app", "environment", "env", "team"]


def match_cloud_tags(aws: DataFrame, pods: DataFrame, manifests: DataFrame, keys: list[str] = ENABLED_TAG_KEYS) -> DataFrame:
    """Tag pairs (lower-cased) seen on AWS lines and on pod labels the same day, plus the special
    cluster tags (openshift_cluster, _node, _project) whose value names a cluster, node or namespace present that day."""
    from costlake.functions.labels import aws_tags, parse_cluster_labels
    from costlake.functions.times import utc_date
    a = aws.select(utc_date(F.col("line_item_usage_start_date")).alias("usage_date"),
                   F.explode(aws_tags(aws.columns)).alias("key", "value"))
    a = a.select("usage_date", F.lower("key").alias("key"), F.lower("value").alias("value"))
    p = (with_usage_date(pods.select("interval_start", "pod_labels")).select("usage_date", "pod_labels").distinct()
         .select("usage_date", F.explode(parse_cluster_labels(F.col("pod_labels"))).alias("key", "value"))
         .select("usage_date", F.lower("key").alias("key"), F.lower("value").alias("value")))
    ordinary = (a.filter(F.col("key").isin(keys)).distinct()
                .join(p.filter(F.col("key").isin(keys)).distinct(), ["usage_date", "key", "value"], "left_semi")
                .withColumn("special", F.lit(False)))
    present = namespace_days(pods, manifests)
    known = (present.select("usage_date", F.lit("openshift_project").alias("key"), F.lower("namespace").alias("value"))
             .unionByName(present.select("usage_date", F.lit("openshift_node").alias("key"), F.lower("node").alias("value")))
             .unionByName(present.select("usage_date", F.lit("openshift_cluster").alias("key"), F.lower("cluster_id").alias("value")))
             .filter(F.col("value").isNotNull()).distinct())
    special = (a.filter(F.col("key").isin(list(SPECIAL_TAGS))).distinct()
               .join(known, ["usage_date", "key", "value"], "left_semi").withColumn("special", F.lit(True)))
    return ordinary.unionByName(special)


# ---------------------------------------------------------------- markup

def apply_markup(lines: DataFrame, pods: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Cost-model markup on raw cloud cost, per cost basis; lines of no priced cluster get 0%."""
    nodes = cluster_nodes(pods)
    pairs = aws_node_matches(lines, nodes).join(nodes, "resource_id").select("line_item_resource_id", "source").distinct()
    ln = lines.select("identity_line_item_id", "line_item_resource_id", "usage_date", "line_item_unblended_cost",
                      "line_item_blended_cost", "savings_plan_savings_plan_effective_cost", "amortized_cost")
    matched = ln.join(pairs, "line_item_resource_id")
    # A line matched to several clusters takes the list that comes first among all of theirs.
    order = price_lists.select("price_list_id", F.struct(
        F.coalesce("priority", F.lit(2**31 - 1)).alias("priority"), (-F.unix_micros("updated_timestamp")).alias("latest_first"),
        (-F.col("price_list_id")).alias("highest_first")).alias("list_order"))
    priced = (with_price_list(matched, price_lists).join(order, "price_list_id")
              .groupBy("identity_line_item_id").agg(F.min_by("markup_percent", "list_order").alias("markup_percent")))
    p = F.coalesce(F.col("markup_percent"), F.lit(0.0)) / 100.0
    return (ln.join(priced, "identity_line_item_id", "left")
            .select("identity_line_item_id", F.coalesce(F.col("markup_percent"), F.lit(0.0)).alias("markup_percent"),
                    (F.col("line_item_unblended_cost") * p).alias("unblended_markup"),
                    (F.col("line_item_blended_cost") * p).alias("blended_markup"),
                    (F.col("savings_plan_savings_plan_effective_cost") * p).alias("savingsplan_markup"),
                    (F.col("amortized_cost") * p).alias("amortized_markup")))


# ---------------------------------------------------------------- jobs

def match_infrastructure_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return match_infrastructure(t.pod_usage, t.aws_bill, t.azure_bill, t.gcp_bill, t.manifests)


def network_unattributed_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return network_unattributed(aws_lines(t.aws_bill, t.manifests), t.pod_usage).drop("cluster_source")


def network_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return network_rollup(network_unattributed(aws_lines(t.aws_bill, t.manifests), t.pod_usage), t.manifests)


def attribute_node_cost_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return attribute_node_cost(aws_lines(t.aws_bill, t.manifests), t.pod_usage, t.node_labels, t.manifests)


def attribute_volume_cost_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    lines = aws_lines(t.aws_bill, t.manifests)
    caps = infer_disk_capacity(lines, azure_lines(t.azure_bill), t.storage_usage, spark)
    return attribute_volume_cost(lines, t.storage_usage, caps)


def unattributed_storage_cost_job(spark: SparkSession, root: str) -> DataFrame:
    return attribute_volume_cost_job(spark, root).filter(F.col("namespace") == "Storage unattributed") \
        .drop("namespace", "persistentvolumeclaim")


def attribute_tagged_cost_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return attribute_tagged_cost(aws_lines(t.aws_bill, t.manifests), t.pod_usage, t.storage_usage, t.manifests)


def match_cloud_tags_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return match_cloud_tags(t.aws_bill, t.pod_usage, t.manifests)


def apply_markup_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return apply_markup(aws_lines(t.aws_bill, t.manifests), t.pod_usage, t.price_lists).drop("amortized_markup")


# ---------------------------------------------------------------- reference SQL (DuckDB, views named after the raw tables)

# Nodes present in the usage reports per day.
_NODE_DAYS = """
nd AS (SELECT DISTINCT CAST(substr(interval_start, 1, 10) AS DATE) AS usage_date, source, node, resource_id
       FROM pod_usage WHERE node IS NOT NULL AND node <> '' AND resource_id IS NOT NULL AND resource_id <> '')
"""

NETWORK_UNATTRIBUTED_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}), {_NODE_DAYS}
SELECT l.identity_line_item_id, l.usage_date, nd.node, 'Network unattributed' AS namespace,
       CASE WHEN contains(line_item_usage_type, 'In-Bytes') THEN 'IN' WHEN contains(line_item_usage_type, 'Out-Bytes') THEN 'OUT' END AS direction,
       line_item_usage_amount AS data_transfer_gb, line_item_unblended_cost AS unblended_cost
FROM l JOIN nd ON nd.usage_date = l.usage_date AND l.line_item_resource_id <> '' AND contains(l.line_item_resource_id, nd.resource_id)
WHERE l.product_product_family = 'Data Transfer'
"""

MATCH_INFRASTRUCTURE_SQL = """
WITH n AS (SELECT DISTINCT source, node, resource_id FROM pod_usage
           WHERE node IS NOT NULL AND node <> '' AND resource_id IS NOT NULL AND resource_id <> ''),
a AS (SELECT DISTINCT n.source AS cluster_source, b.source AS cloud_source, n.node, 'AWS' AS provider
      FROM n JOIN (SELECT DISTINCT source, line_item_resource_id FROM aws_bill WHERE line_item_resource_id <> '') b
        ON contains(b.line_item_resource_id, n.resource_id)),
z AS (SELECT DISTINCT n.source, b.source, n.node, 'Azure'
      FROM n JOIN (SELECT DISTINCT source, lower(split_part(ResourceId, '/', 9)) AS vm FROM azure_bill) b
        ON b.vm <> '' AND b.vm = lower(n.node)),
g AS (SELECT DISTINCT n.source, b.source, n.node, 'GCP'
      FROM n JOIN (SELECT DISTINCT source, resource_name FROM gcp_bill WHERE resource_name <> '') b
        ON contains(b.resource_name, n.node)),
m AS (SELECT * FROM a UNION ALL SELECT * FROM z UNION ALL SELECT * FROM g),
c AS (SELECT source, max(cluster_id) AS cluster_id FROM manifests WHERE cluster_id IS NOT NULL GROUP BY 1)
SELECT cluster_source, c.cluster_id, cloud_source, provider, count(DISTINCT node) AS matched_nodes
FROM m LEFT JOIN c ON c.source = m.cluster_source GROUP BY cluster_source, c.cluster_id, cloud_source, provider
"""

ATTRIBUTE_NODE_COST_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
p AS ({KEPT_PODS_SQL}),
nodes AS (SELECT DISTINCT source, usage_date, node, resource_id FROM p WHERE resource_id IS NOT NULL AND resource_id <> ''),
billed AS (SELECT n.source, n.usage_date, n.node, sum(l.line_item_unblended_cost) AS unblended, sum(l.amortized_cost) AS amortized
           FROM l JOIN nodes n ON n.usage_date = l.usage_date AND l.line_item_resource_id <> ''
                              AND contains(l.line_item_resource_id, n.resource_id)
           WHERE coalesce(l.product_product_family NOT IN ('Data Transfer', 'Storage'), true) GROUP BY ALL),
nh AS (SELECT source, usage_date, node, interval_start, max(node_capacity_cpu_core_seconds) AS c FROM p GROUP BY ALL),
cap AS (SELECT source, usage_date, node, sum(c) / 3600 AS capacity FROM nh GROUP BY ALL),
eff AS (SELECT source, usage_date, node, namespace,
               sum(greatest(pod_usage_cpu_core_seconds, pod_request_cpu_core_seconds)) / 3600 AS e FROM p GROUP BY ALL),
sh AS (SELECT eff.source, eff.usage_date, eff.node, namespace, e / capacity AS share FROM eff JOIN cap USING (source, usage_date, node)),
role AS ({UNALLOCATED_CAPACITY_SQL}),
rest AS (SELECT sh.source, sh.usage_date, sh.node, any_value(role.namespace) AS namespace, 1 - sum(share) AS share
         FROM sh JOIN role USING (source, usage_date, node) GROUP BY 1, 2, 3),
a AS (SELECT * FROM sh UNION ALL SELECT * FROM rest)
SELECT a.usage_date, a.source AS cluster_source, a.node, a.namespace, a.share, a.share * unblended AS unblended_cost,
       a.share * amortized AS amortized_cost
FROM a JOIN billed USING (source, usage_date, node)
"""

NETWORK_ROLLUP_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}), {_NODE_DAYS},
c AS (SELECT source, max(cluster_id) AS cluster_id FROM manifests WHERE cluster_id IS NOT NULL GROUP BY 1),
x AS (SELECT c.cluster_id, l.usage_date, nd.node,
             CASE WHEN contains(line_item_usage_type, 'In-Bytes') THEN 'IN'
                  WHEN contains(line_item_usage_type, 'Out-Bytes') THEN 'OUT' END AS direction,
             line_item_usage_amount, line_item_unblended_cost
      FROM l JOIN nd ON nd.usage_date = l.usage_date AND l.line_item_resource_id <> ''
                    AND contains(l.line_item_resource_id, nd.resource_id)
             LEFT JOIN c ON c.source = nd.source
      WHERE l.product_product_family = 'Data Transfer')
SELECT cluster_id, usage_date, node, direction, sum(line_item_usage_amount) AS data_transfer_gb,
       sum(line_item_unblended_cost) AS cost
FROM x WHERE direction IS NOT NULL GROUP BY ALL
"""

# AWS disk sizes per (resource_id, month) for disks backing cluster volumes.
AWS_DISK_CAPACITY_SQL = f"""
SELECT resource_id, month, capacity_gb FROM (
  SELECT line_item_resource_id AS resource_id, date_trunc('month', usage_date)::DATE AS month,
         round(max(line_item_unblended_cost) / (max(line_item_unblended_rate) / (dayofmonth(last_day(max(usage_date))) * 24))) AS capacity_gb
  FROM ({AWS_LATEST_LINES_SQL}) l
  WHERE line_item_resource_id IN (SELECT csi_volume_handle FROM storage_usage WHERE csi_volume_handle <> '')
  GROUP BY 1, 2) WHERE capacity_gb > 0
"""

INFER_DISK_CAPACITY_SQL = f"""
WITH z AS (SELECT DISTINCT * EXCLUDE (manifest_id) FROM azure_bill),
sizes AS (SELECT * FROM (VALUES ('P4', 32.0), ('P10', 128.0), ('P15', 256.0), ('P20', 512.0), ('P30', 1024.0), ('E10', 128.0)) v(meter, gb))
SELECT 'AWS' AS provider, resource_id, month, CAST(capacity_gb AS DOUBLE) AS capacity_gb FROM ({AWS_DISK_CAPACITY_SQL})
UNION ALL
SELECT 'Azure', ResourceId, date_trunc('month', coalesce(try_strptime("Date", '%Y-%m-%d'), try_strptime("Date", '%m/%d/%Y'))::DATE)::DATE,
       max(sizes.gb)
FROM z JOIN sizes ON sizes.meter = z.MeterName
WHERE lower(ResourceId) IN (SELECT lower(csi_volume_handle) FROM storage_usage WHERE csi_volume_handle <> '')
GROUP BY 1, 2, 3
"""

ATTRIBUTE_VOLUME_COST_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
h AS (SELECT CAST(substr(interval_start, 1, 10) AS DATE) AS usage_date, csi_volume_handle AS resource_id, source, namespace,
             persistentvolumeclaim, max(persistentvolumeclaim_capacity_bytes) / 1073741824 AS claim_gb
      FROM storage_usage WHERE csi_volume_handle IS NOT NULL AND csi_volume_handle <> '' GROUP BY ALL),
dc AS (SELECT usage_date, line_item_resource_id AS resource_id, sum(line_item_unblended_cost) AS cost FROM l
       WHERE line_item_resource_id IN (SELECT resource_id FROM h) GROUP BY ALL),
cap AS ({AWS_DISK_CAPACITY_SQL}),
d AS (SELECT dc.*, cap.capacity_gb FROM dc JOIN cap ON cap.resource_id = dc.resource_id
                                           AND cap.month = date_trunc('month', dc.usage_date)::DATE),
c AS (SELECT h.*, d.cost, d.capacity_gb FROM h JOIN d USING (usage_date, resource_id)),
pd AS (SELECT usage_date, resource_id, sum(claim_gb) AS claimed, any_value(cost) AS cost, any_value(capacity_gb) AS cap,
              count(DISTINCT source) AS n FROM c GROUP BY ALL)
SELECT usage_date, resource_id, source, namespace, persistentvolumeclaim, cost * claim_gb / capacity_gb AS unblended_cost FROM c
UNION ALL
SELECT pd.usage_date, pd.resource_id, s.source, 'Storage unattributed', NULL, cost * (cap - claimed) / cap / n
FROM pd JOIN (SELECT DISTINCT usage_date, resource_id, source FROM c) s USING (usage_date, resource_id)
"""

MATCH_CLOUD_TAGS_SQL = f"""
WITH a AS (SELECT DISTINCT CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date, lower(e.key) AS key,
                  lower(e.value) AS value
           FROM (SELECT line_item_usage_start_date, unnest(map_entries({AWS_TAGS_MAP_SQL})) AS e FROM aws_bill)),
p AS (SELECT DISTINCT CAST(substr(interval_start, 1, 10) AS DATE) AS usage_date, lower(e.key) AS key, lower(e.value) AS value
      FROM (SELECT interval_start, unnest(map_entries({labels_sql('pod_labels')})) AS e FROM pod_usage)),
c AS (SELECT source, max(cluster_id) AS cluster_id FROM manifests WHERE cluster_id IS NOT NULL GROUP BY 1),
present AS (SELECT DISTINCT CAST(substr(interval_start, 1, 10) AS DATE) AS usage_date, namespace, node, c.cluster_id
            FROM pod_usage LEFT JOIN c USING (source)),
known AS (SELECT usage_date, 'openshift_project' AS key, lower(namespace) AS value FROM present
          UNION SELECT usage_date, 'openshift_node', lower(node) FROM present
          UNION SELECT usage_date, 'openshift_cluster', lower(cluster_id) FROM present)
SELECT usage_date, key, value, false AS special FROM a
WHERE key IN ('app', 'environment', 'env', 'team') AND (usage_date, key, value) IN (SELECT usage_date, key, value FROM p)
UNION ALL
SELECT usage_date, key, value, true FROM a
WHERE key IN ('openshift_cluster', 'openshift_node', 'openshift_project')
  AND (usage_date, key, value) IN (SELECT usage_date, key, value FROM known WHERE value IS NOT NULL)
"""

ATTRIBUTE_TAGGED_COST_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
n AS (SELECT DISTINCT resource_id FROM pod_usage WHERE resource_id IS NOT NULL AND resource_id <> '' AND node IS NOT NULL AND node <> ''),
h AS (SELECT DISTINCT csi_volume_handle AS h FROM storage_usage WHERE csi_volume_handle IS NOT NULL),
free AS (SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM n WHERE l.line_item_resource_id <> '' AND contains(l.line_item_resource_id, n.resource_id))
                           AND NOT EXISTS (SELECT 1 FROM h WHERE h.h = l.line_item_resource_id)),
c AS (SELECT source, max(cluster_id) AS cluster_id FROM manifests WHERE cluster_id IS NOT NULL GROUP BY 1),
present AS (SELECT DISTINCT CAST(substr(interval_start, 1, 10) AS DATE) AS usage_date, c.cluster_id, namespace, node
            FROM pod_usage LEFT JOIN c USING (source)),
m AS (SELECT DISTINCT f.identity_line_item_id, f.line_item_unblended_cost AS cost, f.usage_date, p.cluster_id, p.namespace
      FROM free f JOIN present p ON p.usage_date = f.usage_date
       AND (lower(f.resource_tags_user_openshift_project) = lower(p.namespace)
            OR lower(f.resource_tags_user_openshift_node) = lower(p.node)
            OR lower(f.resource_tags_user_openshift_cluster) = lower(p.cluster_id))),
k AS (SELECT *, count(*) OVER (PARTITION BY identity_line_item_id) AS n FROM m)
SELECT usage_date, cluster_id, namespace, sum(cost / n) AS unblended_cost, count(*) AS lines FROM k GROUP BY ALL
"""

APPLY_MARKUP_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
n AS (SELECT DISTINCT source, resource_id FROM pod_usage
      WHERE node IS NOT NULL AND node <> '' AND resource_id IS NOT NULL AND resource_id <> ''),
lm AS (SELECT DISTINCT l.identity_line_item_id, n.source, date_trunc('month', l.usage_date)::DATE AS month
       FROM l JOIN n ON l.line_item_resource_id <> '' AND contains(l.line_item_resource_id, n.resource_id)),
pl AS (SELECT price_list_id, unnest(source_uuids) AS source, effective_start_date, effective_end_date, priority,
              updated_timestamp, markup.value AS pct FROM price_lists),
ch AS (SELECT * FROM (SELECT lm.identity_line_item_id, lm.source, pl.pct,
                             row_number() OVER (PARTITION BY lm.identity_line_item_id, lm.source
                                                ORDER BY pl.priority, pl.updated_timestamp DESC, pl.price_list_id DESC) AS rn
                      FROM lm JOIN pl ON pl.source = lm.source AND pl.effective_start_date <= lm.month
                                     AND pl.effective_end_date >= lm.month) WHERE rn = 1),
p AS (SELECT identity_line_item_id, arg_min(pct, source) AS pct FROM ch GROUP BY 1)
SELECT l.identity_line_item_id, coalesce(p.pct, 0) AS markup_percent,
       line_item_unblended_cost * coalesce(p.pct, 0) / 100 AS unblended_markup,
       line_item_blended_cost * coalesce(p.pct, 0) / 100 AS blended_markup,
       savings_plan_savings_plan_effective_cost * coalesce(p.pct, 0) / 100 AS savingsplan_markup
FROM l LEFT JOIN p USING (identity_line_item_id)
"""
