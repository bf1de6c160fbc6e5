"""The cluster ledger and the jobs that build on it.

The ledger is additive: usage rows, idle-capacity rows, rated rows, attributed
cloud rows and distribution rows are separate layers appended with
``unionByName``; a report is a sum over all of them. Nothing is updated in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions.cloud import azure_vm_name
from costlake.functions.labels import overlay, parse_cluster_labels
from costlake.functions.times import days_in_month
from costlake.operators.allocation import spread
from costlake.operators.deliveries import ROW_KEYS, clean_pods, distinct_pods, keep_delivery, usable_pods, with_usage_date
from costlake.operators.matching import containment_pairs
from costlake.operators.pricing import effective_price_list, flatten_rate_cards
from costlake.plans import attribution as A
from costlake.plans import rating as R
from costlake.plans.cloud import DEFAULT_MARKUP_PERCENT, aws_lines, azure_lines, gcp_lines, infer_disk_capacity
from costlake.plans.cluster import (
    QUANTITIES, cluster_ids, node_capacity_daily, node_roles, pod_daily_summary, pod_ledger, source_clusters,
    storage_daily_summary, storage_with_nodes, unallocated_capacity,
)
from costlake.plans.distribution import distribute_platform, distribute_unattributed, distribute_worker, workload
from costlake.plans.quality import refresh_ranges
from costlake.session import materialize
from costlake.sources.tables import Tables

# Cost categories of the example settings: (id, name, namespace LIKE patterns).
EXAMPLE_COST_CATEGORIES = [
    (1, "Platform", ["openshift-%", "kube-%", "openshift"]),
    (2, "Batch", ["%-batch"]),
    (3, "Data", ["data-%", "%-lake"]),
]


def assign_cost_category(pods: DataFrame, storage: DataFrame, manifests: DataFrame,
                         categories: list[tuple[int, str, list[str]]] = EXAMPLE_COST_CATEGORIES) -> DataFrame:
    """Each namespace's cost category (highest matching id) and the clusters it appears in.

    Patterns are matched against distinct namespaces only (a small broadcast theta join),
    and the result is joined back by equality."""
    spark = pods.sparkSession
    pats = spark.createDataFrame([(cid, name, p) for cid, name, ps in categories for p in ps],
                                 "category_id int, category_name string, pattern string")
    cid = cluster_ids(manifests)
    ns = (pods.select("manifest_id", "namespace").unionByName(storage.select("manifest_id", "namespace"))
          .join(cid, "manifest_id", "left").filter(F.col("namespace").isNotNull())
          .groupBy("namespace").agg(F.array_sort(F.collect_set("cluster_id")).alias("clusters")))
    matched = (ns.select("namespace").join(F.broadcast(pats), F.expr("namespace LIKE pattern"))
               .groupBy("namespace").agg(F.max_by(F.struct("category_id", "category_name"), "category_id").alias("_c")))
    return (ns.join(matched, "namespace", "left")
            .select("namespace", F.col("_c.category_id").alias("category_id"),
                    F.col("_c.category_name").alias("category_name"), "clusters"))


def cluster_daily_ledger(pods: DataFrame, storage: DataFrame, node_labels: DataFrame, namespace_labels: DataFrame,
                         manifests: DataFrame) -> DataFrame:
    """Pod, storage and node idle-capacity rows of every cluster-day, with cost categories.

    The pod rows also give what each node used, so they are materialised once."""
    pod_rows = materialize(pod_daily_summary(pods, node_labels, namespace_labels, manifests))
    used = pod_rows.groupBy("source", "usage_date", "node").agg(*[F.sum(q).alias(q) for q in QUANTITIES])
    st = storage_daily_summary(storage, pods, manifests)
    idle = unallocated_capacity(pods, node_labels, manifests, used=used).select(
        "source", "usage_date", "node", "namespace", F.lit("Pod").alias("data_source"),
        F.col("unallocated_cpu_usage_core_hours").alias("cpu_usage_core_hours"),
        F.col("unallocated_cpu_request_core_hours").alias("cpu_request_core_hours"),
        F.col("unallocated_cpu_effective_core_hours").alias("cpu_effective_core_hours"),
        F.col("unallocated_memory_usage_gb_hours").alias("memory_usage_gb_hours"),
        F.col("unallocated_memory_request_gb_hours").alias("memory_request_gb_hours"),
        F.col("unallocated_memory_effective_gb_hours").alias("memory_effective_gb_hours"))
    ledger = pod_rows.unionByName(st, allowMissingColumns=True).unionByName(idle, allowMissingColumns=True)
    cats = assign_cost_category(pods, storage, manifests).select("namespace", "category_name")
    return (ledger.join(cats, "namespace", "left")
            .join(source_clusters(manifests), "source", "left"))


# ---------------------------------------------------------------- cost model

LAYER_COLUMNS = ["source", "usage_date", "namespace", "node", "layer", "cost_type", "monthly_cost_type", "cost"]


def _layer(df: DataFrame, layer: str, cost: Column, monthly: Column | None = None) -> DataFrame:
    return df.select("source", "usage_date", "namespace", "node", F.lit(layer).alias("layer"), "cost_type",
                     (monthly if monthly is not None else F.lit(None).cast("string")).alias("monthly_cost_type"),
                     cost.alias("cost"))


def apply_cost_model(pods: DataFrame, storage: DataFrame, node_labels: DataFrame, namespace_labels: DataFrame,
                     gpu: DataFrame, manifests: DataFrame, price_lists: DataFrame, distinct: DataFrame | None = None) -> DataFrame:
    """Every rating layer of every cluster, in one shape: usage, core-hour, cluster-hour,
    monthly node and cluster, claim, tag, project, VM, GPU and idle-GPU rows.

    The distinct pod rows feed most layers, so they are materialised once, like the days of machines.
    ``distinct`` may pass them (``distinct_pods``) if other steps share them."""
    distinct = distinct if distinct is not None else materialize(distinct_pods(pods, manifests))
    p = usable_pods(distinct)
    vms = materialize(R.vm_days(distinct))
    q = R.usage_quantities(p, storage_daily_summary(storage, pods, manifests))
    usage = R.rate_usage(q, price_lists)
    layers = [
        _layer(usage, "usage", F.col("cpu_cost") + F.col("memory_cost") + F.col("volume_cost")),
        _layer(R.rate_core_hours(p, price_lists), "core_hours", F.col("cpu_cost")),
        _layer(R.rate_cluster_hours(p, price_lists), "cluster_hours", F.col("cost")),
        _layer(R.rate_monthly_node_cluster(p, price_lists), "monthly", F.col("cost"), F.col("monthly_cost_type")),
        _layer(R.rate_claims(storage, manifests, price_lists).withColumn("node", F.lit(None).cast("string")),
               "claims", F.col("cost"), F.col("monthly_cost_type")),
        _layer(R.rate_usage_by_tag(p, price_lists), "tag", F.col("cpu_cost") + F.col("memory_cost"), F.lit("Tag")),
        _layer(R.rate_projects_by_tag(namespace_labels, pods, price_lists), "project_tag", F.col("cost"), F.lit("Tag")),
        _layer(R.rate_vm_hours(pods, manifests, price_lists, vms), "vm_hours", F.col("cost")),
        _layer(R.rate_vm_months(pods, manifests, price_lists, vms), "vm_months", F.col("cost"), F.col("monthly_cost_type")),
        _layer(R.rate_gpus(gpu, manifests, price_lists), "gpu", F.col("cost"), F.lit("GPU")),
        _layer(R.rate_idle_gpus(gpu, node_labels, manifests, price_lists), "gpu_idle", F.col("cost"), F.lit("GPU")),
    ]
    out = layers[0]
    for l in layers[1:]:
        out = out.unionByName(l)
    return out


# ---------------------------------------------------------------- cloud attribution

def split_node_cost(billed: DataFrame, pods: DataFrame, node_labels: DataFrame, manifests: DataFrame,
                    clean: DataFrame | None = None) -> DataFrame:
    """Billed cost per (usage_date, source, node) split over namespaces by effective CPU ÷ node
    capacity, the remainder to the node's unallocated namespace."""
    p = clean if clean is not None else clean_pods(pods, manifests)
    cap = node_capacity_daily(p)
    shares = (pod_ledger(p).join(cap.select("source", "usage_date", "node", "node_cpu_core_hours"),
                                 ["source", "usage_date", "node"])
              .select("source", "usage_date", "node", "namespace",
                      F.try_divide(F.col("cpu_effective_core_hours"), F.col("node_cpu_core_hours")).alias("share")))
    roles = node_roles(p, with_usage_date(node_labels), ["source", "usage_date", "node"])
    rest = (shares.groupBy("source", "usage_date", "node").agg((1 - F.sum("share")).alias("share"))
            .join(roles, ["source", "usage_date", "node"], "left")
            .select("source", "usage_date", "node",
                    F.when(F.col("node_role").isin("master", "infra"), F.lit("Platform unallocated"))
                    .otherwise(F.lit("Worker unallocated")).alias("namespace"), "share"))
    return (shares.unionByName(rest).join(billed, ["source", "usage_date", "node"])
            .select("usage_date", F.col("source").alias("cluster_source"), "node", "namespace",
                    (F.col("share") * F.col("cost")).alias("cost")))


ROUTE_COLUMNS = ["provider", "route", "usage_date", "cluster_source", "namespace", "node", "persistentvolumeclaim", "cost"]
# What the routes read of an AWS line.
LINE_COLUMNS = ["identity_line_item_id", "usage_date", "line_item_resource_id", "resource_id", "product_product_family", "line_item_usage_type",
                "line_item_usage_amount", "line_item_unblended_rate", "line_item_unblended_cost", "amortized_cost", "tags"]


def aws_routes(lines: DataFrame, pods: DataFrame, storage: DataFrame, node_labels: DataFrame, manifests: DataFrame,
               spark: SparkSession, azure: DataFrame | None = None, clean: DataFrame | None = None) -> DataFrame:
    """Amortised cost of normalised AWS lines by their one route: network, disk (storage), node or tag.

    The lines feed all four routes and the cleaned pod rows several steps of one, so both are materialised
    once, with the columns that are read."""
    lines = materialize(lines.withColumn("line_item_unblended_cost", F.col("amortized_cost")).select(*LINE_COLUMNS))
    clean = clean if clean is not None else materialize(clean_pods(pods, manifests).drop("pod", "pod_labels"))
    clusters = source_clusters(manifests).withColumnRenamed("source", "cluster_source")
    none = F.lit(None).cast("string")
    net = (A.network_unattributed(lines, pods)
           .select(F.lit("AWS").alias("provider"), F.lit("network").alias("route"), "usage_date", "cluster_source",
                   "namespace", "node", none.alias("persistentvolumeclaim"), F.col("unblended_cost").alias("cost")))
    caps = infer_disk_capacity(lines, azure, storage, spark)
    vol = (A.attribute_volume_cost(lines, storage, caps)
           .select(F.lit("AWS").alias("provider"), F.lit("storage").alias("route"), "usage_date",
                   F.col("source").alias("cluster_source"), "namespace", none.alias("node"),
                   "persistentvolumeclaim", F.col("unblended_cost").alias("cost")))
    node = (A.attribute_node_cost(lines, pods, node_labels, manifests, clean)
            .select(F.lit("AWS").alias("provider"), F.lit("node").alias("route"), "usage_date", "cluster_source",
                    "namespace", "node", none.alias("persistentvolumeclaim"), F.col("amortized_cost").alias("cost")))
    tagged = (A.attribute_tagged_cost(lines, pods, storage, manifests).join(clusters, "cluster_id", "left")
              .select(F.lit("AWS").alias("provider"), F.lit("tag").alias("route"), "usage_date", "cluster_source",
                      "namespace", none.alias("node"), none.alias("persistentvolumeclaim"),
                      F.col("unblended_cost").alias("cost")))
    return (net.select(*ROUTE_COLUMNS).unionByName(vol.select(*ROUTE_COLUMNS))
            .unionByName(node.select(*ROUTE_COLUMNS)).unionByName(tagged.select(*ROUTE_COLUMNS)))


def attribute_cloud_to_clusters(aws: DataFrame, azure: DataFrame, gcp: DataFrame, pods: DataFrame,
                                storage: DataFrame, node_labels: DataFrame, manifests: DataFrame,
                                spark: SparkSession, clean: DataFrame | None = None) -> DataFrame:
    """All three bills (normalised lines) attributed to cluster namespaces, volumes and networks, one route per line.

    AWS: network, disk, node and tag routes. Azure: virtual machines by name. GCP: instances
    whose resource name contains the node name. Cost is each provider's cost basis (AWS
    amortised, Azure billing-currency cost, GCP cost plus credits). ``clean`` may pass already
    cleaned pod rows shared with other steps."""
    none = F.lit(None).cast("string")
    nodes = A.cluster_nodes(pods)
    clean = clean if clean is not None else materialize(clean_pods(pods, manifests).drop("pod", "pod_labels"))
    # Azure virtual machines: the 9th segment of the resource ID is the node name.
    az = azure.withColumn("_vm", azure_vm_name(F.col("ResourceId"))).drop("source")
    az_billed = (az.join(nodes.select("source", "node", F.lower("node").alias("_vm")).distinct(), "_vm")
                 .groupBy("usage_date", "source", "node").agg(F.sum("CostInBillingCurrency").alias("cost")))
    az_rows = (split_node_cost(az_billed, pods, node_labels, manifests, clean)
               .select(F.lit("Azure").alias("provider"), F.lit("node").alias("route"), "usage_date", "cluster_source",
                       "namespace", "node", none.alias("persistentvolumeclaim"), "cost"))
    g = gcp.drop("source")
    g_pairs = containment_pairs(g, "resource_name", nodes, "node")
    g_billed = (g.join(g_pairs, "resource_name").join(nodes.select("source", "node").distinct(), "node")
                .groupBy("usage_date", "source", "node")
                .agg(F.sum(F.col("cost") + F.col("credit_amount")).alias("cost")))
    g_rows = (split_node_cost(g_billed, pods, node_labels, manifests, clean)
              .select(F.lit("GCP").alias("provider"), F.lit("node").alias("route"), "usage_date", "cluster_source",
                      "namespace", "node", none.alias("persistentvolumeclaim"), "cost"))
    clusters = source_clusters(manifests).withColumnRenamed("source", "cluster_source")
    out = (aws_routes(aws, pods, storage, node_labels, manifests, spark, azure, clean)
           .unionByName(az_rows.select(*ROUTE_COLUMNS)).unionByName(g_rows.select(*ROUTE_COLUMNS)))
    return out.join(clusters, "cluster_source", "left")


def cloud_cost_layer(aws: DataFrame, pods: DataFrame, storage: DataFrame, node_labels: DataFrame,
                     manifests: DataFrame, price_lists: DataFrame, spark: SparkSession) -> DataFrame:
    """Attributed AWS cost as zero-usage ledger rows per cluster, day, namespace and node.

    Raw cost is the line's attributed cost including the cloud markup; markup is the cluster's cost-model
    markup percentage of it, so raw + markup is the cloud cost the cluster carries."""
    lines = aws_lines(aws, manifests)
    cloud_markup = 1 + DEFAULT_MARKUP_PERCENT / 100
    lines = lines.withColumns({name: F.col(name) * cloud_markup for name in ("amortized_cost", "line_item_unblended_rate")})
    att = aws_routes(lines, pods, storage, node_labels, manifests, spark).withColumnRenamed("cluster_source", "source")
    att = att.withColumn("month", F.trunc("usage_date", "month"))
    sm = att.select("source", "month").distinct()
    pl = effective_price_list(sm, price_lists).select("source", "month", "markup_percent")
    markup = F.coalesce(F.col("markup_percent"), F.lit(0.0)) / 100
    data_source = F.when(F.col("route") == "storage", F.lit("Storage")).otherwise(F.lit("Pod"))
    return (att.join(pl, ["source", "month"], "left").join(source_clusters(manifests), "source", "left")
            .groupBy("cluster_id", "source", "usage_date", "namespace", "node", data_source.alias("data_source"))
            .agg(F.sum("cost").alias("infrastructure_raw_cost"),
                 F.sum(F.col("cost") * markup).alias("infrastructure_markup_cost"))
            .select("cluster_id", "source", "usage_date", "namespace", "node", "data_source",
                    *[F.lit(0.0).alias(q) for q in QUANTITIES], "infrastructure_raw_cost", "infrastructure_markup_cost"))


def flag_cluster_lines(aws: DataFrame, azure: DataFrame, gcp: DataFrame, pods: DataFrame, storage: DataFrame,
                       manifests: DataFrame) -> DataFrame:
    """Each cloud line with its resource match, the special cluster tag (openshift_project, _node or _cluster) that matched it and its
    data-transfer direction. A resource match takes precedence: matched lines carry no tag."""
    nodes = A.cluster_nodes(pods)
    handles = storage.select(F.col("csi_volume_handle").alias("_h")).filter(F.col("_h").isNotNull()).distinct()
    lines = aws_lines(aws, manifests)
    node_ids = A.aws_node_matches(lines, nodes).select("line_item_resource_id").distinct().withColumn("_node_hit", F.lit(True))
    ns = A.namespace_days(pods, manifests)
    known = (ns.select("usage_date", F.lit("openshift_project").alias("_k"), F.lower("namespace").alias("_v"))
             .unionByName(ns.select("usage_date", F.lit("openshift_node").alias("_k"), F.lower("node").alias("_v")))
             .unionByName(ns.select("usage_date", F.lit("openshift_cluster").alias("_k"), F.lower("cluster_id").alias("_v")))
             .filter(F.col("_v").isNotNull()).distinct())
    tag_hits = (lines.select("identity_line_item_id", "usage_date", F.explode("tags").alias("_k", "_v"))
                .withColumn("_v", F.lower("_v")).join(known, ["usage_date", "_k", "_v"])
                .groupBy("identity_line_item_id").agg(F.min(F.concat_ws("=", "_k", "_v")).alias("_tag")))
    a = (lines.join(node_ids, "line_item_resource_id", "left")
         .join(handles, F.col("line_item_resource_id") == F.col("_h"), "left")
         .join(tag_hits, "identity_line_item_id", "left"))
    matched = F.coalesce(F.col("_node_hit"), F.lit(False)) | F.col("_h").isNotNull()
    aws_flags = a.select(
        F.lit("AWS").alias("provider"), F.col("identity_line_item_id").alias("line_id"), "usage_date",
        matched.alias("resource_id_matched"), F.when(~matched, F.col("_tag")).alias("matched_tag"),
        F.when(F.col("product_product_family") == "Data Transfer", A.transfer_direction(F.col("line_item_usage_type")))
        .alias("data_transfer_direction"))
    az = azure_lines(azure).withColumn("_vm", azure_vm_name(F.col("ResourceId")))
    az_nodes = nodes.select(F.lower("node").alias("_vm")).distinct().withColumn("_hit", F.lit(True))
    az_handles = handles.select(F.lower("_h").alias("_lh")).distinct()
    az_flags = (az.join(az_nodes, "_vm", "left").join(az_handles, F.lower("ResourceId") == F.col("_lh"), "left")
                .select(F.lit("Azure").alias("provider"),
                        F.sha2(F.concat_ws("|", "source", "SubscriptionId", "ResourceId", "Date", "MeterName",
                                           F.col("Quantity").cast("string"), F.col("CostInBillingCurrency").cast("string")), 256).alias("line_id"),
                        "usage_date", (F.coalesce(F.col("_hit"), F.lit(False)) | F.col("_lh").isNotNull()).alias("resource_id_matched"),
                        F.lit(None).cast("string").alias("matched_tag"),
                        F.when(F.col("MeterCategory") == "Bandwidth",
                               F.when(F.lower("MeterName").contains("in"), F.lit("IN")).otherwise(F.lit("OUT")))
                        .alias("data_transfer_direction")))
    g = gcp_lines(gcp)
    g_pairs = containment_pairs(g, "resource_name", nodes, "node").select("resource_name").distinct().withColumn("_hit", F.lit(True))
    g_flags = (g.join(g_pairs, "resource_name", "left")
               .select(F.lit("GCP").alias("provider"),
                       F.sha2(F.to_json(F.struct(*[F.col(c) for c in gcp.columns])), 256).alias("line_id"), "usage_date",
                       F.coalesce(F.col("_hit"), F.lit(False)).alias("resource_id_matched"),
                       F.lit(None).cast("string").alias("matched_tag"),
                       F.when(F.col("service_description") == "Networking",
                              F.when(F.lower("sku_description").contains("ingress"), F.lit("IN"))
                              .when(F.lower("sku_description").contains("egress"), F.lit("OUT")))
                       .alias("data_transfer_direction")))
    return aws_flags.unionByName(az_flags).unionByName(g_flags)


def distribute_unattributed_all(aws: DataFrame, storage: DataFrame, pods: DataFrame, azure: DataFrame,
                                manifests: DataFrame, spark: SparkSession) -> DataFrame:
    lines = aws_lines(aws, manifests)
    caps = infer_disk_capacity(lines, azure_lines(azure), storage, spark)
    vol = A.attribute_volume_cost(lines, storage, caps).filter(F.col("namespace") == "Storage unattributed")
    storage_pool = vol.groupBy("source", "usage_date").agg(F.sum("unblended_cost").alias("pool"))
    net = A.network_unattributed(lines, pods)
    network_pool = (net.groupBy(F.col("cluster_source").alias("source"), "usage_date")
                    .agg(F.sum("unblended_cost").alias("pool")))
    return distribute_unattributed(storage_pool, network_pool, clean_pods(pods, manifests))


# ---------------------------------------------------------------- virtual machines and node tags

def vm_pod_rows(pods: DataFrame) -> DataFrame:
    return (pods.withColumn("labels", parse_cluster_labels(F.col("pod_labels")))
            .withColumn("vm_name", F.try_element_at("labels", F.lit(R.VM_LABEL)))
            .filter(F.col("vm_name").isNotNull()))


def distribute_to_vms(pods: DataFrame, node_labels: DataFrame, manifests: DataFrame, price_lists: DataFrame) -> DataFrame:
    """A namespace's distributed platform and worker cost passed down to its VMs by their share
    of the namespace's effective usage on each node and day: CPU or memory, as the price list distributes.

    The cleaned pod rows feed all steps, so they are materialised once."""
    p = materialize(clean_pods(pods, manifests))
    dist = (distribute_platform(p, price_lists).unionByName(distribute_worker(pods, node_labels, manifests, price_lists, p))
            .groupBy("source", "usage_date", "namespace").agg(F.sum("distributed_cost").alias("distributed_cost"))
            .filter(F.col("distributed_cost") != 0))
    def used(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        basis = F.when(F.col("distribution") == "memory", F.col("memory_effective_gb_hours")).otherwise(F.col("cpu_effective_core_hours"))
        return R.with_price_list(R.pod_quantities(rows), price_lists).groupBy("source", "usage_date", "namespace", *keys).agg(F.sum(basis).alias(name))

    eff, vms = used(p, "_ns"), used(vm_pod_rows(p), "_vm", "node", "vm_name")
    return (vms.join(eff, ["source", "usage_date", "namespace"]).join(dist, ["source", "usage_date", "namespace"])
            .select("source", "usage_date", "namespace", "node", "vm_name",
                    (F.col("distributed_cost") * F.try_divide(F.col("_vm"), F.col("_ns"))).alias("distributed_cost")))


def rate_vm_cores(pods: DataFrame, manifests: DataFrame, price_lists: DataFrame) -> DataFrame:
    """VM cores × hourly core rate × hours up, or × monthly core rate ÷ days, flat or by pod label
    value; booked to the VM's latest node, namespace and labels of the day."""
    p = keep_delivery(pods, manifests).dropDuplicates(ROW_KEYS["pod_usage"])
    v = vm_pod_rows(p)
    days = (v.groupBy("source", "usage_date", "vm_name")
            .agg(F.count_distinct("interval_start").alias("hours"),
                 F.max(F.col("pod_request_cpu_core_seconds") / 3600).alias("cores"),
                 F.max_by(F.struct("namespace", "node", "labels"), F.struct("interval_start", "namespace", "node")).alias("_l"))
            .select("source", "usage_date", "vm_name", "hours", "cores", F.col("_l.namespace").alias("namespace"),
                    F.col("_l.node").alias("node"), F.col("_l.labels").alias("labels")))
    dim = days_in_month(F.col("usage_date"))
    flat = R.with_rates(days, price_lists).select(
        "source", "usage_date", "vm_name", "namespace", "node", "cost_type",
        F.lit(None).cast("string").alias("tag_key"), F.lit(None).cast("string").alias("tag_value"),
        (F.col("cores") * (F.col("hours") * F.col("vm_core_cost_per_hour") + F.col("vm_core_cost_per_month") / dim)).alias("cost"))
    rates = R.grouped_tag_rates(price_lists, ["vm_core_cost_per_hour", "vm_core_cost_per_month"])
    j = R.with_price_list(days, price_lists).join(rates, "price_list_id")
    value = F.try_element_at(F.col("labels"), F.col("tag_key"))
    unit = F.when(F.col("metric") == "vm_core_cost_per_hour", F.col("hours")).otherwise(1 / dim)
    tagged = j.select("source", "usage_date", "vm_name", "namespace", "node", "cost_type", "tag_key",
                      value.alias("tag_value"), (F.col("cores") * unit * R.tag_rate_for(value)).alias("cost"))
    return flat.unionByName(tagged).filter(F.col("cost").isNotNull() & (F.col("cost") != 0))


def rate_nodes_by_tag(pods: DataFrame, node_labels: DataFrame, manifests: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Node monthly, node-core monthly and node-core hourly rates by node label value. Each
    namespace pays its effective share of the node; the unused share goes to the node's
    unallocated namespace."""
    p = clean_pods(pods, manifests)
    cap = node_capacity_daily(p)
    nl = (with_usage_date(node_labels).groupBy("source", "usage_date", "node")
          .agg(F.max_by("node_labels", F.struct("manifest_id", "interval_start")).alias("_t"))
          .select("source", "usage_date", "node", parse_cluster_labels(F.col("_t")).alias("labels")))
    rates = R.grouped_tag_rates(price_lists, ["node_cost_per_month", "node_core_cost_per_month", "node_core_cost_per_hour"])
    j = R.with_price_list(cap.join(nl, ["source", "usage_date", "node"]), price_lists).join(rates, "price_list_id")
    value = F.try_element_at(F.col("labels"), F.col("tag_key"))
    dim = days_in_month(F.col("usage_date"))
    node_cost = (F.when(F.col("metric") == "node_cost_per_month", R.tag_rate_for(value) / dim)
                 .when(F.col("metric") == "node_core_cost_per_month", R.tag_rate_for(value) / dim * F.col("node_cores"))
                 .otherwise(R.tag_rate_for(value) * F.col("node_cpu_core_hours")))
    nodes = (j.select("source", "usage_date", "node", "cost_type", "distribution", "tag_key", value.alias("tag_value"),
                      "node_cpu_core_hours", "node_memory_gb_hours", node_cost.alias("node_cost"))
             .filter(F.col("node_cost").isNotNull() & (F.col("node_cost") != 0)))
    led = pod_ledger(p)
    eff = F.when(F.col("distribution") == "memory", F.col("memory_effective_gb_hours")).otherwise(F.col("cpu_effective_core_hours"))
    capc = F.when(F.col("distribution") == "memory", F.col("node_memory_gb_hours")).otherwise(F.col("node_cpu_core_hours"))
    alloc = (nodes.join(led, ["source", "usage_date", "node"])
             .select("source", "usage_date", "node", "namespace", "cost_type", "tag_key", "tag_value",
                     (F.col("node_cost") * F.try_divide(eff, capc)).alias("cost")))
    roles = node_roles(p, with_usage_date(node_labels), ["source", "usage_date", "node"])
    used = alloc.groupBy("source", "usage_date", "node", "cost_type", "tag_key", "tag_value").agg(F.sum("cost").alias("_used"))
    unused = (nodes.join(used, ["source", "usage_date", "node", "cost_type", "tag_key", "tag_value"], "left")
              .join(roles, ["source", "usage_date", "node"], "left")
              .select("source", "usage_date", "node",
                      F.when(F.col("node_role").isin("master", "infra"), F.lit("Platform unallocated"))
                      .otherwise(F.lit("Worker unallocated")).alias("namespace"),
                      "cost_type", "tag_key", "tag_value",
                      (F.col("node_cost") - F.coalesce(F.col("_used"), F.lit(0.0))).alias("cost")))
    return alloc.unionByName(unused).filter(F.col("cost") != 0)


def vm_summary(pods: DataFrame, storage: DataFrame, manifests: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Per VM: rated compute cost of its pods plus the cost of the claims they mount, with node,
    requests and labels from its second-latest day (the latest when it ran one day only)."""
    p = clean_pods(pods, manifests)
    v = vm_pod_rows(p)
    machine = ["source", "namespace", "vm_name"]
    per_day = (R.pod_quantities(v).groupBy(*machine, "usage_date", "node")
               .agg(*[F.sum(q).alias(q) for q in QUANTITIES], F.max_by("labels", "interval_start").alias("labels")))
    rank = F.dense_rank().over(Window.partitionBy(*machine).orderBy(F.col("usage_date").desc()))
    ranked = per_day.withColumn("_r", rank)
    days = ranked.groupBy(*machine).agg(F.max("_r").alias("_max_r"))
    pick = (ranked.join(days, machine)
            .filter(F.col("_r") == F.least(F.lit(2), F.col("_max_r")))
            .groupBy(*machine)
            .agg(F.max_by(F.struct("node", "labels", "cpu_request_core_hours", "memory_request_gb_hours"), "node").alias("_s")))
    # The ledger's quantities per VM instead of per namespace, so that VMs on one node each pay for their own.
    # A slash, which neither name can hold, keeps equal names in two namespaces apart.
    per_vm = R.usage_quantities(v.withColumn("namespace", F.concat_ws("/", "namespace", "vm_name")))
    name = lambda part: F.split_part("namespace", F.lit("/"), F.lit(part))
    compute = (R.rate_usage(per_vm, price_lists).groupBy("source", name(1).alias("namespace"), name(2).alias("vm_name"))
               .agg(F.sum(F.col("cpu_cost") + F.col("memory_cost")).alias("compute_cost")))
    vm_pods = v.select("source", "namespace", "pod", "vm_name").distinct()
    claims = R.rate_claims(storage, manifests, price_lists)
    st = keep_delivery(storage, manifests).select("source", "usage_date", "namespace", "pod", "persistentvolumeclaim").distinct()
    claim_cost = (claims.join(st, ["source", "usage_date", "namespace", "persistentvolumeclaim"])
                  .join(vm_pods, ["source", "namespace", "pod"])
                  .select(*machine, "usage_date", "persistentvolumeclaim", "cost_type", "cost").distinct()
                  .groupBy(*machine).agg(F.sum("cost").alias("claim_cost")))
    return (pick.join(compute, machine, "left").join(claim_cost, machine, "left")
            .select("source", "vm_name", "namespace", F.col("_s.node").alias("node"),
                    F.col("_s.cpu_request_core_hours").alias("cpu_request_core_hours"),
                    F.col("_s.memory_request_gb_hours").alias("memory_request_gb_hours"),
                    F.col("_s.labels").alias("labels"),
                    F.coalesce("compute_cost", F.lit(0.0)).alias("compute_cost"),
                    F.coalesce("claim_cost", F.lit(0.0)).alias("claim_cost")))


def replace_pending_days(stored: DataFrame, recomputed: DataFrame, scope: DataFrame, date_col: str = "usage_date") -> DataFrame:
    """The ledger after recomputing every (source, start, end) of ``scope``: rows of those
    source-days are replaced by the recomputed ones; other rows pass through. Days that became
    empty are cleared and reruns change nothing. ``scope`` has one row per source."""
    s = (scope.select("source", F.col("pending_start").alias("_s"), F.col("pending_end").alias("_e")))
    hit = F.col(date_col).between(F.col("_s"), F.col("_e"))
    kept = stored.join(s, "source", "left").filter(F.col("_s").isNull() | ~hit).drop("_s", "_e")
    new = recomputed.join(s, "source").filter(hit).drop("_s", "_e")
    return kept.unionByName(new)


# ---------------------------------------------------------------- jobs

def assign_cost_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return assign_cost_category(t.pod_usage, t.storage_usage, t.manifests)


def cluster_daily_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cluster_daily_ledger(t.pod_usage, t.storage_usage, t.node_labels, t.namespace_labels, t.manifests)


def apply_cost_model_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return apply_cost_model(t.pod_usage, t.storage_usage, t.node_labels, t.namespace_labels, t.gpu_usage,
                            t.manifests, t.price_lists)


def attribute_cloud_to_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return attribute_cloud_to_clusters(aws_lines(t.aws_bill, t.manifests), azure_lines(t.azure_bill), gcp_lines(t.gcp_bill),
                                       t.pod_usage, t.storage_usage, t.node_labels, t.manifests, spark)


def cloud_cost_layer_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cloud_cost_layer(t.aws_bill, t.pod_usage, t.storage_usage, t.node_labels, t.manifests, t.price_lists, spark)


def flag_cluster_lines_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return flag_cluster_lines(t.aws_bill, t.azure_bill, t.gcp_bill, t.pod_usage, t.storage_usage, t.manifests)


def distribute_unattributed_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return distribute_unattributed_all(t.aws_bill, t.storage_usage, t.pod_usage, t.azure_bill, t.manifests, spark)


def distribute_to_vms_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return distribute_to_vms(t.pod_usage, t.node_labels, t.manifests, t.price_lists)


def rate_vm_cores_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rate_vm_cores(t.pod_usage, t.manifests, t.price_lists)


def rate_nodes_by_tag_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rate_nodes_by_tag(t.pod_usage, t.node_labels, t.manifests, t.price_lists)


def vm_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vm_summary(t.pod_usage, t.storage_usage, t.manifests, t.price_lists)


def effective_price_list_job(spark: SparkSession, root: str,
                             months: tuple[str, ...] = ("2026-10-01", "2026-11-01", "2026-12-01")) -> DataFrame:
    t = Tables(spark, root)
    sources = t.manifests.filter(F.col("provider_type") == "OCP").select("source").distinct()
    m = spark.createDataFrame([(x,) for x in months], "m string").select(F.to_date("m").alias("month"))
    return effective_price_list(sources.crossJoin(F.broadcast(m)), t.price_lists).select(
        "source", "month", "price_list_id", "cost_model_id")


def flatten_rate_cards_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_rate_cards(Tables(spark, root).price_lists).select(
        "price_list_id", "metric", "cost_type", "tag_key", "tag_value", "rate", "is_default", "currency")


def before_latest_delivery(report: DataFrame, manifests: DataFrame) -> DataFrame:
    """The report as it was before each source's latest delivery arrived."""
    latest = manifests.groupBy("source").agg(
        F.max_by("manifest_id", F.struct("manifest_creation_datetime", "manifest_id")).alias("manifest_id"))
    return report.join(latest, ["source", "manifest_id"], "left_anti")


def replace_source_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Bring the daily pod ledger up to date: what was stored before each source's latest delivery,
    with the source's pending days and the days of that delivery recomputed."""
    t = Tables(spark, root)
    stored = pod_ledger(clean_pods(before_latest_delivery(t.pod_usage, t.manifests), t.manifests))
    ranges = refresh_ranges(t.manifests)
    arrived = (with_usage_date(t.pod_usage.select("source", "manifest_id", "interval_start"))
               .join(ranges.select("source", F.col("latest_manifest_id").alias("manifest_id")), ["source", "manifest_id"], "left_semi")
               .groupBy("source").agg(F.min("usage_date").alias("first"), F.max("usage_date").alias("last")))
    scope = (ranges.join(arrived, "source", "left")
             .select("source", F.least("pending_start", "first").alias("pending_start"), F.greatest("pending_end", "last").alias("pending_end"))
             .filter(F.col("pending_start").isNotNull()))
    touched = (with_usage_date(t.pod_usage).join(scope, "source")
               .filter(F.col("usage_date").between(F.col("pending_start"), F.col("pending_end"))).select(*t.pod_usage.columns))
    return replace_pending_days(stored, pod_ledger(clean_pods(touched, t.manifests)), scope)


# ---------------------------------------------------------------- reference SQL (DuckDB, views named after the raw tables)

EFFECTIVE_PRICE_LIST_SQL = """
WITH s AS (SELECT DISTINCT source FROM manifests WHERE provider_type = 'OCP'),
mo AS (SELECT unnest([DATE '2026-10-01', DATE '2026-11-01', DATE '2026-12-01']) AS month),
pl AS (SELECT price_list_id, cost_model_id, unnest(source_uuids) AS source, effective_start_date, effective_end_date,
              priority, updated_timestamp FROM price_lists),
j AS (SELECT s.source, mo.month, pl.price_list_id, pl.cost_model_id,
             row_number() OVER (PARTITION BY s.source, mo.month ORDER BY pl.priority ASC NULLS LAST,
                                pl.updated_timestamp DESC NULLS LAST, pl.price_list_id DESC NULLS LAST) AS rn
      FROM s CROSS JOIN mo LEFT JOIN pl ON pl.source = s.source AND pl.effective_start_date <= mo.month
                                        AND pl.effective_end_date >= mo.month)
SELECT source, month, price_list_id, cost_model_id FROM j WHERE rn = 1
"""

FLATTEN_RATE_CARDS_SQL = """
WITH r AS (SELECT price_list_id, currency, unnest(rates) AS r FROM price_lists),
t AS (SELECT price_list_id, r.metric.name AS metric, r.cost_type, NULL::VARCHAR AS tag_key, NULL::VARCHAR AS tag_value,
             r.tiered_rates[1].value AS rate, NULL::BOOLEAN AS is_default, currency FROM r WHERE len(r.tiered_rates) > 0),
g AS (SELECT price_list_id, r.metric.name AS metric, r.cost_type, r.tag_rates.tag_key AS tag_key,
             unnest(r.tag_rates.tag_values) AS tv, currency FROM r WHERE r.tag_rates IS NOT NULL),
u AS (SELECT * FROM t UNION ALL
      SELECT price_list_id, metric, cost_type, tag_key, tv.tag_value, tv.value, tv."default", currency FROM g)
SELECT price_list_id, metric, cost_type, tag_key, tag_value, sum(rate) AS rate, bool_or(is_default) AS is_default,
       any_value(currency) AS currency
FROM u GROUP BY price_list_id, metric, cost_type, tag_key, tag_value
"""

ASSIGN_COST_CATEGORY_SQL = """
WITH n AS (SELECT namespace, manifest_id FROM pod_usage UNION ALL SELECT namespace, manifest_id FROM storage_usage),
c AS (SELECT n.namespace, list_sort(coalesce(list(DISTINCT m.cluster_id) FILTER (WHERE m.cluster_id IS NOT NULL), [])) AS clusters
      FROM n LEFT JOIN manifests m USING (manifest_id) WHERE n.namespace IS NOT NULL GROUP BY 1),
p AS (SELECT * FROM (VALUES (1, 'Platform', 'openshift-%'), (1, 'Platform', 'kube-%'), (1, 'Platform', 'openshift'),
                            (2, 'Batch', '%-batch'), (3, 'Data', 'data-%'), (3, 'Data', '%-lake')) v(category_id, category_name, pattern)),
best AS (SELECT namespace, max(category_id) AS category_id FROM c JOIN p ON c.namespace LIKE p.pattern GROUP BY 1)
SELECT c.namespace, CAST(best.category_id AS INTEGER) AS category_id,
       (SELECT any_value(category_name) FROM p WHERE p.category_id = best.category_id) AS category_name, clusters
FROM c LEFT JOIN best USING (namespace)
"""
