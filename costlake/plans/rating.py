"""Cost models: price cluster usage with the applicable price list.

Every rating step reads the cleaned usage and appends its own cost rows; nothing
is updated in place. The price list of each (source, month) is resolved once and
its rates are joined by equality; Spark broadcasts them while their planned size is under
the broadcast threshold and sort-merges beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions import gpu as G
from costlake.functions.labels import empty_map, overlay, parse_cluster_labels
from costlake.functions.times import days_in_month
from costlake.operators.deliveries import clean_pods, clean_report, keep_delivery, ROW_KEYS, with_usage_date
from costlake.operators.pricing import (
    METRICS, effective_price_list, infrastructure_wins, tag_rates, tiered_rates,
)
from costlake.plans.cluster import (
    KEPT_PODS_SQL, QUANTITIES, STORAGE_DAILY_SUMMARY_SQL, is_platform, kept_delivery_sql, labels_sql, node_capacity_daily, pod_ledger, pod_quantities, storage_daily_summary,
)
from costlake.sources.tables import Tables

LEDGER_KEYS = ["source", "usage_date", "namespace", "node"]
# Label that names the virtual machine a launcher pod runs.
VM_LABEL = "vm_kubevirt_io_name"


def with_price_list(df: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Attach the price list of each row's (source, month); rows without one are dropped."""
    d = df.withColumn("month", F.trunc("usage_date", "month"))
    sm = d.select("source", "month").distinct()
    pl = effective_price_list(sm, price_lists).filter(F.col("price_list_id").isNotNull())
    return d.join(pl, ["source", "month"])


def with_rates(df: DataFrame, price_lists: DataFrame, infra_wins: list[str] | None = None) -> DataFrame:
    """One row per input row and cost type of its price list, with every metric rate as a column."""
    rates = tiered_rates(price_lists)
    if infra_wins:
        rates = infrastructure_wins(rates, infra_wins)
    return with_price_list(df, price_lists).join(rates, "price_list_id")


def _nonzero(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | (F.coalesce(F.col(c), F.lit(0.0)) != 0)
    return cond


# ---------------------------------------------------------------- usage rates

def usage_quantities(pods: DataFrame, storage_summary: DataFrame | None = None) -> DataFrame:
    """Per (source, usage_date, namespace, node): pod core- and GB-hours plus volume GB-months."""
    p = pod_ledger(pods)
    cols = QUANTITIES + ["storage_usage_gb_months", "storage_request_gb_months"]
    if storage_summary is None:
        return p.select(*LEDGER_KEYS, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in QUANTITIES],
                        *[F.lit(0.0).alias(c) for c in cols[len(QUANTITIES):]])
    v = (storage_summary.groupBy(*LEDGER_KEYS)
         .agg(F.sum("usage_gb_months").alias("storage_usage_gb_months"),
              F.sum("request_gb_months").alias("storage_request_gb_months")))
    return (p.unionByName(v, allowMissingColumns=True).groupBy(*LEDGER_KEYS)
            .agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in cols]))


def rate_usage(quantities: DataFrame, price_lists: DataFrame) -> DataFrame:
    """CPU, memory and volume cost of usage, request and effective quantities."""
    r = with_rates(quantities, price_lists)
    q = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    cpu = (q("cpu_usage_core_hours") * F.col("cpu_core_usage_per_hour")
           + q("cpu_request_core_hours") * F.col("cpu_core_request_per_hour")
           + q("cpu_effective_core_hours") * F.col("cpu_core_effective_usage_per_hour"))
    mem = (q("memory_usage_gb_hours") * F.col("memory_gb_usage_per_hour")
           + q("memory_request_gb_hours") * F.col("memory_gb_request_per_hour")
           + q("memory_effective_gb_hours") * F.col("memory_gb_effective_usage_per_hour"))
    vol = (q("storage_usage_gb_months") * F.col("storage_gb_usage_per_month")
           + q("storage_request_gb_months") * F.col("storage_gb_request_per_month"))
    return (r.select(*LEDGER_KEYS, "cost_type", cpu.alias("cpu_cost"), mem.alias("memory_cost"),
                     vol.alias("volume_cost"))
            .filter(_nonzero("cpu_cost", "memory_cost", "volume_cost")))


def node_usage(pods: DataFrame) -> DataFrame:
    """Pod ledger joined with node and cluster capacity of the day."""
    cap = node_capacity_daily(pods)
    return pod_ledger(pods).join(cap, ["source", "usage_date", "node"])


def _by_distribution(cpu: Column, mem: Column) -> Column:
    return F.when(F.col("distribution") == "memory", mem).otherwise(cpu)


def rate_core_hours(pods: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Node- and cluster-core-hour rates, charged by effective CPU or by memory share of the node."""
    r = with_rates(node_usage(pods), price_lists)
    rate = F.col("node_core_cost_per_hour") + F.col("cluster_core_cost_per_hour")
    cpu = F.col("cpu_effective_core_hours") * rate
    mem = (F.try_divide(F.col("memory_effective_gb_hours"), F.col("node_memory_gb_hours"))
           * F.col("node_cpu_core_hours") * rate)
    return (r.select(*LEDGER_KEYS, "cost_type", F.coalesce(_by_distribution(cpu, mem), F.lit(0.0)).alias("cpu_cost"))
            .filter(_nonzero("cpu_cost")))


def rate_cluster_hours(pods: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Cluster hourly rate: node share of cluster capacity × hours up × rate, split over the
    node's namespaces by effective usage."""
    u = node_usage(pods)
    node_eff = u.groupBy("source", "usage_date", "node").agg(
        F.sum("cpu_effective_core_hours").alias("node_cpu_eff"),
        F.sum("memory_effective_gb_hours").alias("node_mem_eff"))
    r = with_rates(u.join(node_eff, ["source", "usage_date", "node"]), price_lists)
    share = _by_distribution(F.try_divide(F.col("node_cpu_core_hours"), F.col("cluster_cpu_core_hours")),
                             F.try_divide(F.col("node_memory_gb_hours"), F.col("cluster_memory_gb_hours")))
    ns_share = _by_distribution(F.try_divide(F.col("cpu_effective_core_hours"), F.col("node_cpu_eff")),
                                F.try_divide(F.col("memory_effective_gb_hours"), F.col("node_mem_eff")))
    cost = share * F.col("hours_up") * F.col("cluster_cost_per_hour") * ns_share
    return (r.select(*LEDGER_KEYS, "cost_type", F.coalesce(cost, F.lit(0.0)).alias("cost"))
            .filter(_nonzero("cost")))


MONTHLY_NODE_METRICS = ["node_cost_per_month", "node_core_cost_per_month", "cluster_cost_per_month"]


def rate_monthly_node_cluster(pods: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Node, node-core and cluster monthly rates charged daily by effective usage share."""
    r = with_rates(node_usage(pods), price_lists, infra_wins=MONTHLY_NODE_METRICS)
    dim = days_in_month(F.col("usage_date"))
    eff = _by_distribution(F.col("cpu_effective_core_hours"), F.col("memory_effective_gb_hours"))
    node_cap = _by_distribution(F.col("node_cpu_core_hours"), F.col("node_memory_gb_hours"))
    cluster_cap = _by_distribution(F.col("cluster_cpu_core_hours"), F.col("cluster_memory_gb_hours"))
    parts = F.array(
        F.struct(F.lit("Node").alias("t"),
                 (F.col("node_cost_per_month") / dim * F.try_divide(eff, node_cap)).alias("c")),
        F.struct(F.lit("Node_Core_Month").alias("t"),
                 (F.col("node_core_cost_per_month") / dim * F.col("node_cores") * F.try_divide(eff, node_cap)).alias("c")),
        F.struct(F.lit("Cluster").alias("t"),
                 (F.col("cluster_cost_per_month") / dim * F.try_divide(eff, cluster_cap)).alias("c")))
    return (r.select(*LEDGER_KEYS, "cost_type", F.explode(parts).alias("p"))
            .select(*LEDGER_KEYS, F.col("p.t").alias("monthly_cost_type"), "cost_type",
                    F.coalesce(F.col("p.c"), F.lit(0.0)).alias("cost"))
            .filter(_nonzero("cost")))


def rate_claims(storage: DataFrame, manifests: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Monthly claim rate charged daily; each claim pays the daily rate ÷ claims in its namespace."""
    s = keep_delivery(storage, manifests).dropDuplicates(ROW_KEYS["storage_usage"])
    claims = s.select("source", "usage_date", "namespace", "persistentvolumeclaim").distinct()
    n = claims.groupBy("source", "usage_date", "namespace").agg(F.count(F.lit(1)).alias("n_claims"))
    r = with_rates(claims.join(n, ["source", "usage_date", "namespace"]), price_lists,
                   infra_wins=["pvc_cost_per_month"])
    cost = F.col("pvc_cost_per_month") / days_in_month(F.col("usage_date")) / F.col("n_claims")
    return (r.select("source", "usage_date", "namespace", "persistentvolumeclaim",
                     F.lit("PVC").alias("monthly_cost_type"), "cost_type", cost.alias("cost"))
            .filter(_nonzero("cost")))


# ---------------------------------------------------------------- tag rates

def grouped_tag_rates(price_lists: DataFrame, metrics: list[str]) -> DataFrame:
    """Per (price_list_id, metric, cost_type, tag_key): value -> rate map and the default rate."""
    t = tag_rates(price_lists).filter(F.col("metric").isin(metrics))
    return (t.groupBy("price_list_id", "metric", "cost_type", "tag_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("tag_value", "rate"))).alias("value_rates"),
                 F.max(F.when(F.col("is_default"), F.col("rate"))).alias("default_rate")))


def tag_rate_for(value: Column) -> Column:
    """Rate of a label value: the listed value's rate, else the default; NULL when the key is absent."""
    return F.when(value.isNotNull(), F.coalesce(F.try_element_at(F.col("value_rates"), value), F.col("default_rate")))


USAGE_TAG_QUANTITY = {
    "cpu_core_usage_per_hour": "cpu_usage_core_hours",
    "cpu_core_request_per_hour": "cpu_request_core_hours",
    "cpu_core_effective_usage_per_hour": "cpu_effective_core_hours",
    "memory_gb_usage_per_hour": "memory_usage_gb_hours",
    "memory_gb_request_per_hour": "memory_request_gb_hours",
    "memory_gb_effective_usage_per_hour": "memory_effective_gb_hours",
}


def rate_usage_by_tag(pods: DataFrame, price_lists: DataFrame) -> DataFrame:
    """CPU and memory quantities priced by exact pod label value, default rate for unlisted values."""
    ledger = (pod_quantities(pods).groupBy(*LEDGER_KEYS, "pod_labels").agg(*[F.sum(q).alias(q) for q in QUANTITIES])
              .withColumn("labels", parse_cluster_labels(F.col("pod_labels"))).drop("pod_labels"))
    rates = grouped_tag_rates(price_lists, list(USAGE_TAG_QUANTITY))
    j = with_price_list(ledger, price_lists).join(rates, "price_list_id")
    value = F.try_element_at(F.col("labels"), F.col("tag_key"))
    qty = F.lit(None).cast("double")
    for metric, col in USAGE_TAG_QUANTITY.items():
        qty = F.when(F.col("metric") == metric, F.col(col)).otherwise(qty)
    cost = qty * tag_rate_for(value)
    is_cpu = F.col("metric").startswith("cpu_")
    return (j.select(*LEDGER_KEYS, "tag_key", value.alias("tag_value"), "cost_type",
                     F.when(is_cpu, cost).otherwise(0.0).alias("_cpu"), F.when(~is_cpu, cost).otherwise(0.0).alias("_mem"))
            .filter(F.col("tag_value").isNotNull())
            .groupBy(*LEDGER_KEYS, "tag_key", "tag_value", "cost_type")
            .agg(F.coalesce(F.sum("_cpu"), F.lit(0.0)).alias("cpu_cost"),
                 F.coalesce(F.sum("_mem"), F.lit(0.0)).alias("memory_cost"))
            .withColumn("monthly_cost_type", F.lit("Tag"))
            .filter(_nonzero("cpu_cost", "memory_cost"))
            .select(*LEDGER_KEYS, "tag_key", "tag_value", "cost_type", "monthly_cost_type", "cpu_cost", "memory_cost"))


def rate_projects_by_tag(namespace_labels: DataFrame, pods: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Monthly fee per namespace by its namespace label, split evenly over its nodes that day.

    A namespace has the labels of all its rows of the day; of two values the later delivery's counts."""
    texts = (with_usage_date(namespace_labels).groupBy("source", "usage_date", "namespace", "namespace_labels")
             .agg(F.max(F.struct("manifest_id", "interval_start")).alias("_at")))
    in_order = F.array_sort(F.collect_list(F.struct("_at", parse_cluster_labels(F.col("namespace_labels")).alias("l"))), lambda a, b: (
        F.when(a["_at"] < b["_at"], -1).when(a["_at"] > b["_at"], 1).otherwise(0)))
    ns = (texts.groupBy("source", "usage_date", "namespace")
          .agg(F.aggregate(in_order, empty_map(), lambda merged, row: overlay(merged, row["l"])).alias("labels"))
          .filter(~is_platform(F.col("namespace"))))
    rates = grouped_tag_rates(price_lists, ["project_per_month"])
    j = with_price_list(ns, price_lists).join(rates, "price_list_id")
    value = F.try_element_at(F.col("labels"), F.col("tag_key"))
    daily = tag_rate_for(value) / days_in_month(F.col("usage_date"))
    fees = (j.select("source", "usage_date", "namespace", "tag_key", value.alias("tag_value"), "cost_type",
                     daily.alias("daily")).filter(F.col("daily").isNotNull()))
    nodes = (with_usage_date(pods.select("source", "interval_start", "namespace", "node"))
             .filter(F.col("node").isNotNull() & (F.col("node") != ""))
             .select("source", "usage_date", "namespace", "node").distinct())
    n = nodes.groupBy("source", "usage_date", "namespace").agg(F.count(F.lit(1)).alias("n_nodes"))
    return (fees.join(nodes, ["source", "usage_date", "namespace"], "left")
            .join(n, ["source", "usage_date", "namespace"], "left")
            .select("source", "usage_date", "namespace", "node", "tag_key", "tag_value", "cost_type",
                    (F.col("daily") / F.coalesce(F.col("n_nodes"), F.lit(1))).alias("cost"))
            .filter(_nonzero("cost")))


# ---------------------------------------------------------------- virtual machines

def vm_days(pods: DataFrame) -> DataFrame:
    """Per (source, usage_date, vm_name): hours up, CPU request, and namespace and node of its latest hour."""
    v = (pods.withColumn("vm_name", F.try_element_at(parse_cluster_labels(F.col("pod_labels")), F.lit(VM_LABEL)))
         .filter(F.col("vm_name").isNotNull()))
    return (v.groupBy("source", "usage_date", "vm_name")
            .agg(F.count_distinct("interval_start").alias("hours"),
                 F.sum("pod_request_cpu_core_seconds").alias("cpu_request_core_seconds"),
                 F.max_by(F.struct("namespace", "node"), F.struct("interval_start", "namespace", "node")).alias("_last"))
            .select("source", "usage_date", "vm_name", F.col("_last.namespace").alias("namespace"),
                    F.col("_last.node").alias("node"), F.col("hours").cast("int").alias("hours"),
                    "cpu_request_core_seconds"))


def vm_rows(pods: DataFrame, manifests: DataFrame) -> DataFrame:
    """Pod rows of the kept delivery without copies, for the days of machines."""
    return keep_delivery(pods, manifests).dropDuplicates(ROW_KEYS["pod_usage"])


def rate_vm_hours(pods: DataFrame, manifests: DataFrame, price_lists: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Hourly VM rate × hours the VM's pods ran that day, once per VM-day, per cost type.

    ``days`` may pass the days of machines (``vm_days``) shared with other steps."""
    r = with_rates(days if days is not None else vm_days(vm_rows(pods, manifests)), price_lists)
    return (r.select("source", "usage_date", "vm_name", "namespace", "node", "cost_type", "hours",
                     (F.col("hours") * F.col("vm_cost_per_hour")).alias("cost"))
            .filter(_nonzero("cost")))


def rate_vm_months(pods: DataFrame, manifests: DataFrame, price_lists: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Monthly VM rate charged daily for each VM-day with a CPU request.

    ``days`` may pass the days of machines (``vm_days``) shared with other steps."""
    vms = (days if days is not None else vm_days(vm_rows(pods, manifests))).filter(F.col("cpu_request_core_seconds") > 0)
    r = with_rates(vms, price_lists)
    return (r.select("source", "usage_date", "vm_name", "namespace", "node", "cost_type",
                     F.lit("OCP_VM").alias("monthly_cost_type"),
                     (F.col("vm_cost_per_month") / days_in_month(F.col("usage_date"))).alias("cost"))
            .filter(_nonzero("cost")))


# ---------------------------------------------------------------- GPUs

def gpu_rows(gpu: DataFrame, manifests: DataFrame) -> DataFrame:
    """Kept GPU rows with model facts: max slices, slices used and the price tag key."""
    g = clean_report(gpu, manifests, "gpu_usage")
    ms = G.max_slices(F.col("gpu_model_name"))
    prof = G.profile_slices(F.col("mig_profile"))
    return g.select(
        "*",
        F.when(F.col("gpu_vendor_name").isin(G.NVIDIA_VENDOR_NAMES), F.lit("nvidia_com_gpu"))
        .otherwise(F.col("gpu_vendor_name")).alias("tag_key_of_row"),
        F.coalesce(ms, F.lit(1)).alias("model_max_slices"),
        F.when(F.col("mig_profile").isNotNull() & ms.isNotNull(), prof / ms).otherwise(F.lit(1.0)).alias("fraction"),
        F.when(F.col("mig_profile").isNotNull() & ms.isNotNull(), prof).otherwise(F.coalesce(ms, F.lit(1))).alias("slices"),
    )


def gpu_rates(price_lists: DataFrame) -> DataFrame:
    """Per (price_list_id, cost_type, tag_key): model -> rate map and default rate of ``gpu_cost_per_month``.

    GPUs are priced by tag only; a list with a flat rate doesn't charge them."""
    return grouped_tag_rates(price_lists, ["gpu_cost_per_month"]).drop("metric")


def gpu_rate_for(tag_key: Column, model_name: Column) -> Column:
    """The model's tag rate, else the default rate of its vendor's tag key."""
    return F.when(F.col("tag_key") == tag_key, tag_rate_for(model_name))


def rate_gpus(gpu: DataFrame, manifests: DataFrame, price_lists: DataFrame) -> DataFrame:
    """GPU monthly rate ÷ days × uptime days × MIG slice fraction, per GPU (and MIG instance)."""
    g = gpu_rows(gpu, manifests)
    keys = ["source", "usage_date", "namespace", "node", "gpu_uuid", "mig_instance_id"]
    daily = (g.groupBy(*keys, "tag_key_of_row", "gpu_model_name", "fraction")
             .agg(F.sum("gpu_pod_uptime").alias("uptime")))
    j = with_price_list(daily, price_lists).join(gpu_rates(price_lists), "price_list_id")
    rate = gpu_rate_for(F.col("tag_key_of_row"), F.col("gpu_model_name"))
    cost = rate / days_in_month(F.col("usage_date")) * F.col("uptime") / 86400.0 * F.col("fraction")
    return (j.select(*keys, "cost_type", cost.alias("_c"))
            .groupBy(*keys, "cost_type").agg(F.sum("_c").alias("cost"))
            .filter(F.col("cost").isNotNull() & (F.col("cost") != 0))
            .select(*keys, "cost_type", F.lit("GPU").alias("data_source"), "cost"))


def rate_idle_gpus(gpu: DataFrame, node_labels: DataFrame, manifests: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Unused GPU slice-hours of each GPU node-day, charged to GPU unallocated."""
    g = gpu_rows(gpu, manifests)
    used = (g.groupBy("source", "usage_date", "node")
            .agg(F.sum(F.col("gpu_pod_uptime") / 3600.0 * F.col("slices")).alias("used"),
                 F.max("gpu_model_name").alias("gpu_model_name"),
                 F.max("model_max_slices").alias("max_slices"),
                 F.max("tag_key_of_row").alias("tag_key_of_row")))
    nl = with_usage_date(node_labels).withColumn("_l", parse_cluster_labels(F.col("node_labels")))
    node = (nl.groupBy("source", "usage_date", "node")
            .agg(F.count_distinct("interval_start").alias("node_hours"),
                 F.max(F.try_element_at("_l", F.lit("nvidia_com_gpu_count")).try_cast("int")).alias("gpus"),
                 F.max(F.try_element_at("_l", F.lit("nvidia_com_mig_strategy"))).alias("strategy")))
    u = used.join(node, ["source", "usage_date", "node"], "left")
    capacity = (F.coalesce(F.col("node_hours"), F.lit(0)) * F.coalesce(F.col("gpus"), F.lit(1))
                * F.when(F.col("strategy") == "single", F.lit(1)).otherwise(F.col("max_slices")))
    u = u.withColumn("idle_slice_hours", capacity - F.col("used")).filter(F.col("idle_slice_hours") > 0)
    j = with_price_list(u, price_lists).join(gpu_rates(price_lists), "price_list_id")
    rate = gpu_rate_for(F.col("tag_key_of_row"), F.col("gpu_model_name"))
    cost = F.col("idle_slice_hours") * rate / (days_in_month(F.col("usage_date")) * 24 * F.col("max_slices"))
    return (j.select("source", "usage_date", "node", F.lit("GPU unallocated").alias("namespace"), "cost_type",
                     "idle_slice_hours", cost.alias("cost"))
            .filter(F.col("cost").isNotNull() & (F.col("cost") != 0)))


# ---------------------------------------------------------------- jobs

def rate_usage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pods = clean_pods(t.pod_usage, t.manifests)
    q = usage_quantities(pods, storage_daily_summary(t.storage_usage, t.pod_usage, t.manifests))
    return rate_usage(q, t.price_lists)


def rate_core_hours_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rate_core_hours(clean_pods(t.pod_usage, t.manifests), t.price_lists)


def rate_cluster_hours_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rate_cluster_hours(clean_pods(t.pod_usage, t.manifests), t.price_lists)


def rate_monthly_node_cluster_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rate_monthly_node_cluster(clean_pods(t.pod_usage, t.manifests), t.price_lists)


def rate_claims_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rate_claims(t.storage_usage, t.manifests, t.price_lists)


def rate_usage_by_tag_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rate_usage_by_tag(clean_pods(t.pod_usage, t.manifests), t.price_lists)


def rate_projects_by_tag_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rate_projects_by_tag(t.namespace_labels, t.pod_usage, t.price_lists)


def rate_vm_hours_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rate_vm_hours(t.pod_usage, t.manifests, t.price_lists)


def rate_vm_months_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rate_vm_months(t.pod_usage, t.manifests, t.price_lists)


def rate_gpus_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rate_gpus(t.gpu_usage, t.manifests, t.price_lists)


def rate_idle_gpus_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rate_idle_gpus(t.gpu_usage, t.node_labels, t.manifests, t.price_lists)


# ---------------------------------------------------------------- reference SQL (DuckDB, views named after the raw tables)

# Price list per (source, month) among the months present in a CTE named "sm", and first-tier rates.
PRICE_LIST_CHOICE_SQL = """
pl AS (SELECT price_list_id, unnest(source_uuids) AS source, effective_start_date, effective_end_date, priority,
              updated_timestamp, distribution FROM price_lists),
ch AS (SELECT * FROM (
         SELECT sm.source, sm.month, pl.price_list_id, pl.distribution,
                row_number() OVER (PARTITION BY sm.source, sm.month
                                   ORDER BY pl.priority, pl.updated_timestamp DESC, pl.price_list_id DESC) AS rn
         FROM sm JOIN pl ON pl.source = sm.source AND pl.effective_start_date <= sm.month AND pl.effective_end_date >= sm.month)
       WHERE rn = 1),
fr AS (SELECT price_list_id, r.metric.name AS metric, r.cost_type AS cost_type, sum(r.tiered_rates[1].value) AS rate
       FROM (SELECT price_list_id, unnest(rates) AS r FROM price_lists) WHERE len(r.tiered_rates) > 0 GROUP BY ALL),
rt AS (SELECT price_list_id, cost_type,
         coalesce(sum(rate) FILTER (WHERE metric = 'cpu_core_usage_per_hour'), 0) AS cpu_u,
         coalesce(sum(rate) FILTER (WHERE metric = 'cpu_core_request_per_hour'), 0) AS cpu_r,
         coalesce(sum(rate) FILTER (WHERE metric = 'cpu_core_effective_usage_per_hour'), 0) AS cpu_e,
         coalesce(sum(rate) FILTER (WHERE metric = 'memory_gb_usage_per_hour'), 0) AS mem_u,
         coalesce(sum(rate) FILTER (WHERE metric = 'memory_gb_request_per_hour'), 0) AS mem_r,
         coalesce(sum(rate) FILTER (WHERE metric = 'memory_gb_effective_usage_per_hour'), 0) AS mem_e,
         coalesce(sum(rate) FILTER (WHERE metric = 'storage_gb_usage_per_month'), 0) AS st_u,
         coalesce(sum(rate) FILTER (WHERE metric = 'storage_gb_request_per_month'), 0) AS st_r,
         coalesce(sum(rate) FILTER (WHERE metric = 'node_core_cost_per_hour'), 0) AS node_core_h,
         coalesce(sum(rate) FILTER (WHERE metric = 'cluster_core_cost_per_hour'), 0) AS cluster_core_h,
         coalesce(sum(rate) FILTER (WHERE metric = 'cluster_cost_per_hour'), 0) AS cluster_h,
         coalesce(sum(rate) FILTER (WHERE metric = 'node_cost_per_month'), 0) AS node_m,
         coalesce(sum(rate) FILTER (WHERE metric = 'node_core_cost_per_month'), 0) AS node_core_m,
         coalesce(sum(rate) FILTER (WHERE metric = 'cluster_cost_per_month'), 0) AS cluster_m,
         coalesce(sum(rate) FILTER (WHERE metric = 'pvc_cost_per_month'), 0) AS pvc_m,
         coalesce(sum(rate) FILTER (WHERE metric = 'vm_cost_per_hour'), 0) AS vm_h,
         coalesce(sum(rate) FILTER (WHERE metric = 'vm_cost_per_month'), 0) AS vm_m,
         coalesce(sum(rate) FILTER (WHERE metric = 'gpu_cost_per_month'), 0) AS gpu_m
       FROM fr GROUP BY ALL)
"""

# Daily pod ledger per (source, usage_date, namespace, node) with node and cluster capacity.
POD_NODE_LEDGER_SQL = """
p AS ({kept}),
pq AS (SELECT source, usage_date, namespace, node,
              sum(pod_usage_cpu_core_seconds) / 3600 AS cu, sum(pod_request_cpu_core_seconds) / 3600 AS cr,
              sum(greatest(pod_usage_cpu_core_seconds, pod_request_cpu_core_seconds)) / 3600 AS ce,
              sum(pod_usage_memory_byte_seconds) / 3600 / 1073741824 AS mu,
              sum(pod_request_memory_byte_seconds) / 3600 / 1073741824 AS mr,
              sum(greatest(pod_usage_memory_byte_seconds, pod_request_memory_byte_seconds)) / 3600 / 1073741824 AS me
       FROM p GROUP BY ALL),
nh AS (SELECT source, usage_date, node, interval_start, max(node_capacity_cpu_core_seconds) AS c,
              max(node_capacity_memory_byte_seconds) AS m, max(node_capacity_cpu_cores) AS cores FROM p GROUP BY ALL),
nd AS (SELECT source, usage_date, node, sum(c) / 3600 AS node_cpu, sum(m) / 3600 / 1073741824 AS node_mem,
              max(cores) AS node_cores, count(DISTINCT interval_start) AS hours_up FROM nh GROUP BY ALL),
cd AS (SELECT source, usage_date, sum(node_cpu) AS cluster_cpu, sum(node_mem) AS cluster_mem FROM nd GROUP BY ALL),
led AS (SELECT * FROM pq JOIN nd USING (source, usage_date, node) JOIN cd USING (source, usage_date)),
sm AS (SELECT DISTINCT source, date_trunc('month', usage_date)::DATE AS month FROM led)
"""

RATE_USAGE_SQL = f"""
WITH {POD_NODE_LEDGER_SQL.format(kept=KEPT_PODS_SQL)},
sd AS ({STORAGE_DAILY_SUMMARY_SQL}),
sq AS (SELECT source, usage_date, namespace, node, sum(usage_gb_months) AS su, sum(request_gb_months) AS sr FROM sd GROUP BY ALL),
q AS (SELECT coalesce(pq.source, sq.source) AS source, coalesce(pq.usage_date, sq.usage_date) AS usage_date,
             coalesce(pq.namespace, sq.namespace) AS namespace, coalesce(pq.node, sq.node) AS node,
             coalesce(cu, 0) AS cu, coalesce(cr, 0) AS cr, coalesce(ce, 0) AS ce, coalesce(mu, 0) AS mu,
             coalesce(mr, 0) AS mr, coalesce(me, 0) AS me, coalesce(su, 0) AS su, coalesce(sr, 0) AS sr
      FROM pq FULL JOIN sq ON pq.source = sq.source AND pq.usage_date = sq.usage_date
                           AND pq.namespace = sq.namespace AND pq.node = sq.node),
sm2 AS (SELECT DISTINCT source, date_trunc('month', usage_date)::DATE AS month FROM q),
{PRICE_LIST_CHOICE_SQL.replace('FROM sm JOIN', 'FROM sm2 AS sm JOIN')},
o AS (SELECT q.source, q.usage_date, q.namespace, q.node, rt.cost_type,
             cu * cpu_u + cr * cpu_r + ce * cpu_e AS cpu_cost, mu * mem_u + mr * mem_r + me * mem_e AS memory_cost,
             su * st_u + sr * st_r AS volume_cost
      FROM q JOIN ch ON ch.source = q.source AND ch.month = date_trunc('month', q.usage_date)::DATE
             JOIN rt USING (price_list_id))
SELECT * FROM o WHERE cpu_cost <> 0 OR memory_cost <> 0 OR volume_cost <> 0
"""

RATE_CORE_HOURS_SQL = f"""
WITH {POD_NODE_LEDGER_SQL.format(kept=KEPT_PODS_SQL)},
{PRICE_LIST_CHOICE_SQL},
o AS (SELECT led.source, led.usage_date, led.namespace, led.node, rt.cost_type,
             CASE WHEN ch.distribution = 'memory' THEN me / node_mem * node_cpu * (node_core_h + cluster_core_h)
                  ELSE ce * (node_core_h + cluster_core_h) END AS cpu_cost
      FROM led JOIN ch ON ch.source = led.source AND ch.month = date_trunc('month', led.usage_date)::DATE
               JOIN rt USING (price_list_id))
SELECT * FROM o WHERE cpu_cost <> 0
"""

RATE_MONTHLY_NODE_CLUSTER_SQL = f"""
WITH {POD_NODE_LEDGER_SQL.format(kept=KEPT_PODS_SQL)},
{PRICE_LIST_CHOICE_SQL},
inf AS (SELECT price_list_id, max(node_m) AS i_node_m, max(node_core_m) AS i_node_core_m, max(cluster_m) AS i_cluster_m
        FROM rt WHERE cost_type = 'Infrastructure' GROUP BY 1),
rt2 AS (SELECT rt.price_list_id, rt.cost_type,
               CASE WHEN rt.cost_type = 'Supplementary' AND coalesce(i_node_m, 0) <> 0 THEN 0 ELSE node_m END AS node_m,
               CASE WHEN rt.cost_type = 'Supplementary' AND coalesce(i_node_core_m, 0) <> 0 THEN 0 ELSE node_core_m END AS node_core_m,
               CASE WHEN rt.cost_type = 'Supplementary' AND coalesce(i_cluster_m, 0) <> 0 THEN 0 ELSE cluster_m END AS cluster_m
        FROM rt LEFT JOIN inf USING (price_list_id)),
b AS (SELECT led.*, rt2.cost_type, rt2.node_m, rt2.node_core_m, rt2.cluster_m, dayofmonth(last_day(led.usage_date)) AS dim,
             CASE WHEN ch.distribution = 'memory' THEN me ELSE ce END AS eff,
             CASE WHEN ch.distribution = 'memory' THEN node_mem ELSE node_cpu END AS ncap,
             CASE WHEN ch.distribution = 'memory' THEN cluster_mem ELSE cluster_cpu END AS ccap
      FROM led JOIN ch ON ch.source = led.source AND ch.month = date_trunc('month', led.usage_date)::DATE
               JOIN rt2 USING (price_list_id)),
o AS (SELECT source, usage_date, namespace, node, 'Node' AS monthly_cost_type, cost_type, node_m / dim * eff / ncap AS cost FROM b
      UNION ALL SELECT source, usage_date, namespace, node, 'Node_Core_Month', cost_type, node_core_m / dim * node_cores * eff / ncap FROM b
      UNION ALL SELECT source, usage_date, namespace, node, 'Cluster', cost_type, cluster_m / dim * eff / ccap FROM b)
SELECT * FROM o WHERE cost <> 0
"""

RATE_CLAIMS_SQL = f"""
WITH k AS ({kept_delivery_sql('storage_usage')}),
c AS (SELECT DISTINCT su.source, CAST(substr(su.interval_start, 1, 10) AS DATE) AS usage_date, su.namespace, su.persistentvolumeclaim
      FROM storage_usage su JOIN k ON k.kept AND k.source = su.source AND k.manifest_id = su.manifest_id
       AND k.usage_date = CAST(substr(su.interval_start, 1, 10) AS DATE)),
n AS (SELECT source, usage_date, namespace, count(*) AS n FROM c GROUP BY ALL),
sm AS (SELECT DISTINCT source, date_trunc('month', usage_date)::DATE AS month FROM c),
{PRICE_LIST_CHOICE_SQL},
inf AS (SELECT price_list_id, max(pvc_m) AS i FROM rt WHERE cost_type = 'Infrastructure' GROUP BY 1),
o AS (SELECT c.source, c.usage_date, c.namespace, c.persistentvolumeclaim, 'PVC' AS monthly_cost_type, rt.cost_type,
             CASE WHEN rt.cost_type = 'Supplementary' AND coalesce(inf.i, 0) <> 0 THEN 0 ELSE pvc_m END
               / dayofmonth(last_day(c.usage_date)) / n.n AS cost
      FROM c JOIN n USING (source, usage_date, namespace)
             JOIN ch ON ch.source = c.source AND ch.month = date_trunc('month', c.usage_date)::DATE
             JOIN rt USING (price_list_id) LEFT JOIN inf USING (price_list_id))
SELECT * FROM o WHERE cost <> 0
"""

RATE_CLUSTER_HOURS_SQL = f"""
WITH {POD_NODE_LEDGER_SQL.format(kept=KEPT_PODS_SQL)},
{PRICE_LIST_CHOICE_SQL},
ne AS (SELECT source, usage_date, node, sum(ce) AS nce, sum(me) AS nme FROM led GROUP BY ALL),
o AS (SELECT led.source, led.usage_date, led.namespace, led.node, rt.cost_type,
             CASE WHEN ch.distribution = 'memory' THEN CASE WHEN cluster_mem = 0 THEN NULL ELSE node_mem / cluster_mem END
                  ELSE CASE WHEN cluster_cpu = 0 THEN NULL ELSE node_cpu / cluster_cpu END END
             * hours_up * cluster_h
             * CASE WHEN ch.distribution = 'memory' THEN CASE WHEN nme = 0 THEN NULL ELSE me / nme END
                    ELSE CASE WHEN nce = 0 THEN NULL ELSE ce / nce END END AS cost
      FROM led JOIN ne USING (source, usage_date, node)
               JOIN ch ON ch.source = led.source AND ch.month = date_trunc('month', led.usage_date)::DATE
               JOIN rt USING (price_list_id))
SELECT * FROM o WHERE cost <> 0
"""

# Pod rows of the kept deliveries without copies (no other filter).
KEPT_POD_ROWS_SQL = f"""
SELECT DISTINCT ON (pu.source, pu.manifest_id, pu.interval_start, pu.namespace, pu.pod) pu.*,
       CAST(substr(pu.interval_start, 1, 10) AS DATE) AS usage_date
FROM pod_usage pu JOIN ({kept_delivery_sql('pod_usage')}) k
  ON k.kept AND k.source = pu.source AND k.manifest_id = pu.manifest_id AND k.usage_date = CAST(substr(pu.interval_start, 1, 10) AS DATE)
"""

RATE_VM_HOURS_SQL = f"""
WITH v AS (SELECT *, {labels_sql('pod_labels')}['vm_kubevirt_io_name'] AS vm FROM ({KEPT_POD_ROWS_SQL})),
d AS (SELECT source, usage_date, vm AS vm_name, count(DISTINCT interval_start) AS hours,
             arg_max(namespace, interval_start || '|' || namespace || '|' || node) AS namespace,
             arg_max(node, interval_start || '|' || namespace || '|' || node) AS node
      FROM v WHERE vm IS NOT NULL GROUP BY ALL),
sm AS (SELECT DISTINCT source, date_trunc('month', usage_date)::DATE AS month FROM d),
{PRICE_LIST_CHOICE_SQL}
SELECT d.source, d.usage_date, vm_name, namespace, node, rt.cost_type, CAST(hours AS INTEGER) AS hours, hours * vm_h AS cost
FROM d JOIN ch ON ch.source = d.source AND ch.month = date_trunc('month', d.usage_date)::DATE JOIN rt USING (price_list_id)
WHERE hours * vm_h <> 0
"""

RATE_USAGE_BY_TAG_SQL = f"""
WITH p AS ({KEPT_PODS_SQL}),
led AS (SELECT source, usage_date, namespace, node, {labels_sql('pod_labels')} AS labels,
               sum(pod_usage_cpu_core_seconds) / 3600 AS cu, sum(pod_request_cpu_core_seconds) / 3600 AS cr,
               sum(greatest(pod_usage_cpu_core_seconds, pod_request_cpu_core_seconds)) / 3600 AS ce,
               sum(pod_usage_memory_byte_seconds) / 3600 / 1073741824 AS mu,
               sum(pod_request_memory_byte_seconds) / 3600 / 1073741824 AS mr,
               sum(greatest(pod_usage_memory_byte_seconds, pod_request_memory_byte_seconds)) / 3600 / 1073741824 AS me
        FROM p GROUP BY ALL),
sm AS (SELECT DISTINCT source, date_trunc('month', usage_date)::DATE AS month FROM led),
{PRICE_LIST_CHOICE_SQL},
tv AS (SELECT price_list_id, r.metric.name AS metric, r.cost_type AS cost_type, r.tag_rates.tag_key AS tag_key,
              unnest(r.tag_rates.tag_values) AS tv
       FROM (SELECT price_list_id, unnest(rates) AS r FROM price_lists) WHERE r.tag_rates IS NOT NULL),
tvs AS (SELECT price_list_id, metric, cost_type, tag_key, tv.tag_value AS tag_value, sum(tv.value) AS rate,
               bool_or(tv."default") AS d FROM tv GROUP BY ALL),
defs AS (SELECT price_list_id, metric, cost_type, tag_key, max(rate) FILTER (WHERE d) AS default_rate FROM tvs GROUP BY ALL),
x AS (SELECT led.*, defs.metric, defs.cost_type, defs.tag_key, defs.default_rate, ch.price_list_id, led.labels[defs.tag_key] AS val
      FROM led JOIN ch ON ch.source = led.source AND ch.month = date_trunc('month', led.usage_date)::DATE
               JOIN defs USING (price_list_id)
      WHERE defs.metric IN ('cpu_core_usage_per_hour', 'cpu_core_request_per_hour', 'cpu_core_effective_usage_per_hour',
                            'memory_gb_usage_per_hour', 'memory_gb_request_per_hour', 'memory_gb_effective_usage_per_hour')),
y AS (SELECT x.*, coalesce(tvs.rate, x.default_rate) AS rate,
             CASE x.metric WHEN 'cpu_core_usage_per_hour' THEN cu WHEN 'cpu_core_request_per_hour' THEN cr
                  WHEN 'cpu_core_effective_usage_per_hour' THEN ce WHEN 'memory_gb_usage_per_hour' THEN mu
                  WHEN 'memory_gb_request_per_hour' THEN mr ELSE me END AS qty
      FROM x LEFT JOIN tvs ON tvs.price_list_id = x.price_list_id AND tvs.metric = x.metric AND tvs.cost_type = x.cost_type
                           AND tvs.tag_key = x.tag_key AND tvs.tag_value = x.val
      WHERE x.val IS NOT NULL),
z AS (SELECT source, usage_date, namespace, node, tag_key, val AS tag_value, cost_type, 'Tag' AS monthly_cost_type,
             coalesce(sum(CASE WHEN starts_with(metric, 'cpu_') THEN qty * rate ELSE 0 END), 0) AS cpu_cost,
             coalesce(sum(CASE WHEN starts_with(metric, 'memory_') THEN qty * rate ELSE 0 END), 0) AS memory_cost
      FROM y GROUP BY ALL)
SELECT * FROM z WHERE cpu_cost <> 0 OR memory_cost <> 0
"""

# GPU rows (kept delivery, no copies) with the price tag key, max slices and slices used.
_GPU_ROWS_SQL = f"""
SELECT *, CASE WHEN gpu_vendor_name IN ('nvidia_com_gpu', 'nvidia.com/gpu') THEN 'nvidia_com_gpu' ELSE gpu_vendor_name END AS tk,
       coalesce(ms, 1) AS max_slices,
       CASE WHEN mig_profile IS NOT NULL AND ms IS NOT NULL
            THEN TRY_CAST(regexp_extract(mig_profile, '(\\d+)g\\.', 1) AS DOUBLE) / ms ELSE 1.0 END AS fraction,
       CASE WHEN mig_profile IS NOT NULL AND ms IS NOT NULL
            THEN TRY_CAST(regexp_extract(mig_profile, '(\\d+)g\\.', 1) AS INTEGER) ELSE coalesce(ms, 1) END AS slices
FROM (SELECT g.*, CASE WHEN contains(gpu_model_name, 'A100') OR contains(gpu_model_name, 'H100') THEN 7
                       WHEN contains(gpu_model_name, 'A30') THEN 4 END AS ms
      FROM (SELECT DISTINCT ON (r.source, r.manifest_id, r.interval_start, r.namespace, r.pod) r.*,
                   CAST(substr(r.interval_start, 1, 10) AS DATE) AS usage_date
            FROM gpu_usage r JOIN ({kept_delivery_sql('gpu_usage')}) k ON k.kept AND k.source = r.source
             AND k.manifest_id = r.manifest_id AND k.usage_date = CAST(substr(r.interval_start, 1, 10) AS DATE)) g)
"""

# GPU monthly rate per (list, cost type, tag key, model): listed tag value, else default tag rate.
_GPU_RATE_SQL = """
gt AS (SELECT price_list_id, r.cost_type AS cost_type, r.tag_rates.tag_key AS tag_key, unnest(r.tag_rates.tag_values) AS tv
       FROM (SELECT price_list_id, unnest(rates) AS r FROM price_lists)
       WHERE r.metric.name = 'gpu_cost_per_month' AND r.tag_rates IS NOT NULL),
gv AS (SELECT price_list_id, cost_type, tag_key, tv.tag_value AS tag_value, sum(tv.value) AS rate, bool_or(tv."default") AS d
       FROM gt GROUP BY ALL),
gd AS (SELECT price_list_id, cost_type, tag_key, max(rate) FILTER (WHERE d) AS default_rate FROM gv GROUP BY ALL),
cts AS (SELECT DISTINCT price_list_id, cost_type FROM gv)
"""

RATE_GPUS_SQL = f"""
WITH x AS ({_GPU_ROWS_SQL}),
d AS (SELECT source, usage_date, namespace, node, gpu_uuid, mig_instance_id, tk, gpu_model_name, fraction,
             sum(gpu_pod_uptime) AS up FROM x GROUP BY ALL),
sm AS (SELECT DISTINCT source, date_trunc('month', usage_date)::DATE AS month FROM d),
{PRICE_LIST_CHOICE_SQL},
{_GPU_RATE_SQL},
y AS (SELECT d.*, cts.cost_type,
             coalesce(gv.rate, gd.default_rate) AS rate
      FROM d JOIN ch ON ch.source = d.source AND ch.month = date_trunc('month', d.usage_date)::DATE
             JOIN cts ON cts.price_list_id = ch.price_list_id
             LEFT JOIN gd ON gd.price_list_id = cts.price_list_id AND gd.cost_type = cts.cost_type AND gd.tag_key = d.tk
             LEFT JOIN gv ON gv.price_list_id = cts.price_list_id AND gv.cost_type = cts.cost_type AND gv.tag_key = d.tk
                         AND gv.tag_value = d.gpu_model_name)
SELECT source, usage_date, namespace, node, gpu_uuid, mig_instance_id, cost_type, 'GPU' AS data_source,
       sum(rate / dayofmonth(last_day(usage_date)) * up / 86400 * fraction) AS cost
FROM y GROUP BY source, usage_date, namespace, node, gpu_uuid, mig_instance_id, cost_type
HAVING sum(rate / dayofmonth(last_day(usage_date)) * up / 86400 * fraction) <> 0
"""

RATE_IDLE_GPUS_SQL = f"""
WITH x AS ({_GPU_ROWS_SQL}),
u AS (SELECT source, usage_date, node, sum(gpu_pod_uptime / 3600 * slices) AS used, max(gpu_model_name) AS model,
             max(max_slices) AS max_slices, max(tk) AS tk FROM x GROUP BY ALL),
nl AS (SELECT source, CAST(substr(interval_start, 1, 10) AS DATE) AS usage_date, node, count(DISTINCT interval_start) AS node_hours,
              max(TRY_CAST({labels_sql('node_labels')}['nvidia_com_gpu_count'] AS INTEGER)) AS gpus,
              max({labels_sql('node_labels')}['nvidia_com_mig_strategy']) AS strategy
       FROM node_labels GROUP BY ALL),
i AS (SELECT u.*, coalesce(node_hours, 0) * coalesce(gpus, 1) * CASE WHEN strategy = 'single' THEN 1 ELSE max_slices END - used AS idle
      FROM u LEFT JOIN nl USING (source, usage_date, node)),
d AS (SELECT * FROM i WHERE idle > 0),
sm AS (SELECT DISTINCT source, date_trunc('month', usage_date)::DATE AS month FROM d),
{PRICE_LIST_CHOICE_SQL},
{_GPU_RATE_SQL},
y AS (SELECT d.*, cts.cost_type, coalesce(gv.rate, gd.default_rate) AS rate
      FROM d JOIN ch ON ch.source = d.source AND ch.month = date_trunc('month', d.usage_date)::DATE
             JOIN cts ON cts.price_list_id = ch.price_list_id
             LEFT JOIN gd ON gd.price_list_id = cts.price_list_id AND gd.cost_type = cts.cost_type AND gd.tag_key = d.tk
             LEFT JOIN gv ON gv.price_list_id = cts.price_list_id AND gv.cost_type = cts.cost_type AND gv.tag_key = d.tk
                         AND gv.tag_value = d.model)
SELECT source, usage_date, node, 'GPU unallocated' AS namespace, cost_type, idle AS idle_slice_hours,
       idle * rate / (dayofmonth(last_day(usage_date)) * 24 * max_slices) AS cost
FROM y WHERE idle * rate / (dayofmonth(last_day(usage_date)) * 24 * max_slices) <> 0
"""
