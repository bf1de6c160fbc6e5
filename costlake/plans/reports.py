"""Reports: period filters, substring and tag filters, access scopes, grouping, ranking
with an Others bucket, paging, ordering, period-over-period deltas and capacity.

Every report is one lazy plan: filter, aggregate to the report grain, then rank or
order. Ranking windows run on the aggregated groups, never on raw lines.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions import gpu as G
from costlake.functions.cloud import aws_amortized_cost
from costlake.operators.deliveries import clean_pods, clean_report
from costlake.operators.ranking import with_positions
from costlake.plans.cloud import AWS_LATEST_LINES_SQL, aws_lines
from costlake.plans.cluster import (
    KEPT_PODS_SQL, SYNTHETIC_NAMESPACES, kept_delivery_sql, node_capacity_daily, pod_ledger, source_clusters,
)
from costlake.plans.rating import POD_NODE_LEDGER_SQL, PRICE_LIST_CHOICE_SQL, rate_usage, usage_quantities
from costlake.sources.tables import Tables


def _d(s: str) -> Column:
    return F.to_date(F.lit(s))


def in_period(df: DataFrame, start: str, end: str, col: str = "usage_date") -> DataFrame:
    """Rows whose date lies in [start, end], both inclusive."""
    return df.filter(F.col(col).between(_d(start), _d(end)))


def icontains_any(col: Column, values: list[str]) -> Column:
    """Case-insensitive substring match against any of ``values`` (OR within a field)."""
    cond = F.lit(False)
    for v in values:
        cond = cond | F.lower(col).contains(v.lower())
    return cond


def exclude_any(col: Column, values: list[str]) -> Column:
    """Keep-condition for an exclusion: rows matching a value drop, NULL fields stay."""
    return ~F.coalesce(icontains_any(col, values), F.lit(False))


def global_position(df: DataFrame, part: str, order: list[Column], name: str = "position") -> DataFrame:
    """1-based position of each row in the order (``part`` ascending, then ``order``).

    Ranking runs per ``part`` value in parallel; a small table of per-part row counts
    (one row per distinct ``part``) supplies each part's offset.
    """
    w = Window.partitionBy(part).orderBy(*order)
    ranked = df.withColumn("_pos_in_part", F.row_number().over(w))
    counts = df.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(
        F.sum("_n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranked.join(offsets.select(part, "_offset"), part)
            .withColumn(name, (F.col("_offset") + F.col("_pos_in_part")).cast("int"))
            .drop("_pos_in_part", "_offset"))


# ---------------------------------------------------------------- org units

def alive_on(org: DataFrame, day: Column) -> Column:
    return (F.col("created_timestamp") <= day) & (F.col("deleted_timestamp").isNull() | (F.col("deleted_timestamp") > day))


def account_unit_on_day(lines: DataFrame, org_units: DataFrame) -> DataFrame:
    """Attach the org-unit row of each line's account alive on its usage day (latest created wins).

    The org table is small reference data (Spark broadcasts it by its planned size); the
    interval condition is evaluated against the few versions of one account."""
    acct = org_units.filter(F.col("account_id").isNotNull()).select(
        F.col("account_id").alias("_acct"), "org_unit_id", "org_unit_path", "account_alias",
        "created_timestamp", "deleted_timestamp")
    days = lines.select(F.col("line_item_usage_account_id").alias("_acct"), "usage_date").distinct()
    j = days.join(acct, "_acct").filter(alive_on(acct, F.col("usage_date")))
    w = Window.partitionBy("_acct", "usage_date").orderBy(F.col("created_timestamp").desc())
    pick = (j.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select(F.col("_acct").alias("line_item_usage_account_id"), "usage_date", "org_unit_id", "org_unit_path",
                    "account_alias"))
    return lines.join(pick, ["line_item_usage_account_id", "usage_date"], "left")


def aws_org_unit_costs(lines: DataFrame, org_units: DataFrame) -> DataFrame:
    daily = (lines.groupBy("usage_date", "line_item_usage_account_id")
             .agg(F.sum("line_item_unblended_cost").alias("unblended_cost")))
    return (account_unit_on_day(daily, org_units)
            .select("usage_date", F.col("line_item_usage_account_id").alias("account_id"), "account_alias",
                    "org_unit_id", "org_unit_path", "unblended_cost"))


def org_unit_report(lines: DataFrame, org_units: DataFrame, unit_id: str | None = None) -> DataFrame:
    """Monthly cost of a unit's own accounts plus one subtree total per direct child unit.

    Accounts are placed by the version alive on each usage day, so a moved account's
    cost is split by day between its old and new parents."""
    daily = (lines.groupBy("usage_date", "line_item_usage_account_id")
             .agg(F.sum("line_item_unblended_cost").alias("unblended_cost")))
    placed = account_unit_on_day(daily, org_units).filter(F.col("org_unit_path").isNotNull())
    if unit_id is None:
        root = org_units.filter(F.col("level") == 0).select(F.col("org_unit_path").alias("_root_path")).distinct()
    else:
        root = org_units.filter(F.col("org_unit_id") == unit_id).select(F.col("org_unit_path").alias("_root_path")).distinct()
    segs = F.split(F.col("org_unit_path"), "&")
    depth = F.size(F.split(F.col("_root_path"), "&"))
    under = placed.join(F.broadcast(root), (F.col("org_unit_path") == F.col("_root_path"))
                        | F.col("org_unit_path").startswith(F.concat(F.col("_root_path"), F.lit("&"))))
    member = F.when(F.col("org_unit_path") == F.col("_root_path"), F.col("line_item_usage_account_id")) \
        .otherwise(F.element_at(segs, depth + 1))
    kind = F.when(F.col("org_unit_path") == F.col("_root_path"), F.lit("account")).otherwise(F.lit("org_unit"))
    return (under.groupBy(F.trunc("usage_date", "month").alias("month"), member.alias("member"), kind.alias("kind"))
            .agg(F.sum("unblended_cost").alias("unblended_cost")))


def org_tree_listing(org_units: DataFrame, start: str, end: str) -> DataFrame:
    """Latest version of each unit alive in [start, end], with direct sub-units, accounts and aliases.

    Versions created the same day are ordered by path, then name, so the choice is stable."""
    alive = org_units.filter((F.col("created_timestamp") <= _d(end))
                             & (F.col("deleted_timestamp").isNull() | (F.col("deleted_timestamp") > _d(start))))
    units = alive.filter(F.col("account_id").isNull())
    latest = (units.groupBy("org_unit_id")
              .agg(F.max_by(F.struct("org_unit_name", "org_unit_path", "level"),
                            F.struct("created_timestamp", "org_unit_path", "org_unit_name")).alias("_v"))
              .select("org_unit_id", F.col("_v.org_unit_name").alias("org_unit_name"),
                      F.col("_v.org_unit_path").alias("org_unit_path"), F.col("_v.level").alias("level")))
    child_paths = units.select(F.col("org_unit_id").alias("_child"), F.col("org_unit_path").alias("_cpath")).distinct()
    parent_of = F.regexp_replace(F.col("_cpath"), "&[^&]*$", "")
    subs = (child_paths.filter(F.col("_cpath").contains("&"))
            .select("_child", parent_of.alias("org_unit_path"))
            .groupBy("org_unit_path").agg(F.array_sort(F.collect_set("_child")).alias("sub_units")))
    accts = (alive.filter(F.col("account_id").isNotNull()).groupBy("org_unit_id")
             .agg(F.array_sort(F.collect_set("account_id")).alias("accounts"),
                  F.array_sort(F.collect_set("account_alias")).alias("aliases")))
    empty = F.array().cast("array<string>")
    return (latest.join(subs, "org_unit_path", "left").join(accts, "org_unit_id", "left")
            .select("org_unit_id", "org_unit_name", "org_unit_path", "level",
                    F.coalesce("sub_units", empty).alias("sub_units"), F.coalesce("accounts", empty).alias("accounts"),
                    F.coalesce("aliases", empty).alias("aliases")))


# ---------------------------------------------------------------- filtered and grouped reports

def filtered_cost_report(lines: DataFrame, org_units: DataFrame, start: str, end: str,
                         services: list[str], accounts: list[str], exclude_zones: list[str]) -> DataFrame:
    """Daily cost by account and service: case-insensitive substring filters, OR within a
    field and AND across fields; an account matches by ID or any alias; exclusions keep NULLs."""
    aliases = (org_units.filter(F.col("account_id").isNotNull() & F.col("account_alias").isNotNull())
               .groupBy(F.col("account_id").alias("line_item_usage_account_id"))
               .agg(F.collect_set("account_alias").alias("_aliases")))
    l = in_period(lines, start, end).join(aliases, "line_item_usage_account_id", "left")
    alias_match = F.exists(F.coalesce(F.col("_aliases"), F.array().cast("array<string>")),
                           lambda a: icontains_any(a, accounts))
    keep = (icontains_any(F.col("line_item_product_code"), services)
            & (icontains_any(F.col("line_item_usage_account_id"), accounts) | alias_match)
            & exclude_any(F.col("line_item_availability_zone"), exclude_zones))
    return (l.filter(keep).groupBy("usage_date", F.col("line_item_usage_account_id").alias("account"),
                                   F.col("line_item_product_code").alias("service"))
            .agg(F.sum("line_item_unblended_cost").alias("unblended_cost")))


def tag_filtered_report(lines: DataFrame, include: dict[str, list[str]], exclude: dict[str, list[str]]) -> DataFrame:
    """Monthly cost per account of lines kept by tag filters ('*' = key present; keep-conditions
    on several keys OR together), minus lines whose tag matches an exclusion."""
    keep = F.lit(False)
    for key, values in include.items():
        v = F.try_element_at(F.col("tags"), F.lit(key))
        keep = keep | (v.isNotNull() if values == ["*"] else F.coalesce(icontains_any(v, values), F.lit(False)))
    drop = F.lit(False)
    for key, values in exclude.items():
        v = F.try_element_at(F.col("tags"), F.lit(key))
        drop = drop | (v.isNotNull() if values == ["*"] else F.coalesce(icontains_any(v, values), F.lit(False)))
    return (lines.filter(keep & ~drop)
            .groupBy(F.trunc("usage_date", "month").alias("month"), F.col("line_item_usage_account_id").alias("account"))
            .agg(F.sum("line_item_unblended_cost").alias("unblended_cost"), F.count(F.lit(1)).alias("lines")))


def restricted_report(lines: DataFrame, org_units: DataFrame, granted_accounts: DataFrame,
                      granted_units: list[str]) -> DataFrame:
    """Monthly cost per account limited to granted accounts and accounts under granted units
    (by the org version alive on the usage day)."""
    placed = account_unit_on_day(lines, org_units)
    segs = F.split(F.coalesce(F.col("org_unit_path"), F.lit("")), "&")
    by_unit = F.lit(False)
    for u in granted_units:
        by_unit = by_unit | F.array_contains(segs, u)
    direct = F.col("_granted").isNotNull()
    g = granted_accounts.select(F.col("account_id").alias("line_item_usage_account_id"), F.lit(True).alias("_granted"))
    return (placed.join(g, "line_item_usage_account_id", "left").filter(direct | by_unit)
            .groupBy(F.trunc("usage_date", "month").alias("month"), F.col("line_item_usage_account_id").alias("account"))
            .agg(F.sum("line_item_unblended_cost").alias("unblended_cost")))


def tag_grouped_report(lines: DataFrame, key: str) -> DataFrame:
    """Monthly cost grouped by one tag's value; lines without it form 'No-<key>'."""
    v = F.try_element_at(F.col("tags"), F.lit(key))
    grp = F.when(v.isNull() | (v == ""), F.lit(f"No-{key}")).otherwise(v)
    return (lines.groupBy(F.trunc("usage_date", "month").alias("month"), grp.alias("tag_value"))
            .agg(F.sum("line_item_unblended_cost").alias("unblended_cost"), F.sum("amortized_cost").alias("amortized_cost")))


def aws_cost_basis_report(lines: DataFrame, markup_percent: float = 10.0) -> DataFrame:
    """Monthly raw, markup and total cost per account for each of the four cost bases."""
    bases = F.array(
        F.struct(F.lit("unblended").alias("basis"), F.col("line_item_unblended_cost").alias("raw")),
        F.struct(F.lit("blended").alias("basis"), F.col("line_item_blended_cost").alias("raw")),
        F.struct(F.lit("savingsplan").alias("basis"), F.col("savings_plan_savings_plan_effective_cost").alias("raw")),
        F.struct(F.lit("amortized").alias("basis"), F.col("amortized_cost").alias("raw")))
    g = (lines.select(F.trunc("usage_date", "month").alias("month"), F.col("line_item_usage_account_id").alias("account"),
                      F.explode(bases).alias("b"))
         .groupBy("month", "account", F.col("b.basis").alias("basis")).agg(F.sum("b.raw").alias("raw_cost")))
    return g.select("month", "account", "basis", "raw_cost",
                    (F.col("raw_cost") * markup_percent / 100).alias("markup_cost"),
                    (F.col("raw_cost") * (1 + markup_percent / 100)).alias("total_cost"))


# ---------------------------------------------------------------- ranking, paging, ordering

def top_groups(totals: DataFrame, group: str, measure: str, k: int) -> DataFrame:
    """The ``k`` first groups by ``measure`` descending, ties by group ascending, with their rank.

    The limit runs as a distributed top-k (each partition keeps its best ``k``), so only
    ``k`` rows per partition are ever ranked together."""
    best = totals.orderBy(F.col(measure).desc(), F.col(group).asc()).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(F.col(measure).desc(), F.col(group).asc())))


def top_n_with_others(daily: DataFrame, group: str, measure: str, n: int) -> DataFrame:
    """Top-n groups on every date (zero-filled) plus one 'Others' row per date for the rest.

    The rest is named 'Other' when only one group is merged over the period."""
    totals = daily.groupBy(group).agg(F.sum(measure).alias("_total"))
    top = top_groups(totals, group, "_total", n).select(group, "rank")
    dates = daily.select("usage_date").distinct()
    spine = dates.crossJoin(F.broadcast(top))  # at most n rows on the right: the limit is the feature
    top_rows = (spine.join(daily, ["usage_date", group], "left")
                .select("usage_date", group, "rank", F.coalesce(F.col(measure), F.lit(0.0)).alias(measure)))
    rest = daily.join(F.broadcast(top.select(group)), group, "left_anti")
    merged = totals.agg((F.count(F.lit(1)) - F.lit(n)).alias("_m"))
    name = F.when(F.col("_m") > 1, F.lit("Others")).otherwise(F.lit("Other"))
    rest_rows = (rest.groupBy("usage_date").agg(F.sum(measure).alias(measure))
                 .crossJoin(F.broadcast(merged))
                 .select("usage_date", name.alias(group), F.lit(n + 1).alias("rank"), measure))
    return top_rows.unionByName(rest_rows).withColumn("rank", F.col("rank").cast("int"))


def paged_groups(lines: DataFrame, group: str, measure: str, offset: int, limit: int) -> DataFrame:
    """One page of groups ranked by period total, with the total number of groups."""
    totals = lines.groupBy(F.col(group).alias("account")).agg(F.sum(measure).alias(measure))
    ranked = top_groups(totals, "account", measure, offset + limit)
    count = totals.agg(F.count(F.lit(1)).alias("group_count"))
    return (ranked.filter(F.col("rank") > offset)
            .crossJoin(F.broadcast(count))
            .select("account", F.col("rank").cast("int").alias("rank"), measure, "group_count"))


def ordered_report(lines: DataFrame, start: str, end: str) -> DataFrame:
    """Daily cost per availability zone, positioned by date, cost descending, zone ignoring case
    (NULL last), then zone."""
    g = (in_period(lines, start, end).groupBy("usage_date", F.col("line_item_availability_zone").alias("zone"))
         .agg(F.sum("line_item_unblended_cost").alias("unblended_cost")))
    return global_position(g, "usage_date", [F.col("unblended_cost").desc(), F.lower("zone").asc_nulls_last(),
                                             F.col("zone").asc_nulls_last()])


def order_by_chosen_day(lines: DataFrame, start: str, end: str, day: str) -> DataFrame:
    """Every date's services with the rank the service had on the chosen day; services absent
    that day follow by period cost."""
    g = (in_period(lines, start, end).groupBy("usage_date", F.col("line_item_product_code").alias("service"))
         .agg(F.sum("line_item_unblended_cost").alias("unblended_cost")))
    per_service = g.groupBy("service").agg(
        F.sum(F.when(F.col("usage_date") == _d(day), F.col("unblended_cost"))).alias("_day_cost"),
        F.max(F.when(F.col("usage_date") == _d(day), 1).otherwise(0)).alias("_on_day"),
        F.sum("unblended_cost").alias("_period"))
    ranked = per_service.withColumn("day_rank", F.row_number().over(Window.orderBy(
        F.col("_on_day").desc(), F.col("_day_cost").desc(), F.col("_period").desc(), F.col("service").asc())))
    return g.join(ranked.select("service", F.col("day_rank").cast("int")), "service") \
        .select("usage_date", "service", "unblended_cost", "day_rank")


def period_over_period(lines: DataFrame, cur_start: str, cur_end: str, prev_start: str, prev_end: str) -> DataFrame:
    """Cost per service in the current period against the same days of the previous one."""
    svc = F.col("line_item_product_code").alias("service")
    cur = in_period(lines, cur_start, cur_end).groupBy(svc).agg(F.sum("line_item_unblended_cost").alias("current_cost"))
    prev = in_period(lines, prev_start, prev_end).groupBy(svc).agg(F.sum("line_item_unblended_cost").alias("previous_cost"))
    j = cur.join(prev, "service", "full").na.fill(0.0, ["current_cost", "previous_cost"])
    delta = F.col("current_cost") - F.col("previous_cost")
    pct = F.when(F.round(F.col("previous_cost"), 2) == 0, F.lit(None).cast("double")) \
        .otherwise(delta / F.col("previous_cost") * 100)
    return j.select("service", "current_cost", "previous_cost", delta.alias("delta"), pct.alias("percent"))


def dimension_values(values: dict[str, Column], frames: dict[str, DataFrame], search: str | None) -> DataFrame:
    """Sorted distinct values of report dimensions with a case-insensitive search.

    A dimension such as resource IDs can have very many values, so no task ranks one as a whole."""
    out = None
    for dim, col in values.items():
        v = frames[dim].select(F.lit(dim).alias("dimension"), col.alias("value"))
        v = v.filter(F.col("value").isNotNull() & (F.col("value") != ""))
        if search:
            v = v.filter(F.lower("value").contains(search.lower()))
        v = v.distinct()
        out = v if out is None else out.unionByName(v)
    placed = with_positions(out, [F.asc("dimension"), F.asc("value")], "place")
    first = placed.groupBy("dimension").agg(F.min("place").alias("first"))
    return placed.join(first, "dimension").select("dimension", "value", (F.col("place") - F.col("first") + 1).cast("int").alias("position"))


# ---------------------------------------------------------------- cluster reports

def classify_namespace(ns: Column) -> Column:
    return (F.when(ns.isin("Platform unallocated", "Worker unallocated", "GPU unallocated"), F.lit("unallocated"))
            .when(ns.isin("Storage unattributed", "Network unattributed"), F.lit("unattributed"))
            .when((ns == "openshift") | ns.startswith("openshift-") | ns.startswith("kube-"), F.lit("category_Platform"))
            .when(ns == "default", F.lit("default"))
            .otherwise(F.lit("project")))


def classify_projects(pods: DataFrame, storage: DataFrame) -> DataFrame:
    spark = pods.sparkSession
    synth = spark.createDataFrame([(n,) for n in SYNTHETIC_NAMESPACES], "namespace string")
    ns = (pods.select("namespace").unionByName(storage.select("namespace")).unionByName(synth)
          .filter(F.col("namespace").isNotNull()).distinct())
    return ns.select("namespace", classify_namespace(F.col("namespace")).alias("classification"))


def project_cost_report(pods: DataFrame, price_lists: DataFrame, start: str, end: str) -> DataFrame:
    """Daily rated cost per project with CPU usage and request, plus a '__total__' row per date."""
    p = pods.filter(F.col("usage_date").between(_d(start), _d(end)))
    q = usage_quantities(p)
    rated = (rate_usage(q, price_lists)
             .select("usage_date", "namespace", (F.col("cpu_cost") + F.col("memory_cost") + F.col("volume_cost")).alias("cost"),
                     F.lit(0.0).alias("cpu_usage_core_hours"), F.lit(0.0).alias("cpu_request_core_hours")))
    usage = q.select("usage_date", "namespace", F.lit(0.0).alias("cost"), "cpu_usage_core_hours", "cpu_request_core_hours")
    rows = rated.unionByName(usage).withColumn(
        "namespace", F.when(F.col("namespace").isNull() | (F.col("namespace") == ""), F.lit("No-project"))
        .otherwise(F.col("namespace")))
    by_ns = rows.groupBy("usage_date", "namespace").agg(
        F.sum("cost").alias("cost"), F.sum("cpu_usage_core_hours").alias("cpu_usage_core_hours"),
        F.sum("cpu_request_core_hours").alias("cpu_request_core_hours"))
    total = by_ns.groupBy("usage_date").agg(
        F.sum("cost").alias("cost"), F.sum("cpu_usage_core_hours").alias("cpu_usage_core_hours"),
        F.sum("cpu_request_core_hours").alias("cpu_request_core_hours")).withColumn("namespace", F.lit("__total__"))
    return by_ns.unionByName(total)


def usage_vs_capacity_delta(pods: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per cluster and day: CPU usage against request, difference and percentage."""
    clusters = source_clusters(manifests)
    g = (pods.join(clusters, "source", "left").groupBy("cluster_id", "usage_date")
         .agg((F.sum("pod_usage_cpu_core_seconds") / 3600).alias("usage_core_hours"),
              (F.sum("pod_request_cpu_core_seconds") / 3600).alias("request_core_hours")))
    return g.select("cluster_id", "usage_date", "usage_core_hours", "request_core_hours",
                    (F.col("usage_core_hours") - F.col("request_core_hours")).alias("delta_value"),
                    F.when(F.col("request_core_hours") == 0, F.lit(None).cast("double"))
                    .otherwise(F.col("usage_core_hours") / F.col("request_core_hours") * 100).alias("delta_percent"))


def capacity_report(pods: DataFrame, manifests: DataFrame) -> DataFrame:
    """Monthly CPU capacity per cluster: capacity once per node-day, node count, cores and
    unused capacity and request summed over node-days."""
    cap = node_capacity_daily(pods)
    use = (pods.groupBy("source", "usage_date", "node")
           .agg((F.sum("pod_usage_cpu_core_seconds") / 3600).alias("u"),
                (F.sum("pod_request_cpu_core_seconds") / 3600).alias("r")))
    nd = (cap.join(use, ["source", "usage_date", "node"]).join(source_clusters(manifests), "source", "left")
          .withColumn("month", F.trunc("usage_date", "month")))
    nd = nd.select("*",
                   F.greatest(F.col("node_cpu_core_hours") - F.greatest("u", "r"), F.lit(0.0)).alias("unused_cap"),
                   F.greatest(F.col("r") - F.col("u"), F.lit(0.0)).alias("unused_req"))
    node_cores = nd.groupBy("cluster_id", "month", "node").agg(F.max("node_cores").alias("_cores"))
    cores = node_cores.groupBy("cluster_id", "month").agg(F.sum("_cores").alias("cores"),
                                                          F.count(F.lit(1)).alias("node_count"))
    g = nd.groupBy("cluster_id", "month").agg(
        F.sum("node_cpu_core_hours").alias("capacity_core_hours"), F.sum("u").alias("usage_core_hours"),
        F.sum("r").alias("request_core_hours"), F.sum("unused_cap").alias("unused_capacity_core_hours"),
        F.sum("unused_req").alias("unused_request_core_hours"))
    denom = F.when(F.col("capacity_core_hours") <= 0, F.lit(1.0)).otherwise(F.col("capacity_core_hours"))
    return g.join(cores, ["cluster_id", "month"]).select(
        "cluster_id", "month", "node_count", "cores", "capacity_core_hours", "usage_core_hours", "request_core_hours",
        "unused_capacity_core_hours", "unused_request_core_hours",
        (F.col("unused_capacity_core_hours") / denom * 100).alias("unused_capacity_percent"),
        (F.col("unused_request_core_hours") / denom * 100).alias("unused_request_percent"))


def efficiency_score(pods: DataFrame, manifests: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Per project and month: CPU score round(usage ÷ request × 100) and the wasted share of its CPU cost."""
    q = usage_quantities(pods)
    cost = rate_usage(q, price_lists).groupBy("source", "usage_date", "namespace").agg(F.sum("cpu_cost").alias("cpu_cost"))
    use = q.groupBy("source", "usage_date", "namespace").agg(
        F.sum("cpu_usage_core_hours").alias("u"), F.sum("cpu_request_core_hours").alias("r"))
    j = (use.join(cost, ["source", "usage_date", "namespace"], "left").join(source_clusters(manifests), "source", "left")
         .groupBy("cluster_id", F.trunc("usage_date", "month").alias("month"), "namespace")
         .agg(F.sum("u").alias("usage_core_hours"), F.sum("r").alias("request_core_hours"),
              F.coalesce(F.sum("cpu_cost"), F.lit(0.0)).alias("cpu_cost")))
    ratio = F.col("usage_core_hours") / F.col("request_core_hours")
    no_req = F.coalesce(F.col("request_core_hours"), F.lit(0.0)) == 0
    return j.select("cluster_id", "month", "namespace", "usage_core_hours", "request_core_hours", "cpu_cost",
                    F.when(no_req, F.lit(0)).otherwise(F.round(ratio * 100).cast("int")).alias("score"),
                    F.when(no_req, F.lit(0.0)).otherwise(F.greatest(F.col("cpu_cost") * (1 - ratio), F.lit(0.0))).alias("wasted_cost"))


def gpu_report(gpu: DataFrame) -> DataFrame:
    """Monthly distinct GPUs, their memory and uptime by vendor, model, node and MIG profile."""
    g = gpu.select("*", F.trunc("usage_date", "month").alias("month"), G.vendor(F.col("gpu_vendor_name")).alias("vendor"),
                   G.model(F.col("gpu_model_name")).alias("model"))
    keys = ["month", "vendor", "model", "node", "mig_profile"]
    per_gpu = g.groupBy(*keys, "gpu_uuid").agg(F.max("gpu_memory_capacity_mib").alias("_mem"),
                                               F.sum("gpu_pod_uptime").alias("_up"))
    return (per_gpu.groupBy(*keys).agg(F.count(F.lit(1)).alias("gpu_count"), F.sum("_mem").alias("memory_mib"),
                                       (F.sum("_up") / 3600).alias("uptime_hours"))
            .select(*keys, "gpu_count", "memory_mib", "uptime_hours",
                    G.profile_slices(F.col("mig_profile")).alias("profile_compute"),
                    G.profile_memory_gb(F.col("mig_profile")).alias("profile_memory_gb")))


def gpu_rollup(gpu: DataFrame) -> DataFrame:
    """Daily GPU usage per namespace, node, GPU and MIG instance, without rates."""
    keys = ["source", "usage_date", "namespace", "node", "gpu_uuid", "mig_instance_id"]
    model = G.model(F.col("gpu_model_name"))
    mig = F.col("mig_profile").isNotNull() & G.max_slices(F.col("gpu_model_name")).isNotNull()
    g = gpu.groupBy(*keys).agg(
        F.max(G.vendor(F.col("gpu_vendor_name"))).alias("vendor"), F.max(model).alias("model"),
        F.max(F.when(mig, F.lit("MIG")).otherwise(F.lit("dedicated"))).alias("mode"),
        F.max("gpu_memory_capacity_mib").alias("_mem"), F.max("mig_profile").alias("_profile"),
        (F.sum("gpu_pod_uptime") / 3600).alias("uptime_hours"))
    mem = F.when(F.col("mode") == "MIG", G.profile_memory_gb(F.col("_profile")) * 1024 * 0.001048576) \
        .otherwise(F.col("_mem") * 0.001048576)
    return g.select(*keys, "vendor", "model", "mode", mem.cast("double").alias("memory_gb"),
                    G.profile_slices(F.col("_profile")).alias("slices"), "uptime_hours")


def nest_report(daily: DataFrame, group: str, measure: str, units: str, start: str, end: str) -> DataFrame:
    """Date -> groups -> ``{value, units}``, with every date of the range present (empty dates
    have an empty group list). The date spine is generated by Spark, one row per day."""
    spine = (daily.sparkSession.range(1)
             .select(F.explode(F.sequence(_d(start), _d(end), F.expr("interval 1 day"))).alias("usage_date")))
    groups = (daily.groupBy("usage_date", group).agg(F.sum(measure).alias("_v"))
              .groupBy("usage_date")
              .agg(F.array_sort(F.collect_list(F.struct(F.col(group).alias("group"),
                                                         F.struct(F.col("_v").alias("value"), F.lit(units).alias("units")).alias(measure))))
                   .alias("groups")))
    return (spine.join(groups, "usage_date", "left")
            .select(F.col("usage_date").alias("date"),
                    F.coalesce("groups", F.array().cast(groups.schema["groups"].dataType)).alias("groups")))


def export_flat_csv(df: DataFrame, path: str) -> None:
    """Write a flat report as CSV with a header (one folder of part files)."""
    df.write.mode("overwrite").option("header", True).csv(path)


# ---------------------------------------------------------------- jobs

def _lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return aws_lines(t.aws_bill, t.manifests)


def filtered_cost_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return filtered_cost_report(_lines(spark, root), t.org_units, "2026-11-01", "2026-11-30",
                                services=["ec2", "rds"], accounts=["12"], exclude_zones=["US-EAST-1C"])


def tag_filtered_report_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_filtered_report(_lines(spark, root), include={"app": ["web", "api"], "team": ["*"]},
                               exclude={"environment": ["dev"]})


def restricted_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    org = t.org_units
    first_two = (org.filter(F.col("account_id").isNotNull()).select("account_id").distinct()
                 .withColumn("_rn", F.row_number().over(Window.orderBy("account_id"))).filter("_rn <= 2"))
    finance = (org.filter((F.col("level") == 1) & (F.col("org_unit_name") == "Finance") & F.col("account_id").isNull())
               .select("org_unit_id").distinct())
    # The granting unit is resolved as data: join its ID into the path test.
    lines = account_unit_on_day(_lines(spark, root), org)
    fin = F.broadcast(finance.withColumnRenamed("org_unit_id", "_fin"))
    by_unit = lines.join(fin, F.array_contains(F.split(F.coalesce(F.col("org_unit_path"), F.lit("")), "&"), F.col("_fin")),
                         "left_semi")
    direct = lines.join(first_two.select(F.col("account_id").alias("line_item_usage_account_id")),
                        "line_item_usage_account_id", "left_semi")
    kept = by_unit.unionByName(direct).dropDuplicates(["identity_line_item_id"])
    return (kept.groupBy(F.trunc("usage_date", "month").alias("month"), F.col("line_item_usage_account_id").alias("account"))
            .agg(F.sum("line_item_unblended_cost").alias("unblended_cost")))


def tag_grouped_report_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_grouped_report(_lines(spark, root), "environment")


def aws_cost_basis_report_job(spark: SparkSession, root: str) -> DataFrame:
    return aws_cost_basis_report(_lines(spark, root))


def top_services_with_others_job(spark: SparkSession, root: str) -> DataFrame:
    daily = (in_period(_lines(spark, root), "2026-12-01", "2026-12-20")
             .groupBy("usage_date", F.col("line_item_product_code").alias("service"))
             .agg(F.sum("line_item_unblended_cost").alias("unblended_cost")))
    return top_n_with_others(daily, "service", "unblended_cost", 2).select("usage_date", "service", "rank", "unblended_cost")


def paged_groups_job(spark: SparkSession, root: str) -> DataFrame:
    lines = in_period(_lines(spark, root), "2026-11-01", "2026-11-30")
    return paged_groups(lines.withColumnRenamed("line_item_unblended_cost", "unblended_cost"),
                        "line_item_usage_account_id", "unblended_cost", 3, 5)


def ordered_report_job(spark: SparkSession, root: str) -> DataFrame:
    return ordered_report(_lines(spark, root), "2026-12-01", "2026-12-20")


def order_by_chosen_day_job(spark: SparkSession, root: str) -> DataFrame:
    return order_by_chosen_day(_lines(spark, root), "2026-11-01", "2026-11-30", "2026-11-15")


def period_over_period_job(spark: SparkSession, root: str, as_of: str = "2026-12-20") -> DataFrame:
    d = date.fromisoformat(as_of)
    cur_start = d.replace(day=1)
    prev_end = (cur_start - timedelta(days=1))
    prev_start = prev_end.replace(day=1)
    prev_same = prev_start.replace(day=min(d.day, prev_end.day))
    return period_over_period(_lines(spark, root), cur_start.isoformat(), d.isoformat(),
                              prev_start.isoformat(), prev_same.isoformat())


def dimension_values_job(spark: SparkSession, root: str, search: str = "a") -> DataFrame:
    t = Tables(spark, root)
    frames = {"project": t.pod_usage, "node": t.pod_usage, "region": t.aws_bill, "account": t.aws_bill}
    cols = {"project": F.col("namespace"), "node": F.col("node"), "region": F.col("product_region"),
            "account": F.col("line_item_usage_account_id")}
    return dimension_values(cols, frames, search)


def classify_projects_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return classify_projects(t.pod_usage, t.storage_usage)


def project_cost_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return project_cost_report(clean_pods(t.pod_usage, t.manifests), t.price_lists, "2026-12-01", "2026-12-20")


def usage_vs_capacity_delta_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return usage_vs_capacity_delta(clean_pods(t.pod_usage, t.manifests), t.manifests)


def capacity_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return capacity_report(clean_pods(t.pod_usage, t.manifests), t.manifests)


def efficiency_score_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return efficiency_score(clean_pods(t.pod_usage, t.manifests), t.manifests, t.price_lists)


def gpu_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gpu_report(clean_report(t.gpu_usage, t.manifests, "gpu_usage"))


def gpu_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gpu_rollup(clean_report(t.gpu_usage, t.manifests, "gpu_usage"))


def aws_org_unit_costs_job(spark: SparkSession, root: str) -> DataFrame:
    return aws_org_unit_costs(_lines(spark, root), Tables(spark, root).org_units)


def org_unit_report_job(spark: SparkSession, root: str) -> DataFrame:
    return org_unit_report(_lines(spark, root), Tables(spark, root).org_units)


def org_tree_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return org_tree_listing(Tables(spark, root).org_units, "2026-11-01", "2026-11-30")


def nested_report_export_job(spark: SparkSession, root: str) -> DataFrame:
    daily = (in_period(_lines(spark, root), "2026-12-01", "2026-12-31")
             .groupBy("usage_date", F.col("line_item_product_code").alias("service"))
             .agg(F.sum("line_item_unblended_cost").alias("cost")))
    return nest_report(daily, "service", "cost", "USD", "2026-12-01", "2026-12-31")


# ---------------------------------------------------------------- reference SQL (DuckDB, views named after the raw tables)

PAGED_GROUPS_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
t AS (SELECT line_item_usage_account_id AS account, sum(line_item_unblended_cost) AS unblended_cost
      FROM l WHERE usage_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY unblended_cost DESC, account) AS rank, count(*) OVER () AS group_count FROM t)
SELECT account, CAST(rank AS INTEGER) AS rank, unblended_cost, group_count FROM r WHERE rank > 3 AND rank <= 8
"""

PERIOD_OVER_PERIOD_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
c AS (SELECT line_item_product_code AS service, sum(line_item_unblended_cost) AS current_cost FROM l
      WHERE usage_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-20' GROUP BY 1),
p AS (SELECT line_item_product_code AS service, sum(line_item_unblended_cost) AS previous_cost FROM l
      WHERE usage_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-20' GROUP BY 1),
j AS (SELECT coalesce(c.service, p.service) AS service, coalesce(current_cost, 0) AS current_cost,
             coalesce(previous_cost, 0) AS previous_cost FROM c FULL JOIN p ON c.service IS NOT DISTINCT FROM p.service)
SELECT service, current_cost, previous_cost, current_cost - previous_cost AS delta,
       CASE WHEN round(previous_cost, 2) = 0 THEN NULL ELSE (current_cost - previous_cost) / previous_cost * 100 END AS percent
FROM j
"""

TAG_GROUPED_REPORT_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL})
SELECT date_trunc('month', usage_date)::DATE AS month,
       CASE WHEN resource_tags_user_environment IS NULL OR resource_tags_user_environment = '' THEN 'No-environment'
            ELSE resource_tags_user_environment END AS tag_value,
       sum(line_item_unblended_cost) AS unblended_cost, sum(amortized_cost) AS amortized_cost
FROM l GROUP BY 1, 2
"""

AWS_COST_BASIS_REPORT_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
b AS (SELECT date_trunc('month', usage_date)::DATE AS month, line_item_usage_account_id AS account, 'unblended' AS basis, line_item_unblended_cost AS raw FROM l
      UNION ALL SELECT date_trunc('month', usage_date)::DATE, line_item_usage_account_id, 'blended', line_item_blended_cost FROM l
      UNION ALL SELECT date_trunc('month', usage_date)::DATE, line_item_usage_account_id, 'savingsplan', savings_plan_savings_plan_effective_cost FROM l
      UNION ALL SELECT date_trunc('month', usage_date)::DATE, line_item_usage_account_id, 'amortized', amortized_cost FROM l)
SELECT month, account, basis, sum(raw) AS raw_cost, sum(raw) * 0.1 AS markup_cost, sum(raw) * 1.1 AS total_cost
FROM b GROUP BY 1, 2, 3
"""

ORDERED_REPORT_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
g AS (SELECT usage_date, line_item_availability_zone AS zone, sum(line_item_unblended_cost) AS unblended_cost
      FROM l WHERE usage_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-20' GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (ORDER BY usage_date, unblended_cost DESC, lower(zone) ASC NULLS LAST, zone ASC NULLS LAST) AS INTEGER) AS position
FROM g
"""

AWS_ORG_UNIT_COSTS_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
d AS (SELECT usage_date, line_item_usage_account_id AS account_id, sum(line_item_unblended_cost) AS unblended_cost FROM l GROUP BY 1, 2),
o AS (SELECT d.usage_date, d.account_id, u.account_alias, u.org_unit_id, u.org_unit_path,
             row_number() OVER (PARTITION BY d.usage_date, d.account_id ORDER BY u.created_timestamp DESC) AS rn
      FROM d JOIN org_units u ON u.account_id = d.account_id AND u.created_timestamp <= d.usage_date
           AND (u.deleted_timestamp IS NULL OR u.deleted_timestamp > d.usage_date))
SELECT d.usage_date, d.account_id, o.account_alias, o.org_unit_id, o.org_unit_path, d.unblended_cost
FROM d LEFT JOIN (SELECT * FROM o WHERE rn = 1) o USING (usage_date, account_id)
"""

DIMENSION_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT 'project' AS dimension, namespace AS value FROM pod_usage
  UNION SELECT DISTINCT 'node', node FROM pod_usage
  UNION SELECT DISTINCT 'region', product_region FROM aws_bill
  UNION SELECT DISTINCT 'account', line_item_usage_account_id FROM aws_bill)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM v WHERE value IS NOT NULL AND value <> '' AND contains(lower(value), 'a')
"""

CLASSIFY_PROJECTS_SQL = """
WITH n AS (SELECT namespace FROM pod_usage UNION SELECT namespace FROM storage_usage
           UNION SELECT unnest(['Platform unallocated','Worker unallocated','GPU unallocated','Storage unattributed','Network unattributed']))
SELECT namespace,
  CASE WHEN namespace IN ('Platform unallocated','Worker unallocated','GPU unallocated') THEN 'unallocated'
       WHEN namespace IN ('Storage unattributed','Network unattributed') THEN 'unattributed'
       WHEN namespace = 'openshift' OR namespace LIKE 'openshift-%' OR namespace LIKE 'kube-%' THEN 'category_Platform'
       WHEN namespace = 'default' THEN 'default' ELSE 'project' END AS classification
FROM n WHERE namespace IS NOT NULL
"""

USAGE_VS_CAPACITY_DELTA_SQL = f"""
WITH p AS ({KEPT_PODS_SQL}),
c AS (SELECT source, max(cluster_id) AS cluster_id FROM manifests WHERE cluster_id IS NOT NULL GROUP BY source),
g AS (SELECT c.cluster_id, usage_date, sum(pod_usage_cpu_core_seconds) / 3600 AS usage_core_hours,
             sum(pod_request_cpu_core_seconds) / 3600 AS request_core_hours
      FROM p LEFT JOIN c USING (source) GROUP BY 1, 2)
SELECT *, usage_core_hours - request_core_hours AS delta_value,
       CASE WHEN request_core_hours = 0 THEN NULL ELSE usage_core_hours / request_core_hours * 100 END AS delta_percent
FROM g
"""

CAPACITY_REPORT_SQL = f"""
WITH p AS ({KEPT_PODS_SQL}),
c AS (SELECT source, max(cluster_id) AS cluster_id FROM manifests WHERE cluster_id IS NOT NULL GROUP BY source),
nh AS (SELECT source, usage_date, node, interval_start, max(node_capacity_cpu_core_seconds) AS cap_s,
              max(node_capacity_cpu_cores) AS cores FROM p GROUP BY ALL),
nd AS (SELECT source, usage_date, node, sum(cap_s) / 3600 AS capacity, max(cores) AS cores FROM nh GROUP BY ALL),
u AS (SELECT source, usage_date, node, sum(pod_usage_cpu_core_seconds) / 3600 AS u,
             sum(pod_request_cpu_core_seconds) / 3600 AS r FROM p GROUP BY ALL),
j AS (SELECT c.cluster_id, date_trunc('month', nd.usage_date)::DATE AS month, nd.node, nd.capacity, nd.cores, u.u, u.r,
             greatest(nd.capacity - greatest(u.u, u.r), 0) AS unused_cap, greatest(u.r - u.u, 0) AS unused_req
      FROM nd JOIN u USING (source, usage_date, node) LEFT JOIN c USING (source)),
k AS (SELECT cluster_id, month, node, max(cores) AS cores FROM j GROUP BY ALL),
kc AS (SELECT cluster_id, month, count(*) AS node_count, sum(cores) AS cores FROM k GROUP BY ALL),
g AS (SELECT cluster_id, month, sum(capacity) AS capacity_core_hours, sum(u) AS usage_core_hours, sum(r) AS request_core_hours,
             sum(unused_cap) AS unused_capacity_core_hours, sum(unused_req) AS unused_request_core_hours FROM j GROUP BY ALL)
SELECT g.cluster_id, g.month, kc.node_count, kc.cores, capacity_core_hours, usage_core_hours, request_core_hours,
       unused_capacity_core_hours, unused_request_core_hours,
       unused_capacity_core_hours / (CASE WHEN capacity_core_hours <= 0 THEN 1 ELSE capacity_core_hours END) * 100 AS unused_capacity_percent,
       unused_request_core_hours / (CASE WHEN capacity_core_hours <= 0 THEN 1 ELSE capacity_core_hours END) * 100 AS unused_request_percent
FROM g JOIN kc USING (cluster_id, month)
"""

TOP_SERVICES_WITH_OTHERS_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
d AS (SELECT usage_date, line_item_product_code AS service, sum(line_item_unblended_cost) AS c FROM l
      WHERE usage_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-20' GROUP BY 1, 2),
r AS (SELECT service, row_number() OVER (ORDER BY sum(c) DESC, service) AS rank FROM d GROUP BY service),
dates AS (SELECT DISTINCT usage_date FROM d),
top AS (SELECT dates.usage_date, r.service, r.rank, coalesce(d.c, 0) AS unblended_cost
        FROM dates CROSS JOIN r LEFT JOIN d ON d.usage_date = dates.usage_date AND d.service = r.service WHERE r.rank <= 2),
m AS (SELECT count(*) AS merged FROM r WHERE rank > 2),
rest AS (SELECT d.usage_date, CASE WHEN (SELECT merged FROM m) > 1 THEN 'Others' ELSE 'Other' END AS service, 3 AS rank,
                sum(d.c) AS unblended_cost
         FROM d JOIN r USING (service) WHERE r.rank > 2 GROUP BY 1)
SELECT usage_date, service, CAST(rank AS INTEGER) AS rank, unblended_cost FROM top
UNION ALL SELECT usage_date, service, CAST(rank AS INTEGER), unblended_cost FROM rest
"""

ORDER_BY_CHOSEN_DAY_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
d AS (SELECT usage_date, line_item_product_code AS service, sum(line_item_unblended_cost) AS unblended_cost FROM l
      WHERE usage_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30' GROUP BY 1, 2),
s AS (SELECT service, sum(unblended_cost) FILTER (WHERE usage_date = DATE '2026-11-15') AS day_cost,
             count(*) FILTER (WHERE usage_date = DATE '2026-11-15') > 0 AS on_day, sum(unblended_cost) AS period FROM d GROUP BY 1),
r AS (SELECT service, row_number() OVER (ORDER BY on_day DESC, day_cost DESC, period DESC, service) AS day_rank FROM s)
SELECT usage_date, service, unblended_cost, CAST(day_rank AS INTEGER) AS day_rank FROM d JOIN r USING (service)
"""

FILTERED_COST_REPORT_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
a AS (SELECT account_id, list(account_alias) AS aliases FROM org_units WHERE account_id IS NOT NULL AND account_alias IS NOT NULL GROUP BY 1)
SELECT usage_date, line_item_usage_account_id AS account, line_item_product_code AS service,
       sum(line_item_unblended_cost) AS unblended_cost
FROM l LEFT JOIN a ON a.account_id = l.line_item_usage_account_id
WHERE usage_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
  AND (contains(lower(line_item_product_code), 'ec2') OR contains(lower(line_item_product_code), 'rds'))
  AND (contains(lower(line_item_usage_account_id), '12')
       OR coalesce(len(list_filter(aliases, lambda x: contains(lower(x), '12'))) > 0, false))
  AND NOT coalesce(contains(lower(line_item_availability_zone), 'us-east-1c'), false)
GROUP BY 1, 2, 3
"""

TAG_FILTERED_REPORT_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL})
SELECT date_trunc('month', usage_date)::DATE AS month, line_item_usage_account_id AS account,
       sum(line_item_unblended_cost) AS unblended_cost, count(*) AS lines
FROM l
WHERE (coalesce(contains(lower(nullif(resource_tags_user_app, '')), 'web'), false)
       OR coalesce(contains(lower(nullif(resource_tags_user_app, '')), 'api'), false)
       OR coalesce(resource_tags_user_team, '') <> '')
  AND NOT coalesce(contains(lower(nullif(resource_tags_user_environment, '')), 'dev'), false)
GROUP BY 1, 2
"""

RESTRICTED_REPORT_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
first_two AS (SELECT account_id FROM (SELECT DISTINCT account_id FROM org_units WHERE account_id IS NOT NULL) ORDER BY account_id LIMIT 2),
fin AS (SELECT DISTINCT org_unit_id FROM org_units WHERE level = 1 AND org_unit_name = 'Finance' AND account_id IS NULL),
alive AS (SELECT DISTINCT l.identity_line_item_id
          FROM l JOIN org_units u ON u.account_id = l.line_item_usage_account_id AND u.created_timestamp <= l.usage_date
                 AND (u.deleted_timestamp IS NULL OR u.deleted_timestamp > l.usage_date)
          JOIN fin ON list_contains(string_split(u.org_unit_path, '&'), fin.org_unit_id))
SELECT date_trunc('month', usage_date)::DATE AS month, line_item_usage_account_id AS account, sum(line_item_unblended_cost) AS unblended_cost
FROM l
WHERE line_item_usage_account_id IN (SELECT account_id FROM first_two)
   OR identity_line_item_id IN (SELECT identity_line_item_id FROM alive)
GROUP BY 1, 2
"""

ORG_UNIT_REPORT_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
p AS (SELECT l.usage_date, l.line_item_usage_account_id AS account_id, l.line_item_unblended_cost AS cost, u.org_unit_path,
             row_number() OVER (PARTITION BY l.identity_line_item_id ORDER BY u.created_timestamp DESC) AS rn
      FROM l JOIN org_units u ON u.account_id = l.line_item_usage_account_id AND u.created_timestamp <= l.usage_date
             AND (u.deleted_timestamp IS NULL OR u.deleted_timestamp > l.usage_date)),
root AS (SELECT DISTINCT org_unit_path AS root_path FROM org_units WHERE level = 0),
x AS (SELECT p.*, root_path FROM p, root WHERE rn = 1 AND (org_unit_path = root_path OR starts_with(org_unit_path, root_path || '&')))
SELECT date_trunc('month', usage_date)::DATE AS month,
       CASE WHEN org_unit_path = root_path THEN account_id
            ELSE string_split(org_unit_path, '&')[len(string_split(root_path, '&')) + 1] END AS member,
       CASE WHEN org_unit_path = root_path THEN 'account' ELSE 'org_unit' END AS kind,
       sum(cost) AS unblended_cost
FROM x GROUP BY 1, 2, 3
"""

ORG_TREE_LISTING_SQL = """
WITH a AS (SELECT * FROM org_units WHERE created_timestamp <= DATE '2026-11-30'
             AND (deleted_timestamp IS NULL OR deleted_timestamp > DATE '2026-11-01')),
u AS (SELECT * FROM a WHERE account_id IS NULL),
v AS (SELECT org_unit_id, org_unit_name, org_unit_path, level FROM (
        SELECT *, row_number() OVER (PARTITION BY org_unit_id
                                     ORDER BY created_timestamp DESC, org_unit_path DESC, org_unit_name DESC) AS rn FROM u)
      WHERE rn = 1),
s AS (SELECT p.org_unit_id, list_sort(list(DISTINCT c.org_unit_id)) AS sub_units
      FROM v p JOIN u c ON starts_with(c.org_unit_path, p.org_unit_path || '&')
                    AND NOT contains(substr(c.org_unit_path, length(p.org_unit_path) + 2), '&') GROUP BY 1),
ac AS (SELECT org_unit_id, list_sort(list(DISTINCT account_id)) AS accounts,
              list_sort(coalesce(list(DISTINCT account_alias) FILTER (WHERE account_alias IS NOT NULL), [])) AS aliases
       FROM a WHERE account_id IS NOT NULL GROUP BY 1)
SELECT v.org_unit_id, org_unit_name, org_unit_path, level, coalesce(sub_units, []) AS sub_units,
       coalesce(accounts, []) AS accounts, coalesce(aliases, []) AS aliases
FROM v LEFT JOIN s USING (org_unit_id) LEFT JOIN ac USING (org_unit_id)
"""

# GPU rows of the kept delivery per source-day, without copies.
KEPT_GPU_SQL = f"""
SELECT DISTINCT ON (g.source, g.manifest_id, g.interval_start, g.namespace, g.pod) g.*,
       CAST(substr(g.interval_start, 1, 10) AS DATE) AS usage_date
FROM gpu_usage g JOIN ({kept_delivery_sql('gpu_usage')}) k ON k.kept AND k.source = g.source AND k.manifest_id = g.manifest_id
 AND k.usage_date = CAST(substr(g.interval_start, 1, 10) AS DATE)
"""

GPU_ROLLUP_SQL = f"""
WITH g AS ({KEPT_GPU_SQL})
SELECT source, usage_date, namespace, node, gpu_uuid, mig_instance_id,
       max(CASE WHEN gpu_vendor_name IN ('nvidia_com_gpu', 'nvidia.com/gpu') THEN 'nvidia' ELSE lower(gpu_vendor_name) END) AS vendor,
       max(replace(replace(gpu_model_name, '-', ' '), '_', ' ')) AS model,
       max(CASE WHEN mig_profile IS NOT NULL AND (contains(gpu_model_name, 'A100') OR contains(gpu_model_name, 'H100')
                     OR contains(gpu_model_name, 'A30')) THEN 'MIG' ELSE 'dedicated' END) AS mode,
       CASE WHEN max(CASE WHEN mig_profile IS NOT NULL AND (contains(gpu_model_name, 'A100') OR contains(gpu_model_name, 'H100')
                     OR contains(gpu_model_name, 'A30')) THEN 'MIG' ELSE 'dedicated' END) = 'MIG'
            THEN TRY_CAST(regexp_extract(max(mig_profile), '(\\d+)gb', 1) AS INTEGER) * 1024 * 0.001048576
            ELSE max(gpu_memory_capacity_mib) * 0.001048576 END AS memory_gb,
       TRY_CAST(regexp_extract(max(mig_profile), '(\\d+)g\\.', 1) AS INTEGER) AS slices,
       sum(gpu_pod_uptime) / 3600 AS uptime_hours
FROM g GROUP BY source, usage_date, namespace, node, gpu_uuid, mig_instance_id
"""

GPU_REPORT_SQL = f"""
WITH g AS ({KEPT_GPU_SQL}),
x AS (SELECT date_trunc('month', usage_date)::DATE AS month,
             CASE WHEN gpu_vendor_name IN ('nvidia_com_gpu', 'nvidia.com/gpu') THEN 'nvidia' ELSE lower(gpu_vendor_name) END AS vendor,
             replace(replace(gpu_model_name, '-', ' '), '_', ' ') AS model, node, mig_profile, gpu_uuid,
             gpu_memory_capacity_mib, gpu_pod_uptime FROM g),
pg AS (SELECT month, vendor, model, node, mig_profile, gpu_uuid, max(gpu_memory_capacity_mib) AS mem, sum(gpu_pod_uptime) AS up
       FROM x GROUP BY ALL)
SELECT month, vendor, model, node, mig_profile, count(*) AS gpu_count, sum(mem) AS memory_mib, sum(up) / 3600 AS uptime_hours,
       TRY_CAST(regexp_extract(mig_profile, '(\\d+)g\\.', 1) AS INTEGER) AS profile_compute,
       TRY_CAST(regexp_extract(mig_profile, '(\\d+)gb', 1) AS INTEGER) AS profile_memory_gb
FROM pg GROUP BY month, vendor, model, node, mig_profile
"""

EFFICIENCY_SCORE_SQL = f"""
WITH {POD_NODE_LEDGER_SQL.format(kept=KEPT_PODS_SQL)},
{PRICE_LIST_CHOICE_SQL},
cost AS (SELECT led.source, led.usage_date, led.namespace, sum(cu * cpu_u + cr * cpu_r + ce * cpu_e) AS cpu_cost
         FROM led JOIN ch ON ch.source = led.source AND ch.month = date_trunc('month', led.usage_date)::DATE
                  JOIN rt USING (price_list_id) GROUP BY ALL),
q AS (SELECT source, usage_date, namespace, sum(cu) AS u, sum(cr) AS r FROM led GROUP BY ALL),
c AS (SELECT source, max(cluster_id) AS cluster_id FROM manifests WHERE cluster_id IS NOT NULL GROUP BY 1),
g AS (SELECT c.cluster_id, date_trunc('month', q.usage_date)::DATE AS month, q.namespace, sum(u) AS usage_core_hours,
             sum(r) AS request_core_hours, coalesce(sum(cost.cpu_cost), 0) AS cpu_cost
      FROM q LEFT JOIN cost USING (source, usage_date, namespace) LEFT JOIN c USING (source) GROUP BY ALL)
SELECT cluster_id, month, namespace, usage_core_hours, request_core_hours, cpu_cost,
       CASE WHEN coalesce(request_core_hours, 0) = 0 THEN 0
            ELSE CAST(round(usage_core_hours / request_core_hours * 100) AS INTEGER) END AS score,
       CASE WHEN coalesce(request_core_hours, 0) = 0 THEN 0
            ELSE greatest(cpu_cost * (1 - usage_core_hours / request_core_hours), 0) END AS wasted_cost
FROM g
"""

PROJECT_COST_REPORT_SQL = f"""
WITH {POD_NODE_LEDGER_SQL.format(kept=KEPT_PODS_SQL)},
{PRICE_LIST_CHOICE_SQL},
m AS (SELECT * FROM led WHERE usage_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-20'),
rated AS (SELECT m.usage_date, m.namespace,
                 cu * cpu_u + cr * cpu_r + ce * cpu_e + mu * mem_u + mr * mem_r + me * mem_e AS cost
          FROM m JOIN ch ON ch.source = m.source AND ch.month = date_trunc('month', m.usage_date)::DATE JOIN rt USING (price_list_id)),
u AS (SELECT usage_date, namespace, cost, 0.0 AS cu, 0.0 AS cr FROM rated
      UNION ALL SELECT usage_date, namespace, 0.0, cu, cr FROM m),
n AS (SELECT usage_date, CASE WHEN namespace IS NULL OR namespace = '' THEN 'No-project' ELSE namespace END AS namespace,
             sum(cost) AS cost, sum(cu) AS cpu_usage_core_hours, sum(cr) AS cpu_request_core_hours FROM u GROUP BY ALL)
SELECT * FROM n
UNION ALL SELECT usage_date, '__total__', sum(cost), sum(cpu_usage_core_hours), sum(cpu_request_core_hours) FROM n GROUP BY 1
"""
