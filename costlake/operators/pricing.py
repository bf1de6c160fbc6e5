"""Cost-model price lists: which list applies, and its rates as rows.

Price lists are configuration: one row per list, a handful per cluster, so their size
does not grow with usage. Joins with them carry no broadcast hint: Spark broadcasts them
from their planned size and falls back to a sort-merge join if a table ever outgrows
the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The rate metrics a cost model can price.
METRICS = [
    "cpu_core_usage_per_hour", "cpu_core_request_per_hour", "cpu_core_effective_usage_per_hour",
    "memory_gb_usage_per_hour", "memory_gb_request_per_hour", "memory_gb_effective_usage_per_hour",
    "storage_gb_usage_per_month", "storage_gb_request_per_month",
    "node_cost_per_month", "node_core_cost_per_month", "node_core_cost_per_hour",
    "cluster_cost_per_month", "cluster_cost_per_hour", "cluster_core_cost_per_hour",
    "pvc_cost_per_month", "vm_cost_per_month", "vm_cost_per_hour",
    "vm_core_cost_per_month", "vm_core_cost_per_hour", "gpu_cost_per_month", "project_per_month",
]
COST_TYPES = ["Infrastructure", "Supplementary"]


def list_sources(price_lists: DataFrame) -> DataFrame:
    """One row per (price list, source it applies to)."""
    return price_lists.select(
        "price_list_id", "cost_model_id", "currency", "distribution", "priority", "updated_timestamp",
        "effective_start_date", "effective_end_date", F.col("markup.value").alias("markup_percent"),
        F.explode("source_uuids").alias("source"))


def effective_price_list(source_months: DataFrame, price_lists: DataFrame) -> DataFrame:
    """The price list of each (source, month): valid on the month start (both ends
    inclusive), lowest priority number, then latest update, then highest id.
    Disabled lists still apply. A source-month without one keeps NULL list columns.
    """
    lists = list_sources(price_lists)
    j = source_months.alias("sm").join(
        lists.alias("pl"),
        (F.col("sm.source") == F.col("pl.source"))
        & (F.col("pl.effective_start_date") <= F.col("sm.month"))
        & (F.col("pl.effective_end_date") >= F.col("sm.month")),
        "left",
    )
    w = Window.partitionBy("sm.source", "sm.month").orderBy(
        F.col("pl.priority").asc_nulls_last(), F.col("pl.updated_timestamp").desc_nulls_last(),
        F.col("pl.price_list_id").desc_nulls_last())
    return (j.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("sm.source", "sm.month", "pl.price_list_id", "pl.cost_model_id", "pl.currency",
                    "pl.distribution", "pl.markup_percent"))


def flatten_rate_cards(price_lists: DataFrame) -> DataFrame:
    """Nested rate cards -> one row per (price_list_id, metric, cost_type, tag_key, tag_value).

    Tiered rates charge their first tier only. Tag rates give one row per value with
    its ``default`` flag. Repeated entries of one list add their rates.
    """
    r = price_lists.select("price_list_id", "currency", F.explode("rates").alias("r"))
    tiered = r.filter(F.size("r.tiered_rates") > 0).select(
        "price_list_id", F.col("r.metric.name").alias("metric"), F.col("r.cost_type").alias("cost_type"),
        F.lit(None).cast("string").alias("tag_key"), F.lit(None).cast("string").alias("tag_value"),
        F.col("r.tiered_rates")[0]["value"].alias("rate"), F.lit(None).cast("boolean").alias("is_default"),
        "currency")
    tagged = r.filter(F.col("r.tag_rates").isNotNull()).select(
        "price_list_id", F.col("r.metric.name").alias("metric"), F.col("r.cost_type").alias("cost_type"),
        F.col("r.tag_rates.tag_key").alias("tag_key"),
        F.explode("r.tag_rates.tag_values").alias("tv"), "currency").select(
        "price_list_id", "metric", "cost_type", "tag_key", F.col("tv.tag_value").alias("tag_value"),
        F.col("tv.value").alias("rate"), F.col("tv.default").alias("is_default"), "currency")
    keys = ["price_list_id", "metric", "cost_type", "tag_key", "tag_value"]
    return (tiered.unionByName(tagged).groupBy(*keys)
            .agg(F.sum("rate").alias("rate"), F.bool_or("is_default").alias("is_default"),
                 F.first("currency").alias("currency")))


def tiered_rates(price_lists: DataFrame) -> DataFrame:
    """Flat (non-tag) rates pivoted: one row per (price_list_id, cost_type), one column per metric."""
    flat = flatten_rate_cards(price_lists).filter(F.col("tag_key").isNull())
    return (flat.groupBy("price_list_id", "cost_type").pivot("metric", METRICS).agg(F.sum("rate"))
            .na.fill(0.0, METRICS))


def tag_rates(price_lists: DataFrame) -> DataFrame:
    """Tag rates: (price_list_id, metric, cost_type, tag_key, tag_value, rate, is_default)."""
    return flatten_rate_cards(price_lists).filter(F.col("tag_key").isNotNull())


def infrastructure_wins(rates: DataFrame, metrics: list[str]) -> DataFrame:
    """For monthly metrics priced under both cost types, keep only the Infrastructure rate."""
    w = Window.partitionBy("price_list_id")
    out = rates
    for m in metrics:
        has_infra = F.max(F.when((F.col("cost_type") == "Infrastructure") & (F.col(m) != 0), 1).otherwise(0)).over(w)
        out = out.withColumn(m, F.when((F.col("cost_type") == "Supplementary") & (has_infra == 1), F.lit(0.0))
                             .otherwise(F.col(m)))
    return out
