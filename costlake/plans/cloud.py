"""Cloud bills: normalised line items, daily summaries and rollups for AWS, Azure and GCP."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions.cloud import (
    SAVINGS_PLAN_AMORTISED_TYPES, SAVINGS_PLAN_AMORTISED_TYPES_SUMMARY, aws_amortized_cost, aws_service,
    aws_usage_amount, azure_instance_type, azure_quantity_unit, gcp_first_credit, gcp_instance_type, nonempty,
)
from costlake.functions.labels import aws_cost_category, aws_tags, azure_tags, kv_array_to_map
from costlake.functions.times import azure_date, utc_date
from costlake.operators.deliveries import distinct_azure, distinct_gcp, latest_aws_lines
from costlake.sources.tables import Tables

DEFAULT_MARKUP_PERCENT = 10.0


# ---------------------------------------------------------------- normalised lines

def aws_lines(aws: DataFrame, manifests: DataFrame) -> DataFrame:
    """AWS lines once per identity_line_item_id (latest delivery), with usage_date, tags and
    cost_category maps, amortised cost and '' resource IDs as NULL."""
    return aws_columns(latest_aws_lines(aws, manifests))


def aws_columns(lines: DataFrame) -> DataFrame:
    """Raw AWS lines with the columns that all jobs derive from them."""
    return lines.select(
        "*",
        utc_date(F.col("line_item_usage_start_date")).alias("usage_date"),
        aws_tags(lines.columns).alias("tags"),
        aws_cost_category(lines.columns).alias("cost_category"),
        aws_amortized_cost().alias("amortized_cost"),
        nonempty(F.col("line_item_resource_id")).alias("resource_id"),
    )


def azure_lines(azure: DataFrame) -> DataFrame:
    """Azure rows once (ignoring manifest_id) with parsed date, tags, instance type and units."""
    return azure_columns(distinct_azure(azure))


def azure_columns(rows: DataFrame) -> DataFrame:
    """Raw Azure rows with the columns that all jobs derive from them."""
    qty, unit = azure_quantity_unit(F.col("Quantity"), F.col("UnitOfMeasure"), F.col("MeterCategory"))
    return rows.select(
        "*",
        azure_date(F.col("Date")).alias("usage_date"),
        azure_tags(F.col("Tags")).alias("tags_map"),
        azure_instance_type(F.col("AdditionalInfo")).alias("instance_type"),
        qty.alias("usage_quantity"),
        unit.alias("unit_of_measure"),
    )


def gcp_lines(gcp: DataFrame) -> DataFrame:
    """GCP rows once (exact repeats removed) with label maps, first credit and instance type."""
    return gcp_columns(distinct_gcp(gcp))


def gcp_columns(rows: DataFrame) -> DataFrame:
    """Raw GCP rows with the columns that all jobs derive from them."""
    sys_labels = kv_array_to_map(F.col("system_labels"))
    return rows.select(
        "*",
        utc_date(F.col("usage_start_time")).alias("usage_date"),
        kv_array_to_map(F.col("labels")).alias("labels_map"),
        sys_labels.alias("system_labels_map"),
        gcp_first_credit(F.col("credits")).alias("credit_amount"),
        gcp_instance_type(sys_labels).alias("instance_type"),
    )


# ---------------------------------------------------------------- daily summaries

def aws_daily_summary(lines: DataFrame, markup_percent: float = DEFAULT_MARKUP_PERCENT) -> DataFrame:
    """Daily AWS summary per account, service, region, instance type, unit and tags.

    ``source`` is the source that bills the group, the first by name if there are several."""
    amort = aws_amortized_cost(SAVINGS_PLAN_AMORTISED_TYPES_SUMMARY)
    return (lines.groupBy(
        "usage_date", F.col("line_item_usage_account_id").alias("usage_account_id"),
        aws_service().alias("service"), F.col("product_region").alias("region"),
        F.col("product_instance_type").alias("instance_type"), F.col("pricing_unit").alias("unit"), "tags")
        .agg(F.sum(aws_usage_amount()).alias("usage_amount"),
             F.sum("line_item_unblended_cost").alias("unblended_cost"),
             F.sum("line_item_blended_cost").alias("blended_cost"),
             F.sum("savings_plan_savings_plan_effective_cost").alias("savingsplan_effective_cost"),
             F.sum(amort).alias("amortized_cost"),
             F.count_distinct("resource_id").alias("resource_count"), F.min("source").alias("source"))
        .withColumn("markup_cost", F.col("unblended_cost") * (markup_percent / 100.0))
        .select("usage_date", "usage_account_id", "service", "region", "instance_type", "unit", "tags",
                "usage_amount", "unblended_cost", "blended_cost", "savingsplan_effective_cost",
                "amortized_cost", "markup_cost", "resource_count", "source"))


def azure_daily_summary(lines: DataFrame, markup_percent: float = DEFAULT_MARKUP_PERCENT) -> DataFrame:
    """Daily Azure summary per subscription, service, location, instance type, unit, currency and tags,
    with the billing ``source``."""
    return (lines.groupBy(
        "usage_date", F.col("SubscriptionId").alias("subscription_id"),
        F.col("MeterCategory").alias("service_name"), F.col("ResourceLocation").alias("resource_location"),
        "instance_type", "unit_of_measure", F.col("BillingCurrencyCode").alias("currency"),
        F.col("tags_map").alias("tags"))
        .agg(F.sum("usage_quantity").alias("usage_quantity"),
             F.sum("CostInBillingCurrency").alias("pretax_cost"),
             F.count_distinct(F.when(F.col("instance_type").isNotNull(), F.col("ResourceId"))).alias("instance_count"),
             F.min("source").alias("source"))
        .withColumn("markup_cost", F.col("pretax_cost") * (markup_percent / 100.0))
        .select("usage_date", "subscription_id", "service_name", "resource_location", "instance_type",
                "unit_of_measure", "currency", "tags", "usage_quantity", "pretax_cost", "markup_cost",
                "instance_count", "source"))


def gcp_daily_summary(lines: DataFrame, markup_percent: float = DEFAULT_MARKUP_PERCENT) -> DataFrame:
    """Daily GCP summary per account, project, service, SKU, region, invoice month and labels, with the billing ``source``.
    Markup applies to cost before credits; a day split over two invoice months stays two rows."""
    return (lines.groupBy(
        "usage_date", F.col("billing_account_id").alias("account_id"), "project_id", "service_id", "sku_id",
        F.col("location_region").alias("region"), "invoice_month", "instance_type",
        F.col("usage_pricing_unit").alias("unit"), F.col("labels_map").alias("labels"))
        .agg(F.sum("usage_amount_in_pricing_units").alias("usage_amount"),
             F.sum("cost").alias("unblended_cost"),
             F.sum("credit_amount").alias("credit_amount"), F.min("source").alias("source"))
        .withColumn("markup_cost", F.col("unblended_cost") * (markup_percent / 100.0)))


# ---------------------------------------------------------------- ingest shapes

def ingest_aws(lines: DataFrame) -> DataFrame:
    """Normalised AWS lines, with tags and cost categories as maps."""
    return lines.select(
        "identity_line_item_id", "source", "manifest_id", "usage_date", "line_item_usage_account_id",
        "line_item_line_item_type", "line_item_product_code",
        F.col("resource_id").alias("line_item_resource_id"), "product_instance_type",
        "line_item_usage_amount", "line_item_unblended_cost", "line_item_blended_cost",
        "savings_plan_savings_plan_effective_cost", "tags", "cost_category")


def ingest_azure(lines: DataFrame) -> DataFrame:
    """Normalised Azure rows."""
    return lines.select(
        "source", "manifest_id", "usage_date", F.col("SubscriptionId").alias("subscription_id"), F.col("ResourceId").alias("resource_id"),
        F.col("MeterCategory").alias("meter_category"), F.col("MeterName").alias("meter_name"), F.col("UnitOfMeasure").alias("unit_of_measure"),
        F.col("Quantity").alias("quantity"), F.col("CostInBillingCurrency").alias("cost"), F.col("BillingCurrencyCode").alias("currency"),
        "instance_type", F.col("tags_map").alias("tags"))


def ingest_gcp(lines: DataFrame) -> DataFrame:
    """Normalised GCP rows: label maps, first credit, instance type."""
    return lines.select(
        "source", "usage_date", "invoice_month", "billing_account_id", "project_id", "service_description",
        "sku_description", "resource_name", "usage_amount_in_pricing_units", "cost", "credit_amount",
        "instance_type", F.col("labels_map").alias("labels"))


# ---------------------------------------------------------------- monthly and per-resource views

def ec2_instance_summary(lines: DataFrame, month: str) -> DataFrame:
    """One row per EC2 instance for a month: summed costs and usage, with type, vCPU,
    memory, account and tags from its latest line (latest usage start, then greatest line ID)."""
    m = F.to_date(F.lit(month + "-01") if len(month) == 7 else F.lit(month))
    ec2 = lines.filter(
        (F.col("line_item_product_code") == "AmazonEC2") & (F.col("product_product_family") == "Compute Instance")
        & F.col("resource_id").isNotNull() & (F.trunc("usage_date", "month") == m))
    covered = F.col("line_item_line_item_type") == "SavingsPlanCoveredUsage"
    sp_types = F.col("line_item_line_item_type").startswith("SavingsPlan")
    latest = F.max_by(F.struct("product_instance_type", "product_vcpu", "product_memory",
                               "line_item_usage_account_id", "tags"),
                      F.struct("line_item_usage_start_date", "identity_line_item_id"))
    return (ec2.groupBy(F.col("resource_id"))
            .agg(latest.alias("_l"),
                 F.sum(F.when(F.col("line_item_line_item_type") != "SavingsPlanNegation",
                              F.col("line_item_usage_amount")).otherwise(0.0)).alias("usage_hours"),
                 F.sum(F.when(covered, 0.0).otherwise(F.col("line_item_unblended_cost"))).alias("unblended_cost"),
                 F.sum(F.when(covered, 0.0).otherwise(F.col("line_item_blended_cost"))).alias("blended_cost"),
                 F.sum(F.when(sp_types, F.col("savings_plan_savings_plan_effective_cost"))
                       .otherwise(F.col("line_item_unblended_cost"))).alias("amortized_cost"))
            .select("resource_id", F.col("_l.line_item_usage_account_id").alias("account_id"),
                    F.col("_l.product_instance_type").alias("instance_type"),
                    F.col("_l.product_vcpu").alias("vcpu"), F.col("_l.product_memory").alias("memory"),
                    F.col("_l.tags").alias("tags"), "usage_hours", "unblended_cost", "blended_cost",
                    "amortized_cost"))


def gcp_invoice_month_bounds(gcp: DataFrame) -> DataFrame:
    """Per (source, invoice month): earliest and latest usage start billed to it, rows, and rows
    whose calendar month differs from the invoice month."""
    usage_month = F.date_format(F.col("usage_start_time"), "yyyyMM")
    return (gcp.groupBy("source", "invoice_month")
            .agg(F.min("usage_start_time").alias("min_usage_start"),
                 F.max("usage_start_time").alias("max_usage_start"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(usage_month != F.col("invoice_month"), 1)).alias("shifted_rows")))


def gcp_topology(gcp: DataFrame) -> DataFrame:
    """Distinct account, project, service and region combinations with first and last usage day."""
    d = utc_date(F.col("usage_start_time"))
    return (gcp.groupBy(F.col("billing_account_id").alias("account_id"), "project_id", "project_name",
                        "service_id", F.col("service_description").alias("service_alias"),
                        F.col("location_region").alias("region"))
            .agg(F.min(d).alias("first_date"), F.max(d).alias("last_date")))


# ---------------------------------------------------------------- multi-cloud

def multicloud_lines(aws_l: DataFrame, azure_l: DataFrame, gcp_l: DataFrame) -> DataFrame:
    """All three bills in one shape: source_type, usage_date, account, service, region, currency, cost.

    AWS contributes amortised cost, Azure its billing-currency cost and GCP cost plus
    its first credit. ``raw_cost`` leaves the ``credit`` out."""
    a = aws_l.select(F.lit("AWS").alias("source_type"), "usage_date",
                     F.col("line_item_usage_account_id").alias("account"),
                     F.col("line_item_product_code").alias("service"), F.col("product_region").alias("region"),
                     F.col("line_item_currency_code").alias("currency"), F.col("amortized_cost").alias("raw_cost"),
                     F.lit(0.0).alias("credit"))
    z = azure_l.select(F.lit("Azure").alias("source_type"), "usage_date", F.col("SubscriptionId").alias("account"),
                       F.col("MeterCategory").alias("service"), F.lower("ResourceLocation").alias("region"),
                       F.col("BillingCurrencyCode").alias("currency"), F.col("CostInBillingCurrency").alias("raw_cost"),
                       F.lit(0.0).alias("credit"))
    g = gcp_l.select(F.lit("GCP").alias("source_type"), "usage_date", F.col("project_id").alias("account"),
                     F.col("service_description").alias("service"), F.col("location_region").alias("region"),
                     "currency", F.col("cost").alias("raw_cost"), F.col("credit_amount").alias("credit"))
    return a.unionByName(z).unionByName(g).withColumn("cost", F.col("raw_cost") + F.col("credit"))


def multicloud_costs(aws_l: DataFrame, azure_l: DataFrame, gcp_l: DataFrame) -> DataFrame:
    return (multicloud_lines(aws_l, azure_l, gcp_l)
            .groupBy("source_type", "usage_date", "account", "service", "region", "currency")
            .agg(F.sum("cost").alias("cost")))


def convert_currency(df: DataFrame, rates: DataFrame, target: str, amount: str = "cost",
                     currency: str = "currency") -> DataFrame:
    """Convert ``amount`` per row into ``target`` before any summing.

    rate(target) ÷ rate(row currency), rates in units per USD; a currency missing from
    the table converts at 1. The rate table is small reference data; Spark broadcasts it
    by its planned size.
    """
    r = (rates.select(F.col("currency_type").alias("_cur"), F.col("exchange_rate").alias("_rate")))
    tgt = (rates.filter(F.col("currency_type") == target)
                      .select(F.lit(1).alias("_k"), F.col("exchange_rate").alias("_target_rate")))
    j = (df.withColumn("_k", F.lit(1))
         .join(r, F.col(currency) == F.col("_cur"), "left")
         .join(tgt, "_k", "left").drop("_k"))
    factor = F.coalesce(F.col("_target_rate"), F.lit(1.0)) / F.coalesce(F.col("_rate"), F.lit(1.0))
    return j.withColumn(amount, F.col(amount) * factor).drop("_cur", "_rate", "_target_rate")


def in_dollars(df: DataFrame, rates: DataFrame, *amounts: str) -> DataFrame:
    """Convert ``amounts`` of each row from its ``currency`` to US dollars; an unknown currency counts as dollars."""
    known = rates.select(F.col("currency_type").alias("_currency"), F.col("exchange_rate").alias("_rate"))
    joined = df.join(known, F.col("currency") == F.col("_currency"), "left")
    return joined.withColumns({name: F.col(name) / F.coalesce("_rate", F.lit(1.0)) for name in amounts}).drop("_currency", "_rate")


def currency_converted_report(aws_l: DataFrame, azure_l: DataFrame, gcp_l: DataFrame, rates: DataFrame,
                              target: str = "EUR") -> DataFrame:
    lines = convert_currency(multicloud_lines(aws_l, azure_l, gcp_l), rates, target)
    return lines.groupBy(F.col("source_type").alias("provider"), "usage_date").agg(F.sum("cost").alias("cost"))


# Service rules that define each provider's storage, database and network families.
FAMILY_RULES = {
    "AWS": {
        "storage": "product_product_family LIKE '%Storage%' OR pricing_unit = 'GB-Mo'",
        "database": "line_item_product_code = 'AmazonRDS'",
        "network": "product_product_family = 'Data Transfer'",
    },
    "Azure": {
        "storage": "MeterCategory = 'Storage'",
        "database": "MeterCategory = 'SQL Database'",
        "network": "MeterCategory = 'Bandwidth'",
    },
    "GCP": {
        "storage": "service_description LIKE '%Storage%'",
        "database": "service_description = 'BigQuery'",
        "network": "service_description = 'Networking'",
    },
}


def service_family_rollup(aws_l: DataFrame, azure_l: DataFrame, gcp_l: DataFrame) -> DataFrame:
    """Daily usage and cost of the storage, database and network families of each provider."""
    shaped = {
        "AWS": aws_l.select("*", F.col("line_item_usage_amount").alias("_usage"),
                            F.col("line_item_unblended_cost").alias("_cost")),
        "Azure": azure_l.select("*", F.col("Quantity").alias("_usage"), F.col("CostInBillingCurrency").alias("_cost")),
        "GCP": gcp_l.select("*", F.col("usage_amount_in_pricing_units").alias("_usage"), F.col("cost").alias("_cost")),
    }
    out = None
    for provider, df in shaped.items():
        fam = F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in FAMILY_RULES[provider].items()])
        part = (df.select("usage_date", "_usage", "_cost", F.explode(F.array_compact(fam)).alias("family"))
                .groupBy("family", "usage_date")
                .agg(F.sum("_usage").alias("usage_amount"), F.sum("_cost").alias("cost"))
                .select(F.lit(provider).alias("provider"), "family", "usage_date", "usage_amount", "cost"))
        out = part if out is None else out.unionByName(part)
    return out


def cost_rollup(lines: DataFrame) -> DataFrame:
    """Daily totals for (day), (day, account), (day, service), (day, region) in one pass.

    One grouping-sets aggregation reads the lines once; ``grouping_id`` tells a NULL
    region group apart from the total row."""
    g = (lines.groupBy("usage_date", F.col("line_item_usage_account_id").alias("account"),
                       F.col("line_item_product_code").alias("service"), F.col("product_region").alias("region"))
         .agg(F.sum("line_item_unblended_cost").alias("unblended_cost"),
              F.sum("line_item_blended_cost").alias("blended_cost"),
              F.sum("amortized_cost").alias("amortized_cost")))
    # Each group is tiny after the first aggregation; the four levels are derived from it.
    levels = []
    for level, col in (("total", None), ("account", "account"), ("service", "service"), ("region", "region")):
        keys = ["usage_date"] + ([col] if col else [])
        part = g.groupBy(*keys).agg(F.sum("unblended_cost").alias("unblended_cost"),
                                    F.sum("blended_cost").alias("blended_cost"),
                                    F.sum("amortized_cost").alias("amortized_cost"))
        dim = F.col(col) if col else F.lit(None).cast("string")
        levels.append(part.select("usage_date", F.lit(level).alias("level"), dim.alias("dimension"),
                                  "unblended_cost", "blended_cost", "amortized_cost"))
    out = levels[0]
    for p in levels[1:]:
        out = out.unionByName(p)
    return out


def compute_rollup(lines: DataFrame) -> DataFrame:
    """Daily usage and cost of lines with an instance type, with their distinct resource IDs."""
    c = lines.filter(F.col("product_instance_type").isNotNull())
    return (c.groupBy("usage_date", F.col("line_item_usage_account_id").alias("account_id"),
                      F.col("product_instance_type").alias("instance_type"))
            .agg(F.sum(aws_usage_amount()).alias("usage_hours"),
                 F.sum("line_item_unblended_cost").alias("unblended_cost"),
                 F.array_sort(F.collect_set("resource_id")).alias("resource_ids"))
            .withColumn("resource_count", F.size("resource_ids")))


def approx_resource_counts(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct resources per (day, account, service) with mergeable HLL sketches.

    The sketch is exact while a group holds few resources and about 1% off beyond;
    sketches merge, so a rollup can store them and union days into months."""
    return (lines.groupBy("usage_date", F.col("line_item_usage_account_id").alias("account"),
                          F.col("line_item_product_code").alias("service"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("resource_id", lg_config_k)).alias("distinct_resources")))


# ---------------------------------------------------------------- disks

# Azure managed-disk meters and their size in GB.
AZURE_DISK_SIZES_GB = {"P4": 32, "P10": 128, "P15": 256, "P20": 512, "P30": 1024, "E10": 128}


def infer_disk_capacity(aws_l: DataFrame, azure_l: DataFrame | None, storage: DataFrame, spark: SparkSession) -> DataFrame:
    """Size in GB of each cloud disk backing a cluster volume, per month.

    AWS: round(max cost ÷ (max rate ÷ hours in month)), kept if > 0. Azure: from the
    meter name. Only disks whose ID equals a CSI volume handle are considered."""
    handles = storage.select(F.col("csi_volume_handle").alias("h")).filter(F.col("h").isNotNull() & (F.col("h") != "")).distinct()
    month = F.trunc("usage_date", "month")
    hours = F.dayofmonth(F.last_day("usage_date")) * 24
    aws = (aws_l.join(handles, aws_l["resource_id"] == handles["h"], "left_semi")
           .groupBy("resource_id", month.alias("month"))
           .agg(F.max("line_item_unblended_cost").alias("_c"), F.max("line_item_unblended_rate").alias("_r"),
                F.max(hours).alias("_h"))
           .select(F.lit("AWS").alias("provider"), "resource_id", "month",
                   F.round(F.try_divide(F.col("_c"), F.col("_r") / F.col("_h"))).cast("double").alias("capacity_gb"))
           .filter(F.col("capacity_gb") > 0))
    if azure_l is None:
        return aws
    sizes = spark.createDataFrame([(k, float(v)) for k, v in AZURE_DISK_SIZES_GB.items()], "meter string, gb double")
    lower_handles = handles.select(F.lower("h").alias("lh")).distinct()
    az = (azure_l.join(lower_handles, F.lower(azure_l["ResourceId"]) == F.col("lh"), "left_semi")
          .join(F.broadcast(sizes), F.col("MeterName") == F.col("meter"))
          .groupBy(F.col("ResourceId").alias("resource_id"), month.alias("month"))
          .agg(F.max("gb").alias("capacity_gb"))
          .select(F.lit("Azure").alias("provider"), "resource_id", "month", "capacity_gb"))
    return aws.unionByName(az)


# ---------------------------------------------------------------- jobs

def ec2_instance_summary_job(spark: SparkSession, root: str, month: str = "2026-11") -> DataFrame:
    t = Tables(spark, root)
    return ec2_instance_summary(aws_lines(t.aws_bill, t.manifests), month)


def gcp_invoice_month_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    return gcp_invoice_month_bounds(Tables(spark, root).gcp_bill)


def gcp_topology_job(spark: SparkSession, root: str) -> DataFrame:
    return gcp_topology(Tables(spark, root).gcp_bill)


def multicloud_costs_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return multicloud_costs(aws_lines(t.aws_bill, t.manifests), azure_lines(t.azure_bill), gcp_lines(t.gcp_bill))


def currency_converted_report_job(spark: SparkSession, root: str, target: str = "EUR") -> DataFrame:
    t = Tables(spark, root)
    return currency_converted_report(aws_lines(t.aws_bill, t.manifests), azure_lines(t.azure_bill),
                                     gcp_lines(t.gcp_bill), t.exchange_rates, target)


def service_family_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return service_family_rollup(aws_lines(t.aws_bill, t.manifests), azure_lines(t.azure_bill), gcp_lines(t.gcp_bill))


def cost_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cost_rollup(aws_lines(t.aws_bill, t.manifests))


def compute_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return compute_rollup(aws_lines(t.aws_bill, t.manifests))


def approx_resource_counts_job(spark: SparkSession, root: str) -> DataFrame:
    # Counting distinct values needs no restatement resolution: a restated copy has the same resource.
    t = Tables(spark, root)
    a = t.aws_bill
    return approx_resource_counts(a.select(utc_date(F.col("line_item_usage_start_date")).alias("usage_date"),
                                           "line_item_usage_account_id", "line_item_product_code",
                                           nonempty(F.col("line_item_resource_id")).alias("resource_id")))


def infer_disk_capacity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return infer_disk_capacity(aws_lines(t.aws_bill, t.manifests), azure_lines(t.azure_bill), t.storage_usage, spark)


# ---------------------------------------------------------------- reference SQL (DuckDB, views named after the raw tables)

# AWS lines once per identity_line_item_id: the copy of the latest delivery.
AWS_LATEST_LINES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT a.*, CAST(timezone('UTC', a.line_item_usage_start_date) AS DATE) AS usage_date,
         CASE WHEN a.line_item_line_item_type IN ('SavingsPlanCoveredUsage','SavingsPlanRecurringFee','SavingsPlanNegation')
              THEN a.savings_plan_savings_plan_effective_cost ELSE a.line_item_unblended_cost END AS amortized_cost,
         row_number() OVER (PARTITION BY a.identity_line_item_id
                            ORDER BY m.manifest_creation_datetime DESC NULLS LAST, a.manifest_id DESC) AS rn
  FROM aws_bill a LEFT JOIN manifests m USING (manifest_id)) WHERE rn = 1
"""


# Azure rows once (manifest_id ignored), with the parsed usage day.
AZURE_DISTINCT_ROWS_SQL = """
SELECT *, coalesce(try_strptime("Date", '%Y-%m-%d'), try_strptime("Date", '%m/%d/%Y'))::DATE AS usage_date
FROM (SELECT DISTINCT * EXCLUDE (manifest_id) FROM azure_bill)
"""

# GCP rows once, with the first credit amount (JSON or Python-style text; junk counts 0).
GCP_DISTINCT_ROWS_SQL = """
SELECT *, CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date,
  coalesce(CASE WHEN json_valid(fixed) THEN TRY_CAST(json_extract_string(fixed, '$[0].amount') AS DOUBLE) END, 0) AS credit_amount
FROM (SELECT DISTINCT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(credits, '''', '"', 'g'),
        '\\bNone\\b', 'null', 'g'), '\\bTrue\\b', 'true', 'g'), '\\bFalse\\b', 'false', 'g') AS fixed FROM gcp_bill)
"""

COST_ROLLUP_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
g AS (SELECT usage_date, line_item_usage_account_id AS account, line_item_product_code AS service, product_region AS region,
             line_item_unblended_cost AS u, line_item_blended_cost AS b, amortized_cost AS a FROM l)
SELECT usage_date, 'total' AS level, NULL::VARCHAR AS dimension, sum(u) AS unblended_cost, sum(b) AS blended_cost, sum(a) AS amortized_cost FROM g GROUP BY 1
UNION ALL SELECT usage_date, 'account', account, sum(u), sum(b), sum(a) FROM g GROUP BY 1, 3
UNION ALL SELECT usage_date, 'service', service, sum(u), sum(b), sum(a) FROM g GROUP BY 1, 3
UNION ALL SELECT usage_date, 'region', region, sum(u), sum(b), sum(a) FROM g GROUP BY 1, 3
"""

COMPUTE_ROLLUP_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL})
SELECT usage_date, line_item_usage_account_id AS account_id, product_instance_type AS instance_type,
  sum(CASE WHEN line_item_line_item_type = 'SavingsPlanNegation' THEN 0 ELSE line_item_usage_amount END) AS usage_hours,
  sum(line_item_unblended_cost) AS unblended_cost,
  list_sort(coalesce(list(DISTINCT line_item_resource_id) FILTER (WHERE line_item_resource_id <> ''), [])) AS resource_ids,
  CAST(count(DISTINCT line_item_resource_id) FILTER (WHERE line_item_resource_id <> '') AS INTEGER) AS resource_count
FROM l WHERE product_instance_type IS NOT NULL GROUP BY 1, 2, 3
"""

MULTICLOUD_COSTS_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}), z AS ({AZURE_DISTINCT_ROWS_SQL}), g AS ({GCP_DISTINCT_ROWS_SQL}),
u AS (
  SELECT 'AWS' AS source_type, usage_date, line_item_usage_account_id AS account, line_item_product_code AS service,
         product_region AS region, line_item_currency_code AS currency, amortized_cost AS cost FROM l
  UNION ALL SELECT 'Azure', usage_date, SubscriptionId, MeterCategory, lower(ResourceLocation), BillingCurrencyCode,
         CostInBillingCurrency FROM z
  UNION ALL SELECT 'GCP', usage_date, project_id, service_description, location_region, currency, cost + credit_amount FROM g)
SELECT source_type, usage_date, account, service, region, currency, sum(cost) AS cost FROM u GROUP BY ALL
"""

SERVICE_FAMILY_ROLLUP_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}), z AS ({AZURE_DISTINCT_ROWS_SQL}), g AS ({GCP_DISTINCT_ROWS_SQL}),
u AS (
  SELECT 'AWS' AS provider, 'storage' AS family, usage_date, line_item_usage_amount AS usage_amount, line_item_unblended_cost AS cost
    FROM l WHERE product_product_family LIKE '%Storage%' OR pricing_unit = 'GB-Mo'
  UNION ALL SELECT 'AWS', 'database', usage_date, line_item_usage_amount, line_item_unblended_cost FROM l WHERE line_item_product_code = 'AmazonRDS'
  UNION ALL SELECT 'AWS', 'network', usage_date, line_item_usage_amount, line_item_unblended_cost FROM l WHERE product_product_family = 'Data Transfer'
  UNION ALL SELECT 'Azure', 'storage', usage_date, Quantity, CostInBillingCurrency FROM z WHERE MeterCategory = 'Storage'
  UNION ALL SELECT 'Azure', 'database', usage_date, Quantity, CostInBillingCurrency FROM z WHERE MeterCategory = 'SQL Database'
  UNION ALL SELECT 'Azure', 'network', usage_date, Quantity, CostInBillingCurrency FROM z WHERE MeterCategory = 'Bandwidth'
  UNION ALL SELECT 'GCP', 'storage', usage_date, usage_amount_in_pricing_units, cost FROM g WHERE service_description LIKE '%Storage%'
  UNION ALL SELECT 'GCP', 'database', usage_date, usage_amount_in_pricing_units, cost FROM g WHERE service_description = 'BigQuery'
  UNION ALL SELECT 'GCP', 'network', usage_date, usage_amount_in_pricing_units, cost FROM g WHERE service_description = 'Networking')
SELECT provider, family, usage_date, sum(usage_amount) AS usage_amount, sum(cost) AS cost FROM u GROUP BY ALL
"""

GCP_INVOICE_MONTH_BOUNDS_SQL = """
SELECT source, invoice_month, min(usage_start_time) AS min_usage_start, max(usage_start_time) AS max_usage_start,
       count(*) AS rows, count(*) FILTER (WHERE strftime(timezone('UTC', usage_start_time), '%Y%m') <> invoice_month) AS shifted_rows
FROM gcp_bill GROUP BY ALL
"""

GCP_TOPOLOGY_SQL = """
SELECT billing_account_id AS account_id, project_id, project_name, service_id, service_description AS service_alias,
       location_region AS region, min(CAST(timezone('UTC', usage_start_time) AS DATE)) AS first_date,
       max(CAST(timezone('UTC', usage_start_time) AS DATE)) AS last_date
FROM gcp_bill GROUP BY ALL
"""


EC2_INSTANCE_SUMMARY_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
e AS (SELECT * FROM l WHERE line_item_product_code = 'AmazonEC2' AND product_product_family = 'Compute Instance'
        AND line_item_resource_id IS NOT NULL AND line_item_resource_id <> ''
        AND date_trunc('month', usage_date)::DATE = DATE '2026-11-01'),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_item_resource_id
                                  ORDER BY line_item_usage_start_date DESC, identity_line_item_id DESC) AS rn FROM e) WHERE rn = 1),
s AS (SELECT line_item_resource_id AS resource_id,
        sum(CASE WHEN line_item_line_item_type = 'SavingsPlanNegation' THEN 0 ELSE line_item_usage_amount END) AS usage_hours,
        sum(CASE WHEN line_item_line_item_type = 'SavingsPlanCoveredUsage' THEN 0 ELSE line_item_unblended_cost END) AS unblended_cost,
        sum(CASE WHEN line_item_line_item_type = 'SavingsPlanCoveredUsage' THEN 0 ELSE line_item_blended_cost END) AS blended_cost,
        sum(CASE WHEN starts_with(line_item_line_item_type, 'SavingsPlan') THEN savings_plan_savings_plan_effective_cost
                 ELSE line_item_unblended_cost END) AS amortized_cost
      FROM e GROUP BY 1)
SELECT s.resource_id, last.line_item_usage_account_id AS account_id, last.product_instance_type AS instance_type,
       last.product_vcpu AS vcpu, last.product_memory AS memory,
       map_from_entries(list_filter([
         {{'key': 'app', 'value': last.resource_tags_user_app}}, {{'key': 'environment', 'value': last.resource_tags_user_environment}},
         {{'key': 'openshift_cluster', 'value': last.resource_tags_user_openshift_cluster}},
         {{'key': 'openshift_node', 'value': last.resource_tags_user_openshift_node}},
         {{'key': 'openshift_project', 'value': last.resource_tags_user_openshift_project}},
         {{'key': 'team', 'value': last.resource_tags_user_team}}], lambda e: e.value IS NOT NULL AND e.value <> '')) AS tags,
       s.usage_hours, s.unblended_cost, s.blended_cost, s.amortized_cost
FROM s JOIN last ON last.line_item_resource_id = s.resource_id
"""

CURRENCY_CONVERTED_REPORT_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}), z AS ({AZURE_DISTINCT_ROWS_SQL}), g AS ({GCP_DISTINCT_ROWS_SQL}),
u AS (SELECT 'AWS' AS provider, usage_date, line_item_currency_code AS currency, amortized_cost AS cost FROM l
      UNION ALL SELECT 'Azure', usage_date, BillingCurrencyCode, CostInBillingCurrency FROM z
      UNION ALL SELECT 'GCP', usage_date, currency, cost + credit_amount FROM g),
t AS (SELECT exchange_rate AS target FROM exchange_rates WHERE currency_type = 'EUR')
SELECT provider, usage_date,
       sum(cost * coalesce((SELECT target FROM t), 1) / coalesce(r.exchange_rate, 1)) AS cost
FROM u LEFT JOIN exchange_rates r ON r.currency_type = u.currency GROUP BY 1, 2
"""

# Map of the non-empty AWS user-tag columns.
AWS_TAGS_MAP_SQL = """map_from_entries(list_filter([
  {'key': 'app', 'value': resource_tags_user_app}, {'key': 'environment', 'value': resource_tags_user_environment},
  {'key': 'openshift_cluster', 'value': resource_tags_user_openshift_cluster},
  {'key': 'openshift_node', 'value': resource_tags_user_openshift_node},
  {'key': 'openshift_project', 'value': resource_tags_user_openshift_project},
  {'key': 'team', 'value': resource_tags_user_team}], lambda e: e.value IS NOT NULL AND e.value <> ''))"""

AWS_DAILY_SUMMARY_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL})
SELECT usage_date, line_item_usage_account_id AS usage_account_id,
       CASE WHEN bill_billing_entity = 'AWS Marketplace' THEN product_product_name ELSE line_item_product_code END AS service,
       product_region AS region, product_instance_type AS instance_type, pricing_unit AS unit, {AWS_TAGS_MAP_SQL} AS tags,
       sum(CASE WHEN line_item_line_item_type = 'SavingsPlanNegation' THEN 0 ELSE line_item_usage_amount END) AS usage_amount,
       sum(line_item_unblended_cost) AS unblended_cost, sum(line_item_blended_cost) AS blended_cost,
       sum(savings_plan_savings_plan_effective_cost) AS savingsplan_effective_cost,
       sum(CASE WHEN line_item_line_item_type IN ('SavingsPlanCoveredUsage', 'SavingsPlanRecurringFee', 'SavingsPlanNegation',
                                                  'SavingsPlanUpfrontFee')
                THEN savings_plan_savings_plan_effective_cost ELSE line_item_unblended_cost END) AS amortized_cost,
       sum(line_item_unblended_cost) * 0.1 AS markup_cost,
       count(DISTINCT line_item_resource_id) FILTER (WHERE line_item_resource_id <> '') AS resource_count
FROM l GROUP BY ALL
"""


def kv_map_sql(expr: str) -> str:
    """DuckDB: GCP key/value JSON array text -> map, last value of a repeated key, bad text -> empty."""
    arr = f"CASE WHEN json_valid({expr}) THEN TRY_CAST(from_json({expr}, '[{{\"key\":\"VARCHAR\",\"value\":\"VARCHAR\"}}]') AS STRUCT(key VARCHAR, value VARCHAR)[]) END"
    last = f"list_filter({arr}, lambda e, i: NOT list_contains(list_transform(list_slice({arr}, i + 1, len({arr})), lambda x: x.key), e.key))"
    return f"coalesce(map_from_entries({last}), MAP {{}}::MAP(VARCHAR, VARCHAR))"


GCP_DAILY_SUMMARY_SQL = f"""
WITH g AS ({GCP_DISTINCT_ROWS_SQL})
SELECT usage_date, billing_account_id AS account_id, project_id, service_id, sku_id, location_region AS region, invoice_month,
       {kv_map_sql('system_labels')}['compute.googleapis.com/machine_spec'] AS instance_type, usage_pricing_unit AS unit,
       {kv_map_sql('labels')} AS labels, sum(usage_amount_in_pricing_units) AS usage_amount, sum(cost) AS unblended_cost,
       sum(credit_amount) AS credit_amount, sum(cost) * 0.1 AS markup_cost
FROM g GROUP BY ALL
"""


def azure_tags_sql(expr: str) -> str:
    wrapped = (f"CASE WHEN trim(coalesce({expr}, '')) = '' THEN '{{}}' WHEN starts_with(trim({expr}), '{{') "
               f"THEN trim({expr}) ELSE '{{' || trim({expr}) || '}}' END")
    return f"coalesce(TRY_CAST(TRY_CAST({wrapped} AS JSON) AS MAP(VARCHAR, VARCHAR)), MAP {{}}::MAP(VARCHAR, VARCHAR))"


_AZURE_SERVICE_TYPE = "CASE WHEN json_valid(AdditionalInfo) THEN json_extract_string(AdditionalInfo, '$.ServiceType') END"

AZURE_DAILY_SUMMARY_SQL = f"""
WITH z AS ({AZURE_DISTINCT_ROWS_SQL}),
x AS (SELECT *, {azure_tags_sql('Tags')} AS tag_map, {_AZURE_SERVICE_TYPE} AS instance_type,
             CASE WHEN UnitOfMeasure = '10 Hours' THEN Quantity * 10
                  WHEN UnitOfMeasure = '100 Hours' AND MeterCategory <> 'Virtual Machines' THEN Quantity * 100
                  ELSE Quantity END AS q,
             CASE WHEN UnitOfMeasure IN ('10 Hours', '100 Hours', '1 Hour') THEN 'Hrs' WHEN UnitOfMeasure = '1 GB/Month' THEN 'GB-Mo'
                  WHEN starts_with(UnitOfMeasure, '1 ') THEN substr(UnitOfMeasure, 3) ELSE UnitOfMeasure END AS unit
      FROM z)
SELECT usage_date, SubscriptionId AS subscription_id, MeterCategory AS service_name, ResourceLocation AS resource_location,
       instance_type, unit AS unit_of_measure, BillingCurrencyCode AS currency, tag_map AS tags, sum(q) AS usage_quantity,
       sum(CostInBillingCurrency) AS pretax_cost, sum(CostInBillingCurrency) * 0.1 AS markup_cost,
       count(DISTINCT ResourceId) FILTER (WHERE instance_type IS NOT NULL) AS instance_count
FROM x GROUP BY ALL
"""

INGEST_AZURE_BILL_SQL = f"""
WITH z AS (SELECT * EXCLUDE (manifest_id), max(manifest_id) AS manifest_id FROM azure_bill GROUP BY ALL)
SELECT source, manifest_id, coalesce(try_strptime("Date", '%Y-%m-%d'), try_strptime("Date", '%m/%d/%Y'))::DATE AS usage_date,
       SubscriptionId AS subscription_id, ResourceId AS resource_id, MeterCategory AS meter_category, MeterName AS meter_name,
       UnitOfMeasure AS unit_of_measure, Quantity AS quantity, CostInBillingCurrency AS cost, BillingCurrencyCode AS currency,
       {_AZURE_SERVICE_TYPE} AS instance_type, {azure_tags_sql('Tags')} AS tags
FROM z
"""

INGEST_GCP_BILL_SQL = f"""
WITH g AS ({GCP_DISTINCT_ROWS_SQL})
SELECT source, usage_date, invoice_month, billing_account_id, project_id, service_description, sku_description, resource_name,
       usage_amount_in_pricing_units, cost, credit_amount,
       {kv_map_sql('system_labels')}['compute.googleapis.com/machine_spec'] AS instance_type, {kv_map_sql('labels')} AS labels
FROM g
"""

INGEST_AWS_BILL_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL})
SELECT identity_line_item_id, source, manifest_id, usage_date, line_item_usage_account_id, line_item_line_item_type,
       line_item_product_code, nullif(line_item_resource_id, '') AS line_item_resource_id, product_instance_type,
       line_item_usage_amount, line_item_unblended_cost, line_item_blended_cost, savings_plan_savings_plan_effective_cost,
       {AWS_TAGS_MAP_SQL} AS tags,
       map_from_entries(list_filter([{{'key': 'cost_center', 'value': cost_category_cost_center}}],
                                    lambda e: e.value IS NOT NULL AND e.value <> '')) AS cost_category
FROM l
"""
