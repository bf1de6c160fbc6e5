"""Extracts for other systems: vendor spend files, subscription metering records and hourly
VM records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions.cloud import azure_hours
from costlake.functions.labels import aws_tags
from costlake.functions.times import azure_date
from costlake.operators.deliveries import distinct_azure
from costlake.plans.cloud import AWS_LATEST_LINES_SQL, aws_lines
from costlake.sources.tables import Tables

# Licence re-pricing per vCPU-hour by instance size: up to 8 vCPU, up to 127 vCPU, larger.
LICENCE_RATE_SMALL, LICENCE_RATE_MEDIUM, LICENCE_RATE_LARGE = 0.0144, 0.0108, 0.0096
LICENCE_LINE_TYPES = ["Usage", "DiscountedUsage", "SavingsPlanCoveredUsage"]
# A month's extract is final from this day of the following month.
FINAL_DAY_OF_NEXT_MONTH = 15


def vendor_spend(lines: DataFrame, vendor: str, licence_os: str, as_of: str) -> DataFrame:
    """Daily marketplace and licence spend of one vendor per account, with month finality."""
    market = (lines.filter((F.col("bill_billing_entity") == "AWS Marketplace")
                           & F.coalesce(F.col("line_item_legal_entity").contains(vendor), F.lit(False)))
              .select("usage_date", "line_item_usage_account_id", F.lit("marketplace").alias("kind"),
                      F.col("line_item_unblended_cost").alias("cost")))
    vcpu = F.col("product_vcpu").try_cast("int")
    rate = (F.when(vcpu <= 8, F.lit(LICENCE_RATE_SMALL)).when(vcpu <= 127, F.lit(LICENCE_RATE_MEDIUM))
            .otherwise(F.lit(LICENCE_RATE_LARGE)))
    licence = (lines.filter((F.col("product_operating_system") == licence_os)
                            & F.col("line_item_line_item_type").isin(LICENCE_LINE_TYPES))
               .select("usage_date", "line_item_usage_account_id", F.lit("licence").alias("kind"),
                       (F.col("line_item_usage_amount") * vcpu * rate).alias("cost")))
    final_from = F.date_add(F.add_months(F.trunc("usage_date", "month"), 1), FINAL_DAY_OF_NEXT_MONTH - 1)
    return (market.unionByName(licence)
            .groupBy("usage_date", F.col("line_item_usage_account_id").alias("account"), "kind")
            .agg(F.sum("cost").alias("cost"))
            .withColumn("final", F.to_date(F.lit(as_of)) >= final_from))


def write_vendor_extract(df: DataFrame, path: str) -> None:
    """One CSV folder per month and day; rerunning a day replaces only that day's folder."""
    (df.withColumn("month", F.date_format("usage_date", "yyyy-MM")).withColumn("day", F.date_format("usage_date", "dd"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
     .partitionBy("month", "day").csv(path))


def expand_to_hours(azure: DataFrame) -> DataFrame:
    """Daily Azure VM rows -> one record per hour; further rows of an instance that day continue
    from its last hour (counters are per instance and day)."""
    vm = distinct_azure(azure).filter(F.col("MeterCategory") == "Virtual Machines")
    hours = F.ceil(azure_hours(F.col("Quantity"), F.col("UnitOfMeasure"), F.col("MeterCategory")))
    per_day = (vm.groupBy(F.lower("ResourceId").alias("instance"), azure_date(F.col("Date")).alias("usage_date"))
               .agg(F.sum(hours).cast("int").alias("total")))
    return (per_day.filter(F.col("total") > 0)
            .select("instance", "usage_date", F.explode(F.sequence(F.lit(0), F.col("total") - 1)).alias("hour_index"))
            .select("instance", "usage_date", F.col("hour_index").cast("int"),
                    (F.to_timestamp("usage_date") + F.make_dt_interval(hours=F.col("hour_index"))).alias("start_time")))


# Line types that stand for hours an instance ran; fees and negations don't.
METERED_LINE_TYPES = ["Usage", "DiscountedUsage", "SavingsPlanCoveredUsage"]


def metering_records(lines: DataFrame) -> DataFrame:
    """Hourly subscription metering records of tagged VM instances.

    One record per resource and hour, over the usage lines of instances that carry tags. Role, SLA,
    usage and product IDs come from the tags, keys matched ignoring case, with defaults when absent.
    An hour billed in several lines adds up, an hour of use at most."""
    lower_tags = F.transform_keys(F.col("tags"), lambda k, v: F.lower(k))
    vm = lines.filter(F.col("product_instance_type").isNotNull() & F.col("resource_id").isNotNull()
                      & F.col("line_item_line_item_type").isin(METERED_LINE_TYPES) & (F.size("tags") > 0))
    latest = lambda c: F.max_by(c, F.struct("line_item_usage_end_date", "identity_line_item_id"))
    hours = (vm.groupBy("resource_id", "line_item_usage_start_date")
             .agg(latest(F.struct("line_item_usage_account_id", "line_item_usage_end_date", "product_instance_type", "product_vcpu",
                                  lower_tags.alias("tags"))).alias("l"),
                  F.least(F.sum("line_item_usage_amount"), F.lit(1.0)).alias("hours")))
    tag = lambda k: F.try_element_at(F.col("l.tags"), F.lit(k))
    return hours.select(
        F.col("resource_id").alias("instance_id"), F.col("l.line_item_usage_account_id").alias("billing_account_id"),
        F.col("line_item_usage_start_date").alias("start"), F.col("l.line_item_usage_end_date").alias("end"),
        F.col("l.product_instance_type").alias("instance_type"), F.col("l.product_vcpu").try_cast("int").alias("vcpus"),
        F.coalesce(tag("role"), F.lit("Server")).alias("role"),
        F.coalesce(tag("sla"), F.lit("Premium")).alias("sla"),
        F.coalesce(tag("usage"), F.lit("Production")).alias("usage"),
        F.split(F.coalesce(tag("product_id"), F.lit("")), "[,:]").alias("product_ids"), "hours",
        F.sha2(F.concat_ws("|", "resource_id", F.unix_seconds("line_item_usage_start_date")), 256).alias("record_id"))


# ---------------------------------------------------------------- jobs

def vendor_spend_extract_job(spark: SparkSession, root: str, as_of: str = "2026-12-20") -> DataFrame:
    t = Tables(spark, root)
    return vendor_spend(aws_lines(t.aws_bill, t.manifests), "Northwind", "Northwind Enterprise Linux", as_of)


def expand_to_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return expand_to_hours(Tables(spark, root).azure_bill)


def metering_records_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metering_records(aws_lines(t.aws_bill, t.manifests))


# ---------------------------------------------------------------- reference SQL (DuckDB, views named after the raw tables)

EXPAND_TO_HOURS_SQL = """
WITH a AS (SELECT DISTINCT * EXCLUDE (manifest_id) FROM azure_bill WHERE MeterCategory = 'Virtual Machines'),
h AS (SELECT lower(ResourceId) AS instance,
             coalesce(try_strptime("Date", '%Y-%m-%d'), try_strptime("Date", '%m/%d/%Y'))::DATE AS usage_date,
             ceil(CASE WHEN UnitOfMeasure = '10 Hours' THEN Quantity * 10 ELSE Quantity END) AS hours FROM a),
t AS (SELECT instance, usage_date, CAST(sum(hours) AS INTEGER) AS total FROM h GROUP BY ALL),
x AS (SELECT instance, usage_date, unnest(range(total)) AS i FROM t WHERE total > 0)
SELECT instance, usage_date, CAST(i AS INTEGER) AS hour_index, CAST(usage_date AS TIMESTAMP) + to_hours(i) AS start_time FROM x
"""

VENDOR_SPEND_EXTRACT_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL}),
v AS (
  SELECT usage_date, line_item_usage_account_id AS account, 'marketplace' AS kind, line_item_unblended_cost AS cost
  FROM l WHERE bill_billing_entity = 'AWS Marketplace' AND contains(line_item_legal_entity, 'Northwind')
  UNION ALL
  SELECT usage_date, line_item_usage_account_id, 'licence',
         line_item_usage_amount * TRY_CAST(product_vcpu AS INTEGER)
         * CASE WHEN TRY_CAST(product_vcpu AS INTEGER) <= 8 THEN 0.0144
                WHEN TRY_CAST(product_vcpu AS INTEGER) <= 127 THEN 0.0108 ELSE 0.0096 END
  FROM l WHERE product_operating_system = 'Northwind Enterprise Linux'
          AND line_item_line_item_type IN ('Usage', 'DiscountedUsage', 'SavingsPlanCoveredUsage'))
SELECT usage_date, account, kind, sum(cost) AS cost,
       DATE '2026-12-20' >= CAST(date_trunc('month', usage_date) + INTERVAL 1 MONTH + INTERVAL 14 DAY AS DATE) AS final
FROM v GROUP BY ALL
"""
