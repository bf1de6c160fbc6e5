"""Data quality and operations: reconciliation, source health, refresh ranges, retention,
name-field audit and report-file classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions.times import azure_date, cluster_date, utc_date
from costlake.plans.attribution import match_infrastructure
from costlake.plans.cloud import aws_lines
from costlake.sources.tables import Tables


def reconcile_daily_totals(raw: DataFrame, lines: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Days where the summary (one copy per line) misses a raw day or differs by more than ``tolerance``."""
    r = (raw.groupBy("source", utc_date(F.col("line_item_usage_start_date")).alias("usage_date"))
         .agg(F.sum("line_item_unblended_cost").alias("raw_total")))
    s = lines.groupBy("source", "usage_date").agg(F.sum("line_item_unblended_cost").alias("summary_total"))
    j = r.join(s, ["source", "usage_date"], "left")
    status = F.when(F.col("summary_total").isNull(), F.lit("missing")) \
        .when(F.abs(F.col("raw_total") - F.col("summary_total")) > tolerance, F.lit("mismatch"))
    return j.withColumn("status", status).filter(F.col("status").isNotNull())


def source_health(manifests: DataFrame, price_lists: DataFrame, infra_map: DataFrame, as_of: str,
                  stale_days: int = 3) -> DataFrame:
    """Cluster sources that stopped sending (``stale``) and sources on no cloud without a cost
    model (``no_cost_model``)."""
    ocp = (manifests.filter(F.col("provider_type") == "OCP").groupBy("source")
           .agg(F.max("manifest_creation_datetime").alias("last_seen"), F.max("cluster_id").alias("cluster_id")))
    cutoff = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {stale_days} DAYS")
    stale = ocp.filter(F.col("last_seen") < cutoff).withColumn("issue", F.lit("stale"))
    modeled = price_lists.select(F.explode("source_uuids").alias("source")).distinct()
    on_cloud = infra_map.select(F.col("cluster_source").alias("source")).distinct()
    no_model = (ocp.join(on_cloud, "source", "left_anti").join(modeled, "source", "left_anti")
                .withColumn("issue", F.lit("no_cost_model")))
    return stale.unionByName(no_model).select("source", "cluster_id", "issue", "last_seen")


def refresh_ranges(manifests: DataFrame) -> DataFrame:
    """Per source: latest delivery, whether it is complete, and the date range still pending."""
    complete = (F.col("num_processed_files") == F.col("num_total_files")) & F.col("manifest_completed_datetime").isNotNull()
    m = manifests.withColumn("_complete", F.coalesce(complete, F.lit(False)))
    start = F.coalesce(utc_date(F.col("report_start")), F.col("billing_period_start"))
    end = F.coalesce(utc_date(F.col("report_start")), F.last_day(F.col("billing_period_start")))
    latest = m.groupBy("source").agg(
        F.max("provider_type").alias("provider_type"),
        F.max_by(F.struct("manifest_id", "_complete"), F.struct("manifest_creation_datetime", "manifest_id")).alias("_l"))
    pending = (m.filter(~F.col("_complete")).groupBy("source")
               .agg(F.count(F.lit(1)).alias("pending_count"), F.min(start).alias("pending_start"), F.max(end).alias("pending_end")))
    return (latest.join(pending, "source", "left")
            .select("source", "provider_type", F.col("_l.manifest_id").alias("latest_manifest_id"),
                    F.col("_l._complete").alias("latest_complete"),
                    F.coalesce(F.col("pending_count"), F.lit(0)).cast("bigint").alias("pending_count"),
                    "pending_start", "pending_end"))


def period_counts(tables: dict[str, tuple[DataFrame, F.Column]]) -> DataFrame:
    """Rows per (table, source, month start of usage), repeats included."""
    out = None
    for name, (df, day) in tables.items():
        part = (df.groupBy(F.lit(name).alias("table_name"), "source", F.trunc(day, "month").alias("period_start"))
                .agg(F.count(F.lit(1)).alias("rows")))
        out = part if out is None else out.unionByName(part)
    return out


def retention_cutoff(as_of: str, months: int) -> F.Column:
    return F.add_months(F.trunc(F.to_date(F.lit(as_of)), "month"), -months)


def expired_periods(tables: dict[str, tuple[DataFrame, F.Column]], as_of: str, months: int) -> DataFrame:
    """Simulate retention: the stored periods strictly before the cut-off, with their row counts."""
    return period_counts(tables).filter(F.col("period_start") < retention_cutoff(as_of, months))


def retained_rows(df: DataFrame, day: F.Column, as_of: str, months: int) -> DataFrame:
    """Purge retention: the rows that survive, i.e. everything but the expired periods. Writing the
    result as the new version of the table drops exactly the periods listed by ``expired_periods``."""
    return df.filter(F.trunc(day, "month") >= retention_cutoff(as_of, months))


# Name fields checked for markup or code injection, per report.
AUDITED_FIELDS = {
    "pod_usage": ["namespace", "pod", "node", "resource_id"],
    "storage_usage": ["persistentvolumeclaim", "persistentvolume", "storageclass"],
    "node_labels": ["node"],
    "namespace_labels": ["namespace"],
}
# Characters and sequences that do not belong in a Kubernetes name.
INJECTION_PATTERN = r"[<>;`\x00]|\$\("
MAX_NAME_LENGTH = 253


def audit_name_fields(reports: dict[str, DataFrame]) -> DataFrame:
    """(table, field, value) whose value looks like injected markup or code, or is too long."""
    out = None
    for table, fields in AUDITED_FIELDS.items():
        df = reports[table]
        stacked = df.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))
                                                for f in fields])).alias("fv")).select("fv.field", "fv.value")
        reason = (F.when(F.col("value").rlike(INJECTION_PATTERN), F.lit("pattern"))
                  .when(F.length("value") > MAX_NAME_LENGTH, F.lit("length")))
        part = (stacked.filter(F.col("value").isNotNull() & (F.col("value") != ""))
                .withColumn("reason", reason).filter(F.col("reason").isNotNull())
                .groupBy(F.lit(table).alias("table_name"), "field", "value", "reason")
                .agg(F.count(F.lit(1)).alias("occurrences")))
        out = part if out is None else out.unionByName(part)
    return out


# Columns a delivered file must carry to be recognised as each report type, in matching order.
REPORT_REQUIRED_COLUMNS = {
    "pod_usage": ["report_period_start", "report_period_end", "interval_start", "interval_end", "namespace", "pod",
                  "pod_usage_cpu_core_seconds", "pod_request_cpu_core_seconds", "node_capacity_cpu_cores"],
    "storage_usage": ["report_period_start", "report_period_end", "interval_start", "interval_end", "namespace", "pod",
                      "persistentvolumeclaim", "persistentvolume", "storageclass"],
    "node_labels": ["report_period_start", "report_period_end", "interval_start", "interval_end", "node", "node_labels"],
    "namespace_labels": ["report_period_start", "report_period_end", "interval_start", "interval_end", "namespace",
                         "namespace_labels"],
    "gpu_usage": ["report_period_start", "report_period_end", "interval_start", "interval_end", "namespace", "pod",
                  "gpu_uuid", "gpu_model_name", "gpu_vendor_name"],
    "aws_bill": ["identity_line_item_id", "bill_billing_period_start_date", "line_item_usage_account_id",
                 "line_item_usage_start_date", "line_item_product_code", "line_item_unblended_cost"],
    "azure_bill": ["SubscriptionId", "Date", "MeterCategory", "Quantity", "CostInBillingCurrency", "ResourceId"],
    "gcp_bill": ["billing_account_id", "service_id", "sku_id", "usage_start_time", "cost", "invoice_month"],
}
CLOUD_REPORTS = ["aws_bill", "azure_bill", "gcp_bill"]


def classify_headers(headers: DataFrame) -> DataFrame:
    """``headers`` (file, columns array) -> report type (first whose required columns are all
    present, else 'unknown') and, for cloud bills, the required columns the file lacks.

    A cloud bill is recognised by its identifying columns; missing required columns are listed."""
    spark = headers.sparkSession
    specs = spark.createDataFrame(
        [(i, name, cols) for i, (name, cols) in enumerate(REPORT_REQUIRED_COLUMNS.items())],
        "spec_order int, report_type string, required array<string>")
    lower = headers.withColumn("_cols", F.transform("columns", lambda c: F.lower(c)))
    j = lower.crossJoin(F.broadcast(specs)).withColumn(
        "_missing", F.array_except(F.transform("required", lambda c: F.lower(c)), F.col("_cols")))
    full = (j.filter(F.size("_missing") == 0).groupBy("file")
            .agg(F.min_by("report_type", "spec_order").alias("report_type")))
    # A file that is not a full match but carries the first two identifying columns of a cloud
    # bill is that bill with missing columns.
    ident = (j.filter(F.col("report_type").isin(CLOUD_REPORTS)
                      & F.array_contains(F.col("_cols"), F.lower(F.col("required")[0])))
             .groupBy("file").agg(F.min_by(F.struct("report_type", "_missing"), "spec_order").alias("_c")))
    return (headers.select("file").join(full, "file", "left").join(ident, "file", "left")
            .select("file", F.coalesce("report_type", F.col("_c.report_type"), F.lit("unknown")).alias("report_type"),
                    F.when(F.coalesce("report_type", F.col("_c.report_type")).isin(CLOUD_REPORTS),
                           F.coalesce(F.col("_c._missing"), F.array().cast("array<string>")))
                    .otherwise(F.array().cast("array<string>")).alias("missing_columns")))


def file_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(file, columns) of delivered CSV files, read from the first line of each file by Spark."""
    text = spark.read.text(paths).withColumn("file", F.input_file_name())
    first = text.groupBy("file").agg(F.first("value").alias("_h"))
    return first.select("file", F.transform(F.split("_h", ","), lambda c: F.trim(F.regexp_replace(c, '"', ""))).alias("columns"))


# ---------------------------------------------------------------- jobs

def reconcile_daily_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reconcile_daily_totals(t.aws_bill, aws_lines(t.aws_bill, t.manifests))


def source_health_job(spark: SparkSession, root: str, as_of: str = "2027-01-01 00:00:00") -> DataFrame:
    t = Tables(spark, root)
    infra = match_infrastructure(t.pod_usage, t.aws_bill, t.azure_bill, t.gcp_bill, t.manifests)
    return source_health(t.manifests, t.price_lists, infra, as_of)


def refresh_ranges_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_ranges(Tables(spark, root).manifests)


def _retention_tables(t: Tables) -> dict:
    return {
        "pod_usage": (t.pod_usage, cluster_date(F.col("interval_start"))),
        "aws_bill": (t.aws_bill, utc_date(F.col("line_item_usage_start_date"))),
        "azure_bill": (t.azure_bill, azure_date(F.col("Date"))),
        "gcp_bill": (t.gcp_bill, utc_date(F.col("usage_start_time"))),
    }


def apply_retention_job(spark: SparkSession, root: str, as_of: str = "2026-12-20", months: int = 1) -> DataFrame:
    return expired_periods(_retention_tables(Tables(spark, root)), as_of, months)


def audit_name_fields_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit_name_fields({n: getattr(t, n) for n in AUDITED_FIELDS})


# ---------------------------------------------------------------- reference SQL (DuckDB, views named after the raw tables)

REFRESH_RANGES_SQL = """
WITH m AS (SELECT *, coalesce(num_processed_files = num_total_files AND manifest_completed_datetime IS NOT NULL, false) AS complete
           FROM manifests),
l AS (SELECT source, provider_type, manifest_id AS latest_manifest_id, complete AS latest_complete FROM (
        SELECT *, row_number() OVER (PARTITION BY source ORDER BY manifest_creation_datetime DESC, manifest_id DESC) AS rn FROM m)
      WHERE rn = 1),
p AS (SELECT source, count(*) AS pending_count,
             min(coalesce(CAST(timezone('UTC', report_start) AS DATE), billing_period_start)) AS pending_start,
             max(coalesce(CAST(timezone('UTC', report_start) AS DATE), last_day(billing_period_start))) AS pending_end
      FROM m WHERE NOT complete GROUP BY source)
SELECT l.source, l.provider_type, l.latest_manifest_id, l.latest_complete, coalesce(p.pending_count, 0) AS pending_count,
       p.pending_start, p.pending_end
FROM l LEFT JOIN p USING (source)
"""

APPLY_RETENTION_SQL = """
WITH r AS (
  SELECT 'pod_usage' AS table_name, source, date_trunc('month', CAST(substr(interval_start, 1, 10) AS DATE))::DATE AS period_start FROM pod_usage
  UNION ALL SELECT 'aws_bill', source, date_trunc('month', CAST(timezone('UTC', line_item_usage_start_date) AS DATE))::DATE FROM aws_bill
  UNION ALL SELECT 'azure_bill', source, date_trunc('month', coalesce(try_strptime("Date", '%Y-%m-%d'), try_strptime("Date", '%m/%d/%Y'))::DATE)::DATE FROM azure_bill
  UNION ALL SELECT 'gcp_bill', source, date_trunc('month', CAST(timezone('UTC', usage_start_time) AS DATE))::DATE FROM gcp_bill)
SELECT table_name, source, period_start, count(*) AS rows FROM r WHERE period_start < DATE '2026-11-01' GROUP BY ALL
"""

AUDIT_NAME_FIELDS_SQL = """
WITH v AS (
  SELECT 'pod_usage' AS table_name, 'namespace' AS field, namespace AS value FROM pod_usage
  UNION ALL SELECT 'pod_usage', 'pod', pod FROM pod_usage
  UNION ALL SELECT 'pod_usage', 'node', node FROM pod_usage
  UNION ALL SELECT 'pod_usage', 'resource_id', resource_id FROM pod_usage
  UNION ALL SELECT 'storage_usage', 'persistentvolumeclaim', persistentvolumeclaim FROM storage_usage
  UNION ALL SELECT 'storage_usage', 'persistentvolume', persistentvolume FROM storage_usage
  UNION ALL SELECT 'storage_usage', 'storageclass', storageclass FROM storage_usage
  UNION ALL SELECT 'node_labels', 'node', node FROM node_labels
  UNION ALL SELECT 'namespace_labels', 'namespace', namespace FROM namespace_labels),
r AS (SELECT *, CASE WHEN contains(value, '<') OR contains(value, '>') OR contains(value, chr(0)) OR contains(value, ';')
                          OR contains(value, '`') OR contains(value, '$(') THEN 'pattern'
                     WHEN length(value) > 253 THEN 'length' END AS reason
      FROM v WHERE value IS NOT NULL AND value <> '')
SELECT table_name, field, value, reason, count(*) AS occurrences FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""

from costlake.plans.attribution import MATCH_INFRASTRUCTURE_SQL
from costlake.plans.cloud import AWS_LATEST_LINES_SQL

SOURCE_HEALTH_SQL = f"""
WITH o AS (SELECT source, max(manifest_creation_datetime) AS last_seen, max(cluster_id) AS cluster_id
           FROM manifests WHERE provider_type = 'OCP' GROUP BY 1),
inf AS ({MATCH_INFRASTRUCTURE_SQL}),
pl AS (SELECT DISTINCT unnest(source_uuids) AS s FROM price_lists)
SELECT source, cluster_id, 'stale' AS issue, last_seen FROM o
WHERE last_seen < TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 3 DAY
UNION ALL
SELECT source, cluster_id, 'no_cost_model', last_seen FROM o
WHERE source NOT IN (SELECT cluster_source FROM inf) AND source NOT IN (SELECT s FROM pl)
"""

RECONCILE_DAILY_TOTALS_SQL = f"""
WITH r AS (SELECT source, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
                  sum(line_item_unblended_cost) AS raw_total FROM aws_bill GROUP BY ALL),
l AS ({AWS_LATEST_LINES_SQL}),
s AS (SELECT source, usage_date, sum(line_item_unblended_cost) AS summary_total FROM l GROUP BY ALL)
SELECT r.source, r.usage_date, raw_total, summary_total,
       CASE WHEN summary_total IS NULL THEN 'missing' ELSE 'mismatch' END AS status
FROM r LEFT JOIN s USING (source, usage_date)
WHERE summary_total IS NULL OR abs(raw_total - summary_total) > 1
"""
