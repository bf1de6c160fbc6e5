"""A catalogue of tag values that grows with every delivery.

The catalogue is a stored table with one row for each value of a tag key that an owner (an account, project or
namespace) used in a month. Merging a delivery adds the values that are new; it compares them with the
catalogue of the same scopes and months only, never with earlier deliveries. A value once seen stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions.labels import azure_tags, kv_array_to_map, parse_cluster_labels
from costlake.functions.times import azure_date, cluster_date, utc_date
from costlake.plans.cloud import azure_tags_sql, kv_map_sql
from costlake.plans.cluster import labels_sql
from costlake.session import new_folder, path_exists
from costlake.sources.tables import Tables

CATALOG = "key string, owner string, value string, scope string, month date"
ENABLED_KEYS = ("environment", "app", "tier")


def tag_values(rows: DataFrame, scope: str, day: Column, owner: str, tags: Column) -> DataFrame:
    """The distinct tag values in some rows, in the shape of the catalogue."""
    texts = rows.select(F.trunc(day, "month").alias("month"), F.col(owner).alias("owner"), tags.alias("tags"))
    values = texts.select("month", "owner", F.explode("tags").alias("key", "value")).where("value is not null")
    return values.select("key", "owner", "value", F.lit(scope).alias("scope"), "month").distinct()


def delivered_tags(azure: DataFrame, gcp: DataFrame, storage: DataFrame) -> DataFrame:
    """Tag values of Azure and GCP lines and of volumes and claims."""
    labels = lambda name: tag_values(storage, "Storage", cluster_date(F.col("interval_start")), "namespace", parse_cluster_labels(F.col(name)))
    return (tag_values(azure, "Azure", azure_date(F.col("Date")), "SubscriptionId", azure_tags(F.col("Tags")))
            .union(tag_values(gcp, "GCP", utc_date(F.col("usage_start_time")), "project_id", kv_array_to_map(F.col("labels"))))
            .union(labels("persistentvolume_labels")).union(labels("persistentvolumeclaim_labels")).distinct())


def merge_tags(found: DataFrame, path: str, enabled: tuple[str, ...] = ENABLED_KEYS) -> None:
    """Add the values of enabled keys that the catalogue under ``path`` lacks. Merging again adds nothing."""
    found = found.where(F.col("key").isin(*enabled))
    if path_exists(found.sparkSession, path):
        found = found.checkpoint(eager=True)
        months = F.broadcast(found.select("scope", "month").distinct())  # a row per scope and month
        known = found.sparkSession.read.schema(CATALOG).parquet(path).join(months, ["scope", "month"], "left_semi")
        same = [found[name].eqNullSafe(known[name]) for name in found.columns]
        found = found.join(known, same, "left_anti")
    found.repartition("scope", "month").write.mode("append").partitionBy("scope", "month").parquet(path)


def read_catalog(spark: SparkSession, path: str, enabled: tuple[str, ...] = ENABLED_KEYS) -> DataFrame:
    """The sorted values of each enabled key per scope, month and owner."""
    rows = spark.read.schema(CATALOG).parquet(path).where(F.col("key").isin(*enabled))
    return rows.groupBy("scope", "month", "key", "owner").agg(F.array_sort(F.collect_set("value")).alias("values"))


# ---------------------------------------------------------------- jobs

def merge_tag_catalog_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Catch up with all deliveries in the order they were made, a month of them at a time."""
    t, path = Tables(spark, root), path or new_folder(spark, "tag_catalog")
    made = t.manifests.select("manifest_id", F.trunc("manifest_creation_datetime", "month").alias("made"))
    bills = [df.join(made, "manifest_id", "left") for df in (t.azure_bill, t.gcp_bill, t.storage_usage)]
    months = [r["made"] for r in made.select("made").distinct().orderBy("made").collect() if r["made"]]
    for month in [*months, None]:  # rows without a known delivery come last
        merge_tags(delivered_tags(*[df.where(F.col("made").eqNullSafe(F.lit(month))) for df in bills]), path)
    return read_catalog(spark, path)


# ---------------------------------------------------------------- reference SQL (DuckDB, views named after the raw tables)

MERGE_TAG_CATALOG_SQL = f"""
WITH t AS (
  SELECT 'Azure' AS scope, coalesce(try_strptime("Date", '%Y-%m-%d'), try_strptime("Date", '%m/%d/%Y'))::DATE AS day, SubscriptionId AS owner, {azure_tags_sql('Tags')} AS tags FROM azure_bill
  UNION ALL SELECT 'GCP', CAST(timezone('UTC', usage_start_time) AS DATE), project_id, {kv_map_sql('labels')} FROM gcp_bill
  UNION ALL SELECT 'Storage', CAST(substr(interval_start, 1, 10) AS DATE), namespace, {labels_sql('persistentvolume_labels')} FROM storage_usage
  UNION ALL SELECT 'Storage', CAST(substr(interval_start, 1, 10) AS DATE), namespace, {labels_sql('persistentvolumeclaim_labels')} FROM storage_usage),
e AS (SELECT scope, date_trunc('month', day)::DATE AS month, owner, unnest(map_entries(tags)) AS tag FROM t)
SELECT scope, month, tag.key AS key, owner, list_sort(list(DISTINCT tag.value)) AS "values"
FROM e WHERE tag.key IN ('environment', 'app', 'tier') AND tag.value IS NOT NULL GROUP BY ALL
"""
