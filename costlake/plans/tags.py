"""Tag and label keys: discovery, catalogues, listings and child-to-parent key mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions import gpu as G
from costlake.functions.labels import (
    aws_cost_category, aws_tags, azure_tags, kv_array_to_map, parse_cluster_labels,
)
from costlake.functions.times import cluster_date, utc_date
from costlake.plans.cloud import aws_lines
from costlake.sources.tables import Tables

# Keys are enabled automatically for these providers until this many keys are enabled.
ENABLED_KEY_LIMIT = 200
AUTO_ENABLED_PROVIDERS = ["AWS", "Azure"]


def _keys(df: DataFrame, provider: str, m: Column) -> DataFrame:
    return df.select(F.explode(F.map_keys(m)).alias("key")).distinct().select(F.lit(provider).alias("provider"), "key")


def discover_tag_keys(aws: DataFrame, azure: DataFrame, gcp: DataFrame, pods: DataFrame, storage: DataFrame,
                      known: DataFrame | None = None, limit: int = ENABLED_KEY_LIMIT) -> DataFrame:
    """Every (provider, key) seen; new AWS and Azure keys are enabled in (provider, key) order
    until ``limit`` keys are enabled overall, other providers' keys start disabled.

    ``known`` (provider, key, enabled) holds already registered keys; they keep their state
    and count towards the limit."""
    keys = (_keys(aws, "AWS", aws_tags(aws.columns))
            .unionByName(_keys(aws, "AWS_category", aws_cost_category(aws.columns)))
            .unionByName(_keys(azure, "Azure", azure_tags(F.col("Tags"))))
            .unionByName(_keys(gcp, "GCP", kv_array_to_map(F.col("labels"))))
            .unionByName(_keys(pods.select("pod_labels").distinct(), "OCP", parse_cluster_labels(F.col("pod_labels"))))
            .unionByName(_keys(storage.select("persistentvolume_labels").distinct(), "OCP",
                               parse_cluster_labels(F.col("persistentvolume_labels"))))
            .unionByName(_keys(storage.select("persistentvolumeclaim_labels").distinct(), "OCP",
                               parse_cluster_labels(F.col("persistentvolumeclaim_labels"))))
            .distinct())
    if known is None:
        known = keys.sparkSession.createDataFrame([], "provider string, key string, enabled boolean")
    new = keys.join(known.select("provider", "key"), ["provider", "key"], "left_anti")
    already = known.agg(F.coalesce(F.sum(F.col("enabled").cast("int")), F.lit(0)).alias("_already"))
    auto = new.filter(F.col("provider").isin(AUTO_ENABLED_PROVIDERS))
    ranked = (auto.withColumn("_rn", F.row_number().over(Window.orderBy("provider", "key")))
              .crossJoin(F.broadcast(already))
              .select("provider", "key", (F.col("_rn") + F.col("_already") <= limit).alias("enabled")))
    rest = new.join(auto, ["provider", "key"], "left_anti").withColumn("enabled", F.lit(False))
    return known.unionByName(ranked).unionByName(rest)


def tag_catalog(lines: DataFrame, pods: DataFrame) -> DataFrame:
    """Per scope and month: each tag pair with the sorted distinct owners (accounts or namespaces)."""
    a = (lines.select(F.lit("AWS").alias("scope"), F.trunc("usage_date", "month").alias("month"),
                      F.col("line_item_usage_account_id").alias("owner"), F.explode("tags").alias("key", "value")))
    o = (pods.select(F.lit("OCP").alias("scope"), F.trunc(cluster_date(F.col("interval_start")), "month").alias("month"),
                     F.col("namespace").alias("owner"), "pod_labels").distinct()
         .select("scope", "month", "owner", F.explode(parse_cluster_labels(F.col("pod_labels"))).alias("key", "value")))
    return (a.unionByName(o).groupBy("scope", "month", "key", "value")
            .agg(F.array_sort(F.collect_set("owner")).alias("owners")))


def _rename(k: Column, mapping: dict[str, str]) -> Column:
    out = k
    for child, parent in mapping.items():
        out = F.when(k == child, F.lit(parent)).otherwise(out)
    return out


def tag_values_listing(pods: DataFrame, start: str, end: str, mapping: dict[str, str], search: str | None) -> DataFrame:
    """Each label key (children folded into parents) with its sorted distinct values in a period."""
    d = cluster_date(F.col("interval_start"))
    p = pods.filter(d.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    kv = p.select("pod_labels").distinct().select(F.explode(parse_cluster_labels(F.col("pod_labels"))).alias("key", "value"))
    kv = kv.withColumn("key", _rename(F.col("key"), mapping))
    if search:
        kv = kv.filter(F.lower("key").contains(search.lower()))
    return (kv.groupBy("key").agg(F.array_sort(F.collect_set("value")).alias("values"))
            .withColumn("count", F.size("values")))


def remap_tags(tags: Column, mapping: dict[str, str]) -> Column:
    """Rename child keys to parents. If any child and its parent are both present, every child
    key is dropped instead. Two children of one parent: the alphabetically first child wins."""
    children = sorted(mapping)
    conflict = F.lit(False)
    for c in children:
        conflict = conflict | (F.map_contains_key(tags, c) & F.map_contains_key(tags, mapping[c]))
    base = F.map_filter(tags, lambda k, v: ~k.isin(children))
    parents = sorted(set(mapping.values()))
    entries = []
    for p in parents:
        kids = sorted(c for c in children if mapping[c] == p)
        entries.append(F.struct(F.lit(p).alias("key"),
                                F.coalesce(*[F.try_element_at(tags, F.lit(c)) for c in kids]).alias("value")))
    renamed = F.map_from_entries(F.filter(F.array(*entries), lambda e: e["value"].isNotNull()))
    return F.when(conflict, base).otherwise(F.map_concat(base, renamed))


def remap_child_tags(lines: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return (lines.withColumn("tags_out", remap_tags(F.col("tags"), mapping))
            .groupBy("usage_date", F.col("line_item_usage_account_id").alias("account_id"),
                     F.col("line_item_resource_id").alias("resource_id"), "tags_out")
            .agg(F.sum("line_item_unblended_cost").alias("unblended_cost")))


def enrich_gpu_mig(gpu: DataFrame) -> DataFrame:
    """Normalised vendor and model, and MIG slice facts, per distinct GPU description."""
    d = gpu.select("gpu_vendor_name", "gpu_model_name", "mig_profile", "mig_strategy").distinct()
    ms = G.max_slices(F.col("gpu_model_name"))
    valid = F.col("mig_profile").isNotNull() & ms.isNotNull()
    slices = F.when(valid, G.profile_slices(F.col("mig_profile")))
    return d.select(
        "gpu_vendor_name", "gpu_model_name", F.col("mig_profile").alias("mig_profile_in"), "mig_strategy",
        G.vendor(F.col("gpu_vendor_name")).alias("vendor"), G.model(F.col("gpu_model_name")).alias("model"),
        F.when(valid, F.col("mig_profile")).alias("mig_profile"), ms.alias("max_slices"), slices.alias("slice_count"),
        F.when(valid, G.profile_memory_gb(F.col("mig_profile")).cast("bigint") * 1024).alias("mig_memory_mib"),
        F.when(slices.isNull(), F.lit(1.0)).otherwise(slices / ms).alias("slice_fraction"))


# ---------------------------------------------------------------- jobs

def discover_tag_keys_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return discover_tag_keys(t.aws_bill, t.azure_bill, t.gcp_bill, t.pod_usage, t.storage_usage)


def tag_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    # Catalogue membership does not depend on which delivery of a line is kept.
    t = Tables(spark, root)
    a = t.aws_bill
    lines = a.select(utc_date(F.col("line_item_usage_start_date")).alias("usage_date"), "line_item_usage_account_id",
                     aws_tags(a.columns).alias("tags"))
    return tag_catalog(lines, t.pod_usage)


def tag_values_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_values_listing(Tables(spark, root).pod_usage, "2026-12-01", "2026-12-20", {"team": "owner"}, "e")


# Child -> parent tag key mapping of the example report.
EXAMPLE_TAG_MAPPING = {"environment": "env", "team": "owner", "openshift_project": "project"}


def remap_child_tags_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return remap_child_tags(aws_lines(t.aws_bill, t.manifests), EXAMPLE_TAG_MAPPING)


def enrich_gpu_mig_job(spark: SparkSession, root: str) -> DataFrame:
    return enrich_gpu_mig(Tables(spark, root).gpu_usage)


# ---------------------------------------------------------------- reference SQL (DuckDB, views named after the raw tables)

ENRICH_GPU_MIG_SQL = """
WITH d AS (SELECT DISTINCT gpu_vendor_name, gpu_model_name, mig_profile, mig_strategy FROM gpu_usage),
x AS (SELECT *, CASE WHEN contains(gpu_model_name, 'A100') OR contains(gpu_model_name, 'H100') THEN 7
                     WHEN contains(gpu_model_name, 'A30') THEN 4 END AS ms FROM d)
SELECT gpu_vendor_name, gpu_model_name, mig_profile AS mig_profile_in, mig_strategy,
       CASE WHEN gpu_vendor_name IN ('nvidia_com_gpu', 'nvidia.com/gpu') THEN 'nvidia' ELSE lower(gpu_vendor_name) END AS vendor,
       replace(replace(gpu_model_name, '-', ' '), '_', ' ') AS model,
       CASE WHEN mig_profile IS NOT NULL AND ms IS NOT NULL THEN mig_profile END AS mig_profile,
       CAST(ms AS INTEGER) AS max_slices,
       CASE WHEN mig_profile IS NOT NULL AND ms IS NOT NULL THEN TRY_CAST(regexp_extract(mig_profile, '(\\d+)g\\.', 1) AS INTEGER) END AS slice_count,
       CASE WHEN mig_profile IS NOT NULL AND ms IS NOT NULL THEN TRY_CAST(regexp_extract(mig_profile, '(\\d+)gb', 1) AS BIGINT) * 1024 END AS mig_memory_mib,
       CASE WHEN mig_profile IS NOT NULL AND ms IS NOT NULL AND TRY_CAST(regexp_extract(mig_profile, '(\\d+)g\\.', 1) AS INTEGER) IS NOT NULL
            THEN TRY_CAST(regexp_extract(mig_profile, '(\\d+)g\\.', 1) AS DOUBLE) / ms ELSE 1.0 END AS slice_fraction
FROM x
"""

from costlake.plans.cloud import AWS_LATEST_LINES_SQL, AWS_TAGS_MAP_SQL, kv_map_sql
from costlake.plans.cluster import labels_sql

TAG_CATALOG_SQL = f"""
WITH a AS (SELECT 'AWS' AS scope, date_trunc('month', CAST(timezone('UTC', line_item_usage_start_date) AS DATE))::DATE AS month,
                  line_item_usage_account_id AS owner, unnest(map_entries({AWS_TAGS_MAP_SQL})) AS e FROM aws_bill),
o AS (SELECT 'OCP' AS scope, date_trunc('month', CAST(substr(interval_start, 1, 10) AS DATE))::DATE AS month, namespace AS owner,
             unnest(map_entries({labels_sql('pod_labels')})) AS e FROM pod_usage),
u AS (SELECT * FROM a UNION ALL SELECT * FROM o)
SELECT scope, month, e.key AS key, e.value AS value, list_sort(list(DISTINCT owner) FILTER (WHERE owner IS NOT NULL)) AS owners
FROM u GROUP BY scope, month, e.key, e.value
"""

TAG_VALUES_LISTING_SQL = f"""
WITH p AS (SELECT unnest(map_entries({labels_sql('pod_labels')})) AS e FROM pod_usage
           WHERE CAST(substr(interval_start, 1, 10) AS DATE) BETWEEN DATE '2026-12-01' AND DATE '2026-12-20'),
k AS (SELECT CASE WHEN e.key = 'team' THEN 'owner' ELSE e.key END AS key, e.value AS value FROM p)
SELECT key, list_sort(list(DISTINCT value)) AS "values", CAST(count(DISTINCT value) AS INTEGER) AS count
FROM k WHERE contains(lower(key), 'e') GROUP BY key
"""

REMAP_CHILD_TAGS_SQL = f"""
WITH l AS ({AWS_LATEST_LINES_SQL})
SELECT usage_date, line_item_usage_account_id AS account_id, line_item_resource_id AS resource_id,
       map_from_entries(list_filter([
         {{'key': 'app', 'value': resource_tags_user_app}}, {{'key': 'env', 'value': resource_tags_user_environment}},
         {{'key': 'openshift_cluster', 'value': resource_tags_user_openshift_cluster}},
         {{'key': 'openshift_node', 'value': resource_tags_user_openshift_node}},
         {{'key': 'project', 'value': resource_tags_user_openshift_project}},
         {{'key': 'owner', 'value': resource_tags_user_team}}], lambda e: e.value IS NOT NULL AND e.value <> '')) AS tags_out,
       sum(line_item_unblended_cost) AS unblended_cost
FROM l GROUP BY ALL
"""

DISCOVER_TAG_KEYS_SQL = f"""
WITH a AS (SELECT DISTINCT 'AWS' AS provider, unnest(map_keys({AWS_TAGS_MAP_SQL})) AS key FROM aws_bill),
ac AS (SELECT DISTINCT 'AWS_category', 'cost_center' FROM aws_bill WHERE cost_category_cost_center <> ''),
zt AS (SELECT CASE WHEN trim(coalesce(Tags, '')) = '' THEN '{{}}' WHEN starts_with(trim(Tags), '{{') THEN trim(Tags)
                   ELSE '{{' || trim(Tags) || '}}' END AS j FROM azure_bill),
z AS (SELECT DISTINCT 'Azure', unnest(json_keys(j)) FROM zt WHERE json_valid(j) AND json_type(j) = 'OBJECT'),
g AS (SELECT DISTINCT 'GCP', unnest(map_keys({kv_map_sql('labels')})) FROM gcp_bill),
o AS (SELECT DISTINCT 'OCP', unnest(map_keys({labels_sql('pod_labels')})) FROM pod_usage
      UNION SELECT DISTINCT 'OCP', unnest(map_keys({labels_sql('persistentvolume_labels')})) FROM storage_usage
      UNION SELECT DISTINCT 'OCP', unnest(map_keys({labels_sql('persistentvolumeclaim_labels')})) FROM storage_usage),
k AS (SELECT * FROM a UNION SELECT * FROM ac UNION SELECT * FROM z UNION SELECT * FROM g UNION SELECT * FROM o),
r AS (SELECT provider, key, row_number() OVER (ORDER BY provider, key) AS rn FROM k WHERE provider IN ('AWS', 'Azure'))
SELECT k.provider, k.key, coalesce(r.rn <= 200, false) AS enabled FROM k LEFT JOIN r USING (provider, key)
"""
