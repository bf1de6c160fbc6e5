"""Steps over hourly pod rows, the largest table, shuffle them few times."""

from pyspark.sql import functions as F

from costlake.operators.deliveries import POD_MEASURES
from costlake.plans.cluster import enabled_label_ledger_job, labelled_pod_ledger
from costlake.plans.ledger import cloud_cost_layer_job, cluster_daily_ledger


def made_up_reports(spark):
    """Two hours of four pods with their labels, and a claim of each."""
    name = lambda prefix: F.concat(F.lit(prefix), (F.col("id") % 4).cast("string"))
    hour = F.format_string("2026-10-01 %02d:00:00 +0000 UTC", F.floor(F.col("id") / 4))
    storage = ["persistentvolumeclaim_capacity_bytes", "persistentvolumeclaim_capacity_byte_seconds",
               "volume_request_storage_byte_seconds", "persistentvolumeclaim_usage_byte_seconds"]
    rows = spark.range(8).select(
        name("s").alias("source"), (F.col("id") % 4).alias("manifest_id"), hour.alias("interval_start"), name("n").alias("namespace"),
        name("p").alias("pod"), name("m").alias("node"), F.lit(None).cast("string").alias("node_role"),
        name("label_app:a").alias("pod_labels"), F.concat(F.lit("label_hour:"), F.floor(F.col("id") / 4).cast("string")).alias("node_labels"),
        name("label_team:t").alias("namespace_labels"), name("c").alias("persistentvolumeclaim"), name("v").alias("persistentvolume"),
        name("k").alias("storageclass"), *[F.lit(3600.0).alias(c) for c in POD_MEASURES + storage])
    manifests = spark.range(4).select(F.col("id").alias("manifest_id"), name("s").alias("source"), name("c").alias("cluster_id"),
                                      F.lit("2026-10-02").cast("timestamp").alias("manifest_creation_datetime"))
    return rows, manifests


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_labelled_ledger(spark):
    rows, manifests = made_up_reports(spark)
    ledger = labelled_pod_ledger(rows, rows, rows, manifests)
    assert shuffles(ledger) <= 8
    assert {(r.source, r.labels["hour"], r.labels["app"], r.labels["team"], r.cpu_usage_core_hours) for r in ledger.collect()} == {
        (f"s{n}", str(hour), f"a{n}", f"t{n}", 1.0) for n in range(4) for hour in range(2)}


def test_cluster_ledger(spark):
    rows, manifests = made_up_reports(spark)
    ledger = cluster_daily_ledger(rows, rows, rows, rows, manifests)
    assert shuffles(ledger) <= 20
    assert ledger.where("namespace = 'Worker unallocated'").agg(F.sum("cpu_usage_core_hours")).first()[0] == 0


def test_labels_that_are_not_enabled_leave_before_rows_are_shuffled(spark, tmp_path):
    rows, manifests = made_up_reports(spark)
    rows = rows.withColumn("pod_labels", F.concat("pod_labels", F.lit("|label_pod:"), "pod", F.lit("|label_app:b|app:c:d")))
    tables = {"pod_usage": rows, "node_labels": rows, "namespace_labels": rows, "manifests": manifests}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    ledger = enabled_label_ledger_job(spark, str(tmp_path))
    plan = ledger._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RepartitionByExpression [source") < plan.rindex("regexp_extract_all(coalesce(pod_labels")
    assert {(r.source, r.usage_date.day, tuple(sorted(r.labels.items())), r.cpu_usage_core_hours) for r in ledger.collect()} == {
        (f"s{n}", 1, (("app", "b"), ("team", f"t{n}")), 2.0) for n in range(4)}


def test_attributed_cost_reads_cleaned_pod_rows_that_are_stored(spark, sf_small):
    plan = cloud_cost_layer_job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [source" not in plan
