"""Invariants of the jobs on the sample and odd tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from costlake.functions.times import cluster_date, utc_date
from costlake.operators.deliveries import clean_pods
from costlake.plans import attribution, cloud, cluster, extracts, ingest, quality, reports
from costlake.plans.cloud import aws_lines
from costlake.sources.tables import Tables

FOLDERS = ["sf_small", "odd"]


def _close(a, b, tol=1e-6):
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize("folder", FOLDERS)
def test_node_cost_shares_sum_to_bill(spark, request, folder):
    root = request.getfixturevalue(folder)
    out = attribution.attribute_node_cost_job(spark, root)
    for r in out.groupBy("usage_date", "node").agg(F.sum("share").alias("s")).collect():
        assert _close(r["s"], 1.0), r


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_n_and_others_add_up(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = Tables(spark, root)
    lines = reports.in_period(aws_lines(t.aws_bill, t.manifests), "2026-12-01", "2026-12-20")
    totals = {r[0]: r[1] for r in lines.groupBy("usage_date").agg(F.sum("line_item_unblended_cost")).collect()}
    got = {r[0]: r[1] for r in reports.top_services_with_others_job(spark, root)
           .groupBy("usage_date").agg(F.sum("unblended_cost")).collect()}
    assert got.keys() == totals.keys()
    assert all(_close(got[d], totals[d]) for d in totals)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rollup_levels_add_up(spark, request, folder):
    root = request.getfixturevalue(folder)
    r = cloud.cost_rollup_job(spark, root)
    per = r.groupBy("usage_date", "level").agg(F.sum("unblended_cost").alias("u")).collect()
    total = {x["usage_date"]: x["u"] for x in per if x["level"] == "total"}
    assert all(_close(x["u"], total[x["usage_date"]]) for x in per)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_counts(spark, request, folder):
    root = request.getfixturevalue(folder)
    a = spark.read.parquet(f"{root}/aws_bill.parquet")
    exact = (a.groupBy(utc_date(F.col("line_item_usage_start_date")).alias("usage_date"),
                       F.col("line_item_usage_account_id").alias("account"), F.col("line_item_product_code").alias("service"))
             .agg(F.count_distinct(F.when(F.col("line_item_resource_id") != "", F.col("line_item_resource_id"))).alias("n")))
    j = cloud.approx_resource_counts_job(spark, root).join(exact, ["usage_date", "account", "service"], "full").collect()
    assert all(r["n"] is not None and r["distinct_resources"] is not None for r in j)
    small = [r for r in j if r["n"] < 100]
    assert all(r["distinct_resources"] == r["n"] for r in small)
    big = [r for r in j if r["n"] >= 100]
    assert sum(abs(r["distinct_resources"] - r["n"]) <= 0.05 * r["n"] for r in big) >= 0.95 * len(big)


@pytest.mark.parametrize("folder", FOLDERS)
def test_usage_plus_idle_is_capacity(spark, request, folder):
    root = request.getfixturevalue(folder)
    idle = cluster.unallocated_capacity_job(spark, root)
    cap = cluster.node_capacity_daily_job(spark, root)
    t = Tables(spark, root)
    used = cluster.pod_ledger(clean_pods(t.pod_usage, t.manifests), ["source", "usage_date", "node"])
    j = idle.join(cap, ["source", "usage_date", "node"]).join(used, ["source", "usage_date", "node"]).collect()
    assert j
    for r in j:
        assert _close(r["unallocated_cpu_effective_core_hours"] + r["cpu_effective_core_hours"], r["node_cpu_core_hours"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_labelled_ledger_sums_to_plain_ledger(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = Tables(spark, root)
    labelled = (cluster.pod_daily_summary_job(spark, root).groupBy("source", "usage_date", "namespace", "node")
                .agg(F.sum("cpu_usage_core_hours").alias("a")))
    plain = cluster.pod_ledger(clean_pods(t.pod_usage, t.manifests))
    j = labelled.join(plain, ["source", "usage_date", "namespace", "node"], "full").collect()
    assert all(r["a"] is not None and r["cpu_usage_core_hours"] is not None and _close(r["a"], r["cpu_usage_core_hours"])
               for r in j)


@pytest.mark.parametrize("folder", FOLDERS)
def test_retention_splits_rows_exactly(spark, request, folder):
    root = request.getfixturevalue(folder)
    pods = Tables(spark, root).pod_usage
    day = cluster_date(F.col("interval_start"))
    expired = quality.expired_periods({"pod_usage": (pods, day)}, "2026-12-20", 1)
    gone = expired.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    assert quality.retained_rows(pods, day, "2026-12-20", 1).count() + gone == pods.count()


def test_stored_line_items_and_extract_folders(spark, sf_small):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    items = ingest.ingest_cluster_usage_job(spark, sf_small)
    ingest.store_hourly(items, os.path.join(base, "pods"))
    back = spark.read.parquet(os.path.join(base, "pods"))
    assert back.count() == items.count()
    assert {"source", "year", "month", "day"} <= set(back.columns)
    extracts.write_vendor_extract(extracts.vendor_spend_extract_job(spark, sf_small), os.path.join(base, "vendor"))
    months = [d for d in os.listdir(os.path.join(base, "vendor")) if d.startswith("month=")]
    assert months and all(any(x.startswith("day=") for x in os.listdir(os.path.join(base, "vendor", m))) for m in months)
