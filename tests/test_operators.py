"""Kernels against brute force and invariants, on rows built here."""

import datetime as dt
import os
import tempfile

import numpy as np

from pyspark.sql import functions as F

from costlake.operators.allocation import spread
from costlake.operators.deliveries import delivery_stats, latest_aws_lines
from costlake.operators.pricing import effective_price_list
from costlake.plans.forecast import T_975, drop_outliers, forecast, t_975, t_quantile_975
from costlake.plans.ledger import replace_pending_days
from costlake.sources.tables import PRICE_LISTS


def test_spread_nets_to_zero_and_skips_weightless_groups(spark):
    pool = spark.createDataFrame([("c1", 10.0), ("c2", 5.0)], "g string, pool double")
    weights = spark.createDataFrame([("c1", "a", 1.0), ("c1", "b", 3.0), ("c2", "a", 0.0)],
                                    "g string, namespace string, weight double")
    donors = pool.select("g", F.lit("Platform").alias("namespace"), (-F.col("pool")).alias("distributed_cost"))
    out = {(r["g"], r["namespace"]): r["distributed_cost"] for r in spread(pool, weights, ["g"], donors).collect()}
    assert out == {("c1", "a"): 2.5, ("c1", "b"): 7.5, ("c1", "Platform"): -10.0}


def test_kept_delivery_needs_strictly_more_hours(spark):
    rows = []
    for m, hours in ((1, 12), (2, 24), (3, 24)):
        rows += [("s", m, f"2026-10-01 {h:02d}:00:00 +0000 UTC") for h in range(hours)]
    rows += [("s", 2, "2026-10-01 00:00:00 +0000 UTC")]  # an exact copy adds no hour
    report = spark.createDataFrame(rows, "source string, manifest_id long, interval_start string")
    manifests = spark.createDataFrame(
        [(1, dt.datetime(2026, 10, 2, 1)), (2, dt.datetime(2026, 10, 2, 2)), (3, dt.datetime(2026, 10, 2, 3))],
        "manifest_id long, manifest_creation_datetime timestamp")
    kept = {r["manifest_id"]: (r["hours"], r["rows"], r["kept"]) for r in delivery_stats(report, manifests).collect()}
    assert kept == {1: (12, 12, False), 2: (24, 25, True), 3: (24, 24, False)}


def test_latest_line_copy(spark):
    aws = spark.createDataFrame([("L1", 1, 1.0), ("L1", 2, 2.0), ("L2", 1, 3.0), ("L2", 3, 4.0)],
                                "identity_line_item_id string, manifest_id long, line_item_unblended_cost double")
    manifests = spark.createDataFrame([(1, dt.datetime(2026, 11, 1)), (2, dt.datetime(2026, 12, 1)), (3, dt.datetime(2026, 12, 1))],
                                      "manifest_id long, manifest_creation_datetime timestamp")
    got = {r["identity_line_item_id"]: r["line_item_unblended_cost"] for r in latest_aws_lines(aws, manifests).collect()}
    assert got == {"L1": 2.0, "L2": 4.0}


def test_price_list_choice(spark):
    lists = spark.createDataFrame([
        (1, "m", ["s"], dt.date(2026, 10, 1), dt.date(2026, 12, 31), 2, dt.datetime(2026, 9, 1)),
        (2, "m", ["s"], dt.date(2026, 11, 1), dt.date(2026, 11, 30), 1, dt.datetime(2026, 9, 1)),
        (3, "m", ["s"], dt.date(2026, 12, 1), dt.date(2026, 12, 31), 2, dt.datetime(2026, 10, 1)),
    ], "price_list_id long, cost_model_id string, source_uuids array<string>, effective_start_date date, "
       "effective_end_date date, priority int, updated_timestamp timestamp")
    for c in PRICE_LISTS.fieldNames():
        if c not in lists.columns:
            lists = lists.withColumn(c, F.lit(None).cast(PRICE_LISTS[c].dataType))
    months = spark.createDataFrame([("s", dt.date(2026, m, 1)) for m in (9, 10, 11, 12)], "source string, month date")
    got = {r["month"].month: r["price_list_id"] for r in effective_price_list(months, lists).collect()}
    assert got == {9: None, 10: 1, 11: 2, 12: 3}


def test_t_quantiles():
    assert abs(T_975[10] - 2.228139) < 1e-5
    assert abs(T_975[6] - 2.446912) < 1e-5
    assert abs(T_975[29] - 2.045230) < 1e-5


def test_t_quantiles_beyond_table(spark):
    got = spark.range(1).select(t_975(F.lit(100)).alias("a"), t_975(F.lit(1000)).alias("b")).first()
    assert abs(got["a"] - 1.983972) < 1e-5
    assert abs(got["b"] - 1.962339) < 1e-5


def test_noisy_series_matches_brute_force_fit(spark):
    rng = np.random.default_rng(7)
    xs = np.array([d for d in range(90) if d % 7 != 3], dtype=float)
    ys = 50.0 + 1.5 * xs + rng.normal(0, 12.0, len(xs))
    origin = dt.date(2026, 9, 1)
    rows = [("a", origin + dt.timedelta(days=int(x)), float(y)) for x, y in zip(xs, ys)]
    hist = spark.createDataFrame(rows, "account string, usage_date date, cost double")
    out = forecast(hist, "2026-09-01", "2026-12-01", "2026-12-05").orderBy("usage_date").collect()
    n = len(xs)
    b, a = np.polyfit(xs, ys, 1)
    rss = float(((ys - (a + b * xs)) ** 2).sum())
    sxx = float(((xs - xs.mean()) ** 2).sum())
    s = (rss / (n - 2)) ** 0.5
    t = t_quantile_975(n - 2)
    assert len(out) == 5
    for r in out:
        x = (r["usage_date"] - origin).days
        v = a + b * x
        half = t * s * (1 + 1 / n + (x - xs.mean()) ** 2 / sxx) ** 0.5
        assert abs(r["value"] - round(v, 3)) <= 0.0011
        assert abs(r["lower"] - round(v - half, 3)) <= 0.0011
        assert abs(r["upper"] - round(v + half, 3)) <= 0.0011
        assert abs(r["r_squared"] - (1 - rss / float(((ys - ys.mean()) ** 2).sum()))) < 1e-9


def test_linear_series_is_predicted_exactly(spark):
    rows = [("a", dt.date(2026, 11, 19) + dt.timedelta(days=d), 10.0 + 2.0 * d) for d in range(0, 31) if d % 3]
    hist = spark.createDataFrame(rows, "account string, usage_date date, cost double")
    out = forecast(hist, "2026-11-19", "2026-12-20", "2026-12-31").collect()
    assert len(out) == 12
    for r in out:
        x = (r["usage_date"] - dt.date(2026, 11, 19)).days
        assert r["value"] == round(10.0 + 2.0 * x, 3) == r["lower"] == r["upper"]
        assert r["r_squared"] == 1.0
    short = spark.createDataFrame(rows[:7], "account string, usage_date date, cost double")
    assert forecast(short, "2026-11-19", "2026-12-20", "2026-12-31").count() == 0


def test_replace_pending_days_is_idempotent(spark):
    stored = spark.createDataFrame([("s", dt.date(2026, 11, d), float(d)) for d in (1, 2, 3)] + [("t", dt.date(2026, 11, 2), 9.0)],
                                   "source string, usage_date date, v double")
    recomputed = spark.createDataFrame([("s", dt.date(2026, 11, 2), 20.0)], "source string, usage_date date, v double")
    scope = spark.createDataFrame([("s", dt.date(2026, 11, 2), dt.date(2026, 11, 3))],
                                  "source string, pending_start date, pending_end date")
    once = replace_pending_days(stored, recomputed, scope)
    twice = replace_pending_days(once, recomputed, scope)
    want = {("s", 1, 1.0), ("s", 2, 20.0), ("t", 2, 9.0)}
    assert {(r[0], r[1].day, r[2]) for r in once.collect()} == want
    assert {(r[0], r[1].day, r[2]) for r in twice.collect()} == want


def test_flat_series_is_exact_with_full_fit(spark):
    rows = [("a", dt.date(2026, 11, 19) + dt.timedelta(days=d), 5.0) for d in range(10)]
    out = forecast(spark.createDataFrame(rows, "account string, usage_date date, cost double"),
                   "2026-11-19", "2026-12-20", "2026-12-22").collect()
    assert len(out) == 3
    assert all((r["value"], r["lower"], r["upper"], r["r_squared"]) == (5.0, 5.0, 5.0, 1.0) for r in out)


def test_outlier_day_is_dropped_before_the_fit(spark):
    # Ten days rising by 1 from 10, plus one spike of 1000 on day 5.
    rows = [("a", dt.date(2026, 11, 19) + dt.timedelta(days=d), 10.0 + d) for d in range(10) if d != 5]
    rows.append(("a", dt.date(2026, 11, 24), 1000.0))
    daily = spark.createDataFrame(rows, "account string, usage_date date, cost double")
    flagged = {r["usage_date"].day: r["kept"] for r in drop_outliers(daily).collect()}
    assert flagged[24] is False and sum(flagged.values()) == 9
    out = forecast(drop_outliers(daily).filter("kept"), "2026-11-19", "2026-12-20", "2026-12-20").first()
    assert out["value"] == 41.0 and out["r_squared"] == 1.0
