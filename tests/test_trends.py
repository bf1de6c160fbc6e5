"""Trends of built series against a fit by hand, and tail probabilities against known values."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from costlake.plans.trends import cost_trends, t_tail

ORIGIN = date(2026, 11, 19)


def test_tail_probabilities(spark):
    """Quantiles of printed tables, and closed forms for one and two degrees of freedom."""
    known = [(12.706204736174694, 1, 0.05), (1.0, 1, 0.5), (4.302652729749462, 2, 0.05), (2.2281388519862744, 10, 0.05), (2.7563859036706049, 29, 0.01),
             (-2.0452296421327034, 29, 0.05), (0.0, 7, 1.0), (math.inf, 9, 0.0), (3.0, 2, 1 - 3 / math.sqrt(11))]
    rows = spark.createDataFrame([(n, float(t), df) for n, (t, df, _) in enumerate(known)], "n int, t double, df int")
    for r in rows.select("n", t_tail(F.col("t"), F.col("df")).alias("p")).collect():
        assert r.p == pytest.approx(known[r.n][2], abs=1e-9)


def test_trends(spark):
    rng = random.Random(3)
    series = {
        "up": [5 + 0.4 * n + rng.random() for n in range(31)], "down": [50 - 0.9 * n + rng.random() for n in range(31)],
        "noise": [20 + rng.random() for n in range(12)], "flat": [3.0] * 9, "zero": [0.0] * 8, "short": [1.0, 2.0] * 3, None: [float(n) for n in range(10)],
    }
    rows = [("AWS", name, None, "USD", ORIGIN + timedelta(days=n), cost) for name, costs in series.items() for n, cost in enumerate(costs)]
    found = {r.account: r for r in cost_trends(spark.createDataFrame(rows, "source_type string, account string, service string, currency string, usage_date date, cost double"), ORIGIN).collect()}
    assert found.keys() == series.keys() - {"short"}
    assert {name: r.trend for name, r in found.items()} == {"up": "rising", "down": "falling", "noise": "steady", "flat": "steady", "zero": "steady", None: "rising"}
    for name in ("up", "down", "noise"):
        slope, intercept = np.polyfit(range(len(series[name])), series[name], 1)
        assert (found[name].slope, found[name].intercept, found[name].n) == pytest.approx((slope, intercept, len(series[name])))
        assert found[name].r_squared == pytest.approx(np.corrcoef(range(len(series[name])), series[name])[0, 1]**2, abs=1e-7)
    shape = lambda r: (r.slope, r.intercept, r.r_squared, r.p_slope, r.p_intercept)
    assert shape(found["flat"]) == (0, 3, 1, 1, 0) and shape(found["zero"]) == (0, 0, 1, 1, 1)
    assert found[None].p_slope == 0 and found[None].slope == pytest.approx(1)
