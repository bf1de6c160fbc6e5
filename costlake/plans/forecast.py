"""Cost forecasts: outlier removal and a straight-line fit with a 95% prediction interval.

Every series (one per account) is fitted at once as a grouped aggregation of
``regr_*`` statistics; no series is pulled to the driver.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.plans.cloud import aws_lines
from costlake.sources.tables import Tables


def _t_two_sided_coverage(t: float, df: int) -> float:
    """P(|T| <= t) for Student's t with integer ``df`` (finite series for integer degrees of freedom)."""
    theta = math.atan(t / math.sqrt(df))
    c, s = math.cos(theta), math.sin(theta)
    if df % 2 == 1:
        if df == 1:
            return 2 / math.pi * theta
        term, total = c, c
        for k in range(3, df - 1, 2):
            term *= (k - 1) / k * c * c
            total += term
        return 2 / math.pi * (theta + s * total)
    term, total = 1.0, 1.0
    for k in range(2, df - 1, 2):
        term *= (k - 1) / k * c * c
        total += term
    return s * total


def t_quantile_975(df: int) -> float:
    """0.975 quantile of Student's t with ``df`` degrees of freedom, by bisection."""
    lo, hi = 0.0, 100.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if _t_two_sided_coverage(mid, df) < 0.95:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


MAX_DF = 64
T_975 = [float("nan")] + [t_quantile_975(df) for df in range(1, MAX_DF + 1)]

# Beyond MAX_DF the quantile follows the Cornish-Fisher expansion in 1/df around the normal
# quantile z (error below 1e-9 there): t = z + g1/df + g2/df^2 + g3/df^3 + g4/df^4.
_Z = 1.959963984540054
_T_SERIES = [(_Z ** 3 + _Z) / 4,
             (5 * _Z ** 5 + 16 * _Z ** 3 + 3 * _Z) / 96,
             (3 * _Z ** 7 + 19 * _Z ** 5 + 17 * _Z ** 3 - 15 * _Z) / 384,
             (79 * _Z ** 9 + 776 * _Z ** 7 + 1482 * _Z ** 5 - 1920 * _Z ** 3 - 945 * _Z) / 92160]


def t_975(df: F.Column) -> F.Column:
    """0.975 Student's t quantile for an integer degrees-of-freedom column: the exact table up to
    MAX_DF, the expansion above it."""
    table = F.array(*[F.lit(v) for v in T_975[1:]])
    series = F.lit(_Z)
    for power, g in enumerate(_T_SERIES, start=1):
        series = series + F.lit(g) / F.pow(df.cast("double"), power)
    return F.when(df <= MAX_DF, F.element_at(table, df.cast("int"))).otherwise(series)


def daily_account_costs(lines: DataFrame, start: str, end: str) -> DataFrame:
    """Daily unblended cost per account over [start, end]; days without lines are absent."""
    return (lines.filter(F.col("usage_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
            .groupBy(F.col("line_item_usage_account_id").alias("account"), "usage_date")
            .agg(F.sum("line_item_unblended_cost").alias("cost")))


def drop_outliers(daily: DataFrame, key: str = "account", measure: str = "cost") -> DataFrame:
    """Flag days outside [Q1 − 1.5 IQR, Q3 + 1.5 IQR] of their series (linear-interpolated quartiles)."""
    q = daily.groupBy(key).agg(F.percentile(measure, 0.25).alias("_q1"), F.percentile(measure, 0.75).alias("_q3"))
    iqr = F.col("_q3") - F.col("_q1")
    return (daily.join(q, key)
            .withColumn("kept", (F.col(measure) >= F.col("_q1") - 1.5 * iqr) & (F.col(measure) <= F.col("_q3") + 1.5 * iqr))
            .drop("_q1", "_q3"))


def forecast(history: DataFrame, origin: str, as_of: str, until: str, min_points: int = 8) -> DataFrame:
    """OLS of cost on days since ``origin`` per account; predictions from ``as_of`` to ``until``
    with a 95% prediction interval, floored at 0 and rounded to 3 decimals."""
    x = F.datediff(F.col("usage_date"), F.to_date(F.lit(origin))).cast("double")
    h = history.withColumn("_x", x)
    fit = (h.groupBy("account").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("cost", "_x").alias("b"), F.regr_intercept("cost", "_x").alias("a"),
        F.regr_avgx("cost", "_x").alias("xbar"), F.regr_sxx("cost", "_x").alias("sxx"),
        F.regr_syy("cost", "_x").alias("syy"), F.regr_sxy("cost", "_x").alias("sxy"))
        .filter(F.col("n") >= min_points))
    rss = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    fit = fit.select("*", rss.alias("rss"), t_975(F.col("n") - 2).alias("t"))
    days = F.explode(F.sequence(F.to_date(F.lit(as_of)), F.to_date(F.lit(until)), F.expr("interval 1 day")))
    p = fit.select("*", days.alias("usage_date"))
    px = F.datediff(F.col("usage_date"), F.to_date(F.lit(origin))).cast("double")
    value = F.col("a") + F.col("b") * px
    s = F.sqrt(F.col("rss") / (F.col("n") - 2))
    half = F.col("t") * s * F.sqrt(1 + 1 / F.col("n") + (px - F.col("xbar")) ** 2 / F.col("sxx"))
    r2 = F.when(F.col("syy") == 0, F.lit(1.0)).otherwise(1 - F.col("rss") / F.col("syy"))
    return p.select("account", "usage_date",
                    F.round(F.greatest(value, F.lit(0.0)), 3).alias("value"),
                    F.round(F.greatest(value - half, F.lit(0.0)), 3).alias("lower"),
                    F.round(F.greatest(value + half, F.lit(0.0)), 3).alias("upper"),
                    r2.alias("r_squared"))


# ---------------------------------------------------------------- jobs

def _window(as_of: str) -> tuple[str, str]:
    """The 31 days ending yesterday."""
    d = date.fromordinal(date.fromisoformat(as_of).toordinal() - 1)
    return date.fromordinal(d.toordinal() - 30).isoformat(), d.isoformat()


def drop_outliers_job(spark: SparkSession, root: str, as_of: str = "2026-12-20") -> DataFrame:
    t = Tables(spark, root)
    start, end = _window(as_of)
    return drop_outliers(daily_account_costs(aws_lines(t.aws_bill, t.manifests), start, end)) \
        .select("account", "usage_date", "cost", "kept")


def forecast_costs_job(spark: SparkSession, root: str, as_of: str = "2026-12-20") -> DataFrame:
    t = Tables(spark, root)
    start, end = _window(as_of)
    d = date.fromisoformat(as_of)
    month_end = (date(d.year + (d.month == 12), d.month % 12 + 1, 1)).toordinal() - 1
    kept = drop_outliers(daily_account_costs(aws_lines(t.aws_bill, t.manifests), start, end)).filter("kept")
    return forecast(kept, start, as_of, date.fromordinal(month_end).isoformat())


# ---------------------------------------------------------------- reference SQL (DuckDB, views named after the raw tables)

DROP_OUTLIERS_SQL = """
WITH l AS (SELECT * EXCLUDE (rn) FROM (
  SELECT a.*, CAST(timezone('UTC', a.line_item_usage_start_date) AS DATE) AS usage_date,
         row_number() OVER (PARTITION BY a.identity_line_item_id ORDER BY m.manifest_creation_datetime DESC, a.manifest_id DESC) AS rn
  FROM aws_bill a LEFT JOIN manifests m USING (manifest_id)) WHERE rn = 1),
d AS (SELECT line_item_usage_account_id AS account, usage_date, sum(line_item_unblended_cost) AS cost FROM l
      WHERE usage_date BETWEEN DATE '2026-11-19' AND DATE '2026-12-19' GROUP BY 1, 2),
q AS (SELECT account, quantile_cont(cost, 0.25) AS q1, quantile_cont(cost, 0.75) AS q3 FROM d GROUP BY 1)
SELECT account, usage_date, cost, cost >= q1 - 1.5 * (q3 - q1) AND cost <= q3 + 1.5 * (q3 - q1) AS kept
FROM d JOIN q USING (account)
"""

FORECAST_COSTS_SQL = f"""
WITH h AS (SELECT account, usage_date, cost, CAST(usage_date - DATE '2026-11-19' AS DOUBLE) AS x
           FROM ({DROP_OUTLIERS_SQL}) WHERE kept),
f AS (SELECT account, count(*) AS n, regr_slope(cost, x) AS b, regr_intercept(cost, x) AS a, regr_avgx(cost, x) AS xbar,
             regr_sxx(cost, x) AS sxx, regr_syy(cost, x) AS syy, regr_sxy(cost, x) AS sxy
      FROM h GROUP BY account HAVING count(*) >= 8),
g AS (SELECT *, greatest(syy - sxy * sxy / sxx, 0) AS rss, [{", ".join(repr(v) for v in T_975[1:])}][n - 2] AS t FROM f),
p AS (SELECT g.*, CAST(d AS DATE) AS usage_date, CAST(CAST(d AS DATE) - DATE '2026-11-19' AS DOUBLE) AS px
      FROM g, generate_series(TIMESTAMP '2026-12-20', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS s(d)),
q AS (SELECT *, a + b * px AS v, t * sqrt(rss / (n - 2)) * sqrt(1 + 1 / n + (px - xbar) ^ 2 / sxx) AS half FROM p)
SELECT account, usage_date, round(greatest(v, 0), 3) AS value, round(greatest(v - half, 0), 3) AS lower,
       round(greatest(v + half, 0), 3) AS upper, CASE WHEN syy = 0 THEN 1.0 ELSE 1 - rss / syy END AS r_squared
FROM q
"""
