"""Whether costs rise or fall: a straight line through each daily series, with the p-values of its slope and intercept."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.plans.cloud import aws_lines, azure_lines, gcp_lines, multicloud_costs
from costlake.plans.forecast import drop_outliers
from costlake.sources.tables import Tables

SERIES = ["source_type", "account", "service", "currency"]
SIGNIFICANT = 0.05


def t_tail(t: Column, df: Column) -> Column:
    """Two-tailed p-value of Student's t for a whole number of degrees of freedom, by its finite series."""
    angle, odd = F.atan(F.abs(t) / F.sqrt(df)), df % 2 == 1
    first, square = F.when(odd, F.cos(angle)).otherwise(1.0), F.cos(angle) * F.cos(angle)
    begin = F.when(odd, 3).otherwise(2)
    steps = F.when(df - 2 >= begin, F.sequence(begin.cast("bigint"), df.cast("bigint") - 2, F.lit(2).cast("bigint"))).otherwise(F.array().cast("array<bigint>"))

    def add(done: Column, k: Column) -> Column:
        term = done["term"] * (k - 1) / k * square
        return F.struct(term.alias("term"), (done["total"] + term).alias("total"))

    total = F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add, lambda done: done["total"])
    within = F.when(df == 1, angle * 2 / math.pi).when(odd, (angle + F.sin(angle) * total) * 2 / math.pi).otherwise(F.sin(angle) * total)
    return F.greatest(1 - within, F.lit(0.0))


def cost_trends(daily: DataFrame, origin: date, min_days: int = 8) -> DataFrame:
    """The fitted line of each series in ``daily`` (``SERIES``, ``usage_date``, ``cost``) over days since ``origin``.

    Outlier days are left out, and so are series with fewer than ``min_days`` others. A series of equal costs is a flat line that fits."""
    kept = drop_outliers(daily.select(F.struct(*SERIES).alias("series"), "usage_date", "cost"), "series").where("kept")
    points = kept.select("series", "cost", F.datediff("usage_date", F.lit(origin)).cast("double").alias("x"))
    fits = points.groupBy("series").agg(
        F.count("*").cast("int").alias("n"), F.min("cost").alias("low"), (F.min("cost") == F.max("cost")).alias("flat"),
        F.regr_slope("cost", "x").alias("b"), F.regr_intercept("cost", "x").alias("a"), F.avg("x").alias("mean"),
        F.regr_sxx("cost", "x").alias("sxx"), F.regr_syy("cost", "x").alias("syy"), F.regr_sxy("cost", "x").alias("sxy")).where(F.col("n") >= min_days)
    left = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    free, error = F.col("n") - 2, F.sqrt(left / (F.col("n") - 2))
    p_value = lambda estimate, spread: F.round(t_tail(F.coalesce(F.try_divide(F.col(estimate), spread), F.lit(math.inf)), free), 8)
    unless_flat = lambda flat, fitted: F.when(F.col("flat"), flat).otherwise(fitted)
    result = fits.select(
        "series.*", "n", unless_flat(F.lit(0.0), F.col("b")).alias("slope"), unless_flat(F.col("low"), F.col("a")).alias("intercept"),
        unless_flat(F.lit(1.0), F.round(1 - left / F.col("syy"), 8)).alias("r_squared"),
        unless_flat(F.lit(1.0), p_value("b", error / F.sqrt("sxx"))).alias("p_slope"),
        unless_flat(F.when(F.col("low") == 0, 1.0).otherwise(0.0), p_value("a", error * F.sqrt(1 / F.col("n") + F.col("mean") * F.col("mean") / F.col("sxx")))).alias("p_intercept"))
    moving = F.when(F.col("slope") > 0, F.lit("rising")).otherwise(F.lit("falling"))
    return result.withColumn("trend", F.when(F.col("p_slope") < SIGNIFICANT, moving).otherwise(F.lit("steady")))


# ---------------------------------------------------------------- jobs

def cost_trends_job(spark: SparkSession, root: str, as_of: date = date(2026, 12, 20)) -> DataFrame:
    """Trends of every account and service on all clouds over the 31 days before ``as_of``."""
    t = Tables(spark, root)
    first, last = as_of - timedelta(days=31), as_of - timedelta(days=1)
    costs = multicloud_costs(aws_lines(t.aws_bill, t.manifests), azure_lines(t.azure_bill), gcp_lines(t.gcp_bill))
    daily = costs.where(F.col("usage_date").between(F.lit(first), F.lit(last))).groupBy(*SERIES, "usage_date").agg(F.round(F.sum("cost"), 6).alias("cost"))
    return cost_trends(daily, first)
