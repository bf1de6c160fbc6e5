"""Monthly capacity of every cluster node, and how much of it was left unused."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.operators.deliveries import clean_pods
from costlake.plans.cluster import GIB, KEPT_PODS_SQL
from costlake.sources.tables import Tables


def node_capacity_report(pods: DataFrame) -> DataFrame:
    """CPU (core-hours) and memory (GB-hours) of each node and month.

    Capacity is repeated on all pod rows of a node-hour and counts once; what is unused is taken day by day."""
    most, total = lambda name: F.max(name).alias(name), lambda name: F.sum(name).alias(name)
    amounts = ["pod_usage_cpu_core_seconds", "pod_request_cpu_core_seconds", "pod_usage_memory_byte_seconds", "pod_request_memory_byte_seconds"]
    capacities = ["node_capacity_cpu_core_seconds", "node_capacity_memory_byte_seconds"]
    sizes = ["node_capacity_cpu_cores", "node_capacity_memory_bytes"]
    hourly = pods.groupBy("source", "usage_date", "node", "interval_start").agg(*map(most, capacities + sizes), *map(total, amounts))
    daily = hourly.groupBy("source", "usage_date", "node").agg(*map(total, capacities + amounts), *map(most, sizes))

    def resource(name: str, size: Column, capacity: str, usage: str, request: str, unit: float) -> Column:
        amount = lambda column: F.coalesce(F.col(column), F.lit(0.0)) / unit
        return F.struct(F.lit(name).alias("resource"), size.alias("size"), amount(capacity).alias("capacity"), amount(usage).alias("usage"), amount(request).alias("request"))

    both = F.array(resource("cpu", F.col(sizes[0]), capacities[0], amounts[0], amounts[1], 3600.0),
                   resource("memory", F.col(sizes[1]) / GIB, capacities[1], amounts[2], amounts[3], 3600.0 * GIB))
    days = daily.select("source", F.trunc("usage_date", "month").alias("month"), "node", F.inline(both))
    unused = F.greatest(F.col("capacity") - F.greatest("usage", "request"), F.lit(0.0))
    monthly = days.groupBy("source", "month", "node", "resource").agg(
        F.max("size").alias("size"), F.sum("capacity").alias("capacity"), F.sum("usage").alias("usage"), F.sum("request").alias("request"),
        F.sum(unused).alias("unused_capacity"), F.sum(F.greatest(F.col("request") - F.col("usage"), F.lit(0.0))).alias("unused_request"))
    whole = F.when(F.col("capacity") > 0, F.col("capacity")).otherwise(1.0)
    return monthly.select("*", *[(F.col(name) / whole * 100).alias(f"{name}_percent") for name in ("unused_capacity", "unused_request")])


def node_capacity_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return node_capacity_report(clean_pods(t.pod_usage, t.manifests))


# ---------------------------------------------------------------- reference SQL (DuckDB, views named after the raw tables)

NODE_CAPACITY_REPORT_SQL = f"""
WITH p AS ({KEPT_PODS_SQL}),
hours AS (SELECT source, usage_date, node, interval_start, max(node_capacity_cpu_core_seconds) AS cpu, max(node_capacity_memory_byte_seconds) AS memory FROM p GROUP BY ALL),
capacity AS (SELECT source, usage_date, node, coalesce(sum(cpu), 0) / 3600 AS cpu, coalesce(sum(memory), 0) / 3600 / 1073741824 AS memory FROM hours GROUP BY ALL),
used AS (SELECT source, usage_date, node, max(node_capacity_cpu_cores) AS cores, max(node_capacity_memory_bytes) / 1073741824 AS gb,
                coalesce(sum(pod_usage_cpu_core_seconds), 0) / 3600 AS cu, coalesce(sum(pod_request_cpu_core_seconds), 0) / 3600 AS cr,
                coalesce(sum(pod_usage_memory_byte_seconds), 0) / 3600 / 1073741824 AS mu, coalesce(sum(pod_request_memory_byte_seconds), 0) / 3600 / 1073741824 AS mr
         FROM p GROUP BY ALL),
d AS (SELECT source, usage_date, node, 'cpu' AS resource, cores AS size, cpu AS c, cu AS u, cr AS r FROM capacity JOIN used USING (source, usage_date, node)
      UNION ALL SELECT source, usage_date, node, 'memory', gb, memory, mu, mr FROM capacity JOIN used USING (source, usage_date, node)),
m AS (SELECT source, date_trunc('month', usage_date)::DATE AS month, node, resource, max(size) AS size, sum(c) AS capacity, sum(u) AS usage, sum(r) AS request,
             sum(greatest(c - greatest(u, r), 0)) AS unused_capacity, sum(greatest(r - u, 0)) AS unused_request FROM d GROUP BY ALL)
SELECT *, unused_capacity / CASE WHEN capacity > 0 THEN capacity ELSE 1 END * 100 AS unused_capacity_percent,
       unused_request / CASE WHEN capacity > 0 THEN capacity ELSE 1 END * 100 AS unused_request_percent FROM m
"""
