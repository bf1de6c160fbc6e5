"""Proportional allocation: spread a pool over receivers by weight.

Distribution appends rows: each receiver gets ``pool × weight ÷ Σ weights`` and the
donors get the negated pool, so a group nets to zero. A group whose receivers weigh
nothing gets no rows at all, leaving the cost with its donors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(pool: DataFrame, weights: DataFrame, keys: list[str], donors: DataFrame,
           amount: str = "distributed_cost") -> DataFrame:
    """Allocate ``pool`` (keys + ``pool``) over ``weights`` (keys + ``namespace`` + ``weight``).

    ``donors`` (keys + ``namespace`` + ``amount``) holds the negative rows; they are kept
    only for groups that have receivers. Zero rows are dropped.
    """
    total = weights.groupBy(*keys).agg(F.sum("weight").alias("_total_weight"))
    live = pool.join(total, keys).filter(F.col("_total_weight") != 0)
    receivers = (weights.join(live, keys)
                 .select(*keys, "namespace", (F.col("pool") * F.col("weight") / F.col("_total_weight")).alias(amount)))
    negatives = donors.join(live.select(*keys), keys, "left_semi").select(*keys, "namespace", F.col(amount))
    out = receivers.unionByName(negatives).groupBy(*keys, "namespace").agg(F.sum(amount).alias(amount))
    return out.filter(F.col(amount) != 0)
