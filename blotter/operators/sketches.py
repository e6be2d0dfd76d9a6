"""Quantiles and sketches.

``nearest_rank_quantiles`` is exact without collecting a group: an
approximate quantile sketch brackets each target rank, an exact count places
the bracket, and only the few values inside the bracket are sorted. A group
holding a third of all rows therefore never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import block_key

# Sketch accuracy: the rank error of percentile_approx is at most n / ACCURACY.
ACCURACY = 100_000


def nearest_rank_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float]
) -> DataFrame:
    """Per group, the nearest-rank quantiles of ``value``: for fraction q, the
    smallest value with at least q of the group's values at or below it (rank
    ``ceil(q * n)``). Nulls are ignored. Returns ``keys`` plus one column per
    entry of ``quantiles``.
    """
    keys = list(keys)
    v = F.col(value)
    data = df.select(*keys, v.alias("_v")).filter(F.col("_v").isNotNull())
    names = list(quantiles)
    fracs = [Fraction(str(quantiles[n])) for n in names]
    slack = 2.0 / ACCURACY
    lows = [max(0.0, float(q) - slack) for q in fracs]
    highs = [min(1.0, float(q) + slack) for q in fracs]
    sketch = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", lows, ACCURACY).alias("_lo"),
        F.percentile_approx("_v", highs, ACCURACY).alias("_hi"),
    )
    # One row per (group, quantile) with its bracket and exact target rank.
    per_q = sketch.select(
        *keys,
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(i).alias("qi"),
                    F.col("_lo")[i].alias("lo"),
                    F.col("_hi")[i].alias("hi"),
                    # ceil(q * n) in exact integer arithmetic
                    F.expr(f"(_n * {q.numerator} + {q.denominator - 1}) div {q.denominator}").alias("rank"),
                )
                for i, q in enumerate(fracs)
            ])
        ).alias("b"),
    ).select(*keys, "b.*")
    # Equal values are counted first, so a value that many rows share is one row here.
    joined = data.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")).join(per_q, keys)
    fewer = F.when(F.col("_v") < F.col("lo"), F.col("_c")).otherwise(F.lit(0))
    below = joined.groupBy(*keys, "qi").agg(F.sum(fewer).alias("_below"))
    inside = joined.filter((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
    w = Window.partitionBy(*keys, "qi").orderBy("_v")
    ranked = (
        inside.select(*keys, "qi", "rank", "_v", "_c", F.sum("_c").over(w).alias("_upto"))
        .join(below, keys + ["qi"])
        .filter((F.col("_below") + F.col("_upto") >= F.col("rank")) & (F.col("_below") + F.col("_upto") - F.col("_c") < F.col("rank")))
    )
    picked = ranked.groupBy(*keys).pivot("qi", list(range(len(names)))).agg(F.first("_v"))
    return picked.select(*keys, *[F.col(str(i)).alias(n) for i, n in enumerate(names)])


def approx_distinct_blocks_by_district(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised blocks per non-null
    district; ``rsd`` is the relative standard deviation."""
    return current.filter(F.col("district").isNotNull()).groupBy("district").agg(
        F.approx_count_distinct(block_key(F.col("block")), rsd).cast("long").alias("approx_blocks")
    )


def approx_lag_quantiles(lags: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per type: incident count and sketch estimates of the 50th, 90th and 99th
    percentile lag (rank error at most n / ``accuracy``)."""
    return lags.groupBy("primary_type").agg(
        F.count(F.lit(1)).cast("long").alias("incidents"),
        F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(
        "primary_type", "incidents",
        F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours"),
    )


def heavy_blocks(current: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Blocks holding at least ``min_share`` of all incidents, with counts.

    Counts come from a partial-then-final hash aggregate and the total from a
    scalar subquery, so the list is exact and no block's rows meet in one
    task.
    """
    keyed = current.select(block_key(F.col("block")).alias("block"))
    total = current.agg(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("block").agg(F.count(F.lit(1)).alias("approx_incidents"))
    return counts.filter(F.col("approx_incidents") >= total * F.lit(min_share)).select(
        "block", F.col("approx_incidents").cast("long")
    )

