"""Daily and monthly series per district or type.

Counts are aggregated first, so every window here runs over one row per
(series, day) rather than over incidents. Calendars are generated with
``sequence`` per series from bounds computed as scalar subqueries, so no
cross join is involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import type_key


def daily_counts(current: DataFrame, key: str = "district") -> DataFrame:
    """Incidents per (key, event day) for non-null keys."""
    return current.filter(F.col(key).isNotNull()).groupBy(key, F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("incidents")
    )


def dense_daily_counts(current: DataFrame, start: Column | None = None, end: Column | None = None,
                       key: str = "district") -> DataFrame:
    """Every non-null key times every day from ``start`` to ``end`` (default:
    the first and last event day over all incidents), zero-filled."""
    day = F.to_date("event_time")
    span = current.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    start = start if start is not None else span.select("lo").scalar()
    end = end if end is not None else span.select("hi").scalar()
    keys = current.filter(F.col(key).isNotNull()).select(key).distinct()
    grid = keys.select(key, F.explode(F.sequence(start, end)).alias("day"))
    return grid.join(daily_counts(current, key), [key, "day"], "left").select(
        key, "day", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents")
    )


def rolling_28_day_counts(current: DataFrame, key: str = "district", days: int = 28) -> DataFrame:
    """Per key, every day from its first to its last event day, with the
    count and the trailing ``days``-day total (days before the range count 0)."""
    counts = daily_counts(current, key)
    bounds = counts.groupBy(key).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = bounds.select(key, F.explode(F.sequence("lo", "hi")).alias("day"))
    dense = grid.join(counts, [key, "day"], "left").select(
        key, "day", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents")
    )
    w = Window.partitionBy(key).orderBy("day").rowsBetween(-(days - 1), 0)
    return dense.withColumn("rolling_28", F.sum("incidents").over(w).cast("long"))


def daily_count_anomalies(current: DataFrame, key: str = "district", days: int = 28, z: float = 3.0) -> DataFrame:
    """Key-days whose count is at least ``z`` population standard deviations
    above the mean of the ``days`` days before it (needs a full trailing
    window inside the span)."""
    dense = dense_daily_counts(current, key=key)
    w = Window.partitionBy(key).orderBy("day")
    trail = w.rowsBetween(-days, -1)
    scored = dense.select(
        key, "day", "incidents",
        F.row_number().over(w).alias("_pos"),
        F.avg("incidents").over(trail).alias("trailing_mean"),
        F.stddev_pop("incidents").over(trail).alias("trailing_std"),
    ).withColumn("z_score", (F.col("incidents") - F.col("trailing_mean")) / F.col("trailing_std"))
    return scored.filter(
        (F.col("_pos") > days) & (F.col("trailing_std") > 0) & (F.col("z_score") >= z)
    ).select(key, "day", "incidents", "trailing_mean", "trailing_std", "z_score")


def _typed(current: DataFrame) -> DataFrame:
    return current.withColumn("primary_type", type_key(F.col("primary_type"))).filter(
        F.col("primary_type").isNotNull()
    )


def monthly_trend_by_type(current: DataFrame) -> DataFrame:
    """Monthly counts per loose type with the previous calendar month's count
    (0 when none) and the percentage change (null when that is 0)."""
    counts = _typed(current).groupBy("primary_type", F.trunc("event_time", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("incidents")
    )
    prev = counts.select(
        "primary_type", F.add_months("month_start", 1).alias("month_start"), F.col("incidents").alias("_prev")
    )
    j = counts.join(prev, ["primary_type", "month_start"], "left")
    p = F.coalesce("_prev", F.lit(0))
    return j.select(
        "primary_type", "month_start", F.col("incidents").cast("long"), p.cast("long").alias("prev_incidents"),
        F.when(p != 0, (F.col("incidents") - p) * F.lit(100.0) / p).alias("change_pct"),
    )


def year_over_year_change_by_type(current: DataFrame) -> DataFrame:
    """Yearly counts per loose type with the prior year's count and the change."""
    counts = _typed(current).groupBy("primary_type", F.year("event_time").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents")
    )
    prior = counts.select("primary_type", (F.col("year") + 1).alias("year"), F.col("incidents").alias("_prior"))
    j = counts.join(prior, ["primary_type", "year"], "left")
    p = F.coalesce("_prior", F.lit(0))
    return j.select(
        "primary_type", "year", F.col("incidents").cast("long"), p.cast("long").alias("prior_incidents"),
        (F.col("incidents") - p).cast("long").alias("change"),
    )


def recent_level_forecast(
    current: DataFrame,
    train_end: dt.date,
    horizon_start: dt.date,
    horizon_end: dt.date,
    half_life: float = 60.0,
    key: str = "district",
) -> DataFrame:
    """Forecast daily counts per key over a horizon, learning only from days up
    to ``train_end``.

    The key's rate is its mean daily count over all its days, where a day counts
    half as much as one ``half_life`` days later and days without incidents
    count as zero. The forecast is the median of a Poisson count at that rate,
    which has the least absolute error. Every key in the data gets a forecast.
    """
    fade = 0.5 ** (1 / half_life)
    age = F.date_diff(F.lit(train_end), F.to_date("event_time"))
    past = current.filter(F.col(key).isNotNull() & (age >= 0))
    level = past.groupBy(key).agg(F.sum(F.pow(F.lit(fade), age)).alias("_sum"), F.max(age).alias("_oldest"))
    weight = (1 - F.pow(F.lit(fade), F.col("_oldest") + 1)) / (1 - fade)
    rate = F.col("_sum") / weight
    median = F.floor(rate + 1 / 3 - F.lit(0.02) / rate)
    level = level.select(key, F.greatest(median, F.lit(0)).cast("double").alias("forecast"))
    keys = current.filter(F.col(key).isNotNull()).select(key).distinct()
    horizon = keys.select(key, F.explode(F.sequence(F.lit(horizon_start), F.lit(horizon_end))).alias("day"))
    return horizon.join(level, key, "left").select(key, "day", F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
