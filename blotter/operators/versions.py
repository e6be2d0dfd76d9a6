"""Version-aware views of a feed that re-delivers incidents.

A version is a distinct ``(id, updated_on)``; copies of a version are
identical. Everything here reduces versions with grouped aggregates (combined
map-side), so a hot id or a large group of copies is never sent whole to one
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import type_key
from blotter.functions.timefmt import days_between, hours_between, parse_feed_time, wall_clock
from blotter.sources.feed import current_incidents, latest_per_key


def state_as_of(feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every incident as known at ``as_of``: rows received by then, newest
    version per id."""
    known = feed.filter(F.col("received_at") <= wall_clock(as_of))
    return current_incidents(known)


def version_spans(feed: DataFrame) -> DataFrame:
    """Every version that was ever the newest one known, with ``valid_to``, the
    arrival of the first version updated later (null for the current one).

    A version overtaken before it arrived, or as it did, has no span. The
    window runs over the distinct versions of one id.
    """
    versions = latest_per_key(feed, ["id", "updated_on"], F.col("received_at"), feed.columns)
    newer = Window.partitionBy("id").orderBy(F.desc(parse_feed_time("updated_on"))).rowsBetween(Window.unboundedPreceding, -1)
    spans = versions.select("*", F.min("received_at").over(newer).alias("valid_to"))
    return spans.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("received_at")))


def daily_change_set(feed: DataFrame) -> DataFrame:
    """Per delivery day, the ids that got a new or updated version.

    A version's delivery day is the date of its earliest ``received_at``; an id
    is 'new' on the first day any of its versions arrived, 'updated' after.
    """
    versions = feed.groupBy("id", "updated_on").agg(F.min("received_at").alias("_first_rx"))
    per_day = versions.groupBy(F.to_date("_first_rx").alias("received_date"), "id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max_by("updated_on", parse_feed_time(F.col("updated_on"))).alias("latest_updated_on"),
    )
    first_day = F.min("received_date").over(Window.partitionBy("id"))
    return per_day.select(
        "received_date",
        "id",
        F.when(F.col("received_date") == first_day, F.lit("new")).otherwise(F.lit("updated")).alias("change"),
        F.col("versions").cast("long"),
        "latest_updated_on",
    )


def revision_changes(feed: DataFrame) -> DataFrame:
    """For ids with two or more versions: first versus latest arrest flag and
    type, and when each was received."""
    ts = parse_feed_time(F.col("updated_on"))
    row = F.struct("arrest", "primary_type", "received_at")
    g = feed.groupBy("id").agg(
        F.count_distinct("updated_on").alias("versions"),
        F.min_by(row, ts).alias("f"),
        F.max_by(row, ts).alias("l"),
    )
    return g.filter(F.col("versions") >= 2).select(
        "id",
        F.col("versions").cast("long"),
        F.col("f.arrest").alias("first_arrest"),
        F.col("l.arrest").alias("last_arrest"),
        (~F.col("f.arrest").eqNullSafe(F.col("l.arrest"))).alias("arrest_changed"),
        (~F.col("f.primary_type").eqNullSafe(F.col("l.primary_type"))).alias("type_changed"),
        F.col("f.received_at").alias("first_received_at"),
        F.col("l.received_at").alias("last_received_at"),
    )


def arrest_update_lag_by_type(feed: DataFrame) -> DataFrame:
    """For ids first delivered without an arrest and later with one: days from
    the event to the first delivery carrying the arrest, per latest type."""
    ts = parse_feed_time(F.col("updated_on"))
    g = feed.groupBy("id").agg(
        F.min_by("arrest", ts).alias("first_arrest"),
        F.max_by(F.struct("date", "primary_type"), ts).alias("last"),
        F.min(F.when(F.col("arrest"), F.col("received_at"))).alias("arrest_recorded_at"),
    )
    lag = days_between(F.col("arrest_recorded_at"), parse_feed_time(F.col("last.date")))
    per_id = g.filter(~F.col("first_arrest") & F.col("arrest_recorded_at").isNotNull()).select(
        type_key(F.col("last.primary_type")).alias("primary_type"), lag.alias("lag_days")
    )
    return per_id.filter(F.col("primary_type").isNotNull()).groupBy("primary_type").agg(
        F.count(F.lit(1)).cast("long").alias("incidents"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
    )


def late_rows_by_received_day(feed: DataFrame, late_hours: float = 720.0) -> DataFrame:
    """Per delivery day: rows, new incidents, new incidents over ``late_hours``
    late (judged on their first row) and the largest whole-day lag."""
    event = parse_feed_time(F.col("date"))
    rows = feed.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.max(F.floor(days_between(F.col("received_at"), event))).cast("long").alias("max_lag_days"),
    )
    first = feed.groupBy("id").agg(F.min_by(F.struct("received_at", "date"), F.col("received_at")).alias("f"))
    first_lag = hours_between(F.col("f.received_at"), parse_feed_time(F.col("f.date")))
    new = first.groupBy(F.to_date("f.received_at").alias("received_date")).agg(
        F.count(F.lit(1)).cast("long").alias("new_incidents"),
        F.count_if(first_lag > late_hours).cast("long").alias("late_incidents"),
    )
    return rows.join(new, "received_date", "left").select(
        "received_date",
        "rows",
        F.coalesce("new_incidents", F.lit(0)).cast("long").alias("new_incidents"),
        F.coalesce("late_incidents", F.lit(0)).cast("long").alias("late_incidents"),
        "max_lag_days",
    )


def reporting_lag(feed: DataFrame) -> DataFrame:
    """Per current incident: its stripped upper-case type and the hours from
    its event time to the earliest delivery of any of its rows."""
    ts = parse_feed_time(F.col("updated_on"))
    g = feed.groupBy("id").agg(
        F.max_by(F.struct("date", "primary_type"), ts).alias("cur"),
        F.min("received_at").alias("first_rx"),
    )
    return g.select(
        "id",
        type_key(F.col("cur.primary_type")).alias("primary_type"),
        hours_between(F.col("first_rx"), parse_feed_time(F.col("cur.date"))).alias("lag_hours"),
    )


def reporting_lag_stats_by_type(feed: DataFrame) -> DataFrame:
    """Mean, exact nearest-rank median and 95th percentile, and maximum
    reporting lag per type."""
    from blotter.operators.sketches import nearest_rank_quantiles

    lag = reporting_lag(feed).filter(F.col("primary_type").isNotNull())
    stats = lag.groupBy("primary_type").agg(
        F.count(F.lit(1)).cast("long").alias("incidents"),
        F.avg("lag_hours").alias("mean_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
    )
    q = nearest_rank_quantiles(lag, ["primary_type"], "lag_hours", {"median_lag_hours": 0.5, "p95_lag_hours": 0.95})
    return stats.join(q, "primary_type").select(
        "primary_type", "incidents", "mean_lag_hours", "median_lag_hours", "p95_lag_hours", "max_lag_hours"
    )


def version_changes_by_received_day(feed: DataFrame) -> DataFrame:
    """Per delivery day of a revision (a version after an id's first): how
    many revisions arrived, and how many changed the arrest flag or the
    primary type compared with the version before them (by parsed
    ``updated_on``). The window runs over the versions of one id."""
    ts = parse_feed_time(F.col("updated_on"))
    versions = feed.groupBy("id", "updated_on").agg(
        F.min("received_at").alias("_rx"), F.first("arrest").alias("arrest"), F.first("primary_type").alias("primary_type")
    ).withColumn("_ts", ts)
    w = Window.partitionBy("id").orderBy("_ts")
    with_prev = versions.select(
        "*", F.lag("arrest").over(w).alias("_prev_arrest"), F.lag("primary_type").over(w).alias("_prev_type"),
        F.row_number().over(w).alias("_n"),
    ).filter(F.col("_n") > 1)
    return with_prev.groupBy(F.to_date("_rx").alias("received_date")).agg(
        F.count(F.lit(1)).cast("long").alias("revisions"),
        F.count_if(~F.col("arrest").eqNullSafe(F.col("_prev_arrest"))).cast("long").alias("arrest_changes"),
        F.count_if(~F.col("primary_type").eqNullSafe(F.col("_prev_type"))).cast("long").alias("type_changes"),
    )
