"""The incident feed and its views.

The feed delivers one row per version of an incident; a version is identified
by ``(id, updated_on)``, and rows sharing both are identical copies. Views:

- ``current_incidents``: per id the newest version by parsed ``updated_on``.
- ``loaded_rows``: the 17 columns the batch job loads, with ``date`` parsed and
  month, weekday name and hour derived (20 columns).

The per-id reduction is an aggregate, not a window, so Spark combines copies
map-side before the shuffle and a hot id or a large group of copies never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.timefmt import parse_feed_time

# All columns of the stored feed, in table order.
FEED_COLUMNS = (
    "id", "case_number", "date", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year",
    "updated_on", "latitude", "longitude", "location", "received_at",
)

# The 17 columns the batch job loads, in file order.
LOADED_COLUMNS = (
    "id", "case_number", "date", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "district", "fbi_code",
    "x_coordinate", "y_coordinate", "year", "latitude", "longitude",
)

# Calendar columns the batch job derives from the parsed date.
TIME_FEATURE_COLUMNS = ("month", "day", "hour")

# Floating-point columns where NaN is treated as a missing value.
FLOAT_COLUMNS = ("latitude", "longitude")

# Types whose values an aggregate can replace in place.
FIXED_WIDTH = (T.BooleanType, T.ShortType, T.IntegerType, T.LongType, T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType)


def version_time(df: DataFrame) -> Column:
    return parse_feed_time(df["updated_on"])


def latest_per_key(df: DataFrame, key: str | list[str], order: Column, columns: list[str] | None = None) -> DataFrame:
    """Per key, the row with the greatest ``order`` (ties: any, which is safe
    when tied rows are identical). Runs as a partial-then-final aggregate,
    without sorting where all columns have a fixed width."""
    keys = [key] if isinstance(key, str) else list(key)
    columns = list(columns or df.columns)
    others = [c for c in columns if c not in keys]
    if others and all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in others):
        return df.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in others]).select(*columns)
    packed = F.struct(*[F.col(c) for c in columns])
    return df.groupBy(*keys).agg(F.max_by(packed, order).alias("_row")).select("_row.*")


def current_incidents(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per id: the version with the latest parsed ``updated_on``.

    ``columns`` limits the carried columns (``id`` is always kept), so callers
    that need a few fields shuffle only those.
    """
    cols = list(columns) if columns else list(feed.columns)
    if "id" not in cols:
        cols = ["id"] + cols
    return latest_per_key(feed, "id", version_time(feed), cols)


def with_event_time(df: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the parsed event time of ``date`` as ``timestamp_ntz``."""
    return df.withColumn(name, parse_feed_time(F.col("date")))


def loaded_raw(feed: DataFrame) -> DataFrame:
    """The 17 loaded columns as stored (``date`` still text)."""
    return feed.select(*LOADED_COLUMNS)


def loaded_rows(feed: DataFrame) -> DataFrame:
    """The 17 loaded columns with ``date`` parsed, plus month, day and hour."""
    parsed = parse_feed_time(F.col("date"))
    return typed_rows(feed.select(*[parsed.alias("date") if c == "date" else F.col(c) for c in LOADED_COLUMNS]))


def typed_rows(rows: DataFrame) -> DataFrame:
    """The 17 loaded columns of rows whose ``date`` is parsed already, plus
    month, day and hour."""
    return rows.select(*LOADED_COLUMNS).select(
        "*",
        F.month("date").alias("month"),
        F.date_format("date", "EEEE").alias("day"),
        F.hour("date").alias("hour"),
    )
