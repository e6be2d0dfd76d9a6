"""Row-level derived columns: calendar features, severity, text standardising,
and rule-based repairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.categories import severity
from blotter.functions.text import title_case

# Descriptive columns whose values the standardising step title-cases.
DESCRIPTIVE_COLUMNS = ("block", "primary_type", "description", "location_description")


def is_weekend(ts: Column) -> Column:
    """Saturday or Sunday (``weekday`` is 0 for Monday)."""
    return F.weekday(ts) >= 5


def calendar_features(df: DataFrame, event_time: str = "event_time") -> DataFrame:
    """Add year, month, full weekday name, 24-hour hour and weekend flag of a
    wall-clock ``timestamp_ntz`` column; existing columns of those names are
    replaced, so year comes from the event time, not a stored year."""
    ts = F.col(event_time)
    return df.drop("year", "month", "day", "hour", "is_weekend").select(
        "*",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.date_format(ts, "EEEE").alias("day"),
        F.hour(ts).alias("hour"),
        is_weekend(ts).alias("is_weekend"),
    )


def with_severity(df: DataFrame, type_col: str = "primary_type", name: str = "severity") -> DataFrame:
    """Add the severity class of the exact stored type."""
    return df.withColumn(name, severity(F.col(type_col)))


def standardize_text(df: DataFrame, columns: Sequence[str] = DESCRIPTIVE_COLUMNS) -> DataFrame:
    """Strip and title-case the values of ``columns``; nulls stay null."""
    return df.select(*[title_case(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def fix_longitude_sign(df: DataFrame) -> DataFrame:
    """Negate longitudes recorded east (87.5 to 87.9) and test the signed box."""
    from blotter.functions.geo import in_signed_city_box

    lon = F.col("longitude")
    wrong = lon.between(87.5, 87.9)
    fixed = F.when(wrong, -lon).otherwise(lon)
    return df.select(
        "id",
        "latitude",
        fixed.alias("longitude_fixed"),
        wrong.alias("repaired"),
        in_signed_city_box(F.col("latitude"), fixed).alias("inside"),
    )
