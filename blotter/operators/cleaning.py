"""Cleaning operators and the audit of what they remove.

The batch job's cleaning chain is: drop rows holding any null (NaN counts),
drop repeated identical rows, normalise column names, keep rows inside the city
box. The row filters commute with the distinct, so Catalyst runs them before
the shuffle that the distinct needs, and the box test reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.geo import city_box_predicate, in_city_box

# Critical fields for the subset null drop when none are given.
DEFAULT_CRITICAL_COLUMNS = ("id", "case_number", "date", "primary_type", "latitude", "longitude")


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_cells(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Number of null (or NaN) cells in a row over ``columns``."""
    cols = list(columns or df.columns)
    return sum((_is_missing(df, c).cast("int") for c in cols), F.lit(0))


def has_null(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when any of ``columns`` is null or NaN."""
    cols = list(columns or df.columns)
    out = F.lit(False)
    for c in cols:
        out = out | _is_missing(df, c)
    return out


def drop_nulls(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column."""
    return df.dropna(how="any")


def drop_rows_missing(df: DataFrame, critical: Sequence[str] = DEFAULT_CRITICAL_COLUMNS) -> DataFrame:
    """Drop rows where any critical column is null or NaN; other columns may be
    null. Empty text is a value, not a null."""
    return df.filter(~has_null(df, critical))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of identical rows, comparing every column."""
    return df.distinct()


def inside_box(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Keep rows inside the city box (absolute longitude, edges in)."""
    return df.filter(city_box_predicate(F.col(lat), F.col(lon)))


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row by ``order``.

    Spark plans the ``row_number() = 1`` filter with a per-partition group
    limit before the shuffle, so each map task forwards at most one row per key
    even when one key holds a large share of the data.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def title_case_name(name: str) -> str:
    """Column-name rule of the fact table: strip, then title-case (a letter
    after a non-letter is upper-cased, other letters lower-cased)."""
    return name.strip().title()


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column with ``title_case_name``; colliding names fail."""
    names = [title_case_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised column names collide: {names}")
    return df.toDF(*names)


def clean(rows: DataFrame) -> DataFrame:
    """The cleaning chain over typed rows: null drop, distinct, box filter.

    Names are kept as they are; ``normalize_names`` gives the fact table's
    title-case names on request.
    """
    return distinct_rows(inside_box(drop_nulls(rows)))


def clean_feed(feed: DataFrame, typed) -> DataFrame:
    """The cleaning chain for a raw feed whose typing step ``typed`` maps each
    raw row to one typed row and never turns a present value into a null
    (a strict parse fails instead).

    Nulls and the box are tested on the raw columns, before typing: the same
    rows survive, the tests reach the Parquet scan, and the typing runs once
    per surviving row instead of once per test. The distinct then runs on the
    typed rows.
    """
    return distinct_rows(typed(inside_box(drop_nulls(feed))))


def cleaning_audit(rows: DataFrame) -> DataFrame:
    """One row of counters for the cleaning chain over ``rows``.

    ``nulls_dropped`` counts null cells, ``rows_with_nulls`` the rows they
    remove; ``duplicates_dropped`` are copies beyond the first among null-free
    rows; ``out_of_bounds_dropped`` are null-free distinct rows outside the
    box. Rows are grouped once by value, so every counter comes from a single
    shuffle whose map side already collapses copies.
    """
    cols = rows.columns
    per_row = rows.select(
        *cols,
        null_cells(rows, cols).alias("_nulls"),
    )
    groups = per_row.groupBy(*cols, "_nulls").agg(F.count(F.lit(1)).alias("_n"))
    inside = in_city_box(F.col("latitude"), F.col("longitude"))
    clean_row = F.col("_nulls") == 0
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_in"),
        F.coalesce(F.sum(F.col("_n") * F.col("_nulls")), F.lit(0)).cast("long").alias("nulls_dropped"),
        F.coalesce(F.sum(F.when(~clean_row, F.col("_n"))), F.lit(0)).cast("long").alias("rows_with_nulls"),
        F.coalesce(F.sum(F.when(clean_row, F.col("_n") - 1)), F.lit(0)).cast("long").alias("duplicates_dropped"),
        F.lit(len(cols)).cast("int").alias("columns_standardized"),
        F.count_if(clean_row & ~inside).cast("long").alias("out_of_bounds_dropped"),
        F.count_if(clean_row & inside).cast("long").alias("rows_out"),
    )
