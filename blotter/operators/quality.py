"""Data-quality checks.

Every check is an aggregate expression. ``validation_report`` evaluates all of
them in one ``agg`` over one scan; only the small report reaches the driver
when it is used as a gate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.categories import ACCEPTED_PRIMARY_TYPES
from blotter.functions.geo import LAT_MAX, LAT_MIN, LON_ABS_MAX, LON_ABS_MIN
from blotter.functions.timefmt import wall_clock
from blotter.operators.cleaning import _is_missing

EARLIEST_EVENT = dt.datetime(2001, 1, 1)
DEFAULT_NULL_THRESHOLD = 0.05
BOX_VIOLATION_LIMIT_PCT = 1.0

REPORT_SCHEMA = "check string, column string, failures long, passed boolean"


class ValidationError(RuntimeError):
    """Raised by the gate when a check fails; carries the report rows."""

    def __init__(self, failed: list[dict]):
        self.failed = failed
        names = ", ".join(f"{r['check']}({r['column']})" if r["column"] else r["check"] for r in failed)
        super().__init__(f"validation failed: {names}")


def _present(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def box_edge_counts(lat: Column, lon: Column) -> dict[str, Column]:
    """Aggregates counting each edge violation; null and NaN count in none."""
    lat_ok, lon_ok = _present(lat), _present(lon)
    return {
        "lat_below": F.count_if(lat_ok & (lat < LAT_MIN)),
        "lat_above": F.count_if(lat_ok & (lat > LAT_MAX)),
        "lon_below": F.count_if(lon_ok & (F.abs(lon) < LON_ABS_MIN)),
        "lon_above": F.count_if(lon_ok & (F.abs(lon) > LON_ABS_MAX)),
    }


def bounding_box_violations(df: DataFrame, limit_pct: float = BOX_VIOLATION_LIMIT_PCT) -> DataFrame:
    """Edge-by-edge box violations over all rows and the rate test.

    A row can violate two edges and then counts twice; missing coordinates
    count only in ``rows`` and ``missing``.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    edges = box_edge_counts(lat, lon)
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[v.alias(k) for k, v in edges.items()],
        F.count_if(~(_present(lat) & _present(lon))).alias("missing"),
    )
    total = F.col("lat_below") + F.col("lat_above") + F.col("lon_below") + F.col("lon_above")
    pct = F.when(F.col("rows") > 0, total * F.lit(100.0) / F.col("rows"))
    return counts.select(
        F.col("rows").cast("long"),
        *[F.col(k).cast("long") for k in edges],
        F.col("missing").cast("long"),
        pct.alias("violation_pct"),
        F.coalesce(pct < limit_pct, F.lit(False)).alias("passed"),
    )


def event_date_range_check(df: DataFrame, event_time: Column, as_of: dt.date) -> DataFrame:
    """Event times between 2001-01-01 and midnight starting ``as_of``."""
    hi = dt.datetime(as_of.year, as_of.month, as_of.day)
    return df.agg(
        F.min(event_time).alias("min_date"),
        F.max(event_time).alias("max_date"),
        F.count_if(event_time < wall_clock(EARLIEST_EVENT)).cast("long").alias("before_min"),
        F.count_if(event_time > wall_clock(hi)).cast("long").alias("after_max"),
        F.count(F.lit(1)).alias("_rows"),
    ).select(
        "min_date", "max_date", "before_min", "after_max",
        ((F.col("before_min") == 0) & (F.col("after_max") == 0) & (F.col("_rows") > 0)).alias("passed"),
    )


def primary_type_coverage(df: DataFrame, accepted: Sequence[str] = ACCEPTED_PRIMARY_TYPES) -> DataFrame:
    """Rows per accepted type by exact match, with absent types at 0.

    The accepted list is small and fixed, so it is joined as a broadcast
    literal table after a hash aggregate that holds one row per list entry.
    """
    spark = df.sparkSession
    wanted = spark.createDataFrame([(t,) for t in accepted], "primary_type string")
    counts = df.filter(F.col("primary_type").isin(*accepted)).groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return (
        wanted.join(F.broadcast(counts), "primary_type", "left")
        .select("primary_type", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
        .withColumn("present", F.col("rows") > 0)
    )


def unexpected_primary_types(df: DataFrame, accepted: Sequence[str] = ACCEPTED_PRIMARY_TYPES) -> DataFrame:
    """Non-null primary types outside the accepted list (exact match) with row
    counts."""
    c = F.col("primary_type")
    return (
        df.filter(c.isNotNull() & ~c.isin(*accepted))
        .groupBy("primary_type")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )


def null_rate_by_column(df: DataFrame) -> DataFrame:
    """Null count and rate per column (NaN counts for floating columns), as one
    aggregate reshaped to a row per column."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])
    )
    return agg.select(F.col("_rows").alias("rows"), stacked.alias("s")).select(
        F.col("s.column_name").alias("column_name"),
        F.col("s.nulls").cast("long").alias("nulls"),
        F.col("rows").cast("long").alias("rows"),
        F.when(F.col("rows") > 0, F.col("s.nulls") / F.col("rows")).alias("null_rate"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Non-null count, exact distinct count and text lengths per column.

    Distinct counts are exact: each column's values are projected into one
    (column index, value) stream and de-duplicated by a single shuffle, so the
    work is one pass whatever the number of columns.
    """
    cols = df.columns
    is_text = {c: isinstance(df.schema[c].dataType, T.StringType) for c in cols}
    entries = []
    for i, c in enumerate(cols):
        present = ~_is_missing(df, c)
        entries.append(
            F.struct(
                F.lit(i).alias("ix"),
                F.when(present, F.col(c).cast("string")).alias("v"),
                (F.char_length(F.col(c)) if is_text[c] else F.lit(None).cast("int")).alias("len"),
            )
        )
    long_form = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").filter(F.col("v").isNotNull())
    per_value = long_form.groupBy("ix", "v").agg(
        F.count(F.lit(1)).alias("n"), F.min("len").alias("len")
    )
    per_col = per_value.groupBy("ix").agg(
        F.sum("n").alias("non_null"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("len").alias("min_length"),
        F.max("len").alias("max_length"),
    )
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "ix int, column_name string")
    return names.join(F.broadcast(per_col), "ix", "left").select(
        "column_name",
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        F.col("min_length").cast("int"),
        F.col("max_length").cast("int"),
    )


def validation_report(
    rows: DataFrame,
    required: Sequence[str],
    as_of: dt.date,
    null_threshold: float = DEFAULT_NULL_THRESHOLD,
    accepted: Sequence[str] = ACCEPTED_PRIMARY_TYPES,
    null_columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per check with its failure count and pass flag.

    Checks: required columns present; no event before 2001-01-01; none after
    midnight starting ``as_of``; box violations under 1% of rows; every
    accepted type occurs; per column, nulls under ``null_threshold`` of rows.
    With zero rows every check but ``required_columns`` fails.
    """
    missing_cols = [c for c in required if c not in rows.columns]
    null_columns = [c for c in (null_columns or rows.columns) if c in rows.columns]
    hi = dt.datetime(as_of.year, as_of.month, as_of.day)
    spark = rows.sparkSession
    if missing_cols:
        return spark.createDataFrame(
            [("required_columns", None, len(missing_cols), False)], REPORT_SCHEMA
        )
    date, lat, lon, ptype = F.col("date"), F.col("latitude"), F.col("longitude"), F.col("primary_type")
    edges = box_edge_counts(lat, lon)
    seen = F.collect_set(F.when(ptype.isin(*accepted), ptype))
    wanted = F.array(*[F.lit(t) for t in accepted])
    agg = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(date < wall_clock(EARLIEST_EVENT)).alias("min_date"),
        F.count_if(date > wall_clock(hi)).alias("max_date"),
        sum(edges.values(), F.lit(0)).alias("box_violations"),
        F.size(F.array_except(wanted, seen)).alias("type_coverage"),
        *[F.count_if(_is_missing(rows, c)).alias(f"_null_{i}") for i, c in enumerate(null_columns)],
    )
    n = F.col("rows")

    def check(name: str, column: str | None, failures: Column, passed: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check"),
            F.lit(column).cast("string").alias("column"),
            failures.cast("long").alias("failures"),
            passed.alias("passed"),
        )

    checks = [
        check("required_columns", None, F.lit(0), F.lit(True)),
        check("min_date", None, F.col("min_date"), (n > 0) & (F.col("min_date") == 0)),
        check("max_date", None, F.col("max_date"), (n > 0) & (F.col("max_date") == 0)),
        check("box_violations", None, F.col("box_violations"),
              (n > 0) & (F.col("box_violations") * F.lit(100.0) / n < F.lit(BOX_VIOLATION_LIMIT_PCT))),
        check("type_coverage", None, F.col("type_coverage"), (n > 0) & (F.col("type_coverage") == 0)),
    ]
    for i, c in enumerate(null_columns):
        k = F.col(f"_null_{i}")
        checks.append(check("null_rate", c, k, (n > 0) & (k / n < F.lit(null_threshold))))
    return agg.select(F.explode(F.array(*checks)).alias("r")).select(
        F.col("r.check").alias("check"),
        F.col("r.column").alias("column"),
        F.col("r.failures").alias("failures"),
        F.col("r.passed").alias("passed"),
    )


def enforce(report: DataFrame) -> list[dict]:
    """Run the report and raise ``ValidationError`` if any check failed;
    returns the report rows (a bounded list: one per check)."""
    rows = [r.asDict() for r in report.collect()]
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise ValidationError(failed)
    return rows


def gate_and_audit(
    rows: DataFrame,
    required: Sequence[str],
    as_of: dt.date,
    null_threshold: float = DEFAULT_NULL_THRESHOLD,
    accepted: Sequence[str] = ACCEPTED_PRIMARY_TYPES,
) -> tuple[list[dict], dict]:
    """The validation report and the cleaning audit from one pass.

    Rows are grouped once by value (copies combine map-side); every check and
    every audit counter is then a sum over the groups weighted by their row
    counts, so the input is scanned once for both. Returns the report rows
    (one per check) and the audit counters.
    """
    from blotter.functions.geo import in_city_box
    from blotter.operators.cleaning import null_cells

    missing_cols = [c for c in required if c not in rows.columns]
    if missing_cols:
        return [{"check": "required_columns", "column": None, "failures": len(missing_cols), "passed": False}], {}
    cols = rows.columns
    groups = rows.select(*cols, null_cells(rows, cols).alias("_nulls")).groupBy(*cols, "_nulls").agg(
        F.count(F.lit(1)).alias("_n")
    )
    n = F.col("_n")
    hi = dt.datetime(as_of.year, as_of.month, as_of.day)
    date, lat, lon, ptype = F.col("date"), F.col("latitude"), F.col("longitude"), F.col("primary_type")

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    lat_ok, lon_ok = _present(lat), _present(lon)
    box = (
        (lat_ok & (lat < LAT_MIN)).cast("int") + (lat_ok & (lat > LAT_MAX)).cast("int")
        + (lon_ok & (F.abs(lon) < LON_ABS_MIN)).cast("int") + (lon_ok & (F.abs(lon) > LON_ABS_MAX)).cast("int")
    )
    clean_row = F.col("_nulls") == 0
    inside = in_city_box(lat, lon)
    wanted = F.array(*[F.lit(t) for t in accepted])
    agg = groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("rows"),
        weighted(date < wall_clock(EARLIEST_EVENT)).alias("min_date"),
        weighted(date > wall_clock(hi)).alias("max_date"),
        F.coalesce(F.sum(box * n), F.lit(0)).cast("long").alias("box_violations"),
        F.size(F.array_except(wanted, F.collect_set(F.when(ptype.isin(*accepted), ptype)))).alias("type_coverage"),
        *[weighted(_is_missing(rows, c)).alias(f"_null_{i}") for i, c in enumerate(cols)],
        F.coalesce(F.sum(n * F.col("_nulls")), F.lit(0)).cast("long").alias("nulls_dropped"),
        weighted(~clean_row).alias("rows_with_nulls"),
        F.coalesce(F.sum(F.when(clean_row, n - 1)), F.lit(0)).cast("long").alias("duplicates_dropped"),
        F.count_if(clean_row & ~inside).cast("long").alias("out_of_bounds_dropped"),
        F.count_if(clean_row & inside).cast("long").alias("rows_out"),
    ).first().asDict()
    total = agg["rows"]
    report = [
        {"check": "required_columns", "column": None, "failures": 0, "passed": True},
        {"check": "min_date", "column": None, "failures": agg["min_date"], "passed": total > 0 and agg["min_date"] == 0},
        {"check": "max_date", "column": None, "failures": agg["max_date"], "passed": total > 0 and agg["max_date"] == 0},
        {"check": "box_violations", "column": None, "failures": agg["box_violations"],
         "passed": total > 0 and agg["box_violations"] * 100.0 / total < BOX_VIOLATION_LIMIT_PCT},
        {"check": "type_coverage", "column": None, "failures": agg["type_coverage"],
         "passed": total > 0 and agg["type_coverage"] == 0},
    ]
    for i, c in enumerate(cols):
        k = agg[f"_null_{i}"]
        report.append({"check": "null_rate", "column": c, "failures": k, "passed": total > 0 and k / total < null_threshold})
    audit = {
        "rows_in": total,
        "nulls_dropped": agg["nulls_dropped"],
        "rows_with_nulls": agg["rows_with_nulls"],
        "duplicates_dropped": agg["duplicates_dropped"],
        "columns_standardized": len(cols),
        "out_of_bounds_dropped": agg["out_of_bounds_dropped"],
        "rows_out": agg["rows_out"],
    }
    return report, audit
