"""Landed CSV extract files, given as lines ``(file_name, line_number, line)``.

Line 1 of each file is its header. Every data line is split into fields with
one regular expression (commas separate fields; double quotes may enclose a
field, a doubled quote inside meaning one quote), bound to columns by the
header names of its own file, and typed. Lines that cannot become typed rows
go to a quarantine with the first reason that applies. All of it is native
expressions plus one join of data lines to their file's header.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.categories import ACCEPTED_PRIMARY_TYPES
from blotter.functions.geo import LAT_MAX, LAT_MIN, LON_ABS_MAX, LON_ABS_MIN
from blotter.functions.timefmt import parse_feed_time_lenient, wall_clock

# Header names of a full extract, in the order a complete extract has them,
# with the column each binds to and its type.
EXTRACT_COLUMNS = (
    ("ID", "id", "long"),
    ("Case Number", "case_number", "string"),
    ("Date", "date", "feed_time"),
    ("Block", "block", "string"),
    ("IUCR", "iucr", "string"),
    ("Primary Type", "primary_type", "string"),
    ("Description", "description", "string"),
    ("Location Description", "location_description", "string"),
    ("Arrest", "arrest", "boolean"),
    ("Domestic", "domestic", "boolean"),
    ("Beat", "beat", "long"),
    ("District", "district", "short"),
    ("Ward", "ward", "short"),
    ("Community Area", "community_area", "short"),
    ("FBI Code", "fbi_code", "string"),
    ("X Coordinate", "x_coordinate", "long"),
    ("Y Coordinate", "y_coordinate", "long"),
    ("Year", "year", "int"),
    ("Updated On", "updated_on", "feed_time"),
    ("Latitude", "latitude", "double"),
    ("Longitude", "longitude", "double"),
    ("Location", "location", "string"),
)
EXPECTED_HEADER = tuple(h for h, _, _ in EXTRACT_COLUMNS)

# Header names a file must hold for its lines to be loaded.
REQUIRED_HEADER = (
    "ID", "Case Number", "Date", "Block", "IUCR", "Primary Type", "Description",
    "Location Description", "Arrest", "Domestic", "District", "FBI Code",
    "X Coordinate", "Y Coordinate", "Year", "Latitude", "Longitude",
)

# Field text read as a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "null")

# A comma and the field after it: a quoted run (with doubled quotes), if any, and text up to the next comma.
_FIELD = r',((?:"[^"]*+(?:""[^"]*+)*+")?+[^,]*+)'
# A plain decimal number; a cast alone also takes "41.6d" and "Infinity".
_NUMBER = r"\A\s*[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\s*\z"

TYPED_COLUMNS = ("file_name", "line_number") + tuple(c for _, c, _ in EXTRACT_COLUMNS)


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """The fields of a CSV line as an array of strings, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def headers(lines: DataFrame) -> DataFrame:
    """Per file: header names (line 1) and whether line 1 ends with CR."""
    return lines.filter(F.col("line_number") == 1).select(
        "file_name",
        split_fields(strip_cr(F.col("line"))).alias("header"),
        F.col("line").endswith("\r").alias("crlf"),
    )


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: header size, missing and extra names, whether the expected
    names appear out of order, data line count and CR line endings."""
    expected = F.array(*[F.lit(h) for h in EXPECTED_HEADER])
    h = headers(lines)
    counts = lines.groupBy("file_name").agg(F.count_if(F.col("line_number") > 1).alias("data_lines"))
    hdr = F.col("header")
    present_in_header_order = F.filter(hdr, lambda x: F.array_contains(expected, x))
    present_in_expected_order = F.filter(expected, lambda x: F.array_contains(hdr, x))
    return h.join(counts, "file_name").select(
        "file_name",
        F.size(hdr).cast("int").alias("header_columns"),
        F.filter(expected, lambda x: ~F.array_contains(hdr, x)).alias("missing"),
        F.filter(hdr, lambda x: ~F.array_contains(expected, x)).alias("extra"),
        (present_in_header_order != present_in_expected_order).alias("reordered"),
        F.col("data_lines").cast("long"),
        "crlf",
    )


def _value(fields: Column, header: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name))
    v = F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))
    return F.when(~v.isin(*NULL_TOKENS), v)


def typed_value(v: Column, kind: str) -> Column:
    """A text value typed as ``kind``; an invalid value gives null."""
    if kind == "string":
        return v
    if kind == "feed_time":
        return parse_feed_time_lenient(v)
    if kind == "boolean":
        low = F.lower(v)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if kind == "double":
        return F.when(v.rlike(_NUMBER), v.try_cast(kind))
    return v.try_cast(kind)


def _split_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its fields and the header of its file."""
    h = headers(lines).select("file_name", "header")
    data = lines.filter(F.col("line_number") > 1).join(h, "file_name", "left")
    text = strip_cr(F.col("line"))
    data = data.select("file_name", "line_number", "line", "header", text.alias("_text"))
    return data.select("*", split_fields(F.col("_text")).alias("_fields"))


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed columns and ``reason`` (null when the
    line is loadable): 'missing_column', 'blank', 'field_count' or
    'bad_value', the first that applies.

    Fields, raw values and typed values are computed in successive
    projections, so each expression is evaluated once per line, also where
    the result is filtered by ``reason``.
    """
    data = _split_lines(lines)
    fields, header = F.col("_fields"), F.col("header")
    has_all = F.forall(F.array(*[F.lit(n) for n in REQUIRED_HEADER]), lambda n: F.array_contains(header, n))
    raw = data.select(
        "file_name", "line_number", "line",
        F.coalesce(~has_all, F.lit(True)).alias("_no_header"),
        (F.col("_text") == "").alias("_blank"),
        (F.size(fields) != F.coalesce(F.size(header), F.lit(-1))).alias("_count_off"),
        *[_value(fields, header, name).alias(f"_raw_{col}") for name, col, _ in EXTRACT_COLUMNS],
    )
    typed = raw.select(
        "*", *[typed_value(F.col(f"_raw_{col}"), kind).alias(col) for _, col, kind in EXTRACT_COLUMNS]
    )
    bad = F.lit(False)
    for _, col, kind in EXTRACT_COLUMNS:
        if kind != "string":
            bad = bad | (F.col(f"_raw_{col}").isNotNull() & F.col(col).isNull())
    reason = (
        F.when(F.col("_no_header"), F.lit("missing_column"))
        .when(F.col("_blank"), F.lit("blank"))
        .when(F.col("_count_off"), F.lit("field_count"))
        .when(F.col("id").isNull() | F.col("date").isNull() | bad, F.lit("bad_value"))
    )
    columns = [*TYPED_COLUMNS, "line", reason.alias("reason")]
    # A filter on a projection is moved below it with a copy of all that the reason is
    # made from, the fields cut anew for every use; one on generated rows is not.
    parsed = typed.select(F.inline(F.array(F.struct(*columns))))
    return parsed.select("file_name", "line_number", "line", *[c for _, c, _ in EXTRACT_COLUMNS], "reason")


def typed_extract_rows(parsed: DataFrame) -> DataFrame:
    """Loadable lines as typed incident rows."""
    return parsed.filter(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantined_extract_lines(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with the raw text and the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_number", "reason", "line")


def extract_file_summary(parsed: DataFrame) -> DataFrame:
    """Per landed file: data lines, typed rows and quarantined lines by
    reason, as the load report of each file."""
    r = F.col("reason")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("data_lines"),
        F.count_if(r.isNull()).cast("long").alias("typed_rows"),
        *[F.count_if(r == k).cast("long").alias(k) for k in ("missing_column", "blank", "field_count", "bad_value")],
    )


def lenient_extract_rows(lines: DataFrame) -> DataFrame:
    """Every data line that isn't empty, typed as far as it goes: missing and
    invalid values are null. ``too_wide`` marks more fields than headings."""
    data = _split_lines(lines).filter(F.col("_text") != "")
    fields, header = F.col("_fields"), F.col("header")
    raw = data.select("file_name", "line_number", (F.size(fields) > F.size(header)).alias("too_wide"),
                      *[_value(fields, header, name).alias(column) for name, column, _ in EXTRACT_COLUMNS])
    return raw.select("file_name", "line_number", "too_wide", *[typed_value(F.col(column), kind).alias(column) for _, column, kind in EXTRACT_COLUMNS])


def extract_file_gate(lines: DataFrame, rows: DataFrame, first: dt.datetime, last: dt.datetime, box_percent: int = 1, null_percent: int = 5) -> DataFrame:
    """Per landed file: its rows and the checks it failed as a whole.

    ``rows`` are the file's lines as ``lenient_extract_rows`` gives them. Event
    times must lie between ``first`` and ``last``; ``box_percent`` and
    ``null_percent`` of the rows outside the city box, or without a value in one
    column, are too many. A file without rows fails for its missing values.
    """
    count, lat, lon = F.count(F.lit(1)), F.col("latitude"), F.abs("longitude")
    outside = F.count_if((lat < LAT_MIN) | (lat > LAT_MAX)) + F.count_if((lon < LON_ABS_MIN) | (lon > LON_ABS_MAX))
    required = {name: column for name, column, _ in EXTRACT_COLUMNS if name in REQUIRED_HEADER}
    checks = rows.groupBy("file_name").agg(
        count.alias("rows"),
        (outside * 100 >= count * box_percent).alias("box_rate"),
        (F.count_if((F.col("date") < wall_clock(first)) | (F.col("date") > wall_clock(last))) > 0).alias("date_range"),
        F.array(*[F.when(F.count_if(F.col(column).isNull()) * 100 >= count * null_percent, F.lit(name)) for name, column in required.items()]).alias("sparse"),
        (F.count_if("too_wide") > 0).alias("row_width"),
        (F.count_if(~F.col("primary_type").isin(*ACCEPTED_PRIMARY_TYPES)) > 0).alias("type_values"),
    )
    files = lines.select("file_name").distinct().join(headers(lines), "file_name", "left").join(checks, "file_name", "left")
    header = F.coalesce("header", F.array().cast("array<string>"))
    failed = {
        "box_rate": F.col("box_rate"),
        "date_range": F.col("date_range"),
        "null_rate": F.col("rows").isNull() | F.arrays_overlap(F.array_compact("sparse"), header),
        "required_columns": F.size(F.array_except(F.array(*[F.lit(name) for name in REQUIRED_HEADER]), header)) > 0,
        "row_width": F.col("row_width"),
        "type_values": F.col("type_values"),
    }
    names = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in failed.items()]))
    return files.select("file_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), names.alias("failed_checks")).select(
        "file_name", F.when(F.size("failed_checks") == 0, "loaded").otherwise("refused").alias("outcome"), "rows", "failed_checks")
