"""The batch job's JSON-lines run log, given as lines
``(file_name, line_number, line)``, one file per run.

Each line is parsed with ``try_parse_json``: text that is not a complete JSON
object becomes null instead of failing the query, and is set aside as a
rejected line. Fields are read from the parsed value with fixed types, so
unknown keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.timefmt import parse_log_time

RECORD_COLUMNS = (
    "file_name", "line_number", "time", "segment", "level", "message", "duration_seconds", "details", "error",
)


def _parsed(line: Column) -> Column:
    return F.try_parse_json(line)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``valid`` (a complete JSON object) and its fields."""
    v = F.col("_v")
    with_v = lines.select("file_name", "line_number", "line", _parsed(F.col("line")).alias("_v"))
    return with_v.select(
        "file_name",
        "line_number",
        "line",
        _is_object(v).alias("valid"),
        parse_log_time(F.try_variant_get(v, "$.time", "string")).alias("time"),
        F.try_variant_get(v, "$.segment", "string").alias("segment"),
        F.try_variant_get(v, "$.level", "string").alias("level"),
        F.try_variant_get(v, "$.message", "string").alias("message"),
        F.try_variant_get(v, "$.duration_seconds", "double").alias("duration_seconds"),
        F.try_variant_get(v, "$.details", "map<string,string>").alias("details"),
        F.try_variant_get(v, "$.error", "string").alias("error"),
    )


def log_records(lines: DataFrame) -> DataFrame:
    """Valid records, one per line (repeated lines each give a row)."""
    return parse_log_lines(lines).filter("valid").select(*RECORD_COLUMNS)


def rejected_log_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not complete JSON objects, with their location."""
    return parse_log_lines(lines).filter(~F.col("valid")).select("file_name", "line_number", "line")


def distinct_log_records(lines: DataFrame) -> DataFrame:
    """Valid records with a line repeated within one file kept once, at its
    first line number."""
    first = lines.groupBy("file_name", "line").agg(F.min("line_number").alias("line_number"))
    return log_records(first.select("file_name", "line_number", "line"))
