"""Reading the stored input tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INCIDENTS = "crime_incidents"
EXTRACT_LINES = "extract_lines"
LOG_LINES = "etl_log_lines"
IUCR_CODES = "iucr_codes"
POLICE_BEATS = "police_beats"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; the scan prunes columns and pushes
    filters down for every operator built on it."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def incidents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INCIDENTS)


def extract_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EXTRACT_LINES)


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOG_LINES)


def iucr_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, IUCR_CODES)


def police_beats(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, POLICE_BEATS)
