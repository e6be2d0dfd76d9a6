"""Ingest jobs for landed CSV extracts and the run logs, and reports on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import runs
from blotter.plans import sinks, storage
from blotter.sources import extracts, runlog, tables


def load_extracts(lines: DataFrame, typed_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Type landed extract lines and write the typed rows and the quarantined
    lines as Parquet tables; returns both tables as read back.

    The parsed lines are written once to a staging table next to the typed
    table so the split into typed and quarantined rows reads stored data
    instead of parsing twice.
    """
    spark = lines.sparkSession
    parsed = extracts.parse_extract_lines(lines)
    staging = storage.staging_path(typed_path)
    parsed.write.mode("errorifexists").parquet(staging)
    stored = spark.read.parquet(staging)
    storage.publish(extracts.typed_extract_rows(stored), typed_path)
    storage.publish(extracts.quarantined_extract_lines(stored), quarantine_path)
    storage.remove_own(spark, staging)
    return spark.read.parquet(typed_path), spark.read.parquet(quarantine_path)


def load_checked_extracts(lines: DataFrame, target: str, first: dt.datetime = dt.datetime(2001, 1, 1), last: dt.datetime = dt.datetime(2026, 12, 31)) -> DataFrame:
    """Load the landed files that pass every check as a whole into one typed
    table and return the outcome of each file looked at.

    The table has a partition for each file, which appears only when complete,
    so files in it are set aside first and a rerun after a stop loads the rest.
    Refused files are checked again next time.
    """
    spark = lines.sparkSession
    run = storage.fresh_dir(spark, "extract_gate")
    if storage.exists(spark, target):
        done = sinks.read_partitioned(spark, target, "id long, file_name string").select("file_name").distinct()
        lines = lines.join(done, "file_name", "left_anti")
    storage.publish(extracts.lenient_extract_rows(lines), f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    storage.publish(extracts.extract_file_gate(lines, rows, first, last), f"{run}/outcomes")
    outcomes = spark.read.parquet(f"{run}/outcomes")
    passed = outcomes.filter(F.col("outcome") == "loaded").select("file_name")
    sinks.overwrite_partitions(rows.drop("too_wide").join(passed, "file_name", "left_semi"), target, ["file_name"])
    storage.remove_own(spark, f"{run}/rows")
    return outcomes


def load_log(lines: DataFrame, records_path: str, rejected_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse run-log lines and write valid records and rejected lines."""
    spark = lines.sparkSession
    storage.publish(runlog.log_records(lines), records_path)
    storage.publish(runlog.rejected_log_lines(lines), rejected_path)
    return spark.read.parquet(records_path), spark.read.parquet(rejected_path)


def csv_extract_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the landed extracts, loaded to a fresh table pair."""
    run = storage.fresh_dir(spark, "extract_ingest")
    typed, _ = load_extracts(tables.extract_lines(spark, root), f"{run}/typed", f"{run}/quarantine")
    return typed


def extract_gate_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed extracts that pass as a whole into a fresh table; one
    row per file with its outcome."""
    return load_checked_extracts(tables.extract_lines(spark, root), f"{storage.fresh_dir(spark, 'checked_extracts')}/incidents")


def csv_extract_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the landed extracts that cannot be typed, with the reason."""
    return extracts.quarantined_extract_lines(extracts.parse_extract_lines(tables.extract_lines(spark, root)))


def extract_header_check(spark: SparkSession, root: str) -> DataFrame:
    return extracts.header_check(tables.extract_lines(spark, root))


def etl_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Valid run-log records, loaded with their rejected lines to a fresh pair
    of tables."""
    run = storage.fresh_dir(spark, "log_ingest")
    records, _ = load_log(tables.log_lines(spark, root), f"{run}/records", f"{run}/rejected")
    return records


def etl_run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return runs.etl_run_outcomes(runlog.distinct_log_records(tables.log_lines(spark, root)))


def etl_segment_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return runs.etl_segment_duration_stats(runlog.distinct_log_records(tables.log_lines(spark, root)))


def etl_cleaning_counter_trend(spark: SparkSession, root: str) -> DataFrame:
    return runs.etl_cleaning_counter_trend(runlog.distinct_log_records(tables.log_lines(spark, root)))


def extract_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed extract file: data lines, typed rows and quarantined lines
    by reason."""
    return extracts.extract_file_summary(extracts.parse_extract_lines(tables.extract_lines(spark, root)))


def stage_duration_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly runs and mean and maximum duration of each completed stage."""
    return runs.stage_duration_trend(runlog.distinct_log_records(tables.log_lines(spark, root)))
