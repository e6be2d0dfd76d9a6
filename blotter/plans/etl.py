"""The incident batch job: read the feed, add time features, validate, clean,
classify severity, load the fact table and build the three summary tables.

Every stage is timed and logged as a JSON-lines run log (time, segment, level,
message, duration and details), the same record format the run-log reports
read. The log of a stage is written to the shared work folder as it ends, also
when it fails.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import cleaning, quality, summaries
from blotter.operators.features import with_severity
from blotter.plans import sinks, storage
from blotter.plans.ingest import load_extracts
from blotter.sources import csv_files, feed, tables

FACT_TABLE = "crimes"
SUMMARY_TABLES = ("crimes_by_year", "crimes_by_district", "arrest_rate")


class RunLog:
    """The run log of one job, a folder of JSON lines in the shared storage.

    The lines of a stage are added when it ends, well or not, so a run that is
    cut short leaves the log of what it finished.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def stage(self, segment: str, label: str) -> LoggedStage:
        return LoggedStage(self, segment, label)

    def append(self, records: list[dict]) -> None:
        lines = [(json.dumps({k: v for k, v in record.items() if v}, default=str),) for record in records]
        self.spark.createDataFrame(lines, "value string").coalesce(1).write.mode("append").text(self.path)


class LoggedStage:
    """A stage of the job; the block under it fills in the details to log."""

    def __init__(self, log: RunLog, segment: str, label: str) -> None:
        self.log, self.segment, self.label, self.details = log, segment, label, {}

    def __enter__(self) -> dict[str, str]:
        self.began = dt.datetime.now()
        return self.details

    def __exit__(self, kind, error, trace) -> None:
        ended = dt.datetime.now()
        outcome = {"level": "INFO", "message": f"{self.label} complete"}
        if error is not None:
            self.details["error"] = str(error)
            outcome = {"level": "ERROR", "message": f"{self.label} failed", "error": repr(error)}
        seconds = round((ended - self.began).total_seconds(), 3) or 0.001
        self.log.append([
            {"time": f"{self.began:%Y-%m-%d %H:%M:%S}", "segment": self.segment, "level": "INFO", "message": f"{self.label} started"},
            {"time": f"{ended:%Y-%m-%d %H:%M:%S}", "segment": self.segment, **outcome, "duration_seconds": seconds, "details": self.details},
        ])


def fact_table(rows: DataFrame) -> DataFrame:
    """Cleaned typed rows with the severity class (21 columns)."""
    return with_severity(cleaning.clean(rows))


def fact_table_from_feed(raw: DataFrame) -> DataFrame:
    """The fact table of a raw feed, with nulls and the box tested before the
    date is parsed (see ``cleaning.clean_feed``)."""
    return with_severity(cleaning.clean_feed(feed.loaded_raw(raw), feed.loaded_rows))


def summary_builders(fact: DataFrame) -> dict[str, DataFrame]:
    return {
        "crimes_by_year": summaries.arrest_rate_by_year_type(fact),
        "crimes_by_district": summaries.incidents_by_month_district(fact),
        "arrest_rate": summaries.arrest_rate_by_type_ranked(fact),
    }


def dry_run(raw: DataFrame, as_of: dt.date, null_threshold: float = quality.DEFAULT_NULL_THRESHOLD) -> DataFrame:
    """The validation report of the raw feed; nothing is written and a failed
    check does not raise."""
    complete = all(c in raw.columns for c in feed.LOADED_COLUMNS)
    rows = feed.loaded_rows(raw) if complete else raw
    return quality.validation_report(rows, feed.LOADED_COLUMNS, as_of, null_threshold)


@dataclass
class RunResult:
    fact: DataFrame
    load: sinks.LoadResult
    summaries: DataFrame
    audit: dict
    log_path: str


def run_incident_etl(raw: DataFrame, schema_dir: str, as_of: dt.date, **options) -> RunResult:
    """Run the whole job on the raw feed; see ``run_typed_etl``."""
    return run_typed_etl(feed.loaded_rows(raw), fact_table_from_feed(raw), schema_dir, as_of, **options)


def run_csv_etl(spark: SparkSession, csv_path: str, schema_dir: str, as_of: dt.date, **options) -> RunResult:
    """Run the whole job on CSV files that share one header; see
    ``run_typed_etl``. A malformed value fails the run."""
    rows = feed.typed_rows(csv_files.read_incident_csv(spark, csv_path))
    return run_typed_etl(rows, fact_table(rows), schema_dir, as_of, **options)


def run_typed_etl(
    rows: DataFrame,
    fact: DataFrame,
    schema_dir: str,
    as_of: dt.date,
    null_threshold: float = quality.DEFAULT_NULL_THRESHOLD,
    log_path: str | None = None,
    on_mismatch: str = "error",
    compare_content: bool = False,
    title_names: bool = False,
) -> RunResult:
    """Check the typed ``rows`` and load their ``fact`` table into
    ``schema_dir`` (fact table ``crimes`` and the three summary tables as
    sub-folders). ``title_names`` stores the fact table's column names in
    title case.

    The gate runs before any write and raises ``ValidationError`` on a failed
    check. The fact table is created when absent and skipped when an
    equal-shaped one exists; summaries are built from the stored fact table,
    each only when missing, so a rerun after a stop builds only what is left;
    when the load appended to or replaced the fact table (``on_mismatch``),
    every summary is rebuilt from it.
    """
    spark = rows.sparkSession
    log_path = log_path or f"{schema_dir.rstrip('/')}/_runs/{dt.datetime.now():%Y%m%d_%H%M%S}_{time.time_ns() % 10**6:06d}"
    log = RunLog(spark, log_path)
    names = fact.columns
    if title_names:
        fact = cleaning.normalize_names(fact)
    with log.stage("validate", "Validation"):
        # One pass computes the gate and the cleaning audit; the gate
        # decides before anything is written.
        report, audit = quality.gate_and_audit(rows, feed.LOADED_COLUMNS, as_of, null_threshold)
        failed = [r for r in report if not r["passed"]]
        if failed:
            raise quality.ValidationError(failed)
    with log.stage("transform", "Transformation") as details:
        for k in ("nulls_dropped", "duplicates_dropped", "columns_standardized", "out_of_bounds_dropped"):
            details[k] = str(audit[k])
    target = f"{schema_dir.rstrip('/')}/{FACT_TABLE}"
    with log.stage("export", "Export") as details:
        load = sinks.load_table(fact, target, on_mismatch, compare_content)
        details["result"] = load.outcome
    stored = spark.read.parquet(target)
    with log.stage("export", "Summary tables export") as details:
        changed = load.outcome in ("appended", "replaced")
        built = sinks.materialize_missing(spark, summary_builders(stored.toDF(*names)), schema_dir, rebuild=changed)
        outcomes = sorted({r["outcome"] for r in built.collect()})
        details["result"] = ",".join(outcomes)
    return RunResult(stored, load, built, audit, log_path)


# -- (spark, root) jobs ------------------------------------------------------------


def incident_etl_run(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Run the job into a fresh folder and return the stored fact table."""
    out = storage.fresh_dir(spark, "incident_etl")
    return run_incident_etl(tables.incidents(spark, root), out, as_of or dt.date.today()).fact


def incident_etl_dry_run(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return dry_run(tables.incidents(spark, root), as_of or dt.date.today())


def fact_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the fact rows into a fresh target and report the outcome."""
    target = f"{storage.fresh_dir(spark, 'fact_load')}/{FACT_TABLE}"
    fact = fact_table_from_feed(tables.incidents(spark, root))
    return sinks.load_result_frame(spark, sinks.load_table(fact, target))


def extract_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed CSV extracts into a fresh fact table with title-case
    column names and return it: lines are typed by their own file's header,
    those that cannot be typed go to a quarantine, and the rest is cleaned."""
    run = storage.fresh_dir(spark, "extract_facts")
    typed, _ = load_extracts(tables.extract_lines(spark, root), f"{run}/typed", f"{run}/quarantine")
    target = f"{run}/{FACT_TABLE}"
    sinks.load_table(cleaning.normalize_names(fact_table(feed.typed_rows(typed))), target)
    return spark.read.parquet(target)


def summary_tables_build(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact table in a fresh folder and materialise the summaries
    from the stored table."""
    schema_dir = storage.fresh_dir(spark, "summaries")
    target = f"{schema_dir}/{FACT_TABLE}"
    sinks.load_table(fact_table_from_feed(tables.incidents(spark, root)), target)
    return sinks.materialize_missing(spark, summary_builders(spark.read.parquet(target)), schema_dir)


def fact_table_partitioned_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact table partitioned by year and month and read it back."""
    fact = fact_table_from_feed(tables.incidents(spark, root))
    target = storage.fresh_dir(spark, "fact_export")
    sinks.overwrite_partitions(fact, target, ["year", "month"])
    return sinks.read_partitioned(spark, target, fact.schema).select(*fact.columns)


def feed_landing_by_received_day(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw feed partitioned by received day and read it back."""
    raw = tables.incidents(spark, root)
    landed = raw.withColumn("received_date", F.to_date("received_at"))
    target = storage.fresh_dir(spark, "feed_landing")
    sinks.overwrite_partitions(landed, target, ["received_date"])
    return sinks.read_partitioned(spark, target, landed.schema).select(*landed.columns)


def feed_table(spark: SparkSession, path: str, schema) -> sinks.LatestTable:
    """A table of the feed that keeps each incident's newest version by parsed
    ``updated_on``."""
    return sinks.LatestTable(spark, path, "id", feed.version_time, schema)


def upsert_latest(raw: DataFrame, path: str, batch_format: str = "yyyy") -> sinks.LatestTable:
    """Merge the feed into a table of newest versions, one batch for each
    ``received_at`` in ``batch_format``, which gives a number. Rows that arrive
    later for a period must come with all rows of that period."""
    table = feed_table(raw.sparkSession, path, raw.schema)
    table.write(raw, F.coalesce(F.date_format("received_at", batch_format).cast("long"), F.lit(0)))
    return table


def incident_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed, a batch for each year, into a fresh table of newest versions and return it."""
    table = upsert_latest(tables.incidents(spark, root), storage.fresh_dir(spark, "upsert_latest"))
    return table.read()
