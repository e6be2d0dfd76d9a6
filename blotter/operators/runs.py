"""Reports over the batch job's run-log records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _first_by_line(cond: Column, value: Column) -> Column:
    """Value of the earliest (by line number) record meeting ``cond``."""
    return F.min(F.when(cond, F.struct(F.col("line_number").alias("n"), value.alias("v"))))["v"]


def etl_run_outcomes(records: DataFrame) -> DataFrame:
    """One row per run (file): start time, how validation and transformation
    ended, the export and summary results and the first error."""
    msg = F.col("message")
    details = F.col("details")
    return records.groupBy("file_name").agg(
        F.min("time").alias("started_at"),
        _first_by_line(msg.isin("Validation complete", "Validation failed"),
                       F.regexp_extract(msg, r" (complete|failed)$", 1)).alias("validation"),
        _first_by_line(msg.isin("Transformation complete", "Transformation failed"),
                       F.regexp_extract(msg, r" (complete|failed)$", 1)).alias("transformation"),
        _first_by_line(msg == "Export complete", details["result"]).alias("export_result"),
        _first_by_line(msg == "Summary tables export complete", details["result"]).alias("summaries_result"),
        _first_by_line(F.col("level") == "ERROR", details["error"]).alias("error"),
    )


def etl_segment_duration_stats(records: DataFrame) -> DataFrame:
    """Per (segment, stage, outcome) of stage-end records: count, timed count,
    mean and maximum duration."""
    ends = records.withColumn("_m", F.regexp_extract(F.col("message"), r"^(.*) (complete|failed)$", 0)).filter(
        F.col("_m") != ""
    )
    staged = ends.select(
        "segment",
        F.regexp_extract(F.col("message"), r"^(.*) (complete|failed)$", 1).alias("stage"),
        F.regexp_extract(F.col("message"), r"^(.*) (complete|failed)$", 2).alias("outcome"),
        "duration_seconds",
    )
    return staged.groupBy("segment", "stage", "outcome").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count("duration_seconds").cast("long").alias("timed"),
        F.avg("duration_seconds").alias("mean_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
    )


def stage_duration_trend(records: DataFrame) -> DataFrame:
    """Per month and (segment, stage) of completed stages: runs, mean and
    maximum duration, to see the job slow down as the feed grows."""
    m = r"^(.*) complete$"
    done = records.filter(F.col("message").rlike(m))
    return done.groupBy(
        F.trunc("time", "month").alias("month_start"), "segment",
        F.regexp_extract(F.col("message"), m, 1).alias("stage"),
    ).agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.avg("duration_seconds").alias("mean_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
    )


def etl_cleaning_counter_trend(records: DataFrame) -> DataFrame:
    """Monthly sums of the cleaning counters logged by completed
    transformations; counters that are absent or not whole numbers are
    ignored."""
    done = records.filter(F.col("message") == "Transformation complete")
    d = F.col("details")

    def counter(name: str) -> Column:
        return F.coalesce(F.sum(d[name].try_cast("long")), F.lit(0)).cast("long").alias(name)

    return done.groupBy(F.trunc("time", "month").alias("month_start")).agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        counter("nulls_dropped"),
        counter("duplicates_dropped"),
        counter("out_of_bounds_dropped"),
    )
