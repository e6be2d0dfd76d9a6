"""Tables kept up to date with each delivery: the history of every incident,
the fact table with its summaries, and extracts merged with the feed.

Each update can be repeated: rows already stored are found by value and
partitions are replaced whole, so a rerun after a stop neither loses nor
doubles rows. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import is_present
from blotter.functions.timefmt import parse_feed_time, wall_clock
from blotter.operators import versions
from blotter.plans import etl, ingest, sinks, storage
from blotter.sources import extracts, tables
from blotter.sources.feed import FLOAT_COLUMNS, latest_per_key

# -- history of versions --------------------------------------------------------

_OPEN = "open"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version with the span of time in which it was the newest one known."""
    return spark.read.parquet(path).drop("span").withColumn("is_current", F.col("valid_to").isNull())


def apply_delivery(rows: DataFrame, path: str) -> None:
    """Add delivered feed rows to a history table.

    Spans still open are one partition, which is written anew; spans that end
    are added in a partition of their own, and earlier ones stay untouched. Only
    the stored versions of delivered incidents are compared with the new rows.
    Deliveries must come in the order in which they were received.
    """
    spark = rows.sparkSession
    spans = versions.version_spans(rows)
    if storage.exists(spark, path):
        stored = spark.read.parquet(path)
        ids = rows.select("id").distinct()
        known = stored.join(ids, "id", "left_semi")
        spans = versions.version_spans(known.select(*rows.columns).unionByName(rows))
        ended = known.filter(F.col("valid_to").isNotNull()).select("id", "updated_on")
        untouched = stored.filter(F.col("span") == _OPEN).join(ids, "id", "left_anti")
        spans = spans.join(ended, ["id", "updated_on"], "left_anti").unionByName(untouched.drop("span"))
    span = F.when(F.col("valid_to").isNull(), F.lit(_OPEN)).otherwise(F.lit(f"ended-{uuid.uuid4().hex[:12]}"))
    sinks.overwrite_partitions(spans.withColumn("span", span), path, ["span"])


def incident_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Build the history of the whole feed in a fresh table and return it."""
    path = storage.fresh_dir(spark, "version_history")
    apply_delivery(tables.incidents(spark, root), path)
    return read_history(spark, path)


# -- fact table -------------------------------------------------------------------


def refresh_facts(rows: DataFrame, schema_dir: str) -> DataFrame:
    """Add the fact rows of newly delivered feed rows to a stored fact table and
    bring its summaries up to date; returns the added rows.

    A fact row equal to a stored one is not added again. Equal rows share their
    incident, so only stored rows of delivered incidents are compared. A summary
    is replaced only if its rows changed.
    """
    spark, target = rows.sparkSession, f"{schema_dir.rstrip('/')}/{etl.FACT_TABLE}"
    stored = spark.read.parquet(target)
    fact = etl.fact_table_from_feed(rows)
    known = stored.join(rows.select("id").distinct(), "id", "left_semi").select(*fact.columns)
    added_path = storage.fresh_dir(spark, "added_facts")
    storage.publish(fact.join(known, fact.columns, "left_anti"), added_path)
    added = spark.read.parquet(added_path)
    if not added.isEmpty():
        added.write.mode("append").parquet(target)
    for name, summary in etl.summary_builders(spark.read.parquet(target)).items():
        path = f"{schema_dir.rstrip('/')}/{name}"
        if not storage.exists(spark, path):
            storage.publish(summary, path)
        elif not sinks.same_content(spark.read.parquet(path), summary):
            sinks.replace_table(summary, path)
    return added


def fact_table_incremental_refresh(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Load the feed received before ``since``, refresh the tables with the rest
    and return the yearly summary with the rows that the refresh added."""
    feed, schema_dir = tables.incidents(spark, root), storage.fresh_dir(spark, "refresh")
    new = F.col("received_at") >= wall_clock(since)
    target = f"{schema_dir}/{etl.FACT_TABLE}"
    storage.publish(etl.fact_table_from_feed(feed.filter(~new)), target)
    sinks.materialize_missing(spark, etl.summary_builders(spark.read.parquet(target)), schema_dir)
    added = refresh_facts(feed.filter(new), schema_dir).groupBy("year", "primary_type").agg(F.count(F.lit(1)).alias("added"))
    by_year = spark.read.parquet(f"{schema_dir}/crimes_by_year")
    return by_year.join(added, ["year", "primary_type"], "left").select(*by_year.columns, F.coalesce("added", F.lit(0)).cast("long").alias("added"))


# -- extracts and feed ------------------------------------------------------------

_MERGED = tuple(column for _, column, _ in extracts.EXTRACT_COLUMNS)


def extract_deliveries(typed: DataFrame) -> DataFrame:
    """Typed extract rows as deliveries, one for each file."""
    return typed.select(*_MERGED, F.lit("extract").alias("source"), "file_name", "line_number", F.concat(F.lit("file "), "file_name").alias("delivery"))


def feed_deliveries(feed: DataFrame) -> DataFrame:
    """Feed rows as deliveries, one for each month in which they were received."""
    typed = {c: parse_feed_time(c) for c in ("date", "updated_on")} | {c: F.when(is_present(c), F.col(c)) for c in FLOAT_COLUMNS}
    month = F.coalesce(F.date_format("received_at", "yyyy-MM"), F.lit("unknown"))
    return feed.select(
        *[typed.get(c, F.col(c)).alias(c) for c in _MERGED], F.lit("feed").alias("source"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_number"), F.concat(F.lit("feed "), month).alias("delivery"),
    )


def merge_deliveries(rows: DataFrame, path: str) -> None:
    """Store deliveries, each in a partition of its own that a repeat replaces;
    a delivery must come with all its rows."""
    sinks.overwrite_partitions(rows, path, ["delivery"])


def newest_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Per incident the version updated last over all deliveries. Between equal
    times the feed wins, then the last file by name and its last line."""
    order = F.struct("updated_on", F.col("source") == "feed", "file_name", F.col("line_number"))
    return latest_per_key(spark.read.parquet(path), "id", order, [*_MERGED, "source"])


def extract_backfill_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed extracts and the feed into a fresh table of newest versions;
    lines that cannot be typed go to a quarantine beside it."""
    run = storage.fresh_dir(spark, "backfill")
    typed, _ = ingest.load_extracts(tables.extract_lines(spark, root), f"{run}/typed", f"{run}/quarantine")
    merge_deliveries(extract_deliveries(typed), f"{run}/deliveries")
    merge_deliveries(feed_deliveries(tables.incidents(spark, root)), f"{run}/deliveries")
    storage.publish(newest_incidents(spark, f"{run}/deliveries"), f"{run}/incidents")
    return spark.read.parquet(f"{run}/incidents")
