"""Structured Streaming jobs over the incident feed, the run logs and landed
extract files.

Every job takes a streaming DataFrame (or a landing folder), writes to sinks
that give exactly-once results on replay, and keeps its progress in a
checkpoint folder, so a restarted query resumes from its last committed batch
without loss or double counting:

- file sinks (append) are exactly-once by the streaming file sink protocol;
- ``foreachBatch`` sinks are idempotent per batch id: each batch rewrites the
  partition of its id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.rates import percent_half_up
from blotter.functions.text import type_key
from blotter.functions.timefmt import hour_start, parse_feed_time, wall_clock
from blotter.plans import sinks
from blotter.sources import csv_files, extracts, runlog
from blotter.streaming.changes import chosen_row_changes, chosen_rows, read_sums, store_sums

# -- sources ----------------------------------------------------------------------


def feed_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """The incident feed as a stream of Parquet files landing in a folder,
    oldest first."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing)


def line_file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Lines of text files landing in a folder, as ``csv_files.numbered_lines``
    takes them from each batch; ``file_name`` is the path relative to the
    landing folder."""
    r = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    root = landing.rstrip("/") + "/"
    name = F.regexp_replace(F.regexp_replace(F.col("file_name"), r"^file:(//)?", ""), "^" + _regex_quote(root.replace("file:", "")), "")
    return csv_files.text_lines(r.load(landing)).withColumn("file_name", name)


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# -- feed jobs -------------------------------------------------------------------


def ingest_dedup(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                 repeat_horizon: str | None = None) -> StreamingQuery:
    """Append every distinct feed row once. A row is identified by
    ``(id, updated_on)``; repeats are dropped across batches through the
    state store, and the file sink commits each batch exactly once.

    By default every key seen is kept in state, so a repeat is caught however
    late it comes. When repeats are known to arrive within a bounded delay,
    ``repeat_horizon`` (for example ``"30 days"``) watermarks ``received_at``
    and lets the state forget keys older than that.
    """
    if repeat_horizon:
        # Watermarks need a zoned timestamp; a zone's hour shifts do not
        # matter for a horizon of days.
        out = (
            stream.withColumn("_rx", F.col("received_at").cast("timestamp"))
            .withWatermark("_rx", repeat_horizon)
            .dropDuplicatesWithinWatermark(["id", "updated_on"])
            .drop("_rx")
        )
    else:
        out = stream.dropDuplicates(["id", "updated_on"])
    return _start(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, available_now)


def latest_state_upsert(stream: DataFrame, table: sinks.LatestTable, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Merge each batch into a table that keeps the newest version per id; a
    replayed batch rewrites its own partition."""
    return _start(stream.writeStream.foreachBatch(table.write), checkpoint, available_now)


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("district", T.ShortType()),
    T.StructField("incidents", T.LongType()),
])


def _micros(time: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", wall_clock(_EPOCH), time)


_EPOCH = dt.datetime(1970, 1, 1)
#: The greatest of these is the earliest delivery of an incident.
_EARLIEST = ("_received", "_version")


def _first_deliveries(spark: SparkSession, path: str, values: T.StructType) -> sinks.LatestTable:
    """The table of each incident's earliest-received row."""
    order = [T.StructField(c, T.LongType()) for c in _EARLIEST]
    return chosen_rows(spark, path, "id", _EARLIEST, T.StructType([T.StructField("id", T.LongType()), *order, *values.fields]))


def _deliveries(feed: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Feed rows as the table of earliest-received rows takes them."""
    times = {"_received": F.col("received_at"), "_version": parse_feed_time(F.col("updated_on"))}
    return feed.select("id", *[(-_micros(t)).alias(c) for c, t in times.items()], *[v.alias(c) for c, v in values.items()])


def hourly_counts_by_district(stream: DataFrame, path: str, checkpoint: str, late_hours: int = 48,
                              available_now: bool = True) -> StreamingQuery:
    """Incidents per (event hour, district), each counted once through its
    earliest-received row and dropped when that row arrived more than
    ``late_hours`` after the end of its event hour.

    The earliest row can change when an earlier delivery shows up in a later
    batch; that retracts the old contribution, so counts do not depend on
    batch boundaries.
    """
    hour = hour_start(parse_feed_time(F.col("date")))
    on_time = F.col("received_at") <= hour + F.expr(f"INTERVAL {late_hours + 1} HOURS")
    kept = T.StructType([*HOURLY_SCHEMA.fields[:2], T.StructField("counted", T.BooleanType())])
    firsts = _first_deliveries(stream.sparkSession, f"{path}/incidents", kept)

    def count(df: DataFrame, bid: int) -> None:
        rows = _deliveries(df, {"window_start": hour, "district": F.col("district"), "counted": on_time})
        changes = chosen_row_changes(firsts, rows, bid).filter(F.col("counted") & F.col("district").isNotNull())
        store_sums(changes, f"{path}/counts", HOURLY_SCHEMA.fieldNames()[:2], {"incidents": F.col("delta")}, bid)

    return _start(stream.writeStream.foreachBatch(count), checkpoint, available_now)


def read_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_sums(spark, f"{path}/counts", HOURLY_SCHEMA.fieldNames()[:2], HOURLY_SCHEMA).filter("incidents > 0")


SPIKE_SCHEMA = T.StructType([
    T.StructField("beat", T.LongType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("incidents", T.LongType()),
])


def beat_spike_alerts(stream: DataFrame, path: str, checkpoint: str, threshold: int = 5,
                      available_now: bool = True) -> StreamingQuery:
    """Incidents per (beat, event hour), each counted once through its
    earliest-received row. Groups reaching ``threshold`` are alerts; the
    first batch in which a group reaches it appends one alert record to
    ``<path>/alerts``, partitioned by batch id. A replay rewrites the same
    records, and a count that falls and rises again raises no second alert."""
    spark, group = stream.sparkSession, SPIKE_SCHEMA.fieldNames()[:2]
    hour = hour_start(parse_feed_time(F.col("date")))
    firsts = _first_deliveries(spark, f"{path}/incidents", T.StructType(SPIKE_SCHEMA.fields[:2]))

    def alert(df: DataFrame, bid: int) -> None:
        changes = chosen_row_changes(firsts, _deliveries(df, {"beat": F.col("beat"), "window_start": hour}), bid)
        store_sums(changes, f"{path}/counts", group, {"incidents": F.col("delta")}, bid)
        earlier = sinks.read_batches(spark, f"{path}/alerts", SPIKE_SCHEMA).filter(F.col(sinks.BATCH) < bid).select(*[F.col(c).alias(f"_{c}") for c in group])
        alerted = F.expr(" and ".join(f"{c} <=> _{c}" for c in group))
        alerts = read_beat_spikes(spark, path, threshold).join(earlier, alerted, "left_anti")
        sinks.overwrite_partitions(alerts.withColumn(sinks.BATCH, F.lit(bid).cast("long")), f"{path}/alerts", [sinks.BATCH])

    return _start(stream.writeStream.foreachBatch(alert), checkpoint, available_now)


def read_beat_spikes(spark: SparkSession, path: str, threshold: int = 5) -> DataFrame:
    counts = read_sums(spark, f"{path}/counts", SPIKE_SCHEMA.fieldNames()[:2], SPIKE_SCHEMA)
    return counts.filter(F.col("incidents") >= threshold)


RATE_SCHEMA = T.StructType([
    T.StructField("primary_type", T.StringType()),
    T.StructField("incidents", T.LongType()),
    T.StructField("arrests", T.LongType()),
])


def running_arrest_rate_by_type(stream: DataFrame, path: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Incidents and arrests per loose primary type over each incident's
    latest version. A newer version retracts the old one's contribution, so
    an incident moves between types or arrest states as it is revised."""
    kept = T.StructType([T.StructField("id", T.LongType()), T.StructField("_version", T.TimestampNTZType()),
                         RATE_SCHEMA["primary_type"], T.StructField("arrest", T.BooleanType())])
    newest = chosen_rows(stream.sparkSession, f"{path}/incidents", "id", ["_version"], kept)
    sums = {"incidents": F.col("delta"), "arrests": F.when(F.col("arrest"), F.col("delta")).otherwise(F.lit(0))}

    def count(df: DataFrame, bid: int) -> None:
        version = parse_feed_time(F.col("updated_on")).alias("_version")
        rows = df.select("id", version, type_key(F.col("primary_type")).alias("primary_type"), "arrest")
        changes = chosen_row_changes(newest, rows, bid).filter(F.col("primary_type").isNotNull())
        store_sums(changes, f"{path}/rates", ["primary_type"], sums, bid)

    return _start(stream.writeStream.foreachBatch(count), checkpoint, available_now)


def read_arrest_rates(spark: SparkSession, path: str) -> DataFrame:
    t = read_sums(spark, f"{path}/rates", ["primary_type"], RATE_SCHEMA).filter("incidents > 0")
    return t.select("primary_type", "incidents", "arrests",
                    percent_half_up(F.col("arrests"), F.col("incidents")).alias("arrest_percentage"))


# -- run-log alerts -----------------------------------------------------------------

ALERT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("segment", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _alert_table(spark: SparkSession, path: str) -> sinks.LatestTable:
    """Alerts by file and line text, of which the first line counts."""
    keyed = T.StructType([*ALERT_SCHEMA.fields, T.StructField("_key", T.StringType())])
    return sinks.LatestTable(spark, path, "_key", lambda rows: -F.col("line_number"), keyed)


def failed_run_alerts(log_lines: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One alert per ERROR record of the run logs, a line repeated within a
    file counting once at its first line number.

    A repeat arriving later raises no second alert, and a first occurrence
    arriving after its repeat replaces it. Alerts are kept in a table keyed by
    (file, text), so each is stored once however often its batch is replayed.
    """
    table = _alert_table(log_lines.sparkSession, path)

    def apply(df: DataFrame, bid: int) -> None:
        errors = runlog.parse_log_lines(df).filter(F.col("valid") & (F.col("level") == "ERROR"))
        keyed = errors.withColumn("_key", F.to_json(F.struct("file_name", "line")))
        earlier = table.batches().filter(F.col(sinks.BATCH) < bid).select(F.col("_key").alias("_known"), F.col("line_number").alias("_line"))
        table.write(keyed.join(earlier, F.expr("_key = _known and line_number >= _line"), "left_anti"), bid)

    return _start(log_lines.writeStream.foreachBatch(apply), checkpoint, available_now)


def read_failed_run_alerts(spark: SparkSession, path: str) -> DataFrame:
    return _alert_table(spark, path).read().select(*ALERT_SCHEMA.fieldNames())


# -- landed extract files -------------------------------------------------------------


def extract_file_ingest(spark: SparkSession, landing: str, path: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Type CSV extract files as they land: each new file is read once (the
    file source records processed files in the checkpoint), its lines are
    bound to its own header, and typed rows and quarantined lines are written
    to ``<path>/typed`` and ``<path>/quarantine`` partitioned by batch id, so
    a replayed batch rewrites its own partition only."""
    lines = line_file_stream(spark, landing, files_per_batch)

    def apply(df: DataFrame, bid: int) -> None:
        parsed = extracts.parse_extract_lines(csv_files.numbered_lines(df)).withColumn("_batch", F.lit(bid).cast("long")).cache()
        sinks.overwrite_partitions(
            extracts.typed_extract_rows(parsed).withColumn("_batch", F.lit(bid).cast("long")), f"{path}/typed", ["_batch"]
        )
        sinks.overwrite_partitions(
            extracts.quarantined_extract_lines(parsed).withColumn("_batch", F.lit(bid).cast("long")),
            f"{path}/quarantine", ["_batch"],
        )
        parsed.unpersist()

    return _start(lines.writeStream.foreachBatch(apply), checkpoint, available_now)


def read_extract_ingest(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    typed = spark.read.parquet(f"{path}/typed").select(*extracts.TYPED_COLUMNS)
    quarantine = spark.read.parquet(f"{path}/quarantine").select("file_name", "line_number", "reason", "line")
    return typed, quarantine
