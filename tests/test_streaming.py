"""Streaming jobs over hand-made feed files (values made up) that arrive out
of order: results follow the newest version and the earliest delivery, not
the order files land in, and replaying finished input changes nothing."""

from __future__ import annotations

import datetime as dt

from feedrows import FEED_SCHEMA, feed

from blotter.streaming import jobs


def land(spark, folder, batches):
    for i, rows in enumerate(batches):
        feed(spark, *rows).coalesce(1).write.parquet(f"{folder}/{i:05d}")


def run(query):
    query.awaitTermination()


def test_running_rate_follows_newest_version(spark, scratch):
    newer = {"id": 1, "updated_on": "03/18/2020 01:00:00 PM", "primary_type": "THEFT", "arrest": True}
    older = {"id": 1, "updated_on": "03/16/2020 01:00:00 PM", "primary_type": " battery", "arrest": False}
    land(spark, f"{scratch}/in", [[newer, {"id": 2, "primary_type": "THEFT"}], [older]])
    stream = jobs.feed_stream(spark, f"{scratch}/in/*", FEED_SCHEMA, files_per_batch=1)
    run(jobs.running_arrest_rate_by_type(stream, f"{scratch}/rates", f"{scratch}/ck"))
    got = {r["primary_type"]: (r["incidents"], r["arrests"], str(r["arrest_percentage"]))
           for r in jobs.read_arrest_rates(spark, f"{scratch}/rates").collect()}
    assert got == {"THEFT": (2, 1, "50.00")}


def test_revision_moves_incident_between_types(spark, scratch):
    first = {"id": 1, "updated_on": "03/16/2020 01:00:00 PM", "primary_type": "BATTERY", "arrest": False}
    later = {"id": 1, "updated_on": "03/18/2020 01:00:00 PM", "primary_type": "ROBBERY", "arrest": True}
    land(spark, f"{scratch}/in", [[first], [later]])
    stream = jobs.feed_stream(spark, f"{scratch}/in/*", FEED_SCHEMA, files_per_batch=1)
    run(jobs.running_arrest_rate_by_type(stream, f"{scratch}/rates", f"{scratch}/ck"))
    got = {r["primary_type"]: r["incidents"] for r in jobs.read_arrest_rates(spark, f"{scratch}/rates").collect()}
    assert got == {"ROBBERY": 1}


def test_hourly_counts_follow_earliest_delivery(spark, scratch):
    t = dt.datetime
    # id 1: a later delivery lands first; its earliest delivery (district 2) lands in the next file
    late_copy = {"id": 1, "district": 5, "received_at": t(2020, 3, 16, 14), "updated_on": "03/16/2020 01:00:00 PM"}
    early = {"id": 1, "district": 2, "received_at": t(2020, 3, 15, 14), "updated_on": "03/15/2020 01:45:00 PM"}
    # id 2 arrives more than 48 hours after the end of its event hour: not counted
    too_late = {"id": 2, "district": 2, "received_at": t(2020, 3, 18, 15)}
    land(spark, f"{scratch}/in", [[late_copy, too_late], [early]])
    stream = jobs.feed_stream(spark, f"{scratch}/in/*", FEED_SCHEMA, files_per_batch=1)
    run(jobs.hourly_counts_by_district(stream, f"{scratch}/counts", f"{scratch}/ck"))
    got = [(r["window_start"], r["district"], r["incidents"]) for r in jobs.read_hourly_counts(spark, f"{scratch}/counts").collect()]
    assert got == [(t(2020, 3, 15, 13), 2, 1)]


def test_dedup_across_batches_and_replay(spark, scratch):
    row = {"id": 1}
    land(spark, f"{scratch}/in", [[row, row], [row, {"id": 2}]])
    stream = jobs.feed_stream(spark, f"{scratch}/in/*", FEED_SCHEMA, files_per_batch=1)
    run(jobs.ingest_dedup(stream, f"{scratch}/sink", f"{scratch}/ck"))
    stream = jobs.feed_stream(spark, f"{scratch}/in/*", FEED_SCHEMA, files_per_batch=1)
    run(jobs.ingest_dedup(stream, f"{scratch}/sink", f"{scratch}/ck"))
    assert sorted(r["id"] for r in spark.read.schema(FEED_SCHEMA).parquet(f"{scratch}/sink").collect()) == [1, 2]


def test_beat_spike_alert_emitted_once(spark, scratch):
    rows = [{"id": i, "beat": 111} for i in range(3)]
    more = [{"id": 10 + i, "beat": 111} for i in range(4)]
    land(spark, f"{scratch}/in", [rows, more, [{"id": 99, "beat": 111}]])
    stream = jobs.feed_stream(spark, f"{scratch}/in/*", FEED_SCHEMA, files_per_batch=1)
    run(jobs.beat_spike_alerts(stream, f"{scratch}/spikes", f"{scratch}/ck", threshold=5))
    final = [(r["beat"], r["incidents"]) for r in jobs.read_beat_spikes(spark, f"{scratch}/spikes", 5).collect()]
    alerts = spark.read.parquet(f"{scratch}/spikes/alerts").collect()
    assert final == [(111, 8)] and len(alerts) == 1 and alerts[0]["incidents"] == 7


def test_dedup_with_repeat_horizon(spark, scratch):
    row = {"id": 1}
    land(spark, f"{scratch}/in", [[row], [row, {"id": 2}]])
    stream = jobs.feed_stream(spark, f"{scratch}/in/*", FEED_SCHEMA, files_per_batch=1)
    run(jobs.ingest_dedup(stream, f"{scratch}/sink", f"{scratch}/ck", repeat_horizon="30 days"))
    assert sorted(r["id"] for r in spark.read.schema(FEED_SCHEMA).parquet(f"{scratch}/sink").collect()) == [1, 2]


def test_a_count_that_falls_and_rises_again_alerts_once(spark, scratch):
    t = dt.datetime
    elsewhere = {"id": 2, "beat": 999, "received_at": t(2020, 3, 15, 13, 50), "updated_on": "03/15/2020 01:40:00 PM"}
    land(spark, f"{scratch}/in", [[{"id": 1}, {"id": 2}], [elsewhere], [{"id": 3}]])
    stream = jobs.feed_stream(spark, f"{scratch}/in/*", FEED_SCHEMA, files_per_batch=1)
    run(jobs.beat_spike_alerts(stream, f"{scratch}/spikes", f"{scratch}/ck", threshold=2))
    assert spark.read.parquet(f"{scratch}/spikes/alerts").count() == 1
    assert [r["incidents"] for r in jobs.read_beat_spikes(spark, f"{scratch}/spikes", 2).collect()] == [2]


def test_a_repeated_error_line_alerts_once_at_its_first_line(spark, scratch):
    error = '{"time": "2024-01-02 03:04:05", "level": "ERROR", "segment": "load", "message": "made up for the test"}'
    schema = "file_name string, line_number long, line string"
    for i, numbers in enumerate([[5], [3, 9], [7]]):
        spark.createDataFrame([("a.log", n, error) for n in numbers], schema).coalesce(1).write.parquet(f"{scratch}/in/{i:05d}")
    stream = jobs.feed_stream(spark, f"{scratch}/in/*", spark.read.parquet(f"{scratch}/in/*").schema, files_per_batch=1)
    run(jobs.failed_run_alerts(stream, f"{scratch}/alerts", f"{scratch}/ck"))
    assert [r["line_number"] for r in jobs.read_failed_run_alerts(spark, f"{scratch}/alerts").collect()] == [3]
    assert sorted(r["line_number"] for r in spark.read.parquet(f"{scratch}/alerts").collect()) == [3, 5]


def test_incidents_are_followed_without_python_per_key(spark, scratch):
    land(spark, f"{scratch}/in", [[{"id": 1}], [{"id": 2}]])
    stream = jobs.feed_stream(spark, f"{scratch}/in/*", FEED_SCHEMA, files_per_batch=1)
    query = jobs.running_arrest_rate_by_type(stream, f"{scratch}/rates", f"{scratch}/ck")
    run(query)
    assert all(not progress["stateOperators"] for progress in query.recentProgress)
