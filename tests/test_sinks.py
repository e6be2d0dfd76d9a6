"""Loads and merges: created, skipped and failing loads, partial summary
builds, partition rewrites and replayed or interrupted merges."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from feedrows import FEED_SCHEMA, feed
from pyspark.sql import functions as F

from blotter.operators.quality import ValidationError
from blotter.plans import etl, sinks, storage
from blotter.sources.feed import loaded_rows


def test_load_created_skipped_and_mismatch(spark, scratch):
    target = f"{scratch}/crimes"
    df = etl.fact_table(loaded_rows(feed(spark, {}, {"id": 2})))
    assert sinks.load_table(df, target) == sinks.LoadResult("created", 2, 21)
    assert sinks.load_table(df, target) == sinks.LoadResult("skipped", 2, 21)
    bigger = etl.fact_table(loaded_rows(feed(spark, {}, {"id": 2}, {"id": 3})))
    with pytest.raises(sinks.ShapeMismatch):
        sinks.load_table(bigger, target)
    assert spark.read.parquet(target).count() == 2
    assert [p for p in os.listdir(scratch) if "_staging" in p] == []


def test_failed_write_leaves_no_table(spark, scratch):
    bad = spark.createDataFrame([("x",)], "v string").select(F.col("v").cast("int").alias("v"))
    with pytest.raises(Exception):
        storage.publish(bad, f"{scratch}/t")
    assert not storage.exists(spark, f"{scratch}/t")
    assert os.listdir(scratch) == []


def test_summaries_built_only_when_missing(spark, scratch):
    fact = etl.fact_table(loaded_rows(feed(spark, {}, {"id": 2, "primary_type": "THEFT"})))
    builders = etl.summary_builders(fact)
    sinks.materialize_missing(spark, {"arrest_rate": builders["arrest_rate"]}, scratch)
    before = sorted(os.listdir(f"{scratch}/arrest_rate"))
    out = {r["table_name"]: (r["outcome"], r["rows"]) for r in sinks.materialize_missing(spark, builders, scratch).collect()}
    assert out == {"crimes_by_year": ("created", 2), "crimes_by_district": ("created", 1), "arrest_rate": ("skipped", 2)}
    assert sorted(os.listdir(f"{scratch}/arrest_rate")) == before


def test_gate_failure_writes_nothing(spark, scratch):
    raw = feed(spark, {"date": "12/31/2000 11:59:59 PM"})
    with pytest.raises(ValidationError):
        etl.run_incident_etl(raw, scratch, dt.date(2027, 1, 1), log_path=f"{scratch}/log")
    assert not storage.exists(spark, f"{scratch}/crimes")
    log = [r[0] for r in spark.read.text(f"{scratch}/log").collect()]
    assert any('"Validation failed"' in line and '"duration_seconds"' in line for line in log)


def test_etl_rerun_skips_and_fills_missing_summaries(spark, scratch):
    from blotter.functions.categories import ACCEPTED_PRIMARY_TYPES

    raw = feed(spark, *[{"id": i, "primary_type": t} for i, t in enumerate(ACCEPTED_PRIMARY_TYPES)])
    first = etl.run_incident_etl(raw, scratch, dt.date(2027, 1, 1))
    assert first.load.outcome == "created" and first.fact.count() == 36
    storage.remove_own(spark, f"{scratch}/crimes_by_district")
    second = etl.run_incident_etl(raw, scratch, dt.date(2027, 1, 1))
    assert second.load.outcome == "skipped"
    outcomes = {r["table_name"]: r["outcome"] for r in second.summaries.collect()}
    assert outcomes == {"crimes_by_year": "skipped", "crimes_by_district": "created", "arrest_rate": "skipped"}


def test_partition_rewrite_touches_only_its_partitions(spark, scratch):
    day = F.to_date("received_at")
    a = feed(spark, {"received_at": dt.datetime(2020, 1, 1, 5)}, {"id": 2, "received_at": dt.datetime(2020, 1, 2, 5)})
    sinks.overwrite_partitions(a.withColumn("received_date", day), scratch, ["received_date"])
    b = feed(spark, {"id": 7, "received_at": dt.datetime(2020, 1, 2, 9)})
    sinks.overwrite_partitions(b.withColumn("received_date", day), scratch, ["received_date"])
    got = sorted((r["id"], str(r["received_date"])) for r in spark.read.parquet(scratch).collect())
    assert got == [(1, "2020-01-01"), (7, "2020-01-02")]


def test_newest_versions_win_and_replays_change_nothing(spark, scratch):
    older = {"updated_on": "03/16/2020 01:00:00 PM", "arrest": False}
    newer = {"updated_on": "03/18/2020 01:00:00 PM", "arrest": True}
    batches = [feed(spark, newer, {"id": 2}), feed(spark, older, {"id": 3}), feed(spark, {"id": 2, **newer})]  # an older version arrives late
    table = etl.feed_table(spark, f"{scratch}/t", FEED_SCHEMA)
    assert table.read().count() == 0
    for batch_id in (0, 1, 1, 2, 0):
        table.write(batches[batch_id], batch_id)
    rows = {r["id"]: r for r in etl.feed_table(spark, f"{scratch}/t", FEED_SCHEMA).read().collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["arrest"] is True and rows[2]["updated_on"] == newer["updated_on"]


def test_a_batch_rewrites_only_its_partition(spark, scratch):
    table = etl.feed_table(spark, f"{scratch}/t", FEED_SCHEMA)
    first = f"{scratch}/t/batch_id=1"
    table.write(feed(spark, *[{"id": k} for k in range(50)]), 1)
    before = {f: os.stat(f"{first}/{f}").st_mtime_ns for f in os.listdir(first)}
    newer = {"id": 7, "updated_on": "03/18/2025 01:00:00 PM", "block": "moved"}
    table.write(feed(spark, newer, newer), 2)
    assert before == {f: os.stat(f"{first}/{f}").st_mtime_ns for f in os.listdir(first)}
    assert spark.read.parquet(f"{scratch}/t/batch_id=2").count() == 1
    rows = {r["id"]: r["block"] for r in table.read().collect()}
    assert len(rows) == 50 and [k for k in rows if rows[k] == "moved"] == [7]


def test_interrupted_merge_is_done_again(spark, scratch):
    table = etl.feed_table(spark, f"{scratch}/t", FEED_SCHEMA)
    broken = feed(spark, {}).withColumn("id", F.raise_error(F.lit("lost")).cast("long"))
    with pytest.raises(Exception):
        table.write(broken, 1)
    assert table.read().count() == 0
    table.write(feed(spark, {}), 1)
    assert table.read().count() == 1


def test_load_append_and_overwrite(spark, scratch):
    target = f"{scratch}/crimes"
    two = etl.fact_table(loaded_rows(feed(spark, {}, {"id": 2})))
    three = etl.fact_table(loaded_rows(feed(spark, {"id": 3}, {"id": 4}, {"id": 5})))
    sinks.load_table(two, target)
    assert sinks.load_table(three, target, on_mismatch="append") == sinks.LoadResult("appended", 5, 21)
    assert sinks.load_table(three, target, on_mismatch="overwrite") == sinks.LoadResult("replaced", 3, 21)
    assert sorted(r["id"] for r in spark.read.parquet(target).collect()) == [3, 4, 5]


def test_content_comparison_and_summary_rebuild(spark, scratch):
    from blotter.functions.categories import ACCEPTED_PRIMARY_TYPES

    rows = [{"id": i, "primary_type": t} for i, t in enumerate(ACCEPTED_PRIMARY_TYPES)]
    etl.run_incident_etl(feed(spark, *rows), scratch, dt.date(2027, 1, 1))
    changed = [dict(r, arrest=True) if r["id"] == 0 else r for r in rows]   # same shape, other content
    with pytest.raises(sinks.ShapeMismatch):
        etl.run_incident_etl(feed(spark, *changed), scratch, dt.date(2027, 1, 1), compare_content=True)
    res = etl.run_incident_etl(feed(spark, *changed), scratch, dt.date(2027, 1, 1), on_mismatch="overwrite",
                               compare_content=True)
    assert res.load.outcome == "replaced"
    assert {r["outcome"] for r in res.summaries.collect()} == {"rebuilt"}
    rate = {r["primary_type"]: str(r["arrest_percentage"]) for r in spark.read.parquet(f"{scratch}/arrest_rate").collect()}
    assert rate[ACCEPTED_PRIMARY_TYPES[0]] == "100.00"
