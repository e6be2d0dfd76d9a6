"""Tables kept up to date by deliveries: the same rows whether they come at once,
in parts or twice, and nothing lost when a run is repeated."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from feedrows import feed
from oracle import data_root, same_rows

from blotter.plans import etl, increments, ingest, sinks
from blotter.sources import tables


def _same(a, b):
    ok, only_a, only_b = same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(*a.columns).collect()])
    assert ok, (only_a, only_b)


def _version(n, updated, received, **other):
    return {"id": n, "updated_on": f"01/{updated:02d}/2020 01:00:00 PM", "received_at": dt.datetime(2020, 2, received), **other}


def test_history_ends_spans_and_leaves_out_overtaken_versions(spark, scratch):
    path = f"{scratch}/history"
    first = feed(spark, _version(1, 5, 1), _version(2, 5, 1))
    # The version of 4 January arrives after that of 5 January and was never the newest one.
    second = feed(spark, _version(1, 4, 3), _version(1, 6, 4), _version(1, 7, 4), _version(3, 1, 4))
    increments.apply_delivery(first, path)
    for _ in range(2):
        increments.apply_delivery(second, path)
        got = {(r["id"], r["updated_on"][3:5]): r["valid_to"] and r["valid_to"].day for r in increments.read_history(spark, path).collect()}
        assert got == {(1, "05"): 4, (1, "07"): None, (2, "05"): None, (3, "01"): None}


def test_history_in_parts_equals_history_at_once(spark, scratch):
    rows, path = tables.incidents(spark, data_root("odd")), f"{scratch}/history"
    increments.apply_delivery(rows.filter("received_at < '2018-01-01'"), path)
    ended = {d for d in os.listdir(path) if d.startswith("span=ended")}
    increments.apply_delivery(rows.filter("received_at >= '2018-01-01' AND received_at < '2022-01-01'"), path)
    increments.apply_delivery(rows.filter("received_at >= '2022-01-01'"), path)
    assert ended <= set(os.listdir(path))
    increments.apply_delivery(rows, f"{scratch}/whole")
    _same(increments.read_history(spark, f"{scratch}/whole"), increments.read_history(spark, path))


def test_refresh_adds_new_facts_once(spark, scratch):
    stored, new = feed(spark, {}, {"id": 2}), feed(spark, {"id": 2}, {"id": 2, "arrest": True}, {"id": 3, "primary_type": "THEFT"}, {"id": 4, "block": None})
    sinks.load_table(etl.fact_table_from_feed(stored), f"{scratch}/crimes")
    sinks.materialize_missing(spark, etl.summary_builders(spark.read.parquet(f"{scratch}/crimes")), scratch)
    assert increments.refresh_facts(new, scratch).count() == 2
    before = sorted(os.listdir(scratch))
    assert increments.refresh_facts(new, scratch).count() == 0
    assert sorted(os.listdir(scratch)) == before
    _same(spark.read.parquet(f"{scratch}/crimes"), etl.fact_table_from_feed(stored.union(new)))


def test_refresh_completes_a_stopped_one(spark, scratch):
    stored, new = feed(spark, {}), feed(spark, {"id": 2}, {"id": 3})
    sinks.load_table(etl.fact_table_from_feed(stored), f"{scratch}/crimes")
    sinks.materialize_missing(spark, etl.summary_builders(spark.read.parquet(f"{scratch}/crimes")), scratch)
    # The stopped run had added one of two rows and no summary.
    etl.fact_table_from_feed(new.filter("id = 2")).write.mode("append").parquet(f"{scratch}/crimes")
    assert increments.refresh_facts(new, scratch).count() == 1
    assert spark.read.parquet(f"{scratch}/crimes").count() == 3
    assert spark.read.parquet(f"{scratch}/crimes_by_year").first()["arrest_count"] == 3


def test_merge_order_and_repeats_do_not_matter(spark, scratch):
    root = data_root("odd")
    typed, _ = ingest.load_extracts(tables.extract_lines(spark, root), f"{scratch}/typed", f"{scratch}/rejected")
    files, rows = increments.extract_deliveries(typed), increments.feed_deliveries(tables.incidents(spark, root))
    for part in (files, rows):
        increments.merge_deliveries(part, f"{scratch}/a")
    for part in (rows, files, files):
        increments.merge_deliveries(part, f"{scratch}/b")
    _same(increments.newest_incidents(spark, f"{scratch}/a"), increments.newest_incidents(spark, f"{scratch}/b"))


HEADER = "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,District,FBI Code,X Coordinate,Y Coordinate,Year,Latitude,Longitude"
GOOD = "1,ZZ000001,03/15/2020 01:30:00 PM,001XX W TEST ST,0486,BATTERY,SIMPLE,STREET,true,false,1,08B,1176000,1863000,2020,41.8,-87.7"


@pytest.mark.parametrize(("header", "row", "failed"), [
    (HEADER, GOOD, []),
    (HEADER.replace("Block,", "Street,"), GOOD, ["required_columns"]),
    (HEADER, GOOD + ",more", ["row_width"]),
    (HEADER, GOOD.replace("/2020 01", "/1999 01"), ["date_range"]),
    (HEADER, GOOD.replace("41.8", "36.6"), ["box_rate"]),
    (HEADER, GOOD.replace("BATTERY", "Battery"), ["type_values"]),
    (HEADER, GOOD.replace("STREET", "NA"), ["null_rate"]),
    (HEADER, GOOD.replace("true", "perhaps"), ["null_rate"]),
    (HEADER, "", ["null_rate"]),
])
def test_whole_file_is_refused_or_loaded_once(spark, scratch, header, row, failed):
    # Both files are made up; the second one always passes.
    lines = [("a.csv", 1, header + "\r"), ("a.csv", 2, row + "\r"), ("2020", 1, HEADER), ("2020", 2, GOOD), ("2020", 3, GOOD)]
    lines = spark.createDataFrame(lines, "file_name string, line_number long, line string")
    target = f"{scratch}/incidents"
    got = {r["file_name"]: (r["outcome"], r["rows"], r["failed_checks"]) for r in ingest.load_checked_extracts(lines, target).collect()}
    assert got == {"a.csv": ("refused" if failed else "loaded", int(row != ""), failed), "2020": ("loaded", 2, [])}
    assert spark.read.parquet(target).count() == (2 if failed else 3)
    again = ingest.load_checked_extracts(lines, target)
    assert [r["file_name"] for r in again.collect()] == (["a.csv"] if failed else [])
    assert spark.read.parquet(target).count() == (2 if failed else 3)
