"""Cleaning, the audit and the validation checks on hand-built rows."""

from __future__ import annotations

import datetime as dt

from feedrows import BASE, feed
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.operators import cleaning, quality, summaries
from blotter.sources.feed import LOADED_COLUMNS, loaded_rows

AS_OF = dt.date(2027, 1, 1)


def report(df, **kw):
    rows = quality.validation_report(df, LOADED_COLUMNS, kw.pop("as_of", AS_OF), **kw).collect()
    return {(r["check"], r["column"]): (r["failures"], r["passed"]) for r in rows}


def test_null_drop_counts_cells(spark):
    df = loaded_rows(feed(spark, {}, {"id": 2, "block": None, "iucr": None, "latitude": float("nan")}))
    audit = cleaning.cleaning_audit(df).first()
    assert audit["nulls_dropped"] == 3 and audit["rows_with_nulls"] == 1
    assert cleaning.drop_nulls(df).count() == 1


def test_box_edges_and_sign(spark):
    pts = [(41.6, -87.9), (42.1, -87.5), (41.8, 87.7), (41.599, -87.7), (None, -87.7), (41.8, float("nan"))]
    df = feed(spark, *[{"id": i, "latitude": a, "longitude": b} for i, (a, b) in enumerate(pts)])
    kept = sorted(r["id"] for r in cleaning.inside_box(df).collect())
    assert kept == [0, 1, 2]


def test_distinct_and_first_per_key(spark):
    df = feed(spark, {}, {}, {"id": 5, "updated_on": "03/17/2020 01:00:00 PM"})
    assert cleaning.distinct_rows(df).count() == 2
    firsts = cleaning.first_per_key(df, "case_number", [F.col("id").asc()]).collect()
    assert [r["id"] for r in firsts] == [1]


def test_rows_missing_critical_fields_keep_other_nulls(spark):
    df = feed(spark, {"block": None}, {"id": 2, "latitude": float("nan")}, {"id": 3, "case_number": ""})
    assert sorted(r["id"] for r in cleaning.drop_rows_missing(df).collect()) == [1, 3]


def test_normalised_names():
    assert cleaning.title_case_name("ID") == "Id"
    assert cleaning.title_case_name("FBI Code") == "Fbi Code"
    assert cleaning.title_case_name(" Primary Type ") == "Primary Type"


def test_audit_law_and_counts(spark):
    df = loaded_rows(feed(
        spark,
        {}, {},                                    # a row and its copy
        {"id": 2, "latitude": 36.6},               # outside the box
        {"id": 3, "description": None},            # a null
    ))
    a = cleaning.cleaning_audit(df).first().asDict()
    assert a == {"rows_in": 4, "nulls_dropped": 1, "rows_with_nulls": 1, "duplicates_dropped": 1,
                 "columns_standardized": 20, "out_of_bounds_dropped": 1, "rows_out": 1}
    assert a["rows_in"] == a["rows_with_nulls"] + a["duplicates_dropped"] + a["out_of_bounds_dropped"] + a["rows_out"]
    assert cleaning.clean(df).count() == a["rows_out"]


def test_rate_rounding_and_rank_order(spark):
    rows = [{"id": i, "primary_type": "A", "arrest": i < 1} for i in range(3)]
    rows += [{"id": 10 + i, "primary_type": "B", "arrest": i < 3} for i in range(8)]
    rows += [{"id": 20 + i, "primary_type": "C", "arrest": i < 333} for i in range(1000)]
    fact = loaded_rows(feed(spark, *rows))
    by_year = {r["primary_type"]: r for r in summaries.arrest_rate_by_year_type(fact).collect()}
    assert str(by_year["A"]["arrest_percentage"]) == "33.33" and by_year["A"]["arrest_count"] == 3
    ranked = [r["primary_type"] for r in summaries.arrest_rate_by_type_ranked(fact).collect()]
    assert ranked == ["B", "A", "C"]  # 37.5%, then 33.333% ahead of 33.3% though both show 33.33


def test_required_columns(spark):
    df = loaded_rows(feed(spark, {})).drop("latitude")
    r = report(df)
    assert r[("required_columns", None)] == (1, False)


def test_date_range_edges(spark):
    ok = report(loaded_rows(feed(spark, {"date": "01/01/2027 12:00:00 AM"})))
    assert ok[("max_date", None)] == (0, True)
    late = report(loaded_rows(feed(spark, {"date": "01/01/2027 12:00:01 AM"})))
    assert late[("max_date", None)] == (1, False)
    early = report(loaded_rows(feed(spark, {"date": "12/31/2000 11:59:59 PM"})))
    assert early[("min_date", None)] == (1, False)


def test_box_rate_limit(spark):
    rows = [{"id": i} for i in range(199)] + [{"id": 999, "latitude": 36.0, "longitude": -91.0}]
    r = report(loaded_rows(feed(spark, *rows)))
    assert r[("box_violations", None)] == (2, False)
    v = quality.bounding_box_violations(feed(spark, *rows)).first()
    assert v["violation_pct"] == 1.0 and not v["passed"]


def test_type_coverage_and_unexpected(spark):
    from blotter.functions.categories import ACCEPTED_PRIMARY_TYPES

    missing_one = [{"id": i, "primary_type": t} for i, t in enumerate(ACCEPTED_PRIMARY_TYPES[:-1])]
    r = report(loaded_rows(feed(spark, *missing_one)))
    assert r[("type_coverage", None)] == (1, False)
    all_plus = [{"id": i, "primary_type": t} for i, t in enumerate(ACCEPTED_PRIMARY_TYPES)] + [
        {"id": 99, "primary_type": "theft"}]
    r2 = report(loaded_rows(feed(spark, *all_plus)))
    assert r2[("type_coverage", None)] == (0, True)
    unexpected = quality.unexpected_primary_types(feed(spark, *all_plus)).collect()
    assert [(u["primary_type"], u["rows"]) for u in unexpected] == [("theft", 1)]


def test_null_rate_threshold_is_strict(spark):
    rows = [{"id": i, "block": None if i < 5 else "X"} for i in range(100)]
    r = report(loaded_rows(feed(spark, *rows)), null_threshold=0.05)
    assert r[("null_rate", "block")] == (5, False)
    r2 = report(loaded_rows(feed(spark, *rows)), null_threshold=0.051)
    assert r2[("null_rate", "block")] == (5, True)


def test_empty_input_fails_without_error(spark):
    empty = loaded_rows(feed(spark, {}).limit(0))
    r = report(empty)
    assert r[("required_columns", None)] == (0, True)
    assert all(not passed for (check, _), (_, passed) in r.items() if check != "required_columns")
    v = quality.bounding_box_violations(feed(spark, {}).limit(0)).first()
    assert v["violation_pct"] is None and v["passed"] is False


def test_gate_raises(spark):
    import pytest

    df = loaded_rows(feed(spark, {"date": "12/31/2000 11:59:59 PM"}))
    with pytest.raises(quality.ValidationError):
        quality.enforce(quality.validation_report(df, LOADED_COLUMNS, AS_OF))


row_strategy = st.fixed_dictionaries({
    "id": st.integers(1, 6),
    "latitude": st.sampled_from([41.6, 41.8, 42.1, 42.2, None, float("nan")]),
    "longitude": st.sampled_from([-87.9, -87.7, 87.7, -87.4, None]),
    "block": st.sampled_from(["A", None]),
})


@settings(max_examples=8, deadline=None)
@given(st.lists(row_strategy, max_size=12))
def test_cleaning_properties(spark, rows):
    df = loaded_rows(feed(spark, *rows)) if rows else loaded_rows(feed(spark, BASE).limit(0))
    once = cleaning.clean(df)
    twice = cleaning.clean(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    a = cleaning.cleaning_audit(df).first()
    assert a["rows_in"] == a["rows_with_nulls"] + a["duplicates_dropped"] + a["out_of_bounds_dropped"] + a["rows_out"]
    spread = cleaning.clean(df.repartition(5))
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, once.collect()))


def test_fused_gate_and_audit_agree(spark):
    rows = loaded_rows(feed(
        spark, {}, {}, {"id": 2, "latitude": 36.6}, {"id": 3, "description": None},
        {"id": 4, "date": "12/31/2000 11:59:59 PM"}, {"id": 5, "longitude": float("nan")},
    ))
    report, audit = quality.gate_and_audit(rows, LOADED_COLUMNS, AS_OF)
    separate = quality.validation_report(rows, LOADED_COLUMNS, AS_OF).collect()
    assert {(r["check"], r["column"]): (r["failures"], r["passed"]) for r in separate} == {
        (r["check"], r["column"]): (r["failures"], r["passed"]) for r in report}
    assert audit == cleaning.cleaning_audit(rows).first().asDict()


def test_calendar_features_of_a_sunday(spark):
    from blotter.operators.features import calendar_features
    from blotter.sources.feed import with_event_time

    df = with_event_time(feed(spark, {"date": "03/15/2020 11:59:59 PM", "year": 1999}))
    r = calendar_features(df).first()
    assert (r["year"], r["month"], r["day"], r["hour"], r["is_weekend"]) == (2020, 3, "Sunday", 23, True)


def test_dry_run_reports_failures_without_raising(spark, scratch):
    import os

    from blotter.plans import etl

    raw = feed(spark, {"date": "12/31/2000 11:59:59 PM"})
    rows = {(r["check"], r["column"]): r["passed"] for r in etl.dry_run(raw, AS_OF).collect()}
    assert rows[("min_date", None)] is False and rows[("required_columns", None)] is True
    assert os.listdir(scratch) == []
