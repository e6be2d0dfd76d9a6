"""Column functions: time parsing, text keys, exact percentages, severity."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions import (
    block_key,
    parse_feed_time,
    parse_feed_time_lenient,
    percent_half_up,
    severity,
    title_case,
    type_key,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_twelve_hour_clock(spark):
    assert _one(spark, parse_feed_time, "03/15/2020 01:30:00 PM") == dt.datetime(2020, 3, 15, 13, 30)
    assert _one(spark, parse_feed_time, "03/15/2020 12:05:00 AM") == dt.datetime(2020, 3, 15, 0, 5)
    assert _one(spark, parse_feed_time, "03/15/2020 12:05:00 PM") == dt.datetime(2020, 3, 15, 12, 5)


def test_wall_clock_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert _one(spark, parse_feed_time, "03/08/2020 02:30:00 AM") == dt.datetime(2020, 3, 8, 2, 30)
        assert _one(spark, parse_feed_time_lenient, "03/08/2020 02:30:00 AM") == dt.datetime(2020, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_lenient_parse_rejects_other_forms(spark):
    for bad in ["2020-03-15 13:30:00", "03/15/2020 13:30:00", "00/00/0000 00:00:00 AM", "02/30/2020 01:00:00 PM",
                "03/15/2020 00:30:00 AM", "", None]:
        assert _one(spark, parse_feed_time_lenient, bad) is None, bad
    assert _one(spark, parse_feed_time_lenient, "12/31/1999 11:59:59 PM") == dt.datetime(1999, 12, 31, 23, 59, 59)


def test_title_case(spark):
    assert _one(spark, title_case, "\tNON-CRIMINAL") == "Non-Criminal"
    assert _one(spark, title_case, "009XX S ELMDALE ST") == "009Xx S Elmdale St"
    assert _one(spark, title_case, "  mixed CASE  text\n") == "Mixed Case  Text"
    assert _one(spark, title_case, None) is None


def test_keys(spark):
    assert _one(spark, type_key, " theft\t") == "THEFT"
    assert _one(spark, block_key, "  001xx  w   main st ") == "001XX W MAIN ST"


def test_severity(spark):
    df = spark.createDataFrame([("ARSON",), ("THEFT",), ("CRIM SEXUAL ASSAULT",), ("theft",), (" THEFT",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(severity(F.col("t"))).collect()]
    assert got == ["violent", "property", "other", "other", "other", "other"]


def _exact(hits: int, n: int) -> Decimal:
    return (Decimal(100 * hits) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_percent_cases(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 0), (5, 5), (1, 8)], "h long, n long")
    got = [r[0] for r in df.select(percent_half_up(F.col("h"), F.col("n"))).collect()]
    assert got == [Decimal("14.38"), Decimal("33.33"), Decimal("66.67"), None, Decimal("100.00"), Decimal("12.50")]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1, max_size=20))
def test_percent_matches_exact_rounding(spark, pairs):
    pairs = [(min(h, n), n) for h, n in pairs]
    df = spark.createDataFrame(pairs, "h long, n long")
    got = [r[0] for r in df.select(percent_half_up(F.col("h"), F.col("n"))).collect()]
    assert got == [_exact(h, n) for h, n in pairs]


def test_wall_clock_literal_ignores_zones(spark):
    from blotter.functions.timefmt import wall_clock

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = spark.range(1).select(wall_clock(dt.datetime(2001, 1, 1)).alias("t")).first()["t"]
        assert got == dt.datetime(2001, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_hour_start_in_a_daylight_saving_gap(spark):
    from blotter.functions.timefmt import hour_start

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = _one(spark, lambda c: hour_start(parse_feed_time(c)), "03/13/2016 02:30:00 AM")
        assert got == dt.datetime(2016, 3, 13, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
