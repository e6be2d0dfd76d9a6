"""Field splitting, numbers and rates at their edges. All lines are made up for the test."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blotter.functions.rates import percent_half_up
from blotter.operators.rules import case_number_format_issues
from blotter.sources import csv_files
from blotter.sources.extracts import split_fields, strip_cr, typed_value


@pytest.mark.parametrize(("line", "fields"), [
    (",a,b", ["", "a", "b"]), ("a,,", ["a", "", ""]), ('"a,""b""",c', ['a,"b"', "c"]), ('"a"z,b', ['"a"z', "b"]),
    ('1,"' + "x, " * 20_000 + '",2', ["1", "x, " * 20_000, "2"]),
])
def test_fields_of_a_line(spark, line, fields):
    rows = spark.createDataFrame([(line,)], "line string")
    assert rows.select(split_fields(F.col("line"))).first()[0] == fields


def test_one_carriage_return_goes(spark):
    assert spark.createDataFrame([("a\r\r",)], "line string").select(strip_cr(F.col("line"))).first()[0] == "a\r"


def test_only_plain_numbers_are_numbers(spark):
    rows = spark.createDataFrame([("41.6",), ("-8.75e1",), ("41.6d",), ("Infinity",)], "v string")
    assert [r[0] for r in rows.select(typed_value(F.col("v"), "double")).collect()] == [41.6, -87.5, None, None]


def test_percentages_are_exact_in_large_groups(spark):
    rows = spark.createDataFrame([(50, 1_000_001), (23, 160), (0, 0)], "hits long, n long")
    assert [r[0] for r in rows.select(percent_half_up(F.col("hits"), F.col("n"))).collect()] == [Decimal("0.00"), Decimal("14.38"), None]


def test_a_case_number_ends_with_its_digits(spark):
    rows = spark.createDataFrame([(1, "AB123456"), (2, "AB123456\n")], "id long, case_number string")
    assert [r["id"] for r in case_number_format_issues(rows).collect()] == [2]


def test_rows_with_too_many_fields_fail_the_strict_read(spark, scratch):
    with open(f"{scratch}/rows.csv", "w") as file:
        file.write('ID,Name\n1,"A, ""a"""\n2\n3,\n')
    assert [tuple(r) for r in csv_files.read_raw_csv(spark, f"{scratch}/rows.csv").collect()] == [("1", 'A, "a"'), ("2", None), ("3", None)]
    for surplus in ("2,B,extra", "2,B,"):
        with open(f"{scratch}/rows.csv", "a") as file:
            file.write(f"{surplus}\n")
        with pytest.raises(Exception, match="too many fields"):
            csv_files.read_raw_csv(spark, f"{scratch}/rows.csv").collect()
    assert csv_files.read_raw_csv(spark, f"{scratch}/rows.csv", strict=False).count() == 5
