"""Loads into named tables: created, skipped, refused, appended and failed."""

from __future__ import annotations

import pytest
from feedrows import feed
from pyspark.sql import functions as F

from blotter.plans import catalog, etl
from blotter.plans.sinks import LoadResult, ShapeMismatch


@pytest.fixture()
def schema(spark):
    return catalog.fresh_schema(spark, "test")


def _facts(spark, n):
    return etl.fact_table_from_feed(feed(spark, *[{"id": i} for i in range(n)]))


def _names(spark, schema):
    return sorted(t.name for t in spark.catalog.listTables(schema))


def _outcomes(result):
    return {r["table_name"]: r["outcome"] for r in result.collect()}


def test_first_load_creates_and_second_skips(spark, schema):
    first = catalog.load_warehouse(_facts(spark, 3), schema)
    assert {r["table_name"]: tuple(r)[1:] for r in first.collect()} == {
        "crimes": ("created", 3, 21), "crimes_by_year": ("created", 1, 4), "crimes_by_district": ("created", 1, 3), "arrest_rate": ("created", 1, 2)}
    assert set(_outcomes(catalog.load_warehouse(_facts(spark, 3), schema)).values()) == {"skipped"}
    assert _names(spark, schema) == ["arrest_rate", "crimes", "crimes_by_district", "crimes_by_year"]
    assert spark.sql(f"SELECT arrest_count FROM {schema}.crimes_by_year").first()[0] == 3


def test_other_shape_is_refused_or_appended(spark, schema):
    catalog.load_warehouse(_facts(spark, 3), schema)
    with pytest.raises(ShapeMismatch):
        catalog.load_warehouse(_facts(spark, 4), schema)
    with pytest.raises(ShapeMismatch):
        catalog.load_table(_facts(spark, 4).drop("severity"), schema, "crimes", append=True)
    assert spark.table(f"{schema}.crimes").count() == 3
    assert _outcomes(catalog.load_warehouse(_facts(spark, 4), schema, append=True)) == {
        "crimes": "appended", "crimes_by_year": "created", "crimes_by_district": "created", "arrest_rate": "created"}
    assert spark.table(f"{schema}.crimes").count() == 7
    assert spark.table(f"{schema}.crimes_by_year").first()["arrest_count"] == 7


def test_failed_load_leaves_no_table_and_can_be_repeated(spark, schema):
    broken = _facts(spark, 2).withColumn("block", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        catalog.load_table(broken, schema, "crimes")
    assert _names(spark, schema) == []
    assert catalog.load_table(_facts(spark, 2), schema, "crimes") == LoadResult("created", 2, 21)
