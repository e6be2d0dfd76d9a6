"""Small hand-built feed rows for unit tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("iucr", T.StringType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location_description", T.StringType()),
    T.StructField("arrest", T.BooleanType()),
    T.StructField("domestic", T.BooleanType()),
    T.StructField("beat", T.LongType()),
    T.StructField("district", T.ShortType()),
    T.StructField("ward", T.ShortType()),
    T.StructField("community_area", T.ShortType()),
    T.StructField("fbi_code", T.StringType()),
    T.StructField("x_coordinate", T.LongType()),
    T.StructField("y_coordinate", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("updated_on", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# A made-up, fully populated row inside the city box.
BASE = {
    "id": 1, "case_number": "ZZ000001", "date": "03/15/2020 01:30:00 PM", "block": "001XX W TEST ST",
    "iucr": "0486", "primary_type": "BATTERY", "description": "SIMPLE", "location_description": "STREET",
    "arrest": False, "domestic": False, "beat": 111, "district": 1, "ward": 1, "community_area": 1,
    "fbi_code": "08B", "x_coordinate": 1176000, "y_coordinate": 1863000, "year": 2020,
    "updated_on": "03/16/2020 01:00:00 PM", "latitude": 41.8, "longitude": -87.7,
    "location": "(41.8, -87.7)", "received_at": dt.datetime(2020, 3, 16, 14, 0, 0),
}


def feed(spark, *overrides: dict):
    rows = [tuple({**BASE, **o}[f.name] for f in FEED_SCHEMA.fields) for o in overrides]
    return spark.createDataFrame(rows, FEED_SCHEMA)
