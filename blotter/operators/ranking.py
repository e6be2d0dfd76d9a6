"""Per-group rankings and per-block statistics.

Top-k lists use ``row_number() <= k`` over pre-aggregated counts; Spark plans a
per-partition group limit before the shuffle, so each map task forwards at
most k rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.rates import share
from blotter.functions.text import block_key, type_key
from blotter.functions.timefmt import hours_between


def top_blocks_per_year(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` blocks with most incidents in each event year, ties by block."""
    counts = current.groupBy(F.year("event_time").alias("year"), block_key(F.col("block")).alias("block")).agg(
        F.count(F.lit(1)).alias("incidents")
    )
    w = Window.partitionBy("year").orderBy(F.col("incidents").desc(), F.col("block").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "year", F.col("rank").cast("int"), "block", F.col("incidents").cast("long")
    )


def top_places_by_type(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent location descriptions per loose primary type."""
    counts = (
        current.select(type_key(F.col("primary_type")).alias("primary_type"), "location_description")
        .filter(F.col("primary_type").isNotNull() & F.col("location_description").isNotNull())
        .groupBy("primary_type", "location_description")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    w = Window.partitionBy("primary_type").orderBy(F.col("incidents").desc(), F.col("location_description").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "primary_type", F.col("rank").cast("int"), "location_description", F.col("incidents").cast("long")
    )


def district_rank_by_year(current: DataFrame) -> DataFrame:
    """Dense rank of non-null districts by incidents within each event year and
    each district's share of the year. The window runs over one row per
    (year, district)."""
    counts = current.filter(F.col("district").isNotNull()).groupBy(
        F.year("event_time").alias("year"), "district"
    ).agg(F.count(F.lit(1)).alias("incidents"))
    by_year = Window.partitionBy("year")
    return counts.select(
        "year", "district", F.col("incidents").cast("long"),
        F.dense_rank().over(by_year.orderBy(F.col("incidents").desc())).cast("int").alias("rank"),
        share(F.col("incidents"), F.sum("incidents").over(by_year)).alias("share"),
    )


def block_first_last_seen(current: DataFrame) -> DataFrame:
    """Per loose block: first and last event, incidents and distinct loose
    types."""
    return current.groupBy(block_key(F.col("block")).alias("block")).agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).cast("long").alias("incidents"),
        F.count_distinct(type_key(F.col("primary_type"))).cast("long").alias("distinct_types"),
    )


def block_gap_stats(current: DataFrame, partitions: int | None = None) -> DataFrame:
    """Gaps in hours between consecutive incidents at the same loose block.

    The mean gap telescopes to (last - first) / (n - 1). Minimum and maximum
    gaps need time-ordered neighbours, found without sending a busy block to
    one task: rows are range-partitioned by (block, event time), so a block
    holding a large share of the data is cut into consecutive time slices on
    many partitions. Gaps inside each (block, slice) come from a window over
    that slice, and the gap across slice boundaries from a window over one
    summary row per (block, slice).
    """
    spark = current.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ev = current.select(block_key(F.col("block")).alias("block"), "event_time")
    sliced = ev.repartitionByRange(n, "block", "event_time").withColumn("_slice", F.spark_partition_id())
    in_slice = Window.partitionBy("block", "_slice").orderBy("event_time")
    gaps = sliced.withColumn("_gap", hours_between(F.col("event_time"), F.lag("event_time").over(in_slice)))
    per_slice = gaps.groupBy("block", "_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
        F.min("_gap").alias("_min_gap"),
        F.max("_gap").alias("_max_gap"),
    )
    across = Window.partitionBy("block").orderBy("_slice")
    per_slice = per_slice.withColumn("_cross", hours_between(F.col("_first"), F.lag("_last").over(across)))
    g = per_slice.groupBy("block").agg(
        F.sum("_n").alias("n"),
        F.min("_first").alias("first"),
        F.max("_last").alias("last"),
        F.least(F.min("_min_gap"), F.min("_cross")).alias("min_gap_hours"),
        F.greatest(F.max("_max_gap"), F.max("_cross")).alias("max_gap_hours"),
    )
    return g.filter(F.col("n") >= 2).select(
        "block",
        (F.col("n") - 1).cast("long").alias("gaps"),
        "min_gap_hours",
        (hours_between(F.col("last"), F.col("first")) / (F.col("n") - 1)).alias("mean_gap_hours"),
        "max_gap_hours",
    )
