"""Loads into Parquet tables: idempotent fact load, summary materialisation,
partitioned exports and tables of the newest row per key.

Tables are folders on a shared (Hadoop-compatible) file system. A table is
created by publishing a complete staging folder, so a failed load leaves no
partial table; partitioned tables are rewritten per partition with dynamic
partition overwrite, so a rerun replaces exactly the partitions it writes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.plans import storage
from blotter.sources.feed import latest_per_key


class ShapeMismatch(RuntimeError):
    """The target exists with another row or column count."""


@dataclass(frozen=True)
class LoadResult:
    outcome: str
    target_rows: int
    target_columns: int


def same_content(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same multiset of rows (two distributed
    set differences; only a found row comes back to the driver)."""
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def load_table(df: DataFrame, target: str, on_mismatch: str = "error", compare_content: bool = False) -> LoadResult:
    """Create and fill ``target`` when absent; skip when it exists with the
    same row and column counts (contents are not compared). Otherwise, by
    ``on_mismatch``: 'error' raises ``ShapeMismatch`` and writes nothing;
    'append' adds the rows (same columns required); 'overwrite' replaces the
    table by publishing a new one and swapping it in. With
    ``compare_content`` an equal-shaped target is skipped only when it also
    holds the same rows; otherwise it is treated as a mismatch.

    Only one path computes ``df`` twice at most: a create writes it and counts
    the stored rows, a check counts it without writing.
    """
    spark = df.sparkSession
    if not storage.exists(spark, target):
        storage.publish(df, target)
        stored = spark.read.parquet(target)
        return LoadResult("created", stored.count(), len(stored.columns))
    stored = spark.read.parquet(target)
    rows, cols = stored.count(), len(stored.columns)
    if rows == df.count() and cols == len(df.columns):
        if not compare_content or same_content(stored.select(*df.columns), df):
            return LoadResult("skipped", rows, cols)
    if on_mismatch == "append":
        if list(stored.columns) != list(df.columns):
            raise ShapeMismatch(f"{target} has columns {stored.columns}; cannot append {df.columns}")
        df.write.mode("append").parquet(target)
        stored = spark.read.parquet(target)
        return LoadResult("appended", stored.count(), len(stored.columns))
    if on_mismatch == "overwrite":
        replace_table(df, target)
        stored = spark.read.parquet(target)
        return LoadResult("replaced", stored.count(), len(stored.columns))
    raise ShapeMismatch(f"{target} holds {rows} rows x {cols} columns; the load has another shape")


def load_result_frame(spark: SparkSession, result: LoadResult) -> DataFrame:
    return spark.createDataFrame(
        [(result.outcome, result.target_rows, result.target_columns)],
        "outcome string, target_rows long, target_columns int",
    )


def replace_table(df: DataFrame, target: str) -> str:
    """Publish ``df`` under a staging name, then swap it in for ``target``.

    The replaced table is kept beside the target as
    ``<target>._previous-<id>`` (returned), for readers still using it and
    for rollback; it is not deleted here.
    """
    spark = df.sparkSession
    fresh = storage.staging_path(target)
    storage.publish(df, fresh)
    previous = f"{target.rstrip('/')}._previous-{uuid.uuid4().hex[:12]}"
    if not storage.rename(spark, target, previous):
        raise OSError(f"could not move {target} aside")
    if not storage.rename(spark, fresh, target):
        storage.rename(spark, previous, target)
        raise OSError(f"could not publish {target}")
    return previous


def materialize_missing(spark: SparkSession, builders: dict[str, DataFrame], schema_dir: str,
                        rebuild: bool = False) -> DataFrame:
    """Build each named table under ``schema_dir`` that does not exist yet and
    leave existing ones untouched, or with ``rebuild`` replace existing ones
    (after their source changed); one row per table with the outcome and its
    row count afterwards."""
    out = []
    for name, df in builders.items():
        path = f"{schema_dir.rstrip('/')}/{name}"
        if storage.exists(spark, path):
            if rebuild:
                replace_table(df, path)
                outcome = "rebuilt"
            else:
                outcome = "skipped"
        else:
            storage.publish(df, path)
            outcome = "created"
        out.append((name, outcome, spark.read.parquet(path).count()))
    return spark.createDataFrame(out, "table_name string, outcome string, rows long")


def overwrite_partitions(df: DataFrame, target: str, partition_by: list[str]) -> None:
    """Write ``df`` into ``target`` partitioned by ``partition_by``, replacing
    only the partitions present in ``df``.

    Rows are rebalanced on the partition columns first: adaptive execution
    gathers each partition value into few tasks (few files per partition)
    and splits a value that holds an outsized share of the rows across
    several tasks, so a hot day or bucket does not land in one task.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(target)
    )


def read_partitioned(spark: SparkSession, target: str, schema) -> DataFrame:
    """Read a partitioned table back with its declared schema (partition
    values are not re-inferred)."""
    return spark.read.schema(schema).parquet(target)


# -- newest row per key -----------------------------------------------------------

BATCH = "batch_id"


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a table partitioned by batch id, with that id; none before
    the first batch."""
    stored = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    return read_partitioned(spark, path, stored) if storage.exists(spark, path) else spark.createDataFrame([], stored)


class LatestTable:
    """Batches of rows in one Parquet table, of which the newest row per key counts.

    The table is partitioned by batch id and a batch rewrites only its own
    partition, so its cost follows the batch, and a replayed batch changes nothing.
    Readers take, per key, the row with the greatest ``order``, a function of the
    rows that may use their batch id.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: Callable[[DataFrame], Column], schema: T.StructType):
        self.spark, self.path, self.key, self.order, self.schema = spark, path, key, order, schema

    def write(self, rows: DataFrame, batch_id: int | Column) -> None:
        """Store the newest rows per key of a batch, or of several if ``batch_id`` is a column."""
        columns = [*self.schema.fieldNames(), BATCH]
        rows = rows.withColumn(BATCH, (F.lit(batch_id) if isinstance(batch_id, int) else batch_id).cast("long"))
        overwrite_partitions(latest_per_key(rows, [self.key, BATCH], self.order(rows), columns), self.path, [BATCH])

    def batches(self) -> DataFrame:
        """The stored rows of every batch with their batch id."""
        return read_batches(self.spark, self.path, self.schema)

    def read(self) -> DataFrame:
        rows = self.batches()
        return latest_per_key(rows, self.key, self.order(rows), self.schema.fieldNames())
