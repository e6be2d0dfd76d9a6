"""One chosen row per key, kept in a table across batches, and each batch's
changes to that choice.

A batch stores its best row per key in its own partition. Where that row is better
than all of earlier batches, it replaces the old choice: the change is a
retraction (``delta = -1``) of the old row and an insertion (``delta = +1``) of the new
one. Sums of ``delta`` depend neither on batch boundaries nor on the order rows
arrive in, which plain ``dropDuplicates`` (first row wins) cannot promise, and a
replayed batch gives the same changes again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.plans import sinks


def chosen_rows(spark: SparkSession, path: str, key: str, order: Sequence[str], schema: T.StructType) -> sinks.LatestTable:
    """The table of chosen rows: per ``key`` the one with the greatest ``order``
    columns, which must be non-null; ties keep the row of the earliest batch."""

    def best(rows: DataFrame) -> Column:
        return F.struct(*order, -F.col(sinks.BATCH))

    return sinks.LatestTable(spark, path, key, best, schema)


def chosen_row_changes(table: sinks.LatestTable, rows: DataFrame, batch_id: int) -> DataFrame:
    """Store the rows of a batch and return its changes to the choice: the
    table's columns and ``delta``."""
    table.write(rows, batch_id)
    stored = table.batches().filter(F.col(sinks.BATCH) <= batch_id)
    touched = stored.filter(F.col(sinks.BATCH) == batch_id).select(table.key)
    known = stored.join(touched, table.key, "left_semi")
    order, row = table.order(known), F.struct(*known.columns)
    choices = known.groupBy(table.key).agg(
        F.max_by(row, F.when(F.col(sinks.BATCH) < batch_id, order)).alias("_old"), F.max_by(row, order).alias("_new"))
    changed = choices.filter(F.col(f"_new.{sinks.BATCH}") == batch_id)
    both = F.array(F.struct(F.col("_old").alias("_row"), F.lit(-1).alias("delta")), F.struct(F.col("_new").alias("_row"), F.lit(1).alias("delta")))
    return changed.select(F.inline(both)).filter(F.col("_row").isNotNull()).select(*[f"_row.{c}" for c in table.schema.fieldNames()], "delta")


def store_sums(changes: DataFrame, path: str, group: Sequence[str], sums: dict[str, Column], batch_id: int) -> None:
    """Store what a batch adds to the sums of each group, in its own partition."""
    added = changes.groupBy(*group).agg(*[F.sum(value).cast("long").alias(name) for name, value in sums.items()])
    sinks.overwrite_partitions(added.withColumn(sinks.BATCH, F.lit(batch_id).cast("long")), path, [sinks.BATCH])


def read_sums(spark: SparkSession, path: str, group: Sequence[str], schema: T.StructType) -> DataFrame:
    """The running sums of each group over all batches."""
    rows = sinks.read_batches(spark, path, schema)
    return rows.groupBy(*group).agg(*[F.sum(c).alias(c) for c in schema.fieldNames() if c not in group]).select(*schema.fieldNames())
