"""Loads into named tables of the session's catalog.

A table is written under a name of its own and renamed when complete, so its
final name never leads to a part of a load. Replaced tables are kept under
another name, for readers still using them and for a way back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import etl, storage
from blotter.plans.sinks import LoadResult, ShapeMismatch
from blotter.sources import tables


def qualified(schema: str, table: str) -> str:
    """The quoted name of a table for SQL and the catalog."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in (*schema.split("."), table))


def _counts(outcome: str, stored: DataFrame) -> LoadResult:
    return LoadResult(outcome, stored.count(), len(stored.columns))


def create_table(df: DataFrame, schema: str, table: str) -> None:
    """Write ``df`` as a new table; fails if the name is taken."""
    spark, name = df.sparkSession, qualified(schema, table)
    staging = qualified(schema, f"{table}_staging_{uuid.uuid4().hex[:12]}")
    try:
        df.write.saveAsTable(staging)
        spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        raise


def replace_table(df: DataFrame, schema: str, table: str) -> None:
    """Put a new table in the place of an existing one, which stays as ``<table>_previous_<id>``."""
    spark, name, run = df.sparkSession, qualified(schema, table), uuid.uuid4().hex[:12]
    fresh, previous = f"{table}_fresh_{run}", qualified(schema, f"{table}_previous_{run}")
    create_table(df, schema, fresh)
    spark.sql(f"ALTER TABLE {name} RENAME TO {previous}")
    spark.sql(f"ALTER TABLE {qualified(schema, fresh)} RENAME TO {name}")


def load_table(df: DataFrame, schema: str, table: str, append: bool = False) -> LoadResult:
    """Create the named table when absent and skip one with the same row and
    column counts, whatever it holds.

    Any other table is refused with ``ShapeMismatch`` and stays as it is,
    unless ``append`` is set and it has the same columns: then all rows are added.
    """
    spark, name = df.sparkSession, qualified(schema, table)
    if not spark.catalog.tableExists(name):
        create_table(df, schema, table)
        return _counts("created", spark.table(name))
    there = _counts("skipped", spark.table(name))
    if there.target_columns == len(df.columns):
        if there.target_rows == df.count():
            return there
        if append:
            df.write.mode("append").saveAsTable(name)
            return _counts("appended", spark.table(name))
    raise ShapeMismatch(f"{name} holds {there.target_rows} rows x {there.target_columns} columns; the load has another shape")


def load_warehouse(fact: DataFrame, schema: str, table: str = etl.FACT_TABLE, append: bool = False) -> DataFrame:
    """Load the fact table and build its summaries from what is stored.

    Returns one row per table: its name, the outcome and its counts afterwards.
    A summary is built when it is absent or the fact table was written, so a run
    that was cut short is completed by the next one.
    """
    spark = fact.sparkSession
    load = load_table(fact, schema, table, append)
    results = {table: load}
    for name, summary in etl.summary_builders(spark.table(qualified(schema, table))).items():
        outcome, there = "created", spark.catalog.tableExists(qualified(schema, name))
        if not there:
            create_table(summary, schema, name)
        elif load.outcome == "skipped":
            outcome = "skipped"
        else:
            replace_table(summary, schema, name)
        results[name] = _counts(outcome, spark.table(qualified(schema, name)))
    rows = [(name, r.outcome, r.target_rows, r.target_columns) for name, r in results.items()]
    return spark.createDataFrame(rows, "table_name string, outcome string, target_rows long, target_columns int")


def fresh_schema(spark: SparkSession, prefix: str) -> str:
    """Create an empty schema whose tables lie in the shared work folder."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = storage.fresh_dir(spark, prefix).replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA `{name}` LOCATION '{location}'")
    return name


def warehouse_catalog_load(spark: SparkSession, root: str, schema: str | None = None, table: str = etl.FACT_TABLE, append: bool = False) -> DataFrame:
    """Load the fact rows of the feed and their summaries into named tables of
    ``schema`` (default: a new one)."""
    fact = etl.fact_table_from_feed(tables.incidents(spark, root))
    return load_warehouse(fact, schema or fresh_schema(spark, "warehouse"), table, append)
