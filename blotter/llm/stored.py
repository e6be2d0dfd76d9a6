"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.storage import remove_own
from blotter.session import work_dir

#: Rows reach Python in batches of about so many bytes; Spark's own limit lets two tasks fill some hundred MB outside the heap.
BATCH_BYTES = 8 << 20
#: Settings while rows are written. What was shuffled for them isn't needed again and is deleted at once.
_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
#: Tables written so far by the innermost operator that keeps only its result.
_tables: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("tables", default=None)


def stored(rows: DataFrame) -> DataFrame:
    """Write the rows once as Parquet under the checkpoint folder and read them back.

    What follows neither computes them again nor loses them with an executor. An
    operator whose last step runs in Python returns its rows stored, so that the size of
    batches does not depend on the caller.
    """
    path = f"{work_dir(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    if (tables := _tables.get()) is not None:
        tables.append((rows.sparkSession, path))
    settings = rows.sparkSession.conf
    before = {name: settings.get(name) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        settings.set(name, value)
    try:
        rows.write.parquet(path)
    finally:
        for name, value in before.items():
            settings.set(name, value)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def only_result_stored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The operator with its rows stored, after which the tables that it stored on the way are deleted.

    Else they would take disk until the session's work folder goes.
    """

    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        outer, own = _tables.get(), []
        _tables.set(own)
        try:
            rows = operator(*args, **kwargs)
            _tables.set(outer)
            return stored(rows)
        finally:
            _tables.set(outer)
            for spark, path in own:
                remove_own(spark, path)

    return run
