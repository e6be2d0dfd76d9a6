"""Intermediate tables leave no shuffle files behind, and go once the result of their operator is stored."""

from __future__ import annotations

import time

import pytest

from blotter.llm.jaccard import join_alike
from blotter.llm.stored import only_result_stored, stored
from blotter.plans import storage
from blotter.session import work_dir


def _tables(spark) -> set[str]:
    return {name for name in storage.children(spark, work_dir(spark)) if name.startswith("table-")}


def _shuffle_bytes(spark) -> int:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(k).length() for k in range(files.size()) if files.apply(k).getName().startswith("shuffle_"))


def test_shuffle_files_go_once_the_rows_are_stored(spark):
    before = _shuffle_bytes(spark)
    rows = stored(spark.range(1_000_000).repartition(4, "id"))
    end = time.time() + 20
    while _shuffle_bytes(spark) > before + 100_000 and time.time() < end:
        time.sleep(0.2)
    assert _shuffle_bytes(spark) <= before + 100_000
    assert rows.count() == 1_000_000


@pytest.mark.parametrize("operator", [join_alike])
def test_only_the_result_of_an_operator_stays(spark, operator):
    passage = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, passage), (2, f"{passage} and more"), (3, "another text")], "doc_id long, text string")
    before = _tables(spark)
    rows = operator(docs)
    assert len(_tables(spark) - before) == 1
    assert {row["doc_id"] for row in rows.collect()} == {1, 2, 3}


def test_tables_of_a_failed_operator_and_of_others(spark):
    @only_result_stored
    def failing(rows):
        stored(rows)
        raise ValueError("no result")

    kept, before = stored(spark.range(5)), _tables(spark)
    with pytest.raises(ValueError):
        failing(kept)
    assert _tables(spark) == before and kept.count() == 5
