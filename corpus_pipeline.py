"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.decontamination import clean_documents
from blotter.llm.jaccard import one_of_each_group
from blotter.llm.packing import pack_documents
from blotter.llm.passages import without_repeats
from blotter.llm.quality import good_documents
from blotter.llm.stored import only_result_stored
from blotter.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return without_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a part of a benchmark item."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_alike),
    ("substring dedup", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = only_result_stored(stage)(spark, docs, sf_dir)
    return STAGES[-1][1](spark, docs, sf_dir)
