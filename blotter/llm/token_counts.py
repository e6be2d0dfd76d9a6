"""Count the tokens of documents, and remember the counts.

Counts are kept in a Parquet table under the digests of the content and of the
tokenizer. A document whose content is known takes its count from there; of the
others each distinct text is encoded once, and its count is appended. Another
vocabulary, or another version of its library, has another digest and so
counts anew.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.packing import VOCABULARY, encoder
from blotter.llm.stored import stored
from blotter.plans.storage import exists, fresh_dir
from blotter.sources.tables import read_table

#: Documents with more tokens do not fit a short training context.
LIMIT = 512

_CACHE = "content binary, n_tokens long, tokenizer string"


def _counter(path: str) -> Callable[[str], int]:
    """The function that counts a text's tokens by a vocabulary file, without added begin or end tokens."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda text: len(pieces.encode(text))
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    ranks = encoder(os.path.dirname(path), os.path.basename(path))
    return lambda text: len(ranks.encode_to_numpy(text, allowed_special="all"))


def tokenizer_digest(path: str) -> str:
    """Digest of a vocabulary file and of the version of the library that reads it."""
    library = {".model": "sentencepiece", ".json": "tokenizers"}.get(os.path.splitext(path)[1], "tiktoken")
    with open(path, "rb") as file:
        return hashlib.sha256(f"{library} {version(library)}\n".encode() + file.read()).hexdigest()


def _content(text: Column) -> Column:
    """Digest of a text as the tokenizer reads it: a null one is empty."""
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), 256))


def count_tokens(docs: DataFrame, vocabulary: str, cache: str) -> DataFrame:
    """Tokens of each document (doc_id, text): doc_id, n_bytes, n_tokens.

    `vocabulary` is a file that every executor has: .json for tokenizers, .model for
    sentencepiece, .tiktoken for ranks. `cache` is the folder of the table of counts, made on first use; jobs
    that run at the same time may share it. Null texts count as empty ones, with 0
    tokens. Each repeated row gets its count; other columns are ignored;
    no documents give no rows and leave the table as it is.
    """
    spark, digest = docs.sparkSession, tokenizer_digest(vocabulary)

    def known() -> DataFrame:
        if not exists(spark, cache):
            return spark.createDataFrame([], _CACHE).drop("tokenizer")
        # Two jobs may have counted the same text at the same time.
        return spark.read.schema(_CACHE).parquet(cache).filter(F.col("tokenizer") == digest).groupBy("content").agg(F.first("n_tokens").alias("n_tokens"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _counter(vocabulary)
        for batch in batches:
            counts = pa.array([tokens(text.as_py()) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["content", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digested = docs.select("doc_id", _content(F.col("text")).alias("content"), text.alias("text"))
    missing = stored(digested.select("content").distinct().join(known(), "content", "left_anti"))
    # Copies meet before the join, so that neither side has a frequent key.
    texts = digested.groupBy("content").agg(F.first("text").alias("text")).join(missing, "content", "left_semi")
    texts.mapInArrow(count, "content binary, n_tokens long").withColumn("tokenizer", F.lit(digest)).write.partitionBy("tokenizer").mode("append").parquet(cache)
    sized = docs.select("doc_id", _content(F.col("text")).alias("content"), F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.join(known(), "content").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds LIMIT tokens.

    The vocabulary lies in the folder that TOKENIZER_DIR names on every machine.
    `cache` is the folder of counts that later runs reuse; without it the run keeps its own.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    counts = count_tokens(read_table(spark, root, "documents"), vocabulary, cache or fresh_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
