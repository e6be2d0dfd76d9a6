"""Find benchmark items in documents with a prefix-filtered set join.

A document window holds an item's window only if it holds all its shingles, so
it must hold the rarest one: under full containment the necessary prefix of a
set ordered by rarity is a single token. Documents and windows are joined on
that token alone. Position and length tell where the window would lie in the
document, and its words are then compared there one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bitmaps import key_bitmap, may_hold
from blotter.llm.stored import stored
from blotter.llm.words import ALNUM, hashed_words, ngrams, texts_in_slices
from blotter.sources.tables import read_table

WINDOW = 10
SHINGLE = 5


def item_windows(items: DataFrame) -> DataFrame:
    """Windows of the items (item_id, text): item_id, words (hashes), width of their shingles.

    A window is WINDOW words that follow each other, or all words of a shorter item.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, runs = [], []
            for first, past, data, bounds in texts_in_slices(batch.column(1)):
                words, starts, _ = hashed_words(data, bounds, ALNUM)
                at = np.searchsorted(starts, bounds)
                for row, (a, b) in enumerate(zip(at[:-1], at[1:]), first):
                    for k in range(a, max(b - WINDOW + 1, a + (b > a))):
                        rows.append(row)
                        runs.append(words[k : min(k + WINDOW, b)].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(runs, pa.list_(pa.int64()))], ["item_id", "words"])

    kind = items.schema["item_id"].dataType.simpleString()
    found = items.select("item_id", F.col("text").cast("string")).mapInArrow(windows, f"item_id {kind}, words array<long>").distinct()
    return found.withColumn("width", F.least(F.size("words"), F.lit(SHINGLE)))


def _tokens(windows: DataFrame) -> DataFrame:
    """Each window with each of its shingles, and the shingle's place in it."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngrams(np.array(words, np.int64).view(np.uint64), width).view(np.int64) for words, width in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], [*batch.schema.names, "tokens"])

    kind = windows.schema["item_id"].dataType.simpleString()
    found = windows.mapInArrow(shingles, f"item_id {kind}, words array<long>, width int, tokens array<long>")
    return found.select("item_id", "words", "width", F.posexplode("tokens").alias("place", "token"))


def _found_tokens(data: np.ndarray, bounds: np.ndarray, bitmap: np.ndarray, widths: list[int]) -> Iterator[tuple]:
    """For each width: words, first word of each text, and places and hashes of shingles in the bitmap."""
    words, starts, _ = hashed_words(data, bounds, ALNUM)
    at = np.searchsorted(starts, bounds)
    for width in widths:
        tokens = ngrams(words, width)
        places = np.flatnonzero(may_hold(bitmap, tokens))
        text = np.searchsorted(at, places, "right") - 1
        places = places[places + width <= at[text + 1]]
        yield words, at, places, tokens[places]


def _corpus_counts(docs: DataFrame, tokens: DataFrame, widths: list[int]) -> DataFrame:
    """How often each token occurs in all documents: token, n."""
    bitmap = docs.sparkSession.sparkContext.broadcast(key_bitmap(tokens, F.col("token")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in texts_in_slices(batch.column(0)):
                for *_, found in _found_tokens(data, bounds, bitmap.value, widths):
                    token, n = np.unique(found, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], ["token", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _candidates(docs: DataFrame, prefixes: DataFrame, widths: list[int]) -> DataFrame:
    """Each document (doc_id, text_key) with n_words and its places that hold a prefix token.

    Such a place has the token and the words around it, as far as a window can reach.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(key_bitmap(prefixes, F.col("token")))
    reach = WINDOW - 1
    place = pa.struct([("at", pa.int32()), ("token", pa.int64()), ("around", pa.list_(pa.int64())), ("before", pa.int32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [np.zeros(0, np.int64)], [[] for _ in range(len(batch))]
            for first, _, data, bounds in texts_in_slices(batch.column(2)):
                at = np.zeros(len(bounds), np.int64)
                for words, at, places, tokens in _found_tokens(data, bounds, bitmap.value, widths):
                    for text, k, token in zip(np.searchsorted(at, places, "right") - 1, places, tokens.view(np.int64)):
                        low, high = max(at[text], k - reach), min(at[text + 1], k + WINDOW)
                        found[first + text].append({"at": k - at[text], "token": token, "around": words[low:high].view(np.int64), "before": k - low})
                if not widths:
                    at = np.searchsorted(hashed_words(data, bounds, ALNUM)[1], bounds)
                sizes.append(np.diff(at))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.concatenate(sizes)), pa.array(found, pa.list_(place))], ["doc_id", "text_key", "n_words", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.col("text").cast("string")
    schema = f"doc_id {kind}, text_key string, n_words long, places array<struct<at:int,token:long,around:array<long>,before:int>>"
    return docs.select("doc_id", F.md5(F.coalesce(text, F.lit("")).cast("binary")).alias("text_key"), text.alias("text")).mapInArrow(search, schema)


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) in documents (doc_id, text).

    Returns one row for each document: doc_id, text_key (a digest of the text),
    n_words, n_hit (words inside any occurrence of a window), n_items,
    items_sha256 (of the ids found, sorted as strings and joined by commas) and
    contaminated. Texts without words, null ones too, hold and match nothing.
    """
    windows = stored(item_windows(items))
    widths = [row["width"] for row in windows.select("width").distinct().collect()]
    tokens = stored(_tokens(windows))
    counts = _corpus_counts(docs, tokens, widths)
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "place")
    prefixes = stored(tokens.join(counts, "token", "left").groupBy("item_id", "words", "width").agg(F.min(rarity).alias("rarest")).select("item_id", "words", "rarest.token", "rarest.place"))

    searched = stored(_candidates(docs, prefixes, widths))
    near = searched.filter(F.size("places") > 0).select("text_key", "n_words", F.explode("places").alias("p")).select("text_key", "n_words", "p.*")
    start, length = F.col("at") - F.col("place"), F.size("words")
    fits = (F.col("before") >= F.col("place")) & (start + length <= F.col("n_words"))
    there = F.slice("around", F.greatest(F.col("before") - F.col("place"), F.lit(0)) + 1, length)
    hits = near.join(prefixes, "token").filter(fits).filter(there == F.col("words")).select("text_key", start.alias("start"), length.alias("length"), F.col("item_id").cast("string").alias("item"))
    inside = F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["start"] + r["length"] - 1)))
    texts = hits.groupBy("text_key").agg(F.collect_set(F.struct("start", "length")).alias("runs"), F.array_sort(F.collect_set("item")).alias("items"))
    texts = texts.select("text_key", F.size(F.array_distinct(inside)).cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.array_join("items", ",").alias("items"))
    return searched.drop("places").join(texts, "text_key", "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.coalesce("items", F.lit("")).cast("binary"), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no window of an item, as they are."""
    dirty = find_items(docs, items).filter("contaminated").select("text_key").distinct()
    key = F.md5(F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary"))
    return docs.join(dirty, key == dirty["text_key"], "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("text_key")
