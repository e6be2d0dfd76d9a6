"""Pack tokenised documents into training sequences by best-two-fit.

Only lengths matter to a packing, and there are no more of them than a sequence
has tokens. So the plan is made on the counts of lengths: it is a short list of
patterns, each a set of lengths that share a sequence and how often it is used.
The pieces then take their places by their number among pieces of their length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.sharding import with_slots
from blotter.llm.stored import stored
from blotter.sources.tables import read_table

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
#: Id put after each document.
END_ID = 2

Pattern = tuple[tuple[int, ...], int]


def encoder(folder: str, vocabulary: str = VOCABULARY) -> tiktoken.Encoding:
    """The byte-level tokenizer whose ranks lie in a folder that every executor has."""
    with open(os.path.join(folder, vocabulary), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str | None, tokenizer: tiktoken.Encoding) -> np.ndarray:
    """Ids of a text with the end id; a null text has the end id alone."""
    ids = tokenizer.encode_to_numpy(text or "", allowed_special="all")
    return np.append(ids, END_ID).astype("<u4")


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of n tokens; all but the first have full length."""
    first = n % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, n, capacity))]


def tokenised_pieces(docs: DataFrame, capacity: int, folder: str) -> DataFrame:
    """One row for each piece: doc_id, piece, start, length, ids_crc32."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(folder)
        for batch in batches:
            keys, rows = [], []
            for row, text in enumerate(batch.column(1)):
                ids = token_ids(text.as_py(), tokenizer)
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    keys.append(row)
                    rows.append((piece, start, length, zlib.crc32(ids[start : start + length])))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keys, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_two_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that together use every length as often as counts say.

    A sequence takes the longest piece that fits, again and again. Then its
    smallest piece gives way to the two unpacked ones that fill the gap
    together with its room more tightly. The same pattern is used as often as
    the counts allow, so the number of patterns follows the number of lengths.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    lengths = np.arange(capacity + 1)
    plan = []
    while left.any():
        free, held, gap = left.copy(), [], capacity
        while gap and len(fits := np.flatnonzero(free[: gap + 1])):
            held.append(int(fits[-1]))
            free[fits[-1]] -= 1
            gap -= fits[-1]
        if gap:
            room = int(gap + held[-1])
            longest = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            first = np.flatnonzero(free[: room + 1])
            second = longest[room - first]
            alone = (second == first) & (free[first] < 2)
            below = np.maximum.accumulate(np.where(free > 0, lengths, 0))[np.maximum(first - 1, 0)]
            second = np.where(alone, below, second)
            both = np.where(second > 0, first + second, 0)
            if len(both) and both.max() > held[-1]:
                best = int(both.argmax())
                held[-1:] = sorted((int(first[best]), int(second[best])), reverse=True)
        times = min(int(left[length]) // n for length, n in Counter(held).items())
        for length in held:
            left[length] -= times
        plan.append((tuple(sorted(held, reverse=True)), times))
    return plan


def _places(plan: list[Pattern], capacity: int) -> tuple[np.ndarray, pd.DataFrame]:
    """Where the pieces of each length go: the first number of each run of them, and what holds for the run."""
    taken, sequence, runs = Counter(), 0, []
    for held, times in plan:
        offset = 0
        for length, n in sorted(Counter(held).items(), reverse=True):
            runs.append((length, taken[length], n, sequence, offset))
            taken[length] += n * times
            offset += length * n
        sequence += times
    table = pd.DataFrame(sorted(runs), columns=["length", "first", "each", "sequence", "offset"])
    before = np.cumsum([0, *(taken[length] for length in range(capacity + 1))])
    table["number"] = before[table["length"]] + table["first"]
    return before, table


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to rows that have a length of at most capacity.

    At most `capacity` counts of lengths reach Spark's driver, whatever the input.
    """
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    before, runs = _places(best_two_fit(counts, capacity), capacity)
    number, first, each, sequence, offset = (runs[c].to_numpy(np.int64) for c in ("number", "first", "each", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(number, before[length] + rank, "right") - 1
        times, copy = np.divmod(rank.to_numpy() - first[run], each[run])
        return pd.DataFrame({"sequence_id": sequence[run] + times, "offset": offset[run] + copy * length.to_numpy()})

    others = [c for c in pieces.columns if c != "length"]
    ranked = with_slots(pieces, "length", others, "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, capacity: int = 1024, folder: str | None = None) -> DataFrame:
    """Pack the column text of the rows into sequences of at most `capacity` tokens.

    A longer document is cut; its first piece takes the remainder. `folder`
    holds the tokenizer and defaults to the environment variable TOKENIZER_DIR.
    A null text counts as empty, and an empty one is its end id. Returns doc_id,
    piece, start, length, ids_crc32, sequence_id, offset.
    """
    pieces = stored(tokenised_pieces(docs, capacity, folder or os.environ["TOKENIZER_DIR"]))
    return pack_pieces(pieces, capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
