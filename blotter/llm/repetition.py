"""Find stretches of text that repeat themselves, such as a phrase said over and over.

A run is a longest stretch of words in which each word equals the one a period
earlier. Runs of word sequences ("seeds") are indexed, and a seed that occurs
again in the same document points to a period: the distance, or lag, of the two
places. Each lag is a diagonal along which the match is extended as far as the
words agree; pairs within what the lag has covered already extend nothing.

A run of MIN_TIMES periods guarantees that seeds of a known length repeat in it, and
a seed at least as long as the period never repeats at a shorter lag there. So
seeds of 4, 8, 16 and more words find all runs with periods up to their length
from neighbouring occurrences alone, however often a seed occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest run, in words, and in periods.
MIN_WORDS, MIN_TIMES = 6, 4
#: Words of the shortest seeds; a run with a period up to this repeats one of them.
SEED = 4
#: Bytes of text searched together; a longer document is searched alone.
TOGETHER = 1 << 20


def _repeated(names: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join seeds of `width` words to seeds of twice that.

    `names` numbers the seed that begins at each word, -1 for one that occurs once.
    Returns the names of the joined seeds, and the places of neighbouring
    occurrences of the same seed (earlier, later).
    """
    at = np.flatnonzero(names[: max(len(names) - width, 0)] >= 0)
    at = at[names[at + width] >= 0]
    seeds = names[at] * (names.max(initial=0) + 1) + names[at + width]
    order = np.argsort(seeds, kind="stable")
    at, seeds = at[order], seeds[order]
    again = seeds[1:] == seeds[:-1]
    earlier, later = at[:-1][again], at[1:][again]
    joined = np.full(len(names), -1)
    number = np.cumsum(np.append(True, ~again)) if len(at) else at
    joined[earlier], joined[later] = number[:-1][again], number[1:][again]
    return joined, earlier, later


def runs_of(words: np.ndarray) -> np.ndarray:
    """Runs of a sequence of word numbers: rows of start, length and period, by start, then period."""
    names, width, found = words.astype(np.int64), 1, [np.zeros((0, 3), np.int64)]
    while width == 1 or (names >= 0).any():
        names, earlier, later = _repeated(names, width)
        width *= 2
        if width < SEED:
            continue
        lags = later - earlier
        fits = (lags <= width) & ((lags > width // 2) | (width == SEED))
        lags, places = lags[fits], earlier[fits]
        order = np.lexsort((places, lags))
        lags, places = lags[order], places[order]
        # What the pairs of a lag have covered so far ends with the seed of the last of them.
        covered = np.append(-1, places[:-1] + width)
        first = np.flatnonzero((places > covered) | np.append(True, lags[1:] != lags[:-1])[: len(lags)])
        last = np.append(first[1:], len(lags))[: len(first)] - 1
        starts, periods = places[first], lags[first]
        found.append(np.stack([starts, places[last] + width + periods - starts, periods], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_TIMES * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept(n: int, runs: np.ndarray) -> np.ndarray:
    """Whether each of n words stays when every run is cut to its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def _searched(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """Number of words, runs and shortened text of each text."""
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split])
    every = pa.array([word for words in split for word in words], pa.binary())
    names = every.dictionary_encode().indices.to_numpy().astype(np.int64)
    # Words of different documents are different words, so no seed repeats across documents.
    owner = np.repeat(np.arange(len(texts)), sizes)
    runs = runs_of(np.unique(owner * (names.max(initial=0) + 1) + names, return_inverse=True)[1])
    bounds = np.cumsum([0, *sizes])
    cuts = np.searchsorted(runs[:, 0], bounds)
    for k, words in enumerate(split):
        own = runs[cuts[k] : cuts[k + 1]] - [bounds[k], 0, 0]
        if len(own):
            words = [words[i] for i in np.flatnonzero(_kept(len(words), own))]
        yield len(split[k]), own, b" ".join(words)


def find_runs(docs: DataFrame) -> DataFrame:
    """Repetitive runs of each document (doc_id, text), and the text without the repetition.

    Words are separated by blanks, tabs and line ends, and compare exactly. Returns one row for
    each row: doc_id, n_words, runs (array of start, length and period in words, by
    start, then period) and collapsed, the words left when every run keeps only its
    first period, joined by single blanks. Null and empty texts have no words and no runs.
    Repeated rows are searched each; other columns are ignored; no rows give no rows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first = batch.column(1).fill_null(b""), 0
            bytes_so_far = np.cumsum(np.append(0, pc.binary_length(texts).to_numpy().astype(np.int64)))
            while first < len(texts):
                past = max(first + 1, int(np.searchsorted(bytes_so_far, bytes_so_far[first] + TOGETHER, "right")) - 1)
                sizes, runs, left = zip(*_searched(texts.slice(first, past - first).to_pylist()))
                fields = pa.StructArray.from_arrays([pa.array(column) for column in np.concatenate(runs).T], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), fields)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, past - first), pa.array(sizes, pa.int64()), lists, pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"]
                )
                first = past

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(search, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
