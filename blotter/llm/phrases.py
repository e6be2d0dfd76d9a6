"""Find phrases whose words come together more often than their parts suggest.

Counts of word sequences are kept in a weighted acyclic automaton: a state is a
sequence, its weight is how often it occurs, and the transition into it adds its last
word to its parent. A second link leads to the sequence without its first word. The
root of a language is the sequence of no words, with the number of all words as weight.
Every task builds the automaton of its texts from their sorted sequences, slice by
slice. The automata are then united by ranges of parents, where the weights of equal states
add up. A phrase and its parts are read off by following the links.

Only sequences that occur often enough matter, and no part of one is rarer. So the
lengths are counted one after the other, each only where both parts that are a
word shorter are frequent. Tasks know the frequent ones from a bitmap of fixed size; it
may let through rare ones, which their weights tell apart in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.bitmaps import BITS, key_bitmap, may_hold
from blotter.llm.stored import stored
from blotter.llm.words import hashed_words, mix, ngrams, texts_in_slices
from blotter.sources.tables import read_table

#: Most words of a phrase, least occurrences, and phrases reported for each language.
LONGEST, LEAST, TOP = 5, 100, 2000
#: Language of documents without one.
UNKNOWN = "und"
#: Bytes of text whose sequences are sorted together.
TOGETHER = 1 << 22
#: States that a task gathers before it hands them on.
GATHERED = 500_000

#: Bytes that end a piece of text; phrases do not cross them.
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_ENDS
_WORD[[0x20, 0x09]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bits of a sequence's key that its count needs while rare ones are ruled out.
_SHORT = np.uint64(2**40 - 1)


class Words:
    """The words of a slice of texts, with keys that differ between languages, and the keys of their sequences."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, names: pa.Array, langs: np.ndarray) -> None:
        self.data, self.names = data, names
        hashes, self.starts, self.ends = hashed_words(data, bounds, _WORD)
        self.text = np.searchsorted(bounds, self.starts, "right") - 1
        self.langs = langs[self.text]
        self.keys = mix(hashes + self.langs)
        piece = np.searchsorted(np.flatnonzero(_ENDS[data]), self.starts)
        self.joined = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])

    def sequences(self, size: int) -> np.ndarray:
        """Keys of the sequences of so many words from each place; that of no words is the language's."""
        return ngrams(self.keys, size) if size else self.langs

    def likely(self, size: int, frequent: np.ndarray) -> np.ndarray:
        """Places of sequences within one piece whose shorter parts may be frequent."""
        inside = np.ones(max(len(self.keys) - size + 1, 0), bool)
        for k in range(size - 1):
            inside &= self.joined[k : k + len(inside)]
        if size > 1:
            parts = may_hold(frequent, self.sequences(size - 1))
            inside &= parts[:-1] & parts[1:]
        return np.flatnonzero(inside)

    def lang(self, at: int) -> str:
        return self.names[int(self.text[at])].as_py()

    def string(self, at: int) -> str:
        """The word at a place, in small letters."""
        return _LOWER[self.data[self.starts[at] : self.ends[at]]].tobytes().decode()


def _slices(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words of a batch of (lang, lang_key, text)."""
    langs = batch.column(1).to_numpy().view(np.uint64)
    for first, past, data, bounds in texts_in_slices(batch.column(2), TOGETHER):
        yield Words(data, bounds, batch.column(0).slice(first, past - first), langs[first:past])


def _frequent(texts: DataFrame, size: int, shorter: np.ndarray, least: int) -> np.ndarray:
    """Bitmap of the sequences of `size` words that occur `least` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _slices(batch):
                states, weights = np.unique(words.sequences(size)[words.likely(size, shorter)] & _SHORT, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(states.view(np.int64)), pa.array(weights)], ["state", "weight"])

    counts = texts.mapInArrow(count, "state long, weight long").groupBy("state").agg(F.sum("weight").alias("weight"))
    # Storing them bounds the batches of text that tasks hold outside the heap.
    return key_bitmap(stored(counts.filter(F.col("weight") >= least).select("state")), F.col("state"))


class CountAutomaton:
    """Weighted states of word sequences, sorted by state for each size, with their links.

    `parent` lacks the last word and `rest` the first. Sizes are kept apart, so that only
    one of them is sorted at a time.
    """

    LINKS = ("state", "parent", "rest", "size")

    def __init__(self) -> None:
        self.rows = [np.zeros((len(self.LINKS) + 1, 0), np.int64)] * (LONGEST + 1)
        self.names: dict[int, tuple[str, str | None]] = {}

    def __len__(self) -> int:
        return sum(rows.shape[1] for rows in self.rows)

    def add(self, words: Words, frequent: np.ndarray) -> None:
        """Count the roots and all sequences that may be frequent."""
        shorter = words.sequences(0)
        for size in range(LONGEST + 1):
            keys = words.sequences(size)
            at = words.likely(size, frequent) if size else np.arange(len(keys))
            if 0 < size < LONGEST:
                at = at[may_hold(frequent, keys[at])]
            states, first, weights = np.unique(keys[at], return_index=True, return_counts=True)
            at = at[first]
            links = [states, shorter[at], shorter[at + (size > 1)]]
            self._unite(size, np.stack([*(link.view(np.int64) for link in links), np.full(len(at), size), weights]))
            shorter = keys
            if size < 2:
                for state, place in zip(states.view(np.int64).tolist(), at.tolist()):
                    if state not in self.names:
                        self.names[state] = (words.lang(place), words.string(place) if size else None)

    def _unite(self, size: int, more: np.ndarray) -> None:
        """Add states of one size; the weights of equal ones add up."""
        rows = np.concatenate([self.rows[size], more], axis=1)
        rows = rows[:, np.argsort(rows[0], kind="stable")]
        first = np.flatnonzero(np.diff(rows[0], prepend=rows[0][:1] - 1))
        self.rows[size] = np.concatenate([rows[:-1, first], np.add.reduceat(rows[-1], first)[None] if len(first) else rows[-1:]])

    def batches(self, columns: list[str]) -> Iterator[pa.RecordBatch]:
        """The states of each size with their language and word, which only those of at most one word have."""
        for size, rows in enumerate(self.rows):
            if size < 2:
                named = [self.names[state] for state in rows[0].tolist()]
                words = [pa.array([name[k] for name in named], pa.string()) for k in (0, 1)]
            else:
                words = [pa.nulls(rows.shape[1], pa.string())] * 2
            yield pa.RecordBatch.from_arrays([*map(pa.array, rows), *words], columns)


def _automaton(texts: DataFrame, frequent: np.ndarray, least: int) -> DataFrame:
    """The united automaton of all texts, without states lighter than `least`: state, parent, rest, size, lang, word, weight."""
    names = [*CountAutomaton.LINKS, "weight", "lang", "word"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = CountAutomaton()
        for batch in batches:
            for words in _slices(batch):
                own.add(words, frequent)
                if len(own) >= GATHERED:
                    yield from own.batches(names)
                    own = CountAutomaton()
        yield from own.batches(names)

    shards = stored(texts.mapInArrow(build, ", ".join(f"{name} long" for name in names[:-2]) + ", lang string, word string"))
    # A parent of very many sequences is cut between them.
    ranges = shards.repartitionByRange("parent", "state").groupBy("parent", "state")
    links = [F.first(name).alias(name) for name in ("rest", "size", "lang", "word")]
    return ranges.agg(*links, F.sum("weight").alias("weight")).filter((F.col("weight") >= least) | (F.col("size") == 0))


def _score(size: int) -> Column:
    """(score, cut, l, r) of the weakest cut of a phrase of `size` words, from the weights of its first and last 0 to `size` words."""

    def exact(count: Column) -> Column:
        return count.cast("decimal(19,0)")

    def part(k: int) -> Column:
        left, right = F.col("prefixes")[k], F.col("suffixes")[size - k]
        scaled = exact(F.col("prefixes")[size]) * F.lit(1000).cast("decimal(4,0)") * exact(F.col("prefixes")[0])
        return F.struct(F.call_function("div", scaled, exact(left) * exact(right)).alias("score"), F.lit(k).alias("cut"), left.alias("l"), right.alias("r"))

    return F.array_min(F.array(*(part(k) for k in range(1, size))))


def find_phrases(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The phrases of each language of documents (lang, text) that hold together best.

    Words are separated by blanks and tabs, pieces by punctuation and line ends, and
    ASCII capitals count as small letters. A phrase has 2 to LONGEST words and occurs at least
    `least` times in pieces. It is as strong as its weakest cut into two parts with l and r
    occurrences, 1000 * a * n / (l * r) rounded down, for a occurrences among n words. Phrases
    that always occur within a longer one are left out. Returns the first `top` of each
    language: lang, rank, phrase, a, l, r, n, score. Ties go to the more frequent,
    then to the first by bytes. Documents without language count as UNKNOWN; null and empty
    texts have no words, repeated rows count each, and no words give no rows.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.col("text").cast("string").alias("text"))
    frequent = np.zeros(BITS // 64, np.uint64)
    for size in range(1, LONGEST):
        frequent |= _frequent(texts, size, frequent, least)
    states = stored(_automaton(texts, frequent, least))

    weight = F.array("weight")
    shorter, scored = states.filter("size = 0").select("lang", "state", "word", F.col("word").alias("phrase"), weight.alias("prefixes"), weight.alias("suffixes")), []
    for size in range(1, LONGEST + 1):
        before = shorter.select("lang", F.col("state").alias("parent"), F.col("phrase").alias("start"), "prefixes")
        after = shorter.select(F.col("state").alias("rest"), F.col("word").alias("last"), "suffixes")
        longer = states.filter(F.col("size") == size).drop("lang").join(before, "parent").join(after, "rest").withColumn("word", F.coalesce("last", "word"))
        phrase = F.concat_ws(" ", "start", "word").alias("phrase")
        shorter = stored(longer.select("lang", "state", "word", phrase, F.concat("prefixes", weight).alias("prefixes"), F.concat("suffixes", weight).alias("suffixes")))
        if size > 1:
            scored.append(shorter.select("lang", "state", "phrase", F.col("prefixes")[size].alias("a"), F.col("prefixes")[0].alias("n"), _score(size).alias("s")))

    # If a longer phrase always holds this one, so does one that is longer by a word.
    holders = states.filter("size > 2").select(F.explode(F.array("parent", "rest")).alias("state"), F.col("weight").alias("a")).distinct()
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    free = reduce(DataFrame.union, scored).join(holders, ["state", "a"], "left_anti").select("lang", "phrase", "a", "s.l", "s.r", "n", "s.score")
    ranked = free.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return find_phrases(read_table(spark, root, "documents"))
