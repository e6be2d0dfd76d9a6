"""Phrases against a count of all word sequences. All texts are made up for the test."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from blotter.llm.bitmaps import BITS
from blotter.llm.phrases import CountAutomaton, Words, _score, find_phrases


def slow_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: Counter = Counter()
    for lang, text in rows:
        small = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", small):
            words = re.findall("[^ \t]+", piece)
            counts.update(("und" if lang is None else lang, *words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = []
    for lang in {key[0] for key in counts}:
        n = sum(f for key, f in counts.items() if key[0] == lang and len(key) == 2)
        own = {key[1:]: f for key, f in counts.items() if key[0] == lang}
        candidates = {key: f for key, f in own.items() if len(key) > 1 and f >= least}
        held = {key[i : i + size] for key, f in candidates.items() for size in range(2, len(key)) for i in range(len(key) - size + 1) if own[key[i : i + size]] <= f}
        scored = []
        for key in candidates.keys() - held:
            a = own[key]
            score, _, left, right = min((1000 * a * n // (own[key[:k]] * own[key[k:]]), k, own[key[:k]], own[key[k:]]) for k in range(1, len(key)))
            scored.append((-score, -a, " ".join(key).encode(), left, right))
        found += [(lang, rank, phrase.decode(), -a, left, right, n, -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_phrases_equal_a_full_count(spark):
    dice = random.Random(12)
    fixed = ["new york", "la la la", "in spite of it", "déjà vu", "a b c d e f"]
    rows = []
    for k in range(400):
        words = [dice.choice([*fixed, *"abcdefgh", "Tea", "cup,", "end.\n", "x\ty"]) for _ in range(dice.randrange(60))]
        rows.append((dice.choice(["en", "fr", None, ""]), " ".join(words), 1))
    rows += [("en", None, 1), ("en", "", 1), ("de", " .,. ", 1), *[("en", "one long repeated row of words", 1)] * 40, ("en", "no " * 20_000, 1)]
    docs = spark.createDataFrame(rows, "lang string, text string, state int").repartition(5)
    for least, top in ((10, 2000), (3, 25)):
        got = sorted(tuple(r) for r in find_phrases(docs, least, top).collect())
        assert got == slow_phrases([row[:2] for row in rows], least, top)
        assert len({row[0] for row in got}) == 4
    assert find_phrases(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 3_000_000_000_001, 10**15 + 7, 4_000_000_000_003, 3_000_000_000_007
    row = spark.range(1).select(F.array(F.lit(n), F.lit(left), F.lit(a)).alias("prefixes"), F.array(F.lit(n), F.lit(right), F.lit(a)).alias("suffixes"))
    assert row.select(_score(2)["score"]).first()[0] == 1000 * a * n // (left * right)


def test_memory_of_an_automaton_follows_one_size_of_sequences():
    dice = np.random.default_rng(3)
    data = np.frombuffer(" ".join(map(str, dice.integers(10_000, 20_000, 200_000))).encode(), np.uint8)
    words = Words(data, np.array([0, len(data)]), pa.array(["en"]), np.ones(1, np.uint64))
    all_frequent = np.full(BITS // 64, 2**64 - 1, np.uint64)
    tracemalloc.start()
    own = CountAutomaton()
    own.add(words, all_frequent)
    kept, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(own) > 700_000 and peak < 3 * kept
