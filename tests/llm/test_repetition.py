"""Repetitive runs against a search of every start and period. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from blotter.llm.repetition import find_runs, runs_of


def slow_runs(words: list) -> list[tuple[int, int, int]]:
    """Every longest stretch with a period, kept if no shorter period fits it."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_full_search():
    dice = random.Random(11)
    for trial in range(1500):
        words: list[int] = []
        while len(words) < dice.choice([0, 5, 12, 40, 150]):
            part = [dice.randrange(dice.choice([1, 2, 3, 50])) for _ in range(dice.choice([1, 2, 3, 5, 9, 17]))]
            words += part * dice.choice([1, 1, 2, 4, 5, 9])
            words = words[: len(words) - dice.randrange(3)]
        assert [tuple(r) for r in runs_of(np.array(words, np.int64))] == slow_runs(words), words


def test_long_periods_within_repeated_words():
    base = [0, 1, 0, 1, 0, 1, 2] * 3 + list(range(3, 300))
    words = [*range(400, 420), *base * 4, *base[:50], 9]
    assert slow_runs(words) == [tuple(r) for r in runs_of(np.array(words))] == [(20, 4 * len(base) + 50, len(base))]


def test_documents_keep_one_period_of_each_run(spark):
    rows = [(1, "so it goes on and on and on and on and on", "x"), (2, "A a a a a a a\t\na b", "x"), (3, None, "x"), (4, "", "x"), (4, "", "x"), (None, " one\x0btwo ", None), (5, "ha " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    got = sorted(((r["doc_id"] or 0, r["n_words"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in find_runs(docs).collect()))
    assert got == [
        (0, 2, [], "one two"), (1, 12, [(3, 9, 2)], "so it goes on and"), (2, 9, [(1, 7, 1)], "A a b"), (3, 0, [], ""), (4, 0, [], ""), (4, 0, [], ""), (5, 50_000, [(0, 50_000, 1)], "ha"),
    ]
    assert find_runs(docs.limit(0)).count() == 0
