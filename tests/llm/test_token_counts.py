"""Token counts and their cache. All texts are made up for the test."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from blotter.llm.token_counts import count_tokens

TEXTS = ["", "Don't  stop\n\n now", "naïve café 123", "<|endoftext|> x", "你好 \U0001f600  .", "a" * 3000, "word " * 20_000, None]


def counted(rows, name: str, cache: str) -> list[tuple]:
    found = count_tokens(rows, os.path.join(os.environ["TOKENIZER_DIR"], name), cache)
    return sorted((tuple(r) for r in found.collect()), key=lambda r: r[0])


def test_counts_are_those_of_the_published_tokenizer(spark, scratch):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = spark.createDataFrame([(k, text, 0) for k, text in enumerate(TEXTS)], "doc_id long, text string, content int")
    expected = [(k, len((text or "").encode()), len(known.encode(text or "", add_special_tokens=False).ids)) for k, text in enumerate(TEXTS)]
    assert counted(rows, "byte_bpe_50k.tiktoken", f"{scratch}/cache") == expected
    assert counted(rows, "byte_bpe_50k.json", f"{scratch}/cache") == expected
    assert counted(rows.limit(0), "byte_bpe_50k.json", f"{scratch}/cache") == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "piece_bpe_32k.model"])
def test_only_unknown_texts_are_encoded_and_each_once(spark, scratch, name):
    cache = f"{scratch}/cache"
    first = spark.createDataFrame([(1, "one text"), (2, "one text"), (2, "one text"), (3, "another")], "doc_id long, text string")
    assert len(counted(first, name, cache)) == 4
    assert spark.read.parquet(cache).count() == 2
    # A wrong count planted for known texts shows that they are not encoded again.
    spark.read.parquet(cache).selectExpr("content", "n_tokens + 100 as n_tokens", "tokenizer").write.partitionBy("tokenizer").parquet(f"{scratch}/changed")
    more = spark.createDataFrame([(1, "one text"), (4, "a third"), (5, "a third")], "doc_id long, text string")
    counts = {key: n for key, _, n in counted(more, name, f"{scratch}/changed")}
    assert counts[1] > 100 > counts[4] == counts[5] > 0
    assert spark.read.parquet(f"{scratch}/changed").count() == 3
