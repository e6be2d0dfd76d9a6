"""Corpus operators against brute force on small tables, with odd rows among them. All texts are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.decontamination import clean_documents, find_items
from blotter.llm.jaccard import join_alike, one_of_each_group
from blotter.llm.licences import find_notices
from blotter.llm.neighbours import nearest_vectors, usable_vectors
from blotter.llm.packing import best_two_fit, encoder, pack_documents, token_ids
from blotter.llm.pages import main_text
from blotter.llm.quality import good_documents
from blotter.llm.revisits import canonical_url, resolve_revisits
from blotter.llm.sharding import shard_of, topology, with_slots

_random = random.Random(5)


def prose(n: int) -> list[str]:
    return ["".join(_random.choices("abcdefgh", k=_random.randint(2, 7))) for _ in range(n)]


BASE = prose(200)
ROWS = [
    (1, " ".join(BASE)), (2, " ".join(BASE)), (2, " ".join(BASE)), (3, " ".join([*BASE[:100], "new", *BASE[101:]]).upper()),
    (4, " ".join([*prose(80), *BASE[20:90], *prose(80)])), (5, ""), (6, None), (None, "lone words"), (7, " \n "), (8, " ".join(prose(30_000))), (9, "one"), (10, "one"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "x", 1.0) for row in ROWS], "doc_id long, text string, score string, _key double")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} - {()}


def test_alike_texts_are_joined(docs):
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in join_alike(docs).collect()}
    first = {2: 1, 3: 1, 10: 9}
    assert got == {(key, len(shingles(text)), first.get(key, key)) for key, text in ROWS}


def test_one_document_of_a_group_stays_with_its_columns(docs):
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 9]


def covered(found: list[tuple[int, int, int, int]], doc: int) -> set[int]:
    return {k for key, start, end, _ in found if key == doc for k in range(start, end)}


def test_benchmark_items_are_found(spark, docs):
    items = spark.createDataFrame([(1, " ".join(BASE[30:45])), (2, "Lone, words!"), (3, None), (4, ""), (5, " ".join(prose(12)))], "item_id long, text string")
    found = {r["doc_id"]: (r["n_hit"], r["n_items"]) for r in find_items(docs, items).collect() if r["contaminated"]}
    assert found == {1: (15, 1), 2: (15, 1), 3: (15, 1), 4: (15, 1), None: (2, 1)}
    assert find_items(docs, items.limit(0)).filter("contaminated").count() == 0
    assert {r["doc_id"] for r in clean_documents(docs, items).collect()} == {5, 6, 7, 8, 9, 10}


def test_pieces_fill_their_sequences(docs):
    rows = pack_documents(docs, 64).collect()
    filled: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= 64 and len(filled) <= sum(filled.values()) // 64 + 2
    ids = token_ids("one", encoder(os.environ["TOKENIZER_DIR"]))
    assert {r["ids_crc32"] for r in rows if r["doc_id"] == 9} == {zlib.crc32(ids)}


def test_two_fit_uses_each_length_as_often_as_it_is_there():
    counts = {k: _random.randint(1, 50) for k in _random.sample(range(1, 101), 60)}
    used: dict[int, int] = {}
    for held, times in best_two_fit(counts, 100):
        assert sum(held) <= 100 and times > 0
        for length in held:
            used[length] = used.get(length, 0) + times
    assert used == counts


@pytest.mark.parametrize("text", ["", "Don't  stop\n\n now", "naïve café 123", "<|endoftext|> x", "你好 \U0001f600  ."])
def test_ids_are_those_of_the_published_tokenizer(text):
    folder = os.environ["TOKENIZER_DIR"]
    known = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert token_ids(text, encoder(folder)).tolist() == [*known, 2]


def test_a_new_region_takes_rows_only_into_itself(spark):
    rows = spark.range(3000).select("id", shard_of(F.col("id"), topology(16)).alias("old"), shard_of(F.col("id"), topology(17)).alias("new"))
    moved = rows.filter("old != new")
    assert {r["new"] for r in moved.select("new").distinct().collect()} == {16} and 80 < moved.count() < 300
    slots = with_slots(rows.union(rows.filter("id = 7")).withColumn("one", F.lit(1)), "old", ["id"]).groupBy("old").agg(F.countDistinct("slot").alias("n"), F.max("slot").alias("last"))
    assert all(r["n"] == r["last"] + 1 for r in slots.collect())


def test_neighbours_equal_a_full_search(spark):
    points = np.random.default_rng(3).normal(size=(700, 8))
    rows = [(k, v.tolist()) for k, v in enumerate(points)] + [(900, points[0].tolist()), (901, None), (902, [0.0] * 8), (903, [float("nan")] * 8), (0, points[0].tolist())]
    vectors = usable_vectors(spark.createDataFrame(rows, "k long, v array<double>"), "k", "v")
    got = {(r["query_id"], r["rank"]): r["id"] for r in nearest_vectors(vectors, vectors.filter("id % 100 = 0"), 3).collect()}
    ids, every = np.append(np.arange(700), 900), np.vstack([points, points[:1]])
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    for query in (0, 100, 600, 900):
        near = unit @ unit[list(ids).index(query)]
        near[list(ids).index(query)] = -2
        best = np.lexsort((ids, -near.round(12)))[:3]
        assert [got[query, rank] for rank in (1, 2, 3)] == ids[best].tolist()


def test_notices_are_found_whole(spark, docs):
    text = " ".join([*prose(300), "Released under the MIT License.", *prose(40)])
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(20, text), (21, "the license was released")], "doc_id long, text string"))
    assert [(r["doc_id"], r["notice"]) for r in find_notices(rows).collect()] == [(20, "MIT")]


def test_main_text_leaves_out_boilerplate():
    page = """<html><head><title>t</title><script>"</p>"</script></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy it in the shop for less</div>
    <article><h1>Tea &amp; milk</h1><p>The tea is in the pot and it is hot for us to drink.<p>Yes.<div class="comments"><p>I like it</p></div></article><footer>(c)</footer></body>"""
    assert main_text(page) == "Tea & milk\n\nThe tea is in the pot and it is hot for us to drink.\n\nYes."
    assert main_text(None) == main_text("") == main_text("<p") == ""


@pytest.mark.parametrize("before, after", [
    ("<html><head><title>t</title><body>", ""), ("<head><meta charset=utf-8>", ""), ("<ul><li class=share>Send it<li>", "</ul>"), ("<ul><li class=share>Send it<ul><li>Now<li>Later</ul></ul>", ""),
    ("<dl><dt class=share>Send it<dd>", "</dl>"), ("<table><tr><td class=share>Send it<td>", "</table>"), ("<table><tr class=share><td>Send it<tr><td>", "</table>"), ("<table><tr><td class=share>Send it</table>", ""),
])
def test_main_text_follows_elements_without_end_tag(before, after):
    assert main_text(f"{before}<p>The tea is in the pot and it is hot for us to drink.</p>{after}") == "The tea is in the pot and it is hot for us to drink."


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        ("a", "http://www.x.org/p/", dt.datetime(2024, 1, 1), "response", 200, {"ETag": "1", "Content-Length": "9"}, "d"), ("b", "https://x.org/p", dt.datetime(2024, 1, 5), "response", 200, {"ETag": "2"}, "e"),
        ("r", "http://x.org/p#top", dt.datetime(2024, 1, 4), "revisit", 304, {"etag": "W/1", "Content-Length": "0", "Age": "3"}, None), ("s", "http://x.org/p", dt.datetime(2024, 1, 6), "revisit", 304, {"ETag": "1"}, None),
        ("t", "http://x.org/q", dt.datetime(2024, 1, 6), "revisit", 304, None, None), ("u", None, None, "revisit", 304, {}, None), ("v", "http://x.org/p", dt.datetime(2024, 1, 1), "revisit", 304, {"ETag": "1"}, None),
    ]
    captures = spark.createDataFrame(rows, "record_id string, url string, captured_at timestamp, kind string, status int, headers map<string,string>, digest string")
    got = {r["record_id"]: (r["outcome"], r["response_id"], r["headers"]) for r in resolve_revisits(captures).collect()}
    gone = ("missing", None, None)
    assert got == {"r": ("resolved", "a", {"etag": "W/1", "content-length": "9", "age": "3"}), "s": ("changed", None, None), "t": gone, "u": gone, "v": gone}


def test_quality_is_learned_and_good_rows_stay_whole(spark):
    rows = [(k, " ".join(prose(40)) if k % 2 else " ".join(w + "%%%" for w in prose(40)), "x") for k in range(300)] + [(None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    kept = good_documents(docs, docs.filter("doc_id is not null").select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.filter("doc_id is not null").collect()} == set(range(1, 300, 2))
    assert good_documents(docs, docs.select("doc_id", F.lit(1).alias("quality")).limit(0)).count() == 301


RUNNING = "The tea is in the pot and it is hot for us to drink."


@pytest.mark.parametrize("page, text", [
    (f'<div class="content with-sidebar"><p>{RUNNING}</p></div>', RUNNING),
    (f'<div class="no-sidebar"><p>{RUNNING}</p></div>', RUNNING),
    (f'<div data-id="share"><p>{RUNNING}</p></div>', RUNNING),
    (f'<div id="widget"><p>{RUNNING}</p></div><div class="ad">Buy now</div>', RUNNING),
    (f'<p>{RUNNING}</p><div class="site-sidebar"><p>It is in the shop for all of us.</p></div>', RUNNING),
    ('<article><h1>Herbata</h1><p>Herbata jest gorąca i czeka na nas w czajniku.</p><p><a href="/b">Czytaj dalej</a></p></article>', "Herbata\n\nHerbata jest gorąca i czeka na nas w czajniku."),
    ('<h1>茶</h1><p>茶壶里的茶很热。</p><p><a href="/b">更多</a></p>', "茶\n\n茶壶里的茶很热。"),
    (f'<article><p>{RUNNING}</p><p><a href="/b">See the other page</a></p><h2>Milk</h2><p>Cold.</p></article>', f"{RUNNING}\n\nMilk\n\nCold."),
])
def test_main_text_keeps_articles_whatever_their_markup(page, text):
    assert main_text(f"<html><body><nav><a href='/'>Home</a></nav>{page}</body></html>") == text


def test_equally_near_vectors_are_taken_by_id(spark):
    rows = [(100, [1.0] + [0.0] * 600)] + [(k, [1.0] + [float(k == j) for j in range(1, 601)]) for k in range(1, 600) if k != 100]
    vectors = usable_vectors(spark.createDataFrame(rows, "k long, v array<double>"), "k", "v")
    assert [r["id"] for r in nearest_vectors(vectors, vectors.filter("id = 100"), 5).orderBy("rank").collect()] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(("url", "key"), [
    ("http://www.x.org/a|b#top", "x.org/a|b"),
    ("https://user@X.org:443/a b/?z=1&a=[2]", "x.org/a b?a=[2]&z=1"),
    ("http://my_host.org:8080", "my_host.org:8080"),
    ("//[::1]:80/a%zz", "[::1]/a%zz"),
    (" no address ", "no address"),
    ("", ""),
    (None, None),
])
def test_addresses_have_one_form(spark, url, key):
    row = spark.createDataFrame([(url,)], "url string").select(canonical_url(F.col("url")))
    assert row.first()[0] == key


def test_revisits_without_address_or_time_are_missing(spark):
    now = dt.datetime(2024, 1, 1)
    rows = [(n, url, at, kind, 200, {}, "d") for n, (url, at, kind) in enumerate([
        (None, now, "response"), (None, now, "revisit"), ("http://x.org", None, "response"), ("http://x.org", None, "revisit"), ("http://x.org", now, "revisit")])]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, digest string")
    got = {r["record_id"]: (r["outcome"], r["response_id"]) for r in resolve_revisits(captures).collect()}
    assert got == {n: ("missing", None) for n in (1, 3, 4)}
