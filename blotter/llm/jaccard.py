"""Join texts whose sets of word shingles are alike.

Shingles are hashed into GROUPS groups, and a text becomes the point of its
counts. Two sets share at most the sum of the smaller count in each group, so a
tree of bounding boxes over the points rules out pairs without looking at their
shingles. Unrelated texts are all about as far from each other, so one tree over
a whole corpus would compare everything with everything. Texts are therefore
first dealt to buckets by bands of minima of their shingles, which alike texts share
almost surely, and each bucket has its own tree. The pairs that survive are
verified on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.stored import only_result_stored, stored
from blotter.llm.words import hashed_words, mix, ngrams, texts_in_slices
from blotter.operators.graph import connected_components
from blotter.sources.tables import read_table

SHINGLE = 5
#: Least similarity of a link, in percent.
ALIKE = 75
GROUPS = 64
#: A pair at 75 % similarity shares none of the bands with a chance of 3e-10.
BANDS, ROWS = 40, 3
#: Texts of a bucket and shingles of a family that are compared in one task are at most about twice these.
BUCKET_TEXTS = 2_000
FAMILY_SHINGLES = 1_000_000
#: Boxes of the tree hold so many points.
BOX = 32

_rng = np.random.default_rng(75)
_FLIP = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)
_ORDER = (_rng.integers(0, 2**62, BANDS * ROWS, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of the texts, in order within each, and the n + 1 bounds of the texts in them.

    A text with fewer than SHINGLE words has one shingle of all its words; one without words has none.
    """
    words, starts, _ = hashed_words(data, bounds)
    at = np.searchsorted(starts, bounds)
    runs = ngrams(words, SHINGLE)
    sets = []
    for a, b in zip(at[:-1], at[1:]):
        sets.append(np.unique(runs[a : b - SHINGLE + 1]) if b - a >= SHINGLE else ngrams(words[a:b], b - a) if b > a else words[:0])
    return np.concatenate([words[:0], *sets]), np.cumsum([0, *map(len, sets)])


def _signatures(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each non-empty set: its fingerprint in two numbers, its bands and its counts by group."""
    n = len(bounds) - 1
    marks = np.stack([np.add.reduceat(mix(hashes ^ np.uint64(k)), bounds[:-1]) for k in (1, 2)], axis=1)
    bands = np.zeros((n, BANDS), np.uint64)
    for k in range(BANDS * ROWS):
        bands[:, k // ROWS] = mix(bands[:, k // ROWS] + np.minimum.reduceat((hashes ^ _FLIP[k]) * _ORDER[k], bounds[:-1]) + np.uint64(k))
    text = np.repeat(np.arange(n), np.diff(bounds))
    counts = np.bincount(text * GROUPS + (hashes >> np.uint64(58)).astype(np.int64), minlength=n * GROUPS).reshape(n, GROUPS)
    return marks, bands, counts.astype("<u4")


def _measured(docs: DataFrame) -> DataFrame:
    """Each document (doc_id, text) with text_key, the size of its set, and the set's fingerprint, bands and counts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, past, data, bounds in texts_in_slices(batch.column(2)):
                hashes, at = shingle_sets(data, bounds)
                sizes = np.diff(at)
                full = np.flatnonzero(sizes)
                marks, bands, counts = np.zeros((past - first, 2), np.uint64), [None] * (past - first), [None] * (past - first)
                if len(full):
                    own_marks, own_bands, own_counts = _signatures(hashes, np.append(at[full], at[-1]))
                    marks[full] = own_marks
                    for k, band, count in zip(full, own_bands.view(np.int64), own_counts):
                        bands[k], counts[k] = band, count.tobytes()
                keys = [column.slice(first, past - first) for column in batch.columns[:2]]
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(sizes), *(pa.array(mark.view(np.int64)) for mark in marks.T.copy()), pa.array(bands, pa.list_(pa.int64())), pa.array(counts, pa.binary())],
                    ["doc_id", "text_key", "n_shingles", "mark_a", "mark_b", "bands", "counts"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key long, n_shingles long, mark_a long, mark_b long, bands array<long>, counts binary"
    return docs.select("doc_id", text_key(docs).alias("text_key"), F.col("text").cast("string").alias("text")).mapInArrow(measure, schema)


def text_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["text"].cast("string"))


class BoxTree:
    """Points of counts in boxes, and boxes in larger ones, each with its largest counts and sizes."""

    def __init__(self, counts: np.ndarray) -> None:
        self.sizes = counts.sum(axis=1)
        self.order = np.lexsort((*counts.T[:3], self.sizes))
        self.levels = [counts[self.order]]
        self.totals = [self.sizes[self.order]]
        while len(self.levels[-1]) > BOX:
            starts = np.arange(0, len(self.levels[-1]), BOX)
            self.levels.append(np.maximum.reduceat(self.levels[-1], starts))
            self.totals.append(np.minimum.reduceat(self.totals[-1], starts))

    def near(self, point: np.ndarray, free: np.ndarray) -> np.ndarray:
        """Free points that may be alike: the shared part can reach the needed overlap of both sizes."""
        size = point.sum()
        inside = np.arange(len(self.levels[-1]))
        for level in range(len(self.levels) - 1, -1, -1):
            if not level:
                inside = inside[free[self.order[inside]]]
            shared = np.minimum(self.levels[level][inside], point).sum(axis=1)
            inside = inside[(100 + ALIKE) * shared >= ALIKE * (size + self.totals[level][inside])]
            if level:
                inside = (inside[:, None] * BOX + np.arange(BOX)).ravel()
                inside = inside[inside < len(self.levels[level - 1])]
        return self.order[inside]


def _spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all members that chains of nearness join; a member that is reached is not searched for again."""
    free, links = np.ones(n, bool), []
    for start in range(n):
        if not free[start]:
            continue
        free[start] = False
        waiting = [start]
        while waiting and free.any():
            member = waiting.pop()
            found = near(member, free)
            free[found] = False
            waiting.extend(found.tolist())
            links.extend((member, k) for k in found.tolist())
    return links


def _count_links(ids: np.ndarray, counts: list[bytes]) -> list[tuple[int, int]]:
    """Links of a bucket's members whose counts allow enough overlap."""
    points = np.frombuffer(b"".join(counts), "<u4").reshape(-1, GROUPS).astype(np.int64)
    tree = BoxTree(points)
    return _spanning_links(len(ids), lambda k, free: tree.near(points[k], free))


def _exact_links(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links of a family's members whose shingle sets are alike."""
    sizes = np.array([len(s) for s in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    places, bounds = places.astype(np.int32), np.cumsum([0, *sizes])
    marked = np.zeros(len(values), np.int32)
    own = [places[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    def near(member: int, free: np.ndarray) -> np.ndarray:
        rest = np.flatnonzero(free)
        rest = rest[(100 * sizes[rest] >= ALIKE * sizes[member]) & (100 * sizes[member] >= ALIKE * sizes[rest])]
        if not len(rest):
            return rest
        marked[own[member]] = 1
        shared = np.add.reduceat(marked[np.concatenate([own[k] for k in rest])], np.cumsum([0, *sizes[rest][:-1]]), dtype=np.int64)
        marked[own[member]] = 0
        return rest[100 * shared >= ALIKE * (sizes[member] + sizes[rest] - shared)]

    return _spanning_links(len(ids), near)


def _links(rows: DataFrame, group: str, weight: Column, most: int, values: str, link: Callable) -> DataFrame:
    """Links (src, dst) that `link` finds among the rows (id, values) of each group.

    A group heavier than `most` is cut into blocks, and each pair of blocks is
    compared in a task of its own, so that no task holds a large group.
    """
    sizes = rows.groupBy(group).agg(F.sum(weight).alias("_weight"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    blocks = F.ceil(F.col("_weight") / most).cast("int")
    rows = rows.join(sizes.select(group, blocks.alias("_blocks")), group).withColumn("_block", F.pmod(F.hash("id"), F.col("_blocks")))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    pair = [F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high")]
    packed = rows.groupBy(group, *pair).agg(F.collect_list(F.struct("id", values)).alias("members")).filter(F.size("members") > 1).select("members")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            members = batch.column(0)
            ids, content = members.flatten().field(0).to_numpy(), members.flatten().field(1)
            at = np.cumsum([0, *members.value_lengths().to_pylist()])
            for a, b in zip(at[:-1], at[1:]):
                own = content.slice(a, b - a)
                own = own.to_pylist() if pa.types.is_binary(own.type) else [np.asarray(v.values).view(np.uint64) for v in own]
                if pairs := link(ids[a:b], own):
                    found.append(ids[a:b][np.array(pairs)])
            both = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["src", "dst"])

    return stored(packed.mapInArrow(search, "src long, dst long").distinct())


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle sets of the wanted texts (doc_id, text_key, and id and family to keep)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, past, data, bounds in texts_in_slices(batch.column(2)):
                hashes, at = shingle_sets(data, bounds)
                sets = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*(c.slice(first, past - first) for c in batch.columns[:2]), sets], ["id", "family", "shingles"])

    texts = docs.select("doc_id", text_key(docs).alias("text_key"), F.col("text").cast("string").alias("text")).alias("d").join(
        wanted.alias("w"), F.expr("d.text_key = w.text_key and d.doc_id <=> w.doc_id")
    )
    return texts.select("w.id", "w.family", "d.text").mapInArrow(build, "id long, family long, shingles array<long>").dropDuplicates(["id"])


@only_result_stored
def join_alike(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) that links of similar texts join.

    Two texts are linked if their sets of shingles share at least ALIKE percent
    of their union. Returns one row for each document: doc_id, text_key,
    n_shingles, component_id (the smallest doc_id of the group), keeper_id and
    keeper_key (doc_id and text_key of the group's first document). Texts
    without words, null ones too, are linked with nothing. Null ids are never
    the smallest if there is another.
    """
    measured = stored(_measured(docs))
    marks = ["mark_a", "mark_b", "n_shingles"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")).alias("first")
    classes = measured.filter("n_shingles > 0").groupBy(*marks).agg(first, F.first("bands").alias("bands"), F.first("counts").alias("counts"))
    classes = stored(classes.withColumn("id", F.monotonically_increasing_id()))

    keyed = classes.select("id", F.posexplode("bands").alias("band", "key")).select("id", F.xxhash64("band", "key").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    buckets = keyed.join(shared.select("bucket"), "bucket").join(classes.select("id", "counts"), "id")
    likely = _links(buckets, "bucket", F.lit(1), BUCKET_TEXTS, "counts", _count_links)
    families = connected_components(likely).select(F.col("vertex").alias("id"), F.col("component").alias("family"))
    wanted = families.join(classes.select("id", "first.doc_id", "first.text_key"), "id")
    sets = stored(_sets(docs, wanted))
    alike = connected_components(_links(sets, "family", F.size("shingles"), FAMILY_SHINGLES, "shingles", _exact_links))

    grouped = classes.select("id", *marks, "first").join(alike.withColumnRenamed("vertex", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    keepers = grouped.groupBy("component").agg(F.min("first").alias("keeper"))
    found = grouped.join(keepers, "component").select(*marks, "keeper")
    rows = measured.select("doc_id", "text_key", *marks).join(found, marks, "left")
    alone = F.col("keeper").isNull()
    return rows.select(
        "doc_id", "text_key", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("component_id"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("keeper_id"), F.when(alone, F.col("text_key")).otherwise(F.col("keeper.text_key")).alias("keeper_key"),
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The first document of each group of alike ones, as it is; of a row repeated whole, one stays."""

    def name(column: Column) -> Column:
        return F.coalesce(column.cast("string"), F.lit(""))

    keepers = join_alike(docs).select(name(F.col("keeper_id")).alias("_id"), F.coalesce("keeper_key", F.lit(0)).alias("_key")).distinct()
    named = docs.select(F.struct(*docs.columns).alias("row"), name(docs["doc_id"]).alias("_id"), F.coalesce(text_key(docs), F.lit(0)).alias("_key"))
    return named.join(keepers, ["_id", "_key"], "left_semi").dropDuplicates(["_id", "_key"]).select("row.*")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar documents: doc_id, n_shingles, component_id."""
    return join_alike(read_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")
