"""Nearest neighbours by cosine with a vantage-point tree in each shard.

Vectors are scaled to length one, where the straight distance is a metric that
falls as the cosine rises. Each shard of vectors builds a vantage-point tree:
a node keeps one point and the median distance to it, and its two halves lie
within and beyond that distance. A query skips a half when the triangle
inequality shows that it holds nothing nearer than the neighbours found so
far. `factor` shrinks the radius used in that test: below one, more is skipped
and some neighbours may be missed; at one the search is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.stored import stored
from blotter.sources.tables import read_table

#: Vectors in a shard and queries searched with it at a time, about; both bound the memory of a task.
SHARD_ROWS = 20_000
QUERY_ROWS = 5_000
#: Points of a tree's leaf.
LEAF = 256
#: Slack of distances, for rounding.
ROUNDING = 1e-6


class VantageTree:
    """A vantage-point tree over unit vectors, searched by many queries at once."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.root = self._build(np.arange(len(points)), np.random.default_rng(len(points)))

    def _build(self, members: np.ndarray, rng: np.random.Generator) -> tuple:
        if len(members) <= LEAF:
            return (members,)
        vantage = self.points[rng.choice(members)]
        away = np.linalg.norm(self.points[members] - vantage, axis=1)
        middle = np.median(away)
        near = away <= middle
        if near.all():
            near = away < middle
        if not near.any() or near.all():
            return (members,)
        return vantage, away[near].max(), away[~near].min(), self._build(members[near], rng), self._build(members[~near], rng)

    def _away(self, queries: np.ndarray, members: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * (queries @ self.points[members].T), 0))

    def reach(self, queries: np.ndarray, k: int, factor: float) -> np.ndarray:
        """Distance of the k-th nearest point of each query; infinite where there are fewer."""
        best = np.full((len(queries), k), np.inf)

        def compare(rows: np.ndarray, members: np.ndarray) -> None:
            away = np.concatenate([best[rows], self._away(queries[rows], members)], axis=1)
            best[rows] = np.partition(away, k - 1, axis=1)[:, :k]

        def home(node: tuple, rows: np.ndarray) -> None:
            """Compare each query with the leaf that it falls into; this sets its first radius."""
            if len(rows) and len(node) == 1:
                compare(rows, node[0])
                leaf_of[rows] = id(node[0])
            elif len(rows):
                away = np.linalg.norm(queries[rows] - node[0], axis=1)
                near = away <= (node[1] + node[2]) / 2
                home(node[3], rows[near])
                home(node[4], rows[~near])

        def visit(node: tuple, rows: np.ndarray) -> None:
            if len(node) == 1:
                rows = rows[leaf_of[rows] != id(node[0])]
                if len(rows):
                    compare(rows, node[0])
            elif len(rows):
                away = np.linalg.norm(queries[rows] - node[0], axis=1)
                visit(node[3], rows[away - node[1] <= factor * best[rows].max(axis=1) + ROUNDING])
                visit(node[4], rows[node[2] - away <= factor * best[rows].max(axis=1) + ROUNDING])

        leaf_of = np.zeros(len(queries), np.int64)
        home(self.root, np.arange(len(queries)))
        visit(self.root, np.arange(len(queries)))
        return best.max(axis=1)

    def within(self, queries: np.ndarray, radius: np.ndarray, factor: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(queries, members) of all points within each query's radius, a leaf at a time, those equally far included."""
        waiting = [(self.root, np.arange(len(queries)))]
        while waiting:
            node, rows = waiting.pop()
            if len(node) == 1:
                whose, members = np.nonzero(self._away(queries[rows], node[0]) <= radius[rows, None] + ROUNDING)
                yield rows[whose], node[0][members]
            elif len(rows):
                away = np.linalg.norm(queries[rows] - node[0], axis=1)
                waiting.append((node[3], rows[away - node[1] <= factor * radius[rows] + ROUNDING]))
                waiting.append((node[4], rows[node[2] - away <= factor * radius[rows] + ROUNDING]))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of a with the same row of b, in double precision."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """One (id, vector) row for each id whose vector has a direction.

    Vectors that are null, empty, zero or hold null or non-finite components
    are left out, as are rows without an id. Rows repeated under one id count
    once; of different vectors under one id the smallest in array order counts.
    """
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    return vectors.select(F.col(key).alias("id"), values.alias("vector")).filter(F.col("id").isNotNull() & fit).groupBy("id").agg(F.min("vector").alias("vector"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = 1.0) -> DataFrame:
    """The k nearest vectors of each query by cosine, nearest first, ties to the smaller id.

    Both inputs have the columns id and vector, as usable_vectors returns them;
    a query's own id is no candidate. Returns query_id, rank, id, score. Only
    vectors of the query's length are compared.

    Equal vectors are searched as one point that carries its k + 1 smallest
    ids, which are all that a result can hold of them.
    """
    alike = Window.partitionBy("vector").orderBy("id")
    points = vectors.withColumn("_place", F.row_number().over(alike)).filter(F.col("_place") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    points = stored(points)
    shards = max(1, -(-points.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    dealt = points.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "ids", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.col("id").alias("query_id"), F.col("vector").alias("query"))

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0)})
        return pd.concat([none, *_search(points, asked, k, factor)])

    found = dealt.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _search(points: pd.DataFrame, asked: pd.DataFrame, k: int, factor: float) -> Iterator[pd.DataFrame]:
    """Results of one shard, by the length of the vectors."""
    if points.empty or asked.empty:
        return
    for size, own in asked.groupby(asked["query"].map(len)):
        there = points[points["vector"].map(len) == size]
        if there.empty:
            continue
        originals, wanted = np.stack(there["vector"].to_numpy()), np.stack(own["query"].to_numpy())
        tree, units, least = VantageTree(_unit(originals)), _unit(wanted), there["ids"].map(min).to_numpy()
        rows, members, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for more_rows, more in tree.within(units, tree.reach(units, min(len(there), k + 1), factor), factor):
            # Of points equally near, those with the smallest ids stay.
            scores = np.append(scores, cosines(wanted[more_rows], originals[more]))
            rows, members = np.append(rows, more_rows), np.append(members, more)
            order = np.lexsort((least[members], -scores, rows))
            rows, members, scores = rows[order], members[order], scores[order]
            kept = np.arange(len(rows)) - np.searchsorted(rows, rows) <= k
            rows, members, scores = rows[kept], members[kept], scores[kept]
        out = pd.DataFrame({"query_id": own["query_id"].to_numpy()[rows], "id": there["ids"].to_numpy()[members], "score": scores}).explode("id")
        yield out[out["id"] != out["query_id"]].astype({"id": "int64"})


def nearest_embeddings(spark: SparkSession, root: str, every: int = 50, k: int = 5, factor: float = 1.0) -> DataFrame:
    """The k nearest embeddings of every 50th one, over all rows.

    Returns query_id, rank, vec_id, score, where score is the cosine.
    """
    vectors = usable_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    found = nearest_vectors(vectors, vectors.filter(F.col("id") % every == 0), k, factor)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
