"""Connected components of an edge list, computed with DataFrame joins.

Each round takes the smallest label among a vertex and its neighbours, then
jumps each label to its own label's label, which roughly halves the distance
to the component minimum per round. Lineage is cut every round by writing the
labels to the shared checkpoint folder, so long chains neither grow the plan
nor lose work when an executor is lost. Labels are joined by shuffles only:
broadcasts would gather them on Spark's driver in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex that appears in ``edges`` with the smallest vertex id
    of its component. Returns ``vertex``, ``component``; ids must be longs.

    Runs until no label changes; the number of rounds grows with the
    logarithm of the longest chain, not with the data size.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a") != F.col("b"))
    # Both directions come from one pass, so the edges are computed once.
    both = e.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).distinct()
    both = both.checkpoint()
    labels = (
        both.groupBy("a")
        .agg(F.least(F.col("a"), F.min("b")).alias("label"))
        .withColumnRenamed("a", "vertex")
    )
    labels = labels.checkpoint()
    while True:
        neighbour_min = (
            both.join(labels.withColumnRenamed("vertex", "b").hint("merge"), "b")
            .groupBy("a")
            .agg(F.min("label").alias("_nb"))
            .withColumnRenamed("a", "vertex")
        )
        merged = labels.join(neighbour_min.hint("merge"), "vertex", "left").select(
            "vertex", F.col("label").alias("_was"), F.least("label", "_nb").alias("label")
        )
        jumped = (
            merged.alias("m")
            .join(merged.alias("p").hint("merge"), F.col("m.label") == F.col("p.vertex"), "left")
            .select(F.col("m.vertex").alias("vertex"), F.least("m.label", "p.label").alias("label"), "m._was")
        ).checkpoint()
        changed = jumped.filter(F.col("label") != F.col("_was")).count()
        labels = jumped.drop("_was")
        if changed == 0:
            break
    return labels.select("vertex", F.col("label").alias("component"))
