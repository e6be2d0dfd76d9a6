"""Score text quality with a sparse ensemble of rules.

Shallow trees over text statistics propose rules: each path from a root is a
conjunction of thresholds. A logistic model with a lasso penalty weighs them and
drops most. What is left is compiled into one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.stored import only_result_stored, stored
from blotter.llm.words import hashed_words, texts_in_slices
from blotter.sources.tables import read_table

#: Most labelled rows that a model is fitted on; they are drawn by the hash of their id.
TRAINING_ROWS = 50_000

STATISTICS = (
    "log_words", "word_bytes", "distinct_words", "repeated_words", "long_words",
    "symbols", "capitals", "digits", "lone_symbols", "line_words",
)
_UPPER, _LOWER, _DIGIT, _SYMBOL = np.zeros((4, 256), bool)
_UPPER[65:91] = _LOWER[97:123] = _DIGIT[48:58] = True
_SYMBOL[[*b"!#$%&*+/<=>@[\\]^_`{|}~"]] = True


@dataclass(frozen=True)
class Rule:
    """Conditions (statistic, at most?, threshold) that must all hold, and their weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        tests = (F.col(name) <= limit if most else F.col(name) > limit for name, most, limit in self.conditions)
        return reduce(and_, tests).cast("double")


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and the intercept of their logistic sum."""

    rules: tuple[Rule, ...]
    intercept: float

    def score(self) -> Column:
        """Chance of good quality, from 0 to 1, over the statistics' columns."""
        total = reduce(lambda rest, rule: rest + rule.column() * F.lit(rule.weight), self.rules, F.lit(self.intercept))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _rates(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The statistics of each text, one row for each; shares are of words or of bytes other than white space."""
    words, starts, ends = hashed_words(data, bounds)
    at = np.searchsorted(starts, bounds)
    n = np.diff(at)

    def summed(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[edges])

    size = ends - starts
    text = np.repeat(np.arange(len(n)), n)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(at[:-1], at[1:])], np.int64)
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data], dtype=np.int64)])
    lone = symbols[ends] - symbols[starts] == size
    word_bytes = summed(size, at)
    some, filled = np.maximum(n, 1), np.maximum(word_bytes, 1)
    letters = np.maximum(summed(_UPPER[data] | _LOWER[data], bounds), 1)
    return np.stack([
        np.log1p(n), word_bytes / some, distinct / some, summed(again, at) / some, summed(size > 24, at) / some,
        np.diff(symbols[bounds]) / filled, summed(_UPPER[data], bounds) / letters, summed(_DIGIT[data], bounds) / filled,
        summed(lone, at) / some, n / (summed(data == 10, bounds) + 1),
    ], axis=1)


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns to keep, in a struct named kept, and the statistics of the column text; a null text counts as empty."""

    @F.arrow_udf(T.StructType([T.StructField(s, T.DoubleType()) for s in STATISTICS]))
    def measure(texts: pa.Array) -> pa.Array:
        parts = [_rates(data, bounds) for _, _, data, bounds in texts_in_slices(texts)]
        values = np.concatenate([np.zeros((0, len(STATISTICS))), *parts])
        return pa.StructArray.from_arrays([pa.array(v) for v in values.T], list(STATISTICS))

    measured = docs.select(F.struct(*keep).alias("kept"), measure(F.col("text").cast("string")).alias("statistics"))
    return measured.select("kept", "statistics.*")


def tree_rules(described: str) -> set[tuple[tuple[str, bool, float], ...]]:
    """The paths to all nodes of a tree, from its description."""
    path: list[tuple[str, bool, float]] = []
    rules = set()
    for indent, feature, sign, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", described, re.M):
        depth = len(indent)
        path = [step for step in path if step[0] < depth]
        path.append((depth, (STATISTICS[int(feature)], sign == "<=", float(limit))))
        rules.add(tuple(sorted({condition for _, condition in path})))
    return rules


def fit_rules(examples: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 1e-3) -> RuleModel:
    """Fit on rows with the statistics and a column label of 0 or 1.

    Where only one label occurs, or none, the model has no rules and scores
    that label's share, or one half.
    """
    shares = examples.agg(F.count("label").alias("n"), F.sum("label").alias("ones")).first()
    if not shares["n"] or shares["ones"] in (0, shares["n"]):
        share = (float(shares["ones"] or 0) + 0.5) / (shares["n"] + 1)
        return RuleModel((), float(np.log(share / (1 - share))))
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(examples).select("label", "features", *STATISTICS)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="0.6").fit(rows)
    rules = [Rule(conditions) for conditions in sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))]
    if not rules:
        return fit_rules(examples.limit(0))
    hits = rows.select(F.col("label").cast("double").alias("label"), F.array(*(rule.column() for rule in rules)).alias("hits"))
    hits = VectorAssembler(inputCols=[f"h{k}" for k in range(len(rules))], outputCol="features").transform(hits.select("label", *(F.col("hits")[k].alias(f"h{k}") for k in range(len(rules)))))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(hits.select("label", "features"))
    weighted = (Rule(rule.conditions, float(weight)) for rule, weight in zip(rules, fitted.coefficients.toArray()) if weight)
    return RuleModel(tuple(weighted), float(fitted.intercept))


def is_held_out(key: Column) -> Column:
    """Rows never learned from: a third of the ids, by checksum. A null id is not held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> tuple[RuleModel, DataFrame]:
    """A model learned from the labels (doc_id, quality), and the statistics of all documents.

    Held-out documents teach nothing, nor do labels that are null or neither 0
    nor 1, nor ids with both. Each id and its statistics count once.
    """
    measured = stored(with_statistics(docs, ["doc_id"]))
    key = F.col("kept.doc_id")
    known = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("_most")).filter("label = _most").drop("_most")
    examples = measured.filter(~is_held_out(key)).select(key.alias("doc_id"), *STATISTICS).join(known, "doc_id").dropDuplicates(["doc_id"])
    examples = stored(examples.withColumn("_draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))))
    # A few more rows than needed pass the threshold, so that little is sorted to cut them to the exact number.
    some = examples.filter(F.col("_draw") <= int((1 << 40) * 1.1 * TRAINING_ROWS / max(examples.count(), 1)))
    return fit_rules(stored(some.orderBy("_draw", "doc_id").limit(TRAINING_ROWS).drop("_draw"))), measured


@only_result_stored
def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model takes for good ones, with all their columns."""
    model, _ = quality_model(docs, labels)
    return with_statistics(docs, docs.columns).filter(model.score() >= 0.5).select(*(F.col("kept")[c].alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score (0 to 1) and predicted (1 from one half on)."""
    model, measured = quality_model(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    scored = measured.select("kept.doc_id", is_held_out(F.col("kept.doc_id")).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
