"""Arrest-probability model: a Spark ML pipeline trained on earlier years and
applied to later incidents.

Categorical attributes are indexed and one-hot encoded, the event hour and
weekday are encoded the same way, and a regularised logistic regression is
fitted with Spark's distributed optimiser; nothing is collected to the driver
beyond the fitted coefficients. The feature table is persisted (memory,
spilling to disk) while the indexers and the optimiser make their passes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import type_key

# Attributes used as categorical features (the arrest flag never is).
CATEGORICAL_FEATURES = (
    "primary_type", "description", "location_description", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "iucr", "hour", "weekday",
)


def model_features(current: DataFrame) -> DataFrame:
    """Per current incident: id, event year, label and the categorical
    features as strings (null becomes its own category)."""
    ts = F.col("event_time")
    derived = {
        "primary_type": type_key(F.col("primary_type")),
        "hour": F.hour(ts),
        "weekday": F.weekday(ts),
    }
    feats = [
        F.coalesce((derived.get(c, F.col(c))).cast("string"), F.lit("<null>")).alias(c) for c in CATEGORICAL_FEATURES
    ]
    return current.select("id", F.year(ts).alias("event_year"), F.col("arrest").cast("double").alias("label"), *feats)


def arrest_pipeline(reg: float = 0.001) -> Pipeline:
    idx = StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES],
                        handleInvalid="keep", stringOrderType="frequencyDesc")
    ohe = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES],
                        outputCols=[f"{c}_oh" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL_FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[idx, ohe, vec, lr])


def arrest_probabilities(current: DataFrame, last_training_year: int = 2024) -> DataFrame:
    """Fit on incidents with event year up to ``last_training_year`` and score
    every later incident: id and arrest probability."""
    data = model_features(current).persist(StorageLevel.MEMORY_AND_DISK)
    train = data.filter(F.col("event_year") <= last_training_year)
    score = data.filter(F.col("event_year") > last_training_year)
    model = arrest_pipeline().fit(train)
    scored = model.transform(score)
    return scored.select("id", vector_to_array("probability")[1].alias("arrest_probability"), "label")


def area_under_roc(scored: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="arrest_probability", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored)
