"""A water quality class model trained with Spark ML.

Features are the eight measures read as float (the index value itself is
left out). Missing values, NULL or NaN, are imputed with the training
median; a random forest learns the class. Training and scoring are
distributed Spark ML stages, so no row set is collected for fitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_pipeline(features: list[str], label: str, trees: int = 60, depth: int = 10,
                   seed: int = 42) -> Pipeline:
    imputed = [f"{c}__imp" for c in features]
    indexer = StringIndexer(inputCol=label, outputCol="label_idx", handleInvalid="skip")
    return Pipeline(stages=[
        Imputer(inputCols=features, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="features"),
        indexer,
        RandomForestClassifier(featuresCol="features", labelCol="label_idx", numTrees=trees,
                               maxDepth=depth, seed=seed, predictionCol="pred_idx"),
    ])


def fit_and_predict(train: DataFrame, test: DataFrame, features: list[str], label: str,
                    key: str) -> DataFrame:
    """Fit on `train`, predict `test`: key, actual, predicted."""
    cast = [F.col(c).cast("double").alias(c) for c in features]
    tr = train.select(key, label, *cast)
    te = test.select(key, label, *cast)
    model = class_pipeline(features, label).fit(tr)
    labels = model.stages[2].labels
    # Scoring leaves the label out, so a row whose class training never saw is predicted too.
    scored = PipelineModel([s for i, s in enumerate(model.stages) if i != 2]).transform(te)
    predicted = F.get(F.array(*map(F.lit, labels)), F.col("pred_idx").cast("int"))
    return scored.select(key, F.col(label).alias("actual"), predicted.alias("predicted"))
