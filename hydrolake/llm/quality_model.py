"""Quality classifier: how likely a person would call a text good, from its statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.additive_model import AdditiveModel, fit_additive
from hydrolake.llm.labelled import training_keys
from hydrolake.llm.text_statistics import with_statistics
from hydrolake.session import stage

FEATURES = {
    "log_words": "ln(1 + n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "marks": "n_marks / greatest(n_words, 1)",
    "capitals": "n_upper / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "line_words": "ln(1 + n_words / greatest(n_lines, 1))",
}


def feature_columns() -> list:
    return [F.expr(value).cast("double").alias(name) for name, value in FEATURES.items()]


def fit_quality(rows: DataFrame, labels: DataFrame, rows_per_class: int) -> AdditiveModel:
    """A model of `labels.quality`, from at most `rows_per_class` training rows of each class of `rows`.

    The rows are weighted so that the classes keep the shares that they have among all training rows.
    """
    # Named apart from columns of the documents.
    keys = training_keys(labels, "quality", rows_per_class).withColumnsRenamed({"label": "_label", "weight": "_weight"})
    sample = rows.join(F.broadcast(keys), "doc_id").select(  # bounded by rows_per_class
        F.col("_label").alias("label"), F.col("_weight").alias("weight"), *feature_columns()).toPandas()
    return fit_additive(sample[list(FEATURES)].to_numpy(float), sample["label"].to_numpy(),
                        weights=sample["weight"].to_numpy(float))


def score_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = 10_000,
                  keep_text: bool = False) -> DataFrame:
    """The rows of `docs` (doc_id, text and any others) with text statistics and `score`, from 0 to 1.

    Only texts are judged: no other column enters the score. A null text scores as an empty one. Labels of
    held-out documents are never used; without any usable label, every score is 0.5. `text` is dropped
    unless `keep_text`.
    """
    rows = with_statistics(docs.drop("score"))
    rows = stage(rows if keep_text else rows.drop("text"), "quality-features")
    model = fit_quality(rows, labels, rows_per_class)

    @F.pandas_udf("double")
    def score(features: pd.DataFrame) -> pd.Series:
        return pd.Series(model.predict(features.to_numpy(np.float64)))

    return rows.withColumn("score", score(F.struct(*feature_columns())))
