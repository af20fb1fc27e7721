"""Training and held-out rows of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id", remainder: int = 0) -> Column:
    """Whether the CRC-32 of the key's text leaves this remainder by 5: never used for training. A null key isn't."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == remainder, F.lit(False))


def training_keys(labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """`doc_id`, `label` and `weight` of at most `rows_per_class` training rows of each class, the first by a hash of doc_id.

    Rows with a null doc_id or label are left out; of several labels of one document, the smallest counts.
    `weight` is how many training rows of its class a row stands for.
    """
    rows = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out())
                  .groupBy("doc_id").agg(F.min(label).alias("label")))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    classes = [rows.where(F.col("label") == k).orderBy(F.xxhash64("doc_id")).limit(rows_per_class)
                   .withColumn("weight", F.lit(max(sizes.get(k, 0) / rows_per_class, 1.0))) for k in (0, 1)]
    return classes[0].unionByName(classes[1])
