"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.session import delete_folder, scratch_folder, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it is linked with, for every node of `edges` (a, b).

    Alternating star operations: each node hands its larger neighbours, and then its smaller
    ones, to the smallest node next to it. Chains shrink by a factor each time, so the
    rounds grow with the logarithm of the longest chain. They end when the edges stay as they are.
    Edges with a null end are left out; an edge from a node to itself keeps the node.
    """
    spark = edges.sparkSession
    with scratch_folder(spark, "components") as folder:
        edges = stage(edges.select("a", "b").dropna(), "edges", f"{folder}/edges")
        links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        links, state, round_ = stage(links, "links", f"{folder}/0"), None, 0
        while True:
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            smallest = both.groupBy("a").agg(F.min("b").alias("_min")).withColumn("_min", F.least("a", "_min"))
            larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("_min").alias("b")).distinct()
            smallest = larger.groupBy("a").agg(F.min("b").alias("_min"))
            inner = larger.join(smallest, "a").where("b != _min").select(F.col("b").alias("a"), F.col("_min").alias("b"))
            links = stage(smallest.withColumnRenamed("_min", "b").unionByName(inner).distinct(), "links", f"{folder}/{round_ + 1}")
            delete_folder(spark, f"{folder}/{round_}")
            round_ += 1
            now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
            if now == state:
                break
            state = now
        alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
        roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
        found = links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        return stage(found.unionByName(alone).groupBy("node").agg(F.min("component").alias("component")), "components")
