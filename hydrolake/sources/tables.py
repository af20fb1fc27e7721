"""Scanning the stored tables of a data set folder.

A data set is a folder holding one Parquet table per name
(`water_observations.parquet`, `water_samples.parquet`, ...). Scans are lazy,
so Catalyst pushes filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrolake.schemas import OBSERVATION_COLUMNS, SAMPLE_COLUMNS


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Parquet table `name` of the data set folder `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_samples(spark: SparkSession, root: str) -> DataFrame:
    """Raw wide samples: 14 text columns plus `source_file`, values untouched."""
    return table(spark, root, "water_samples")


def raw_observations(spark: SparkSession, root: str) -> DataFrame:
    """Raw observations: 17 text columns plus `source_file`, values untouched."""
    return table(spark, root, "water_observations")


def samples_clean_scan(spark: SparkSession, root: str) -> DataFrame:
    """Raw samples under their engine-safe names, with `source_file` as lineage."""
    return raw_samples(spark, root).select(*SAMPLE_COLUMNS, "source_file")


def observations_clean_scan(spark: SparkSession, root: str) -> DataFrame:
    """Raw observations under their engine-safe names, with `source_file` as lineage."""
    return raw_observations(spark, root).select(*OBSERVATION_COLUMNS, "source_file")
