"""Gold tables: schemas, partitioned storage, refresh semantics and plan shape."""

import os

from pyspark.sql import functions as F

from hydrolake.plans import gold, silver
from hydrolake.schemas import GOLD_OBSERVATIONS_SCHEMA, GOLD_SAMPLES_SCHEMA
from tests.compare import assert_same_rows


def test_schemas_and_row_laws(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    gs, go = gold.gold_samples(spark, root), gold.gold_observations(spark, root)
    assert gs.schema.simpleString() == GOLD_SAMPLES_SCHEMA.simpleString()
    assert go.schema.simpleString() == GOLD_OBSERVATIONS_SCHEMA.simpleString()
    assert go.count() == silver.observations_valid(spark, root).count()
    assert gs.count() <= silver.samples_valid(spark, root).count()
    dim = {r.station_id for r in silver.station_dimension(spark, root).collect()}
    assert {r.station_id for r in gs.select("station_id").distinct().collect()} <= dim


def test_dimension_is_broadcast_to_the_facts(spark, data_dir):
    plan = gold.gold_samples(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_readback_and_partition_pruning(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    back = gold.gold_samples_readback(spark, root, out=os.path.join(scratch, "g"))
    assert_same_rows(back.collect(), gold.gold_samples(spark, root).collect())
    filtered = back.where(F.col("year") == 2010)
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_partition_refresh_replaces_only_batch_partitions(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    got = gold.gold_samples_partition_refresh(spark, root, out=os.path.join(scratch, "r"))
    old = gold.gold_samples(spark, root, radius_km=1.0)
    new = gold.gold_samples(spark, root).where(F.col("year") >= 2020)
    keys = new.select("station_id", "year").distinct()
    kept = old.join(keys, (old.station_id == keys.station_id) & old.year.eqNullSafe(keys.year), "left_anti")
    assert_same_rows(got.collect(), new.unionByName(kept).collect())


def test_partition_profile_counts_rows(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    prof = gold.gold_partition_profile(spark, root, out=os.path.join(scratch, "p")).collect()
    want = gold.gold_samples(spark, root).groupBy("station_id", "year").count().collect()
    assert sorted((r.station_id, r.year, r.rows) for r in prof) == sorted((r[0], r[1], r[2]) for r in want)
    assert all(r.bytes > 0 for r in prof)


def test_schema_mismatch_fails(spark):
    import pytest
    from pyspark.errors import AnalysisException
    wrong = spark.createDataFrame([("x",)], "station_id string").select(
        *[F.lit("1").alias(f.name) if f.name != "station_id" else F.col("station_id")
          for f in GOLD_SAMPLES_SCHEMA.fields])
    with pytest.raises(AnalysisException):
        gold.enforce_schema(wrong, GOLD_SAMPLES_SCHEMA)
    with pytest.raises(ValueError):
        gold.enforce_schema(wrong.drop("year"), GOLD_SAMPLES_SCHEMA)
