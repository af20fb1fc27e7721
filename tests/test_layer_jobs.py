"""The Silver and Gold layer jobs: counts obey the conservation laws and reruns change nothing."""

import os

from hydrolake.plans import gold, silver
from hydrolake.schemas import GOLD_SAMPLES_SCHEMA
from tests.compare import assert_same_rows


def test_silver_run_laws_and_rerun(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "silver")
    first = silver.silver_validation_run(spark, root, out).first()
    tables = {t: spark.read.parquet(f"{out}/{t}").collect()
              for t in ("samples", "observations", "samples_rejected", "observations_rejected", "station_dimension")}
    assert first.samples_raw == first.samples_valid + first.samples_rejected + first.samples_duplicates
    assert first.observations_raw == (first.observations_valid + first.observations_rejected
                                      + first.observations_duplicates)
    assert first.samples_duplicates >= 0 and first.observations_duplicates >= 0
    assert first.samples_valid == silver.samples_valid(spark, root).count()
    assert first.observations_valid == silver.observations_valid(spark, root).count()
    assert first.stations == silver.station_dimension(spark, root).count()
    second = silver.silver_validation_run(spark, root, out).first()
    assert first == second
    for t, rows in tables.items():
        assert_same_rows(spark.read.parquet(f"{out}/{t}").collect(), rows)


def test_gold_run_laws(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "gold")
    r = gold.gold_serving_run(spark, root, 5.0, out).first()
    assert r.gold_observations_rows == silver.observations_valid(spark, root).count()
    assert r.gold_samples_rows <= silver.samples_valid(spark, root).count()
    assert r.radius_km == 5.0
    single = spark.read.parquet(f"{out}/samples_single")
    assert len(single.inputFiles()) == 1
    assert_same_rows(single.select(*GOLD_SAMPLES_SCHEMA.fieldNames()).collect(),
                     gold.gold_samples(spark, root).collect())


def test_gold_from_written_silver_equals_gold_from_raw(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    silver.silver_validation_run(spark, root, os.path.join(scratch, "silver"))
    a = gold.gold_serving_run(spark, root, 5.0, os.path.join(scratch, "g1"), os.path.join(scratch, "silver")).first()
    b = gold.gold_serving_run(spark, root, 5.0, os.path.join(scratch, "g2")).first()
    assert a == b
    for t, schema in (("samples", GOLD_SAMPLES_SCHEMA),):
        assert_same_rows(spark.read.schema(schema).parquet(os.path.join(scratch, "g1", t)).collect(),
                         spark.read.schema(schema).parquet(os.path.join(scratch, "g2", t)).collect())


def test_silver_merge_equals_validating_everything(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    merged = silver.observations_silver_merge(spark, root, os.path.join(scratch, "merge"), buckets=8)
    assert_same_rows(merged.collect(), silver.observations_valid(spark, root).collect())
