"""Physical plan shape: no Python in the row pipelines, filters pushed into the scans."""

import os

from pyspark.sql import functions as F

from hydrolake.plans import gold, reports, silver
from hydrolake.sources.tables import raw_observations


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_pipelines_stay_in_the_jvm(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for df in (silver.samples_valid(spark, root), silver.observations_valid(spark, root),
               silver.observations_rejected(spark, root), gold.gold_observations(spark, root),
               reports.monthly_counts(spark, root)):
        p = plan(df)
        assert "EvalPython" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = raw_observations(spark, root).where(F.col("determinand_notation") == "0061").select("result")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(determinand_notation), EqualTo(determinand_notation,0061)]" in p
    assert "ReadSchema: struct<determinand_notation:string,result:string>" in p
    tiles = plan(silver.station_focal_density(spark, root))
    assert "EqualTo(raster_id,popdens_2020)" in tiles


def test_observation_dedup_limits_before_the_shuffle(spark, data_dir):
    p = plan(silver.observations_valid(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in p
