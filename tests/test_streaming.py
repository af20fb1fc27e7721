"""Streaming jobs fed in several micro-batches give the batch answers."""

import os

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from hydrolake.functions import result_clean, strict_moment
from hydrolake.operators import quality as Q
from hydrolake.plans import silver
from hydrolake.schemas import OBSERVATION_COLUMNS
from hydrolake.streaming import landing as LS
from hydrolake.streaming import observations as OS
from tests.compare import assert_same_rows


def split_table(data_dir, scratch, name, parts=4, reverse=False):
    """Copy one stored table into a folder of several files, to arrive as several batches."""
    t = pq.read_table(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
    root = os.path.join(scratch, "feed")
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder)
    n = t.num_rows
    order = range(parts - 1, -1, -1) if reverse else range(parts)
    for k, i in enumerate(order):
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts),
                       os.path.join(folder, f"part-{k:03d}.parquet"))
        os.utime(os.path.join(folder, f"part-{k:03d}.parquet"), (1_000_000 + k, 1_000_000 + k))
    return root


def test_stream_validation_equals_batch(spark, data_dir, scratch):
    feed = split_table(data_dir, scratch, "water_observations", reverse=True)
    got = OS.observations_stream_validate(spark, feed, out=os.path.join(scratch, "out"), max_files=1)
    want = silver.observations_valid(spark, os.path.join(data_dir, "sf0.001"))
    assert got.count() == got.select("id").distinct().count()
    assert_same_rows(got.collect(), want.collect())


def test_daily_counts_equal_batch(spark, data_dir, scratch):
    feed = split_table(data_dir, scratch, "water_observations")
    got = OS.station_daily_stream_counts(spark, feed, out=os.path.join(scratch, "out"), max_files=1)
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "water_observations.parquet"))
    want = (raw.select(F.col("sampling_point_notation").alias("station_id"),
                       F.to_date(strict_moment("phenomenon_time")).alias("day"),
                       result_clean("result").alias("rc"))
               .where("day is not null").groupBy("station_id", "day")
               .agg(F.count(F.lit(1)).alias("rows"), F.count("rc").alias("numeric")))
    assert_same_rows(got.collect(), want.collect())


def test_latest_reading_equals_batch(spark, data_dir, scratch):
    feed = split_table(data_dir, scratch, "water_observations", reverse=True)
    got = OS.station_latest_stream(spark, feed, out=os.path.join(scratch, "out"), max_files=1)
    v = silver.observations_tagged(spark, os.path.join(data_dir, "sf0.001")).where(F.size("reject_reasons") == 0)
    v = v.select(F.col("sampling_point_notation").alias("station_id"), "determinand_notation",
                 strict_moment("phenomenon_time").alias("observed_at"), "result_clean", "id",
                 *[c for c in OBSERVATION_COLUMNS[1:] if c != "determinand_notation"],
                 F.col("determinand_notation").alias("_code")).withColumn(
                 "determinand_notation", F.col("_code")).where(
        "observed_at is not null and result_clean is not null")
    order = [F.col("observed_at").desc(), F.col("id")] + Q.observation_order()
    w = Window.partitionBy("station_id", "determinand_notation").orderBy(*order)
    want = v.withColumn("r", F.row_number().over(w)).where("r = 1").select(
        "station_id", "determinand_notation", "observed_at", "result_clean", "id")
    assert_same_rows(got.collect(), want.collect())


def test_landing_stream_equals_previous_size_rule(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    got = LS.landing_stream_ingest(spark, root, out=os.path.join(scratch, "out"))
    lst = spark.read.parquet(os.path.join(root, "landing_listing.parquet")).where(
        F.element_at(F.split("file_key", "/"), -1) != ".gitkeep").select("listing_id", "file_key", "size_bytes").distinct()
    prev = F.lag("size_bytes").over(Window.partitionBy("file_key").orderBy("listing_id"))
    want = (lst.withColumn("prev", prev)
               .where(F.col("prev").isNull() | (F.col("prev") != F.col("size_bytes")))
               .select("listing_id", "file_key", "size_bytes",
                       F.when(F.col("prev").isNull(), "new").otherwise("changed").alias("action")))
    assert_same_rows(got.collect(), want.collect())


def test_landing_stream_copies_files(spark, scratch):
    # Made-up landing area with two snapshots; b.csv grows between them.
    src = os.path.join(scratch, "src")
    os.makedirs(os.path.join(src, "station"))
    for name, text in [("station/a.csv", "a"), ("station/b.csv", "bbb")]:
        with open(os.path.join(src, name), "w") as f:
            f.write(text)
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    rows = [(1, t0, "station/a.csv", 1, t0), (1, t0, "station/b.csv", 2, t0),
            (2, t0, "station/a.csv", 1, t0), (2, t0, "station/b.csv", 3, t0), (2, t0, "station/.gitkeep", 0, t0)]
    feed = os.path.join(scratch, "feed", "landing_listing.parquet")
    spark.createDataFrame(rows, "listing_id bigint, listed_at timestamp_ntz, file_key string, size_bytes bigint, "
                                "modified_at timestamp_ntz").coalesce(1).write.parquet(feed)
    bronze = os.path.join(scratch, "bronze")
    got = LS.landing_stream_ingest(spark, os.path.join(scratch, "feed"), out=os.path.join(scratch, "out"),
                                   source_root=src, bronze_root=bronze)
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "station/a.csv", 1, "new"), (1, "station/b.csv", 2, "new"), (2, "station/b.csv", 3, "changed")]
    assert open(os.path.join(bronze, "station", "b.csv")).read() == "bbb"


def test_latest_readings_are_not_sorted_within_input_splits(spark):
    columns = ", ".join(f"{c} string" for c in [*OBSERVATION_COLUMNS, "result_clean_text"])
    row = dict.fromkeys(OBSERVATION_COLUMNS, "x") | {"determinand_notation": "0061", "result_clean_text": "7"}
    times = {"a": "2020-01-01 10:00:00", "c": "2021-01-01 10:00:00", "b": "2021-01-01 10:00:00"}
    rows = [row | {"id": i, "phenomenon_time": t, "sampling_point_notation": s} for i, t in times.items() for s in ("S1", None)]
    readings = spark.createDataFrame([tuple(r.values()) for r in rows], columns).withColumn(
        "result_clean", F.col("result_clean_text").cast("float"))
    found = OS.latest_readings(readings)
    assert {(r.station_id, r.id) for r in found.collect()} == {("S1", "b"), (None, "b")}
    # The last exchange of the plan is the one next to the rows.
    plan = OS.latest_readings(readings)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.rsplit("Exchange", 1)
    assert "Aggregate" in above and "Aggregate" not in below
