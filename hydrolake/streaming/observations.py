"""Streaming jobs over the observation feed.

The source is the raw observation table read as a file stream: new files
become new micro-batches. Sinks are keyed upsert tables (see `upsert`) fed by
`foreachBatch`; progress and aggregation state live in a checkpoint folder
under the shared folder, so a stopped query resumes where it left off, and a
replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.functions import result_clean, strict_moment
from hydrolake.operators import quality as Q
from hydrolake.schemas import OBSERVATION_COLUMNS
from hydrolake.session import run_dir
from hydrolake.sources.upsert import read_current, upsert


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table `name` of `root` as a file stream with the batch table's schema.

    The path is given as a glob matching the table itself, so the source takes a
    single-file table as well as a folder of part files.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    q = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def validate_stream(stream: DataFrame, silver_path: str, quarantine_path: str, work: str,
                    checkpoint: str, buckets: int = 64) -> None:
    """Validate each micro-batch: quarantine failures, upsert the best row per id."""
    tagged = Q.tagged_observations(stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (Q.failing(batch).write.mode("overwrite")
            .parquet(f"{quarantine_path}/batch_id={batch_id}"))
        upsert(Q.passing(batch), silver_path, ["id"], Q.observation_order(),
               f"{work}/staging/{batch_id}", buckets, batch.count())
        batch.unpersist()

    _run(tagged, handle, checkpoint)


def observations_stream_validate(spark: SparkSession, root: str, out: str | None = None,
                                 max_files: int | None = None) -> DataFrame:
    """Validate the observation feed continuously; return the Silver table it maintains."""
    out = out or run_dir(spark, "stream-validate")
    validate_stream(stream_table(spark, root, "water_observations", max_files), f"{out}/silver",
                    f"{out}/quarantine", out, f"{out}/checkpoint")
    return read_current(spark, f"{out}/silver", OBSERVATION_COLUMNS + ["result_clean"])


def _incoming_first():
    return [F.col("_incoming").desc()]


def station_daily_stream_counts(spark: SparkSession, root: str, out: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Running per-station daily counts from the raw feed; late rows still count."""
    out = out or run_dir(spark, "stream-daily")
    s = stream_table(spark, root, "water_observations", max_files)
    day = F.to_date(strict_moment("phenomenon_time"))
    counts = (s.select(F.col("sampling_point_notation").alias("station_id"), day.alias("day"),
                       result_clean("result").alias("rc"))
               .where(F.col("day").isNotNull())
               .groupBy("station_id", "day")
               .agg(F.count(F.lit(1)).alias("rows"), F.count("rc").alias("numeric")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, f"{out}/table", ["station_id", "day"], _incoming_first(),
               f"{out}/staging/{batch_id}")

    _run(counts, handle, f"{out}/checkpoint", "update")
    return read_current(spark, f"{out}/table", ["station_id", "day", "rows", "numeric"])


def latest_readings(observations: DataFrame) -> DataFrame:
    """The latest reading per station and determinand of passing observations, a table or a stream.

    Keeps, per key, the minimum of (-time, id, ...), i.e. the latest reading with
    ties to the smallest id (and, for copies of one id, the row the Silver table
    keeps), so an older row arriving late can never replace a newer one.

    A minimum over text is found by sorting, so rows are dealt by key first: else
    each scan task would sort all rows of its input split.
    """
    t = strict_moment("phenomenon_time")
    rows = (observations.where(t.isNotNull() & F.col("result_clean").isNotNull())
                        .withColumn("station_id", F.col("sampling_point_notation"))
                        .repartition("station_id", "determinand_notation"))
    # Seconds since 1970 read off the wall-clock fields, independent of any time zone.
    seconds = (F.unix_date(F.to_date(t)).cast("bigint") * 86400 + F.hour(t) * 3600
               + F.minute(t) * 60 + F.second(t))
    # Latest first, then the smallest id; copies of one id fall back to the Silver
    # order (remaining columns ascending, NULLs last), as observations_valid does.
    tie_break = [x for c in OBSERVATION_COLUMNS[1:] for x in (F.col(c).isNull(), F.col(c))]
    best = F.min(F.struct((-seconds).alias("neg"), F.col("id").alias("id"), *tie_break,
                          t.alias("observed_at"), F.col("result_clean").alias("result_clean")))
    return (rows.groupBy("station_id", "determinand_notation").agg(best.alias("b"))
                .select("station_id", "determinand_notation", "b.observed_at", "b.result_clean", "b.id"))


def station_latest_stream(spark: SparkSession, root: str, out: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Latest valid reading per station and determinand, kept current from the feed."""
    out = out or run_dir(spark, "stream-latest")
    latest = latest_readings(Q.passing(Q.tagged_observations(stream_table(spark, root, "water_observations", max_files))))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, f"{out}/table", ["station_id", "determinand_notation"], _incoming_first(),
               f"{out}/staging/{batch_id}")

    _run(latest, handle, f"{out}/checkpoint", "update")
    return read_current(spark, f"{out}/table",
                        ["station_id", "determinand_notation", "observed_at", "result_clean", "id"])
