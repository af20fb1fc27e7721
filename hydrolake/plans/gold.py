"""Gold layer: typed, density-enriched samples and observations.

The Gold dimension is the Silver station dimension with density recomputed
at the serving radius. It is capped in size (14 stations by default), so it
is broadcast to the fact rows and the facts are never shuffled for the join;
without a cap the join is left to adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrolake.functions import to_float, year_from_text
from hydrolake.operators import raster as R
from hydrolake.plans import silver
from hydrolake.schemas import (
    GOLD_OBSERVATIONS_SCHEMA, GOLD_PARTITION_COLUMNS, GOLD_SAMPLES_SCHEMA, SAMPLE_COLUMNS,
    SAMPLE_MEASURES,
)
from hydrolake.session import run_dir
from hydrolake.sources import storage
from hydrolake.sources.tables import table

GOLD_RADIUS_KM = 5.0


def enforce_schema(df: DataFrame, schema, keep: Sequence[str] = ()) -> DataFrame:
    """Exactly the schema's columns, order and types, then the columns `keep` as they are.

    A missing column fails here; `DataFrame.to` then reorders and fails at
    analysis on any type it cannot widen safely (text into a number, say).
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the Gold schema: {missing}")
    return df.select(*schema.fieldNames(), *keep).to(T.StructType([*schema.fields, *[df.schema[c] for c in keep]]))


def gold_dimension(spark: SparkSession, root: str, radius_km: float = GOLD_RADIUS_KM,
                   max_stations: int | None = silver.MAX_STATIONS) -> DataFrame:
    """Dimension stations with density recomputed at `radius_km`.

    Stations are chosen as in the Silver dimension (box, then cap); only their
    density changes. Columns: station_id, area_name, population_density.
    """
    dim = silver.dimension_from(silver.stations_matched(spark, root), table(spark, root, "raster_tiles"),
                                table(spark, root, "raster_meta"), radius_km, max_stations)
    return dim.select("station_id", "area_name", "population_density")


def gold_samples_from(valid: DataFrame, dim: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed valid samples joined to the dimension on area = area_name (inner), with the further columns `keep`."""
    typed = valid.select(
        year_from_text("sample_date", 7).alias("year"),
        *[to_float(c).alias(c) if c in SAMPLE_MEASURES else F.col(c) for c in SAMPLE_COLUMNS], *keep)
    d = dim.select(F.col("area_name").alias("area"), "station_id", "population_density")
    return enforce_schema(typed.join(d, "area"), GOLD_SAMPLES_SCHEMA, keep)


def gold_samples(spark: SparkSession, root: str, radius_km: float = GOLD_RADIUS_KM,
                 max_stations: int | None = silver.MAX_STATIONS) -> DataFrame:
    """Typed Gold samples of matched sites with population density at `radius_km`."""
    return gold_samples_from(silver.samples_valid(spark, root),
                             gold_dimension(spark, root, radius_km, max_stations))


def gold_observations_from(valid: DataFrame, dim: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid observations with year, density and the further columns `keep`; unmatched stations keep NULL density.

    The dimension is first reduced to one row per station_id (smallest
    area_name), so a station with two labels cannot double its rows.
    """
    one = (dim.groupBy("station_id")
              .agg(F.min_by("population_density", "area_name").alias("population_density")))
    facts = valid.select(
        F.col("sampling_point_notation").alias("station_id"),
        year_from_text("phenomenon_time", 1).alias("year"),
        "id", F.col("sampling_point_pref_label").alias("area_name"),
        "sampling_point_status", "sampling_point_type", "phenomenon_time",
        "sampling_purpose", "sample_material_type", "determinand_notation",
        "determinand_pref_label", "result_clean", "unit", *keep)
    joined = facts.join(one, "station_id", "left")
    return enforce_schema(joined, GOLD_OBSERVATIONS_SCHEMA, keep)


def gold_observations(spark: SparkSession, root: str, radius_km: float = GOLD_RADIUS_KM,
                      max_stations: int | None = silver.MAX_STATIONS) -> DataFrame:
    """Gold observations: every valid observation once, density where the station is known."""
    return gold_observations_from(silver.observations_valid(spark, root),
                                  gold_dimension(spark, root, radius_km, max_stations))


def dimension_at_radius(spark: SparkSession, dim: DataFrame, root: str, radius_km: float) -> DataFrame:
    """A stored station dimension with density recomputed at `radius_km` from its coordinates."""
    dens = R.focal_mean(dim.select("station_id", "area_name", "latitude", "longitude"), ["area_name"],
                        table(spark, root, "raster_tiles"), table(spark, root, "raster_meta"),
                        silver.DENSITY_RASTER, [radius_km])
    return dens.select("station_id", "area_name", "population_density")


def gold_serving_run(spark: SparkSession, root: str, radius_km: float = GOLD_RADIUS_KM,
                     out: str | None = None, silver_dir: str | None = None) -> DataFrame:
    """Build and write the Gold layer; return one row of counts of what this run wrote.

    With `silver_dir` (the output of `silver_validation_run`), Gold is built
    from the written Silver tables and dimension, the usual production path;
    without it, the Silver rows are derived from the raw tables in `root`.
    `root` also supplies the raster. Writes `samples` and `observations`
    partitioned by station_id and year (replacing only the partitions present)
    and `samples_single`, an unpartitioned one-file copy. Schemas are applied
    exactly; a mismatch fails.
    """
    out = out or run_dir(spark, "gold")
    if silver_dir:
        stored = spark.read.parquet(f"{silver_dir}/station_dimension")
        dim = dimension_at_radius(spark, stored, root, radius_km).persist()
        samples = spark.read.parquet(f"{silver_dir}/samples")
        observations = spark.read.parquet(f"{silver_dir}/observations")
    else:
        dim = gold_dimension(spark, root, radius_km).persist()
        samples, observations = silver.samples_valid(spark, root), silver.observations_valid(spark, root)
    gs = gold_samples_from(samples, dim)
    go = gold_observations_from(observations, dim)
    # The folders may hold partitions of earlier runs, so this run's rows are copied and counted apart from them.
    storage.write_single_file(gs, f"{out}/samples_single")
    samples = spark.read.schema(GOLD_SAMPLES_SCHEMA).parquet(f"{out}/samples_single")
    storage.write_partitioned(samples, f"{out}/samples", GOLD_PARTITION_COLUMNS)
    written = Observation()
    storage.write_partitioned(go.observe(written, F.count(F.lit(1)).alias("rows")), f"{out}/observations",
                              GOLD_PARTITION_COLUMNS)
    storage.write_table(dim, f"{out}/dimension")
    dim.unpersist()
    stations = spark.read.parquet(f"{out}/dimension").agg(F.count_distinct("station_id").alias("stations"))
    return samples.agg(F.count(F.lit(1)).alias("gold_samples_rows")).join(stations).select(
        "gold_samples_rows", F.lit(written.get["rows"]).cast("bigint").alias("gold_observations_rows"), "stations",
        F.lit(float(radius_km)).alias("radius_km"))


def gold_samples_readback(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gold samples written partitioned to a new folder and read back with the Gold schema."""
    out = out or run_dir(spark, "gold-readback")
    storage.write_partitioned(gold_samples(spark, root), out, GOLD_PARTITION_COLUMNS)
    return storage.read_partitioned(spark, out, GOLD_SAMPLES_SCHEMA)


def gold_partition_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows and stored bytes per station-year partition of written Gold samples."""
    out = out or run_dir(spark, "gold-partitions")
    storage.write_partitioned(gold_samples(spark, root), out, GOLD_PARTITION_COLUMNS)
    return storage.partition_profile(spark, out, GOLD_SAMPLES_SCHEMA, GOLD_PARTITION_COLUMNS)


def gold_samples_partition_refresh(spark: SparkSession, root: str, out: str | None = None,
                                   since_year: int = 2020) -> DataFrame:
    """Merge a new Gold samples batch into an existing partitioned table.

    The existing table is Gold samples at 1 km; the batch is Gold samples at
    5 km from `since_year` on. Writing the batch with dynamic partition
    overwrite replaces exactly its station-year partitions and leaves every
    other folder untouched. Returns the merged table read back.
    """
    out = out or run_dir(spark, "gold-refresh")
    storage.write_partitioned(gold_samples(spark, root, radius_km=1.0), out, GOLD_PARTITION_COLUMNS,
                              dynamic=False)
    batch = gold_samples(spark, root, radius_km=GOLD_RADIUS_KM).where(F.col("year") >= since_year)
    storage.write_partitioned(batch, out, GOLD_PARTITION_COLUMNS, dynamic=True)
    return storage.read_partitioned(spark, out, GOLD_SAMPLES_SCHEMA)


def station_year_nitrate_density(spark: SparkSession, root: str) -> DataFrame:
    """Per matched station and year: samples, mean nitrate and density within 5 km."""
    g = gold_samples(spark, root)
    nitrate = F.when(~F.isnan("nitrate_mg_l"), F.col("nitrate_mg_l").cast("double"))
    return g.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(nitrate).alias("mean_nitrate"),
        F.max("population_density").alias("population_density"))

