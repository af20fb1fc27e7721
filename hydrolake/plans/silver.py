"""Silver layer: validated facts, quarantined rejects and the station dimension.

Each function takes a session and the data set folder `root` and returns a
lazy DataFrame; `silver_validation_run` also writes the layer.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.functions import censor_sign, result_clean, to_float
from hydrolake.operators import quality as Q
from hydrolake.operators import raster as R
from hydrolake.operators import stations as S
from hydrolake.schemas import OBSERVATION_COLUMNS, SAMPLE_COLUMNS, SAMPLE_MEASURES
from hydrolake.session import run_dir, scratch_folder
from hydrolake.sources import storage
from hydrolake.sources.upsert import upsert
from hydrolake.sources.tables import raw_observations, raw_samples, table

# Population raster used for station density, and the default window radii.
DENSITY_RASTER = "popdens_2020"
SILVER_RADIUS_KM = 1.0
MAX_STATIONS = 14


# ---- samples ---------------------------------------------------------------

def typed_samples(raw: DataFrame) -> DataFrame:
    """The nine measures as float (lenient: non-numbers give NULL, `NaN` NaN)."""
    return raw.select(*[to_float(c).alias(c) if c in SAMPLE_MEASURES else F.col(c)
                        for c in SAMPLE_COLUMNS])


def samples_typed(spark: SparkSession, root: str) -> DataFrame:
    """Raw samples with the nine measures cast to float leniently."""
    return typed_samples(raw_samples(spark, root))


def samples_tagged(spark: SparkSession, root: str) -> DataFrame:
    return Q.tagged_samples(raw_samples(spark, root))


def samples_valid(spark: SparkSession, root: str) -> DataFrame:
    """Silver samples: rows passing the four sample rules, exact copies dropped."""
    return Q.valid_samples(samples_tagged(spark, root))


def samples_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Samples failing any rule, every copy kept, with `reject_reasons`."""
    return Q.failing(samples_tagged(spark, root))


# ---- observations ----------------------------------------------------------

def observations_result_clean(spark: SparkSession, root: str) -> DataFrame:
    """Each raw result as a number, with the censoring sign noted."""
    return raw_observations(spark, root).select(
        "id", "result", result_clean("result").alias("result_clean"),
        censor_sign("result").alias("censor"))


def observations_tagged(spark: SparkSession, root: str) -> DataFrame:
    return Q.tagged_observations(raw_observations(spark, root))


def observations_valid(spark: SparkSession, root: str) -> DataFrame:
    """Silver observations: passing rows, one per id."""
    return Q.valid_observations(observations_tagged(spark, root))


def observations_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Observations failing any rule, every copy kept, with `reject_reasons`."""
    return Q.failing(observations_tagged(spark, root))


# ---- stations --------------------------------------------------------------

def stations_by_label(spark: SparkSession, root: str) -> DataFrame:
    """One station per label of the valid observations."""
    return S.stations_by_label(observations_valid(spark, root))


def stations_by_code(spark: SparkSession, root: str) -> DataFrame:
    """One station per code of the raw observations, with region and row count."""
    return S.stations_by_code(raw_observations(spark, root))


def stations_matched(spark: SparkSession, root: str) -> DataFrame:
    """Labelled stations whose label is the site name of some valid sample."""
    return S.match_stations(stations_by_label(spark, root), samples_valid(spark, root))


def dimension_from(matched: DataFrame, tiles: DataFrame, meta: DataFrame,
                   radius_km: float = SILVER_RADIUS_KM,
                   max_stations: int | None = MAX_STATIONS) -> DataFrame:
    """Box filter, cap, then density at `radius_km`, in that order."""
    chosen = S.first_stations(S.in_national_box(matched), max_stations)
    dens = R.focal_mean(chosen, ["area_name"], tiles, meta, DENSITY_RASTER, [radius_km])
    return dens.select("station_id", "area_name", "latitude", "longitude", "population_density")


def station_dimension(spark: SparkSession, root: str, radius_km: float = SILVER_RADIUS_KM,
                      max_stations: int | None = MAX_STATIONS) -> DataFrame:
    """The Silver station dimension: matched stations in the national box, capped."""
    return dimension_from(stations_matched(spark, root), table(spark, root, "raster_tiles"),
                          table(spark, root, "raster_meta"), radius_km, max_stations)


def station_raster_cell(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled station's cell on the density raster, and whether it is on the grid."""
    meta = table(spark, root, "raster_meta")
    tiles = table(spark, root, "raster_tiles")
    meta_row = R.raster_meta_row(meta, DENSITY_RASTER)
    prof = R.raster_profile(tiles.where(F.col("raster_id") == DENSITY_RASTER), meta_row)
    h, w = prof.select("height").scalar(), prof.select("width").scalar()
    cells = R.point_to_cell(stations_by_label(spark, root), meta_row)
    in_grid = ((F.col("cell_row") >= 0) & (F.col("cell_row") < h)
               & (F.col("cell_col") >= 0) & (F.col("cell_col") < w))
    return cells.select("area_name", "station_id", F.col("cell_row").cast("bigint"),
                        F.col("cell_col").cast("bigint"), in_grid.alias("in_grid"))


def station_focal_density(spark: SparkSession, root: str,
                          radius_km: float = SILVER_RADIUS_KM) -> DataFrame:
    """Window mean density around every labelled station."""
    dens = R.focal_mean(stations_by_label(spark, root), ["area_name"],
                        table(spark, root, "raster_tiles"), table(spark, root, "raster_meta"),
                        DENSITY_RASTER, [radius_km])
    return dens.select("area_name", "station_id", "population_density", "n_cells")


def station_density_radii(spark: SparkSession, root: str,
                          radii_km: tuple[float, ...] = (1.0, 2.0, 5.0, 10.0)) -> DataFrame:
    """Density of each dimension station at several radii, from one join."""
    stations = station_dimension(spark, root).drop("population_density")
    dens = R.focal_mean(stations, ["area_name"],
                        table(spark, root, "raster_tiles"), table(spark, root, "raster_meta"),
                        DENSITY_RASTER, list(radii_km))
    return dens.select("station_id", "area_name", "radius_km", "k", "population_density", "n_cells")


def station_density_points(spark: SparkSession, root: str) -> DataFrame:
    """Dimension stations with coordinates from the label list and their density."""
    dim = station_dimension(spark, root).select("area_name", "population_density")
    return stations_by_label(spark, root).join(dim, "area_name").select(
        "area_name", "station_id", "latitude", "longitude", "population_density")


# ---- the layer job ---------------------------------------------------------

def stage_tagged(tagged: DataFrame, path: str) -> DataFrame:
    """Write rule-tagged rows once, partitioned by `outcome`, and read them back.

    Both Silver outputs then read their own partition of this table, so each
    raw source is scanned once, and a lost executor re-reads stored rows
    instead of recomputing from the raw files.
    """
    if "outcome" not in tagged.columns:
        outcome = F.when(F.size(Q.REASONS) == 0, F.lit("passed")).otherwise(F.lit("rejected"))
        tagged = tagged.withColumn("outcome", outcome)
    tagged.write.partitionBy("outcome").parquet(path)
    return tagged.sparkSession.read.schema(tagged.schema).parquet(path)


def write_silver(samples: DataFrame, observations: DataFrame, tiles: DataFrame, meta: DataFrame, out: str) -> None:
    """Write the Silver layer under `out` from staged rows (see `stage_tagged`).

    Tables: samples, observations, samples_rejected, observations_rejected, station_dimension, which is built from the
    written facts. Further columns of the staged rows, such as their file, stay on the rejected rows.
    """
    spark = samples.sparkSession
    for name, staged, valid, columns in (("samples", samples, Q.valid_samples, SAMPLE_COLUMNS),
                                         ("observations", observations, Q.valid_observations, [*OBSERVATION_COLUMNS, "result_clean"])):
        storage.write_table(staged.where(F.col("outcome") == "rejected").drop("outcome"), f"{out}/{name}_rejected")
        storage.write_table(valid(staged.where(F.col("outcome") == "passed").select(*columns, Q.REASONS)), f"{out}/{name}")
    matched = S.match_stations(S.stations_by_label(spark.read.parquet(f"{out}/observations")), spark.read.parquet(f"{out}/samples"))
    storage.write_table(dimension_from(matched, tiles, meta), f"{out}/station_dimension")


def silver_validation_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate both raw sources, write the Silver layer and report its counts.

    Each raw source is scanned once into a table of rule-tagged rows, from which the valid and the rejected rows are
    written under `out` (default: a new run folder in the shared folder; see `write_silver`). Returns one
    row of counts read back from what was written.
    """
    out = out or run_dir(spark, "silver")
    with scratch_folder(spark, "tagged") as folder:
        samples = stage_tagged(samples_tagged(spark, root), f"{folder}/samples")
        observations = stage_tagged(observations_tagged(spark, root), f"{folder}/observations")
        write_silver(samples, observations, table(spark, root, "raster_tiles"), table(spark, root, "raster_meta"), out)
        counts = {"samples_raw": samples.count(), "observations_raw": observations.count()}
    return run_counts(spark, out, counts)


def run_counts(spark: SparkSession, out: str, raw_counts: dict[str, int]) -> DataFrame:
    """One row of layer counts read back from the written Silver tables."""
    def n(name):
        return spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("v")).withColumn("t", F.lit(name))

    parts = n("samples")
    for name in ("samples_rejected", "observations", "observations_rejected", "station_dimension"):
        parts = parts.unionByName(n(name))

    def pick(name):
        return F.max(F.when(F.col("t") == name, F.col("v"))).cast("bigint")

    s_raw, o_raw = F.lit(raw_counts["samples_raw"]).cast("bigint"), F.lit(raw_counts["observations_raw"]).cast("bigint")
    return parts.agg(
        s_raw.alias("samples_raw"),
        pick("samples").alias("samples_valid"),
        pick("samples_rejected").alias("samples_rejected"),
        (s_raw - pick("samples") - pick("samples_rejected")).alias("samples_duplicates"),
        o_raw.alias("observations_raw"),
        pick("observations").alias("observations_valid"),
        pick("observations_rejected").alias("observations_rejected"),
        (o_raw - pick("observations") - pick("observations_rejected")).alias("observations_duplicates"),
        pick("station_dimension").alias("stations"),
    )



def observations_silver_merge(spark: SparkSession, root: str, out: str | None = None,
                              buckets: int = 64) -> DataFrame:
    """Merge observations of newly landed files into the Silver table by id.

    Rows whose source file has a ledger entry form the existing table, built
    in full; the remaining rows are the new batch. New rows are validated,
    failures quarantined with reasons, and the passing rows upserted by id,
    rewriting only the hash buckets that hold their ids. The kept row of an
    id is the first by the Silver order, so the result equals validating all
    rows at once, whatever the split.
    """
    out = out or run_dir(spark, "silver-merge")
    raw = raw_observations(spark, root)
    landed = table(spark, root, "ingest_ledger").select(F.col("file_key").alias("source_file")).distinct()
    old = raw.join(landed, "source_file", "left_semi")
    new = raw.join(landed, "source_file", "left_anti")
    count = raw.count()
    # The upsert itself keeps the first row of an id.
    upsert(Q.passing(Q.tagged_observations(old)), f"{out}/silver", ["id"],
           Q.observation_order(), f"{out}/staging-initial", buckets, count)
    tagged = Q.tagged_observations(new).persist(StorageLevel.MEMORY_AND_DISK)
    storage.write_table(Q.failing(tagged), f"{out}/quarantine")
    upsert(Q.passing(tagged), f"{out}/silver", ["id"], Q.observation_order(),
           f"{out}/staging-merge", buckets, tagged.count())
    tagged.unpersist()
    return spark.read.parquet(f"{out}/silver").select(*OBSERVATION_COLUMNS, "result_clean")
