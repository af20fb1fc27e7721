"""Analyses built on the layers: water quality index, trends, cross-checks, stations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.functions import row_key, strict_dmy_date, strict_moment, to_double, to_float, year_from_text
from hydrolake.operators import raster as R
from hydrolake.operators import stations as S
from hydrolake.operators import wqi
from hydrolake.operators.model import fit_and_predict
from hydrolake.operators.quality import first_per_key
from hydrolake.operators.rows import sample_rows
from hydrolake.plans import gold, silver
from hydrolake.schemas import (
    AMMONIA_CODE, NITRATE_CODE, OBSERVATION_COLUMNS, PH_CODE, SAMPLE_COLUMNS, SAMPLE_MEASURES,
    TEMPERATURE_CODE,
)
from pyspark.sql import Window
from hydrolake.session import stage
from hydrolake.sources.tables import raw_observations, raw_samples, table


# ---- index -----------------------------------------------------------------

def station_results(spark: SparkSession, root: str) -> DataFrame:
    """Numeric results of valid observations with station and year, as Gold observations hold them."""
    return silver.observations_valid(spark, root).select(
        F.col("sampling_point_notation").alias("station_id"), year_from_text("phenomenon_time", 1).alias("year"),
        "determinand_notation", "result_clean").where(F.col("year").isNotNull() & F.col("result_clean").isNotNull())


def ccme_score(spark: SparkSession, root: str) -> DataFrame:
    """CCME index per station and year from Gold observations and guideline limits."""
    tests = station_results(spark, root).withColumnRenamed("result_clean", "value")
    return wqi.ccme_score(tests, table(spark, root, "guideline_limits"), ["station_id", "year"])


def ccme_class_check(spark: SparkSession, root: str) -> DataFrame:
    """Stated class of each Silver sample against the class its index value implies."""
    v = to_double("ccme_values", nan_text=True)
    d = silver.samples_valid(spark, root).select(
        F.col("ccme_wqi").alias("stated_class"), wqi.ccme_class(v).alias("derived_class"))
    return d.groupBy("stated_class", "derived_class").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "agrees", F.when(F.col("derived_class").isNotNull(),
                         F.coalesce(F.col("stated_class") == F.col("derived_class"), F.lit(False))))


def density_band_quality(spark: SparkSession, root: str) -> DataFrame:
    """Share of each quality class among Gold samples, by population density band."""
    d = F.col("population_density")
    band = (F.when(d < 100, "lt100").when(d < 500, "100_500").when(d < 1500, "500_1500")
             .when(d >= 1500, "ge1500"))
    counts = (gold.gold_samples(spark, root).select(band.alias("band"), "ccme_wqi")
              .groupBy("band", "ccme_wqi").agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy("band"))
    return counts.select("band", "ccme_wqi", "rows", (F.col("rows") / total).alias("share"))


def nitrate_vs_density(spark: SparkSession, root: str) -> DataFrame:
    """Nitrate summary per (population density, quality class) of Gold samples."""
    n = F.when(~F.isnan("nitrate_mg_l"), F.col("nitrate_mg_l").cast("double"))
    return gold.gold_samples(spark, root).groupBy("population_density", "ccme_wqi").agg(
        F.count(F.lit(1)).alias("rows"), F.count(n).alias("n"), F.avg(n).alias("mean_nitrate"),
        F.min(n).alias("min_nitrate"), F.max(n).alias("max_nitrate"))


def station_determinand_trend(spark: SparkSession, root: str, min_years: int = 3) -> DataFrame:
    """Least-squares yearly slope of each determinand's mean at each station."""
    go = station_results(spark, root).where(F.col("station_id").isNotNull() & ~F.isnan("result_clean"))
    yearly = go.groupBy("station_id", "determinand_notation", "year").agg(
        F.avg(F.col("result_clean").cast("double")).alias("m"))
    return (yearly.groupBy("station_id", "determinand_notation").agg(
                F.count(F.lit(1)).alias("n_years"), F.min("year").alias("first_year"),
                F.max("year").alias("last_year"),
                F.regr_slope("m", F.col("year").cast("double")).alias("slope"))
            .where(F.col("n_years") >= min_years))


def station_change_points(spark: SparkSession, root: str, least_years: int = 3, spreads: float = 3.0) -> DataFrame:
    """Years in which a station's mean of a determinand leaves the spread of its earlier years.

    A year counts once its series has `least_years` earlier years, and is reported if its mean lies more than
    `spreads` sample standard deviations from theirs. Differences of a billionth of the mean are rounding.
    """
    series = ["station_id", "determinand_notation"]
    finite = ~F.isnan("result_clean") & (F.abs("result_clean") < float("inf"))
    yearly = (station_results(spark, root).dropna(subset=series).where(finite & F.col("year").between(2000, 2026))
              .groupBy(*series, "year").agg(F.avg(F.col("result_clean").cast("double")).alias("mean_result")))
    past = Window.partitionBy(*series).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    rounding = 1e-9 * F.abs("earlier_mean")
    return (yearly.withColumns({"earlier_years": F.count(F.lit(1)).over(past),
                                "earlier_mean": F.avg("mean_result").over(past),
                                "earlier_sd": F.stddev_samp("mean_result").over(past)})
                  .where(F.col("earlier_years") >= least_years)
                  .withColumn("earlier_sd", F.when(F.col("earlier_sd") < rounding, 0.0).otherwise(F.col("earlier_sd")))
                  .where(F.abs(F.col("mean_result") - F.col("earlier_mean")) > spreads * F.col("earlier_sd") + rounding))


def site_station_candidates(spark: SparkSession, root: str, most_edits: int = 2) -> DataFrame:
    """For sample sites that equal no station label, the station labels within a few edits, nearest only."""
    labels = stage(silver.stations_by_label(spark, root).select("area_name"), "station-labels")
    sites = silver.samples_valid(spark, root).where("area is not null").groupBy("area").agg(
        F.count(F.lit(1)).alias("samples"))
    sites = sites.join(labels, F.col("area") == F.col("area_name"), "left_anti")
    return S.nearest_labels(sites, "area", labels, "area_name", most_edits).select(
        "area", "area_name", "edits", "samples")


def sample_observation_check(spark: SparkSession, root: str, sample_column: str,
                             code: str, value_name: str) -> DataFrame:
    """A sample measure against the same determinand observed at the same-named site and day.

    Samples: valid samples with a real dd-MM-yyyy date and the measure read as
    float. Observations: valid observations of `code` with a numeric result and
    a real sampling time, first reduced to count and mean per (label, day).
    One row per distinct matched (site, day, sample value).
    """
    s = (silver.samples_valid(spark, root)
         .select(F.col("area").alias("area_name"), strict_dmy_date("sample_date").alias("day"),
                 to_float(sample_column).alias(value_name))
         .where(F.col("day").isNotNull()).distinct())
    o = (silver.observations_valid(spark, root)
         .where((F.col("determinand_notation") == code) & F.col("result_clean").isNotNull())
         .select(F.col("sampling_point_pref_label").alias("area_name"),
                 F.to_date(strict_moment("phenomenon_time")).alias("day"), "result_clean")
         .where(F.col("day").isNotNull())
         .groupBy("area_name", "day").agg(F.count(F.lit(1)).alias("obs_count"),
                                          F.avg(F.col("result_clean").cast("double")).alias("obs_mean")))
    return s.join(o, ["area_name", "day"]).select(
        "area_name", "day", value_name, "obs_count", "obs_mean",
        F.abs(F.col(value_name).cast("double") - F.col("obs_mean")).alias("abs_diff"))


def sample_observation_temperature_check(spark: SparkSession, root: str) -> DataFrame:
    """Sample temperature against water temperatures observed at the same site and day."""
    return sample_observation_check(spark, root, "temperature_cel", TEMPERATURE_CODE, "sample_temperature")


def sample_observation_nitrate_check(spark: SparkSession, root: str) -> DataFrame:
    """Sample nitrate against nitrate (as N) observed at the same site and day."""
    return sample_observation_check(spark, root, "nitrate_mg_l", NITRATE_CODE, "sample_nitrate")


# Determinand codes pivoted into columns of the wide daily table.
WIDE_CODES = {PH_CODE: "ph", TEMPERATURE_CODE: "temperature", AMMONIA_CODE: "ammonia",
              NITRATE_CODE: "nitrate"}


def observations_wide(spark: SparkSession, root: str) -> DataFrame:
    """Valid observations pivoted to one row per station and day, mean per measure."""
    o = (silver.observations_valid(spark, root)
         .where(F.col("determinand_notation").isin(*WIDE_CODES) & F.col("result_clean").isNotNull())
         .select(F.col("sampling_point_notation").alias("station_id"),
                 F.to_date(strict_moment("phenomenon_time")).alias("day"),
                 "determinand_notation", F.col("result_clean").cast("double").alias("v"))
         .where(F.col("day").isNotNull()))
    p = o.groupBy("station_id", "day").pivot("determinand_notation", list(WIDE_CODES)).agg(F.avg("v"))
    return p.select("station_id", "day", *[F.col(code).alias(name) for code, name in WIDE_CODES.items()])


# ---- samples of rows -------------------------------------------------------

def keyed_row_sample(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    """Repeatable sample of valid observations chosen by a hash of the id."""
    return (sample_rows(silver.observations_valid(spark, root), fraction, key="id")
            .select("id", "sampling_point_notation", "determinand_notation", "result_clean"))


def silver_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first n Silver observations by id, with a rank from 1."""
    top = silver.observations_valid(spark, root).orderBy("id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("id")).cast("bigint").alias("rank"),
                      *OBSERVATION_COLUMNS, "result_clean")


def samples_with_lineage(spark: SparkSession, root: str, run_id: str = "run-000001",
                         processed_at: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Raw samples tagged with source file, processing time and run id."""
    return raw_samples(spark, root).select(
        *SAMPLE_COLUMNS, "source_file",
        # Built from text: a naive time never passes through a time zone.
        F.lit(processed_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz").alias("processed_at"),
        F.lit(run_id).alias("pipeline_run_id"))


# ---- stations --------------------------------------------------------------

def station_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Codes with several labels and labels with several codes."""
    return S.label_conflicts(silver.observations_valid(spark, root))


def station_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Codes linked through shared labels grouped into one site identity."""
    return S.identity_groups(silver.observations_valid(spark, root))


def station_coordinate_drift(spark: SparkSession, root: str) -> DataFrame:
    """Codes reported at several positions, with the largest distance between them."""
    return S.coordinate_drift(raw_observations(spark, root))


# ---- rasters ---------------------------------------------------------------

def raster_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every valid cell of every raster."""
    return R.raster_cells(table(spark, root, "raster_tiles"), table(spark, root, "raster_meta"))


def raster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Reference system, size, bands, cell size, bounds and cell counts per raster."""
    return R.raster_profile(table(spark, root, "raster_tiles"), table(spark, root, "raster_meta"))


def wqi_class_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn the quality class from the measures; predict it for held-out samples.

    Rows are Silver samples keyed by the MD5 of their 14 raw strings; keys
    starting with 0, 1 or 2 are held out for testing, the rest train.
    """
    features = [c for c in SAMPLE_MEASURES if c != "ccme_values"]
    rows = silver.samples_valid(spark, root).select(
        row_key(*SAMPLE_COLUMNS).alias("row_key"), "ccme_wqi",
        *[to_float(c).alias(c) for c in features])
    held_out = F.substring("row_key", 1, 1).isin("0", "1", "2")
    return fit_and_predict(rows.where(~held_out), rows.where(held_out), features, "ccme_wqi", "row_key")


def station_ccme_trend(spark: SparkSession, root: str, min_years: int = 3) -> DataFrame:
    """Yearly trend of each station's CCME index: least-squares slope in points per year.

    Built on the per station-year index; stations with fewer than `min_years`
    scored years are left out. A positive slope means improving water quality.
    """
    s = ccme_score(spark, root).where(F.col("station_id").isNotNull())
    return (s.groupBy("station_id").agg(
                F.count(F.lit(1)).alias("n_years"), F.min("year").alias("first_year"),
                F.max("year").alias("last_year"), F.avg("score").alias("mean_score"),
                F.regr_slope("score", F.col("year").cast("double")).alias("slope"))
            .where(F.col("n_years") >= min_years))


def determinand_exceedance_share(spark: SparkSession, root: str) -> DataFrame:
    """Guideline compliance per determinand and region of the valid observations.

    A test is a valid observation with a numeric result whose determinand has a
    guideline row; it exceeds when above the upper or below the lower bound (a
    NULL bound tests nothing). Columns: determinand_notation, region, tests,
    above, below, share (failed tests / tests).
    """
    limits = table(spark, root, "guideline_limits").select("determinand_notation", "lower", "upper")
    v = F.col("result_clean").cast("double")
    above, below = wqi.beyond_limits(v)
    tests = (silver.observations_valid(spark, root).where(F.col("result_clean").isNotNull())
             .join(F.broadcast(limits), "determinand_notation"))  # one row per determinand
    return (tests.groupBy("determinand_notation", F.col("sampling_point_region").alias("region"))
                 .agg(F.count(F.lit(1)).alias("tests"), F.count_if(above).alias("above"),
                      F.count_if(below).alias("below"))
                 .withColumn("share", (F.col("above") + F.col("below")) / F.col("tests")))


def station_month_profile(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal compliance: per station, calendar month and guideline determinand.

    Valid observations with a numeric result and a real sampling time are
    tested against the determinand's guideline (a NULL bound tests nothing).
    Columns: station_id, month (1-12), determinand_notation, tests, mean,
    exceed_share (tests outside the guideline / tests).
    """
    limits = table(spark, root, "guideline_limits").select("determinand_notation", "lower", "upper")
    v = F.col("result_clean").cast("double")
    above, below = wqi.beyond_limits(v)
    outside = above | below
    obs = (silver.observations_valid(spark, root)
           .where(F.col("result_clean").isNotNull())
           .select(F.col("sampling_point_notation").alias("station_id"), "determinand_notation",
                   F.month(strict_moment("phenomenon_time")).alias("month"), "result_clean")
           .where(F.col("month").isNotNull())
           .join(F.broadcast(limits), "determinand_notation"))  # one row per determinand
    return (obs.groupBy("station_id", "month", "determinand_notation")
               .agg(F.count(F.lit(1)).alias("tests"), F.avg(v).alias("mean"),
                    (F.count_if(outside) / F.count(F.lit(1))).alias("exceed_share")))


def station_exceedance_runs(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive sampled days outside the guideline, per station and determinand.

    A sampled day counts as exceeding when any test that day is outside the
    guideline. Runs follow the order of sampled days (days without samples do
    not break a run). The run key is the gaps-and-islands difference of two
    row numbers over the station's days, so each window holds one station's
    days for one determinand. Columns: station_id, determinand_notation,
    sampled_days, exceeding_days, longest_run, run_start, run_end (the first
    longest run).
    """
    limits = table(spark, root, "guideline_limits").select("determinand_notation", "lower", "upper")
    v = F.col("result_clean").cast("double")
    above, below = wqi.beyond_limits(v)
    outside = above | below
    days = (silver.observations_valid(spark, root)
            .where(F.col("result_clean").isNotNull() & F.col("sampling_point_notation").isNotNull())
            .select(F.col("sampling_point_notation").alias("station_id"), "determinand_notation",
                    F.to_date(strict_moment("phenomenon_time")).alias("day"), "result_clean")
            .where(F.col("day").isNotNull())
            .join(F.broadcast(limits), "determinand_notation")  # one row per determinand
            .groupBy("station_id", "determinand_notation", "day")
            .agg(F.max(outside).alias("exceeded")))
    key = ["station_id", "determinand_notation"]
    by_day = Window.partitionBy(*key).orderBy("day")
    by_flag = Window.partitionBy(*key, "exceeded").orderBy("day")
    flagged = days.withColumn("island", F.row_number().over(by_day) - F.row_number().over(by_flag))
    runs = (flagged.where("exceeded").groupBy(*key, "island")
                   .agg(F.count(F.lit(1)).alias("length"), F.min("day").alias("run_start"),
                        F.max("day").alias("run_end")))
    longest = first_per_key(runs, key, [F.col("length").desc(), F.col("run_start").asc()])
    totals = days.groupBy(*key).agg(F.count(F.lit(1)).alias("sampled_days"),
                                    F.count_if("exceeded").alias("exceeding_days"))
    return totals.join(longest, key, "left").select(
        *key, "sampled_days", "exceeding_days",
        F.coalesce(F.col("length"), F.lit(0)).cast("bigint").alias("longest_run"), "run_start", "run_end")
