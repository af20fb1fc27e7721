"""Profiles and audits of the raw, Silver and Gold tables.

Every report is a Spark aggregation over all rows (no driver-side sampling);
many statistics share one scan through wide aggregates that are unpivoted
afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.functions import (
    DMY_PATTERN, result_clean, strict_dmy_date, strict_moment, to_double, to_float,
    unsigned_value, year_from_text, year_month,
)
from hydrolake.operators import profile as P
from hydrolake.operators import stations as S
from hydrolake.plans import gold, silver
from hydrolake.schemas import (
    OBSERVATION_COLUMNS, SAMPLE_COLUMNS, SAMPLE_MEASURES, TEMPERATURE_CODE, WQI_CLASSES,
)
from hydrolake.session import stage
from hydrolake.sources.tables import raw_observations, raw_samples, table


def _tagged(df: DataFrame, **cols) -> DataFrame:
    return df.select(*[F.lit(v).alias(k) for k, v in cols.items()], *df.columns)


# ---- overviews -------------------------------------------------------------

def table_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows, column count, names and types of each raw table."""
    parts = [_tagged(P.table_overview(table(spark, root, t)), table_name=t)
             for t in ("water_samples", "water_observations")]
    return parts[0].unionByName(parts[1])


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies per raw table (lineage left out) and per Silver table."""
    samples, observations = raw_samples(spark, root), raw_observations(spark, root)
    # Silver observations are already dealt by id, so their copies are counted where they lie.
    frames = {
        "water_samples": (samples, SAMPLE_COLUMNS, samples.count()),
        "water_observations": (observations, OBSERVATION_COLUMNS, observations.count()),
        "samples_valid": (silver.samples_valid(spark, root), SAMPLE_COLUMNS, None),
        "observations_valid": (silver.observations_valid(spark, root),
                               OBSERVATION_COLUMNS + ["result_clean"], None),
    }
    out = None
    for name, (df, cols, rows) in frames.items():
        part = _tagged(P.duplicate_count(df, cols, rows), table_name=name)
        out = part if out is None else out.unionByName(part)
    return out


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in every column of the raw and Silver tables."""
    frames = {
        "water_samples": raw_samples(spark, root),
        "water_observations": raw_observations(spark, root),
        "samples_valid": silver.samples_valid(spark, root),
        "observations_valid": silver.observations_valid(spark, root),
    }
    out = None
    for name, df in frames.items():
        part = _tagged(P.null_profile(df), table_name=name)
        out = part if out is None else out.unionByName(part)
    return out


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing-looking values per column of raw samples and typed samples."""
    raw = raw_samples(spark, root).select(*SAMPLE_COLUMNS)
    return _tagged(P.missing_profile(raw), table_name="water_samples").unionByName(
        _tagged(P.missing_profile(silver.samples_typed(spark, root)), table_name="samples_typed"))


def inferred_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Types a type-inferring scan would assign, and leading-zero codes it would damage."""
    parts = [_tagged(P.inferred_types(table(spark, root, t)), table_name=t)
             for t in ("water_samples", "water_observations")]
    return parts[0].unionByName(parts[1])


# ---- sample measures -------------------------------------------------------

def describe_numeric_exact(spark: SparkSession, root: str) -> DataFrame:
    """n, mean, stddev, min, max and exact quartiles of each sample measure."""
    return P.describe_numeric(silver.samples_typed(spark, root), SAMPLE_MEASURES, exact=True)


def describe_numeric_approx(spark: SparkSession, root: str) -> DataFrame:
    """As the exact form, with quartiles from a quantile sketch."""
    return P.describe_numeric(silver.samples_typed(spark, root), SAMPLE_MEASURES, exact=False)


def iqr_outliers_exact(spark: SparkSession, root: str) -> DataFrame:
    """Interquartile fences (exact quartiles) and outlier counts per measure."""
    return P.iqr_outliers(silver.samples_typed(spark, root), SAMPLE_MEASURES, exact=True)


def iqr_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Interquartile fences from sketch quartiles and outlier counts per measure."""
    return P.iqr_outliers(silver.samples_typed(spark, root), SAMPLE_MEASURES, exact=False)


def zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Values beyond three standard deviations per measure."""
    return P.zscore_outliers(silver.samples_typed(spark, root), SAMPLE_MEASURES)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of measures over all rows."""
    return P.correlation_matrix(silver.samples_typed(spark, root), SAMPLE_MEASURES)


def skewness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Bias-adjusted sample skewness of each measure over all rows."""
    return P.skewness_profile(silver.samples_typed(spark, root), SAMPLE_MEASURES)


def _silver_ph(spark: SparkSession, root: str) -> DataFrame:
    return silver.samples_valid(spark, root).select(to_float("ph_ph_units").alias("ph"))


def ph_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fifty equal-width bins of Silver sample pH."""
    return P.histogram(_silver_ph(spark, root), "ph", bins=50)


def ph_density_curve(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of Silver sample pH on 200 points."""
    return P.density_curve(_silver_ph(spark, root), "ph", points=200)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures for Gold sample temperature, pH and density."""
    return P.box_stats(gold.gold_samples(spark, root),
                       ["temperature_cel", "ph_ph_units", "population_density"])


def value_counts_waterbody(spark: SparkSession, root: str) -> DataFrame:
    """Raw samples per waterbody type, NULL a value of its own."""
    return P.value_counts(raw_samples(spark, root), ["waterbody_type"])


def top_determinand_units(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent (determinand label, unit) pairs of raw observations."""
    t = P.top_k(raw_observations(spark, root), ["determinand_pref_label", "unit"], 10)
    return t.select("rank", F.col("determinand_pref_label").alias("determinand_label"), "unit", "rows")


def top_purpose_material(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent (purpose, material) pairs of raw observations."""
    t = P.top_k(raw_observations(spark, root), ["sampling_purpose", "sample_material_type"], 10)
    return t.select("rank", "sampling_purpose",
                    F.col("sample_material_type").alias("material_type"), "rows")


def top_waterbody_types(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent waterbody types of Silver samples."""
    return P.top_k(silver.samples_valid(spark, root), ["waterbody_type"], 10).select(
        "rank", "waterbody_type", "rows")


# ---- time ------------------------------------------------------------------

def calendar_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sample date text parsed strictly: date, year and year-month."""
    d = strict_dmy_date("sample_date")
    return (raw_samples(spark, root).select("sample_date").distinct()
            .select("sample_date", d.alias("date_value"), F.year(d).alias("year"),
                    year_month(d).alias("year_month")))


def yearly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Samples per year in the raw (NULL dropped), Silver (2000-2026) and Gold layers."""
    year = year_from_text("sample_date", 7).alias("year")
    bronze = raw_samples(spark, root).select(year).where(F.col("year").isNotNull())
    silv = silver.samples_valid(spark, root).select(year).where(F.col("year").between(2000, 2026))
    gld = gold.gold_samples(spark, root).select("year")

    def count(df, layer):
        return df.groupBy("year").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), "year", "rows")

    return count(bronze, "bronze").unionByName(count(silv, "silver")).unionByName(count(gld, "gold"))


def monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw observations per month of a strictly parsed sampling time."""
    m = year_month(strict_moment("phenomenon_time"))
    return (raw_observations(spark, root).select(m.alias("year_month"))
            .where(F.col("year_month").isNotNull())
            .groupBy("year_month").agg(F.count(F.lit(1)).alias("rows")))


def future_dates(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Rows dated after `as_of` (raw samples, raw observations) and Gold rows after 2026."""
    day = F.lit(as_of)
    s = raw_samples(spark, root).agg(F.count_if(strict_dmy_date("sample_date") > day).alias("rows"))
    o = raw_observations(spark, root).agg(
        F.count_if(F.to_date(strict_moment("phenomenon_time")) > day).alias("rows"))
    g = gold.gold_samples(spark, root).agg(F.count_if(F.col("year") > as_of.year).alias("rows"))
    return (_tagged(s, table_name="water_samples")
            .unionByName(_tagged(o, table_name="water_observations"))
            .unionByName(_tagged(g, table_name="gold_samples"))
            .select("table_name", F.col("rows").cast("bigint")))


def late_observations(spark: SparkSession, root: str) -> DataFrame:
    """Per station file named for a period, rows sampled before or after that period."""
    pattern = r"_([0-9]{4})-([0-9]{4})(_chunk[0-9]{3})?\.csv$"
    src = F.col("source_file")
    year = F.substring("phenomenon_time", 1, 4)
    o = (raw_observations(spark, root)
         .where(src.rlike(pattern) & year.rlike("^[0-9]{4}$"))
         .select("source_file", year.cast("int").alias("year"),
                 F.regexp_extract(src, pattern, 1).cast("int").alias("first"),
                 F.regexp_extract(src, pattern, 2).cast("int").alias("last")))
    return o.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("year") < F.col("first")).alias("late"),
        F.count_if(F.col("year") > F.col("last")).alias("ahead"))


# ---- observation results ---------------------------------------------------

def censored_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of raw results whose very first character is `<` or `>`."""
    r = F.col("result")
    return raw_observations(spark, root).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(r.startswith("<") | r.startswith(">")).alias("censored"),
    ).select("rows", "censored",
             F.when(F.col("rows") > 0, F.col("censored") / F.col("rows")).alias("share"))


def observation_censoring(spark: SparkSession, root: str) -> DataFrame:
    """Per determinand: results below a limit, above a range, non-numeric and missing."""
    r = F.col("result")
    t = F.btrim(r, F.lit(" \t\n\r\f\u000b"))
    return raw_observations(spark, root).groupBy("determinand_notation").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t.startswith("<")).alias("below"),
        F.count_if(t.startswith(">")).alias("above"),
        F.count_if(r.isNotNull() & result_clean(r).isNull()).alias("not_numeric"),
        F.count_if(r.isNull()).alias("missing"))


# Determinands profiled by determinand_stats: pH, water temperature,
# ammoniacal nitrogen and nitrate.
PROFILED_DETERMINANDS = ["0061", "0076", "0111", "0117"]


def determinand_stats(spark: SparkSession, root: str,
                      keep: tuple[str, ...] = tuple(PROFILED_DETERMINANDS)) -> DataFrame:
    """Count, mean, range and spread of results for chosen determinands."""
    v = unsigned_value("result")
    return (raw_observations(spark, root).where(F.col("determinand_notation").isin(*keep))
            .select("determinand_notation", v.alias("v"))
            .groupBy("determinand_notation").agg(
                F.count("v").alias("n"), F.avg("v").alias("mean"), F.min("v").alias("min"),
                F.max("v").alias("max"), F.stddev_samp("v").alias("stddev")))


def approx_distinct_stations(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and approximate distinct station codes per region."""
    return raw_observations(spark, root).groupBy(F.col("sampling_point_region").alias("region")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("sampling_point_notation", 0.01).alias("stations"))


# ---- audits ----------------------------------------------------------------

def consistency_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violations of thirteen plausibility checks on raw samples; NULLs never count."""
    def num(c):
        return to_double(c)

    def outside(c, lo, hi):
        v = num(c)
        return (v < lo) | (v > hi)

    checks = {
        "country": F.col("country") != "England",
        "area": F.length("area") < 2,
        "sample_date": ~F.col("sample_date").rlike(DMY_PATTERN),
        "ammonia_mg_l": outside("ammonia_mg_l", 0, 5000),
        "biochemical_oxygen_demand_mg_l": outside("biochemical_oxygen_demand_mg_l", 0, 5000),
        "dissolved_oxygen_mg_l": outside("dissolved_oxygen_mg_l", 0, 200),
        "orthophosphate_mg_l": num("orthophosphate_mg_l") < 0,
        "ph_ph_units": outside("ph_ph_units", 0, 14),
        "temperature_cel": outside("temperature_cel", -10, 60),
        "nitrogen_mg_l": num("nitrogen_mg_l") < 0,
        "nitrate_mg_l": num("nitrate_mg_l") < 0,
        "ccme_values": outside("ccme_values", 0, 100),
        "ccme_wqi": ~F.col("ccme_wqi").isin(*WQI_CLASSES),
    }
    return P.unpivot_counts(raw_samples(spark, root),
                             {k: F.count_if(v) for k, v in checks.items()}, "violations")


def _counts(df: DataFrame, layer: str, checks: dict[str, Column]) -> DataFrame:
    c = P.unpivot_counts(df, {k: F.count_if(v) for k, v in checks.items()}, "rows")
    return c.select(F.lit(layer).alias("layer"), F.col("column_name").alias("check"), "rows")


def bronze_observation_checks(spark: SparkSession, root: str) -> DataFrame:
    """Raw observations with a temperature or pH out of range, by label."""
    v = unsigned_value("result")
    label = F.col("determinand_pref_label")
    return _counts(raw_observations(spark, root), "bronze_observations", {
        "temperature_out": (label == "Temperature of Water") & ((v < -10) | (v > 50)),
        "ph_out": (label == "pH") & ((v < 0) | (v > 14))})


def domain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per layer and check: out-of-range pH, oxygen and temperature, densities, Poor class.

    Several checks read the valid rows, so these are found once and staged: samples, and of the observations the checked columns.
    """
    raw_s = raw_samples(spark, root)
    ph = to_double("ph_ph_units")
    bronze_s = _counts(raw_s, "bronze_samples", {
        "ph_out": (ph < 0) | (ph > 14), "do_negative": to_double("dissolved_oxygen_mg_l") < 0})
    samples = stage(silver.samples_valid(spark, root), "audited-samples")
    observations = stage(silver.observations_valid(spark, root).select(
        "determinand_notation", "result_clean", "sampling_point_notation", "sampling_point_pref_label", "sampling_point_latitude",
        "sampling_point_longitude"), "audited-observations")
    matched = stage(S.match_stations(S.stations_by_label(observations), samples), "audited-stations")
    rasters = table(spark, root, "raster_tiles"), table(spark, root, "raster_meta")
    s1 = _counts(samples, "silver", {"sample_ph_out": (ph < 0) | (ph > 14)})
    rc = F.col("result_clean")
    s2 = _counts(observations, "silver", {
        "obs_temperature_out": (F.col("determinand_notation") == TEMPERATURE_CODE)
        & ((rc < -10) | (rc > 50))})
    s3 = _counts(silver.dimension_from(matched, *rasters), "silver", {"density_non_negative": F.col("population_density") >= 0})
    t = F.col("temperature_cel")
    g = _counts(gold.gold_samples_from(samples, silver.dimension_from(matched, *rasters, gold.GOLD_RADIUS_KM)), "gold", {
        "temperature_out": (t < -10) | (t > 60), "poor": F.col("ccme_wqi") == "Poor"})
    out = bronze_s
    for part in (bronze_observation_checks(spark, root), s1, s2, s3, g):
        out = out.unionByName(part)
    return out
