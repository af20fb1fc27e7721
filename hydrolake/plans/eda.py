"""Layer profiles as one long report per layer.

Each report stacks the layer's profiles into rows of
(section, item, metric, value): section names the profile, item the column,
pair, group or check, metric the statistic. Every part is a Spark aggregate
over all rows; the stack is a union, so the parts run as independent jobs of
one query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.operators import profile as P
from hydrolake.plans import gold, reports, silver
from hydrolake.schemas import OBSERVATION_COLUMNS, SAMPLE_COLUMNS, SAMPLE_MEASURES
from hydrolake.session import stage
from hydrolake.sources.tables import raw_observations, raw_samples

REPORT_COLUMNS = ["section", "item", "metric", "value"]


def stack(df: DataFrame, section: str, item: Column, metrics: list[str]) -> DataFrame:
    """Rows of `df` as (section, item, metric, value double), one per metric."""
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                        for m in metrics])
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                     F.explode(entries).alias("e")).select("section", "item", "e.metric", "e.value")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def shared(df: DataFrame) -> DataFrame:
    """Materialise an input that many report parts read, as a table in the shared folder.

    Each part reads the stored columns it needs instead of recomputing the layer, and a lost executor
    does not force a recomputation from the raw tables.
    """
    return stage(df, "report-input")


def _overview(df: DataFrame, name: str) -> DataFrame:
    return stack(P.table_overview(df), "overview", F.lit(name), ["rows", "columns"])


def _describe(df: DataFrame, cols: list[str], section: str = "statistics") -> DataFrame:
    d = P.describe_numeric(df, cols, exact=False)
    return stack(d, section, F.col("column_name"), ["n", "mean", "stddev", "min", "max", "p25", "p50", "p75"])


def bronze_samples_eda(spark: SparkSession, root: str) -> DataFrame:
    """Raw samples: overview, missing values, statistics, skewness, outliers,
    correlations, yearly counts and the consistency audit."""
    raw = raw_samples(spark, root)
    typed = shared(silver.samples_typed(spark, root))
    cols = SAMPLE_MEASURES
    parts = [
        _overview(raw, "water_samples"),
        stack(P.missing_profile(raw.select(*SAMPLE_COLUMNS)), "missing", F.col("column_name"), ["missing"]),
        stack(P.duplicate_count(raw, SAMPLE_COLUMNS), "duplicates", F.lit("water_samples"),
              ["rows", "distinct_rows", "duplicates"]),
        _describe(typed, cols),
        stack(P.skewness_profile(typed, cols), "skewness", F.col("column_name"), ["n", "skewness"]),
        stack(P.iqr_outliers(typed, cols, exact=False), "iqr_outliers", F.col("column_name"),
              ["q1", "q3", "lower", "upper", "outliers"]),
        stack(P.zscore_outliers(typed, cols), "zscore_outliers", F.col("column_name"),
              ["mean", "stddev", "outliers"]),
        stack(P.correlation_matrix(typed, cols), "correlation",
              F.concat_ws(" ~ ", "col_a", "col_b"), ["n", "r"]),
        stack(reports.yearly_counts(spark, root).where(F.col("layer") == "bronze"), "yearly_counts",
              F.col("year"), ["rows"]),
        stack(reports.consistency_audit(spark, root), "consistency_audit", F.col("column_name"),
              ["violations"]),
    ]
    return _union(parts)


def bronze_observations_eda(spark: SparkSession, root: str) -> DataFrame:
    """Raw observations: overview, nulls, censoring, determinand statistics, top
    pairs, monthly counts, stations and the range audit."""
    raw = raw_observations(spark, root)
    top_units = reports.top_determinand_units(spark, root)
    top_purpose = reports.top_purpose_material(spark, root)
    parts = [
        _overview(raw, "water_observations"),
        stack(P.null_profile(raw), "nulls", F.col("column_name"), ["nulls"]),
        stack(reports.censored_profile(spark, root), "censoring", F.lit("result"),
              ["rows", "censored", "share"]),
        stack(reports.determinand_stats(spark, root), "determinand_stats",
              F.col("determinand_notation"), ["n", "mean", "min", "max", "stddev"]),
        stack(top_units, "top_determinand_units",
              F.concat_ws(" | ", "determinand_label", "unit"), ["rank", "rows"]),
        stack(top_purpose, "top_purpose_material",
              F.concat_ws(" | ", "sampling_purpose", "material_type"), ["rank", "rows"]),
        stack(reports.monthly_counts(spark, root), "monthly_counts", F.col("year_month"), ["rows"]),
        stack(raw.agg(F.approx_count_distinct("sampling_point_notation", 0.01).alias("stations")),
              "stations", F.lit("sampling_point_notation"), ["stations"]),
        stack(reports.bronze_observation_checks(spark, root), "range_audit", F.col("check"), ["rows"]),
    ]
    return _union(parts)


def silver_eda(spark: SparkSession, root: str) -> DataFrame:
    """Silver layer: nulls, duplicates, class counts, statistics, pH histogram,
    yearly counts and range checks."""
    sv = shared(silver.samples_valid(spark, root))
    ov = shared(silver.observations_valid(spark, root))
    typed = silver.typed_samples(sv)
    parts = [
        stack(P.null_profile(sv), "nulls_samples", F.col("column_name"), ["nulls"]),
        stack(P.null_profile(ov), "nulls_observations", F.col("column_name"), ["nulls"]),
        stack(P.duplicate_count(sv, SAMPLE_COLUMNS), "duplicates", F.lit("samples_valid"),
              ["rows", "distinct_rows", "duplicates"]),
        stack(P.duplicate_count(ov, OBSERVATION_COLUMNS, ov.count()), "duplicates", F.lit("observations_valid"),
              ["rows", "distinct_rows", "duplicates"]),
        stack(P.value_counts(sv, ["ccme_wqi"]), "class_counts", F.col("ccme_wqi"), ["rows"]),
        stack(reports.top_waterbody_types(spark, root), "top_waterbody_types",
              F.col("waterbody_type"), ["rank", "rows"]),
        _describe(typed, SAMPLE_MEASURES),
        stack(reports.ph_histogram(spark, root), "ph_histogram", F.col("bin"),
              ["bin_lo", "bin_hi", "rows"]),
        stack(reports.yearly_counts(spark, root).where(F.col("layer") == "silver"), "yearly_counts",
              F.col("year"), ["rows"]),
        stack(reports.domain_audit(spark, root).where(F.col("layer") == "silver"), "range_checks",
              F.col("check"), ["rows"]),
    ]
    return _union(parts)


def gold_eda(spark: SparkSession, root: str) -> DataFrame:
    """Gold samples: nulls, duplicates, class mix, statistics, box plots, nitrate
    against density, years and future dates."""
    g = shared(gold.gold_samples(spark, root))
    numeric = SAMPLE_MEASURES + ["population_density"]
    parts = [
        stack(P.null_profile(g), "nulls", F.col("column_name"), ["nulls"]),
        stack(P.duplicate_count(g, g.columns), "duplicates", F.lit("gold_samples"),
              ["rows", "distinct_rows", "duplicates"]),
        stack(P.value_counts(g, ["ccme_wqi"]), "class_mix", F.col("ccme_wqi"), ["rows"]),
        _describe(g, numeric),
        stack(P.box_stats(g, ["temperature_cel", "ph_ph_units", "population_density"]), "box_stats",
              F.col("column_name"), ["q1", "median", "q3", "whisker_low", "whisker_high", "beyond"]),
        stack(g.groupBy("ccme_wqi").agg(F.count(F.lit(1)).alias("rows"),
                                         F.corr(F.col("population_density").cast("double"),
                                                F.col("nitrate_mg_l").cast("double")).alias("r")),
              "nitrate_vs_density", F.col("ccme_wqi"), ["rows", "r"]),
        stack(g.groupBy("year").agg(F.count(F.lit(1)).alias("rows")), "yearly_counts",
              F.col("year"), ["rows"]),
        stack(g.agg(F.count_if(F.col("year") > 2026).alias("rows")), "future_dates",
              F.lit("year > 2026"), ["rows"]),
    ]
    return _union(parts)
