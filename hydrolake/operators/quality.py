"""Declarative row rules, quarantine with reasons, and deduplication.

A rule is a name and a boolean Column. A row passes a rule only when the
Column is TRUE: under SQL three-valued logic a NULL outcome fails, so no row
can fall between the valid and the rejected side. All rules of a table are
evaluated in one projection that adds `reject_reasons`, the names of the
failed rules in rule order; the split is then a filter on its size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.functions import DMY_PATTERN, is_decimal, result_clean, to_float
from hydrolake.schemas import (
    OBSERVATION_COLUMNS, PH_CODE, SAMPLE_COLUMNS, TEMPERATURE_CODE, WQI_CLASSES,
)

REASONS = "reject_reasons"

# Rows with all their columns that one task sorts or groups: some 400 MB of observations.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class Rule:
    name: str
    passes: Column


# Waterbody types that mark debris of a shifted row (leading space kept).
DENIED_WATERBODY_TYPES = [" THROCKMORTON", " FE"]


def sample_rules() -> list[Rule]:
    """The four rules of the Silver samples table; pH is deliberately not tested."""
    t = to_float("temperature_cel")
    return [
        Rule("waterbody_type", ~F.col("waterbody_type").isin(*DENIED_WATERBODY_TYPES)),
        Rule("date", F.col("sample_date").rlike(DMY_PATTERN)),
        Rule("temperature", t.isNotNull() & ~F.isnan(t) & t.between(-10, 60)),
        Rule("ccme_wqi", F.col("ccme_wqi").isin(*WQI_CLASSES)),
    ]


def observation_rules() -> list[Rule]:
    """The four rules of the Silver observations table; needs `result_clean`."""
    code, value = F.col("determinand_notation"), F.col("result_clean")
    return [
        Rule("id_http", F.col("id").startswith("http")),
        Rule("coordinates", is_decimal("sampling_point_latitude")
             & is_decimal("sampling_point_longitude")),
        Rule("ph_range", ~((code == PH_CODE) & ((value < 0) | (value > 14)))),
        Rule("temperature_range", ~((code == TEMPERATURE_CODE) & ((value < -10) | (value > 50)))),
    ]


def tag_reasons(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add `reject_reasons`: names of the rules that are not TRUE, in rule order."""
    failed = [F.when(~F.coalesce(r.passes, F.lit(False)), F.lit(r.name)) for r in rules]
    return df.withColumn(REASONS, F.array_compact(F.array(*failed)))


def passing(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.size(REASONS) == 0).drop(REASONS)


def failing(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.size(REASONS) > 0)


def spread(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """`df`, of about `rows` rows, dealt by `keys` to so many tasks that what each sorts or groups stays bounded.

    For keys that mostly have one row. Sorting or grouping those before the shuffle would drop next to nothing and hold
    all rows of an input split in memory. Small tables are left to adaptive execution, which merges partitions by their
    packed size; larger ones aren't, since packed rows say little about the memory they need.
    """
    needed = -(-rows // ROWS_PER_TASK)
    return df.repartition(max(needed, df.sparkSession.sparkContext.defaultParallelism), *keys) if needed > 1 else df.repartition(*keys)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop exact copies, comparing the raw text of every column."""
    return df.distinct()


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first under `order`.

    Filtering on `row_number() == 1` lets Spark insert a partial group limit
    before the shuffle, so a key with many rows is cut down on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1).drop("_rank"))


def with_result_clean(observations: DataFrame) -> DataFrame:
    """Raw observation columns plus `result_clean` (source_file dropped)."""
    return observations.select(*OBSERVATION_COLUMNS, result_clean("result").alias("result_clean"))


def tagged_samples(raw: DataFrame) -> DataFrame:
    """Raw samples (14 text columns) with their `reject_reasons`."""
    return tag_reasons(raw.select(*SAMPLE_COLUMNS), sample_rules())


def tagged_observations(raw: DataFrame) -> DataFrame:
    """Raw observations with `result_clean` and their `reject_reasons`."""
    return tag_reasons(with_result_clean(raw), observation_rules())


def valid_samples(tagged: DataFrame) -> DataFrame:
    """Passing samples, one per distinct combination of the 14 raw strings."""
    return dedup_rows(passing(tagged))


def observation_order() -> list[Column]:
    """Order that picks the kept row of a repeated observation id."""
    return [F.col(c).asc_nulls_last() for c in OBSERVATION_COLUMNS[1:]]


def valid_observations(tagged: DataFrame) -> DataFrame:
    """Passing observations, one per id: the first by the remaining columns, NULLs last."""
    # Counting needs no column of the stored rows.
    return first_per_key(spread(passing(tagged), ["id"], tagged.count()), ["id"], observation_order())
