"""Row-level operators: membership, pattern and range filters, projections, order, samples.

Each returns a lazy DataFrame built from built-in expressions, so filters on
stored columns reach the Parquet scan and everything stays in generated code.
Tests on derived values (casts, patterns) stay above the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.functions import md5_fraction, to_double


def filter_membership(df: DataFrame, col: str, values: list, negate: bool = False) -> DataFrame:
    """Rows whose `col` is (or, with `negate`, is not) one of `values`; exact and case-sensitive.

    A NULL value is in neither set: a NULL test is not TRUE.
    """
    test = F.col(col).isin(*values)
    return df.where(~test if negate else test)


def filter_pattern(df: DataFrame, col: str, regex: str | None = None, prefix: str | None = None,
                   min_len: int | None = None) -> DataFrame:
    """Rows whose text matches a regular expression, starts with a prefix and is long enough."""
    c = F.col(col)
    test = F.lit(True)
    if regex is not None:
        test = test & c.rlike(regex)
    if prefix is not None:
        test = test & c.startswith(prefix)
    if min_len is not None:
        test = test & (F.length(c) >= min_len)
    return df.where(test)


def in_range(value: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Not NULL and within inclusive bounds (a missing bound is open)."""
    test = value.isNotNull()
    if lo is not None:
        test = test & (value >= lo)
    if hi is not None:
        test = test & (value <= hi)
    return test


def filter_range(df: DataFrame, col: str, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Rows whose value, read as a number from text if needed, lies within inclusive bounds."""
    is_text = df.schema[col].dataType.simpleString() == "string"
    value = to_double(col) if is_text else F.col(col).cast("double")
    return df.where(in_range(value, lo, hi))


def filter_conditional_range(df: DataFrame, key: str, col: str,
                             bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Bounds that depend on a key value; rows of unlisted keys pass.

    For each listed key k the row must satisfy NOT (key = k AND value outside
    the bounds), kept in that form so a NULL outcome rejects the row.
    """
    v = F.col(col)
    test = F.lit(True)
    for k, (lo, hi) in bounds.items():
        outside = F.lit(False)
        if lo is not None:
            outside = outside | (v < lo)
        if hi is not None:
            outside = outside | (v > hi)
        test = test & ~((F.col(key) == k) & outside)
    return df.where(test)


def filter_bbox(df: DataFrame, lat: str, lon: str, box: tuple[float, float, float, float]) -> DataFrame:
    """Rows inside an inclusive box (min_lat, max_lat, min_lon, max_lon)."""
    min_lat, max_lat, min_lon, max_lon = box
    return df.where(F.col(lat).between(min_lat, max_lat) & F.col(lon).between(min_lon, max_lon))


# Numbers of 64 bits in which `maybe_among` notes values: 64 million bits.
NOTED_WORDS = 1 << 20


def maybe_among(df: DataFrame, known: DataFrame, col: str, negate: bool = False) -> DataFrame:
    """Rows whose `col` may be in the column `col` of `known`; with `negate`, the others, which surely aren't.

    Every value that is there is found, and few others as long as `known` has less than some 10 million values. Each sets one bit
    of a table that every task gets and whose size is bounded, so no row of `df` is shuffled, as an exact join of two large tables
    would do. That join can then follow on the few rows found.
    """
    value = F.xxhash64(col)
    word = F.pmod(value, F.lit(NOTED_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftrightunsigned(value, 20), F.lit(64)).cast("int"))
    noted = known.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    found = (word == F.col("_word")) & (bit.bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(noted), found, "left_anti" if negate else "left_semi")


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select, rename and order columns in one projection: {new name: source column}."""
    return df.select(*[F.col(src).alias(new) for new, src in mapping.items()])


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct combinations of `cols` (NULL is a value)."""
    return df.select(*cols).distinct()


def sort_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows in a stated order; give NULL placement in each Column."""
    return df.orderBy(*order)


def limit_rows(df: DataFrame, n: int, order: list[Column] | None = None) -> DataFrame:
    """The first n rows of a stated order (a top-n sort, not a full one)."""
    return (df.orderBy(*order) if order else df).limit(n)


def sample_rows(df: DataFrame, fraction: float, key: str | None = None, seed: int | None = None) -> DataFrame:
    """A fraction of the rows.

    With `key`, a row is kept when the MD5 fraction of its key is below
    `fraction`, so the sample depends only on the key and can be reproduced by
    any engine; otherwise a Bernoulli sample with an optional seed.
    """
    if key is not None:
        return df.where(md5_fraction(key) < fraction)
    return df.sample(fraction=fraction, seed=seed)
