"""Column profiles computed on Spark over all rows.

Per-column statistics unpivot the measures to (column_name, value) and
aggregate by column, so one scan and one tiny shuffle serve any number of
columns. Exact quantiles come from per-value counts and a distributed running sum over the
sorted distinct values (range partitions plus per-partition offsets), so no
task holds a whole column. Approximate
quantiles use mergeable sketches and need no value shuffle at all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.operators.quality import spread
from hydrolake.session import ensure_checkpoint_dir


def long_values(df: DataFrame, cols: list[str], drop_nan: bool = True) -> DataFrame:
    """(column_name, value double) for the non-NULL (and non-NaN) values of `cols`."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(c).cast("double").alias("value")) for c in cols])
    long = df.select(F.explode(entries).alias("e")).select("e.column_name", "e.value")
    keep = F.col("value").isNotNull()
    if drop_nan:
        keep = keep & ~F.isnan("value")
    return long.where(keep)


def column_order(cols: list[str]) -> Column:
    """Position of `column_name` in `cols`, for a stable report order."""
    return F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))


def value_counts_by_column(long: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct values per column with counts `c`, running count `cum` and column total `n`.

    The running count is a distributed prefix sum: value counts are range-
    partitioned on (column, value), each range partition takes a local running
    sum, and a small table of per-partition totals supplies each partition's
    offset. No task ever holds all distinct values of a column.
    """
    spark = long.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vc = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    # The partition ids feed two branches (local sums and offsets); a reliable
    # checkpoint fixes them once, so both see the same ranges.
    ensure_checkpoint_dir(spark)
    ranged = (vc.repartitionByRange(parts, "column_name", "value")
                .withColumn("pid", F.spark_partition_id())
                .checkpoint(eager=True))
    local = ranged.withColumn(
        "local_cum", F.sum("c").over(Window.partitionBy("pid", "column_name").orderBy("value")
                                     .rowsBetween(Window.unboundedPreceding, 0)))
    totals = ranged.groupBy("column_name", "pid").agg(F.sum("c").alias("t"))
    before = Window.partitionBy("column_name").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("column_name", "pid",
                            F.coalesce(F.sum("t").over(before), F.lit(0)).alias("offset"),
                            F.sum("t").over(Window.partitionBy("column_name")).alias("n"))
    # At most one offset row per range partition and column.
    return (local.join(F.broadcast(offsets), ["column_name", "pid"])
                 .select("column_name", "value", "c", (F.col("offset") + F.col("local_cum")).alias("cum"), "n"))


def disc_quantile(q: float) -> Column:
    """Smallest value v with at least a fraction q of the values <= v (over value counts)."""
    return F.min(F.when(F.col("cum") >= F.lit(q) * F.col("n"), F.col("value")))


def rank_value(rank: Column) -> Column:
    """Value at a 0-based rank of the sorted values (over value counts)."""
    return F.min(F.when(F.col("cum") > rank, F.col("value")))


def linear_quantile(q: float) -> Column:
    """Quantile interpolated between order statistics at position (n - 1) * q."""
    pos = (F.col("n") - 1) * F.lit(q)
    lo, hi = rank_value(F.floor(pos)), rank_value(F.ceil(pos))
    frac = F.max(pos - F.floor(pos))
    return lo + frac * (hi - lo)


def exact_quartiles(long: DataFrame, method: str = "disc",
                    qs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Per column: exact quantiles `q0`, `q1`, ... and `n`."""
    vc = value_counts_by_column(long)
    agg = disc_quantile if method == "disc" else linear_quantile
    return vc.groupBy("column_name").agg(
        F.max("n").alias("n"), *[agg(q).alias(f"q{i}") for i, q in enumerate(qs)])


def approx_quartiles(long: DataFrame, accuracy: int = 10_000,
                     qs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Per column: approximate quantiles (data values) with rank error <= n / accuracy."""
    p = F.percentile_approx("value", list(qs), accuracy)
    return long.groupBy("column_name").agg(p.alias("qs")).select(
        "column_name", *[F.col("qs")[i].alias(f"q{i}") for i in range(len(qs))])


def _clean(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def _per_column(df: DataFrame, cols: list[str], stats: dict) -> DataFrame:
    """One wide aggregate over all columns, returned as one row per column."""
    aggs = [fn(_clean(c)).alias(f"{name}__{i}") for i, c in enumerate(cols)
            for name, fn in stats.items()]
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 *[F.col(f"{name}__{i}").alias(name) for name in stats])
        for i, c in enumerate(cols)])
    return wide.select(F.explode(entries).alias("e")).select("e.*")


def moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column (every column, even without values): n, mean, stddev, min, max."""
    return _per_column(df, cols, {
        "n": F.count, "mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max,
    })


def describe_numeric(df: DataFrame, cols: list[str], exact: bool = True) -> DataFrame:
    """Count, mean, stddev, min, max and quartiles per column; NULL and NaN ignored.

    Exact quartiles are data values (the smallest v with at least q of the
    values <= v); approximate ones come from a quantile sketch with rank error
    at most n / 1000. A column without values has n = 0 and NULL statistics.
    """
    long = long_values(df, cols)
    q = exact_quartiles(long) if exact else approx_quartiles(long, accuracy=1000)
    stats = moments(df, cols).join(q.select("column_name", "q0", "q1", "q2"), "column_name", "left")
    return stats.select(
        "column_name", F.col("n").cast("bigint").alias("n"), "mean",
        F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"), "min", "max",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"))


def iqr_outliers(df: DataFrame, cols: list[str], k: float = 1.5, exact: bool = True) -> DataFrame:
    """Interquartile fences per column and the count of values strictly outside.

    Quartiles as in `describe_numeric`; fences are q1 - k*iqr and q3 + k*iqr.
    The fences (one row per column) are broadcast back to the values for a
    second, conditional count. Columns without values get no row.
    """
    long = long_values(df, cols)
    q = (exact_quartiles(long, qs=(0.25, 0.75)) if exact
         else approx_quartiles(long, accuracy=1000, qs=(0.25, 0.75)))
    fences = q.select(
        "column_name", F.col("q0").alias("q1"), F.col("q1").alias("q3")).withColumns({
            "lower": F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1")),
            "upper": F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")),
        })
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    # One fence row per profiled column.
    counts = (long.join(F.broadcast(fences), "column_name")
                  .groupBy("column_name").agg(F.count_if(outside).alias("outliers")))
    return fences.join(counts, "column_name").select(
        "column_name", "q1", "q3", "lower", "upper", F.col("outliers").cast("bigint"))


def zscore_outliers(df: DataFrame, cols: list[str], z: float = 3.0) -> DataFrame:
    """Values strictly beyond mean +- z * sample stddev, per column with stddev defined."""
    long = long_values(df, cols)
    m = moments(df, cols).where(F.col("stddev").isNotNull()).select("column_name", "mean", "stddev")
    lo = F.col("mean") - F.lit(z) * F.col("stddev")
    hi = F.col("mean") + F.lit(z) * F.col("stddev")
    outside = (F.col("value") < lo) | (F.col("value") > hi)
    # One row per profiled column.
    counts = (long.join(F.broadcast(m), "column_name")
                  .groupBy("column_name").agg(F.count_if(outside).alias("outliers")))
    return m.join(counts, "column_name", "left").select(
        "column_name", "mean", "stddev", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r per unordered column pair over rows where both values are present.

    Each row is exploded into one (pair, x, y) entry per column pair and the
    built-in co-moment aggregates (numerically stable, mergeable) run grouped
    by pair, so one scan serves every pair and the generated code stays small
    however many columns there are. r is NULL when fewer than two rows remain
    or either column is constant over them, and is clamped to [-1, 1].
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    entries = F.array(*[F.struct(F.lit(i).alias("pair"), _clean(a).alias("x"), _clean(b).alias("y"))
                        for i, (a, b) in enumerate(pairs)])
    long = df.select(F.explode(entries).alias("e")).select("e.pair", "e.x", "e.y")
    stats = long.groupBy("pair").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    raw = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
                 F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    # least/greatest skip NULLs, so clamp only a defined coefficient.
    r = F.when(raw.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    names = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b")) for a, b in pairs])
    # Every pair gets a row, also for an empty table: the pair numbers come from
    # a global aggregate, which always yields one row.
    every = df.agg(F.count(F.lit(1)).alias("_rows")).select(
        F.explode(F.sequence(F.lit(0), F.lit(len(pairs) - 1))).alias("pair"))
    return every.join(stats, "pair", "left").select(
        names[F.col("pair")]["col_a"].alias("col_a"), names[F.col("pair")]["col_b"].alias("col_b"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), r.alias("r"))


def skewness_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Bias-adjusted sample skewness g1 * sqrt(n(n-1)) / (n-2); NULL for n < 3 or m2 = 0."""
    m = _per_column(df, cols, {"n": F.count, "g1": F.skewness, "m2": F.var_pop})
    n = F.col("n").cast("double")
    adj = F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)
    return m.select("column_name", F.col("n").cast("bigint").alias("n"),
                    F.when((F.col("n") >= 3) & (F.col("m2") > 0), adj).alias("skewness"))


def histogram(values: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bin counts between the minimum and maximum, empty bins included.

    bin = floor((x - lo) / (hi - lo) * bins) + 1, the maximum in the last bin,
    every value in bin 1 when lo = hi. Bin rows come from exploding the bin
    numbers of the one-row range summary, then the per-bin counts join them.
    """
    x = values.select(F.col(col).cast("double").alias("x")).where(
        F.col("x").isNotNull() & ~F.isnan("x"))
    rng = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"))
    lo, hi = rng.select("lo").scalar(), rng.select("hi").scalar()
    raw_bin = F.floor((F.col("x") - lo) / (hi - lo) * F.lit(bins)) + 1
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counts = x.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    grid = (rng.where(F.col("n") > 0)
               .select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
               .select(F.col("bin").cast("int").alias("bin"),
                       (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
                       (F.col("lo") + F.col("bin") * w).alias("bin_hi")))
    return grid.join(counts, "bin", "left").select(
        "bin", "bin_lo", "bin_hi", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def density_curve(values: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min - 3h to max + 3h.

    h = s * n^(-1/5) (Scott). Each distinct value contributes count *
    exp(-(g - x)^2 / (2h^2)) at every grid point; the work is distinct values
    times grid points. No rows when n < 2 or s = 0.
    """
    x = values.select(F.col(col).cast("double").alias("x")).where(
        F.col("x").isNotNull() & ~F.isnan("x"))
    stats = x.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
                  F.min("x").alias("lo"), F.max("x").alias("hi"))
    n = stats.select("n").scalar()
    h = stats.select(F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).scalar()
    start = stats.select(F.col("lo") - 3 * F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).scalar()
    stop = stats.select(F.col("hi") + 3 * F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).scalar()
    vc = x.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    step = (stop - start) / F.lit(points - 1)
    g = start + (F.col("point") - 1) * step
    contrib = (vc.where((n >= 2) & (h > 0))
                 .select("x", "c", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
                 .select("point", g.alias("g"),
                         (F.col("c") * F.exp(-F.pow(g - F.col("x"), 2) / (2 * h * h))).alias("k")))
    norm = n * h * F.lit(math.sqrt(2 * math.pi))
    return (contrib.groupBy("point", "g").agg(F.sum("k").alias("k"))
                   .select(F.col("point").cast("int"), F.col("g").alias("x"),
                           (F.col("k") / norm).alias("density")))


def box_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Interpolated quartiles, whiskers at the last values within 1.5 IQR, count beyond."""
    long = long_values(df, cols)
    vc = value_counts_by_column(long)
    q = vc.groupBy("column_name").agg(linear_quantile(0.25).alias("q1"),
                                      linear_quantile(0.5).alias("median"),
                                      linear_quantile(0.75).alias("q3"))
    lo_f = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi_f = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    wh = (vc.join(F.broadcast(q), "column_name").groupBy("column_name", "q1", "median", "q3")
            .agg(F.min(F.when(F.col("value") >= lo_f, F.col("value"))).alias("whisker_low"),
                 F.max(F.when(F.col("value") <= hi_f, F.col("value"))).alias("whisker_high")))
    beyond = (vc.join(F.broadcast(wh.select("column_name", "whisker_low", "whisker_high")), "column_name")
                .groupBy("column_name")
                .agg(F.sum(F.when((F.col("value") < F.col("whisker_low"))
                                  | (F.col("value") > F.col("whisker_high")), F.col("c"))
                           .otherwise(0)).alias("beyond")))
    return wh.join(beyond, "column_name").select(
        "column_name", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("beyond").cast("bigint"))


def unpivot_counts(df: DataFrame, exprs: dict[str, Column], value_name: str) -> DataFrame:
    """One aggregate row of per-column counts, unpivoted to (column_name, count)."""
    wide = df.agg(*[e.alias(f"c{i}") for i, e in enumerate(exprs.values())])
    entries = F.array(*[F.struct(F.lit(name).alias("column_name"),
                                 F.col(f"c{i}").cast("bigint").alias(value_name))
                        for i, name in enumerate(exprs)])
    return wide.select(F.explode(entries).alias("e")).select("e.*")


def null_profile(df: DataFrame) -> DataFrame:
    """NULLs per column (every column gets a row, zero included)."""
    return unpivot_counts(df, {c: F.count_if(F.col(c).isNull()) for c in df.columns}, "nulls")


# White space trimmed before testing for blank text: space, tab, line breaks.
_BLANK_CHARS = " \t\n\r\f\u000b"


def is_missing(df: DataFrame, c: str) -> Column:
    """Missing-looking value: NULL; for text also blank after trimming or `null` in any
    case (untrimmed); for floating columns also NaN. `NA` and `n/a` are not missing."""
    dtype = df.schema[c].dataType.simpleString()
    col = F.col(c)
    if dtype in ("float", "double"):
        return col.isNull() | F.isnan(col)
    if dtype == "string":
        return col.isNull() | (F.btrim(col, F.lit(_BLANK_CHARS)) == "") | (F.lower(col) == "null")
    return col.isNull()


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing-looking values per column."""
    return unpivot_counts(df, {c: F.count_if(is_missing(df, c)) for c in df.columns}, "missing")


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per distinct combination of `cols`; NULL is a value of its own."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))


def top_k(df: DataFrame, cols: list[str], k: int = 10) -> DataFrame:
    """The k most frequent combinations: rows descending, then values ascending, NULLs
    last; `rank` from 1. Uses a top-k sort, not a full one."""
    order = [F.col("rows").desc()] + [F.col(c).asc_nulls_last() for c in cols]
    top = value_counts(df, cols).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def duplicate_count(df: DataFrame, cols: list[str], rows: int | None = None) -> DataFrame:
    """rows, distinct_rows and duplicates over `cols` (NULLs compare equal).

    Give the number of `rows` of a large table with few copies, so that no task groups too many of them.
    """
    if rows is not None:
        df = spread(df.select(*cols), cols, rows)
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    return groups.agg(F.sum("c").cast("bigint").alias("rows"),
                      F.count(F.lit(1)).cast("bigint").alias("distinct_rows")).select(
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "distinct_rows",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicates"))


def table_overview(df: DataFrame) -> DataFrame:
    """rows, column count, stored column names and simple type names."""
    names = [f.name for f in df.schema.fields]
    types = [f.dataType.simpleString() for f in df.schema.fields]
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        "rows", F.lit(len(names)).cast("int").alias("columns"),
        F.array(*[F.lit(n) for n in names]).alias("column_names"),
        F.array(*[F.lit(t) for t in types]).alias("column_types"))


def inferred_types(df: DataFrame) -> DataFrame:
    """The type a type-inferring scan would give each text column.

    Over non-NULL, non-empty values: 'bigint' if all are an optional '-' and
    digits that fit 64 bits, else 'double' if all are decimal numbers, else
    'string' (also for a column without such values). leading_zero_values
    counts all-digit values longer than one character that start with '0'.
    """
    exprs = {}
    for c in df.columns:
        v = F.col(c).cast("string")
        present = v.isNotNull() & (v != "")
        is_long = v.rlike(r"^-?[0-9]+$") & v.try_cast("bigint").isNotNull()
        is_dbl = v.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
        exprs[c] = F.struct(
            F.count_if(present).alias("present"),
            F.count_if(present & ~is_long).alias("not_long"),
            F.count_if(present & ~is_dbl).alias("not_double"),
            F.count_if(v.rlike(r"^0[0-9]+$")).alias("lz"))
    wide = df.agg(*[e.alias(f"c{i}") for i, e in enumerate(exprs.values())])
    entries = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"c{i}").alias("s"))
                        for i, name in enumerate(exprs)])
    t = wide.select(F.explode(entries).alias("e")).select("e.column_name", "e.s.*")
    kind = (F.when(F.col("present") == 0, "string")
             .when(F.col("not_long") == 0, "bigint")
             .when(F.col("not_double") == 0, "double").otherwise("string"))
    return t.select("column_name", kind.alias("inferred_type"),
                    F.col("lz").cast("bigint").alias("leading_zero_values"))
