"""Quality rules: texts that differ from their language and source are rejected.

Each text becomes a vector of transformed statistics. For every language and source, the
minimum covariance determinant describes the ordinary texts: centre and covariance are taken
from the 75 % of texts nearest to the last estimate, again and again, as long as the
determinant falls. Junk texts therefore can't widen the estimate that should reveal them.
A text far from its group's centre, by Mahalanobis distance, is rejected.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.text_statistics import with_statistics
from hydrolake.session import stage

KEPT_SHARE = 0.75
#: Makes the covariance of the nearest 75 % of normal five-dimensional points that of all points.
CONSISTENCY = 1.4


#: Transformed statistics, and for each the standard deviation that any group has at least.
VECTOR = {
    "_symbols": ("log1p(10 * n_symbols / greatest(n_words, 1))", 0.2),
    "_marks": ("log1p(10 * n_marks / greatest(n_words, 1))", 0.2),
    "_capitals": ("ln(0.02 + n_upper / greatest(word_chars, 1))", 0.2),
    "_word_length": ("ln(greatest(word_chars, 1) / greatest(n_words, 1))", 0.06),
    "_repeats": ("log1p(10 * n_repeat_words / greatest(n_words, 1))", 0.3),
}
NAMES = list(VECTOR)
PAIRS = list(combinations_with_replacement(range(len(NAMES)), 2))


def with_groups(docs: DataFrame, least: int) -> DataFrame:
    """Adds `_group`: language and source, or the language alone, or nothing, if `least` rows share it."""
    keys = {"_both": F.to_json(F.struct("lang", "source")), "_lang": F.to_json(F.struct("lang"))}
    docs = docs.withColumns(keys)
    sizes = docs.groupBy("_both", "_lang").count()
    for_lang = sizes.where(F.col("count") < least).groupBy("_lang").agg(F.sum("count").alias("_rest"))
    groups = sizes.join(for_lang, "_lang", "left").select("_both", F.when(F.col("count") >= least, F.col("_both"))
                                                          .when(F.col("_rest") >= least, F.col("_lang"))
                                                          .otherwise("").alias("_group"))
    # Staged, its size is known, and Spark needn't shuffle the texts to join so small a table.
    groups = stage(groups, "quality-groups")
    return docs.join(groups, "_both").drop("_both", "_lang")


def with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds `distance`, the squared Mahalanobis distance from the group's estimate, by forward substitution."""
    rows = rows.join(estimates, "_group")
    for i, name in enumerate(NAMES):
        rest = sum((F.col(f"_l{i}{j}") * F.col(f"_y{j}") for j in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"_y{i}", (F.col(name) - F.col(f"_m{i}") - rest) / F.col(f"_l{i}{i}"))
    rows = rows.withColumn("distance", sum(F.col(f"_y{i}") * F.col(f"_y{i}") for i in range(len(NAMES))))
    return rows.drop(*[f"_y{i}" for i in range(len(NAMES))], *[c for c in estimates.columns if c != "_group"])


def factorised(moments: DataFrame) -> DataFrame:
    """Centres `_m`, and the Cholesky factor `_l` of the covariances `_c`, with its log determinant."""
    for i, j in ((i, j) for j in range(len(NAMES)) for i in range(j, len(NAMES))):
        value = F.col(f"_c{j}{i}") - sum((F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}") for k in range(j)), F.lit(0.0))
        # Rounding may take a diagonal value below the least variance, which is part of every diagonal.
        value = F.sqrt(F.greatest(value, F.lit(VECTOR[NAMES[i]][1] ** 2))) if i == j else value / F.col(f"_l{j}{j}")
        moments = moments.withColumn(f"_l{i}{j}", value)
    size = sum(2 * F.log(f"_l{i}{i}") for i in range(len(NAMES)))
    return moments.withColumn("_size", size).drop(*[f"_c{i}{j}" for i, j in PAIRS])


def estimate(near: DataFrame) -> DataFrame:
    """Centre and covariance of each group of `near`, the rows that count."""
    return factorised(near.groupBy("_group").agg(
        *[F.avg(name).alias(f"_m{i}") for i, name in enumerate(NAMES)],
        *[(CONSISTENCY * F.covar_pop(NAMES[i], NAMES[j]) + (VECTOR[NAMES[i]][1] ** 2 if i == j else 0)).alias(f"_c{i}{j}")
          for i, j in PAIRS]))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates of each group, started from the medians."""
    medians = rows.groupBy("_group").agg(*[F.percentile_approx(name, 0.5).alias(f"_m{i}") for i, name in enumerate(NAMES)])
    current = factorised(medians.withColumns({
        f"_c{i}{j}": F.lit(VECTOR[NAMES[i]][1] ** 2 if i == j else 0.0) for i, j in PAIRS}))
    last = None
    while True:
        far = with_distance(rows, current)
        limits = far.groupBy("_group").agg(F.percentile_approx("distance", KEPT_SHARE, 1000).alias("_limit"))
        found = stage(estimate(far.join(limits, "_group").where("distance <= _limit")), "quality-estimates")
        if last is not None:
            before = last.select("_group", F.col("_size").alias("_before"))
            if found.join(before, "_group").where("_size < _before - 0.01").isEmpty():
                return last.drop("_size")
        current, last = found.drop("_size"), found


def judge(docs: DataFrame, cutoff: float = 45.0, least: int = 50, keep_text: bool = False) -> DataFrame:
    """The rows of `docs` (text, lang, source and any others) with statistics, `base_failed`, `distance` and `kept`.

    `base_failed`: fewer than 20 words, or over 30 % of the words in repeated 8-word windows. Other rows
    are kept if their squared distance is at most `cutoff`. The estimates leave out rows that failed, so
    a group with none but such rows has no distance. Sources with fewer than `least` rows are judged with
    their language's other small sources, and then with all. A null text has no words and fails; null
    languages and sources form groups of their own. `text` is dropped unless `keep_text`.
    """
    docs = with_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    docs = stage(docs if keep_text else docs.drop("text"), "quality-statistics")
    vector = {name: F.expr(value).cast("double") for name, (value, _) in VECTOR.items()}
    rows = docs.drop(*NAMES, "distance", "kept").withColumns(vector)
    grouped = with_groups(rows.where(~F.col("base_failed")), least)
    measures = stage(grouped.select("_group", *NAMES), "quality-vectors")
    judged = with_distance(grouped, robust_estimates(measures)).drop("_group")
    failed = rows.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return (judged.unionByName(failed).drop(*NAMES)
                  .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff)))
