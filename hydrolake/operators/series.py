"""Statistics of result series that plain averages get wrong: censored results, seasons, readings at other times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def censored_statistics(results: DataFrame, keys: list[str], value: str, censored: str) -> DataFrame:
    """Mean and quartiles per key where a `censored` value is only known to be smaller than the number given.

    The survival estimator for left-censored data: the share F(x) of results up to x is the product, over uncensored
    values above x, of the chance to lie below each. What weight is left below the smallest uncensored value lies at the
    smallest number. A quartile within that rest is NULL. Groups without an uncensored value have no row. Results are
    counted by value first, so that a busy group moves one row per distinct value.
    """
    values = results.groupBy(*keys, F.col(value).alias("v")).agg(
        F.count_if(~F.col(censored)).alias("d"), F.count_if(F.col(censored)).alias("c"))
    up = Window.partitionBy(*keys).orderBy("v")
    values = values.withColumn("r", F.sum(F.col("d") + F.col("c")).over(up.rowsBetween(Window.unboundedPreceding, 0)))
    # Every later value has smaller ones below it, so its factor is positive.
    later = F.sum(F.when(F.col("d") > 0, F.log1p(-F.col("d") / F.col("r")))).over(up.rowsBetween(1, Window.unboundedFollowing))
    # The smallest value may have nothing below it; then no factor but its own is zero, and that isn't in the sum.
    values = values.withColumn("share", F.exp(F.coalesce(later, F.lit(0.0)))).withColumn("below", F.col("share") * (1 - F.col("d") / F.col("r")))
    known = F.col("d") > 0

    def quartile(p: float) -> Column:
        reached = F.min(F.when(known & (F.col("share") >= p - 1e-9), F.col("v")))
        return F.when(F.col("rest") < p - 1e-9, reached)

    smallest = F.min_by(F.when(known, F.col("below")), F.when(known, F.col("v")))
    found = values.withColumn("rest", smallest.over(Window.partitionBy(*keys))).groupBy(*keys, "rest").agg(
        F.sum(F.col("d") + F.col("c")).alias("n"), F.sum("c").alias("censored"),
        (F.sum(F.when(known, F.col("v").cast("double") * (F.col("share") - F.col("below"))))
         + F.col("rest") * F.min("v").cast("double")).alias("mean"),
        *[quartile(p).alias(f"p{round(p * 100)}") for p in (0.25, 0.5, 0.75)])
    return found.where("rest is not null").drop("rest")


def middle(ordered: Column) -> Column:
    """Median of a sorted array."""
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def seasonal_trend(results: DataFrame, keys: list[str], year: str, month: str, value: str) -> DataFrame:
    """Rank test for a lasting rise or fall per key, in which only equal calendar months of different years are compared.

    Each year and month counts with its median. Columns: `pairs` of years, `s` (rises minus falls), `z` (s by its spread without a
    trend, ties considered) and `slope`, the median change per year. Keys without a pair have no row.
    """
    medians = results.groupBy(*keys, month, year).agg(F.median(F.col(value).cast("double")).alias("x"))
    months = medians.groupBy(*keys, month).agg(F.collect_list(F.struct(F.col(year).alias("y"), "x")).alias("own"))
    changes = F.flatten(F.transform("own", lambda a: F.transform(
        F.filter("own", lambda b: b.y > a.y), lambda b: (b.x - a.x) / (b.y - a.y))))
    m = F.size("own")
    # A group of t equal values appears t times, so each of its members brings a t-th of t(t-1)(2t+5).
    equals = F.transform("own", lambda a: F.size(F.filter("own", lambda b: b.x == a.x)))
    ties = F.aggregate(equals, F.lit(0), lambda total, t: total + (t - 1) * (2 * t + 5))
    months = months.select(*keys, changes.alias("changes"), ((m * (m - 1) * (2 * m + 5) - ties) / 18).alias("v"))
    found = months.groupBy(*keys).agg(F.array_sort(F.flatten(F.collect_list("changes"))).alias("changes"), F.sum("v").alias("v"))
    rises, falls = (F.size(F.filter("changes", test)).cast("long") for test in (lambda c: c > 0, lambda c: c < 0))
    s = F.col("s")
    return found.where("size(changes) > 0").select(
        *keys, F.size("changes").cast("long").alias("pairs"), (rises - falls).alias("s"), "v", middle(F.col("changes")).alias("slope")).select(
        *keys, "pairs", "s", F.when(s == 0, 0.0).otherwise((s - F.signum(s)) / F.sqrt("v")).alias("z"), "slope")


def nearest_in_time(days: DataFrame, readings: DataFrame, keys: list[str], most_days: int) -> DataFrame:
    """Each row of `days` (keys, day) with the reading of its keys that is the fewest days away, at most `most_days`.

    `readings` (keys, day, reading) has any order of its struct `reading` as tie-breaker. It is first reduced to
    one for each day, so a busy key moves as many rows as it has days. The last reading up to a day and the first from it on are
    found in one pass over both, without pairing them. Adds `reading` and `days_apart` (negative: earlier).
    """
    daily = readings.groupBy(*keys, "day").agg(F.min("reading").alias("reading"))
    both = days.select(*keys, "day").distinct().withColumn("asked", F.lit(True)).unionByName(daily, allowMissingColumns=True)
    both = both.withColumn("number", F.unix_date("day")).withColumn(
        "found", F.when(F.col("reading").isNotNull(), F.struct("number", "reading")))
    # Within a day, the asked row comes first, so its own day's reading is the next one. A window up to the last row would be
    # read again for each row; `lead` isn't.
    order = Window.partitionBy(*keys).orderBy("number", F.isnotnull("found"))
    before, after = F.last("found", ignorenulls=True).over(order), F.expr("lead(found) ignore nulls").over(order)
    both = both.withColumns({"before": before, "after": after}).where("asked")

    def option(side: str) -> Column:
        apart = F.col(f"{side}.number") - F.col("number")
        return F.when(F.abs(apart) <= most_days, F.struct(
            F.abs(apart).alias("away"), F.col(f"{side}.reading").alias("reading"), apart.cast("int").alias("days_apart")))

    best = F.array_min(F.array_compact(F.array(option("before"), option("after"))))
    return both.withColumn("best", best).where("best is not null").select(*keys, "day", "best.reading", "best.days_apart")
