"""Allowing and blocking URLs by host and path rules, with a sort-merge range join.

A host is written with its labels reversed and a dot after each (`en.example.net` becomes
`net.example.en.`). A rule's host and all its subdomains are then one interval of the sorted
hosts, and these intervals are nested. A sweep over hosts and interval ends in key order
needs only the rules active at each place: an interval that opens puts its rules on the stack
and one that closes takes them off. Each host gets the stack of the last interval end before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.session import stage



def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both are empty without `://` or for a null."""
    url = F.coalesce(F.col(url), F.lit(""))
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, "(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit("."))


def interval_ends(rules: DataFrame) -> DataFrame:
    """`_key` and `_stack`: the rules active from each key on where an interval opens or closes."""
    own = rules.groupBy("_key").agg(F.collect_set(F.struct(
        F.length(F.concat("host", "path")).alias("length"), "action", "path",
        F.concat("host", "path").alias("rule"))).alias("_own"))
    labels = F.split(F.col("_key"), "\\.")
    # The last label is empty, since a key ends with a dot.
    above = own.select("_key", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1),
        lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("_depth", "_above"))
    stacks = (above.join(own.withColumnRenamed("_key", "_above"), "_above")
                   .withColumn("_outer", F.when(F.col("_above") != F.col("_key"), F.col("_own")))
                   .groupBy("_key").agg(F.flatten(F.collect_list("_own")).alias("_stack"),
                                        F.flatten(F.collect_list("_outer")).alias("_outer")))
    # A slash follows the dot in code point order and no host holds one, so it ends the interval.
    close = F.concat(F.expr("left(_key, length(_key) - 1)"), F.lit("/"))
    return stacks.select("_key", "_stack").unionByName(stacks.select(close.alias("_key"), F.col("_outer").alias("_stack")))


def active_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """`host` and `_stack`, the rules whose host covers it, for distinct `hosts`."""
    kind = interval_ends(rules).schema["_stack"].dataType
    places = hosts.select(host_key(F.col("host")).alias("_key"), F.lit(1).alias("_is_host"), "host",
                          F.lit(None).cast(kind).alias("_stack"))
    places = places.unionByName(interval_ends(rules).withColumns({"_is_host": F.lit(0), "host": F.lit(None).cast("string")}))
    # Each range of keys is swept by one task. What is active where it starts comes from the ranges before it.
    places = stage(places.repartitionByRange("_key", "_is_host").withColumn("_range", F.spark_partition_id()), "url-keys")
    last = places.groupBy("_range").agg(F.max_by("_stack", F.when(F.col("_is_host") == 0, F.col("_key"))).alias("_last"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = last.select("_range", F.last("_last", ignorenulls=True).over(before).alias("_start"))
    sweep = Window.partitionBy("_range").orderBy("_key", "_is_host").rowsBetween(Window.unboundedPreceding, 0)
    return (places.withColumn("_stack", F.last("_stack", ignorenulls=True).over(sweep)).where("_is_host = 1")
                  .join(starts, "_range").select("host", F.coalesce("_stack", "_start").alias("_stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rows of `pages` (url and any others) with `host`, `path`, `rule` and `verdict`.

    `rules` has `host`, `path` and `action` (allow or block). A rule fits its host and all subdomains if the
    URL's path starts with the rule's. The longest fitting rule decides; of equally long ones, one that
    blocks. Without a fitting rule, `rule` is null and the verdict is `default`. Rules with a null part are left out.
    """
    host, path = url_parts("url")
    pages = pages.withColumn("host", host).withColumn("path", path)
    rules = rules.dropna(subset=["host", "path", "action"]).withColumn("_key", host_key(F.col("host")))
    hosts = active_rules(pages.select("host").distinct(), rules)
    fitting = F.filter("_stack", lambda rule: F.startswith(F.col("path"), rule["path"]))
    best = F.array_max(fitting)
    return (pages.drop("rule", "verdict").join(hosts, "host", "left")
                 .withColumns({"rule": best["rule"], "verdict": F.coalesce(best["action"], F.lit(default))}).drop("_stack"))
