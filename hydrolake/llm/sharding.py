"""Shards of equal size that keep copies of a text together, by balanced label propagation.

Documents start in shards given by a hash. Each shard has a quota of places. A linked group joins, as
a whole, the shard that holds most of it among those with room for it; if more groups want to come
than fit, the others choose again, until no shard has room for any that is left. Large groups choose before
small ones. Only a group that fits in no shard is divided, over as few shards as possible. Documents without links fill up the shards, so that their sizes differ by at most one.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.session import stage

#: Groups of more than this share of a shard choose first.
LARGE = 1 / 8
ROW_ORDER = ["doc_id", "text_crc32", "size"]


def fraction(*values: Column | str) -> Column:
    """A number from 0 to 1 by a hash of the values."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 20)) / float(1 << 20)


def at(values: list[int], index: Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), index)


def with_place(rows: DataFrame, key: str, runs: list[str], order: list[str], size: Column) -> DataFrame:
    """Adds `_place`: the sum of `size` over earlier rows of the same `key`, by `runs` and then `order`.

    Each run is numbered on its own, so that a key's rows needn't fit in one task.
    """
    sizes = rows.groupBy(key, *runs).agg(F.sum(size).alias("_size"))
    first = F.sum("_size").over(Window.partitionBy(key).orderBy(*runs)) - F.col("_size")
    before = F.sum(size).over(Window.partitionBy(key, *runs).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - size
    return (rows.join(sizes.select(key, *runs, first.alias("_first")), [key, *runs])
                .withColumn("_place", F.col("_first") + before).drop("_first"))


def assign(groups: list[tuple[str, int]], free: list[int]) -> list[tuple[str, int, int, int]]:
    """Group, first row, end row and shard of the pieces of `groups` (name, rows). Takes their places from `free`.

    A group goes to the fullest shard with room for it. Without one, it fills the emptiest shard and goes on.
    """
    pieces = []
    for group, n in sorted(groups, key=lambda g: (-g[1], g[0])):
        start = 0
        while start < n:
            fitting = [s for s, room in enumerate(free) if room >= n - start]
            shard = min(fitting, key=free.__getitem__) if fitting else max(range(len(free)), key=free.__getitem__)
            end = min(n, start + free[shard])
            free[shard] -= end - start
            pieces.append((group, start, end, shard))
            start = end
    return pieces


def propagate(groups: DataFrame, free: list[int], runs: int) -> tuple[list[DataFrame], DataFrame]:
    """`groups` (_group, _n rows, _homes) with the `_shard` that each joins, by round, and those that fit in no shard.

    Takes the places from `free`. In each round, every shard that is chosen takes at least one group. If all groups
    together have room, those left over are fewer than the shards, since each is larger than any shard's free space.
    """
    joined, turn, waiting = [], 0, True
    while waiting:
        turn += 1
        fits = lambda shard: at(free, shard) >= F.col("_n")
        most = F.array_max(F.filter("_homes", lambda home: fits(home["_home"])))["_home"]
        # A group whose own shards are full goes anywhere, sooner to a shard with more room.
        other = F.array_max(F.transform(
            F.filter(F.array(*map(F.lit, range(len(free)))), fits),
            lambda shard: F.struct((fraction("_group", shard, F.lit(turn)) * at(free, shard)).alias("_wish"), shard.alias("_home"))))["_home"]
        wishes = groups.withColumns({"_shard": F.coalesce(most, other, F.lit(-1)),
                                     "_run": F.pmod(F.xxhash64("_group"), F.lit(runs))})
        wishes = with_place(wishes, "_shard", ["_run"], ["_group"], F.col("_n"))
        wishes = stage(wishes.withColumn("_joins", F.coalesce(F.col("_place") + F.col("_n") <= at(free, F.col("_shard")), F.lit(False)))
                             .drop("_place", "_run"), "shard-groups")
        found = wishes.groupBy("_shard", "_joins").agg(F.sum("_n").alias("_sum"), F.min("_n").alias("_least")).collect()
        for row in found:  # at most two for each shard
            free[row["_shard"]] -= row["_sum"] if row["_joins"] else 0
        joined.append(wishes.where("_joins").drop("_joins"))
        groups = wishes.where(~F.col("_joins")).drop("_joins", "_shard")
        waiting = any(row["_least"] <= max(free) for row in found if not row["_joins"])
    return joined, groups


def index_after(ends: list[int], value: Column) -> Column:
    """How many of the ascending `ends` the value has reached."""
    return F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= value))


def with_shard(rows: DataFrame, due: list[int], rows_per_task: int) -> DataFrame:
    """Adds `_shard` to `rows` (_group, _home, _run and others): where the row's group goes, null for rows without links."""
    spark, free, joined = rows.sparkSession, list(due), []
    homes = F.collect_list(F.struct("_held", F.xxhash64("_group", "_home").alias("_tie"), "_home"))
    groups = stage(rows.groupBy("_group", "_home").agg(F.count("*").alias("_held")).groupBy("_group").agg(
        F.sum("_held").alias("_n"), homes.alias("_homes")).where("_n > 1"), "shard-groups")
    size, runs = F.col("_n"), -(-sum(due) // (len(due) * rows_per_task)) or 1
    listed = lambda few: [tuple(r) for r in few.select("_group", "_n").collect()]  # fewer groups than shards
    pieces = assign(listed(groups.where(size > max(due))), free)
    for part in ((size > LARGE * max(due)) & (size <= max(due)), size <= LARGE * max(due)):
        if not groups.where(part).isEmpty():
            found, left = propagate(groups.where(part), free, runs)
            joined, pieces = joined + found, pieces + assign(listed(left), free)

    divided = sorted({group for group, start, _, _ in pieces if start})
    whole = spark.createDataFrame([(p[0], p[3]) for p in pieces if p[0] not in divided], "_group string, _listed int")
    if joined:
        places = reduce(DataFrame.unionByName, joined).select("_group", F.explode("_homes._home").alias("_home"), "_shard")
        rows = rows.join(places, ["_group", "_home"], "left")
    else:
        rows = rows.withColumn("_shard", F.lit(None).cast("int"))
    rows = rows.join(F.broadcast(whole), "_group", "left").withColumn("_shard", F.coalesce("_shard", "_listed")).drop("_listed")
    if not divided:
        return rows
    cut = spark.createDataFrame([p for p in pieces if p[0] in divided], "_group string, _start long, _end long, _shard int")
    apart = F.col("_group").isin(divided)
    numbered = with_place(rows.where(apart).drop("_shard"), "_group", ["_home", "_run"], ROW_ORDER, F.lit(1))
    numbered = numbered.join(F.broadcast(cut), "_group").where("_place >= _start and _place < _end")
    return rows.where(~apart).unionByName(numbered.select(*rows.columns))


def shard(docs: DataFrame, shards: int, rows_per_task: int = 500_000) -> DataFrame:
    """`doc_id`, `size`, `text_crc32`, `shard` and `slot` for each row of `docs` (doc_id, text).

    Equal texts are linked. `size` is the text's UTF-8 bytes plus 16; null and empty texts are equal. The
    shards' row counts differ by at most one; `slot` numbers a shard's rows from 0. Rows with the same
    doc_id and text start in the same shard. Only counts by shard, and fewer groups than
    there are shards, come to the driver at a time.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stage(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("_group"), F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("_home"),
    ), "shard-rows")
    total = rows.count()
    due = [total // shards + (s < total % shards) for s in range(shards)]
    rows = with_shard(rows.withColumn("_run", F.pmod(F.xxhash64("doc_id", "_group"), F.lit(-(-total // (shards * rows_per_task)) or 1))),
                      due, rows_per_task)

    # Linked rows take a shard's first places.
    rows = stage(rows.select("doc_id", "size", "text_crc32", F.coalesce("_shard", "_home").alias("_shard"),
                             F.isnull("_shard").alias("_free"), "_run"), "shard-rows")
    found = {r["_shard"]: r["count"] for r in rows.groupBy("_shard").count().collect()}
    rows = with_place(rows, "_shard", ["_free", "_run"], ROW_ORDER, F.lit(1))

    # Rows beyond a shard's due size go on to the shards that lack some.
    sizes = [found.get(s, 0) for s in range(shards)]
    extra = [0, *accumulate(max(n - d, 0) for n, d in zip(sizes, due))]
    lacking = list(accumulate(max(d - n, 0) for n, d in zip(sizes, due)))
    rows = rows.withColumn("_over", F.when(F.col("_place") >= at(due, F.col("_shard")),
                                           F.col("_place") - at(due, F.col("_shard")) + at(extra, F.col("_shard"))))
    rows = rows.withColumn("_to", F.when(F.isnotnull("_over"), index_after(lacking, F.col("_over"))))
    slot = F.col("_over") - at([0, *lacking], F.col("_to")) + at(sizes, F.col("_to"))
    return rows.select("doc_id", "size", "text_crc32", F.coalesce("_to", "_shard").cast("int").alias("shard"),
                       F.coalesce(slot, "_place").cast("long").alias("slot"))
