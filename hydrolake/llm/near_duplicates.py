"""Near duplicates: documents whose sets of word shingles overlap almost fully.

Candidates come from tensored min-hash tables. A document has two small collections of
half keys, each made of a few min-hashes. Every pair of halves, one from each collection, is the
key of a table, so that 14 + 14 halves serve 196 tables. Only halves that another document
shares can lead to a shared key, so others never form pairs.

Documents that meet in a table form clusters, and inside a cluster the full sets are compared.
A large cluster is dealt out in blocks, so that each task compares two blocks with one matrix
product. It reports links that join its documents, not all pairs. Equal sets count as one from the
start, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.subwords import slices
from hydrolake.llm.words import spaced_words
from hydrolake.operators.components import connected_components
from hydrolake.session import stage

HALVES = 14
HASHES_PER_HALF = 4
BLOCK = 400
COLUMNS_AT_ONCE = 4096


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose results look random."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, in one array, and the offsets between texts.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text with fewer
    than `words_each` words is one shingle, and a text without words has none.
    """
    distinct, index, bounds = spaced_words(texts)
    distinct = distinct.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    words = hashes[index]
    chained = words.copy()
    for i in range(1, words_each):
        chained[:-i or None] = mixed(chained[:-i or None]) + words[i:]
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words_each:
            sets.append(np.unique(chained[a:b - words_each + 1]))
        elif b > a:
            sets.append(np.array([xxhash.xxh3_64_intdigest(words[a:b].tobytes())], np.uint64))
        else:
            sets.append(words[:0])
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([*sets, words[:0]]), np.concatenate([[0], np.cumsum(sizes)])


def half_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Both collections of half keys, by document; documents without shingles must be left out."""
    seeds = mixed(np.arange(1, 2 * HALVES * HASHES_PER_HALF + 1, dtype=np.uint64))
    keys = np.zeros((2 * HALVES, len(bounds) - 1), np.uint64)
    for i, seed in enumerate(seeds):
        half = i // HASHES_PER_HALF
        values = (shingles ^ seed) * np.uint64(0x9E3779B97F4A7C15)
        keys[half] = mixed(keys[half] + np.minimum.reduceat(values ^ (values >> np.uint64(32)), bounds[:-1]))
    return keys.T


def fingerprints(docs: DataFrame, words_each: int) -> DataFrame:
    """`doc_id`, `n_shingles`, `print` (of the whole set; null without words) and `halves` of each document."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, bounds = shingle_sets(batch.column("text"), words_each)
            size = np.diff(bounds)
            full = size > 0
            at = np.append(bounds[:-1][full], len(shingles))
            prints = np.array([xxhash.xxh3_128_digest(shingles[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])], object)
            halves = half_keys(shingles, at) if full.any() else np.zeros((0, 2 * HALVES), np.uint64)
            place = pa.array(np.where(full, np.cumsum(full) - 1, 0), mask=~full)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.array(prints, pa.binary()).take(place),
                 pa.FixedSizeListArray.from_arrays(pa.array(halves.view(np.int64).ravel()), 2 * HALVES)
                   .cast(pa.list_(pa.int64())).take(place)],
                names=["doc_id", "n_shingles", "print", "halves"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        summarise, "doc_id long, n_shingles long, print binary, halves array<long>")


def shared_tables(sets: DataFrame) -> DataFrame:
    """Links (a, b) between each set (doc_id, halves) and the first set that it meets in a table."""
    halves = sets.select("doc_id", F.posexplode("halves").alias("i", "half"))
    met = halves.groupBy("i", "half").count().where("count > 1").select("i", "half")
    shared = stage(halves.join(met, ["i", "half"]).groupBy("doc_id").agg(
        *[F.collect_list(F.when(side, F.struct("i", "half"))).alias(name)
          for name, side in (("left", F.col("i") < HALVES), ("right", F.col("i") >= HALVES))])
        .where("size(left) > 0 and size(right) > 0"), "near-duplicates")
    keys = shared.select("doc_id", F.explode("left").alias("left"), "right").select(
        "doc_id", "left", F.explode("right").alias("right")).select("doc_id", F.xxhash64("left", "right").alias("key"))
    first = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return keys.join(first, "key").select(F.col("doc_id").alias("a"), "b").distinct()


def links_within(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each of a few sets, the first of those that links of `percent` similarity join it with."""
    n = len(bounds) - 1
    size = np.diff(bounds)
    owner = np.repeat(np.arange(n), size)
    _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    common = count > 1
    column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((n, n), np.float32)
    for start in range(0, int(common.sum()), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        part = np.zeros((n, COLUMNS_AT_ONCE), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        both += part @ part.T
    linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
    first = np.arange(n)
    while True:
        lower = np.where(linked, first[None, :], n).min(axis=1)
        lower = np.minimum(lower, first)
        if (lower == first).all():
            return first
        first = lower


def compare_clusters(members: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Verified links (a, b) inside the clusters of `members` (cluster, doc_id, text)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the rows of a unit that may go on in the next batch

        def links(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            unit, ids = rows.column("unit").to_numpy(), rows.column("doc_id").to_numpy()
            edges = np.append(np.flatnonzero(np.diff(unit, prepend=unit[0] - 1)), len(unit))
            shingles, bounds = shingle_sets(rows.column("text").combine_chunks(), words_each)
            found = [np.zeros((0, 2), np.int64)]
            for a, b in zip(edges[:-1], edges[1:]):
                first = links_within(shingles[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a], percent)
                joined = first != np.arange(b - a)
                found.append(np.stack([ids[a:b][joined], ids[a:b][first[joined]]], axis=1))
            found = np.concatenate(found)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

        for batch in slices(batches):
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            last = pc.index(rows.column("unit"), rows.column("unit")[-1]).as_py()
            held = rows.slice(last)
            if last:
                yield links(rows.slice(0, last))
        if held is not None:
            yield links(held)

    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    units = members.withColumn("block", block).withColumn("other", other).select(
        F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("unit"), "doc_id", "text")
    return units.repartition("unit").sortWithinPartitions("unit", "doc_id").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs` (doc_id, text).

    Documents are linked if their sets of `words_each`-word shingles have a Jaccard similarity of at least
    `percent` %. `component_id` is the smallest doc_id that links lead to, and only that row is `kept`. A null
    text or one without words is linked with nothing. Rows with the same doc_id fall into one component if
    their texts are linked. A row with a null doc_id keeps its own shingles but joins no component: its
    `component_id` is null and it is kept.

    A pair of just 80 % similarity escapes all tables with a probability of about 1 in 800; at 85 %, it is
    about 1 in 15,000.
    """
    prints = stage(fingerprints(docs, words_each), "near-duplicates")
    sets = prints.where("print is not null and doc_id is not null").groupBy("print").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("halves").alias("halves"))
    clusters = stage(connected_components(shared_tables(sets.select("doc_id", "halves"))), "near-duplicates")
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = clusters.join(blocks, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "blocks")
    # Members grow with the corpus, so they are merged with the texts at every size and never broadcast.
    texts = docs.select("doc_id", "text").join(members.hint("merge"), "doc_id")
    links = compare_clusters(texts, words_each, percent)
    found = connected_components(links)
    groups = sets.select("print", "doc_id").join(found, F.col("doc_id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "doc_id").alias("component_id"))
    rows = prints.join(groups, "print", "left").select(
        "doc_id", "n_shingles", F.when(F.isnotnull("doc_id"), F.coalesce("component_id", "doc_id")).alias("component_id"))
    return rows.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
