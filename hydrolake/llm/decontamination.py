"""Benchmark decontamination: test items that occur in documents, small changes included.

An item of n words may differ by an error budget of k words. Cut into k + 1 pieces, it has
at least one piece that no change touches, so looking for exact pieces finds every
occurrence. The pieces are looked up by rolling hashes over the words of a document. Around each
hit, the whole item is compared by Myers' bit-parallel edit distance, which handles all
words of the item in one step for each word of the document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.subwords import slices
from hydrolake.llm.words import word_runs

BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20
MATCH_SCHEMA = "doc_id long, item_id long, distance int, first_word long, n_words int"


def nearest_end(pattern: Sequence[int], text: Sequence[int], anchored: bool = False) -> tuple[int, int]:
    """Least edit distance of `pattern` to a part of `text`, and where that part ends.

    The part may start anywhere, or only at the start of `text` if `anchored`. Of equally near ends, the first counts.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(pattern):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance = full, 0, len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        equal = places.get(word, 0)
        vertical = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(more & top) - bool(less & top)
        more, less = (more << 1 | anchored) & full, less << 1 & full
        up, down = less | ~(vertical | more) & full, more & vertical
        best = min(best, (distance, end))
    return best


@dataclass
class ItemIndex:
    """Test items as word numbers, and their pieces by length and hash."""

    vocabulary: pa.Array
    item_ids: list[int]
    items: list[list[int]]
    budgets: list[int]
    pieces: dict[int, dict[int, list[tuple[int, int]]]] = field(default_factory=dict)

    def __post_init__(self):
        for i, (words, budget) in enumerate(zip(self.items, self.budgets)):
            edges = [len(words) * j // (budget + 1) for j in range(budget + 2)]
            for a, b in zip(edges[:-1], edges[1:]):
                key = int(rolling(np.array(words[a:b], np.uint64), [b - a])[b - a][0])
                self.pieces.setdefault(b - a, {}).setdefault(key, []).append((i, a))
        self.filters = {}
        for length, found in self.pieces.items():
            self.filters[length] = np.zeros(1 << FILTER_BITS, bool)
            self.filters[length][np.array(list(found), np.uint64) >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """Places of exact pieces: (position, item, first word of the piece in the item), in order."""
        found = []
        for length, hashes in rolling(words, sorted(self.pieces)).items():
            for at in np.flatnonzero(self.filters[length][hashes >> np.uint64(64 - FILTER_BITS)]):
                found += [(int(at), i, a) for i, a in self.pieces[length].get(int(hashes[at]), ())]
        return sorted(found)

    def matches(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(text, item_id, distance, first word, number of words) for each item in each text where it occurs."""
        found, done = [], {}
        for at, i, a in self.hits(words):
            text = int(np.searchsorted(bounds, at, side="right")) - 1
            if at < done.get((text, i), 0):
                continue  # inside an occurrence that is already known
            item, budget = self.items[i], self.budgets[i]
            start = max(int(bounds[text]), at - a - budget)
            part = words[start:min(int(bounds[text + 1]), at - a + len(item) + budget)].tolist()
            distance, end = nearest_end(item, part)
            if distance <= budget:
                _, length = nearest_end(item[::-1], part[:end][::-1], anchored=True)
                found.append((text, self.item_ids[i], distance, start + end - length - int(bounds[text]), length))
                done[text, i] = start + end
        return found

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        distinct, words, bounds = word_runs(texts, split_unspaced=True)
        number = pc.fill_null(pc.index_in(distinct, self.vocabulary), len(self.vocabulary))
        return self.matches(number.to_numpy(zero_copy_only=False).astype(np.uint64)[words] if len(words)
                            else np.zeros(0, np.uint64), bounds)


def rolling(words: np.ndarray, lengths: Sequence[int]) -> dict[int, np.ndarray]:
    """Hashes of all runs of each length."""
    found, total = {}, np.zeros(len(words), np.uint64)
    values = (words + np.uint64(1)) * BASE
    values ^= values >> np.uint64(29)
    for length in range(1, max(lengths, default=0) + 1):
        if len(words) < length:
            break
        total = total[:len(words) - length + 1] * BASE + values[length - 1:]
        if length in lengths:
            found[length] = total
    return found


def index_items(items: pa.Table, error_rate: float, exact_below: int) -> ItemIndex:
    distinct, words, bounds = word_runs(items.column("text").combine_chunks(), split_unspaced=True)
    lists = [words[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    used = [i for i, x in enumerate(lists) if x]
    ids = items.column("item_id").to_pylist()
    return ItemIndex(distinct, [ids[i] for i in used], [lists[i] for i in used],
                     [int(len(lists[i]) * error_rate) if len(lists[i]) >= exact_below else 0 for i in used])


def item_indexes(benchmark: DataFrame, error_rate: float, exact_below: int, block_bytes: int) -> Iterator[ItemIndex]:
    """Indexes of all items of `benchmark` (item_id, text), each over about `block_bytes` of text.

    Every index is sent to all tasks, so this bounds what is sent at once, however many items there are.
    """
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield index_items(items.orderBy("item_id", "text").toArrow(), error_rate, exact_below)


def find_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.15, exact_below: int = 8,
               block_bytes: int = 8 << 20) -> DataFrame:
    """Where items of `benchmark` (item_id, text) occur in `docs` (doc_id, text), one row per occurrence.

    `distance` counts the words changed, added or missing, at most `error_rate` of the item's words. `first_word` and
    `n_words` give the passage in the document. Case and punctuation don't matter. Each character of a
    script without spaces counts as a word. Items with fewer than `exact_below` words must occur unchanged. Items without
    any word, null ones included, occur nowhere.
    """
    found = docs.sparkSession.createDataFrame([], MATCH_SCHEMA)
    for index in item_indexes(benchmark, error_rate, exact_below, block_bytes):
        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                text, item, distance, first, n = np.array(index.search(batch.column("text")), np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text)), pa.array(item), pa.array(distance, pa.int32()),
                     pa.array(first), pa.array(n, pa.int32())],
                    names=["doc_id", "item_id", "distance", "first_word", "n_words"])

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, MATCH_SCHEMA))
    return found


def without_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.15, exact_below: int = 8,
                  block_bytes: int = 8 << 20) -> DataFrame:
    """The rows of `docs` (text and any others) in which no item of `benchmark` occurs, as `find_items` looks for them."""
    for index in item_indexes(benchmark, error_rate, exact_below, block_bytes):
        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                keep = np.ones(len(batch), bool)
                keep[[match[0] for match in index.search(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
