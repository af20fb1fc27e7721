"""Packing tokenised documents into training sequences of a fixed length.

Bounded-space online best fit: pieces arrive in batches, in an order fixed by a hash and the
longest of each batch first. Each goes to the open sequence that it fills best, and a fixed number
of sequences is open at a time. When another is needed, the fullest one closes. The open sequences are found through a
bitset that has one bit for each amount of free space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.subwords import encode_texts, load_tokenizer, slices

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class OpenSequences:
    """At most `limit` open sequences of `capacity` places, found by their free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.opened = self.open = self.bits = 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def take(self, space: int) -> int:
        """Remove and return a sequence with exactly this free space."""
        held = self.by_space[space]
        sequence = held.pop()
        self.open -= 1
        if not held:
            self.bits ^= 1 << space
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of this length."""
        fitting = self.bits >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self.take(space)
        else:
            if self.open == self.limit:
                self.take((self.bits & -self.bits).bit_length() - 1)
            sequence, space = self.opened, self.capacity
            self.opened += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Ids of each document of `docs` (doc_id, text), closed by `end_id`, in pieces of at most `capacity`.

    Only longer documents are cut. A null text counts as empty and gives the end id alone.
    `ids` holds little-endian unsigned 32-bit integers; `start` counts the document's ids before.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer)
        for batch in slices(batches):
            ids, bounds = encode_texts(encoder, batch.column("text"), end_id)
            n = -(-np.diff(bounds) // capacity)
            doc = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            first = bounds[doc] + piece * capacity
            offsets = np.append(first, bounds[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()),
                 pa.array(piece * capacity, pa.int64()), pa.array(np.diff(offsets), pa.int64()),
                 pa.Array.from_buffers(pa.binary(), len(doc), [
                     None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int = 2048, open_sequences: int = 5000) -> DataFrame:
    """`pieces` (doc_id, piece, length and any others) with `sequence_id` and `offset`.

    The pieces of a sequence lie side by side from offset 0 and never exceed `capacity`; a longer
    piece raises an error. Each task packs its share of the pieces, and tasks are few, since
    adaptive execution joins small ones. The order of pieces depends on their keys alone, so a
    repeated task gives the same sequences. No pieces give no sequences.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 36
        bins = OpenSequences(capacity, open_sequences)
        for batch in batches:
            lengths = batch.column("length").to_pylist()
            if lengths and max(lengths) > capacity:
                raise ValueError(f"a piece is longer than {capacity}")
            placed = np.zeros((len(lengths), 2), np.int64)
            for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
                placed[i] = bins.place(lengths[i])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(placed[:, 0] + task), pa.array(placed[:, 1])],
                names=[*batch.schema.names, "sequence_id", "offset"])

    pieces = pieces.drop("sequence_id", "offset")
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    key = F.xxhash64("doc_id", "piece")
    return (pieces.repartition(key).sortWithinPartitions(key, "doc_id", "piece", "length")
                  .mapInArrow(place, schema))
