"""Token files: subword ids stored by frequency rank in one to four bytes each.

A block holds the ids of consecutive documents. Its `vocabulary` lists the block's
distinct ids, the most frequent first; each id is stored as its rank in that list,
in as few whole bytes as the rank needs. The byte counts stand apart from the data:
one control byte describes four ranks, two bits each. So a block is decoded without
a loop, by looking up the byte mask of every control byte in one table. Blocks are
rows of a Parquet table, so that Spark commits complete files only, and every block
can be read alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrolake.llm.subwords import encode_texts, load_tokenizer, slices

BLOCK_SCHEMA = ("file int, first long, n_ids long, doc_ids array<long>, lengths array<long>, "
                "vocabulary binary, control binary, data binary")
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def mask_table() -> np.ndarray:
    """For every control byte, which of the 16 bytes of four integers are stored."""
    sizes = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
    return (np.arange(4) < sizes[:, :, None]).reshape(256, 16)


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Vocabulary, control bytes and data bytes of an array of ids."""
    encoded = pa.array(ids).dictionary_encode()
    distinct, position = encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
    order = np.lexsort((distinct, -np.bincount(position, minlength=len(distinct))))
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    codes = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    codes[:len(ids)] = rank[position]
    size = (codes > 0xFF).astype(np.uint8) + (codes > 0xFFFF) + (codes > 0xFFFFFF)
    control = (size.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = codes.view(np.uint8)[mask_table()[control].ravel()]
    return distinct[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(vocabulary: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ids that `pack_ids` stored."""
    mask = mask_table()[np.frombuffer(control, np.uint8)].ravel()
    codes = np.zeros(len(mask), np.uint8)
    codes[mask] = np.frombuffer(data, np.uint8)
    return np.frombuffer(vocabulary, "<u4")[codes.view("<u4")[:n]]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      block_ids: int = 2_000_000) -> None:
    """Encode all texts of `docs` (doc_id, text) into token files at `path`, in doc_id order.

    `tokenizer` is the text of a tokenizer file. A null text counts as empty and gives the
    end id alone; a null doc_id comes first; documents with the same doc_id follow each
    other. A block closes once it holds `block_ids` ids, after a whole document. No
    documents give an empty table.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, first, held, size = load_tokenizer(tokenizer), TaskContext.get().partitionId(), 0, [], 0

        def block():
            doc_ids, lengths, ids = (np.concatenate(x) if i else [v for part in x for v in part]
                                     for i, x in enumerate(zip(*held)))
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(
                    (file, first, len(ids), doc_ids, lengths, *pack_ids(ids)),
                    (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.binary(), pa.binary(), pa.binary()))],
                names=["file", "first", "n_ids", "doc_ids", "lengths", "vocabulary", "control", "data"])

        for batch in slices(batches):
            ids, bounds = encode_texts(encoder, batch.column("text"), end_id)
            held.append((batch.column("doc_id").to_pylist(), np.diff(bounds), ids))
            size += len(ids)
            if size >= block_ids:
                yield block()
                first, held, size = first + size, [], 0
        if held:
            yield block()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
         .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files at `path`: doc_id, start, n_tokens and the ids.

    `start` counts the ids of all documents before; `ids` holds little-endian unsigned
    32-bit integers. Only one total for each file is broadcast.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                b = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                lengths = np.array(b["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = unpack_ids(b["vocabulary"], b["control"], b["data"], b["n_ids"])
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["doc_ids"], pa.int64()), pa.array(b["before"] + b["first"] + ends - lengths),
                     pa.array(lengths), pa.Array.from_buffers(pa.binary(), len(lengths), [
                         None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])],
                    names=["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("total"))
    before = F.sum("total").over(Window.orderBy("file")) - F.col("total")
    return (blocks.join(F.broadcast(files.select("file", before.alias("before"))), "file")
                  .mapInArrow(documents, DOCUMENT_SCHEMA))
