"""Subword ids of Arrow text batches, each distinct piece of text encoded once.

Both supported tokenizer kinds (byte-level BPE and lower-case word BPE) split a
text into words, numbers and marks first and merge inside those parts only. So a
text may be cut before the last white-space character of a run, and between an
ASCII letter and an ASCII mark, without changing its ids. The distinct pieces of a
batch go to the tokenizer once, and the ids of the texts are gathered from them. Short
pieces are remembered for later batches and tasks of the same Python worker.
Texts with unusual white space, on which regular expression engines differ, are
passed to the tokenizer whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

UNUSUAL_SPACE = r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SLICE_BYTES = 16 << 20
#: Pieces whose ids a worker remembers: how many at most (some 200 MB), and of how many characters at most.
KNOWN_PIECES, KNOWN_LENGTH = 1_000_000, 32
#: Pieces that go to the tokenizer in one call, whose results take far more memory than the ids.
PIECES_AT_ONCE = 20_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file `name` as text, to be shipped to the tasks (a few MB at most)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def load_tokenizer(text: str) -> Tokenizer:
    """A tokenizer that reads the strings of special tokens as ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(text)
    tokenizer.encode_special_tokens = True
    return tokenizer


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null: empty) and the offsets between them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces_between(data: np.ndarray, cuts: np.ndarray) -> pa.DictionaryArray:
    """The byte strings between consecutive cuts, dictionary-encoded."""
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(cuts, np.int64)), pa.py_buffer(np.ascontiguousarray(data)),
    ]).dictionary_encode()


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about `limit` bytes of text, or one longer text."""
    for batch in batches:
        if not len(batch):
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        edges = np.flatnonzero(np.diff(part, prepend=-1))
        edges[0] = 0
        for a, b in zip(edges, [*edges[1:], len(batch)]):
            yield batch.slice(a, b - a)


@lru_cache(maxsize=2)
def known_pieces(tokenizer: Tokenizer) -> dict[str, bytes]:
    """Pieces that this process has encoded with `tokenizer`, and their ids as 32-bit integers."""
    return {}


def encode_each(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of ids of each text, and the ids of all."""
    known, texts = known_pieces(tokenizer), texts.cast(pa.large_string()).to_pylist()
    found = list(map(known.get, texts))
    missing = [i for i, ids in enumerate(found) if ids is None]
    if len(known) >= KNOWN_PIECES and 2 * len(missing) > len(texts):
        known.clear()  # these texts have other words than those remembered
    for start in range(0, len(missing), PIECES_AT_ONCE):
        part = missing[start:start + PIECES_AT_ONCE]
        for i, encoding in zip(part, tokenizer.encode_batch_fast([texts[i] for i in part], add_special_tokens=False)):
            found[i] = array("I", encoding.ids).tobytes()
            if len(known) < KNOWN_PIECES and len(texts[i]) <= KNOWN_LENGTH:
                known[texts[i]] = found[i]
    return np.fromiter(map(len, found), np.int64, len(found)) // 4, np.frombuffer(b"".join(found), np.uint32)


def gather(size: np.ndarray, flat: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of `flat`, of the given sizes, that `index` names, in one array, and the offsets between them."""
    lengths = size[index]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    shift = ((np.cumsum(size) - size)[index] - ends[:-1]).astype(np.int32)
    return flat[np.repeat(shift, lengths) + np.arange(ends[-1], dtype=np.int32)], ends


def encode_texts(tokenizer: Tokenizer, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and the offsets between texts.

    A null text counts as empty. With `end_id`, that id closes every text.
    """
    data, offsets = text_buffer(texts)
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        space = (data == 32) | ((data >= 9) & (data <= 13))
        letter = ((data | 32) >= 97) & ((data | 32) <= 122)
        mark = (data >= 33) & (data <= 126) & ~letter & ~((data >= 48) & (data <= 57))
        cut[1:-2] = space[1:-1] & ~space[2:]
        cut[1:-1] |= letter[:-1] & mark[1:]
        cut[offsets[1:] - 1] = False  # white space that ends a text stays in one piece
        unusual = pc.fill_null(pc.match_substring_regex(texts, UNUSUAL_SPACE), False)
        for i in np.flatnonzero(unusual.to_numpy(zero_copy_only=False)):
            cut[offsets[i]:offsets[i + 1]] = False
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    pieces = pieces_between(data, cuts)
    size, flat = encode_each(tokenizer, pieces.dictionary)
    ids, ends = gather(size, flat, pieces.indices.to_numpy(zero_copy_only=False))
    bounds = ends[np.searchsorted(cuts, offsets)]
    if end_id is not None:
        ids = np.insert(ids, bounds[1:], np.uint32(end_id))
        bounds = bounds + np.arange(len(bounds))
    return ids, bounds
