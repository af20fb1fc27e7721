import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hydrolake.llm.packing import OpenSequences, pack, token_pieces
from hydrolake.llm.subwords import encode_texts, load_tokenizer, tokenizer_json
from hydrolake.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    tokenizer, draw = load_tokenizer(tokenizer_json(name)), random.Random(4)
    signs = list("aZ9 \n\t .,'!|<") + ["  ", "'s", "\u00e9", "\u00a0", "\u2003", "\x1c", "\u0301", "\u4e2d", "<|endoftext|>"]
    texts = ["".join(draw.choice(signs) for _ in range(draw.randrange(0, 25))) for _ in range(3000)] + [None, ""]
    ids, bounds = encode_texts(tokenizer, pa.array(texts), end_id=0)
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0], repr(text)


@pytest.mark.parametrize("top", [1, 3, 300, 70_000, 2**32 - 1])
def test_packed_ids_round_trip(top):
    ids = np.random.default_rng(0).integers(0, top, 200_001, dtype=np.uint32)
    assert np.array_equal(unpack_ids(*pack_ids(ids), len(ids)), ids)
    assert len(unpack_ids(*pack_ids(ids[:0]), 0)) == 0


def test_token_files_hold_every_document_in_order(spark, odd_docs, scratch):
    text = tokenizer_json("byte_bpe_50k.json")
    write_token_files(odd_docs, scratch + "/files", text, block_ids=100)
    rows = read_token_files(spark, scratch + "/files").orderBy("start").collect()
    tokenizer, source = load_tokenizer(text), {(r.doc_id, r.text) for r in odd_docs.collect()}
    wanted = {(d, zlib.crc32(np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()))
              for d, t in source}
    assert {(r.doc_id, zlib.crc32(r.ids)) for r in rows} == wanted and len(rows) == odd_docs.count()
    assert [r.doc_id or 0 for r in rows] == sorted(r.doc_id or 0 for r in rows)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows[:-1]]).tolist()
    write_token_files(odd_docs.limit(0), scratch + "/none", text)
    assert read_token_files(spark, scratch + "/none").count() == 0


def test_best_fit_takes_the_fullest_sequence_that_fits():
    bins = OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (8, 7, 9, 3)] == [(2, 0), (3, 0), (4, 0), (3, 7)]  # 4 closes 2, the fullest


def test_packed_sequences_are_gapless_and_nearly_full(spark, odd_docs):
    pieces = token_pieces(odd_docs, tokenizer_json("word_bpe_49k.json"), capacity=64)
    rows = pack(pieces, capacity=64).collect()
    assert len(rows) == pieces.count() and all(len(r.ids) == 4 * r.length for r in rows)
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= -(-sum(r.length for r in rows) // 64) + 1
    assert pack(pieces.limit(0)).count() == 0
    with pytest.raises(Exception, match="longer than"):
        pack(pieces, capacity=8).select(F.sum("offset")).collect()
