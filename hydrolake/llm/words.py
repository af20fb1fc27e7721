"""Words of Arrow text batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hydrolake.llm.subwords import pieces_between, text_buffer


#: First and last characters of scripts that put no space between words: Thai and Lao, Burmese, Khmer, kana, Han.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3041, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF),
            (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
#: Spaces and marks that such scripts use.
WIDE_MARKS = [(0x3000, 0x3020), (0xFF00, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)]


def wide_characters(data: np.ndarray, ranges: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of the characters of UTF-8 `data` that lie in `ranges` (from 0x800), and the bytes after them."""
    first = np.flatnonzero(data >= 0xE0)
    size = np.where(data[first] >= 0xF0, 4, 3)
    code = data[first].astype(np.int64) & np.where(size == 4, 7, 15)
    for i in (1, 2, 3):
        code = np.where(i < size, code << 6 | data[np.minimum(first + i, len(data) - 1)] & 63, code)
    inside = np.any([(code >= a) & (code <= b) for a, b in ranges], axis=0)
    return first[inside], (first + size)[inside]


def word_runs(texts: pa.Array, split_unspaced: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case words of the texts, the words in order as indices of them, and each text's first word.

    A word is a run of ASCII letters, digits and characters beyond ASCII. With `split_unspaced`, each character of a
    script without spaces is a word, and that script's marks belong to none.
    """
    data, offsets = text_buffer(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    letter = np.concatenate([(data >= 97) & (data <= 122) | (data >= 48) & (data <= 57) | (data >= 128), [False]])
    if split_unspaced:
        start, _ = wide_characters(data, WIDE_MARKS)
        for i in range(3):
            letter[start + i] = False
    cut = np.concatenate([[True], letter[1:] != letter[:-1]])
    if split_unspaced:
        cut[np.concatenate(wide_characters(data, UNSPACED))] = True
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    pieces = pieces_between(data, cuts)
    is_word = letter[cuts[:-1]]
    position = np.concatenate([[0], np.cumsum(is_word)])
    words = pieces.indices.to_numpy(zero_copy_only=False)[is_word]
    return pieces.dictionary.cast(pa.large_string()), words, position[np.searchsorted(cuts, offsets)]


def word_runs_by_part(texts: pa.Array, rows: int = 500) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """As `word_runs`, a few texts at a time, so that the work on single characters needs little memory."""
    parts = [word_runs(texts.slice(i, rows)) for i in range(0, max(len(texts), 1), rows)]
    distinct = pa.concat_arrays([part[0] for part in parts]).dictionary_encode()
    place = distinct.indices.to_numpy(zero_copy_only=False)
    words, bounds, first, before = [], [np.zeros(1, np.int64)], 0, 0
    for own, index, ends in parts:
        words.append(place[first:first + len(own)][index])
        bounds.append(ends[1:] + before)
        first, before = first + len(own), before + len(index)
    return distinct.dictionary, np.concatenate(words), np.concatenate(bounds)


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """As `word_runs`, with words parted by ASCII white space alone and only A-Z in lower case, as bytes."""
    data, offsets = text_buffer(texts)
    data = np.where((data >= 65) & (data <= 90), data | 32, data)
    inside = np.concatenate([~((data == 32) | ((data >= 9) & (data <= 13))), [False]])
    cut = np.concatenate([[True], inside[1:] != inside[:-1]])
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    pieces = pieces_between(data, cuts)
    is_word = inside[cuts[:-1]]
    position = np.concatenate([[0], np.cumsum(is_word)])
    return pieces.dictionary, pieces.indices.to_numpy(zero_copy_only=False)[is_word], position[np.searchsorted(cuts, offsets)]
