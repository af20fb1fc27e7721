"""Periodic runs of words: menus, refrains and generator loops that repeat one passage over and over.

A run is a stretch of words that repeats with some smallest period and can't grow to either side.
Runs are read off a suffix automaton. Its suffix links form a tree in which every word's end is a node, and
the way from there to the root passes all stretches that end at this word. Word by word, that way is recoloured
with the word's position. A segment that loses an older colour tells the longest stretch that also ended there,
so the two places overlap or touch exactly if a square ends at this word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hydrolake.llm.subwords import slices

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType(), False) for n in ("start", "length", "period")]), False)


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of each automaton state, and the state of each prefix. State 0 is the root."""
    longest, link, moves, prefixes, last = [0], [-1], [{}], [], 0
    for word in words:
        new, state = len(longest), last
        longest.append(longest[last] + 1)
        link.append(0)
        moves.append({})
        while state >= 0 and word not in moves[state]:
            moves[state][word] = new
            state = link[state]
        if state >= 0:
            target = moves[state][word]
            if longest[target] > longest[state] + 1:
                split = len(longest)
                longest.append(longest[state] + 1)
                link.append(link[target])
                moves.append(moves[target].copy())
                while state >= 0 and moves[state].get(word) == target:
                    moves[state][word] = split
                    state = link[state]
                link[target] = target = split
            link[new] = target
        prefixes.append(new)
        last = new
    return longest, link, prefixes


def heavy_tops(longest: list[int], link: list[int]) -> list[int]:
    """The topmost state of each state's heavy path, which leads from every state on to its largest subtree."""
    size, heavy, tops = [1] * len(link), [0] * len(link), list(range(len(link)))
    order = sorted(range(1, len(link)), key=longest.__getitem__)
    for state in reversed(order):
        above = link[state]
        size[above] += size[state]
        if not heavy[above] or size[state] > size[heavy[above]]:
            heavy[above] = state
    for state in order:
        if heavy[link[state]] == state:
            tops[state] = tops[link[state]]
    return tops


def squares(words: list[int]) -> dict[tuple[int, int], int]:
    """Last word of every run, by its first word and smallest period.

    The tree is complete before the first word recolours it, so its heavy paths are fixed. Each keeps its
    coloured segments as a stack, the one nearest the root on top; a word replaces the segments above it.
    """
    longest, link, prefixes = suffix_links(words)
    tops = heavy_tops(longest, link)
    segments: list[list[tuple[int, int]]] = [[] for _ in link]
    runs = {}
    for place, state in enumerate(prefixes):
        shared = {}
        while state > 0:
            top, length = tops[state], longest[state]
            stack = segments[top]
            reached = 0
            while stack and reached < length:
                deepest, end = stack[-1]
                reached = min(deepest, length)
                shared.setdefault(end, reached)
                if deepest <= length:
                    stack.pop()
            stack.append((length, place))
            state = link[top]
        for end, length in shared.items():
            if place - end <= length:
                runs[end - length + 1, place - end] = place
    return runs


def repeated_stretches(words: np.ndarray, length: int) -> np.ndarray:
    """Whether each word lies in a stretch of this length, a power of two, that occurs at least twice."""
    covered = np.zeros(len(words), bool)
    if len(words) <= length:
        return covered
    mixed, step = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while step < length:
        mixed = (mixed[:-step] ^ (mixed[:-step] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + mixed[step:]
        step *= 2
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        starts = np.flatnonzero(np.isin(mixed, twice))
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + length, -1)
        covered = np.cumsum(edges[:-1]) > 0
    return covered


def find_runs(words: list, least_words: int = 24, least_repeats: int = 3) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of `least_words` words and `least_repeats` periods, in order.

    Such a run consists of stretches that occur twice in it, so only those parts of the text enter the
    automaton, each closed by a word of its own.
    """
    known: dict = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    twice = least_words - least_words // least_repeats
    covered = repeated_stretches(ids, 1 << (twice.bit_length() - 1))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]])))
    parts, starts = [], []
    for a, b in edges.reshape(-1, 2).tolist():
        parts += [*ids[a:b].tolist(), -a - 1]
        starts += range(a, b + 1)
    found = [(starts[first], last - first + 1, period) for (first, period), last in squares(parts).items()]
    return sorted(run for run in found if run[1] >= max(least_words, least_repeats * run[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run contains after its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame, least_words: int = 24, least_repeats: int = 3) -> DataFrame:
    """Per row of `docs` (doc_id, text): `n_words`, its `runs` and the `collapsed` text, in which each run is said once.

    Words are parted by ASCII white space and compared exactly. Runs are ordered by start and period, both counted in
    words from 0. The collapsed text joins the words left by one space. A null or blank text has no words and an empty
    collapsed text. Rows may repeat, doc_id may be null, and other columns are left out.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, runs, collapsed = [], [], []
            for text in batch.column("text").to_pylist():
                words = (text or "").encode().split()
                own = find_runs(words, least_words, least_repeats)
                sizes.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), run)) for run in own])
                collapsed.append(b" ".join(without_repeats(words, own)).decode())
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, kind), pa.array(collapsed, pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("runs", RUNS),
                           T.StructField("collapsed", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(find, schema)
