"""Toxicity: class-conditional Kneser-Ney models of toxic and ordinary language.

Each class has a model of words given the word before. What discounting takes from the counts of pairs
goes to continuation counts: in how many different contexts a word was seen, so that copied texts count
once. From there it goes to the word's stem, and then to counts that both classes share. So a rare
expression is judged by its stem, and an unknown one speaks for neither class. The log-likelihoods of the
classes are compared per word, over the whole text and over its worst passage of a few words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.labelled import training_keys
from hydrolake.llm.subwords import slices
from hydrolake.llm.words import word_runs_by_part

STEM = 4
DISCOUNT = 2.0
PASSAGE = 3


def passage_scores(ratios: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the largest mean ratio of `PASSAGE` consecutive words; shorter texts are filled up with zeros."""
    texts = len(bounds) - 1
    padded = np.zeros(len(ratios) + texts * PASSAGE)
    first = bounds[:-1] + np.arange(texts) * PASSAGE
    padded[np.arange(len(ratios)) + np.repeat(np.arange(texts), np.diff(bounds)) * PASSAGE] = ratios
    sums = np.concatenate([[0.0], np.cumsum(padded), np.full(PASSAGE, padded.sum())])
    # A window that reaches beyond its text meets the zeros that follow it.
    means = (sums[PASSAGE:] - sums[:-PASSAGE])[:len(padded)] / PASSAGE
    return np.maximum.reduceat(means, first) if texts else np.zeros(0)


def log_ratio(p: np.ndarray) -> np.ndarray:
    """Log ratio of the toxic to the ordinary probability, for rows of both, ordinary first."""
    return np.log(p[:, 1] / p[:, 0])


def word_probabilities(counts: np.ndarray, shared_ratio: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Probabilities in both classes, for rows of (ordinary, toxic) counts.

    `shared_ratio` holds what each class gives of the mass that discounting frees, by row and class.
    """
    freed = np.maximum(np.minimum(counts, DISCOUNT).sum(axis=0) / totals, 1e-9)
    return np.maximum(counts - DISCOUNT, 0) / totals + freed * shared_ratio


@dataclass
class ToxicityModel:
    """Log ratios of known words, stems and pairs of words, and the logistic curve from a text's features to a probability.

    `context_ratio` is what a word adds to the ratio of the next if their pair isn't known; its last entry is for the
    start of a text. `pairs` are ascending: the first word's index times the number of words, plus the second's.
    """

    words: pa.Array
    word_ratio: np.ndarray
    stems: pa.Array
    stem_ratio: np.ndarray
    context_ratio: np.ndarray
    pairs: np.ndarray
    pair_ratio: np.ndarray
    slopes: np.ndarray
    offset: float = 0.0

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text, the mean log ratio of its worst passage, by single words and by words given the one before, and of all words."""
        distinct, words, bounds = word_runs_by_part(texts)
        known = pc.fill_null(pc.index_in(distinct, self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        stem = pc.index_in(pc.utf8_slice_codeunits(distinct, 0, STEM), self.stems)
        stem = pc.fill_null(stem, -1).to_numpy(zero_copy_only=False)
        ratio = np.where(known >= 0, np.append(self.word_ratio, 0)[known], np.append(self.stem_ratio, 0)[stem])
        word, before = known[words], words_before(known[words], bounds, len(self.words))
        single = ratio[words]
        ratio = single + np.append(self.context_ratio, 0)[before]
        if len(self.pairs):
            pair = np.where((word >= 0) & (before >= 0), before * len(self.words) + word, -1)
            place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            ratio = np.where(self.pairs[place] == pair, self.pair_ratio[place], ratio)
        size = np.diff(bounds)
        mean = np.bincount(np.repeat(np.arange(len(size)), size), ratio, len(size)) / np.maximum(size, 1)
        return np.stack([passage_scores(single, bounds), passage_scores(ratio, bounds), mean], axis=1)

    def predict(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.slopes + self.offset, -500, 500)))


def words_before(words: np.ndarray, bounds: np.ndarray, start: int) -> np.ndarray:
    """The word before each word, `start` for the first of each text."""
    before = np.concatenate([[start], words[:-1]])[:len(words)].astype(np.int64)
    before[bounds[:-1][np.diff(bounds) > 0]] = start
    return before


def fit_counts(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """The two word models of texts with labels 0 (ordinary) and 1 (toxic)."""
    distinct, words, bounds = word_runs_by_part(texts)
    size = np.int64(len(distinct))
    pair, label = words_before(words, bounds, size) * size + words, np.repeat(labels, np.diff(bounds))
    pairs, times = zip(*(np.unique(pair[label == k], return_counts=True) for k in (0, 1)))
    both = lambda index, weights, n: np.stack([np.bincount(i, w, n) for i, w in zip(index, weights)], axis=1).astype(float)
    counts = both([p % max(size, 1) for p in pairs], [None, None], size)
    totals = np.maximum(counts.sum(axis=0), 1)
    stems = pc.utf8_slice_codeunits(distinct, 0, STEM).dictionary_encode()
    stem = stems.indices.to_numpy(zero_copy_only=False)
    by_stem = np.stack([np.bincount(stem, counts[:, k], len(stems.dictionary)) for k in (0, 1)], axis=1)
    shared = (by_stem.sum(axis=1, keepdims=True) + 1) / totals.sum()
    freed = np.minimum(by_stem, DISCOUNT).sum(axis=0) / totals
    stem_p = np.maximum(by_stem - DISCOUNT, 0) / totals + np.maximum(freed, 1e-9) * shared
    in_stem = (counts.sum(axis=1, keepdims=True) + 1) / (by_stem.sum(axis=1, keepdims=True)[stem] + 1)
    word_p = word_probabilities(counts, stem_p[stem] * in_stem, totals)
    useful = counts.max(axis=1) > DISCOUNT
    ratio = np.where(useful, log_ratio(word_p), log_ratio(stem_p)[stem])

    contexts = [p // max(size, 1) for p in pairs]
    seen = both(contexts, times, size + 1)
    backoff = np.where(seen > 0, both(contexts, [np.minimum(t, DISCOUNT) for t in times], size + 1) / np.maximum(seen, 1), 1)
    # Discounting leaves nothing of the other pairs.
    frequent = np.unique(np.concatenate([p[t > DISCOUNT] for p, t in zip(pairs, times)]))
    left = np.stack([np.where(np.isin(frequent, p), np.append(t, 0)[np.searchsorted(p, frequent)], 0)
                     for p, t in zip(pairs, times)], axis=1)
    first, second = frequent // max(size, 1), frequent % max(size, 1)
    pair_p = np.maximum(left - DISCOUNT, 0) / np.maximum(seen[first], 1) + backoff[first] * word_p[second]
    kept = np.append(useful | (backoff[:-1, 0] != backoff[:-1, 1]), True)
    kept[first], kept[second] = True, True
    place = np.cumsum(kept) - 1
    return ToxicityModel(distinct.filter(pa.array(kept[:-1])), ratio[kept[:-1]], stems.dictionary, log_ratio(stem_p),
                         log_ratio(backoff)[kept], place[first] * place[-1] + place[second], log_ratio(pair_p), np.zeros(3))


def fit_toxicity(texts: pa.Array, labels: np.ndarray, rounds: int = 50, shares: np.ndarray | None = None) -> ToxicityModel:
    """Word models of all texts. The logistic curve is fitted to texts that the model judging them hasn't seen.

    `shares` says how much each text counts for the curve, in proportion to the others.
    """
    model = fit_counts(texts, labels)
    shares = np.ones(len(labels)) if shares is None or not len(labels) else shares / shares.mean()
    if len(labels) < 4 or labels.min() == labels.max():
        prior = ((shares * labels).sum() + 0.5) / (len(labels) + 1)
        model.offset = float(np.log(prior / (1 - prior)))
        return model
    in_class = np.where(labels == 1, np.cumsum(labels == 1), np.cumsum(labels == 0))
    x, fold = np.zeros((len(labels), 3)), in_class % 2 == 0
    for part in (fold, ~fold):
        x[part] = fit_counts(texts.filter(pa.array(~part)), labels[~part]).features(texts.filter(pa.array(part)))
    weights, inputs = np.zeros(4), np.column_stack([x, np.ones(len(x))])
    for _ in range(rounds):  # Newton's method, with a small penalty on the slopes
        p = 1 / (1 + np.exp(-inputs @ weights))
        hessian = (inputs * (shares * p * (1 - p))[:, None]).T @ inputs + np.diag([0.05, 0.05, 0.05, 1e-6])
        weights += np.linalg.solve(hessian, inputs.T @ (shares * (labels - p)) - [*0.05 * weights[:3], 0])
    model.slopes, model.offset = weights[:3], float(weights[3])
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 6_000) -> DataFrame:
    """`doc_id` of each row of `docs` (doc_id, text) with `score` from 0 to 1, higher for toxic texts.

    The models learn from at most `rows_per_class` labelled training documents of each class; the classes keep
    the shares that they have among all training labels. Only the text is judged. A null text scores as an
    empty one; without usable labels, every score is 0.5.
    """
    keys = F.broadcast(training_keys(labels, "toxic", rows_per_class))  # bounded by rows_per_class
    sample = docs.select("doc_id", "text").join(keys, "doc_id").orderBy(F.xxhash64("doc_id")).select("text", "label", "weight").toArrow()
    model = fit_toxicity(sample.column("text").combine_chunks(), sample.column("label").to_numpy(),
                         shares=sample.column("weight").to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.predict(batch.column("text")))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
