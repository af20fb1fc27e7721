"""Scoring texts by a language model: how probable is each whole text?

A word's probability mixes two sources. A causal self-attention model of subword ids knows the
context and can spell words never seen; the word counts of the whole training corpus know how frequent
a word is. In the counts, all unseen words together are one more word of half a count, which they share as the
attention model spells them. With a tokenizer that gives different words different ids, the probabilities of all
words that may follow thus add up to at most one. Counts of the most frequent words travel to every task. The others are looked up by
a join, so no task needs the whole vocabulary, however large the corpus makes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hydrolake.llm.attention import AttentionModel, train_attention, train_further
from hydrolake.llm.subwords import encode_each, gather, load_tokenizer, slices
from hydrolake.llm.words import spaced_words
from hydrolake.session import stage

#: Words sent to every task: how many at most, and of how many bytes at most.
COMMON_WORDS, COMMON_BYTES = 200_000, 64
#: Bytes of text that a task spells at a time.
PART_BYTES = 4 << 20
#: Shares of the word counts in the mixture, of which the likeliest is taken, by the texts of every `JUDGED`th row.
SHARES, JUDGED = np.linspace(0.05, 0.95, 19), 32
ROW_SCHEMA = ("row long, doc_id long, n_tokens long, n_known long, base double, mixed double, "
              "rare array<struct<word: binary, spelled: double>>")


def count_words(docs: DataFrame) -> DataFrame:
    """`word` and `n` over the texts of `docs`; the null word counts the ends of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, index, _ = spaced_words(batch.column("text"))
            n = np.bincount(index, minlength=len(words))
            used = pa.array(n > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([words.filter(used).cast(pa.binary()), pa.array([None], pa.binary())]),
                 pa.array(np.append(n[n > 0], len(batch)))], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class SpelledTexts:
    """Texts as words and subword ids; a word without ids gets id 0."""

    words: pa.Array
    index: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray
    word_starts: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer, texts: pa.Array) -> SpelledTexts:
        words, index, bounds = spaced_words(texts)
        size, flat = encode_each(tokenizer, words)
        blank = np.flatnonzero(size == 0)
        flat, size = np.insert(flat, np.cumsum(size)[blank], 0), np.maximum(size, 1)
        ids, starts = gather(size, flat, index)
        return cls(words, index, bounds, ids, starts)

    @property
    def last(self) -> np.ndarray:
        """Which ids end a word."""
        found = np.zeros(len(self.ids), bool)
        found[self.word_starts[1:] - 1] = True
        return found

    def spelled(self, model: AttentionModel) -> tuple[np.ndarray, np.ndarray]:
        """Log probabilities of all words, and of the ends of all texts."""
        text_starts = self.word_starts[self.bounds]
        found = model.log_probabilities(self.ids, self.last, text_starts).astype(np.float64)
        ends = text_starts[1:] + np.arange(len(self.bounds) - 1)
        inner = np.delete(found, ends)
        return np.add.reduceat(inner, self.word_starts[:-1]) if len(self.index) else np.zeros(0), found[ends]


@dataclass
class LanguageModel:
    """`weight` is the share of the word counts in the mixture; `total` and `distinct` describe the counts."""

    attention: AttentionModel
    common: pa.Array
    counts: np.ndarray
    total: int
    distinct: int
    ends: int
    weight: float = 0.5

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log((counts + 0.5) / (self.total + 0.5 * (self.distinct + 1)))

    def mix(self, counts: np.ndarray, spelled: np.ndarray, weight: float | None = None) -> np.ndarray:
        """Log probability of words, by their counts (0: unknown) and spelled log probabilities."""
        weight = self.weight if weight is None else weight
        by_count = self.base(counts) + np.where(counts > 0, 0, spelled)
        return np.logaddexp(np.log(weight) + by_count, np.log(1 - weight) + spelled)

    def likelihoods(self, texts: SpelledTexts) -> np.ndarray:
        """Log likelihood of the words of `texts`, which the counts include, with each of `SHARES`."""
        spelled, _ = texts.spelled(self.attention)
        seen = np.maximum(self.count_of(texts.words), 1)[texts.index] - 1  # a word mustn't vouch for itself
        return np.array([self.mix(seen, spelled, share).sum() for share in SHARES])

    def count_of(self, words: pa.Array) -> np.ndarray:
        """Counts of words, -1 for those that aren't common."""
        place = pc.fill_null(pc.index_in(words.cast(pa.binary()), self.common), -1).to_numpy(zero_copy_only=False)
        return np.append(self.counts, -1)[place]


def count_subwords(counts: DataFrame, tokenizer: str) -> np.ndarray:
    """How often each subword id occurs inside the words of `counts` (word, n), and how often as the last of a word."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer)
        total = np.zeros(2 * encoder.get_vocab_size())
        for batch in slices(batches, "word", PART_BYTES):
            size, flat = encode_each(encoder, batch.column("word"))
            key = flat.astype(np.int64)
            key[np.cumsum(size)[size > 0] - 1] += len(total) // 2
            total += np.bincount(key, np.repeat(batch.column("n").to_numpy(), size), len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    found = (counts.where(F.isnotnull("word")).mapInArrow(spell, "id long, n double")
                   .groupBy("id").agg(F.sum("n").alias("n")).toArrow())  # bounded by the vocabulary
    size = load_tokenizer(tokenizer).get_vocab_size()
    return np.bincount(found.column("id").to_numpy(), found.column("n").to_numpy(), 2 * size).reshape(2, size)


def train_on_all(start: LanguageModel, docs: DataFrame, tokenizer: str, sums: int = 16) -> LanguageModel:
    """The model after a pass over all `docs`: every partition trains a copy, and the weights are averaged by size.

    Each copy also judges the shares of the word counts in the mixture, and the sums decide.
    """
    model = start.attention
    names, shapes = list(model.weights), [w.shape for w in model.weights.values()]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, judged = load_tokenizer(tokenizer), []

        def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in slices(batches, limit=PART_BYTES):
                texts = SpelledTexts.of(encoder, batch.column("text"))
                judged.append(batch.column("text").take(pa.array(np.arange(0, len(batch), JUDGED))))
                yield texts.ids, texts.word_starts[texts.bounds]

        trained, n = train_further(model, parts())
        if n:
            copy = replace(start, attention=trained)
            fits = sum(copy.likelihoods(SpelledTexts.of(encoder, texts)) for texts in judged)
            yield packed(n, np.concatenate([fits, *(n * trained.weights[name].ravel().astype(np.float64) for name in names)]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            for size, values in zip(batch.column("n").to_pylist(), batch.column("sums").to_pylist()):
                n, total = n + size, total + np.frombuffer(values)
        if n:
            yield packed(n, total)

    def packed(n: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n]), pa.array([values.tobytes()], pa.binary())], names=["n", "sums"])

    schema = "n long, sums binary"
    rows = docs.select("text").mapInArrow(train, schema).repartition(sums).mapInArrow(add, schema).collect()  # at most `sums`
    if not rows:
        return start
    fits, total = np.split(sum(np.frombuffer(r["sums"]) for r in rows), [len(SHARES)])
    mean = (total / sum(r["n"] for r in rows)).astype(np.float32)
    parts = np.split(mean, np.cumsum([int(np.prod(shape)) for shape in shapes])[:-1])
    weights = {name: w.reshape(shape) for name, w, shape in zip(names, parts, shapes)}
    return replace(start, attention=AttentionModel(model.unit, model.share, weights), weight=float(SHARES[fits.argmax()]))


def fit(docs: DataFrame, counts: DataFrame, tokenizer: str, sample_rows: int) -> LanguageModel:
    """Word and subword counts, attention and the mixture's shares, of the whole training corpus.

    Attention starts from what `sample_rows` documents teach, so that the copies trained on all documents stay
    close enough to be averaged.
    """
    total, distinct, ends = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.isnull("word"), F.col("n")))).first()
    common = (counts.where((F.octet_length("word") <= COMMON_BYTES) & F.isnotnull("word"))
                    .orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow())
    words, n = common.column("word").combine_chunks().cast(pa.binary()), common.column("n").to_numpy()
    sample = docs.select("text", F.xxhash64("doc_id").alias("order")).orderBy("order").limit(sample_rows)
    texts = SpelledTexts.of(load_tokenizer(tokenizer), sample.toArrow().column("text").combine_chunks())
    start = train_attention(texts.ids, texts.word_starts[texts.bounds], count_subwords(counts, tokenizer))
    return train_on_all(LanguageModel(start, words, n, total or 0, distinct or 0, ends or 0), docs, tokenizer)


def score_texts(docs: DataFrame, training: DataFrame, tokenizer: str, sample_rows: int = 1500) -> DataFrame:
    """For each row of `docs` (doc_id, text): `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    Tokens are the words (A-Z in lower case) and the end of the text. `score` is the text's log10 probability by
    the model that learns from `training` (doc_id, text); `base_score` is that of its smoothed word counts alone.
    `n_known` tokens occur in `training`, which has `train_tokens`. A null text is an empty one, which has only its
    end. Without training texts, words are spelled by an untrained model.
    """
    counts = stage(count_words(training), "word-counts")
    model = fit(training, counts, tokenizer, sample_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = load_tokenizer(tokenizer), TaskContext.get().partitionId() << 36
        for batch in slices(batches, limit=PART_BYTES):
            texts = SpelledTexts.of(encoder, batch.column("text"))
            spelled, ends = texts.spelled(model.attention)
            n = model.count_of(texts.words)[texts.index]
            rare = n < 0
            text = np.repeat(np.arange(len(batch)), np.diff(texts.bounds))
            total = lambda values: np.bincount(text, np.where(rare, 0, values), len(batch))
            end = np.full(len(batch), model.ends)
            rare_bounds = np.concatenate([[0], np.cumsum(rare)])[texts.bounds]
            words = pa.StructArray.from_arrays(
                [texts.words.cast(pa.binary()).take(pa.array(texts.index[rare])), pa.array(spelled[rare])], ["word", "spelled"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(batch))), batch.column("doc_id"), pa.array(np.diff(texts.bounds) + 1),
                 pa.array((total(n > 0) + (end > 0)).astype(np.int64)), pa.array(total(model.base(np.maximum(n, 0))) + model.base(end)),
                 pa.array(total(model.mix(np.maximum(n, 0), spelled)) + model.mix(end, ends)),
                 pa.ListArray.from_arrays(pa.array(rare_bounds, pa.int32()), words)],
                names=["row", "doc_id", "n_tokens", "n_known", "base", "mixed", "rare"])
            row += len(batch)

    rows = stage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, ROW_SCHEMA), "text-scores")
    unseen = F.lit(model.total + 0.5 * (model.distinct + 1))
    n = F.coalesce("n", F.lit(0))
    by_count = model.weight * (n + 0.5) / unseen
    rare = (rows.select("row", F.inline("rare")).join(counts, "word", "left").groupBy("row").agg(
        F.sum((n > 0).cast("long")).alias("_known"), F.sum(F.log((n + 0.5) / unseen)).alias("_base"),
        F.sum(F.when(n > 0, F.log(by_count + (1 - model.weight) * F.exp("spelled")))
              .otherwise(F.col("spelled") + F.log(model.weight * 0.5 / unseen + (1 - model.weight)))).alias("_mixed")))
    both = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", both("n_known", "_known").alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (both("base", "_base") / np.log(10)).alias("base_score"), (both("mixed", "_mixed") / np.log(10)).alias("score"))
