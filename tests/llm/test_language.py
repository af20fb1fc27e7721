import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from hydrolake.llm.attention import AttentionModel, gradients, train_attention, train_further
from hydrolake.llm.decontamination import find_items, nearest_end, without_items
from hydrolake.llm.language_model import LanguageModel, SpelledTexts, count_subwords, count_words, fit, score_texts, train_on_all
from hydrolake.llm.subwords import load_tokenizer, tokenizer_json


def edit_distances(pattern, text, anchored):
    row = [j if anchored else 0 for j in range(len(text) + 1)]
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min((d, j) for j, d in enumerate(row))


def test_bit_parallel_distance_matches_dynamic_programming():
    draw = random.Random(1)
    for _ in range(3000):
        pattern, text = ([draw.randrange(4) for _ in range(draw.randrange(low, 12))] for low in (1, 0))
        for anchored in (False, True):
            assert nearest_end(pattern, text, anchored) == edit_distances(pattern, text, anchored)


def test_changed_benchmark_items_are_found(spark, prose, odd_docs):
    item = prose(50, 40).split()
    changed = [*item[:7], "new", *item[8:20], *item[21:]]  # one word changed, one missing
    docs = spark.createDataFrame([(1, prose(51, 300) + " " + " ".join(changed).upper() + ". " + prose(52, 50)),
                                  (2, prose(53, 300)), (3, " ".join(item[:15])), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "too short")], "item_id long, text string")
    assert [tuple(r) for r in find_items(docs, items).collect()] == [(1, 9, 2, 300, 39)]
    assert [tuple(r) for r in find_items(docs, items, block_bytes=20).collect()] == [(1, 9, 2, 300, 39)]
    assert {r.doc_id for r in without_items(docs, items).collect()} == {2, 3, 4}
    assert without_items(odd_docs, items).count() == odd_docs.count()
    assert find_items(odd_docs, items.limit(0)).count() == 0


def test_short_and_unspaced_items_are_found(spark, prose):
    # Made up for the test: items of one to nine words, some in scripts without spaces, put into half of the texts.
    draw = random.Random(8)
    items = [(i, " ".join(f"w{draw.randrange(9)}q{i}" for _ in range(1 + i % 9))) for i in range(40)]
    items += [(50, "\u6c34\u8d28\u5f88\u597d\u3002"), (51, "\u0e19\u0e49\u0e33\u0e43\u0e2a"), (52, "\u6cb3"), (53, "?!"), (54, ""), (55, "\U00020000\u6c34")]
    docs = [(i, f"{prose(i, 30)}, {text.upper()}! {prose(i + 100, 5)}") for i, text in items if i % 2 or i >= 50]
    docs += [(60, "\u6211\u4eec\u7684\u6c34\u8d28\uff0c\u5f88\u597d\u5417"), (61, prose(61, 40)), (62, "\u6c34 w1")]
    plain = lambda text: [w for w in re.findall(r"[a-z0-9]+|[\u0e00-\u0eff\u4e00-\u9fff\U00020000-\U0003ffff]", text.lower())]
    within = lambda a, b: any(b[i:i + len(a)] == a for i in range(len(b) - len(a) + 1))
    wanted = {(d, i) for d, text in docs for i, item in items if plain(item) and within(plain(item), plain(text))}
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string"), error_rate=0).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted and (60, 50) in wanted
    assert all(r.distance == 0 for r in found)


def test_attention_gradients_and_probabilities():
    draw = np.random.default_rng(0)
    ids = draw.integers(0, 60, 3000)
    model = train_attention(ids, np.array([0, 1500, 3000]), np.stack([np.bincount(ids, minlength=80), np.zeros(80)]), 64, steps=3)
    model = AttentionModel(model.unit, model.share, {k: w.astype(np.float64) for k, w in model.weights.items()})
    units, target = draw.integers(0, 64, (2, 3, 9))

    def loss():
        return -model.unit_log_probabilities(units, target).mean()

    for name, slope in gradients(model, units, target).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        model.weights[name][at] += 1e-5
        above = loss()
        model.weights[name][at] -= 2e-5
        assert np.isclose((above - loss()) / 2e-5, slope[at], rtol=1e-3), name
        model.weights[name][at] += 1e-5
    every = np.stack([model.unit_log_probabilities(units, np.full_like(target, u)) for u in range(64)])
    assert np.allclose(np.exp(every).sum(axis=0), 1, atol=1e-4)


def test_further_training_covers_every_text():
    ids = np.tile(np.arange(20), 400)
    start = train_attention(ids[:0], np.zeros(1, int), np.stack([np.bincount(ids, minlength=80), np.zeros(80)]), 64)
    parts = [(ids[:4010], np.array([0, 10, 4010])), (ids[:3990], np.array([0, 3990])), (ids[:0], np.zeros(2, int))]
    model, n = train_further(start, parts * 10, rate=0.01)
    bounds = np.array([0, len(ids)])
    assert n == 10 * (8000 + 4)
    inner = np.zeros(len(ids), bool)
    assert model.log_probabilities(ids, inner, bounds).mean() > start.log_probabilities(ids, inner, bounds).mean() + 1


def test_attention_and_subword_counts_use_the_whole_corpus(spark, prose):
    text = tokenizer_json("word_bpe_49k.json")
    encoder = load_tokenizer(text)
    words = [("water", 3), ("w" * 90, 2), (None, 7)]  # the second is longer than the words that travel to every task
    counts = count_subwords(spark.createDataFrame(words, "word string, n long").selectExpr("cast(word as binary) word", "n"), text)
    wanted = Counter()
    for word, n in words[:2]:
        *inner, last = encoder.encode(word, add_special_tokens=False).ids
        wanted.update({(1, last): n})
        for i in inner:
            wanted[0, i] += n
    assert {(a, b): counts[a, b] for a, b in zip(*np.nonzero(counts))} == wanted
    start = train_attention(np.zeros(0, int), np.zeros(1, int), counts)
    docs = spark.createDataFrame([(i, prose(i, 100)) for i in range(40)], "doc_id long, text string").repartition(4)
    start = LanguageModel(start, pa.array([b"ka"]), np.array([5]), 5, 1, 0)
    trained = train_on_all(start, docs, text)
    assert all(np.abs(trained.attention.weights[name] - w).max() > 0 for name, w in start.attention.weights.items())
    assert train_on_all(start, docs.limit(0), text) is start


def test_words_with_unprintable_characters_are_spelled_in_full():
    encoder = load_tokenizer(tokenizer_json("word_bpe_49k.json"))
    for word in ("\u3000river\u3000water", "water\u00a0quality", "ni\u00adtrate", "\ue000water", "river\u200dwater"):
        assert SpelledTexts.of(encoder, pa.array([word])).ids.tolist() == encoder.encode(word, add_special_tokens=False).ids
    assert SpelledTexts.of(encoder, pa.array(["\u3000 water"])).word_starts[1] >= 1


def test_text_scores(spark, prose, odd_docs):
    training = spark.createDataFrame([(i, prose(i, 100)) for i in range(40)], "doc_id long, text string")
    rows = score_texts(odd_docs, training, tokenizer_json("word_bpe_49k.json"), sample_rows=20).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    counts = Counter(w for i in range(40) for w in [*prose(i, 100).split(), None])
    total, smooth = 4040, 4040 + 0.5 * (len(counts) + 1)
    assert len(rows) == odd_docs.count()
    for r in rows:
        if r.doc_id != 10:  # its spaces are words to a plain split
            words = [*(texts[r.doc_id] or "").lower().split(), None]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
            assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / smooth) for w in words), rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def test_probabilities_of_all_next_words_add_up_to_at_most_one(spark, prose):
    training = spark.createDataFrame([(i, prose(i, 200)) for i in range(30)], "doc_id long, text string")
    seen = sorted({w for i in range(30) for w in prose(i, 200).split()})
    unseen = ["".join(x) for n in (1, 2) for x in itertools.product("abcdefghijklmnopqrstuvwxyz.,!", repeat=n)]
    tokenizer, begun = tokenizer_json("byte_bpe_50k.json"), prose(99, 6)
    model = fit(training, count_words(training), tokenizer, sample_rows=20)
    texts = SpelledTexts.of(load_tokenizer(tokenizer), pa.array([f"{begun} {word}" for word in {*seen, *unseen}]))
    spelled, _ = texts.spelled(model.attention)
    next_word = texts.bounds[1:] - 1
    n = np.maximum(model.count_of(texts.words), 0)[texts.index]
    assert len(next_word) > 800 and 0.5 < np.exp(model.mix(n, spelled))[next_word].sum() <= 1


def test_pipeline_stages_keep_columns_and_clean_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, step in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stage(step(spark, docs, root), name)
        assert kept.columns == docs.columns and 0.7 * docs.count() < kept.count() <= docs.count()
        assert kept.join(docs, docs.columns, "left_anti").count() == 0
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
