import re

import numpy as np
import pyarrow as pa

from hydrolake.llm.additive_model import fit_additive
from hydrolake.llm.quality_model import score_quality
from hydrolake.llm.quality_rules import judge
from hydrolake.llm.text_statistics import with_statistics
from hydrolake.llm.toxicity import fit_toxicity, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_statistics(text):
    words, seen, repeated = WORD.findall(text or ""), {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    for starts in seen.values():
        if len(starts) > 1:
            repeated.update(i + j for i in starts for j in range(8))
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_statistics_match_brute_force(spark, prose, odd_docs):
    texts = [prose(5, 20) * 3, "a b c d e f g h " * 4, "x\nx\n\nx y\n#|", "a b c d e f g h", "a b c d e f g h i " * 2]
    docs = odd_docs.select("text").unionByName(spark.createDataFrame([(t,) for t in texts], "text string"))
    for r in with_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_statistics(r.text)


def test_rules_reject_junk_and_keep_clean_texts(spark, prose, odd_docs):
    clean = [(i, prose(i, 80), "en", "s") for i in range(70)]
    junk = [(100 + i, prose(i, 80).replace(" ", "$$$ "), "en", "s") for i in range(20)]
    docs = spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in judge(docs).collect()}
    assert all(kept[i] for i in range(70)) and not any(kept[i] for i in range(100, 120))
    rows = judge(odd_docs, keep_text=True).collect()
    assert len(rows) == odd_docs.count() and not any(r.kept for r in rows if r.n_words < 20)
    assert judge(odd_docs.limit(0)).count() == 0


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(1).uniform(size=(4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(int)
    model = fit_additive(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert fit_additive(x[:0], y[:0]).predict(x[:2]).tolist() == [0.5, 0.5]


def test_quality_scores_ignore_all_but_texts(spark, prose, odd_docs):
    docs = spark.createDataFrame([(i, prose(i, 60).replace(" ", "!! " if i % 3 == 0 else " ")) for i in range(150)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(150)] + [(None, 1, 0), (3, None, 0)],
                                   "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(150))
    assert {r.score for r in score_quality(odd_docs, labels.limit(0)).collect()} == {0.5}
    # Documents may have columns named like those of the labels; they pass through unchanged.
    named = score_quality(docs.selectExpr("*", "7 as label", "8 as weight"), labels).collect()
    assert {r.doc_id: r.score for r in named} == scores and {(r.label, r.weight) for r in named} == {(7, 8)}


def test_quality_scores_keep_the_class_shares_of_all_labels(spark, prose):
    # Texts of one kind, so that only the share of good labels can tell.
    docs = spark.createDataFrame([(i, prose(i % 7, 60)) for i in range(1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(1000)], "doc_id long, quality int")
    for most in (60, 10_000):
        scores = [r.score for r in score_quality(docs, labels, rows_per_class=most).collect()]
        assert 0.85 < sum(scores) / len(scores) < 0.95


def test_toxic_words_are_found_in_long_texts(spark, prose, odd_docs):
    # "zorgul" and "blaffe" are made up for this test and stand for insults.
    insult = lambda i, text: text.replace(" ", f" {('zorgul', 'blaffe')[i // 4 % 3 == 0]} ", 3)
    texts = [insult(i, prose(i, 200)) if i % 4 == 0 else prose(i, 200) for i in range(240)]
    model = fit_toxicity(pa.array(texts[:160]), np.array([int(i % 4 == 0) for i in range(160)]))
    assert ((model.predict(pa.array(texts[160:])) > 0.5) == [i % 4 == 0 for i in range(160, 240)]).mean() > 0.95
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in score_toxicity(odd_docs, none).collect()} == {0.5}


def test_toxicity_scores_keep_the_class_shares_of_all_labels(spark, prose):
    # Texts of one kind, so that only the share of toxic labels can tell.
    docs = spark.createDataFrame([(i, prose(i % 7, 60)) for i in range(1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1000)], "doc_id long, toxic int")
    for most in (60, 6_000):
        scores = [r.score for r in score_toxicity(docs, labels, rows_per_class=most).collect()]
        assert 0.05 < sum(scores) / len(scores) < 0.2


def test_toxicity_depends_on_the_word_before(prose):
    # Made up for this test: the same two words are an insult in one order only.
    said = lambda i: ("blaffe zorgul", "zorgul blaffe")[i % 2]
    texts = [f"{prose(i, 20)} {said(i)} {prose(i + 1000, 20)}" for i in range(400)]
    model = fit_toxicity(pa.array(texts[:300]), np.arange(300) % 2)
    assert ((model.predict(pa.array(texts[300:])) > 0.5) == np.arange(300, 400) % 2).mean() > 0.9


def test_quality_rules_keep_columns_named_like_their_measures(odd_docs):
    own = ["symbols", "marks", "capitals", "word_length", "repeats"]
    rows = judge(odd_docs.selectExpr("*", *(f"doc_id + {i} as {name}" for i, name in enumerate(own)))).collect()
    assert len(rows) == odd_docs.count()
    assert all(r[name] == (None if r.doc_id is None else r.doc_id + i) for r in rows for i, name in enumerate(own))
