import random

from hydrolake.llm.periodic_runs import find_runs, periodic_runs, without_repeats


def smallest_period(words):
    return next(p for p in range(1, len(words) + 1) if words[p:] == words[:len(words) - p])


def runs_by_trial(words, least_words, least_repeats):
    """Every stretch with its smallest period, kept if neither neighbour continues it."""
    found = []
    for start in range(len(words)):
        for end in range(start + least_words, len(words) + 1):
            period = smallest_period(words[start:end])
            grows = (start and words[start - 1] == words[start - 1 + period]
                     or end < len(words) and words[end] == words[end - period])
            if end - start >= least_repeats * period and not grows:
                found.append((start, end - start, period))
    return found


def test_runs_equal_those_found_by_trial():
    draw = random.Random(11)
    for case in range(150):
        words = [draw.choice("ab" if case % 2 else "abcd") for _ in range(draw.randrange(0, 12))]
        for _ in range(draw.randrange(0, 3)):
            part = [draw.choice("abc") for _ in range(draw.randrange(1, 6))]
            words += (part * 6)[:draw.randrange(1, 6 * len(part) + 1)] + [draw.choice("ab")] * draw.randrange(0, 3)
        for least in ((4, 2), (6, 3), (8, 3)):
            assert find_runs(words, *least) == runs_by_trial(words, *least), (words, least)


def test_a_run_of_exactly_the_least_length_counts():
    passage = [str(i) for i in range(8)]
    assert find_runs(["x", *passage * 3, "y"]) == [(1, 24, 8)]
    assert find_runs(["x", *(passage * 3)[:-1], "y"]) == []


def test_words_after_the_first_period_go():
    words = "so la la la la end".split()
    assert without_repeats(words, find_runs(words, 4, 2)) == ["so", "la", "end"]


def test_documents_of_all_kinds(spark, odd_docs):
    chant = spark.createDataFrame([(20, "Oh\n" + "we go  on\t" * 9 + "home", "en", "a", 1)], odd_docs.schema)
    rows = periodic_runs(odd_docs.unionByName(chant)).collect()
    assert len(rows) == odd_docs.count() + 1
    found = {r.doc_id: r for r in rows}
    assert found[1].n_words == found[2].n_words == found[3].n_words == 0 and found[1].collapsed == ""
    assert found[4].n_words == 30_000 and found[9].collapsed == "two words"
    assert [tuple(run) for run in found[20].runs] == [(1, 27, 3)] and found[20].collapsed == "Oh we go on home"
    assert periodic_runs(odd_docs.limit(0)).count() == 0
