import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Texts of words made up for the tests, repeatable by seed."""
    def write(seed, n):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice(("ka", "lo", "mi", "ter", "un", "sa")) for _ in range(draw.randrange(1, 5)))
                        for _ in range(n))
    return write


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Rows with nulls, empty and very long texts, repeats, and columns named like the operators' own."""
    rows = [(1, None, None, None, 5), (2, "", "en", "a", 5), (3, " \n\t ", "en", None, 5), (4, prose(1, 30_000), "en", "a", 5),
            (5, "x" * 200_000, None, "a", 5), (6, prose(2, 60), "en", "a", 5), (7, prose(2, 60), "en", "a", 5),
            (7, prose(2, 60), "en", "a", 5), (None, prose(3, 50), "en", "a", 5), (9, "two words", "en", "a", 5),
            (10, "caf\u00e9\u00a0\u2003na\u00efve  \x1c\u3000end", "fr", "b", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int").withColumnRenamed(
        "score", "n_words")
