"""Statistics of whole texts as column expressions, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def count_of(characters: str) -> Column:
    """How many characters of `_rest` belong to the class `characters`."""
    return F.regexp_count("_rest", F.lit(f"[{characters}]")).cast("long")


def with_statistics(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with counts of their `text`; a null text has no words and no lines.

    * n_words, word_chars: runs of characters other than ASCII white space, and their code points
    * n_symbols, n_upper, n_marks, n_digits: of `#*$%&|<>`, A-Z, `!?`, 0-9
    * n_lines, n_dup_lines: lines that hold a word, and those equal to an earlier one
    * n_repeat_words: words that lie in an 8-word window found twice or more in the text

    Windows are compared by 64-bit hashes. A text is held by the task that reads it; nothing is
    shuffled. Columns of `docs` with the names above are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_upper", "n_marks", "n_digits", "n_lines",
             "n_dup_lines", "n_repeat_words"]
    spaces = F.lit(SPACES)
    docs = docs.drop(*names).withColumn("_text", F.coalesce("text", F.lit("")))
    trimmed = F.btrim("_text", spaces)
    docs = docs.withColumns({
        "_rest": F.regexp_replace("_text", "[a-z\\x20\\x7F-\\x{10FFFF}]+", ""),  # what is left to count is short
        "_words": F.when(trimmed != "", F.split(trimmed, "[\\x20\\x09-\\x0D]+")).otherwise(F.array().cast("array<string>")),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, spaces) != ""),
    })
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": count_of(SYMBOLS), "n_upper": count_of("A-Z"), "n_marks": count_of("!?"),
        "n_digits": count_of("0-9"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
    })
    windows = F.transform(F.sequence(F.lit(1), F.size("_hashes") - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW)))
    docs = docs.withColumn("_windows", F.when(F.col("n_words") > WINDOW, windows))
    docs = docs.withColumn("_windows", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("_windows", lambda w, i: (F.get("_windows", i - 1)["h"] == w["h"])
                     | (F.get("_windows", i + 1)["h"] == w["h"]))
    starts = F.sort_array(F.transform(twice, lambda w: w["i"]))
    nothing = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(starts, nothing, lambda seen, i: F.struct(
        i.alias("last"), (seen["n"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("n")))["n"]
    docs = docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return docs.drop("_text", "_rest", "_words", "_lines", "_hashes", "_windows")
