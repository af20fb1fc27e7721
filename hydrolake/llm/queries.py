"""The operators applied to the tables of a data set folder, with their production parameters.

Each function takes the session and a folder that holds `documents.parquet`, `labels.parquet`,
`benchmark.parquet` and `pages.parquet`, and returns one row per document, piece or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.llm.decontamination import find_items
from hydrolake.llm.labelled import held_out
from hydrolake.llm.language_model import score_texts
from hydrolake.llm.main_text import extract_main_text
from hydrolake.llm.near_duplicates import near_duplicates
from hydrolake.llm.packing import pack, token_pieces
from hydrolake.llm.quality_model import score_quality
from hydrolake.llm.quality_rules import judge
from hydrolake.llm.sharding import shard
from hydrolake.llm.subwords import tokenizer_json
from hydrolake.llm.token_files import read_token_files, write_token_files
from hydrolake.llm.toxicity import score_toxicity
from hydrolake.llm.url_rules import judge_urls
from hydrolake.session import run_dir
from hydrolake.sources.tables import table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in newly written token files, with a checksum of its ids as read back."""
    path = run_dir(spark, "token-files")
    write_token_files(table(spark, root, "documents"), path, tokenizer_json("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality by the additive model; `predicted` is 1 from a score of 0.3."""
    scored = score_quality(table(spark, root, "documents"), table(spark, root, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text statistics, and whether the quality rules keep it."""
    return judge(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce("kept", F.lit(False)).alias("kept"), "distance")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents' tokens in training sequences of 2048, by piece, with a checksum of each piece's ids."""
    pieces = token_pieces(table(spark, root, "documents"), tokenizer_json("word_bpe_49k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; `predicted` is 1 from a score of 0.5."""
    scored = score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by at most one, copies together."""
    return shard(table(spark, root, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host and path, and whether the URL rules allow or block it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return judge_urls(table(spark, root, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates: 85 % of the three-word shingles in common."""
    return near_duplicates(table(spark, root, "documents"), words_each=3, percent=85)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence of a benchmark item in a document; documents without one have no row."""
    return find_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability by a language model of the documents that aren't held out."""
    docs, test = table(spark, root, "documents"), held_out(remainder=1)
    scored = score_texts(docs, docs.where(~test), tokenizer_json("byte_bpe_50k.json"))
    return scored.select("doc_id", test.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its number of characters."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
