"""From raw documents to packed training sequences, in five stages.

Each stage takes the rows that the one before kept. Its result is written as Parquet and read again
for the next stage, so a lost executor costs one stage's tasks at most:

1. quality rules: texts unlike their language and source go
2. quality classifier: texts that a person would probably call bad go
3. near duplicates: one document of each group of near copies stays
4. benchmark decontamination: documents with a test item in them go
5. packing: what is left becomes token sequences of 2048
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.llm.decontamination import without_items
from hydrolake.llm.near_duplicates import near_duplicates
from hydrolake.llm.packing import pack, token_pieces
from hydrolake.llm.quality_model import score_quality
from hydrolake.llm.quality_rules import judge
from hydrolake.llm.subwords import tokenizer_json
from hydrolake.session import delete_folder, stage, staged_tables
from hydrolake.sources.tables import table


Step = Callable[[SparkSession, DataFrame, str], DataFrame]
_left: list[str] = []  # folders that the stage before staged for itself


def after_cleaning(step: Step) -> Step:
    """The stage `step`, which first deletes what the one before staged, except what `docs` still reads."""
    @wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        read = docs.inputFiles() if _left else []
        for folder in _left:
            if not any(folder in file for file in read):
                delete_folder(spark, folder)
        with staged_tables() as made:
            result = step(spark, docs, root)
        _left[:] = made
        return result
    return run_step


@after_cleaning
def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return judge(docs, keep_text=True).where("kept").select(*docs.columns)


@after_cleaning
def quality_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with a quality score of 0.3 or more."""
    scored = score_quality(docs, table(spark, root, "labels"), keep_text=True)
    return scored.where("score >= 0.3").select(*docs.columns)


@after_cleaning
def near_duplicate_removal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by 80 % equal five-word shingles. Rows with a null doc_id all stay."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


@after_cleaning
def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in which no benchmark item occurs."""
    return without_items(docs, table(spark, root, "benchmark"))


@after_cleaning
def sequence_packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents with their token ids, and their places in sequences of 2048 tokens."""
    return pack(token_pieces(docs, tokenizer_json("word_bpe_49k.json")))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicate_removal),
    ("benchmark_decontamination", benchmark_decontamination),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of the data set folder `root`; returns the packed pieces."""
    docs = table(spark, root, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, root), name)
    return docs
