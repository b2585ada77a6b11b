"""A text corpus from raw documents to training sequences.

Each stage works on all that the one before it kept. ``run`` writes every
stage's result to the shared folder and reads it back, so a lost executor
never sends the work back more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm import decontamination, jobs, language, line_dedup, near_duplicates, packing
from cohortflow.session import new_folder, remove_folder, scratch


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without any letter go."""
    return language.drop_unidentified(docs, language.learn_filter(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each line that repeats or nearly repeats an earlier one taken out."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by 3 or fewer bits."""
    return near_duplicates.drop_near_duplicates(docs, width=3, max_bits=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents left, in sequences of 4096 tokens, with their token ids."""
    # By now executors hold much memory from the stages before, so this one takes less.
    return packing.pack_documents(docs, jobs.vocabulary("word_bpe_49k.json"), jobs.END_ID, max_words=300_000)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_identified),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; only the last one's result stays stored."""
    docs, before = jobs.table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        with scratch(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(folder)
        docs = spark.read.schema(result.schema).parquet(folder)
        if before:
            remove_folder(spark, before)
        before = folder
    return docs
