"""The corpus operators as jobs over a folder of tables, with production settings.

Each job takes a session and the folder that holds the tables as Parquet,
and applies one operator to every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import (
    decontamination,
    language,
    line_dedup,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    repeated_passages,
    secret_scan,
    shared,
    source_divergence,
    token_files,
)
from cohortflow.session import new_folder

# Ends a document in the 49k word vocabulary.
END_ID = 2


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def write_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and read them back: each document's place, length and checksum."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(table(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json"), END_ID)
    ids = token_files.read_token_files(spark, path)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens: each piece's place and checksum."""
    return digest_pieces(
        packing.pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), END_ID)
    )


def digest_pieces(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents and judge them by rules whose cutoffs reject few good texts of any language."""
    return quality_rules.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and the group of near duplicates it belongs to."""
    groups = near_duplicates.near_duplicates(table(spark, folder, "documents"), width=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a filter learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    found = language.identify(F.col("text"), language.learn_filter(docs))
    return docs.select("doc_id", shared.held_out("doc_id").alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, by a model learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = quality_model.learn_quality(docs, table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id", shared.held_out("doc_id").alias("held_out"), quality_model.quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: known forms, and strings that look random to a tokenizer."""
    found = secret_scan.scan(F.col("text"), vocabulary("byte_bpe_50k.tiktoken"))
    return table(spark, folder, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a passage of the benchmark, and which."""
    return decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all documents that repeat an earlier one, exactly or nearly, and where that stands."""
    return line_dedup.find_repeated_lines(table(spark, folder, "documents"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's wording lies from that of the others in its language, and its telling terms."""
    return source_divergence.audit_sources(table(spark, folder, "documents"))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 400 bytes or more that stand elsewhere too: what went, and a checksum of the rest."""
    found = repeated_passages.cut_repeats(table(spark, folder, "documents"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
