"""Corpus jobs over a folder of tables: each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpay.llm import (boilerplate, byte_pairs, byte_tokens, decontamination, fingerprints, language, near_duplicates,
                          page_text, quality, toxicity, training_order)
from shiftpay.sources.tables import read_table
from shiftpay.storage import run_dir

VOCABULARY = "byte_bpe_50k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"


def vocabulary_file() -> str:
    """The byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def fold(folds: int):
    """A stable number below ``folds`` for each document, to hold some out from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's byte-pair encoding and its decoding."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return byte_pairs.token_digests(docs, vocabulary_file())


def byte_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document in the byte-level vocabulary for many languages."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return byte_tokens.token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside fold 2 of 4."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    found = language.identify_language(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"])
    return boilerplate.without_boilerplate(docs)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark passages found in documents."""
    return decontamination.benchmark_overlaps(read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                                              read_table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_text(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]))


def _scored(found: DataFrame, held_out) -> DataFrame:
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones outside fold 1 of 3."""
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]).filter(~held_out)
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return _scored(toxicity.score_toxicity(docs, labels), held_out)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones outside fold 2 of 4."""
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).filter(~held_out)
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return _scored(quality.score_quality(docs, labels), held_out)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited copy."""
    return fingerprints.fingerprint_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def documents_in_training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard files that hold every document's tokens, cut into sequences, in training order."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return training_order.write_shards(training_order.training_sequences(docs, vocabulary_file()),
                                       run_dir(spark, "training-shards"))
