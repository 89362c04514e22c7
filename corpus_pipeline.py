"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns documents with the same columns; the last one
returns token ids.  Stages take extra columns of any name and hand them on; repeated rows,
null texts and empty tables are fine: a null text has no language and goes in the first
stage, and no documents give no token ids.  ``run`` writes every stage's result to the shared folder, so
a failed run loses one stage at most, and a stage's plan starts at files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpay.llm import boilerplate, byte_pairs, decontamination, language, near_duplicates
from shiftpay.llm.columns import unused
from shiftpay.llm.jobs import vocabulary_file
from shiftpay.sources.tables import read_table
from shiftpay.storage import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in any language; name the language where it was missing."""
    found = language.predict(language.learn_prototypes(docs))
    own = unused(docs, "_found")
    return (docs.withColumn(own, found).filter(F.col(f"{own}.lang") != language.UNKNOWN)
            .withColumn("lang", F.coalesce("lang", f"{own}.lang")).select(*docs.columns))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the lines that a source repeats on many documents."""
    kept = boilerplate.without_boilerplate(docs, count=unused(docs, "lines_dropped"))
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    encoded = byte_pairs.encode_documents(docs.select("doc_id", "lang", "source", "text"), vocabulary_file())
    return (byte_pairs.decode_documents(encoded, vocabulary_file())
            .select("doc_id", "lang", "source", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
                    (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes")))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
