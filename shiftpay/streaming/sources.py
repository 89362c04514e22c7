"""Streaming sources: folders where new Parquet files of input rows land.

A micro-batch takes every file that has landed since the one before, so what a
delivery costs does not depend on how many files it comes in.  With
``files_per_trigger`` files are taken oldest first, so many at a time.  Spark's
checkpoint records which files each micro-batch read, so a restarted query
resumes with the first file it has not committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENTRY_SCHEMA = ("entry_id bigint, person_name string, person_id string, work_date string, "
                "start_time string, end_time string, channel string, note string, batch_id bigint, "
                "submitted_at timestamp_ntz")
LINE_SCHEMA = "line_id bigint, file_name string, line_no int, content string, received_at timestamp_ntz"
CORRECTION_SCHEMA = ("correction_id bigint, entry_id bigint, op string, new_start string, new_end string, "
                     "reason string, corrected_at timestamp_ntz")

MESSAGE_SCHEMA = ("message_id bigint, kind string, entry_id bigint, person_name string, person_id string, "
                  "work_date string, start_time string, end_time string, sent_at timestamp_ntz, arrived_at timestamp_ntz")


def landing_stream(spark: SparkSession, landing_glob: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows in Parquet files arriving under ``landing_glob``."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_glob)


def entry_stream(spark: SparkSession, landing_glob: str, files_per_trigger: int | None = None) -> DataFrame:
    return landing_stream(spark, landing_glob, ENTRY_SCHEMA, files_per_trigger)


def line_stream(spark: SparkSession, landing_glob: str, files_per_trigger: int | None = None) -> DataFrame:
    return landing_stream(spark, landing_glob, LINE_SCHEMA, files_per_trigger)


def correction_stream(spark: SparkSession, landing_glob: str, files_per_trigger: int | None = None) -> DataFrame:
    return landing_stream(spark, landing_glob, CORRECTION_SCHEMA, files_per_trigger)


def message_stream(spark: SparkSession, landing_glob: str, files_per_trigger: int | None = None) -> DataFrame:
    return landing_stream(spark, landing_glob, MESSAGE_SCHEMA, files_per_trigger)
