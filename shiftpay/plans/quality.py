"""Data-quality jobs over shift entries: repeats, overlaps, identities, workload shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpay.operators import entries as E
from shiftpay.operators import name_pairs as N
from shiftpay.operators import pay as P
from shiftpay.operators import quality as Q
from shiftpay.operators import stretches as D
from shiftpay.sources import tables as T


def _shifts(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    return Q.with_absolute_minutes(E.valid_shifts(T.shift_entries(spark, tables_dir), list(extra)))


def resubmitted_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts submitted more than once under different entries (each is paid)."""
    return Q.resubmitted(_shifts(spark, tables_dir, ["submitted_at"]))


def overlapping_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts that overlap other shifts of the same person, with the overlap in minutes."""
    return Q.overlaps(_shifts(spark, tables_dir))


def name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids that appear with more than one name spelling."""
    return Q.name_conflicts(T.shift_entries(spark, tables_dir))


def person_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and name spellings linked through shared entries, as identity clusters."""
    return Q.identity_clusters(T.shift_entries(spark, tables_dir))


def similar_name_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that may belong to one worker: their names are equal or differ by a typing error."""
    return N.similar_ids(T.shift_entries(spark, tables_dir))


def longest_work_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's longest run of consecutive days with work."""
    return Q.work_streaks(E.valid_shifts(T.shift_entries(spark, tables_dir)))


def shift_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shifts (and persons) have each length in quarter hours."""
    shifts = E.valid_shifts(T.shift_entries(spark, tables_dir))
    duration = ((F.col("end_min") - F.col("start_min")) / 15).cast("bigint")
    return (shifts.withColumn("duration_qh", duration)
            .groupBy("duration_qh")
            .agg(F.count(F.lit(1)).alias("shifts"),
                 F.count_distinct(*P.PERSON).alias("persons")))


def staffing_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts on duty, persons and worked minutes per wall-clock hour."""
    return Q.hourly_staffing(_shifts(spark, tables_dir))


def duty_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's unbroken stretches of duty, the rest after each, and the time paid more than once."""
    return D.duty_stretches(_shifts(spark, tables_dir))
