"""Each stage of the payroll chain as its own job.

These expose the intermediate relations of the payroll run -- parsed
intervals, band boundaries, durations, bands, person-day totals, overtime
tiers, base split, daily pay and person totals -- so each rule can be
inspected and tested on the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpay.functions import timesheet as ts
from shiftpay.operators import entries as E
from shiftpay.operators import pay as P
from shiftpay.sources import tables as T


def _shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.valid_shifts(T.shift_entries(spark, tables_dir))


def _days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.priced_days(_shifts(spark, tables_dir))


def shift_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid entry with wall-clock start and end; the end rolls to the next day unless later."""
    return E.shift_intervals(T.shift_entries(spark, tables_dir))


def shift_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid shift's work date and its four day/evening band boundaries."""
    d = F.col("work_date")
    return _shifts(spark, tables_dir).select(
        "entry_id", "work_date",
        ts.minutes_to_ts(d, F.lit(6 * 60)).alias("day_start_ts"),
        ts.minutes_to_ts(d, F.lit(18 * 60)).alias("day_end_ts"),
        ts.minutes_to_ts(d, F.lit(30 * 60)).alias("next_day_start_ts"),
        ts.minutes_to_ts(d, F.lit(42 * 60)).alias("next_day_end_ts"))


def shift_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid shift's length in whole quarter hours and in minutes."""
    minutes = (F.col("end_min") - F.col("start_min")).cast("bigint")
    return _shifts(spark, tables_dir).select(
        "entry_id", (minutes / 15).cast("bigint").alias("duration_qh"), minutes.alias("minutes"))


def shift_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid shift split into day, evening-before and evening-after quarter hours."""
    return P.shift_bands(_shifts(spark, tables_dir)).select(
        "entry_id", "person_id", "person_name", "work_date",
        "day_qh", "before_qh", "after_qh", "band_case")


def band_case_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid shifts and their banded quarter hours per band case."""
    return (P.shift_bands(_shifts(spark, tables_dir))
            .groupBy("band_case")
            .agg(F.count(F.lit(1)).alias("shifts"),
                 F.sum("day_qh").alias("day_qh"),
                 F.sum("before_qh").alias("before_qh"),
                 F.sum("after_qh").alias("after_qh")))


def daily_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banded quarter-hour totals per person and work date."""
    return P.daily_hours(P.shift_bands(_shifts(spark, tables_dir))).select(
        *P.PERSON_DAY, "day_qh", "before_qh", "after_qh", "total_qh", "shifts")


def overtime_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overtime flag and the +25%, +50% and +100% tiers per person-day."""
    return P.allocate(P.daily_hours(P.shift_bands(_shifts(spark, tables_dir)))).select(
        *P.PERSON_DAY, "total_qh", "has_overtime", *P.TIER_COLUMNS)


def base_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight hours of each person-day split into regular and evening time."""
    return P.allocate(P.daily_hours(P.shift_bands(_shifts(spark, tables_dir)))).select(
        *P.PERSON_DAY, "regular_qh", "evening_qh")


def daily_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact regular, evening and overtime pay per person-day."""
    return _days(spark, tables_dir).select(
        *P.PERSON_DAY, "regular_pay", "evening_pay", "overtime_pay", "total_pay")


def person_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's exact pay sums over the whole input."""
    return P.person_totals(_days(spark, tables_dir))
