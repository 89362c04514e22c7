"""What people are paid too much or too little because of how their shifts were submitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpay.operators import entries as E
from shiftpay.operators import pay as P
from shiftpay.operators.periods import with_period
from shiftpay.plans.periods import PERIOD_PERSON
from shiftpay.sources import tables as T

BANDS = ["day_qh", "before_qh", "after_qh"]


def _day_pay(*bands: str):
    day, before, after = map(F.col, bands)
    return P.day_total_pay(day + before + after, day, before)


def _rounded(amount: str, other: str) -> list:
    """Both amounts in cents, and the exact difference, first minus second, in cents."""
    return [P.cents(F.col(amount)).alias(amount), P.cents(F.col(other)).alias(other),
            P.cents(F.col(amount) - F.col(other)).alias("difference")]


def name_split_pay(shifts: DataFrame) -> DataFrame:
    """Pay of ids with several name spellings: each spelling by itself, and all as one person.

    Days are summed by spelling first.  The ids' days are then priced once more from
    those sums, so a shared account's shifts are read once.
    """
    by_name = (P.shift_bands(shifts).groupBy(*P.PERSON_DAY).agg(*[F.sum(c).alias(c) for c in BANDS])
               .withColumn("split", _day_pay(*BANDS)))
    names = (by_name.select(*P.PERSON).distinct().groupBy("person_id").agg(F.count(F.lit(1)).alias("names"))
             .filter("names > 1"))
    by_day = (by_name.groupBy("person_id", "work_date")
              .agg(*[F.sum(c).alias(c) for c in BANDS], F.sum("split").alias("split"), F.count(F.lit(1)).alias("spellings"))
              .withColumn("merged", _day_pay(*BANDS)))
    return (by_day.groupBy("person_id")
            .agg(F.count(F.when(F.col("spellings") > 1, 1)).alias("split_days"),
                 F.sum("split").alias("salary_split"), F.sum("merged").alias("salary_merged"))
            .join(names, "person_id")
            .select("person_id", "names", "split_days", *_rounded("salary_merged", "salary_split"))
            .select("person_id", "names", "split_days", "salary_split", "salary_merged", "difference"))


def name_split_pay_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ids under several name spellings lose or gain, since overtime is judged for each spelling."""
    return name_split_pay(E.valid_shifts(T.shift_entries(spark, tables_dir)))


def resubmission_pay(shifts: DataFrame) -> DataFrame:
    """Pay per period and person as it is, and with every shift counted once however often it was submitted.

    ``shifts`` carry ``period_id``.  Equal shifts are counted before days are summed, so
    both day totals come from one aggregation.
    """
    once = P.shift_bands(shifts.groupBy("period_id", *P.PERSON_DAY, "start_min", "end_min")
                         .agg(F.count(F.lit(1)).alias("times")))
    days = once.groupBy("period_id", *P.PERSON_DAY).agg(
        *[F.sum(c).alias(c) for c in BANDS], *[F.sum(F.col(c) * F.col("times")).alias(f"paid_{c}") for c in BANDS],
        F.sum(F.col("times") - 1).alias("extra"))
    return (days.withColumns({"once": _day_pay(*BANDS), "paid": _day_pay(*[f"paid_{c}" for c in BANDS])})
            .groupBy(*PERIOD_PERSON)
            .agg(F.sum("paid").alias("salary_paid"), F.sum("once").alias("salary_once"), F.sum("extra").alias("extra_entries"))
            .filter("extra_entries > 0")
            .select(*PERIOD_PERSON, *_rounded("salary_paid", "salary_once"), "extra_entries"))


def resubmission_overpay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the payroll pays extra because shifts were submitted more than once."""
    shifts = E.valid_shifts(T.shift_entries(spark, tables_dir))
    return resubmission_pay(with_period(shifts, T.pay_periods(spark, tables_dir)))
