"""Estimates per pay period from mergeable sketches.

Distinct counts use Spark's HLL sketch (Apache DataSketches, which keeps
small sets exactly and switches to registers as they grow) and quantiles use
Spark's approximate percentile sketch; both aggregate map-side into small
bounded buffers, so a period holding most of the data costs no more than any
other, and sketches of periods could be merged into longer spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpay.functions.timesheet import elapsed_hours
from shiftpay.operators import entries as E
from shiftpay.operators import pay as P
from shiftpay.operators.periods import with_period
from shiftpay.sources import tables as T

# log2 of the HLL sketch's register count: relative standard error about
# 1.04 / sqrt(2 ** 16) = 0.4%, so the 2% allowance is five errors.
HLL_LG_K = 16
# Accuracy of the percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def approx_active_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct persons with a valid shift in each period."""
    shifts = with_period(E.valid_shifts(T.shift_entries(spark, tables_dir)), T.pay_periods(spark, tables_dir))
    return shifts.groupBy("period_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("person_id", "person_name"), HLL_LG_K))
        .cast("double").alias("active_persons"))


def _quantiles(df: DataFrame, value: str, count_name: str, names: list[str]) -> DataFrame:
    q = F.percentile_approx(F.col(value), QUANTILES, PERCENTILE_ACCURACY)
    return (df.groupBy("period_id")
            .agg(F.count(F.lit(1)).alias(count_name), q.alias("q"))
            .select("period_id", count_name,
                    *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)]))


def submission_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of hours from shift end to submission, per period."""
    shifts = E.with_timestamps(E.valid_shifts(T.shift_entries(spark, tables_dir), ["submitted_at"]))
    lags = with_period(shifts, T.pay_periods(spark, tables_dir)).withColumn(
        "lag_hours", elapsed_hours(F.col("end_ts"), F.col("submitted_at")))
    return _quantiles(lags, "lag_hours", "entries", ["p50_lag_hours", "p90_lag_hours", "p99_lag_hours"])


def daily_hours_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of daily worked quarter hours, per period."""
    days = P.daily_hours(P.shift_bands(E.valid_shifts(T.shift_entries(spark, tables_dir))))
    return _quantiles(with_period(days, T.pay_periods(spark, tables_dir)), "total_qh", "person_days",
                      ["p50_qh", "p90_qh", "p99_qh"])
