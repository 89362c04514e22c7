"""Unbroken stretches of duty from shifts that overlap or touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftpay.operators.quality import PERSON, minutes_to_ts


def _joined(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Join the intervals of each ``keys`` group that overlap or touch.

    In order of their starts, an interval opens a new stretch when it starts after
    the greatest end so far.
    """
    in_order = Window.partitionBy(*keys).orderBy("start_abs")
    so_far = F.max("end_abs").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start_abs") > so_far, F.lit(True)).cast("int")
    return (parts.withColumn("opens", opens).withColumn("stretch", F.sum("opens").over(in_order))
            .groupBy(*keys, "stretch")
            .agg(F.min("start_abs").alias("start_abs"), F.max("end_abs").alias("end_abs"),
                 F.sum("entries").alias("entries"), F.sum("paid_minutes").alias("paid_minutes"))
            .drop("stretch"))


def duty_stretches(shifts: DataFrame) -> DataFrame:
    """Each person's stretches of duty, from shifts with ``start_abs`` and ``end_abs``.

    Shifts with the same start are summed first and the shifts of one date joined next,
    so that a shared account's shifts are spread over many tasks.  What remains for the
    last step are a person's stretches within dates, which the calendar bounds.
    """
    starts = (shifts.groupBy(*PERSON, "work_date", "start_abs")
              .agg(F.max("end_abs").alias("end_abs"), F.count(F.lit(1)).alias("entries"),
                   F.sum(F.col("end_abs") - F.col("start_abs")).alias("paid_minutes")))
    stretches = _joined(_joined(starts, [*PERSON, "work_date"]), PERSON)
    following = F.lead("start_abs").over(Window.partitionBy(*PERSON).orderBy("start_abs"))
    return stretches.select(
        *PERSON, minutes_to_ts(F.col("start_abs")).alias("stretch_start"), minutes_to_ts(F.col("end_abs")).alias("stretch_end"),
        "entries", (F.col("end_abs") - F.col("start_abs")).alias("duty_minutes"), "paid_minutes",
        (following - F.col("end_abs")).alias("rest_minutes"))
