"""Intake checks: which entries are rejected, and what each delivery brought.

Deliveries arrive in batches; a load sometimes runs twice, so whole rows
repeat under the same ``entry_id``.  These jobs count rows, distinct entries,
repeats, rejects and late entries per batch, channel and period, so that
problems can be corrected at the source before payroll runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpay.operators import entries as E
from shiftpay.operators.periods import period_closes, with_period
from shiftpay.sources import tables as T


def timesheet_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct entry the payroll would reject, with its first failed check."""
    return E.timesheet_validation(T.shift_entries(spark, tables_dir))


def _per_entry(entries: DataFrame, extra: list[str]) -> DataFrame:
    """One row per entry_id: copies received, validity, work date and ``extra`` fields.

    Copies of an entry are identical, so grouping by the entry and its fields
    is grouping by the entry -- a hash aggregation on keys, with a count.
    """
    parsed = E.parse_entries(entries.select("entry_id", *E.TEXT_FIELDS, *extra))
    return (parsed.select("entry_id", (F.col("code") == 0).alias("valid"), F.col("date").alias("work_date"),
                          *extra)
            .groupBy("entry_id", "valid", "work_date", *extra)
            .agg(F.count(F.lit(1)).alias("copies")))


def batch_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery batch: rows received, distinct entries, repeated rows and invalid entries."""
    per_entry = _per_entry(T.shift_entries(spark, tables_dir), ["batch_id", "submitted_at"])
    return per_entry.groupBy("batch_id").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("entries"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid_entries"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"))


def channel_intake_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and submission period: entries received, invalid, repeated and late.

    An entry's period here is the one containing the date it was submitted;
    lateness is judged against the cut-off of its work date's period.
    """
    periods = T.pay_periods(spark, tables_dir)
    per_entry = _per_entry(T.shift_entries(spark, tables_dir), ["channel", "submitted_at"])
    per_entry = with_period(per_entry.withColumn("submit_day", F.to_date("submitted_at")),
                            periods, date_col="submit_day", how="left")
    closes = (period_closes(periods).withColumnRenamed("day", "work_date")
              .withColumnRenamed("period_id", "work_period_id"))
    per_entry = per_entry.join(closes, "work_date", how="left")
    late = F.col("valid") & F.col("closes_at").isNotNull() & (F.col("submitted_at") > F.col("closes_at"))
    return per_entry.groupBy("channel", "period_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count(F.when(late, 1)).alias("late"))
