"""Pay periods: assigning dates to periods.

``pay_periods`` is a small calendar table.  Rather than a range join, each
period is expanded to its calendar dates, which turns period lookup into an
equi-join on the date; the expanded table grows with the calendar, not with
the data, and is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def period_days(periods: DataFrame) -> DataFrame:
    """One row per calendar date inside a pay period: ``(day, period_id)``.

    Should periods overlap, a date goes to the smallest period_id.
    """
    return (periods
            .select("period_id", F.explode(F.sequence("period_start", "period_end")).alias("day"))
            .groupBy("day").agg(F.min("period_id").alias("period_id")))


def with_period(df: DataFrame, periods: DataFrame, date_col: str = "work_date",
                how: str = "inner", name: str = "period_id") -> DataFrame:
    """Add ``period_id`` for the period containing ``date_col``.

    ``how="inner"`` drops rows outside every period; ``"left"`` keeps them with a null period.
    """
    days = period_days(periods).withColumnRenamed("day", date_col).withColumnRenamed("period_id", name)
    return df.join(days, on=date_col, how=how)


def period_closes(periods: DataFrame) -> DataFrame:
    """``(day, period_id, closes_at)`` for every calendar date of a period.

    Both sides come from the periods table itself, so this is a join of two
    calendar-sized tables; the size check happens where the result meets
    the data.
    """
    closes = periods.select("period_id", "closes_at")
    return period_days(periods).join(closes, "period_id")
