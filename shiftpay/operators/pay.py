"""From valid shifts to priced person-days, person totals and the wage report.

The chain is built only from projections and two hash aggregations:

    shifts -> bands per shift -> sum per person-day -> allocate base and
    overtime tiers -> price -> sum per person -> round -> report

A person is the pair (trimmed id, trimmed name); a person-day is a person and
the date a shift starts on.  Every aggregation has a partial (map-side) and a
final step, so a person with very many shifts -- such as a pooled account --
never sends more than one row per map task to the reducer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftpay.functions import bands as B
from shiftpay.policy import STANDARD, PayPolicy

PERSON = ["person_id", "person_name"]
PERSON_DAY = ["person_id", "person_name", "work_date"]
TIER_COLUMNS = ["ot25_qh", "ot50_qh", "ot100_qh"]


def money(scale: int = 6) -> str:
    return f"decimal(38,{scale})"


def rate_lit(rate: Decimal) -> Column:
    return F.lit(rate.normalize() if rate == rate.to_integral() else rate)


def shift_bands(shifts: DataFrame, corrected: bool = False) -> DataFrame:
    """Add ``day_qh``, ``before_qh``, ``after_qh`` and ``band_case`` to valid shifts."""
    s, e = F.col("start_min"), F.col("end_min")
    return shifts.withColumns({
        "day_qh": B.day_qh(s, e, corrected),
        "before_qh": B.before_qh(s, e),
        "after_qh": B.after_qh(s, e),
        "band_case": B.band_case(s, e),
    })


def daily_hours(banded: DataFrame, extra_sums: list[str] | tuple[str, ...] = (),
                extra_keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Sum banded shifts per person-day; ``shifts`` counts the entries summed.

    ``extra_keys`` may name columns that the work date determines (such as
    its pay period) to carry them through the aggregation.
    """
    sums = [F.sum(c).alias(c) for c in ["day_qh", "before_qh", "after_qh", *extra_sums]]
    return (banded.groupBy(*PERSON_DAY, *extra_keys)
            .agg(*sums, F.count(F.lit(1)).alias("shifts"))
            .withColumn("total_qh", F.col("day_qh") + F.col("before_qh") + F.col("after_qh")))


def allocate(daily: DataFrame, policy: PayPolicy = STANDARD) -> DataFrame:
    """Add the base split (regular, evening) and the overtime tiers to person-days."""
    cols = B.allocation(F.col("total_qh"), F.col("day_qh"), F.col("before_qh"), policy)
    return daily.withColumns({**cols, "has_overtime": F.col("total_qh") > policy.base_qh})


def pay_columns(policy: PayPolicy = STANDARD) -> dict[str, Column]:
    """Exact regular, evening and overtime pay of an allocated person-day."""
    t = money(policy.money_scale)
    regular = (F.col("regular_qh") * rate_lit(policy.regular_rate)).cast(t)
    evening = (F.col("evening_qh") * rate_lit(policy.evening_rate)).cast(t)
    overtime = (F.col("ot25_qh") * rate_lit(policy.tier1_rate)
                + F.col("ot50_qh") * rate_lit(policy.tier2_rate)
                + F.col("ot100_qh") * rate_lit(policy.tier3_rate)).cast(t)
    return {"regular_pay": regular, "evening_pay": evening, "overtime_pay": overtime}


def day_total_pay(total: Column, day: Column, before: Column, policy: PayPolicy = STANDARD) -> Column:
    """Exact total pay of a person-day from its total, day and before quarter hours."""
    q = B.allocation(total, day, before, policy)
    return (q["regular_qh"] * rate_lit(policy.regular_rate) + q["evening_qh"] * rate_lit(policy.evening_rate)
            + q["ot25_qh"] * rate_lit(policy.tier1_rate) + q["ot50_qh"] * rate_lit(policy.tier2_rate)
            + q["ot100_qh"] * rate_lit(policy.tier3_rate)).cast(money(policy.money_scale))


def price(allocated: DataFrame, policy: PayPolicy = STANDARD) -> DataFrame:
    """Add ``regular_pay``, ``evening_pay``, ``overtime_pay`` and ``total_pay``."""
    t = money(policy.money_scale)
    return (allocated.withColumns(pay_columns(policy))
            .withColumn("total_pay", (F.col("regular_pay") + F.col("evening_pay")
                                      + F.col("overtime_pay")).cast(t)))


def priced_days(shifts: DataFrame, policy: PayPolicy = STANDARD,
                extra_keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Valid shifts to priced person-days with all quarter-hour columns."""
    daily = daily_hours(shift_bands(shifts, policy.corrected), extra_keys=extra_keys)
    return price(allocate(daily, policy), policy)


def person_totals(days: DataFrame, policy: PayPolicy = STANDARD) -> DataFrame:
    """Exact pay sums per person over every person-day given; ``days`` counts them."""
    t = money(policy.money_scale)
    return days.groupBy(*PERSON).agg(
        F.sum("regular_pay").cast(t).alias("regular_pay"),
        F.sum("evening_pay").cast(t).alias("evening_pay"),
        F.sum("overtime_pay").cast(t).alias("overtime_pay"),
        F.count(F.lit(1)).alias("days"))


def cents(col: Column) -> Column:
    """Round an exact amount half up to cents."""
    return F.round(col, 2).cast("decimal(38,2)")


def wage_report(totals: DataFrame) -> DataFrame:
    """Each person's wage with its evening and overtime parts, in cents, as doubles.

    ``salary`` is rounded once from the exact sum of the three parts, not
    from the rounded parts.  Rows are not ordered here; writers sort.
    """
    salary = F.col("regular_pay") + F.col("evening_pay") + F.col("overtime_pay")
    return totals.select(
        *PERSON,
        cents(salary).cast("double").alias("salary"),
        cents(F.col("evening_pay")).cast("double").alias("evening_part"),
        cents(F.col("overtime_pay")).cast("double").alias("overtime_part"))
