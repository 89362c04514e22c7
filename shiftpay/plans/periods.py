"""Monthly payroll: person-days assigned to pay periods, cut-offs and late entries.

A person-day belongs to the pay period containing its work date (the date
its shifts start on).  Periods come from the small ``pay_periods`` table and
are attached by an equi-join on the date (see ``operators.periods``).

Each period has a payroll cut-off, ``closes_at``.  An entry submitted after
the cut-off of its work date's period is *late*: the payroll as it stood at
the cut-off did not include it, and the difference is owed as an adjustment.
Because a late shift can push its whole day into overtime, adjustments are
computed on whole person-days, never on the late shift alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpay.functions import bands as B
from shiftpay.functions.timesheet import elapsed_hours
from shiftpay.operators import entries as E
from shiftpay.operators import pay as P
from shiftpay.operators.periods import period_closes, with_period
from shiftpay.operators.ranking import top_k
from shiftpay.policy import CORRECTED, STANDARD
from shiftpay.sources import tables as T

PERIOD_PERSON = ["period_id", "person_id", "person_name"]
QH_KINDS = ["regular", "evening", "ot25", "ot50", "ot100"]


def _periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.pay_periods(spark, tables_dir)


def period_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced person-days whose work date lies in a pay period, with that period_id."""
    days = P.priced_days(E.valid_shifts(T.shift_entries(spark, tables_dir)))
    return with_period(days, _periods(spark, tables_dir))


def exact_wages(days: DataFrame) -> DataFrame:
    """Exact pay sums per (period, person) over person-days carrying ``period_id``."""
    return days.groupBy(*PERIOD_PERSON).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("total_pay").alias("total_pay"),
        F.sum("evening_pay").alias("evening_pay"),
        F.sum("overtime_pay").alias("overtime_pay"))


def rounded_wages(wages: DataFrame) -> DataFrame:
    return wages.select(*PERIOD_PERSON, "days",
                        P.cents(F.col("total_pay")).alias("salary"),
                        P.cents(F.col("evening_pay")).alias("evening_part"),
                        P.cents(F.col("overtime_pay")).alias("overtime_part"))


def payroll_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's wage per pay period, rounded half up to cents."""
    return rounded_wages(exact_wages(period_days(spark, tables_dir)))


def hours_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worked quarter hours per person and period, by band and by pay kind."""
    qh = ["day_qh", "before_qh", "after_qh", "total_qh", "regular_qh", "evening_qh", *P.TIER_COLUMNS]
    return period_days(spark, tables_dir).groupBy(*PERIOD_PERSON).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("shifts").alias("shifts"),
        *[F.sum(c).alias(c) for c in qh])


def overtime_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each person's days reach overtime, the top tier, or negative regular time."""
    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return period_days(spark, tables_dir).groupBy(*PERIOD_PERSON).agg(
        count_if(F.col("total_qh") > 32).alias("overtime_days"),
        count_if(F.col("total_qh") > 48).alias("top_tier_days"),
        count_if(F.col("regular_qh") < 0).alias("negative_regular_days"),
        F.max("total_qh").alias("longest_day_qh"))


def top_earners_by_period(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten best-paid people of each period, by exact salary, ties by id then name."""
    wages = exact_wages(period_days(spark, tables_dir)).select(*PERIOD_PERSON, "total_pay")
    order = [F.col("total_pay").desc(), F.col("person_id").asc(), F.col("person_name").asc()]
    ranked = top_k(wages, ["period_id"], order, k, rank_name="earner_rank",
                   tie_key=["person_id", "person_name"])
    return ranked.select("period_id", F.col("earner_rank").cast("int").alias("earner_rank"),
                         "person_id", "person_name", P.cents(F.col("total_pay")).alias("salary"))


def daily_labor_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labour cost and hours per work date across all people, exact."""
    days = P.priced_days(E.valid_shifts(T.shift_entries(spark, tables_dir)))
    return days.groupBy("work_date").agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum("total_qh").alias("total_qh"),
        *[F.sum(c).alias(c) for c in ["regular_pay", "evening_pay", "overtime_pay", "total_pay"]])


def labor_cost_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labour cost per period, per year and in total, in one grouping-sets aggregation."""
    days = period_days(spark, tables_dir).withColumn(
        "pay_year", (F.col("period_id") / 100).cast("int"))
    rolled = days.rollup("pay_year", "period_id").agg(
        F.count(F.lit(1)).alias("person_days"),
        F.sum("total_pay").alias("total_pay"),
        F.sum("overtime_pay").alias("overtime_pay"),
        F.grouping_id().alias("_level"))
    level = (F.when(F.col("_level") == 0, "period").when(F.col("_level") == 1, "year")
             .otherwise("all"))
    return rolled.select(level.alias("rollup_level"), "pay_year", "period_id",
                         "person_days", "total_pay", "overtime_pay")


def payslip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One payslip line per person, period and pay kind, with hours, rate and amount."""
    policy = STANDARD
    sums = period_days(spark, tables_dir).groupBy(*PERIOD_PERSON).agg(
        *[F.sum(f"{kind}_qh").alias(kind) for kind in QH_KINDS])
    rate = dict(zip(QH_KINDS, [policy.regular_rate, policy.evening_rate, policy.tier1_rate,
                               policy.tier2_rate, policy.tier3_rate]))
    lines = F.array(*[F.struct(F.lit(kind).alias("pay_kind"), F.col(kind).alias("qh"),
                               F.lit(rate[kind]).cast("decimal(10,6)").alias("rate_per_qh"))
                      for kind in QH_KINDS])
    return (sums.select(*PERIOD_PERSON, F.inline(lines))
            .withColumn("amount", (F.col("qh") * F.col("rate_per_qh")).cast("decimal(38,6)")))


# Late entries and the payroll as it stood at each cut-off.

def shifts_with_close(entries: DataFrame, periods: DataFrame, extra=("submitted_at",)) -> DataFrame:
    """Valid shifts in a pay period, with period_id and the period's closes_at."""
    shifts = E.valid_shifts(entries, list(extra))
    closes = period_closes(periods).withColumnRenamed("day", "work_date")
    return shifts.join(closes, "work_date")


def late_of(shifts: DataFrame) -> DataFrame:
    """Shifts (with ``closes_at``) submitted after their period's cut-off."""
    return shifts.filter(F.col("submitted_at") > F.col("closes_at"))


def on_time_of(shifts: DataFrame) -> DataFrame:
    return shifts.filter(F.col("submitted_at") <= F.col("closes_at"))


def late_rows(late: DataFrame) -> DataFrame:
    return late.select(
        "entry_id", "person_id", "person_name", "work_date", "period_id", "submitted_at",
        elapsed_hours(F.col("closes_at"), F.col("submitted_at")).cast("bigint").alias("hours_late"))


def wages_of(shifts: DataFrame) -> DataFrame:
    """Exact wages per (period, person) of shifts that carry their period_id."""
    return exact_wages(P.priced_days(shifts, extra_keys=["period_id"]))


def adjustments_of(final_shifts: DataFrame, close_shifts: DataFrame, late: DataFrame) -> DataFrame:
    """Final pay minus pay at the cut-off per (period, person), where they differ.

    ``final_shifts`` are all shifts of the periods, ``close_shifts`` those
    that counted at the cut-off, ``late`` the late entries; each carries
    ``period_id``.  Whole person-days are repriced, so a late shift that
    pushes its day into overtime is paid in full.
    """
    final = wages_of(final_shifts).select(*PERIOD_PERSON, F.col("total_pay").alias("final_pay"))
    at_close = wages_of(close_shifts).select(*PERIOD_PERSON, F.col("total_pay").alias("close_pay"))
    late_counts = late.groupBy(*PERIOD_PERSON).agg(F.count(F.lit(1)).alias("late_entries"))
    zero = F.lit(0).cast("decimal(38,6)")
    both = (final.join(at_close, PERIOD_PERSON, "full")
            .withColumns({"final_pay": F.coalesce("final_pay", zero),
                          "close_pay": F.coalesce("close_pay", zero)})
            .filter(F.col("final_pay") != F.col("close_pay")))
    return (both.join(late_counts, PERIOD_PERSON, "left")
            .select(*PERIOD_PERSON,
                    P.cents(F.col("close_pay")).alias("salary_at_close"),
                    P.cents(F.col("final_pay")).alias("salary_final"),
                    P.cents(F.col("final_pay") - F.col("close_pay")).alias("adjustment"),
                    F.coalesce("late_entries", F.lit(0).cast("bigint")).alias("late_entries")))


def _with_close(spark: SparkSession, tables_dir: str, extra=("submitted_at",)) -> DataFrame:
    return shifts_with_close(T.shift_entries(spark, tables_dir), _periods(spark, tables_dir), extra)


def late_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid entries submitted after the cut-off of their work date's period."""
    return late_rows(late_of(_with_close(spark, tables_dir)))


def late_entries_per_batch_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late entries per delivery batch and period, to see which deliveries reopen closed periods."""
    late = late_of(_with_close(spark, tables_dir, ("submitted_at", "batch_id")))
    return late.groupBy("batch_id", "period_id").agg(
        F.count(F.lit(1)).alias("late_entries"),
        F.count_distinct("person_id", "person_name").alias("persons"))


def payroll_as_of_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's period wage counting only entries submitted by the period's cut-off."""
    return rounded_wages(wages_of(on_time_of(_with_close(spark, tables_dir))))


def pay_before_and_after(shifts: DataFrame, before: Column) -> DataFrame:
    """Exact pay per (period, person) from the shifts where ``before`` holds, and from all: ``close_pay``, ``final_pay``.

    One pass: each person-day is summed twice in the same aggregation and priced
    both ways, so overtime is judged on each set of shifts alone and a further shift
    reprices its whole day.  ``late_entries`` counts the shifts where ``before`` doesn't hold.
    """
    banded = P.shift_bands(shifts)

    def upto(col: str) -> Column:
        return F.sum(F.when(before, F.col(col)).otherwise(F.lit(0)))

    daily = banded.groupBy(*P.PERSON_DAY, "period_id").agg(
        F.sum("day_qh").alias("day"), F.sum("before_qh").alias("before"), F.sum("after_qh").alias("after"),
        upto("day_qh").alias("day_c"), upto("before_qh").alias("before_c"), upto("after_qh").alias("after_c"),
        F.count(F.when(before, 1)).alias("on_time"), F.count(F.when(~before, 1)).alias("late"))
    zero = F.lit(0).cast("decimal(38,6)")
    priced = daily.select(
        *PERIOD_PERSON, "late",
        P.day_total_pay(F.col("day") + F.col("before") + F.col("after"), F.col("day"), F.col("before"))
        .alias("final_pay"),
        F.when(F.col("on_time") > 0,
               P.day_total_pay(F.col("day_c") + F.col("before_c") + F.col("after_c"), F.col("day_c"),
                               F.col("before_c"))).otherwise(zero).alias("close_pay"))
    return priced.groupBy(*PERIOD_PERSON).agg(
        F.sum("final_pay").alias("final_pay"), F.sum("close_pay").alias("close_pay"),
        F.sum("late").alias("late_entries"))


def close_adjustments(shifts: DataFrame) -> DataFrame:
    """Final pay minus pay at the cut-off per (period, person), from shifts carrying ``closes_at``."""
    return (pay_before_and_after(shifts, F.col("submitted_at") <= F.col("closes_at"))
            .filter(F.col("final_pay") != F.col("close_pay"))
            .select(*PERIOD_PERSON,
                    P.cents(F.col("close_pay")).alias("salary_at_close"),
                    P.cents(F.col("final_pay")).alias("salary_final"),
                    P.cents(F.col("final_pay") - F.col("close_pay")).alias("adjustment"),
                    "late_entries"))


def late_entry_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final period pay minus the pay at the cut-off, per person, where they differ."""
    return close_adjustments(_with_close(spark, tables_dir))


# Comparing pay rules.

def corrected_vs_default_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whom the corrected option would pay differently, and by how much.

    Both rule sets are evaluated in one pass: each shift carries its day time
    under both rules, and each person-day is priced twice.
    """
    shifts = E.valid_shifts(T.shift_entries(spark, tables_dir))
    s, e = F.col("start_min"), F.col("end_min")
    banded = shifts.withColumns({
        "day_qh": B.day_qh(s, e, False), "day_qh_corrected": B.day_qh(s, e, True),
        "before_qh": B.before_qh(s, e), "after_qh": B.after_qh(s, e)})
    daily = P.daily_hours(banded, ["day_qh_corrected"])
    default_pay = P.price(P.allocate(daily, STANDARD), STANDARD).select(
        *P.PERSON_DAY, F.col("total_pay").alias("pay_default"),
        "day_qh_corrected", "before_qh", "after_qh")
    corrected_daily = default_pay.withColumns({
        "day_qh": F.col("day_qh_corrected"),
        "total_qh": F.col("day_qh_corrected") + F.col("before_qh") + F.col("after_qh")})
    both = P.price(P.allocate(corrected_daily, CORRECTED), CORRECTED).select(
        *P.PERSON_DAY, "pay_default", F.col("total_pay").alias("pay_corrected"))
    per_person = both.groupBy(*P.PERSON).agg(
        F.sum("pay_default").alias("pay_default"),
        F.sum("pay_corrected").alias("pay_corrected"),
        F.count(F.when(F.col("pay_default") != F.col("pay_corrected"), 1)).alias("affected_days"))
    return (per_person.filter(F.col("pay_default") != F.col("pay_corrected"))
            .select(*P.PERSON,
                    P.cents(F.col("pay_default")).alias("salary_default"),
                    P.cents(F.col("pay_corrected")).alias("salary_corrected"),
                    P.cents(F.col("pay_corrected") - F.col("pay_default")).alias("difference"),
                    "affected_days"))
