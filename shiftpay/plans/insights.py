"""Forward-looking and screening jobs: cost forecast and unusual-shift scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpay.operators import entries as E
from shiftpay.operators import pay as P
from shiftpay.operators.periods import with_period
from shiftpay.plans.periods import PERIOD_PERSON, exact_wages, period_days
from shiftpay.sources import tables as T


def _month_index(period_id: Column) -> Column:
    """yyyymm to a running month number, so consecutive periods differ by one."""
    return (period_id / 100).cast("bigint") * 12 + period_id % 100 - 1


def _sum_range(lo: Column, hi: Column, power: int) -> Column:
    """Sum of x or x^2 over the integers lo..hi."""
    def s1(n: Column) -> Column:
        return n * (n + 1) / 2

    def s2(n: Column) -> Column:
        return n * (n + 1) * (2 * n + 1) / 6

    f = s1 if power == 1 else s2
    return f(hi.cast("double")) - f((lo - 1).cast("double"))


def cost_forecast(wages: DataFrame, last_period_id: int) -> DataFrame:
    """Next month's labour cost per person from a least-squares trend over past months.

    ``wages`` has one row per (period_id, person) with the exact
    ``total_pay``.  Every month from the person's first paid month to
    ``last_period_id`` counts, months without pay as zero; their
    contribution to the regression sums is added in closed form, so no
    person-by-month grid is built.  The forecast is the trend line's value
    at the next month, floored at zero; with one month of history it is that
    month's cost.
    """
    x = _month_index(F.col("period_id"))
    last_x = (last_period_id // 100) * 12 + last_period_id % 100 - 1
    per = (wages.withColumn("x", x).withColumn("y", F.col("total_pay").cast("double"))
           .groupBy("person_id", "person_name")
           .agg(F.min("x").alias("first_x"), F.count(F.lit(1)).alias("paid_periods"),
                F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
                F.sum("total_pay").alias("paid_total")))
    per = per.withColumn("last_x", F.lit(last_x).cast("bigint"))
    n = (F.col("last_x") - F.col("first_x") + 1).cast("double")
    sx = _sum_range(F.col("first_x"), F.col("last_x"), 1)
    sxx = _sum_range(F.col("first_x"), F.col("last_x"), 2)
    denom = n * sxx - sx * sx
    slope = F.when(denom > 0, (n * F.col("sxy") - sx * F.col("sy")) / denom).otherwise(F.lit(0.0))
    mean_y = F.col("sy") / n
    mean_x = sx / n
    next_x = F.col("last_x") + 1
    forecast = F.greatest(F.lit(0.0), mean_y + slope * (next_x - mean_x))
    next_period = ((next_x / 12).cast("bigint") * 100 + next_x % 12 + 1).cast("bigint")
    return per.select(
        "person_id", "person_name",
        next_period.alias("forecast_period_id"),
        n.cast("bigint").alias("history_periods"),
        "paid_periods",
        P.cents(F.col("paid_total") / n.cast("decimal(10,0)")).alias("mean_cost"),
        F.round(slope, 2).alias("trend_per_period"),
        P.cents(forecast.cast("decimal(38,6)")).alias("forecast_cost"))


def latest_period(spark: SparkSession, tables_dir: str) -> int | None:
    """The latest pay period holding a valid shift, from one scan (copies do not change a maximum)."""
    parsed = E.parse_entries(T.shift_entries(spark, tables_dir).select("entry_id", *E.TEXT_FIELDS))
    valid_dates = parsed.filter(F.col("reason").isNull()).select(F.col("date").alias("work_date"))
    row = with_period(valid_dates, T.pay_periods(spark, tables_dir)).agg(F.max("period_id").alias("p")).first()
    return row["p"]


def labor_cost_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's forecast labour cost for the month after the latest pay period."""
    wages = exact_wages(period_days(spark, tables_dir)).select(*PERIOD_PERSON, "total_pay")
    last = latest_period(spark, tables_dir)
    return cost_forecast(wages, last if last is not None else 0)


# Unusual shifts.

# Robust z-score above which a shift is flagged; the scale factor makes the
# median absolute deviation comparable to a standard deviation.
FLAG_SCORE = 3.5
MAD_SCALE = 1.4826
# Floor on the spread, in minutes, so a person with very regular shifts is
# not flagged for a quarter-hour difference.
MIN_SPREAD = 30.0
# A person needs this many valid shifts before any of them is flagged.
MIN_HISTORY = 8
SKETCH_ACCURACY = 1000


def _circular_gap(a: Column, b: Column) -> Column:
    d = F.abs(a - b) % 1440
    return F.least(d, 1440 - d)


def _usual_start(start: Column) -> Column:
    """The median start on the 24-hour circle, cut at midnight or at noon, whichever parts fewer starts."""
    turned = (start + 720) % 1440
    medians = [F.percentile_approx(s, 0.5, SKETCH_ACCURACY) for s in (start, turned)]
    return F.when(F.var_pop(turned) < F.var_pop(start), (medians[1] + 720) % 1440).otherwise(medians[0])


def anomaly_scores(shifts: DataFrame) -> DataFrame:
    """Score each shift against its person's usual length and start time.

    Per person, the median and median absolute deviation of shift length
    and start time come from percentile sketches (two aggregations, each with
    a map-side step, so a person with very many shifts stays cheap).  A
    shift's score is its largest robust z-score; start times are compared on
    the 24-hour circle.  Shifts are flagged above ``FLAG_SCORE`` once their
    person has at least ``MIN_HISTORY`` shifts.
    """
    feats = shifts.select("entry_id", *P.PERSON,
                          (F.col("end_min") - F.col("start_min")).alias("minutes"),
                          F.col("start_min").alias("start_minute"))
    med = feats.groupBy(*P.PERSON).agg(
        F.percentile_approx("minutes", 0.5, SKETCH_ACCURACY).alias("med_minutes"),
        _usual_start(F.col("start_minute")).alias("med_start"),
        F.count(F.lit(1)).alias("person_shifts"))
    dev = feats.join(med, P.PERSON).withColumns({
        "dev_minutes": F.abs(F.col("minutes") - F.col("med_minutes")),
        "dev_start": _circular_gap(F.col("start_minute"), F.col("med_start"))})
    mad = dev.groupBy(*P.PERSON).agg(
        F.percentile_approx("dev_minutes", 0.5, SKETCH_ACCURACY).alias("mad_minutes"),
        F.percentile_approx("dev_start", 0.5, SKETCH_ACCURACY).alias("mad_start"))
    scored = dev.join(mad, P.PERSON).withColumns({
        "length_score": F.col("dev_minutes") / F.greatest(F.col("mad_minutes") * MAD_SCALE, F.lit(MIN_SPREAD)),
        "start_score": F.col("dev_start") / F.greatest(F.col("mad_start") * MAD_SCALE, F.lit(MIN_SPREAD))})
    score = F.greatest("length_score", "start_score")
    return scored.select("entry_id", *P.PERSON, "minutes", "start_minute", "person_shifts",
                         F.round("length_score", 3).alias("length_score"),
                         F.round("start_score", 3).alias("start_score"),
                         F.round(score, 3).alias("score"),
                         ((score > FLAG_SCORE) & (F.col("person_shifts") >= MIN_HISTORY)).alias("flagged"))


def shift_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each valid shift is for its person, to catch keying errors."""
    return anomaly_scores(E.valid_shifts(T.shift_entries(spark, tables_dir)))
