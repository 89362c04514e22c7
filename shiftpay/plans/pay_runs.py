"""Pay runs month by month, as a pay office does them.

Each pay period has one run, at its cut-off.  A run pays its own period and settles what
late entries and corrections have changed in earlier ones since the run before.  It knows
only what was submitted or corrected by its cut-off, so repeating it gives the same payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftpay.operators import corrections as K
from shiftpay.operators import entries as E
from shiftpay.operators import pay as P
from shiftpay.operators.periods import with_period
from shiftpay.plans.loads import write_ledger
from shiftpay.plans.payroll import write_quarantine
from shiftpay.plans.periods import PERIOD_PERSON
from shiftpay.sources import tables as T
from shiftpay.storage import join_path, run_dir

COUNTED = ["day_qh", "before_qh", "after_qh", "shifts"]
PAYMENT_SCHEMA = "run_period_id bigint, period_id bigint, person_id string, person_name string, amount decimal(38,2)"


class PayCalendar:
    """The runs in order.  Pay periods are one row a month, so their cut-offs fit into an expression."""

    def __init__(self, periods: DataFrame):
        rows = periods.select("period_id", F.col("closes_at").cast("string").alias("closes_at")).distinct().collect()
        self.runs = sorted(rows, key=lambda r: (r.closes_at, r.period_id))
        self.period_ids = [r.period_id for r in self.runs]

    def first_run(self, period_id: Column, known_at: Column) -> Column:
        """Number of the first run that settles the period and comes no earlier than ``known_at``; null if none does."""
        closes = F.array(*[F.lit(r.closes_at).cast("timestamp_ntz") for r in self.runs])
        own = F.array_position(F.array(*map(F.lit, self.period_ids)), period_id).cast("int")
        later = F.size(F.filter(closes, lambda c: c < known_at)) + 1
        # Most entries come in time for their own run and need no search.
        run = F.when(known_at <= F.get(closes, own - 1), own).otherwise(F.greatest(own, later))
        return F.when(run <= len(self.runs), run)


def entry_versions(entries: DataFrame, usable: DataFrame) -> DataFrame:
    """Each entry as submitted and as every correction left it, with the time ``known_at`` from which it is known.

    ``corrected`` tells entries with corrections, ``void`` the versions that withdraw one.
    """
    unique = K.unique_entries(entries)
    marked = unique.join(usable.select("entry_id", F.lit(True).alias("corrected")).distinct(), "entry_id", "left")
    fields = ["entry_id", "person_name", "person_id", "work_date"]
    submitted = marked.select(
        *fields, "start_time", "end_time", F.col("submitted_at").alias("known_at"),
        F.coalesce("corrected", F.lit(False)).alias("corrected"), F.lit(False).alias("void"),
        F.lit(None).cast("timestamp_ntz").alias("corrected_at"), F.lit(None).cast("bigint").alias("correction_id"))
    changed = unique.join(usable, "entry_id").select(
        *fields, F.col("new_start").alias("start_time"), F.col("new_end").alias("end_time"),
        F.greatest("submitted_at", "corrected_at").alias("known_at"), F.lit(True).alias("corrected"),
        (F.col("op_name") == "void").alias("void"), "corrected_at", "correction_id")
    return submitted.unionByName(changed)


def hour_changes(versions: DataFrame, periods: DataFrame, calendar: PayCalendar) -> DataFrame:
    """What each run learns about a person-day: the change in its quarter hours and shifts.

    A version adds its own hours and takes back those of the version before, so only
    corrected entries are put in order, each by itself.
    """
    parsed = E.parse_entries(versions).drop("person_id", "person_name", "work_date").withColumnsRenamed(
        {"id_text": "person_id", "name_text": "person_name", "date": "work_date"})
    counts = (F.col("code") == 0) & ~F.col("void")
    banded = with_period(P.shift_bands(parsed).withColumn("shifts", F.lit(1)), periods).withColumns(
        {c: F.when(counts, F.col(c)).otherwise(F.lit(0)).cast("bigint") for c in COUNTED}
        | {"run": calendar.first_run(F.col("period_id"), F.col("known_at"))})
    order = Window.partitionBy("entry_id").orderBy(F.col("corrected_at").asc_nulls_first(), "correction_id")
    mended = banded.filter("corrected").withColumns({c: F.col(c) - F.lag(c, 1, 0).over(order) for c in COUNTED})
    return (banded.filter("not corrected").unionByName(mended).filter(F.col("run").isNotNull())
            .groupBy("period_id", *P.PERSON_DAY, "run").agg(*[F.sum(c).alias(c) for c in COUNTED]))


def payments(changes: DataFrame, calendar: PayCalendar) -> DataFrame:
    """What each run pays each person for each period: ``PAYMENT_SCHEMA``.

    The windows hold one row per run, of one person-day or of one person and period.
    """
    zero = F.lit(0).cast(P.money())
    by_day = Window.partitionBy("period_id", *P.PERSON_DAY).orderBy("run")
    so_far = changes.withColumns({c: F.sum(c).over(by_day) for c in COUNTED})
    day, before, after = (F.col(c) for c in COUNTED[:3])
    pay = F.when(F.col("shifts") > 0, P.day_total_pay(day + before + after, day, before)).otherwise(zero)
    by_period = Window.partitionBy(*PERIOD_PERSON).orderBy("run")
    return (so_far.withColumn("pay", pay)
            .withColumn("change", F.col("pay") - F.coalesce(F.lag("pay").over(by_day), zero))
            .groupBy(*PERIOD_PERSON, "run").agg(F.sum("change").alias("change"))
            .withColumn("known", P.cents(F.sum("change").over(by_period)))
            .withColumn("amount", F.col("known") - F.coalesce(F.lag("known").over(by_period), zero))
            .filter("amount <> 0")
            .select(F.get(F.array(*map(F.lit, calendar.period_ids)), F.col("run") - 1).cast("bigint").alias("run_period_id"),
                    *PERIOD_PERSON, F.col("amount").cast("decimal(38,2)").alias("amount")))


def run_pay_office(spark: SparkSession, entries: DataFrame, corrections: DataFrame, periods: DataFrame,
                   output_dir: str, only: list[int] | None = None) -> DataFrame:
    """Do the pay runs of all periods, or those named in ``only``, and return all payments written so far.

    ``payments`` holds one folder for each run.  Doing a run again replaces its own folder
    and no other.  Entries that stay invalid after their corrections and corrections that
    can't be applied go to ``quarantine``, with the reason.
    """
    calendar = PayCalendar(periods)
    checked = K.checked_corrections(corrections, entries)
    mended = K.corrected_rows(entries, K.latest_corrections(checked))
    write_quarantine(E.rejected_entries(mended), join_path(output_dir, "quarantine", "entries"))
    write_quarantine(K.orphan_corrections(checked), join_path(output_dir, "quarantine", "corrections"))
    path = join_path(output_dir, "payments")
    if calendar.runs:
        usable = checked.filter(F.col("reason").isNull()).drop("reason")
        paid = payments(hour_changes(entry_versions(entries, usable), periods, calendar), calendar)
    else:
        paid = spark.createDataFrame([], PAYMENT_SCHEMA)
    write_ledger(paid, path, only, by="run_period_id")
    return spark.read.schema(PAYMENT_SCHEMA).parquet(path).select("run_period_id", *PERIOD_PERSON, "amount")


def monthly_pay_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the run at each cut-off pays for its own period and settles for earlier ones."""
    return run_pay_office(spark, T.shift_entries(spark, tables_dir), T.entry_corrections(spark, tables_dir),
                          T.pay_periods(spark, tables_dir), run_dir(spark, "pay-runs"))
