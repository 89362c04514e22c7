"""The payroll run and its variants, as jobs over the input tables.

Every public function here takes ``(spark, tables_dir)`` and returns a
DataFrame; ``tables_dir`` is the folder holding the Parquet tables.  Jobs
that must write (the report CSV, the quarantine) use a new folder in the
shared directory named by ``spark.checkpoint.dir``; ``run_payroll`` lets a
caller choose the folder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpay.functions import bands as B
from shiftpay.operators import entries as E
from shiftpay.operators import pay as P
from shiftpay.policy import CORRECTED, STANDARD, PayPolicy
from shiftpay.sources import tables as T
from shiftpay.sources.report_csv import read_report_csv, write_report_csv
from shiftpay.storage import join_path, run_dir

REPORT_SCHEMA = ("person_id string, person_name string, salary double, "
                 "evening_part double, overtime_part double")

# Field named in errors for each failed check.
REASON_FIELD = {
    "missing_person": "person_id/person_name",
    "bad_date": "work_date",
    "bad_start": "start_time",
    "bad_end": "end_time",
}


class InvalidEntryError(ValueError):
    """Raised by the strict payroll run when an entry cannot be read."""


def _entries(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    return spark.read.parquet(source) if isinstance(source, str) else source


def write_quarantine(rejected: DataFrame, folder: str) -> None:
    """Write rejected rows with their failed check, replacing earlier output."""
    rejected.write.mode("overwrite").parquet(folder)


def wage_report_from_shifts(shifts: DataFrame, policy: PayPolicy = STANDARD) -> DataFrame:
    """Valid shifts to one wage row per person."""
    return P.wage_report(P.person_totals(P.priced_days(shifts, policy), policy))


def run_payroll(spark: SparkSession, entries: DataFrame | str, output_dir: str,
                policy: PayPolicy = STANDARD) -> DataFrame:
    """The whole payroll run: raw shift entries to the written wage report.

    Invalid entries go to ``output_dir/quarantine`` with the failed check;
    the report goes to ``output_dir/report`` as one headed CSV file in report
    order.  Returns the report as read back from that file.
    """
    raw = _entries(spark, entries)
    write_quarantine(E.rejected_entries(raw, [c for c in ("batch_id",) if c in raw.columns]), join_path(output_dir, "quarantine"))
    report_dir = join_path(output_dir, "report")
    write_report_csv(wage_report_from_shifts(E.valid_shifts(raw), policy), report_dir)
    return read_report_csv(spark, report_dir)


def check_entries(entries: DataFrame) -> None:
    """Raise ``InvalidEntryError`` naming an invalid entry and its field, if there is one."""
    bad = (E.parse_entries(entries.select("entry_id", *E.TEXT_FIELDS))
           .filter(F.col("code") > 0)
           .select("entry_id", "reason").limit(1).collect())
    if bad:
        entry_id, reason = bad[0]["entry_id"], bad[0]["reason"]
        raise InvalidEntryError(
            f"entry {entry_id} is invalid: {reason} (field {REASON_FIELD[reason]}); no report written")


def run_payroll_strict(spark: SparkSession, entries: DataFrame | str, output_dir: str) -> DataFrame:
    """The payroll run that refuses bad input: any invalid entry stops it before writing."""
    raw = _entries(spark, entries)
    check_entries(raw)
    report_dir = join_path(output_dir, "report")
    write_report_csv(wage_report_from_shifts(E.valid_shifts(raw)), report_dir)
    return read_report_csv(spark, report_dir)


def payroll_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's wage with its evening and overtime parts, as written to the report CSV."""
    return run_payroll(spark, T.shift_entries(spark, tables_dir), run_dir(spark, "payroll-report"))


def payroll_report_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict run's report; no rows when the input holds an invalid entry.

    ``run_payroll_strict`` raises the error naming the entry; this job
    returns the empty result so that a batch of reports can carry on.
    """
    try:
        return run_payroll_strict(spark, T.shift_entries(spark, tables_dir),
                                  run_dir(spark, "payroll-report-strict"))
    except InvalidEntryError:
        return spark.createDataFrame([], REPORT_SCHEMA)


def payroll_report_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wage report with the corrected band and base rules."""
    return run_payroll(spark, T.shift_entries(spark, tables_dir),
                       run_dir(spark, "payroll-report-corrected"), CORRECTED)


def payroll_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the wage report as a headed CSV file and read it back by header name."""
    folder = run_dir(spark, "payroll-csv")
    report = wage_report_from_shifts(E.valid_shifts(T.shift_entries(spark, tables_dir)))
    write_report_csv(report, folder)
    return read_report_csv(spark, folder)


# Comparing pay policies.

# Person-days are dealt into this many blocks, and each block meets every policy.
BLOCKS = 200
RATES = ["hourly_rate", "evening_premium", "tier1_multiplier", "tier2_multiplier", "tier3_multiplier"]
HOURS = ["regular_qh", "evening_qh", "ot25_qh", "ot50_qh", "ot100_qh"]


def policy_hours(shifts: DataFrame, policies: DataFrame) -> DataFrame:
    """Quarter hours of each kind per policy and person, with the policy's rates.

    Pay is hours times a fixed rate, so only whole quarter hours are summed
    and each policy and person is priced once, afterwards.  Each shift's day
    time is computed under both band rules before the person-days are summed.
    """
    s, e = F.col("start_min"), F.col("end_min")
    banded = shifts.withColumns({
        "day_qh": B.day_qh(s, e, False), "day_qh_corrected": B.day_qh(s, e, True),
        "before_qh": B.before_qh(s, e), "after_qh": B.after_qh(s, e)})
    daily = (P.daily_hours(banded, ["day_qh_corrected"])
             .withColumn("block", F.pmod(F.hash(*P.PERSON_DAY), F.lit(BLOCKS))))
    blocks = policies.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    day = F.when(F.col("corrected"), F.col("day_qh_corrected")).otherwise(F.col("day_qh"))
    rule = PayPolicy(base_qh=F.col("base_qh"), tier1_qh=F.col("tier1_qh"), tier2_qh=F.col("tier2_qh"),
                     corrected=F.col("corrected"))
    hours = B.allocation(day + F.col("before_qh") + F.col("after_qh"), day, F.col("before_qh"), rule)
    return (daily.join(blocks, "block").select("policy_id", *P.PERSON, *RATES, *[hours[c].alias(c) for c in HOURS])
            .groupBy("policy_id", *P.PERSON, *RATES).agg(*[F.sum(c).alias(c) for c in HOURS]))


def policy_wages(shifts: DataFrame, policies: DataFrame) -> DataFrame:
    """Exact wage of each person under every policy of the table ``policies``.

    Rates have up to four decimal places and multipliers up to three, so a
    quarter hour's price has up to nine, and all of them are kept.
    """
    def pay(amount: Column, rate: Column) -> Column:
        return amount.cast("decimal(22,3)") * rate.cast("decimal(9,4)") * F.lit(Decimal("0.25"))

    def tier(hours: str, multiplier: str) -> Column:
        return F.col(hours).cast("decimal(18,0)") * F.col(multiplier).cast("decimal(6,3)")

    rate = F.col("hourly_rate")
    regular = pay(F.col("regular_qh"), rate)
    evening = pay(F.col("evening_qh"), rate + F.col("evening_premium"))
    overtime = pay(tier("ot25_qh", "tier1_multiplier") + tier("ot50_qh", "tier2_multiplier")
                   + tier("ot100_qh", "tier3_multiplier"), rate)
    return policy_hours(shifts, policies).select(
        "policy_id", *P.PERSON, (regular + evening + overtime).alias("total_pay"),
        evening.alias("evening_pay"), overtime.alias("overtime_pay"))


def payroll_policy_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's wage under every pay policy, rounded half up to cents."""
    wages = policy_wages(E.valid_shifts(T.shift_entries(spark, tables_dir)), T.pay_policies(spark, tables_dir))
    return wages.select("policy_id", *P.PERSON,
                        P.cents(F.col("total_pay")).alias("salary"),
                        P.cents(F.col("evening_pay")).alias("evening_part"),
                        P.cents(F.col("overtime_pay")).alias("overtime_part"))
