"""Jobs over uploaded timesheet CSV files (``timesheet_files``, one row per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftpay.operators import csv_lines as C
from shiftpay.operators import entries as E
from shiftpay.operators import pay as P
from shiftpay.operators.periods import with_period
from shiftpay.plans.payroll import wage_report_from_shifts, write_quarantine
from shiftpay.sources import tables as T
from shiftpay.sources.report_csv import read_report_csv, write_report_csv
from shiftpay.sources.timesheet_csv import read_csv_lines
from shiftpay.storage import join_path, run_dir


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.timesheet_files(spark, tables_dir)


def timesheet_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable data line of every uploaded file as the five timesheet fields."""
    return C.timesheet_rows(C.classified_lines(_lines(spark, tables_dir)))


def csv_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines that cannot be read as shifts, with the reason."""
    return C.quarantined_lines(C.classified_lines(_lines(spark, tables_dir)))


def csv_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each uploaded file's header layout, to catch reordered, extra or missing columns."""
    return C.schema_drift(_lines(spark, tables_dir))


def duplicate_csv_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files uploaded more than once, each copy with the original it repeats."""
    return C.duplicate_files(_lines(spark, tables_dir))


def _readable_rows(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """The timesheet rows of CSV lines, each line an entry; malformed lines go to ``quarantine/lines``.

    Lines are parsed by their file's header once and stored in ``lines``, for the later steps to read.
    """
    parsed_dir = join_path(output_dir, "lines")
    C.line_table(C.classified_lines(lines)).write.mode("overwrite").parquet(parsed_dir)
    parsed = spark.read.parquet(parsed_dir)
    write_quarantine(C.quarantined_lines(parsed), join_path(output_dir, "quarantine", "lines"))
    return C.rows_of(parsed).withColumnRenamed("line_id", "entry_id")


def _valid_rows(rows: DataFrame, output_dir: str) -> DataFrame:
    """The shifts of timesheet rows; rows with invalid values go to ``quarantine/values`` with the failed check."""
    write_quarantine(E.rejected_entries(rows, ("file_name", "line_no")), join_path(output_dir, "quarantine", "values"))
    return E.valid_shifts(rows)


def _reported(spark: SparkSession, shifts: DataFrame, output_dir: str) -> DataFrame:
    """Write the wage report as a headed CSV file to ``report``, and return it as read back."""
    report_dir = join_path(output_dir, "report")
    write_report_csv(wage_report_from_shifts(shifts), report_dir)
    return read_report_csv(spark, report_dir)


def run_payroll_from_files(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """The payroll run from uploaded CSV lines, without re-uploaded copies, written to ``output_dir``."""
    copies = C.duplicate_files(lines).select("file_name")
    rows = _readable_rows(spark, lines, output_dir).join(copies, "file_name", "left_anti")
    return _reported(spark, _valid_rows(rows, output_dir), output_dir)


def payroll_from_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's wage from the uploaded timesheet files."""
    return run_payroll_from_files(spark, _lines(spark, tables_dir), run_dir(spark, "payroll-from-files"))


def run_payroll_from_path(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """The payroll run from a path to timesheet CSV files: a file, a folder or a pattern.

    Each file is read by its own header, and every line is one shift, so equal lines
    are all paid.  ``output_dir`` receives the wage report in ``report``, replacing an
    earlier one, and every line that was not paid in ``quarantine``, with the reason.
    """
    rows = _readable_rows(spark, read_csv_lines(spark, input_path), output_dir)
    return _reported(spark, _valid_rows(rows, output_dir), output_dir)


# Cost of units.

UNIT_COST_COLUMNS = ["unit", "period_id", "shifts", "worked_qh", "cost"]


def unit_costs(file_shifts: DataFrame, periods: DataFrame) -> DataFrame:
    """Labour cost per unit and pay period of valid shifts that carry their ``file_name``.

    The unit is the first part of the file's path that starts with ``unit-``.  A day is
    priced over all units, since overtime counts them together, and its pay is shared by the
    quarter hours worked for each.  Shifts are summed per unit and day first, so the window
    over a person's day holds one row for each unit.
    """
    path = F.regexp_extract("file_name", r"(?:^|/)(unit-[^/]*)", 1)
    by_unit = P.daily_hours(P.shift_bands(file_shifts.withColumn("unit", F.when(path != "", path))), extra_keys=["unit"])
    day = Window.partitionBy(*P.PERSON_DAY)
    total, day_qh, before_qh = (F.sum(c).over(day) for c in ("total_qh", "day_qh", "before_qh"))
    shared = (by_unit.withColumns({"day_total": total, "day_pay": P.day_total_pay(total, day_qh, before_qh)})
              .withColumn("cost", F.when(F.col("day_total") > 0, F.col("day_pay").cast("double") * F.col("total_qh") / F.col("day_total"))
                          .otherwise(F.lit(0.0))))
    return (with_period(shared, periods).groupBy("unit", "period_id")
            .agg(F.sum("shifts").alias("shifts"), F.sum("total_qh").alias("worked_qh"), F.sum("cost").alias("cost"))
            .select(*UNIT_COST_COLUMNS))


def unit_labor_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each unit's labour cost per pay period, from the uploaded timesheets."""
    return unit_costs(E.valid_shifts(_file_rows(_lines(spark, tables_dir)), ["file_name"]), T.pay_periods(spark, tables_dir))


# Uploaded files and submitted entries together.

def _file_rows(lines: DataFrame) -> DataFrame:
    """The timesheet rows of uploaded lines, without re-uploaded copies."""
    rows = C.timesheet_rows(C.classified_lines(lines)).withColumnRenamed("line_id", "entry_id")
    return rows.join(C.duplicate_files(lines).select("file_name"), "file_name", "left_anti")


def reconciled_days(file_shifts: DataFrame, entry_shifts: DataFrame) -> DataFrame:
    """Shifts of two sources per person id and date: how many each has, and how many are in both.

    A shift is its person's id, start and end.  Both sources are counted in one
    aggregation, so a shift that one of them repeats often is combined before any shuffle.
    """
    shift = ["person_id", "work_date", "start_min", "end_min"]
    both = (file_shifts.select(*shift, F.lit(1).alias("f"), F.lit(0).alias("e"))
            .unionByName(entry_shifts.select(*shift, F.lit(0).alias("f"), F.lit(1).alias("e"))))
    minutes = F.col("end_min") - F.col("start_min")
    return (both.groupBy(*shift).agg(F.sum("f").alias("f"), F.sum("e").alias("e"))
            .groupBy("person_id", "work_date")
            .agg(F.sum("f").alias("file_shifts"), F.sum("e").alias("entry_shifts"),
                 F.sum(F.least("f", "e")).alias("matched_shifts"),
                 F.sum(F.col("f") * minutes).alias("file_minutes"), F.sum(F.col("e") * minutes).alias("entry_minutes")))


def timesheet_source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts from uploaded files against submitted entries, per person and day, before both are paid."""
    return reconciled_days(E.valid_shifts(_file_rows(_lines(spark, tables_dir))),
                           E.valid_shifts(T.shift_entries(spark, tables_dir)))


def unmatched_file_shifts(file_shifts: DataFrame, entry_shifts: DataFrame) -> DataFrame:
    """File shifts beyond those that entries report too; of equal ones, those with the smallest ids are left out."""
    shift = ["person_id", "work_date", "start_min", "end_min"]
    reported = entry_shifts.groupBy(*shift).agg(F.count(F.lit(1)).alias("times"))
    rank = F.row_number().over(Window.partitionBy(*shift).orderBy("entry_id"))
    return (file_shifts.withColumn("rank", rank).join(reported, shift, "left")
            .filter(F.col("rank") > F.coalesce("times", F.lit(0))).select(*file_shifts.columns))


def run_payroll_from_all_sources(spark: SparkSession, lines: DataFrame, entries: DataFrame, output_dir: str) -> DataFrame:
    """One payroll from uploaded lines and submitted entries; a shift that came both ways is paid once."""
    copies = C.duplicate_files(lines).select("file_name")
    rows = _readable_rows(spark, lines, output_dir).join(copies, "file_name", "left_anti")
    write_quarantine(E.rejected_entries(entries), join_path(output_dir, "quarantine", "entries"))
    submitted = E.valid_shifts(entries)
    extra = unmatched_file_shifts(_valid_rows(rows, output_dir), submitted)
    return _reported(spark, submitted.unionByName(extra), output_dir)


def payroll_from_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's wage from uploaded files and submitted entries together."""
    return run_payroll_from_all_sources(spark, _lines(spark, tables_dir), T.shift_entries(spark, tables_dir),
                                        run_dir(spark, "payroll-all-sources"))
