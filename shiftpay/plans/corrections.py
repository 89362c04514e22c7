"""Jobs that apply corrections to shift entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftpay.operators import corrections as K
from shiftpay.operators import entries as E
from shiftpay.plans.payroll import wage_report_from_shifts
from shiftpay.sources import tables as T
from shiftpay.storage import join_path, run_dir


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return T.shift_entries(spark, tables_dir), T.entry_corrections(spark, tables_dir)


def corrected_entries(entries: DataFrame, corrections: DataFrame) -> DataFrame:
    """Entries after applying the latest usable correction of each; copies stay."""
    return K.corrected_rows(entries, K.latest_corrections(K.checked_corrections(corrections, entries)))


def run_apply_corrections(spark: SparkSession, entries: DataFrame, corrections: DataFrame,
                          output_dir: str) -> DataFrame:
    """Write the corrected entry table and the unusable corrections, replacing earlier output.

    The result depends only on the inputs, so rerunning with the same
    corrections writes the same table.  Returns the written entry table.
    """
    checked = K.checked_corrections(corrections, entries)
    K.orphan_corrections(checked).write.mode("overwrite").parquet(join_path(output_dir, "quarantine"))
    merged = K.apply_corrections(entries, K.latest_corrections(checked))
    target = join_path(output_dir, "entries")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def apply_entry_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entry table with every usable correction applied (written, then read back)."""
    entries, corrections = _inputs(spark, tables_dir)
    return run_apply_corrections(spark, entries, corrections, run_dir(spark, "entry-corrections"))


def corrected_entries_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wage report over the corrected entries: voids unpaid, replacements paid at new times."""
    entries, corrections = _inputs(spark, tables_dir)
    return wage_report_from_shifts(E.valid_shifts(corrected_entries(entries, corrections)))


def entry_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each entry with the interval during which it was current."""
    entries, corrections = _inputs(spark, tables_dir)
    return K.version_history(entries, K.checked_corrections(corrections, entries))


def orphan_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections that cannot be applied, with the reason."""
    entries, corrections = _inputs(spark, tables_dir)
    return K.orphan_corrections(K.checked_corrections(corrections, entries))
