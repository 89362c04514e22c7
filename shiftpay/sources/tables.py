"""Reading the input tables.

Each table is one Parquet dataset in a folder; jobs take that folder as an
argument.  Columns are selected right at the scan so that Spark reads only
what a job uses, and filters applied later are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftpay.storage import join_path

SHIFT_ENTRIES = "shift_entries"
TIMESHEET_FILES = "timesheet_files"
ENTRY_CORRECTIONS = "entry_corrections"
MOBILE_FEED = "mobile_feed"
PAY_PERIODS = "pay_periods"
PAY_POLICIES = "pay_policies"


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def shift_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SHIFT_ENTRIES)


def timesheet_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TIMESHEET_FILES)


def entry_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ENTRY_CORRECTIONS)


def mobile_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MOBILE_FEED)


def pay_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAY_PERIODS)


def pay_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAY_POLICIES)
