"""Loading shift entries into clean tables, and writing the payroll ledger.

Writes go to folders the caller names.  Each write replaces exactly what it
owns -- a whole table, a load step's folder, or one period's partition -- so
a job that is stopped and rerun leaves no duplicates and loses nothing.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftpay.operators import entries as E
from shiftpay.operators import pay as P
from shiftpay.operators.periods import with_period
from shiftpay.plans.periods import late_of, on_time_of, shifts_with_close
from shiftpay.sources import tables as T
from shiftpay.storage import join_path, path_exists, run_dir, written

SHIFT_TABLE_COLUMNS = ["entry_id", "person_id", "person_name", "work_date", "start_ts", "end_ts",
                       "period_id", "channel", "note", "batch_id", "submitted_at"]
SHIFT_TABLE_SCHEMA = ("entry_id bigint, person_id string, person_name string, work_date date, start_ts timestamp_ntz, "
                      "end_ts timestamp_ntz, period_id bigint, channel string, note string, batch_id bigint, "
                      "submitted_at timestamp_ntz")
RAW_COLUMNS = ["entry_id", "person_name", "person_id", "work_date", "start_time", "end_time",
               "channel", "note", "batch_id", "submitted_at"]


def clean_shifts(entries: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct valid entries, typed, with their pay period (null when none)."""
    shifts = E.with_timestamps(E.valid_shifts(entries, ["channel", "note", "batch_id", "submitted_at"]))
    return with_period(shifts, periods, how="left").select(*SHIFT_TABLE_COLUMNS)


def quarantine_rows(entries: DataFrame) -> DataFrame:
    """Distinct invalid entries with their raw fields and the failed check."""
    return E.rejected_entries(entries, tuple(c for c in RAW_COLUMNS if c not in E.TEXT_FIELDS
                                             and c != "entry_id"))


def read_shift_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a shift table written by this module; a table without rows has the same columns."""
    return spark.read.schema(SHIFT_TABLE_SCHEMA).option("basePath", path).parquet(path).select(*SHIFT_TABLE_COLUMNS)


def run_table_load(spark: SparkSession, entries: DataFrame, periods: DataFrame, output_dir: str) -> DataFrame:
    """Write the clean shift table partitioned by period, and the quarantine; rerun replaces both."""
    table = join_path(output_dir, "shifts")
    clean_shifts(entries, periods).write.mode("overwrite").partitionBy("period_id").parquet(table)
    quarantine_rows(entries).write.mode("overwrite").parquet(join_path(output_dir, "quarantine"))
    return read_shift_table(spark, table)


def timesheet_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean, typed, deduplicated shift table, partitioned by pay period."""
    return run_table_load(spark, T.shift_entries(spark, tables_dir), T.pay_periods(spark, tables_dir),
                          run_dir(spark, "shift-table"))


# Incremental merge.

class LoadStopped(RuntimeError):
    """Raised when a merge is told to stop after a number of steps."""


def pending_batches(spark: SparkSession, entries: DataFrame, target_dir: str) -> DataFrame:
    """The batch ids in ``entries`` that the merge at ``target_dir`` has not committed."""
    batches = entries.filter(F.col("batch_id").isNotNull()).select("batch_id").distinct()
    log = join_path(target_dir, "commits")
    if not path_exists(spark, log):
        return batches
    return batches.join(spark.read.schema("batch_id bigint").parquet(join_path(log, "*")), "batch_id", "left_anti")


def merge_batches(spark: SparkSession, entries: DataFrame, periods: DataFrame, target_dir: str,
                  batches_per_step: int = 100, stop_after_steps: int | None = None) -> DataFrame:
    """Merge delivery batches, in batch_id order, into the shift table at ``target_dir``.

    A step takes the batches not yet committed among ``batches_per_step``
    consecutive ids, from the least one on; a batch that is delivered late,
    even with a lower id than committed ones, is merged by the next run.  A
    step inserts the valid entries whose entry_id is not yet in the table,
    writes them (partitioned by period) to its own folder, replacing that
    folder, quarantines its invalid entries the same way, and then records
    its batch ids in the commit log.  A stop before the commit leaves only an
    uncommitted folder, which the rerun of that step replaces, so nothing is
    lost or doubled; committed batches are never applied again.
    """
    table = join_path(target_dir, "table")
    steps = 0
    while (start := pending_batches(spark, entries, target_dir).agg(F.min("batch_id")).first()[0]) is not None:
        if stop_after_steps is not None and steps >= stop_after_steps:
            raise LoadStopped(f"stopped before batch {start}")
        # No committed step has this name: its own first batch would be committed.
        step_name = f"step={start:020d}"
        batches = pending_batches(spark, entries, target_dir).filter(F.col("batch_id") < start + batches_per_step)
        rows = entries.join(batches, "batch_id", "left_semi").select(*entries.columns)
        fresh = rows
        if path_exists(spark, table):
            present = (spark.read.schema("entry_id bigint, step bigint").option("basePath", table).parquet(table)
                       .filter(F.col("step") != F.lit(start)).select("entry_id"))
            # Before copies are collapsed, so that both steps use the same shuffle.
            fresh = rows.join(present, "entry_id", "left_anti")
        clean_shifts(fresh, periods).write.mode("overwrite").partitionBy("period_id").parquet(join_path(table, step_name))
        quarantine_rows(rows).write.mode("overwrite").parquet(join_path(target_dir, "quarantine", step_name))
        batches.write.mode("overwrite").parquet(join_path(target_dir, "commits", step_name))
        steps += 1
    if not path_exists(spark, table):
        return spark.createDataFrame([], SHIFT_TABLE_SCHEMA)
    return read_shift_table(spark, table)


def timesheet_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shift table built batch by batch with a commit log (in about eight steps)."""
    entries = T.shift_entries(spark, tables_dir)
    bounds = entries.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
    span = 1 if bounds["hi"] is None else bounds["hi"] - bounds["lo"] + 1
    return merge_batches(spark, entries, T.pay_periods(spark, tables_dir),
                         run_dir(spark, "shift-merge"), batches_per_step=max(1, math.ceil(span / 8)))


# Payroll ledger.

LEDGER_COLUMNS = ["period_id", "person_id", "person_name", "work_date", "total_qh", "regular_qh",
                  "evening_qh", "ot25_qh", "ot50_qh", "ot100_qh", "regular_pay", "evening_pay",
                  "overtime_pay"]

LEDGER_SCHEMA = ("period_id bigint, person_id string, person_name string, work_date date, total_qh bigint, "
                 "regular_qh bigint, evening_qh bigint, ot25_qh bigint, ot50_qh bigint, ot100_qh bigint, "
                 "regular_pay decimal(38,6), evening_pay decimal(38,6), overtime_pay decimal(38,6)")


def ledger_rows(entries: DataFrame, periods: DataFrame) -> DataFrame:
    """Priced person-days inside a pay period, with their quarter hours."""
    days = P.priced_days(E.valid_shifts(entries))
    return with_period(days, periods).select(*LEDGER_COLUMNS)


def write_ledger(rows: DataFrame, path: str, period_ids: list[int] | None = None, by: str = "period_id") -> None:
    """Write ledger rows partitioned by period, which column ``by`` holds.

    Without ``period_ids`` the whole ledger is replaced.  With them, only
    those periods are recomputed: each one's partition folder is overwritten
    with its new rows (none, if the period has no rows any more), and every
    other period's files stay as they were.
    """
    if period_ids is None:
        rows.write.mode("overwrite").partitionBy(by).parquet(path)
        return
    for period_id in period_ids:
        (rows.filter(F.col(by) == period_id).drop(by)
         .write.mode("overwrite").parquet(join_path(path, f"{by}={period_id}")))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger written by this module; a ledger without rows has the same columns."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_COLUMNS)


def payroll_ledger_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payroll ledger, written partitioned by pay period and read back."""
    path = join_path(run_dir(spark, "payroll-ledger"), "ledger")
    write_ledger(ledger_rows(T.shift_entries(spark, tables_dir), T.pay_periods(spark, tables_dir)), path)
    return read_ledger(spark, path)


class LedgerChanged(RuntimeError):
    """Raised when a rerun of one period changed the files of another."""


def _other_files(spark: SparkSession, path: str, period_id: int) -> DataFrame:
    """Name, size and time of the ledger's files outside a period; their contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
            .select("path", "length", "modificationTime").filter(~F.col("path").contains(f"/period_id={period_id}/")))


def rerun_period(spark: SparkSession, rows: DataFrame, path: str, period_id: int) -> None:
    """Replace one period of the ledger at ``path`` with its rows among ``rows``.

    Raises ``LedgerChanged`` if any other period's files are not the same afterwards.
    """
    before = written(_other_files(spark, path, period_id), "ledger-files")
    write_ledger(rows, path, [period_id])
    after = _other_files(spark, path, period_id)
    if not before.exceptAll(after).unionByName(after.exceptAll(before)).isEmpty():
        raise LedgerChanged(f"rerunning period {period_id} changed other periods of {path}")


def payroll_ledger_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ledger of the entries in time for each cut-off, after a rerun of the period with the most late ones."""
    entries, periods = T.shift_entries(spark, tables_dir), T.pay_periods(spark, tables_dir)
    shifts = shifts_with_close(entries, periods)
    path = join_path(run_dir(spark, "payroll-ledger-rerun"), "ledger")
    write_ledger(P.priced_days(on_time_of(shifts), extra_keys=["period_id"]).select(*LEDGER_COLUMNS), path)
    latest = (late_of(shifts).groupBy("period_id").agg(F.count(F.lit(1)).alias("late"))
              .orderBy(F.col("late").desc(), "period_id").first())
    if latest:
        rerun_period(spark, ledger_rows(entries, periods), path, latest.period_id)
    return read_ledger(spark, path).select(
        "period_id", *P.PERSON_DAY, "total_qh", "regular_pay", "evening_pay", "overtime_pay",
        (F.col("period_id") == latest.period_id if latest else F.lit(False)).alias("is_rerun"))


# Audit sample.

# Buckets the random key is cut into per period when drawing a sample.
SAMPLE_BUCKETS = 1 << 16


def audit_sample(rows: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Exactly ceil(n x fraction) distinct rows of each period, uniformly at random.

    Each entry gets a uniform key in [0, 1) from a seeded hash of its id; a
    period's sample is its ceil(n x fraction) smallest keys.  The keys are
    cut into ``SAMPLE_BUCKETS`` buckets; a count per (period, bucket) and a
    running sum over those counts give each bucket's offset, i.e. how many
    keys of the period fall below it.  Only buckets whose offset is below
    the period's quota can hold sampled keys, and within each of those the
    rank is the offset plus the rank inside the bucket.  Every window
    therefore holds one bucket of one period, never a whole period.
    """
    seed = random.randrange(1 << 31) if seed is None else seed
    key = (F.xxhash64(F.col("entry_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 62) - 1))
           / F.lit(float(1 << 62)))
    keyed = (rows.select("entry_id", "period_id").withColumn("u", key)
             .withColumn("bucket", (F.col("u") * SAMPLE_BUCKETS).cast("int")))
    counts = keyed.groupBy("period_id", "bucket").agg(F.count(F.lit(1)).alias("c"))
    per_period = Window.partitionBy("period_id")
    before = Window.partitionBy("period_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts
               .withColumn("k", F.ceil(F.sum("c").over(per_period) * fraction).cast("bigint"))
               .withColumn("offset", F.coalesce(F.sum("c").over(before), F.lit(0)).cast("bigint"))
               .filter(F.col("offset") < F.col("k"))
               .select("period_id", "bucket", "offset", "k"))
    candidates = keyed.join(offsets, ["period_id", "bucket"])
    rank = F.row_number().over(Window.partitionBy("period_id", "bucket").orderBy("u", "entry_id"))
    return (candidates.withColumn("r", F.col("offset") + rank)
            .filter(F.col("r") <= F.col("k"))
            .select("entry_id", "period_id"))


def audit_sample_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random one-percent audit sample of each period's valid entries."""
    table = clean_shifts(T.shift_entries(spark, tables_dir), T.pay_periods(spark, tables_dir))
    return audit_sample(table.filter(F.col("period_id").isNotNull()))
