"""Corrections to shift entries: replace an entry's times, or void it.

A correction is usable when its entry exists, its operation (trimmed,
case-folded) is ``replace`` or ``void``, and a replace carries both new
times.  For each entry the usable correction with the greatest
``corrected_at`` applies, ties to the greater ``correction_id``.

The corrections table is much smaller than the entries, so existence checks
broadcast the corrected ids (after a size check) instead of shuffling every
entry, and the latest correction per entry is a plain ``max`` over a struct
ordered by (corrected_at, correction_id) -- an aggregation with a map-side
step, with no window and no sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftpay.functions.timesheet import trim_blanks

UNKNOWN_ENTRY = "unknown_entry"
UNKNOWN_OP = "unknown_op"
MISSING_TIME = "missing_time"

ENTRY_COLUMNS = ["entry_id", "person_name", "person_id", "work_date", "start_time", "end_time", "submitted_at"]


def unique_entries(entries: DataFrame) -> DataFrame:
    """One row per entry_id with its raw fields (copies are identical)."""
    return entries.select(*ENTRY_COLUMNS).distinct()


def checked_corrections(corrections: DataFrame, entries: DataFrame) -> DataFrame:
    """Corrections with ``op_name`` (trimmed, lower case) and ``reason`` (null when usable)."""
    corrected_ids = corrections.select("entry_id").distinct()
    known = (entries.select("entry_id").join(corrected_ids, "entry_id", how="left_semi")
             .distinct().withColumn("known", F.lit(True)))
    op_name = F.lower(trim_blanks(F.col("op")))
    reason = (F.when(F.col("known").isNull(), F.lit(UNKNOWN_ENTRY))
              .when(~F.col("op_name").isin("replace", "void"), F.lit(UNKNOWN_OP))
              .when((F.col("op_name") == "replace")
                    & (F.col("new_start").isNull() | F.col("new_end").isNull()), F.lit(MISSING_TIME)))
    return (corrections.join(known, "entry_id", how="left")
            .withColumn("op_name", op_name)
            .withColumn("reason", reason)
            .drop("known"))


def latest_corrections(checked: DataFrame) -> DataFrame:
    """The correction that applies to each corrected entry."""
    usable = checked.filter(F.col("reason").isNull())
    return (usable.groupBy("entry_id")
            .agg(F.max(F.struct("corrected_at", "correction_id", "op_name", "new_start", "new_end")).alias("c"))
            .select("entry_id",
                    F.col("c.correction_id").alias("applied_correction_id"),
                    F.col("c.op_name").alias("applied_op"),
                    F.col("c.new_start").alias("new_start"),
                    F.col("c.new_end").alias("new_end")))


def apply_corrections(entries: DataFrame, latest: DataFrame) -> DataFrame:
    """Entries with their latest correction applied: voided entries drop out."""
    return corrected_rows(unique_entries(entries), latest)


def corrected_rows(entries: DataFrame, latest: DataFrame) -> DataFrame:
    """Like ``apply_corrections``, with every copy of an entry, for steps that collapse copies themselves."""
    merged = entries.select(*ENTRY_COLUMNS).join(latest, "entry_id", how="left")
    replaced = F.col("applied_op") == "replace"
    return (merged.filter(F.col("applied_op").isNull() | (F.col("applied_op") != "void"))
            .select("entry_id", "person_name", "person_id", "work_date",
                    F.when(replaced, F.col("new_start")).otherwise(F.col("start_time")).alias("start_time"),
                    F.when(replaced, F.col("new_end")).otherwise(F.col("end_time")).alias("end_time"),
                    "submitted_at", "applied_correction_id"))


def orphan_corrections(checked: DataFrame) -> DataFrame:
    """Corrections that cannot be applied, with the first reason."""
    return checked.filter(F.col("reason").isNotNull()).select(
        "correction_id", "entry_id", "reason", "corrected_at")


def version_history(entries: DataFrame, checked: DataFrame) -> DataFrame:
    """Every version of every entry with its validity interval.

    Version 0 is the entry as submitted; each usable correction adds a
    version in (corrected_at, correction_id) order.  Entries that were never
    corrected -- almost all of them -- get their single open version without
    any window; only corrected entries are ordered, one small group each.
    """
    unique = unique_entries(entries).select("entry_id", "start_time", "end_time", "submitted_at")
    usable = checked.filter(F.col("reason").isNull())
    corrected_ids = usable.select("entry_id").distinct()
    plain = (unique.join(corrected_ids, "entry_id", how="left_anti")
             .select("entry_id", F.lit(0).alias("version"), "start_time", "end_time",
                     F.lit(False).alias("is_void"), F.lit(None).cast("bigint").alias("correction_id"),
                     F.col("submitted_at").alias("valid_from"),
                     F.lit(None).cast("timestamp_ntz").alias("valid_to")))
    originals = (unique.join(corrected_ids, "entry_id", how="left_semi")
                 .select("entry_id", "start_time", "end_time", F.lit(False).alias("is_void"),
                         F.lit(None).cast("bigint").alias("correction_id"),
                         F.col("submitted_at").alias("valid_from"), F.lit(0).alias("rank_key")))
    changes = usable.select("entry_id",
                            F.when(F.col("op_name") == "replace", F.col("new_start")).alias("start_time"),
                            F.when(F.col("op_name") == "replace", F.col("new_end")).alias("end_time"),
                            (F.col("op_name") == "void").alias("is_void"),
                            "correction_id", F.col("corrected_at").alias("valid_from"),
                            F.lit(1).alias("rank_key"))
    ordered = Window.partitionBy("entry_id").orderBy("rank_key", "valid_from", "correction_id")
    carried = Window.partitionBy("entry_id").orderBy("rank_key", "valid_from", "correction_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = (originals.unionByName(changes)
                .withColumn("version", (F.row_number().over(ordered) - 1).cast("int"))
                .withColumn("start_time", F.when(F.col("is_void"), F.last("start_time", True).over(carried))
                            .otherwise(F.col("start_time")))
                .withColumn("end_time", F.when(F.col("is_void"), F.last("end_time", True).over(carried))
                            .otherwise(F.col("end_time")))
                .withColumn("valid_to", F.lead("valid_from").over(ordered))
                .select("entry_id", "version", "start_time", "end_time", "is_void", "correction_id",
                        "valid_from", "valid_to"))
    return plain.withColumn("version", F.col("version").cast("int")).unionByName(versions)
