"""Shift entries: parse, validate, deduplicate.

An entry is valid when its trimmed id and name are non-empty, its date is a
real ``d.M.yyyy`` date and both times are ``H:mm`` with hour 0-23.  Rows
that repeat an ``entry_id`` are identical copies, so validity is decided per
row and the copies are collapsed afterwards with ``distinct`` over the
parsed columns: a hash aggregation on keys alone, which merges copies
map-side before the shuffle, so even a heavily copied entry stays cheap.
(``dropDuplicates`` on the id would keep ``first`` of each text column,
which Spark can only aggregate by sorting.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftpay.functions import timesheet as ts

TEXT_FIELDS = ["person_name", "person_id", "work_date", "start_time", "end_time"]


def parse_entries(entries: DataFrame) -> DataFrame:
    """Add parsed columns to raw entries, keeping the raw text.

    Adds ``id_text`` and ``name_text`` (trimmed), ``date`` (the work date),
    ``start_min`` (minutes after midnight), ``end_min`` (minutes after
    midnight of the work date, next day unless later than the start),
    ``code`` (number of the first failed check, 0 when valid) and ``reason``
    (its name, null when valid).
    """
    id_text = ts.trim_blanks("person_id")
    name_text = ts.trim_blanks("person_name")
    date = ts.parse_work_date(ts.trim_blanks("work_date"))
    start = ts.minute_of_day(ts.trim_blanks("start_time"))
    end = ts.minute_of_day(ts.trim_blanks("end_time"))
    return (entries
            .withColumns({"id_text": id_text, "name_text": name_text, "date": date,
                          "start_min": start, "end_clock": end})
            .withColumns({
                "code": ts.reject_code(F.col("id_text"), F.col("name_text"), F.col("date"),
                                       F.col("start_min"), F.col("end_clock")),
                "end_min": ts.end_offset(F.col("start_min"), F.col("end_clock")),
            })
            .withColumn("reason", ts.reason_of(F.col("code"))))


def _dedup_then_keep(parsed: DataFrame, columns: list, keep_valid: bool) -> DataFrame:
    """Collapse copies, then keep valid (or invalid) entries.

    Copies are identical, so grouping by every output column is grouping by
    the entry.  The check's number travels as ``max(code)``: a filter on an
    aggregate's result stays above the aggregation, so each row is parsed
    once, before the map-side combine, instead of again in a filter that
    Catalyst would push down to the scan.
    """
    if not keep_valid:
        # Invalid entries are few: only they are compared with their copies.
        parsed = parsed.filter(F.col("code") > 0)
    projected = parsed.select(*columns, "code")
    names = [c for c in projected.columns if c != "code"]
    kept = projected.groupBy(*names).agg(F.max("code").alias("code"))
    return kept.filter((F.col("code") == 0) if keep_valid else (F.col("code") > 0))


def valid_shifts(entries: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct valid entry: trimmed person keys, work date, start and end minutes.

    ``extra`` raw columns (for example ``submitted_at``) are carried along.
    """
    parsed = parse_entries(entries.select("entry_id", *TEXT_FIELDS, *extra))
    columns = ["entry_id", F.col("id_text").alias("person_id"), F.col("name_text").alias("person_name"),
               F.col("date").alias("work_date"), "start_min", "end_min", *extra]
    return _dedup_then_keep(parsed, columns, keep_valid=True).drop("code")


def rejected_entries(entries: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct invalid entry with the first failed check and its raw text fields."""
    parsed = parse_entries(entries.select("entry_id", *TEXT_FIELDS, *extra))
    kept = _dedup_then_keep(parsed, ["entry_id", *TEXT_FIELDS, *extra], keep_valid=False)
    return kept.select("entry_id", ts.reason_of(F.col("code")).alias("reason"), *TEXT_FIELDS, *extra)


def with_timestamps(shifts: DataFrame) -> DataFrame:
    """Add ``start_ts`` and ``end_ts`` as wall-clock ``timestamp_ntz``."""
    return shifts.withColumns({
        "start_ts": ts.minutes_to_ts(F.col("work_date"), F.col("start_min")),
        "end_ts": ts.minutes_to_ts(F.col("work_date"), F.col("end_min")),
    })


def epoch_minutes(work_date: Column, minutes: Column) -> Column:
    """Minutes since 1970-01-01 00:00 wall-clock time, for ordering and interval arithmetic."""
    return F.unix_date(work_date).cast("bigint") * ts.MINUTES_PER_DAY + minutes


def shift_intervals(entries: DataFrame) -> DataFrame:
    """Every distinct valid entry as ``(entry_id, person_id, person_name, start_ts, end_ts)``."""
    return with_timestamps(valid_shifts(entries)).select(
        "entry_id", "person_id", "person_name", "start_ts", "end_ts")


def timesheet_validation(entries: DataFrame) -> DataFrame:
    """Every distinct entry the payroll rejects, with its first failed check and raw fields."""
    return rejected_entries(entries, ("batch_id",)).select(
        "entry_id", "reason", *TEXT_FIELDS, "batch_id")
