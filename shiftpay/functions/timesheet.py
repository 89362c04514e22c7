"""Column expressions that read timesheet text fields.

Every function here returns a ``Column`` built from Spark's built-in
functions, so parsing and validation run inside whole-stage code generation
and never pass rows through Python.

A timesheet row carries five text fields: person name, person id, date
(``d.M.yyyy``), start and end (``H:mm``).  Times are kept as minutes after
midnight of the work date; the end is moved to the next day unless it is
later than the start, so equal times make a 24-hour shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of every text field.
BLANKS = " \t\r\n"

MINUTES_PER_DAY = 1440

# d.M.yyyy: one- or two-digit day and month, four-digit year.
DATE_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"
# H:mm: one- or two-digit hour, two-digit minute 00-59.
TIME_PATTERN = r"^([0-9]{1,2}):([0-5][0-9])\z"

# Reasons an entry is rejected, in the order the checks are applied.
MISSING_PERSON = "missing_person"
BAD_DATE = "bad_date"
BAD_START = "bad_start"
BAD_END = "bad_end"
REASONS = [MISSING_PERSON, BAD_DATE, BAD_START, BAD_END]


def trim_blanks(col: Column | str) -> Column:
    """Remove spaces, tabs, CR and LF from both ends; nothing else changes."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(BLANKS))


def is_present(text: Column) -> Column:
    """True when already-trimmed text is neither null nor empty."""
    return text.isNotNull() & (F.length(text) > 0)


def parse_work_date(text: Column) -> Column:
    """Trimmed ``d.M.yyyy`` text to a date; null unless it is a real calendar date."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "d.M.yyyy"))


def minute_of_day(text: Column) -> Column:
    """Trimmed ``H:mm`` text to minutes after midnight; null unless hour 0-23, minute 00-59."""
    hour = F.regexp_extract(text, TIME_PATTERN, 1)
    minute = F.regexp_extract(text, TIME_PATTERN, 2)
    value = hour.cast("int") * 60 + minute.cast("int")
    return F.when(text.rlike(TIME_PATTERN) & (hour.cast("int") <= 23), value)


def end_offset(start_min: Column, end_min: Column) -> Column:
    """End in minutes after midnight of the work date; the next day unless later than the start."""
    return F.when(end_min > start_min, end_min).otherwise(end_min + MINUTES_PER_DAY)


def minutes_to_ts(work_date: Column, minutes: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` at ``minutes`` after midnight of ``work_date``."""
    return F.timestamp_add("MINUTE", minutes, work_date.cast("timestamp_ntz"))


def reject_code(person_id: Column, person_name: Column, work_date: Column,
                start_min: Column, end_min: Column) -> Column:
    """Number of the first failed check (1-4, see ``REASONS``), or 0 when the entry is valid.

    Takes trimmed id and name, the parsed date and the parsed start and end
    minutes; a null parsed value means its text failed.
    """
    return (F.when(~(is_present(person_id) & is_present(person_name)), F.lit(1))
            .when(work_date.isNull(), F.lit(2))
            .when(start_min.isNull(), F.lit(3))
            .when(end_min.isNull(), F.lit(4))
            .otherwise(F.lit(0)))


def reason_of(code: Column) -> Column:
    """The name of a failed check from its number; null for 0."""
    return F.get(F.array(*[F.lit(r) for r in REASONS]), code - 1)


def elapsed_hours(start: Column, end: Column) -> Column:
    """Hours between two wall-clock timestamps, with fractions; the session's time zone has no part in it."""
    span = end - start
    part = lambda unit: F.extract(F.lit(unit), span).cast("double")
    return part("DAY") * 24 + part("HOUR") + part("MINUTE") / 60 + part("SECOND") / 3600
