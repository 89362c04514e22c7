"""Uploaded timesheet CSV files, held as one row per line.

Files arrive as lines ``(line_id, file_name, line_no, content, received_at)``.
Each file is read by its own header: every line loses a leading byte-order
mark and a trailing CR, splits on commas outside double quotes, and each
field loses its quotes and surrounding blanks.  Columns are found by header
name, so their order is free and extra columns are ignored.

All of this is column expressions plus one join of lines to their file's
header, so files are parsed in parallel whatever their number or size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftpay.functions.timesheet import trim_blanks

# Header names of the five timesheet fields, in standard order, and the
# columns they fill.
TIMESHEET_HEADER = ["Person Name", "Person ID", "Date", "Start", "End"]
FIELD_FOR_HEADER = dict(zip(TIMESHEET_HEADER,
                            ["person_name", "person_id", "work_date", "start_time", "end_time"]))

# A comma and the field after it: plain text and quoted stretches, an unclosed quote reaching to the
# end of the line.  Nothing is taken back once read, so a line costs as much as it is long.
_FIELD = ',((?:[^",]++|"[^"]*+"?)*+)'

# Byte-order mark some editors put before the header.
BOM = "\ufeff"

MISSING_COLUMN = "missing_column"
FIELD_COUNT = "field_count"


def clean_line(content: Column) -> Column:
    """Drop a leading byte-order mark and a trailing CR."""
    return F.regexp_replace(F.regexp_replace(content, "^\\x{FEFF}", ""), "\r$", "")


def _unquote(field: Column) -> Column:
    t = trim_blanks(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.regexp_replace(t.substr(F.lit(2), F.length(t) - 2), '""', '"')
    return trim_blanks(F.when(quoted, inner).otherwise(t))


def split_fields(line: Column) -> Column:
    """Comma-separated fields of a cleaned line; quoted fields may hold commas."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)), _unquote)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``clean`` text and its ``fields``."""
    clean = clean_line(F.col("content"))
    return lines.withColumn("clean", clean).withColumn("fields", split_fields(F.col("clean")))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file from its line 1: raw header, cleaned header and its field names."""
    first = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.col("content").alias("header_raw"))
    return (first.withColumn("header", clean_line(F.col("header_raw")))
            .withColumn("header_fields", split_fields(F.col("header"))))


def _missing(header_fields: Column) -> Column:
    wanted = F.array(*[F.lit(h) for h in TIMESHEET_HEADER])
    return F.filter(wanted, lambda h: ~F.array_contains(header_fields, h))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 1, not blank, not a repeated header) with their file's header.

    Adds ``reason``: null for a readable line, else ``missing_column`` when
    the header lacks one of the five names or ``field_count`` when the line
    has a different number of fields than the header.
    """
    headers = file_headers(lines).select("file_name", "header", "header_fields")
    data = (parsed_lines(lines.filter(F.col("line_no") > 1))
            .filter(F.length(trim_blanks(F.col("clean"))) > 0))
    joined = data.join(headers, "file_name", how="left")
    joined = joined.filter(F.col("header").isNull() | (F.col("clean") != F.col("header")))
    reason = (F.when(F.col("header_fields").isNull() | (F.size(_missing(F.col("header_fields"))) > 0),
                     F.lit(MISSING_COLUMN))
              .when(F.size("fields") != F.size("header_fields"), F.lit(FIELD_COUNT)))
    return joined.withColumn("reason", reason)


FIELDS = ["person_name", "person_id", "work_date", "start_time", "end_time"]


def line_table(classified: DataFrame) -> DataFrame:
    """Every data line with its reason (null when readable) and, when readable, its five fields."""
    readable = F.col("reason").isNull()
    cols = {field: F.when(readable, F.element_at("fields", F.array_position("header_fields", name).cast("int")))
            for name, field in FIELD_FOR_HEADER.items()}
    return classified.select("line_id", "file_name", "line_no", "reason", *[cols[f].alias(f) for f in FIELDS])


def timesheet_rows(classified: DataFrame) -> DataFrame:
    """Readable lines as the five timesheet fields, found by header name."""
    return rows_of(line_table(classified))


def rows_of(lines: DataFrame) -> DataFrame:
    """The readable rows of a ``line_table``."""
    return lines.filter(F.col("reason").isNull()).select("line_id", "file_name", "line_no", *FIELDS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Data lines that cannot be read as shifts, with the reason (works on a ``line_table`` too)."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason")


def schema_drift(lines: DataFrame) -> DataFrame:
    """Each file's header layout: columns, missing and extra names, order, line ends, BOM."""
    headers = file_headers(lines)
    wanted = F.array(*[F.lit(h) for h in TIMESHEET_HEADER])
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    return (counts.join(headers, "file_name", "left")
            .select("file_name",
                    F.col("header_fields").alias("header_columns"),
                    _missing(F.col("header_fields")).alias("missing_columns"),
                    F.filter("header_fields", lambda h: ~F.array_contains(wanted, h)).alias("extra_columns"),
                    (F.col("header_fields") == wanted).alias("standard_order"),
                    F.col("header_raw").endswith("\r").alias("crlf"),
                    F.col("header_raw").startswith(BOM).alias("bom"),
                    "lines"))


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files whose lines equal an earlier upload's, line by line, with that original.

    Files are grouped by a fingerprint (line count and two independent sums
    of per-line hashes); within a group the original is the earliest upload,
    ties to the smaller name.  Every candidate copy is then compared with its
    original line by line, so a hash collision can never mark a file a copy.
    """
    line_hash = [F.xxhash64("line_no", "content"), F.hash("line_no", "content")]
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(line_hash[0].cast("decimal(38,0)")).alias("h1"),
        F.sum(line_hash[1].cast("decimal(38,0)")).alias("h2"),
        F.min("received_at").alias("received_at"))
    key = ["n_lines", "h1", "h2"]
    groups = (prints.groupBy(*key)
              .agg(F.min(F.struct("received_at", "file_name")).alias("orig"), F.count(F.lit(1)).alias("members"))
              .filter(F.col("members") > 1)
              .select(*key, F.col("orig.file_name").alias("original_file_name")))
    candidates = (prints.join(groups, key)
                  .filter(F.col("file_name") != F.col("original_file_name"))
                  .select("file_name", "original_file_name", "received_at", "n_lines"))
    copy_lines = (lines.select("file_name", "line_no", "content")
                  .join(candidates.select("file_name", "original_file_name"), "file_name"))
    orig_lines = lines.select(F.col("file_name").alias("original_file_name"), "line_no",
                              F.col("content").alias("orig_content"))
    matched = (copy_lines.join(orig_lines, ["original_file_name", "line_no"])
               .filter(F.col("content") == F.col("orig_content"))
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("matched")))
    return (candidates.join(matched, "file_name")
            .filter(F.col("matched") == F.col("n_lines"))
            .select("file_name", "original_file_name", "received_at"))
