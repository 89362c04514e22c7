"""Reading timesheet CSV files from storage.

Each file is read by its own header, as uploaded files are: a folder may mix
files whose columns are in different orders, have extra columns or blanks
after commas.  (Spark's CSV reader would take the first file's header and
bind every other file by position.)  Files are read as numbered lines, a large
one by several tasks, giving the ``timesheet_files`` layout; the header-based
parser of ``operators.csv_lines`` then does the rest in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftpay.operators import csv_lines as C


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """CSV files at ``path`` as ``(line_id, file_name, line_no, content, received_at)`` rows.

    ``received_at`` is the file's modification time; ``line_id`` is a hash of
    the file path and line number, stable across reruns.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("part"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("content"))
    # One task reads a part of a file from start to end, so rows count up within it.  Each part's
    # first line number follows from the lines of the parts before it.
    parts = lines.groupBy("file_name", "part").agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("file_name").orderBy("part")) - F.col("lines")
    parts = parts.select("file_name", "part", (before - F.col("first_row")).alias("shift"))
    pos = F.col("row") + F.col("shift")
    return lines.join(parts, ["file_name", "part"]).select(
        F.xxhash64("file_name", pos.cast("int")).alias("line_id"), "file_name",
        (pos + 1).cast("int").alias("line_no"), "content", "received_at")


def read_timesheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Timesheet rows of the CSV files at ``path``, each file read by its own header.

    Returns ``entry_id`` (the line's id) and the five text fields, so the
    payroll jobs run on it unchanged.  Malformed lines are left out; use
    ``operators.csv_lines.quarantined_lines`` on ``read_csv_lines`` to see them.
    """
    rows = C.timesheet_rows(C.classified_lines(read_csv_lines(spark, path)))
    return rows.select(F.col("line_id").alias("entry_id"), "file_name", "line_no", "person_name", "person_id",
                       "work_date", "start_time", "end_time")
