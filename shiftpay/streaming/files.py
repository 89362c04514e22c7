"""Streaming ingest of uploaded timesheet CSV files.

Lines arrive grouped by file: every file's lines land together, in the order
files were received.  Each micro-batch is parsed with the same header-based
reader as the batch job; readable rows, quarantined lines and the names of
the files processed are written per micro-batch, replacing that micro-batch's
folder.  A file name already recorded by an earlier micro-batch is skipped,
so a file is ingested once even if it is delivered again; a re-upload under
another name is a different file and is ingested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpay.operators import csv_lines as C
from shiftpay.storage import join_path
from shiftpay.streaming import changelog as CL


def run_csv_ingest_stream(spark: SparkSession, stream: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    rows_t, quarantine_t = join_path(output_dir, "rows"), join_path(output_dir, "quarantine")
    files_t = join_path(output_dir, "files")

    def on_batch(arrived: DataFrame, batch_id: int) -> None:
        lines = arrived
        seen = CL.read_changes(spark, files_t)
        if seen is not None:
            earlier = seen.filter(F.col(CL.BATCH) != batch_id).select("file_name")
            lines = lines.join(earlier, "file_name", "left_anti")
        classified = C.classified_lines(lines)
        CL.write_batch(C.timesheet_rows(classified), rows_t, batch_id)
        CL.write_batch(C.quarantined_lines(classified), quarantine_t, batch_id)
        CL.write_batch(lines.select("file_name").distinct(), files_t, batch_id)

    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", join_path(checkpoint_dir, "files"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingested_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    return CL.read_changes(spark, join_path(output_dir, "rows")).drop(CL.BATCH)


def quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    return CL.read_changes(spark, join_path(output_dir, "quarantine")).drop(CL.BATCH)
