"""Streaming upsert of corrections into the entry table.

Corrections may arrive in any order.  A streaming aggregation keeps, per
entry, the usable correction with the greatest (corrected_at,
correction_id) -- a max over a struct, so a correction arriving after a
later one never overrides it.  Each micro-batch merges its corrections with
their entries and writes the corrected entries to a changelog, as whole rows.
The current entry table is those rows and the entries that were never
corrected.  A correction whose entry has not arrived yet is written as waiting
and takes effect once the entry is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpay.functions.timesheet import trim_blanks
from shiftpay.operators import corrections as K
from shiftpay.storage import join_path
from shiftpay.streaming import changelog as CL

CORRECTED_COLUMNS = [*K.ENTRY_COLUMNS, "applied_correction_id", "applied_op", "waiting"]


def usable_shape(corrections: DataFrame) -> DataFrame:
    """Corrections whose operation and times make them applicable (existence is checked on merge)."""
    op_name = F.lower(trim_blanks(F.col("op")))
    return (corrections.withColumn("op_name", op_name)
            .filter(F.col("op_name").isin("replace", "void"))
            .filter((F.col("op_name") == "void") | (F.col("new_start").isNotNull() & F.col("new_end").isNotNull())))


def run_corrections_stream(stream: DataFrame, entries: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Merge the stream's corrections into ``entries``; the corrected rows go to a changelog under ``output_dir``."""
    spark, latest_table = entries.sparkSession, join_path(output_dir, "latest")

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        CL.write_batch(changed, latest_table, batch_id)
        changed = CL.read_batch(spark, latest_table, batch_id, changed.schema)
        # Only the entries to be corrected are compared with their copies.
        known = K.unique_entries(entries.join(changed, "entry_id", "left_semi")).drop("start_time", "end_time")
        latest = changed.select("entry_id", F.col("c.new_start").alias("start_time"), F.col("c.new_end").alias("end_time"),
                                F.col("c.correction_id").alias("applied_correction_id"), F.col("c.op_name").alias("applied_op"))
        merged = latest.join(known.withColumn("waiting", F.lit(False)), "entry_id", "left")
        CL.write_batch(merged.withColumn("waiting", F.coalesce("waiting", F.lit(True))).select(*CORRECTED_COLUMNS),
                       join_path(output_dir, "corrected"), batch_id)

    latest = (usable_shape(stream).groupBy("entry_id")
              .agg(F.max(F.struct("corrected_at", "correction_id", "op_name", "new_start", "new_end")).alias("c")))
    query = (latest.writeStream.outputMode("update").foreachBatch(on_batch)
             .option("checkpointLocation", join_path(checkpoint_dir, "corrections"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def maintained_entries(spark: SparkSession, entries: DataFrame, output_dir: str) -> DataFrame:
    """The entry table with every correction received so far applied.

    ``entries`` may have grown since the corrections were merged.
    """
    corrected = CL.latest(spark, join_path(output_dir, "corrected"), ["entry_id"], CORRECTED_COLUMNS)
    if corrected is None:
        corrected = (K.unique_entries(entries).limit(0)
                     .select("*", F.lit(None).cast("bigint").alias("applied_correction_id"),
                             F.lit("").alias("applied_op"), F.lit(True).alias("waiting")))
    merged = corrected.filter(~F.col("waiting"))
    waiting = corrected.filter("waiting").select("entry_id", "applied_correction_id", "applied_op",
                                                 F.col("start_time").alias("new_start"), F.col("end_time").alias("new_end"))
    others = entries.join(merged.select("entry_id"), "entry_id", "left_anti")
    return K.apply_corrections(others, waiting).unionByName(
        merged.filter(F.col("applied_op") == "replace").drop("applied_op", "waiting"))
