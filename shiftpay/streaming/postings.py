"""An append-only pay journal, kept from the entry stream.

Each delivery batch posts what it changes in the pay of each person-day.  A further shift
re-prices the whole day, so postings can be negative; together they give the day's pay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftpay.operators import entries as E
from shiftpay.operators import pay as P
from shiftpay.storage import join_path, path_exists
from shiftpay.streaming import changelog as CL

BANDS = ["day_qh", "before_qh", "after_qh"]
PARTS = ["regular", "evening", "overtime"]
POSTING_SCHEMA = ("batch_id bigint, person_id string, person_name string, work_date date, "
                  "regular_change decimal(38,6), evening_change decimal(38,6), overtime_change decimal(38,6)")
POSTING_COLUMNS = ["batch_id", *P.PERSON_DAY, *[f"{part}_change" for part in PARTS]]


def batch_postings(hours: DataFrame, known: DataFrame) -> DataFrame:
    """What each delivery batch changes in the pay of its person-days, where it changes anything.

    ``hours`` has each batch's quarter hours per person-day, ``known`` those of all
    batches before them.  The window holds one row per batch of one person-day.
    """
    earlier = known.select(F.lit(None).cast("bigint").alias("batch_id"), *P.PERSON_DAY, *BANDS)
    order = Window.partitionBy(*P.PERSON_DAY).orderBy(F.col("batch_id").asc_nulls_first())
    so_far = (hours.select("batch_id", *P.PERSON_DAY, *BANDS).unionByName(earlier)
              .withColumns({c: F.sum(c).over(order) for c in BANDS})
              .withColumn("total_qh", F.col("day_qh") + F.col("before_qh") + F.col("after_qh")))
    zero = F.lit(0).cast(P.money())
    changes = {f"{part}_change": (F.col(f"{part}_pay") - F.coalesce(F.lag(f"{part}_pay").over(order), zero)).cast(P.money())
               for part in PARTS}
    return (P.price(P.allocate(so_far)).withColumns(changes)
            .filter(F.col("batch_id").isNotNull()).filter(" or ".join(f"{c} <> 0" for c in changes))
            .select(*POSTING_COLUMNS))


def run_postings_stream(spark: SparkSession, entries: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Post every delivery batch that has arrived to the journal under ``output_dir``.

    ``entries`` delivers batches whole and in the order of ``batch_id``.  Invalid entries
    count for nothing.  Once a micro-batch's postings are complete they are never written
    again: when it is replayed after a stop, they are found and left as they are.
    """
    hours_table, journal = join_path(output_dir, "hours"), join_path(output_dir, "journal")

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        if path_exists(spark, join_path(journal, f"{CL.BATCH}={batch_id}", "_SUCCESS")):
            return
        hours = P.daily_hours(P.shift_bands(E.valid_shifts(rows, ["batch_id"])), extra_keys=["batch_id"])
        CL.write_batch(hours.select("batch_id", *P.PERSON_DAY, *BANDS), hours_table, batch_id)
        changes = CL.read_changes(spark, hours_table)
        hours = changes.filter(F.col(CL.BATCH) == batch_id)
        known = (changes.filter(F.col(CL.BATCH) < batch_id)
                 .join(hours.select(*P.PERSON_DAY).distinct(), P.PERSON_DAY, "left_semi")
                 .groupBy(*P.PERSON_DAY).agg(*[F.sum(c).alias(c) for c in BANDS]))
        CL.write_batch(batch_postings(hours, known), journal, batch_id)

    (entries.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())


def pay_journal(spark: SparkSession, output_dir: str) -> DataFrame:
    """All postings so far."""
    journal = join_path(output_dir, "journal")
    if not path_exists(spark, journal):
        return spark.createDataFrame([], POSTING_SCHEMA)
    return spark.read.schema(POSTING_SCHEMA).parquet(journal).select(*POSTING_COLUMNS)
