"""The monthly payroll kept current from one feed of shift entries and corrections.

Each micro-batch stores, for each entry, its first message and its latest correction.
The first and the latest of all micro-batches together are the entry's state, in whatever
order the messages arrive; a correction waits there until its entry comes.  Each
micro-batch compares the entries it touched with what they counted for before, and
adds only the difference to the hours of their person-days.  All this lies in files, not
in memory, so it can grow with the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpay.functions.timesheet import trim_blanks
from shiftpay.operators import corrections as K
from shiftpay.operators import entries as E
from shiftpay.operators import pay as P
from shiftpay.operators.periods import with_period
from shiftpay.plans import periods as PL
from shiftpay.storage import join_path
from shiftpay.streaming import changelog as CL
from shiftpay.streaming.payroll import run_batches

BANDS = ["day_qh", "before_qh", "after_qh"]
DAY = ["period_id", *P.PERSON_DAY]
COUNTED = ["entry_id", "reason", *DAY, *BANDS, "shifts"]
PAYROLL_COLUMNS = [*PL.PERIOD_PERSON, "days", "salary", "evening_part", "overtime_part"]


def _kind() -> Column:
    return F.lower(trim_blanks("kind"))


def message_fault() -> Column:
    """Why a message can't be used; null when it can."""
    return (F.when(F.coalesce(~_kind().isin("entry", "replace", "void"), F.lit(True)), F.lit(K.UNKNOWN_OP))
            .when((_kind() == "replace") & (F.col("start_time").isNull() | F.col("end_time").isNull()), F.lit(K.MISSING_TIME)))


def entry_states(messages: DataFrame) -> DataFrame:
    """Each entry's first message to arrive, and its latest correction: ``entry_id``, ``entry`` and ``correction``."""
    usable = messages.filter(message_fault().isNull())
    entry = F.when(_kind() == "entry", F.struct("arrived_at", "message_id", *E.TEXT_FIELDS))
    correction = F.when(_kind() != "entry", F.struct("sent_at", "message_id", _kind().alias("op"), "start_time", "end_time"))
    return usable.groupBy("entry_id").agg(F.min(entry).alias("entry"), F.max(correction).alias("correction"))


def counted_entries(states: DataFrame, periods: DataFrame) -> DataFrame:
    """What each entry that has arrived counts for: its person-day and quarter hours.

    ``shifts`` is 1, or 0 for a withdrawn or invalid entry; ``reason`` is the failed check.
    """
    def corrected(field: str) -> Column:
        return F.when(F.col("correction.op") == "replace", F.col(f"correction.{field}")).otherwise(F.col(f"entry.{field}"))

    arrived = states.filter(F.col("entry").isNotNull()).select(
        "entry_id", F.coalesce(F.col("correction.op") == "void", F.lit(False)).alias("void"),
        *[F.col(f"entry.{c}").alias(c) for c in ("person_name", "person_id", "work_date")],
        corrected("start_time").alias("start_time"), corrected("end_time").alias("end_time"))
    parsed = P.shift_bands(E.parse_entries(arrived).withColumns(
        {"person_id": F.col("id_text"), "person_name": F.col("name_text"), "work_date": F.col("date")}))
    counts = (F.col("code") == 0) & ~F.col("void")
    return (with_period(parsed, periods, how="left")
            .withColumns({"shifts": counts.cast("int"), "reason": F.when(~F.col("void"), F.col("reason"))}
                         | {c: F.when(counts, F.col(c)).otherwise(F.lit(0)) for c in BANDS})
            .select(*COUNTED))


def run_corrected_payroll_stream(spark: SparkSession, messages: DataFrame, periods: DataFrame,
                                 output_dir: str, checkpoint_dir: str) -> None:
    """Keep the payroll of each period current under ``output_dir``; unusable messages go to ``quarantine``.

    The result depends only on the messages received, not on how the stream is cut.
    """
    states_table, entries_table, hours_table, quarantine = (
        join_path(output_dir, name) for name in ("states", "entries", "hours", "quarantine"))

    def on_batch(messages: DataFrame, batch_id: int) -> None:
        faulty = messages.withColumn("reason", message_fault()).filter(F.col("reason").isNotNull())
        CL.write_batch(faulty, quarantine, batch_id)
        CL.write_batch(entry_states(messages), states_table, batch_id)
        states = CL.read_changes(spark, states_table).filter(F.col(CL.BATCH) <= batch_id)
        touched = states.join(states.filter(F.col(CL.BATCH) == batch_id).select("entry_id"), "entry_id", "left_semi")
        now = counted_entries(touched.groupBy("entry_id").agg(
            F.min("entry").alias("entry"), F.max("correction").alias("correction")), periods)
        CL.write_batch(now, entries_table, batch_id)
        now = CL.read_batch(spark, entries_table, batch_id, now.schema)
        before = CL.latest(spark, entries_table, ["entry_id"], COUNTED, only=now.select("entry_id"), before=batch_id)
        sums = [*BANDS, "shifts"]
        change = now.select(*DAY, *sums)
        if before is not None:
            change = change.unionByName(before.select(*DAY, *[(-F.col(c)).alias(c) for c in sums]))
        change = (change.filter(F.col("period_id").isNotNull()).groupBy(*DAY).agg(*[F.sum(c).alias(c) for c in sums])
                  .filter(" or ".join(f"{c} <> 0" for c in sums)))
        CL.write_batch(change, hours_table, batch_id)
        people = CL.read_batch(spark, hours_table, batch_id, change.schema).select(*PL.PERIOD_PERSON).distinct()
        days = (CL.read_changes(spark, hours_table).join(people, PL.PERIOD_PERSON, "left_semi")
                .groupBy(*DAY).agg(*[F.sum(c).alias(c) for c in sums]).filter("shifts > 0")
                .withColumn("total_qh", F.col("day_qh") + F.col("before_qh") + F.col("after_qh")))
        wages = PL.rounded_wages(PL.exact_wages(P.price(P.allocate(days))))
        # A person whose entries were all withdrawn gets a row without days, which hides the earlier one.
        CL.write_batch(people.join(wages, PL.PERIOD_PERSON, "left").select(*PAYROLL_COLUMNS),
                       join_path(output_dir, "payroll"), batch_id)

    run_batches(messages, on_batch, join_path(checkpoint_dir, "payroll"))


def corrected_payroll(spark: SparkSession, output_dir: str) -> DataFrame:
    """Each person's pay per period as the feed has it now."""
    rows = CL.latest(spark, join_path(output_dir, "payroll"), PL.PERIOD_PERSON, PAYROLL_COLUMNS)
    if rows is None:
        return spark.createDataFrame([], "period_id bigint, person_id string, person_name string, days bigint, "
                                         "salary decimal(38,2), evening_part decimal(38,2), overtime_part decimal(38,2)")
    return rows.filter("days > 0")


def invalid_entries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Entries that the payroll can't use as they stand, with the failed check; a correction may still mend them."""
    rows = CL.latest(spark, join_path(output_dir, "entries"), ["entry_id"], ["entry_id", "reason"])
    if rows is None:
        return spark.createDataFrame([], "entry_id bigint, reason string")
    return rows.filter(F.col("reason").isNotNull())
