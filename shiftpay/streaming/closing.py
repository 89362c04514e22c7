"""Closing pay periods from a stream of shift entries.

Entries sent by a period's cut-off belong to its payroll, whenever they arrive.  The
period closes when the stream has passed the cut-off, and its payroll is issued then.
An entry that was sent in time but arrives later changes the payroll of its person,
which is issued again.  Each micro-batch writes what it stores and issues to folders
of its own, so a micro-batch that runs again after a stop replaces its own work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpay.operators import entries as E
from shiftpay.operators import pay as P
from shiftpay.operators.periods import period_closes
from shiftpay.plans import periods as PL
from shiftpay.storage import join_path, path_exists
from shiftpay.streaming import changelog as CL
from shiftpay.streaming.payroll import run_batches, submission_span, unseen

SHIFT_COLUMNS = [*P.PERSON_DAY, "start_min", "end_min", "period_id", "closes_at", "sent_at"]
ENTRY_COLUMNS = ["entry_id", *SHIFT_COLUMNS, "arrived_at"]
PAYROLL = ("period_id bigint, person_id string, person_name string, days bigint, salary decimal(38,2), "
           "evening_part decimal(38,2), overtime_part decimal(38,2)")
REVISIONS = ("period_id bigint, person_id string, person_name string, salary_issued decimal(38,2), "
             "salary_revised decimal(38,2), difference decimal(38,2), late_arrivals bigint")


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _closed(spark: SparkSession, output_dir: str, besides: int | None = None) -> list[int]:
    """Periods closed so far, without those that micro-batch ``besides`` closed."""
    log = CL.read_changes(spark, join_path(output_dir, "closed"))
    if log is None:
        return []
    earlier = log.filter(~F.col(CL.BATCH).eqNullSafe(besides)).select("period_id")
    return sorted({r.period_id for r in earlier.collect()})


def _on_time(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("sent_at") <= F.col("closes_at"))


def run_closing(spark: SparkSession, stream: DataFrame, periods: DataFrame, payroll: Callable[[DataFrame], DataFrame],
                output_dir: str, checkpoint_dir: str, end_of_stream: bool,
                entries_of: Callable[[DataFrame, str, int], DataFrame], resent: bool = False) -> None:
    """Close periods from a stream of entries with ``sent_at`` and ``arrived_at``.

    ``payroll`` turns entries into the rows to issue, one for each period and person.
    ``entries_of`` makes the entries from a micro-batch of ``stream``, leaving out those
    stored before.  With ``resent``, it may return them again, perhaps with other times
    and a ``message_id``; then all are stored, and the first to arrive counts.
    With ``end_of_stream``, periods still open when the available data is used up get
    their payroll as well; it counts until they close.
    """
    store, log = (join_path(output_dir, name) for name in ("entries", "closed"))
    closes = period_closes(periods).withColumnRenamed("day", "work_date")
    columns = [*ENTRY_COLUMNS, "message_id"] if resent else ENTRY_COLUMNS

    def stored() -> DataFrame:
        entries = CL.read_changes(spark, store)
        if not resent:
            return entries.select(*ENTRY_COLUMNS)
        first = entries.groupBy("entry_id").agg(F.min(F.struct("arrived_at", "message_id", *SHIFT_COLUMNS)).alias("first"))
        return first.select("entry_id", "first.*").select(*ENTRY_COLUMNS)

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        # An entry of no period is kept only where it may hide another that arrives later.
        entries = (entries_of(rows, store, batch_id)
                   .join(F.broadcast(closes), "work_date", "left" if resent else "inner").select(*columns))
        CL.write_batch(entries, store, batch_id)
        batch = CL.read_batch(spark, store, batch_id, entries.schema)
        seen = batch.agg(F.max("arrived_at").alias("seen"))
        closed = _closed(spark, output_dir, besides=batch_id)
        passed = periods.join(seen, F.col("closes_at") < F.col("seen")).select("period_id")
        due = sorted({r.period_id for r in passed.collect()} - set(closed))
        on_time = _on_time(stored())
        issue = on_time.filter(F.col("period_id").isin(due))
        if closed:
            changed = _on_time(batch).filter(F.col("period_id").isin(closed)).select(*PL.PERIOD_PERSON).distinct()
            again = on_time.filter(F.col("period_id").isin(closed)).join(changed, PL.PERIOD_PERSON, "left_semi")
            issue = issue.unionByName(again)
        CL.write_batch(payroll(issue), join_path(output_dir, "issued"), batch_id)
        CL.write_batch(periods.filter(F.col("period_id").isin(due)).select("period_id"), log, batch_id)

    run_batches(stream, on_batch, join_path(checkpoint_dir, "close"))
    if end_of_stream and path_exists(spark, store):
        still_open = _on_time(stored()).filter(~F.col("period_id").isin(_closed(spark, output_dir)))
        payroll(still_open).write.mode("overwrite").parquet(join_path(output_dir, "open"))


def _issued(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """The latest payroll row of every period and person."""
    names = _names(schema)
    rows = CL.latest(spark, join_path(output_dir, "issued"), PL.PERIOD_PERSON, names)
    if rows is None:
        return spark.createDataFrame([], schema)
    still_open = join_path(output_dir, "open")
    if path_exists(spark, still_open):
        rest = spark.read.parquet(still_open).filter(~F.col("period_id").isin(_closed(spark, output_dir)))
        rows = rows.unionByName(rest.select(*names))
    return rows


# Closing from the entry table's stream.

def run_period_close_stream(spark: SparkSession, stream: DataFrame, periods: DataFrame,
                            output_dir: str, checkpoint_dir: str, end_of_stream: bool = True) -> None:
    """Issue each period's payroll at its cut-off, and keep entries submitted later for adjustments."""
    def entries_of(rows: DataFrame, store: str, batch_id: int) -> DataFrame:
        entries = unseen(spark, E.valid_shifts(rows, ["submitted_at"]), store, batch_id, submission_span(rows), "sent_at")
        return entries.withColumns({"sent_at": F.col("submitted_at"), "arrived_at": F.col("submitted_at")})

    run_closing(spark, stream, periods, lambda shifts: PL.rounded_wages(PL.wages_of(shifts)), output_dir, checkpoint_dir,
                end_of_stream, entries_of)


def closed_payroll(spark: SparkSession, output_dir: str) -> DataFrame:
    return _issued(spark, output_dir, PAYROLL)


def period_adjustments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Adjustments owed for entries submitted after each cut-off: final pay minus closed pay, on whole days."""
    entries = CL.read_changes(spark, join_path(output_dir, "entries")).select(*ENTRY_COLUMNS)
    return PL.adjustments_of(entries, _on_time(entries), entries.filter(F.col("sent_at") > F.col("closes_at")))


# Closing from the feed of phone messages, which may arrive long after they were sent.

def first_deliveries(messages: DataFrame) -> DataFrame:
    """Entries of the feed, each as its first message to arrive has it; one that isn't valid has no work date."""
    fields = F.struct("arrived_at", "message_id", "sent_at", *E.TEXT_FIELDS)
    first = (messages.filter(F.lower(F.btrim("kind")) == "entry").groupBy("entry_id").agg(F.min(fields).alias("m"))
             .select("entry_id", "m.*"))
    return (E.parse_entries(first)
            .select("entry_id", F.col("id_text").alias("person_id"), F.col("name_text").alias("person_name"),
                    F.when(F.col("code") == 0, F.col("date")).alias("work_date"), "start_min", "end_min",
                    "sent_at", "arrived_at", "message_id"))


def issued_and_revised(shifts: DataFrame) -> DataFrame:
    """Pay from the entries that had arrived by the cut-off, and from all that were sent by then."""
    pay = PL.pay_before_and_after(shifts, F.col("arrived_at") <= F.col("closes_at"))
    return pay.select(*PL.PERIOD_PERSON, P.cents(F.col("close_pay")).alias("salary_issued"),
                      P.cents(F.col("final_pay")).alias("salary_revised"),
                      P.cents(F.col("final_pay") - F.col("close_pay")).alias("difference"),
                      F.col("late_entries").alias("late_arrivals"))


def run_feed_close_stream(spark: SparkSession, messages: DataFrame, periods: DataFrame,
                          output_dir: str, checkpoint_dir: str, end_of_stream: bool = True) -> None:
    """Issue each period's payroll at its cut-off, and revise it when an entry sent in time arrives later."""
    run_closing(spark, messages, periods, issued_and_revised, output_dir, checkpoint_dir, end_of_stream,
                lambda rows, store, batch_id: first_deliveries(rows), resent=True)


def revised_payroll(spark: SparkSession, output_dir: str) -> DataFrame:
    return _issued(spark, output_dir, REVISIONS)
