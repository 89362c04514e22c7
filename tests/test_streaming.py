"""Streaming jobs on landing folders built in the test, with a restart between files."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from builders import ENTRY_SCHEMA
from shiftpay.operators import entries as E
from shiftpay.streaming import closing as SL
from shiftpay.streaming import corrections as SC
from shiftpay.streaming import feed as SM
from shiftpay.streaming import sources as S

T0 = dt.datetime(2024, 3, 2, 9, 0)


def _land(spark, folder, name, rows, schema=ENTRY_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _entry(eid, name, date, start, end, batch, submitted=T0):
    return (eid, name, "1", date, start, end, "kiosk", None, batch, submitted)


FIRST = [_entry(1, "Ann", "1.3.2024", "9:00", "17:00", 0), _entry(2, "Ann", "1.3.2024", "18:00", "22:00", 0),
         _entry(3, "Bob", "1.3.2024", "9:00", "17:00", 0), _entry(9, "Bad", "31.2.2024", "9:00", "17:00", 0)]
SECOND = [_entry(1, "Ann", "1.3.2024", "9:00", "17:00", 0),           # a copy arriving again
          _entry(4, "Ann", "1.3.2024", "5:00", "6:00", 1),            # another shift for the same day
          _entry(5, "Bob", "2.1.2024", "9:00", "10:00", 1, T0 + dt.timedelta(days=60))]  # months late


CORRECTION_SCHEMA = ("correction_id bigint, entry_id bigint, op string, new_start string, new_end string, "
                     "reason string, corrected_at timestamp_ntz")


def test_corrections_apply_latest_whatever_the_arrival_order(spark, scratch_dir):
    entries = spark.createDataFrame(FIRST, ENTRY_SCHEMA)
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))
    later, earlier = T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=1)
    _land(spark, landing, "000001", [(11, 1, "replace", "8:00", "12:00", None, later),
                                     (12, 7, "void", None, None, None, later)], CORRECTION_SCHEMA)
    SC.run_corrections_stream(S.correction_stream(spark, os.path.join(landing, "*")), entries, out, ck)
    _land(spark, landing, "000002", [(10, 1, "replace", "7:00", "9:00", None, earlier),
                                     (13, 2, "VOID ", None, None, None, earlier)], CORRECTION_SCHEMA)
    SC.run_corrections_stream(S.correction_stream(spark, os.path.join(landing, "*")), entries, out, ck)
    got = {r.entry_id: (r.start_time, r.applied_correction_id)
           for r in SC.maintained_entries(spark, entries, out).collect()}
    assert got == {1: ("8:00", 11), 3: ("9:00", None), 9: ("9:00", None)}
    stored = spark.read.parquet(os.path.join(out, "corrected")).filter("entry_id = 1").orderBy("batch").collect()[-1]
    assert (stored.person_name, stored.start_time, stored.end_time) == ("Ann", "8:00", "12:00")
    grown = entries.unionByName(spark.createDataFrame([_entry(7, "Cy", "1.3.2024", "9:00", "10:00", 2)],
                                                      ENTRY_SCHEMA))
    assert 7 not in {r.entry_id for r in SC.maintained_entries(spark, grown, out).collect()}


def test_changelog_latest_and_compact(spark, scratch_dir):
    from shiftpay.streaming import changelog as CL
    table = os.path.join(scratch_dir, "table")
    schema = "k string, v bigint"
    CL.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), table, 0)
    CL.write_batch(spark.createDataFrame([("a", 2)], schema), table, 1)
    CL.write_batch(spark.createDataFrame([("a", 3), ("c", 3)], schema), table, 1)
    current = sorted(tuple(r) for r in CL.latest(spark, table, ["k"], ["k", "v"]).collect())
    assert current == [("a", 3), ("b", 1), ("c", 3)]
    only = spark.createDataFrame([("a",)], "k string")
    assert [tuple(r) for r in CL.latest(spark, table, ["k"], ["k", "v"], only=only).collect()] == [("a", 3)]
    CL.compact(spark, table, ["k"], ["k", "v"])
    CL.write_batch(spark.createDataFrame([("z", 9)], schema), table, 0)  # no longer read
    assert sorted(tuple(r) for r in CL.latest(spark, table, ["k"], ["k", "v"]).collect()) == current
    CL.write_batch(spark.createDataFrame([("b", 5)], schema), table, 2)
    assert sorted(tuple(r) for r in CL.latest(spark, table, ["k"], ["k", "v"]).collect()) == [
        ("a", 3), ("b", 5), ("c", 3)]


def test_a_replayed_close_pays_nobody_twice(spark, scratch_dir):
    from builders import periods
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))
    april = dt.datetime(2024, 4, 20, 9, 0)
    _land(spark, landing, "000001", FIRST + [_entry(6, "Cy", "1.4.2024", "9:00", "17:00", 1, april)])
    run = lambda: SL.run_period_close_stream(spark, S.entry_stream(spark, os.path.join(landing, "*")),
                                             periods(spark, [(2024, 3), (2024, 4)]), out, ck, end_of_stream=False)
    run()
    closed = sorted(map(tuple, SL.closed_payroll(spark, out).collect()))
    assert {r[0] for r in closed} == {202403}
    # The stream stopped after its work and before its commit, so the same micro-batch runs again.
    commits = os.path.join(ck, "close", "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    run()
    assert sorted(map(tuple, SL.closed_payroll(spark, out).collect())) == closed
    assert SL.period_adjustments(spark, out).count() == 0


def test_an_entry_sent_in_time_is_paid_even_after_the_close(spark, scratch_dir):
    from builders import periods
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))
    run = lambda: SL.run_period_close_stream(spark, S.entry_stream(spark, os.path.join(landing, "*")),
                                             periods(spark, [(2024, 3), (2024, 4)]), out, ck, end_of_stream=False)
    after = dt.datetime(2024, 4, 5, 18, 1)
    _land(spark, landing, "000001", FIRST + [_entry(6, "Cy", "1.4.2024", "9:00", "17:00", 1, after)])
    run()
    assert {(r.period_id, r.person_name, r.salary) for r in SL.closed_payroll(spark, out).collect()} == {
        (202403, "Ann", Decimal("50.63")), (202403, "Bob", Decimal("30.00"))}
    _land(spark, landing, "000002", [_entry(7, "Bob", "2.3.2024", "9:00", "10:00", 2), _entry(8, "Ann", "2.3.2024", "9:00", "10:00", 2, after)])
    run()
    assert {(r.person_name, r.days, r.salary) for r in SL.closed_payroll(spark, out).collect()} == {
        ("Ann", 1, Decimal("50.63")), ("Bob", 2, Decimal("33.75"))}
    assert [(r.person_name, r.adjustment) for r in SL.period_adjustments(spark, out).filter("period_id = 202403").collect()] == [
        ("Ann", Decimal("3.75"))]


def test_corrections_wait_for_their_entry(spark, scratch_dir):
    """Made-up messages, cut in two ways, end in the same payroll."""
    from builders import periods

    def message(number, kind, entry, name, start, end, sent, arrived):
        date = "1.3.2024" if name else None
        return (number, kind, entry, name, "1" if name else None, date, start, end, T0 + dt.timedelta(hours=sent), T0 + dt.timedelta(hours=arrived))

    sent = [message(1, "replace", 10, None, "8:00", "9:00", 5, 5), message(2, "REPLACE ", 10, None, "8:00", "12:00", 6, 6),
            message(3, "entry", 11, "Bob", "8:00", "10:00", 1, 7), message(4, "hello", 11, "Bob", "8:00", "10:00", 1, 7),
            message(5, "replace", 11, None, "8:00", None, 8, 8), message(6, "entry", 10, "Ann", "25:00", "9:00", 0, 9),
            message(7, "entry", 10, "Ann", "25:00", "9:00", 0, 10), message(8, "void", 11, None, None, None, 9, 11),
            message(9, "void", 99, None, None, None, 9, 11), message(10, "entry", 12, "Cy", "8:00", "24:00", 9, 12)]
    for cuts in ((2, 5, 10), (7, 10)):
        landing, out, ck = (os.path.join(scratch_dir, f"{x}-{len(cuts)}") for x in ("landing", "out", "ck"))
        for first, last in zip((0, *cuts), cuts):
            _land(spark, landing, f"{first:06d}", sent[first:last], S.MESSAGE_SCHEMA)
            SM.run_corrected_payroll_stream(spark, S.message_stream(spark, os.path.join(landing, "*")), periods(spark, [(2024, 3)]), out, ck)
        assert [tuple(r) for r in SM.corrected_payroll(spark, out).collect()] == [
            (202403, "1", "Ann", 1, Decimal("15.00"), Decimal("0.00"), Decimal("0.00"))]
        assert {(r.message_id, r.reason) for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()} == {
            (4, "unknown_op"), (5, "missing_time")}
        assert [tuple(r) for r in SM.invalid_entries(spark, out).collect()] == [(12, "bad_end")]
        assert not os.path.exists(os.path.join(ck, "payroll", "state"))  # messages wait in a table


def test_a_delivery_in_several_files_is_one_micro_batch(spark, scratch_dir):
    from shiftpay.streaming import postings as SJ
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))
    for name, rows in (("000001", FIRST[:2]), ("000002", FIRST[1:])):  # entry 2 is in both files
        _land(spark, landing, name, rows)
    SJ.run_postings_stream(spark, S.entry_stream(spark, os.path.join(landing, "*")), out, ck)
    assert sorted((r.person_name, r.regular_change + r.evening_change + r.overtime_change) for r in SJ.pay_journal(spark, out).collect()) == [
        ("Ann", Decimal("50.625")), ("Bob", Decimal("30"))]
    assert len(os.listdir(os.path.join(out, "journal"))) == 1


def test_the_first_message_of_an_entry_counts_in_its_close(spark, scratch_dir):
    """Made-up messages; what is known of entries lies in tables, not in streaming state."""
    from builders import periods
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))

    def message(number, entry, name, end, arrived):
        return (number, "entry", entry, name, "1", "1.3.2024", "8:00", end, T0, arrived)

    after = dt.datetime(2024, 4, 20, 9, 0)
    for name, rows in (("000001", [message(1, 10, "Ann", "12:00", T0), message(2, 11, "Bob", "25:00", T0)]),
                       ("000002", [message(3, 10, "Ann", "16:00", after), message(4, 11, "Bob", "12:00", after),
                                   message(5, 12, "Cy", "12:00", after)])):
        _land(spark, landing, name, rows, S.MESSAGE_SCHEMA)
        SL.run_feed_close_stream(spark, S.message_stream(spark, os.path.join(landing, "*")), periods(spark, [(2024, 3)]), out, ck)
    assert {(r.person_name, r.salary_issued, r.salary_revised, r.late_arrivals) for r in SL.revised_payroll(spark, out).collect()} == {
        ("Ann", Decimal("15.00"), Decimal("15.00"), 0), ("Cy", Decimal("0.00"), Decimal("15.00"), 1)}
    assert not os.path.exists(os.path.join(ck, "close", "state"))
