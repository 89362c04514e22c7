"""Monthly pay runs: settlements, repeated runs and what is set aside."""

from __future__ import annotations

import datetime as dt
import os

from builders import entries, periods
from shiftpay.plans.pay_runs import run_pay_office

CORRECTIONS = "correction_id bigint, entry_id bigint, op string, new_start string, new_end string, reason string, corrected_at timestamp_ntz"


def test_runs_settle_late_entries_and_corrections(spark, scratch_dir):
    march, april, may = (dt.datetime(2024, m, 2) for m in (4, 5, 6))
    rows = entries(spark, [(1, "A", "1", "1.3.2024", "8:00", "16:00", 0, march),
                           (2, "A", "1", "1.3.2024", "16:00", "18:00", 0, april),   # after the cut-off of March
                           (3, "B", "2", "4.3.2024", "8:00", "12:00", 0, march),    # withdrawn in May
                           (4, "C", "3", "4.3.2024", "8:00", "25:00", 0, march),    # mended in April
                           (5, "D", "4", "4.3.2024", "8:00", "x", 0, march)])
    fixes = spark.createDataFrame([(1, 3, "void", None, None, None, may), (2, 4, "replace", "8:00", "12:00", None, april),
                                   (3, 99, "void", None, None, None, april), (4, 3, "replace", "8:00", None, None, april)],
                                  CORRECTIONS)
    calendar = periods(spark, [(2024, 3), (2024, 4), (2024, 5)])

    def run(only=None):
        paid = run_pay_office(spark, rows, fixes, calendar, scratch_dir, only).collect()
        return {(r.run_period_id, r.period_id, r.person_id): float(r.amount) for r in paid}

    # 30.00 for eight hours, then two at 125 %; 15.00 for four hours.
    expected = {(202403, 202403, "1"): 30.0, (202404, 202403, "1"): 9.38, (202403, 202403, "2"): 15.0,
                (202405, 202403, "2"): -15.0, (202404, 202403, "3"): 15.0}
    assert run() == expected

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
                for d, _, names in os.walk(os.path.join(scratch_dir, "payments")) for f in names if f.endswith(".parquet")}

    before = files()
    assert run([202404]) == expected
    after = files()
    assert {f for f in before if "=202404" not in f} == {f for f in after if "=202404" not in f}
    assert all(before[f] == t for f, t in after.items() if "=202404" not in f)
    aside = spark.read.parquet(os.path.join(scratch_dir, "quarantine", "corrections")).collect()
    assert {(r.correction_id, r.reason) for r in aside} == {(3, "unknown_entry"), (4, "missing_time")}
    invalid = spark.read.parquet(os.path.join(scratch_dir, "quarantine", "entries")).collect()
    assert [(r.entry_id, r.reason) for r in invalid] == [(5, "bad_end")]


def test_no_pay_periods_pay_nothing(spark, scratch_dir):
    rows = entries(spark, [("A", "1", "1.3.2024", "8:00", "16:00")])
    calendar = periods(spark, [(2024, 3)]).limit(0)
    assert run_pay_office(spark, rows, spark.createDataFrame([], CORRECTIONS), calendar, scratch_dir).collect() == []
