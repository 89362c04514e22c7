"""Corrections: which apply, in which order, and the version history they leave."""

from __future__ import annotations

import datetime as dt

from builders import entries
from shiftpay.operators import corrections as K

T = dt.datetime(2024, 3, 5, 10, 0)


def corrections(spark, rows):
    return spark.createDataFrame(rows, "correction_id bigint, entry_id bigint, op string, new_start string, "
                                       "new_end string, reason string, corrected_at timestamp_ntz")


ENTRIES = [(1, "Ann", "1", "1.3.2024", "9:00", "17:00"), (2, "Bob", "2", "1.3.2024", "9:00", "17:00"),
           (3, "Cy", "3", "1.3.2024", "9:00", "17:00"), (3, "Cy", "3", "1.3.2024", "9:00", "17:00")]
FIXES = [(10, 1, "replace", "8:00", "16:00", None, T), (11, 1, " REPLACE ", "7:00", "15:00", "later", T),
         (12, 2, "void", None, None, None, T), (13, 2, "replace", "10:00", "11:00", None, T - dt.timedelta(1)),
         (14, 99, "replace", "1:00", "2:00", None, T), (15, 3, "shift", "1:00", "2:00", None, T),
         (16, 3, "replace", "1:00", None, None, T)]


def test_latest_usable_correction_applies(spark):
    e, c = entries(spark, ENTRIES), corrections(spark, FIXES)
    checked = K.checked_corrections(c, e)
    merged = {r.entry_id: (r.start_time, r.end_time, r.applied_correction_id)
              for r in K.apply_corrections(e, K.latest_corrections(checked)).collect()}
    assert merged == {1: ("7:00", "15:00", 11), 3: ("9:00", "17:00", None)}
    orphans = {r.correction_id: r.reason for r in K.orphan_corrections(checked).collect()}
    assert orphans == {14: "unknown_entry", 15: "unknown_op", 16: "missing_time"}


def test_version_history(spark):
    e, c = entries(spark, ENTRIES), corrections(spark, FIXES)
    hist = sorted((r.entry_id, r.version, r.start_time, r.end_time, r.is_void, r.correction_id,
                   r.valid_to is None) for r in K.version_history(e, K.checked_corrections(c, e)).collect())
    assert hist == [(1, 0, "9:00", "17:00", False, None, False), (1, 1, "8:00", "16:00", False, 10, False),
                    (1, 2, "7:00", "15:00", False, 11, True),
                    (2, 0, "9:00", "17:00", False, None, False), (2, 1, "10:00", "11:00", False, 13, False),
                    (2, 2, "10:00", "11:00", True, 12, True),
                    (3, 0, "9:00", "17:00", False, None, True)]
