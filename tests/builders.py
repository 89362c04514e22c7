"""Small input tables built inside the tests."""

from __future__ import annotations

import datetime as dt

ENTRY_SCHEMA = ("entry_id bigint, person_name string, person_id string, work_date string, start_time string, "
                "end_time string, channel string, note string, batch_id bigint, submitted_at timestamp_ntz")

SUBMITTED = dt.datetime(2024, 3, 1, 12, 0)


def entries(spark, rows):
    """Shift entries from (name, id, date, start, end) tuples, or with entry_id, batch and submitted_at.

    Short tuples get consecutive entry ids, batch 0 and a fixed submission time.
    """
    full = []
    for i, r in enumerate(rows):
        if len(r) == 5:
            full.append((i + 1, *r, "kiosk", None, 0, SUBMITTED))
        elif len(r) == 6:
            full.append((r[0], *r[1:], "kiosk", None, 0, SUBMITTED))
        else:
            eid, name, pid, date, start, end, batch, submitted = r
            full.append((eid, name, pid, date, start, end, "kiosk", None, batch, submitted))
    return spark.createDataFrame(full, ENTRY_SCHEMA)


def periods(spark, months):
    """Pay periods for (year, month) pairs, closing at 18:00 five days after month end."""
    rows = []
    for y, m in months:
        start = dt.date(y, m, 1)
        end = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1))
        closes = dt.datetime.combine(end + dt.timedelta(days=5), dt.time(18, 0))
        rows.append((y * 100 + m, f"{y:04d}-{m:02d}", start, end, closes))
    return spark.createDataFrame(rows, "period_id bigint, label string, period_start date, period_end date, "
                                       "closes_at timestamp_ntz")
