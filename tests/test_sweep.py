"""Every on-grid start and end against a count of its quarter hours."""

from __future__ import annotations

from pyspark.sql import functions as F

from shiftpay.operators import pay as P


def counted_slots(start: int, end: int, corrected: bool) -> tuple[int, int, int, int]:
    """(day, before, after, case), by looking at each quarter hour of the shift on its own."""
    late = start >= 18 * 60
    # Until the first morning a shift reaches, night work comes before the day; a late shift reaches the next one.
    morning = 30 * 60 if late else 6 * 60
    overnight = late and end > morning
    day = before = after = 0
    for minute in range(start, end, 15):
        if 6 <= minute // 60 % 24 < 18:
            day += 1
        elif minute < morning and (not late or overnight):
            before += 1
        else:
            after += 1
            day += overnight and not corrected
    part = sum(start >= bound for bound in (6 * 60, 18 * 60))
    passed = sum(end > bound for bound in (6 * 60, 18 * 60, 30 * 60, 42 * 60)[part:part + 2])
    return day, before, after, 3 * part + passed + 1


def test_all_grid_pairs_match_counted_slots(spark):
    pairs = [(s, e if e > s else e + 1440) for s in range(0, 1440, 15) for e in range(0, 1440, 15)]
    df = spark.createDataFrame(pairs, "start_min int, end_min int")
    for corrected in (False, True):
        got = {(r.start_min, r.end_min): (r.day_qh, r.before_qh, r.after_qh, r.band_case)
               for r in P.shift_bands(df, corrected).collect()}
        assert len(got) == 96 * 96
        for (s, e), value in got.items():
            assert value == counted_slots(s, e, corrected), (s, e, corrected)


def test_bands_sum_to_duration_outside_case_nine(spark):
    pairs = [(s, e if e > s else e + 1440) for s in range(0, 1440, 15) for e in range(0, 1440, 15)]
    df = P.shift_bands(spark.createDataFrame(pairs, "start_min int, end_min int"))
    bad = df.filter((F.col("band_case") != 9)
                    & (F.col("day_qh") + F.col("before_qh") + F.col("after_qh")
                       != (F.col("end_min") - F.col("start_min")) / 15))
    assert bad.count() == 0


def test_off_grid_times_truncate_per_segment(spark):
    df = spark.createDataFrame([(350, 380)], "start_min int, end_min int")
    r = P.shift_bands(df).collect()[0]
    assert (r.day_qh, r.before_qh, r.after_qh) == (1, 0, 0)
