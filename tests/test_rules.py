"""Pay rules on hand-made shifts: band cases, allocation, pricing, quirks and errors."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import entries
from shiftpay.operators import entries as E
from shiftpay.operators import pay as P
from shiftpay.plans.payroll import policy_wages, wage_report_from_shifts
from shiftpay.policy import CORRECTED, STANDARD

D = "24.12.2016"


def bands_of(spark, start, end, date=D):
    shifts = E.valid_shifts(entries(spark, [("Jack", "1", date, start, end)]))
    row = P.shift_bands(shifts).collect()[0]
    return row.day_qh, row.before_qh, row.after_qh, row.band_case


def day_of(spark, shifts_text, policy=STANDARD):
    rows = [("Jack", "1", D, s, e) for s, e in shifts_text]
    days = P.priced_days(E.valid_shifts(entries(spark, rows)), policy).collect()
    assert len(days) == 1
    return days[0]


def test_duration_in_quarter_hours(spark):
    shifts = E.valid_shifts(entries(spark, [("Jack", "1", D, "8:15", "13:00")]))
    row = shifts.select((F.col("end_min") - F.col("start_min")).alias("m")).collect()[0]
    assert row.m // 15 == 19


def test_band_boundaries_same_and_next_day(spark):
    from shiftpay.functions.timesheet import minutes_to_ts
    row = spark.range(1).select(
        *[minutes_to_ts(F.to_date(F.lit("2016-12-24")), F.lit(m)).alias(f"t{m}")
          for m in (360, 1080, 1800, 2520)]).collect()[0]
    import datetime as dt
    assert [row.t360, row.t1080, row.t1800, row.t2520] == [
        dt.datetime(2016, 12, 24, 6), dt.datetime(2016, 12, 24, 18),
        dt.datetime(2016, 12, 25, 6), dt.datetime(2016, 12, 25, 18)]


@pytest.mark.parametrize("start,end,expected", [
    ("8:15", "13:00", (19, 0, 0, 4)),
    ("4:30", "2:15", (48, 6, 33, 3)),
    ("1:00", "6:00", (0, 20, 0, 1)),
    ("5:00", "10:00", (16, 4, 0, 2)),
    ("13:15", "2:00", (19, 0, 32, 5)),
    ("17:00", "7:00", (8, 0, 48, 6)),
    ("22:00", "6:00", (0, 0, 32, 7)),
    ("22:00", "6:15", (1, 32, 0, 8)),
    ("18:00", "7:00", (4, 48, 0, 8)),
    ("20:00", "19:00", (52, 40, 4, 9)),
    ("9:00", "9:00", (48, 0, 48, 6)),
    ("5:50", "6:20", (1, 0, 0, 2)),
])
def test_band_cases(spark, start, end, expected):
    assert bands_of(spark, start, end) == expected


@pytest.mark.parametrize("day,before,after,expected", [
    (24, 4, 10, (24, 8, 6, 0, 0)),
    (24, 14, 10, (18, 14, 8, 8, 0)),
    (40, 0, 0, (32, 0, 8, 0, 0)),
    (4, 48, 0, (-16, 48, 8, 8, 4)),
])
def test_daily_allocation(spark, day, before, after, expected):
    daily = spark.createDataFrame([(day, before, after)], "day_qh bigint, before_qh bigint, after_qh bigint") \
        .withColumn("total_qh", F.col("day_qh") + F.col("before_qh") + F.col("after_qh"))
    r = P.allocate(daily).collect()[0]
    assert (r.regular_qh, r.evening_qh, r.ot25_qh, r.ot50_qh, r.ot100_qh) == expected
    assert sum(expected) == day + before + after


@pytest.mark.parametrize("shifts,exact", [
    ([("1:00", "6:00")], "24.5"),
    ([("5:00", "10:00")], "19.9"),
    ([("4:30", "2:15")], "125.475"),
    ([("8:15", "13:00")], "17.8125"),
    ([("13:15", "2:00")], "59.9875"),
    ([("17:00", "7:00")], "72.525"),
    ([("22:00", "6:00")], "39.2"),
    ([("22:00", "6:15")], "40.371875"),
    ([("18:00", "7:00")], "71.925"),
    ([("20:00", "19:00")], "152.125"),
    ([("6:00", "14:00")], "30"),
    ([("6:00", "14:15")], "31.171875"),
    ([("6:00", "18:00")], "50.625"),
    ([("9:00", "9:00")], "140.625"),
    ([("9:00", "17:00"), ("9:00", "17:00")], "80.625"),
    ([("5:50", "6:20")], "0.9375"),
    ([("4:00", "6:00"), ("10:00", "17:00"), ("20:00", "3:00")], "82.925"),
])
def test_exact_daily_pay(spark, shifts, exact):
    assert day_of(spark, shifts).total_pay == Decimal(exact)


@pytest.mark.parametrize("shifts,exact", [
    ([("18:00", "7:00")], "67.325"),
    ([("20:00", "19:00")], "142.325"),
    ([("13:15", "2:00")], "59.9875"),
    ([("4:00", "6:00"), ("10:00", "17:00"), ("20:00", "3:00")], "82.925"),
])
def test_corrected_option(spark, shifts, exact):
    assert day_of(spark, shifts, CORRECTED).total_pay == Decimal(exact)


def test_worked_example_report(spark):
    rows = [("John Smith", "8", "26.3.2014", s, e) for s, e in
            [("4:00", "6:00"), ("10:00", "17:00"), ("20:00", "3:00")]]
    r = wage_report_from_shifts(E.valid_shifts(entries(spark, rows))).collect()[0]
    assert (r.salary, r.evening_part, r.overtime_part) == (82.93, 9.80, 50.63)


def test_person_is_id_and_name_and_ids_sort_as_text(spark, scratch_dir):
    from shiftpay.plans.payroll import run_payroll
    rows = [("Ann", "2", "3.3.2014", "9:00", "17:00"), ("Bob", "10", "3.3.2014", "9:00", "17:00"),
            ("Bob", "10", "4.3.2014", "9:00", "17:00"), ("BOB", "10", "4.3.2014", "9:00", "17:00")]
    report = run_payroll(spark, entries(spark, rows), scratch_dir)
    assert [(r.person_id, r.person_name) for r in report.collect()] == [("10", "BOB"), ("10", "Bob"), ("2", "Ann")]


def test_two_months_give_one_total(spark):
    rows = [("Ann", "1", "31.3.2014", "9:00", "17:00"), ("Ann", "1", "1.4.2014", "9:00", "17:00")]
    r = wage_report_from_shifts(E.valid_shifts(entries(spark, rows))).collect()
    assert len(r) == 1 and r[0].salary == 60.0


@pytest.mark.parametrize("row,reason", [
    (("Ann", "1", "3.3.2014", "9:00", None), "bad_end"),
    (("Ann", "1", "3.3.2014", "9:00", "24:00"), "bad_end"),
    (("Ann", "1", "31.2.2014", "9:00", "17:00"), "bad_date"),
    (("Ann", "1", "2014-03-03", "9:00", "17:00"), "bad_date"),
    (("Ann", "1", "3.3.2014", "", "17:00"), "bad_start"),
    (("Ann", "1", "3.3.2014", "9:5", "17:00"), "bad_start"),
    (("  ", "1", "3.3.2014", "9:00", "17:00"), "missing_person"),
    ((None, "1", "31.2.2014", "9:00", "17:00"), "missing_person"),
])
def test_invalid_entries_are_rejected_with_first_reason(spark, row, reason):
    df = entries(spark, [row])
    assert E.valid_shifts(df).count() == 0
    assert [r.reason for r in E.timesheet_validation(df).collect()] == [reason]


def test_padding_blanks_and_padded_fields_are_accepted(spark):
    rows = [(" Ann\t", " 007 ", "03.03.2014", "09:00 ", "\t17:00\r")]
    r = E.shift_intervals(entries(spark, rows)).collect()[0]
    assert (r.person_id, r.person_name, r.start_ts.hour, r.end_ts.hour) == ("007", "Ann", 9, 17)


def test_strict_run_names_the_bad_entry(spark, scratch_dir):
    from shiftpay.plans.payroll import InvalidEntryError, run_payroll_strict
    rows = [(5, "Ann", "1", "3.3.2014", "9:00", "17:00"), (77, "Ann", "1", "3.3.2014", "9:00", "24:00")]
    with pytest.raises(InvalidEntryError, match="entry 77.*end_time"):
        run_payroll_strict(spark, entries(spark, rows), scratch_dir)


def test_repeated_entry_rows_count_once(spark):
    rows = [(1, "Ann", "1", "3.3.2014", "9:00", "17:00"), (1, "Ann", "1", "3.3.2014", "9:00", "17:00"),
            (2, "Ann", "1", "3.3.2014", "9:00", "17:00")]
    day = P.priced_days(E.valid_shifts(entries(spark, rows))).collect()[0]
    assert day.shifts == 2 and day.total_qh == 64


def test_daylight_saving_night_is_wall_clock(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Helsinki")
        assert bands_of(spark, "22:00", "6:00", "29.3.2014")[:3] == (0, 0, 32)
        r = E.shift_intervals(entries(spark, [("Ann", "1", "30.3.2014", "3:30", "4:30")])).collect()[0]
        assert (r.start_ts.hour, r.start_ts.minute) == (3, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_strict_run_writes_nothing_on_bad_input_and_matches_on_good(spark, scratch_dir):
    import os

    from shiftpay.plans.payroll import InvalidEntryError, run_payroll, run_payroll_strict
    bad = entries(spark, [("Ann", "1", "3.3.2014", "9:00", "17:00"), ("Bob", "2", "3.3.2014", "25:00", "17:00")])
    with pytest.raises(InvalidEntryError, match="start_time"):
        run_payroll_strict(spark, bad, os.path.join(scratch_dir, "strict-bad"))
    assert not os.path.exists(os.path.join(scratch_dir, "strict-bad"))
    good = entries(spark, [("Ann", "1", "3.3.2014", "9:00", "17:00"), ("Bob", "2", "3.3.2014", "22:00", "7:00")])
    strict = run_payroll_strict(spark, good, os.path.join(scratch_dir, "strict-good")).collect()
    normal = run_payroll(spark, good, os.path.join(scratch_dir, "normal")).collect()
    assert [tuple(r) for r in strict] == [tuple(r) for r in normal]


def test_a_policy_table_of_any_size_is_priced(spark):
    shifts = spark.createDataFrame([("1", "Ann", 480, 1200)], "person_id string, person_name string, start_min int, "
                                   "end_min int").withColumn("work_date", F.lit("2024-03-01").cast("date"))
    policies = spark.range(12_000).selectExpr(
        "id AS policy_id", "CAST(id / 10000 AS decimal(9,4)) AS hourly_rate", "CAST(0 AS decimal(9,4)) AS evening_premium",
        "32 AS base_qh", "8 AS tier1_qh", "8 AS tier2_qh", "CAST(1.125 AS decimal(6,3)) AS tier1_multiplier",
        "CAST(1.5 AS decimal(6,3)) AS tier2_multiplier", "CAST(2 AS decimal(6,3)) AS tier3_multiplier",
        "false AS corrected")
    wages = {r.policy_id: r.total_pay for r in policy_wages(shifts, policies).collect()}
    # 12 hours: 8 at the rate, 2 at 1.125 times and 2 at 1.5 times the rate.
    assert wages == {i: Decimal(i) / 10_000 * Decimal("13.25") for i in range(12_000)}
