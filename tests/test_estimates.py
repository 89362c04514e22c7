"""Sketch-based estimates stay within their stated error on the small and odd tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from shiftpay.operators import entries as E
from shiftpay.operators import pay as P
from shiftpay.operators.periods import with_period
from shiftpay.plans import estimates
from shiftpay.sources import tables as T


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _rank_ok(values, estimate, phi):
    values = sorted(values)
    n = len(values)
    target = math.ceil(phi * n)
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - estimate) < 1e-9]
    return any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


def test_active_persons_within_two_percent(spark, tables):
    shifts = with_period(E.valid_shifts(T.shift_entries(spark, tables)), T.pay_periods(spark, tables))
    exact = defaultdict(set)
    for r in shifts.collect():
        exact[r.period_id].add((r.person_id, r.person_name))
    got = {r.period_id: r.active_persons for r in estimates.approx_active_persons(spark, tables).collect()}
    assert set(got) == set(exact)
    for p, persons in exact.items():
        assert abs(got[p] - len(persons)) <= 0.02 * len(persons)


def test_daily_hours_quantiles_within_rank_error(spark, tables):
    days = with_period(P.daily_hours(P.shift_bands(E.valid_shifts(T.shift_entries(spark, tables)))),
                       T.pay_periods(spark, tables))
    values = defaultdict(list)
    for r in days.collect():
        values[r.period_id].append(float(r.total_qh))
    for r in estimates.daily_hours_quantiles(spark, tables).collect():
        assert r.person_days == len(values[r.period_id])
        for phi, est in ((0.5, r.p50_qh), (0.9, r.p90_qh), (0.99, r.p99_qh)):
            assert _rank_ok(values[r.period_id], est, phi)


def test_times_end_where_the_text_ends(spark):
    from shiftpay.functions.timesheet import minute_of_day
    texts = [("9:00",), ("9:00\u2028",), ("9:00\u0085",), ("24:00",)]
    assert [r[0] for r in spark.createDataFrame(texts, "t string").select(minute_of_day(F.col("t"))).collect()] == \
        [540, None, None, None]


def test_hours_ignore_the_change_to_summer_time(spark):
    from shiftpay.functions.timesheet import elapsed_hours
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Helsinki")
    try:
        night = spark.sql("select timestamp_ntz'2024-03-30 18:00:00' a, timestamp_ntz'2024-03-31 03:30:00' b")
        assert night.select(elapsed_hours(F.col("a"), F.col("b")), elapsed_hours(F.col("b"), F.col("a"))).first()[:] == (9.5, -9.5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_replaced_table_is_read_anew(spark, scratch_dir):
    from shiftpay.sources import tables
    path = f"{scratch_dir}/shift_entries.parquet"
    for count in (3, 5):
        spark.range(count).write.mode("overwrite").parquet(path)
        assert tables.shift_entries(spark, scratch_dir).count() == count


def test_outlook_jobs_cover_every_period(spark, small_dir):
    from shiftpay.plans import estimates, insights
    lags = estimates.submission_lag_quantiles(spark, small_dir).collect()
    assert lags and all(r.p50_lag_hours <= r.p90_lag_hours <= r.p99_lag_hours for r in lags)
    assert insights.labor_cost_forecast(spark, small_dir).count() > 0
    scores = insights.shift_anomaly_scores(spark, small_dir)
    assert scores.count() == scores.dropDuplicates(["entry_id"]).count() > 0


def test_usual_starts_lie_on_the_circle(spark):
    from builders import entries
    from shiftpay.operators import entries as E
    from shiftpay.plans import insights
    times = [("23:45", "5:45"), ("0:15", "6:15")] * 5 + [("12:00", "18:00")]
    rows = [("Night", "1", f"{day}.3.2024", *time) for day, time in enumerate(times, 1)]
    rows += [("Day", "2", f"{day}.3.2024", "8:00", "16:00" if day < 10 else "8:15") for day in range(1, 11)]
    scores = {(r.person_id, r.entry_id): r for r in insights.anomaly_scores(E.valid_shifts(entries(spark, rows))).collect()}
    assert {key for key, r in scores.items() if r.flagged} == {("1", 11), ("2", 21)}
    assert max(scores["1", i].start_score for i in range(1, 11)) <= 1.0
    assert scores["2", 21].length_score == 15.5  # a quarter of an hour instead of eight hours


def test_forecast_continues_the_trend(spark):
    from shiftpay.plans import insights
    paid = {"rising": [(202311, 100), (202312, 200), (202401, 300)], "gone": [(202311, 100)], "new": [(202401, 50)]}
    wages = spark.createDataFrame([(month, name, name, pay) for name, months in paid.items() for month, pay in months],
                                  "period_id bigint, person_id string, person_name string, total_pay int")
    wages = wages.withColumn("total_pay", F.col("total_pay").cast("decimal(38,6)"))
    got = {r.person_id: (r.forecast_period_id, r.history_periods, float(r.mean_cost), r.trend_per_period, float(r.forecast_cost))
           for r in insights.cost_forecast(wages, 202401).collect()}
    assert got == {"rising": (202402, 3, 200.0, 100.0, 400.0), "gone": (202402, 3, 33.33, -50.0, 0.0),
                   "new": (202402, 1, 50.0, 0.0, 50.0)}
