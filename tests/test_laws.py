"""Relations that must hold between jobs over the whole small and odd tables."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from shiftpay.plans import payroll, periods, stages

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_paid_buckets_sum_to_total(spark, tables):
    tiers = {(r.person_id, r.person_name, r.work_date): r for r in stages.overtime_tiers(spark, tables).collect()}
    for b in stages.base_hours(spark, tables).collect():
        t = tiers[(b.person_id, b.person_name, b.work_date)]
        assert b.regular_qh + b.evening_qh + t.ot25_qh + t.ot50_qh + t.ot100_qh == t.total_qh


def test_policy_one_and_two_reproduce_the_reports(spark, tables):
    rows = payroll.payroll_policy_comparison(spark, tables).collect()
    by_policy = defaultdict(dict)
    for r in rows:
        by_policy[r.policy_id][(r.person_id, r.person_name)] = (float(r.salary), float(r.evening_part),
                                                               float(r.overtime_part))
    for policy_id, job in ((1, payroll.payroll_report), (2, payroll.payroll_report_corrected)):
        report = {(r.person_id, r.person_name): (r.salary, r.evening_part, r.overtime_part)
                  for r in job(spark, tables).collect()}
        assert by_policy[policy_id] == report
    assert len({len(v) for v in by_policy.values()}) == 1


def test_period_wages_sum_to_person_totals_when_every_day_is_in_a_period(spark, tables):
    exact = defaultdict(Decimal)
    for r in periods.exact_wages(periods.period_days(spark, tables)).collect():
        exact[(r.person_id, r.person_name)] += r.total_pay
    days_in_periods = {(r.person_id, r.person_name, r.work_date) for r in periods.period_days(spark, tables).collect()}
    totals = stages.person_totals(spark, tables).collect()
    all_days = {(r.person_id, r.person_name, r.work_date) for r in stages.daily_pay(spark, tables).collect()}
    if days_in_periods == all_days:
        for t in totals:
            assert exact[(t.person_id, t.person_name)] == t.regular_pay + t.evening_pay + t.overtime_pay


def test_adjustments_are_final_minus_close(spark, tables):
    final = {(r.period_id, r.person_id, r.person_name): r for r in periods.payroll_by_period(spark, tables).collect()}
    close = {(r.period_id, r.person_id, r.person_name): r for r in periods.payroll_as_of_close(spark, tables).collect()}
    for a in periods.late_entry_adjustments(spark, tables).collect():
        key = (a.period_id, a.person_id, a.person_name)
        assert a.salary_final == (final[key].salary if key in final else 0)
        assert a.salary_at_close == (close[key].salary if key in close else 0)
        assert abs(a.adjustment - (a.salary_final - a.salary_at_close)) <= Decimal("0.01")


def test_rollup_levels_add_up(spark, tables):
    rows = periods.labor_cost_rollup(spark, tables).collect()
    years = defaultdict(Decimal)
    for r in rows:
        if r.rollup_level == "period":
            years[r.pay_year] += r.total_pay
    year_rows = {r.pay_year: r.total_pay for r in rows if r.rollup_level == "year"}
    assert years == year_rows
    total = [r.total_pay for r in rows if r.rollup_level == "all"]
    if year_rows:
        assert total == [sum(year_rows.values())]


def test_payslip_amounts_sum_to_period_wage(spark, tables):
    sums = defaultdict(Decimal)
    kinds = defaultdict(int)
    for r in periods.payslip_lines(spark, tables).collect():
        sums[(r.period_id, r.person_id, r.person_name)] += r.amount
        kinds[(r.period_id, r.person_id, r.person_name)] += 1
    for w in periods.exact_wages(periods.period_days(spark, tables)).collect():
        key = (w.period_id, w.person_id, w.person_name)
        assert sums[key] == w.total_pay and kinds[key] == 5


def test_validation_and_intervals_partition_the_entries(spark, tables):
    from shiftpay.sources.tables import shift_entries
    valid = {r.entry_id for r in stages.shift_intervals(spark, tables).collect()}
    invalid = {r.entry_id for r in periods.E.timesheet_validation(shift_entries(spark, tables)).collect()}
    every = {r.entry_id for r in shift_entries(spark, tables).select("entry_id").distinct().collect()}
    assert not valid & invalid and valid | invalid == every


def test_results_ignore_row_order_and_partitioning(spark, tables):
    from pyspark.sql import functions as F

    from shiftpay.operators import entries as E
    from shiftpay.plans.payroll import wage_report_from_shifts
    from shiftpay.sources.tables import shift_entries

    base = shift_entries(spark, tables)
    shuffled = base.repartition(3, F.rand(11)).orderBy(F.rand(5))
    one = base.coalesce(1)
    results = [sorted(tuple(r) for r in wage_report_from_shifts(E.valid_shifts(df)).collect())
               for df in (base, shuffled, one)]
    assert results[0] == results[1] == results[2]
