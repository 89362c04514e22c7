"""Table loads: rerunnable writes, resumable batch merge, per-period ledger rewrite, audit sample."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from builders import SUBMITTED, entries, periods
from shiftpay.plans import loads
from shiftpay.sources import tables as T


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_table_load_rerun_replaces_output(spark, small, scratch_dir):
    e, p = T.shift_entries(spark, small), T.pay_periods(spark, small)
    first = _rows(loads.run_table_load(spark, e, p, scratch_dir))
    second = _rows(loads.run_table_load(spark, e, p, scratch_dir))
    assert first == second and len(first) == len({r[0] for r in first})
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert quarantine.filter("reason is null").count() == 0


def test_merge_survives_a_stop_and_equals_the_one_shot_load(spark, small, scratch_dir):
    e, p = T.shift_entries(spark, small), T.pay_periods(spark, small)
    expected = _rows(loads.clean_shifts(e, p))
    target = os.path.join(scratch_dir, "merge")
    with pytest.raises(loads.LoadStopped):
        loads.merge_batches(spark, e, p, target, batches_per_step=40, stop_after_steps=2)
    left = loads.pending_batches(spark, e, target).count()
    assert 0 < left < e.select("batch_id").distinct().count()
    merged = loads.merge_batches(spark, e, p, target, batches_per_step=40)
    assert _rows(merged) == expected
    again = loads.merge_batches(spark, e, p, target, batches_per_step=40)
    assert _rows(again) == expected


def test_merge_replays_an_uncommitted_step_without_duplicates(spark, small, scratch_dir):
    from pyspark.sql import functions as F
    e, p = T.shift_entries(spark, small), T.pay_periods(spark, small)
    target = os.path.join(scratch_dir, "merge")
    lo = e.agg(F.min("batch_id")).first()[0]
    first_step = e.filter(F.col("batch_id").between(lo, lo + 39))
    loads.clean_shifts(first_step, p).write.partitionBy("period_id").parquet(
        os.path.join(target, "table", f"step={lo:020d}"))
    merged = loads.merge_batches(spark, e, p, target, batches_per_step=40)
    assert _rows(merged) == _rows(loads.clean_shifts(e, p))


def test_ledger_rerun_of_one_period_leaves_others(spark, small, scratch_dir):
    from pyspark.sql import functions as F
    rows = loads.ledger_rows(T.shift_entries(spark, small), T.pay_periods(spark, small))
    path = os.path.join(scratch_dir, "ledger")
    loads.write_ledger(rows, path)
    before = _rows(loads.read_ledger(spark, path))
    some = sorted({r[0] for r in before})
    target, other = some[0], some[-1]
    other_files = sorted(os.listdir(os.path.join(path, f"period_id={other}")))
    loads.write_ledger(rows, path, [target])
    after = _rows(loads.read_ledger(spark, path))
    assert after == before
    assert sorted(os.listdir(os.path.join(path, f"period_id={other}"))) == other_files
    loads.write_ledger(rows.filter(F.col("period_id") != target), path, [target])
    assert {r[0] for r in _rows(loads.read_ledger(spark, path))} == set(some) - {target}


def test_audit_sample_sizes_and_membership(spark, small):
    table = loads.clean_shifts(T.shift_entries(spark, small), T.pay_periods(spark, small))
    rows = table.filter("period_id is not null").select("entry_id", "period_id").collect()
    n = Counter(r.period_id for r in rows)
    members = {(r.entry_id, r.period_id) for r in rows}
    for seed in (1, 2):
        sample = loads.audit_sample(table.filter("period_id is not null"), seed=seed).collect()
        got = Counter(r.period_id for r in sample)
        assert got == {p: math.ceil(c / 100) for p, c in n.items()}
        assert all((r.entry_id, r.period_id) in members for r in sample)
        assert len({r.entry_id for r in sample}) == len(sample)


def test_audit_sample_takes_the_smallest_keys(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(i, 1 + i % 3) for i in range(1, 3001)], "entry_id bigint, period_id bigint")
    sample = {(r.entry_id, r.period_id) for r in loads.audit_sample(df, fraction=0.05, seed=7).collect()}
    key = (F.xxhash64(F.col("entry_id"), F.lit(7)).bitwiseAND(F.lit((1 << 62) - 1)) / F.lit(float(1 << 62)))
    keyed = sorted((r.period_id, r.u, r.entry_id) for r in df.withColumn("u", key).collect())
    expected = set()
    for period in (1, 2, 3):
        members = [(e, p) for p, u, e in keyed if p == period]
        expected |= set(members[:math.ceil(len(members) * 0.05)])
    assert sample == expected


def test_audit_sample_is_roughly_uniform(spark):
    df = spark.createDataFrame([(i, 1) for i in range(1, 201)], "entry_id bigint, period_id bigint")
    hits = Counter()
    for seed in range(30):
        hits.update(r.entry_id for r in loads.audit_sample(df, fraction=0.1, seed=seed).collect())
    assert sum(hits.values()) == 30 * 20
    assert max(hits.values()) <= 15 and len(hits) > 150


def test_top_earners_break_ties_by_id_then_name(spark):
    from pyspark.sql import functions as F

    from builders import entries, periods
    from shiftpay.operators import entries as E
    from shiftpay.operators import pay as P
    from shiftpay.operators.periods import with_period
    from shiftpay.operators.ranking import top_k
    from shiftpay.plans.periods import exact_wages
    rows = [("Bo", "2", "4.3.2024", "9:00", "17:00"), ("Al", "2", "4.3.2024", "9:00", "17:00"),
            ("Cy", "10", "4.3.2024", "9:00", "17:00"), ("Di", "1", "4.3.2024", "9:00", "18:00")]
    days = with_period(P.priced_days(E.valid_shifts(entries(spark, rows))), periods(spark, [(2024, 3)]))
    wages = exact_wages(days).select("period_id", "person_id", "person_name", "total_pay")
    order = [F.col("total_pay").desc(), F.col("person_id").asc(), F.col("person_name").asc()]
    ranked = top_k(wages, ["period_id"], order, 3, rank_name="r", tie_key=["person_id", "person_name"], buckets=2)
    got = [(r.r, r.person_id, r.person_name) for r in ranked.orderBy("r").collect()]
    assert got == [(1, "1", "Di"), (2, "10", "Cy"), (3, "2", "Al")]


def _batch(spark, *ids):
    return entries(spark, [(i, "Ann", "1", "1.3.2024", "9:00", "17:00", i, SUBMITTED) for i in ids])


def test_merge_takes_every_later_delivery(spark, scratch_dir):
    march, target = periods(spark, [(2024, 3)]), os.path.join(scratch_dir, "merge")
    early = [i for i in range(50) if i != 7]
    assert loads.merge_batches(spark, _batch(spark, *early), march, target, batches_per_step=40).count() == 49
    merged = loads.merge_batches(spark, _batch(spark, *range(90)), march, target, batches_per_step=40)
    assert sorted(r.entry_id for r in merged.collect()) == list(range(90))


def test_only_invalid_entries_give_empty_tables(spark, scratch_dir):
    bad, march = entries(spark, [("Ann", "1", "31.2.2024", "9:00", "17:00")]), periods(spark, [(2024, 3)])
    assert loads.run_table_load(spark, bad, march, os.path.join(scratch_dir, "load")).collect() == []
    merged = loads.merge_batches(spark, bad, march, os.path.join(scratch_dir, "merge"))
    assert merged.collect() == [] and merged.columns == loads.SHIFT_TABLE_COLUMNS
    ledger = os.path.join(scratch_dir, "ledger")
    loads.write_ledger(loads.ledger_rows(bad, march), ledger)
    assert loads.read_ledger(spark, ledger).collect() == []
