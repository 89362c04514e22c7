"""Overlaps, resubmissions, streaks, staffing and identity clusters on hand-made shifts."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from builders import entries
from shiftpay.functions.text import fold_name
from shiftpay.operators import entries as E
from shiftpay.operators import quality as Q


def _abs(spark, rows):
    return Q.with_absolute_minutes(E.valid_shifts(entries(spark, rows), ["submitted_at"]))


def brute_overlaps(shifts):
    out = {}
    for a, b in itertools.permutations(shifts, 2):
        if a[1:3] == b[1:3] and a[3] < b[4] and b[3] < a[4]:
            n, m = out.get(a[0], (0, 0))
            out[a[0]] = (n + 1, m + min(a[4], b[4]) - max(a[3], b[3]))
    return out


def test_overlaps_match_pairwise_counting(spark):
    rng = random.Random(5)
    rows = []
    for i in range(1, 160):
        day = rng.randint(1, 4)
        start = rng.choice(range(0, 1440, 15))
        end = rng.choice([start, (start + 15) % 1440, (start + rng.randint(1, 95) * 15) % 1440])
        rows.append((i, "P" + str(rng.randint(1, 3)), "1", f"{day}.3.2024",
                     f"{start // 60}:{start % 60:02d}", f"{end // 60}:{end % 60:02d}"))
    rows += [(500, "P1", "1", "1.3.2024", "9:00", "17:00"), (501, "P1", "1", "1.3.2024", "9:00", "17:00"),
             (502, "P1", "1", "1.3.2024", "17:00", "18:00")]
    shifts = _abs(spark, rows)
    plain = [(r.entry_id, r.person_id, r.person_name, r.start_abs, r.end_abs) for r in shifts.collect()]
    got = {r.entry_id: (r.overlapping, r.overlap_minutes) for r in Q.overlaps(shifts).collect()}
    assert got == brute_overlaps(plain)


def test_resubmissions_group_distinct_entries(spark):
    t = dt.datetime(2024, 3, 2)
    rows = [(3, "Ann", "1", "1.3.2024", "9:00", "17:00", 0, t), (1, "Ann", "1", "01.03.2024", "09:00", "17:00", 0, t),
            (1, "Ann", "1", "01.03.2024", "09:00", "17:00", 0, t), (2, "Ann", "1", "1.3.2024", "9:00", "16:00", 0, t)]
    got = [(r.entries, r.entry_ids) for r in Q.resubmitted(_abs(spark, rows)).collect()]
    assert got == [(2, [1, 3])]


def test_longest_streak_prefers_the_earliest(spark):
    dates = ["1.3.2024", "2.3.2024", "4.3.2024", "5.3.2024", "9.3.2024"]
    rows = [("Ann", "1", d, "9:00", "10:00") for d in dates] + [("Ann", "1", "2.3.2024", "20:00", "21:00")]
    r = Q.work_streaks(E.valid_shifts(entries(spark, rows))).collect()[0]
    assert (r.streak_days, r.streak_start, r.work_days) == (2, dt.date(2024, 3, 1), 5)


def test_staffing_counts_both_dates_of_a_night_shift(spark):
    rows = [("Ann", "1", "1.3.2024", "22:30", "1:00"), ("Bob", "2", "1.3.2024", "23:00", "23:45")]
    got = {r.hour_start: (r.on_duty, r.persons, r.worked_minutes)
           for r in Q.hourly_staffing(_abs(spark, rows)).collect()}
    assert got == {dt.datetime(2024, 3, 1, 22): (1, 1, 30), dt.datetime(2024, 3, 1, 23): (2, 2, 105),
                   dt.datetime(2024, 3, 2, 0): (1, 1, 60)}


def test_identity_clusters_follow_long_chains(spark):
    # Made-up names: a chain 1-a-2-b-3-c-4 linked through spelling variants.
    rows = [("Åsa Berg", "1", "1.3.2024", "9:00", "10:00"), ("asa  berg", "2", "1.3.2024", "9:00", "10:00"),
            ("Bo Lund", "2", "1.3.2024", "9:00", "10:00"), ("BO LUND", "3", "1.3.2024", "9:00", "10:00"),
            ("Cy Ek", "3", "1.3.2024", "9:00", "10:00"), ("ｃｙ ｅｋ", "4", "1.3.2024", "9:00", "10:00"),
            ("Dan", "9", "1.3.2024", "9:00", "10:00"), (None, "8", "1.3.2024", "9:00", "10:00")]
    got = {r.person_id: (r.cluster_id, r.ids_in_cluster, r.names_in_cluster)
           for r in Q.identity_clusters(entries(spark, rows)).collect()}
    assert got == {"1": ("1", 4, 3), "2": ("1", 4, 3), "3": ("1", 4, 3), "4": ("1", 4, 3),
                   "9": ("9", 1, 1), "8": ("8", 1, 0)}


def test_name_folding():
    assert fold_name(" Åsa  Berg ") == "asa berg"
    assert fold_name("ＣＹ") == "cy"
    assert fold_name("Straße") == "strasse"


def test_name_conflicts_list_exact_spellings(spark):
    rows = [("Ann", "1", "x", "y", "z"), ("ANN", "1", "x", "y", "z"), ("Ann ", "1", "x", "y", "z"),
            ("Bob", "2", "x", "y", "z"), ("", "1", "x", "y", "z")]
    got = [(r.person_id, r.name_count, r.names, r.entries) for r in Q.name_conflicts(entries(spark, rows)).collect()]
    assert got == [("1", 2, ["ANN", "Ann"], 3)]


def test_staffing_counts_a_person_once_an_hour(spark):
    minutes = [("1", "Ann", 30, 200), ("1", "Ann", 100, 130), ("1", "Ann", 185, 300), ("2", "Bob", 170, 190), ("2", "Bob", 420, 430)]
    shifts = spark.createDataFrame(minutes, "person_id string, person_name string, start_abs bigint, end_abs bigint")
    got = {r.hour_start.hour: (r.on_duty, r.persons, r.worked_minutes) for r in Q.hourly_staffing(shifts).collect()}
    assert got == {0: (1, 1, 30), 1: (2, 1, 80), 2: (3, 2, 80), 3: (3, 2, 85), 4: (1, 1, 60), 7: (1, 1, 10)}
