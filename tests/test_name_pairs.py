"""Names a typing error apart, against comparing every pair."""

from __future__ import annotations

import itertools
import random

from builders import entries
from shiftpay.operators import name_pairs as N


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelled(rng: random.Random, name: str) -> str:
    for _ in range(rng.randint(0, 3)):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "x", "ö", "𝄞"]) + name[at + rng.randint(0, 1):]
    return name


def test_near_names_equal_all_pairs_of_every_length(spark):
    rng = random.Random(3)
    names = {"a", "ab", "xy", "ba", "abc"}
    for length in (3, 8, 15, N.SHORT - 2, N.SHORT - 1, N.SHORT, N.SHORT + 1, N.SHORT + 2, 300):
        base = "".join(rng.choice("abcdeé ") for _ in range(length))
        names |= {misspelled(rng, base) for _ in range(14)}
    names.discard("")
    expected = {(a, b, edits(a, b)) for a, b in itertools.combinations(sorted(names), 2)
                if abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2}
    got = [tuple(r) for r in N.near_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()]
    assert len(expected) > 100 and sorted(got) == sorted(expected)


def test_similar_ids_take_the_closest_names(spark):
    day = ("1.3.2024", "9:00", "17:00")
    rows = [("Ana Sola", "7", *day), ("ANA  Solá", "007", *day), ("Ana Solar", "007", *day), ("Ana Slao", "8", *day),
            ("Bo Lind", "9", *day), (None, "10", *day), ("Ana Sola", " ", *day), ("́", "11", *day), ("́", "12", *day)]
    got = {tuple(r) for r in N.similar_ids(entries(spark, rows)).collect()}
    assert got == {("007", "7", "ana sola", "ana sola", 0), ("007", "8", "ana sola", "ana slao", 2),
                   ("7", "8", "ana sola", "ana slao", 2)}
    assert N.similar_ids(entries(spark, [])).collect() == []
