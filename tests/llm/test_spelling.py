"""Spelling variants equal a brute-force grouping of all pairs of words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shiftpay.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for word, others in around.items():
        if others and counts[best := min(others, key=lambda v: (-counts[v], v))] >= 10 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(around[w]), counts.get(form.get(w))) for w, n in counts.items()}


def occurrences(spark, counts: dict[str, int]):
    """A row for each occurrence, with columns that clash with those of the result."""
    rows = spark.createDataFrame(list(counts.items()), "word string, n int")
    return rows.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("n"), F.lit("x").alias("form"))


@pytest.mark.parametrize("cell", [spelling.CELL, 20])
def test_variants_match_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    pick, counts = random.Random(cell), {}
    for _ in range(40):
        word = "".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 9)))
        counts[word] = pick.choice([2, 3, 40, 500])
        for _ in range(8):
            at = pick.randrange(len(word) + 1)
            counts.setdefault(word[:at] + pick.choice(["", "a", "ß", "中"]) + word[at + pick.randint(0, 1):], pick.choice([2, 3, 30]))
    # Words of equal letters, more than a cell holds, a chain of forms, a tie and a very long word.
    counts |= {"".join(pick.sample("abcdefgh", 8)): 2 for _ in range(60)}
    counts |= {"chainabcd": 2, "chainabc": 20, "chainab": 200, "tieword": 2, "tiewore": 20, "tieworf": 20,
               "long" * 5000: 20, "long" * 5000 + "g": 2}
    counts.pop("", None)
    rows = occurrences(spark, counts | {"once": 1}).unionByName(
        spark.createDataFrame([(None, 1, "x"), ("", 1, "x"), ("", 2, "x")], "word string, n int, form string"))
    found = spelling.spelling_variants(rows)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(counts) and set(got) == expected(counts)


def test_latin_words_and_empty_tables(spark):
    texts = spark.createDataFrame([("Ångström's ÉCOLE x1 中文abc", ), (None, ), ("", )], "text string")
    found = [r[0] for r in texts.select(spelling.latin_words(F.col("text"))).collect()]
    assert found == [["Ångström", "s", "École", "x", "abc"], [], []]
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
