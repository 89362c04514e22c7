"""Near duplicates that meet in a bucket without being its first or last text.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shiftpay.llm import near_duplicates as N
from shiftpay.llm.words import words_of


def _text(rng: random.Random, words: int) -> list[str]:
    return [f"w{rng.randrange(300)}" for _ in range(words)]


def test_texts_alike_share_rare_pairs():
    rng, none = random.Random(5), np.empty(0, np.int64)
    for _ in range(400):
        a = _text(rng, rng.randrange(1, 60))
        b = list(a)
        for _ in range(rng.randrange(len(a) // 4 + 1)):
            at, kind = rng.randrange(len(b)), rng.randrange(3)
            b[at:at + (kind > 0)] = [] if kind == 1 and len(b) > 1 else [f"w{rng.randrange(300)}"]
        words = words_of([" ".join(a), " ".join(b)])
        if N.alignment_similarity(words.of(0), words.of(1)) < N.SIMILARITY:
            continue
        (left, most), (right, others) = (N.rare_pairs(words.of(i), none, none) for i in (0, 1))
        assert len(np.intersect1d(left, right)) >= min(most, others) > 0


def test_texts_of_a_bucket_are_compared_across_groups(spark):
    rng = random.Random(8)
    texts = [_text(rng, 50) for _ in range(5)]
    texts.append(texts[2][:20] + ["other"] + texts[2][21:])
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "node bigint, text string")
    members = rows.selectExpr("7L AS bucket", "node", "50 AS words")
    links = spark.createDataFrame([(0, 1)], "a bigint, b bigint")
    pairs = N.pairs_between_groups(members, links, rows)
    assert [tuple(r) for r in N.verified(pairs, rows).collect()] == [(2, 5)]


def _bucket(spark, texts: list[list[str]]):
    """All texts in one bucket, each in a group of its own but the first two."""
    rows = spark.createDataFrame([(i, " ".join(t), len(t)) for i, t in enumerate(texts)], "node bigint, text string, words int")
    return (rows.selectExpr("7L AS bucket", "node", "words"), spark.createDataFrame([(0, 1)], "a bigint, b bigint"),
            rows.select("node", "text"))


@pytest.mark.parametrize("large, block", [(1000, 1000), (1000, 16), (10, 1000)])
def test_no_text_alike_is_missed_in_a_bucket(spark, monkeypatch, large, block):
    monkeypatch.setattr(N, "BLOCK_TEXTS", block)
    rng = random.Random(11)
    texts = [_text(rng, rng.randrange(4, 150)) for _ in range(20)]
    for _ in range(40):
        text = list(rng.choice(texts[:20]))
        for _ in range(rng.randrange(len(text) // 4 + 1)):
            at, kind = rng.randrange(len(text)), rng.randrange(3)
            text[at:at + (kind > 0)] = [] if kind == 1 and len(text) > 1 else [f"w{rng.randrange(300)}"]
        texts.append(text)
    words = words_of([" ".join(t) for t in texts])
    alike = {(a, b) for b in range(len(texts)) for a in range(b) if (a, b) != (0, 1)
             and N.alignment_similarity(words.of(a), words.of(b)) >= N.SIMILARITY}
    members, links, rows = _bucket(spark, texts)
    found = [tuple(r) for r in N.pairs_between_groups(members, links, rows, large).collect()]
    assert len(found) == len(set(found)) and alike and alike <= set(found)
    assert {tuple(r) for r in N.verified(spark.createDataFrame(found, "a bigint, b bigint"), rows).collect()} == alike


def test_comparing_a_bucket_stores_no_row_for_each_word(spark, monkeypatch):
    rows, written = [], N.written

    def counted(df, name, **options):
        stored = written(df, name, **options)
        rows.append(stored.count())
        return stored

    monkeypatch.setattr(N, "written", counted)
    rng = random.Random(12)
    texts = [_text(rng, 100) for _ in range(30)]
    assert N.pairs_between_groups(*_bucket(spark, texts)).count() == 0
    assert max(rows) == len(texts)
