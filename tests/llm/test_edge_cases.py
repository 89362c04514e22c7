"""Clashing column names, empty tables, deep pages, rare likeness and reported speech; all texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shiftpay.llm import fingerprints, language, page_text, toxicity

CLASHING = ["_found", "__found", "_site", "_Lines", "_kept", "lines_dropped", "_node", "_class"]
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_hand_on_columns_of_any_name(spark, small_dir, name, stage):
    words = "the old mill by the river was sold to a family from the next village"
    rows = [(i, f"{words} {i}\n" + " ".join(f"word{i}x{k}" for k in range(60)), "en", "site", 1) for i in range(4)]
    docs = spark.createDataFrame(rows + rows[:1] + [(None, None, None, None, None)], DOCS)
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in CLASHING})
    out = stage(spark, docs, small_dir)
    assert out.columns == docs.columns
    kept = out.filter("doc_id is not null").collect()
    assert {r.doc_id for r in kept} == {0, 1, 2, 3}
    assert all(r[c] == f"{c}{r.doc_id}" for r in kept for c in CLASHING)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, small_dir, name, stage):
    assert stage(spark, spark.createDataFrame([], DOCS), small_dir).collect() == []


def test_menus_and_comments_are_left_out_at_any_depth(spark):
    def page(i, depth):
        menu, comments = "<nav>Home Prices Contact</nav>", '<div class="comments"><p>First!</p></div>'
        return (i, f"https://deep{i}.example/x", "<div>" * depth + menu + f"<p>Article number {i}.</p>" + comments + "</div>" * depth)

    pages = spark.createDataFrame([page(i, depth) for i, depth in enumerate((1, 98, 150, 600))],
                                  "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in page_text.main_text(pages).collect()} == {i: f"Article number {i}." for i in range(4)}


def test_small_likeness_is_exact(spark):
    sets = spark.createDataFrame([([1], list(range(1, 101))), ([1, 500], list(range(1, 1001))), ([5000], list(range(1000)))],
                                 "a array<int>, b array<int>")
    got = [r[0] for r in sets.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert got == [0.01, 0.002, 0.0]


def test_letters_of_rare_scripts_have_a_language(spark):
    gothic, english = "𐌰𐍄𐍄𐌰 𐌿𐌽𐍃𐌰𐍂 𐌸𐌿 𐌹𐌽 𐌷𐌹𐌼𐌹𐌽𐌰𐌼", "our father who is in heaven"
    labelled = spark.createDataFrame([(gothic, "got"), (english, "en")], "text string, lang string")
    docs = spark.createDataFrame([(1, "𐌷𐌹𐌼𐌹𐌽𐌰𐌼 𐌿𐌽𐍃𐌰𐍂"), (2, "in heaven"), (3, "12 😀"), (4, None)], "doc_id bigint, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs, labelled).collect()}
    assert found == {1: "got", 2: "en", 3: "und", 4: "und"}


def test_a_colon_opens_reported_speech():
    letters = toxicity.Letters(frozenset({"blorp"}))
    assert toxicity.clause_outcomes("He said: you are a blorp.", letters) == {"q"}
    assert toxicity.clause_outcomes("He said it twice. Listen: you are a blorp.", letters) == {"D"}
