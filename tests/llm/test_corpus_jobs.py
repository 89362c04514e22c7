"""Corpus operators on small documents made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftpay.llm import (boilerplate, byte_pairs, decontamination, fingerprints, jobs, language, near_duplicates,
                          page_text, quality, toxicity, training_order)
from shiftpay.llm.words import words_of
from shiftpay.storage import written

DOCS = "doc_id bigint, text string, note string"


def prose(seed: int, count: int = 120) -> list[str]:
    """Made-up words, different for each seed."""
    pick = random.Random(seed)
    return ["".join(pick.choice(["ka", "lo", "mi", "ru", "te", "so"]) for _ in range(pick.randint(1, 4))) for _ in range(count)]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_near_duplicates_match_brute_force(spark):
    rows = []
    for group in range(12):
        base = prose(group)
        rows.append((len(rows), " ".join(base), None))
        for copy in range(group % 4):
            edited = list(base)
            edited[17 * copy + 5] = "changed"
            rows.append((len(rows), " ".join(edited), None))
    rows += [(100, "", None), (101, "", None), (102, None, None), (103, None, None), (104, "!!!", None),
             (0, rows[0][1], "same row again"), (105, " ".join(prose(1)) + "!", None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(found) == len(rows)
    label = {r.doc_id: r.class_id for r in found}
    words = {i: (t, words_of([t]).of(0)) for i, t, _ in rows if t is not None}
    for a, (text_a, words_a) in words.items():
        for b, (text_b, words_b) in words.items():
            alike = text_a == text_b or near_duplicates.alignment_similarity(words_a, words_b) >= 0.8
            assert (label[a] == label[b]) == alike, (a, b)
    assert label[102] == 102 and label[103] == 103
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))


def test_pairs_with_replaced_words_are_found(spark):
    pick, rows, alike = random.Random(4), [], {5: [], 10: [], 15: [], 20: []}
    for share, pairs in alike.items():
        for _ in range(100):
            base = prose(1000 + len(rows))
            edited = list(base)
            for place in pick.sample(range(len(base)), len(base) * share // 100):
                edited[place] = f"new{place}"
            a, b = (words_of([" ".join(t)]).of(0) for t in (base, edited))
            assert near_duplicates.alignment_similarity(a, b) >= 0.8
            pairs.append(len(rows))
            rows += [(len(rows), " ".join(base), None), (len(rows) + 1, " ".join(edited), None)]
    label = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()}
    found = {share: sum(label[i] == label[i + 1] == i for i in pairs) for share, pairs in alike.items()}
    assert min(found.values()) >= 99, found


def test_pairs_among_texts_that_share_most_words_are_found(spark):
    """Two thirds of every text is the same for all; a fifth of each copy's words is replaced."""
    pick, shared, rows = random.Random(6), prose(1, 80), []
    for _ in range(150):
        base = shared[:40] + [f"own{len(rows)}x{i}" for i in range(40)] + shared[40:]
        edited = list(base)
        for place in pick.sample(range(120), 24):
            edited[place] = f"new{place}x{len(rows)}"
        rows += [(len(rows), " ".join(base), None), (len(rows) + 1, " ".join(edited), None)]
    label = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()}
    assert sum(label[i] == label[i + 1] for i in range(0, 300, 2)) >= 0.9 * 150
    assert len(set(label.values())) >= 150


def test_very_long_texts_are_aligned_in_seconds():
    words = np.random.default_rng(1).integers(0, 1 << 40, 100_000)
    edited = words.copy()
    edited[::7] = -1
    began = time.monotonic()
    assert near_duplicates.alignment_similarity(words, edited) == pytest.approx(1 - len(words[::7]) / len(words))
    assert time.monotonic() - began < 60


def test_word_edits_equal_the_full_table():
    pick = random.Random(1)
    for _ in range(300):
        a = [pick.randint(0, 3) for _ in range(pick.randint(0, 12))]
        b = [pick.randint(0, 3) for _ in range(pick.randint(0, 12))]
        table = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, table[0] = table[0], i
            for j, y in enumerate(b, 1):
                last, table[j] = table[j], min(table[j] + 1, table[j - 1] + 1, last + (x != y))
        for most in (2, 12):
            assert near_duplicates.word_edits(a, b, most) == min(table[-1], most + 1)
            assert near_duplicates.edits_by_diagonals(a, b, most) == min(table[-1], most + 1)
            for height in (1, 5, 64):
                assert near_duplicates.edits_by_columns(a, b, most, height) == min(table[-1], most + 1)


def test_encoding_equals_the_tokenizers_library(spark, vocabulary):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary)
    pick = random.Random(2)
    pieces = [" ", "  ", "\n", "\t", "a", "the", "é", "日本", "'s", "12", "!!", "<|endoftext|>", " ", "x" * 300]
    texts = ["".join(pick.choice(pieces) for _ in range(pick.randint(0, 900))) for _ in range(60)]
    texts += [texts[0] + texts[1], " ".join(prose(1, 4000)), "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    for row in byte_pairs.token_digests(docs, vocabulary).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    back = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, vocabulary), vocabulary)
    assert all(r.decoded == (r.text or "") for r in back.collect())


def test_benchmark_passages_with_replaced_words(spark):
    item = prose(50, 40)
    leaked = list(item)
    leaked[9] = leaked[25] = "other"
    rows = [(1, " ".join(prose(51) + leaked + prose(52)), None), (2, " ".join(prose(53)), None), (3, None, None),
            (4, "", None), (5, " ".join(item[:12]), None), (6, " ".join(item), None)]
    docs = spark.createDataFrame(rows, DOCS)
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "ka lo"), (10, " ".join(prose(60, 8)))],
                                  "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.words, r.equal_words)
             for r in decontamination.benchmark_overlaps(docs, items).collect()}
    assert found == {(1, 7, 120, 40, 38), (6, 7, 0, 40, 40)}
    assert {r.doc_id for r in decontamination.without_benchmark_passages(docs, items).collect()} == {2, 3, 4, 5}
    assert decontamination.benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_every_placement_of_replaced_words_is_found():
    for length in range(5, 21):
        item = " ".join(f"word{i}" for i in range(length))
        words, index = words_of([item]).of(0), decontamination.index_items([item])
        seeds = decontamination._seeds(index)
        for places in itertools.combinations(range(length), length // 5):
            changed = words.copy()
            changed[list(places)] = np.arange(len(places))
            found = decontamination.overlaps(changed, index, seeds)
            assert found == [(0, 0, length, length - len(places))], (length, places)


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, f"line {i}\n Share this page \n\nend {i}", "a") for i in range(20)]
    rows += [(20 + i, f"line {i}\n{'Share this page' if i == 0 else 'x'}{i}", None) for i in range(20)]
    rows += [(50, "copy\nof one page", "a")] * 30 + [(60, None, "a"), (61, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = boilerplate.without_boilerplate(docs)
    texts = {r.doc_id: r.text for r in found.collect()}
    assert found.count() == len(rows)
    assert texts[3] == "line 3\n\nend 3" and texts[20] == "line 0\nShare this page0"
    assert texts[50] == "copy\nof one page" and texts[60] is None and texts[61] == ""


def test_rotating_adverts_are_boilerplate(spark):
    """Each of 40 made-up adverts is on 2.5 % of the pages; an article has four copies with other endings."""
    rows = [(i, f"first {i}\nAdvert {i % 40}\nlast {i}", "a") for i in range(800)]
    rows += [(800 + i, f"an article\nwith copies\nend {i}", "a") for i in range(4)]
    found = boilerplate.without_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    texts = {r.doc_id: r.text for r in found.collect()}
    assert all(texts[i] == f"first {i}\nlast {i}" for i in range(800))
    assert all(texts[i] == rows[i][1] for i in range(800, 804))


def test_language_of_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "123 !!", "en"), (-3, "", None)], docs.schema)
    known = docs.filter("doc_id % 3 != 0")
    found = language.identify_language(docs.filter("doc_id % 3 = 0").unionByName(odd), known).collect()
    assert {r.lang_pred for r in found if r.doc_id < 0} == {"und"}
    tested = [r for r in found if r.doc_id >= 0 and r.lang and len(r.text or "") > 100]
    assert sum(r.lang == r.lang_pred for r in tested) > 0.95 * len(tested)
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language.identify_language(docs, known.limit(0)).collect()} == {"und"}


def test_fingerprints(spark):
    rows = [(i, f"The {' of '.join(prose(i, 40))}", None) for i in range(9)]
    rows += [(9, rows[8][1], None), (10, None, None), (11, "", None), (12, "!?", None), (12, "!?", None), (None, "a b", None)]
    found = fingerprints.fingerprint_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    texts = sorted(((i, t or "") for i, t, _ in rows), key=lambda r: (r[0] is None, -(r[0] or 0)))
    by_id = {r.doc_id: r for r in found}
    expected = []
    for k, (doc_id, text) in enumerate(texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[(k + 1) % len(texts)][1][:half]
        expected.append((str(doc_id), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in found) == sorted(expected)
    assert by_id[9].fingerprint == by_id[8].fingerprint and by_id[9].near_next == 1.0
    assert by_id[5].near_edited > 0.2 > by_id[5].near_next
    assert by_id[11].fingerprint != by_id[12].fingerprint


def test_quality_from_good_and_unlabelled_text(spark):
    good = [(i, ". ".join(" ".join(prose(100 * i + k, 9)) for k in range(9)), None) for i in range(60)]
    bad = [(100 + i, " | ".join(w.upper() + "!!" for w in prose(i, 60)), None) for i in range(30)]
    docs = spark.createDataFrame(good + bad + [(500, None, None), (501, "", None)], DOCS)
    labels = spark.createDataFrame([(i, 1) for i in range(20)] + [(100 + i, 0) for i in range(10)], "doc_id bigint, quality int")
    score = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    assert min(score[i] for i in range(60)) > max(score[100 + i] for i in range(30))
    assert len(score) == 92 and all(0 <= s <= 1 for s in score.values())
    assert quality.score_quality(docs, labels.limit(0)).count() == 92


def test_toxicity_by_clause(spark):
    """The insult is a word made up for this test."""
    rows = [(i, " ".join(prose(i, 30)) + (" and you are a zorblat." if i % 3 == 0 else "."), None) for i in range(90)]
    docs = spark.createDataFrame(rows + [(100, None, None), (101, "They are zorblats", None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id bigint, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((score[i] >= 0.7) == (i % 3 == 0) for i in range(60, 90))
    assert score[100] < 0.3 and score[101] >= 0.7
    letters = toxicity.Letters(frozenset(["zorblat"]))
    assert toxicity.clause_outcomes("You are a zorblat", letters) == {"D"}
    assert toxicity.clause_outcomes("That was not a zorblat", letters) == {"n"}
    assert toxicity.clause_outcomes("Somebody said: fine. Somebody said zorblat", letters) == {"q"}


def test_slots_are_a_permutation():
    for size in (1, 2, 3, 100, 4097):
        slots = training_order.feistel(np.arange(size), size, 9)
        assert sorted(slots.tolist()) == list(range(size))
    assert training_order.feistel(np.arange(100), 100, 1).tolist() != training_order.feistel(np.arange(100), 100, 2).tolist()


def test_shards_hold_every_token_once(spark, vocabulary, scratch_dir):
    rows = [(i, " ".join(prose(i, 50 * (i % 5))), None) for i in range(40)] + [(90, None, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    ordered = training_order.training_sequences(docs, vocabulary, key=3, length=64, shard=10)
    files = sorted(training_order.write_shards(ordered, "file://" + scratch_dir).collect())
    assert [f.shard for f in files] == list(range(len(files))) and {f.sequences for f in files[:-1]} == {10}
    stored = np.concatenate([np.fromfile(f.path, "<u2") for f in files])
    assert len(stored) == 64 * sum(f.sequences for f in files)
    expected = np.concatenate([byte_pairs.encoder(vocabulary).encode(t) for _, t, _ in rows if t])
    assert sorted(stored[stored != 50256].tolist()) == sorted(expected.tolist())
    assert training_order.training_sequences(docs.limit(0), vocabulary).count() == 0


def test_every_record_lies_in_its_slot(spark, vocabulary, scratch_dir):
    docs = spark.createDataFrame([(i, " ".join(prose(i, 60)), None) for i in range(30)], DOCS).repartition(3)
    packed = written(training_order.pack_documents(docs, vocabulary, 64), "packed")
    files = training_order.write_shards(training_order.in_training_order(packed, 5, shard=7), "file://" + scratch_dir).collect()
    records = np.concatenate([np.fromfile(f.path, "<u2") for f in sorted(files)]).reshape(-1, 64)
    sequences = packed.orderBy("part", "number").collect()
    slots = training_order.feistel(np.arange(len(sequences)), len(sequences), 5)
    for row, slot in zip(sequences, slots):
        assert records[slot].tobytes() == row.tokens


def test_training_order_job_writes_its_shards(spark, vocabulary, small_dir):
    files = sorted(jobs.documents_in_training_order(spark, small_dir).collect())
    stored = np.concatenate([np.fromfile(f.path, "<u2") for f in files])
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect() if r.text]
    tokens = sum(len(byte_pairs.encoder(vocabulary).encode(t)) for t in texts)
    assert len(stored) == training_order.LENGTH * sum(f.sequences for f in files)
    assert (stored != 50256).sum() == tokens


PAGE = """<html><body class="with-sidebar"><header>Site</header><nav><a href=x>Home</a></nav>
<div class="cookie-notice">Cookies!</div>{before}<div id="content"><h1>Title {n} &amp; more</h1><p>One  <b>bold</b><br>word {n}
<p>{n} last</div><div class="tagline">Always the same words</div><div class="user-comments"><p>First!</p></div>
<script>var x = "<p>no</p>";</script><footer>&copy; us</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    rows = [(i, f"https://Host.example/{i}", PAGE.format(n=i, before="" if i % 4 else "<div>x</div>")) for i in range(20)]
    rows += [(30, None, None), (31, "no url", ""), (32, "http://other.example/", "<p>Only &lt;this"),
             (33, "http://other.example/", "<article><nav>no</nav><p>a<p>b</article><p>out")]
    text = {r.page_id: r for r in page_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert text[5].text == "Title 5 & more\nOne bold word 5\n5 last" and text[5].n_chars == len(text[5].text)
    assert (text[30].text, text[31].text, text[32].text, text[33].text) == ("", "", "Only <this", "a\nb")


def test_notices_among_an_articles_paragraphs(spark):
    page = "<body><div><p>Read our terms first</p><p>Story {n}</p><p>More {n}</p></div><div>Printed on paper</div></body>"
    rows = [(i, f"http://{'small' if i < 4 else 'large'}.example/{i}", page.format(n=i)) for i in range(24)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}\nMore {i}" for i in range(24)}


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    import corpus_pipeline
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, small_dir)
    assert 0 < result.count() < docs.count() and result.filter(~F.col("decodes")).count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), small_dir).columns == docs.columns


def outline_of(pick: random.Random, depth: int) -> list:
    labels = pick.sample("abcdefg", pick.randint(0, 5)) if depth else []
    return [[label, outline_of(pick, depth - 1)] for label in labels]


def most_paired(a: list, b: list) -> int:
    """The plain recurrence of simple tree matching over two lists of siblings."""
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, (left, under_left) in enumerate(a, 1):
        for j, (right, under_right) in enumerate(b, 1):
            both = 1 + most_paired(under_left, under_right) if left == right else 0
            table[i][j] = max(table[i - 1][j], table[i][j - 1], table[i - 1][j - 1] + both)
    return table[-1][-1]


def test_trees_are_matched_as_by_the_plain_recurrence():
    pick = random.Random(8)
    for _ in range(300):
        a, b = outline_of(pick, 3), outline_of(pick, 3)
        count, pairs = page_text.match_trees(*(page_text._numbered(json.dumps(["", tree])) for tree in (a, b)))
        assert count == len(pairs) == len(set(pairs)) == 1 + most_paired(a, b)
        assert sorted(pairs) == sorted(pairs, key=lambda p: p[1])


def test_article_text_with_unusual_markup_stays(spark):
    html = ("<body><nav>Home</nav><div class='market-share'><p>Its market share grew.</p></div><div id='related-work'><p>Others "
            "tried.</p></div><p>See <a href=x>the long report of the committee</a>.</p><p>Press <button>Play</button> to "
            "<span class='ad'>Buy now</span> listen.</p><div class='related-posts'><p>Another story.</p></div>"
            "<div class='share'>Share!</div><p><a href=y>All our stories</a></p></body>")
    pages = spark.createDataFrame([(1, "http://one.example/a", html)], "page_id bigint, url string, html string")
    assert page_text.main_text(pages).first().text == (
        "Its market share grew.\nOthers tried.\nSee the long report of the committee .\nPress to listen.".replace("committee .", "committee."))


def test_thousands_of_generated_class_names(spark):
    def page(n: int) -> str:
        return "<body><div class='top'>Same words</div>" + "".join(
            f"<div class='x{random.Random(n * 9999 + i).choice('abcdef')}{'q' * (i % 50)}{chr(97 + i % 26)}{'z' * (i // 50)}'>Text {n} {i}</div>"
            for i in range(3000)) + "</body>"
    pages = spark.createDataFrame([(n, f"http://one.example/{n}", page(n)) for n in range(4)], "page_id bigint, url string, html string")
    began = time.monotonic()
    texts = {r.page_id: r.text for r in page_text.main_text(pages).collect()}
    assert texts == {n: "\n".join(f"Text {n} {i}" for i in range(3000)) for n in range(4)}
    assert time.monotonic() - began < 60
