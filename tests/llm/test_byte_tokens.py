"""Two-tier byte-pair encoding gives the tokenizer library's ids."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shiftpay.llm import byte_tokens
from shiftpay.llm.byte_pairs import SPLIT

# Made-up texts: null, empty, blanks of all kinds, control characters, letters newer than the vocabulary.
ODD = [None, "", " ", "\n\n  x", "a\x1cb \x1f c", "it's  DON'T'll", "한국어 και 中文 ١٢٣", "\U00010ee7a", "\U00033000a", "😀" * 9,
       "<|endoftext|>", "same text", "same text"]


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    return tiktoken.Encoding("library", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_perfect_hash_gives_every_key_its_own_slot():
    for size in (1, 2, 3, 50, 5000):
        keys = np.random.default_rng(size).integers(0, 1 << 63, size).astype(np.uint64)
        assert sorted(byte_tokens.PerfectHash(keys).slots(keys)) == list(range(size))
    with pytest.raises(ValueError):
        byte_tokens.PerfectHash(np.array([7, 7], np.uint64))


def test_ids_equal_the_library(ranks_file, library):
    own, pick = byte_tokens.encoder(ranks_file), random.Random(3)
    parts = ["a", "b", "the", " ", "  ", "\n", "'s", "'", "é", "中", "1", "-", "́", " "]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 40))) for _ in range(3000)]
    texts += [f"a{chr(c)}a {chr(c)}1" for c in range(0x3100)]
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text), text


def test_very_long_texts(ranks_file, library):
    own, pick = byte_tokens.encoder(ranks_file), random.Random(4)
    words = " ".join(pick.choice(["one", "zwei", "très", "4", "\n"]) for _ in range(200_000))
    for text in ("ab" * 100_000, words, " " * 600_000, words.replace(" ", "")):
        assert own.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_digests_and_round_trip(spark, ranks_file, library):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string").withColumn("ids", F.lit("other"))
    texts = {i: t or "" for i, t in enumerate(ODD)}
    for row in byte_tokens.token_digests(docs, ranks_file).collect():
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    encoded = byte_tokens.encode_documents(docs, ranks_file)
    for row in byte_tokens.decode_documents(encoded, ranks_file).collect():
        assert row.ids == library.encode_ordinary(texts[row.doc_id])
        assert row.decoded.decode() == texts[row.doc_id]
    assert byte_tokens.token_digests(docs.limit(0), ranks_file).count() == 0
