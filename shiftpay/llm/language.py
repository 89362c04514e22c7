"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shiftpay.llm.columns import unused
from shiftpay.llm.words import blocks, code_points

DIMENSIONS = 512
# Letters share so many random vectors, number 0 being the gap between words.
LETTERS = 48
UNKNOWN = "und"


@cache
def letter_table() -> np.ndarray:
    """For each code point, the number of its letter vector; 0 if it is no letter."""
    own = "abcdefghijklmnopqrstuvwxyz"
    return np.array([0 if not c.isalpha() else own.index(c) + 1 if c in own else 27 + i % (LETTERS - 27)
                     for i, c in enumerate(map(chr, range(sys.maxunicode + 1)))], np.int32)


@cache
def gram_vectors() -> np.ndarray:
    """A vector of +1 and -1 for every three letters.

    Each letter has a random vector.  A letter's vector is rotated by its
    distance from the last letter, so order counts, and the three are bound by
    multiplication.
    """
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    bound = first[:, None, None] * second[None, :, None] * letters[None, None]
    return bound.reshape(LETTERS ** 3, DIMENSIONS)


def letter_grams(texts: list[str]) -> list[np.ndarray]:
    """The numbers of each text's three-letter groups; gaps count as one letter."""
    codes, offsets = code_points(texts)
    letters = letter_table()[codes]
    used = letters > 0
    used[1:] |= letters[:-1] > 0  # of several characters between words, the first
    places = np.concatenate([[0], np.cumsum(used)])[offsets]
    letters = letters[used]
    grams = np.zeros(len(letters), np.int32)
    grams[2:] = (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]
    return [grams[a + 2:b] if b - a > 2 else _short(letters[a:b]) for a, b in zip(places[:-1], places[1:])]


def _short(letters: np.ndarray) -> np.ndarray:
    """The one group of a text of a single letter, with a gap before it."""
    return np.array([letters[0] * LETTERS], np.int32) if len(letters) else letters


def profile(grams: np.ndarray) -> np.ndarray:
    """The bundle (sum) of a text's group vectors."""
    grams = np.sort(grams)
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts = np.diff(np.append(starts, len(grams))).astype(np.float32)
    return counts @ gram_vectors()[grams[starts]].astype(np.float32)


class Prototypes(NamedTuple):
    languages: list[str]
    vectors: np.ndarray  # of length 1


def learn_prototypes(labelled: DataFrame) -> Prototypes:
    """One vector per value of ``lang``: the bundle of all its texts.

    Every labelled text counts.  Tasks count letter groups per language and
    hand on one vector each, which Spark adds up by language and dimension.
    """
    def bundle(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch.column("lang").to_pylist(), batch.column("text")
            at = 0
            for block in blocks(texts):
                grams, own = letter_grams(block), langs[at:at + len(block)]
                for lang in set(own):
                    joined = np.concatenate([g for g, of in zip(grams, own) if of == lang])
                    totals[lang] = totals.get(lang, 0) + np.bincount(joined, minlength=LETTERS ** 3)
                at += len(block)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            vector = counts[seen].astype(np.float32) @ gram_vectors()[seen].astype(np.float32)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "dimension": np.arange(DIMENSIONS),
                                              "value": vector.astype(np.float64)})

    rows = (labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
            .mapInArrow(bundle, "lang string, dimension bigint, value double")
            .groupBy("lang", "dimension").agg(F.sum("value").alias("value")).collect())
    languages = sorted({r.lang for r in rows})
    vectors = np.zeros((len(languages), DIMENSIONS), np.float32)
    for r in rows:
        vectors[languages.index(r.lang), r.dimension] = r.value
    return Prototypes(languages, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def predict(prototypes: Prototypes) -> Column:
    """``lang`` and ``score`` of column ``text``: the nearest prototype and its cosine."""
    languages, vectors = prototypes

    @F.arrow_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for block in blocks(texts):
            for grams in letter_grams(block):
                lang, score = UNKNOWN, 0.0
                if len(grams) and languages:
                    own = profile(grams)
                    cosines = vectors @ own / max(float(np.linalg.norm(own)), 1e-9)
                    best = int(np.argmax(cosines))
                    lang, score = languages[best], float(np.clip(cosines[best], 0, 1))
                langs.append(lang)
                scores.append(score)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    # Spark would run a deterministic function once for a filter on its result and again for the result.
    return nearest.asNondeterministic()("text")


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document.

    The language is a value of ``lang`` in ``labelled``, or ``und`` when the
    text is null or has no letter, or when nothing was labelled.  The score is
    the cosine between the document's and the language's profile, from 0 to 1.
    Ties go to the language that sorts first.
    """
    found = unused(docs, "_found")
    return (docs.withColumn(found, predict(learn_prototypes(labelled)))
            .select(*docs.columns, F.col(f"{found}.lang").alias("lang_pred"), F.col(f"{found}.score").alias("score")))
