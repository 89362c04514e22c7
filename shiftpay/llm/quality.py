"""Text quality learned from trusted good documents and unlabelled text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shiftpay.llm.words import blocks, code_points, gram_hashes, hash_spans, word_spans
from shiftpay.storage import written

# What is measured of a text, and up to which value it is told apart.
TRAITS = {"capital letters": 1.0, "digits": 0.3, "symbols": 0.5, "symbols inside words": 0.5, "bars": 0.3,
          "repeated words": 1.0, "repeated passages": 1.0, "short words": 1.0, "word length": 15.0,
          "words a line": 100.0, "words": 400.0, "sentence ends a word": 0.5}
KNOTS = 9          # values at which a trait's effect may change its slope
WEIGHT = 1e-4      # of the penalty on large coefficients
HALVINGS = 12      # steps to the point where the risk on bad text is 0


def _character_kinds() -> np.ndarray:
    """1 for capitals, 2 for digits, 4 for symbols, 8 for bars, 16 for ends of sentences, 32 for other letters."""
    def kind(c: str) -> int:
        if c.isalpha():
            return 1 if c.isupper() else 32
        if c.isdigit():
            return 2
        return 0 if c.isspace() or c in ",;:'\"()-" else 8 if c == "|" else 16 if c in ".?!" else 4
    return np.array([kind(chr(i)) for i in range(1 << 16)], np.uint8)


_kinds: list[np.ndarray] = []


def traits(texts: list[str]) -> np.ndarray:
    """One row per text with the values of TRAITS; all 0 for a text without characters."""
    if not _kinds:
        _kinds.append(_character_kinds())
    lower, offsets = code_points(texts)
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds[0][np.minimum(codes, 0xFFFF)]
    bounds = offsets[:-1]

    def total(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, bounds, dtype=np.int64).astype(float)

    letters = np.maximum(total((kinds & 33) > 0), 1)
    filled = np.maximum(total(kinds > 0), 1)
    start, end = word_spans(lower)
    first = np.searchsorted(start, offsets)
    hashes = hash_spans(lower, start, end)
    length = end - start
    ends_in_symbol = (kinds[end] & 20 > 0) & (kinds[np.minimum(end + 1, len(kinds) - 1)] & 20 > 0)
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    sums = [np.concatenate([[0], np.cumsum(x)]) for x in (same, length <= 3, length, ends_in_symbol)]
    repeated, short, chars, marked = (x[first[1:]] - x[first[:-1]] for x in sums)
    count = np.diff(first)
    words = np.maximum(count, 1)
    passages = np.zeros(len(texts))
    for i in np.flatnonzero(count >= 10):
        grams = gram_hashes(hashes[first[i]:first[i + 1]], 5)
        passages[i] = 1 - len(np.unique(grams)) / len(grams)
    return np.stack([
        total(kinds == 1) / letters, total(kinds == 2) / filled, total(kinds == 4) / filled, marked / words,
        total(kinds == 8) / words, repeated / words, passages, short / words, chars / words,
        words / np.maximum(total(codes == 10), 1), count, total(kinds == 16) / words], axis=1)


@F.arrow_udf(ArrayType(DoubleType()))
def text_traits(texts: pa.Array) -> pa.Array:
    rows = np.concatenate([np.empty((0, len(TRAITS))), *(traits(b) for b in blocks(texts))])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(TRAITS), pa.int32()), pa.array(rows.ravel()))


def features(rows: np.ndarray) -> np.ndarray:
    """Each trait spread over KNOTS hat functions, so that a linear score follows any smooth effect of it."""
    scaled = np.clip(rows / np.array(list(TRAITS.values())), 0, 1) ** 0.5 * (KNOTS - 1)
    hats = np.maximum(0, 1 - np.abs(scaled[:, :, None] - np.arange(KNOTS)))
    return np.concatenate([hats.reshape(len(rows), -1), np.ones((len(rows), 1))], axis=1)


def moments(rows: DataFrame) -> np.ndarray:
    """The mean of x x' over the feature vectors of ``traits``, summed up by Spark over every row."""
    def add_up(batches):
        total = 0
        for batch in batches:
            x = features(_rows(batch.column(0)))
            total = total + x.T @ x
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_pydict({"i": i, "j": j, "value": total[i, j]})

    found = rows.select("traits").mapInArrow(add_up, "i bigint, j bigint, value double")
    size = len(TRAITS) * KNOTS + 1
    total = np.zeros((size, size))
    for i, j, value in found.groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = total[j, i] = value
    return total / max(total[-1, -1], 1)


def _rows(column) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(TRAITS))


class Model(NamedTuple):
    weights: np.ndarray
    prior: float


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights of the linear score with least non-negative unbiased risk under squared loss.

    With g the score and p the share of good text, the risk is
    p E+[(g - 1)^2] + max(0, Eu[(g + 1)^2] - p E+[(g + 1)^2]); both means are
    quadratic in the weights, so the second moments of the features hold all
    that is needed.  Where the risk on bad text would fall below 0, which only
    overfitting can do, the least risk lies where it is 0: it then counts less
    than in full, by a factor found by halving.  The last feature is 1.
    """
    bad = unlabelled - prior * positive
    ridge = WEIGHT * np.eye(len(positive))

    def solve(factor: float) -> tuple[np.ndarray, float]:
        weights = np.linalg.solve(prior * positive + factor * bad + ridge, prior * positive[-1] - factor * bad[-1])
        return weights, weights @ bad @ weights + 2 * bad[-1] @ weights + 1 - prior

    weights, risk = solve(1.0)
    low, high = 0.0, 1.0
    if risk >= 0:
        return weights
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        low, high = (low, middle) if solve(middle)[1] < 0 else (middle, high)
    return solve(low)[0]


def learn(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit on ``traits`` of all ``documents`` as unlabelled text, those that ``labels`` trusts, and the labelled share."""
    counts = labels.agg(F.avg("quality").alias("good"), F.count(F.lit(1)).alias("n")).first()
    prior = min(max(counts.good if counts.n else 0.5, 0.01), 0.99)
    trusted = documents.join(labels.filter("quality = 1").select("doc_id"), "doc_id", "left_semi")
    return Model(fit(moments(trusted), moments(documents), prior), prior)


def score(model: Model) -> Column:
    """The estimated chance, from 0 to 1, that a document with these ``traits`` is good."""
    weights = model.weights

    @F.arrow_udf(DoubleType())
    def chance(rows: pa.Array) -> pa.Array:
        return pa.array(np.clip((features(_rows(rows)) @ weights + 1) / 2, 0, 1))

    return chance("traits")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The quality of every document: ``doc_id``, ``score``.

    Learns from the positive rows of ``labels`` (``doc_id``, ``quality``), from
    the text of all documents and from the share of positive labels.  A null
    text counts as empty and gets the score of a text without words.  Rows with
    a null doc_id are scored but never learned from as good ones; repeated rows
    give repeated rows; with no positive label every score is 0.
    """
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    measured = written(docs.select("doc_id", text_traits("text").alias("traits")), "text-traits")
    return measured.select("doc_id", score(learn(measured, known)).alias("score"))
