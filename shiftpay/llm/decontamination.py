"""Finding benchmark passages in documents with spaced seeds."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from shiftpay.llm.words import blocks, mix, words_of

# Word positions a seed compares (1) and ignores (0); a replaced word spoils only the seeds that compare it.
# Wherever a fifth of 13 or more words is replaced, one of these seeds fits between the replaced words.
SEEDS = ("11110111", "11101001011", "1100110111", "1100101000111", "110100011011", "1111101001")
MIN_WORDS = 13     # least length of an overlap; shorter items must occur whole
LEAST_ITEM = 5     # items of fewer words can't be told from ordinary prose and are left out
SIMILARITY = 0.8   # least share of equal words in an overlap
# Characters of benchmark text searched for in one pass over the documents.
PASS_CHARS = 1 << 24

HITS = ArrayType(StructType([StructField("item_id", LongType()), StructField("first_word", IntegerType()),
                             StructField("words", IntegerType()), StructField("equal_words", IntegerType())]))


class Index(NamedTuple):
    words: np.ndarray    # all words of the items
    first: np.ndarray    # item i has the words first[i] .. first[i + 1]
    keys: np.ndarray     # sorted seed hashes
    places: np.ndarray   # the word at which each key's window begins
    maybe: np.ndarray    # by the top bits of a hash: whether any key has them


def seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """A hash of the compared words of every window; one hash of all words when a text is shorter than the seed."""
    total = np.zeros(max(0, len(words) - len(seed) + 1), np.uint64)
    for k, compared in enumerate(seed):
        if compared == "1":
            total += words[k:k + len(total)] * np.uint64(2 * k * 0x5851F42D4C957F2D + 1 & (1 << 64) - 1)
    return mix(total)


def index_items(texts: list[str]) -> Index:
    """Seed hashes of the items, whose windows never span two items."""
    words = words_of(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    keys, places = [], []
    for seed in _seeds(words):
        hashes = seed_hashes(words.hashes, seed)
        at = np.arange(len(hashes))
        inside = owner[at] == owner[at + len(seed) - 1]
        keys.append(hashes[inside])
        places.append(at[inside])
    keys, places = np.concatenate(keys), np.concatenate(places)
    order = np.argsort(keys, kind="stable")
    maybe = np.zeros(1 << 20, bool)
    maybe[keys >> np.uint64(44)] = True
    return Index(words.hashes, words.first, keys[order], places[order], maybe)


def short_seeds(length: int) -> list[str]:
    """Seeds for whole items of ``length`` words, of which a fifth may be replaced.

    Of five runs of words, as many can hold a replaced word as words may be
    replaced; each seed ignores another choice of so many runs.
    """
    runs = [i * 5 // length for i in range(length)]
    return ["".join("01"[run not in ignored] for run in runs)
            for ignored in itertools.combinations(range(5), length // 5)]


def _seeds(words) -> list[str]:
    """The fixed seeds, and those for each length of items that must occur whole."""
    lengths = np.unique(np.diff(words.first))
    return [*SEEDS, *(seed for n in lengths if LEAST_ITEM <= n < MIN_WORDS for seed in short_seeds(int(n)))]


def longest_overlap(equal: np.ndarray, similarity: float = SIMILARITY) -> tuple[int, int]:
    """Start and end of the longest stretch in which at least ``similarity`` of the words are equal."""
    weight = round(similarity * 100)
    total = np.concatenate([[0], np.cumsum(np.where(equal, 100 - weight, -weight))])
    lowest = np.minimum.accumulate(total)
    start = np.searchsorted(-lowest, -total, side="left")
    end = int(np.argmax(np.arange(len(total)) - start))
    return int(start[end]), end


def overlaps(words: np.ndarray, index: Index, seeds: list[str]) -> list[tuple[int, int, int, int]]:
    """The best overlap with each item: item, first word in the text, length in words, equal words."""
    lines = set()
    for seed in seeds:
        hashes = seed_hashes(words, seed)
        at = np.flatnonzero(index.maybe[hashes >> np.uint64(44)])
        low = np.searchsorted(index.keys, hashes[at], "left")
        count = np.searchsorted(index.keys, hashes[at], "right") - low
        for i, k, n in zip(at[count > 0].tolist(), low[count > 0].tolist(), count[count > 0].tolist()):
            lines.update((place, i - place) for place in index.places[k:k + n].tolist())
    best = {}
    shifts = {(int(np.searchsorted(index.first, place, "right")) - 1, shift) for place, shift in lines}
    for item, shift in shifts:
        first, last = int(index.first[item]), int(index.first[item + 1])
        low, high = max(first, -shift), min(last, len(words) - shift)
        start, end = longest_overlap(index.words[low:high] == words[low + shift:high + shift])
        length = end - start
        if length >= min(MIN_WORDS, last - first) and length > best.get(item, (0, 0))[1]:
            same = index.words[low + start:low + end] == words[low + shift + start:low + shift + end]
            best[item] = (low + shift + start, length, int(same.sum()))
    return [(item, *found) for item, found in sorted(best.items())]


def _find(ids: list[int], index: Index) -> Column:
    """The overlaps of column ``text`` with the items of ``index``."""
    seeds = _seeds(index)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("words", pa.int32()),
                               ("equal_words", pa.int32())]))

    @F.arrow_udf(HITS)
    def find(texts: pa.Array) -> pa.Array:
        found = []
        for block in blocks(texts):
            words = words_of(block)
            found += [[{"item_id": ids[item], "first_word": word, "words": length, "equal_words": equal}
                       for item, word, length, equal in overlaps(words.of(i), index, seeds)] for i in range(len(block))]
        return pa.array(found, kind)

    return find("text")


def passes(benchmark: DataFrame) -> Iterator[Column]:
    """For each block of the benchmark, of bounded size, the column of overlaps of ``text`` with it."""
    ids, texts, size = [], [], 0
    items = benchmark.filter(F.col("text").isNotNull()).select(F.col("item_id").cast("bigint"), "text")
    for item_id, text in items.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text)
        if size >= PASS_CHARS:
            yield _find(ids, index_items(texts))
            ids, texts, size = [], [], 0
    if texts:
        yield _find(ids, index_items(texts))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages that documents share with benchmark items, one row per document and item.

    Returns ``doc_id``, ``item_id``, ``first_word`` (position in the document),
    ``words`` and ``equal_words`` of the longest overlap.  An overlap has at
    least 13 words, or the whole item if that is shorter, and at least 80 % of
    its words are equal at the same places.  Every window of every document is
    looked up; a benchmark of any size is searched for block by block, one pass
    each.  Null and empty texts overlap with nothing; repeated documents and
    items give repeated rows; other columns are ignored.
    """
    found = docs.select("doc_id", F.explode(F.array().cast(HITS)).alias("hit"))
    for hits in passes(benchmark):
        found = found.unionByName(docs.select("doc_id", F.explode(hits).alias("hit")))
    return found.select("doc_id", "hit.*")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that overlap with no benchmark item."""
    for hits in passes(benchmark):
        docs = docs.filter(F.size(hits) == 0)
    return docs
