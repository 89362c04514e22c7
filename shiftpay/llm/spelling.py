"""Spelling variants: words one edit away from a much more frequent word.

An inserted letter raises one letter count of a word by one, a replaced one also
lowers another.  So k-d trees over letter counts find the words near a word: a
search enters only boxes that such a change can reach, in the tree of its own
length and in that of the next.  The order of letters then decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftpay.storage import written

LETTERS = 32         # letter counts of a word; letters whose code points differ by a multiple share one
SAMPLE = 1 << 17     # words that decide how trees are cut into cells; all words are searched
CELL = 1 << 13       # words of a cell, which one task searches
LEAF = 32            # words of a leaf within a cell
PAIRS = 1 << 22      # numbers compared at a time
OWN, VISITING, SHORTER = 0, 1, 2

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def latin_words(text: Column, least: int = 1) -> Column:
    """Runs of at least ``least`` Latin letters, with A-Z in lower case; none for null."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL),
                                F.lit(f"[a-zÀ-ÿ]{{{least},}}"), F.lit(0))


class LetterTree:
    """A k-d tree over letter counts; leaves hold at most ``leaf`` points, unless those are equal."""

    def __init__(self, points: np.ndarray, leaf: float):
        self.nodes: list[tuple[int, int, int, int]] = []
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(points, np.arange(len(points)), leaf)

    def _grow(self, points: np.ndarray, own: np.ndarray, leaf: float) -> int:
        spread = points[own].var(axis=0) if len(own) > leaf else np.zeros(1)
        letter = int(spread.argmax())
        if not spread[letter]:
            self.leaves.append(own)
            return -len(self.leaves)
        counts = points[own, letter]
        most = min(int(np.median(counts)), int(counts.max()) - 1)
        few = self._grow(points, own[counts <= most], leaf)
        many = self._grow(points, own[counts > most], leaf)
        self.nodes.append((letter, most, few, many))
        return len(self.nodes) - 1

    def search(self, queries: np.ndarray, added: int, removed: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the queries that reach its box by adding and removing so many letters."""
        none = np.zeros(len(queries), np.int64)
        stack = [(self.root, np.arange(len(queries)), none, none, [0] * LETTERS, [1 << 40] * LETTERS)]
        while stack:
            node, own, more, fewer, low, high = stack.pop()
            if node < 0:
                yield -node - 1, own
                continue
            letter, most, few, many = self.nodes[node]
            have, lowest, highest = queries[own, letter].astype(np.int64), low[letter], high[letter]
            more = more - np.maximum(lowest - have, 0)
            fewer = fewer - np.maximum(have - highest, 0)
            for child, least, greatest in ((few, lowest, min(most, highest)), (many, max(most + 1, lowest), highest)):
                up, down = more + np.maximum(least - have, 0), fewer + np.maximum(have - greatest, 0)
                near = (up <= added) & (down <= removed)
                if near.any():
                    stack.append((child, own[near], up[near], down[near],
                                  [*low[:letter], least, *low[letter + 1:]],
                                  [*high[:letter], greatest, *high[letter + 1:]]))


def letter_codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    places = codes % LETTERS + np.arange(len(codes))[:, None] * LETTERS
    return np.bincount(places.ravel(), minlength=len(codes) * LETTERS).reshape(-1, LETTERS).astype(np.int32)


class Cells:
    """How the words of one length are dealt into cells that a task can hold.

    A cell is a leaf of a tree over a sample.  A leaf of equal points may stand for
    more words than fit; it then counts as several cells, and searches enter them all.
    """

    def __init__(self, sample: list[str], share: float):
        self.tree = LetterTree(letter_counts(letter_codes(sample)), max(1.0, CELL * share))
        self.blocks = np.array([math.ceil(len(own) / share / CELL) for own in self.tree.leaves])
        self.first = np.cumsum(self.blocks) - self.blocks

    def homes(self, counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        cells = np.empty(len(counts), np.int64)
        for leaf, own in self.tree.search(counts, 0, 0):
            cells[own] = self.first[leaf] + hashes[own] % self.blocks[leaf]
        return cells

    def reached(self, counts: np.ndarray, added: int, removed: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of queries, and a cell that each reaches."""
        found = [(np.repeat(own, self.blocks[leaf]),
                  np.tile(self.first[leaf] + np.arange(self.blocks[leaf]), len(own)))
                 for leaf, own in self.tree.search(counts, added, removed)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def learn_cells(counts: DataFrame) -> dict[int, Cells]:
    """The cells for every length that a sample of about ``SAMPLE`` words holds."""
    total = counts.count()
    share = min(1.0, SAMPLE / max(1, total))
    sample = counts.filter(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < share * (1 << 20)).select("word").collect()
    words: dict[int, list[str]] = {}
    for row in sample:
        words.setdefault(len(row.word), []).append(row.word)
    return {length: Cells(own, share) for length, own in words.items()}


def _dealt(counts: DataFrame, cells: dict[int, Cells]) -> DataFrame:
    """Every word in its own cell, and in each cell that its search enters."""
    def deal(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.utf8_length(batch.column("word")).to_numpy()
            for length in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == length))
                vectors = letter_counts(letter_codes(rows.column("word").to_pylist()))
                everyone = np.arange(len(vectors))
                home = np.zeros(len(vectors), np.int64)
                parts = []
                if length in cells:
                    home = cells[length].homes(vectors, rows.column("hash").to_numpy())
                    who, where = cells[length].reached(vectors, 1, 1)
                    parts.append((length, VISITING, who[where != home[who]], where[where != home[who]]))
                parts.append((length, OWN, everyone, home))
                longer = cells[length + 1].reached(vectors, 1, 0) if length + 1 in cells else (everyone, home * 0)
                parts.append((length + 1, SHORTER, *longer))
                for size, kind, who, where in parts:
                    yield pa.RecordBatch.from_pydict({
                        "length": np.full(len(who), size, np.int32), "cell": where, "kind": np.full(len(who), kind, np.int32),
                        "word": rows.column("word").take(pa.array(who)), "n": rows.column("n").take(pa.array(who))})

    return (counts.withColumn("hash", F.crc32(F.col("word").cast("binary")))
            .mapInArrow(deal, "length int, cell bigint, kind int, word string, n bigint"))


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(axis=1) == 1


def _one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether leaving one letter out of ``long`` gives ``short``: equal beginnings and ends cover it."""
    begin = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return begin + end >= short.shape[1]


def near_words(cell: pa.Table) -> pa.Table:
    """For the words of a cell, and those that search it: how many near words it holds, and the most frequent one."""
    kinds, words, n = cell["kind"].to_numpy(), cell["word"].combine_chunks(), cell["n"].to_numpy()
    points = np.flatnonzero(kinds == OWN)
    pairs = [np.empty((2, 0), np.int64)]
    if len(points):
        own_codes = letter_codes(words.take(pa.array(points)).to_pylist())
        own_counts = letter_counts(own_codes)
        tree = LetterTree(own_counts, LEAF)
        own_counts = own_counts.astype(float)
        own_sizes = (own_counts ** 2).sum(axis=1)
        for queries, removed, same in ((np.flatnonzero(kinds != SHORTER), 1, _one_replaced),
                                       (np.flatnonzero(kinds == SHORTER), 0, _one_inserted)):
            if not len(queries):
                continue
            codes = letter_codes(words.take(pa.array(queries)).to_pylist())
            counts = letter_counts(codes).astype(float)
            sizes = (counts ** 2).sum(axis=1)
            for leaf, reached in tree.search(counts, 1, removed):
                members = tree.leaves[leaf]
                step = max(1, PAIRS // (len(members) * codes.shape[1]))
                for at in range(0, len(reached), step):
                    some = reached[at:at + step]
                    # Squared distance 1 is one letter more; 2, between words of one length, one for another.
                    squares = sizes[some][:, None] + own_sizes[members] - 2 * (counts[some] @ own_counts[members].T)
                    a, b = np.nonzero(squares <= 1 + removed)
                    a, b = some[a], members[b]
                    near = same(codes[a], own_codes[b])
                    found = np.stack([queries[a[near]], points[b[near]]])
                    pairs += [found] if removed else [found, found[::-1]]
    word, other = np.concatenate(pairs, axis=1)
    rank = np.empty(len(words), np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[other], -n[other], word))
    who, first, count = np.unique(word[order], return_index=True, return_counts=True)
    best = other[order][first]
    return pa.table({"word": words.take(pa.array(who)), "n_near": count, "near": words.take(pa.array(best)), "near_n": n[best]})


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last: ``word`` and ``root``.

    Each round doubles the steps taken, and a form is at least ten times as frequent
    as its word, so five rounds are enough for any count.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(onward, "root", "left")
                        .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                        "word-roots")
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the occurrences in column ``word`` with the forms that they are variants of.

    Two words are near if one inserted, deleted or replaced character turns one into
    the other.  A word's form is its most frequent near word (of equal ones, the first
    in code-point order) if that is at least ``ratio`` times as frequent, and its root is
    where following forms ends.  Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and
    ``form_n``, a row for each word that occurs ``least_count`` times.  Words of any
    length and alphabet are compared whole; null and empty ones are left out, and other
    columns ignored.
    """
    counts = written(words.filter(F.length("word") > 0).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                     .filter(F.col("n") >= least_count), "word-counts")
    near = (_dealt(counts, learn_cells(counts)).groupBy("length", "cell")
            .applyInArrow(near_words, "word string, n_near bigint, near string, near_n bigint")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    found = written(counts.join(near, "word", "left")
                    .select("word", F.when(frequent, F.col("best.word")).alias("form"), "n",
                            F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
                            F.when(frequent, -F.col("best.n")).alias("form_n")), "word-forms")
    return (found.join(last_forms(found.filter(F.col("form").isNotNull())), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
