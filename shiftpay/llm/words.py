"""Words of many texts at once, as arrays of 64-bit hashes.

Tasks receive texts in Arrow batches.  Working on the code points of a whole
block of texts with numpy costs a few nanoseconds a character, where a loop
over words would cost hundreds.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Characters handled at a time; one longer text forms a block of its own.
BLOCK_CHARS = 1 << 18
# Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    hashes: np.ndarray  # of every word of the block, in text order
    first: np.ndarray   # text i has the words first[i] .. first[i + 1]

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i]:self.first[i + 1]]


def blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Consecutive runs of texts of bounded length; null counts as empty.

    Only one run at a time exists as Python strings.
    """
    block, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point below 65536: its lower case, and whether words contain it."""
    chars = [chr(i) for i in range(1 << 16)]
    lower = np.array([ord(low) if len(low := c.lower()) == 1 else ord(c) for c in chars], np.uint32)
    word = np.array([unicodedata.category(c)[0] in "LMN" for c in chars])
    return lower, word


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points, each text followed by a line feed, and where each text starts."""
    lower, _ = _characters()
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    low = lower[np.minimum(codes, 0xFFFF)]
    if codes.max() > 0xFFFF:
        low = np.where(codes > 0xFFFF, codes, low)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return low, np.concatenate([[0], np.cumsum(lengths)])


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below n."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_CHARS + 1024)
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
        if size > 8 * BLOCK_CHARS:  # one enormous text; don't keep tables of its length
            tables = list(_powers)
            _powers[:] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
            return tables
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of letters, marks and digits."""
    _, word = _characters()
    inside = word[np.minimum(codes, 0xFFFF)]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate([[0], edges])
    return edges[::2], edges[1::2]


def hash_spans(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of codes[start:end] for each span, wherever it lies."""
    power, inverse = _power_tables(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint32(1)) * power[:len(codes)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def words_of(texts: list[str]) -> Words:
    """The words of each text, ignoring case and punctuation."""
    codes, offsets = code_points(texts)
    start, end = word_spans(codes)
    return Words(hash_spans(codes, start, end), np.searchsorted(start, offsets))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; of all the words when there are fewer."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += words[k:k + count] * np.uint64(pow(BASE, 2 * k + 1, 1 << 64))
    return mix(total)
