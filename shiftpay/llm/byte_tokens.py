"""Byte-level byte-pair encoding in two tiers.

Most pieces that the split pattern cuts from a text are tokens as they stand.  A
minimal perfect hash finds those, for all pieces of a block of texts at once.
Only the other pieces are merged byte by byte.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType

from shiftpay.llm.byte_pairs import SPLIT
from shiftpay.llm.words import BLOCK_CHARS, blocks, hash_spans, mix

# The pattern's \s is Unicode white space; here it would also take four control characters for blanks.
PIECES = regex.compile(SPLIT.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                       .replace(r"(?!\S)", r"(?!\P{White_Space})"))
# A single blank between two other characters always starts a piece.
JOINT = re.compile(r"(?<=\S) (?=\S)")
BUCKET_KEYS = 4        # mean number of keys in a bucket of the perfect hash
TRIES = 256            # shifts tried at a time
KEPT_PIECES = 1 << 18  # merged pieces that a worker remembers, each of at most KEPT_BYTES
KEPT_BYTES = 64
STAND_IN = "\ue000"    # neither letter nor digit nor blank


@cache
def newer_characters() -> np.ndarray:
    """For each code point, whether it is a letter or digit only in later Unicode versions than the vocabulary's.

    The tokenizer library tells: it drops what its pattern doesn't match.
    """
    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    split = tiktoken.Encoding("characters", pat_str=r"[\p{L}\p{N}]+", special_tokens={},
                              mergeable_ranks={bytes([i]): i for i in range(256)})
    newer = np.zeros(0x110000, bool)
    newer[[ord(c) for c in set(known) - set(split.decode(split.encode_ordinary("".join(known))))]] = True
    return newer


def pieces(texts: list[str]) -> list[list[str]]:
    """The pieces of each text, with a sign in place of each newer character."""
    newer = newer_characters()
    if newer[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)].any():
        signs = dict.fromkeys(np.flatnonzero(newer).tolist(), STAND_IN)
        texts = [t.translate(signs) for t in texts]
    return [PIECES.findall(t) for t in texts]


class PerfectHash:
    """Gives each of n known keys its own slot below n.

    Keys fall into buckets.  Beginning with the fullest, each bucket keeps the first
    shift that sends its keys to slots still free; a single key takes any free slot.
    Other keys get a slot too, so the caller compares what it finds there.
    """

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        if len(np.unique(keys)) < self.size:
            raise ValueError("keys of a perfect hash must differ")
        self.shifts = np.zeros(self.size // BUCKET_KEYS + 1, np.int64)
        bucket = (keys % np.uint64(len(self.shifts))).astype(np.int64)
        counts = np.bincount(bucket, minlength=len(self.shifts))
        members = np.split(keys[np.argsort(bucket, kind="stable")], np.cumsum(counts)[:-1])
        free = np.ones(self.size, bool)
        by_size = np.argsort(-counts, kind="stable")
        for b in by_size[:np.count_nonzero(counts > 1)]:
            shift = 0
            while True:
                slots = np.sort(self._shifted(members[b][:, None], np.arange(shift, shift + TRIES)), axis=0)
                fits = np.flatnonzero(free[slots].all(axis=0) & (slots[1:] != slots[:-1]).all(axis=0))
                if len(fits):
                    break
                shift += TRIES
            self.shifts[b] = shift + fits[0]
            free[slots[:, fits[0]]] = False
        self.shifts[counts == 1] = -1 - np.flatnonzero(free)

    def _shifted(self, keys: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        spread = mix(keys + shifts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return (spread % np.uint64(self.size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        shifts = self.shifts[(keys % np.uint64(len(self.shifts))).astype(np.int64)]
        return np.where(shifts < 0, -1 - shifts, self._shifted(keys, shifts))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its length says, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Tokens:
    """A vocabulary's byte strings, laid out by token id."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            tokens[number] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        numbers = np.flatnonzero(self.lengths)
        keys = hash_spans(self.bytes, self.starts[numbers], self.starts[numbers] + self.lengths[numbers])
        self.hash = PerfectHash(keys)
        self.at = np.empty(len(numbers), np.int64)
        self.at[self.hash.slots(keys)] = numbers

    def find(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The id of each piece codes[start:end] that is a token as a whole; -1 for the others."""
        numbers = self.at[self.hash.slots(hash_spans(codes, start, end))]
        alike = np.flatnonzero(self.lengths[numbers] == end - start)
        lengths = (end - start)[alike]
        if len(alike):
            differ = codes[_ranges(start[alike], lengths)] != self.bytes[_ranges(self.starts[numbers[alike]], lengths)]
            alike = alike[~np.logical_or.reduceat(differ, np.cumsum(lengths) - lengths)]
        found = np.full(len(start), -1)
        found[alike] = numbers[alike]
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        return self.bytes[_ranges(self.starts[ids], self.lengths[ids])].tobytes()


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> array:
    """Token ids of a piece: neighbours of the least rank merge first, the leftmost of equal ones.

    Parts are linked and named by where they begin.  ``pairs[i]`` is the rank of part i
    together with the next one, -1 if that is no token.  The heap orders ranks, then
    places; what it holds of a pair that has changed since is skipped.
    """
    size, rank_of = len(piece), ranks.get
    after, before = list(range(1, size + 1)), list(range(-1, size))
    pairs = [rank_of(piece[i:i + 2], -1) for i in range(size - 1)]
    pairs.append(-1)
    heap = [rank * size + i for i, rank in enumerate(pairs) if rank >= 0]
    heapq.heapify(heap)
    while heap:
        rank, i = divmod(heapq.heappop(heap), size)
        if pairs[i] != rank:
            continue
        middle = after[i]
        end = after[i] = after[middle]
        before[end] = i
        pairs[i] = pairs[middle] = -1
        if end < size and (rank := rank_of(piece[i:after[end]], -1)) >= 0:
            pairs[i] = rank
            heapq.heappush(heap, rank * size + i)
        if i:
            left = before[i]
            pairs[left] = rank = rank_of(piece[left:end], -1)
            if rank >= 0:
                heapq.heappush(heap, rank * size + left)
    ids, i = array("i"), 0
    while i < size:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


def segments(text: str) -> Iterator[str]:
    """A long text in parts that can be encoded one by one, each up to a blank that starts a piece."""
    start = 0
    while joint := JOINT.search(text, start + BLOCK_CHARS):
        yield text[start:joint.start()]
        start = joint.start()
    yield text[start:]


class Encoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = Tokens(ranks)
        self.names = np.array([str(i) for i in range(len(self.tokens.lengths))], object)
        self._remembered = lru_cache(KEPT_PIECES)(self._merged)

    def _merged(self, piece: bytes) -> bytes:
        return merge_bytes(piece, self.ranks).tobytes()

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = pieces(texts)
        count = sum(map(len, found))
        data = "".join(texts).encode()
        codes = np.frombuffer(data, np.uint8)
        characters = np.append(np.flatnonzero(codes & 0xC0 != 0x80), len(codes))
        ends = characters[np.cumsum(np.fromiter(map(len, chain.from_iterable(found)), np.int64, count))]
        starts = np.concatenate([[0], ends])[:count]
        whole = self.tokens.find(codes, starts, ends)
        merged = [(self._remembered if end - start <= KEPT_BYTES else self._merged)(data[start:end])
                  for start, end in zip(starts[whole < 0].tolist(), ends[whole < 0].tolist())]
        sizes = np.ones(count, np.int64)
        sizes[whole < 0] = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        ids = np.repeat(whole, sizes)
        ids[ids < 0] = np.frombuffer(b"".join(merged), np.int32)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([len(f) for f in found])]
        return np.split(ids, ends[:-1])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text.  A text longer than a block comes alone, and is encoded in parts."""
        if len(texts) == 1:
            return [np.concatenate([self._encode([part])[0] for part in segments(texts[0])])]
        return self._encode(texts)


@cache
def encoder(ranks_file: str) -> Encoder:
    """One encoder per worker, from a file with a token in base 64 and its rank on each line."""
    with open(ranks_file, "rb") as file:
        return Encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Token ids of every whole ``text``, of any length: adds ``ids``, replacing a column of that name.

    Null and empty texts have no ids, and equal texts equal ones.  There are no
    special tokens.  ``ranks_file`` must exist on every machine.
    """
    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        ids = [i for block in blocks(texts) for i in encoder(ranks_file).encode(block)]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()),
                                        pa.array(np.concatenate([np.empty(0, np.int64), *ids]), pa.int32()))

    return docs.withColumn("ids", encode("text"))


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The bytes that every row's ``ids`` stand for: adds ``decoded``, null where ``ids`` is."""
    @F.arrow_udf(BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        own = encoder(ranks_file).tokens
        return pa.array([own.decode(x.values.to_numpy()) if x.is_valid else None for x in ids], pa.binary())

    return encoded.withColumn("decoded", decode("ids"))


def token_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode and decode every whole text, and return digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids with commas
    between them) and ``decoded_sha256`` (of the decoded bytes), a row for each row.
    Encoded texts stay in the worker, which keeps them off the disk.
    """
    kind = StructType([StructField("n", IntegerType()), StructField("ids", StringType()), StructField("text", StringType())])

    @F.arrow_udf(kind)
    def digests(texts: pa.Array) -> pa.Array:
        own, rows = encoder(ranks_file), []
        for block in blocks(texts):
            for ids in own.encode(block):
                rows.append((len(ids), hashlib.sha256(",".join(own.names[ids]).encode()).hexdigest(),
                             hashlib.sha256(own.tokens.decode(ids)).hexdigest()))
        n, ids, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int32()), pa.array(ids, pa.string()),
                                           pa.array(decoded, pa.string())], ["n", "ids", "text"])

    return (docs.select("doc_id", digests("text").alias("found"))
            .select("doc_id", F.col("found.n").cast("bigint").alias("n_tokens"),
                    F.col("found.ids").alias("ids_sha256"), F.col("found.text").alias("decoded_sha256")))
