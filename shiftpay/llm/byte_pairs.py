"""Byte-pair encoding that encodes shared passages once."""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from shiftpay.llm.words import blocks

# How a byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW = 4             # characters that decide on a chunk's end
CHUNK_CHARS = 1024     # mean length of a chunk
LEAST_CHARS = 256      # no chunk but the last is shorter
KEPT_CHARS = 1 << 24   # characters of chunks that a worker remembers

# A single blank between two other characters always starts a new token, whatever stands around it.
_JOINT = re.compile(r"(?<=\S) (?=\S)")


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary file writes for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def load_vocabulary(path: str) -> tiktoken.Encoding:
    """The byte-pair vocabulary of a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): number for token, number in saved["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    return tiktoken.Encoding("byte-pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def chunk_ends(text: str) -> list[int]:
    """Ends of content-defined chunks: where a hash of the last characters has a fixed remainder.

    Equal passages get equal ends, wherever they stand in a text.
    """
    if len(text) <= LEAST_CHARS:
        return [len(text)]
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    rolling = np.zeros(len(codes) - WINDOW + 1, np.uint32)
    for k in range(WINDOW):
        rolling += codes[k:k + len(rolling)] * np.uint32(0x9E3779B1 * (2 * k + 1) & 0xFFFFFFFF)
    wanted = np.flatnonzero(rolling < np.uint32((1 << 32) // (CHUNK_CHARS - LEAST_CHARS))) + WINDOW
    ends, last = [], 0
    while (at := int(np.searchsorted(wanted, last + LEAST_CHARS))) < len(wanted):
        last = int(wanted[at])
        ends.append(last)
    return ends if last == len(text) else [*ends, len(text)]


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers the chunks, which copies and shared passages repeat."""

    def __init__(self, vocabulary: tiktoken.Encoding):
        self.encoding = vocabulary
        self.chunks: dict[str, tuple] = {}
        self.kept = 0
        self.special = vocabulary.special_tokens_set
        tokens = [b""] * vocabulary.n_vocab
        for token in [*vocabulary.token_byte_values(), *(t.encode() for t in self.special)]:
            tokens[vocabulary.encode_single_token(token)] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _ids(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def _chunk(self, text: str) -> tuple:
        """What stands before the first joint, the tokens up to the last joint, and the rest."""
        known = self.chunks.get(text)
        if known is None:
            first = _JOINT.search(text)
            if first is None:
                return text, None, ""
            last = text.rfind(" ")
            while not _JOINT.match(text, last):
                last = text.rfind(" ", 0, last)
            known = text[:first.start()], self._ids(text[first.start():last]), text[last:]
            if self.kept > KEPT_CHARS:
                self.chunks.clear()
                self.kept = 0
            self.chunks[text] = known
            self.kept += len(text)
        return known

    def encode(self, text: str) -> np.ndarray:
        """The same token ids as encoding the whole text at once.

        A token may span the place where two chunks meet.  So the text between
        the last joint before that place and the first joint after it is encoded
        anew, as one piece; at both joints the chunks' own tokens agree with it.
        """
        parts, open_text, last = [], "", 0
        for end in chunk_ends(text):
            head, ids, tail = self._chunk(text[last:end])
            open_text += head
            if ids is not None:
                parts += [self._ids(open_text), ids]
                open_text = tail
            last = end
        return np.frombuffer(b"".join([*parts, self._ids(open_text)]), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(lengths.sum())
        return self.bytes[places].tobytes().decode("utf-8", "replace")


@cache
def encoder(path: str) -> ChunkEncoder:
    """One encoder per worker, so that all its documents share chunks."""
    return ChunkEncoder(load_vocabulary(path))


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Token ids of every whole text: adds ``ids``.

    Null and empty texts have no ids.  Special tokens written out in a text
    become their ids.  ``vocabulary_file`` must exist on every machine.
    """
    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        own = encoder(vocabulary_file)
        ids = [own.encode(t) for block in blocks(texts) for t in block]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()),
                                        pa.array(np.concatenate([np.empty(0, np.uint32), *ids]).view(np.int32)))

    return docs.withColumn("ids", encode("text"))


def decode_documents(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """The text of every row's ``ids``: adds ``decoded``."""
    @F.arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        own = encoder(vocabulary_file)
        return pa.array([own.decode(x.values.to_numpy()) if x.is_valid else None for x in ids], pa.string())

    return encoded.withColumn("decoded", decode("ids"))


def token_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode and decode every whole text, and return digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    32-bit integers) and ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    kind = StructType([StructField("n", IntegerType()), StructField("ids", StringType()), StructField("text", StringType())])

    @F.arrow_udf(kind)
    def digests(texts: pa.Array) -> pa.Array:
        own, rows = encoder(vocabulary_file), []
        for block in blocks(texts):
            for text in block:
                ids = own.encode(text)
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                             hashlib.sha256(own.decode(ids).encode()).hexdigest()))
        n, ids, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int32()), pa.array(ids, pa.string()),
                                           pa.array(decoded, pa.string())], ["n", "ids", "text"])

    return (docs.select("doc_id", digests("text").alias("found"))
            .select("doc_id", F.col("found.n").cast("bigint").alias("n_tokens"),
                    F.col("found.ids").alias("ids_sha256"), F.col("found.text").alias("decoded_sha256")))
