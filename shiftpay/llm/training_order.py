"""Token sequences in a random but reproducible training order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from shiftpay.llm.byte_pairs import encoder
from shiftpay.llm.words import blocks, mix
from shiftpay.storage import written

LENGTH = 1024     # tokens in a sequence
SHARD = 4096      # sequences in a shard
ROUNDS = 6
TOKEN = np.dtype("<u2")
# Sequences are stored in compressed pages, then shuffled one by one, each compressed by itself.
STORED = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9"}
LEVEL = 3


def feistel(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0 .. size - 1 that ``key`` picks: where each number goes.

    A Feistel network permutes the next power of four; numbers that land
    beyond ``size`` go through it again until they land inside.
    """
    bits = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << bits) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key & (1 << 63) - 1))
    slots = numbers.astype(np.uint64)
    left = np.arange(len(slots))
    while len(left):
        high, low = slots[left] >> np.uint64(bits), slots[left] & mask
        for k in keys:
            high, low = low, high ^ (mix(low + k) & mask)
        slots[left] = high << np.uint64(bits) | low
        left = left[slots[left] >= size]
    return slots.astype(np.int64)


def pack_documents(docs: DataFrame, vocabulary_file: str, length: int = LENGTH) -> DataFrame:
    """Fixed-length sequences of the documents' tokens: ``part``, ``number``, ``doc_id``, ``tokens``.

    Each task strings its documents together, with the end-of-text token after
    each, and cuts the string into sequences; the last one is filled up with that
    token.  ``doc_id`` is the document a sequence starts in.  ``tokens`` holds
    unsigned 16-bit integers, the low byte first; a vocabulary with more ids than
    that is refused.
    """
    def pack(batches) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary_file)
        if own.encoding.n_vocab > 1 << 8 * TOKEN.itemsize:
            raise ValueError(f"{own.encoding.n_vocab} token ids don't fit {TOKEN.itemsize} bytes each")
        end = np.array([max(own.encoding.encode_single_token(t) for t in own.special)], TOKEN)
        part, number, rest, rest_ids = TaskContext.get().partitionId(), 0, np.empty(0, TOKEN), np.empty(0, np.int64)
        known = np.empty(0, bool)

        def cut(tokens, ids, valid, count):
            nonlocal number
            first = np.arange(count) * length
            rows = pa.RecordBatch.from_pydict({
                "part": np.full(count, part), "number": np.arange(number, number + count),
                "doc_id": pa.array(ids[first], pa.int64(), mask=~valid[first]),
                "tokens": [tokens[i:i + length].tobytes() for i in first]})
            number += count
            return rows

        for batch in batches:
            names, at = batch.column("doc_id"), 0
            numbers, there = names.fill_null(0).to_numpy(zero_copy_only=False), names.is_valid().to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                texts = [np.concatenate([own.encode(t).astype(TOKEN), end]) if t else end[:0] for t in block]
                sizes = [len(t) for t in texts]
                rest = np.concatenate([rest, *texts])
                rest_ids = np.concatenate([rest_ids, np.repeat(numbers[at:at + len(block)], sizes)])
                known = np.concatenate([known, np.repeat(there[at:at + len(block)], sizes)])
                at += len(block)
                if count := len(rest) // length:
                    yield cut(rest, rest_ids, known, count)
                    rest, rest_ids, known = (x[count * length:] for x in (rest, rest_ids, known))
        if len(rest):
            yield cut(np.concatenate([rest, np.repeat(end, length - len(rest))]), rest_ids, known, 1)

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(pack, "part bigint, number bigint, doc_id bigint, tokens binary"))


def in_training_order(sequences: DataFrame, key: int, shard: int = SHARD) -> DataFrame:
    """Give every sequence its slot, and lay the sequences out by slot: ``slot``, ``shard``, ``doc_id``, ``tokens``.

    ``sequences`` must be stored, since it is counted first.  The counts have
    one row for each task that packed documents.  Shards are ranges of slots, so
    every task gets whole runs of them, equally large whatever the documents.
    The result's ``tokens`` are compressed by Zstandard.
    """
    counts = sequences.groupBy("part").agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    total = sum(r.n for r in counts)
    starts = np.cumsum([0, *(r.n for r in counts)]).tolist()
    spark = sequences.sparkSession
    offsets = spark.createDataFrame([(r.part, start) for r, start in zip(counts, starts)], "part bigint, start bigint")

    @F.arrow_udf(LongType())
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(feistel(numbers.to_numpy(), total, key))

    @F.arrow_udf(BinaryType())
    def compressed(tokens: pa.Array) -> pa.Array:
        return pa.array([zstandard.compress(t.as_buffer(), LEVEL) for t in tokens], pa.binary())

    placed = (sequences.join(F.broadcast(offsets), "part").withColumn("tokens", compressed("tokens"))
              .withColumn("slot", slot(F.col("start") + F.col("number")))
              .withColumn("shard", F.floor(F.col("slot") / shard)))
    return (placed.repartitionByRange("shard").sortWithinPartitions("slot").select("slot", "shard", "doc_id", "tokens"))


def write_shards(ordered: DataFrame, folder: str) -> DataFrame:
    """Write each shard as a file of equally long records, and return ``shard``, ``path`` and ``sequences``.

    Slot s is record s % SHARD of shard s // SHARD, so a reader can start at any
    slot.  A file appears under its name only when it is whole; a task that runs
    again writes the same bytes.
    """
    def write(batches) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        shard, out, count, name = None, None, 0, ""

        def finish() -> pa.RecordBatch:
            out.close()
            store.move(f"{name}.{attempt}", name)
            return pa.RecordBatch.from_pydict({"shard": [shard], "path": [name], "sequences": [count]})

        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            for number, tokens in zip(batch.column("shard").to_pylist(), batch.column("tokens")):
                if number != shard:
                    if out:
                        yield finish()
                    shard, count, name = number, 0, f"{root}/shard-{number:08d}.bin"
                    out = store.open_output_stream(f"{name}.{attempt}")
                out.write(zstandard.decompress(tokens.as_buffer()))
                count += 1
        if out:
            yield finish()

    return written(ordered.select("shard", "tokens").mapInArrow(write, "shard bigint, path string, sequences bigint"),
                   "shard-files")


def training_sequences(docs: DataFrame, vocabulary_file: str, key: int = 0, length: int = LENGTH,
                       shard: int = SHARD) -> DataFrame:
    """All documents as token sequences in training order; see ``in_training_order``.

    Null and empty texts add no tokens, repeated rows count each time, and
    without any text there are no sequences.
    """
    return in_training_order(written(pack_documents(docs, vocabulary_file, length), "token-sequences", **STORED), key, shard)
