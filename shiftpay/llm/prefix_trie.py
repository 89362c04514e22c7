"""A trie of conversations: what conversations share from their first turn on.

A node is a sequence of first turns.  Totals over subtrees are gathered in bands of
depths.  Within a band each node is counted at all its ancestors at once.  Then, from
the deepest band up, the totals of a band's top nodes are counted at their ancestors
in the band above.  So a node is copied at most as often as a band is high, and there
are as many rounds as bands, however long the conversations.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftpay.storage import written

BAND = 8            # least height of a band
ROOT = b""          # the node without turns
PIECE = 1 << 12     # conversation ids that are joined into one string at a time
HOT = 1000          # parents with more than a thousandth of all nodes, so fewer than this many
ROWS = 1 << 13

CHAIN = "conv_id bigint, depth bigint, node binary, parent binary, up array<binary>, bytes bigint, last boolean"


def prefix_chain(turns: DataFrame, height: int) -> DataFrame:
    """Every turn with the node that it leads to.

    ``up`` holds the ancestors from the nearest band top above the node down to its
    parent, and ``last`` says whether the conversation ends here.  Only digests of the
    turns are shuffled, and each conversation streams through its task turn by turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.select(F.col("conv_id").cast("bigint"), "turn", F.octet_length(text).cast("bigint").alias("bytes"),
                           F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
                           .alias("digest"))

    def chain(batches) -> Iterator[pa.RecordBatch]:
        def rows():
            conversation, held = None, None
            for batch in batches:
                for conv_id, size, digest in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "bytes", "digest"))):
                    if held:
                        yield (*held, conv_id != conversation)
                    if conv_id != conversation or not held:
                        conversation, depth, node, up = conv_id, 0, ROOT, [ROOT]
                    elif depth % height == 0:
                        up = [node]
                    elif depth:
                        up = [*up, node]
                    parent, depth = node, depth + 1
                    node = hashlib.md5(parent + digest).digest()
                    held = conv_id, depth, node, parent, up, size
            if held:
                yield (*held, True)

        names = ["conv_id", "depth", "node", "parent", "up", "bytes", "last"]
        for some in batched(rows(), ROWS):
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*some))), schema=pa.schema([
                ("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                ("up", pa.list_(pa.binary())), ("bytes", pa.int64()), ("last", pa.bool_())]))

    return (digests.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
            .mapInArrow(chain, CHAIN))


def list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv_id`` values, in ascending order with commas between them.

    Ranges of ids are sorted and joined in parallel.  Only the finished strings of a
    node come together, and stream through the hash one by one.
    """
    def join(batches) -> Iterator[pa.RecordBatch]:
        node, ids = None, []

        def piece() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "first": [ids[0]],
                                               "ids": [",".join(map(str, ids))]})

        for batch in batches:
            for own, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (own != node or len(ids) == PIECE):
                    yield piece()
                    ids = []
                node = own
                ids.append(conv_id)
        if ids:
            yield piece()

    def digest(batches) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if state and own == node:
                    state.update(b",")
                else:
                    if state:
                        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [state.hexdigest()]})
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
        if state:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [state.hexdigest()]})

    return (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
            .mapInArrow(join, "node binary, first bigint, ids string")
            .repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


SUMS = ["n_leaves", "saved_tokens"]


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy("node").agg(*[F.sum(c).alias(c) for c in SUMS])


def subtree_sums(nodes: DataFrame, deepest: int, height: int) -> DataFrame:
    """Sums of ``n_leaves`` and ``saved_tokens`` over each node's subtree, band by band."""
    top = F.col("depth") % height == 0
    within = nodes.filter(~top).select(F.explode("up").alias("node"), *SUMS)
    sums = written(_summed(nodes.select("node", *SUMS).unionByName(within)), "band-sums")
    tops = nodes.filter(top & (F.col("depth") > 0)).select("node", "depth", "up")
    carried = None
    for depth in range(deepest // height * height, 0, -height):
        complete = sums if carried is None else sums.unionByName(carried)
        raised = _summed(tops.filter(F.col("depth") == depth).join(complete, "node")
                         .select(F.explode("up").alias("node"), *SUMS))
        carried = written(raised if carried is None else carried.unionByName(raised), "band-totals")
    return sums if carried is None else _summed(sums.unionByName(carried))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, a row for each node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns follow one another by
    ``turn``, null first, and in a fixed order where that is equal, so repeated rows are
    repeated turns.  Null roles and texts count as empty, and rows without ``conv_id`` are
    left out.  ``conversations`` may add the ``conv_id`` of conversations without turns.
    Other columns are ignored.  Texts of any length are read whole.

    A node is named by ``conv_id``, its smallest member, and ``depth``; the root has depth 0
    and a null ``parent_conv_id``.  ``n_convs`` counts members, ``n_children`` children,
    ``n_leaves`` the nodes without children in the subtree.  ``saved_tokens`` sums over the
    subtree the bytes of each last text that storing it once saves, and ``ends_sha256`` is the
    digest of the members that end at the node.  Without conversations there are no nodes.
    """
    turns = turns.filter(F.col("conv_id").isNotNull())
    members = turns.select(F.col("conv_id").cast("bigint"))
    if conversations is not None:
        members = members.unionByName(conversations.select(F.col("conv_id").cast("bigint")).dropna())
    members = members.distinct()
    deepest = turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    height = max(BAND, math.isqrt(deepest))
    chain = written(prefix_chain(turns, height), "prefix-chain")

    own = ["node", "depth", "parent", "up", "bytes"]
    root = (members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
            .select(F.lit(ROOT).alias("node"), F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast("binary").alias("parent"),
                    F.array().cast("array<binary>").alias("up"), F.lit(0).cast("bigint").alias("bytes"), "conv_id", "n_convs"))
    nodes = (chain.groupBy(*own).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
             .unionByName(root))
    nodes = written(nodes, "trie-nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").fillna(0, ["n_children"])
                    .withColumns({"n_leaves": (F.col("n_children") == 0).cast("bigint"),
                                  "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}), "trie-nodes")

    ends = chain.filter("last").select("node", "conv_id")
    turnless = members.join(chain.select("conv_id").distinct(), "conv_id", "left_anti")
    ends = written(ends.unionByName(turnless.select(F.lit(ROOT).alias("node"), "conv_id")), "conversation-ends")

    # Few parents can have many of all nodes as children; those are looked up without dealing nodes by parent.
    parents = nodes.select(F.col("node").alias("key"), F.col("conv_id").alias("found"), "n_children")
    hot = parents.filter(F.col("n_children") > nodes.count() / HOT).select(F.col("key").alias("parent"), F.col("found").alias("known"))
    placed = nodes.select("node", "depth", "parent", "conv_id", "n_convs", "n_children").join(F.broadcast(hot), "parent", "left")
    placed = (placed.withColumn("key", F.when(F.col("known").isNull(), F.col("parent")).otherwise(F.col("node")))
              .join(parents.select("key", "found"), "key", "left")
              .withColumn("parent_conv_id", F.coalesce("known", "found")))
    return (placed.join(subtree_sums(nodes, deepest, height), "node").join(list_digests(ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
