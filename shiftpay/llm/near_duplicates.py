"""Near-duplicate documents by Order MinHash and banded word alignment."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from shiftpay.llm.columns import unused
from shiftpay.llm.words import blocks, gram_hashes, mix, words_of
from shiftpay.operators.components import connected_components
from shiftpay.storage import written

SIMILARITY = 0.8   # least share of words left in place by the alignment
# Samples of each document: how many, k-mers in a sample, words in a k-mer.  The first kind is shared by
# close copies only and keeps their buckets apart; the second also finds pairs with a fifth of the words replaced.
SAMPLES = ((20, 3, 5), (36, 1, 4))
# Words of a text that are aligned at a time when there are many edits.
BAND_WORDS = 1 << 13
# Above this many k-mers, samples are drawn one at a time to save memory.
LONG = 1 << 16
# Most bits that stand for the words of a text, and texts of a bucket whose bits are compared by one task at a time.
WORD_BITS, BLOCK_TEXTS = 1 << 15, 1 << 13
# Larger buckets are matched by rare word pairs, since comparing bits takes time with the square of the texts.
LARGE_BUCKET = 1 << 15
# Rare word pairs that alike texts must share at least, as a share of their words.
SHARED = 0.2
# Texts whose word pairs are counted to tell frequent pairs from rare ones, and how many frequent ones are kept.
COUNTED_TEXTS, FREQUENT = 4000, 1 << 17


def numbered_grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the k-mers of ``size`` words; the n-th occurrence of a k-mer is an element of its own."""
    grams = gram_hashes(words, size)
    order = np.argsort(grams, kind="stable")
    repeats = np.concatenate([[False], grams[order][1:] == grams[order][:-1]])
    if repeats.any():
        index = np.arange(len(grams))
        occurrence = np.empty(len(grams), np.uint64)
        occurrence[order] = index - np.maximum.accumulate(np.where(repeats, 0, index))
        # First occurrences keep their hash, so that texts with and without repeats can share them.
        grams = np.where(occurrence > 0, mix(grams + occurrence * np.uint64(0xA24BAED4963EE407)), grams)
    return grams


def order_sketches(words: np.ndarray, sketches: int, picks: int, size: int) -> np.ndarray:
    """Order MinHash samples of one text, one number each.

    Each sample has its own random order of k-mers; the ``picks`` least are kept
    in the order in which they stand in the text.  Texts that share most of their k-mers in
    the same order share samples.
    """
    if not len(words):
        return np.empty(0, np.int64)
    grams = numbered_grams(words, size)
    seeds = mix(np.arange(1, sketches + 1, dtype=np.uint64) * np.uint64(0x9FB21C651E98DF25)) | np.uint64(1)
    least = min(picks, len(grams))
    found = np.zeros(sketches, np.uint64)
    for part in np.array_split(np.arange(sketches), sketches if len(grams) > LONG else 1):
        ranks = grams[None, :] * seeds[part][:, None]
        at = np.sort(np.argpartition(ranks, least - 1, axis=1)[:, :least], axis=1)
        for k in range(least):
            found[part] = mix(found[part] + grams[at[:, k]])
    return mix(found ^ seeds).view(np.int64)


@F.arrow_udf(StructType([StructField("words", IntegerType()), StructField("buckets", ArrayType(LongType()))]))
def sketched(texts: pa.Array) -> pa.Array:
    """The number of words and the samples of each text."""
    keys, counts = [], []
    for block in blocks(texts):
        words = words_of(block)
        counts += np.diff(words.first).tolist()
        keys += [np.concatenate([order_sketches(words.of(i), *kind) for kind in SAMPLES]) for i in range(len(block))]
    offsets = np.cumsum([0, *map(len, keys)])
    buckets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *keys])))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int32()), buckets], ["words", "buckets"])


def word_edits(a: list, b: list, most: int) -> int:
    """Fewest insertions, deletions and replacements that turn a into b; most + 1 if over ``most``.

    Texts with few edits are aligned by diagonals, whose cost grows with the
    square of the edits; where that would exceed the words, by columns.
    """
    few = min(most, int(len(a) ** 0.5))
    edits = edits_by_diagonals(a, b, few)
    return edits if edits <= few or few == most else edits_by_columns(a, b, most)


def edits_by_diagonals(a: list, b: list, most: int) -> int:
    """``word_edits`` by the diagonals within reach of ``most`` edits, each followed as far as it gets with every number of edits."""
    last = len(b) - len(a)
    if abs(last) > most:
        return most + 1

    def slide(i: int, k: int) -> int:
        end = min(len(a), len(b) - k)
        step = 8
        while i < end and a[i] == b[i + k]:
            if a[i:i + step] == b[i + k:i + k + step]:
                i, step = min(i + step, end), step * 2
            else:
                i, step = i + 1, max(1, step // 4)
        return i

    reach = {0: slide(0, 0)}
    for edits in range(most + 1):
        if reach.get(last, -1) >= len(a):
            return edits
        spare = most - edits - 1
        reach = {k: slide(min(i, len(a), len(b) - k), k)
                 for k in range(-edits - 1, edits + 2)
                 if abs(last - k) <= spare
                 and (i := max(reach.get(k, -2) + 1, reach.get(k - 1, -1), reach.get(k + 1, -2) + 1)) >= max(0, -k)}
    return most + 1


def edits_by_columns(a: list, b: list, most: int, height: int = BAND_WORDS) -> int:
    """``word_edits`` by the columns of the table of prefixes, ``height`` words of a at a time.

    Neighbouring cells differ by at most one, so a column is held as two long
    integers: the bits of the cells one above and one below the cell before.
    Only columns within ``most`` of the diagonal are computed, and no more when
    all cells of a band's last row are over ``most``.
    """
    if abs(len(a) - len(b)) > most:
        return most + 1
    first, row = 0, list(range(min(len(b), most) + 1))  # a row of the table from column ``first`` on
    for top in range(0, len(a), height):
        part = a[top:top + height]
        places: dict = {}
        for i, word in enumerate(part):
            places[word] = places.get(word, 0) | 1 << i
        every, bottom = (1 << len(part)) - 1, len(part) - 1
        start, end = max(first, top - most), min(len(b), top + len(part) + most)
        row = row[start - first:]
        row += range(row[-1] + 1, row[-1] + 1 + end - start + 1 - len(row))
        more, less = every, 0
        under = [row[0] + len(part)]
        for j in range(start, end):
            step = row[j - start + 1] - row[j - start]
            equal = places.get(b[j], 0)
            across = equal | less
            if step < 0:
                equal |= 1
            down = (((equal & more) + more) ^ more) | equal
            right = less | every & ~(down | more)
            left = more & down
            under.append(under[-1] + (right >> bottom & 1) - (left >> bottom & 1))
            right, left = (right << 1 | (step > 0)) & every, (left << 1 | (step < 0)) & every
            more, less = left | every & ~(across | right), right & across
        if min(under) > most:
            return most + 1
        first, row = start, under
    return min(row[-1], most + 1)


def alignment_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """1 - edits / words of the longer text, or 0 when that is below ``least``."""
    longer = max(len(a), len(b))
    most = int(longer * (1 - least) + 1e-9)
    if not longer or abs(len(a) - len(b)) > most:
        return 0.0
    a, b = a.tolist(), b.tolist()
    if longer - (Counter(a) & Counter(b)).total() > most:
        return 0.0
    edits = word_edits(a, b, most)
    return 1 - edits / longer if edits <= most else 0.0


def words_of_each(texts: pa.Array) -> Iterator[np.ndarray]:
    for block in blocks(texts):
        words = words_of(block)
        yield from (words.of(i) for i in range(len(block)))


@F.arrow_udf(DoubleType())
def text_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([alignment_similarity(a, b) for a, b in zip(words_of_each(left), words_of_each(right))], pa.float64())


@F.arrow_udf(BinaryType())
def word_bits(texts: pa.Array) -> pa.Array:
    """Two to four bits for each word of a text, up to ``WORD_BITS``; each word flips the bit of its hash.

    An edit takes away a word, adds one or does both, so it changes at most two bits.
    """
    found = []
    for words in words_of_each(texts):
        size = min(WORD_BITS, max(64, 1 << (2 * len(words) - 1).bit_length())) if len(words) else 64
        at = mix(numbered_grams(words, 1)) & np.uint64(size - 1) if len(words) else np.empty(0, np.uint64)
        odd = np.bincount(at.astype(np.int64), minlength=size) & 1
        found.append(np.packbits(odd.astype(np.uint8), bitorder="little").tobytes())
    return pa.array(found, pa.binary())


def folded(bits: bytes, size: int) -> np.ndarray:
    """The bits that the same words have when there are ``size`` bytes, half as many or all."""
    row = np.frombuffer(bits, np.uint64)
    return row if len(bits) == size else row[:len(row) // 2] ^ row[len(row) // 2:]


def pairs_by_bits(texts: pa.Table) -> pa.Table:
    """Pairs ``a``, ``b`` of different groups in one block of a bucket whose bits allow that they are near duplicates.

    Where the block joins two parts of a bucket, only texts of different parts are compared.
    ``earlier`` has the lesser buckets of each text; texts that share one of them are a pair there.
    """
    texts = texts.sort_by("words")
    node, words, group, part = (texts[c].to_numpy() for c in ("node", "words", "group", "part"))
    within = texts["first"][0] == texts["second"][0]
    bits, earlier = texts["bits"].to_pylist(), [set(buckets) for buckets in texts["earlier"].to_pylist()]
    sizes = np.array([len(b) for b in bits])
    most = (words * (1 - SIMILARITY) + 1e-9).astype(np.int64)
    found = []
    for size in np.unique(sizes):
        # Texts alike differ by a quarter in length at most, so the longer one has as many bits or twice as many.
        start, own, end = np.searchsorted(sizes, [size, size + 1, 2 * size + 1])
        rows = np.ascontiguousarray(np.stack([folded(b, size) for b in bits[start:end]]).T)
        last = np.searchsorted(words[start:end], words[start:own] / SIMILARITY + 1e-6, "right")
        for i in range(own - start):
            to = slice(start + i + 1, start + last[i])
            differ = np.bitwise_count(rows[:, i + 1:last[i]] ^ rows[:, i:i + 1]).sum(axis=0, dtype=np.int64)
            close = (differ <= 2 * most[to] - (words[to] - words[start + i])) & (group[to] != group[start + i])
            if not within:
                close &= part[to] != part[start + i]
            first = [j for j in np.flatnonzero(close) + to.start if earlier[j].isdisjoint(earlier[start + i])]
            if first:
                others = node[first]
                found.append(np.stack([np.minimum(others, node[start + i]), np.maximum(others, node[start + i])]))
    a, b = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
    return pa.table({"a": a, "b": b})


def rare_pairs(words: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The rarest word pairs of a text, and how many of them every text alike must have among its own.

    ``frequent`` are sorted pairs with their ``counts``; others are rarer.  An edit
    changes at most two pairs of a text, an added word only one.  So a text has all
    but two fifths of its pairs in common with a text alike, and the rarest of these
    stand among its first, however many changed ones precede them.
    """
    if not len(words):
        return np.empty(0, np.int64), 0
    pairs = numbered_grams(words, 2).view(np.int64)
    changed = int(2 * (1 - SIMILARITY) * len(words) + 1e-9)
    shared = min(int(SHARED * len(words)) + 1, len(pairs) - changed)
    rank = np.zeros(len(pairs), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, pairs), len(frequent) - 1)
        rank = np.where(frequent[at] == pairs, counts[at], 0)
    return pairs[np.lexsort((pairs, rank))[:changed + shared]], shared


def with_rare_pairs(texts: DataFrame) -> DataFrame:
    """Add ``shared`` and ``pairs``, the ``rare_pairs`` of column ``text``.

    Frequent pairs are counted in about ``COUNTED_TEXTS`` texts.  Any other counts
    would lead to the same links, only more slowly.
    """
    @F.arrow_udf(ArrayType(LongType()))
    def all_pairs(column: pa.Array) -> pa.Array:
        return pa.array([numbered_grams(w, 2).view(np.int64) if len(w) else [] for w in words_of_each(column)], pa.list_(pa.int64()))

    share = max(1, texts.count() // COUNTED_TEXTS)
    counted = (texts.filter(F.pmod("node", F.lit(share)) == 0).select(F.explode(all_pairs("text")).alias("pair"))
               .groupBy("pair").count().filter("count > 2").orderBy(F.desc("count"), "pair").limit(FREQUENT).toArrow())
    frequent, counts = (counted[c].to_numpy() for c in ("pair", "count"))
    order = np.argsort(frequent)
    frequent, counts = frequent[order], counts[order]

    @F.arrow_udf(StructType([StructField("pairs", ArrayType(LongType())), StructField("shared", IntegerType())]))
    def rarest(column: pa.Array) -> pa.Array:
        found = [rare_pairs(words, frequent, counts) for words in words_of_each(column)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.list_(pa.int64())),
                                           pa.array([f[1] for f in found], pa.int32())], ["pairs", "shared"])

    return texts.withColumn("rare", rarest("text")).select("*", "rare.*").drop("rare")


def alike_in_length(words: Column, others: Column) -> Column:
    return F.least(words, others) >= SIMILARITY * F.greatest(words, others) - 1e-6


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are near duplicates."""
    node = F.col("node")
    return (pairs.join(texts.select(node.alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(node.alias("b"), F.col("text").alias("text_b")), "b")
            .filter(text_similarity("text_a", "text_b") >= SIMILARITY).select("a", "b"))


def pairs_between_groups(members: DataFrame, links: DataFrame, texts: DataFrame, large: int = LARGE_BUCKET) -> DataFrame:
    """Pairs ``a``, ``b`` that may be near duplicates though ``links`` leave them unconnected.

    ``members`` has the texts of each bucket.  In buckets that hold several groups, all texts of
    different groups are compared by bits that stand for their words.  In those of more than ``large``
    texts they are matched by their rarest word pairs.  Both find every text alike.
    """
    group = F.coalesce("component", "node")
    grouped = members.join(connected_components(links), "node", "left").select("bucket", "node", "words", group.alias("group"))
    several = (grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("texts"))
               .filter("low < high").select("bucket", "texts"))
    nodes = written(grouped.join(several, "bucket"), "open-texts")
    pairs, rest = pairs_in_blocks(nodes.filter(F.col("texts") <= large), texts), nodes.filter(F.col("texts") > large)
    if not rest.isEmpty():
        pairs = pairs.unionByName(pairs_by_rare_words(rest.select("node", "words", "group").distinct(), texts))
    return pairs.distinct()


def pairs_in_blocks(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of different groups that meet in a bucket and may be near duplicates by their ``word_bits``.

    The texts of a bucket are dealt into parts, and every two parts form a block of their own.
    """
    bits = written(texts.join(nodes.select("node").distinct().hint("merge"), "node").select("node", word_bits("text").alias("bits")), "word-bits")
    parts = F.ceil(F.col("texts") / (BLOCK_TEXTS // 2))
    # A text has no more buckets than samples.
    earlier = F.filter("buckets", lambda bucket: bucket < F.col("bucket")).alias("earlier")
    return (nodes.join(nodes.groupBy("node").agg(F.collect_list("bucket").alias("buckets")), "node")
            .withColumn("part", F.pmod("node", parts))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
            .select("bucket", "node", "words", "group", earlier, "part", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))
            .join(bits.hint("merge"), "node")
            .groupBy("bucket", "first", "second").applyInArrow(pairs_by_bits, "a bigint, b bigint"))


def pairs_by_rare_words(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of different groups that share as many of their rarest word pairs as near duplicates do."""
    rare = written(with_rare_pairs(texts.join(nodes.hint("merge"), "node"))
                   .select("node", "words", "group", "shared", F.explode("pairs").alias("pair")), "rare-pairs")
    # The pairs of a passage stand in the same texts; they are joined as one, with their number.
    between = (rare.groupBy("pair").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                        F.sum(F.shiftright(F.xxhash64("node"), 24)).alias("holders"))
               .filter("low < high").select("pair", "holders"))
    rare = written(rare.join(between, "pair").groupBy("holders", "node", "words", "group", "shared")
                   .agg(F.count(F.lit(1)).alias("pairs")), "pairs-between-groups")
    a, b = rare.alias("a"), rare.alias("b")
    return (a.join(b, (F.col("a.holders") == F.col("b.holders")) & (F.col("a.node") < F.col("b.node"))
                   & (F.col("a.group") != F.col("b.group")) & alike_in_length(F.col("a.words"), F.col("b.words")))
            .groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
            .agg(F.sum("a.pairs").alias("found"), F.min(F.least("a.shared", "b.shared")).alias("shared"))
            .filter("found >= shared").select("a", "b"))


def near_duplicate_links(docs: DataFrame) -> DataFrame:
    """Verified links ``a``, ``b`` between different texts of column ``text``, by their xxhash64.

    Texts that share a sample meet in a bucket.  Each is compared with the
    bucket's first and last text, which connects most groups of alike texts at
    two comparisons a text.  Where a bucket still holds several groups, the
    texts of different groups that share enough rare words are compared too, so
    all near duplicates that meet in a bucket end up connected.
    """
    texts = docs.filter(F.col("text").isNotNull()).select(F.xxhash64("text").alias("node"), "text")
    keys = (written(texts.select("node", sketched("text").alias("s")).dropDuplicates(["node"]), "sketches")
            .select("node", "s.words", F.explode("s.buckets").alias("bucket")))
    centres = (keys.groupBy("bucket")
               .agg(F.min("node").alias("low"), F.min_by("words", "node").alias("low_words"),
                    F.max("node").alias("high"), F.max_by("words", "node").alias("high_words"),
                    F.count(F.lit(1)).alias("texts"))
               .filter(F.col("low") < F.col("high")))
    members = written(keys.join(centres, "bucket"), "bucket-members")
    node, centre = F.col("node"), F.col("centre")
    pairs = written(members.select("node", "words", F.inline(F.array(
                        F.struct(F.col("low").alias("centre"), F.col("low_words").alias("centre_words")),
                        F.struct(F.col("high").alias("centre"), F.col("high_words").alias("centre_words")))))
                    .filter((node != centre) & alike_in_length(F.col("words"), F.col("centre_words")))
                    .select(F.least(node, centre).alias("a"), F.greatest(node, centre).alias("b")).distinct(),
                    "candidate-pairs")
    # These grow with the corpus, so they are joined by merging at every size, never broadcast.
    met = members.select("node").distinct().hint("merge")
    chosen = written(texts.join(met, "node", "left_semi").dropDuplicates(["node"]), "candidate-texts")
    links = written(verified(pairs, chosen), "links")
    # In a bucket of up to three texts, all have been compared.
    rest = pairs_between_groups(members.filter("texts > 3").select("bucket", "node", "words"), links, chosen)
    return links.unionByName(verified(written(rest, "pairs-to-compare"), chosen))


def text_classes(docs: DataFrame) -> DataFrame:
    """One row per different text: ``node`` (its xxhash64), ``class_id``, the least doc_id of
    its class, and ``kept``, whether it is the text of that document."""
    firsts = (docs.filter(F.col("text").isNotNull())
              .groupBy(F.xxhash64("text").alias("node")).agg(F.min("doc_id").alias("doc_id")))
    nodes = written(firsts.join(connected_components(near_duplicate_links(docs)), "node", "left")
                    .select("node", "doc_id", F.coalesce("component", "node").alias("component")), "text-classes")
    least = nodes.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "node")).alias("least"))
    return (nodes.join(least, "component")
            .select("node", F.col("least.doc_id").alias("class_id"),
                    (F.col("node") == F.col("least.node")).alias("kept")))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of near duplicates of every document: ``doc_id``, ``class_id``.

    A class holds the documents connected by equal texts or by texts that agree
    in at least 80 % of their words under the best alignment; its id is its
    least doc_id.  Every input row gives one row, repeated rows too.  A document
    with null text is in a class of its own; empty texts are copies of each
    other; texts without a word are only copies of equal texts.  Other columns
    are ignored.
    """
    ids = docs.select("doc_id", F.xxhash64("text").alias("node"), F.col("text").isNull().alias("none"))
    ids = ids.select("doc_id", F.when(~F.col("none"), F.col("node")).alias("node"))
    return (ids.join(text_classes(docs), "node", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each class, the one with the least doc_id, and every document with null text."""
    node, first = unused(docs, "_node"), unused(docs, "_class")
    kept = text_classes(docs).filter("kept").select(F.col("node").alias(node), F.col("class_id").alias(first))
    firsts = (docs.filter(F.col("text").isNotNull()).withColumn(node, F.xxhash64("text"))
              .join(kept, node).filter(F.col("doc_id").eqNullSafe(F.col(first)))
              .dropDuplicates([node]))
    return firsts.select(*docs.columns).unionByName(docs.filter(F.col("text").isNull()))
