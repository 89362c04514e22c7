"""Spot signatures: fingerprints from the words that follow very common ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftpay.storage import written

# Articles, prepositions and other words that running text is full of; menus, lists and tables lack them.
ANCHORS = """a an and are as at be by for from in is it of on or that the this to was with
das dem den der des die ein eine einer für im ist mit nicht und von zu
au aux de des du dans en est et la le les par pas pour qui sur un une
con del el en es las lo los no para por que se su una y""".split()
CHAIN = 3            # content words in a signature
LEAST_LIKENESS = 1e-4 # a likeness that can't reach this is reported as 0
CUTS = 256           # quantiles of doc_id that place documents in order
BUCKET = 2000        # documents that are put in order together


def with_signatures(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the set of signatures of column ``text`` as column ``name``: sorted 32-bit hashes.

    A signature is the chain of the next three content words after a common
    word or the start of the text; case and punctuation don't matter.  In a text without common words
    every word starts a chain, so lists and tables have signatures too; a text
    without words has one signature of its own.  Each step has a column of its
    own, since Spark would otherwise repeat it wherever it is used.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    marked = F.transform("_words", lambda w: F.when(w.isin(ANCHORS), F.lit("^")).otherwise(F.concat(w, F.lit(" "))))
    every = F.transform("_words", lambda w: F.concat(F.lit("^"), w, F.lit(" ")))
    chains = F.regexp_extract_all("_spots", F.lit(r"\^(?=((?:[^^ ]+ \^*){1,%d}))" % CHAIN), F.lit(1))
    found = F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(F.translate(c, "^", "")))))
    return (docs.withColumn("_words", words).withColumn("_spots", F.array_join(marked, ""))
            .withColumn("_spots", F.when(F.col("_spots").rlike(r"\^") & F.col("_spots").rlike(" "), F.concat(F.lit("^"), "_spots"))
                        .otherwise(F.array_join(every, "")))
            .withColumn(name, F.when(F.col("_spots") == "", F.array(F.hash(text))).otherwise(found))
            .drop("_words", "_spots"))


def size_class(count: Column) -> Column:
    """Sets whose sizes lie in classes two or more apart differ in size by more than LEAST_LIKENESS allows."""
    return F.floor(F.log(F.greatest(count, F.lit(1))) / F.log(F.lit(1 / LEAST_LIKENESS)))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two signature sets; sets too unlike in size are not intersected."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    hopeless = (F.abs(size_class(F.size(a)) - size_class(F.size(b))) > 1) | (small < LEAST_LIKENESS * large)
    common = F.size(F.array_intersect(a, b))
    return F.when(a == b, 1.0).when(hopeless, 0.0).otherwise(common / (F.size(a) + F.size(b) - common))


def as_text(signature_set: Column) -> Column:
    """A fingerprint in writing: its signatures as hexadecimal numbers of eight digits, one after another."""
    return F.array_join(F.transform(signature_set, lambda s: F.lpad(F.lower(F.hex(s.cast("bigint").bitwiseAND(0xFFFFFFFF))), 8, "0")), "")


def order_buckets(docs: DataFrame) -> Column:
    """A number that grows with doc_id and that about BUCKET documents share, however the ids are spread.

    Quantiles split the ids into intervals, and each interval is cut evenly.
    Null ids come first.
    """
    row = docs.agg(F.approx_percentile("doc_id", [i / CUTS for i in range(CUTS + 1)], 10_000).alias("cuts"),
                   F.count(F.lit(1)).alias("n")).first()
    cuts = sorted(set(row.cuts or [0]))
    parts = max(1, round(row.n / BUCKET / len(cuts)))
    below = F.greatest(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("doc_id"))), F.lit(1))
    low, high = F.get(F.array(*map(F.lit, cuts)), below - 1), F.get(F.array(*map(F.lit, cuts)), below)
    share = (F.col("doc_id").cast("double") - low) / (high.cast("double") - low)
    part = F.least(F.greatest(F.floor(F.coalesce(share, F.lit(0.0)) * parts), F.lit(0)), F.lit(parts - 1))
    return F.when(F.col("doc_id").isNull(), -1).otherwise(below * parts + part)


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text`` and ``next_set`` of the next document by descending doc_id; the first follows the last.

    ``docs`` has doc_id, text and set.  Rows with one doc_id follow each other
    in the order of their texts.  Documents are ordered within buckets; of each
    bucket only the first document is looked up for the one before it.  One task
    puts the buckets' numbers in order; texts never meet there.
    """
    placed = docs.withColumn("bucket", order_buckets(docs.select("doc_id")))
    order = Window.partitionBy("bucket").orderBy(F.col("doc_id").desc_nulls_last(), "text")
    firsts = written(placed.groupBy("bucket").agg(F.max("doc_id").alias("first_id")), "first-documents")
    heads = (placed.join(firsts, "bucket").filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
             .groupBy("bucket").agg(F.min("text").alias("text")))
    every = Window.orderBy(F.desc("bucket"))
    before = F.coalesce(F.lag("bucket").over(every), F.last("bucket").over(every.rowsBetween(0, Window.unboundedFollowing)))
    heads = (heads.join(firsts.select("bucket", before.alias("before")), "bucket")
             .select(F.col("before").alias("bucket"), F.col("text").alias("head_text")))
    heads = with_signatures(heads, "head_text", "head_set")
    return (placed.withColumns({"next_text": F.lead("text").over(order), "next_set": F.lead("set").over(order)})
            .join(heads, "bucket", "left")
            .select("doc_id", "text", "set", F.coalesce("next_text", "head_text").alias("next_text"),
                    F.coalesce("next_set", "head_set").alias("next_set")))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited copy has its second half replaced by the start of the next
    document.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``,
    the likeness from 0 to 1 to the edited copy and to the next document; a
    likeness below 0.0001 may be given as 0.  Null texts count as empty; a single
    document is its own next one; repeated rows give repeated rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    pairs = with_next(with_signatures(texts, "text", "set"))
    edited = with_signatures(
        pairs.withColumn("edited", F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))),
        "edited", "edited_set")
    return edited.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("set")).alias("fingerprint"), as_text(F.col("edited_set")).alias("edited_fingerprint"),
        likeness(F.col("set"), F.col("edited_set")).alias("near_edited"),
        likeness(F.col("set"), F.col("next_set")).alias("near_next"))
