"""Person ids whose names are equal or differ by a typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftpay.operators.quality import identity_edges
from shiftpay.storage import written

MOST_EDITS = 2
# Names up to this length meet in what is left of them after two deletions; longer ones in one of three parts.
SHORT = 40
PARTS = MOST_EDITS + 1


def _shortened(name: str) -> Column:
    """The name, and all that one or two deletions leave of it."""
    def without(i: Column, j: Column) -> Column:
        # The second letter deleted is the one after j; there is none where j is the last.
        return F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, j - i),
                        F.substring(name, j + 2, F.length(name)))

    places = F.sequence(F.lit(1), F.length(name))
    fewer = F.flatten(F.transform(places, lambda i: F.transform(F.sequence(i, F.length(name)), lambda j: without(i, j))))
    return F.array_distinct(F.concat(F.array(F.col(name)), fewer))


def _part(name: str, length: Column, number: int, shift: int) -> Column:
    """Part ``number`` of a name of ``length``, read ``shift`` letters further on, with number and length."""
    size = F.floor(length / PARTS).cast("int")
    start = size * number + 1 + shift
    return F.when(start > 0, F.concat_ws(" ", F.lit(number), length, F.substring(name, start, size)))


def near_names(names: DataFrame) -> DataFrame:
    """Pairs of different names at most two edits apart: ``a`` before ``b``, and their ``distance``.

    ``names`` has one column, ``name``, of distinct non-empty texts.  An edit inserts,
    deletes or replaces one character.  Two names so close share what is left after
    deleting at most two characters of each.  That gives about half the squared length of
    keys a name, so longer names are cut into three equal parts instead: two edits leave
    one part whole, at most two places from where it was.  Names that share a key are
    compared exactly, so the keys decide only which pairs are looked at.
    """
    length = F.length("name")
    short = names.filter(length <= SHORT).select("name", F.explode(_shortened("name")).alias("key"))
    long = names.filter(length > SHORT - MOST_EDITS)
    parts = long.select("name", F.explode(F.array(*[_part("name", length, n, 0) for n in range(PARTS)])).alias("key"))
    # The shorter name of a pair, or either of two equally long ones, is the one that was cut.
    looked_up = F.array_distinct(F.array_compact(F.array(*[
        _part("name", length - less, n, shift) for less in range(MOST_EDITS + 1) for n in range(PARTS)
        for shift in range(-MOST_EDITS, MOST_EDITS + 1)])))
    probes = long.select("name", F.explode(looked_up).alias("key"))

    def meeting(left: DataFrame, right: DataFrame) -> DataFrame:
        keyed = [side.select(F.xxhash64("key").alias("key"), F.col("name").alias(as_name))
                 for side, as_name in ((left, "x"), (right, "y"))]
        return keyed[0].join(keyed[1], "key").filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))

    return (meeting(short, short).unionByName(meeting(parts, probes)).distinct()
            .withColumn("distance", F.levenshtein("a", "b", MOST_EDITS)).filter("distance >= 0"))


def similar_ids(entries: DataFrame) -> DataFrame:
    """Pairs of person ids with names at most two edits apart, and the closest names.

    Case, accents, Unicode form and spacing of names don't matter; ids are compared as
    trimmed text.  ``person_id_a`` sorts first and carries ``name_a``.  Of several pairs
    of names equally close, the one that sorts first is given.
    """
    edges, _ = identity_edges(entries)
    edges = written(edges.filter("name_key <> ''"), "person-names")
    names = edges.select(F.col("name_key").alias("name")).distinct()
    near = written(near_names(names), "near-names")
    both_ways = (near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance"))
                 .unionByName(names.select(F.col("name").alias("a"), F.col("name").alias("b"), F.lit(0).alias("distance"))))
    first = edges.select(F.col("person_id").alias("person_id_a"), F.col("name_key").alias("a"))
    second = edges.select(F.col("person_id").alias("person_id_b"), F.col("name_key").alias("b"))
    return (both_ways.join(first, "a").join(second, "b").filter("person_id_a < person_id_b")
            .groupBy("person_id_a", "person_id_b").agg(F.min(F.struct("distance", "a", "b")).alias("closest"))
            .select("person_id_a", "person_id_b", F.col("closest.a").alias("name_a"), F.col("closest.b").alias("name_b"),
                    "closest.distance"))
