"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftpay.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the least node it is connected to.

    ``links`` has columns ``a`` and ``b`` of one comparable type; direction,
    repeats and links of a node to itself don't matter.  Returns ``node`` and
    ``component``; nodes without a link to another node have no row.

    Two steps alternate until nothing changes.  The large-star step hangs the
    greater neighbours of each node on its least neighbour, the small-star
    step hangs the smaller ones on it, so paths of any length shrink to stars
    in a number of rounds that grows with the logarithm of the longest path.
    Each round is written to the shared folder, which keeps the plan short and
    lets a lost executor's work be read again.
    """
    a, b = F.col("a"), F.col("b")
    stars = written(links.select("a", "b").filter(a != b)
                    .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "components")
    state = _state(stars)
    while True:
        both = stars.unionByName(stars.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), a).alias("least"))
        large = both.filter(b > a).join(least, "a").select(b.alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").filter(b != F.col("least"))
                 .select(b.alias("a"), F.col("least").alias("b")))
        stars = written(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "components")
        before, state = state, _state(stars)
        if state == before:
            roots = stars.select(b.alias("node"), b.alias("component")).distinct()
            return stars.select(a.alias("node"), b.alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """A count and an order-free digest: equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
