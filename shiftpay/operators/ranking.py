"""Top-k per group without sending a whole group to one task.

A window over a whole group sorts every row of that group in one task, so a
group holding a large share of the data would stall the job.  Instead each
group is first cut into ``buckets`` sub-groups by a hash of ``tie_key``;
each sub-group keeps its own top k (in parallel), and only those k x buckets
candidates per group meet in the final ranking.  The result is exact: every
member of the global top k is in the top k of its own sub-group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          rank_name: str = "rank", tie_key: list[str] | None = None, buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``order`` (which must break all ties).

    ``tie_key`` columns spread a group over ``buckets`` sub-groups; by
    default every non-group column is used.
    """
    spread = tie_key or [c for c in df.columns if c not in group]
    bucket = F.pmod(F.xxhash64(*spread), F.lit(buckets))
    candidates = (df.withColumn("_bucket", bucket)
                  .withColumn("_local", F.row_number().over(
                      Window.partitionBy(*group, "_bucket").orderBy(*order)))
                  .filter(F.col("_local") <= k)
                  .drop("_local", "_bucket"))
    ranked = candidates.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.filter(F.col(rank_name) <= k)
