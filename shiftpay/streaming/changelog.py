"""Upsert tables kept as changelogs of micro-batches.

A streaming job that updates keyed rows (a person-day, a person, an entry)
writes each micro-batch's changed rows to its own folder,
``<table>/batch=<id>``, replacing that folder.  A micro-batch that is
replayed after a failure therefore rewrites the same folder: no row is lost
or doubled.  Reading the table keeps, per key, the row of the latest batch,
which is an aggregation with a map-side step -- no window over a key.
``compact`` writes the latest rows as a snapshot beside the table; later reads
start from it and scan only the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shiftpay.storage import join_path, path_exists

BATCH = "batch"


def write_batch(rows: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's changed rows to the table, replacing that batch's folder."""
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(join_path(table, f"{BATCH}={batch_id}"))


def _snapshots(table: str) -> str:
    return table.rstrip("/") + "-snapshots"


def _newest_snapshot(spark: SparkSession, table: str) -> int | None:
    """The last batch that the newest complete snapshot covers."""
    folder = _snapshots(table)
    if not path_exists(spark, folder):
        return None
    # One number for each snapshot; a stopped compaction leaves one without the success file.
    ends = [r[0] for r in spark.read.parquet(folder).select("upto").distinct().collect()]
    return max((n for n in ends if path_exists(spark, join_path(folder, f"upto={n}", "_SUCCESS"))), default=None)


def read_changes(spark: SparkSession, table: str) -> DataFrame | None:
    """Every row that was ever written, with its batch."""
    if not path_exists(spark, table):
        return None
    return spark.read.option("basePath", table).parquet(table)


def read_batch(spark: SparkSession, table: str, batch_id: int, schema: StructType) -> DataFrame:
    """The rows that one micro-batch wrote."""
    return spark.read.schema(schema).parquet(join_path(table, f"{BATCH}={batch_id}"))


def _changes_since_snapshot(spark: SparkSession, table: str, columns: list[str]) -> DataFrame | None:
    """The newest snapshot's rows and those of the batches after it, each with its batch."""
    changes = read_changes(spark, table)
    if changes is None:
        return None
    changes = changes.select(BATCH, *columns)
    upto = _newest_snapshot(spark, table)
    if upto is None:
        return changes
    snapshot = spark.read.parquet(join_path(_snapshots(table), f"upto={upto}"))
    return (changes.filter(F.col(BATCH) > upto)
            .unionByName(snapshot.select(F.lit(upto).alias(BATCH), *columns)))


def latest(spark: SparkSession, table: str, keys: list[str], columns: list[str],
           only: DataFrame | None = None, before: int | None = None) -> DataFrame | None:
    """The current row of every key: the one from the latest micro-batch.

    ``only`` restricts the result to rows matching it on its columns (for
    example the persons a micro-batch touched); the restriction is applied
    before the per-key aggregation, so only those keys are aggregated.  ``before``
    gives the rows as they were before that micro-batch.
    """
    changes = _changes_since_snapshot(spark, table, columns)
    if changes is None:
        return None
    if before is not None:
        changes = changes.filter(F.col(BATCH) < before)
    if only is not None:
        changes = changes.join(only, only.columns, how="left_semi")
    values = [c for c in columns if c not in keys]
    if not any(isinstance(changes.schema[c].dataType, StringType) for c in values):
        # Single columns of fixed width are aggregated by hashing; a struct needs a sort.
        return changes.groupBy(*keys).agg(*[F.max_by(c, BATCH).alias(c) for c in values]).select(*columns)
    picked = (changes.groupBy(*keys)
              .agg(F.max(F.struct(F.col(BATCH), *[F.col(c) for c in values])).alias("v")))
    return picked.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(*columns)


def compact(spark: SparkSession, table: str, keys: list[str], columns: list[str]) -> None:
    """Write the table's current rows as a snapshot; ``columns`` are all that later reads may ask for."""
    changes = _changes_since_snapshot(spark, table, columns)
    last = changes.agg(F.max(BATCH)).first()[0] if changes is not None else None
    if last is not None and last != _newest_snapshot(spark, table):
        latest(spark, table, keys, columns).write.mode("overwrite").parquet(
            join_path(_snapshots(table), f"upto={last}"))
