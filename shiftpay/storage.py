"""Where jobs write.

Jobs that write tables, quarantines or reports put them in a folder the
caller names.  When a caller gives none, the job uses a new folder inside
the shared directory the cluster names in ``spark.checkpoint.dir``; the
same directory holds checkpoints that cut long lineages.  Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a private temporary folder,
    which is then registered as the checkpoint directory; on a cluster the
    setting is required, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="shiftpay-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name`` inside the shared folder."""
    return join_path(shared_dir(spark), "shiftpay-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, writing to the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(join_path(shared_dir(spark), "shiftpay-checkpoints"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut a long lineage by writing ``df`` reliably to the checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder of this run and read it back.

    The plan starts anew at the files, which every executor can read, and
    Spark knows their size when it chooses how to join them.  ``options`` are
    those of the Parquet writer.
    """
    path = run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
