"""Session helpers: a tuned builder and the shared work folder for jobs."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions at run time; wall-clock times carry no zone, so the session
# zone is pinned to keep conversions stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "buslag",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only a local-mode session
    without the setting gets a fresh private folder, which is then recorded in
    the session so every job of the run agrees on it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="buslag-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of each query as soon as the query has ended.

    Otherwise they stay until the driver happens to collect its garbage.  This holds for
    DataFrames that are made within it and for writes; for others the files stay as before.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a derived table once, cut its lineage and give back the disk of its shuffles.

    A reliable checkpoint under ``spark.checkpoint.dir`` survives the loss of an
    executor, unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    with shuffles_deleted(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def release_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps that nothing refers to any more.

    Its cleaner learns of them from garbage collections only, which a driver with free memory
    hardly makes, so a loop's passes would all stay on disk.  Python goes first: its handles on
    Spark's objects lie in reference cycles, and each keeps its whole plan alive.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count is the size check; a larger table is left to a shuffled join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
