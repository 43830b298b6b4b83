"""Session helpers: a local session for development and the shared work folder.

Jobs that cut lineage or persist tables write below the folder named by the
session's ``spark.checkpoint.dir``, which on a cluster must be shared storage.
Only a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "bracketeer",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        b = b.config(CHECKPOINT_KEY, checkpoint_dir)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint directory).  A local session with neither gets a new temporary
    folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bracketeer-"))
    return sc.getCheckpointDir()


def run_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run's output of ``name``.

    Batch jobs write every run to a fresh folder, so a rerun never deletes
    what an earlier run wrote.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return work_path(spark, name, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, computed once: written to a new shared folder and read from there.

    A table of columns takes less room than the rows of a checkpoint, and its
    readers take only the columns that they need.
    """
    path = run_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder, e.g. ``work_path(spark, 'games')``."""
    return os.path.join(checkpoint_root(spark), "tables", *parts)
