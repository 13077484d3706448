"""Session settings the library relies on.

Intermediate results that are reused by several actions (the scored executions,
for instance) are written as Parquet tables in the cluster's shared checkpoint
folder and read back, which cuts their lineage like ``DataFrame.checkpoint()``.
That folder is named by the session setting ``spark.checkpoint.dir``; we never
invent a machine-local one, because a lost executor must be able to re-read
what another one wrote.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from ``spark.checkpoint.dir`` (or a folder already given to the
    SparkContext). When neither is set, a local session uses a ``_checkpoints`` folder
    inside its warehouse (``spark.sql.warehouse.dir``). On a cluster that folder may
    be local to one machine, so the setting is required there.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all machines of the cluster share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def reliable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The lineage is cut as with ``checkpoint()``, but the copy is columnar: a
    later pass reads only the columns it uses and pushes its filters into the
    scan. The exact quantile search, for instance, makes several passes over
    one score column of a wide table and narrows it with range filters that
    Parquet row-group statistics can skip.
    """
    path = fresh_folder(df.sparkSession, "table")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def reliable_without_shuffles(df: DataFrame) -> DataFrame:
    """As ``reliable``, and Spark deletes the shuffle files of ``df`` as soon as the table is written.

    Otherwise they stay until the driver's garbage collector finds them unused, so a job
    of several large shuffles may need disk for all of them at once.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP_SETTING, None)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return reliable(df)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP_SETTING)
        else:
            conf.set(SHUFFLE_CLEANUP_SETTING, before)


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created here)."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")
