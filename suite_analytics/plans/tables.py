"""Versioned Parquet tables for incremental jobs.

An incremental job (a merge of uploads, a per-day or per-test upsert) keeps its
result as one complete Parquet snapshot per applied batch N. Every write goes
to a new folder ``<root>/v=<N>/attempt=<id>``, so nothing is ever overwritten
or deleted. Spark's file commit protocol writes ``_SUCCESS`` last, so an
attempt without it is an interrupted write and is ignored. Applying batch N
again builds the same snapshot from the same inputs, and readers take the first
committed attempt of each batch, which is what makes reruns and restarts
idempotent. Folders are reached through the Hadoop FileSystem of the session,
so the root may be on HDFS or object storage as well as a local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and fs.getFileStatus(jpath).isFile()


def new_attempt() -> str:
    """A fresh attempt id (starts with a letter, so it is read as text)."""
    return "a" + uuid.uuid4().hex


def version_folder(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:09d}"


def attempt_path(root: str, version: int, attempt: str) -> str:
    return f"{version_folder(root, version)}/attempt={attempt}"


def committed_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch number to its first committed attempt, for every batch that finished writing."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return {}
    out: dict[int, str] = {}
    for version_dir in fs.listStatus(jpath):
        name = version_dir.getPath().getName()
        if not (version_dir.isDirectory() and name.startswith("v=")):
            continue
        done = sorted(
            a.getPath().getName()[len("attempt="):]
            for a in fs.listStatus(version_dir.getPath())
            if a.isDirectory()
            and a.getPath().getName().startswith("attempt=")
            and fs.exists(a.getPath().suffix("/_SUCCESS"))
        )
        if done:
            out[int(name[2:])] = done[0]
    return out


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch numbers whose snapshot finished writing, ascending."""
    return sorted(committed_attempts(spark, root))


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: int | None, schema: str) -> DataFrame:
    """The committed snapshot of a batch, or an empty frame of ``schema`` before the first batch."""
    if version is None:
        return spark.createDataFrame([], schema)
    attempt = committed_attempts(spark, root)[version]
    return spark.read.schema(schema).parquet(attempt_path(root, version, attempt))


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return read_version(spark, root, latest_version(spark, root), schema)


def write_version(df: DataFrame, root: str, version: int, attempt: str | None = None) -> str:
    """Write a snapshot of batch ``version`` to a new attempt folder; returns the attempt id."""
    attempt = attempt or new_attempt()
    df.write.mode("errorifexists").parquet(attempt_path(root, version, attempt))
    return attempt


def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of the committed attempt of every batch: the table of an append-only job."""
    attempts = committed_attempts(spark, root)
    if not attempts:
        return spark.createDataFrame([], schema)
    paths = [attempt_path(root, n, a) for n, a in sorted(attempts.items())]
    return spark.read.schema(schema).parquet(*paths)
