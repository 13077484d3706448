"""The execution store: reading it, removing redeliveries and preparing the columns.

``test_executions`` holds one row per test execution, but the delivery channel is
at-least-once: a redelivered execution repeats its ``execution_id`` with every
column equal. Every analysis therefore starts from ``executions(...)``, which
keeps one row per id and gives the columns their analysis names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import FEATURES, nan_to_null

# Stored column names, in table order.
STORE_COLUMNS = (
    "execution_id",
    "timestamp",
    "status",
    "duration",
    "cpu_usage",
    "memory_usage",
    "response_time",
    "Test_CASE_ID",
    "environment",
    "lines_added",
    "lines_removed",
    "build_id",
    "ingested_at",
)


def read_test_executions(spark: SparkSession, path: str) -> DataFrame:
    """Lazy Parquet scan of the execution store; columns are pruned by Catalyst."""
    return spark.read.parquet(path)


def dedup_executions(store: DataFrame) -> DataFrame:
    """One row per ``execution_id``; redeliveries are exact copies, so any copy will do.

    This is a single hash shuffle on ``execution_id``. Copies are rare (about 1%)
    and spread over all ids, so the shuffle is balanced; the aggregation keeps
    only columns that later operators read because Catalyst prunes the unused
    ``first`` expressions of the rewritten Deduplicate.
    """
    return store.dropDuplicates(["execution_id"])


# Store columns each analysis column is computed from.
SOURCES = {
    "execution_id": ("execution_id",),
    "ts": ("timestamp",),
    "status": ("status",),
    "duration": ("duration",),
    "cpu_usage": ("cpu_usage",),
    "memory_usage": ("memory_usage",),
    "response_time": ("response_time",),
    "test_case_id": ("Test_CASE_ID",),
    "environment": ("environment",),
    "lines_added": ("lines_added",),
    "lines_removed": ("lines_removed",),
    "run_date": ("timestamp",),
    "lines_changed": ("lines_added", "lines_removed"),
    "build_id": ("build_id",),
    "ingested_at": ("ingested_at",),
}
ANALYSIS_COLUMNS = tuple(SOURCES)


def _analysis_column(name: str):
    wall = F.col("timestamp").cast("timestamp_ntz")
    if name == "ts":
        return wall.alias("ts")
    if name == "run_date":
        return F.to_date(wall).alias("run_date")
    if name == "lines_changed":
        return (F.col("lines_added") + F.col("lines_removed")).alias("lines_changed")
    if name == "test_case_id":
        return F.col("Test_CASE_ID").alias("test_case_id")
    if name in FEATURES:
        return nan_to_null(name).alias(name)
    return F.col(name)


def prepare_executions(
    store: DataFrame, columns: tuple[str, ...] | None = None, unique: bool = False
) -> DataFrame:
    """Analysis columns over one row per execution.

    ``ts`` is the wall-clock start (no zone shift), ``run_date`` its calendar date,
    ``lines_changed`` the sum of lines added and removed (null if either is null,
    negative values kept), and NaN measures become null.

    With ``columns`` (analysis names), only the store columns they need are read
    and redeliveries are removed with ``distinct`` over those columns plus the
    id: copies are identical, so this keeps exactly one row per execution, and
    it plans as a hash aggregate with map-side partial deduplication over a
    narrow row. Without ``columns`` every analysis column is kept and the
    deduplication is by id alone.

    ``unique=True`` declares the store already free of redeliveries (for
    instance the table ``dedup_executions`` writes, or a merged upload table)
    and skips the deduplication shuffle, the largest one at scale.
    """
    if unique:
        names = ANALYSIS_COLUMNS if columns is None else tuple(dict.fromkeys(("execution_id", *columns)))
        return store.select(*[_analysis_column(n) for n in names])
    if columns is None:
        runs = dedup_executions(store)
        names = ANALYSIS_COLUMNS
    else:
        names = tuple(dict.fromkeys(("execution_id", *columns)))
        needed = list(dict.fromkeys(c for n in names for c in SOURCES[n]))
        runs = store.select(*needed).distinct()
    return runs.select(*[_analysis_column(n) for n in names])


def executions(
    spark: SparkSession, path: str, columns: tuple[str, ...] | None = None, unique: bool = False
) -> DataFrame:
    """Read, deduplicate (unless ``unique``) and prepare the execution store at ``path``."""
    return prepare_executions(read_test_executions(spark, path), columns, unique)


# DuckDB SQL for the prepared executions, used by tests to
# check the Spark plans: one row per execution_id, NaN measures as null.
EXECUTIONS_SQL = """
runs AS (
  SELECT execution_id, "timestamp" AS ts, status,
         CASE WHEN isnan(duration) THEN NULL ELSE duration END AS duration,
         CASE WHEN isnan(cpu_usage) THEN NULL ELSE cpu_usage END AS cpu_usage,
         CASE WHEN isnan(memory_usage) THEN NULL ELSE memory_usage END AS memory_usage,
         CASE WHEN isnan(response_time) THEN NULL ELSE response_time END AS response_time,
         Test_CASE_ID AS test_case_id, environment, lines_added, lines_removed, build_id, ingested_at,
         CAST("timestamp" AS DATE) AS run_date,
         lines_added + lines_removed AS lines_changed
  FROM (SELECT DISTINCT ON (execution_id) * FROM test_executions)
)"""

PREPARE_EXECUTIONS_SQL = "WITH " + EXECUTIONS_SQL + """
SELECT execution_id, run_date, lines_changed, duration FROM runs"""

DEDUP_EXECUTIONS_SQL = "SELECT DISTINCT ON (execution_id) * FROM test_executions"
