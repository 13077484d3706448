"""Incremental maintenance of result tables as new rows arrive.

Three jobs keep a table current batch by batch instead of recomputing it:

* ``merge_uploads``: accepted result files into one executions table keyed by
  (file_name, line_no); the first accepted upload of a file supplies its rows.
  This table is append-only, one part per batch.
* ``upsert_daily_pass_rate``: per-day executions and passes, late rows updating
  their own day.
* ``upsert_outcome_counts``: per-test passed and failed counts.

For the two count tables, each batch N produces snapshot N of the table (see ``plans.tables``). The upserts
also record the execution ids they counted, partitioned by batch, attempt and
ingestion date, so an id is counted once across batches; ids written by an
unfinished attempt are ignored because only the attempt of a committed snapshot
counts. A
redelivered row repeats its ``ingested_at``, so each batch compares its ids only
with the ingestion days it covers, and the check does not grow with history. Re-running batch N, or
resuming after a stop, rebuilds exactly the same snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import failed_count, passed_count, pct
from suite_analytics.plans import tables
from suite_analytics.session import fresh_folder
from suite_analytics.sources import uploads as up

MERGED_SCHEMA = (
    "file_name string, upload_id bigint, line_no int, ts timestamp_ntz, status string, duration double, "
    "cpu_usage double, memory_usage double, response_time double, test_case_id string, environment string, "
    "lines_added bigint, lines_removed bigint, run_date date, lines_changed bigint"
)
DAILY_SCHEMA = "run_date date, executions bigint, passed bigint"
OUTCOME_SCHEMA = "test_case_id string, executions bigint, passed bigint, failed bigint"


# Uploads


def merge_uploads(
    spark: SparkSession, upload_lines: DataFrame, uploads: DataFrame, target: str, batch: int
) -> DataFrame:
    """Apply one batch of uploads to the merged executions table and return the whole table.

    The table is append-only: batch N adds one part holding the rows of files
    not yet in the table, each from its first accepted upload in the batch (by
    received_at, then upload_id). The verdict on every upload is recorded beside
    the table, so an upload is applied once, whatever batch it comes in, and a file
    whose first accepted upload had no data lines stays empty. The rows already in
    the table are never read or rewritten. Parts are written as attempts; a rerun of
    a committed batch returns the table unchanged.
    """
    committed = tables.committed_attempts(spark, target)
    if batch in committed:
        return read_merged(spark, target)
    applied = applied_uploads(spark, target, committed)
    fresh = uploads.join(applied, "upload_id", "left_anti")
    typed, verdict = up.parsed_uploads(upload_lines.join(fresh, "upload_id", "left_semi"), up.EXECUTION_COLUMNS[2:])
    attempt = tables.new_attempt()
    record = f"{_record_root(target)}/batch={batch}/attempt={attempt}"
    fresh.join(verdict.withColumn("reason", up.rejection_reason()), "upload_id", "left").select(
        "upload_id", "file_name", "received_at", F.coalesce("accepted", F.lit(False)).alias("accepted"),
        F.when(F.col("accepted").isNull(), "no lines").otherwise(F.col("reason")).alias("reason"),
    ).write.mode("errorifexists").parquet(record)
    first = (
        spark.read.parquet(record)
        .where("accepted")
        .groupBy("file_name")
        .agg(F.min_by("upload_id", F.struct("received_at", "upload_id")).alias("upload_id"))
        .join(applied.where("accepted").select("file_name").distinct(), "file_name", "left_anti")
    )
    incoming = up.executions_of(typed).join(first, "upload_id")
    tables.write_version(incoming.select(*[c.split()[0] for c in MERGED_SCHEMA.split(", ")]), target, batch, attempt)
    return read_merged(spark, target)


def _record_root(target: str) -> str:
    return f"{target.rstrip('/')}/uploads"


def applied_uploads(spark: SparkSession, target: str, committed: dict[int, str] | None = None) -> DataFrame:
    """Every upload of a committed batch: upload_id, file_name, received_at, accepted and, if not, the reason."""
    schema = "upload_id bigint, file_name string, received_at timestamp, accepted boolean, reason string"
    committed = tables.committed_attempts(spark, target) if committed is None else committed
    if not committed:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{_record_root(target)}/batch={n}/attempt={a}" for n, a in committed.items()])


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The merged executions table: every committed part."""
    return tables.read_parts(spark, target, MERGED_SCHEMA)


def merge_uploads_in_order(
    spark: SparkSession, upload_lines: DataFrame, uploads: DataFrame, target: str, batch_days: int = 7
) -> DataFrame:
    """Apply the uploads not yet applied in received_at order, in windows of ``batch_days`` days.

    The lines are dealt out to the windows first, so that each window reads its own ones only.
    Only the window boundaries (one row per window) reach the driver.
    """
    committed = tables.committed_attempts(spark, target)
    waiting = uploads.join(applied_uploads(spark, target, committed), "upload_id", "left_anti")
    result = read_merged(spark, target)
    windows = _windows(waiting, "received_at", batch_days)
    lines = _lines_by_window(upload_lines, waiting, [start for start, _ in windows])
    for window, (start, end) in enumerate(windows, start=1):
        part = uploads.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))
        result = merge_uploads(spark, lines.where(F.col("window") == window), part, target, max(committed, default=0) + window)
    return result


def _lines_by_window(upload_lines: DataFrame, waiting: DataFrame, starts: list[dt.datetime]) -> DataFrame:
    """The lines of ``waiting`` uploads with the number of their window, from 1 on, in a table with a folder per window."""
    if len(starts) < 2:
        return upload_lines.withColumn("window", F.lit(1))
    begun = F.filter(F.array(*map(F.lit, starts)), lambda start: start <= F.col("received_at"))
    # An upload listed in several windows is applied in the first one.
    window = waiting.where("received_at IS NOT NULL").groupBy("upload_id").agg(F.min(F.size(begun)).alias("window"))
    lines = upload_lines.select("upload_id", "line_no", "line").join(window, "upload_id")
    path = fresh_folder(lines.sparkSession, "lines-by-window")
    lines.write.partitionBy("window").parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path)


def _windows(df: DataFrame, col: str, days: int) -> list[tuple]:
    """[start, end) arrival windows covering ``col``, as (timestamp, timestamp) pairs."""
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return []
    step = dt.timedelta(days=days)
    start = bounds["lo"]
    out = []
    while start <= bounds["hi"]:
        out.append((start, start + step))
        start += step
    return out


# Aggregate upserts


def _apply_counts(
    spark: SparkSession,
    batch_rows: DataFrame,
    root: str,
    batch: int,
    schema: str,
    key: str,
    measures: Callable[[], list],
) -> DataFrame:
    """Add one batch of executions to a keyed count table (see module doc)."""
    target, ids_root = f"{root.rstrip('/')}/table", f"{root.rstrip('/')}/ids"
    committed = tables.committed_attempts(spark, target)
    if committed and max(committed) >= batch:
        return tables.read_version(spark, target, batch, schema)
    previous = max(committed) if committed else None
    current = tables.read_version(spark, target, previous, schema)
    ingest_date = F.to_date("ingested_at")
    batch_ids = batch_rows.select("execution_id", ingest_date.alias("ingest_date")).distinct()
    if committed:
        # A copy repeats ingested_at, so only ids of the days this batch covers can
        # match; partition pruning reads just those folders of committed batches.
        days = batch_rows.agg(F.min(ingest_date).alias("lo"), F.max(ingest_date).alias("hi")).first()
        seen = _counted_ids(spark, ids_root, committed).where(
            F.col("ingest_date").between(F.lit(days["lo"]), F.lit(days["hi"]))
        )
        new_ids = batch_ids.join(seen, ["execution_id", "ingest_date"], "left_anti")
    else:
        new_ids = batch_ids
    attempt = tables.new_attempt()
    ids_path = f"{ids_root}/batch={batch}/attempt={attempt}"
    new_ids.write.mode("errorifexists").partitionBy("ingest_date").parquet(ids_path)
    counted = spark.read.schema("execution_id bigint, ingest_date date").parquet(ids_path).select("execution_id")
    # Copies are identical rows, so distinct over the few projected columns keeps
    # one row per execution and plans as a hash aggregate.
    fresh = batch_rows.drop("ingested_at").distinct().join(counted, "execution_id", "left_semi")
    delta = fresh.where(F.col(key).isNotNull()).groupBy(key).agg(*measures())
    names = [c.split()[0] for c in schema.split(", ")][1:]
    merged = (
        current.alias("o")
        .join(delta.alias("d"), key, "full_outer")
        .select(
            key,
            *[
                (F.coalesce(F.col(f"o.{n}"), F.lit(0)) + F.coalesce(F.col(f"d.{n}"), F.lit(0))).cast("bigint").alias(n)
                for n in names
            ],
        )
    )
    tables.write_version(merged, target, batch, attempt)
    return tables.read_version(spark, target, batch, schema)


def _counted_ids(spark: SparkSession, ids_root: str, committed: dict[int, str]) -> DataFrame:
    """execution_id and ingest_date of every execution counted by a committed batch."""
    done = [f"{n}:{a}" for n, a in committed.items()]
    return (
        spark.read.schema("execution_id bigint, batch int, attempt string, ingest_date date")
        .parquet(ids_root)
        .where(F.concat_ws(":", F.col("batch").cast("string"), F.col("attempt")).isin(done))
        .select("execution_id", "ingest_date")
    )


def upsert_daily_counts(spark: SparkSession, batch_rows: DataFrame, root: str, batch: int) -> DataFrame:
    """Merge one batch of store rows (timestamp, status, execution_id) into the per-day table."""
    rows = batch_rows.select(
        "execution_id", F.to_date(F.col("timestamp").cast("timestamp_ntz")).alias("run_date"), "status", "ingested_at"
    )
    return _apply_counts(
        spark,
        rows,
        root,
        batch,
        DAILY_SCHEMA,
        "run_date",
        lambda: [F.count(F.lit(1)).alias("executions"), passed_count().alias("passed")],
    )


def upsert_outcome_counts(spark: SparkSession, batch_rows: DataFrame, root: str, batch: int) -> DataFrame:
    """Merge one batch of store rows into the per-test outcome table; other tests keep their values."""
    rows = batch_rows.select("execution_id", F.col("Test_CASE_ID").alias("test_case_id"), "status", "ingested_at")
    return _apply_counts(
        spark,
        rows,
        root,
        batch,
        OUTCOME_SCHEMA,
        "test_case_id",
        lambda: [
            F.count(F.lit(1)).alias("executions"),
            passed_count().alias("passed"),
            failed_count().alias("failed"),
        ],
    )


def replay_store(
    spark: SparkSession,
    store: DataFrame,
    root: str,
    apply: Callable[[SparkSession, DataFrame, str, int], DataFrame],
    batch_days: int = 7,
) -> DataFrame:
    """Feed the executions not yet counted to ``apply`` in ingested_at windows of ``batch_days`` days, in order.

    What is new is decided by execution id, so rows that arrive late in a window already
    applied are counted by the next call.
    """
    committed = tables.committed_attempts(spark, f"{root.rstrip('/')}/table")
    last = max(committed, default=0)
    waiting = store.select("execution_id", "ingested_at", F.to_date("ingested_at").alias("ingest_date"))
    if committed:
        waiting = waiting.join(_counted_ids(spark, f"{root.rstrip('/')}/ids", committed), ["execution_id", "ingest_date"], "left_anti")
    windows = _windows(waiting, "ingested_at", batch_days)
    if not windows:
        return apply(spark, store.limit(0), root, max(last, 1))
    for number, (start, end) in enumerate(windows, start=last + 1):
        part = store.where((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(end)))
        result = apply(spark, part, root, number)
    return result


def daily_table(counts: DataFrame) -> DataFrame:
    """run_date, executions, passed, pass_rate_pct from the per-day count table."""
    return counts.select(
        "run_date", "executions", "passed", pct(F.col("passed"), F.col("executions")).alias("pass_rate_pct")
    )


def outcome_table(counts: DataFrame) -> DataFrame:
    """test_case_id, executions, passed, failed, is_flaky from the per-test count table."""
    return counts.select(
        "test_case_id", "executions", "passed", "failed", ((F.col("passed") >= 1) & (F.col("failed") >= 1)).alias("is_flaky")
    )

