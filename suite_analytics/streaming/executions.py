"""Structured Streaming over the execution store.

Rows arrive in ``ingested_at`` order, some runs 20 days after they happened, and
a redelivered execution repeats its row exactly (same ``ingested_at``). The
streams therefore:

* read new Parquet files of the store with a file source (``maxBytesPerTrigger``
  bounds a micro-batch);
* drop redeliveries by execution id without a watermark, so a copy counts once and
  no late row is lost;
* aggregate by run date, test or environment *without* a watermark on the run
  time, so a run arriving 20 days late still lands in its own day; this state
  has one row per key (days, tests, environments), the size of the result;
* write each micro-batch's updated keys into a versioned table
  (``plans.tables``), snapshot N for epoch N, so a replayed epoch after a
  restart rewrites the same snapshot instead of counting twice.

Progress and aggregation state live under the query's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from suite_analytics.functions.exprs import failed_count, nan_to_null, passed_count, pct
from suite_analytics.plans import tables

STORE_SCHEMA = (
    "execution_id bigint, timestamp timestamp_ntz, status string, duration double, cpu_usage double, "
    "memory_usage double, response_time double, Test_CASE_ID string, environment string, lines_added bigint, "
    "lines_removed bigint, build_id bigint, ingested_at timestamp"
)


def split_source(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A stream source is a folder; a single file becomes its folder plus a name filter."""
    if tables.is_file(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return folder, name
    return source, None


def parquet_stream(spark: SparkSession, source: str, schema: str, bytes_per_batch: int = 16 << 30) -> DataFrame:
    """Streaming read of the Parquet files under ``source`` (a table's folder, or one file of a folder)."""
    folder, name = split_source(spark, source)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def execution_stream(spark: SparkSession, source: str, bytes_per_batch: int = 16 << 30) -> DataFrame:
    """Streaming read of the Parquet files of the execution store under ``source``."""
    return parquet_stream(spark, source, STORE_SCHEMA, bytes_per_batch)


def unique_executions(stream: DataFrame) -> DataFrame:
    """Drop redelivered rows, however late they or their originals arrive.

    There is no watermark, so no row is ever too late. The state is the set of all execution ids,
    spread over the shuffle partitions; on a large store keep it on disk with the RocksDB state store.
    """
    return stream.dropDuplicates(["execution_id"])


def keyed_upsert(spark: SparkSession, root: str, keys: list[str], schema: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: replace the batch's keys in the versioned table at ``root``."""

    def write(batch: DataFrame, epoch: int) -> None:
        done = tables.latest_version(spark, root)
        if done is not None and done >= epoch:
            return
        current = tables.read_version(spark, root, done, schema)
        names = [c.split()[0] for c in schema.split(", ")]
        updated = batch.select(*names)
        merged = current.join(updated.select(*keys), keys, "left_anti").unionByName(updated)
        tables.write_version(merged, root, epoch)

    return write


def _run(
    spark: SparkSession,
    aggregated: DataFrame,
    root: str,
    checkpoint: str,
    keys: list[str],
    schema: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(keyed_upsert(spark, root, keys, schema))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


DAILY_SCHEMA = "run_date date, executions bigint, passed bigint"
OUTCOME_SCHEMA = "test_case_id string, executions bigint, passed bigint, failed bigint"
ENVIRONMENT_SCHEMA = "environment string, executions bigint, passed bigint, with_test bigint, duration_sum double, duration_n bigint"
OVERALL_SCHEMA = "scope int, executions bigint, passed bigint, failed bigint"


def daily_counts(unique: DataFrame) -> DataFrame:
    return (
        unique.withColumn("run_date", F.to_date("timestamp"))
        .where(F.col("run_date").isNotNull())
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("executions"), passed_count().alias("passed"))
    )


def outcome_counts(unique: DataFrame) -> DataFrame:
    return (
        unique.where(F.col("Test_CASE_ID").isNotNull())
        .groupBy(F.col("Test_CASE_ID").alias("test_case_id"))
        .agg(F.count(F.lit(1)).alias("executions"), passed_count().alias("passed"), failed_count().alias("failed"))
    )


def environment_counts(unique: DataFrame) -> DataFrame:
    d = nan_to_null("duration")
    return (
        unique.where(F.col("environment").isNotNull())
        .groupBy("environment")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            passed_count().alias("passed"),
            F.count("Test_CASE_ID").alias("with_test"),
            F.coalesce(F.sum(d), F.lit(0.0)).alias("duration_sum"),
            F.count(d).alias("duration_n"),
        )
    )


def overall_counts(unique: DataFrame) -> DataFrame:
    return unique.groupBy(F.lit(0).alias("scope")).agg(
        F.count(F.lit(1)).alias("executions"), passed_count().alias("passed"), failed_count().alias("failed")
    )


def stream_daily_pass_rate(spark: SparkSession, source: str, root: str, checkpoint: str, **kw) -> StreamingQuery:
    return _run(spark, daily_counts(unique_executions(execution_stream(spark, source))), root, checkpoint,
                ["run_date"], DAILY_SCHEMA, **kw)


def stream_outcome_counts(spark: SparkSession, source: str, root: str, checkpoint: str, **kw) -> StreamingQuery:
    return _run(spark, outcome_counts(unique_executions(execution_stream(spark, source))), root, checkpoint,
                ["test_case_id"], OUTCOME_SCHEMA, **kw)


def stream_environment_stats(spark: SparkSession, source: str, root: str, checkpoint: str, **kw) -> StreamingQuery:
    return _run(spark, environment_counts(unique_executions(execution_stream(spark, source))), root, checkpoint,
                ["environment"], ENVIRONMENT_SCHEMA, **kw)


def stream_overall_summary(spark: SparkSession, source: str, root: str, checkpoint: str, **kw) -> StreamingQuery:
    return _run(spark, overall_counts(unique_executions(execution_stream(spark, source))), root, checkpoint,
                ["scope"], OVERALL_SCHEMA, **kw)


# Readers of the maintained tables, in their published shape.


def daily_pass_rate_table(spark: SparkSession, root: str) -> DataFrame:
    t = tables.read_latest(spark, root, DAILY_SCHEMA)
    return t.select("run_date", "executions", "passed", pct(F.col("passed"), F.col("executions")).alias("pass_rate_pct"))


def outcome_counts_table(spark: SparkSession, root: str) -> DataFrame:
    t = tables.read_latest(spark, root, OUTCOME_SCHEMA)
    return t.select(
        "test_case_id", "executions", "passed", "failed", ((F.col("passed") >= 1) & (F.col("failed") >= 1)).alias("is_flaky")
    )


def environment_stats_table(spark: SparkSession, root: str) -> DataFrame:
    t = tables.read_latest(spark, root, ENVIRONMENT_SCHEMA)
    return t.select(
        "environment",
        pct(F.col("passed"), F.col("executions")).alias("pass_rate_pct"),
        F.try_divide(F.col("duration_sum"), F.col("duration_n").cast("double")).alias("avg_duration"),
        F.col("with_test").alias("executions"),
    )


def overall_summary_table(spark: SparkSession, root: str) -> DataFrame:
    t = tables.read_latest(spark, root, OVERALL_SCHEMA)
    return t.select("executions", "passed", "failed", pct(F.col("passed"), F.col("executions")).alias("pass_rate_pct"))
