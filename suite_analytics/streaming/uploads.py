"""Ingest uploaded result files continuously.

Two tables grow as files arrive: ``uploads`` has one row per file and
``upload_lines`` its lines, in any order. The stream follows both. What arrives
waits in a table beside the target until its upload is complete and no earlier
upload of the same file still lacks lines; then it is parsed, validated and merged
with ``plans.upserts.merge_uploads``. So a micro-batch reads what arrived and what
waits, never the history. A replayed batch finds its parts committed or writes a
new attempt of them, and a file already merged is never merged again, so restarts
neither lose nor duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from suite_analytics.plans import tables, upserts
from suite_analytics.streaming.executions import parquet_stream

UPLOADS_SCHEMA = "upload_id bigint, file_name string, received_at timestamp, source string, line_count int"
LINES_SCHEMA = "upload_id bigint, line_no int, line string"
# Rows of both tables together, told apart by is_line.
WAITING_SCHEMA = "upload_id bigint, is_line boolean, file_name string, received_at timestamp, source string, line_count int, line_no int, line string"


def ready_uploads(uploads: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """The uploads that are complete and follow no incomplete upload of their file.

    An upload is complete when at least ``line_count`` lines of it are there. The first received
    upload of a file supplies its rows, so a resend waits until the ones before it are complete.
    """
    present = upload_lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_present"))
    turn = F.struct("received_at", "upload_id")
    counted = uploads.join(present, "upload_id", "left").withColumn(
        "_open", F.when(F.coalesce("_present", F.lit(0)) < F.col("line_count"), turn))
    first_open = counted.groupBy("file_name").agg(F.min("_open").alias("_first_open"))
    return counted.join(first_open, "file_name").where(F.col("_first_open").isNull() | (turn < F.col("_first_open"))) \
        .select(*uploads.columns)


def stream_uploads(
    spark: SparkSession,
    uploads_source: str,
    lines_source: str,
    target: str,
    checkpoint: str,
    bytes_per_batch: int = 16 << 30,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; ``plans.upserts.read_merged(spark, target)`` reads the table."""
    arriving = parquet_stream(spark, uploads_source, UPLOADS_SCHEMA, bytes_per_batch).withColumn("is_line", F.lit(False)).unionByName(
        parquet_stream(spark, lines_source, LINES_SCHEMA, bytes_per_batch).withColumn("is_line", F.lit(True)), allowMissingColumns=True)
    waiting = f"{target.rstrip('/')}/waiting"

    def merge(batch: DataFrame, epoch: int) -> None:
        if epoch not in tables.committed_attempts(spark, waiting):
            applied = upserts.applied_uploads(spark, target).select("upload_id")
            left = tables.read_latest(spark, waiting, WAITING_SCHEMA).join(applied, "upload_id", "left_anti")
            tables.write_version(left.unionByName(batch.select(left.columns)), waiting, epoch)
        rows = tables.read_version(spark, waiting, epoch, WAITING_SCHEMA)
        uploads = rows.where("NOT is_line").select("upload_id", "file_name", "received_at", "source", "line_count")
        lines = rows.where("is_line").select("upload_id", "line_no", "line")
        upserts.merge_uploads(spark, lines, ready_uploads(uploads, lines), target, epoch)

    writer = arriving.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
