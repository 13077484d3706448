"""Upserts and streams count every execution once across batches, reruns and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from suite_analytics.operators import flakiness, trend
from suite_analytics.plans import upserts
from suite_analytics.sources.executions import prepare_executions
from suite_analytics.streaming import executions as streams
from tests.helpers import STORE_DDL

BASE = dt.datetime(2024, 3, 1, 9)


def store_rows():
    """Made-up executions: late runs, and a copy of id 3 delivered again."""
    rows = []
    for i in range(30):
        ts = BASE + dt.timedelta(days=i % 5)
        arrived = BASE + dt.timedelta(days=(i % 5) + (20 if i % 7 == 0 else 0), minutes=i)
        rows.append((i, ts, "Passed" if i % 3 else "Failed", 1.0 * i, 10.0, 100.0, 50.0, f"t{i % 4}", "dev", 1, 1, 1, arrived))
    rows.append(rows[3])
    return rows


def test_upserts_match_batch_and_rerun_cleanly(spark, scratch):
    store = spark.createDataFrame(store_rows(), STORE_DDL)
    root = f"{scratch}/daily"
    counts = upserts.replay_store(spark, store, root, upserts.upsert_daily_counts, batch_days=3)
    again = upserts.replay_store(spark, store, root, upserts.upsert_daily_counts, batch_days=3)
    expected = trend.daily_counts(prepare_executions(store)).collect()
    assert sorted(counts.collect()) == sorted(expected) == sorted(again.collect())
    outcome_root = f"{scratch}/outcomes"
    out = upserts.replay_store(spark, store, outcome_root, upserts.upsert_outcome_counts, batch_days=3)
    want = flakiness.outcome_counts(prepare_executions(store)).drop("is_flaky")
    assert sorted(out.collect()) == sorted(want.collect())


def test_interrupted_batch_is_redone_once(spark, scratch):
    store = spark.createDataFrame(store_rows(), STORE_DDL)
    root = f"{scratch}/daily"
    first = store.where(F.col("execution_id") < 15)
    upserts.upsert_daily_counts(spark, first, root, 1)
    # A stop after the ids of batch 2 were written but before its snapshot committed.
    upserts.upsert_daily_counts(spark, store, root, 2)
    stray = spark.createDataFrame([(99, BASE.date())], "execution_id bigint, ingest_date date")
    stray.write.partitionBy("ingest_date").parquet(f"{root}/ids/batch=3/attempt=astray")
    final = upserts.upsert_daily_counts(spark, store, root, 3)
    assert sum(r["executions"] for r in final.collect()) == 30


def test_stream_restart_counts_once(spark, scratch):
    rows = sorted(store_rows(), key=lambda r: r[-1])  # files arrive in ingested_at order
    source = f"{scratch}/source"
    spark.createDataFrame(rows[:20], STORE_DDL).coalesce(1).write.parquet(f"{source}/part=1")
    root, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    streams.stream_daily_pass_rate(spark, source, root, checkpoint).awaitTermination()
    spark.createDataFrame(rows[20:], STORE_DDL).coalesce(1).write.parquet(f"{source}/part=2")
    streams.stream_daily_pass_rate(spark, source, root, checkpoint).awaitTermination()
    streams.stream_daily_pass_rate(spark, source, root, checkpoint).awaitTermination()
    got = streams.daily_pass_rate_table(spark, root)
    assert got.agg(F.sum("executions")).first()[0] == 30
    want = trend.daily_counts(prepare_executions(spark.createDataFrame(rows, STORE_DDL)))
    assert sorted(got.select("run_date", "executions", "passed").collect()) == sorted(want.collect())


def test_rows_added_to_an_applied_window_are_counted(spark, scratch):
    rows = store_rows()
    root = f"{scratch}/daily"
    some = spark.createDataFrame([r for r in rows if r[0] % 4], STORE_DDL)
    upserts.replay_store(spark, some, root, upserts.upsert_daily_counts, batch_days=3)
    store = spark.createDataFrame(rows, STORE_DDL)
    counts = upserts.replay_store(spark, store, root, upserts.upsert_daily_counts, batch_days=3)
    assert sorted(counts.collect()) == sorted(trend.daily_counts(prepare_executions(store)).collect())


def test_windows_of_uploads_without_lines(spark, scratch):
    uploads = spark.createDataFrame([(1, "a", BASE), (2, "b", BASE + dt.timedelta(days=9))], "upload_id long, file_name string, received_at timestamp")
    merged = upserts.merge_uploads_in_order(spark, spark.createDataFrame([], "upload_id long, line_no int, line string"), uploads, f"{scratch}/merged")
    assert merged.count() == 0
    assert {r.reason for r in upserts.applied_uploads(spark, f"{scratch}/merged").collect()} == {"no lines"}
