"""Streams and parsing on input that a small tidy table does not show."""

from __future__ import annotations

import datetime

from suite_analytics.operators.environments import environment_ranking, environment_summary
from suite_analytics.streaming.executions import execution_stream, unique_executions
from tests.helpers import STORE_DDL


def test_stream_reads_every_file_of_a_folder_and_keeps_late_rows(spark, scratch):
    late, now = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 3, 1)
    row = lambda i, at: (i, at, "Passed", 1.0, 1.0, 1.0, 1.0, "t", "qa", 1, 1, 1, at)
    folder = f"{scratch}/test_executions.parquet"
    for rows in ([row(1, now), row(2, now)], [row(3, late), row(1, now)]):
        spark.createDataFrame(rows, STORE_DDL).coalesce(1).write.mode("append").parquet(folder)
    stream = unique_executions(execution_stream(spark, folder, 1))
    query = stream.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(f"{scratch}/out").select("execution_id").collect()) == [1, 2, 3]


def test_equal_rates_are_not_above_their_mean(spark):
    runs = spark.createDataFrame(
        [(env, "Passed" if i == 0 else "Failed", 1.0, "t") for env in "abc" for i in range(9)], "environment string, status string, duration double, test_case_id string")
    assert {r.level for r in environment_ranking(runs).collect()} == {"low"}
    assert environment_summary(runs).first().above_mean == 0
