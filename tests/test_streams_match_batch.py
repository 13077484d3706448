"""Each stream, run over the stored executions, ends in the same table as its batch job."""

from __future__ import annotations

import os

import pytest

from suite_analytics.plans import jobs
from tests.helpers import assert_same_rows, rows_of_spark

PAIRS = [
    ("stream_outcome_counts", "outcome_counts"),
    ("stream_environment_stats", "environment_stats"),
    ("stream_daily_pass_rate", "upsert_daily_pass_rate"),
    ("stream_uploads", "merge_uploads"),
]


@pytest.mark.parametrize("stream_job,batch_job", PAIRS)
def test_stream_equals_batch(spark, data_dir, stream_job, batch_job):
    folder = os.path.join(data_dir, "sf0.01")
    streamed = getattr(jobs, stream_job)(spark, folder)
    batch = getattr(jobs, batch_job)(spark, folder)
    cols = sorted(batch.columns)
    assert sorted(streamed.columns) == cols
    assert_same_rows(rows_of_spark(streamed.select(*cols)), rows_of_spark(batch.select(*cols)))


def test_stream_overall_matches_summary(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    s = jobs.stream_overall_summary(spark, folder).first()
    o = jobs.overall_summary(spark, folder).first()
    assert s["executions"] == o["executions"] and s["pass_rate_pct"] == pytest.approx(o["pass_rate_pct"])
