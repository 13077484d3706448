"""Physical plans: analyses stay in the JVM, deduplicate with hash aggregates and prune the scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from suite_analytics.plans import jobs

JVM_ONLY = [
    "overall_summary",
    "status_distribution",
    "duration_extremes",
    "outcome_counts",
    "top_flaky_tests",
    "test_scorecard",
    "environment_ranking",
    "daily_environment_pass_rate",
    "change_advice",
    "trend_line",
    "forecast_intervals",
    "upload_validation",
    "read_executions",
    "flaky_tests_by_environment",
    "build_pass_rate",
    "late_arrival_profile",
    "duration_trend",
    "failing_since",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_and_no_sort_dedup(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "SortAggregate" not in plan, name


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(jobs.top_flaky_tests(spark, os.path.join(data_dir, "sf0.001")))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "cpu_usage" not in schema and "ingested_at" not in schema and "Test_CASE_ID" in schema


@pytest.mark.parametrize("name", ["build_pass_rate", "failing_since"])
def test_distinct_counts_need_no_expand(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "Expand" not in plan, name


def test_build_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(jobs.build_pass_rate(spark, os.path.join(data_dir, "sf0.001")))
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "IsNotNull(build_id)" in pushed
    assert "cpu_usage" not in schema and "environment" not in schema and "build_id" in schema
