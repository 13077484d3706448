"""Every query with a fixed answer matches its DuckDB SQL, run on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from suite_analytics.operators import (
    alerts, arrivals, bad_days, builds, changes, cofailures, durations, environments, failures, flakiness, forecast, health,
    load, quarantine, retries, traits, trend,
)
from suite_analytics.plans import jobs
from suite_analytics.sources import executions
from tests.helpers import assert_same_rows, rows_of_pandas, rows_of_spark

CASES = {
    "prepare_executions": executions.PREPARE_EXECUTIONS_SQL,
    "overall_summary": health.OVERALL_SUMMARY_SQL,
    "status_distribution": health.STATUS_DISTRIBUTION_SQL,
    "per_test_stats": health.PER_TEST_STATS_SQL,
    "duration_extremes": health.DURATION_EXTREMES_SQL,
    "overall_thresholds": health.OVERALL_THRESHOLDS_SQL,
    "outcome_counts": flakiness.OUTCOME_COUNTS_SQL,
    "flakiness_scores": flakiness.FLAKINESS_SCORES_SQL,
    "top_flaky_tests": flakiness.TOP_FLAKY_TESTS_SQL,
    "flakiness_summary": flakiness.FLAKINESS_SUMMARY_SQL,
    "flakiness_concentration": flakiness.FLAKINESS_CONCENTRATION_SQL,
    "test_scorecard": flakiness.TEST_SCORECARD_SQL,
    "flaky_tests_by_environment": flakiness.FLAKY_TESTS_BY_ENVIRONMENT_SQL,
    "weekly_flakiness": flakiness.WEEKLY_FLAKINESS_SQL,
    "retry_savings": retries.RETRY_SAVINGS_SQL,
    "pass_rate_alerts": alerts.PASS_RATE_ALERTS_SQL,
    "check_forecast": alerts.CHECK_FORECAST_SQL,
    "build_pass_rate": builds.BUILD_PASS_RATE_SQL,
    "late_arrival_profile": arrivals.LATE_ARRIVAL_PROFILE_SQL,
    "duration_trend": durations.DURATION_TREND_SQL,
    "failing_since": failures.FAILING_SINCE_SQL,
    "tests_failing_together": cofailures.TESTS_FAILING_TOGETHER_SQL,
    "explain_bad_days": bad_days.EXPLAIN_BAD_DAYS_SQL,
    "parallel_load_impact": load.PARALLEL_LOAD_IMPACT_SQL,
    "quarantine_flaky_tests": quarantine.QUARANTINE_FLAKY_TESTS_SQL,
    "flaky_test_traits": traits.FLAKY_TEST_TRAITS_SQL,
    "environment_stats": environments.ENVIRONMENT_STATS_SQL,
    "environment_ranking": environments.ENVIRONMENT_RANKING_SQL,
    "environment_summary": environments.ENVIRONMENT_SUMMARY_SQL,
    "daily_environment_pass_rate": environments.DAILY_ENVIRONMENT_PASS_RATE_SQL,
    "approx_distinct_tests": environments.APPROX_DISTINCT_TESTS_SQL,
    "change_correlation": changes.CHANGE_CORRELATION_SQL,
    "bucket_changes": changes.BUCKET_CHANGES_SQL,
    "change_impact": changes.CHANGE_IMPACT_SQL,
    "change_advice": changes.CHANGE_ADVICE_SQL,
    "change_summary": changes.CHANGE_SUMMARY_SQL,
    "daily_pass_rate": trend.DAILY_PASS_RATE_SQL,
    "pass_rate_trend": trend.PASS_RATE_TREND_SQL,
    "trend_line": trend.TREND_LINE_SQL,
    "daily_summary": trend.DAILY_SUMMARY_SQL,
    "daily_thresholds": trend.DAILY_THRESHOLDS_SQL,
    "extreme_days": trend.EXTREME_DAYS_SQL,
    "forecast_pass_rate": forecast.FORECAST_PASS_RATE_SQL,
    "forecast_intervals": forecast.FORECAST_INTERVALS_SQL,
    "forecast_outlook": forecast.FORECAST_OUTLOOK_SQL,
    "forecast_summary": forecast.FORECAST_SUMMARY_SQL,
    "forecast_targets": forecast.FORECAST_TARGETS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW test_executions AS SELECT * FROM read_parquet('{folder}/test_executions.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, duck, name):
    df = getattr(jobs, name)(spark, folder)
    expected = duck.execute(CASES[name]).fetchdf()
    assert list(expected.columns) == df.columns
    assert_same_rows(rows_of_spark(df), rows_of_pandas(expected))
