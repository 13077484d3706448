"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(``test_executions.parquet``, ``upload_lines.parquet``, ``uploads.parquet``,
``report_settings.parquet``) and returns a lazy DataFrame with default
parameters. They are thin: the work lives in ``operators``, ``sources``,
``plans`` and ``streaming``; a job only picks the input and the output columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from suite_analytics.functions.exprs import FEATURES
from suite_analytics.operators import (
    alerts, anomalies, arrivals, bad_days, builds, changes, cofailures, durations, environments, failures, flakiness, forecast,
    health, load, priorities, quarantine, resources, retries, runners, traits, trend,
)
from suite_analytics.sources.executions import dedup_executions as _dedup
from suite_analytics.sources import uploads
from suite_analytics.sources.executions import executions, read_test_executions
from suite_analytics.plans import nightly, report, upserts
from suite_analytics.streaming import anomalies as stream_anomalies
from suite_analytics.streaming import executions as stream_exec
from suite_analytics.streaming import uploads as stream_up
from suite_analytics.sources import settings
from suite_analytics.session import fresh_folder


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


# Analysis columns each family of jobs reads; the store is deduplicated over these only.
HEALTH = ("status", "duration", "test_case_id")
ENVIRONMENT = ("status", "duration", "test_case_id", "environment", "run_date")
CHANGE = ("status", "test_case_id", "lines_added", "lines_removed", "lines_changed")
DAILY = ("status", "run_date")
BUILD = ("status", "test_case_id", "build_id", "ts")
REPORT = tuple(dict.fromkeys(ENVIRONMENT + CHANGE + FEATURES))


def runs(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Prepared executions (one row per execution_id) of the folder's store."""
    return executions(spark, table_path(tables_dir, "test_executions"), columns)


def daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.daily_pass_rate(runs(spark, tables_dir, DAILY))


# Ingest and store maintenance


def prepare_executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs(spark, tables_dir, ("run_date", "lines_changed", "duration"))


def dedup_executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store without redeliveries, written as a table under the shared folder and read back."""
    target = fresh_folder(spark, "executions-deduplicated")
    _dedup(read_test_executions(spark, table_path(tables_dir, "test_executions"))).write.parquet(target)
    return spark.read.parquet(target)


# Overall health


def overall_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.overall_summary(runs(spark, tables_dir, ("status", "duration")))


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.status_distribution(runs(spark, tables_dir, ("status",)))


def per_test_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.per_test_stats(runs(spark, tables_dir, HEALTH))


def duration_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.duration_extremes(runs(spark, tables_dir, HEALTH))


def overall_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.overall_thresholds(runs(spark, tables_dir, ("status", "duration")))


# Planning and root causes


def tests_failing_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cofailures.tests_failing_together(runs(spark, tables_dir, ("status", "test_case_id", "build_id")))


def predict_resource_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resources.predict_resource_use(runs(
        spark, tables_dir, (*resources.METRICS, "test_case_id", "environment", "lines_changed", "run_date")))


def plan_parallel_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runners.plan_parallel_runs(runs(spark, tables_dir, ("test_case_id", "duration")))


def explain_bad_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bad_days.explain_bad_days(runs(spark, tables_dir, ("status", "test_case_id", "environment", "build_id", "run_date")))


def prioritize_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return priorities.prioritize_tests(runs(spark, tables_dir, ("status", "test_case_id", "build_id", "run_date")))


def parallel_load_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.parallel_load_impact(runs(spark, tables_dir, ("ts", "environment", "status", "duration")))


# Flakiness


def quarantine_flaky_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine.quarantine_flaky_tests(runs(spark, tables_dir, ("status", "test_case_id", "run_date")))


def flaky_test_traits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traits.flaky_test_traits(runs(spark, tables_dir, ("status", "test_case_id", "environment", *traits.MEASURED)))


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flakiness.outcome_counts(runs(spark, tables_dir, HEALTH))


def flakiness_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flakiness.flakiness_scores(runs(spark, tables_dir, HEALTH))


def top_flaky_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flakiness.top_flaky_tests(runs(spark, tables_dir, HEALTH))


def flakiness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flakiness.flakiness_summary(runs(spark, tables_dir, HEALTH))


def flakiness_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flakiness.flakiness_concentration(runs(spark, tables_dir, HEALTH))


def test_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flakiness.test_scorecard(runs(spark, tables_dir, HEALTH))


def flaky_tests_by_environment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flakiness.flaky_tests_by_environment(runs(spark, tables_dir, ("status", "test_case_id", "environment")))


def weekly_flakiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flakiness.weekly_flakiness(runs(spark, tables_dir, ("status", "test_case_id", "run_date")))


def retry_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retries.retry_savings(runs(spark, tables_dir, ("status", "ts", *retries.GROUP)))


# Alerts


def pass_rate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.pass_rate_alerts(runs(spark, tables_dir, ("status", "run_date", "environment")))


def check_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.check_forecast(daily(spark, tables_dir))


# Builds


def build_pass_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return builds.build_pass_rate(runs(spark, tables_dir, BUILD))


# Broken tests


def failing_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ("status", "test_case_id", "run_date", "build_id", "lines_added", "lines_removed", "lines_changed")
    return failures.failing_since(runs(spark, tables_dir, columns))


# Durations


def duration_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.duration_trend(runs(spark, tables_dir, ("duration", "test_case_id", "run_date")))


# Arrivals


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.late_arrival_profile(runs(spark, tables_dir, ("ts", "run_date", "environment", "ingested_at")))


# Environments


def environment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return environments.environment_stats(runs(spark, tables_dir, ENVIRONMENT))


def environment_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return environments.environment_ranking(runs(spark, tables_dir, ENVIRONMENT))


def environment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return environments.environment_summary(runs(spark, tables_dir, ENVIRONMENT))


def daily_environment_pass_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return environments.daily_environment_pass_rate(runs(spark, tables_dir, ENVIRONMENT))


def approx_distinct_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies of an execution do not change a distinct count, so they may stay.
    store = executions(spark, table_path(tables_dir, "test_executions"), ("test_case_id", "environment"), unique=True)
    return environments.approx_distinct_tests(store)


# Code changes


def change_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.change_correlation(runs(spark, tables_dir, CHANGE))


def bucket_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.bucket_changes(runs(spark, tables_dir, CHANGE)).select(
        "execution_id", "lines_changed", "bucket_index", "bucket"
    )


def change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.change_impact(runs(spark, tables_dir, CHANGE))


def change_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.change_advice(runs(spark, tables_dir, CHANGE))


def change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.change_summary(runs(spark, tables_dir, CHANGE))


# Trend


def daily_pass_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily(spark, tables_dir)


def pass_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.pass_rate_trend(daily(spark, tables_dir))


def trend_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.trend_line(daily(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.daily_summary(daily(spark, tables_dir))


def daily_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.daily_thresholds(daily(spark, tables_dir))


def extreme_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.extreme_days(daily(spark, tables_dir))


# Forecast


def forecast_pass_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_pass_rate(daily(spark, tables_dir))


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_intervals(daily(spark, tables_dir))


def forecast_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_outlook(daily(spark, tables_dir))


def forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_summary(daily(spark, tables_dir))


def forecast_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_targets(daily(spark, tables_dir))


# Anomalies


def standardize_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.standardize_metrics(runs(spark, tables_dir, FEATURES)).select("execution_id", *anomalies.Z_COLS)


def anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.score_anomalies(runs(spark, tables_dir, FEATURES)).select("execution_id", "anomaly_score")


def flagged(spark: SparkSession, tables_dir: str, columns: tuple[str, ...], exact: bool = True) -> DataFrame:
    """Scored and flagged executions with the measures and the named columns."""
    measures = runs(spark, tables_dir, FEATURES)
    return anomalies.detect_anomalies(runs(spark, tables_dir, (*FEATURES, *columns)), exact=exact, measures=measures)


def flag_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flagged(spark, tables_dir, ()).select("execution_id", "duration", "cpu_usage", "anomaly_score", "is_anomaly")


def anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.anomaly_summary(flagged(spark, tables_dir, ("status",)))


def top_anomalous_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.top_anomalous_tests(flagged(spark, tables_dir, ("test_case_id",)))


def anomaly_environment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.anomaly_environment(flagged(spark, tables_dir, ("environment",)))


def anomaly_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.anomaly_thresholds(flagged(spark, tables_dir, ()))


def approx_anomaly_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flagged(spark, tables_dir, (), exact=False).select("execution_id", "anomaly_score", "is_anomaly")


def approx_cpu_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.anomaly_thresholds(flagged(spark, tables_dir, ()), exact=False)


# Uploads


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "upload_lines"))


def _uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "uploads"))


def read_executions(spark: SparkSession, tables_dir: str, rejected: str | None = None) -> DataFrame:
    """The typed lines of all readable uploads; ``rejected`` names the table of uploads that lack columns, with every missing one."""
    lines = _lines(spark, tables_dir)
    uploads.uploads_lacking_columns(lines).write.parquet(rejected or fresh_folder(spark, "uploads-lacking-columns"))
    return uploads.read_executions(lines)


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.parse_timestamps(_lines(spark, tables_dir))


def upload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.upload_validation(_lines(spark, tables_dir), _uploads(spark, tables_dir))


def quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines, written as a table under the shared folder and read back."""
    target = fresh_folder(spark, "quarantine")
    uploads.quarantine_lines(_lines(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target)


def ingest_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executions of accepted uploads, written as a table under the shared folder and read back."""
    target = fresh_folder(spark, "ingested")
    uploads.accepted_executions(_lines(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target)


def merge_uploads(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The uploads not yet applied, merged in arrival order into the keyed table ``target`` (a fresh one without it)."""
    target = target or fresh_folder(spark, "merged-uploads")
    return upserts.merge_uploads_in_order(spark, _lines(spark, tables_dir), _uploads(spark, tables_dir), target)


def nightly_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Take in the uploads that the tables under ``root`` (fresh ones without it) do not hold yet; the report of every day."""
    return nightly.nightly_report(spark, _lines(spark, tables_dir), _uploads(spark, tables_dir), root or fresh_folder(spark, "nightly"))


# Store maintenance and incremental tables


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_test_executions(spark, table_path(tables_dir, "test_executions"))


def upsert_daily_pass_rate(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Add the executions not yet counted to the tables under ``root`` (fresh ones without it)."""
    root = root or fresh_folder(spark, "daily-pass-rate")
    counts = upserts.replay_store(spark, _store(spark, tables_dir), root, upserts.upsert_daily_counts)
    return upserts.daily_table(counts)


def upsert_outcome_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Add the executions not yet counted to the tables under ``root`` (fresh ones without it)."""
    root = root or fresh_folder(spark, "outcome-counts")
    counts = upserts.replay_store(spark, _store(spark, tables_dir), root, upserts.upsert_outcome_counts)
    return upserts.outcome_table(counts)


# Settings and the report


def resolve_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settings.resolve_settings(spark.read.parquet(table_path(tables_dir, "report_settings")))


def _report_inputs(spark: SparkSession, tables_dir: str, profile: str = "default") -> report.ReportInputs:
    params = settings.load_params(spark.read.parquet(table_path(tables_dir, "report_settings")), profile)
    return report.prepare_inputs(runs(spark, tables_dir, REPORT), params, runs(spark, tables_dir, FEATURES))


def report_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.report_insights(_report_inputs(spark, tables_dir))


def report_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.report_recommendations(_report_inputs(spark, tables_dir))


def report_job(spark: SparkSession, tables_dir: str, profile: str = "default") -> DataFrame:
    return report.report_job(_report_inputs(spark, tables_dir, profile))


def report_by_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles = settings.valid_profiles(spark.read.parquet(table_path(tables_dir, "report_settings")))
    return report.report_by_profile(runs(spark, tables_dir, REPORT), profiles, runs(spark, tables_dir, FEATURES))


def write_report(spark: SparkSession, tables_dir: str, profile: str = "default") -> DataFrame:
    folder = fresh_folder(spark, "report")
    return report.write_report(spark, _report_inputs(spark, tables_dir, profile), folder)


# Streams (run to completion over what has arrived, then read the maintained table)


def _stream_to_table(spark: SparkSession, tables_dir: str, start, read):
    root = fresh_folder(spark, "stream-table")
    query = start(spark, table_path(tables_dir, "test_executions"), root, fresh_folder(spark, "stream-checkpoint"))
    query.awaitTermination()
    return read(spark, root)


def stream_daily_pass_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_to_table(spark, tables_dir, stream_exec.stream_daily_pass_rate, stream_exec.daily_pass_rate_table)


def stream_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_to_table(spark, tables_dir, stream_exec.stream_outcome_counts, stream_exec.outcome_counts_table)


def stream_environment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_to_table(
        spark, tables_dir, stream_exec.stream_environment_stats, stream_exec.environment_stats_table
    )


def stream_overall_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_to_table(spark, tables_dir, stream_exec.stream_overall_summary, stream_exec.overall_summary_table)


def stream_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the model on the stored history, then flag the store as it streams through."""
    model = anomalies.fit_anomaly_model(runs(spark, tables_dir, FEATURES))
    target = fresh_folder(spark, "anomaly-flags")
    query = stream_anomalies.stream_anomaly_flags(
        spark, model, table_path(tables_dir, "test_executions"), target, fresh_folder(spark, "stream-checkpoint")
    )
    query.awaitTermination()
    return spark.read.parquet(target)


def stream_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = fresh_folder(spark, "stream-uploads")
    query = stream_up.stream_uploads(
        spark,
        table_path(tables_dir, "uploads"),
        table_path(tables_dir, "upload_lines"),
        target,
        fresh_folder(spark, "stream-checkpoint"),
    )
    query.awaitTermination()
    return upserts.read_merged(spark, target)
