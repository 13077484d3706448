"""Broken tests: since when a test has been failing, and what ran that first day.

A flaky test alternates; a broken test fails day after day from some change
on. For every test whose latest run day is a failing day, this finds the
first day of the unbroken sequence of failing run days that ends there, and
describes that first day: how many runs, how many builds and how large their
code changes were, which is where to look for the change that broke it.

A run day of a test is a calendar day on which it ran. The day fails when the
test had at least one ``Failed`` run and no ``Passed`` run on it; other and
null statuses neither break nor make a failing day by themselves. Days on
which the test did not run do not break the sequence.

Three hash aggregates with map-side partial aggregation, per (test, day,
build), per (test, day) and per test, so distinct builds are counted without
an ``Expand``; the only window is per test over at most one row per run day,
so a test holding a third of all runs is a few dozen rows there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import failed_count, passed_count
from suite_analytics.sources.executions import EXECUTIONS_SQL


def failing_since(runs: DataFrame) -> DataFrame:
    """Per test failing on its latest run day: first failing day, length and first-day details.

    Columns: test_case_id, failing_since, last_day, failing_days (run days in
    the sequence), runs_since (runs on those days), first_day_runs,
    first_day_builds (distinct non-null build ids that day) and
    first_day_mean_lines_changed (null when no run that day has a change size).
    """
    per_build = (
        runs.where(F.col("test_case_id").isNotNull() & F.col("run_date").isNotNull())
        .groupBy("test_case_id", "run_date", "build_id")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            passed_count().alias("passed"),
            failed_count().alias("failed"),
            F.sum("lines_changed").alias("lines_sum"),
            F.count("lines_changed").alias("lines_n"),
        )
    )
    per_day = per_build.groupBy("test_case_id", "run_date").agg(
        F.sum("executions").alias("executions"),
        F.sum("passed").alias("passed"),
        F.sum("failed").alias("failed"),
        F.count("build_id").alias("builds"),
        F.try_divide(F.sum("lines_sum").cast("double"), F.sum("lines_n")).alias("mean_lines_changed"),
    )
    failing = (F.col("failed") >= 1) & (F.col("passed") == 0)
    test = Window.partitionBy("test_case_id")
    streak = per_day.withColumn("_last_ok", F.max(F.when(~failing, F.col("run_date"))).over(test)).where(
        F.col("_last_ok").isNull() | (F.col("run_date") > F.col("_last_ok"))
    )
    day = F.col("run_date")
    return streak.groupBy("test_case_id").agg(
        F.min(day).alias("failing_since"),
        F.max(day).alias("last_day"),
        F.count(F.lit(1)).alias("failing_days"),
        F.sum("executions").alias("runs_since"),
        F.min_by("executions", day).alias("first_day_runs"),
        F.min_by("builds", day).alias("first_day_builds"),
        F.min_by("mean_lines_changed", day).alias("first_day_mean_lines_changed"),
    )


# DuckDB SQL stating what the query returns.
FAILING_SINCE_SQL = f"""WITH {EXECUTIONS_SQL}, b AS (
  SELECT test_case_id, run_date, build_id, count(*) AS executions,
         count(*) FILTER (WHERE status = 'Passed') AS passed,
         count(*) FILTER (WHERE status = 'Failed') AS failed,
         sum(lines_changed) AS lines_sum, count(lines_changed) AS lines_n
  FROM runs WHERE test_case_id IS NOT NULL AND run_date IS NOT NULL
  GROUP BY test_case_id, run_date, build_id),
d AS (
  SELECT test_case_id, run_date, sum(executions) AS executions, sum(passed) AS passed,
         sum(failed) AS failed, count(build_id) AS builds,
         CASE WHEN sum(lines_n) > 0 THEN sum(lines_sum) / sum(lines_n) END AS mean_lines_changed
  FROM b GROUP BY test_case_id, run_date),
t AS (
  SELECT test_case_id, max(run_date) FILTER (WHERE NOT (failed >= 1 AND passed = 0)) AS last_ok
  FROM d GROUP BY test_case_id),
s AS (
  SELECT d.* FROM d JOIN t USING (test_case_id)
  WHERE t.last_ok IS NULL OR d.run_date > t.last_ok),
g AS (
  SELECT test_case_id, min(run_date) AS failing_since, max(run_date) AS last_day,
         count(*) AS failing_days, sum(executions) AS runs_since
  FROM s GROUP BY test_case_id)
SELECT g.test_case_id, g.failing_since, g.last_day, g.failing_days, g.runs_since,
       f.executions AS first_day_runs, f.builds AS first_day_builds,
       f.mean_lines_changed AS first_day_mean_lines_changed
FROM g JOIN s f ON f.test_case_id = g.test_case_id AND f.run_date = g.failing_since"""
