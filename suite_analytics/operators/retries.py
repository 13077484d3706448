"""What automatic retries would save.

A failure that passes when the same test runs again on the same build and in the
same environment was no real regression. Whether a failure is cleared follows from
the latest pass of its group alone, so the runs join one aggregated row per group
and never each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import failed_count, is_failed, is_passed, passed_count, pct
from suite_analytics.sources.executions import EXECUTIONS_SQL

GROUP = ("test_case_id", "build_id", "environment")


def retry_savings(runs: DataFrame) -> DataFrame:
    """Per test with a failure: its failures, those cleared by a later pass, and the pass rate with and without them.

    Runs without a test, build, environment or start time are left out.
    """
    runs = runs.dropna(subset=[*GROUP, "ts"])
    last_pass = runs.where(is_passed()).groupBy(*GROUP).agg(F.max("ts").alias("last_pass"))
    per_test = runs.join(last_pass, list(GROUP), "left").groupBy("test_case_id").agg(
        F.count(F.lit(1)).alias("executions"),
        failed_count().alias("failures"),
        F.count_if(is_failed() & (F.col("ts") < F.col("last_pass"))).alias("cleared"),
        passed_count().alias("_passed"),
    )
    return per_test.where("failures > 0").select(
        "test_case_id",
        "executions",
        "failures",
        "cleared",
        pct(F.col("cleared"), F.col("failures")).alias("cleared_pct"),
        pct(F.col("_passed"), F.col("executions")).alias("pass_rate_pct"),
        pct(F.col("_passed") + F.col("cleared"), F.col("executions")).alias("retried_pass_rate_pct"),
    )


RETRY_SAVINGS_SQL = "WITH " + EXECUTIONS_SQL + """,
known AS (SELECT * FROM runs WHERE test_case_id IS NOT NULL AND build_id IS NOT NULL AND environment IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT a.test_case_id, a.status, a.status = 'Failed' AND EXISTS (
    SELECT 1 FROM known b WHERE b.test_case_id = a.test_case_id AND b.build_id = a.build_id
    AND b.environment = a.environment AND b.status = 'Passed' AND b.ts > a.ts) AS cleared
  FROM known a)
SELECT test_case_id, count(*) AS executions, count(*) FILTER (status = 'Failed') AS failures,
       count(*) FILTER (cleared) AS cleared,
       100.0 * count(*) FILTER (cleared) / count(*) FILTER (status = 'Failed') AS cleared_pct,
       100.0 * count(*) FILTER (status = 'Passed') / count(*) AS pass_rate_pct,
       100.0 * (count(*) FILTER (status = 'Passed') + count(*) FILTER (cleared)) / count(*) AS retried_pass_rate_pct
FROM marked GROUP BY test_case_id HAVING count(*) FILTER (status = 'Failed') > 0"""
