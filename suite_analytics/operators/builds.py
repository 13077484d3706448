"""CI builds: pass rate and failing tests per build.

A build runs many tests against one code change in one time window, so it is the
unit a developer looks at after pushing: did my build pass, and which tests
broke it. Executions without a ``build_id`` belong to no build and are left out.

The counts are two hash aggregates, both with map-side partial aggregation:
first per (build, test), then per build. Counting distinct and failing tests
this way needs no ``Expand`` of the rows (which several ``count(DISTINCT ...)``
in one aggregate would plan), and a build or a test holding a third of all
executions is still one partial row per input partition before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import failed_count, passed_count, pct
from suite_analytics.sources.executions import EXECUTIONS_SQL


def build_pass_rate(runs: DataFrame) -> DataFrame:
    """One row per build: volume, outcomes, pass rate, tests, failing tests and time span.

    ``tests`` counts the distinct non-null test ids the build ran and
    ``failing_tests`` those among them with at least one ``Failed`` run.
    ``first_run`` and ``last_run`` are the earliest and latest wall-clock
    starts in the build.
    """
    per_test = (
        runs.where(F.col("build_id").isNotNull())
        .groupBy("build_id", "test_case_id")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            passed_count().alias("passed"),
            failed_count().alias("failed"),
            F.min("ts").alias("first_run"),
            F.max("ts").alias("last_run"),
        )
    )
    named = F.col("test_case_id").isNotNull()
    return per_test.groupBy("build_id").agg(
        F.sum("executions").alias("executions"),
        F.sum("passed").alias("passed"),
        F.sum("failed").alias("failed"),
        F.count_if(named).alias("tests"),
        F.count_if(named & (F.col("failed") >= 1)).alias("failing_tests"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    ).select(
        "build_id",
        "executions",
        "passed",
        "failed",
        pct(F.col("passed"), F.col("executions")).alias("pass_rate_pct"),
        "tests",
        "failing_tests",
        "first_run",
        "last_run",
    )


# DuckDB SQL stating what the query returns.
BUILD_PASS_RATE_SQL = f"""WITH {EXECUTIONS_SQL}
SELECT build_id, count(*) AS executions,
       count(*) FILTER (WHERE status = 'Passed') AS passed,
       count(*) FILTER (WHERE status = 'Failed') AS failed,
       100.0 * count(*) FILTER (WHERE status = 'Passed') / count(*) AS pass_rate_pct,
       count(DISTINCT test_case_id) AS tests,
       count(DISTINCT test_case_id) FILTER (WHERE status = 'Failed') AS failing_tests,
       min(ts) AS first_run, max(ts) AS last_run
FROM runs WHERE build_id IS NOT NULL GROUP BY build_id"""
