"""What went wrong on bad days: the tests, environments and builds that failed more than expected.

A test that fails often anyway explains no bad day. Each run is therefore expected to
fail as often as its test does over the whole history, and a test, environment or build
is named only for the failures beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import passed_count
from suite_analytics.session import reliable
from suite_analytics.sources.executions import EXECUTIONS_SQL


def explain_bad_days(runs: DataFrame, share: float = 0.1) -> DataFrame:
    """One row per bad day, factor (test, environment, build) and value with more failures than expected.

    A day is bad if its pass rate lies below the ``share`` quantile of all days. Every status
    but ``Passed`` is a failure. A null id, environment or build is a value like any other;
    runs without a time are left out.
    """
    cells = reliable(
        runs.where("run_date IS NOT NULL").groupBy("run_date", "test_case_id", "environment", "build_id")
        .agg(F.count(F.lit(1)).alias("executions"), (F.count(F.lit(1)) - passed_count()).alias("failures")))
    failing = F.sum("failures") / F.sum("executions")
    days = cells.groupBy("run_date").agg((100.0 - 100.0 * failing).alias("rate"))
    # One row per day of history at most.
    bad = days.crossJoin(F.broadcast(days.agg(F.percentile("rate", F.lit(share)).alias("limit")))) \
        .where("limit - rate > 1e-9").select("run_date")
    usual = cells.groupBy(F.col("test_case_id").alias("test")).agg(failing.alias("usual"))
    on_bad_days = cells.join(F.broadcast(bad), "run_date")
    factors = {"test": "test_case_id", "environment": "environment", "build": "build_id"}
    named = F.explode(F.array(*[F.struct(F.lit(k).alias("factor"), F.col(c).cast("string").alias("value")) for k, c in factors.items()]))
    return on_bad_days.join(usual, F.col("test_case_id").eqNullSafe(F.col("test"))) \
        .select("run_date", named.alias("of"), "executions", "failures", (F.col("executions") * F.col("usual")).alias("expected")) \
        .groupBy("run_date", "of.factor", "of.value") \
        .agg(F.sum("executions").alias("executions"), F.sum("failures").alias("failures"), F.sum("expected").alias("expected_failures")) \
        .withColumn("extra_failures", F.col("failures") - F.col("expected_failures")).where("extra_failures > 1e-6")


# DuckDB SQL stating what the query returns.
EXPLAIN_BAD_DAYS_SQL = f"""WITH {EXECUTIONS_SQL}, r AS (
  SELECT run_date, test_case_id, environment, CAST(build_id AS VARCHAR) AS build,
         CASE WHEN status = 'Passed' THEN 0 ELSE 1 END AS failed FROM runs WHERE run_date IS NOT NULL),
e AS (SELECT *, avg(failed) OVER (PARTITION BY test_case_id) AS expected FROM r),
d AS (SELECT run_date, 100.0 * (1 - avg(failed)) AS rate FROM r GROUP BY run_date),
b AS (SELECT * FROM e WHERE run_date IN (SELECT run_date FROM d WHERE rate < (SELECT quantile_cont(rate, 0.1) FROM d) - 1e-9)),
f AS (
  SELECT run_date, 'test' AS factor, test_case_id AS value, failed, expected FROM b
  UNION ALL SELECT run_date, 'environment', environment, failed, expected FROM b
  UNION ALL SELECT run_date, 'build', build, failed, expected FROM b)
SELECT run_date, factor, value, count(*) AS executions, CAST(sum(failed) AS BIGINT) AS failures,
       sum(expected) AS expected_failures, sum(failed) - sum(expected) AS extra_failures
FROM f GROUP BY 1, 2, 3 HAVING sum(failed) - sum(expected) > 1e-6"""
