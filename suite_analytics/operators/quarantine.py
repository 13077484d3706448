"""The quarantine list: when highly flaky tests were set aside, and when they came back.

A week can only call for quarantine if the test failed in it and for release if it did
not, so the state after any week is given by the last week that called for either. The
stays follow from windows over one row per test and week; no row-by-row state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import failed_count, passed_count
from suite_analytics.sources.executions import EXECUTIONS_SQL


def quarantine_flaky_tests(runs: DataFrame, max_flakiness: float = 0.4) -> DataFrame:
    """One row per stay of a test in quarantine: entered, left (null if it never ended), executions and failures.

    A test enters on the Monday after a week in which the rarer of passed and failed exceeds
    ``max_flakiness`` of its runs. It leaves on the Monday after the first later week in which
    it passed and never failed. ``executions`` and ``failures`` count its runs in between.
    Runs without a test id or a time are left out.
    """
    weeks = runs.where("test_case_id IS NOT NULL AND run_date IS NOT NULL") \
        .groupBy("test_case_id", F.trunc("run_date", "week").alias("week")) \
        .agg(F.count(F.lit(1)).alias("executions"), passed_count().alias("passed"), failed_count().alias("failed"))
    by_week = Window.partitionBy("test_case_id").orderBy("week")
    whole = Window.partitionBy("test_case_id")
    so_far = by_week.rowsBetween(Window.unboundedPreceding, 0)
    # True sets the test aside, false lets it back in, null changes nothing.
    call = F.when(F.least("passed", "failed") / F.col("executions") > max_flakiness, True) \
        .when((F.col("passed") >= 1) & (F.col("failed") == 0), False)
    changes = weeks.select(
        "test_case_id", "week", call.alias("aside"),
        *[F.sum(c).over(so_far).alias(c) for c in ("executions", "failed")],
        *[F.sum(c).over(whole).alias(f"all_{c}") for c in ("executions", "failed")],
    ).where("aside IS NOT NULL").withColumn("before", F.coalesce(F.lag("aside").over(by_week), F.lit(False))).where("aside != before")

    def during(count: str):
        return F.coalesce(F.lead(count).over(by_week), F.col(f"all_{count}")) - F.col(count)

    return changes.select(
        "test_case_id", F.date_add("week", 7).alias("entered"), F.date_add(F.lead("week").over(by_week), 7).alias("left"),
        during("executions").alias("executions"), during("failed").alias("failures"), "aside",
    ).where("aside").drop("aside")


# DuckDB SQL stating what the query returns: weeks are walked one after the other.
QUARANTINE_FLAKY_TESTS_SQL = f"""WITH RECURSIVE {EXECUTIONS_SQL}, w AS (
  SELECT test_case_id AS t, CAST(date_trunc('week', run_date) AS DATE) AS week, count(*) AS n,
         count(*) FILTER (WHERE status = 'Passed') AS p, count(*) FILTER (WHERE status = 'Failed') AS f
  FROM runs WHERE test_case_id IS NOT NULL AND run_date IS NOT NULL GROUP BY 1, 2),
o AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY week) AS i FROM w),
s AS (
  SELECT t, i, week, least(p, f) / n > 0.4 AS inside, CASE WHEN least(p, f) / n > 0.4 THEN week + 7 END AS entered
  FROM o WHERE i = 1
  UNION ALL
  SELECT o.t, o.i, o.week, CASE WHEN s.inside THEN NOT (p >= 1 AND f = 0) ELSE least(p, f) / n > 0.4 END,
         CASE WHEN s.inside THEN s.entered WHEN least(p, f) / n > 0.4 THEN o.week + 7 END
  FROM s JOIN o ON o.t = s.t AND o.i = s.i + 1),
stays AS (SELECT t, entered, min(week + 7) FILTER (WHERE NOT inside) AS ended FROM s WHERE entered IS NOT NULL GROUP BY t, entered)
SELECT stays.t AS test_case_id, CAST(entered AS DATE) AS entered, CAST(ended AS DATE) AS "left",
       CAST(coalesce(sum(n), 0) AS BIGINT) AS executions, CAST(coalesce(sum(f), 0) AS BIGINT) AS failures
FROM stays LEFT JOIN w ON w.t = stays.t AND week >= entered AND (ended IS NULL OR week < ended) GROUP BY 1, 2, 3"""
