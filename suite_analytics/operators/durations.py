"""Duration trend per test: which tests are getting slower.

A test that takes a little longer every day slows the whole suite long before
any single run looks anomalous. Per test, the mean duration of each run day is
fitted against the calendar day by least squares; the slope is seconds per
day, and ``change_sec`` is what the line says the test gained (or lost)
between its first and last day. Each day counts once, however many runs it
had, so a burst of runs on one day does not tilt the line.

Two hash aggregates, both with map-side partial aggregation: per (test, day),
then per test with ``regr_*`` aggregates over at most one row per day. A test
holding a third of all runs is therefore one partial row per input partition
and day before the first shuffle, and a few dozen rows before the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suite_analytics.sources.executions import EXECUTIONS_SQL


def duration_trend(runs: DataFrame) -> DataFrame:
    """Per named test: days with a mean duration, first and last such day, slope and change.

    Days whose runs all lack a duration, and runs without a run time, do not
    count. ``slope_sec_per_day`` is null when the test has fewer than two such
    days (no line to fit).
    """
    daily = (
        runs.where(F.col("test_case_id").isNotNull() & F.col("run_date").isNotNull())
        .groupBy("test_case_id", "run_date")
        .agg(F.avg("duration").alias("mean_duration"))
        .where(F.col("mean_duration").isNotNull())
        .withColumn("day", F.datediff(F.col("run_date"), F.lit("1970-01-01").cast("date")).cast("double"))
    )
    y, x = F.col("mean_duration"), F.col("day")
    fitted = daily.groupBy("test_case_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("run_date").alias("first_day"),
        F.max("run_date").alias("last_day"),
        F.avg(y).alias("mean_daily_duration"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.regr_sxx(y, x).alias("_sxx"),
    )
    slope = F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx"))
    return fitted.select(
        "test_case_id",
        "days",
        "first_day",
        "last_day",
        "mean_daily_duration",
        slope.alias("slope_sec_per_day"),
        (slope * F.datediff(F.col("last_day"), F.col("first_day"))).alias("change_sec"),
    )


# DuckDB SQL stating what the query returns.
DURATION_TREND_SQL = f"""WITH {EXECUTIONS_SQL}, d AS (
  SELECT test_case_id, run_date, avg(duration) AS mean_duration,
         CAST(run_date - DATE '1970-01-01' AS DOUBLE) AS day
  FROM runs WHERE test_case_id IS NOT NULL AND run_date IS NOT NULL
  GROUP BY test_case_id, run_date HAVING avg(duration) IS NOT NULL),
f AS (
  SELECT test_case_id, count(*) AS days, min(run_date) AS first_day, max(run_date) AS last_day,
         avg(mean_duration) AS mean_daily_duration,
         CASE WHEN regr_sxx(mean_duration, day) > 0
              THEN regr_sxy(mean_duration, day) / regr_sxx(mean_duration, day) END AS slope
  FROM d GROUP BY test_case_id)
SELECT test_case_id, days, first_day, last_day, mean_daily_duration, slope AS slope_sec_per_day,
       slope * (last_day - first_day) AS change_sec
FROM f"""
