"""Overall suite health: volume, pass rate, duration statistics and per-test extremes.

Every function takes the prepared executions (``sources.executions``) and returns a
small DataFrame. Global summaries are one two-phase hash aggregate; per-test
statistics shuffle once on ``test_case_id`` after map-side partial aggregation, so
a test holding a third of all rows costs one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import pass_rate
from suite_analytics.sources.executions import EXECUTIONS_SQL


def overall_summary(runs: DataFrame, min_pass_rate_pct: float = 95.0, period_days: int = 365) -> DataFrame:
    """One row: executions, pass and non-pass rate, duration stats and target check.

    ``duration_ratio`` is floor(max / min), null unless min > 0; ``executions_per_day``
    spreads the volume over ``period_days``.
    """
    agg = runs.agg(
        F.count(F.lit(1)).alias("executions"),
        pass_rate().alias("pass_rate_pct"),
        F.avg("duration").alias("avg_duration"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
    )
    return agg.select(
        "executions",
        "pass_rate_pct",
        (F.lit(100.0) - F.col("pass_rate_pct")).alias("non_pass_rate_pct"),
        "avg_duration",
        "min_duration",
        "max_duration",
        F.when(F.col("min_duration") > 0, F.floor(F.col("max_duration") / F.col("min_duration")))
        .cast("bigint")
        .alias("duration_ratio"),
        (F.col("executions") / F.lit(float(period_days))).alias("executions_per_day"),
        F.coalesce(F.col("pass_rate_pct") >= F.lit(float(min_pass_rate_pct)), F.lit(False)).alias("meets_target"),
    )


def status_distribution(runs: DataFrame) -> DataFrame:
    """Executions per exact, non-null status value, most frequent first."""
    return (
        runs.where(F.col("status").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("executions"))
        .orderBy(F.desc("executions"), "status")
    )


def per_test_stats(runs: DataFrame) -> DataFrame:
    """Mean duration and pass rate per non-null test id."""
    return (
        runs.where(F.col("test_case_id").isNotNull())
        .groupBy("test_case_id")
        .agg(F.avg("duration").alias("avg_duration"), pass_rate().alias("pass_rate_pct"))
    )


def _top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows in ``order`` with their 1-based rank.

    ``limit`` after ``orderBy`` plans as TakeOrderedAndProject: each partition keeps
    only its own k best rows, so the final merge sees k rows per partition.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def duration_extremes(runs: DataFrame, k: int = 5) -> DataFrame:
    """The k fastest and k slowest tests by mean duration; ties to the smaller id.

    Tests without any duration come after all others on both sides. A test can be
    on both sides.
    """
    stats = per_test_stats(runs)
    fastest = _top_k(stats, [F.asc_nulls_last("avg_duration"), F.asc("test_case_id")], k)
    slowest = _top_k(stats, [F.desc_nulls_last("avg_duration"), F.asc("test_case_id")], k)
    cols = ["side", "rank", "test_case_id", "avg_duration", "pass_rate_pct"]
    return fastest.withColumn("side", F.lit("fastest")).select(*cols).unionByName(
        slowest.withColumn("side", F.lit("slowest")).select(*cols)
    )


def overall_thresholds(runs: DataFrame, min_pass_rate_pct: float = 95.0) -> DataFrame:
    """Configured target, slow-run duration (2 x mean) and alert level (rate - 5)."""
    return runs.agg(F.avg("duration").alias("avg_duration"), pass_rate().alias("rate")).select(
        F.lit(float(min_pass_rate_pct)).alias("target_pct"),
        (F.lit(2.0) * F.col("avg_duration")).alias("slow_duration"),
        (F.col("rate") - F.lit(5.0)).alias("alert_below_pct"),
    )


# DuckDB SQL stating what each query returns.
_RUNS = EXECUTIONS_SQL
_RATE = "100.0 * count(*) FILTER (WHERE status = 'Passed') / count(*)"

OVERALL_SUMMARY_SQL = f"""WITH {_RUNS}, a AS (
  SELECT count(*) AS executions, {_RATE} AS rate, avg(duration) AS avg_d,
         min(duration) AS min_d, max(duration) AS max_d FROM runs)
SELECT executions, rate AS pass_rate_pct, 100 - rate AS non_pass_rate_pct,
       avg_d AS avg_duration, min_d AS min_duration, max_d AS max_duration,
       CASE WHEN min_d > 0 THEN CAST(floor(max_d / min_d) AS BIGINT) END AS duration_ratio,
       executions / 365.0 AS executions_per_day, coalesce(rate >= 95, false) AS meets_target
FROM a"""

STATUS_DISTRIBUTION_SQL = f"""WITH {_RUNS}
SELECT status, count(*) AS executions FROM runs WHERE status IS NOT NULL GROUP BY status"""

PER_TEST_STATS_SQL = f"""WITH {_RUNS}
SELECT test_case_id, avg(duration) AS avg_duration, {_RATE} AS pass_rate_pct
FROM runs WHERE test_case_id IS NOT NULL GROUP BY test_case_id"""

DURATION_EXTREMES_SQL = f"""WITH {_RUNS}, s AS (
  SELECT test_case_id, avg(duration) AS avg_duration, {_RATE} AS pass_rate_pct
  FROM runs WHERE test_case_id IS NOT NULL GROUP BY test_case_id),
r AS (
  SELECT 'fastest' AS side, CAST(row_number() OVER (ORDER BY avg_duration ASC NULLS LAST,
         test_case_id) AS INTEGER) AS rank, * FROM s
  UNION ALL
  SELECT 'slowest', CAST(row_number() OVER (ORDER BY avg_duration DESC NULLS LAST,
         test_case_id) AS INTEGER), * FROM s)
SELECT side, rank, test_case_id, avg_duration, pass_rate_pct FROM r WHERE rank <= 5"""

OVERALL_THRESHOLDS_SQL = f"""WITH {_RUNS}
SELECT 95.0 AS target_pct, 2 * avg(duration) AS slow_duration, {_RATE} - 5 AS alert_below_pct FROM runs"""
