"""Where tests run: pass rate, duration and volume per environment and per day.

Environment names are compared as written (``QA``, ``qa`` and ``prod `` are three
environments). The per-environment table is tiny, so ranking and the unweighted
mean over environments are windows over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import above_mean, pass_rate, passed_count, pct
from suite_analytics.sources.executions import EXECUTIONS_SQL


def environment_stats(runs: DataFrame) -> DataFrame:
    """Per non-null environment: pass rate over all its runs, mean duration, runs with a test id."""
    return (
        runs.where(F.col("environment").isNotNull())
        .groupBy("environment")
        .agg(
            pass_rate().alias("pass_rate_pct"),
            F.avg("duration").alias("avg_duration"),
            F.count("test_case_id").alias("executions"),
        )
    )


def environment_ranking(runs: DataFrame) -> DataFrame:
    """Environments by descending pass rate (ties to the smaller name), labelled against the mean.

    ``level`` is ``high`` when the rate is strictly above the unweighted mean of
    environment rates, else ``low``.
    """
    stats = environment_stats(runs)
    everything = Window.partitionBy()
    order = Window.orderBy(F.desc_nulls_last("pass_rate_pct"), F.asc("environment"))
    return stats.select(
        "environment",
        "pass_rate_pct",
        "avg_duration",
        "executions",
        F.row_number().over(order).cast("int").alias("rank"),
        F.when(above_mean(F.col("pass_rate_pct"), F.avg("pass_rate_pct").over(everything)), "high")
        .otherwise("low")
        .alias("level"),
    )


def environment_summary(runs: DataFrame) -> DataFrame:
    """Best and worst environment, their gap, the mean environment rate and how many beat it."""
    stats = environment_stats(runs)
    mean = stats.agg(F.avg("pass_rate_pct").alias("mean_pct"))
    best_key = F.struct(-F.col("pass_rate_pct"), F.col("environment"))
    worst_key = F.struct(F.col("pass_rate_pct"), F.col("environment"))
    return (
        stats.crossJoin(F.broadcast(mean))
        .agg(
            F.min_by("environment", best_key).alias("best_environment"),
            F.max("pass_rate_pct").alias("best_pct"),
            F.min_by("environment", worst_key).alias("worst_environment"),
            F.min("pass_rate_pct").alias("worst_pct"),
            F.first("mean_pct").alias("mean_pct"),
            F.count_if(above_mean(F.col("pass_rate_pct"), F.col("mean_pct"))).alias("above_mean"),
            F.count(F.lit(1)).alias("environments"),
        )
        .select(
            "best_environment",
            "best_pct",
            "worst_environment",
            "worst_pct",
            (F.col("best_pct") - F.col("worst_pct")).alias("spread"),
            "mean_pct",
            "above_mean",
            "environments",
        )
    )


def daily_environment_pass_rate(runs: DataFrame) -> DataFrame:
    """Executions and pass rate per (run date, environment), to compare environments over time."""
    return (
        runs.where(F.col("run_date").isNotNull() & F.col("environment").isNotNull())
        .groupBy("run_date", "environment")
        .agg(F.count(F.lit(1)).alias("executions"), passed_count().alias("passed"))
        .select("run_date", "environment", "executions", pct(F.col("passed"), F.col("executions")).alias("pass_rate_pct"))
    )


def approx_distinct_tests(runs: DataFrame, rsd: float = 0.005, exact_below: int = 2000) -> DataFrame:
    """Estimated distinct test ids per environment with HyperLogLog++, exact for small counts.

    ``approx_count_distinct`` keeps a fixed-size sketch per group and merges
    sketches across partitions, so its cost does not grow with the number of
    distinct ids; with ``rsd`` = 0.5% the estimate is within 2% with high
    probability. Environments whose estimate is below ``exact_below`` (well
    above 1,000 plus the sketch error) are counted exactly instead, over their
    rows only: distinct (environment, test) pairs of those environments, a
    bounded set.
    """
    keyed = runs.where(F.col("environment").isNotNull())
    estimate = keyed.groupBy("environment").agg(F.approx_count_distinct("test_case_id", rsd).alias("estimate"))
    small = estimate.where(F.col("estimate") < exact_below).select("environment")
    exact = (
        keyed.join(small, "environment", "left_semi")
        .where(F.col("test_case_id").isNotNull())
        .select("environment", "test_case_id")
        .distinct()
        .groupBy("environment")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return estimate.join(exact, "environment", "left").select(
        "environment",
        F.when(F.col("estimate") < exact_below, F.coalesce(F.col("exact"), F.lit(0)))
        .otherwise(F.col("estimate"))
        .cast("bigint")
        .alias("tests"),
    )


# DuckDB SQL stating what each query returns.
_ENV = f"""WITH {EXECUTIONS_SQL}, e AS (
  SELECT environment, 100.0 * count(*) FILTER (WHERE status = 'Passed') / count(*) AS pass_rate_pct,
         avg(duration) AS avg_duration, count(test_case_id) AS executions
  FROM runs WHERE environment IS NOT NULL GROUP BY environment)"""

ENVIRONMENT_STATS_SQL = _ENV + "\nSELECT * FROM e"

ENVIRONMENT_RANKING_SQL = _ENV + """
SELECT environment, pass_rate_pct, avg_duration, executions,
       CAST(row_number() OVER (ORDER BY pass_rate_pct DESC, environment) AS INTEGER) AS rank,
       CASE WHEN pass_rate_pct - avg(pass_rate_pct) OVER () > 1e-9 THEN 'high' ELSE 'low' END AS level
FROM e"""

ENVIRONMENT_SUMMARY_SQL = _ENV + """, m AS (SELECT avg(pass_rate_pct) AS mean_pct FROM e)
SELECT (SELECT environment FROM e ORDER BY pass_rate_pct DESC, environment LIMIT 1) AS best_environment,
       max(pass_rate_pct) AS best_pct,
       (SELECT environment FROM e ORDER BY pass_rate_pct ASC, environment LIMIT 1) AS worst_environment,
       min(pass_rate_pct) AS worst_pct, max(pass_rate_pct) - min(pass_rate_pct) AS spread,
       any_value(mean_pct) AS mean_pct, count(*) FILTER (WHERE pass_rate_pct - mean_pct > 1e-9) AS above_mean,
       count(*) AS environments
FROM e, m"""

DAILY_ENVIRONMENT_PASS_RATE_SQL = f"""WITH {EXECUTIONS_SQL}
SELECT run_date, environment, count(*) AS executions,
       100.0 * count(*) FILTER (WHERE status = 'Passed') / count(*) AS pass_rate_pct
FROM runs WHERE run_date IS NOT NULL AND environment IS NOT NULL GROUP BY run_date, environment"""

APPROX_DISTINCT_TESTS_SQL = f"""WITH {EXECUTIONS_SQL}
SELECT environment, count(DISTINCT test_case_id) AS tests
FROM runs WHERE environment IS NOT NULL GROUP BY environment"""
