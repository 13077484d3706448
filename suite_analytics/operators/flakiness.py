"""Flaky tests: outcome balance per test case.

A test is flaky when it has at least one ``Passed`` and one ``Failed`` run. Its
flakiness is min(passed, failed) / executions, in (0, 0.5]; run order,
environment and code version are deliberately ignored. Outcomes are counted
with ``count_if`` inside one aggregate (never a collected list of statuses), so
per-test work is a map-side partial aggregate plus one shuffle of partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import failed_count, passed_count, pct
from suite_analytics.functions.quantiles import order_statistics
from suite_analytics.session import reliable
from suite_analytics.sources.executions import EXECUTIONS_SQL


def outcome_counts(runs: DataFrame) -> DataFrame:
    """Per non-null test id: executions, passed, failed and the flaky flag."""
    return outcome_counts_by(runs)


def outcome_counts_by(runs: DataFrame, *keys: str) -> DataFrame:
    """``outcome_counts`` per test id and further columns, none of them null."""
    return (
        runs.dropna(subset=["test_case_id", *keys])
        .groupBy(*keys, "test_case_id")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            passed_count().alias("passed"),
            failed_count().alias("failed"),
        )
        .withColumn("is_flaky", (F.col("passed") >= 1) & (F.col("failed") >= 1))
    )


def _with_flakiness(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "flakiness": F.when(
                F.col("is_flaky"), F.least("passed", "failed").cast("double") / F.col("executions")
            ),
            "pass_rate_pct": pct(F.col("passed"), F.col("executions")),
        }
    )


def flakiness_scores(runs: DataFrame) -> DataFrame:
    """Flaky tests only, with flakiness, pass rate and volume."""
    return (
        _with_flakiness(outcome_counts(runs))
        .where("is_flaky")
        .select("test_case_id", "flakiness", "pass_rate_pct", "executions")
    )


def severity(flakiness: str = "flakiness", high_flakiness: float = 0.4):
    """``high`` strictly above the quarantine threshold, else ``moderate``; null if not flaky."""
    c = F.col(flakiness)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c > F.lit(high_flakiness), "high").otherwise("moderate")


def top_flaky_tests(runs: DataFrame, k: int = 5, high_flakiness: float = 0.4) -> DataFrame:
    """The k flakiest tests (ties to the smaller id) with their severity."""
    order = [F.desc("flakiness"), F.asc("test_case_id")]
    top = flakiness_scores(runs).orderBy(*order).limit(k)
    return top.select(
        "test_case_id",
        "flakiness",
        "pass_rate_pct",
        "executions",
        severity("flakiness", high_flakiness).alias("severity"),
    )


def flakiness_summary(runs: DataFrame) -> DataFrame:
    """How widespread flakiness is; the flakiest test wins ties by the smaller id.

    ``min_by`` skips rows whose ordering is null, so non-flaky tests (null
    flakiness) can never be picked as the flakiest.
    """
    scored = _with_flakiness(outcome_counts(runs))
    flaky_order = F.when(F.col("is_flaky"), F.struct(-F.col("flakiness"), F.col("test_case_id")))
    return scored.agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if("is_flaky").alias("flaky_tests"),
        F.min_by(F.col("test_case_id"), flaky_order).alias("flakiest_test"),
        F.max("flakiness").alias("max_flakiness"),
        F.avg("flakiness").alias("mean_flakiness"),
    ).select(
        "tests",
        "flaky_tests",
        pct(F.col("flaky_tests"), F.col("tests")).alias("flaky_pct"),
        "flakiest_test",
        "max_flakiness",
        "mean_flakiness",
    )


def flakiness_concentration(runs: DataFrame) -> DataFrame:
    """Share of total flakiness held by the top floor(m / 10) of m flaky tests.

    The boundary value t (the k-th largest flakiness, k = floor(m / 10)) is an
    exact order statistic found without sorting all tests in one task
    (``functions.quantiles``); the top sum is then the sum above t plus t for
    each of the remaining places, so ties at the boundary do not change it. The
    per-test scores are checkpointed once because the search reads them a few
    times.
    """
    spark = runs.sparkSession
    scores = reliable(flakiness_scores(runs).select("flakiness"))
    m = scores.count()
    k = m // 10
    if m == 0:
        return spark.createDataFrame([(0, None)], "top_tests bigint, share_pct double")
    if k == 0:
        return spark.createDataFrame([(0, 0.0)], "top_tests bigint, share_pct double")
    t = order_statistics(scores, "flakiness", [m - k], m)[0]
    f = F.col("flakiness")
    return scores.agg(
        F.sum(f).alias("total"),
        F.sum(F.when(f > F.lit(t), f)).alias("above"),
        F.count_if(f > F.lit(t)).alias("n_above"),
    ).select(
        F.lit(k).cast("bigint").alias("top_tests"),
        pct(F.coalesce(F.col("above"), F.lit(0.0)) + (F.lit(k) - F.col("n_above")) * F.lit(t), F.col("total"))
        .alias("share_pct"),
    )


def test_scorecard(runs: DataFrame, high_flakiness: float = 0.4) -> DataFrame:
    """One row per test: volume, outcomes, pass rate, mean duration, flakiness and severity."""
    return (
        runs.where(F.col("test_case_id").isNotNull())
        .groupBy("test_case_id")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            passed_count().alias("passed"),
            failed_count().alias("failed"),
            F.avg("duration").alias("avg_duration"),
        )
        .select(
            "test_case_id",
            "executions",
            "passed",
            "failed",
            pct(F.col("passed"), F.col("executions")).alias("pass_rate_pct"),
            "avg_duration",
            F.when(
                (F.col("passed") >= 1) & (F.col("failed") >= 1),
                F.least("passed", "failed").cast("double") / F.col("executions"),
            ).alias("flakiness"),
        )
        .withColumn("severity", severity("flakiness", high_flakiness))
    )


def flaky_tests_by_environment(runs: DataFrame) -> DataFrame:
    """Where each flaky test is flaky: one row per (test, environment) it ran in.

    Only tests that are flaky over all their runs are listed. Within an
    environment the same rule applies (at least one ``Passed`` and one
    ``Failed`` run there), and ``scope`` tells the kinds apart:

    * ``everywhere``: flaky in every environment the test ran in;
    * ``some``: flaky in some environments but not all, so the environments
      where it is not flaky point at the cause;
    * ``environment``: flaky in no single environment; it passes in some and
      fails in others, so the outcome depends on where it runs, not on chance.

    A null environment is a group of its own. The counts are one map-side
    partial aggregate and one shuffle on (test, environment); the per-test
    totals are a window over those aggregated rows, at most one row per
    environment per test, so a test holding a third of all runs is still a
    handful of rows in its window.
    """
    per_env = (
        runs.where(F.col("test_case_id").isNotNull())
        .groupBy("test_case_id", "environment")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            passed_count().alias("passed"),
            failed_count().alias("failed"),
        )
        .withColumn("is_flaky", (F.col("passed") >= 1) & (F.col("failed") >= 1))
    )
    test = Window.partitionBy("test_case_id")
    with_totals = per_env.withColumns(
        {
            "test_passed": F.sum("passed").over(test),
            "test_failed": F.sum("failed").over(test),
            "environments": F.count(F.lit(1)).over(test),
            "flaky_environments": F.count_if("is_flaky").over(test),
        }
    )
    scope = (
        F.when(F.col("flaky_environments") == F.col("environments"), "everywhere")
        .when(F.col("flaky_environments") > 0, "some")
        .otherwise("environment")
    )
    return with_totals.where((F.col("test_passed") >= 1) & (F.col("test_failed") >= 1)).select(
        "test_case_id",
        "environment",
        "executions",
        "passed",
        "failed",
        pct(F.col("passed"), F.col("executions")).alias("pass_rate_pct"),
        F.when(F.col("is_flaky"), F.least("passed", "failed").cast("double") / F.col("executions")).alias(
            "flakiness"
        ),
        F.col("environments").cast("bigint").alias("environments"),
        F.col("flaky_environments").cast("bigint").alias("flaky_environments"),
        scope.alias("scope"),
    )


# DuckDB SQL stating what each query returns.
_COUNTS = f"""WITH {EXECUTIONS_SQL}, c AS (
  SELECT test_case_id, count(*) AS executions,
         count(*) FILTER (WHERE status = 'Passed') AS passed,
         count(*) FILTER (WHERE status = 'Failed') AS failed
  FROM runs WHERE test_case_id IS NOT NULL GROUP BY test_case_id),
f AS (
  SELECT *, passed >= 1 AND failed >= 1 AS is_flaky,
         CASE WHEN passed >= 1 AND failed >= 1 THEN least(passed, failed) / executions END AS flakiness,
         100.0 * passed / executions AS pass_rate_pct
  FROM c)"""


def weekly_flakiness(runs: DataFrame) -> DataFrame:
    """Per week from Monday on: tests run, flaky ones, those flaky for the first time and those that recovered.

    A test recovers in a week with passes and no failure when it was flaky in the last
    week it ran before. The runs are aggregated to a row per test and week first, so a
    test's history is at most one row per week.
    """
    weekly = outcome_counts_by(runs.withColumn("week_start", F.to_date(F.date_trunc("week", "run_date"))), "week_start")
    history = Window.partitionBy("test_case_id").orderBy("week_start")
    before = F.max("is_flaky").over(history.rowsBetween(Window.unboundedPreceding, -1))
    marked = weekly.select(
        "week_start",
        "is_flaky",
        (F.col("is_flaky") & ~F.coalesce(before, F.lit(False))).alias("new"),
        ((F.col("passed") > 0) & (F.col("failed") == 0) & F.coalesce(F.lag("is_flaky").over(history), F.lit(False))).alias("recovered"),
    )
    counts = marked.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if("is_flaky").alias("flaky_tests"),
        F.count_if("new").alias("newly_flaky"),
        F.count_if("recovered").alias("recovered"),
    )
    return counts.select(
        "week_start", "tests", "flaky_tests", pct(F.col("flaky_tests"), F.col("tests")).alias("flaky_pct"), "newly_flaky", "recovered")


WEEKLY_FLAKINESS_SQL = "WITH " + EXECUTIONS_SQL + """,
weekly AS (
  SELECT CAST(date_trunc('week', run_date) AS DATE) AS week_start, test_case_id,
         count(*) FILTER (status = 'Passed') AS passed, count(*) FILTER (status = 'Failed') AS failed
  FROM runs WHERE run_date IS NOT NULL AND test_case_id IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT *, passed > 0 AND failed > 0 AS flaky,
         EXISTS (SELECT 1 FROM weekly b WHERE b.test_case_id = a.test_case_id AND b.week_start < a.week_start AND b.passed > 0 AND b.failed > 0) AS before,
         (SELECT arg_max(b.passed > 0 AND b.failed > 0, b.week_start) FROM weekly b
          WHERE b.test_case_id = a.test_case_id AND b.week_start < a.week_start) AS last
  FROM weekly a)
SELECT week_start, count(*) AS tests, count(*) FILTER (flaky) AS flaky_tests, 100.0 * count(*) FILTER (flaky) / count(*) AS flaky_pct,
       count(*) FILTER (flaky AND NOT before) AS newly_flaky,
       count(*) FILTER (passed > 0 AND failed = 0 AND last) AS recovered
FROM marked GROUP BY week_start"""


OUTCOME_COUNTS_SQL = _COUNTS + """
SELECT test_case_id, executions, passed, failed, is_flaky FROM f"""

FLAKINESS_SCORES_SQL = _COUNTS + """
SELECT test_case_id, flakiness, pass_rate_pct, executions FROM f WHERE is_flaky"""

TOP_FLAKY_TESTS_SQL = _COUNTS + """
SELECT test_case_id, flakiness, pass_rate_pct, executions,
       CASE WHEN flakiness > 0.4 THEN 'high' ELSE 'moderate' END AS severity
FROM f WHERE is_flaky ORDER BY flakiness DESC, test_case_id LIMIT 5"""

FLAKINESS_SUMMARY_SQL = _COUNTS + """
SELECT count(*) AS tests, count(*) FILTER (WHERE is_flaky) AS flaky_tests,
       100.0 * count(*) FILTER (WHERE is_flaky) / count(*) AS flaky_pct,
       (SELECT test_case_id FROM f WHERE is_flaky ORDER BY flakiness DESC, test_case_id LIMIT 1)
         AS flakiest_test,
       max(flakiness) AS max_flakiness, avg(flakiness) AS mean_flakiness
FROM f"""

FLAKINESS_CONCENTRATION_SQL = _COUNTS + """, r AS (
  SELECT flakiness, row_number() OVER (ORDER BY flakiness DESC) AS rn FROM f WHERE is_flaky),
m AS (SELECT count(*) AS m, sum(flakiness) AS total FROM r)
SELECT CAST(floor(m / 10) AS BIGINT) AS top_tests,
       CASE WHEN m = 0 THEN NULL WHEN floor(m / 10) = 0 THEN 0.0
            ELSE 100.0 * (SELECT sum(flakiness) FROM r WHERE rn <= floor(m / 10)) / total END AS share_pct
FROM m"""

TEST_SCORECARD_SQL = f"""WITH {EXECUTIONS_SQL}, c AS (
  SELECT test_case_id, count(*) AS executions,
         count(*) FILTER (WHERE status = 'Passed') AS passed,
         count(*) FILTER (WHERE status = 'Failed') AS failed, avg(duration) AS avg_duration
  FROM runs WHERE test_case_id IS NOT NULL GROUP BY test_case_id)
SELECT test_case_id, executions, passed, failed, 100.0 * passed / executions AS pass_rate_pct, avg_duration,
       CASE WHEN passed >= 1 AND failed >= 1 THEN least(passed, failed) / executions END AS flakiness,
       CASE WHEN passed >= 1 AND failed >= 1 THEN
         CASE WHEN least(passed, failed) / executions > 0.4 THEN 'high' ELSE 'moderate' END END AS severity
FROM c"""

FLAKY_TESTS_BY_ENVIRONMENT_SQL = f"""WITH {EXECUTIONS_SQL}, e AS (
  SELECT test_case_id, environment, count(*) AS executions,
         count(*) FILTER (WHERE status = 'Passed') AS passed,
         count(*) FILTER (WHERE status = 'Failed') AS failed
  FROM runs WHERE test_case_id IS NOT NULL GROUP BY test_case_id, environment),
t AS (
  SELECT test_case_id, sum(passed) AS test_passed, sum(failed) AS test_failed,
         count(*) AS environments,
         count(*) FILTER (WHERE passed >= 1 AND failed >= 1) AS flaky_environments
  FROM e GROUP BY test_case_id)
SELECT e.test_case_id, e.environment, e.executions, e.passed, e.failed,
       100.0 * e.passed / e.executions AS pass_rate_pct,
       CASE WHEN e.passed >= 1 AND e.failed >= 1 THEN least(e.passed, e.failed) / e.executions END
         AS flakiness,
       t.environments, t.flaky_environments,
       CASE WHEN t.flaky_environments = t.environments THEN 'everywhere'
            WHEN t.flaky_environments > 0 THEN 'some' ELSE 'environment' END AS scope
FROM e JOIN t USING (test_case_id)
WHERE t.test_passed >= 1 AND t.test_failed >= 1"""
