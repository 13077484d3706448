"""Alerts on the pass rate: for single days, for environments, and against the forecast.

The executions are aggregated once to a row per day and environment. All limits and
alerts follow from that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import passed_count, pct
from suite_analytics.sources.executions import EXECUTIONS_SQL

# Differences of rates up to this size are rounding.
TOLERANCE = 1e-9


def _below(rate: str, limit: str) -> Column:
    return F.col(limit) - F.col(rate) > TOLERANCE


def pass_rate_alerts(runs: DataFrame, drop: float = 5.0, deviations: float = 2.0) -> DataFrame:
    """One row per alert: ``rule``, date, environment, executions, pass rate and the limit it fell below.

    ``sudden_drop``: a day is more than ``drop`` points below the rate of all
    executions. ``unusual_day``: a day is more than ``deviations`` standard deviations
    below the mean day. ``environment``: an environment's day is below the mean
    environment. The first two have no environment.
    """
    cells = runs.groupBy("run_date", "environment").agg(F.count(F.lit(1)).alias("executions"), passed_count().alias("passed"))
    rate = pct(F.col("passed"), F.col("executions"))
    total = pct(F.sum("passed"), F.sum("executions"))

    dated = cells.where("run_date IS NOT NULL")
    days = dated.groupBy("run_date").agg(F.sum("executions").alias("executions"), F.sum("passed").alias("passed")) \
        .withColumn("pass_rate_pct", rate).withColumn("environment", F.lit(None).cast("string"))
    places = dated.where("environment IS NOT NULL").withColumn("pass_rate_pct", rate)
    means = cells.where("environment IS NOT NULL").groupBy("environment").agg(total.alias("rate"))

    def raised(rule: str, rates: DataFrame, limit: DataFrame) -> DataFrame:
        # The limit is one row.
        return rates.crossJoin(F.broadcast(limit)).where(_below("pass_rate_pct", "limit_pct")).select(
            F.lit(rule).alias("rule"), "run_date", "environment", "executions", "pass_rate_pct", "limit_pct")

    usual = F.avg("pass_rate_pct") - deviations * F.stddev_samp("pass_rate_pct")
    return (
        raised("sudden_drop", days, cells.agg((total - drop).alias("limit_pct")))
        .union(raised("unusual_day", days, days.agg(usual.alias("limit_pct"))))
        .union(raised("environment", places, means.agg(F.avg("rate").alias("limit_pct")))))


def check_forecast(daily: DataFrame, patience: int = 3) -> DataFrame:
    """Each day's pass rate against the straight line through all earlier days.

    ``daily`` is the daily series with its gap-free ``day_index``. ``days_below`` counts
    the observed days in a row that fell short, and from ``patience`` of them on
    ``add_resources`` is true. Later days never change a row.
    """
    x, y = F.col("day_index").cast("double"), F.col("pass_rate_pct")
    by_day = Window.orderBy("day_index")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    line = F.regr_intercept(y, x).over(earlier) + F.regr_slope(y, x).over(earlier) * x
    checked = daily.withColumn("predicted_pct", F.when(F.col("day_index") == 1, F.lag(y).over(by_day)).otherwise(line)) \
        .withColumn("below_forecast", F.coalesce(_below("pass_rate_pct", "predicted_pct"), F.lit(False)))
    last_good = F.max(F.when(~F.col("below_forecast"), F.col("day_index"))).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return checked.withColumn("days_below", (F.col("day_index") - last_good).cast("int")).select(
        "run_date", "pass_rate_pct", "predicted_pct", "below_forecast", "days_below", (F.col("days_below") >= patience).alias("add_resources"))


PASS_RATE_ALERTS_SQL = "WITH " + EXECUTIONS_SQL + """,
days AS (
  SELECT run_date, count(*) AS executions, 100.0 * count(*) FILTER (status = 'Passed') / count(*) AS rate
  FROM runs WHERE run_date IS NOT NULL GROUP BY run_date),
places AS (
  SELECT run_date, environment, count(*) AS executions, 100.0 * count(*) FILTER (status = 'Passed') / count(*) AS rate
  FROM runs WHERE run_date IS NOT NULL AND environment IS NOT NULL GROUP BY run_date, environment),
limits AS (
  SELECT (SELECT 100.0 * count(*) FILTER (status = 'Passed') / count(*) - 5 FROM runs) AS drop_limit,
         (SELECT avg(rate) - 2 * stddev_samp(rate) FROM days) AS day_limit,
         (SELECT avg(rate) FROM (SELECT 100.0 * count(*) FILTER (status = 'Passed') / count(*) AS rate
                                 FROM runs WHERE environment IS NOT NULL GROUP BY environment)) AS place_limit)
SELECT 'sudden_drop' AS rule, run_date, NULL AS environment, executions, rate AS pass_rate_pct, drop_limit AS limit_pct
FROM days, limits WHERE drop_limit - rate > 1e-9
UNION ALL SELECT 'unusual_day', run_date, NULL, executions, rate, day_limit FROM days, limits WHERE day_limit - rate > 1e-9
UNION ALL SELECT 'environment', run_date, environment, executions, rate, place_limit FROM places, limits WHERE place_limit - rate > 1e-9"""

CHECK_FORECAST_SQL = "WITH " + EXECUTIONS_SQL + """,
days AS (
  SELECT run_date, row_number() OVER (ORDER BY run_date) - 1 AS x, 100.0 * count(*) FILTER (status = 'Passed') / count(*) AS rate
  FROM runs WHERE run_date IS NOT NULL GROUP BY run_date),
predicted AS (
  SELECT a.run_date, a.x, a.rate, CASE WHEN a.x = 1 THEN min(b.rate) ELSE regr_intercept(b.rate, b.x) + regr_slope(b.rate, b.x) * a.x END AS line
  FROM days a LEFT JOIN days b ON b.x < a.x GROUP BY a.run_date, a.x, a.rate),
marked AS (SELECT *, coalesce(line - rate > 1e-9, false) AS below FROM predicted),
counted AS (SELECT *, CAST(x - max(CASE WHEN NOT below THEN x END) OVER (ORDER BY x) AS INTEGER) AS days_below FROM marked)
SELECT run_date, rate AS pass_rate_pct, line AS predicted_pct, below AS below_forecast, days_below, days_below >= 3 AS add_resources
FROM counted"""
