"""Daily pass-rate series and its straight-line trend.

The daily series has one row per observed calendar day, so after the single
aggregation shuffle everything here works on a table of a few hundred rows;
unpartitioned windows and global aggregates over it are cheap at any input size.
The day index counts observed days (0..n-1) and ignores calendar gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import passed_count, pct
from suite_analytics.sources.executions import EXECUTIONS_SQL


def daily_counts(runs: DataFrame) -> DataFrame:
    """Executions and passes per calendar day of a non-null timestamp."""
    return (
        runs.where(F.col("run_date").isNotNull())
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("executions"), passed_count().alias("passed"))
    )


def daily_pass_rate(runs: DataFrame) -> DataFrame:
    """``run_date, day_index, pass_rate_pct`` with a gap-free index in date order."""
    return daily_from_counts(daily_counts(runs))


def daily_from_counts(counts: DataFrame) -> DataFrame:
    """Daily series from a (run_date, executions, passed) table."""
    return counts.select(
        "run_date",
        (F.row_number().over(Window.orderBy("run_date")) - 1).cast("int").alias("day_index"),
        pct(F.col("passed"), F.col("executions")).alias("pass_rate_pct"),
    )


def line_fit(daily: DataFrame) -> DataFrame:
    """Least-squares moments of rate on day index, one row.

    ``slope`` and ``intercept`` follow the one-day rule (slope 0, intercept the
    day's rate); ``sxx``, ``sxy``, ``syy`` and ``mean_x`` feed the forecast
    interval.
    """
    y, x = F.col("pass_rate_pct"), F.col("day_index").cast("double")
    m = daily.agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope(y, x).alias("_b"),
        F.regr_intercept(y, x).alias("_a"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_avgx(y, x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.max_by(F.col("run_date"), F.col("run_date")).alias("last_date"),
        F.max_by(y, F.col("run_date")).alias("last_pct"),
    )
    one_day = F.col("days") == 1
    return m.select(
        "days",
        F.when(one_day, F.lit(0.0)).otherwise(F.col("_b")).alias("slope"),
        F.when(one_day, F.col("mean_y")).otherwise(F.col("_a")).alias("intercept"),
        "sxx",
        "sxy",
        "syy",
        "mean_x",
        "last_date",
        "last_pct",
    )


def direction(slope: str = "slope"):
    """``improving`` when the slope, rounded to 9 places, is above 0."""
    return F.when(F.round(F.col(slope), 9) > 0, "improving").otherwise("declining")


def pass_rate_trend(daily: DataFrame) -> DataFrame:
    """days, slope, intercept, annual change (365 x slope, in points) and direction."""
    fit = line_fit(daily)
    return fit.select(
        "days",
        "slope",
        "intercept",
        (F.col("slope") * F.lit(365.0)).alias("annual_change"),
        direction().alias("direction"),
    ).where(F.col("days") > 0)


def trend_line(daily: DataFrame) -> DataFrame:
    """Each observed day beside its fitted value intercept + slope x day_index."""
    fit = line_fit(daily).select("slope", "intercept")
    return daily.crossJoin(F.broadcast(fit)).select(
        "run_date",
        "day_index",
        "pass_rate_pct",
        (F.col("intercept") + F.col("slope") * F.col("day_index")).alias("fitted_pct"),
    )


def daily_summary(daily: DataFrame) -> DataFrame:
    """Best and worst day (earliest on ties), mean daily rate and its sample deviation."""
    rated = F.col("pass_rate_pct").isNotNull()
    return daily.agg(
        F.min_by("run_date", F.when(rated, F.struct(-F.col("pass_rate_pct"), F.col("run_date")))).alias("best_date"),
        F.max("pass_rate_pct").alias("best_pct"),
        F.min_by("run_date", F.when(rated, F.struct(F.col("pass_rate_pct"), F.col("run_date")))).alias("worst_date"),
        F.min("pass_rate_pct").alias("worst_pct"),
        F.avg("pass_rate_pct").alias("mean_pct"),
        F.stddev_samp("pass_rate_pct").alias("volatility"),
        F.count(F.lit(1)).alias("_days"),
    ).where(F.col("_days") > 0).drop("_days")


def daily_thresholds(daily: DataFrame) -> DataFrame:
    """Target (mean + 5, uncapped), review level (10th percentile), alert (mean - 2 sd).

    ``percentile`` is exact with linear interpolation; it sees one row per day.
    """
    return daily.agg(
        F.avg("pass_rate_pct").alias("mean"),
        F.percentile("pass_rate_pct", 0.1).alias("p10"),
        F.stddev_samp("pass_rate_pct").alias("sd"),
        F.count(F.lit(1)).alias("_days"),
    ).where(F.col("_days") > 0).select(
        (F.col("mean") + F.lit(5.0)).alias("target_pct"),
        F.col("p10").cast("double").alias("review_below_pct"),
        (F.col("mean") - F.lit(2.0) * F.col("sd")).alias("alert_below_pct"),
    )


def extreme_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k highest and k lowest days by rate, earlier date first on ties."""
    hi = [F.desc_nulls_last("pass_rate_pct"), F.asc("run_date")]
    lo = [F.asc_nulls_last("pass_rate_pct"), F.asc("run_date")]
    cols = ["side", "rank", "run_date", "pass_rate_pct"]

    def side(order, name):
        top = daily.orderBy(*order).limit(k)
        return top.select(
            F.lit(name).alias("side"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "run_date",
            "pass_rate_pct",
        ).select(*cols)

    return side(hi, "highest").unionByName(side(lo, "lowest"))


# DuckDB SQL stating what each query returns.
DAILY_SQL = f"""WITH {EXECUTIONS_SQL}, d AS (
  SELECT run_date, 100.0 * count(*) FILTER (WHERE status = 'Passed') / count(*) AS pass_rate_pct
  FROM runs WHERE run_date IS NOT NULL GROUP BY run_date),
daily AS (SELECT run_date, CAST(row_number() OVER (ORDER BY run_date) - 1 AS INTEGER) AS day_index, pass_rate_pct
          FROM d),
fit AS (SELECT count(*) AS days,
               CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(pass_rate_pct, day_index) END AS slope,
               CASE WHEN count(*) = 1 THEN avg(pass_rate_pct) ELSE regr_intercept(pass_rate_pct, day_index) END
                 AS intercept
        FROM daily)"""

DAILY_PASS_RATE_SQL = DAILY_SQL + "\nSELECT * FROM daily"

PASS_RATE_TREND_SQL = DAILY_SQL + """
SELECT days, slope, intercept, 365 * slope AS annual_change,
       CASE WHEN round(slope, 9) > 0 THEN 'improving' ELSE 'declining' END AS direction
FROM fit WHERE days > 0"""

TREND_LINE_SQL = DAILY_SQL + """
SELECT run_date, day_index, pass_rate_pct, intercept + slope * day_index AS fitted_pct FROM daily, fit"""

DAILY_SUMMARY_SQL = DAILY_SQL + """
SELECT (SELECT run_date FROM daily ORDER BY pass_rate_pct DESC, run_date LIMIT 1) AS best_date,
       max(pass_rate_pct) AS best_pct,
       (SELECT run_date FROM daily ORDER BY pass_rate_pct ASC, run_date LIMIT 1) AS worst_date,
       min(pass_rate_pct) AS worst_pct, avg(pass_rate_pct) AS mean_pct, stddev_samp(pass_rate_pct) AS volatility
FROM daily HAVING count(*) > 0"""

DAILY_THRESHOLDS_SQL = DAILY_SQL + """
SELECT avg(pass_rate_pct) + 5 AS target_pct, quantile_cont(pass_rate_pct, 0.1) AS review_below_pct,
       avg(pass_rate_pct) - 2 * stddev_samp(pass_rate_pct) AS alert_below_pct
FROM daily HAVING count(*) > 0"""

EXTREME_DAYS_SQL = DAILY_SQL + """, r AS (
  SELECT 'highest' AS side, CAST(row_number() OVER (ORDER BY pass_rate_pct DESC, run_date) AS INTEGER) AS rank,
         run_date, pass_rate_pct FROM daily
  UNION ALL
  SELECT 'lowest', CAST(row_number() OVER (ORDER BY pass_rate_pct ASC, run_date) AS INTEGER),
         run_date, pass_rate_pct FROM daily)
SELECT * FROM r WHERE rank <= 5"""
