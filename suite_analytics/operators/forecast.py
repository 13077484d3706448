"""Forecast of the daily pass rate with 95% prediction intervals.

With n observed days, x = 0..n-1 and the trend line a + b x, step h = 1..horizon
forecasts x_h = n - 1 + h on the date last_date + h:

    predicted = a + b x_h                      (not clipped to 0..100)
    mse       = max(0, Syy - b Sxy) / (n - 2)
    margin    = t(0.975, n - 2) sqrt(mse (1 + 1/n + (x_h - mean x)^2 / Sxx))

Everything is one aggregate over the daily series, a ``sequence`` exploded into
``horizon`` rows and column arithmetic; the t quantile is a column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suite_analytics.functions.tdist import t975, t_quantile
from suite_analytics.operators.trend import DAILY_SQL, line_fit


def forecast_intervals(daily: DataFrame, horizon: int = 30) -> DataFrame:
    """step, forecast_date, predicted_pct, margin, lower_pct, upper_pct; null margin if n < 3."""
    fit = line_fit(daily).where(F.col("days") > 0)
    n = F.col("days")
    steps = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))))
    x_h = (n - 1 + F.col("step")).cast("double")
    rss = F.greatest(F.lit(0.0), F.col("syy") - F.col("slope") * F.col("sxy"))
    mse = rss / (n - 2)
    spread = F.lit(1.0) + F.lit(1.0) / n + F.pow(x_h - F.col("mean_x"), 2) / F.col("sxx")
    margin = F.when(n >= 3, t975((n - 2).cast("int")) * F.sqrt(mse * spread))
    out = steps.select(
        F.col("step").cast("int").alias("step"),
        F.date_add(F.col("last_date"), F.col("step").cast("int")).alias("forecast_date"),
        (F.col("intercept") + F.col("slope") * x_h).alias("predicted_pct"),
        margin.alias("margin"),
    )
    return out.select(
        "step",
        "forecast_date",
        "predicted_pct",
        "margin",
        (F.col("predicted_pct") - F.col("margin")).alias("lower_pct"),
        (F.col("predicted_pct") + F.col("margin")).alias("upper_pct"),
    )


def forecast_pass_rate(daily: DataFrame, horizon: int = 30) -> DataFrame:
    """The trend line extended over the next ``horizon`` days."""
    return forecast_intervals(daily, horizon).select("step", "forecast_date", "predicted_pct")


def forecast_outlook(daily: DataFrame, horizon: int = 30, every: int = 3, at_risk_pct: float = 90.0) -> DataFrame:
    """Steps 1, 1 + every, ... with their interval and whether the prediction is at risk."""
    return (
        forecast_intervals(daily, horizon)
        .where((F.col("step") - 1) % every == 0)
        .withColumn("at_risk", F.col("predicted_pct") < F.lit(float(at_risk_pct)))
    )


def forecast_summary(daily: DataFrame, horizon: int = 30) -> DataFrame:
    """Final-step value and bounds, direction against the last observed day, widths."""
    f = forecast_intervals(daily, horizon)
    last = line_fit(daily).select("last_pct")
    s = f.agg(
        F.max_by("predicted_pct", "step").alias("final_pct"),
        F.max_by("upper_pct", "step").alias("best_case_pct"),
        F.max_by("lower_pct", "step").alias("worst_case_pct"),
        (F.lit(2.0) * F.min_by("margin", "step")).alias("first_width"),
        (F.lit(2.0) * F.max_by("margin", "step")).alias("last_width"),
        F.count(F.lit(1)).alias("_steps"),
    ).where(F.col("_steps") > 0)
    return s.crossJoin(last).select(
        "final_pct",
        "best_case_pct",
        "worst_case_pct",
        F.when(F.col("final_pct") > F.col("last_pct"), "positive").otherwise("negative").alias("direction"),
        "first_width",
        "last_width",
    )


def forecast_targets(daily: DataFrame, horizon: int = 30) -> DataFrame:
    """Goal min(100, final + 2) and contingency, the lowest lower bound (null without bounds)."""
    f = forecast_intervals(daily, horizon)
    s = f.agg(
        F.max_by("predicted_pct", "step").alias("final_pct"),
        F.min("lower_pct").alias("contingency_pct"),
        F.count(F.lit(1)).alias("_steps"),
    ).where(F.col("_steps") > 0)
    goal = F.when(F.col("final_pct").isNotNull(), F.least(F.lit(100.0), F.col("final_pct") + F.lit(2.0)))
    return s.select(goal.alias("goal_pct"), "contingency_pct")


# DuckDB SQL stating what each query returns (horizon 30).
# The 0.975 t quantiles come from the same tabulation as the Spark column.
_T_LIST = "[" + ", ".join(repr(t_quantile(0.975, k)) for k in range(1, 201)) + "]"
_FORECAST = DAILY_SQL + f""", m AS (
  SELECT count(*) AS n, regr_sxx(pass_rate_pct, day_index) AS sxx, regr_sxy(pass_rate_pct, day_index) AS sxy,
         regr_syy(pass_rate_pct, day_index) AS syy, avg(day_index) AS mean_x, max(run_date) AS last_date
  FROM daily),
s AS (SELECT CAST(h AS INTEGER) AS step FROM range(1, 31) AS t(h)),
p AS (
  SELECT step, CAST(last_date + step * INTERVAL 1 DAY AS DATE) AS forecast_date,
         intercept + slope * (n - 1 + step) AS predicted_pct,
         CASE WHEN n >= 3 THEN {_T_LIST}[n - 2]
              * sqrt(greatest(0, syy - slope * sxy) / (n - 2)
                     * (1 + 1.0 / n + (n - 1 + step - mean_x) ^ 2 / sxx)) END AS margin
  FROM m, fit, s WHERE n > 0),
f AS (SELECT *, predicted_pct - margin AS lower_pct, predicted_pct + margin AS upper_pct FROM p)"""

FORECAST_PASS_RATE_SQL = _FORECAST + "\nSELECT step, forecast_date, predicted_pct FROM f"

FORECAST_INTERVALS_SQL = _FORECAST + "\nSELECT * FROM f"

FORECAST_OUTLOOK_SQL = _FORECAST + """
SELECT *, predicted_pct < 90 AS at_risk FROM f WHERE (step - 1) % 3 = 0"""

FORECAST_SUMMARY_SQL = _FORECAST + """, last AS (SELECT pass_rate_pct AS last_pct FROM daily ORDER BY run_date DESC LIMIT 1)
SELECT f.predicted_pct AS final_pct, f.upper_pct AS best_case_pct, f.lower_pct AS worst_case_pct,
       CASE WHEN f.predicted_pct > last.last_pct THEN 'positive' ELSE 'negative' END AS direction,
       2 * (SELECT margin FROM f WHERE step = 1) AS first_width, 2 * f.margin AS last_width
FROM f, last WHERE f.step = 30"""

FORECAST_TARGETS_SQL = _FORECAST + """
SELECT least(100, (SELECT predicted_pct FROM f WHERE step = 30) + 2) AS goal_pct, min(lower_pct) AS contingency_pct
FROM f"""
