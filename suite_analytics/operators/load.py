"""How the load of an environment, the number of tests running at once, changes pass rate and duration.

The runs under way at a moment are those started by then less those ended by then, so a
running sum over starts and ends gives them without comparing runs with each other. The
sum is taken within each hour and continued from the total of the hours before, so that
a busy environment is spread over many tasks. Both steps use one stored table of sums per hour
and load, so the runs themselves are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import is_passed, pct, round_half_up
from suite_analytics.session import reliable
from suite_analytics.sources.executions import EXECUTIONS_SQL

# A run that lasts longer (over 3,000 years) ends no earlier than this many seconds after its start.
LONGEST = 1e11


def parallel_load_impact(runs: DataFrame) -> DataFrame:
    """Per environment and number of other runs under way at a run's start: executions, pass rate, mean duration.

    A run is under way from its start until just before its end. Runs that start together count
    each other. A run without a positive, finite duration (in whole milliseconds) is never under
    way for others but has a row of its own. Runs without a time or an environment are left out.
    """
    finite = F.abs("duration") < float("inf")
    seconds = F.when(finite, round_half_up(F.least("duration", F.lit(LONGEST)), 3))
    timed = runs.where("ts IS NOT NULL AND environment IS NOT NULL").select(
        "environment", "ts", F.coalesce(seconds > 0, F.lit(False)).alias("lasts"), seconds.alias("seconds"),
        is_passed().cast("long").alias("passed"), F.when(finite, F.col("duration")).alias("duration"))
    # A run has a row for its start and, if it lasts, one for its end, which has no outcome. Made from
    # the same row, they take one pass over the runs.
    end = F.col("ts") + F.make_dt_interval(secs=F.col("seconds").cast("decimal(18,6)"))
    start = F.struct(F.col("ts").alias("at"), F.col("lasts").cast("long").alias("change"), "passed", "duration")
    stop = F.struct(end.alias("at"), F.lit(-1).cast("long").alias("change"),
                    F.lit(None).cast("long").alias("passed"), F.lit(None).cast("double").alias("duration"))
    moments = timed.select("environment", F.inline(F.when(F.col("lasts"), F.array(start, stop)).otherwise(F.array(start)))) \
        .withColumn("hour", F.date_trunc("hour", "at"))
    # Rows of the same moment are summed together, whatever their order.
    within = Window.partitionBy("environment", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    others = F.when(F.col("passed").isNotNull(), F.sum("change").over(within) - F.col("change"))
    levels = reliable(moments.withColumn("others", others).groupBy("environment", "hour", "others").agg(
        F.sum("change").alias("change"), F.count("passed").alias("executions"), F.sum("passed").alias("passed"),
        F.sum("duration").alias("total"), F.count("duration").alias("measured")))
    earlier = Window.partitionBy("environment").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = levels.groupBy("environment", "hour").agg(F.sum("change").alias("change")) \
        .select("environment", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("under_way"))
    return levels.where("others IS NOT NULL").join(hours, ["environment", "hour"]) \
        .groupBy("environment", (F.col("under_way") + F.col("others")).alias("others_running")) \
        .agg(F.sum("executions").alias("executions"), pct(F.sum("passed"), F.sum("executions")).alias("pass_rate_pct"),
             F.try_divide(F.sum("total"), F.sum("measured")).alias("avg_duration"))


# DuckDB SQL stating what the query returns: every run is compared with all others of its environment.
PARALLEL_LOAD_IMPACT_SQL = f"""WITH {EXECUTIONS_SQL}, r AS (
  SELECT execution_id, environment, ts, status, CASE WHEN isfinite(duration) THEN duration END AS duration
  FROM runs WHERE ts IS NOT NULL AND environment IS NOT NULL),
m AS (SELECT *, CAST(round(CAST(duration AS DECIMAL(38, 9)), 3) * 1000 AS BIGINT) AS ms FROM r),
u AS (SELECT execution_id, environment, ts, ts + to_milliseconds(ms) AS until FROM m WHERE ms > 0),
n AS (
  SELECT a.execution_id, count(*) AS others FROM r a JOIN u b
  ON a.environment = b.environment AND b.ts <= a.ts AND a.ts < b.until AND a.execution_id <> b.execution_id GROUP BY 1)
SELECT environment, coalesce(others, 0) AS others_running, count(*) AS executions,
       100.0 * count(*) FILTER (WHERE status = 'Passed') / count(*) AS pass_rate_pct, avg(duration) AS avg_duration
FROM r LEFT JOIN n USING (execution_id) GROUP BY 1, 2"""
