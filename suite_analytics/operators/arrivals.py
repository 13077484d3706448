"""Arrival delay: how long after a run its result reaches the store.

Results of some runs arrive days late, so a day's pass rate keeps changing after
the day is over. The profile per run day and environment tells how many rows
came late, how late, and when the last one arrived (``settled_at``): from then
on that day's figures are final. It is the figure to size how long the daily
tables must stay open for late rows, or a watermark on the run time.

The run time is a wall clock without a zone and ``ingested_at`` an instant;
the wall clock is read as UTC with ``make_timestamp(..., 'UTC')``, which does
not depend on the session time zone. Everything is one map-side partial
aggregate and one shuffle on (day, environment).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import pct
from suite_analytics.sources.executions import EXECUTIONS_SQL


def run_time_utc(ts: str = "ts") -> Column:
    """The wall-clock run start as the instant it names in UTC."""
    c = F.col(ts)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.extract(F.lit("SECOND"), c), F.lit("UTC")
    )


def delay_hours(ts: str = "ts", ingested_at: str = "ingested_at") -> Column:
    """Hours from the run start to its arrival in the store; null if either is null."""
    micros = F.unix_micros(F.col(ingested_at)) - F.unix_micros(run_time_utc(ts))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def late_arrival_profile(runs: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per run day and environment: volume, late rows and delay statistics.

    Rows without a run time have no day and no delay and are left out; a null
    environment is a group of its own. A row is late when it arrived more than
    ``late_after_hours`` after its run started.
    """
    delay = F.col("_delay")
    return (
        runs.where(F.col("run_date").isNotNull())
        .withColumn("_delay", delay_hours())
        .groupBy("run_date", "environment")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.count_if(delay > F.lit(late_after_hours)).alias("late_executions"),
            F.avg(delay).alias("avg_delay_hours"),
            F.max(delay).alias("max_delay_hours"),
            F.max("ingested_at").alias("settled_at"),
        )
        .select(
            "run_date",
            "environment",
            "executions",
            "late_executions",
            pct(F.col("late_executions"), F.col("executions")).alias("late_pct"),
            "avg_delay_hours",
            "max_delay_hours",
            "settled_at",
        )
    )


# DuckDB SQL stating what the query returns (epoch_us reads a zone-less time as UTC).
LATE_ARRIVAL_PROFILE_SQL = f"""WITH {EXECUTIONS_SQL}, d AS (
  SELECT run_date, environment, ingested_at,
         (epoch_us(ingested_at) - epoch_us(ts)) / 3600000000.0 AS delay
  FROM runs WHERE run_date IS NOT NULL)
SELECT run_date, environment, count(*) AS executions,
       count(*) FILTER (WHERE delay > 24.0) AS late_executions,
       100.0 * count(*) FILTER (WHERE delay > 24.0) / count(*) AS late_pct,
       avg(delay) AS avg_delay_hours, max(delay) AS max_delay_hours, max(ingested_at) AS settled_at
FROM d GROUP BY run_date, environment"""
