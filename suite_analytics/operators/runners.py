"""Spreading tests over parallel runners so that all finish at about the same time.

The longest tests decide how even a plan can be. They are placed one by one, longest
first, each on the runner with the least load. The many shorter tests that follow are
dealt in turn, in order of duration, starting with the least loaded runner.

Any two loads differ by at most the longest test. Placing on the least loaded runner
keeps every difference within the test placed last on the fuller one. Dealing sorted
tests in turn gives an earlier runner at least as much as a later one, and at most the
longest dealt test more, since each later test it gets is no longer than the one the
other runner got before. The earlier runner had no more load, so differences stay bounded.

Only the longest tests, a number fixed by a parameter, pass through the driver. The
place of every other test in the order comes from a range partitioning by duration and
the sizes of the partitions, so no task sorts all tests.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suite_analytics.functions.order import with_place
from suite_analytics.session import reliable


def plan_parallel_runs(runs: DataFrame, runners: int = 8, placed_singly: int = 10_000) -> DataFrame:
    """One row per test: test_case_id, avg_duration and the ``runner`` (from 1) that gets it.

    ``avg_duration`` is the mean of a test's finite durations of 0 or more, null without any;
    such a test counts as 0. Runs without a test id are left out. The loads of any two runners
    differ by at most the longest ``avg_duration``.
    """
    if runners < 1 or placed_singly < 0:
        raise ValueError("runners must be at least 1 and placed_singly at least 0")
    usable = (F.col("duration") >= 0) & (F.col("duration") < float("inf"))
    durations = runs.where("test_case_id is not null").groupBy("test_case_id").agg(
        F.avg(F.when(usable, F.col("duration"))).alias("avg_duration"))
    ordered = reliable(with_place(durations, F.coalesce("avg_duration", F.lit(0.0)).desc(), F.col("test_case_id")))

    loads = [(0.0, runner) for runner in range(1, runners + 1)]
    placed = []
    for place, duration in ordered.where(F.col("place") < placed_singly).select("place", "avg_duration").orderBy("place").collect():
        load, runner = loads[0]
        heapq.heapreplace(loads, (load + (duration or 0.0), runner))
        placed.append((place, runner))
    first = runs.sparkSession.createDataFrame(placed, "place long, runner int")
    turns = F.array(*[F.lit(runner) for _, runner in sorted(loads)])
    return ordered.join(F.broadcast(first), "place", "left").select(
        "test_case_id", "avg_duration",
        F.coalesce("runner", F.get(turns, ((F.col("place") - placed_singly) % runners).cast("int"))).alias("runner"))
