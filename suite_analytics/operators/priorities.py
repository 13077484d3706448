"""The order in which to run the tests of a build, so that likely failures show first.

A test's chance to fail is learned from the builds of earlier dates only: how often it
failed in them, drawn towards the rate of all tests while it has few builds. The counts
add up date by date, so a rerun or a later build never changes an earlier prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import failed_count
from suite_analytics.functions.order import with_place
from suite_analytics.session import reliable


def prioritize_tests(runs: DataFrame, prior_builds: float = 5.0) -> DataFrame:
    """One row per build and test: ``failed``, the ``fail_chance`` predicted for it and its ``position`` in the build.

    A test failed in a build if one of its runs there is ``Failed``. A build belongs to the date
    of its first run. ``prior_builds`` says how many builds the rate of all tests counts for; with
    no earlier date at all the chance is 0.5. Equal chances go by test id. Runs without a build or
    test id, and builds without any time, are left out.
    """
    tested = runs.where("build_id IS NOT NULL AND test_case_id IS NOT NULL").groupBy("build_id", "test_case_id") \
        .agg((failed_count() > 0).alias("failed"), F.min("run_date").alias("first"))
    tested = reliable(tested)
    dates = tested.groupBy("build_id").agg(F.min("first").alias("date")).where("date IS NOT NULL")
    dated = reliable(tested.drop("first").join(dates, "build_id"))

    daily = dated.groupBy("test_case_id", "date").agg(F.count(F.lit(1)).alias("builds"), F.count_if("failed").alias("failures"))
    whole = daily.groupBy("date").agg(F.sum("builds").alias("builds"), F.sum("failures").alias("failures"))

    def before(column: str, by: Window):
        return F.coalesce(F.sum(column).over(by.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # One row per date of history.
    everything = Window.partitionBy()
    usual = whole.select("date", F.coalesce(F.try_divide(before("failures", everything), before("builds", everything)), F.lit(0.5)).alias("usual"))
    own = Window.partitionBy("test_case_id")
    known = daily.select("test_case_id", "date", before("builds", own).alias("builds"), before("failures", own).alias("failures"))
    chance = (F.col("failures") + prior_builds * F.col("usual")) / (F.col("builds") + prior_builds)
    chances = known.join(usual, "date").select("test_case_id", "date", chance.alias("fail_chance"))
    # Places come from one distributed sort, so a build may have any number of tests.
    placed = with_place(
        dated.join(chances, ["test_case_id", "date"]), F.col("build_id"), F.desc("fail_chance"), F.col("test_case_id"))
    begins = placed.groupBy("build_id").agg(F.min("place").alias("begin"))
    return placed.join(begins, "build_id").select(
        "build_id", "test_case_id", "failed", "fail_chance", (F.col("place") - F.col("begin") + 1).cast("int").alias("position"))
