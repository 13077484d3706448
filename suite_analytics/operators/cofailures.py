"""Tests that repeatedly fail in the same builds, to trace failures to a common cause.

Comparing all failing tests of a build costs the square of their number, which a
build that breaks a whole suite makes very large. Three things keep the work near
the size of the answer:

* A test that fails in fewer builds than asked for is in no pair and is left out.
* A build in which very many tests fail (a broad build) adds a pair only if both
  tests fail together in another build too. Pairs that some ordinary build already
  has are looked up in the broad builds; only tests that fail in several broad
  builds are compared with each other there.
* Such comparisons are dealt in parts: a test meets every part of its build in
  another group, so no group holds more than a few hundred tests a side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suite_analytics.session import reliable
from suite_analytics.sources.executions import EXECUTIONS_SQL


def _pairs_in_parts(fails: DataFrame, part_tests: int) -> DataFrame:
    """Every pair of tests (``a`` < ``b``) of each build, compared in parts of about ``part_tests``."""
    sizes = fails.groupBy("build_id").agg(F.ceil(F.count("*") / part_tests).cast("int").alias("parts"))
    rows = fails.join(sizes, "build_id").withColumn("own", F.pmod(F.xxhash64("test"), F.col("parts")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = rows.select("build_id", F.col("own").alias("i"), others.alias("j"), F.col("test").alias("a"))
    right = rows.select("build_id", F.col("own").alias("j"), others.alias("i"), F.col("test").alias("b"))
    return left.join(right, ["build_id", "i", "j"]).where("a < b").select("a", "b")


def tests_failing_together(runs: DataFrame, min_builds: int = 2, broad_tests: int = 1000, part_tests: int = 500) -> DataFrame:
    """Pairs of tests that fail together in at least ``min_builds`` builds.

    Columns: test_a, test_b (in binary order), builds_together, builds_a and builds_b (builds in
    which each fails) and similarity, the share of builds with both among those with either.
    A test fails in a build if one of its runs there is ``Failed``, whatever the others.
    Runs without a test id or a build id are left out. A build with more than ``broad_tests``
    failing tests counts as broad; this and ``part_tests`` change the plan, not the result.
    """
    if min_builds < 2:
        raise ValueError("min_builds must be at least 2: one common build shows no repetition")
    failed = runs.where((F.col("status") == "Failed") & F.col("test_case_id").isNotNull() & F.col("build_id").isNotNull()) \
        .select("build_id", "test_case_id").distinct()
    failed = reliable(failed)
    # Tests get numbers, so that pairs are narrow; names come back at the end.
    tests = reliable(
        failed.groupBy("test_case_id").agg(F.count("*").alias("builds")).where(F.col("builds") >= min_builds)
        .withColumn("test", F.monotonically_increasing_id()))
    fails = failed.join(tests, "test_case_id").select("build_id", "test")
    broad = fails.groupBy("build_id").agg((F.count("*") > broad_tests).alias("broad"))
    fails = reliable(fails.join(broad, "build_id"))
    ordinary, wide = fails.where("not broad").select("build_id", "test"), fails.where("broad").select("build_id", "test")

    counted = reliable(_pairs_in_parts(ordinary, broad_tests + 1).groupBy("a", "b").agg(F.count("*").alias("n")))
    again = counted.join(wide.withColumnRenamed("test", "a"), "a").join(wide.withColumnRenamed("test", "b"), ["build_id", "b"]) \
        .groupBy("a", "b").agg(F.count("*").alias("n"))
    found = counted.union(again).groupBy("a", "b").agg(F.sum("n").alias("n"))

    repeated = wide.groupBy("test").agg(F.count("*").alias("times")).where("times > 1").select("test")
    only_wide = _pairs_in_parts(wide.join(repeated, "test"), part_tests).groupBy("a", "b").agg(F.count("*").alias("n"))
    # A pair found both ways has its full count in the first.
    together = found.union(only_wide).groupBy("a", "b").agg(F.max("n").alias("n")).where(F.col("n") >= min_builds)

    one = tests.select(F.col("test").alias("a"), F.struct("test_case_id", "builds").alias("x"))
    other = tests.select(F.col("test").alias("b"), F.struct("test_case_id", "builds").alias("y"))
    return together.join(one, "a").join(other, "b").select("n", F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).select(
        F.col("x.test_case_id").alias("test_a"), F.col("y.test_case_id").alias("test_b"), F.col("n").alias("builds_together"),
        F.col("x.builds").alias("builds_a"), F.col("y.builds").alias("builds_b"),
        (F.col("n") / (F.col("x.builds") + F.col("y.builds") - F.col("n"))).alias("similarity"))


# DuckDB SQL stating what the query returns.
TESTS_FAILING_TOGETHER_SQL = f"""WITH {EXECUTIONS_SQL}, f AS (
  SELECT DISTINCT build_id, test_case_id AS t FROM runs
  WHERE status = 'Failed' AND test_case_id IS NOT NULL AND build_id IS NOT NULL),
s AS (SELECT t, count(*) AS n FROM f GROUP BY t),
p AS (
  SELECT a.t AS test_a, b.t AS test_b, count(*) AS n
  FROM f a JOIN f b ON a.build_id = b.build_id AND a.t < b.t GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT test_a, test_b, p.n AS builds_together, a.n AS builds_a, b.n AS builds_b,
       p.n / (a.n + b.n - p.n) AS similarity
FROM p JOIN s a ON a.t = test_a JOIN s b ON b.t = test_b"""
