"""What flaky tests have in common: volume, environments, resource use and change size against all other tests.

A test's runs are sorted together for its medians. Those of a test with very many runs, and the
medians and pair counts over all tests, are read off places in a distributed sort order instead, so
neither such a test nor a kind with very many tests has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import failed_count, passed_count
from suite_analytics.functions.order import with_place
from suite_analytics.session import reliable
from suite_analytics.sources.executions import EXECUTIONS_SQL

COUNTED = ("executions", "environments")
MEASURED = ("duration", "cpu_usage", "memory_usage", "response_time", "lines_changed")
# Values no further apart than this count as equal.
TOLERANCE = 1e-9


def flaky_test_traits(runs: DataFrame) -> DataFrame:
    """One row per trait: tests of each kind with a value, their medians, and how often the flaky ones are higher.

    A test's value of a measured trait is the median of its finite values. ``flaky_higher_pct`` is
    the share of all pairs of a flaky and another test in which the flaky one has the higher value,
    equal values counting half. Runs without a test id are left out.
    """
    named = reliable(runs.where("test_case_id IS NOT NULL"))
    tests = named.groupBy("test_case_id", "environment").agg(
        F.count(F.lit(1)).alias("executions"), passed_count().alias("passed"), failed_count().alias("failed")
    ).groupBy("test_case_id").agg(
        F.sum("executions").alias("executions"), F.count("environment").alias("environments"),
        ((F.sum("passed") > 0) & (F.sum("failed") > 0)).alias("flaky"))
    tests = reliable(tests)
    # As each run becomes a row per trait, there are as many times more partitions than usual.
    partitions = len(MEASURED) * int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Tests with more runs than an average partition: fewer than there are partitions, so small enough to send.
    total = tests.agg(F.sum("executions")).first()[0]
    often = F.broadcast(tests.where(F.col("executions") * partitions > F.lit(total)).select("test_case_id"))
    spread = _by_trait(named.join(often, "test_case_id", "left_semi"), MEASURED, "test_case_id", "execution_id").where(F.abs("value") < float("inf"))
    typical = _medians_by_test(named.join(often, "test_case_id", "left_anti"), partitions).unionByName(
        _medians(spread, ("trait", "test_case_id"), "execution_id").select("trait", "test_case_id", F.col("median").alias("value")))
    values = reliable(_by_trait(tests, COUNTED, "test_case_id", "flaky").unionByName(
        typical.join(tests.select("test_case_id", "flaky"), "test_case_id")))

    kinds = _medians(values, ("trait", "flaky"), "test_case_id").groupBy("trait").agg(*[
        F.max(F.when(F.col("flaky") == flaky, F.col(column))).alias(f"{kind}_{column}")
        for kind, flaky in (("flaky", True), ("other", False)) for column in ("tests", "median")])
    traits = runs.sparkSession.createDataFrame([(t,) for t in COUNTED + MEASURED], "trait string")
    pairs = F.col("flaky_tests") * F.col("other_tests").cast("double")
    return traits.join(kinds, "trait", "left").join(_pairs_won(values), "trait", "left").select(
        "trait", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("flaky_tests", "other_tests")],
        "flaky_median", "other_median", (100 * F.col("won") / pairs).alias("flaky_higher_pct"))


def _by_trait(rows: DataFrame, traits: tuple[str, ...], *keep: str) -> DataFrame:
    """A row (``keep``, trait, value) for each of the named columns."""
    return rows.unpivot(list(keep), [F.col(t).cast("double").alias(t) for t in traits], "trait", "value")


def _medians_by_test(runs: DataFrame, partitions: int) -> DataFrame:
    """Per trait and test, the median of the finite values; all runs of a test are sorted in one task."""
    measures = F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).cast("double").alias("value")) for t in MEASURED])
    # Runs move before they are taken apart, so that an id moves once for all values of a run.
    values = runs.select("test_case_id", *MEASURED).repartition(partitions, "test_case_id").select("test_case_id", F.inline(measures))
    order = Window.partitionBy("test_case_id", "trait").orderBy("value")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = values.where(F.abs("value") < float("inf")).withColumns({"place": F.row_number().over(order), "count": F.count(F.lit(1)).over(whole)})
    return placed.where((2 * F.col("place")).between(F.col("count"), F.col("count") + 2)) \
        .groupBy("trait", "test_case_id").agg(F.avg("value").alias("value"))


def _medians(rows: DataFrame, groups: tuple[str, str], tie: str) -> DataFrame:
    """Per group: its number of rows as ``tests`` and the median of ``value``, the midpoint of the middle two."""
    placed = with_place(rows, *map(F.col, groups), F.col("value"), F.col(tie))
    sizes = placed.groupBy(*groups).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("tests"))
    middle = F.array(F.expr("first + (tests - 1) div 2"), F.expr("first + tests div 2"))
    return sizes.select(*groups, "tests", F.explode(middle).alias("place")).join(placed.select("place", "value"), "place") \
        .groupBy(*groups).agg(F.max("tests").alias("tests"), F.avg("value").alias("median"))


def _pairs_won(values: DataFrame) -> DataFrame:
    """Per trait, the pairs in which the flaky test is higher, equal ones counting half.

    Each flaky test stands twice in the order of the other tests: before those equal to it and
    after them. Half of the other tests before both marks is what it wins. A mark's place counts the
    marks before it too; over all m marks of a trait these are m * (m - 1) / 2.
    """
    marks = F.when(F.col("flaky"), F.array(F.lit(-1), F.lit(1))).otherwise(F.array(F.lit(0)))
    order = values.select("trait", "test_case_id", "flaky", "value", F.explode(marks).alias("side")) \
        .withColumn("value", F.col("value") + F.col("side") * TOLERANCE)
    placed = with_place(order, F.col("trait"), F.col("value"), F.col("side"), F.col("test_case_id"))
    exact = F.col("place").cast("decimal(38,0)")
    return placed.groupBy("trait").agg(
        F.min("place").alias("first"), F.count_if("flaky").alias("marks"), F.sum(F.when(F.col("flaky"), exact)).alias("places")
    ).select("trait", ((F.col("places") - F.expr("marks * first + marks * (marks - 1) div 2")) / 2).cast("double").alias("won"))


# DuckDB SQL stating what the query returns: every flaky test is compared with every other test.
FLAKY_TEST_TRAITS_SQL = f"""WITH {EXECUTIONS_SQL}, t AS (
  SELECT test_case_id, count(*) FILTER (status = 'Passed') > 0 AND count(*) FILTER (status = 'Failed') > 0 AS flaky,
         count(*) AS executions, count(DISTINCT environment) AS environments,
         {", ".join(f"median({m}) FILTER (isfinite(CAST({m} AS DOUBLE))) AS {m}" for m in MEASURED)}
  FROM runs WHERE test_case_id IS NOT NULL GROUP BY 1),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS trait, flaky, CAST({c} AS DOUBLE) AS value FROM t WHERE {c} IS NOT NULL" for c in COUNTED + MEASURED)}),
k AS (SELECT trait, count(*) FILTER (flaky) AS flaky_tests, count(*) FILTER (NOT flaky) AS other_tests,
             median(value) FILTER (flaky) AS flaky_median, median(value) FILTER (NOT flaky) AS other_median FROM v GROUP BY 1),
p AS (SELECT trait, 100 * avg(CASE WHEN abs(f.value - o.value) <= 1e-9 THEN 0.5 WHEN f.value > o.value THEN 1 ELSE 0 END) AS flaky_higher_pct
      FROM v f JOIN v o USING (trait) WHERE f.flaky AND NOT o.flaky GROUP BY 1)
SELECT trait, coalesce(flaky_tests, 0) AS flaky_tests, coalesce(other_tests, 0) AS other_tests, flaky_median, other_median, flaky_higher_pct
FROM (SELECT unnest({list(COUNTED + MEASURED)}) AS trait) LEFT JOIN k USING (trait) LEFT JOIN p USING (trait)"""
