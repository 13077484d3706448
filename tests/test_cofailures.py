"""Pairs of tests failing together, with few and with very many failures in a build."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from suite_analytics.operators.cofailures import tests_failing_together as failing_together


def frame(spark, rows):
    return spark.createDataFrame(rows, "build_id long, test_case_id string, status string")


def expected(rows, min_builds=2):
    builds = {}
    for build, test, status in rows:
        if build is not None and test is not None and status == "Failed":
            builds.setdefault(build, set()).add(test)
    single = Counter(t for tests in builds.values() for t in tests)
    pairs = Counter(p for tests in builds.values() for p in combinations(sorted(tests), 2))
    return sorted((a, b, n, single[a], single[b], n / (single[a] + single[b] - n)) for (a, b), n in pairs.items() if n >= min_builds)


@pytest.mark.parametrize("broad, part, min_builds", [(1000, 500, 2), (6, 3, 2), (0, 2, 3), (3, 1, 2)])
def test_equals_comparing_all_pairs(spark, broad, part, min_builds):
    draw = random.Random(broad)
    rows = [(draw.randint(1, 15), f"test {draw.randint(1, 25)}", draw.choice(["Failed", "Passed", "failed"])) for _ in range(500)]
    rows += [(None, "test 1", "Failed"), (1, None, "Failed"), (2, "Test 1", "Failed"), (3, "Test 1", "Failed"), (2, "test 1 ", "Failed")]
    found = failing_together(frame(spark, rows), min_builds, broad, part)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, min_builds)


def test_a_build_in_which_everything_fails(spark):
    """20,000 tests fail in one build and a few of them elsewhere too; 200 million pairs of that build are no answer."""
    everything = spark.range(20_000).select(F.lit(0).cast("long").alias("build_id"), F.concat(F.lit("t"), "id").alias("test_case_id"), F.lit("Failed").alias("status"))
    alone = spark.range(20_000).select((100 + F.col("id")).alias("build_id"), F.concat(F.lit("t"), "id").alias("test_case_id"), F.lit("Failed").alias("status"))
    few = frame(spark, [(1, "t7", "Failed"), (1, "t9", "Failed"), (1, "other", "Failed"), (2, "t7", "Failed"), (2, "other", "Failed")])
    found = failing_together(everything.union(alone).union(few)).collect()
    assert sorted((r["test_a"], r["test_b"], r["builds_together"]) for r in found) == [("other", "t7", 2), ("t7", "t9", 2)]


def test_one_common_build_is_no_repetition(spark):
    with pytest.raises(ValueError):
        failing_together(frame(spark, []), min_builds=1)
    assert failing_together(frame(spark, [])).collect() == []
