"""Plans for parallel runners: every test once, and loads that differ by at most the longest test."""

from __future__ import annotations

import random

import pytest

from suite_analytics.operators.runners import plan_parallel_runs


def loads(plan, runners):
    total = dict.fromkeys(range(1, runners + 1), 0.0)
    for row in plan:
        total[row["runner"]] += row["avg_duration"] or 0.0
    return total.values()


DURATIONS = {
    "skewed": lambda draw: draw.paretovariate(0.7),
    "equal": lambda draw: 5.0,
    "mostly zero": lambda draw: draw.choice([0.0, 0.0, 0.0, 9.0]),
}


@pytest.mark.parametrize("singly", [0, 13, 10_000])
@pytest.mark.parametrize("kind", DURATIONS)
def test_loads_differ_by_at_most_the_longest_test(spark, kind, singly):
    draw = random.Random(1)
    rows = [(f"test {i}", DURATIONS[kind](draw)) for i in range(803)]
    plan = plan_parallel_runs(spark.createDataFrame(rows, "test_case_id string, duration double").repartition(7), 8, singly).collect()
    assert sorted(r["test_case_id"] for r in plan) == sorted(t for t, _ in rows)
    found = loads(plan, 8)
    assert max(found) - min(found) <= max(d for _, d in rows) + 1e-6


def test_long_tests_get_runners_of_their_own(spark):
    rows = [("long", 100.0)] + [(f"short {i}", 1.0) for i in range(700)]
    plan = plan_parallel_runs(spark.createDataFrame(rows, "test_case_id string, duration double")).collect()
    assert set(loads(plan, 8)) == {100.0}


def test_unusable_durations_and_few_tests(spark):
    rows = [("a", None), ("a", -1.0), ("b", float("inf")), ("b", 4.0), ("b", 2.0), ("a ", 0.0), (None, 7.0)]
    plan = plan_parallel_runs(spark.createDataFrame(rows, "test_case_id string, duration double"), runners=8).collect()
    assert {r["test_case_id"]: r["avg_duration"] for r in plan} == {"a": None, "b": 3.0, "a ": 0.0}
    assert all(1 <= r["runner"] <= 8 for r in plan)
    assert plan_parallel_runs(spark.createDataFrame([], "test_case_id string, duration double")).collect() == []
