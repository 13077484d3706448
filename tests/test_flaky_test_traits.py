"""Traits of flaky tests against medians and pairs taken one by one over made-up runs."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from statistics import median

import pytest

from suite_analytics.operators.traits import COUNTED, MEASURED, flaky_test_traits

SCHEMA = "execution_id long, status string, test_case_id string, environment string, " + ", ".join(f"{m} double" for m in MEASURED)


def made_up_runs() -> list[tuple]:
    """Tests of 1 to 40 runs, with missing and infinite values, equal values, and runs without a test or environment."""
    draw = random.Random(6)
    values = [None, math.inf, -math.inf, math.nan, -1.0, 0.0, *(draw.uniform(0, 9) for _ in range(30))]
    tests = [t for i in range(25) for t in [f"t{i}"] * draw.randint(1, 40)] + [None] * 20 + ["t99"]
    rows = [(draw.choice(["Passed", "Passed", "Failed", "Skipped", None]), t, draw.choice(["a", "A", None]), *(draw.choice(values) for _ in MEASURED))
            for t in tests[:-1]] + [("Passed", "t99", None, *[None] * len(MEASURED))]
    return [(i, *row) for i, row in enumerate(rows)]


def one_by_one(rows: list[tuple]) -> dict[str, tuple]:
    runs = defaultdict(list)
    for _, status, test, *rest in rows:
        if test is not None:
            runs[test].append((status, *rest))
    kinds = {trait: {True: [], False: []} for trait in COUNTED + MEASURED}
    for of_test in runs.values():
        flaky = {"Passed", "Failed"} <= {r[0] for r in of_test}
        kinds["executions"][flaky].append(len(of_test))
        kinds["environments"][flaky].append(len({r[1] for r in of_test} - {None}))
        for k, trait in enumerate(MEASURED, 2):
            if finite := [r[k] for r in of_test if r[k] is not None and math.isfinite(r[k])]:
                kinds[trait][flaky].append(median(finite))
    found = {}
    for trait, kind in kinds.items():
        won = [0.5 if abs(f - o) <= 1e-9 else float(f > o) for f in kind[True] for o in kind[False]]
        found[trait] = (len(kind[True]), len(kind[False]), median(kind[True]), median(kind[False]), 100 * sum(won) / len(won))
    return found


@pytest.mark.parametrize("partitions", ["1", "8", "200"])
def test_traits_equal_comparing_all_tests(spark, partitions):
    """The more partitions, the more tests have too many runs for one task: none, some and all of them."""
    rows = made_up_runs()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r[0]: tuple(r)[1:] for r in flaky_test_traits(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = one_by_one(rows)
    assert found.keys() == expected.keys()
    for trait, figures in expected.items():
        assert found[trait] == pytest.approx(figures), trait


def test_traits_of_no_runs(spark):
    found = flaky_test_traits(spark.createDataFrame([], SCHEMA)).collect()
    assert sorted(map(tuple, found)) == sorted((trait, 0, 0, None, None, None) for trait in COUNTED + MEASURED)


def test_traits_read_the_runs_once(spark):
    read = spark.sparkContext.accumulator(0)
    rows = made_up_runs()
    counted = spark.sparkContext.parallelize(rows, 2).map(lambda row: read.add(1) or row)
    assert flaky_test_traits(spark.createDataFrame(counted, SCHEMA)).count() == 7
    assert read.value == len(rows)
