"""Quarantine stays, load of environments and test order against plain walks over made-up runs."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from suite_analytics.operators.load import parallel_load_impact
from suite_analytics.operators.priorities import prioritize_tests
from suite_analytics.operators.quarantine import quarantine_flaky_tests

MONDAY = dt.date(2024, 1, 1)


def test_stays_equal_a_walk_over_the_weeks(spark):
    draw = random.Random(3)
    rows = [(t, MONDAY + dt.timedelta(days=draw.randint(0, 139)), draw.choice(["Passed", "Passed", "Failed", "Skipped", None]))
            for t in map("t{}".format, range(30)) for _ in range(40)]
    expected = []
    for test in {r[0] for r in rows}:
        weeks = defaultdict(list)
        for t, day, status in rows:
            if t == test:
                weeks[day - dt.timedelta(days=day.weekday())].append(status)
        stay = None
        for week, seen in sorted(weeks.items()):
            passed, failed = seen.count("Passed"), seen.count("Failed")
            if stay:
                stay[3], stay[4] = stay[3] + len(seen), stay[4] + failed
                if passed and not failed:
                    stay[2] = week + dt.timedelta(days=7)
                    expected.append(tuple(stay))
                    stay = None
            elif min(passed, failed) / len(seen) > 0.4:
                stay = [test, week + dt.timedelta(days=7), None, 0, 0]
        if stay:
            expected.append(tuple(stay))
    odd = [(None, MONDAY, "Failed"), ("t1", None, "Failed")]
    found = quarantine_flaky_tests(spark.createDataFrame(rows + odd, "test_case_id string, run_date date, status string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str) and len(expected) > 20


def test_load_equals_comparing_all_runs(spark):
    draw = random.Random(4)
    start = dt.datetime(2024, 3, 31, 0, 30)
    lengths = [None, math.inf, -5.0, 0.0, 0.0004, 0.5, 60.0, 3600.0, 9000.0, 1e300]
    rows = [(draw.choice(["a", "A", "b"]), start + dt.timedelta(minutes=draw.randint(0, 300)), draw.choice(lengths), draw.choice(["Passed", None]))
            for _ in range(300)]
    lasts = lambda d: d is not None and math.isfinite(d) and round(d, 3) > 0
    groups = defaultdict(list)
    for i, (place, at, length, status) in enumerate(rows):
        others = sum(p == place and lasts(d) and s <= at and (at - s).total_seconds() < round(d, 3)
                     for j, (p, s, d, _) in enumerate(rows) if j != i)
        groups[place, others].append((status, length))
    found = parallel_load_impact(spark.createDataFrame(
        rows + [(None, start, 1.0, "Passed"), ("a", None, 1.0, "Passed")], "environment string, ts timestamp_ntz, duration double, status string"))
    found = {(r[0], r[1]): tuple(r)[2:] for r in found.collect()}
    assert found.keys() == groups.keys()
    for key, seen in groups.items():
        finite = [d for _, d in seen if d is not None and math.isfinite(d)]
        assert found[key] == (len(seen), pytest.approx(100 * sum(s == "Passed" for s, _ in seen) / len(seen)),
                              pytest.approx(sum(finite) / len(finite)) if finite else None)


def test_load_reads_the_runs_once(spark):
    read = spark.sparkContext.accumulator(0)
    rows = [("a", dt.datetime(2024, 1, 1, 9) + dt.timedelta(minutes=i), 90.0, "Passed") for i in range(50)]
    counted = spark.sparkContext.parallelize(rows, 2).map(lambda row: read.add(1) or row)
    found = parallel_load_impact(spark.createDataFrame(counted, "environment string, ts timestamp_ntz, duration double, status string"))
    assert sorted((r.others_running, r.executions) for r in found.collect()) == [(0, 1), (1, 49)]
    assert read.value == len(rows)


def test_likely_failures_come_first_and_later_builds_change_nothing(spark):
    draw = random.Random(5)
    rows = [(build, f"t{t}", MONDAY + dt.timedelta(days=build // 3), "Failed" if draw.random() < t / 20 else "Passed")
            for build in range(60) for t in range(20)]
    frame = lambda r: spark.createDataFrame(r, "build_id long, test_case_id string, run_date date, status string")
    found = prioritize_tests(frame(rows + [(None, "t1", MONDAY, "Failed"), (99, "t1", None, "Failed")])).collect()
    assert len(found) == 1200 and all(0 <= r.fail_chance <= 1 for r in found)
    builds = defaultdict(list)
    for r in sorted(found, key=lambda r: r.position):
        builds[r.build_id].append(r)
    assert all([r.position for r in b] == list(range(1, 21)) for b in builds.values())
    pairs = [x.position < y.position for b in builds.values() if b[0].build_id > 2 for x in b for y in b if x.failed and not y.failed]
    assert sum(pairs) > 0.7 * len(pairs)
    changed = prioritize_tests(frame([(b, t, d, "Failed" if b >= 30 else s) for b, t, d, s in rows])).collect()
    before = lambda result: {(r.build_id, r.test_case_id): r.fail_chance for r in result if r.build_id < 33}
    assert before(found) == before(changed)
