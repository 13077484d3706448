"""Properties of the per-test analyses over random made-up executions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from suite_analytics.operators import failures, flakiness
from suite_analytics.sources.executions import prepare_executions
from tests.helpers import STORE_DDL

STATUSES = st.sampled_from(["Passed", "Failed", "Skipped", "passed", " Passed", None])
ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), STATUSES), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=5))
def test_outcomes_match_a_plain_count(spark, rows, parts):
    t0 = dt.datetime(2024, 1, 1)
    at = dt.datetime(2024, 1, 2)
    store = spark.createDataFrame(
        [(i, t0, s, 1.0, 1.0, 1.0, 1.0, t, "dev", 1, 1, 1, at) for i, (t, s) in enumerate(rows)], STORE_DDL
    ).repartition(parts)
    got = {r["test_case_id"]: r for r in flakiness.outcome_counts(prepare_executions(store)).collect()}
    want = {}
    for t, s in rows:
        if t is None:
            continue
        n, p, f = want.get(t, (0, 0, 0))
        want[t] = (n + 1, p + (s == "Passed"), f + (s == "Failed"))
    assert {k: (r["executions"], r["passed"], r["failed"]) for k, r in got.items()} == want
    for r in flakiness.flakiness_scores(prepare_executions(store)).collect():
        assert 0 < r["flakiness"] <= 0.5


DAYS = st.integers(min_value=0, max_value=6)
DAY_ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), DAYS, STATUSES, st.sampled_from([1, 2, None])),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=DAY_ROWS, parts=st.integers(min_value=1, max_value=5))
def test_failing_since_matches_a_day_by_day_walk(spark, rows, parts):
    t0 = dt.datetime(2024, 1, 1, 12)
    at = dt.datetime(2024, 2, 1)
    store = spark.createDataFrame(
        [
            (i, t0 + dt.timedelta(days=d), s, 1.0, 1.0, 1.0, 1.0, t, "dev", i % 5, 1, b, at)
            for i, (t, d, s, b) in enumerate(rows)
        ],
        STORE_DDL,
    ).repartition(parts)
    got = {
        r["test_case_id"]: (r["failing_since"], r["last_day"], r["failing_days"], r["runs_since"], r["first_day_builds"])
        for r in failures.failing_since(prepare_executions(store)).collect()
    }
    # Walk each test's run days from the latest one back while they fail.
    per_day: dict = {}
    for t, d, s, b in rows:
        if t is None:
            continue
        runs, passed, failed, builds = per_day.setdefault((t, d), [0, 0, 0, set()])
        per_day[(t, d)] = [runs + 1, passed + (s == "Passed"), failed + (s == "Failed"), builds | ({b} - {None})]
    want = {}
    for t in {t for t, _ in per_day}:
        days = sorted(d for u, d in per_day if u == t)
        streak = []
        for d in reversed(days):
            runs, passed, failed, _ = per_day[(t, d)]
            if not (failed >= 1 and passed == 0):
                break
            streak.append(d)
        if streak:
            first = min(streak)
            want[t] = (
                (t0 + dt.timedelta(days=first)).date(),
                (t0 + dt.timedelta(days=max(streak))).date(),
                len(streak),
                sum(per_day[(t, d)][0] for d in streak),
                len(per_day[(t, first)][3]),
            )
    assert got == want
