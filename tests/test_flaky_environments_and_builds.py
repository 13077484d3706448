"""Per-environment flakiness, per-build pass rates and arrival delays on small hand-made rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

from suite_analytics.operators import arrivals, builds, flakiness
from suite_analytics.sources.executions import prepare_executions
from tests.helpers import STORE_DDL

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)
AT = dt.datetime(2024, 4, 1, 0, 0, 0)


def store(spark, rows):
    """Rows of (id, minutes after T0 or None, status, test, environment, build); measures fixed."""
    full = [
        (i, None if m is None else T0 + dt.timedelta(minutes=m), st, 1.0, 10.0, 100.0, 50.0, t, e, 1, 1, b, AT)
        for (i, m, st, t, e, b) in rows
    ]
    return spark.createDataFrame(full, STORE_DDL)


def by_environment(spark, rows):
    out = flakiness.flaky_tests_by_environment(prepare_executions(store(spark, rows)))
    return {(r["test_case_id"], r["environment"]): r for r in out.collect()}


def test_scope_everywhere_some_and_environment(spark):
    rows = [
        # E: flaky in both of its environments
        (1, 0, "Passed", "E", "dev", 1), (2, 1, "Failed", "E", "dev", 1),
        (3, 2, "Passed", "E", "qa", 1), (4, 3, "Failed", "E", "qa", 1),
        # S: flaky in dev only; always passes in qa
        (5, 0, "Passed", "S", "dev", 1), (6, 1, "Failed", "S", "dev", 1), (7, 2, "Passed", "S", "qa", 1),
        # V: passes in dev, fails in staging; flaky overall, in no single environment
        (8, 0, "Passed", "V", "dev", 2), (9, 1, "Failed", "V", "staging", 2),
        # P: never fails, so not listed
        (10, 0, "Passed", "P", "dev", 2), (11, 1, "Passed", "P", "qa", 2),
    ]
    got = by_environment(spark, rows)
    assert {k[0] for k in got} == {"E", "S", "V"}
    assert {r["scope"] for k, r in got.items() if k[0] == "E"} == {"everywhere"}
    assert {r["scope"] for k, r in got.items() if k[0] == "S"} == {"some"}
    assert {r["scope"] for k, r in got.items() if k[0] == "V"} == {"environment"}
    assert got[("S", "qa")]["flakiness"] is None
    assert got[("S", "dev")]["flakiness"] == 0.5
    assert got[("S", "dev")]["environments"] == 2 and got[("S", "dev")]["flaky_environments"] == 1


def test_null_environment_is_a_group_and_null_test_is_dropped(spark):
    rows = [
        (1, 0, "Passed", "T", None, 1), (2, 1, "Failed", "T", None, 1),
        (3, 2, "Passed", "T", "dev", 1),
        (4, 3, "Failed", None, "dev", 1), (5, 4, "Passed", None, "dev", 1),
        (6, 5, " Passed", "T", "dev", 1), (7, 6, None, "T", "dev", 1),
    ]
    got = by_environment(spark, rows)
    assert set(got) == {("T", None), ("T", "dev")}
    assert got[("T", None)]["flakiness"] == 0.5
    dev = got[("T", "dev")]
    assert (dev["executions"], dev["passed"], dev["failed"]) == (3, 1, 0)
    assert abs(dev["pass_rate_pct"] - 100.0 / 3) < 1e-9
    assert dev["scope"] == "some"


def test_redelivered_rows_count_once(spark):
    rows = [
        (1, 0, "Passed", "T", "dev", 7), (1, 0, "Passed", "T", "dev", 7),
        (2, 1, "Failed", "T", "dev", 7),
    ]
    got = by_environment(spark, rows)
    assert got[("T", "dev")]["executions"] == 2
    b = builds.build_pass_rate(prepare_executions(store(spark, rows))).collect()
    assert [(r["build_id"], r["executions"], r["passed"], r["failed"]) for r in b] == [(7, 2, 1, 1)]


def test_build_counts_tests_and_failing_tests(spark):
    rows = [
        (1, 5, "Passed", "A", "dev", 1), (2, 6, "Failed", "A", "dev", 1),
        (3, 7, "Passed", "B", "dev", 1), (4, None, "Failed", None, "dev", 1),
        (5, 0, "Error", "C", "qa", 1),
        (6, 9, "Failed", "A", "dev", 2),
        (7, 1, "Failed", "A", "dev", None),
    ]
    got = {r["build_id"]: r for r in builds.build_pass_rate(prepare_executions(store(spark, rows))).collect()}
    assert set(got) == {1, 2}
    one = got[1]
    assert (one["executions"], one["passed"], one["failed"]) == (5, 2, 2)
    assert one["pass_rate_pct"] == 40.0
    # the failed run without a test id fails no named test; the Error run is not a failure
    assert (one["tests"], one["failing_tests"]) == (3, 1)
    assert one["first_run"] == T0 and one["last_run"] == T0 + dt.timedelta(minutes=7)
    two = got[2]
    assert (two["tests"], two["failing_tests"], two["pass_rate_pct"]) == (1, 1, 0.0)


def test_hot_build_and_partitioning_do_not_change_results(spark):
    hot = [(i, i % 50, "Passed" if i % 3 else "Failed", f"t{i % 7}", "dev", 1) for i in range(600)]
    cold = [(1000 + i, i, "Passed", f"t{i}", "qa", 2 + i) for i in range(5)]
    df = prepare_executions(store(spark, hot + cold))
    one = sorted(map(tuple, builds.build_pass_rate(df).collect()))
    many = sorted(map(tuple, builds.build_pass_rate(df.repartition(13)).collect()))
    assert one == many
    assert one[0][:4] == (1, 600, 400, 200)


def arrivals_store(spark, rows):
    """Rows of (id, run start or None, environment, arrival); other columns fixed."""
    full = [(i, ts, "Passed", 1.0, 10.0, 100.0, 50.0, "T", e, 1, 1, 1, at) for (i, ts, e, at) in rows]
    return spark.createDataFrame(full, STORE_DDL)


def test_late_arrivals_read_the_run_time_as_utc_in_any_session_zone(spark):
    utc = dt.timezone.utc
    # 01:30 on 2024-11-03 happens twice in Los Angeles; read as UTC it is one instant
    run = dt.datetime(2024, 11, 3, 1, 30, 0, 250000)
    rows = [
        (1, run, "dev", dt.datetime(2024, 11, 3, 3, 30, 0, 250000, tzinfo=utc)),  # 2 hours
        (1, run, "dev", dt.datetime(2024, 11, 3, 3, 30, 0, 250000, tzinfo=utc)),  # redelivered copy
        (2, run, "dev", dt.datetime(2024, 11, 5, 1, 30, 0, 250000, tzinfo=utc)),  # 48 hours, late
        (3, run, None, dt.datetime(2024, 11, 4, 1, 30, 0, 250000, tzinfo=utc)),  # exactly 24 hours, not late
        (4, None, "dev", dt.datetime(2024, 11, 9, tzinfo=utc)),  # no run time: no day, no delay
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = {
            r["environment"]: r
            for r in arrivals.late_arrival_profile(prepare_executions(arrivals_store(spark, rows))).collect()
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert set(got) == {"dev", None}
    dev = got["dev"]
    assert (dev["run_date"], dev["executions"], dev["late_executions"]) == (run.date(), 2, 1)
    assert dev["late_pct"] == 50.0
    assert abs(dev["avg_delay_hours"] - 25.0) < 1e-9 and abs(dev["max_delay_hours"] - 48.0) < 1e-9
    assert got[None]["late_executions"] == 0 and abs(got[None]["max_delay_hours"] - 24.0) < 1e-9
