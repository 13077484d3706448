"""Since when a test has been failing, on small hand-made rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

from suite_analytics.operators import failures
from suite_analytics.sources.executions import prepare_executions
from tests.helpers import STORE_DDL

DAY0 = dt.datetime(2024, 2, 1, 8, 0, 0)
AT = dt.datetime(2024, 4, 1, 0, 0, 0)


def store(spark, rows):
    """Rows of (id, day offset, status, test, build, lines added, lines removed); measures fixed."""
    full = [
        (i, DAY0 + dt.timedelta(days=d), st, 1.0, 10.0, 100.0, 50.0, t, "dev", a, r, b, AT)
        for (i, d, st, t, b, a, r) in rows
    ]
    return spark.createDataFrame(full, STORE_DDL)


def day(offset: int) -> dt.date:
    return (DAY0 + dt.timedelta(days=offset)).date()


def test_sequence_starts_after_the_last_day_that_did_not_fail(spark):
    rows = [
        # X: passes on day 0, fails on days 1, 3 and 5 (day 2 and 4 it did not run)
        (1, 0, "Passed", "X", 10, 1, 1),
        (2, 1, "Failed", "X", 11, 30, 10), (3, 1, "Failed", "X", 12, 10, None), (4, 1, "Failed", "X", 11, 0, 0),
        (5, 3, "Failed", "X", 13, 1, 1), (6, 3, "Error", "X", 13, 1, 1),
        (7, 5, "Failed", "X", 14, 1, 1),
        # Y: its latest day passes, so it is not failing now
        (8, 0, "Failed", "Y", 20, 1, 1), (9, 1, "Passed", "Y", 20, 1, 1),
        # Z: fails on every day it ran; its first day has no build id and no change size
        (10, 0, "Failed", "Z", None, None, 3), (11, 2, "Failed", "Z", 30, 2, 2),
        # W: its latest day has only an Error and a null status, which is not a failing day
        (12, 0, "Failed", "W", 40, 1, 1), (13, 1, "Error", "W", 40, 1, 1), (14, 1, None, "W", 40, 1, 1),
        # V: a day with both outcomes breaks the sequence
        (15, 0, "Failed", "V", 50, 1, 1), (16, 1, "Failed", "V", 50, 1, 1), (17, 1, "Passed", "V", 50, 1, 1),
        (18, 2, "Failed", "V", 51, 4, 4),
        # runs without a test id belong to no test
        (19, 2, "Failed", None, 60, 1, 1),
    ]
    rows.append((3, 1, "Failed", "X", 12, 10, None))  # a redelivered copy counts once
    got = {r["test_case_id"]: r for r in failures.failing_since(prepare_executions(store(spark, rows))).collect()}
    assert set(got) == {"X", "Z", "V"}
    x = got["X"]
    # runs on days 1, 3 and 5: three, two (the Error run counts as a run) and one
    assert (x["failing_since"], x["last_day"], x["failing_days"], x["runs_since"]) == (day(1), day(5), 3, 6)
    # day 1: three runs over builds 11 and 12; change sizes 40 and 0 (the third lacks one)
    assert (x["first_day_runs"], x["first_day_builds"], x["first_day_mean_lines_changed"]) == (3, 2, 20.0)
    z = got["Z"]
    assert (z["failing_since"], z["failing_days"], z["first_day_builds"]) == (day(0), 2, 0)
    assert z["first_day_mean_lines_changed"] is None
    v = got["V"]
    assert (v["failing_since"], v["last_day"], v["failing_days"], v["first_day_mean_lines_changed"]) == (
        day(2), day(2), 1, 8.0
    )


def test_partitioning_does_not_change_the_answer(spark):
    rows = [(i, i % 20, "Failed" if i % 20 >= 12 else "Passed", "T", 100 + i % 20, i % 7, 1) for i in range(400)]
    df = prepare_executions(store(spark, rows))
    one = sorted(map(tuple, failures.failing_since(df).collect()))
    many = sorted(map(tuple, failures.failing_since(df.repartition(9)).collect()))
    assert one == many and one[0][1:4] == (day(12), day(19), 8)
