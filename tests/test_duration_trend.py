"""Duration trend per test on small hand-made rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

from suite_analytics.operators import durations
from suite_analytics.sources.executions import prepare_executions
from tests.helpers import STORE_DDL

DAY0 = dt.datetime(2024, 1, 1, 10, 0, 0)
AT = dt.datetime(2024, 4, 1, 0, 0, 0)


def store(spark, rows):
    """Rows of (id, day offset or None, duration, test); other columns fixed."""
    full = [
        (i, None if d is None else DAY0 + dt.timedelta(days=d), "Passed", dur, 10.0, 100.0, 50.0, t, "dev", 1, 1, 1, AT)
        for (i, d, dur, t) in rows
    ]
    return spark.createDataFrame(full, STORE_DDL)


def trend(spark, rows):
    out = durations.duration_trend(prepare_executions(store(spark, rows)))
    return {r["test_case_id"]: r for r in out.collect()}


def test_slope_uses_calendar_days_and_daily_means(spark):
    rows = [
        (1, 0, 10.0, "A"),
        # a burst of runs on day 1 counts as one daily mean of 12
        (2, 1, 11.0, "A"), (3, 1, 13.0, "A"), (4, 1, 12.0, "A"), (5, 1, 12.0, "A"),
        # day 2 missing; day 3 is three calendar days after day 0
        (6, 3, 18.0, "A"),
        # a day whose runs lack a duration does not count
        (7, 5, float("nan"), "A"), (8, 5, None, "A"),
        # a run without a run time does not count
        (9, None, 100.0, "A"),
        (10, 0, 5.0, "B"), (11, 0, 7.0, "B"),
        (12, 2, 3.0, None),
    ]
    got = trend(spark, rows)
    assert set(got) == {"A", "B"}
    a = got["A"]
    assert a["days"] == 3 and a["first_day"] == DAY0.date() and a["last_day"] == (DAY0 + dt.timedelta(days=3)).date()
    # daily means (0, 10), (1, 12), (3, 18): Sxy / Sxx = (114 / 9) / (42 / 9); one point per run would give 480 / 174
    assert abs(a["slope_sec_per_day"] - 19.0 / 7) < 1e-9
    assert abs(a["change_sec"] - 3 * 19.0 / 7) < 1e-9
    assert abs(a["mean_daily_duration"] - 40.0 / 3) < 1e-9
    b = got["B"]
    assert b["days"] == 1 and b["slope_sec_per_day"] is None and b["change_sec"] is None


def test_redelivered_runs_and_partitioning_do_not_change_the_line(spark):
    rows = [(i, i % 10, 1.0 + 0.5 * (i % 10), "T") for i in range(200)]
    df = prepare_executions(store(spark, rows + rows[:30]))
    one = durations.duration_trend(df).collect()
    many = durations.duration_trend(df.repartition(11)).collect()
    assert len(one) == 1 and abs(one[0]["slope_sec_per_day"] - 0.5) < 1e-9
    assert abs(one[0]["slope_sec_per_day"] - many[0]["slope_sec_per_day"]) < 1e-12
