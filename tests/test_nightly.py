"""Nightly reports over made-up result files: a walk over the files gives the same figures, also after a stop."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from suite_analytics.plans import nightly, upserts
from tests.test_uploads import lines_df, uploads_df

HEADER = "timestamp,status,duration,cpu_usage,memory_usage,response_time,Test_CASE_ID,environment,lines_added,lines_removed"
FIRST = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)


def made_up_files(seed: int):
    """(upload_id, file name, received at, good, [(test, status)]) of files over six days, with resends and bad ones."""
    draw = random.Random(seed)
    return [(u, f"f{draw.randint(0, 14)}.csv", FIRST + dt.timedelta(hours=draw.randint(0, 143)), draw.random() < 0.7,
             [(draw.choice(["", "t1", "t2", "T2", "t3", "t4"]), draw.choice(["Passed", "Passed", "Failed", "passed"]))
              for _ in range(draw.randint(0, 4))]) for u in range(30)]


def frames(spark, files):
    lines = {u: [HEADER if good else HEADER.replace("status", "state")] + [f"2024-03-01 10:00:00,{s},1,1,1,1,{t},dev,1,1" for t, s in rows]
             for u, _, _, good, rows in files}
    return lines_df(spark, lines), uploads_df(spark, [(u, name, at) for u, name, at, _, _ in files])


def walk(files):
    seen, runs, rejected, report = set(), [], {}, {}
    for _, name, at, good, rows in sorted(files, key=lambda f: (f[2], f[0])):
        day = at.date()
        rejected[day] = rejected.get(day, 0) + (not good)
        if good and name not in seen:
            seen.add(name)
            runs += rows
        outcomes = {t: {s for x, s in runs if x == t} for t, _ in runs if t}
        report[day] = (day, rejected[day], len(runs), pytest.approx(100 * sum(s == "Passed" for _, s in runs) / len(runs)) if runs else None,
                       len(outcomes), sum({"Passed", "Failed"} <= o for o in outcomes.values()))
    return [report[day] for day in sorted(report)]


def rows_of(report):
    return [tuple(r) for r in report.orderBy("report_date").collect()]


def test_nights_one_by_one_and_at_once_equal_a_walk(spark, scratch):
    files = made_up_files(1)
    lines, uploads = frames(spark, files)
    assert rows_of(nightly.nightly_report(spark, lines, uploads, f"{scratch}/once")) == walk(files)
    for days in (2, 4, 6):
        known = [f for f in files if f[2] < FIRST + dt.timedelta(days=days)]
        report = nightly.nightly_report(spark, *frames(spark, known), f"{scratch}/nights")
        assert rows_of(report) == walk(known)
    reasons = nightly.rejected_uploads(spark, f"{scratch}/nights").collect()
    assert {r.upload_id for r in reasons} == {f[0] for f in files if not f[3]}
    assert {r.reason for r in reasons} == {"missing columns: status"}


def test_a_stopped_night_is_finished_by_the_next(spark, scratch):
    files = made_up_files(2)
    known = [f for f in files if f[2] < FIRST + dt.timedelta(days=3)]
    upserts.merge_uploads(spark, *frames(spark, known), f"{scratch}/executions", 1)  # stops before the counts
    assert rows_of(nightly.nightly_report(spark, *frames(spark, files), scratch)) == walk(files)


def test_no_uploads(spark, scratch):
    assert rows_of(nightly.nightly_report(spark, *frames(spark, []), scratch)) == []
