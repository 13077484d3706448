"""Edge cases on small hand-made execution rows (all values made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from suite_analytics.functions.tdist import t975, t_quantile
from suite_analytics.operators import changes, flakiness, forecast, health, trend
from suite_analytics.sources.executions import prepare_executions
from tests.helpers import STORE_DDL

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)
AT = dt.datetime(2024, 4, 1, 0, 0, 0)


def store(spark, rows):
    """Rows of (id, ts, status, duration, test, env, added, removed); other measures fixed."""
    full = [
        (i, ts, st, d, 10.0, 100.0, 50.0, t, e, a, r, 1, AT) for (i, ts, st, d, t, e, a, r) in rows
    ]
    return spark.createDataFrame(full, STORE_DDL)


@pytest.fixture()
def runs(spark):
    rows = [
        (1, T0, "Passed", 1.0, "A", "dev", 0, 0),
        (1, T0, "Passed", 1.0, "A", "dev", 0, 0),  # redelivered copy
        (2, T0, "Failed", 3.0, "A", "dev", 5, 5),
        (3, T0 + dt.timedelta(days=2), "passed", float("nan"), "B", "QA", 10, 1),
        (4, T0 + dt.timedelta(days=2), None, 2.0, "B", "qa", 100, 1),
        (5, T0 + dt.timedelta(days=3), "Failed", 0.0, None, None, -1, 0),
        (6, None, "Passed", None, "C ", "prod ", None, 3),
    ]
    return prepare_executions(store(spark, rows))


def test_dedup_and_nan(runs):
    assert runs.count() == 6
    row = runs.where("execution_id = 3").first()
    assert row["duration"] is None
    assert runs.where("execution_id = 6").first()["run_date"] is None


def test_rate_keeps_null_and_other_statuses(runs):
    s = health.overall_summary(runs).first()
    assert s["executions"] == 6
    assert s["pass_rate_pct"] == pytest.approx(100 * 2 / 6)
    assert s["min_duration"] == 0.0 and s["duration_ratio"] is None


def test_status_distribution_exact_text(runs):
    got = {r["status"]: r["executions"] for r in health.status_distribution(runs).collect()}
    assert got == {"Passed": 2, "Failed": 2, "passed": 1}


def test_flakiness_bounds_and_keys(runs):
    oc = {r["test_case_id"]: r for r in flakiness.outcome_counts(runs).collect()}
    assert set(oc) == {"A", "B", "C "}
    assert oc["A"]["is_flaky"] and not oc["B"]["is_flaky"]
    scores = flakiness.flakiness_scores(runs).collect()
    assert all(0 < r["flakiness"] <= 0.5 for r in scores)
    summary = flakiness.flakiness_summary(runs).first()
    assert summary["tests"] == 3 and summary["flaky_tests"] == 1 and summary["flakiest_test"] == "A"
    conc = flakiness.flakiness_concentration(runs).first()
    assert conc["top_tests"] == 0 and conc["share_pct"] == 0.0


def test_no_flaky_tests(spark):
    runs = prepare_executions(store(spark, [(1, T0, "Passed", 1.0, "A", "dev", 0, 0)]))
    s = flakiness.flakiness_summary(runs).first()
    assert s["flaky_tests"] == 0 and s["flakiest_test"] is None and s["mean_flakiness"] is None
    assert flakiness.flakiness_concentration(runs).first()["share_pct"] is None
    assert flakiness.top_flaky_tests(runs).count() == 0


def test_bucket_edges(spark):
    sizes = [(0, 0), (10, 0), (11, 0), (50, 0), (51, 0), (100, 0), (101, 0), (500, 0), (501, 0), (-1, 0)]
    rows = [(i, T0, "Passed", 1.0, "A", "dev", a, r) for i, (a, r) in enumerate(sizes)]
    b = changes.bucket_changes(prepare_executions(store(spark, rows)))
    got = [r["bucket_index"] for r in b.orderBy("execution_id").collect()]
    assert got == [1, 1, 2, 2, 3, 3, 4, 4, 5, None]
    labels = [r["bucket"] for r in b.orderBy("execution_id").collect()]
    assert labels[-2:] == ["500+", None] and labels[6] == "101-500"


def test_empty_bucket_and_all_passed(spark):
    rows = [(i, T0, "Passed", 1.0, "A", "dev", i, 0) for i in range(5)]
    runs = prepare_executions(store(spark, rows))
    impact = changes.change_impact(runs).orderBy("bucket_index").collect()
    assert len(impact) == 5 and impact[1]["executions"] == 0 and impact[1]["pass_rate_pct"] is None
    advice = changes.change_advice(runs).orderBy("bucket_index").collect()
    assert advice[4]["level"] == "low" and advice[4]["should_split"] is False
    assert changes.change_summary(runs).first()["large_is_worse"] is False
    assert changes.change_correlation(runs).first()["correlation"] is None


def test_large_change_must_exceed_100(runs):
    with pytest.raises(ValueError):
        changes.bucket_changes(runs, 80)


def test_day_index_ignores_gaps(runs):
    daily = trend.daily_pass_rate(runs).orderBy("run_date").collect()
    assert [r["day_index"] for r in daily] == [0, 1, 2]
    assert [r["run_date"] for r in daily] == [dt.date(2024, 3, 1), dt.date(2024, 3, 3), dt.date(2024, 3, 4)]


def test_one_and_two_day_forecasts(spark):
    one = prepare_executions(store(spark, [(1, T0, "Passed", 1.0, "A", "dev", 0, 0)]))
    fit = trend.pass_rate_trend(trend.daily_pass_rate(one)).first()
    assert fit["slope"] == 0.0 and fit["intercept"] == 100.0 and fit["direction"] == "declining"
    two = prepare_executions(
        store(spark, [(1, T0, "Passed", 1.0, "A", "dev", 0, 0), (2, T0 + dt.timedelta(days=1), "Failed", 1.0, "A", "dev", 0, 0)])
    )
    f = forecast.forecast_intervals(trend.daily_pass_rate(two)).orderBy("step").collect()
    assert len(f) == 30 and f[0]["margin"] is None and f[0]["predicted_pct"] == pytest.approx(-100.0)
    assert f[0]["forecast_date"] == dt.date(2024, 3, 3)
    assert forecast.forecast_targets(trend.daily_pass_rate(two)).first()["contingency_pct"] is None


def test_margins_grow_with_step(runs):
    f = forecast.forecast_intervals(trend.daily_pass_rate(runs)).orderBy("step").collect()
    margins = [r["margin"] for r in f]
    assert all(m is not None for m in margins)
    assert all(a <= b for a, b in zip(margins, margins[1:]))


def test_t_quantiles(spark):
    assert t_quantile(0.975, 1) == pytest.approx(12.706204736, abs=1e-8)
    assert t_quantile(0.975, 10) == pytest.approx(2.228138852, abs=1e-8)
    df = spark.range(1, 400).select(F.col("id").cast("int").alias("dof"))
    got = {r["dof"]: r["t"] for r in df.select("dof", t975(F.col("dof")).alias("t")).collect()}
    for k in (1, 2, 30, 200, 201, 399):
        assert got[k] == pytest.approx(t_quantile(0.975, k), abs=1e-9)


def test_extremes_ties_and_both_sides(runs):
    ex = health.duration_extremes(runs, 5).collect()
    fastest = [r["test_case_id"] for r in ex if r["side"] == "fastest"]
    slowest = [r["test_case_id"] for r in ex if r["side"] == "slowest"]
    # A and B both average 2.0 s (B's NaN is skipped): the smaller id wins on both sides,
    # and C, with no duration at all, comes last on both sides.
    assert fastest == ["A", "B", "C "] and slowest == ["A", "B", "C "]


def test_results_survive_repartitioning(runs):
    a = sorted(flakiness.outcome_counts(runs).collect())
    b = sorted(flakiness.outcome_counts(runs.repartition(7)).collect())
    assert a == b


def test_unique_store_skips_dedup_and_agrees(spark):
    rows = [(i, T0, "Passed" if i % 2 else "Failed", 1.0, "A", "dev", 1, 1) for i in range(6)]
    unique = store(spark, rows)
    a = flakiness.outcome_counts(prepare_executions(unique, ("status", "test_case_id"), unique=True)).collect()
    b = flakiness.outcome_counts(prepare_executions(unique, ("status", "test_case_id"))).collect()
    assert a == b
