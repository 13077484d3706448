"""Predicted resource use: rolling models that never see the month they predict."""

from __future__ import annotations

import datetime
import math
import random
import statistics

import pytest

from suite_analytics.operators.resources import predict_resource_use

COLUMNS = ("execution_id long, run_date date, test_case_id string, environment string, lines_changed long, "
           "duration double, cpu_usage double, memory_usage double")


def history(seed: int = 1, n: int = 1200) -> list[tuple]:
    """Four months of runs whose duration depends on the test; made up for the test."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        test = draw.randint(0, 19)
        day = datetime.date(2024, 1, 1) + datetime.timedelta(days=draw.randint(0, 120))
        rows.append((i, day, f"t{test}", draw.choice(["qa", "prod"]), draw.randint(0, 900),
                     math.exp(test / 4) * draw.lognormvariate(0, 0.3), draw.gauss(40 + test, 5), draw.gauss(1000, 50)))
    return rows


def predictions(spark, rows):
    found = predict_resource_use(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(found) == len(rows)
    return {r["execution_id"]: r for r in found}


def test_own_and_later_months_change_no_prediction(spark):
    rows = history()
    changed = [r if r[1].month < 3 else (*r[:5], r[5] * 100 + 7, None, r[7] * -3) for r in rows]
    before, after = predictions(spark, rows), predictions(spark, changed)
    for r in rows:
        if r[1].month <= 3:
            for metric in ("predicted_duration", "predicted_cpu_usage", "predicted_memory_usage"):
                assert before[r[0]][metric] == pytest.approx(after[r[0]][metric]) or r[1].month == 1


def test_predictions_beat_the_median_of_earlier_months(spark):
    rows = history()
    found = predictions(spark, rows)
    for month in (2, 3, 4):
        now = [r for r in rows if r[1].month == month]
        usual = statistics.median(r[5] for r in rows if r[1].month < month)
        error = statistics.median(abs(found[r[0]]["predicted_duration"] - r[5]) for r in now)
        assert error < 0.5 * statistics.median(abs(usual - r[5]) for r in now)


def test_first_month_missing_inputs_and_unseen_tests(spark):
    day = datetime.date(2024, 5, 20)
    rows = history() + [
        (5001, None, "t1", "qa", 3, 1.0, 1.0, 1.0), (5002, day, "new", "elsewhere", None, None, None, None), (5003, day, None, None, None, 1.0, 1.0, 1.0)]
    found = predictions(spark, rows)
    assert all(found[r[0]]["predicted_duration"] is None and found[r[0]]["deviates"] is None for r in rows if r[1] is None or r[1].month == 1)
    assert all(found[i]["predicted_duration"] > 0 and found[i]["deviates"] is False for i in (5002, 5003))


def test_metric_without_earlier_values(spark):
    first, second = datetime.date(2024, 1, 5), datetime.date(2024, 2, 5)
    rows = [(1, first, "t", "qa", 1, 2.0, None, float("inf")), (2, second, "t", "qa", 1, 2.0, 5.0, 5.0)]
    row = predictions(spark, rows)[2]
    assert row["predicted_duration"] is not None and row["predicted_cpu_usage"] is None and row["predicted_memory_usage"] is None


def test_only_runs_far_above_their_prediction_deviate(spark):
    """With one kind of run the model is a constant, so the limit can be computed by hand."""
    values = [9.0, 10.0, 11.0, 10.0, 12.0, 8.0]
    january, february = datetime.date(2024, 1, 3), datetime.date(2024, 2, 5)
    rows = [(i, january, None, None, None, v, None, None) for i, v in enumerate(values)]
    level = math.sinh(statistics.fmean(map(math.asinh, values)))
    limit = level + 3 * statistics.pstdev(values)
    rows += [(10, february, None, None, None, limit - 0.01, None, None), (11, february, None, None, None, limit + 0.01, None, None),
             (12, february, None, None, None, 0.0, 99.0, None)]
    found = predictions(spark, rows)
    # All January runs fall on a weekday, whose effect is fitted on what the level leaves open: nothing.
    assert found[10]["predicted_duration"] == pytest.approx(level)
    assert [found[i]["deviates"] for i in (10, 11, 12)] == [False, True, False]


def test_empty_table(spark):
    assert predict_resource_use(spark.createDataFrame([], COLUMNS)).collect() == []
