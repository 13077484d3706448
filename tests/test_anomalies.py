"""Isolation forest laws: planted outliers rank first, the flagged share, determinism, exact quantiles."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from suite_analytics.functions import quantiles
from suite_analytics.functions.exprs import FEATURES
from suite_analytics.operators import anomalies, forest
from suite_analytics.plans import jobs


@pytest.fixture(scope="module")
def planted(spark):
    """2,000 ordinary runs plus 10 runs extreme in all four measures (made-up values)."""
    rng = random.Random(7)
    rows = []
    for i in range(2000):
        rows.append((i, f"t{i % 40}", "dev", "Passed", rng.gauss(5, 1), rng.gauss(40, 5), rng.gauss(1000, 100), rng.gauss(200, 20)))
    for j in range(10):
        rows.append((5000 + j, "slow", "qa", "Failed", 60.0 + j, 99.0, 9000.0 + j, 5000.0 + j))
    rows.append((9000, "t1", "dev", "Passed", None, 40.0, 1000.0, 200.0))
    return spark.createDataFrame(
        rows,
        "execution_id bigint, test_case_id string, environment string, status string, duration double, "
        "cpu_usage double, memory_usage double, response_time double",
    )


def test_standardized_columns(planted):
    z = anomalies.standardize_metrics(planted)
    stats = z.agg(F.avg("cpu_usage_z"), F.stddev_pop("cpu_usage_z")).first()
    assert stats[0] == pytest.approx(0.0, abs=1e-9) and stats[1] == pytest.approx(1.0, abs=1e-9)
    assert z.where("execution_id = 9000").first()["duration_z"] is None


def test_planted_outliers_rank_first(planted):
    flagged = anomalies.detect_anomalies(planted, contamination=0.05)
    top = [r["execution_id"] for r in flagged.orderBy(F.desc("anomaly_score")).limit(10).collect()]
    assert set(top) == set(range(5000, 5010))
    scored = flagged.where(F.col("anomaly_score").isNotNull())
    share = scored.where("is_anomaly").count() / scored.count()
    assert 0.04 <= share <= 0.06
    unscored = flagged.where("execution_id = 9000").first()
    assert unscored["anomaly_score"] is None and unscored["is_anomaly"] is None
    assert scored.where((F.col("anomaly_score") <= 0) | (F.col("anomaly_score") > 1)).count() == 0


def test_same_seed_same_scores_under_any_partitioning(planted):
    a = anomalies.score_anomalies(planted, seed=3).select("execution_id", "anomaly_score")
    b = anomalies.score_anomalies(planted.repartition(5), seed=3).select("execution_id", "anomaly_score")
    assert sorted(a.collect()) == sorted(b.collect())


def test_infinite_measures_and_a_pool_smaller_than_all_trees_ask_for(spark, planted, monkeypatch):
    monkeypatch.setattr(forest, "MAX_POOL_ROWS", 500)
    odd = planted.limit(1).select(F.lit(9999).cast("long").alias("execution_id"), "test_case_id", "environment", "status",
                                  F.lit(float("inf")).alias("duration"), F.lit(99.0).alias("cpu_usage"),
                                  F.lit(float("inf")).alias("memory_usage"), F.lit(float("-inf")).alias("response_time"))
    scores = {r[0]: r[1] for r in anomalies.score_anomalies(planted.union(odd)).select("execution_id", "anomaly_score").collect()}
    assert min(scores[i] for i in (9999, *range(5000, 5010))) > 0.6
    assert np.median([v for k, v in scores.items() if k < 5000]) < 0.5


def test_scores_of_tables_too_small_for_a_tree(planted):
    assert anomalies.detect_anomalies(planted.where("execution_id = 1")).first()["anomaly_score"] is None
    assert anomalies.detect_anomalies(planted.where("false")).collect() == []


def test_average_path():
    assert forest.average_path(1) == 0.0 and forest.average_path(2) == 1.0
    assert forest.average_path(256) == pytest.approx(10.244770920, abs=1e-6)


def test_exact_quantile_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "FINAL_ROWS", 50)
    values = [float(v) for v in np.random.default_rng(1).normal(size=3000)] + [1.0] * 200
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for q in (0.0, 0.1, 0.5, 0.95, 0.99, 1.0):
        assert quantiles.exact_quantile(df, "x", q) == pytest.approx(float(np.quantile(values, q)), abs=1e-12)


def test_exact_quantile_skips_nulls_while_narrowing(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "FINAL_ROWS", 40)
    values = [float(v) for v in np.random.default_rng(2).exponential(size=2000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 300, "x double").repartition(7)
    for q in (0.05, 0.5, 0.975):
        assert quantiles.exact_quantile(df, "x", q) == pytest.approx(float(np.quantile(values, q)), abs=1e-12)
    ranks = [0, 999, 1999]
    assert quantiles.order_statistics(df, "x", ranks, 2000) == [sorted(values)[k] for k in ranks]


def test_model_applies_to_new_rows(planted):
    model = anomalies.fit_anomaly_model(planted, contamination=0.05)
    out = model.transform(planted)
    assert out.where("execution_id >= 5000 AND execution_id < 5010 AND is_anomaly").count() == 10


def test_summaries_of_flags_set_by_hand(spark):
    """Made-up runs: three anomalies, four normal ones and one without a score."""
    rows = [
        ("a", "qa", "Failed", 90.0, 95.0, True), ("a", "qa", "Passed", 60.0, 99.0, True), ("b", None, "Passed", None, 50.0, True),
        ("a", "dev", "Passed", 2.0, 10.0, False), ("b", "qa", "Failed", 4.0, 20.0, False), ("b", "dev", "Passed", 6.0, 30.0, False),
        ("c", "dev", "Passed", 8.0, 40.0, False), ("c", "dev", "Failed", 500.0, None, None),
    ]
    flagged = spark.createDataFrame(
        rows, "test_case_id string, environment string, status string, duration double, cpu_usage double, is_anomaly boolean"
    ).withColumns({"memory_usage": F.lit(1.0), "response_time": F.lit(2.0)})
    assert tuple(anomalies.anomaly_summary(flagged).first()) == pytest.approx((3, 37.5, 75.0, 5.0, 90.0, 99.0, 100 / 3, 25.0))
    assert [tuple(r)[:4] for r in anomalies.top_anomalous_tests(flagged).collect()] == [("a", 2, 75.0, 97.0), ("b", 1, None, 50.0)]
    assert tuple(anomalies.anomaly_environment(flagged).first()) == ("qa", 2, pytest.approx(200 / 3))
    # Normal durations 2, 4, 6, 8; the CPU quantile lies between the two largest of 10, 20, 30, 40.
    assert tuple(anomalies.anomaly_thresholds(flagged).first()) == pytest.approx((5 + 3 * (20 / 3) ** 0.5, 39.7))


def test_approximate_cut_and_limit_are_close_in_rank(planted):
    flagged = anomalies.detect_anomalies(planted, exact=False)
    scores = np.array([r[0] for r in flagged.where("anomaly_score IS NOT NULL").select("anomaly_score").collect()])
    kept = flagged.where("NOT is_anomaly").count()
    assert abs(kept - np.count_nonzero(scores <= np.quantile(scores, 0.95))) <= 0.001 * len(scores) + 1
    cpu = np.sort([r[0] for r in flagged.where("NOT is_anomaly").select("cpu_usage").collect()])
    limit = anomalies.anomaly_thresholds(flagged, exact=False).first()["cpu_limit"]
    assert limit in cpu and abs(np.searchsorted(cpu, limit) - 0.99 * (len(cpu) - 1)) <= 0.001 * len(cpu) + 1


def test_stream_flags_equal_the_model_applied_to_the_store(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    flags = {r[0]: tuple(r)[1:] for r in jobs.stream_anomaly_flags(spark, folder).select("execution_id", "anomaly_score", "is_anomaly").collect()}
    runs = jobs.runs(spark, folder, FEATURES)
    batch = anomalies.fit_anomaly_model(runs).transform(runs).select("execution_id", "anomaly_score", "is_anomaly").collect()
    assert flags == {r[0]: tuple(r)[1:] for r in batch} and any(f[1] for f in flags.values())
