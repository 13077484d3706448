"""The report over the small test tables: seven sections, figures quoted, tables written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from suite_analytics.plans import jobs, report
from suite_analytics.sources import settings


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    params = settings.load_params(spark.read.parquet(f"{folder}/report_settings.parquet"), "default")
    return report.prepare_inputs(jobs.runs(spark, folder, jobs.REPORT), params)


def test_insights_cover_every_section(inputs):
    rows = report.report_insights(inputs).collect()
    assert {r["section_index"] for r in rows} == set(range(1, 8))
    assert all(r["message"] for r in rows)
    keys = [(r["section_index"], r["position"]) for r in rows]
    assert len(keys) == len(set(keys))


def test_recommendations_follow_thresholds(inputs):
    rows = [r["message"] for r in report.report_recommendations(inputs).where("section_index = 1").collect()]
    # The suite in these tables passes about 86% of runs, below the 95% target.
    assert any(m.startswith("Raise the pass rate") for m in rows), rows


def test_invalid_profile_is_rejected(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "report_settings.parquet"))
    with pytest.raises(ValueError):
        settings.load_params(table, "bad_bins")
    resolved = {r["profile"]: r for r in settings.resolve_settings(table).collect()}
    assert resolved["partial"]["contamination"] == 0.05 and resolved["partial"]["top_flaky_tests"] == 8
    assert resolved["bad_bins"]["valid"] is False


def test_written_report_reads_back(spark, inputs, scratch):
    manifest = {r["table_name"]: r["row_count"] for r in report.write_report(spark, inputs, f"{scratch}/report").collect()}
    assert manifest["change_impact"] == 5 and manifest["forecast_intervals"] == 30
    assert manifest["insights"] > 0 and manifest["recommendations"] > 0
    assert spark.read.parquet(f"{scratch}/report/top_flaky_tests").count() == manifest["top_flaky_tests"]


def test_valid_profiles_skip_invalid_and_reject_conflicts(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "report_settings.parquet"))
    names = [name for name, _ in settings.valid_profiles(table)]
    assert names == sorted(names) and "bad_bins" not in names and "default" in names
    assert [name for name, _ in settings.valid_profiles(table.unionByName(table))] == names
    clash = table.where("profile = 'default'").withColumn("horizon_days", table["horizon_days"] + 1)
    with pytest.raises(ValueError):
        settings.valid_profiles(table.unionByName(clash))


def test_report_by_profile_equals_each_profile_alone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    table = spark.read.parquet(f"{folder}/report_settings.parquet")
    together = jobs.report_by_profile(spark, folder)
    assert together.columns == ["profile", *jobs.report_job(spark, folder, "default").columns]
    got = sorted(map(tuple, together.collect()))
    expected = sorted(
        (name, *row) for name, _ in settings.valid_profiles(table) for row in jobs.report_job(spark, folder, name).collect()
    )
    assert got == expected
    assert {row[0] for row in got} == {name for name, _ in settings.valid_profiles(table)}


def test_actions_need_a_crossed_threshold(spark):
    """Made-up suites: one passes every run with equal measures, one fails large changes in one environment."""
    def actions(bad: bool) -> list[str]:
        rows = spark.range(400).select(
            F.col("id").alias("execution_id"), F.expr("date_add(date'2024-03-01', cast(id div 20 as int))").alias("run_date"),
            F.expr(f"if({bad} and id % 4 = 0, 'Failed', 'Passed')").alias("status"),
            F.expr("concat('t', id % 5)").alias("test_case_id"), F.expr("if(id % 4 = 0, 'dev', 'prod')").alias("environment"),
            F.expr(f"if({bad} and id = 8, 900D, 10D)").alias("duration"),
            *[F.lit(5.0).alias(c) for c in ("cpu_usage", "memory_usage", "response_time")],
            F.expr("if(id % 4 = 0, 900L, 2L)").alias("lines_added"), F.lit(0).cast("long").alias("lines_removed"),
            F.expr("if(id % 4 = 0, 900L, 2L)").alias("lines_changed"))
        return [r.message for r in report.report_recommendations(report.prepare_inputs(rows)).collect()]

    assert actions(False) == []
    found = " ".join(actions(True))
    for start in ("Raise the pass rate", "Investigate runs slower", "Aim for", "Fix the", "Align environments", "Split large", "Set a pass-rate goal"):
        assert start in found, start
