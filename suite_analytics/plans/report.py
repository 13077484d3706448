"""The test-quality report as tables: sections, key findings and recommended actions.

The report has seven sections, always in this order: overall health, pass-rate
trend, anomalies, flakiness, environments, code changes and forecast. Every
section contributes detail and chart tables (computed by ``operators``), a few
findings that quote its figures, and a few actions triggered when a figure
crosses its threshold. Findings and actions are built from one-row summaries
with ``format_string`` and ``posexplode``; a message whose figure is null is
left out. The scored executions and the daily series are written once, because
every section reads them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from suite_analytics.operators import anomalies, changes, environments, flakiness, forecast, health, trend
from suite_analytics.session import reliable
from suite_analytics.sources.settings import ReportParams

SECTIONS = (
    "overall health",
    "pass-rate trend",
    "anomalies",
    "flakiness",
    "environments",
    "code changes",
    "forecast",
)


# How to read each written table.
TABLE_NOTES = {
    "status_distribution": "Executions per status.",
    "duration_extremes": "The tests with the longest and the shortest mean duration.",
    "trend_line": "Pass rate per day beside the fitted straight line.",
    "extreme_days": "The days with the highest and the lowest pass rate.",
    "anomaly_points": "Every execution with its anomaly score; a higher score is more unusual.",
    "top_anomalous_tests": "The tests with the most anomalous executions and their mean measures.",
    "top_flaky_tests": "The tests whose outcome changes most; 0 is stable.",
    "environment_stats": "Pass rate and duration per environment.",
    "environment_ranking": "Environments by pass rate; high is above their mean.",
    "change_impact": "Pass rate and mean lines added and removed per range of changed lines.",
    "change_advice": "Each range of changed lines against the mean pass rate of all ranges.",
    "forecast_intervals": "Forecast pass rate per coming day with its 95% interval.",
    "forecast_outlook": "The forecast against the last observed day.",
    "insights": "Key findings of all sections in reading order.",
    "recommendations": "Actions whose figure crossed its threshold, in reading order.",
}


@dataclass(frozen=True)
class ActionLimits:
    """Limits of actions that no report profile sets."""

    spread_pct: float = 5.0
    environment_share_pct: float = 50.0


@dataclass
class ReportInputs:
    """Shared inputs of all sections: prepared runs, daily series and flagged runs."""

    runs: DataFrame
    daily: DataFrame
    flagged: DataFrame
    params: ReportParams
    summaries: dict[str, DataFrame] = field(default_factory=dict)
    limits: ActionLimits = ActionLimits()


def _scored_runs(runs: DataFrame, measures: DataFrame | None, seeds: list[int]) -> DataFrame:
    """One written copy of the runs with a score column per forest seed; every section reads it."""
    for seed in seeds:
        model = anomalies.fit_forest_model(runs if measures is None else measures, seed=seed)
        runs = model.score(runs, _score_column(seed))
    return reliable(runs)


def _score_column(seed: int) -> str:
    return f"anomaly_score_{seed}"


def _flagged(scored: DataFrame, params: ReportParams) -> DataFrame:
    named = scored.withColumnRenamed(_score_column(params.forest_seed), "anomaly_score")
    return anomalies.flag_anomalies(named, params.contamination)


def prepare_inputs(runs: DataFrame, params: ReportParams = ReportParams(), measures: DataFrame | None = None) -> ReportInputs:
    """Deduplicate and score the runs once and derive what several sections share.

    ``measures`` may give the same runs with only the id and the four resource measures,
    which makes fitting the anomaly model cheaper.
    """
    scored = _scored_runs(runs, measures, [params.forest_seed])
    shared = _concurrently({
        "daily": lambda: reliable(trend.daily_pass_rate(scored)),
        "flagged": lambda: _flagged(scored, params),
    })
    return ReportInputs(scored, shared["daily"], shared["flagged"], params)


def _num(c: Column, places: int = 2) -> Column:
    """Text of a number rounded half-up to ``places`` decimals."""
    return F.round(c.cast("decimal(38,9)"), places).cast("string")


def _msg(fmt: str, *figures: Column, when: Column | None = None) -> Column:
    """A message, null when any figure is null or the condition does not hold."""
    present = F.lit(True)
    for f in figures:
        present = present & f.isNotNull()
    if when is not None:
        present = present & F.coalesce(when, F.lit(False))
    return F.when(present, F.format_string(fmt, *figures))


def _section(summary: DataFrame, index: int, messages: list[Column]) -> DataFrame:
    return summary.select(F.posexplode(F.array(*messages)).alias("position", "message")).where(
        F.col("message").isNotNull()
    ).select(
        F.lit(index).alias("section_index"),
        F.lit(SECTIONS[index - 1]).alias("section"),
        (F.col("position") + 1).cast("int").alias("position"),
        "message",
    )


def _summaries(inp: ReportInputs) -> dict[str, DataFrame]:
    """The one-row summary of each section, computed once per report.

    Findings and actions both read them, so the exact quantiles and the
    aggregates behind them run once. A summary is a single row, so it is kept as
    local data of the plan. Sections already present in ``inp.summaries`` (shared with
    another profile) are not computed again; the missing ones are built concurrently.
    """
    pending = {name: build for name, build in _section_summaries(inp).items() if name not in inp.summaries}
    if pending:
        inp.summaries.update(_concurrently({name: (lambda b=build: _local_row(b())) for name, build in pending.items()}))
    return inp.summaries


def _local_row(summary: DataFrame) -> DataFrame:
    return summary.sparkSession.createDataFrame(summary.toArrow())


def _concurrently(tasks: dict) -> dict:
    """Run independent Spark actions from a few driver threads so their small jobs overlap.

    Each task is a zero-argument callable; Spark schedules jobs submitted from
    different threads side by side.
    """
    with ThreadPoolExecutor(max_workers=min(8, max(1, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


# The report parameters each section summary reads; a summary is shared by every
# profile that agrees on them (anomalies also depend on the flagged table, whose
# parameters are the seed and the contamination).
SECTION_PARAMS = {
    "overall": ("min_pass_rate_pct", "period_days"),
    "trend": (),
    "anomalies": ("forest_seed", "contamination"),
    "flakiness": (),
    "environments": (),
    "changes": ("large_change",),
    "forecast": ("horizon_days",),
}


def _section_summaries(inp: ReportInputs) -> dict[str, Callable[[], DataFrame]]:
    """A builder of each section's one-row summary.

    Builders, not DataFrames: some summaries run Spark jobs while they are being
    built (the flakiness boundary is an exact order statistic), and a builder
    lets that work run in its own thread, or not at all for a shared section.
    """
    p = inp.params
    return {
        "overall": lambda: health.overall_summary(inp.runs, p.min_pass_rate_pct, p.period_days).crossJoin(
            health.overall_thresholds(inp.runs, p.min_pass_rate_pct)
        ),
        "trend": lambda: trend.pass_rate_trend(inp.daily)
        .crossJoin(trend.daily_summary(inp.daily))
        .crossJoin(trend.daily_thresholds(inp.daily)),
        "anomalies": lambda: anomalies.anomaly_summary(inp.flagged)
        .crossJoin(anomalies.anomaly_thresholds(inp.flagged))
        .join(anomalies.anomaly_environment(inp.flagged).withColumnRenamed("anomalies", "env_anomalies"), how="left"),
        "flakiness": lambda: flakiness.flakiness_summary(inp.runs).crossJoin(
            flakiness.flakiness_concentration(inp.runs)
        ),
        "environments": lambda: environments.environment_summary(inp.runs),
        "changes": lambda: changes.change_correlation(inp.runs).crossJoin(
            changes.change_summary(inp.runs, p.large_change)
        ),
        "forecast": lambda: forecast.forecast_summary(inp.daily, p.horizon_days).crossJoin(
            forecast.forecast_targets(inp.daily, p.horizon_days)
        ),
    }


def report_insights(inp: ReportInputs) -> DataFrame:
    """Key findings per section, each quoting a figure of that section."""
    s = _summaries(inp)
    c = F.col
    parts = [
        _section(s["overall"], 1, [
            _msg("%s executions in total, %s per day on average.", c("executions"), _num(c("executions_per_day"))),
            _msg("Overall pass rate is %s%%.", _num(c("pass_rate_pct"))),
            _msg("%s%% of executions did not pass.", _num(c("non_pass_rate_pct"))),
            _msg("Mean duration is %s s (range %s to %s s).", _num(c("avg_duration")), _num(c("min_duration")),
                 _num(c("max_duration"))),
            _msg("The slowest run took %s times as long as the fastest.", c("duration_ratio")),
        ]),
        _section(s["trend"], 2, [
            _msg("The pass-rate trend is %s at %s points per day.", c("direction"), _num(c("slope"), 4)),
            _msg("Over a year that is %s points.", _num(c("annual_change"))),
            _msg("Best day %s at %s%%.", c("best_date").cast("string"), _num(c("best_pct"))),
            _msg("Worst day %s at %s%%.", c("worst_date").cast("string"), _num(c("worst_pct"))),
            _msg("Daily pass rate averages %s%% with a volatility of %s points.", _num(c("mean_pct")),
                 _num(c("volatility"))),
        ]),
        _section(s["anomalies"], 3, [
            _msg("%s anomalous executions (%s%% of all).", c("anomalies"), _num(c("anomaly_rate_pct"))),
            _msg("Anomalous runs average %s s against %s s for normal runs.", _num(c("anomaly_avg_duration")),
                 _num(c("normal_avg_duration"))),
            _msg("The longest anomalous run took %s s and the highest CPU was %s%%.",
                 _num(c("anomaly_max_duration")), _num(c("anomaly_max_cpu"))),
            _msg("%s%% of anomalous runs failed, against %s%% of normal runs.", _num(c("anomaly_failed_pct")),
                 _num(c("normal_failed_pct"))),
            _msg("Most anomalies ran in %s (%s%%).", c("environment"), _num(c("share_pct"))),
        ]),
        _section(s["flakiness"], 4, [
            _msg("%s of %s tests are flaky (%s%%).", c("flaky_tests"), c("tests"), _num(c("flaky_pct"))),
            _msg("The flakiest test is %s with a score of %s.", c("flakiest_test"), _num(c("max_flakiness"), 3)),
            _msg("Mean flakiness of flaky tests is %s.", _num(c("mean_flakiness"), 3)),
            _msg("The flakiest %s tests hold %s%% of all flakiness.", c("top_tests"), _num(c("share_pct"))),
        ]),
        _section(s["environments"], 5, [
            _msg("Best environment: %s at %s%%.", c("best_environment"), _num(c("best_pct"))),
            _msg("Worst environment: %s at %s%%.", c("worst_environment"), _num(c("worst_pct"))),
            _msg("The gap between them is %s points.", _num(c("spread"))),
            _msg("Environments average %s%%.", _num(c("mean_pct"))),
            _msg("%s of %s environments are above that mean.", c("above_mean"), c("environments")),
        ]),
        _section(s["changes"], 6, [
            _msg("Change size and passing correlate at %s over %s runs.", _num(c("correlation"), 3), c("pairs")),
            _msg("Small changes pass %s%% of the time.", _num(c("small_pct"))),
            _msg("Large changes pass %s%% of the time.", _num(c("large_pct"))),
            _msg("Best bucket %s at %s%%.", c("best_bucket"), _num(c("best_pct"))),
            _msg("Worst bucket %s at %s%%.", c("worst_bucket"), _num(c("worst_pct"))),
        ]),
        _section(s["forecast"], 7, [
            _msg("The pass rate is forecast at %s%% at the end of the horizon.", _num(c("final_pct"))),
            _msg("Best case %s%%.", _num(c("best_case_pct"))),
            _msg("Worst case %s%%.", _num(c("worst_case_pct"))),
            _msg("The outlook against the last observed day is %s.", c("direction")),
            _msg("The 95%% interval widens from %s to %s points.", _num(c("first_width")), _num(c("last_width"))),
        ]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_recommendations(inp: ReportInputs) -> DataFrame:
    """Actions per section, each triggered by a figure crossing its threshold."""
    s = _summaries(inp)
    p, limits = inp.params, inp.limits
    c = F.col
    below_target = lambda figure: c(figure) < F.lit(float(p.min_pass_rate_pct))
    parts = [
        _section(s["overall"], 1, [
            _msg("Raise the pass rate from %s%% to the %s%% target.", _num(c("pass_rate_pct")), _num(c("target_pct")),
                 when=~c("meets_target")),
            _msg("Investigate runs slower than %s s.", _num(c("slow_duration")), when=c("max_duration") > c("slow_duration")),
            _msg("Alert when the pass rate drops below %s%%.", _num(c("alert_below_pct")), when=~c("meets_target")),
        ]),
        _section(s["trend"], 2, [
            _msg("Find the cause of the declining pass rate (%s points per year).", _num(c("annual_change")),
                 when=F.round("annual_change", 2) < 0),
            _msg("Aim for a daily pass rate of %s%%.", _num(c("target_pct")), when=below_target("mean_pct")),
            _msg("Review days below %s%%.", _num(c("review_below_pct")), when=below_target("worst_pct")),
            _msg("Alert on days below %s%%.", _num(c("alert_below_pct")), when=c("worst_pct") < c("alert_below_pct")),
        ]),
        _section(s["anomalies"], 3, [
            _msg("Review the %s anomalous executions.", c("anomalies"), when=c("anomalies") > 0),
            _msg("Check resources in %s, where %s%% of anomalies ran.", c("environment"), _num(c("share_pct")),
                 when=c("share_pct") > limits.environment_share_pct),
            _msg("Alert on runs longer than %s s.", _num(c("duration_limit")),
                 when=c("anomaly_max_duration") > c("duration_limit")),
            _msg("Alert on CPU above %s%%.", _num(c("cpu_limit")), when=c("anomaly_max_cpu") > c("cpu_limit")),
        ]),
        _section(s["flakiness"], 4, [
            _msg("Quarantine %s, the flakiest test (score %s).", c("flakiest_test"), _num(c("max_flakiness"), 3),
                 when=c("max_flakiness") > F.lit(p.high_flakiness)),
            _msg("Fix the %s flaky tests.", c("flaky_tests"), when=c("flaky_tests") > 0),
            _msg("Start with the flakiest %s tests, which hold %s%% of all flakiness.", c("top_tests"),
                 _num(c("share_pct")), when=c("top_tests") > 0),
        ]),
        _section(s["environments"], 5, [
            _msg("Investigate %s, the weakest environment at %s%%.", c("worst_environment"), _num(c("worst_pct")),
                 when=below_target("worst_pct")),
            _msg("Align environments: the pass rate spread is %s points.", _num(c("spread")),
                 when=c("spread") > limits.spread_pct),
            _msg("Alert when an environment falls below %s%%.", _num(c("mean_pct")), when=c("spread") > limits.spread_pct),
        ]),
        _section(s["changes"], 6, [
            _msg("Split large changes: they pass %s%% against %s%% for small ones.", _num(c("large_pct")),
                 _num(c("small_pct")), when=c("large_is_worse")),
            _msg("Review changes in bucket %s, the weakest at %s%%.", c("worst_bucket"), _num(c("worst_pct")),
                 when=below_target("worst_pct")),
            _msg("Add review for changes above %s lines.", F.lit(p.large_change), when=c("large_is_worse")),
        ]),
        _section(s["forecast"], 7, [
            _msg("Set a pass-rate goal of %s%%.", _num(c("goal_pct")), when=below_target("final_pct")),
            _msg("Prepare a contingency plan for a pass rate of %s%%.", _num(c("contingency_pct")),
                 when=below_target("worst_case_pct")),
            _msg("Act now: the forecast trend is negative.", F.lit(1),
                 when=(c("direction") == "negative") & below_target("worst_case_pct")),
        ]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def section_tables(inp: ReportInputs) -> dict[str, tuple[int, DataFrame]]:
    """Detail and chart tables of every section, by table name."""
    p = inp.params
    return {
        "status_distribution": (1, health.status_distribution(inp.runs)),
        "duration_extremes": (1, health.duration_extremes(inp.runs)),
        "trend_line": (2, trend.trend_line(inp.daily)),
        "extreme_days": (2, trend.extreme_days(inp.daily)),
        "anomaly_points": (3, inp.flagged.select("execution_id", "duration", "cpu_usage", "anomaly_score", "is_anomaly")),
        "top_anomalous_tests": (3, anomalies.top_anomalous_tests(inp.flagged)),
        "top_flaky_tests": (4, flakiness.top_flaky_tests(inp.runs, p.top_flaky_tests, p.high_flakiness)),
        "environment_stats": (5, environments.environment_stats(inp.runs)),
        "environment_ranking": (5, environments.environment_ranking(inp.runs)),
        "change_impact": (6, changes.change_impact(inp.runs, p.large_change)),
        "change_advice": (6, changes.change_advice(inp.runs, p.large_change)),
        "forecast_intervals": (7, forecast.forecast_intervals(inp.daily, p.horizon_days)),
        "forecast_outlook": (7, forecast.forecast_outlook(inp.daily, p.horizon_days)),
    }


def report_job(inp: ReportInputs) -> DataFrame:
    """Insights and recommendations of one report run, one table with a ``kind`` column."""
    return report_insights(inp).withColumn("kind", F.lit("insight")).unionByName(
        report_recommendations(inp).withColumn("kind", F.lit("recommendation"))
    )


def report_by_profile(
    runs: DataFrame, profiles: list[tuple[str, ReportParams]], measures: DataFrame | None = None
) -> DataFrame:
    """The report of every profile side by side: ``report_job``'s rows plus a ``profile`` column.

    Profiles share work: the prepared runs are written once with the scores of one
    forest per distinct seed, the daily series is written once, one cut is made
    per (seed, contamination), and a section summary is computed once for all
    profiles that agree on the parameters it reads (``SECTION_PARAMS``). Each
    profile's rows are exactly those ``report_job`` returns for it alone.
    """
    runs = _scored_runs(runs, measures, sorted({params.forest_seed for _, params in profiles}))
    daily = reliable(trend.daily_pass_rate(runs))
    flagged: dict[tuple[int, float], DataFrame] = {}
    shared: dict[tuple, DataFrame] = {}
    parts = []
    for name, params in profiles:
        seed, share = params.forest_seed, params.contamination
        if (seed, share) not in flagged:
            flagged[(seed, share)] = _flagged(runs, params)
        inp = ReportInputs(runs, daily, flagged[(seed, share)], params)
        keys = {
            section: (section, *(getattr(params, f) for f in fields)) for section, fields in SECTION_PARAMS.items()
        }
        inp.summaries.update({section: shared[key] for section, key in keys.items() if key in shared})
        for section, summary in _summaries(inp).items():
            shared.setdefault(keys[section], summary)
        parts.append(report_job(inp).select(F.lit(name).alias("profile"), "*"))
    if not parts:
        return runs.sparkSession.createDataFrame(
            [], "profile string, section_index int, section string, position int, message string, kind string"
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_report(spark: SparkSession, inp: ReportInputs, folder: str) -> DataFrame:
    """Write every section table, the insights and the recommendations under ``folder``.

    ``folder`` must be new: each table goes to its own subfolder and nothing is
    overwritten. Returns the manifest,
    also written, with one row per table: section_index, section, table_name,
    row_count and note, which says how to read the table.
    """
    written = dict(section_tables(inp))
    written["insights"] = (0, report_insights(inp))
    written["recommendations"] = (0, report_recommendations(inp))

    def write(name: str, df: DataFrame) -> int:
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path).count()

    counts = _concurrently({name: (lambda n=name, d=df: write(n, d)) for name, (_, df) in written.items()})
    rows = [
        (index, SECTIONS[index - 1] if index else "all sections", name, counts[name], TABLE_NOTES[name])
        for name, (index, _) in written.items()
    ]
    manifest = spark.createDataFrame(rows, "section_index int, section string, table_name string, row_count bigint, note string")
    manifest.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/_manifest")
    return spark.read.parquet(f"{folder.rstrip('/')}/_manifest")
