"""Anomalous executions: one Isolation Forest over the four resource measures.

Rows with all four measures are scored; the others get a null score and flag
and belong to neither cohort. A row is anomalous when its score is strictly
above the (1 - contamination) quantile of all scores. The scored table is
written once (shared folder, lineage cut) because the quantile cut and every
summary read it again; the forest itself is never refitted per action.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import FEATURES, is_failed, nan_to_null, pct
from suite_analytics.functions.quantiles import ACCURACY, exact_quantile
from suite_analytics.operators import forest
from suite_analytics.session import reliable

Z_COLS = [f"{f}_z" for f in FEATURES]


def standardize_metrics(runs: DataFrame, features=FEATURES) -> DataFrame:
    """Append ``<feature>_z`` = (x - mean) / population sd over the non-null values.

    A constant feature gives 0; a null value gives null. The statistics are one
    global aggregate, broadcast back to every row.
    """
    stats = runs.agg(
        *[F.avg(f).alias(f"_m_{f}") for f in features],
        *[F.stddev_pop(f).alias(f"_s_{f}") for f in features],
    )
    z = {
        f"{f}_z": F.when(F.col(f).isNull(), F.lit(None).cast("double"))
        .when(F.col(f"_s_{f}") == 0, F.lit(0.0))
        .otherwise((F.col(f) - F.col(f"_m_{f}")) / F.col(f"_s_{f}"))
        for f in features
    }
    return runs.crossJoin(F.broadcast(stats)).withColumns(z).drop(*stats.columns)


def score_anomalies(
    runs: DataFrame, trees: int = 100, sample_size: int = 256, seed: int = 42, measures: DataFrame | None = None
) -> DataFrame:
    """Append ``anomaly_score`` in (0, 1]; written once and read back.

    The forest is fitted once on all scored rows and the same seed gives the same
    scores under any partitioning. The scored table is written because the
    quantile cut and every summary read it again. ``measures`` is as in
    ``fit_forest_model``.
    """
    return reliable(fit_forest_model(runs if measures is None else measures, trees, sample_size, seed).score(runs))


def anomaly_cut(scored: DataFrame, contamination: float = 0.05, exact: bool = True) -> float | None:
    """Score quantile at 1 - contamination, exact (linear interpolation) or approximate.

    The approximate cut is one pass of ``percentile_approx`` whose rank error is
    at most 1/ACCURACY of the scored rows; the exact cut narrows the range with
    sketches and counts and never sorts all scores in one task.
    """
    q = 1.0 - contamination
    if exact:
        return exact_quantile(scored, "anomaly_score", q)
    row = scored.agg(F.percentile_approx("anomaly_score", q, ACCURACY)).first()
    return None if row is None else row[0]


def flag_anomalies(scored: DataFrame, contamination: float = 0.05, exact: bool = True) -> DataFrame:
    """Append ``is_anomaly``: score strictly above the cut; null for unscored rows."""
    cut = anomaly_cut(scored, contamination, exact)
    cut_col = F.lit(cut if cut is not None and not math.isnan(cut) else None).cast("double")
    return scored.withColumn("is_anomaly", F.col("anomaly_score") > cut_col)


def detect_anomalies(
    runs: DataFrame,
    contamination: float = 0.05,
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
    exact: bool = True,
    measures: DataFrame | None = None,
) -> DataFrame:
    """Score and flag every execution in one call."""
    return flag_anomalies(score_anomalies(runs, trees, sample_size, seed, measures), contamination, exact)


def anomaly_summary(flagged: DataFrame) -> DataFrame:
    """Anomalies against normal runs: count, share of all executions, durations, CPU, failures."""
    a, n = F.col("is_anomaly"), ~F.col("is_anomaly")
    return flagged.agg(
        F.count_if(a).alias("anomalies"),
        F.count(F.lit(1)).alias("_all"),
        F.avg(F.when(a, F.col("duration"))).alias("anomaly_avg_duration"),
        F.avg(F.when(n, F.col("duration"))).alias("normal_avg_duration"),
        F.max(F.when(a, F.col("duration"))).alias("anomaly_max_duration"),
        F.max(F.when(a, F.col("cpu_usage"))).alias("anomaly_max_cpu"),
        F.count_if(a & is_failed()).alias("_a_failed"),
        F.count_if(n & is_failed()).alias("_n_failed"),
        F.count_if(n).alias("_normal"),
    ).select(
        "anomalies",
        pct(F.col("anomalies"), F.col("_all")).alias("anomaly_rate_pct"),
        "anomaly_avg_duration",
        "normal_avg_duration",
        "anomaly_max_duration",
        "anomaly_max_cpu",
        pct(F.col("_a_failed"), F.col("anomalies")).alias("anomaly_failed_pct"),
        pct(F.col("_n_failed"), F.col("_normal")).alias("normal_failed_pct"),
    )


def top_anomalous_tests(flagged: DataFrame, k: int = 5) -> DataFrame:
    """Tests with the most anomalies (ties to the smaller id); means over anomalous rows only."""
    return (
        flagged.where(F.col("is_anomaly") & F.col("test_case_id").isNotNull())
        .groupBy("test_case_id")
        .agg(
            F.count(F.lit(1)).alias("anomalies"),
            *[F.avg(f).alias(f"avg_{f}") for f in FEATURES],
        )
        .orderBy(F.desc("anomalies"), F.asc("test_case_id"))
        .limit(k)
    )


def anomaly_environment(flagged: DataFrame) -> DataFrame:
    """The environment with most anomalies (smallest name on ties) and its share of all anomalies."""
    per_env = flagged.where("is_anomaly").groupBy("environment").agg(F.count(F.lit(1)).alias("anomalies"))
    total = per_env.agg(F.sum("anomalies").alias("total"))
    top = (
        per_env.where(F.col("environment").isNotNull())
        .orderBy(F.desc("anomalies"), F.asc("environment"))
        .limit(1)
    )
    return top.crossJoin(total).select(
        "environment", "anomalies", pct(F.col("anomalies"), F.col("total")).alias("share_pct")
    )


def anomaly_thresholds(flagged: DataFrame, exact: bool = True) -> DataFrame:
    """Over normal rows: mean duration + 3 sample sd, and the 99th percentile of CPU."""
    normal = flagged.where(F.col("is_anomaly") == F.lit(False))
    if exact:
        cpu = exact_quantile(normal, "cpu_usage", 0.99)
    else:
        cpu = normal.agg(F.percentile_approx("cpu_usage", 0.99, ACCURACY)).first()[0]
    return normal.agg(
        (F.avg("duration") + F.lit(3.0) * F.stddev_samp("duration")).alias("duration_limit")
    ).select("duration_limit", F.lit(cpu).cast("double").alias("cpu_limit"))


def _measured() -> Column:
    """Whether a row has all four measures."""
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & nan_to_null(f).isNotNull()
    return complete


@dataclass(frozen=True)
class AnomalyModel:
    """A fitted forest and cut, applicable to new rows (e.g. a stream) without refitting."""

    arrays: dict
    psi: int
    cut: float | None = None

    def score(self, df: DataFrame, column: str = "anomaly_score") -> DataFrame:
        """Append the score (null without all four measures)."""
        if self.psi < 2:
            return df.withColumn(column, F.lit(None).cast("double"))
        udf = forest.score_udf(self.arrays, self.psi, df.sparkSession)
        return df.withColumn(column, F.when(_measured(), udf(*[F.col(f) for f in FEATURES])))

    def transform(self, df: DataFrame) -> DataFrame:
        """Append ``anomaly_score`` and ``is_anomaly`` (score above the learned cut)."""
        return self.score(df).withColumn("is_anomaly", F.col("anomaly_score") > F.lit(self.cut).cast("double"))


def fit_forest_model(runs: DataFrame, trees: int = 100, sample_size: int = 256, seed: int = 42) -> AnomalyModel:
    """Fit the forest on a bounded sample of ``runs``; no cut yet.

    Only ``execution_id`` and the four measures are read, so a caller whose table is
    deduplicated over all its columns does well to pass one with these alone. The trees
    split at points drawn evenly between the smallest and the largest value of a measure.
    Standardised measures would therefore give the same trees and scores, and the
    pass over the store that finds their means and deviations is not needed.
    """
    points = runs.where(_measured()).select("execution_id", *FEATURES)
    arrays, psi = forest.grow_forest(points, trees, sample_size, seed, list(FEATURES))
    return AnomalyModel(arrays, psi)


def fit_anomaly_model(
    runs: DataFrame, contamination: float = 0.05, trees: int = 100, sample_size: int = 256, seed: int = 42
) -> AnomalyModel:
    """Fit the forest on ``runs`` and learn the score cut from its own scores."""
    model = fit_forest_model(runs, trees, sample_size, seed)
    if model.psi < 2:
        return model
    scored = reliable(model.score(runs).select("anomaly_score"))
    return replace(model, cut=exact_quantile(scored, "anomaly_score", 1.0 - contamination))
