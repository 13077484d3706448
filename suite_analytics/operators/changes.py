"""Code-change impact: does the size of a change relate to failures?

Buckets are right-closed: [0, 10], (10, 50], (50, 100], (100, L], (L, inf) with
labels ``1-10``, ``11-50``, ``51-100``, ``101-L`` and ``L+``. (Spark's
``Bucketizer`` is left-closed, hence the explicit ``when`` chain.) The bucket
table always has five rows, built from a five-row literal table left-joined to
the aggregate, so an empty bucket still shows up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import above_mean, is_failed, is_passed, pass_rate
from suite_analytics.sources.executions import EXECUTIONS_SQL


def _check_large_change(large_change: int) -> None:
    if large_change <= 100:
        raise ValueError(f"large_change must exceed 100, got {large_change}")


def bucket_labels(large_change: int = 500) -> list[tuple[int, str]]:
    """The five (bucket_index, bucket) pairs for a large-change threshold L."""
    return [(1, "1-10"), (2, "11-50"), (3, "51-100"), (4, f"101-{large_change}"), (5, f"{large_change}+")]


def bucket_index(lines_changed: str = "lines_changed", large_change: int = 500):
    c = F.col(lines_changed)
    return (
        F.when(c < 0, F.lit(None).cast("int"))
        .when(c <= 10, F.lit(1))
        .when(c <= 50, F.lit(2))
        .when(c <= 100, F.lit(3))
        .when(c <= large_change, F.lit(4))
        .when(c > large_change, F.lit(5))
        .cast("int")
    )


def bucket_changes(runs: DataFrame, large_change: int = 500) -> DataFrame:
    """Append ``bucket_index`` and ``bucket``; negative or null sizes get no bucket."""
    _check_large_change(large_change)
    idx = bucket_index("lines_changed", large_change)
    label = F.lit(None).cast("string")
    for i, name in reversed(bucket_labels(large_change)):
        label = F.when(F.col("bucket_index") == i, F.lit(name)).otherwise(label)
    return runs.withColumn("bucket_index", idx).withColumn("bucket", label)


def change_correlation(runs: DataFrame) -> DataFrame:
    """Pearson correlation of lines changed with outcome (Passed = 1, Failed = 0).

    Other statuses are left out. Written with ``regr_*`` moments and ``try_divide``
    because ``corr`` raises on a constant side under ANSI mode; here a constant
    side or fewer than two pairs gives null.
    """
    y = F.when(is_passed(), F.lit(1.0)).when(is_failed(), F.lit(0.0))
    x = F.col("lines_changed").cast("double")
    pairs = runs.select(x.alias("x"), y.alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    m = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    return m.select(
        "pairs",
        F.when(
            (F.col("pairs") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
            F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))),
        ).alias("correlation"),
    )


def _bucket_table(runs: DataFrame, large_change: int) -> DataFrame:
    """Per-bucket measures plus ``_rows``, the bucket's row count (0 when empty)."""
    bucketed = bucket_changes(runs, large_change).where(F.col("bucket_index").isNotNull())
    agg = bucketed.groupBy("bucket_index").agg(
        pass_rate().alias("pass_rate_pct"),
        F.avg("lines_added").alias("avg_lines_added"),
        F.avg("lines_removed").alias("avg_lines_removed"),
        F.count("test_case_id").alias("executions"),
        F.count(F.lit(1)).alias("_rows"),
    )
    spark = runs.sparkSession
    labels = spark.createDataFrame(bucket_labels(large_change), "bucket_index int, bucket string")
    return (
        labels.join(agg, "bucket_index", "left")
        .select(
            "bucket_index",
            "bucket",
            "pass_rate_pct",
            "avg_lines_added",
            "avg_lines_removed",
            F.coalesce(F.col("executions"), F.lit(0)).cast("bigint").alias("executions"),
            F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("_rows"),
        )
    )


def change_impact(runs: DataFrame, large_change: int = 500) -> DataFrame:
    """Pass rate, mean lines added and removed, and volume per bucket; always five rows."""
    return _bucket_table(runs, large_change).drop("_rows")


def change_advice(runs: DataFrame, large_change: int = 500) -> DataFrame:
    """Per bucket: above or below the mean bucket rate, and whether to split such changes.

    ``should_split`` when mean added + mean removed exceeds the mean lines changed
    over all executions; an empty bucket is ``low`` and not split.
    """
    impact = _bucket_table(runs, large_change)
    overall = runs.agg(F.avg("lines_changed").alias("mean_changed"))
    everything = Window.partitionBy()
    non_empty = F.col("_rows") > 0
    return impact.crossJoin(F.broadcast(overall)).select(
        "bucket_index",
        "bucket",
        "pass_rate_pct",
        "avg_lines_added",
        "avg_lines_removed",
        "executions",
        F.when(
            non_empty & above_mean(F.col("pass_rate_pct"), F.avg(F.when(non_empty, F.col("pass_rate_pct"))).over(everything)),
            "high",
        )
        .otherwise("low")
        .alias("level"),
        F.coalesce(
            non_empty & ((F.col("avg_lines_added") + F.col("avg_lines_removed")) > F.col("mean_changed")),
            F.lit(False),
        ).alias("should_split"),
    )


def change_summary(runs: DataFrame, large_change: int = 500) -> DataFrame:
    """Small against large changes, best and worst bucket (lower index on ties)."""
    impact = _bucket_table(runs, large_change).where(F.col("_rows") > 0)
    best_key = F.struct(-F.col("pass_rate_pct"), F.col("bucket_index"))
    worst_key = F.struct(F.col("pass_rate_pct"), F.col("bucket_index"))
    rated = F.col("pass_rate_pct").isNotNull()
    s = impact.agg(
        F.max(F.when(F.col("bucket_index") == 1, F.col("pass_rate_pct"))).alias("small_pct"),
        F.max(F.when(F.col("bucket_index") == 5, F.col("pass_rate_pct"))).alias("large_pct"),
        F.min_by("bucket", F.when(rated, best_key)).alias("best_bucket"),
        F.max("pass_rate_pct").alias("best_pct"),
        F.min_by("bucket", F.when(rated, worst_key)).alias("worst_bucket"),
        F.min("pass_rate_pct").alias("worst_pct"),
    )
    return s.withColumn(
        "large_is_worse", F.coalesce(F.col("large_pct") < F.col("small_pct"), F.lit(False))
    )


# DuckDB SQL stating what each query returns, for L = 500.
_BUCKET_CASE = """CASE WHEN lines_changed < 0 THEN NULL WHEN lines_changed <= 10 THEN 1
  WHEN lines_changed <= 50 THEN 2 WHEN lines_changed <= 100 THEN 3
  WHEN lines_changed <= 500 THEN 4 WHEN lines_changed > 500 THEN 5 END"""
_LABELS = "(VALUES (1, '1-10'), (2, '11-50'), (3, '51-100'), (4, '101-500'), (5, '500+')) AS l(bucket_index, bucket)"
_BUCKETS = f"""WITH {EXECUTIONS_SQL}, b AS (SELECT *, CAST({_BUCKET_CASE} AS INTEGER) AS bucket_index FROM runs),
a AS (SELECT bucket_index, 100.0 * count(*) FILTER (WHERE status = 'Passed') / count(*) AS pass_rate_pct,
             avg(lines_added) AS avg_lines_added, avg(lines_removed) AS avg_lines_removed,
             count(test_case_id) AS executions, count(*) AS n_rows
      FROM b WHERE bucket_index IS NOT NULL GROUP BY bucket_index),
t AS (SELECT CAST(l.bucket_index AS INTEGER) AS bucket_index, l.bucket, a.pass_rate_pct, a.avg_lines_added,
             a.avg_lines_removed, coalesce(a.executions, 0) AS executions, coalesce(a.n_rows, 0) AS n_rows
      FROM {_LABELS} LEFT JOIN a USING (bucket_index))"""

BUCKET_CHANGES_SQL = f"""WITH {EXECUTIONS_SQL}
SELECT execution_id, lines_changed, CAST({_BUCKET_CASE} AS INTEGER) AS bucket_index,
       ['1-10', '11-50', '51-100', '101-500', '500+'][{_BUCKET_CASE}] AS bucket
FROM runs"""

CHANGE_CORRELATION_SQL = f"""WITH {EXECUTIONS_SQL}, p AS (
  SELECT CAST(lines_changed AS DOUBLE) AS x,
         CASE WHEN status = 'Passed' THEN 1.0 WHEN status = 'Failed' THEN 0.0 END AS y
  FROM runs), q AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS correlation
FROM q"""

CHANGE_IMPACT_SQL = _BUCKETS + """
SELECT bucket_index, bucket, pass_rate_pct, avg_lines_added, avg_lines_removed, executions FROM t"""

CHANGE_ADVICE_SQL = _BUCKETS + """, g AS (SELECT avg(lines_changed) AS mean_changed FROM runs),
m AS (SELECT avg(pass_rate_pct) FILTER (WHERE n_rows > 0) AS mean_rate FROM t)
SELECT bucket_index, bucket, pass_rate_pct, avg_lines_added, avg_lines_removed, executions,
       CASE WHEN n_rows > 0 AND pass_rate_pct - mean_rate > 1e-9 THEN 'high' ELSE 'low' END AS level,
       coalesce(n_rows > 0 AND avg_lines_added + avg_lines_removed > mean_changed, false) AS should_split
FROM t, g, m"""

CHANGE_SUMMARY_SQL = _BUCKETS + """, ne AS (SELECT * FROM t WHERE n_rows > 0)
SELECT (SELECT pass_rate_pct FROM ne WHERE bucket_index = 1) AS small_pct,
       (SELECT pass_rate_pct FROM ne WHERE bucket_index = 5) AS large_pct,
       (SELECT bucket FROM ne WHERE pass_rate_pct IS NOT NULL ORDER BY pass_rate_pct DESC, bucket_index LIMIT 1)
         AS best_bucket,
       (SELECT max(pass_rate_pct) FROM ne) AS best_pct,
       (SELECT bucket FROM ne WHERE pass_rate_pct IS NOT NULL ORDER BY pass_rate_pct ASC, bucket_index LIMIT 1)
         AS worst_bucket,
       (SELECT min(pass_rate_pct) FROM ne) AS worst_pct,
       coalesce((SELECT pass_rate_pct FROM ne WHERE bucket_index = 5)
                < (SELECT pass_rate_pct FROM ne WHERE bucket_index = 1), false) AS large_is_worse"""
