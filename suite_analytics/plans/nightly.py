"""The nightly run: take in new result files, then state the suite's figures as of each day.

Three tables under one folder grow from night to night: ``executions`` (see
``plans.upserts.merge_uploads``, which also lists rejected files with the reason), ``counts``
(what each night's new rows add per day and test) and ``report``. The report is computed from
the counts, so no night reads the executions of earlier ones. A run that stopped between two tables
is finished by the next one from the rows it had merged, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from suite_analytics.functions.exprs import failed_count, passed_count, pct
from suite_analytics.plans import tables, upserts

COUNTS_SCHEMA = "report_date date, test_case_id string, executions bigint, passed bigint, failed bigint"
REPORT_SCHEMA = "report_date date, rejected bigint, executions bigint, pass_rate_pct double, tests bigint, flaky_tests bigint"


def nightly_report(spark: SparkSession, upload_lines: DataFrame, uploads: DataFrame, root: str) -> DataFrame:
    """Take in the uploads not yet applied and return the report: one row per UTC day on which files came.

    ``rejected`` counts the files of the day; all else covers every execution received by its end.
    """
    merged = max(tables.committed_attempts(spark, f"{root}/executions"), default=0)
    if merged > max(tables.committed_attempts(spark, f"{root}/report"), default=0):
        _add_night(spark, root, merged)
    upserts.merge_uploads(spark, upload_lines, uploads, f"{root}/executions", merged + 1)
    return _add_night(spark, root, merged + 1)


def rejected_uploads(spark: SparkSession, root: str) -> DataFrame:
    """upload_id, file_name, received_at and reason of every file that was turned away."""
    return upserts.applied_uploads(spark, f"{root}/executions").where("NOT accepted").drop("accepted")


def _add_night(spark: SparkSession, root: str, night: int) -> DataFrame:
    """Count the rows that ``night`` merged and write the report with them."""
    uploads = upserts.applied_uploads(spark, f"{root}/executions").withColumn("report_date", _utc_date("received_at"))
    if night not in tables.committed_attempts(spark, f"{root}/counts"):
        rows = tables.read_version(spark, f"{root}/executions", night, upserts.MERGED_SCHEMA)
        per_upload = rows.groupBy("upload_id", "test_case_id").agg(
            F.count(F.lit(1)).alias("executions"), passed_count().alias("passed"), failed_count().alias("failed"))
        added = per_upload.join(uploads.select("upload_id", "report_date"), "upload_id").groupBy("report_date", "test_case_id").agg(
            *[F.sum(c).alias(c) for c in ("executions", "passed", "failed")])
        tables.write_version(added, f"{root}/counts", night)
    tables.write_version(_report(uploads, tables.read_parts(spark, f"{root}/counts", COUNTS_SCHEMA)), f"{root}/report", night)
    return tables.read_version(spark, f"{root}/report", night, REPORT_SCHEMA)


def _report(uploads: DataFrame, counts: DataFrame) -> DataFrame:
    """The figures of every day, from what each day adds to them."""
    def first(condition: str) -> Column:
        return F.min(F.when(F.expr(condition), F.col("report_date")))

    # A test adds to the tests on its first day, and to the flaky ones once it has passed and failed.
    tests = counts.where("test_case_id IS NOT NULL").groupBy("test_case_id").agg(
        F.min("report_date").alias("seen"), first("passed > 0").alias("passed"), first("failed > 0").alias("failed"))
    turned = F.when(F.col("passed").isNotNull() & F.col("failed").isNotNull(), F.greatest("passed", "failed"))
    added = (
        uploads.groupBy("report_date").agg(F.count_if(~F.col("accepted")).alias("rejected")),
        counts.groupBy("report_date").agg(F.sum("executions").alias("executions"), F.sum("passed").alias("passed")),
        tests.groupBy(F.col("seen").alias("report_date")).agg(F.count(F.lit(1)).alias("tests")),
        tests.groupBy(turned.alias("report_date")).agg(F.count(F.lit(1)).alias("flaky_tests")).where("report_date IS NOT NULL"),
    )
    days = added[0]
    for part in added[1:]:
        days = days.join(part, "report_date", "left")
    # One row per day, so a single ordered window is cheap.
    so_far = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.select("report_date", "rejected", *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("executions", "passed", "tests", "flaky_tests")])
    return totals.select("report_date", "rejected", "executions", pct(F.col("passed"), F.col("executions")).alias("pass_rate_pct"),
                         "tests", "flaky_tests")


def _utc_date(name: str) -> Column:
    """The UTC date of an instant, whatever the time zone of the session."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(name) / 86_400).cast("int"))
