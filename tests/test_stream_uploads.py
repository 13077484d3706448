"""The upload ingest stream: files arriving in two rounds, a restart, a resent file (made-up contents)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from suite_analytics.plans import upserts
from suite_analytics.streaming import uploads as stream_up
from tests.test_uploads import FILES, lines_df, uploads_df


def test_stream_merges_once_across_restarts(spark, scratch):
    lines = f"{scratch}/lines"
    lines_df(spark, FILES).coalesce(1).write.parquet(lines)
    day = dt.datetime(2024, 3, 5)
    first = uploads_df(spark, [(1, "a.csv", day), (3, "c.csv", day), (6, "b.csv", day)])
    second = uploads_df(spark, [(7, "a.csv", day + dt.timedelta(days=1)), (4, "d.csv", day + dt.timedelta(days=1))])
    source, target, checkpoint = f"{scratch}/uploads", f"{scratch}/merged", f"{scratch}/checkpoint"
    first.coalesce(1).write.parquet(f"{source}/round=1")
    stream_up.stream_uploads(spark, source, lines, target, checkpoint).awaitTermination()
    after_first = upserts.read_merged(spark, target).collect()
    second.coalesce(1).write.parquet(f"{source}/round=2")
    stream_up.stream_uploads(spark, source, lines, target, checkpoint).awaitTermination()
    stream_up.stream_uploads(spark, source, lines, target, checkpoint).awaitTermination()
    final = upserts.read_merged(spark, target).collect()
    # Upload 1 supplies a.csv; its resend (7), the rejected uploads (3, 4) and the
    # header-only file add nothing.
    assert sorted((r["file_name"], r["line_no"]) for r in final) == [("a.csv", 1), ("a.csv", 2)]
    assert {r["upload_id"] for r in final} == {1}
    assert sorted(after_first) == sorted(final)


def test_upload_waits_for_its_last_lines(spark, scratch):
    """The upload's row and first line arrive, then an unrelated line, then the rest of its lines."""
    every = lines_df(spark, FILES)
    count = every.where("upload_id = 1").count()
    upload = uploads_df(spark, [(1, "a.csv", dt.datetime(2024, 3, 5))]).withColumn("line_count", F.lit(count))
    source, lines, target, checkpoint = (f"{scratch}/{name}" for name in ("uploads", "lines", "merged", "checkpoint"))
    upload.write.parquet(f"{source}/round=1")
    found = []
    for n, part in enumerate(("upload_id = 1 and line_no = 0", "upload_id = 3", "upload_id = 1 and line_no > 0"), start=1):
        every.where(part).coalesce(1).write.parquet(f"{lines}/round={n}")
        stream_up.stream_uploads(spark, source, lines, target, checkpoint).awaitTermination()
        found.append(upserts.read_merged(spark, target).count())
    assert found == [0, 0, 2]


def test_first_upload_wins_though_its_lines_arrive_last(spark, scratch):
    """A complete resend arrives while the first upload of the file still lacks a line."""
    every = lines_df(spark, FILES)
    count = every.where("upload_id = 1").count()
    day = dt.datetime(2024, 3, 5)
    uploads = uploads_df(spark, [(1, "a.csv", day), (7, "a.csv", day + dt.timedelta(days=1))]).withColumn("line_count", F.lit(count))
    source, lines, target, checkpoint = (f"{scratch}/{name}" for name in ("uploads", "lines", "merged", "checkpoint"))
    uploads.write.parquet(f"{source}/round=1")
    resend = every.where("upload_id = 1").withColumn("upload_id", F.lit(7).cast("long"))
    found = []
    for n, part in enumerate((every.where("upload_id = 1 and line_no = 0").union(resend), every.where("upload_id = 1 and line_no > 0")), start=1):
        part.coalesce(1).write.parquet(f"{lines}/round={n}")
        stream_up.stream_uploads(spark, source, lines, target, checkpoint).awaitTermination()
        found.append([r.upload_id for r in upserts.read_merged(spark, target).collect()])
    assert found == [[], [1, 1]]
