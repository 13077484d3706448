"""CSV upload parsing on small hand-made files (all contents made up for the test)."""

from __future__ import annotations

import datetime as dt

from suite_analytics.plans import tables, upserts

HEADER = "memory_usage,lines_added,Test_CASE_ID,environment,duration,timestamp,status,cpu_usage,response_time,lines_removed"
GOOD = [
    '100.5,12.0,"suite/test_a[x=1,y=2]",dev,1.5,2024-03-01T23:30:00-05:00,Passed,10,50,3\r',
    '200,NA,"say ""hi""",qa ,N/A,2024-03-02 10:00:00.123456,Failed ,,null,0',
    "",
]


def lines_df(spark, files):
    rows = []
    for upload_id, lines in files.items():
        rows += [(upload_id, i, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "upload_id bigint, line_no int, line string")


def uploads_df(spark, meta):
    return spark.createDataFrame(
        [(u, name, at, "runner", 0) for u, name, at in meta],
        "upload_id bigint, file_name string, received_at timestamp, source string, line_count int",
    )


FILES = {
    1: [HEADER] + GOOD,
    2: [HEADER.replace("status", "Status")] + GOOD[:1],  # misspelt name
    3: [HEADER] + GOOD[:1] + ["1,2,3"],  # wrong field count
    4: [HEADER] + ["100,1,t,dev,1.0,31/13/2024 25:61,Passed,1,1,1"],  # bad timestamp
    5: [HEADER] + ["100,fast,t,dev,1.0,2024-01-01 00:00:00,Passed,1,1,1"],  # bad number
    6: [HEADER],  # header only
    7: [HEADER] + GOOD,  # resend of file 1
}


def test_merge_is_keyed_and_idempotent(spark, scratch):
    lines = lines_df(spark, FILES)
    day = dt.datetime(2024, 3, 5)
    ups = uploads_df(spark, [(1, "a.csv", day), (7, "a.csv", day - dt.timedelta(hours=1)), (6, "b.csv", day)])
    target = f"{scratch}/merged"
    first = upserts.merge_uploads(spark, lines, ups, target, 1)
    rows = first.collect()
    assert len(rows) == 2 and {r["upload_id"] for r in rows} == {7}
    again = upserts.merge_uploads(spark, lines, ups, target, 2)
    assert sorted(again.collect()) == sorted(rows)
    assert tables.committed_versions(spark, target) == [1, 2]
