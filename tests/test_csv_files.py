"""CSV files read by path; all file contents are made up for the tests."""

from __future__ import annotations

import csv
import os
import random

import pytest

from suite_analytics.sources.csv_files import csv_lines, csv_records, load_csv_files

HEADER = "timestamp,status,duration,cpu_usage,memory_usage,response_time,Test_CASE_ID,environment,lines_added,lines_removed"
ROW = "2024-03-05 10:00:00,Passed,1.5,20,300,NA,a/b,qa,12.0,3"


def test_valid_files_load_and_others_are_listed(spark, scratch):
    names = HEADER.split(",")
    swapped = dict(zip(names, ROW.split(","))) | {"notes": "x", "Test_CASE_ID": '"two\nlines, ""quoted"""'}
    files = {
        "good.csv": f"{HEADER}\r\n{ROW}\r\n\r\n{ROW}\r\n",
        "swapped.csv": "\n" + ",".join(reversed(swapped)) + "\n" + ",".join(reversed(swapped.values())),
        "missing.csv": ",".join(names[2:]) + "\n" + ",".join(ROW.split(",")[2:]),
        "open.csv": f'{HEADER}\n{ROW[:-1]}"3',
        "short.csv": f"{HEADER}\n{ROW}\n1,2",
        "number.csv": f"{HEADER}\n{ROW.replace('1.5', 'nan')}",
        "header.csv": HEADER,
        "blank.csv": "\r\n\n",
        "no bytes+%.csv": "",
        "some bytes+%é.csv": HEADER.replace("status", "Status"),
    }
    os.makedirs(f"{scratch}/in")
    for name, text in files.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    rows = load_csv_files(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert sorted((r.file_name, r.test_case_id, r.lines_changed, r.response_time) for r in rows) == [
        ("good.csv", "a/b", 15, None), ("good.csv", "a/b", 15, None), ("swapped.csv", 'two\nlines, "quoted"', 15, None)]
    rejected = {r.file_name: r for r in spark.read.parquet(f"{scratch}/out/rejected").collect()}
    assert set(rejected) == {"missing.csv", "open.csv", "short.csv", "number.csv", "blank.csv", "no bytes+%.csv", "some bytes+%é.csv"}
    assert len(rejected["no bytes+%.csv"].missing_columns) == len(rejected["blank.csv"].missing_columns) == 10
    assert rejected["missing.csv"].missing_columns == ["status", "timestamp"]
    assert rejected["open.csv"].missing_columns == [] and rejected["some bytes+%é.csv"].missing_columns == ["status"]
    assert rejected["open.csv"].open_quote and rejected["short.csv"].bad_lines == 1


@pytest.fixture()
def small_splits(spark):
    """Files are cut every 300 bytes, so that records cross the bounds of splits."""
    usual = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name in usual:
        spark.conf.set(name, "300")
    yield
    for name, value in usual.items():
        spark.conf.set(name, value)


def test_a_large_file_is_read_by_many_tasks(spark, scratch, small_splits):
    draw = random.Random(3)
    cell = lambda: "".join(draw.choice(['a', 'é', ',', '"', '""', '\n', '\n\n', 'long text ']) for _ in range(draw.choice([0, 1, 3, 12])))
    rows = [[f"{i}", cell(), cell()] for i in range(400)] + [["400", "\n" * 900, 'ends with "']]
    with open(f"{scratch}/large.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)
    lines = csv_lines(spark, f"{scratch}/large.csv")
    assert lines.select("split").distinct().count() > 20
    records, files = csv_records(lines)
    assert [r.closed for r in files.collect()] == [True]
    found = [r.line for r in records.orderBy("split", "row").collect()]
    assert [next(csv.reader([*r.splitlines(keepends=True)])) for r in found] == rows


def test_executions_of_a_split_file(spark, scratch, small_splits):
    names = HEADER.split(",")
    values = dict(zip(names, ROW.split(",")))
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/large.csv", "w", encoding="utf-8", newline="") as file:
        file.write(HEADER + "\r\n")
        for i in range(200):
            file.write(",".join((values | {"Test_CASE_ID": f'"test\n\n{i}"', "lines_added": str(i)}).values()) + "\r\n")
    rows = load_csv_files(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert sorted((r.lines_added, r.test_case_id) for r in rows) == [(i, f"test\n\n{i}") for i in range(200)]
