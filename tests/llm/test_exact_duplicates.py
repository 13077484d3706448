"""Exact duplicates against grouping in Python; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from suite_analytics.llm.exact_duplicates import exact_duplicates

ROWS = [
    (5, "one  two"), (3, "one two"), (9, "one\t\r\ntwo"), (4, "one two "), (8, " one two"), (7, "One two"), (1, "one two"),
    (2, ""), (6, None), (10, "   "), (11, " "), (12, "long " * 50_000), (13, "long  " * 50_000), (14, "é"), (15, "é"),
]


def expected(rows):
    text = lambda t: re.sub("[\x20\x09-\x0d]+", " ", t or "")
    groups = {}
    for doc_id, t in rows:
        groups.setdefault(text(t), []).append(doc_id)
    return sorted(
        (doc_id, min(groups[text(t)]), len(groups[text(t)]), doc_id == min(groups[text(t)]), hashlib.sha256(text(t).encode()).hexdigest())
        for doc_id, t in rows)


@pytest.mark.parametrize("salts", [1, 7, 64])
def test_matches_grouping_in_python(spark, salts):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(5)
    assert sorted(tuple(r) for r in exact_duplicates(docs, salts).collect()) == expected(ROWS)


def test_a_text_shared_by_most_rows_is_one_group(spark):
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same text").otherwise(F.col("id").cast("string")).alias("text"))
    found = exact_duplicates(docs.repartition(16))
    assert found.where("group_size = 2000 and keep_id = 1").count() == 2000
    assert found.where("kept").count() == 1001


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    rows = [(1, "a", 0, "x", "y"), (1, "a", 0, "x", "y"), (None, "a", 0, "x", "y"), (None, "b", 0, "x", "y"), (None, "b", 0, "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, salt int, content string, keep_id string")
    found = sorted((r[:4] for r in exact_duplicates(docs).collect()), key=repr)
    assert found == sorted([(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 2, True), (None, None, 2, True)], key=repr)


def test_empty_table_and_wrong_salts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).collect() == []
    with pytest.raises(ValueError):
        exact_duplicates(docs, salts=0)
