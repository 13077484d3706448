"""Surrogates for personal data; all people, numbers and addresses are made up."""

from __future__ import annotations

import re
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from suite_analytics.llm.surrogates import ENTITY, replace_private_data, surrogate_table


def replaced(spark, texts: list[str], key: str = "k") -> list[str]:
    rows = replace_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), key).collect()
    return [r.text for r in sorted(rows, key=lambda r: r.doc_id)]


def test_formats_of_several_countries(spark):
    found = {
        "+49 30 1234567", "+33 6 12 34 56 78", "06 12 34 56 78", "+44 20 7946 0958", "+34 612 345 678", "+1 (206) 555-0101", "030 1234567",
        "Dr. Anna Lee", "Mme Dupont", "Sra. García", "Nina Keller", "Госпожа Иванова", "Иван Петров", "DE89 3704 0044 0532 0130 00",
        "10.20.30.40", "ann.lee@mail.example.com", "4111 1111 1111 1111", "4111111111111111",
    }
    harmless = ["1700000000000", "in 2024 and 1999", "version 1.2.3", "Nina", "the 12 345 units", "AB12", "10:30 2024-03-05 12:00"]
    texts = [f"See {t} now" for t in (*sorted(found), *harmless)]
    got = replaced(spark, texts)
    for before, after in zip(texts[:len(found)], got):
        entity, new = before[4:-4], after[4:-4]
        assert new != entity and after.startswith("See ") and after.endswith(" now")
        assert re.sub(r"\w+", "", new) == re.sub(r"\w+", "", entity)
    assert got[len(found):] == texts[len(found):]


def test_a_full_format_has_distinct_surrogates(spark):
    """All 676 short addresses are in use, so the surrogates can only be the same ones in another order."""
    addresses = [f"{a}@{b}.com" for a, b in product(ascii_lowercase, repeat=2)]
    table = surrogate_table(spark.createDataFrame([(a,) for a in addresses], "entity string"), "k").collect()
    assert sorted(r.surrogate for r in table) == addresses
    assert all(r.surrogate != r.entity for r in table)


def test_people_stay_the_same_with_and_without_title(spark):
    first, second, third = replaced(spark, [
        "Mrs. Anna Lee met Mr. Robin Lee. Later Anna Lee and Robin Lee left.", "Dr. Anna Lee wrote.", "Anna Leeds and Mr. Robin Leeds"])
    anna, robin = re.match(r"Mrs\. (\w+ \w+) met Mr\. (\w+ \w+)\.", first).groups()
    assert first.endswith(f"Later {anna} and {robin} left.") and second == f"Dr. {anna} wrote."
    assert anna != robin and anna.split()[1] == robin.split()[1] and anna.split()[1] not in third


def test_names_are_distinct_and_keyed(spark):
    names = [f"Mr. {a}{b} {c}son" for a in "BCDFGHKLMNPRSTVW" for b in ("ob", "al") for c in ("Han", "Peter", "Nil")]
    draw = lambda key: {r.entity: r.surrogate for r in surrogate_table(spark.createDataFrame([(n,) for n in names], "entity string"), key).collect()}
    one, other = draw("k"), draw("other")
    assert len(set(one.values())) == len(names) and one == draw("k")
    assert sum(one[n] == other[n] for n in names) < 5


def test_the_key_is_in_no_plan(spark):
    table = surrogate_table(spark.createDataFrame([("a@b.com",), ("Mr. Bo Li",)], "entity string"), "very-private")
    assert "very-private" not in table._jdf.queryExecution().toString()


@pytest.mark.parametrize("text", [None, "", " ", "nothing", "x" * 300_000, "ab" * 100_000 + "@"])
def test_other_texts_stay(spark, text):
    assert replaced(spark, [text]) == [text]


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "a@b.com", 5, "n"), (1, "a@b.com", 5, "n"), (None, "a@b.com", 6, "n"), (2, None, 7, "n")]
    found = replace_private_data(spark.createDataFrame(rows, "doc_id long, text string, n_replaced int, entity string"), "k")
    assert found.columns == ["doc_id", "text", "entity", "n_replaced"]
    assert found.where("n_replaced = 1").select("text").distinct().count() == 1 and found.count() == 4
    assert found.where(F.col("text").rlike(ENTITY)).count() == 3
