"""Spelling variants against comparing all pairs of words; all words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from suite_analytics.llm.spelling_variants import lowered_runs, near_words, spelling_variants


def one_apart(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(occurrences, least_length=7, least_count=2, times=10):
    counts = {w: n for w, n in Counter(occurrences).items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= times * counts[w]:
            form[w] = best
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return sorted(rows)


def dense_words(seed: int, n: int, letters: str, lengths: tuple[int, int]) -> list[str]:
    """Random words over few letters, so that most have many near words."""
    draw = random.Random(seed)
    words = {"".join(draw.choice(letters) for _ in range(draw.randint(*lengths))) for _ in range(n)}
    return [w for w in sorted(words) for _ in range(draw.choice([1, 2, 2, 3, 25, 300]))]


@pytest.mark.parametrize("seed, letters, lengths", [(1, "ab", (5, 11)), (2, "abé", (7, 9)), (3, "abcdefgh", (7, 8))])
def test_matches_all_pairs(spark, seed, letters, lengths):
    words = dense_words(seed, 250, letters, lengths)
    found = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"))
    assert sorted((tuple(r) for r in found.collect())) == expected(words)


def test_crowded_halves_are_split_without_loss(spark):
    words = sorted({w for w in dense_words(4, 300, "abc", (7, 9)) if w.endswith("abc")} | {f"{a}{b}{c}aabc" for a in "abc" for b in "abc" for c in "abcde"})
    table = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    for group_rows in (5, 40, 40_000):
        found = {r["word"]: (r["n_near"], r["near"]) for r in near_words(table, group_rows).collect()}
        assert found == {w: (len(v), min(v)) for w, v in near.items() if v}


def test_forms_are_followed_to_the_end(spark):
    counts = {"aaaaaaa": 2, "aaaaaab": 20, "aaaaabb": 200, "aaaabbb": 2000}
    found = spelling_variants(spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string"))
    assert {r["word"]: r["root"] for r in found.collect()} == dict.fromkeys(counts, "aaaabbb")


def test_long_words_nulls_and_no_words(spark):
    long = "xy" * 3_000
    words = [long] * 2 + [long + "x"] * 20 + [None, None, "", "", "short", "short"]
    found = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert sorted((r["word"] == long, r["n"], r["root"] == long + "x") for r in found) == [(False, 20, True), (True, 2, True)]
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([("Éa B-c3D\nÖßÿ Łódź",), (None,), ("",)], "text string")
    assert [r[0] for r in docs.select(lowered_runs(docs["text"])).collect()] == [["Éa", "b", "c", "d", "Ößÿ", "ód"], None, []]
