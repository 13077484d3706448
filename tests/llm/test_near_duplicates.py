"""Near duplicates in crowded bands; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from suite_analytics.llm import near_duplicates as module
from suite_analytics.llm.near_duplicates import near_duplicates

WORDS = [a + b for a in "ka lo mi ne ru sa te vo".split() for b in "ba den fis gor hul jam kel pin".split()]


def shingles(text: str, size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def clusters(seed: int, sizes: list[int], words: int = 80) -> dict[int, str]:
    """Groups of edited copies of one text each, some near enough to link and some not."""
    draw = random.Random(seed)
    out: dict[int, str] = {}
    for size in sizes:
        base = [draw.choice(WORDS) for _ in range(words)]
        for _ in range(size):
            text = list(base)
            for _ in range(draw.randint(0, 5)):
                text[draw.randrange(words)] = draw.choice(WORDS)
            out[len(out)] = " ".join(text)
    return out


def linked(texts: dict[int, str], size: int) -> list[tuple[int, int]]:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    return [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]


@pytest.mark.parametrize("small, band_rows, block_rows, block_shingles", [(12, 5_000, 5_000, 2_000_000), (2, 5_000, 7, 200), (2, 20, 5_000, 2_000_000)])
def test_unlike_clusters_equal_brute_force(spark, monkeypatch, small, band_rows, block_rows, block_shingles):
    for name, value in {"SMALL_GROUP": small, "BAND_ROWS": band_rows, "BLOCK_ROWS": block_rows, "BLOCK_SHINGLES": block_shingles}.items():
        monkeypatch.setattr(module, name, value)
    texts = clusters(3, [60, 30, 14, 5, 2, 1, 1, 1])
    lowest = {i: i for i in texts}
    for _ in texts:
        before = dict(lowest)
        for a, b in linked(texts, 4):
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if before == lowest:
            break
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, shingle_words=4).collect()} == lowest


@pytest.mark.parametrize("band_rows", [5_000, 40])
def test_no_pair_of_a_crowded_band_is_passed_over(spark, monkeypatch, band_rows):
    """All documents are put into one band, as a common template would do, though most are unlike."""
    monkeypatch.setattr(module, "BAND_ROWS", band_rows)
    texts = clusters(7, [40, 20, *[2] * 25, *[1] * 40])
    sketches = spark.createDataFrame(list(texts.items()), "doc_id long, text string").mapInArrow(
        module._sketch(4), "doc_id long, n_shingles long, d0 long, d1 long, bands array<long>, s0 long, s1 long, s2 long, s3 long")
    distinct = sketches.groupBy("d0").agg(F.min_by(F.struct("doc_id", "n_shingles", "s0", "s1", "s2", "s3"), "doc_id").alias("s")).select("s.*")
    members = distinct.select(
        F.lit(1).alias("band"), F.lit(distinct.count()).cast("long").alias("size"), (F.col("doc_id") % 5).alias("central"),
        F.struct(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "s0", "s1", "s2", "s3").alias("doc"))
    met, around, settled = set(), {}, set()
    for r in module._pairs_in_large_bands(members, 0.6).collect():
        met.add(frozenset((r["x"], r["y"])))
        if r["crowd"]:
            around.setdefault(r["y"], set()).add(r["x"])
            if r["settled"]:
                settled.add((r["y"], r["x"]))
    first = {r["doc_id"] for r in distinct.collect()}
    for a, b in linked({i: t for i, t in texts.items() if i in first}, 4):
        together = any(a in rows and b in rows and ((y, a) in settled or (y, b) in settled) for y, rows in around.items())
        assert frozenset((a, b)) in met or together


def test_document_beyond_a_settled_one_is_linked(spark):
    """It links neither to the centre nor is it settled there, but a copy that the centre links to reaches it."""
    centre = set(range(100))
    crowd = {1: centre - set(range(18)), 2: centre - set(range(33)), 3: centre - set(range(50, 99))}
    rows = []
    for x, own in crowd.items():
        share = 100 * len(own & centre) / len(own | centre)
        rows.append((0, x, len(own), share >= 70, share >= 80, share >= 60, sorted(own ^ centre)))
    around = spark.createDataFrame(rows, "y long, x long, nx long, settled boolean, linked boolean, reachable boolean, apart array<long>")
    assert [r["linked"] for r in around.orderBy("x").collect()] == [True, False, False]
    assert [{r["a"], r["b"]} for r in module._links_around_centres(around, 80).collect()] == [{1, 2}]
