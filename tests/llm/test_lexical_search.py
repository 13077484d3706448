"""Ranked search against scoring every document; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from suite_analytics.llm import lexical_search
from suite_analytics.llm.lexical_search import best_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def expected(docs, items, k=10):
    """Scores of all documents for all items, straight from the formula."""
    counted = [(doc_id, terms(text)) for doc_id, text in docs]
    holding = Counter(t for _, c in counted for t in c)
    n_docs, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 25 + (75 * sum(c.values()) * n_docs) // total if total else 0
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
                for t, times in terms(text).items() if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def tables(spark, docs, items):
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")


def random_texts(seed: int, n: int, longest: int) -> list[tuple[int, str]]:
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(200)]
    weights = [1 / (i + 1) for i in range(200)]
    return [(i, " ".join(draw.choices(vocabulary, weights, k=draw.randint(0, longest)))) for i in range(n)]


@pytest.mark.parametrize("bucket, block", [(512, 500_000), (7, 20)])
def test_matches_scoring_every_document(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    docs, items = random_texts(1, 400, 60), random_texts(2, 12, 15)
    documents, queries = tables(spark, docs, items)
    assert sorted(tuple(r) for r in best_documents(documents.repartition(3), queries).collect()) == expected(docs, items)


def test_ties_odd_characters_and_empty_texts(spark):
    docs = [(i, "Same words, HERE") for i in range(20, 0, -1)] + [(30, None), (31, ""), (32, "-- ,"), (33, "Été été ÉTÉ x1y"), (34, "same " * 30_000)]
    items = [(1, "same here"), (2, "été"), (3, "absent"), (4, None), (5, "here here x1y")]
    found = [tuple(r) for r in best_documents(*tables(spark, docs, items)).collect()]
    assert sorted(found) == expected(docs, items)
    assert {r[0] for r in found} == {1, 2, 5}


def test_repeated_items_and_missing_ids(spark):
    docs = [(1, "a b"), (2, "a c"), (None, "a b c"), (3, "d")]
    documents, queries = tables(spark, docs, [(7, "b"), (7, "b"), (7, "c"), (None, "d")])
    found = {(r["item_id"], r["doc_id"]) for r in best_documents(documents, queries).collect()}
    assert found == {(7, 1), (7, 2), (None, 3)}


def test_empty_tables(spark):
    assert best_documents(*tables(spark, [], [(1, "a")])).collect() == []
    assert best_documents(*tables(spark, [(1, "a")], [])).collect() == []
