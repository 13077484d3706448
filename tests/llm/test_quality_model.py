"""The quality network: every chunk of every text counts, whatever the length; long texts are learned from all over."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from suite_analytics.llm import quality_model
from suite_analytics.llm.arrays import text_slices
from suite_analytics.llm.quality_model import BLOCK, STRIDE, WIDTH, document_logits, fit, score_quality, train_quality_model


def one_by_one(text: bytes, model) -> float:
    """The mean logit with each chunk and each filter position computed on its own."""
    blocks = max(-(-len(text) // BLOCK), 1)
    padded = np.frombuffer(text.ljust(blocks * BLOCK + WIDTH, b"\0"), np.uint8)
    logits = []
    for chunk in range(max(blocks - 1, 1)):
        ends = min(chunk + 2, blocks) * BLOCK
        seen = np.array([model["embed"][padded[i:i + WIDTH]].reshape(-1) @ model["filters"] for i in range(chunk * BLOCK, ends, STRIDE)])
        hidden = np.maximum(seen.max(0) @ model["hidden"] + model["hidden_bias"], 0)
        logits.append(hidden @ model["out"] + model["out_bias"])
    return float(np.mean(logits))


def test_equals_chunks_computed_one_by_one(monkeypatch):
    monkeypatch.setattr(quality_model, "PART_BLOCKS", 3)
    draw = random.Random(5)
    texts = ["", None, "é" * 64, *("".join(draw.choices("abc xyzé\n", k=n)) for n in (1, 127, 128, 129, 256, 257, 3000))]
    model = fit(["some good prose " * 20, "xx yy " * 50], np.array([1, 0]), steps=20)
    found = np.concatenate([document_logits(part, model) for part in text_slices(pa.array(texts), 500)])
    assert found == pytest.approx([one_by_one((t or "").encode(), model) for t in texts], abs=1e-4)


def test_long_texts_are_learned_from_their_whole_length(spark):
    """Good and bad texts (made up) begin alike and differ only far beyond what is learned from a text."""
    same = "word " * 4000
    rows = [(i, same + ("The river runs past the old mill. " if i % 2 else "$$ ## @@ !! %% ") * 4000, i % 2) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality_model(table.drop("quality"), table.where("doc_id < 20"))
    scores = {r.doc_id: r.score for r in score_quality(table.where("doc_id >= 20"), model).collect()}
    assert min(s for i, s in scores.items() if i % 2) > max(s for i, s in scores.items() if i % 2 == 0)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = train_quality_model(empty, spark.createDataFrame([], "doc_id long, quality int"))
    assert score_quality(empty, model).columns == ["doc_id", "text", "score"] and score_quality(empty, model).collect() == []
