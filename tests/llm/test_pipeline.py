"""The whole pipeline on a planted corpus; all texts and credentials are made up."""

from __future__ import annotations

import random

import corpus_pipeline


def test_planted_documents_meet_their_fate(spark, scratch):
    draw = random.Random(4)
    vocabulary = [a + b for a in "ka lo mi ne ru sa te vo".split() for b in "ba den fis gor hul jam kel pin".split()]
    prose = lambda n=60: " ".join(draw.choice(vocabulary) for _ in range(n)).capitalize() + "."
    junk = lambda: " ".join(str(draw.randint(0, 10**6)) + draw.choice("#$%&|") for _ in range(60))
    taught = [(i, prose() if i % 2 else junk()) for i in range(1000, 1600)]
    question, original = prose(30), prose(100)
    planted = {
        1: prose(), 2: junk(), 3: original, 4: original.replace(".", " kaba."), 5: f"{prose(20)} {question} {prose(20)}",
        6: f"{prose()} password=hunter2hunter2 {prose()}", 7: None, 8: "",
    }
    without_id = prose()
    rows = [*taught, *planted.items(), (None, without_id), (1, planted[1])]
    write = lambda name, table, columns: spark.createDataFrame(table, columns).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    write("documents", [(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(i, i % 2, 0) for i, _ in taught], "doc_id long, quality int, toxic int")
    write("benchmark", [(1, question)], "item_id long, text string")

    mixed = corpus_pipeline.run(spark, scratch)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "taken"]
    found = [(r.doc_id, r.text) for r in mixed.collect() if r.doc_id is None or r.doc_id < 1000]
    masked = planted[6].replace("password=hunter2hunter2", "[secret]")
    assert sorted(found, key=str) == sorted([(1, planted[1]), (1, planted[1]), (3, original), (6, masked), (None, without_id)], key=str)
