"""Linked credentials and benchmark leaks against brute force; all texts and credentials are made up."""

from __future__ import annotations

import random
import time

from suite_analytics.llm import secrets
from suite_analytics.llm.decontamination import benchmark_leaks
from suite_analytics.llm.secrets import credential_spans


def test_links_equal_looking_at_all_pairs():
    draw = random.Random(2)
    parts = {"identifier": "user=ann.lee", "secret": "Zk8" + "aB3x" * 7, "endpoint": "ftp://host/x", "hex": "0123456789abcdef" * 2,
             "assign": "password=" + ("0123456789abcdef" * 2 + ".") * 3}
    for _ in range(300):
        text = "".join(" " * draw.randint(1, 90) + parts[draw.choice(list(parts))] for _ in range(draw.randint(1, 8)))
        found = credential_spans(text, scope=60)
        strong = [s for s in found if s[0] in ("assign", "access", "hex")]
        weak = [(kind, m.start(), m.end()) for kind, pattern in
                (("identifier", secrets._IDENTIFIER), ("secret", secrets._TOKEN), ("endpoint", secrets._ENDPOINT)) for m in pattern.finditer(text)]
        weak = [w for w in weak if (w[0] != "secret" or all(k.search(text[w[1]:w[2]]) for k in secrets._MIXED))
                and not any(s < w[2] and w[1] < e for _, s, e in strong)]
        near = lambda a, b: a[1] - 60 <= b[2] and b[1] <= a[2] + 60
        linked = [w for w in weak if any(secrets._ROLE[o[0]] in secrets._PARTNERS[secrets._ROLE[w[0]]] and near(w, o) for o in strong + weak)]
        assert sorted(s for s in found if s not in strong) == sorted(linked)


def test_account_name_after_an_assignment_that_holds_other_findings():
    text = "token=" + ".".join(["0123456789abcdef01234567"] * 6) + " " * 50 + "user=ann.lee"
    assert [s[0] for s in credential_spans(text)].count("identifier") == 1


def test_a_million_characters_without_spaces_take_seconds():
    begin = time.monotonic()
    assert credential_spans("漢" * 1_000_000) == [] and len(credential_spans("aB3" * 300_000)) == 0
    assert time.monotonic() - begin < 10


def weighted(words: list[str], size: int = 5) -> dict[str, int]:
    runs = {" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))}
    return {run: len(run) for run in runs}


def similarity(a: list[str], b: list[str]) -> float:
    x, y = weighted(a), weighted(b)
    common = sum(x[run] for run in x if run in y)
    return common / (sum(x.values()) + sum(y.values()) - common)


def test_leaks_equal_comparing_all_windows(spark):
    draw = random.Random(9)
    vocabulary = [a + b for a in "ka lo mi ne ru sa te vo".split() for b in "ba den fis gor hul jam kel pin".split()]
    make = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    items = {i: make(draw.choice([3, 20, 40])) for i in range(12)}
    docs = {i: make(draw.randint(0, 80)) for i in range(40)}
    for i in range(30):
        item = list(items[i % 12])
        for _ in range(i % 4):
            item[draw.randrange(len(item))] = draw.choice(vocabulary)
        docs[i][len(docs[i]) // 2:len(docs[i]) // 2] = item
    expected = {
        (d, i): best for d, words in docs.items() for i, item in items.items() if words
        if (best := max(similarity(words[k:k + len(item)], item) for k in range(max(len(words) - len(item), 0) + 1))) >= 0.8}
    found = benchmark_leaks(
        spark.createDataFrame([(d, " \n".join(w)) for d, w in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w).title()) for i, w in items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == set(expected)
    for r in found:
        item = items[r.item_id]
        assert abs(similarity(docs[r.doc_id][r.first_word:r.first_word + len(item)], item) - r.similarity) < 1e-9
