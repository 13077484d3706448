"""Corpus operators against brute force and by their laws, odd rows included.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from suite_analytics import session
from suite_analytics.llm import decontamination, repeated_substrings
from suite_analytics.llm.decontamination import benchmark_leaks
from suite_analytics.llm.near_duplicates import near_duplicates
from suite_analytics.llm.page_text import extract_main_text, page_lines, unshared
from suite_analytics.llm.quality_model import score_quality, train_quality_model
from suite_analytics.llm.quality_rules import judge_documents
from suite_analytics.llm.repeated_sentences import remove_repeated_sentences
from suite_analytics.llm.repeated_substrings import remove_repeated_substrings
from suite_analytics.llm.secrets import credential_spans, find_secrets, redact_secrets
from suite_analytics.llm.source_mix import mix_sources, source_targets
from suite_analytics.llm.surrogates import replace_private_data

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, score string, band int"
WORDS = [a + b for a in "ka lo mi ne ru sa te vo".split() for b in "ba den fis gor hul jam kel pin".split()]


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random texts with copies, edited copies, shared passages and odd ones."""
    rng = random.Random(5)
    make = lambda n: " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(n))
    base, passage = make(60), make(40)
    out: dict[int, str | None] = {i: make(rng.randint(5, 120)) for i in range(60)}
    for i in range(60, 110):
        edited = base.split(" ")
        for _ in range(rng.randint(0, 5)):
            edited[rng.randrange(60)] = rng.choice(WORDS)
        out[i] = " ".join(edited)
    for i in range(110, 125):
        out[i] = make(30) + " " + passage + "\n" + make(30)
    return out | {125: None, 126: "", 127: " \n\t", 128: "one", 129: "ONE", 130: "é" * 70, 131: "é" * 61, 132: make(20_000), 133: out[3], 134: "ab " * 400}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 1, 2, "x", 3) for i, t in texts.items()], SCHEMA).repartition(3)


def test_near_duplicates_equal_brute_force(docs, texts):
    def shingles(text):
        w = _words((text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())

    sets = {i: shingles(t) for i, t in texts.items()}
    lowest = {i: i for i in texts}
    for _ in texts:
        before = dict(lowest)
        for a in texts:
            for b in texts:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if before == lowest:
            break
    got = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), c, i == c) for i, c in lowest.items()}


@pytest.mark.parametrize("frequent_runs", [400_000, 10, 0])
def test_repeated_substrings_equal_brute_force(docs, texts, monkeypatch, frequent_runs):
    """Whether none, some or all of the first digits that repeat count as frequent."""
    monkeypatch.setattr(repeated_substrings, "FREQUENT_RUNS", frequent_runs)
    first: dict[bytes, int] = {}
    got = {r.doc_id: (bytes(r.kept), r.n_removed) for r in remove_repeated_substrings(docs).collect()}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 49):
            if first.setdefault(data[p:p + 50], i) < i:
                gone.update(range(p, p + 50))
        assert got[i] == (bytes(b for p, b in enumerate(data) if p not in gone), len(gone)), i


def test_repeated_substrings_free_their_shuffle_files(spark, docs, monkeypatch):
    """Each step's shuffle files go when its table is written, not when the driver happens to collect garbage."""
    settings, write = [], session.reliable
    monkeypatch.setattr(session, "reliable", lambda df: settings.append(spark.conf.get(session.SHUFFLE_CLEANUP_SETTING, None)) or write(df))
    remove_repeated_substrings(docs)
    assert len(settings) >= 5 and set(settings) == {"true"}
    assert spark.conf.get(session.SHUFFLE_CLEANUP_SETTING, None) is None


def test_repeated_sentences_go_and_the_rest_stays(spark):
    passage = "The quick fox ran over the hill. It saw a river and a boat there. Nobody was near when it jumped into the cold water at noon."
    rows = [(1, f"Alpha begins here. {passage} Alpha ends."), (2, f"Beta starts.\n{passage}\nBeta stops."), (3, None), (4, "")]
    got = {r.doc_id: r for r in remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[1].n_removed == 0
    assert got[2].text == "Beta starts.\nBeta stops." and got[2].n_removed == 3
    assert got[3].text is None and got[4].text == ""


def test_passages_repeated_within_sentences_lose_most_words(spark):
    rng = random.Random(11)
    make = lambda n: [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]
    shared = [make(50) for _ in range(200)]
    rows = [(side * 1000 + i, " ".join(make(30) + passage + make(30))) for side in (0, 1) for i, passage in enumerate(shared)]
    got = {r.doc_id: r for r in remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        left = got[i].text.split()
        if i < 1000:
            assert got[i].text == text
        else:
            assert 60 <= len(left) <= 110 - 24 and left[:30] + left[-30:] == text.split()[:30] + text.split()[-30:], i
            assert (got[i].n_sentences, got[i].n_removed) == (1, 1)


def test_mix_meets_targets_and_limits(docs, texts):
    documents, schedule = mix_sources(docs, block_words=16)
    rows = documents.collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(_words(t)) for i, t in texts.items()}
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert target <= 2 * own[0].source_size == 2 * sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 1
        assert all(r.taken <= 2 * r["size"] for r in own)
    slots = schedule.groupBy("slot").agg({"n_words": "sum", "source": "approx_count_distinct"}).collect()
    assert max(r[1] for r in slots) == 16
    assert sorted(rows, key=str) == sorted(mix_sources(docs, block_words=16)[0].collect(), key=str)


def test_equal_sources_share_the_whole_mix(spark):
    sizes = spark.createDataFrame([(f"s{i}", 100) for i in range(6)], "source string, source_size long").repartition(3)
    targets = {r.source: r.target for r in source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    assert sum(targets.values()) == pytest.approx(900)
    assert targets["s0"] == targets["s3"] == 200 and targets["s1"] == targets["s4"] and targets["s2"] == targets["s5"]


@pytest.mark.parametrize("anchors_at_a_time", [200_000, 5])
def test_leaks_are_found_and_clean_documents_are_not(spark, monkeypatch, anchors_at_a_time):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ANCHORS", anchors_at_a_time)
    rng = random.Random(2)
    make = lambda n: [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]
    items = {1: make(40), 2: make(25), 3: make(3), 4: []}
    changed = items[1][:-1] + ["other"]
    rows = [(1, make(50) + items[1] + make(9)), (2, make(80)), (3, changed + make(30)), (4, items[2]), (5, make(5) + items[3]), (6, items[1][:20] + make(40))]
    documents = spark.createDataFrame([(i, "\n ".join(w).upper()) for i, w in rows] + [(7, None), (8, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(5, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.first_word, round(r.similarity, 2)) for r in benchmark_leaks(documents, benchmark).collect()}
    assert set(got) == {(1, 1), (3, 1), (4, 2), (5, 3)}
    assert got[1, 1] == (50, 1.0) and got[3, 1][1] < 1 and got[5, 3] == (5, 1.0)
    assert benchmark_leaks(documents.limit(0), benchmark).count() == 0


def test_weak_parts_count_only_together():
    key = "Ab3dEf6hIj9kLm2nOp5qRs8t"  # made up
    assert credential_spans(f"text {key} text") == []
    assert [s[0] for s in credential_spans(f"login: worker at https://db.example.com with {key}")] == ["identifier", "endpoint", "secret"]
    assert credential_spans('é Password = "abcdef" token=abc') == [("assign", 2, 20)]
    assert [s[0] for s in credential_spans("AKIA" + "A1" * 8 + " " + "0f" * 12)] == ["access", "hex"]


def test_redaction_keeps_the_rest(docs, spark):
    made_up = spark.createDataFrame([("api_key=abcdefgh é, then token: 0123456789abcdef0123456789 end", [1])], "text string, spans array<int>")
    assert redact_secrets(made_up).first().text == "[secret] é, then [secret] end"
    assert find_secrets(docs).count() == docs.count()


def test_quality_model_tells_junk_from_prose(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        words = [rng.choice(WORDS) for _ in range(rng.randint(10, 200))]
        rows.append((i, " ".join(words) if i % 3 else "$$$ ".join(words), int(i % 3 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality_model(table.drop("quality"), table.where("doc_id < 200"))
    held = score_quality(table, model).where("doc_id >= 200").collect()
    assert sum((r.score >= 0.7) == (r.quality == 1) for r in held) >= 0.97 * len(held)
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "é" * 50_000, "c")], "doc_id long, text string, score string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())


def test_rules_count_and_hosts_are_judged(spark, docs, texts):
    got = {r.doc_id: r for r in judge_documents(docs).collect()}
    for i, t in texts.items():
        assert got[i].n_words == len(_words(t)) and got[i].word_chars == sum(map(len, _words(t)))
    assert got[134].n_repeat_words == 400 and not got[134].kept
    good = " ".join(f"{a}{b}" for a in WORDS for b in "xy")
    rows = [(i, good if i % 10 == 0 else "short", "bad.example") for i in range(200)] + [(i, good, f"h{i % 20}") for i in range(200, 400)]
    kept = [r.doc_id for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()]
    assert sorted(kept) == list(range(200, 400))


def test_page_text_by_structure_and_by_comparison(spark):
    page = "<nav>Menu</nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>One\n <b>two</b><p>Three<script>x('</p>')</script></article><footer>F</footer>"
    assert page_lines(page) == [("A & B", True), ("One two", True), ("Three", True)]
    assert unshared(["top", "own", "end"], [False] * 3, ["top", "other", "end"]) == "own"
    rows = [(i, f"https://h.example/{i}", f"<div>Welcome</div><div>Story {i}</div><div>All rights</div>") for i in range(9)] + [(9, None, None), (10, "x", "")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}" for i in range(9)} | {9: "", 10: ""}


@pytest.mark.parametrize("page, expected", [
    ("<main class='content no-sidebar'><p>Text</p></main>", ["Text"]),
    ("<div class='layout has-sidebar'><div class='sidebar'>Links</div><article>Text</article></div>", ["Text"]),
    ("<form class='sidebar'><main>Text</main></form><footer>F</footer>", ["Text"]),
    ("<div class='related'><article>Text</article></div>", ["Text"]),
    ("<article>Text</article><div class='related'><article>Other</article></div>", ["Text"]),
    ("<article><header class='entry-header'><h1>Head</h1></header>Text<div class='share-buttons'>Post</div></article>", ["Head", "Text"]),
    ("<article><p class='ad'>Buy<p>Text<ul><li class='share'>Post<li>Item</ul></article>", ["Text", "Item"]),
    ("<article>One <button>Click</button>two</article>", ["One two"]),
])
def test_page_furniture_goes_without_the_article(page, expected):
    assert page_lines(page) == [(line, True) for line in expected]


def test_template_lines_align_as_far_as_possible():
    assert unshared(list("abxyzcd"), [False] * 7, list("xyzabcd")) == "a\nb"
    # The longest unbroken block, "xy", shares fewer lines than "a", "b" and "c" do.
    assert unshared(list("xya1b2c"), [False] * 7, list("a3b4cxy")) == "x\ny\n1\n2"
    rng = random.Random(3)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 9))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        assert len(unshared(a, [False] * len(a), b).split()) == len(a) - longest[-1][-1]


def test_surrogates_hide_and_stay_consistent(spark):
    rows = [(1, "Write to ann.lee@mail.example.com or +1 (206) 555-0101."), (1, "ann.lee@mail.example.com; Mrs. Anna Lee, 10.20.30.40"), (None, None), (4, "nothing here")]
    got = [r.text for r in replace_private_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()]
    assert None in got and "nothing here" in got
    changed = [t for t in got if t and t != "nothing here"]
    assert not any(p in t for t in changed for p in ("ann.lee", "555-0101", "Lee", "10.20.30.40"))
    mails = [re.search(r"\S+@[\w.]+\.com", t)[0] for t in changed]
    assert mails[0] == mails[1] and any("Mrs. " in t for t in changed)


def test_every_operator_takes_an_empty_table(docs):
    none = docs.limit(0)
    for result in (near_duplicates(none), remove_repeated_substrings(none), remove_repeated_sentences(none), mix_sources(none)[0], mix_sources(none)[1],
                   judge_documents(none), replace_private_data(none, "k"), find_secrets(none)):
        assert result.count() == 0


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
