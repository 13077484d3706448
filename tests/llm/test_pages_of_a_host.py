"""Main text where markup is incomplete, and where only the comparison of pages tells; all pages are made up."""

from __future__ import annotations

import pytest

from suite_analytics.llm.page_text import extract_main_text, page_lines


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><article><p>Text</p></article>",
    "<head><style>p{}</style><body><article><p>Text</p></article>",
    "<article><p><svg/>Text</p></article>",
    "<article><p><svg class='icon' /> Text <svg><title>x</title><text>y</text></svg></p></article>",
    "<article><p>Text<select><option>One</select></p><noscript>Turn it on</noscript></article>",
    "<article><p>Text</p><template><p>Row</p></template></article>",
    *[f"<article><p>Text</p><div class='{name}'><p>Other</p></div></article>"
      for name in ("user-comments", "comment-thread", "advert-wrap", "newsletter-signup", "comments_list", "reader-replies")],
])
def test_article_stays_whole_and_alone(page):
    assert page_lines(page) == [("Text", True)]


@pytest.mark.parametrize("partitions", [1, 9, 40])
def test_template_lines_go_whatever_the_partitions(spark, partitions):
    """No page has an article element, so only the comparison with the nearest page tells the story."""
    usual = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        rows = [(i, f"https://h{i % 2}.example/{i:02}", f"<div>Welcome to {i % 2}</div><div>Story {i}</div><div>All rights</div>") for i in range(18)]
        rows += [(90, "https://alone.example/x", "<div>Welcome</div><div>Only</div>"), (91, None, "<div>A</div>"), (92, None, "<div>A</div>")]
        rows += [(93, "https://twice.example/x", "<div>Same</div>"), (93, "https://twice.example/x", "<div>Same</div>")]
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(partitions)
        found = sorted((r.page_id, r.text) for r in extract_main_text(pages).collect())
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert found == [(i, f"Story {i}") for i in range(18)] + [(90, "Welcome\nOnly"), (91, "A"), (92, "A"), (93, "Same"), (93, "Same")]


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
