"""Main text of web pages, by structure and by comparison with the nearest page of the host.

A page is read into lines, one per block. Blocks inside an article or main element are
content, blocks of menus, headers, footers, forms and the like are not. Whatever lies
outside both is undecided: a template repeats such lines on other pages of the host,
an article does not. The URL paths of each host are therefore put in order, and each page is
compared with one of the nearest path; the longest common subsequence of their undecided
lines is template text and goes.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from suite_analytics.functions.order import with_place
from suite_analytics.session import reliable

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_BLOCK = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
_DROPPED = set("nav header footer aside form menu dialog search".split())
#: Elements within a line whose text is passed over.
_MUTED = set("button noscript select svg template".split())
#: A class or id names page furniture if all its parts are in these lists and one is in the first.
_FURNITURE = set("ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header menu nav navbar navigation newsletter notice notices popup promo promos promotion promotions related reply replies share sidebar social sponsor sponsors sponsored subscribe widget widgets".split())
_STORY = {"post", "entry", "article"}
_PLAIN = _STORY | set("site page global main top bottom primary secondary box bar list area block section container wrapper inner links link posts articles stories buttons button icons slot unit form wrap holder panel module item items zone user users reader readers thread threads signup count title heading text content".split())
_ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_CONTENT = {"article", "main"}
#: Elements that may stay unclosed, and which open ones each of them ends. Every block also ends an open p.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
SPACE = re.compile(r"\s+")


@lru_cache(1 << 14)
def _is_furniture(attributes: str, in_content: bool) -> bool:
    """Whether a class, id or role is a name of page furniture. A header of an article holds its headline and is none."""
    for value in _ATTRIBUTE.findall(attributes):
        for name in value.strip("\"'").lower().split():
            parts = {part for part in re.split("[-_]+", name) if part and not part.isdigit()}
            if parts & _FURNITURE and parts <= _FURNITURE | _PLAIN and not ("header" in parts and (in_content or parts & _STORY)):
                return True
    return False


def page_lines(page: str) -> list[tuple[str, bool]]:
    """Every block of text that may be content, in page order, and whether it certainly is.

    White space inside a block becomes one space. Unclosed elements end with their parent or
    where the next element ends them. An element that holds the page's main element is never left out, and
    one that holds an article only if the page has content elsewhere, as lists of other articles do.
    """
    lines: list[tuple[str, bool, tuple[int, ...]]] = []
    # Name, and the state before it: the left out elements around, content, and whether text is passed over.
    open_tags: list[tuple[str, tuple[int, ...], bool, bool]] = []
    # Of every element to leave out: 2 if it holds the main element, 1 if it holds an article, else 0.
    holds: list[int] = []
    text: list[str] = []
    inside: tuple[int, ...] = ()
    content = mute = False

    def flush() -> None:
        line = SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if line:
            lines.append((line, content, inside))

    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at and not mute:
            text.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in _BLOCK:
            flush()
        elif name == "br":
            text.append(" ")
        end = len(open_tags)
        if m[2]:
            end = next((i for i in range(end - 1, -1, -1) if open_tags[i][0] == name), end)
        elif name in _BLOCK:
            if open_tags and open_tags[-1][0] == "p":
                end -= 1
            ended = _ENDS.get(name, ())
            for i in range(end - 1, -1, -1) if ended else ():
                if open_tags[i][0] in ended:
                    end = i
                elif open_tags[i][0] != "div":
                    break
        if end < len(open_tags):
            inside, content, mute = open_tags[end][1:]
            del open_tags[end:]
        if not m[2] and name not in _VOID and not m[4].endswith("/") and (name in _BLOCK or name in _MUTED):
            in_article = name == "article" and any(tag[0] == "article" for tag in open_tags)
            open_tags.append((name, inside, content, mute))
            if name in _CONTENT and not in_article:
                for i in inside:
                    holds[i] = max(holds[i], 2 if name == "main" else 1)
            elif name in _MUTED:
                mute = True
            elif name not in ("html", "body") and (
                    (name in _DROPPED and not (name == "header" and content)) or _is_furniture(m[4], content)):
                inside += (len(holds),)
                holds.append(0)
            content = content or name in _CONTENT
    if at < len(page) and not mute:
        text.append(page[at:])
    flush()
    kept: list[tuple[str, bool]] = []
    for least in (2, 1):
        kept = [(line, sure) for line, sure, around in lines if all(holds[i] >= least for i in around)]
        if any(sure for _, sure in kept):
            return kept
    return kept


def _read_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        lines = [page_lines(p or "") for p in batch.pop("html")]
        batch["lines"] = [[line for line, _ in page] for page in lines]
        batch["sure"] = [[sure for _, sure in page] for page in lines]
        batch["undecided"] = [sum(not sure for _, sure in page) for page in lines]
        yield batch


def _aligned(a: list[str], b: list[str]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``."""
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    # Bit j of a row is 0 where b[j] makes the subsequence of b[:j + 1] with the lines of a so far longer.
    every = (1 << len(b)) - 1
    rows = [every]
    for line in a:
        match = rows[-1] & places.get(line, 0)
        rows.append((rows[-1] + match | rows[-1] - match) & every)
    found, i, j = [], len(a), len(b)
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        else:
            i -= 1
            if rows[i] >> j - 1 & 1:
                found.append(i)
                j -= 1
    return found


def unshared(lines: list[str], sure: list[bool], other: list[str]) -> str:
    """The page's lines without those undecided ones that align with the other page."""
    open_at = [i for i, s in enumerate(sure) if not s]
    shared = {open_at[i] for i in _aligned([lines[i] for i in open_at], other)}
    return "\n".join(line for i, line in enumerate(lines) if i not in shared)


def _without_shared_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["text"] = [
            unshared(list(lines), list(sure), [] if other is None else list(other))
            for lines, sure, other in zip(batch.pop("lines"), batch.pop("sure"), batch.pop("other"))]
        yield batch


def _lines_of_nearest_path(pages: DataFrame) -> DataFrame:
    """For every ``host`` and ``path`` the undecided lines (``other``) of a page with the path before it, or after the first one."""
    undecided = F.transform(F.filter(F.arrays_zip("lines", "sure"), lambda line: ~line["sure"]), lambda line: line["lines"])
    paths = with_place(
        pages.withColumn("undecided", undecided).groupBy("host", "path").agg(F.min_by("undecided", "page_id").alias("undecided")),
        F.col("host"), F.col("path"))
    hosts = paths.select("place", "host")
    nearest = paths.select("place", "host", "path") \
        .join(hosts.select((F.col("place") + 1).alias("place"), F.col("host").alias("before")), "place", "left") \
        .join(hosts.select((F.col("place") - 1).alias("place"), F.col("host").alias("after")), "place", "left") \
        .select("host", "path", F.when(F.col("before") == F.col("host"), F.col("place") - 1).when(
            F.col("after") == F.col("host"), F.col("place") + 1).alias("nearest"))
    return nearest.join(paths.select(F.col("place").alias("nearest"), F.col("undecided").alias("other")), "nearest").drop("nearest")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url`` and ``text``, its content blocks joined by newlines.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Character
    references are decoded. A page without content, or with null html, has an empty text.
    A page keeps its undecided lines if it has no URL or its host has no other path; pages
    with the same URL are not compared with each other. Repeated rows each give a row. An empty
    table gives an empty result.
    """
    types = dict(pages.dtypes)
    read = reliable(pages.select("page_id", "url", "html").mapInPandas(
        _read_pages, f"page_id {types['page_id']}, url string, lines array<string>, sure array<boolean>, undecided int"))
    place = F.regexp_replace("url", "^[a-zA-Z][a-zA-Z0-9+.-]*://", "")
    read = read.withColumns({"host": F.lower(F.regexp_extract(place, "^[^/?#]*", 0)), "path": F.regexp_extract(place, "[/?].*", 0)})
    to_compare = (F.col("undecided") > 0) & F.col("url").isNotNull()
    settled = read.where(~to_compare).select("page_id", "url", F.array_join("lines", "\n").alias("text"))
    open_pages = read.where(to_compare)
    compared = open_pages.join(_lines_of_nearest_path(open_pages), ["host", "path"], "left").select("page_id", "url", "lines", "sure", "other")
    return settled.union(compared.mapInPandas(_without_shared_lines, f"page_id {types['page_id']}, url string, text string"))
