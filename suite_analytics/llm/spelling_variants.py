"""Spelling variants: words of a corpus that differ by one code point.

The vocabulary is searched with a full-text index (FM-index) in both directions.
Two words one error apart share their last or their first half, so each word is
searched twice: its last half is matched exactly and the rest extended to the front
with one error, then the same from the other end over the reversed words. A search
holds an interval of suffix ranks and narrows it by one code point at a time; many
words move together as arrays.

The index is distributed: words that share a half meet in the same task, which
indexes its own words only. Halves that very many words share are split into
blocks, and every word visits all blocks of its half, so no link is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from suite_analytics.session import reliable

#: Rows of the distributed index that one task searches at once.
GROUP_ROWS = 40_000
#: Words that move through an index together.
QUERY_ROWS = 8_192


def lowered_runs(text: Column) -> Column:
    """All runs of Latin letters in a text, with only A-Z in lower case."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit("([a-zÀ-ÿ]+)"), F.lit(1))


class WordIndex:
    """FM-index over words that are each closed by a delimiter.

    Rows are the sorted suffixes. Equal suffixes of different words keep the order of the
    words, so a step from one suffix to the one that is a code point longer keeps it too.
    """

    def __init__(self, words: list[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        size = self.size = int(lengths.sum()) + len(words)
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        self.symbols, text = np.unique(text, return_inverse=True)
        rank = text + len(words)
        rank[ends] = np.arange(len(words))
        width = 1
        while True:  # ranks by the first 1, 2, 4, ... code points
            longer = np.zeros(size, np.int64)
            longer[:max(size - width, 0)] = rank[width:] + 1
            rank = np.unique(rank * np.int64(2 * size + 2) + longer, return_inverse=True)[1]
            if rank.max() == size - 1:
                break
            width *= 2
        start = np.empty(size, np.int64)
        start[rank] = np.arange(size)
        #: The symbol before each sorted suffix; 0 where the suffix is a whole word.
        self.before = text[start - 1]
        self.steps = np.sort(self.before * np.int64(size) + np.arange(size))
        self.whole = np.flatnonzero(self.before == 0)
        self.word_of = np.searchsorted(ends, start[self.whole])
        self.words = len(words)

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the suffixes in ``low:high`` with ``symbol`` put before them."""
        return (np.searchsorted(self.steps, symbol * np.int64(self.size) + low),
                np.searchsorted(self.steps, symbol * np.int64(self.size) + high))

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which symbols may stand before each interval: interval number and symbol."""
        kinds, sizes = len(self.symbols), high - low
        wide, narrow = np.flatnonzero(sizes > kinds), np.flatnonzero(sizes <= kinds)
        at = np.repeat(narrow, sizes[narrow])
        rows = np.arange(len(at)) + np.repeat(low[narrow] - (np.cumsum(sizes[narrow]) - sizes[narrow]), sizes[narrow])
        pairs = np.unique(at * np.int64(kinds) + self.before[rows])
        pairs = np.concatenate([pairs, (wide[:, None] * np.int64(kinds) + np.arange(kinds)).ravel()])
        pairs = pairs[pairs % kinds > 0]
        return pairs // kinds, pairs % kinds

    def one_error(self, queries: list[str], halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and an indexed word that differ by one code point and share the query's last ``halves`` ones."""
        lengths = np.fromiter(map(len, queries), np.int64, len(queries))
        points = np.frombuffer("".join(queries).encode("utf-32-le"), np.uint32)
        codes = np.minimum(np.searchsorted(self.symbols, points), len(self.symbols) - 1)
        codes[self.symbols[codes] != points] = len(self.symbols)  # in no indexed word
        begin = np.cumsum(lengths) - lengths

        def own(state: np.ndarray) -> np.ndarray:
            """States (query, code points left, low, high) after the next code point of their query."""
            state = state[:, state[1] > 0]
            query, left, low, high = state
            low, high = self.extend(codes[begin[query] + left - 1], low, high)
            return np.stack([query, left - 1, low, high])[:, low < high]

        everything = np.arange(len(queries))
        exact = np.stack([everything, lengths, np.zeros_like(lengths), np.full_like(lengths, self.words)])
        for matched in range(int(halves.max(initial=0))):
            ready = halves[exact[0]] <= matched
            exact = np.concatenate([exact[:, ready], own(exact[:, ~ready])], axis=1)
        erred, found = np.zeros((4, 0), np.int64), []
        while exact.shape[1] or erred.shape[1]:
            found.append(erred[:, erred[1] == 0])
            erred = own(erred)
            query, left, low, high = exact
            at, symbol = self.choices(low, high)
            low, high = self.extend(symbol, low[at], high[at])
            added = np.stack([query[at], left[at], low, high])
            replaced = added - np.array([[0], [1], [0], [0]])
            other = left[at] > 0
            other[other] = codes[begin[query[at][other]] + left[at][other] - 1] != symbol[other]
            deleted = np.stack([query, left - 1, exact[2], exact[3]])[:, left > 0]
            branches = np.concatenate([added, replaced[:, other], deleted], axis=1)
            erred = np.concatenate([erred, branches[:, branches[2] < branches[3]]], axis=1)
            exact = own(exact)
        query, _, low, high = np.concatenate([*found, np.zeros((4, 0), np.int64)], axis=1)
        low, high = np.searchsorted(self.whole, low), np.searchsorted(self.whole, high)
        sizes = high - low
        rows = np.arange(sizes.sum()) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
        pairs = np.unique(np.repeat(query, sizes) * np.int64(self.words) + self.word_of[rows])
        return pairs // self.words, pairs % self.words


def _search(group: pd.DataFrame) -> pd.DataFrame:
    """Number of near words and the most frequent one, per word of a group.

    Two near words meet under several halves. Their link counts where the half is half as
    long as the shorter word, and from the front only if the ends differ. Several blocks of
    a half may lie in the group; each row answers for its own block.
    """
    backwards = bool(group["backwards"].iat[0])
    words, n, halves, blocks = (group[c].to_numpy() for c in ("word", "n", "half", "block"))
    spelled = np.array([w[::-1] for w in words], object) if backwards else words
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    other_half = pd.factorize(np.array([w[:h] for w, h in zip(spelled, halves)], object))[0]
    alphabetic = pd.factorize(words, sort=True)[0]
    indexed = np.flatnonzero(group["indexed"].to_numpy())
    found = [np.zeros((2, 0), np.int64)]
    if len(indexed):
        index = WordIndex(spelled[indexed].tolist())
        for first in range(0, len(words), QUERY_ROWS):
            part = slice(first, first + QUERY_ROWS)
            query, near = index.one_error(spelled[part].tolist(), halves[part])
            found.append(np.stack([query + first, indexed[near]]))
    query, near = np.concatenate(found, axis=1)
    counts = (blocks[query] == blocks[near]) & (halves[query] == halves[near]) & (halves[query] == np.minimum(lengths[query], lengths[near]) // 2)
    if backwards:
        counts &= other_half[query] != other_half[near]
    query, near = query[counts], near[counts]
    order = np.lexsort((alphabetic[near], -n[near], query))
    query, near = query[order], near[order]
    rows, first, sizes = np.unique(query, return_index=True, return_counts=True)
    return pd.DataFrame({"word": words[rows], "n_near": sizes, "near_n": n[near[first]], "near": words[near[first]]})


def near_words(vocabulary: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Per ``word`` (with count ``n``) that has near words: ``n_near`` and the most frequent one, ``near`` with ``near_n``.

    Words are distinct and have at least two code points. Of equally frequent near words
    the first in code-point order is taken. An empty table gives an empty result.
    """
    length = F.char_length("word")
    halves = F.array_distinct(F.array((length / 2).cast("int"), ((length - 1) / 2).cast("int")))
    rows = vocabulary.select("word", "n", F.explode(halves).alias("half")).select(
        "*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards")
    ).withColumn("shared", F.expr("if(backwards, left(word, half), right(word, half))"))
    # At most one half in group_rows rows is crowded, so this table is small at any size.
    crowded = rows.groupBy("backwards", "shared").agg(F.ceil(F.count("*") / group_rows).cast("int").alias("blocks")).where("blocks > 1")
    groups = max(1, 3 * vocabulary.count() // group_rows)
    rows = rows.join(F.broadcast(crowded), ["backwards", "shared"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).select(
        "word", "n", "half", "backwards", "shared", F.pmod(F.xxhash64("word"), F.col("blocks")).alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    found = rows.select(
        "word", "n", "half", "backwards", "block", (F.col("own") == F.col("block")).alias("indexed"),
        F.pmod(F.xxhash64("shared", "block"), F.lit(groups)).alias("group"),
    ).groupBy("backwards", "group").applyInPandas(_search, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that following ``form`` from each ``word`` leads to.

    Every turn doubles the distance covered. Counts grow along a chain, so it ends.
    """
    roots = reliable(forms.select("word", F.col("form").alias("root")))
    while True:
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reliable(roots.join(following, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if further.where("moved").isEmpty():
            return further.select("word", "root")
        roots = further.select("word", "root")


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Groups the spellings of a corpus: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has one row per occurrence in column ``word``. Words of at least ``least_length``
    code points and ``least_count`` occurrences (``n``) take part. Two are near if they differ
    by exactly one inserted, deleted or replaced code point. A word's ``form`` is its most
    frequent near word (ties: the first in code-point order) if that is at least ``times`` as
    frequent, else null; ``root`` is where following the forms ends, the word itself without one.

    Nulls are ignored. An empty table gives an empty result.
    """
    if least_length < 2 or times < 2:
        raise ValueError("least_length and times must be at least 2")
    vocabulary = reliable(
        words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    is_form = F.col("near_n") >= times * F.col("n")
    found = reliable(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")))
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
