"""Ranked lexical search: the best documents for every query, exactly.

Documents and queries are vectors over terms: a query holds the weight of each of
its terms, a document the impact (a saturated, length-normalised frequency), and the
score is their inner product in whole numbers. Documents are read in order of vector
length, in buckets. A query skips a bucket, and all after it, once its best
documents score more than the lengths allow (Cauchy-Schwarz). Within a bucket, the
heaviest terms are added up first, and the lengths of what remains bound the rest;
only documents that can still enter the best are scored in full.

Each task keeps the best documents of its own rows per query, and a window merges these.
Queries are sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from suite_analytics.llm.arrays import LOWER, segment_hashes, text_slices, words
from suite_analytics.session import reliable

#: Distinct terms of queries that are searched together.
BLOCK_TERMS = 500_000
#: Documents of similar length that are pruned together.
BUCKET_ROWS = 512
#: Share of a query's squared length that the terms added up first should hold.
HEAVY_SHARE = 0.6

_BETWEEN_TERMS = np.ones(256, bool)
for _first, _last in ("09", "AZ", "az"):
    _BETWEEN_TERMS[ord(_first):ord(_last) + 1] = False
_BETWEEN_TERMS[128:] = False


def _count_terms(key: str, known: np.ndarray | None):
    """Distinct terms of every text with their counts, as 64-bit hashes, and the number of all terms.

    With ``known`` (sorted hashes), only these are listed, by their place in it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                found = words(part, _BETWEEN_TERMS)
                terms, rows = segment_hashes(LOWER[part.data], found.starts, found.ends), found.rows
                if known is not None:
                    place = np.minimum(np.searchsorted(known, terms), max(len(known) - 1, 0))
                    hit = known[place] == terms if len(known) else np.zeros(len(terms), bool)
                    terms, rows = place[hit], rows[hit]
                order = np.lexsort((terms, rows))
                terms, rows = terms[order], rows[order]
                new = np.ones(len(terms), bool)
                new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
                first = np.flatnonzero(new)
                bounds = pa.array(np.searchsorted(rows[first], np.arange(len(found.counts) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).slice(part.first, part.last - part.first), pa.array(found.counts.astype(np.int64)),
                     pa.ListArray.from_arrays(bounds, pa.array(terms[first].astype(np.uint64).view(np.int64))),
                     pa.ListArray.from_arrays(bounds, pa.array(np.diff(np.append(first, len(terms))).astype(np.int64)))],
                    names=[key, "n", "terms", "times"])

    return run


class Queries:
    """Sparse query vectors and, per query, the best documents so far."""

    def __init__(self, numbers: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int, k: int):
        """Entry i says that query ``numbers[i]`` (ascending, below ``size``) weighs term ``terms[i]`` by ``weights[i]``."""
        self.k = k
        self.vectors = []
        bounds = np.searchsorted(numbers, np.arange(size + 1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            order = np.argsort(-weights[a:b], kind="stable") + a
            squares = np.cumsum(weights[order].astype(float) ** 2)
            total = squares[-1] if len(squares) else 0.0
            heavy = int(np.searchsorted(squares, HEAVY_SHARE * total)) + 1
            rest = max(total - squares[heavy - 1], 0.0) if total else 0.0
            self.vectors.append((terms[order], weights[order], heavy, rest ** 0.5))
        self.lengths = np.array([(w.astype(float) ** 2).sum() ** 0.5 for _, w, _, _ in self.vectors])
        self.least = np.zeros(len(self.vectors), np.int64)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.vectors]

    def search(self, ids: np.ndarray, bounds: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Take in a bucket; document i holds ``terms`` and ``impacts`` from ``bounds[i]`` to ``bounds[i + 1]``."""
        rows = np.repeat(np.arange(len(ids)), np.diff(bounds))
        squares = np.bincount(rows, impacts.astype(float) ** 2, len(ids))
        reach = self.lengths * squares.max(initial=0.0) ** 0.5 * (1 + 1e-9)
        active = np.flatnonzero((reach > 0) & (reach >= self.least))
        if not len(active):
            return
        order = np.argsort(terms, kind="stable")
        by_term, holders, values = terms[order], rows[order], impacts[order]
        for query in active:
            wanted, weights, heavy, rest = self.vectors[query]
            first, last = np.searchsorted(by_term, wanted, "left"), np.searchsorted(by_term, wanted, "right")
            score, seen = np.zeros(len(ids), np.int64), np.zeros(len(ids))
            for a, b, weight in zip(first[:heavy], last[:heavy], weights[:heavy]):
                score[holders[a:b]] += weight * values[a:b]
                seen[holders[a:b]] += values[a:b].astype(float) ** 2
            most = (score + rest * np.sqrt(np.maximum(squares - seen, 0.0))) * (1 + 1e-9)
            possible = most >= max(self.least[query], 1)
            if not possible.any():
                continue
            for a, b, weight in zip(first[heavy:], last[heavy:], weights[heavy:]):
                score[holders[a:b]] += weight * values[a:b]
            possible &= score >= max(self.least[query], 1)
            scores, found = np.append(self.best[query][0], score[possible]), np.append(self.best[query][1], ids[possible])
            top = np.lexsort((found, -scores))[:self.k]
            self.best[query] = scores[top], found[top]
            if len(top) == self.k:
                self.least[query] = scores[top[-1]]


def _best_of_task(items: list, queries: Queries, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("terms")
            bounds, held = listed.offsets.to_numpy(), listed.values.to_numpy()
            impacts, ids = batch.column("impacts").values.to_numpy(), batch.column("doc_id").to_numpy()
            for first in range(0, len(ids), BUCKET_ROWS):
                last = min(first + BUCKET_ROWS, len(ids))
                a, b = bounds[first], bounds[last]
                queries.search(ids[first:last], bounds[first:last + 1] - a, held[a:b], impacts[a:b])
        for item, (scores, ids) in zip(items, queries.best):
            yield pa.RecordBatch.from_pydict({"item_id": [item] * len(ids), "doc_id": ids, "score": scores}, schema)

    return run


def _search_block(docs: DataFrame, items: list, id_type: str, k: int) -> DataFrame:
    """The best documents of every task for ``items``, rows of ``item_id``, ``terms`` and ``times``."""
    numbers = np.repeat(np.arange(len(items)), [len(i["terms"]) for i in items])
    hashes = np.array([t for i in items for t in i["terms"]], np.int64).view(np.uint64)
    known, terms = np.unique(hashes, return_inverse=True)
    counted = reliable(docs.mapInArrow(_count_terms("doc_id", known), "doc_id long, n long, terms array<long>, times array<long>"))
    documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(known), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    times = np.array([t for i in items for t in i["times"]], np.int64)
    queries = Queries(numbers, terms, times * weights[terms], len(items), k)

    norm = f"(25 + (75 * n * {documents}L) div {max(total, 1)}L)"
    vectors = counted.where("size(terms) > 0 and doc_id is not null").select(
        "doc_id", "terms", F.expr(f"transform(times, t -> (1000000000 * t) div (1000 * t + 8 * {norm}))").alias("impacts"))
    longest_first = vectors.sortWithinPartitions(F.expr("aggregate(impacts, 0D, (sum, i) -> sum + double(i) * i)").desc())
    columns = f"item_id {id_type}, doc_id long, score long"
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return longest_first.mapInArrow(_best_of_task([i["item_id"] for i in items], queries, schema), columns)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Terms are runs of digits, letters A-Z and all characters beyond ASCII; only A-Z is
    lower-cased. A term that ``df`` of N documents hold weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``.
    With ``tf`` occurrences in a document of n terms it adds that weight times
    ``10^9 tf div (1000 tf + 8m)``, where ``m = 25 + 75nN div L`` and L counts all terms. Repeated
    terms of an item count repeatedly. Equal scores are ranked by ascending ``doc_id``, and only
    scores above 0 are listed.

    Null texts have no terms. Documents without an id count in N, L and df, but are not listed;
    documents that repeat an id are ranked each. Repeated items count once, and different texts
    under one ``item_id`` form one query. Empty tables give an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    texts = items.select("item_id", F.col("text").cast("string").alias("text")).distinct().groupBy("item_id").agg(
        F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    wanted = reliable(texts.mapInArrow(_count_terms("item_id", None), f"item_id {id_type}, n long, terms array<long>, times array<long>"))
    blocks = wanted.agg(F.coalesce(F.ceil(F.sum(F.size("terms")) / BLOCK_TERMS), F.lit(1))).first()[0]
    found = [
        _search_block(docs, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect(), id_type, k)
        for block in range(max(blocks, 1))
    ]
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.union, found).select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
