"""Remove passages that repeat across documents, sentence by sentence.

Sentences are cut into pieces of a few words at places that only the words around them
decide, so a passage that starts or ends within a sentence is found as well. Spans
slide over each text: from every piece on, and back from every end of a sentence, the
shortest run of consecutive pieces that holds enough words to be no coincidence.
Spans are hashed and joined over the whole corpus. All but the first of equal spans,
by document id and position, are repeats, and every piece that one covers goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from suite_analytics.llm.arrays import LOWER, mix, segment_hashes, text_slices, words
from suite_analytics.session import reliable

#: Ids of documents with repeats up to this number are sent to every task; more are joined by a shuffle.
MAX_BROADCAST_IDS = 1_000_000
#: A piece has at most this number of words. Any 3 * WINDOW + 22 words that two texts share then hold a whole span of 24.
WINDOW = 9
_STOP, _PAUSE = np.isin(np.arange(256), list(b".!?")), np.isin(np.arange(256), list(b",;:"))


def _slide(values: np.ndarray, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``WINDOW`` consecutive values."""
    n = len(values) - WINDOW + 1
    out = values[:n].copy()
    for j in range(1, WINDOW):
        choose(out, values[j:n + j], out=out)
    return out


def _pieces(part) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a slice, the first word of every piece (and the end), every piece's row, and whether it ends a sentence.

    A sentence ends with a word that ends in a full stop, exclamation or question mark,
    with a line, or with its text. Of any ``WINDOW`` words in a row without such an end, the one
    with the lowest hash ends a piece, words with a comma or colon before others. So
    the same words are cut in the same places wherever they stand.
    """
    data = LOWER[part.data]
    found = words(part)
    n = len(found.starts)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    last = _STOP[data[found.ends - 1]]
    last[:-1] |= (lines[found.starts[1:]] != lines[found.ends[:-1]]) | (found.rows[1:] != found.rows[:-1])
    last[-1] = True
    hashes = segment_hashes(data, found.starts, found.ends)
    ranks = (hashes >> np.uint64(2)) + np.uint64(1) + (~_PAUSE[data[found.ends - 1]]).astype(np.uint64) * np.uint64(1 << 62)
    ranks[last] = 0
    # A word is the lowest of a window exactly if the greatest of its windows' minima is its own rank.
    edge = np.zeros(WINDOW - 1, np.uint64)
    cuts = _slide(np.concatenate([edge, _slide(np.concatenate([ranks, edge]), np.minimum)]), np.maximum) == ranks
    ends = np.flatnonzero(cuts)
    bounds = np.concatenate([[0], ends + 1])
    return hashes, bounds, found.rows[bounds[:-1]], last[ends]


def _spans(bounds: np.ndarray, rows: np.ndarray, closes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last piece of every span of at least ``least`` words within a text."""
    n = len(rows)
    here = np.arange(n)
    row_end, row_start = np.searchsorted(rows, rows, "right"), np.searchsorted(rows, rows, "left")
    ahead = np.searchsorted(bounds, bounds[:-1] + least, "left")
    back = np.searchsorted(bounds, bounds[1:] - least, "right") - 1
    forward, backward = ahead <= row_end, closes & (back >= row_start) & (bounds[1:] >= least)
    spans = np.concatenate([np.stack([here, ahead], 1)[forward], np.stack([back, here + 1], 1)[backward]])
    spans = np.unique(spans[:, 0] * (n + 1) + spans[:, 1])
    return spans // (n + 1), spans % (n + 1)


def _hash_spans(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                hashes, bounds, rows, closes = _pieces(part)
                first, end = _spans(bounds, rows, closes, least)
                if not len(first):
                    continue
                # Word hashes are segments of 8 bytes, so a span is a segment of them.
                spans = segment_hashes(hashes.view(np.uint8), bounds[first] * 8, bounds[end] * 8)
                row = rows[first]
                base = np.searchsorted(rows, row, "left")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(spans).view(np.int64)), batch.column("doc_id").slice(part.first, part.last - part.first).take(pa.array(row)),
                     pa.array((first - base).astype(np.int32)), pa.array((end - base).astype(np.int32))], names=["span", "doc_id", "first", "end"])

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        repeats = batch.column("repeats").to_pylist()
        values = batch.column("text").to_pylist()
        for part in text_slices(batch.column("text")):
            found = words(part)
            _, bounds, rows, closes = _pieces(part)
            sentence = np.cumsum(closes) - closes
            per_row = np.searchsorted(rows, np.arange(part.last - part.first + 1))
            for i in range(part.last - part.first):
                lo, hi = per_row[i], per_row[i + 1]
                gone = np.zeros(hi - lo, bool)
                for span in repeats[part.first + i] or ():
                    gone[span["first"]:span["end"]] = True
                counts.append(int(closes[lo:hi].sum()))
                removed.append(len(np.unique(sentence[lo:hi][gone])))
                if not gone.any():
                    texts.append(values[part.first + i])
                    continue
                # A piece reaches to the start of the next one, with the white space between.
                starts = np.concatenate([found.starts[bounds[lo:hi]], [part.offsets[i + 1]]])
                starts[0] = part.offsets[i]
                raw = part.data.tobytes() if hi - lo == len(rows) else part.data[part.offsets[i]:part.offsets[i + 1]].tobytes()
                base = 0 if hi - lo == len(rows) else part.offsets[i]
                texts.append(b"".join(raw[a - base:b - base] for a, b, g in zip(starts, starts[1:], gone) if not g).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            names=["doc_id", "text", "n_sentences", "n_removed"])


def remove_repeated_sentences(docs: DataFrame, least_words: int = 24) -> DataFrame:
    """One row per document: ``doc_id``, the remaining ``text``, ``n_sentences`` and ``n_removed``, the sentences that lost words.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Case and the white space
    between words don't count. Where a repeated passage starts or ends within a sentence, a few of
    its words can stay at that end. Repeats within a document count as well. Null and empty
    texts stay as they are. Rows with the same id count as one document that is read
    once, so a repeated row is no repeat.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = docs.mapInArrow(_hash_spans(least_words), "span long, doc_id long, first int, end int")
    place = F.struct("doc_id", "first")
    origins = spans.groupBy("span").agg(F.min(place).alias("origin"), F.max(place).alias("latest")) \
        .where("origin <> latest").select("span", "origin")
    repeats = reliable(
        spans.join(origins, "span").where(F.col("origin") != place).groupBy("doc_id")
        .agg(F.collect_set(F.struct("first", "end")).alias("repeats")))
    ids = repeats.select("doc_id")
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    schema = "doc_id long, text string, n_sentences long, n_removed long"
    untouched = docs.join(ids, "doc_id", "left_anti").withColumn("repeats", F.lit(None).cast(repeats.schema["repeats"].dataType))
    touched = docs.join(ids, "doc_id", "left_semi").join(repeats, "doc_id")
    return untouched.mapInArrow(_remove, schema).union(touched.select("doc_id", "text", "repeats").mapInArrow(_remove, schema))
