"""Rule-based quality filter that also judges whole hosts.

Rules are counted on every document. The share of failing documents of a host is shrunk
towards the average of all hosts by a beta prior fitted to the hosts themselves, so a
host with three documents is not condemned for two bad ones. The host's verdict then
goes back to its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from suite_analytics.llm.arrays import IS_SPACE, segment_hashes, text_slices, word_runs, words
from suite_analytics.session import reliable

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals")
REPEAT_WORDS = 8
_SYMBOL, _LETTER, _CAPITAL = (np.isin(np.arange(256), list(s)) for s in (
    b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])


def _repeated(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: whether it has an equal one in its row, and whether an equal one comes before it."""
    keys = (rows.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12))
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1]]) if len(keys) else np.zeros(0, bool)
    later, any_equal = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = same
    any_equal[order] = same | np.concatenate([same[1:], [False]]) if len(keys) else same
    return any_equal, later


def _count(part) -> list[np.ndarray]:
    """``COUNTS`` of every text of a slice."""
    data, offsets = part.data, part.offsets
    found = words(part)
    inside = ~IS_SPACE[data]
    hashes = segment_hashes(data, found.starts, found.ends)

    runs, first = word_runs(hashes, found, REPEAT_WORDS)
    again = first[_repeated(found.rows[first], runs)[0]]
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + REPEAT_WORDS, -1)
    repeat_words = np.bincount(found.rows[np.cumsum(change[:-1]) > 0], minlength=len(found.counts))

    # Lines end at a newline or at the end of their text; only those with a word count.
    ends = np.union1d(np.flatnonzero(data == 10), offsets[1:])
    starts = np.concatenate([[0], ends[:-1] + (data[np.minimum(ends[:-1], len(data) - 1)] == 10)]) if len(data) else ends
    starts = np.where(np.isin(ends, offsets[1:]) & (starts > ends), ends, starts)
    filled = np.diff(np.searchsorted(found.starts, np.stack([starts, ends], 1)), axis=1)[:, 0] > 0
    starts, ends = starts[filled], ends[filled]
    rows = np.searchsorted(offsets, starts, "right") - 1
    dup = _repeated(rows, segment_hashes(data, starts, ends))[1]
    per_row = lambda which: np.bincount(which, minlength=len(found.counts))
    return [
        found.counts, _per_text(inside & ((data & 0xC0) != 0x80), offsets), _per_text(_SYMBOL[data], offsets),
        per_row(rows), per_row(rows[dup]), repeat_words, _per_text(_LETTER[data], offsets), _per_text(_CAPITAL[data], offsets),
    ]


def count_rules(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with one column for each of ``COUNTS``; null texts count as empty."""
    docs = docs.drop(*COUNTS)
    at = docs.columns.index("text")
    others = [i for i in range(len(docs.columns)) if i != at]
    schema = StructType([docs.schema.fields[i] for i in others])
    for name in COUNTS:
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(at)):
                rest = [batch.column(i).slice(part.first, part.last - part.first) for i in others]
                yield pa.RecordBatch.from_arrays([*rest, *(pa.array(c.astype(np.int64)) for c in _count(part))], names=schema.names)

    return docs.mapInArrow(run, schema)


def base_failed() -> Column:
    """Too short, or too much of it repeats."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rule_failed() -> Column:
    """The base rules, or a tenth symbols, a third repeated lines, or mostly capitals."""
    return (
        base_failed() | (10 * F.col("n_symbols") > F.col("word_chars")) | (3 * F.col("n_dup_lines") > F.col("n_lines"))
        | (2 * F.col("n_capitals") > F.col("n_letters")))


def host_verdicts(counted: DataFrame, host: str, max_rate: float) -> DataFrame:
    """Per host: documents, failures, the shrunk failure rate and whether the host is trusted.

    The prior is the beta distribution with the mean and variance of the hosts' own rates.
    """
    hosts = counted.groupBy(host).agg(F.count("*").alias("n_docs"), F.count_if(rule_failed()).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"))
    room = F.col("mean") * (1 - F.col("mean"))
    strength = F.when(F.col("spread") * 1e6 > room, F.greatest(room / F.col("spread") - 1, F.lit(0.0))).otherwise(1e6)
    shrunk = (F.col("n_failed") + F.col("mean") * strength) / (F.col("n_docs") + strength)
    # The prior is one row.
    return hosts.crossJoin(F.broadcast(prior)).select(host, "n_docs", "n_failed", shrunk.alias("host_rate"), (shrunk <= max_rate).alias("trusted"))


def judge_documents(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """``docs`` without ``text``, with ``COUNTS``, ``base_failed``, ``host_rate`` and ``kept``.

    A document is kept when it fails no rule and its host's shrunk failure rate is at most
    ``max_rate``. Rows without a host form one host. Repeated rows each count, an empty or
    null text fails as too short, and an empty table gives an empty result.
    """
    docs = docs.drop("base_failed", "host_rate", "kept")
    counted = reliable(count_rules(docs))
    verdicts = host_verdicts(counted, host, max_rate).select(F.col(host).alias("judged"), "host_rate", "trusted")
    return (
        counted.join(verdicts, F.col(host).eqNullSafe(F.col("judged")))
        .withColumn("base_failed", base_failed()).withColumn("kept", ~rule_failed() & F.col("trusted")).drop("judged", "trusted"))
