"""Remove byte strings that already occur in an earlier document.

A suffix array finds repeats by sorting all suffixes. To find those of at least 50 bytes, suffixes only
have to be ordered through their first 50 bytes, and a radix sort from the most
significant digit can drop every group that holds one document only. Three passes do:

1. Suffixes are dealt by the 20-byte string with the smallest hash within their first 50 bytes.
   Neighbouring suffixes nearly always share it, so one record stands for a run of them.
2. Runs with the same such string are ordered by all bytes they span. Equal runs repeat as a whole.
3. Only runs that agree with a different run on one side of that string, mostly those at the edges
   of a repeated passage, are ordered suffix by suffix through all 50 bytes.

After the last pass, equal groups are exactly the repeated 50-byte strings.

A passage that very many documents share makes a few first digits very frequent. These are counted
beforehand, and their runs are compared by grouping and joining instead of in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from suite_analytics.llm.arrays import segment_hashes, text_slices, window_hashes
from suite_analytics.session import reliable, reliable_without_shuffles

FIRST_DIGIT = 20
#: Text bytes whose runs are sorted together in one task.
BUCKET_BYTES = 8 << 20
#: First digits with more runs than this are frequent. In over 800 GB of text, it is one run in 2 MB instead,
#: so there are never more than two million frequent digits.
FREQUENT_RUNS = 400_000
#: A digit is not counted where it has at most this many runs in ``BUCKET_BYTES`` of text.
RARE_RUNS = 4
#: Ids of affected documents up to this number are sent to every task; more are joined by a shuffle.
MAX_BROADCAST_IDS = 1_000_000
SLICE_BYTES = 1 << 19
#: A run as it is shuffled. The lowest byte of ``span`` is left out, as runs are told apart by their digit too.
_RUN = np.dtype([("span", "u8"), ("digit", "u2"), ("left", "u2"), ("right", "u2"), ("doc", "i8"), ("first", "i4"), ("size", "i4")])
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``width`` values from every position on, by doubling."""
    reach, out = 1, values
    while 2 * reach <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    return np.minimum(out[:len(values) - width + 1], out[width - reach:]) if reach < width else out


def _places(part, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes with the same first digit: digit, its position, row, first and one past the last suffix."""
    valid = np.zeros(len(part.data) + 1, np.int32)
    long_enough = np.diff(part.offsets) >= length
    np.add.at(valid, part.offsets[:-1][long_enough], 1)
    np.add.at(valid, part.offsets[1:][long_enough] - length + 1, -1)
    valid = np.cumsum(valid)[:max(len(part.data) - length + 1, 0)] > 0
    if not valid.any():
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4
    # The position in the low half makes the leftmost of equal strings the smallest.
    digits = window_hashes(part.data, FIRST_DIGIT)
    at = (digits & _HIGH) | np.arange(len(digits), dtype=np.uint64)
    at = (_sliding_minimum(at, length - FIRST_DIGIT + 1) & ~_HIGH).astype(np.int64)
    new = valid.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~valid[:-1]
    new[part.offsets[:-1][long_enough]] = True
    first = np.flatnonzero(new)
    # A run ends where the next begins or where its text has no more suffix of this length.
    rows = np.searchsorted(part.offsets, first, "right") - 1
    end = np.minimum(np.append(first[1:], len(valid)), part.offsets[rows + 1] - length + 1)
    return digits[at[first]], at[first], rows, first, end


def _runs(part, length: int, frequent: np.ndarray, wanted: bool) -> list[np.ndarray]:
    """Runs whose first digit is (``wanted``) or is not among the ``frequent`` ones: digit, hash of all bytes,
    hashes of the digit with what is left and right of it, row, first position, and in one integer the
    number of suffixes and, from bit 16 on, where the digit lies."""
    places = _places(part, length)
    if len(frequent) or wanted:
        chosen = np.isin(places[0], frequent) == wanted
        places = tuple(p[chosen] for p in places)
    digit, at, rows, first, end = places
    side = -(-(length - FIRST_DIGIT) // 2)
    return [
        digit, segment_hashes(part.data, first, end + length - 1),
        segment_hashes(part.data, np.maximum(at - side, part.offsets[rows]), at + FIRST_DIGIT),
        segment_hashes(part.data, at, np.minimum(at + FIRST_DIGIT + side, part.offsets[rows + 1])),
        rows, first - part.offsets[rows], (end - first) | (at - first) << 16]


def _count_digits(length: int):
    def counted(parts: list) -> pa.RecordBatch:
        digits, counts = np.unique(np.concatenate(parts), return_counts=True)
        often = counts > RARE_RUNS
        return pa.RecordBatch.from_arrays([pa.array(digits[often].view(np.int64)), pa.array(counts[often])], names=["digit", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for part in text_slices(batch.column("text"), SLICE_BYTES):
                parts.append(_places(part, length)[0])
                held += len(part.data)
                if held >= BUCKET_BYTES:
                    yield counted(parts)
                    parts, held = [], 0
        if parts:
            yield counted(parts)

    return run


def _frequent_runs(length: int, frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), SLICE_BYTES):
                _, span, left, right, row, first, size = _runs(part, length, frequent, True)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(h.view(np.int64)) for h in (span, left, right)), batch.column("doc_id").take(pa.array(row + part.first)),
                     pa.array(first.astype(np.int32)), pa.array((size >> 16).astype(np.int32)), pa.array((size & 0xFFFF).astype(np.int32))],
                    names=["span", "left", "right", "doc_id", "first", "at", "size"])

    return run


def _compare_frequent(runs: DataFrame, length: int) -> DataFrame:
    """Second pass over runs with frequent first digits; decides as ``_sort_bucket`` does.

    Groups are summed up before they are shuffled, and a group joins its runs as one row, so
    Spark can split the runs of a large group over many tasks.
    """
    several = F.min("doc_id") < F.max("doc_id")
    origins = runs.groupBy("span").agg(F.min("doc_id").alias("origin"), several.alias("several")).where("several").drop("several")
    runs = runs.join(origins, "span", "left").withColumn("repeats", F.coalesce(F.col("doc_id") > F.col("origin"), F.lit(False)))
    for side in ("left", "right"):
        mixed = runs.groupBy(side).agg((several & (F.min("span") < F.max("span"))).alias("mixed")).where("mixed")
        runs = runs.join(mixed, side, "left").withColumn(f"on_{side}", F.col("mixed").isNotNull() & ~F.col("repeats")).drop("mixed")
    reach = length - FIRST_DIGIT
    begin = F.when(F.expr("on_right and not on_left"), F.greatest(F.col("at") - reach // 2, F.lit(0))).otherwise(0)
    end = F.when(F.expr("on_left and not on_right"), F.least("size", F.col("at") - -(-reach // 2) + 1)).otherwise(F.col("size"))
    return runs.where("repeats or on_left or on_right").select(
        "doc_id", (F.col("first") + begin).alias("first"), (end - begin).alias("size"), (~F.col("repeats")).alias("open")).where("size > 0")


def _deal_runs(length: int, buckets: int, frequent: np.ndarray):
    def pack(ids: np.ndarray, parts: list) -> pa.RecordBatch:
        digit, span, left, right, row, first, size = (np.concatenate(c) for c in zip(*parts))
        bucket = (digit % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        bounds = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else np.zeros(1, np.int64)
        runs = np.zeros(len(bucket), _RUN)
        runs["span"] = span & ~np.uint64(0xFF)
        for name, values in (("digit", digit), ("left", left), ("right", right)):
            runs[name] = values >> np.uint64(48)
        runs["doc"], runs["first"], runs["size"] = ids[row], first, size
        # All first bytes, then all second bytes and so on: those that hardly vary take no room once compressed.
        octets = runs[order].view(np.uint8).reshape(-1, _RUN.itemsize)
        packed = [octets[i:j].T.tobytes() for i, j in zip(bounds, bounds[1:])]
        return pa.RecordBatch.from_arrays([pa.array(bucket[bounds[:-1]]), pa.array(packed, pa.binary())], names=["bucket", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            parts, held = [], 0
            for part in text_slices(batch.column("text"), SLICE_BYTES):
                found = _runs(part, length, frequent, False)
                found[4] = found[4] + part.first
                parts.append(found)
                held += len(part.data)
                if held >= BUCKET_BYTES:
                    yield pack(ids, parts)
                    parts, held = [], 0
            if parts:
                yield pack(ids, parts)

    return run


def _mixed_groups(key: np.ndarray, span: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a row's key occurs in several documents and in runs that differ."""
    order = np.lexsort((span, key))
    key, span, doc = key[order], span[order], doc[order]
    new_key = np.concatenate([[True], key[1:] != key[:-1]])
    new_span = new_key | np.concatenate([[True], span[1:] != span[:-1]])
    groups = np.flatnonzero(new_key)
    mixed = (np.minimum.reduceat(doc, groups) < np.maximum.reduceat(doc, groups)) & (np.add.reduceat(new_span.astype(np.int64), groups) > 1)
    out = np.zeros(len(key), bool)
    out[order] = mixed[np.cumsum(new_key) - 1]
    return out


def _sort_bucket(table: pa.Table, length: int) -> pa.Table:
    """Second pass over one bucket: runs that repeat as a whole, and runs to be sorted further (``open``).

    A string of full length reaches far to the left or to the right of its first digit. So two runs
    can only share one if they agree on one of these sides, and only strings that reach far to
    this side are sorted further.
    """
    octets = np.concatenate([np.frombuffer(b, np.uint8).reshape(_RUN.itemsize, -1) for b in table.column("runs").to_pylist()], axis=1)
    runs = np.ascontiguousarray(octets.T).view(_RUN)[:, 0]
    digit, doc, first, size = (runs[name].astype(np.int64) for name in ("digit", "doc", "first", "size"))
    span = runs["span"] | (runs["digit"] & np.uint64(0xFF))
    order = np.lexsort((doc, span))
    new_span = np.concatenate([[True], span[order][1:] != span[order][:-1]])
    repeats = np.zeros(len(doc), bool)
    repeats[order] = doc[order] > doc[order][np.flatnonzero(new_span)][np.cumsum(new_span) - 1]
    on_left, on_right = (~repeats & _mixed_groups(digit << 16 | runs[side], span, doc) for side in ("left", "right"))
    reach = length - FIRST_DIGIT
    at, size = size >> 16, size & 0xFFFF
    begin = np.where(on_right & ~on_left, np.maximum(at - reach // 2, 0), 0)
    size = np.where(on_left & ~on_right, np.minimum(size, at - -(-reach // 2) + 1), size) - begin
    unsettled = (on_left | on_right) & (size > 0)
    chosen = repeats | unsettled
    return pa.table({
        "doc_id": doc[chosen], "first": (first + begin)[chosen].astype(np.int32), "size": size[chosen].astype(np.int32), "open": unsettled[chosen]})


def _single_suffixes(length: int):
    """Third pass: hash every suffix of the runs listed in ``runs`` through its whole length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            starts, items = runs.offsets.to_numpy(), runs.values
            first, size = (items.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for part in text_slices(batch.column("text")):
                lo, hi = starts[part.first], starts[part.last]
                rows = np.repeat(np.arange(part.last - part.first), np.diff(starts[part.first:part.last + 1]))
                n = size[lo:hi].astype(np.int64)
                within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                place = np.repeat(first[lo:hi], n) + within
                rows = np.repeat(rows, n)
                hashes = window_hashes(part.data, length)[part.offsets[rows] + place]
                ids = batch.column("doc_id").slice(part.first, part.last - part.first).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), ids, pa.array(place.astype(np.int32))], names=["suffix", "doc_id", "first"])

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeats = batch.column("runs")
            out: list[list] = [[], [], []]
            for i, text in enumerate(batch.column("text")):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                runs = repeats[i].values
                if runs is not None and len(runs):
                    first, size = (runs.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
                    np.add.at(change, first, 1)
                    np.add.at(change, first + size + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                out[0].append(data[~gone].tobytes())
                out[1].append(int(gone.sum()))
                out[2].append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out[0], pa.binary()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int64())],
                names=["doc_id", "kept", "n_removed", "n_spans"])

    return run


def remove_repeated_substrings(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row per document: ``doc_id``, the bytes ``kept``, ``n_removed`` and ``n_spans``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are UTF-8 bytes. A byte goes if
    it is covered by a string of ``length`` bytes that also starts in a document with a smaller id.
    ``n_spans`` counts the stretches removed. ``length`` must be over 20. Null texts are empty.
    Rows without an id keep everything, and rows with the same id remove nothing from each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    known = docs.where("doc_id is not null")
    counts = known.mapInArrow(_count_digits(length), "digit long, runs long").groupBy("digit").agg(F.sum("runs").alias("runs"))
    frequent = counts.where(F.col("runs") > max(FREQUENT_RUNS, total // 2_000_000)).toPandas()["digit"].to_numpy(np.int64).view(np.uint64)
    dealt = known.mapInArrow(_deal_runs(length, total // BUCKET_BYTES + 1, frequent), "bucket int, runs binary")
    runs = dealt.groupBy("bucket").applyInArrow(lambda t: _sort_bucket(t, length), "doc_id long, first int, size int, open boolean")
    if len(frequent):
        shared = reliable(known.mapInArrow(
            _frequent_runs(length, frequent), "span long, left long, right long, doc_id long, first int, at int, size int"))
        runs = runs.union(_compare_frequent(shared, length))
    runs = reliable_without_shuffles(runs)

    listed = lambda rows: rows.groupBy("doc_id").agg(F.collect_list(F.struct("first", "size")).alias("runs"))
    unsettled = reliable_without_shuffles(listed(runs.where("open")))
    suffixes = reliable_without_shuffles(_with_runs(docs, unsettled).mapInArrow(_single_suffixes(length), "suffix long, doc_id long, first int"))
    origins = reliable_without_shuffles(
        suffixes.groupBy("suffix").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("latest")).where("origin < latest"))
    single = reliable_without_shuffles(
        suffixes.join(origins, "suffix").where("doc_id > origin").select("doc_id", "first", F.lit(1).alias("size")))

    repeats = reliable_without_shuffles(listed(runs.where("not open").select("doc_id", "first", "size").union(single)))
    schema = "doc_id long, kept binary, n_removed long, n_spans long"
    untouched = docs.join(_sent(repeats), "doc_id", "left_anti").withColumn("runs", F.lit(None).cast(repeats.schema["runs"].dataType))
    return untouched.mapInArrow(_cut(length), schema).union(_with_runs(docs, repeats).mapInArrow(_cut(length), schema))


def _sent(listed: DataFrame) -> DataFrame:
    """The ids of a table of runs, sent to every task while there are few enough."""
    ids = listed.select("doc_id")
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _with_runs(docs: DataFrame, listed: DataFrame) -> DataFrame:
    return docs.join(_sent(listed), "doc_id", "left_semi").join(listed, "doc_id").select("doc_id", "text", "runs")
