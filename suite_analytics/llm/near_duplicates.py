"""Near-duplicate documents by b-bit MinHash with exact confirmation.

Every document is the set of its distinct word shingles. A MinHash signature of
128 minima is cut into 32 bands of 4; documents that agree on a whole band are
candidates. Of each minimum only the two lowest bits are kept, packed into two
bit planes, and the similarity of a candidate pair is estimated from the bits
that agree, corrected for those that agree by chance. Only pairs that pass this
estimate are compared on their full sets, so every reported link is exact. Two
documents at the threshold of 0.8 share no band with probability 5e-8.

Large groups of copies never become all pairs. Documents with equal sets are one
class, of which only the first takes part. In a band with many classes, signatures are
compared with the most central one. Those close to it are settled: whatever they link to
lies near that centre too. The others get a new centre, until none is left, so that no
pair that shares a band is passed over. Where many are close to one centre, each is
confirmed against it, and those it does not link to are compared with the rest by what
sets them apart from the centre, in blocks of bounded size; only as many links leave a
block as are needed to connect it. This includes documents that are not settled but may
link to a settled one: they never meet it again under a later centre.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from suite_analytics.llm.arrays import LOWER, mix, segment_hashes, text_slices, word_shingles, words
from suite_analytics.llm.components import connected_components
from suite_analytics.session import reliable

PERMUTATIONS, BANDS = 128, 32
#: Band groups up to this size are compared pair by pair.
SMALL_GROUP = 12
#: Signatures of a band that are compared in memory, per side; larger bands are first reduced by common centres.
BAND_ROWS = 5_000
#: A document this similar to a centre has all that it links to among those that are NEAR the centre.
SETTLED, NEAR = 0.7, 0.3
#: Estimates of linked documents lie at most this far below the threshold (over 4 standard deviations).
MARGIN = 0.2
#: Documents around a centre, and shingles that set them apart from it, that meet in one task, per side.
BLOCK_ROWS, BLOCK_SHINGLES = 5_000, 2_000_000
#: Ids of candidates up to this number are sent to every task, so that no text is shuffled; more are joined by a shuffle.
MAX_BROADCAST_IDS = 1_000_000
_SHINGLE_BITS = np.uint64(12)


def _distinct_shingles(part, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 52-bit shingle hashes of every row of a slice, in row order, and where each row's set begins."""
    lowered = LOWER[part.data]
    found = words(part)
    shingles, rows = word_shingles(segment_hashes(lowered, found.starts, found.ends), found, size)
    keys = np.sort((rows.astype(np.uint64) << np.uint64(52)) | (shingles >> _SHINGLE_BITS))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    bounds = np.searchsorted(keys >> np.uint64(52), np.arange(part.last - part.first + 1, dtype=np.uint64))
    return keys & np.uint64((1 << 52) - 1), bounds


def _sketch(size: int):
    factors = np.random.default_rng(7).integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    weights = np.uint64(1) << np.arange(64, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                values, bounds = _distinct_shingles(part, size)
                full = np.flatnonzero(np.diff(bounds))
                ids = batch.column("doc_id").slice(part.first, part.last - part.first)
                counts = np.diff(bounds)
                digests = np.zeros((2, len(counts)), np.uint64)
                minima = np.zeros((PERMUTATIONS, len(full)), np.uint64)
                if len(full):
                    at = bounds[full]
                    mixed = mix(values + np.uint64(1))
                    digests[0, full] = np.add.reduceat(mixed, at)
                    digests[1, full] = np.add.reduceat(mix(mixed + np.uint64(0x1234567)), at)
                    for k, factor in enumerate(factors):
                        minima[k] = np.minimum.reduceat(mixed * factor, at)
                minima = mix(minima)
                bands = np.zeros((BANDS, len(full)), np.uint64)
                for row in minima.reshape(BANDS, -1, len(full)).transpose(1, 0, 2):
                    bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + row)
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64)[:, None])
                planes = [
                    ((half >> np.uint64(bit) & np.uint64(1)) * weights[:, None]).sum(0, dtype=np.uint64)
                    for bit in (0, 1) for half in (minima[:64], minima[64:])
                ]
                signature = np.zeros((len(counts), 4), np.uint64)
                signature[full] = np.stack(planes, 1)
                lengths = np.zeros(len(counts) + 1, np.int32)
                lengths[full + 1] = BANDS
                yield pa.RecordBatch.from_arrays(
                    [ids.cast(pa.int64()), pa.array(counts.astype(np.int64)), *(pa.array(d.view(np.int64)) for d in digests),
                     pa.ListArray.from_arrays(pa.array(np.cumsum(lengths, dtype=np.int32)), pa.array(bands.T.reshape(-1).view(np.int64))),
                     *(pa.array(np.ascontiguousarray(signature[:, j]).view(np.int64)) for j in range(4))],
                    names=["doc_id", "n_shingles", "d0", "d1", "bands", "s0", "s1", "s2", "s3"],
                )

    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                values, bounds = _distinct_shingles(part, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, part.last - part.first).cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))],
                    names=["id", "shingles"],
                )

    return run


def _estimate(a: str, b: str):
    """Similarity of two signatures: the share of equal 2-bit minima without the quarter that agrees by chance."""
    differ = F.expr(f"bit_count(({a}.s0 ^ {b}.s0) | ({a}.s2 ^ {b}.s2)) + bit_count(({a}.s1 ^ {b}.s1) | ({a}.s3 ^ {b}.s3))")
    return (F.lit(1.0) - differ / PERMUTATIONS - 0.25) / 0.75


def _pairs_in_bands(threshold: float):
    """Pairs to confirm, within every band of a group: a few per document, or all around a centre (``crowd``)."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["band", "i", "j", "central", "id"], ascending=[True, True, True, False, True])
        ids, sizes = group["id"].to_numpy(), group["n"].to_numpy()
        signatures = group[["s0", "s1", "s2", "s3"]].to_numpy().view(np.uint64)

        def similar(one: int, others: np.ndarray) -> np.ndarray:
            differ = signatures[one] ^ signatures[others]
            return (0.75 - np.bitwise_count(differ[:, :2] | differ[:, 2:]).sum(1) / PERMUTATIONS) / 0.75

        found = [np.zeros((4, 0), np.int64)]
        for rows in group.groupby(["band", "i", "j"], sort=False).indices.values():
            while len(rows) > 1:
                estimate = similar(rows[0], rows)
                close, near = rows[estimate >= SETTLED], rows[estimate >= NEAR]
                if len(close) > SMALL_GROUP:
                    found.append(np.stack([near[1:], np.full(len(near) - 1, rows[0]), np.ones(len(near) - 1, int), estimate[estimate >= NEAR][1:] >= SETTLED]))
                else:
                    for row in close:
                        linked = near[similar(row, near) >= threshold]
                        linked = linked[linked != row]
                        found.append(np.stack([linked, np.full(len(linked), row), np.zeros(len(linked), int), np.zeros(len(linked), int)]))
                rows = rows[estimate < SETTLED]
        x, y, crowd, settled = np.concatenate(found, axis=1)
        swap = (crowd == 0) & (ids[x] < ids[y])
        x, y = np.where(swap, y, x), np.where(swap, x, y)
        return pd.DataFrame({"x": ids[x], "y": ids[y], "nx": sizes[x], "ny": sizes[y], "crowd": crowd > 0, "settled": settled > 0}).drop_duplicates()

    return run


def _pairs_in_large_bands(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs to confirm within bands of any size; see ``_pairs_in_bands``.

    While a band is too large for memory and a tenth of it is close to the most central
    document, these are settled by a join. What is left is dealt in parts, and every two
    parts meet in a task.
    """
    found, left = [], []
    waiting = members
    while not (huge := waiting.where(F.col("size") > BAND_ROWS)).isEmpty():
        left.append(waiting.where(F.col("size") <= BAND_ROWS))
        centres = huge.groupBy("band").agg(F.max_by("doc", F.struct("central", F.col("doc.id"))).alias("y"))
        compared = reliable(huge.join(centres, "band").withColumn("estimate", _estimate("doc", "y")))
        found.append(compared.where((F.col("estimate") >= NEAR) & (F.col("doc.id") != F.col("y.id"))).select(
            F.col("doc.id").alias("x"), F.col("y.id").alias("y"), F.col("doc.n").alias("nx"), F.col("y.n").alias("ny"),
            F.lit(True).alias("crowd"), (F.col("estimate") >= SETTLED).alias("settled")))
        others = compared.where(F.col("estimate") < SETTLED)
        others = others.select("band", "central", "doc", F.col("size").alias("before")).join(
            others.groupBy("band").agg(F.count("*").alias("size")), "band")
        left.append(others.where("size > 0.9 * before").drop("before"))
        waiting = reliable(others.where("size <= 0.9 * before").drop("before"))
    rest = reduce(DataFrame.unionByName, [*left, waiting])
    rest = rest.withColumn("parts", F.ceil(F.col("size") / BAND_ROWS).cast("int")).withColumn(
        "own", F.pmod(F.xxhash64("doc.id"), F.col("parts")).cast("int"))
    dealt = rest.select("band", "central", "doc.*", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        "band", "central", "id", "n", "s0", "s1", "s2", "s3", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    groups = members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    pairs = dealt.groupBy(F.pmod(F.xxhash64("band", "i", "j"), F.lit(8 * int(groups)))).applyInPandas(
        _pairs_in_bands(threshold), "x long, y long, nx long, ny long, crowd boolean, settled boolean")
    return reduce(DataFrame.union, [pairs, *found])


def _link_block(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links of a block's strays, as few as connect what belongs together.

    Rows hold what sets a document apart from the group's centre (``apart``). For
    two documents the symmetric difference follows from these alone.
    """
    group = group.drop_duplicates("x").reset_index(drop=True)
    sizes, lengths = group["n"].to_numpy(), group["apart"].map(len).to_numpy()
    keys = np.concatenate(group["apart"].to_list()) if len(group) else np.zeros(0, np.int64)
    owners = np.repeat(np.arange(len(group)), lengths)
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    root = np.arange(len(group))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    linked = np.flatnonzero(group["linked"].to_numpy())
    if len(linked):
        root[linked] = linked[0]
    out = []
    ids = group["x"].to_numpy()
    for i in np.flatnonzero(group["source"].to_numpy() & ~group["linked"].to_numpy()):
        own = np.asarray(group["apart"].iat[i])
        lo, hi = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
        shared = np.bincount(np.concatenate([owners[a:b] for a, b in zip(lo, hi)]), minlength=len(group))
        differ = lengths[i] + lengths - 2 * shared
        union = (sizes[i] + sizes + differ) // 2
        for j in np.flatnonzero(100 * (union - differ) >= percent * union):
            a, b = find(i), find(j)
            if a != b:
                root[a] = b
                out.append((ids[i], ids[j]))
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Upper-case A-Z
    counts as lower case, words are runs of characters other than white space, and
    a text shorter than a shingle is one shingle. Two documents are linked when
    their sets share at least ``percent`` of their union. ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the document that has it.

    A null or empty text links with nothing and is kept. Rows with the same id
    count as one document; a row without an id is kept and has no component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = reliable(docs.mapInArrow(
        _sketch(shingle_words),
        "doc_id long, n_shingles long, d0 long, d1 long, bands array<long>, s0 long, s1 long, s2 long, s3 long",
    ))
    same = ["n_shingles", "d0", "d1"]
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.min_by(F.struct("bands", "s0", "s1", "s2", "s3"), "doc_id").alias("sig"))
    classes = reliable(classes)

    in_bands = classes.select(F.explode("sig.bands").alias("band"), "id")
    crowded = in_bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = in_bands.join(crowded, "band")
    central = members.groupBy("id").agg(F.sum("size").alias("central"))
    signatures = classes.select("id", F.col("n_shingles").alias("n"), *(F.col(f"sig.s{i}").alias(f"s{i}") for i in range(4)))
    members = reliable(members.join(central.join(signatures, "id"), "id").select(
        "band", "size", "central", F.struct("id", "n", "s0", "s1", "s2", "s3").alias("doc")))

    small = members.where(F.col("size") <= SMALL_GROUP).select("band", "doc")
    pairs = small.select("band", F.col("doc").alias("x")).join(small.select("band", F.col("doc").alias("y")), "band") \
        .where("x.id > y.id")
    threshold = percent / 100 - MARGIN
    pairs = pairs.where(_estimate("x", "y") >= threshold).select(
        F.col("x.id").alias("x"), F.col("y.id").alias("y"), F.col("x.n").alias("nx"), F.col("y.n").alias("ny"),
        F.lit(False).alias("crowd"), F.lit(False).alias("settled"))
    pairs = reliable(
        pairs.union(_pairs_in_large_bands(members.where(F.col("size") > SMALL_GROUP), threshold))
        .groupBy("x", "y", "nx", "ny").agg(F.max("crowd").alias("crowd"), F.max("settled").alias("settled")))

    wanted = pairs.select(F.col("x").alias("doc_id")).union(pairs.select("y")).distinct()
    if wanted.count() <= MAX_BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    sets = reliable(docs.join(wanted, "doc_id").mapInArrow(_shingle_sets(shingle_words), "id long, shingles array<long>"))
    common = F.size(F.array_intersect("sx", "sy"))
    union = F.col("nx") + F.col("ny") - common
    checked = reliable(
        pairs.join(sets.select(F.col("id").alias("x"), F.col("shingles").alias("sx")), "x")
        .join(sets.select(F.col("id").alias("y"), F.col("shingles").alias("sy")), "y")
        .select("x", "y", "nx", "crowd", "settled", (100 * common >= percent * union).alias("linked"),
                (100 * common >= (2 * percent - 100) * union).alias("reachable"),
                F.when(F.col("crowd"), F.concat(F.array_except("sx", "sy"), F.array_except("sy", "sx"))).alias("apart")))
    links = checked.where("linked").select(F.col("x").alias("a"), F.col("y").alias("b"))
    links = links.union(_links_around_centres(checked.where("crowd"), percent))

    groups = connected_components(links)
    found = classes.join(groups, classes["id"] == groups["node"], "left").select(
        *same, F.coalesce("component", "id").alias("component_id"))
    return (
        sketches.select("doc_id", *same).join(found, same, "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _links_around_centres(crowd: DataFrame, percent: int) -> DataFrame:
    """Links between documents around a centre of which at least one is settled and at least one not linked to the centre.

    Jaccard distances obey the triangle inequality. So a document that links to one that the
    centre links to is at most two links' distance from the centre (``reachable``).
    """
    stray = ~F.col("linked") & (F.col("settled") | F.col("reachable"))
    groups = crowd.groupBy("y").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum(F.size("apart")) / BLOCK_SHINGLES, F.lit(1.0))).cast("int").alias("blocks"),
        F.count_if(stray).alias("strays")
    ).where("strays > 0")
    rows = crowd.join(groups, "y").withColumn("own", F.pmod(F.xxhash64("x"), F.col("blocks")).cast("int"))
    columns = ["y", "x", F.col("nx").alias("n"), "linked", "apart"]
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # Block (i, j) compares the strays of part i with all rows of part j.
    sources = rows.where(stray).select(*columns, F.col("own").alias("i"), every.alias("j"), F.lit(True).alias("source"))
    targets = rows.select(*columns, F.col("own").alias("j"), every.alias("i"), F.lit(False).alias("source"))
    blocks = sources.unionByName(targets).groupBy("y", "i", "j", "x", "n", "linked").agg(
        F.max("source").alias("source"), F.any_value("apart").alias("apart"))
    return blocks.groupBy("y", "i", "j").applyInPandas(lambda g: _link_block(g, percent), "a long, b long")
