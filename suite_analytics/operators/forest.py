"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

MLlib has no isolation forest, so it is built from three Spark steps:

1. **Sample.** Each tree needs ``psi = min(sample_size, n)`` rows drawn without
   replacement. A seeded 64-bit hash of ``execution_id`` orders the rows; a
   hash threshold (chosen from n) keeps about four times ``trees * psi`` rows
   and a distributed top-k takes the ``trees * psi`` smallest hashes as the
   pool, a uniform random subset of the scored rows. The pool depends only on
   the ids and the seed, so not on partitioning, and it is bounded whatever n.
2. **Grow.** The pool is broadcast and ``mapInPandas`` over the tree numbers
   grows the trees in parallel: each draws its ``psi`` pool rows with a
   generator seeded by (seed, tree), then splits on a random non-constant
   feature at a uniform point between its minimum and maximum, until the depth
   limit ``ceil(log2 psi)`` or a single row. The model has at most
   ``trees * (2 psi - 1)`` nodes whatever the table size.
3. **Score.** The node table is broadcast and a vectorised pandas UDF walks
   every tree for a whole Arrow batch at once. The path length is the leaf
   depth plus c(leaf size); the score is 2^(-mean path / c(psi)).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

EULER_GAMMA = 0.5772156649015329
# Trees draw their rows from a pool that is sent to every task. It holds trees x rows per tree,
# but no more than this many (32 MB) unless a single tree needs more.
MAX_POOL_ROWS = 1_000_000
# The table's size is estimated from the rows whose hashed id falls in this share of all hashes.
SLICE = 1 / 256
# Infinite measures count as this far out, so that a split can still be drawn before them.
FARTHEST = 1e300

NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left int, right int, leaf_value double, is_leaf boolean"
)


def average_path(m: float) -> float:
    """c(m): mean path length of an unsuccessful search in a binary search tree of m keys."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


def _grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes (node, feature, threshold, left, right, leaf_value, is_leaf) of one tree."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, 0)]
    nodes.append(None)
    while stack:
        idx, depth, node_id = stack.pop()
        part = x[idx]
        lo, hi = part.min(axis=0) if len(idx) else None, part.max(axis=0) if len(idx) else None
        splittable = [] if len(idx) <= 1 or depth >= max_depth else list(np.flatnonzero(hi > lo))
        if not splittable:
            nodes[node_id] = [node_id, -1, 0.0, -1, -1, depth + average_path(len(idx)), True]
            continue
        f = int(splittable[rng.integers(len(splittable))])
        threshold = float(rng.uniform(lo[f], hi[f]))
        goes_left = part[:, f] < threshold
        left_id, right_id = len(nodes), len(nodes) + 1
        nodes.extend([None, None])
        nodes[node_id] = [node_id, f, threshold, left_id, right_id, 0.0, False]
        stack.append((idx[~goes_left], depth + 1, right_id))
        stack.append((idx[goes_left], depth + 1, left_id))
    return [tuple(n) for n in nodes]


def draw_pool(points: DataFrame, pool_size: int, seed: int) -> DataFrame:
    """The ``pool_size`` rows of smallest seeded hash of ``execution_id`` (all rows if fewer).

    A hash limit chosen from the estimated number of rows keeps about four times the
    pool before the distributed top-k, so no task merges more than a few pool sizes of
    rows. The filter only reads the id, so Catalyst applies it before deduplication.
    """
    keyed = points.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col("execution_id")))
    # Hashes are uniform over the signed 64-bit range; keep the lowest share.
    lowest = lambda share: keyed.where(F.col("_h") < F.lit(int(share * 2**64) - 2**63))
    in_slice = lowest(SLICE).count()
    share = 4.0 * pool_size * SLICE / max(in_slice, 1)
    # A small slice says little about the number of rows; such a table is read whole.
    kept = lowest(share) if share < 1 and in_slice > 100 else keyed
    return kept.orderBy("_h", "execution_id").limit(pool_size).drop("_h")


def grow_forest(points: DataFrame, trees: int, sample_size: int, seed: int, columns: list[str]) -> tuple[dict, int]:
    """Sample and grow ``trees`` trees in parallel; returns the dense node arrays and the rows per tree.

    A tree gets ``sample_size`` rows, or all of a smaller table. The pool is broadcast; a
    ``mapInPandas`` over the tree numbers lets each task draw its trees' rows without
    replacement from a generator seeded by (seed, tree) and grow them, so trees spread
    over the cluster and no per-tree shuffle is needed. With fewer than two rows there
    is nothing to split and no forest.
    """
    spark = points.sparkSession
    pool_size = max(sample_size, min(trees * sample_size, MAX_POOL_ROWS))
    pool = draw_pool(points, pool_size, seed).toPandas().sort_values("execution_id", kind="stable")
    psi = min(sample_size, len(pool))
    if psi < 2:
        return {}, psi
    shared = spark.sparkContext.broadcast(finite(pool[columns].to_numpy(dtype=float)))
    max_depth = max(0, math.ceil(math.log2(psi)))
    fields = ["node", "feature", "threshold", "left", "right", "leaf_value", "is_leaf"]

    def grow(batches):
        x = shared.value
        for batch in batches:
            frames = []
            for tree in batch["id"].tolist():
                rng = np.random.default_rng([int(seed) & 0xFFFFFFFF, int(tree)])
                rows = rng.choice(len(x), size=psi, replace=False)
                out = pd.DataFrame(_grow_tree(x[rows], rng, max_depth), columns=fields)
                out.insert(0, "tree", int(tree))
                frames.append(out)
            if frames:
                yield pd.concat(frames, ignore_index=True)

    slots = max(1, min(trees, spark.sparkContext.defaultParallelism))
    model = spark.range(trees).repartition(slots).mapInPandas(grow, NODE_SCHEMA)
    return forest_arrays(model), psi


def forest_arrays(model: DataFrame) -> dict[str, np.ndarray]:
    """Dense per-tree node arrays of a fitted model (bounded: trees x (2 psi - 1) nodes)."""
    pdf = model.toPandas()
    trees = int(pdf["tree"].max()) + 1
    width = int(pdf["node"].max()) + 1
    arrays = {
        "feature": np.zeros((trees, width), dtype=np.int32),
        "threshold": np.zeros((trees, width)),
        "child": np.zeros((trees, width, 2), dtype=np.int32),
        "leaf_value": np.zeros((trees, width)),
    }
    t, n, leaf = pdf["tree"].to_numpy(), pdf["node"].to_numpy(), pdf["is_leaf"].to_numpy()
    arrays["feature"][t, n] = np.maximum(pdf["feature"], 0)
    arrays["threshold"][t, n] = pdf["threshold"]
    arrays["leaf_value"][t, n] = pdf["leaf_value"]
    # A leaf leads to itself, so that rows on shorter paths wait there for the others.
    for side, name in enumerate(("left", "right")):
        arrays["child"][t, n, side] = np.where(leaf, n, pdf[name])
    return arrays


def finite(x: np.ndarray) -> np.ndarray:
    return np.clip(x, -FARTHEST, FARTHEST)


def path_lengths(x: np.ndarray, arrays: dict[str, np.ndarray]) -> np.ndarray:
    """Mean path length over all trees for each row of ``x`` (vectorised per tree)."""
    trees, features = len(arrays["feature"]), x.shape[1]
    flat = np.ascontiguousarray(x).ravel()
    begin = np.arange(len(x)) * features
    total = np.zeros(len(x))
    for feature, threshold, child, value in zip(*(arrays[k] for k in ("feature", "threshold", "child", "leaf_value"))):
        node, child = np.zeros(len(x), dtype=np.int32), child.ravel()
        while True:
            after = child[2 * node + (flat[begin + feature[node]] >= threshold[node])]
            if np.array_equal(after, node):
                break
            node = after
        total += value[node]
    return total / trees


def score_udf(arrays: dict[str, np.ndarray], psi: int, spark):
    """Pandas UDF computing the anomaly score from the four measures, with the model broadcast."""
    shared = spark.sparkContext.broadcast(arrays)
    norm = average_path(psi)

    @F.pandas_udf(DoubleType())
    def anomaly_score(m1: pd.Series, m2: pd.Series, m3: pd.Series, m4: pd.Series) -> pd.Series:
        x = finite(np.column_stack([c.fillna(0.0).to_numpy(dtype=float) for c in (m1, m2, m3, m4)]))
        return pd.Series(np.power(2.0, -path_lengths(x, shared.value) / norm))

    return anomaly_score
