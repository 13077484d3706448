"""Exact order statistics without sorting a column in one task.

Spark's ``percentile`` is exact but gathers every distinct value of the column
into a single task, which does not survive a table of billions of rows. Here we
narrow a value range around the wanted ranks with ``percentile_approx`` (a
distributed, mergeable sketch) and exact counts, a few full scans in all, until
the range holds few enough rows to read them directly. Each pass settles the ranks
that fall on the two ends of the range by their counts, so any number of ties is
passed in one step. Only counts, a handful of bracket values and the final small
range ever reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows in the final range that may be read back to pick the answer.
FINAL_ROWS = 50_000
# percentile_approx accuracy: rank error at most 1/ACCURACY of the rows it sees.
ACCURACY = 10_000


def order_statistics(df: DataFrame, col: str, ranks: list[int], count: int | None = None) -> list[float]:
    """Values of the given 0-based ranks among the non-null values of ``col``, ascending.

    ``count`` is the number of non-null values when the caller already knows
    it, which saves a full pass.
    """
    c = F.col(col)
    inside = c.isNotNull()
    below = 0
    m = df.where(inside).count() if count is None else count
    if min(ranks) < 0 or max(ranks) >= m:
        raise ValueError(f"ranks {ranks} outside 0..{m - 1}")
    found: dict[int, float] = {}
    wanted = set(ranks)
    slack_factor = 4
    while wanted:
        if m <= FINAL_ROWS:
            values = sorted(r[0] for r in df.where(inside).select(col).collect())
            found |= {k: values[k - below] for k in wanted}
            break
        slack = slack_factor * (m // ACCURACY + 1)
        r1 = max(0, min(wanted) - below - slack) / (m - 1)
        r2 = min(m - 1, max(wanted) - below + slack) / (m - 1)
        a, b = df.where(inside).agg(F.percentile_approx(col, [r1, r2], ACCURACY)).first()[0]
        n_below, n_a, n_in, n_b = df.where(inside).agg(
            F.count_if(c < a), F.count_if(c == a), F.count_if((c >= a) & (c <= b)), F.count_if(c == b)
        ).first()
        first, end = below + n_below, below + n_below + n_in
        if first > min(wanted) or end <= max(wanted):
            if slack > m:
                raise RuntimeError(f"{col} changed while it was read")
            slack_factor *= 8
            continue
        found |= {k: a for k in wanted if k < first + n_a} | {k: b for k in wanted if k >= end - n_b}
        wanted -= found.keys()
        inside = c.isNotNull() & (c > a) & (c < b)
        below, m = first + n_a, n_in - n_a - n_b
    return [float(found[k]) for k in ranks]


def exact_quantile(df: DataFrame, col: str, q: float) -> float | None:
    """Quantile ``q`` of the non-null values with linear interpolation (as numpy's default)."""
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    pos = q * (n - 1)
    k_lo, k_hi = math.floor(pos), math.ceil(pos)
    v_lo, v_hi = order_statistics(df, col, sorted({k_lo, k_hi}), n) * (2 if k_lo == k_hi else 1)
    return v_lo + (pos - k_lo) * (v_hi - v_lo)
