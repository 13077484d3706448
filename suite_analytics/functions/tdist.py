"""Two-sided 95% critical value of Student's t as a Spark column.

Spark has no Student-t quantile function. The forecast needs only the 0.975
quantile, for n - 2 degrees of freedom where n is the number of observed days.
We tabulate it exactly for 1..TABLE_SIZE degrees of freedom (computed once at
import from a finite sum, a few microseconds of Python) and above that use
the four-term Cornish-Fisher style expansion of Abramowitz & Stegun 26.7.5,
whose error there is below 1e-10. The result is an ordinary column expression,
so the plan stays lazy and JVM-side.
"""

from __future__ import annotations

import math
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

TABLE_SIZE = 200
# Standard normal 0.975 quantile.
Z975 = 1.959963984540054


def share_within(t: float, dof: int) -> float:
    """Probability that Student's t with ``dof`` degrees of freedom lies between -t and t.

    For whole degrees of freedom it is a finite sum in the angle whose tangent is t / sqrt(dof).
    """
    angle = math.atan2(t, math.sqrt(dof))
    odd = dof % 2
    term = math.cos(angle) if odd else 1.0
    total = term if dof > 1 else 0.0
    for k in range(2 + odd, dof, 2):
        term *= math.cos(angle) ** 2 * (k - 1) / k
        total += term
    return 2 / math.pi * (angle + math.sin(angle) * total) if odd else math.sin(angle) * total


@lru_cache(maxsize=None)
def t_quantile(p: float, dof: int) -> float:
    """Quantile of Student's t for p in (0.5, 1): the range that may hold it is halved until it is a point."""
    low, high = 0.0, 2.0 ** 40
    while low < (middle := (low + high) / 2) < high:
        if share_within(middle, dof) < 2 * p - 1:
            low = middle
        else:
            high = middle
    return high


def _expansion(dof: Column) -> Column:
    """Abramowitz & Stegun 26.7.5 for the 0.975 quantile, large dof."""
    z = Z975
    g1 = (z**3 + z) / 4.0
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96.0
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384.0
    g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160.0
    v = dof.cast("double")
    return F.lit(z) + F.lit(g1) / v + F.lit(g2) / (v * v) + F.lit(g3) / (v * v * v) + F.lit(g4) / (v * v * v * v)


def t975(dof: Column) -> Column:
    """0.975 quantile of Student's t for an integer column of degrees of freedom.

    Null when dof < 1.
    """
    table = F.array(*[F.lit(t_quantile(0.975, k)) for k in range(1, TABLE_SIZE + 1)])
    return (
        F.when(dof < 1, F.lit(None).cast("double"))
        .when(dof <= TABLE_SIZE, F.element_at(table, dof.cast("int")))
        .otherwise(_expansion(dof))
    )
