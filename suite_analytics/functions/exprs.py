"""Column expressions shared by every analysis.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome labels. Matching is exact: case and surrounding spaces matter.
PASSED = "Passed"
FAILED = "Failed"

# The four resource measures the anomaly model looks at.
FEATURES = ("duration", "cpu_usage", "memory_usage", "response_time")


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes null so that averages, minima and maxima skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_passed(status: str | Column = "status") -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(c == F.lit(PASSED), F.lit(False))


def is_failed(status: str | Column = "status") -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(c == F.lit(FAILED), F.lit(False))


def passed_count(status: str = "status") -> Column:
    """Aggregate: executions whose status is exactly ``Passed``."""
    return F.count_if(is_passed(status))


def failed_count(status: str = "status") -> Column:
    """Aggregate: executions whose status is exactly ``Failed``."""
    return F.count_if(is_failed(status))


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, null when whole is 0 or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def pass_rate(status: str = "status") -> Column:
    """Aggregate RATE: passed executions over all rows of the group.

    Null and unrecognised statuses stay in the denominator, which is why this is
    not ``avg(status = 'Passed')`` (that would skip null statuses).
    """
    return pct(passed_count(status), F.count(F.lit(1)))


def round_half_up(col: Column, places: int) -> Column:
    """Round through a decimal so that 1.005 rounds the same way in every engine."""
    return F.round(col.cast("decimal(38,9)"), places).cast("double")


def fmt_num(col: Column, places: int = 2) -> Column:
    """Fixed-decimal text of a number, e.g. for report messages."""
    return F.format_number(col.cast("decimal(38,9)"), places)


def above_mean(rate: Column, mean: Column) -> Column:
    """Whether a rate is strictly above a mean of rates, beyond the rounding of that mean."""
    return rate - mean > 1e-9
