"""Report parameter profiles.

``report_settings`` stores named profiles; a null field means "use the default".
``resolve_settings`` fills the gaps and validates each profile in one select;
``load_params`` turns one resolved profile (a single tiny row) into the frozen
``ReportParams`` the report functions take.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ReportParams:
    """Parameters of the report; the defaults are those of a profile with no values."""

    min_pass_rate_pct: float = 95.0
    contamination: float = 0.05
    top_flaky_tests: int = 5
    high_flakiness: float = 0.4
    large_change: int = 500
    horizon_days: int = 30
    period_days: int = 365
    forest_seed: int = 42


# Column types of a resolved profile.
SETTING_TYPES = {
    "min_pass_rate_pct": "double",
    "contamination": "double",
    "top_flaky_tests": "int",
    "high_flakiness": "double",
    "large_change": "bigint",
    "horizon_days": "int",
    "period_days": "int",
    "forest_seed": "bigint",
}


def resolve_settings(settings: DataFrame) -> DataFrame:
    """One row per profile with every parameter filled; ``valid`` needs large_change > 100."""
    defaults = ReportParams()
    filled = [
        F.coalesce(F.col(name).cast(kind), F.lit(getattr(defaults, name)).cast(kind)).alias(name)
        for name, kind in SETTING_TYPES.items()
    ]
    return settings.select("profile", *filled).withColumn("valid", F.col("large_change") > 100)


def load_params(settings: DataFrame, profile: str) -> ReportParams:
    """The resolved parameters of one profile; raises if it is missing or invalid."""
    row = resolve_settings(settings).where(F.col("profile") == profile).first()
    if row is None:
        raise ValueError(f"unknown report profile {profile!r}")
    if not row["valid"]:
        raise ValueError(f"report profile {profile!r} is invalid: large_change must exceed 100")
    return ReportParams(**{name: row[name] for name in SETTING_TYPES})


def valid_profiles(settings: DataFrame) -> list[tuple[str, ReportParams]]:
    """Every valid profile with its resolved parameters, ordered by name.

    The settings table holds a handful of named profiles, so the resolved rows
    are brought to the driver. Exact repeats of a row collapse; a name defined
    twice with different values is ambiguous and raises.
    """
    rows = resolve_settings(settings).where(F.col("profile").isNotNull()).distinct().collect()
    names = [r["profile"] for r in rows]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"report profiles defined more than once with different values: {repeated}")
    return [
        (r["profile"], ReportParams(**{name: r[name] for name in SETTING_TYPES}))
        for r in sorted(rows, key=lambda r: r["profile"])
        if r["valid"]
    ]
