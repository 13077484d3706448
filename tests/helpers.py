"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import math

import pandas as pd

STORE_DDL = (
    "execution_id bigint, timestamp timestamp_ntz, status string, duration double, cpu_usage double, "
    "memory_usage double, response_time double, Test_CASE_ID string, environment string, lines_added bigint, "
    "lines_removed bigint, build_id bigint, ingested_at timestamp"
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.date()
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted((tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False)), key=repr)


def assert_same_rows(left: list[tuple], right: list[tuple]) -> None:
    assert len(left) == len(right), (len(left), len(right))
    key = lambda r: repr(tuple(round(x, 6) if isinstance(x, float) else x for x in r))
    for a, b in zip(sorted(left, key=key), sorted(right, key=key)):
        assert len(a) == len(b)
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
