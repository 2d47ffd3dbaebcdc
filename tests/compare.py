"""Multiset comparison of Spark results with DuckDB statements over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            key.append((1, float(v)))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns) -> None:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b), f"column counts differ: {a} vs {b}"
        for name, x, y in zip(columns, a, b):
            assert _close(x, y), f"column {name} differs: spark {a} duckdb {b}"
