"""Helpers to compare query results as multisets of rows, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd

REL_TOL = 1e-9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in records]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def diff(left: list[tuple], right: list[tuple]) -> str | None:
    """None when both are equal multisets (floats within tolerance), else a short explanation."""
    if len(left) != len(right):
        extra_l = Counter(left) - Counter(right)
        extra_r = Counter(right) - Counter(left)
        return (f"row counts differ: {len(left)} vs {len(right)}; "
                f"only left e.g. {list(extra_l)[:3]}; only right e.g. {list(extra_r)[:3]}")
    if Counter(left) == Counter(right):
        return None
    ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    for a, b in zip(ls, rs):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"first differing rows: {a} vs {b}"
    return None


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def duckdb_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())
