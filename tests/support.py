"""Helpers shared by the tests: DuckDB over the landing tables and tolerant result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LANDING_TABLES = [
    "locations",
    "report_files",
    "report_cells",
    "weather_payloads",
    "weather_daily",
    "tourism_monthly",
    "weather_bins",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(source_dir: str, sql: str):
    con = duck(source_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(actual, expected, digits: int = 9):
    """Same rows in any order; floats equal within 1e-9 (sorting uses rounded values)."""
    key_digits = min(digits, 6)
    a = sorted(((_sort_norm(r, key_digits), tuple(_norm(v, 17) for v in r)) for r in actual), key=lambda p: _sort_key(p[0]))
    e = sorted(((_sort_norm(r, key_digits), tuple(_norm(v, 17) for v in r)) for r in expected), key=lambda p: _sort_key(p[0]))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, ((_, x), (_, y)) in enumerate(zip(a, e)):
        assert _close(x, y), f"row {i}: {x} != {y}"


def _sort_norm(row, digits):
    return tuple(_norm(v, digits) for v in row)
