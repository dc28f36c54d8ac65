"""Helpers to compare a Spark result with an expected table, row by row."""

from __future__ import annotations

import math
import os

import duckdb

from dnsenrich.schemas import INPUT_TABLES


def duckdb_rows(sql: str, base: str) -> list[dict]:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) - v.utcoffset()
    return v


def _same(a, b, tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k], tol) for k in a)
    return a == b


def spark_rows(df) -> list[dict]:
    return [{k: _norm(v) for k, v in r.asDict().items()} for r in df.collect()]


def assert_same_rows(actual: list[dict], expected: list[dict], keys: list[str], tol: float = 1e-9):
    def key(r):
        return tuple((r[k] is None, str(r[k])) for k in keys)
    a = sorted(actual, key=key)
    e = sorted([{k: _norm(v) for k, v in r.items()} for r in expected], key=key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        for col in y:
            assert col in x, f"missing column {col}"
            assert _same(x[col], y[col], tol), f"{col}: {x[col]!r} != {y[col]!r} in row {key(x)}"
