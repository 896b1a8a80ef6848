"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(base: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.quantize(decimal.Decimal("0.0001"))))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("o", v)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(df, sql: str, base: str, float_tol: float = 1e-6):
    """Assert the DataFrame equals the SQL result as a multiset of rows."""
    con = duck(base)
    expected_cur = con.execute(sql)
    exp_cols = [d[0] for d in expected_cur.description]
    expected = expected_cur.fetchall()
    assert list(df.columns) == exp_cols, (df.columns, exp_cols)
    actual = [tuple(r) for r in df.collect()]
    a, e = normalize(actual), normalize(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    mismatches = []
    for x, y in zip(a, e):
        if x != y and not _close(x, y, float_tol):
            mismatches.append((x, y))
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def _close(x, y, tol):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if u == v:
            continue
        if u[0] == "f" and v[0] == "f" and isinstance(u[1], float) and isinstance(v[1], float):
            if abs(u[1] - v[1]) <= tol * max(1.0, abs(v[1])):
                continue
        return False
    return True
