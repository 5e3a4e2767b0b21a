"""Comparison helpers shared by the test suites."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ("shipments", "supplier_reports", "feed_manifest", "feed_lines", "dashboard_filters")


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, sf)


def duck(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v) if not isinstance(v, (int, float)) else v)
                 if not isinstance(v, float) or not math.isnan(v) else (False, "nan", "nan")
                 for v in row)


def assert_rows_equal(actual, expected, tol=1e-9, ordered=False):
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=lambda r: _sort_key(tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in r)))
        expected = sorted(expected, key=lambda r: _sort_key(tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in r)))
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        for x, y in zip(a, e):
            assert _close(x, y, tol), f"row {i}: {a} != {e}"


def assert_matches_sql(df, sql, folder, tol=1e-9, ordered=False):
    assert_rows_equal(df.collect(), duck(sql, folder), tol=tol, ordered=ordered)
