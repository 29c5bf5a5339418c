"""Test-data folders and a DuckDB comparer.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = (
    "invoice_lines",
    "load_audit",
    "source_blobs",
    "source_manifest",
    "report_cells",
    "region_dim",
    "sido_age_net",
    "od_movers",
    "age_movers_yearly",
    "reason_flows",
)


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    return a == b


def assert_frames_match(spark_rows, duck_rows, columns, key=None, rel=1e-9):
    """Compare two row sets as multisets, matching rows by ``key`` columns (default: all)."""
    idx = [columns.index(k) for k in key] if key else list(range(len(columns)))
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: _key([r[i] for i in idx]))
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: _key([r[i] for i in idx]))
    assert len(s) == len(d), f"row counts differ: spark {len(s)} vs sql {len(d)}"
    for rs, rd in zip(s, d):
        for c, a, b in zip(columns, rs, rd):
            assert _same(a, b, rel), f"column {c}: spark {a!r} vs sql {b!r}\nspark row {rs}\nsql row   {rd}"


def compare_with_sql(spark_df, sql: str, folder: str, key=None, rel=1e-9):
    con = duck(folder)
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    cols = spark_df.columns
    assert [c.lower() for c in duck_cols] == [c.lower() for c in cols], f"{duck_cols} vs {cols}"
    assert_frames_match(spark_df.collect(), duck_rows, cols, key=key, rel=rel)
