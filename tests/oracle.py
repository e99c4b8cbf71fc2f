"""Compare a Spark result with reference SQL evaluated by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["feed_actions", "message_actions", "segment_daily", "chat_outbox"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(df, sql: str, tables_dir: str, rel_tol: float = 1e-9) -> None:
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    con = duck(tables_dir)
    exp_frame = con.execute(sql).fetchall()
    exp = [tuple(_norm(v) for v in r) for r in exp_frame]
    names = [d[0] for d in con.execute(sql).description]
    assert names == df.columns, f"columns differ: {names} vs {df.columns}"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
