"""Compare a DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    exact = tuple((x is None, str(type(x)), "" if isinstance(x, float) else str(x)) for x in row)
    return exact + tuple(float(f"{x:.6g}") for x in row if isinstance(x, float))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def sql_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def mismatch(df, sql: str, data_dir: str) -> str | None:
    """None when ``df`` holds the same rows as ``sql`` (any order), else a short description."""
    cols, want = sql_rows(sql, data_dir)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: {df.columns} vs {cols}"
    g = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    w = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    if len(g) == len(w) and all(all(map(_same, x, y)) for x, y in zip(g, w)):
        return None
    gs, ws = set(g), set(w)
    return f"{len(g)} vs {len(w)} rows; only spark: {sorted(gs - ws, key=_key)[:3]}; only sql: {sorted(ws - gs, key=_key)[:3]}"
