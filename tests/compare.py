"""Compare a Spark result with reference SQL run in DuckDB over the same parquet files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{f}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalize(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same_rows(df, sql: str, folder: str, digits: int = 6, ordered: bool = False) -> None:
    """Same columns (by name, in order) and the same multiset of rows; optionally same order."""
    got_rows = [tuple(r) for r in df.collect()]
    cols, want_rows = duckdb_rows(sql, folder)
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        got = [tuple(_norm(v, digits) for v in r) for r in got_rows]
        want = [tuple(_norm(v, digits) for v in r) for r in want_rows]
        assert got == want
    g, w = normalize(got_rows, digits), normalize(want_rows, digits)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
