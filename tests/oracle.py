"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from castellan.sources.tables import SCHEMAS


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_matches_sql(df, sql: str, data_dir: str, digits: int = 6, ordered: bool = False):
    con = duck(data_dir)
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    expected = [tuple(r) for r in rel.fetchall()]
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v, digits) for v in r) for r in got] == [
            tuple(_norm(v, digits) for v in r) for r in expected
        ]
    else:
        g, e = normalise(got, digits), normalise(expected, digits)
        assert len(g) == len(e), (len(g), len(e))
        diffs = [(a, b) for a, b in zip(g, e) if a != b]
        assert not diffs, diffs[:5]
