"""Comparison helpers: Spark results against DuckDB statements or expected rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    return value


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_rows(df, con, sql: str, *, ordered: bool = False, columns=None) -> None:
    """The DataFrame holds the statement's rows (as a multiset, or in order)."""
    if columns is not None:
        df = df.select(*columns)
    got = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    names = [c[0] for c in res.description]
    exp = res.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        exp = [tuple(r[i] for i in idx) for r in exp]
        names = list(columns)
    assert df.columns == names, (df.columns, names)
    if ordered:
        assert [tuple(norm(v) for v in r) for r in got] == [tuple(norm(v) for v in r) for r in exp]
    else:
        g, e = bag(got), bag(exp)
        assert g == e, f"only spark: {list((g - e).items())[:3]} only duckdb: {list((e - g).items())[:3]}"
