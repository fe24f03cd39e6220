"""Helpers for tests: a DuckDB session over a data folder and multiset comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os
from collections import Counter

import duckdb

JSON_COLUMNS = {"record", "value"}


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def norm(v, col=""):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, str) and col in JSON_COLUMNS:
        try:
            return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return v
    return v


def spark_rows(df):
    cols = df.columns
    return cols, Counter(tuple(norm(x, c) for x, c in zip(r, cols)) for r in df.collect())


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(norm(x, c) for x, c in zip(r, cols)) for r in rel.fetchall())


def assert_same(df, con, sql):
    sc, sr = spark_rows(df)
    dc, dr = duck_rows(con, sql)
    assert list(sc) == list(dc)
    only_spark = list((sr - dr).elements())[:3]
    only_duck = list((dr - sr).elements())[:3]
    assert sr == dr, f"only in spark: {only_spark}; only in reference: {only_duck}"
