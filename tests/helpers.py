"""Comparison of Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from finclose.sources.tables import INPUT_TABLES


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime,)):
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duckdb(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def _near(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-4)
    return x == y


def _pair_near_rows(missing: Counter, extra: Counter) -> bool:
    """Whether the rows left unmatched on each side pair up when floats may
    differ by summation order (rounding to 4 places can split such values)."""
    by_key: dict[tuple, list] = {}
    for row in extra.elements():
        by_key.setdefault(tuple(v for v in row if not isinstance(v, float)), []).append(row)
    for row in missing.elements():
        bucket = by_key.get(tuple(v for v in row if not isinstance(v, float)), [])
        match = next((i for i, cand in enumerate(bucket) if all(map(_near, row, cand))), None)
        if match is None:
            return False
        bucket.pop(match)
    return True


def assert_same_rows(actual, expected, label=""):
    a, e = Counter(actual), Counter(expected)
    if a == e:
        return
    if len(actual) == len(expected) and _pair_near_rows(e - a, a - e):
        return
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    raise AssertionError(
        f"{label}: {len(actual)} rows vs {len(expected)} expected; "
        f"missing {len(list((e - a).elements()))} e.g. {missing}; extra {len(list((a - e).elements()))} e.g. {extra}"
    )
