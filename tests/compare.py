"""Compare a Spark result with the same query run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def assert_matches_sql(df, tables_dir: str, sql: str) -> None:
    """The Spark DataFrame and the SQL give the same columns and the same multiset of rows."""
    columns, expected = duckdb_rows(tables_dir, sql)
    assert list(df.columns) == list(columns), (df.columns, columns)
    actual = normalised(tuple(r) for r in df.collect())
    wanted = normalised(expected)
    assert len(actual) == len(wanted), (len(actual), len(wanted))
    for a, w in zip(actual, wanted):
        assert a == w, (a, w)
