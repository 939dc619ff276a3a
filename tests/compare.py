"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from backoffice.sources.tables import SCHEMAS


def duck(scale_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(scale_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql, columns=None):
    expected = rows_of_sql(con, sql)
    actual = rows_of_spark(df)
    if columns is not None:
        assert df.columns == columns
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    for a, e in zip(actual, expected):
        assert a == e, f"first difference: {a} != {e}"
