"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["reviews", "applications", "genres", "application_genres", "application_categories"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False) -> int:
    names, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    if ordered:
        exp = [tuple(_norm(v) for v in r) for r in expected]
        act = [tuple(_norm(v) for v in r) for r in got]
        assert act == exp
    else:
        exp = normalized(expected)
        act = normalized(got)
        if act != exp:
            missing = [r for r in exp if r not in act][:5]
            extra = [r for r in act if r not in exp][:5]
            raise AssertionError(f"{len(act)} rows vs {len(exp)} expected; missing {missing}; extra {extra}")
    return len(got)
