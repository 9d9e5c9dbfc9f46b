"""Comparison of Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import os

import duckdb

TABLES = ("website_sessions", "website_pageviews", "web_orders")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, f"{float(v):.6f}")
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return (1, "nan") if f != f else (1, f"{round(f, 6):.6f}")
    return (2, str(v))


def rows_of(records) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in records)


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    res = duck(data_dir).execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same(df, data_dir: str, sql: str) -> None:
    cols, expected = sql_rows(data_dir, sql)
    assert df.columns == cols
    got = rows_of(tuple(r) for r in df.collect())
    want = rows_of(expected)
    assert len(got) == len(want)
    assert got == want
