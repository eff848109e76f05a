"""Run expected-result SQL in DuckDB over the Parquet tables and compare with Spark results."""

from __future__ import annotations

import math

import duckdb

TABLES = ["films", "film_crawl_rows", "visits", "pod_events"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows_of(records, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in records), key=_key)


def sql_rows(con, sql: str, digits: int = 9) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [d[0] for d in cur.description], rows_of(cur.fetchall(), digits)


def assert_same(df, con, sql: str, digits: int = 9, ordered: bool = False) -> None:
    cols, expected = sql_rows(con, sql, digits)
    got_raw = [tuple(_norm(x, digits) for x in r) for r in df.collect()]
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = sorted(got_raw, key=_key)
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)}"
    assert got == expected
    if ordered:
        cur = con.execute(sql)
        assert got_raw == [tuple(_norm(x, digits) for x in r) for r in cur.fetchall()]
