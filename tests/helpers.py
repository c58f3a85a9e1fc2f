"""Comparison of Spark results with SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_cols: bool = False):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("D", v.isoformat())
    if isinstance(v, str) and json_cols and v.startswith("{"):
        return ("j", json.dumps(json.loads(v, parse_float=decimal.Decimal), sort_keys=True, default=str))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def rows_of_spark(df, json_cols: bool = False):
    return sorted((tuple(_norm(v, json_cols) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, json_cols: bool = False):
    return sorted((tuple(_norm(v, json_cols) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str, json_cols: bool = False):
    """The Spark result and the SQL result hold the same rows (as a multiset),
    column for column in order."""
    got = rows_of_spark(df, json_cols)
    want = rows_of_sql(con, sql, json_cols)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\n"
            f"only in spark: {only_got}\nonly in sql: {only_want}"
        )
