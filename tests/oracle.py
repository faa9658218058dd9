"""Run reference SQL on DuckDB over a folder of Parquet tables, and compare result bags."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["purchases", "menu", "members", "customer_orders", "runner_orders", "pizza_names",
          "runner_pickups", "toppings", "pizza_recipes", "events"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def sql_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    extra = list((a - b).items())[:limit]
    missing = list((b - a).items())[:limit]
    return f"only in spark: {extra}\nonly in sql: {missing}"
