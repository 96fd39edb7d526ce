"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("metric_messages", "host_threshold", "person", "agent_lines", "events")


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, limit: int = 5) -> None:
    a, b = bag(spark_rows), bag(duck_rows)
    if a != b:
        extra = list((a - b).elements())[:limit]
        missing = list((b - a).elements())[:limit]
        raise AssertionError(
            f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
