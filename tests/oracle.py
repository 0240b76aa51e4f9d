"""Run the DuckDB reference SQL over a feeds folder and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from xgscope.sources.feeds import FEEDS


def duck_rows(feeds_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(feeds_dir, name)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, decimal.Decimal)):
        f = float(value)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def key(row: tuple) -> tuple:
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def compare(spark_rows: list[tuple], duck: list[tuple], ordered: bool = False) -> list[str]:
    """Differences between two row lists after normalising numbers and dates."""
    a = [tuple(normalise(v) for v in r) for r in spark_rows]
    b = [tuple(normalise(v) for v in r) for r in duck]
    if not ordered:
        a, b = sorted(a, key=key), sorted(b, key=key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} duckdb={len(b)}")
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            problems.append(f"row {i}: spark={x} duckdb={y}")
            if len(problems) > 5:
                break
    return problems
