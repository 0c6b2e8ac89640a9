"""Multiset comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def canonical(value):
    if value is None:
        return None
    if isinstance(value, float):
        if value != value:
            return None
        return round(value, 9)
    if isinstance(value, Decimal):
        return Decimal(value).normalize()
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, canonical(v)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (dt.datetime, dt.date, str, int, bool)):
        return value
    if hasattr(value, "asDict"):
        return canonical(value.asDict())
    return value


def rows_of(rows) -> Counter:
    return Counter(tuple(canonical(v) for v in r) for r in rows)


def spark_rows(df, columns=None) -> Counter:
    columns = columns or df.columns
    return rows_of(df.select(*columns).collect())


def duckdb_rows(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    return rows_of(rel.select(*[f'"{c}"' for c in columns]).fetchall())


def difference(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in first ({sum((a - b).values())}): {only_a}\nonly in second ({sum((b - a).values())}): {only_b}"
