"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

TABLES = (
    "post_captures",
    "landed_pages",
    "star_date",
    "star_author",
    "star_status",
    "star_type",
    "star_post",
    "events",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, json_text: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if json_text and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def rows_of_spark(df, json_columns=()) -> list[tuple]:
    cols = df.columns
    return [tuple(_norm(r[c], c in json_columns) for c in cols) for r in df.collect()]


def rows_of_duckdb(con, sql: str, json_columns=()) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v, c in json_columns) for v, c in zip(r, cols)) for r in cur.fetchall()]


def sort_key(row: tuple):
    return tuple((v is None, str(v)) for v in row)


def multiset_diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    """Empty when equal; else a short description of rows only in one side."""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = sorted((ca - cb).elements(), key=sort_key)
    only_b = sorted((cb - ca).elements(), key=sort_key)
    if not only_a and not only_b:
        return ""
    return f"spark-only {len(only_a)}: {only_a[:limit]}\nsql-only {len(only_b)}: {only_b[:limit]}"
