"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["photos", "places", "photo_feed", "place_feed", "saved_stages"]


def normalise(value):
    """A hashable, engine-neutral form of a result value."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [normalise(r) for r in con.sql(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [normalise(r) for r in df.collect()]


def diff(spark_result: list[tuple], duck_result: list[tuple]) -> tuple[list, list]:
    """Rows only in the Spark result and rows only in the DuckDB result."""
    a, b = Counter(spark_result), Counter(duck_result)
    return list((a - b).elements()), list((b - a).elements())
