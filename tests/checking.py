"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["films", "film_ratings", "film_lines", "rating_lines", "rating_changes", "film_searches"]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.12g}")
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(f"{float(v):.12g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, expected_rows, limit: int = 5):
    got, exp = as_bag(spark_rows), as_bag(expected_rows)
    if got != exp:
        missing = list((exp - got).elements())[:limit]
        extra = list((got - exp).elements())[:limit]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(exp.values())} expected; "
                             f"missing {missing}; unexpected {extra}")
