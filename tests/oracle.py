"""Run reference SQL in DuckDB over the same Parquet tables and compare rows."""

from __future__ import annotations

from collections import Counter

import duckdb

TABLES = ("plot_lines", "movie_lines", "character_lines", "stop_list")


def normalize(value):
    """Spark rows and DuckDB values to plain, comparable Python values."""
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def duckdb_rows(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return [normalize(r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [normalize(r) for r in df.collect()]


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    """Empty when the two bags of rows are equal, else a short description."""
    e, a = Counter(expected), Counter(actual)
    if e == a:
        return ""
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"{len(expected)} expected, {len(actual)} actual; missing {missing!r}; extra {extra!r}"
