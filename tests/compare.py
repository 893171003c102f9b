"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = ("raw_traffic", "raw_weather", "bronze_csv_lines", "range_rules", "label_rules")


def duckdb_rows(folder: str, sql: str, tables: tuple[str, ...] = TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _split(row: tuple) -> tuple[tuple, tuple]:
    """A row's exact values as a sortable key, and its measured ones as doubles."""
    exact = tuple((v is None, str(v)) for v in row if not isinstance(v, float | Decimal))
    return exact, tuple(float(v) for v in row if isinstance(v, float | Decimal))


def same_rows(df: DataFrame, folder: str, sql: str) -> tuple[bool, str]:
    """Order-insensitive equality of columns and rows; doubles may differ by rounding only."""
    cols, expected = duckdb_rows(folder, sql)
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    got, want = sorted(map(_split, df.collect())), sorted(map(_split, expected))
    if len(got) != len(want):
        return False, f"{len(got)} vs {len(want)} rows"
    for a, b in zip(got, want, strict=True):
        close = len(a[1]) == len(b[1]) and all(
            math.isclose(x, y, rel_tol=1e-7, abs_tol=2e-6) or x != x and y != y for x, y in zip(a[1], b[1], strict=True)
        )
        if a[0] != b[0] or not close:
            return False, f"spark {a} vs duckdb {b}"
    return True, f"{len(got)} rows equal"
