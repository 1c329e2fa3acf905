"""Compare a Spark result with a DuckDB statement run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

from matchlens.tables import INPUT_TABLES, table_path


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of `root` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = table_path(root, name)
        if Path(path).exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x).__name__), str(x) if not isinstance(x, float) else f"{x:.6f}")
                 for x in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare_rows(spark_rows, duck_rows, columns, tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Multiset comparison; returns human-readable differences (empty when equal)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count: spark {len(left)} vs duckdb {len(right)}")
    for a, b in zip(left, right):
        if not _close(a, b, tol):
            diff = {c: (x, y) for c, x, y in zip(columns, a, b) if not _close(x, y, tol)}
            problems.append(f"row differs: {diff}")
            if len(problems) >= limit:
                break
    return problems


def compare_with_sql(df, con: duckdb.DuckDBPyConnection, sql: str, tol: float = 1e-9) -> list[str]:
    columns = df.columns
    rel = con.sql(sql)
    if list(rel.columns) != columns:
        return [f"columns: spark {columns} vs duckdb {list(rel.columns)}"]
    return compare_rows(df.collect(), rel.fetchall(), columns, tol)
