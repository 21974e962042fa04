"""Tables opened in DuckDB and compared with Spark's, for the tests."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

STAR_AND_BATCHES = (
    "dim_date",
    "dim_sales_rep",
    "dim_doctor",
    "dim_product",
    "dim_territory",
    "fact_sales",
    "fact_sales_batch",
    "dim_doctor_batch",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    for name in STAR_AND_BATCHES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def rows_match(spark_rows, duck_rows, ordered: bool = False) -> None:
    """Assert two row lists hold the same rows (as multisets unless ordered)."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)} expected"
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        assert all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
