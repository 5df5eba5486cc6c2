"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = [
    "commune_shapes", "neighborhood_shapes", "subway_stops", "police_posts",
    "crime_reports_a", "crime_reports_b", "school_paths",
]


def duck_over(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        # Relative rounding: keeps 'digits' significant figures.
        return float(f"{v:.{digits}g}")
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return _norm(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    return v


def bag(rows, cols_skip: set[int] | None = None, digits: int = 10) -> Counter:
    out = Counter()
    for r in rows:
        vals = [x for i, x in enumerate(r) if not cols_skip or i not in cols_skip]
        out[tuple(_norm(x, digits) for x in vals)] += 1
    return out


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only spark: {only_a}\nonly SQL: {only_b}"
