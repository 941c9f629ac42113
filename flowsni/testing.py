"""Comparing a job's DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from collections.abc import Iterable

TABLES = ("captures", "tcp_flows", "flow_log_lines", "profile_classes", "profile_scales", "model_weights")


def duckdb_rows(folder: str, sql: str, tables: Iterable[str] = TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``folder`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    # Parquet column statistics leave NaN out, so statistics propagation would fold isnan()
    # on a filtered scan to false; the reference SQL must see every value as stored.
    con.execute("SET disabled_optimizers = 'statistics_propagation'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalised(rows: Iterable[Iterable], digits: int = 6) -> list[tuple]:
    """Rows as sortable tuples with floats rounded; order-insensitive comparison."""
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def diff(spark_rows, sql_rows, digits: int = 6, show: int = 5) -> str:
    """Empty when both row multisets agree after rounding, else a short description."""
    a, b = normalised(spark_rows, digits), normalised(sql_rows, digits)
    if a == b:
        return ""
    only_a = [r for r in a if r not in b][:show]
    only_b = [r for r in b if r not in a][:show]
    return f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
