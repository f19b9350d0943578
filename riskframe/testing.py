"""Comparison of a Spark result with a DuckDB result of the same query, for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

TABLES = ("card_txns", "legacy_txns", "chargeback_raw", "blacklist_raw", "batch_runs")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    return a == b


def compare_results(spark_cols: list[str], spark_rows: list[tuple], sql_cols: list[str], sql_rows: list[tuple],
                    tol: float = 1e-9) -> list[str]:
    """Differences between two results as bags of rows (column names must match in order)."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in sql_cols]:
        problems.append(f"columns differ: {spark_cols} vs {sql_cols}")
        return problems
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if len(problems) > 5:
            break
        if not all(_close(u, v, tol) for u, v in zip(x, y)):
            problems.append(f"row differs: {x} vs {y}")
    return problems
