"""Compare a Spark job's result with its DuckDB reference statement."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from gridcast.plans.reference_sql import reference_sql
from gridcast.sources.schemas import SCHEMAS

FLOAT_TOL = 1e-6


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value + 0.0
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duckdb(con, sql, columns):
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in result.fetchall()]


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= FLOAT_TOL * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, ref_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets, after sorting both the same way."""
    problems = []
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row count spark={len(spark_rows)} reference={len(ref_rows)}")
    a, b = sorted(spark_rows, key=_key), sorted(ref_rows, key=_key)
    for x, y in zip(a, b):
        if not all(_close(u, v) for u, v in zip(x, y)):
            problems.append(f"spark={x}\n   reference={y}")
            if len(problems) >= limit:
                break
    return problems


def compare(df, name: str, data_dir: str, con=None, exclude=()) -> list[str]:
    columns = [c for c in df.columns if c not in exclude]
    con = con or duckdb_views(data_dir)
    return diff(rows_of_spark(df, columns), rows_of_duckdb(con, reference_sql(name), columns))
