"""Helpers that compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("point_sets", "points", "point_lines", "streams", "item_arrivals")


def duck(root: str, tables: tuple[str, ...] = TABLES) -> duckdb.DuckDBPyConnection:
    """The tables of a folder as views; each is a file or a folder of files."""
    con = duckdb.connect()
    for t in tables:
        path = f"{root}/{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path + '/*.parquet' if os.path.isdir(path) else path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(a)), abs(float(b)))
    try:
        if pd.isna(a) and pd.isna(b):
            return True
    except (TypeError, ValueError):
        pass
    return a == b


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and a SQL result, compared as bags of rows."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns {list(got.columns)} != {list(want.columns)}"]
    cols = list(got.columns)
    g, w = rows_of(got, cols), rows_of(want, cols)
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) >= limit:
                break
    return problems
