"""Compare a Spark job's result with its DuckDB statement, ignoring row order."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb
import numpy as np
import pandas as pd

from pixaudit.plans import  train
from pixaudit.plans import sql as report_sql
from pixaudit.sources.tables import IMAGE_TABLES


def duckdb_result(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in IMAGE_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(report_sql.load(name))
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date) and not isinstance(v, datetime):
        return datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple("" if x is None else (f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if isinstance(a, float) and isinstance(b, float) and math.isinf(a) and math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare_frames(spark_df, duck: tuple[list[str], list[tuple]], tol: float = 1e-9) -> list[str]:
    """Differences between a Spark result and a DuckDB result, as messages (empty when they agree)."""
    problems = []
    duck_cols, duck_rows = duck
    if list(spark_df.columns) != list(duck_cols):
        problems.append(f"columns differ: {list(spark_df.columns)} vs {list(duck_cols)}")
        return problems
    spark_rows = [tuple(r) for r in spark_df.collect()]
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}")
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, tol) for p, q in zip(x, y))]
    if bad:
        problems.append(f"{len(bad)} rows differ, first: {str(bad[0][0])[:400]} vs {str(bad[0][1])[:400]}")
    return problems
