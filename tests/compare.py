"""Helpers comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("card_dump", "card_sets", "bulk_catalog", "name_lookups", "valuations")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0 or math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        ts = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        return ts.value // 1000
    if isinstance(v, dt.datetime):
        ts = v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
        return int(ts.timestamp()) * 1_000_000 + ts.microsecond
    if isinstance(v, dt.date):
        return (v - dt.date(1970, 1, 1)).days * 86_400_000_000
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_pandas(sdf) -> pd.DataFrame:
    records = [r.asDict(recursive=True) for r in sdf.collect()]
    return pd.DataFrame(
        {c: pd.Series([rec[c] for rec in records], dtype=object) for c in sdf.columns},
        columns=sdf.columns,
    )


def assert_same(sdf, folder: str, sql: str, digits: int = 9) -> None:
    """Spark result and DuckDB result hold the same rows, floats to ``digits`` significant digits."""
    left = spark_pandas(sdf)
    right = duck(folder, sql)
    cols = list(sdf.columns)
    assert sorted(cols) == sorted(right.columns), (cols, list(right.columns))
    a, b = rows(left, cols, digits), rows(right, cols, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
