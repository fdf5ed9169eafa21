"""Comparison of a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["comments", "pagecounts", "observations", "log_lines", "adjacency", "customers",
              "paymentmethods", "purchases", "amenities", "points", "colours", "tmax", "documents"]


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connect(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        r = round(float(v), digits)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), x if x is not None else 0)
                 for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered_by: list[str] | None = None,
                     digits: int = 6) -> int:
    """Assert the Spark frame and the DuckDB query give the same multiset of
    rows (floats compared after rounding). With ``ordered_by``, the Spark
    rows must also come out in the same order of those columns."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_norm = [tuple(norm(v, digits) for v in r) for r in s_rows]
    d_norm = [tuple(norm(v, digits) for v in r) for r in d_rows]
    assert len(s_norm) == len(d_norm), (len(s_norm), len(d_norm))
    s_sorted, d_sorted = sorted(s_norm, key=_key), sorted(d_norm, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        assert a == b, (a, b)
    if ordered_by:
        idx = [s_cols.index(c) for c in ordered_by]
        s_seq = [tuple(r[i] for i in idx) for r in s_norm]
        d_seq = [tuple(r[i] for i in idx) for r in d_norm]
        assert s_seq == d_seq
    return len(s_norm)
