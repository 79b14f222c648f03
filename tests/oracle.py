"""Run DuckDB reference SQL over the same Parquet tables and compare results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("temp_readings", "oil_readings", "temp_lines", "oil_lines")


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return pd.DataFrame(rows, columns=cols)


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return str(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), round(x, 3) if isinstance(x, float) else str(x)) for x in row)


def normalized_rows(df: pd.DataFrame, columns):
    rows = [tuple(_norm_value(v) for v in rec)
            for rec in df[list(columns)].astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _same(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        return x == y
    return x == y


def spark_frame(df) -> pd.DataFrame:
    rows = [r.asDict() for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, columns=None):
    got = spark_frame(spark_df)
    columns = list(columns or expected.columns)
    assert set(columns) <= set(got.columns), (list(got.columns), columns)
    a = normalized_rows(got, columns)
    b = normalized_rows(expected, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if not all(_same(p, q, rel) for p, q in zip(x, y))]
    assert not diff, f"{len(diff)} rows differ, e.g. {diff[:3]}"
