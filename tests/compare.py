"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import os

import duckdb
import pandas as pd

from acctlens.sources.schemas import SCHEMAS


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, int, decimal.Decimal)):
        # Engines differ in how they hand numbers to pandas (decimals as
        # floats, nullable integers as floats); compare the values.
        return round(float(v), 4)
    if isinstance(v, pd.Timestamp):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in list(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalize(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r)
            for r in df[columns].astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple("" if x is None else str(x) for x in r))


def assert_same(spark_df: pd.DataFrame, sql_df: pd.DataFrame) -> None:
    assert list(spark_df.columns) == list(sql_df.columns), (
        list(spark_df.columns), list(sql_df.columns))
    got = normalize(spark_df, list(spark_df.columns))
    want = normalize(sql_df, list(spark_df.columns))
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
