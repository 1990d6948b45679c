"""Comparison helpers: Spark results against DuckDB statements over the same tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "price_bars", "vol_bars", "instruments", "quote_snapshots", "backtest_dates",
    "manual_features", "vendor_bars",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).df()


def _norm(s: pd.Series) -> pd.Series:
    if s.dtype.kind == "M":
        return s.dt.tz_localize(None) if getattr(s.dt, "tz", None) is not None else s
    return s


def assert_frames_match(spark_pdf: pd.DataFrame, ref: pd.DataFrame, key: list[str], rtol: float = 1e-9) -> None:
    assert len(spark_pdf) == len(ref), (len(spark_pdf), len(ref))
    assert set(ref.columns) <= set(spark_pdf.columns), set(ref.columns) - set(spark_pdf.columns)
    a = spark_pdf[list(ref.columns)].copy()
    b = ref.copy()
    for c in b.columns:
        if b[c].dtype.kind == "M" or a[c].dtype.kind == "M" or str(b[c].dtype).startswith("datetime"):
            a[c] = _norm(pd.to_datetime(a[c]))
            b[c] = _norm(pd.to_datetime(b[c]))
        elif a[c].dtype == object and len(a) and hasattr(a[c].dropna().iloc[0] if a[c].notna().any() else None, "isoformat"):
            a[c] = pd.to_datetime(a[c])
            b[c] = pd.to_datetime(b[c])
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    for c in b.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            ok = np.isclose(x.astype(float), y.astype(float), rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            ok = (x.astype(str) == y.astype(str)).to_numpy()
        assert ok.all(), f"column {c}: {int((~ok).sum())} differ, e.g.\n{pd.concat([a.loc[~ok, key + [c]], y[~ok]], axis=1).head()}"
