"""Comparison of a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("zones", "zone_areas", "belt_weights", "report_rows", "vehicle_registry",
          "charging_sites", "air_stations", "air_daily")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in columns:
        s = df[c].reset_index(drop=True)
        if s.dtype == object and s.map(lambda v: isinstance(v, Decimal)).any():
            s = s.map(lambda v: None if v is None else float(v)).astype(float)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype(float).round(6)
        else:
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                      else (str(v) if not isinstance(v, (bool, np.bool_)) else bool(v)))
        out[c] = s
    return out


def _to_str_key(df: pd.DataFrame) -> pd.DataFrame:
    return df.map(lambda v: "\x00NULL" if v is None or (isinstance(v, float) and np.isnan(v)) else repr(v))


def assert_same(spark_df, expected: pd.DataFrame, float_tol: float = 1e-6) -> None:
    """Same multiset of rows, column by column; floats within a relative tolerance."""
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    assert len(got) == len(expected), f"rows: spark {len(got)} vs oracle {len(expected)}"
    if len(got) == 0:
        return
    a, b = _normal(got, columns), _normal(expected, columns)
    ka = _to_str_key(a).apply(lambda r: "|".join(r), axis=1)
    kb = _to_str_key(b).apply(lambda r: "|".join(r), axis=1)
    a = a.iloc[np.argsort(ka.values, kind="stable")].reset_index(drop=True)
    b = b.iloc[np.argsort(kb.values, kind="stable")].reset_index(drop=True)
    for c in columns:
        x, y = a[c], b[c]
        if x.dtype == float and y.dtype == float:
            both_nan = x.isna() & y.isna()
            close = np.isclose(x.fillna(0), y.fillna(0), rtol=float_tol, atol=1e-9) & (x.isna() == y.isna())
            bad = ~(both_nan | close)
        else:
            bad = ~((x == y) | (x.isna() & y.isna()))
        assert not bad.any(), f"column {c} differs:\n{pd.concat([x[bad], y[bad]], axis=1).head(10)}"
