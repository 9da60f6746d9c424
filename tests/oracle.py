"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame, cols, keys) -> pd.DataFrame:
    out = df[list(cols)].copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v)
    order = list(keys) if keys else list(cols)
    out = out.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    return out


def _text(v):
    if v is None or (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v)):
        return None
    if isinstance(v, (datetime.date, pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).isoformat()
    return str(v)


def assert_same(spark_df, expected: pd.DataFrame, keys=None, rtol=1e-9, atol=1e-9):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g, e = _normalize(got, cols, keys), _normalize(expected, cols, keys)
    for c in cols:
        gc, ec = g[c], e[c]
        if pd.api.types.is_float_dtype(gc) or pd.api.types.is_float_dtype(ec):
            gv = pd.to_numeric(gc, errors="coerce").to_numpy(dtype=float)
            ev = pd.to_numeric(ec, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(gv, ev, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: {int((~ok).sum())} mismatches, e.g. {gv[~ok][:5]} vs {ev[~ok][:5]}"
        else:
            gl = [_text(v) for v in gc.tolist()]
            el = [_text(v) for v in ec.tolist()]
            bad = [(a, b) for a, b in zip(gl, el) if a != b]
            assert not bad, f"column {c}: {len(bad)} mismatches, e.g. {bad[:5]}"
