"""Compare a Spark result with the same query written in DuckDB SQL."""

from __future__ import annotations

import datetime
import glob
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "panelflow" / "plans" / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, np.datetime64, datetime.date)):
        return pd.Timestamp(v).to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _rows(df: pd.DataFrame, keys: list[str]) -> list[tuple]:
    rows = [tuple(_normal(v) for v in r) for r in df.itertuples(index=False, name=None)]
    key_idx = [list(df.columns).index(k) for k in keys]
    return sorted(rows, key=lambda r: tuple((r[i] is None, str(r[i])) for i in key_idx))


def _same(a, b, rtol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float, np.number)) and isinstance(b, (int, float, np.number)) and not isinstance(a, bool):
        return bool(np.isclose(float(a), float(b), rtol=rtol, atol=1e-9))
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rtol: float = 1e-6) -> None:
    """Both frames hold the same rows, matched on ``keys``, columns by name."""
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    want = want[list(got.columns)]
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    g, w = _rows(got, keys), _rows(want, keys)
    for rg, rw in zip(g, w):
        for c, a, b in zip(got.columns, rg, rw):
            assert _same(a, b, rtol), f"column {c}: {a!r} != {b!r} in {rg} / {rw}"
