"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("vendor_bars", "fetch_runs", "watch_symbols")


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        series = out[col]
        if isinstance(series.dtype, pd.DatetimeTZDtype):
            out[col] = series.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(series):
            out[col] = series.astype("datetime64[us]")
        elif series.dtype == object:
            out[col] = series.map(_plain)
    return out


def _plain(value):
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_plain(v) for v in value)
    if hasattr(value, "isoformat") and not isinstance(value, pd.Timestamp):
        return pd.Timestamp(value).to_datetime64() if hasattr(value, "hour") else value
    return value


def _is_null(value) -> bool:
    if value is None:
        return True
    if isinstance(value, (tuple, list, np.ndarray)):
        return False
    try:
        return bool(pd.isna(value))
    except (TypeError, ValueError):
        return False


def _same(a, b, tol: float) -> bool:
    a_null = _is_null(a)
    b_null = _is_null(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        a, b = float(a), float(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) or isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    try:
        return bool(pd.Timestamp(a) == pd.Timestamp(b)) if hasattr(a, "year") else a == b
    except (TypeError, ValueError):
        return a == b


def assert_matches(spark_df, sql: str, root: str, key=None, tol: float = 1e-9, ordered=False):
    """Spark result and DuckDB result hold the same rows (floats to ``tol``)."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(duck(sql, root))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    if not ordered:
        sort_cols = list(key) if key else list(got.columns)
        got = got.sort_values(sort_cols, kind="mergesort", na_position="last").reset_index(drop=True)
        want = want.sort_values(sort_cols, kind="mergesort", na_position="last").reset_index(drop=True)
    bad = []
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col].tolist(), want[col].tolist())):
            if not _same(a, b, tol):
                bad.append((col, i, a, b))
                if len(bad) > 10:
                    break
    assert not bad, f"mismatches (column, row, got, expected): {bad[:10]}"
    return got
