"""Comparing a Spark result with a DuckDB reference result, order-insensitively."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["readings", "units", "presets", "workbooks", "scored_readings", "model_terms",
          "model_medians", "events"]


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None).astype(object)
        elif s.dtype == object and len(s) and isinstance(s.dropna().iloc[0] if s.notna().any() else None,
                                                            (list, np.ndarray)):
            s = s.map(lambda v: None if v is None else tuple(v))
        out[c.lower()] = s
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, (bool, np.bool_)):
        return (1, str(bool(v)))
    if isinstance(v, (float, np.floating)) and float(v).is_integer():
        v = int(v)
    if isinstance(v, (int, np.integer)):
        return (1, f"{int(v):+025d}")
    if isinstance(v, (float, np.floating)):
        return (2, f"{float(v):+.5e}")
    return (3, str(v))


def same(a: pd.DataFrame, b: pd.DataFrame, *, rel: float = 1e-6, abs_: float = 1e-9,
         keys: list[str] | None = None) -> tuple[bool, str]:
    """True when both frames hold the same rows (any order), floats within tolerance."""
    a, b = _normalise(a), _normalise(b)
    if sorted(a.columns) != sorted(b.columns):
        return False, f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    b = b[list(a.columns)]
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    cols = [k.lower() for k in keys] if keys else list(a.columns)

    def order(df):
        recs = df.astype(object).where(df.notna(), None).to_dict("records")
        return sorted(recs, key=lambda r: tuple(_key(r[c]) for c in cols))

    ra, rb = order(a), order(b)
    for i, (x, y) in enumerate(zip(ra, rb)):
        for c in a.columns:
            u, v = x[c], y[c]
            if u is None or v is None:
                if not (u is None and v is None):
                    return False, f"row {i} col {c}: {u!r} vs {v!r}"
                continue
            if isinstance(u, (float, np.floating)) or isinstance(v, (float, np.floating)):
                u, v = float(u), float(v)
                if not math.isclose(u, v, rel_tol=rel, abs_tol=abs_):
                    return False, f"row {i} col {c}: {u!r} vs {v!r}"
            elif isinstance(u, tuple) or isinstance(v, tuple):
                if tuple(u) != tuple(v):
                    return False, f"row {i} col {c}: {u!r} vs {v!r}"
            elif u != v and not (str(u) == str(v)):
                return False, f"row {i} col {c}: {u!r} vs {v!r}"
    return True, ""
