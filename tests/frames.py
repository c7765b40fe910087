"""Frame comparison used by the tests: order-free, NULL-aware, float-tolerant."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd


def _is_null(v) -> bool:
    if v is None or v is pd.NA or v is pd.NaT:
        return True
    return isinstance(v, (float, np.floating)) and bool(np.isnan(v))


def _norm_cell(v):
    if _is_null(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join("" if x is None else str(x) for x in list(v)) + "]"
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if v is pd.NaT:
        return None
    return v


def _is_float_col(values: list) -> bool:
    return any(isinstance(v, (float, np.floating)) for v in values)


def normalise(df: pd.DataFrame, cols: list[str], approx_cols: set[str] | None = None) -> pd.DataFrame:
    out = pd.DataFrame({c: pd.Series([_norm_cell(v) for v in df[c].tolist()], dtype=object) for c in cols})
    def sort_key(v):
        if isinstance(v, (float, np.floating)):
            return f"{float(v):.6e}"
        return str(v)

    if approx_cols is None:
        approx_cols = {c for c in cols if _is_float_col(out[c].tolist())}
    exact = [c for c in cols if c not in approx_cols]
    approx = [c for c in cols if c in approx_cols]
    ordered = exact + approx
    key = {c: np.array([sort_key(v) for v in out[c].tolist()], dtype=object) for c in ordered}
    order = np.lexsort([key[c] for c in reversed(ordered)]) if cols else np.arange(len(out))
    return out.iloc[order].reset_index(drop=True)


def mismatches(a: pd.DataFrame, b: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between two result frames, ignoring row order."""
    cols = list(a.columns)
    missing = [c for c in cols if c not in b.columns]
    if missing:
        return [f"columns missing from expected: {missing}"]
    if len(a) != len(b):
        return [f"row counts differ: {len(a)} vs {len(b)}"]
    approx = {c for c in cols if _is_float_col(a[c].tolist()) or _is_float_col(b[c].tolist())}
    na, nb = normalise(a, cols, approx), normalise(b[cols], cols, approx)
    problems = []
    for c in cols:
        x, y = na[c].tolist(), nb[c].tolist()
        bad = 0
        example = None
        for u, v in zip(x, y):
            if _is_null(u) and _is_null(v):
                continue
            if _is_null(u) or _is_null(v):
                bad += 1
                example = example or (u, v)
                continue
            if isinstance(u, (float, np.floating)) or isinstance(v, (float, np.floating)):
                if not np.isclose(float(u), float(v), rtol=rel, atol=abs_tol):
                    bad += 1
                    example = example or (u, v)
            elif str(u) != str(v):
                bad += 1
                example = example or (u, v)
        if bad:
            problems.append(f"{c}: {bad} differ, e.g. {example}")
    return problems
