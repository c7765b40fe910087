"""Exponentially weighted averages along long series, exact and distributed.

Both forms are recursions over a rig's readings, which no Spark window can
express. Each series is cut into blocks of consecutive positions. A block is
reduced to a small summary (how its end state depends on the state entering
it); the summaries of a rig are scanned in order to find the state entering
every block; each block is then evaluated with its entering state. Inside a
block the recursion is solved with numpy in chunks, so no Python loop runs
per row.

Recursive form (adjust=False), r = 1 - alpha: y starts at the first reading;
at a later reading x whose previous reading was k rows earlier,
y = (r^k y_prev + alpha x) / (r^k + alpha); y holds through missing readings.

Weighted-mean form (adjust=True): y at row i is the mean of all readings at
rows j <= i weighted by r^(i-j); y holds through missing readings.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from pyspark import cloudpickle

# Ship this module's helpers to Python workers with the task, so the job
# also runs where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLK = "_eblk"
# Weights below this are exact zeros in double precision for our purposes;
# chunks are cut so that products of decay factors stay above it.
TINY_LOG10 = -150.0


def _span(r: float) -> int:
    """Largest position span whose decay r^span stays above 10^TINY_LOG10."""
    return max(1, int(TINY_LOG10 / math.log10(r))) if 0 < r < 1 else 1 << 30


def _affine(a: np.ndarray, b: np.ndarray, k: np.ndarray, y0: float, span: int) -> np.ndarray:
    """Solve y_m = a_m y_{m-1} + b_m from y0, in chunks whose gaps k sum to
    at most ``span`` so that the running products of a stay representable.
    The first element of each chunk is applied directly, which also covers
    a near-zero a (a reset after a long gap)."""
    n = len(a)
    out = np.empty(n)
    y = y0
    i = 0
    csum = np.cumsum(k)
    while i < n:
        # end of chunk: gaps after element i sum to at most span
        j = int(np.searchsorted(csum, csum[i] + span, side="right"))
        j = max(j, i + 1)
        y = a[i] * y + b[i]
        out[i] = y
        if j > i + 1:
            p = np.cumprod(a[i + 1:j])
            seg = p * (y + np.cumsum(b[i + 1:j] / p))
            out[i + 1:j] = seg
            y = seg[-1]
        i = j
    return out


def scan_values(
    pos: np.ndarray, x: np.ndarray, alpha: float, adjust: bool, state: tuple | None
) -> tuple[np.ndarray, tuple | None]:
    """EMA of one block. ``state`` is None (no reading yet) or, for the
    recursive form (p, y), for the weighted form (p, y, s, w): the position
    of the last earlier reading, the average there and the weighted sums.
    Returns per-row averages (NaN before any reading) and the end state."""
    r = 1.0 - alpha
    span = _span(r)
    obs = ~np.isnan(x)
    q = pos[obs].astype(np.float64)
    xs = x[obs]
    y_rows = np.full(len(x), np.nan)
    if len(q) == 0:
        if state is not None:
            y_rows[:] = state[1]
        return y_rows, state
    prev_p = np.concatenate([[state[0] if state is not None else q[0]], q[:-1]])
    k = q - prev_p
    rk = np.power(r, k)
    if not adjust:
        a = rk / (rk + alpha)
        b = (1.0 - a) * xs
        if state is None:
            a[0], b[0] = 0.0, xs[0]
        y0 = state[1] if state is not None else 0.0
        ys = _affine(a, b, k, y0, span)
        end = (float(q[-1]), float(ys[-1]))
    else:
        a = rk.copy()
        if state is None:
            a[0] = 0.0
        s0, w0 = (state[2], state[3]) if state is not None else (0.0, 0.0)
        s = _affine(a, xs, k, s0, span)
        w = _affine(a, np.ones_like(xs), k, w0, span)
        ys = s / w
        end = (float(q[-1]), float(ys[-1]), float(s[-1]), float(w[-1]))
    # hold the average through missing readings
    idx = np.where(obs, np.arange(len(x)), -1)
    last = np.maximum.accumulate(idx)
    filled = np.where(last >= 0, ys[np.searchsorted(np.flatnonzero(obs), np.maximum(last, 0))], np.nan)
    if state is not None:
        filled = np.where(last >= 0, filled, state[1])
    return filled, end


def _summary(pos: np.ndarray, x: np.ndarray, alpha: float, adjust: bool) -> dict:
    """How a block's end state depends on the state entering it.

    Weighted form: the end sums are the block's own sums plus the entering
    sums decayed to the block's last reading. Recursive form: the end value
    is p_rest * y_first + c_rest, where y_first is the average at the
    block's first reading (which depends on the entering state) and p_rest,
    c_rest come from the block's later readings."""
    obs = ~np.isnan(x)
    if not obs.any():
        return {"has": False, "q1": None, "x1": None, "ql": None, "u": None, "v": None}
    q = pos[obs].astype(np.float64)
    xs = x[obs]
    r = 1.0 - alpha
    if adjust:
        _, end = scan_values(pos, x, alpha, True, None)
        return {"has": True, "q1": float(q[0]), "x1": float(xs[0]), "ql": end[0], "u": end[2], "v": end[3]}
    k = np.diff(q)
    rk = np.power(r, k)
    a = rk / (rk + alpha)
    p_rest = float(np.prod(a)) if len(a) else 1.0
    _, end = scan_values(pos, x, alpha, False, None)
    c_rest = end[1] - p_rest * float(xs[0])
    return {"has": True, "q1": float(q[0]), "x1": float(xs[0]), "ql": float(q[-1]), "u": p_rest, "v": c_rest}


def _enter(summaries: pd.DataFrame, alpha: float, adjust: bool) -> list[tuple | None]:
    """Scan one rig's block summaries in order; the state entering each."""
    r = 1.0 - alpha
    state: tuple | None = None
    entering = []
    for row in summaries.itertuples(index=False):
        entering.append(state)
        if not row.has:
            continue
        if adjust:
            if state is None:
                state = (row.ql, row.u / row.v, row.u, row.v)
            else:
                d = r ** (row.ql - state[0])
                s, w = row.u + d * state[2], row.v + d * state[3]
                state = (row.ql, s / w, s, w)
        else:
            if state is None:
                y1 = row.x1
            else:
                rk = r ** (row.q1 - state[0])
                a1 = rk / (rk + alpha)
                y1 = a1 * state[1] + (1 - a1) * row.x1
            state = (row.ql, row.u * y1 + row.v)
    return entering


def ewm(
    series: DataFrame, keys: Sequence[str], pos: str, cols: Sequence[str], alpha: float, adjust: bool, block: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Replace ``cols`` by their exponentially weighted average per series."""
    if not 0 < alpha <= 1:
        raise ValueError("alpha must lie in (0, 1]")
    keys = list(keys)
    df = series.select(*keys, pos, *keep, *cols).withColumn(BLK, F.floor(F.col(pos) / F.lit(block)).cast("long"))
    key_fields = [series.schema[k] for k in keys]

    sum_fields = [StructField(BLK, LongType())]
    for c in cols:
        sum_fields += [
            StructField(f"{c}__has", BooleanType()), StructField(f"{c}__q1", DoubleType()),
            StructField(f"{c}__x1", DoubleType()), StructField(f"{c}__ql", DoubleType()),
            StructField(f"{c}__u", DoubleType()), StructField(f"{c}__v", DoubleType()),
        ]
    sum_schema = StructType(key_fields + sum_fields)

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(pos, kind="stable")
        p = pdf[pos].to_numpy(dtype=np.int64)
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out[BLK] = [int(pdf[BLK].iloc[0])]
        for c in cols:
            sm = _summary(p, pdf[c].to_numpy(dtype=np.float64, na_value=np.nan), alpha, adjust)
            for f, v in sm.items():
                out[f"{c}__{f}"] = [v]
        return pd.DataFrame(out)

    summaries = df.groupBy(*keys, BLK).applyInPandas(summarise, sum_schema)

    ent_fields = [StructField(BLK, LongType())]
    for c in cols:
        ent_fields += [StructField(f"{c}__in", DoubleType()) for _ in range(1)]
        ent_fields += [StructField(f"{c}__ip", DoubleType()), StructField(f"{c}__is", DoubleType()),
                       StructField(f"{c}__iw", DoubleType())]
    ent_schema = StructType(key_fields + ent_fields)

    def entering(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BLK, kind="stable").reset_index(drop=True)
        out = pdf[keys + [BLK]].copy()
        for c in cols:
            sub = pd.DataFrame({f: pdf[f"{c}__{f}"] for f in ("has", "q1", "x1", "ql", "u", "v")})
            states = _enter(sub, alpha, adjust)
            out[f"{c}__in"] = [s[1] if s else None for s in states]
            out[f"{c}__ip"] = [s[0] if s else None for s in states]
            out[f"{c}__is"] = [s[2] if (s and adjust) else None for s in states]
            out[f"{c}__iw"] = [s[3] if (s and adjust) else None for s in states]
        return out

    states = summaries.groupBy(*keys).applyInPandas(entering, ent_schema)

    out_fields = key_fields + [series.schema[pos]] + [series.schema[k] for k in keep] + [
        StructField(c, DoubleType()) for c in cols
    ]
    out_schema = StructType(out_fields)

    def evaluate(rows: pd.DataFrame, st: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(pos, kind="stable").reset_index(drop=True)
        p = rows[pos].to_numpy(dtype=np.int64)
        res = rows[keys + [pos] + list(keep)].copy()
        for c in cols:
            state = None
            if len(st) and not pd.isna(st[f"{c}__ip"].iloc[0]):
                s0 = st.iloc[0]
                state = (
                    (s0[f"{c}__ip"], s0[f"{c}__in"], s0[f"{c}__is"], s0[f"{c}__iw"]) if adjust
                    else (s0[f"{c}__ip"], s0[f"{c}__in"])
                )
            y, _ = scan_values(p, rows[c].to_numpy(dtype=np.float64, na_value=np.nan), alpha, adjust, state)
            res[c] = y
        return res

    return df.groupBy(*keys, BLK).cogroup(states.groupBy(*keys, BLK)).applyInPandas(evaluate, out_schema)
