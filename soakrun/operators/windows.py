"""Row-window smoothing over series: trailing and centred means, rolling
medians and first differences, all evaluated block-wise.

Sliding aggregates over a frame of ``w`` rows cost O(w) per row in Spark's
window operator. Spark cuts the series into blocks instead, and numpy adds up
each block's frames in two steps: sums over short runs of about sqrt(w) rows,
then over the runs that make up the frame. Nothing is subtracted, so a reading
affects only the frames that hold it, however large it is, and a frame of one
row gives its value unchanged. Missing readings are NaN in the arrays.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from soakrun.operators.blocks import BLK, Arrays, blocked_arrays

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def check_width(width: int) -> None:
    if width < 1:
        raise ValueError("window width must be at least 1 row")


def trailing_reach(width: int) -> tuple[int, int]:
    """Rows before and after a position that a trailing frame covers."""
    return width - 1, 0


def centred_reach(width: int) -> tuple[int, int]:
    """Rows before and after a position that a centred frame covers; an even
    width leans backwards (20 covers -10..+9)."""
    return width // 2, (width - 1) // 2


def _added(x: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Per row, the sum of the rows that lie ``offsets`` rows before it."""
    out = np.zeros(len(x))
    for k in offsets:
        if k < len(x):
            out[k:] += x[: len(x) - k]
    return out


def _trailing_sums(x: np.ndarray, first: int, rows: int) -> np.ndarray:
    """Sums of ``rows`` rows, of which the latest lies ``first`` rows back."""
    step = math.isqrt(rows)
    whole = first + rows - rows % step
    return _added(_added(x, range(step)), range(first, whole, step)) + _added(x, range(whole, first + rows))


def frame_mean(x: np.ndarray, reach: tuple[int, int]) -> np.ndarray:
    """Mean of the readings from ``reach[0]`` rows before to ``reach[1]`` rows
    after each row, cut off at the ends of the series; missing when all are."""
    before, after = reach
    missing = np.isnan(x)

    def total(values: np.ndarray) -> np.ndarray:
        sums = _trailing_sums(values, 0, before + 1)
        return sums + _trailing_sums(values[::-1], 1, after)[::-1] if after else sums

    sums, n = total(np.where(missing, 0.0, x)), total(~missing)
    return np.divide(sums, n, out=np.full(len(x), np.nan), where=n > 0)


def first_difference(x: np.ndarray) -> np.ndarray:
    """x(i) - x(i-1); 0 at the first row or where either value is missing."""
    d = np.diff(x, prepend=np.nan)
    return np.where(np.isnan(d), 0.0, d)


def frame_median(x: np.ndarray, width: int) -> np.ndarray:
    """Centred rolling median of the readings. pandas keeps a sorted window and
    updates it per row."""
    return pd.Series(x, dtype="float64").rolling(width, center=True, min_periods=1).median().to_numpy()


def _means(
    df: DataFrame, keys: Sequence[str], pos: str, cols: Sequence[str], reach: tuple[int, int], block: int
) -> DataFrame:
    def fn(x: Arrays) -> Arrays:
        return {c: frame_mean(x[c], reach) for c in cols}

    out = blocked_arrays(df, keys, pos, block, *reach, cols, fn, {c: DoubleType() for c in cols})
    return out.select(*df.columns)


def moving_average(
    df: DataFrame, keys: Sequence[str], pos: str, cols: Sequence[str], width: int, block: int
) -> DataFrame:
    """Replace ``cols`` by their trailing mean over ``width`` rows (NULLs skipped)."""
    check_width(width)
    return _means(df, keys, pos, cols, trailing_reach(width), block)


def centred_average(
    df: DataFrame, keys: Sequence[str], pos: str, cols: Sequence[str], width: int, block: int
) -> DataFrame:
    """Replace ``cols`` by their centred mean over ``width`` rows."""
    check_width(width)
    return _means(df, keys, pos, cols, centred_reach(width), block)


def rolling_median(
    df: DataFrame, keys: Sequence[str], pos: str, cols: Sequence[str] | str, width: int, block: int,
    out: Sequence[str] | str = "rolling_median",
) -> DataFrame:
    """Add the centred rolling medians of ``cols`` as ``out`` (one name or several)."""
    check_width(width)
    cols, outs = ([x] if isinstance(x, str) else list(x) for x in (cols, out))

    def fn(x: Arrays) -> Arrays:
        return {o: frame_median(x[c], width) for c, o in zip(cols, outs, strict=True)}

    return blocked_arrays(
        df, keys, pos, block, *centred_reach(width), cols, fn, {o: DoubleType() for o in outs}
    ).drop(BLK)


def gradient(
    df: DataFrame, keys: Sequence[str], pos: str, col: str, smooth: int, block: int
) -> DataFrame:
    """Add ``gradient`` (first difference, 0 when undefined) and
    ``gradient_smooth`` (its trailing mean over ``smooth`` rows)."""
    check_width(smooth)

    def fn(x: Arrays) -> Arrays:
        change = first_difference(x[col])
        return {"gradient": change, "gradient_smooth": frame_mean(change, trailing_reach(smooth))}

    outs = {"gradient": DoubleType(), "gradient_smooth": DoubleType()}
    return blocked_arrays(df, keys, pos, block, smooth, 0, [col], fn, outs).drop(BLK)
