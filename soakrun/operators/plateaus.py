"""Plateau detection: trend flags, stable runs, recent rises and segments.

A plateau (stable segment) is a maximal run of rows whose smoothed gradient
stays inside a band, long enough, preceded by a rising gradient within a
lookback, and whose reading did not drift too far between its ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType

from soakrun.operators.blocks import BLK, Arrays, block_of, blocked_arrays, last_where_many, number_rows
from soakrun.operators.windows import centred_reach, check_width, first_difference, frame_mean, trailing_reach


@dataclass(frozen=True)
class Detector:
    """Settings of the plateau detector.

    smooth: trailing mean width applied to the reading before differencing.
    gradient: width of the mean taken over the first differences.
    centred: centred gradient frame when true, trailing when false.
    stable / rise: |g| < stable marks a stable row, g > rise a rising one.
    min_length: shortest accepted run. lookback: how far before a run's
    start a rising row may lie. drift: largest |x(end) - x(start)|, or None
    for no drift test.
    """

    smooth: int = 30
    gradient: int = 30
    centred: bool = True
    stable: float = 0.02
    min_length: int = 120
    rise: float = 0.07
    lookback: int = 600
    drift: float | None = 1.8

    def gradient_reach(self) -> tuple[int, int]:
        """Rows before and after a position that its gradient is averaged over."""
        return (centred_reach if self.centred else trailing_reach)(self.gradient)

    def reach(self) -> tuple[int, int]:
        """Rows before and after a position that its flags depend on."""
        before, after = self.gradient_reach()
        return trailing_reach(self.smooth)[0] + 1 + before, after


# The live report's settings (applied after a 120-row trailing mean).
LIVE_REPORT = Detector(smooth=90, gradient=120, centred=True, stable=0.02, min_length=300, rise=0.15, lookback=600, drift=1.8)
# The library defaults, with the smoothing width its own comment asks for.
DEFAULTS = Detector(smooth=30, gradient=30, centred=True, stable=0.02, min_length=120, rise=0.07, lookback=600, drift=1.8)
# The notebook detector: trailing gradient frame, no drift test.
NOTEBOOK = Detector(smooth=30, gradient=30, centred=False, stable=0.02, min_length=120, rise=0.07, lookback=600, drift=None)


# Columns that a step reads and replaces, the step, and how far it reaches.
Pre = tuple[Sequence[str], Callable[[Arrays], Arrays], tuple[int, int]]


def smoothing_pre(cols: Sequence[str], width: int) -> Pre:
    """A pre-step replacing ``cols`` by their trailing mean over ``width`` rows."""
    check_width(width)
    reach = trailing_reach(width)
    return cols, lambda x: {c: frame_mean(x[c], reach) for c in cols}, reach


def trend_flags(
    series: DataFrame, keys: Sequence[str], pos: str, col: str, det: Detector, block: int, pre: Pre | None = None
) -> DataFrame:
    """Per row ``g``, ``stable`` and ``rising`` for ``col``; keeps ``_blk``.
    ``stretch`` numbers the stretches of rows in a block that are alike in both flags.

    ``pre`` is an optional step evaluated first in the same blocked pass, such
    as a smoothing of the input columns; its reach is added to the detector's.
    """
    check_width(det.smooth)
    check_width(det.gradient)
    cols, step, (pb, pa) = pre or ([], dict, (0, 0))
    before, after = det.reach()
    smooth, gradient, stable, rise = trailing_reach(det.smooth), det.gradient_reach(), det.stable, det.rise

    def fn(x: Arrays) -> Arrays:
        new = step({c: x[c] for c in cols})
        g = frame_mean(first_difference(frame_mean(new.get(col, x[col]), smooth)), gradient)
        flags = {"stable": np.abs(g) < stable, "rising": g > rise}
        changes = np.diff(flags["stable"], prepend=False) | np.diff(flags["rising"], prepend=False)
        return new | flags | {"g": g, "stretch": np.cumsum(changes)}

    outs = {c: DoubleType() for c in cols} | {
        "g": DoubleType(), "stable": BooleanType(), "rising": BooleanType(), "stretch": LongType()
    }
    return blocked_arrays(series, keys, pos, block, before + pb, after + pa, [*{*cols, col}], fn, outs)


def stretches(
    flags: DataFrame, keys: Sequence[str], pos: str, col: str, means: dict[str, Column], highest: dict[str, Column]
) -> DataFrame:
    """One row per stretch of :func:`trend_flags`: bounds, length, endpoint readings
    and what :func:`stretch_runs` needs for the ``means`` and ``highest`` values of
    runs. Each map task collapses its stretches before the shuffle."""
    return flags.groupBy(*keys, BLK, "stretch", "stable", "rising").agg(
        F.min(pos).alias("start"),
        F.max(pos).alias("end"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("index_sample", pos).alias("first_index"),
        F.max_by("index_sample", pos).alias("last_index"),
        F.min_by(col, pos).alias("x_start"),
        F.max_by(col, pos).alias("x_end"),
        *[agg(x).alias(f"{name}_{part}") for name, x in means.items() for part, agg in (("sum", F.sum), ("n", F.count))],
        *[F.max(x).alias(name) for name, x in highest.items()],
    )


def stretch_runs(
    parts: DataFrame, keys: Sequence[str], means: Iterable[str], highest: Iterable[str]
) -> DataFrame:
    """The run table, put together from stretches, with ``means`` and ``highest``."""
    df = last_where_many(parts, keys, "start", {
        "_last_unstable": (~F.col("stable"), F.col("end")),
        "_rise": (F.col("rising"), F.col("end")),
    })
    df = df.filter("stable").withColumns({
        "run_start": F.coalesce(F.col("_last_unstable") + 1, F.lit(0).cast("long")),
        "rise_pos": F.when(F.col("rising"), F.col("start")).otherwise(F.col("_rise")),
    })
    return df.groupBy(*keys, "run_start").agg(
        F.max("end").alias("run_end"),
        F.sum("n_rows").alias("n_rows"),
        F.min_by("first_index", "start").alias("first_index"),
        F.max_by("last_index", "start").alias("last_index"),
        F.min_by("x_start", "start").alias("x_start"),
        F.max_by("x_end", "start").alias("x_end"),
        F.min_by("rise_pos", "start").alias("rise_pos"),
        *[F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(name) for name in means],
        *[F.max(name).alias(name) for name in highest],
    )


def with_runs(flags: DataFrame, keys: Sequence[str], pos: str) -> DataFrame:
    """Add ``run_start``: the first position of the stable run holding each
    stable row (NULL on other rows), and ``rise_pos`` / ``rise_index``: the
    position and index_sample of the latest rising row at or before it."""
    df = last_where_many(flags, keys, pos, {
        "_last_unstable": (~F.col("stable"), F.col(pos)),
        "_rise": (F.col("rising"), F.struct(F.col(pos).alias("p"), F.col("index_sample").alias("i"))),
    })
    df = df.withColumn(
        "run_start",
        F.when(F.col("stable"), F.coalesce(F.col("_last_unstable") + 1, F.lit(0).cast("long"))),
    ).drop("_last_unstable")
    return df.withColumn("rise_pos", F.col("_rise.p")).withColumn("rise_index", F.col("_rise.i")).drop("_rise")


def run_table(runs: DataFrame, keys: Sequence[str], pos: str, col: str) -> DataFrame:
    """One row per stable run: bounds, length, endpoint readings and the
    latest rise at or before its start. Partial aggregation collapses each
    run inside every map task before the shuffle."""
    stable = runs.filter(F.col("stable"))
    return stable.groupBy(*keys, "run_start").agg(
        F.max(pos).alias("run_end"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("index_sample", pos).alias("first_index"),
        F.max_by("index_sample", pos).alias("last_index"),
        F.min_by(col, pos).alias("x_start"),
        F.max_by(col, pos).alias("x_end"),
        F.min_by("rise_pos", pos).alias("rise_pos"),
        F.min_by("rise_index", pos).alias("rise_index"),
        F.min_by("time", pos).alias("first_time"),
        F.max_by("time", pos).alias("last_time"),
    )


def had_rise(det: Detector) -> F.Column:
    """Whether a rising row lies within the detector's lookback before a run."""
    earliest = F.greatest(F.col("run_start") - F.lit(det.lookback), F.lit(0))
    return F.coalesce(F.col("rise_pos") >= earliest, F.lit(False))


def refusal(det: Detector) -> F.Column:
    """The first test that a run of the run table fails, NULL if it is a plateau."""
    reason = F.when(F.col("n_rows") < F.lit(det.min_length), "too_short").when(~had_rise(det), "no_recent_rise")
    if det.drift is not None:
        reason = reason.when(F.abs(F.col("x_end") - F.col("x_start")) > F.lit(det.drift), "drift")
    return reason


def accepted(runs: DataFrame, det: Detector) -> DataFrame:
    """Filter a run table to the detector's accepted segments."""
    return runs.filter(refusal(det).isNull())


def number_by_start(df: DataFrame, keys: Sequence[str], out: str, block: int) -> DataFrame:
    """Number runs 1, 2, ... per series in start order."""
    df = df.withColumn("_sblk", block_of(F.col("run_start"), block))
    return number_rows(df, keys, ["run_start"], ["_sblk"], out).drop("_sblk")


def series_max(series: DataFrame, keys: Sequence[str], col: str, out: str = "marker") -> DataFrame:
    """Largest non-NULL value of ``col`` per series (the chart marker level)."""
    return series.groupBy(*keys).agg(F.max(col).alias(out))


def by_block(segs: DataFrame, block: int) -> DataFrame:
    """Segments repeated for each block they cover, numbered in ``_blk``. Joined
    on it, rows stay spread over tasks however long a segment is."""
    blocks = F.sequence(block_of(F.col("run_start"), block), block_of(F.col("run_end"), block))
    return segs.withColumn(BLK, F.explode(blocks))


__all__ = [
    "Detector", "LIVE_REPORT", "DEFAULTS", "NOTEBOOK", "Pre", "smoothing_pre", "trend_flags", "stretches", "stretch_runs", "with_runs", "run_table",
    "had_rise", "refusal", "accepted", "number_by_start", "series_max", "by_block",
]
