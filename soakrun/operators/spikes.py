"""Spike detection: upward jumps over a fixed row lag, and where they start."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from soakrun.operators.blocks import BLK, blocked


def detect(
    df: DataFrame, keys: Sequence[str], pos: str, col: str, window: int, threshold: float, block: int
) -> DataFrame:
    """Add ``window_change`` = x(i) - x(i - window) (NULL when that row is
    absent or either is NULL), ``event`` = window_change > threshold (false
    when NULL; falls never count) and ``start`` = event whose previous row's
    event is false or absent. Positions are row positions along ``pos``."""
    if window < 1:
        raise ValueError("spike window must be at least 1 row")

    def fn(h: DataFrame, base: WindowSpec) -> DataFrame:
        prior = F.lag(F.struct(F.col(pos).alias("p"), F.col(col).alias("x")), window).over(base)
        change = F.when(prior["p"] == F.col(pos) - window, F.col(col) - prior["x"])
        h = h.withColumn("window_change", change)
        h = h.withColumn("event", F.coalesce(F.col("window_change") > F.lit(threshold), F.lit(False)))
        prev = F.lag(F.struct(F.col(pos).alias("p"), F.col("event").alias("e")), 1).over(base)
        was = F.coalesce(F.when(prev["p"] == F.col(pos) - 1, prev["e"]), F.lit(False))
        return h.withColumn("start", F.col("event") & ~was)

    return blocked(df, keys, pos, block, window + 1, 0, fn).drop(BLK)
