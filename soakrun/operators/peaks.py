"""Peaks of a long series: local maxima that stand apart and rise enough above
their surroundings, found block by block."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from soakrun.operators.blocks import BLK, block_of, blocked, last_where_many


def local_maxima(rows: DataFrame, keys: Sequence[str], pos: str, col: str, height: float, block: int) -> DataFrame:
    """``keys``, ``peak`` and ``level`` of every maximum of at least ``height``. A
    flat top counts once, at its middle row (the earlier of two). The ends of a
    series are no maxima."""

    def fn(h: DataFrame, base: WindowSpec) -> DataFrame:
        return h.withColumns({"_before": F.lag(col).over(base), "_after": F.lead(col).over(base)})

    steps = blocked(rows.select(*keys, pos, col), keys, pos, block, 1, 1, fn)
    changed = F.col("_before").isNull() | (F.col(col) != F.col("_before"))
    rose = F.coalesce(F.col(col) > F.col("_before"), F.lit(False))
    flat = last_where_many(steps, keys, pos, {"_flat": (changed, F.struct(F.col(pos).alias("first"), rose.alias("rose")))})
    tops = flat.filter((F.col(col) >= height) & (F.col("_after") < F.col(col)) & F.col("_flat.rose"))
    middle = F.floor((F.col("_flat.first") + F.col(pos)) / 2)
    return tops.select(*keys, middle.alias("peak"), F.col(col).alias("level"))


def spaced_peaks(peaks: DataFrame, keys: Sequence[str], distance: int, block: int) -> DataFrame:
    """The peaks left when each, from the highest down (the later of equal ones
    first), removes all others fewer than ``distance`` positions away.

    Peaks nearer than that to the one before form a chain, and every chain is
    thinned out by itself."""

    def fn(h: DataFrame, base: WindowSpec) -> DataFrame:
        return h.withColumn("_gap", F.col("peak") - F.lag("peak").over(base))

    near = blocked(peaks, keys, "peak", block, distance, 0, fn)
    opens = F.col("_gap").isNull() | (F.col("_gap") >= distance)
    chains = last_where_many(near, keys, "peak", {"_chain": (opens, F.col("peak"))})

    def thin_out(chain: pd.DataFrame) -> pd.DataFrame:
        chain = chain.sort_values("peak", ignore_index=True)
        at, kept = chain["peak"].to_numpy(), np.ones(len(chain), dtype=bool)
        for i in np.lexsort([-at, -chain["level"].to_numpy()]):
            if kept[i]:
                kept[slice(*np.searchsorted(at, [at[i] - distance + 1, at[i] + distance]))] = False
                kept[i] = True
        return chain[kept]

    columns = [*keys, "peak", "level"]
    schema = ", ".join(f"`{c}` {peaks.schema[c].dataType.simpleString()}" for c in columns)
    thinned = chains.select(*columns, "_chain").groupBy(*keys, "_chain")
    return thinned.applyInPandas(lambda chain: thin_out(chain[columns]), schema)


def prominences(peaks: DataFrame, rows: DataFrame, keys: Sequence[str], pos: str, col: str, block: int) -> DataFrame:
    """``peaks`` with ``prominence``: how far a peak stands above the higher of two
    minima, one per side, each taken up to the nearest row above the peak or the
    end of the series.

    Each side is searched in the peak's own block first. If no row there is higher,
    a table of every block's extremes names the block to search instead."""
    rows = rows.select(*keys, block_of(F.col(pos), block).alias(BLK), F.col(pos).alias("_at"), F.col(col).alias("_value"))
    found = F.lit(False).alias("found")
    sides = peaks.select(
        *keys, block_of(F.col("peak"), block).alias(BLK), "peak", "level",
        F.explode(F.array(F.lit(-1), F.lit(1))).alias("side"), F.col("level").alias("low"), found,
    )
    columns = sides.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sides.schema.fields)

    def lowest(side, at: np.ndarray, start: int, high: np.ndarray, low: np.ndarray) -> tuple[float, int]:
        """The minimum on one side of ``start`` up to the first entry above the
        peak, and that entry (-1 if there is none)."""
        order = np.flatnonzero(at > start) if side.side > 0 else np.flatnonzero(at < start)[::-1]
        above = np.flatnonzero(high[order] > side.level)
        within = order[: above[0]] if len(above) else order
        return min(side.low, low[within].min(initial=np.inf)), order[above[0]] if len(above) else -1

    def search_rows(sides: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_at")
        at, value = rows["_at"].to_numpy(), rows["_value"].to_numpy()
        ends = [lowest(side, at, side.peak, value, value) for side in sides.itertuples()]
        return sides.assign(low=[low for low, _ in ends], found=[end >= 0 for _, end in ends])[columns]

    def search_blocks(sides: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values(BLK)
        at, high, low = (blocks[c].to_numpy() for c in (BLK, "_high", "_low"))
        own = sides[BLK].to_numpy()
        ends = [lowest(side, at, start, high, low) for side, start in zip(sides.itertuples(), own, strict=True)]
        end = np.array([end for _, end in ends], dtype=int)
        sides[BLK] = np.where(end >= 0, at[end], own)
        return sides.assign(low=[low for low, _ in ends], found=end >= 0)[columns]

    by_block = rows.groupBy(*keys, BLK)
    near = sides.groupBy(*keys, BLK).cogroup(by_block).applyInPandas(search_rows, schema)
    extremes = by_block.agg(F.max("_value").alias("_high"), F.min("_value").alias("_low")).groupBy(*keys)
    beyond = near.filter(~F.col("found")).groupBy(*keys).cogroup(extremes).applyInPandas(search_blocks, schema)
    far = beyond.filter("found").groupBy(*keys, BLK).cogroup(by_block).applyInPandas(search_rows, schema)
    ended = near.filter("found").unionByName(beyond.filter(~F.col("found"))).unionByName(far)
    return ended.groupBy(*keys, "peak", "level").agg((F.col("level") - F.max("low")).alias("prominence"))
