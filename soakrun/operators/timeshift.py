"""How many rows one logger runs early or late against another.

Every allowed shift is tried. A task holds a block of the main logger's rows
and the second logger's rows that any shift can set against them, and returns
one row of sums per shift, so the work grows with the readings and no reading
is copied once per shift.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soakrun.operators.blocks import BLK, block_of, with_halo


def shift_sums(main: DataFrame, check: DataFrame, reach: int, block: int) -> DataFrame:
    """Per ``rig_id``, ``pair_no`` and ``shift`` from -reach to reach at which rows
    meet: ``met`` rows, ``pairs`` with both readings and the sum ``away`` of
    their absolute differences. Main row r meets check row r + shift.

    Both inputs have ``rig_id``, ``pair_no``, ``row_no`` and ``reading``."""

    def compare(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        sums = []
        if len(ours) and len(theirs):
            first, size = ours["row_no"].min(), ours["row_no"].max() - ours["row_no"].min() + 1
            a, has_a = _laid_out(ours, first, size)
            b, has_b = _laid_out(theirs, first - reach, size + 2 * reach)
            for at in range(2 * reach + 1):
                met = np.count_nonzero(has_a & has_b[at : at + size])
                if met:
                    away = np.abs(b[at : at + size] - a)
                    both = ~np.isnan(away)
                    sums.append((at - reach, met, np.count_nonzero(both), away[both].sum()))
        out = pd.DataFrame(sums, columns=["shift", "met", "pairs", "away"])
        one = ours if len(ours) else theirs
        return out.assign(rig_id=one["rig_id"].iloc[0], pair_no=one["pair_no"].iloc[0])

    keys = ["rig_id", "pair_no", BLK]
    columns = [*keys, "row_no", "reading"]
    ours = main.withColumn(BLK, block_of(F.col("row_no"), block)).select(columns)
    theirs = with_halo(check, "row_no", block, reach, reach).select(columns)
    schema = "rig_id long, pair_no int, shift long, met long, pairs long, away double"
    found = ours.groupBy(keys).cogroup(theirs.groupBy(keys)).applyInPandas(compare, schema)
    return found.groupBy("rig_id", "pair_no", "shift").agg(
        F.sum("met").alias("met"), F.sum("pairs").alias("pairs"), F.sum("away").alias("away")
    )


def _laid_out(rows: pd.DataFrame, first: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Readings of the rows from ``first`` on by position, and which rows exist."""
    place = rows["row_no"].to_numpy() - first
    inside = (place >= 0) & (place < size)
    readings, exists = np.full(size, np.nan), np.zeros(size, dtype=bool)
    readings[place[inside]] = rows["reading"].to_numpy(dtype=float)[inside]
    exists[place[inside]] = True
    return readings, exists


def best_shifts(main: DataFrame, check: DataFrame, reach: int, block: int) -> DataFrame:
    """Per ``rig_id`` and ``pair_no``: ``shift``, the ``pairs`` compared at it and
    their ``mean_abs_diff``. A rig's shift has the smallest mean difference over
    all its pairs, among those at which at least half of the shorter logger's
    rows meet a row; ties go to the smallest shift, then to the positive one.
    Rigs with nothing to compare have no row."""
    sums = shift_sums(main, check, reach, block)

    def rows(readings: DataFrame, name: str) -> DataFrame:
        # each row is there for every pair, so any pair tells their number
        per_pair = readings.groupBy("rig_id", "pair_no").agg(F.count("*").alias("n"))
        return per_pair.groupBy("rig_id").agg(F.max("n").alias(name))

    shorter = rows(main, "ours").join(rows(check, "theirs"), "rig_id").select(
        "rig_id", F.least("ours", "theirs").alias("shorter")
    )
    size = F.abs("shift")
    rank = Window.partitionBy("rig_id").orderBy(F.round(F.col("away") / F.col("pairs"), 10), size, F.desc("shift"))
    best = (
        sums.groupBy("rig_id", "shift")
        .agg(F.max("met").alias("met"), F.sum("pairs").alias("pairs"), F.sum("away").alias("away"))
        .join(shorter, "rig_id")
        .where((2 * F.col("met") >= F.col("shorter")) & (F.col("pairs") > 0))
        .withColumn("rank", F.row_number().over(rank))
        .where("rank = 1")
        .select("rig_id", "shift")
    )
    return sums.join(best, ["rig_id", "shift"]).select(
        "rig_id", "pair_no", "shift", "pairs",
        F.try_divide("away", "pairs").alias("mean_abs_diff"),
    )
