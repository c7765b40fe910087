"""Blocked evaluation of row windows along long ordered series.

A window partitioned by series key alone puts a whole series into one task;
one rig can hold a large share of all samples, so that does not scale.
Instead every series is cut into blocks of ``block`` consecutive positions.
Each row is copied into the neighbouring blocks whose windows reach it (the
halo), windows are evaluated per (key, block), and only each block's own
rows are kept. Running state that has unbounded reach (the last position
where a condition held, a running count) is carried between blocks through
a small table with one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

# Columns of one block in order of position; a missing reading is NaN.
Arrays = dict[str, np.ndarray]

BLK = "_blk"
CORE = "_core"


def block_of(pos: Column, block: int) -> Column:
    """Block number of a position (floor division, valid for negatives)."""
    return F.floor(pos / F.lit(block)).cast("long")


def with_halo(df: DataFrame, pos: str, block: int, before: int, after: int) -> DataFrame:
    """Copy each row into every block whose window frames can reach it.

    A block b owns positions [b*block, (b+1)*block) and needs the rows from
    ``before`` positions earlier to ``after`` positions later.
    """
    if before < 0 or after < 0:
        raise ValueError("halo reach cannot be negative")
    p = F.col(pos)
    lo = block_of(p - F.lit(after), block)
    hi = block_of(p + F.lit(before), block)
    return (
        df.withColumn(BLK, F.explode(F.sequence(lo, hi)))
        .withColumn(CORE, block_of(p, block) == F.col(BLK))
    )


def blocked(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    block: int,
    before: int,
    after: int,
    fn: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Evaluate ``fn`` with windows over ``(keys, block)`` ordered by ``pos``.

    ``fn`` receives the halo-extended frame and the base window spec, adds
    its window columns, and must not reach further than ``before`` rows back
    or ``after`` rows ahead in total (chained windows add their reach).
    The result keeps each row once, with the block number in ``_blk`` so a
    following block-local step can reuse the same partitioning.
    """
    halo = with_halo(df, pos, block, before, after)
    base = Window.partitionBy(*keys, BLK).orderBy(pos)
    return fn(halo, base).filter(F.col(CORE)).drop(CORE)


def blocked_arrays(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    block: int,
    before: int,
    after: int,
    cols: Sequence[str],
    fn: Callable[[Arrays], Arrays],
    outs: dict[str, DataType],
) -> DataFrame:
    """Like :func:`blocked` for frames of many rows, which numpy adds up much
    faster than a window: ``fn`` takes the arrays of ``cols`` in one
    halo-extended block and returns those of ``outs``, new or replaced columns.
    All other columns of ``df`` are handed through, so leave out what is not needed."""
    halo = with_halo(df, pos, block, before, after)
    kept = [f for f in halo.schema.fields if f.name not in {CORE, *outs}]
    names = [f.name for f in kept]
    schema = StructType([*kept, *(StructField(name, kind) for name, kind in outs.items())])

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(pos)
        new = fn({c: rows[c].to_numpy() for c in cols})
        arrays = [*(rows[n] for n in names), *(pa.array(new[n], from_pandas=True) for n in outs)]
        return pa.table(arrays, names=[*names, *outs]).filter(rows[CORE])

    return halo.groupBy(*keys, BLK).applyInArrow(run, schema)


def last_where_many(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    specs: dict[str, tuple[Column, Column]],
) -> DataFrame:
    """For each row and each output in ``specs`` (output -> (condition,
    value)): ``value`` at the latest row (by ``pos``) at or before it where
    ``condition`` holds, across the whole series; NULL when none.

    ``df`` must carry the block column ``_blk`` from :func:`blocked`. Within
    a block this is a running max; earlier blocks contribute through a
    one-row-per-block carry table. One running window, one
    per-block aggregate, one carry window and one join serve all of them."""
    tags = {out: F.when(cond, F.struct(F.col(pos).alias("p"), val.alias("v"))) for out, (cond, val) in specs.items()}
    tagged = df.withColumns({f"_lw_{o}": t for o, t in tags.items()})
    running = Window.partitionBy(*keys, BLK).orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = tagged.withColumns({f"_lwl_{o}": F.max(f"_lw_{o}").over(running) for o in specs})
    per_block = tagged.groupBy(*keys, BLK).agg(*[F.max(f"_lw_{o}").alias(f"_lwb_{o}") for o in specs])
    earlier = Window.partitionBy(*keys).orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, BLK, *[F.max(f"_lwb_{o}").over(earlier).alias(f"_lwc_{o}") for o in specs])
    joined = tagged.join(carry, [*keys, BLK], "left")
    joined = joined.withColumns(
        {o: F.coalesce(F.col(f"_lwl_{o}"), F.col(f"_lwc_{o}")).getField("v") for o in specs}
    )
    return joined.drop(*[f"{p}{o}" for o in specs for p in ("_lw_", "_lwl_", "_lwc_")])


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block_cols: Sequence[str],
    out: str,
    start: int = 1,
) -> DataFrame:
    """Consecutive numbers per ``keys`` in ``order``, without a per-key task.

    ``block_cols`` must be monotone in ``order`` (they cut each key's rows
    into ordered pieces). Rows are numbered inside each piece and offset by
    the row counts of earlier pieces, taken from a one-row-per-piece table.
    """
    counts = df.groupBy(*keys, *block_cols).agg(F.count(F.lit(1)).alias("_nr_n"))
    earlier = Window.partitionBy(*keys).orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, *block_cols, F.coalesce(F.sum("_nr_n").over(earlier), F.lit(0)).alias("_nr_off"))
    local = Window.partitionBy(*keys, *block_cols).orderBy(*order)
    numbered = df.join(offsets, [*keys, *block_cols], "inner")
    return numbered.withColumn(out, F.col("_nr_off") + F.row_number().over(local) + F.lit(start - 1)).drop(
        "_nr_off"
    )
