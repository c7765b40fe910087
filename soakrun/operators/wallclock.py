"""Logged lines at their real date and time.

A line carries a time of day only. Its date follows from the line before it:
the clock stands for the nearest moment with that time of day. So the moments of
a file are its start plus a running sum of steps of at most half a day, which is
summed within blocks of lines and carried between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soakrun.functions.columns import SECONDS_PER_DAY, seconds_of_day
from soakrun.operators.blocks import BLK, block_of
from soakrun.operators.logs import GROUPS, group_means

_EPOCH = "1970-01-01"


def nearest_step(clock: Column, before: Column) -> Column:
    """Seconds from one time of day to the nearest moment with another, which is
    the later one if two are equally near."""
    half = SECONDS_PER_DAY // 2
    return F.pmod(clock - before + half - 1, F.lit(SECONDS_PER_DAY)) - (half - 1)


def block_starts(lines: DataFrame, block: int) -> DataFrame:
    """``begins``, the moment of the first line of each file's blocks, in seconds
    since 1970, from lines with ``file_id``, ``line_no``, ``clock`` (seconds of the
    day) and ``started`` (the file's start, in seconds since 1970)."""
    ends = _stepped(lines, block).groupBy("file_id", BLK).agg(
        F.first("started").alias("_started"),
        F.min_by("clock", "line_no").alias("_first"),
        F.max_by("clock", "line_no").alias("_last"),
        F.sum("_step").alias("_span"),
    )
    blocks = Window.partitionBy("file_id").orderBy(BLK)
    previous = F.coalesce(F.lag("_last").over(blocks), F.pmod("_started", F.lit(SECONDS_PER_DAY)))
    earlier = F.coalesce(F.sum("_span").over(blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        ends.withColumn("_jump", nearest_step(F.col("_first"), previous))
        .withColumn("_earlier", earlier)
        .withColumn("_jumps", F.sum("_jump").over(blocks.rowsBetween(Window.unboundedPreceding, 0)))
        .select("file_id", BLK, (F.col("_started") + F.col("_earlier") + F.col("_jumps")).alias("begins"))
    )


def _stepped(lines: DataFrame, block: int) -> DataFrame:
    cut = lines.withColumn(BLK, block_of(F.col("line_no"), block))
    before = F.lag("clock").over(Window.partitionBy("file_id", BLK).orderBy("line_no"))
    return cut.withColumn("_step", F.coalesce(nearest_step(F.col("clock"), before), F.lit(0)))


def logged_seconds(lines: DataFrame, files: DataFrame, block: int) -> DataFrame:
    """One row per rig and second with a logged line: ``rig_id``, ``moment`` (seconds
    since 1970), ``lines`` and the mean of each channel group.

    ``files`` have ``name_time``, the start that their name tells; files without
    one and lines without a clock are left out."""
    timed = files.where(F.col("name_time").isNotNull() & F.col("header").isNotNull())
    start = F.col("name_time")
    day = F.datediff(start.cast("date"), F.lit(_EPOCH).cast("date")).cast("long")
    started = day * SECONDS_PER_DAY + F.hour(start) * 3600 + F.minute(start) * 60 + F.second(start)
    origins = timed.select("file_id", "rig_id", started.alias("started"))
    clocked = lines.withColumn("clock", seconds_of_day(F.try_element_at("cells", F.lit(1)))).where(
        F.col("clock").isNotNull()
    )
    starts = block_starts(clocked.select("file_id", "line_no", "clock").join(origins, "file_id"), block)
    so_far = Window.partitionBy("file_id", BLK).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    dated = (
        _stepped(group_means(clocked, timed, extra=["clock"]), block)
        .withColumn("_since", F.sum("_step").over(so_far))
        .join(starts, ["file_id", BLK])
        .join(origins, "file_id")
        .withColumn("moment", F.col("begins") + F.col("_since"))
    )
    return dated.groupBy("rig_id", "moment").agg(
        F.count("*").alias("lines"), *[F.avg(name).alias(f"{name}_temp") for name, _ in GROUPS]
    )


def with_gaps(seconds: DataFrame, block: int) -> DataFrame:
    """Rows of :func:`logged_seconds` with ``logged_at`` for ``moment``, and
    ``gap_seconds``, the seconds without a line since the rig's previous row (NULL
    on its first)."""
    cut = seconds.withColumn(BLK, block_of(F.col("moment"), block))
    blocks = Window.partitionBy("rig_id").orderBy(BLK)
    carried = cut.groupBy("rig_id", BLK).agg(F.max("moment").alias("_last"))
    carried = carried.select("rig_id", BLK, F.lag("_last").over(blocks).alias("_carried"))
    within = Window.partitionBy("rig_id", BLK).orderBy("moment")
    previous = F.coalesce(F.lag("moment").over(within), F.col("_carried"))
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return cut.join(carried, ["rig_id", BLK]).select(
        "rig_id",
        (epoch + F.make_dt_interval(secs=F.col("moment").cast("decimal(18,6)"))).alias("logged_at"),
        "lines",
        *[f"{name}_temp" for name, _ in GROUPS],
        (F.col("moment") - previous - 1).alias("gap_seconds"),
    )
