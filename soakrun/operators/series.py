"""The master series: one clean, de-duplicated, ordered sample row per
rig and sample number, with a dense 0-based position ``seq``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soakrun.functions.columns import clean_reading
from soakrun.operators.blocks import block_of

KEYS = ["rig_id"]
# The four channel-group temperatures of the master table.
TEMPS = ["coated_a_temp", "coated_b_temp", "bare_a_temp", "bare_b_temp"]
# Column order of the stored master table.
STORED = ["rig_id", "coated_b_temp", "coated_a_temp", "bare_a_temp", "bare_b_temp", "source_file", "index_sample", "time"]
SERIES = ["rig_id", "seq", "index_sample", "source_file", "time", *TEMPS]
# Of several copies of a sample, the one that sorts first by these counts, NULLs last.
COPY_ORDER = ["source_file", "coated_b_temp", "coated_a_temp", "bare_a_temp", "bare_b_temp", "time"]


def clean_samples(samples: DataFrame) -> DataFrame:
    """Stored master rows with NaN and infinite readings as NULL."""
    return samples.select("rig_id", "index_sample", "source_file", "time", *[clean_reading(c).alias(c) for c in TEMPS])


def samples_in_order(samples: DataFrame) -> DataFrame:
    """The rows of :func:`master_series` in stored form, without ``seq``, sorted by
    rig and sample number within and across partitions.

    Rows are shuffled once: ranges of (rig, sample) hold all copies of a sample."""
    ranges = clean_samples(samples).where("rig_id IS NOT NULL").repartitionByRange("rig_id", "index_sample")
    w = Window.partitionBy("rig_id", "index_sample").orderBy(*[F.col(c).asc_nulls_last() for c in COPY_ORDER])
    first = ranges.withColumn("_copy", F.row_number().over(w)).where("_copy = 1 OR index_sample IS NULL")
    return first.select(*STORED).sortWithinPartitions("rig_id", "index_sample")


def master_series(samples: DataFrame, block: int) -> DataFrame:
    """De-duplicate the stored master rows and number each rig's samples.

    Copies of one (rig_id, index_sample) keep the copy that sorts first by
    source_file, coated_b, coated_a, bare_a, bare_b (NULLs last, NaN as
    NULL). ``seq`` is the rank of index_sample within the rig.

    Work is partitioned by (rig, index_sample block): each block ranks its
    own samples and adds the sample counts of the rig's earlier blocks from
    a one-row-per-block table, so a rig of any length spreads over tasks.
    """
    df = clean_samples(samples).withColumn(
        "_iblk", F.coalesce(block_of(F.col("index_sample"), block), F.lit(-1).cast("long"))
    )
    order = [F.col("index_sample"), *[F.col(c).asc_nulls_last() for c in COPY_ORDER]]
    w = Window.partitionBy("rig_id", "_iblk").orderBy(*order)
    df = (
        df.repartition("rig_id", "_iblk")
        .withColumn("_prev", F.lag("index_sample").over(w))
        .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("index_sample")))
        .withColumn("_local", F.row_number().over(Window.partitionBy("rig_id", "_iblk").orderBy("index_sample")))
    )
    counts = df.groupBy("rig_id", "_iblk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("rig_id").orderBy("_iblk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("rig_id", "_iblk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    # _iblk is never NULL, so both branches read one and the same shuffle
    out = df.join(offsets, ["rig_id", "_iblk"]).withColumn("seq", F.col("_off") + F.col("_local") - 1)
    return out.select(*SERIES)
