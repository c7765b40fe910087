"""Repair of a master table: lost files come back, repeated samples go, and late
files take their place in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soakrun.functions.columns import clock_from_index
from soakrun.operators.blocks import block_of, number_rows
from soakrun.operators.logs import candidates, name_checks
from soakrun.operators.series import STORED


def lost_files(files: DataFrame, master: DataFrame) -> DataFrame:
    """Current files with a valid name and a header of which the master table
    holds no row, whether or not they were recorded as ingested."""
    stored = master.select("rig_id", F.col("source_file").alias("file_name")).distinct()
    readable = name_checks(candidates(files)).filter(F.col("valid") & F.col("header").isNotNull())
    return readable.join(stored, ["rig_id", "file_name"], "left_anti")


# Stored readings may be rounded to three decimals.
ROUNDING = 0.0005
TEMPERATURES = ["coated_a", "coated_b", "bare_a", "bare_b"]


def compared_copies(series: DataFrame, kept: DataFrame, files: DataFrame, block: int) -> DataFrame:
    """Per file, the rows that a master series holds of it against the lines
    (``kept``) that an ingest of its present copy would keep.

    The n-th stored row is set against the n-th kept line. ``missing`` counts the
    lines beyond the stored rows, ``differing`` the pairs whose temperatures differ
    by more than rounding."""
    readings = F.struct(*TEMPERATURES)
    stored = series.withColumnsRenamed({"source_file": "file_name"} | {f"{t}_temp": t for t in TEMPERATURES}).join(
        files.select("file_id", "rig_id", "file_name"), ["rig_id", "file_name"]
    )
    both = stored.select("file_id", F.lit(True).alias("_stored"), F.col("index_sample").alias("_at"), readings.alias("_row"))
    both = both.unionByName(
        kept.select("file_id", F.lit(False).alias("_stored"), F.col("line_no").alias("_at"), readings.alias("_row"))
    ).withColumn("_piece", block_of(F.col("_at"), block))
    placed = number_rows(both, ["file_id", "_stored"], ["_at"], ["_piece"], "_n")
    pairs = placed.groupBy("file_id", "_n").agg(
        F.max(F.when(F.col("_stored"), F.col("_row"))).alias("_old"),
        F.max(F.when(~F.col("_stored"), F.col("_row"))).alias("_new"),
    )
    differs = F.lit(False)
    for t in TEMPERATURES:
        old, new = F.col(f"_old.{t}"), F.col(f"_new.{t}")
        differs |= (old.isNull() != new.isNull()) | F.coalesce(F.abs(old - new) > F.lit(ROUNDING), F.lit(False))
    paired = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    counts = pairs.groupBy("file_id").agg(
        F.count("_old").alias("stored"), F.count("_new").alias("current"), F.count_if(paired & differs).alias("differing")
    )
    return files.join(counts, "file_id").select(
        "rig_id", "file_id", "file_name", "stored", "current",
        F.greatest(F.col("current") - F.col("stored"), F.lit(0)).alias("missing"), "differing",
    )


def renumbered(series: DataFrame, recovered: DataFrame, block: int) -> DataFrame:
    """Stored samples (a master series) and recovered lines (cleaned group means)
    in one table of master rows.

    Per rig, rows follow each other by source file, whose name holds its start
    time, and within a file by their old sample number or line. They are numbered
    from 0 without gaps, and the clock text follows the new numbers."""
    temps = ["coated_a", "coated_b", "bare_a", "bare_b"]
    stored = series.select("rig_id", "source_file", F.col("index_sample").alias("_at"), *[f"{t}_temp" for t in temps])
    found = recovered.select(
        "rig_id", F.col("file_name").alias("source_file"), F.col("line_no").alias("_at"),
        *[F.col(t).alias(f"{t}_temp") for t in temps],
    )
    rows = stored.unionByName(found).withColumn("_piece", block_of(F.col("_at"), block))
    rows = number_rows(rows, ["rig_id"], ["_at"], ["source_file", "_piece"], "index_sample", start=0)
    return rows.withColumn("time", clock_from_index("index_sample")).select(*STORED)
