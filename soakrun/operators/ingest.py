"""Incremental ingest of logger files into master-series rows.

Per rig, the files not yet in the ledger that pass the name and header
checks are read in order; each line's channel groups are averaged; lines
whose coated_b group is missing or strays from its 20-line centred median
are dropped (the median never crosses a file boundary); kept lines are
numbered consecutively after the rig's largest stored sample number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soakrun.functions.columns import clock_from_index
from soakrun.operators.blocks import block_of, number_rows
from soakrun.operators.logs import group_means, refusal, unprocessed
from soakrun.operators.outliers import median_test
from soakrun.operators.series import STORED

MEDIAN_WIDTH = 20
MEDIAN_THRESHOLD = 5.0


def accepted_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Unprocessed files an ingest run accepts (valid name, with a header),
    header-only files included."""
    return refusal(unprocessed(files, ledger)).filter(F.col("reason").isNull()).drop("reason")


def rejected_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Unprocessed files an ingest run refuses, with the reason."""
    return refusal(unprocessed(files, ledger)).filter(F.col("reason").isNotNull()).select(
        "rig_id", "file_id", "file_name", "reason"
    )


def next_index(master: DataFrame) -> DataFrame:
    """Per rig, the first free sample number: 1 + the largest stored one."""
    return master.groupBy("rig_id").agg((F.max("index_sample") + 1).alias("next_index"))


def cleaned_lines(lines: DataFrame, files: DataFrame, block: int) -> DataFrame:
    """Group means of every line of ``files`` with the per-file median test."""
    means = group_means(lines, files, extra=["rig_id", "file_name"])
    return median_test(means, ["file_id"], "line_no", "coated_b", MEDIAN_WIDTH, MEDIAN_THRESHOLD, block)


def number_kept(
    kept: DataFrame, files: DataFrame, free: DataFrame, file_order: Sequence[Column | str], block: int
) -> DataFrame:
    """Number kept lines per rig in (file order, line_no) order from the
    rig's first free sample number (``free``: rig_id, next_index), 0 for a new
    rig; add the clock text."""
    from pyspark.sql import Window

    ranked = files.select(
        "file_id", F.row_number().over(Window.partitionBy("rig_id").orderBy(*file_order)).alias("_forder")
    )
    k = kept.join(ranked, ["file_id"], "inner").withColumn("_lblk", block_of(F.col("line_no"), block))
    k = number_rows(k, ["rig_id"], ["line_no"], ["_forder", "_lblk"], "_n", start=0)
    k = k.join(free, ["rig_id"], "left").withColumn(
        "index_sample", F.coalesce(F.col("next_index"), F.lit(0)) + F.col("_n")
    )
    return k.select(
        "rig_id",
        F.col("coated_b").alias("coated_b_temp"),
        F.col("coated_a").alias("coated_a_temp"),
        F.col("bare_a").alias("bare_a_temp"),
        F.col("bare_b").alias("bare_b_temp"),
        F.col("file_name").alias("source_file"),
        "index_sample",
        clock_from_index("index_sample").alias("time"),
    ).select(*STORED)


def ingest_rows(
    files: DataFrame, lines: DataFrame, ledger: DataFrame, free: DataFrame, block: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The master rows one ingest run appends, numbered from each rig's ``free``
    sample number (rig_id, next_index), the files it accepts, and the
    kept lines the rows are numbered from (read twice by the numbering, so
    callers keep it in memory while they use the rows)."""
    acc = accepted_files(files, ledger)
    tested = cleaned_lines(lines, acc, block)
    kept = tested.filter(F.col("outcome") == "kept")
    rows = number_kept(kept, acc, free, ["file_name", "file_id"], block)
    return rows, acc, kept


def file_report(acc: DataFrame, lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Per accepted file: lines read, kept, dropped and the index range."""
    n_lines = lines.join(acc.select("file_id"), ["file_id"], "left_semi").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    kept = rows.groupBy("rig_id", F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("kept"),
        F.min("index_sample").alias("first_index"),
        F.max("index_sample").alias("last_index"),
    )
    out = acc.select("rig_id", "file_id", "file_name").join(n_lines, ["file_id"], "left").join(
        kept, ["rig_id", "file_name"], "left"
    )
    lines_c = F.coalesce("lines", F.lit(0)).cast("long")
    kept_c = F.coalesce("kept", F.lit(0)).cast("long")
    return out.select(
        "rig_id", "file_id", "file_name", lines_c.alias("lines"), kept_c.alias("kept"),
        (lines_c - kept_c).alias("dropped"), "first_index", "last_index",
    )
