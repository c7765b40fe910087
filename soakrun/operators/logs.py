"""Logger files: discovery, name validation, line parsing and channel-group
means.

Files are described by a listing table (one row per file found in a rig's
folder, with its CSV header) and their data lines by a lines table (one row
per data line, raw cells in header order). Readings are bound to channels
by each file's own header, so reordered, missing or extra columns never
shift values between channels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soakrun.functions.columns import parse_reading

# Timestamped main-logger name: LogFile_YYYY-MM-DD-HH-MM-SS.csv, dot escaped.
LOG_NAME_PATTERN = r"^LogFile_([0-9]{4})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})\.csv$"
MASTER_NAME = "master_logs.csv"
SMOOTHED_SUFFIX = "_smoothed.csv"
SHORT_SUFFIX = ".csv.csv"

# Channel groups of the master series: output column and channel-name prefix.
GROUPS = [("coated_b", "CTB"), ("coated_a", "CTA"), ("bare_a", "BRA"), ("bare_b", "BRB")]
# The order missing groups are reported in.
GROUP_REPORT_ORDER = ["coated_a", "coated_b", "bare_a", "bare_b"]


def current_files(files: DataFrame) -> DataFrame:
    """One row per (rig_id, file_name): the latest modified_at, then the
    largest file_id; older copies of a re-uploaded name are dropped."""
    w = Window.partitionBy("rig_id", "file_name").orderBy(F.col("modified_at").desc(), F.col("file_id").desc())
    return files.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def is_log_name(name: Column) -> Column:
    """Names ending '.csv' except '_smoothed.csv' files and the master file."""
    return name.endswith(".csv") & ~name.endswith(SMOOTHED_SUFFIX) & (name != F.lit(MASTER_NAME))


def candidates(files: DataFrame) -> DataFrame:
    """Current files an ingest run considers, with 1-based ``file_order`` by
    file name (code-point order) per rig."""
    cur = current_files(files)
    w = Window.partitionBy("rig_id").orderBy("file_name", "file_id")
    return cur.filter(is_log_name(F.col("file_name"))).withColumn("file_order", F.row_number().over(w).cast("long"))


def name_checks(df: DataFrame) -> DataFrame:
    """Add ``valid`` (the whole name matches the timestamped rule) and
    ``name_time`` (its encoded date-time; NULL unless a real one)."""
    name = F.col("file_name")
    part = [F.regexp_extract(name, LOG_NAME_PATTERN, i).cast("int") for i in range(1, 7)]
    valid = name.rlike(LOG_NAME_PATTERN)
    stamp = F.try_make_timestamp_ntz(*part)
    return df.withColumn("valid", valid).withColumn("name_time", F.when(valid, stamp))


def unprocessed(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidates whose exact (rig_id, file_name) is not in the ledger."""
    done = ledger.select("rig_id", "file_name").distinct()
    return name_checks(candidates(files)).join(done, ["rig_id", "file_name"], "left_anti")


def refusal(df: DataFrame) -> DataFrame:
    """Add ``reason``: 'bad_name' for an invalid name, 'empty' for a file
    without a header (0 bytes), NULL for a file an ingest run accepts."""
    return df.withColumn(
        "reason",
        F.when(~F.col("valid"), F.lit("bad_name")).when(F.col("header").isNull(), F.lit("empty")),
    )


def channel_cells(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of files with a header, each with its file's header array."""
    heads = files.filter(F.col("header").isNotNull()).select("file_id", "rig_id", "file_name", "header")
    return lines.join(heads, ["file_id"], "inner")


def scan_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One reading per line and header position 2..n (position 1 is Time):
    file_id, line_no, col_no, channel, reading. Missing cells read NULL;
    cells beyond the header are ignored."""
    lc = channel_cells(lines, files)
    chans = F.slice(F.col("header"), 2, F.greatest(F.size("header") - 1, F.lit(0)))
    x = lc.select("file_id", "line_no", "cells", F.posexplode(chans).alias("_p", "channel"))
    col_no = (F.col("_p") + 2).cast("int")
    return x.select(
        "file_id", "line_no", col_no.alias("col_no"), "channel",
        parse_reading(F.try_element_at("cells", col_no)).alias("reading"),
    )


def group_means(lines: DataFrame, files: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Per line of every file with a header: the four channel-group means.

    Cells are expanded against their own file's header (code-generated
    explode and parse), then folded back per line. The cells of one line
    are adjacent, so the map-side partial aggregation already collapses
    them to one row per line before the shuffle. Lines without any group
    channel still produce a row (all groups NULL).
    """
    heads = files.filter(F.col("header").isNotNull()).select("file_id", "rig_id", "file_name", "header")
    lc = lines.join(heads, ["file_id"], "inner")
    chans = F.slice(F.col("header"), 1, F.size("header"))
    x = lc.select("file_id", "line_no", *extra, "cells", F.posexplode(chans).alias("_p", "_name"))
    col_no = (F.col("_p") + 1).cast("int")
    reading = F.when(col_no >= 2, parse_reading(F.try_element_at("cells", col_no)))
    x = x.select("file_id", "line_no", *extra, F.col("_name"), reading.alias("_v"))
    aggs = [F.avg(F.when(F.col("_name").startswith(prefix), F.col("_v"))).alias(name) for name, prefix in GROUPS]
    return x.groupBy("file_id", "line_no", *extra).agg(*aggs)


def _starts_with(prefix: str):
    return lambda c: c.startswith(prefix)


def _matches_no_group(c: Column) -> Column:
    hit = F.lit(False)
    for _, prefix in GROUPS:
        hit = hit | c.startswith(prefix)
    return ~hit


def header_drift(files: DataFrame) -> DataFrame:
    """Per file: channel count, absent groups and channels matching no group."""
    chans = F.slice(F.col("header"), 2, F.greatest(F.size("header") - 1, F.lit(0)))
    prefix = dict(GROUPS)
    present = {g: F.exists(chans, _starts_with(prefix[g])) for g in GROUP_REPORT_ORDER}
    missing = F.filter(
        F.array(*[F.when(~present[g], F.lit(g)) for g in GROUP_REPORT_ORDER]), lambda x: x.isNotNull()
    )
    unmatched = F.filter(chans, _matches_no_group)
    return files.select(
        "rig_id", "file_id", "file_name", F.size(chans).alias("channel_count"),
        missing.alias("missing_groups"), unmatched.alias("unmatched"),
    )
