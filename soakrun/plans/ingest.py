"""Ingest runs that write: append new logger files to a warehouse master
table, record the ledger and refused files, and report over the result."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakrun.operators import ingest as I
from soakrun.operators import repair
from soakrun.operators.series import master_series
from soakrun.plans.plateaus import report_a
from soakrun.session import block_rows, persisted
from soakrun.sources.exports import new_version, publish, read_master_csv, replace_rig_csvs
from soakrun.sources.logfolders import log_tables, read_log_folders
from soakrun.sources.warehouse import Warehouse, batch_id


@dataclass
class IngestOutcome:
    batch: str
    files_ingested: int
    rows: DataFrame


def ingest_once(spark: SparkSession, wh: Warehouse, files: DataFrame, lines: DataFrame) -> IngestOutcome:
    """One ingest run: new accepted files of every rig become master rows
    numbered after the rig's stored samples; rows are committed before the
    ledger; refused files are recorded with their reason, once each and also
    when no file is accepted. Rerunning over
    the same inputs appends nothing."""
    ledger = wh.ledger(spark)
    rows, acc, kept = I.ingest_rows(files, lines, ledger, wh.next_index(spark), block_rows(spark))
    acc = acc.select("rig_id", "file_id", "file_name")
    recorded = wh.rejected(spark).select("rig_id", "file_id")
    rejected = I.rejected_files(files, ledger).join(recorded, ["rig_id", "file_id"], "left_anti")
    keys = ["rig_id", "file_id", "file_name"]
    batch = batch_id(acc.select(keys).union(rejected.select(keys)))
    n_files = acc.count()
    if batch.startswith("b0x"):
        return IngestOutcome(batch, 0, wh.batch_rows(spark, batch))
    with persisted(kept):
        wh.append(batch, rows, acc, rejected)
    return IngestOutcome(batch, n_files, wh.batch_rows(spark, batch))


def report_after_ingest(spark: SparkSession, wh: Warehouse, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Ingest new files, then rebuild the plateau report over the grown
    master table and publish it as the warehouse's ``plateau_report``."""
    ingest_once(spark, wh, files, lines)
    s = master_series(wh.master(spark), block_rows(spark))
    home = wh.path("plateau_report")
    version = new_version(home)
    report_a(spark, s).select(
        "rig_id", "segment_id", "bare_mean", "coated_mean", "cooling_pct", "avg_gap", "max_gap"
    ).write.parquet(version)
    publish(spark, home, version)
    return spark.read.parquet(version)


def appended_table(spark: SparkSession, wh: Warehouse, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Append one ingest batch and return the whole master table afterwards."""
    ingest_once(spark, wh, files, lines)
    return wh.master(spark)


def ingest_and_publish(spark: SparkSession, wh: Warehouse, root: str, home: str) -> DataFrame:
    """One scheduled run over the rigs' folders of logger CSV files below
    ``root``: ingest the new files, then rewrite each rig's master CSV in its
    known place below ``home``. Returns what a reader finds there."""
    records = read_log_folders(spark, root)
    with persisted(records):
        ingest_once(spark, wh, *log_tables(records))
    replace_rig_csvs(wh.master(spark), home)
    return read_master_csv(spark, home)


def repair_master(spark: SparkSession, wh: Warehouse, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Recover files that interrupted runs lost, drop repeated samples and number
    every rig's rows anew in the order of their files' start times.

    The repaired table replaces the old one once it is complete; recovered files
    enter the ledger if they are absent. A run stopped before that leaves the old
    table, and repairing a repaired table gives the same rows."""
    master, block = wh.master(spark), block_rows(spark)
    lost = repair.lost_files(files, master)
    kept = I.cleaned_lines(lines, lost, block).filter(F.col("outcome") == "kept")
    unrecorded = lost.join(wh.ledger(spark), ["rig_id", "file_name"], "left_anti")
    with persisted(kept):
        rows = repair.renumbered(master_series(master, block), kept, block)
        wh.append(f"r{wh.generation(spark) + 1}", rows, unrecorded, replace=True)
    return wh.master(spark)
