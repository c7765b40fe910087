"""Live plateau report: read the master table as a stream of appended rows
and keep the per-rig plateau report current.

After each micro-batch, the rigs that received rows are recomputed from all
of their rows so far and their report rows are replaced (a new version per
rig); rigs without new rows keep their rows, and these are not read. The current report takes, per
rig, the rows of the latest committed batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from soakrun.operators.series import master_series
from soakrun.plans.plateaus import report_a
from soakrun.session import block_rows
from soakrun.sources.warehouse import MASTER_SCHEMA
from soakrun.streaming.state import EpochStore

REPORT_SCHEMA = StructType([
    StructField("rig_id", LongType()), StructField("segment_id", LongType()),
    StructField("bare_mean", DoubleType()), StructField("coated_mean", DoubleType()),
    StructField("cooling_pct", DoubleType()), StructField("avg_gap", DoubleType()),
    StructField("max_gap", DoubleType()),
])


RIG_SCHEMA = StructType([StructField("rig_id", LongType())])


def current_report(spark: SparkSession, store: EpochStore) -> DataFrame:
    """Per rig, the report rows of the latest committed batch touching it."""
    latest = store.read(spark, "rigs", RIG_SCHEMA).groupBy("rig_id").agg(
        F.max(F.struct("epoch", "attempt")).alias("_last")
    ).select("rig_id", "_last.*")
    rows = store.read(spark, "report", REPORT_SCHEMA)
    return rows.join(latest, ["rig_id", "epoch", "attempt"], "inner").select(*REPORT_SCHEMA.fieldNames())


def process_batch(spark: SparkSession, store: EpochStore, batch: DataFrame, epoch: int) -> None:
    if store.committed(spark, epoch):
        return
    attempt, block = store.new_attempt(), block_rows(spark)
    new = batch.select(*MASTER_SCHEMA.fieldNames())
    store.add_series_rows(new, "rows", epoch, attempt, "rig_id", "index_sample", block)
    rigs, rows = store.series_rows(spark, "rows", MASTER_SCHEMA, epoch, attempt, "rig_id")
    report = report_a(spark, master_series(rows, block))
    store.write(report.select(*REPORT_SCHEMA.fieldNames()), "report", epoch, attempt)
    store.write(rigs, "rigs", epoch, attempt)
    store.commit(spark, epoch, attempt)


def run_live_report(
    spark: SparkSession, source: str, state_root: str, max_files_per_trigger: int | None = None,
    name_glob: str | None = None,
) -> DataFrame:
    """Stream the Parquet master rows in folder ``source`` (files matching
    ``name_glob``, if given) until what is available has been read,
    maintaining the report under ``state_root``; returns the current report.
    A restart with the same ``state_root`` resumes where it stopped."""
    store = EpochStore(state_root)
    reader = spark.readStream.schema(MASTER_SCHEMA)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    q = (
        stream.writeStream.foreachBatch(lambda df, e: process_batch(spark, store, df, e))
        .option("checkpointLocation", store.path("checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return current_report(spark, store)
