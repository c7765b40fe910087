"""Continuous ingest: logger files are picked up as their listing rows
arrive on a stream and appended to the warehouse master table, each (rig, name)
once.

Files with equal modified_at form an arrival group, and groups are judged in
order: each sees the names that earlier groups ingested. A refused file is
recorded with its reason and leaves its name free, so a file first seen empty is
ingested when a filled copy arrives. Numbering continues after all rows already
committed, so a late file gets the next sample numbers after the files ingested
before it. Each micro-batch commits as warehouse batch ``s<epoch>``; a replayed
micro-batch finds its batch committed and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampNTZType

from soakrun.operators.ingest import cleaned_lines, number_kept
from soakrun.operators.logs import is_log_name, name_checks, refusal
from soakrun.session import block_rows, persisted
from soakrun.sources.warehouse import Warehouse

FILES_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("rig_id", LongType()), StructField("logger", StringType()),
    StructField("file_name", StringType()), StructField("modified_at", TimestampNTZType()),
    StructField("size_bytes", LongType()), StructField("header", ArrayType(StringType())),
])
ARRIVAL = ["modified_at", "file_name", "file_id"]


def judged_arrivals(batch: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The files of a micro-batch that its arrival groups ingest, and those that
    they refuse, with the reason.

    Of a group's copies of one name, the one with the largest file_id counts.
    A name's first accepted copy is ingested; copies in later groups are ignored,
    like all copies of names in the ledger."""
    name = ["rig_id", "file_name"]
    done = ledger.select(*name).distinct()
    new = batch.filter(is_log_name(F.col("file_name"))).join(done, name, "left_anti")
    copies = Window.partitionBy(*name, "modified_at").orderBy(F.desc("file_id"))
    judged = refusal(name_checks(new.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1")))
    accepted_at = F.min(F.when(F.col("reason").isNull(), F.col("modified_at"))).over(Window.partitionBy(*name))
    judged = judged.withColumn("_accepted_at", accepted_at)
    accepted = judged.filter(F.col("reason").isNull() & (F.col("modified_at") == F.col("_accepted_at")))
    before = F.col("_accepted_at").isNull() | (F.col("modified_at") < F.col("_accepted_at"))
    refused = judged.filter(F.col("reason").isNotNull() & before)
    return accepted.drop("_copy", "_accepted_at", "reason"), refused.select("rig_id", "file_id", "file_name", "reason")


def process_batch(spark: SparkSession, wh: Warehouse, lines: DataFrame, batch: DataFrame, epoch: int) -> None:
    bid = f"s{epoch}"
    if wh.is_committed(spark, bid):
        return
    acc, rejected = judged_arrivals(batch, wh.ledger(spark))
    block = block_rows(spark)
    kept = cleaned_lines(lines, acc, block).filter(F.col("outcome") == "kept")
    rows = number_kept(kept, acc, wh.next_index(spark), ARRIVAL, block)
    with persisted(kept):
        wh.append(bid, rows, acc.select("rig_id", "file_name"), rejected)


def run_ingest_stream(
    spark: SparkSession, wh: Warehouse, source: str, lines: DataFrame, checkpoint: str,
    max_files_per_trigger: int | None = None, name_glob: str | None = None,
) -> DataFrame:
    """Run the ingest stream over listing files in folder ``source`` until
    what is available has been read; returns every row the stream appended."""
    reader = spark.readStream.schema(FILES_SCHEMA)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    q = (
        reader.parquet(source).writeStream.foreachBatch(lambda df, e: process_batch(spark, wh, lines, df, e))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return streamed_rows(spark, wh)


def streamed_rows(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Master rows appended by stream batches."""
    return wh.master(spark, with_batch=True).filter(F.col("batch").startswith("s")).drop("batch")
