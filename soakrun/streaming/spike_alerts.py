"""Spike alerts over streaming logger lines.

Lines arrive as a stream (in any order); the file listing is static. For
every file touched by a micro-batch, spikes of the coated_b group mean are
re-evaluated over all of that file's lines so far. A spike start is emitted
once its decision is final: the 91 lines before it, or all where the file has
fewer, have arrived, so later lines cannot change it. Each start is emitted once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from soakrun.operators.blocks import blocked
from soakrun.operators.logs import group_means, name_checks, candidates
from soakrun.operators.spikes import detect
from soakrun.session import block_rows
from soakrun.streaming.state import EpochStore

WINDOW = 90
THRESHOLD = 5.0
LINE_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("line_no", LongType()),
    StructField("cells", ArrayType(StringType())),
])
ALERT_SCHEMA = StructType([
    StructField("rig_id", LongType()), StructField("file_id", LongType()),
    StructField("line_no", LongType()), StructField("window_change", DoubleType()),
])


def valid_files(files: DataFrame) -> DataFrame:
    """Files whose name passes the timestamped naming rule."""
    return name_checks(candidates(files)).filter(F.col("valid"))


def decided(lines: DataFrame, block: int) -> DataFrame:
    """Lines whose ``WINDOW`` + 1 predecessors, or all if fewer, have arrived."""
    reach = WINDOW + 1

    def fn(h: DataFrame, base: WindowSpec) -> DataFrame:
        return h.withColumn("_behind", F.count(F.lit(1)).over(base.rangeBetween(-reach, -1)))

    counted = blocked(lines.select("file_id", "line_no"), ["file_id"], "line_no", block, reach, 0, fn)
    return counted.filter(F.col("_behind") == F.least("line_no", F.lit(reach))).select("file_id", "line_no")


def starts(lines: DataFrame, files: DataFrame, block: int, final_only: bool) -> DataFrame:
    """Spike starts of coated_b per file by line_no; with ``final_only``,
    only those whose deciding lines have all arrived."""
    means = group_means(lines, files, extra=["rig_id"])
    sp = detect(means, ["file_id"], "line_no", "coated_b", WINDOW, THRESHOLD, block)
    sp = sp.filter(F.col("start"))
    if final_only:
        sp = sp.join(decided(means, block), ["file_id", "line_no"], "left_semi")
    return sp.select("rig_id", "file_id", "line_no", "window_change")


def process_batch(spark: SparkSession, store: EpochStore, files: DataFrame, batch: DataFrame, epoch: int) -> None:
    if store.committed(spark, epoch):
        return
    attempt, block = store.new_attempt(), block_rows(spark)
    store.add_series_rows(
        batch.select(*LINE_SCHEMA.fieldNames()), "lines", epoch, attempt, "file_id", "line_no", block
    )
    _, lines = store.series_rows(spark, "lines", LINE_SCHEMA, epoch, attempt, "file_id")
    found = starts(lines, files, block, final_only=True)
    sent = store.read(spark, "alerts", ALERT_SCHEMA).select("file_id", "line_no")
    new = found.join(sent, ["file_id", "line_no"], "left_anti")
    store.write(new, "alerts", epoch, attempt)
    store.commit(spark, epoch, attempt)


def run_spike_alerts(
    spark: SparkSession, source: str, files: DataFrame, state_root: str,
    max_files_per_trigger: int | None = None, name_glob: str | None = None,
) -> DataFrame:
    """Stream logger lines from folder ``source`` until what is available has
    been read; returns every alert emitted so far."""
    store = EpochStore(state_root)
    vf = valid_files(files).select("file_id", "rig_id", "file_name", "header")
    reader = spark.readStream.schema(LINE_SCHEMA)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    q = (
        reader.parquet(source).writeStream.foreachBatch(lambda df, e: process_batch(spark, store, vf, df, e))
        .option("checkpointLocation", store.path("checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return store.read(spark, "alerts", ALERT_SCHEMA).drop("epoch", "attempt")
