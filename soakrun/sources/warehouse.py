"""The master table and its ingest ledger as an append-only folder of
Parquet batches.

Every write goes to a fresh folder ``batch=<id>/attempt=<id>`` and nothing
is ever overwritten or deleted. A batch counts once a commit record names its
attempt: that record is written after the batch's rows, ledger entries and
refused files, so a run stopped before it leaves an attempt nobody reads, and
the rerun (same files, same batch id) writes a new attempt and commits that
one. A committed batch id is never written again.

A commit record also names the generation of the master table that its rows
belong to. Appended batches join the newest generation; a rewritten master table
starts the next one, so readers change over to all of it at once. Each batch
keeps, per rig, the sample number that follows its rows, so an ingest run numbers
new rows without reading the master table. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

BASE = "base"

MASTER_SCHEMA = StructType([
    StructField("rig_id", LongType()),
    StructField("coated_b_temp", DoubleType()),
    StructField("coated_a_temp", DoubleType()),
    StructField("bare_a_temp", DoubleType()),
    StructField("bare_b_temp", DoubleType()),
    StructField("source_file", StringType()),
    StructField("index_sample", LongType()),
    StructField("time", StringType()),
])
LEDGER_SCHEMA = StructType([
    StructField("rig_id", LongType()),
    StructField("file_name", StringType()),
    StructField("committed_at", TimestampNTZType()),
])
REJECT_SCHEMA = StructType([
    StructField("rig_id", LongType()),
    StructField("file_id", LongType()),
    StructField("file_name", StringType()),
    StructField("reason", StringType()),
])
EXTENT_SCHEMA = StructType([StructField("rig_id", LongType()), StructField("next_index", LongType())])
COMMIT_SCHEMA = StructType([StructField("committed_at", TimestampNTZType()), StructField("generation", LongType())])
PARTS = [StructField("batch", StringType()), StructField("attempt", StringType())]


def _with_parts(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + PARTS)


@dataclass(frozen=True)
class Warehouse:
    """A warehouse folder holding ``master``, ``ledger`` and ``rejected``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        return spark.read.schema(_with_parts(schema)).parquet(self.path(table))

    def _write(self, df: DataFrame, table: str, batch: str, attempt: str, schema: StructType) -> None:
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("errorifexists").parquet(
            f"{self.path(table)}/batch={batch}/attempt={attempt}"
        )

    def commits(self, spark: SparkSession) -> DataFrame:
        """Committed attempts and their generation: those with a commit record,
        which is written last and for every batch, also one without accepted files.
        These few rows are broadcast: joined by a shuffle, all rows of a batch would
        meet in one task."""
        commits = self._read(spark, "commits", COMMIT_SCHEMA).select("batch", "attempt", "generation").distinct()
        return F.broadcast(commits)

    def _commit(self, spark: SparkSession, batch: str, attempt: str, generation: int) -> None:
        record = spark.range(1).select(
            F.localtimestamp().alias("committed_at"), F.lit(generation).alias("generation")
        )
        self._write(record, "commits", batch, attempt, COMMIT_SCHEMA)

    def _current(self, spark: SparkSession) -> DataFrame:
        """Committed attempts of the newest generation."""
        newest = self.commits(spark).agg(F.max("generation").alias("generation"))
        return F.broadcast(self.commits(spark).join(newest, "generation", "left_semi"))

    def generation(self, spark: SparkSession) -> int:
        """The newest generation of the master table."""
        return self.commits(spark).agg(F.max("generation")).first()[0]

    def _write_master(self, rows: DataFrame, batch: str, attempt: str) -> None:
        """Master rows, then per rig the sample number that follows them."""
        self._write(rows, "master", batch, attempt, MASTER_SCHEMA)
        stored = rows.sparkSession.read.schema(MASTER_SCHEMA).parquet(
            f"{self.path('master')}/batch={batch}/attempt={attempt}"
        )
        extents = stored.groupBy("rig_id").agg((F.max("index_sample") + 1).alias("next_index"))
        self._write(extents, "extents", batch, attempt, EXTENT_SCHEMA)

    def next_index(self, spark: SparkSession) -> DataFrame:
        """Per rig the first free sample number (``rig_id``, ``next_index``),
        from the records of the batches."""
        extents = self._read(spark, "extents", EXTENT_SCHEMA)
        current = extents.join(self._current(spark), ["batch", "attempt"], "left_semi")
        return current.groupBy("rig_id").agg(F.max("next_index").alias("next_index"))

    def ledger(self, spark: SparkSession) -> DataFrame:
        entries = self._read(spark, "ledger", LEDGER_SCHEMA)
        return entries.join(self.commits(spark), ["batch", "attempt"], "left_semi").drop("attempt")

    def master(self, spark: SparkSession, with_batch: bool = False) -> DataFrame:
        """Rows of the newest generation's batches, as stored (repeats kept)."""
        rows = self._read(spark, "master", MASTER_SCHEMA).join(self._current(spark), ["batch", "attempt"], "left_semi")
        return rows.drop("attempt") if with_batch else rows.drop("batch", "attempt")

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Refused files of committed batches, each with its reason."""
        rows = self._read(spark, "rejected", REJECT_SCHEMA)
        return rows.join(self.commits(spark), ["batch", "attempt"], "left_semi")

    def is_committed(self, spark: SparkSession, batch: str) -> bool:
        return bool(self.commits(spark).filter(F.col("batch") == batch).limit(1).count())

    def create(self, master_rows: DataFrame, ledger_rows: DataFrame) -> None:
        """Start a warehouse from existing master rows and ledger entries."""
        self._write_master(master_rows, BASE, BASE)
        self._write(ledger_rows, "ledger", BASE, BASE, LEDGER_SCHEMA)
        spark = master_rows.sparkSession
        self._write(spark.createDataFrame([], REJECT_SCHEMA), "rejected", BASE, BASE, REJECT_SCHEMA)
        self._commit(spark, BASE, BASE, 0)

    def append(
        self,
        batch: str,
        rows: DataFrame,
        files: DataFrame,
        rejected: DataFrame | None = None,
        replace: bool = False,
    ) -> str | None:
        """Commit one batch: its refused files, master rows and ledger entries
        (``files``: rig_id, file_name), then its commit record. With ``replace``,
        ``rows`` become the whole master table. Returns the attempt id, or None
        when the batch was already committed and nothing was written."""
        spark = rows.sparkSession
        if self.is_committed(spark, batch):
            return None
        attempt = "a" + uuid.uuid4().hex
        if rejected is not None:
            self._write(rejected, "rejected", batch, attempt, REJECT_SCHEMA)
        self._write_master(rows, batch, attempt)
        entries = files.select("rig_id", "file_name").withColumn("committed_at", F.localtimestamp())
        self._write(entries, "ledger", batch, attempt, LEDGER_SCHEMA)
        self._commit(spark, batch, attempt, self.generation(spark) + replace)
        return attempt

    def batch_rows(self, spark: SparkSession, batch: str) -> DataFrame:
        """Committed rows of one batch."""
        return self.master(spark, with_batch=True).filter(F.col("batch") == batch).drop("batch")


def batch_id(files: DataFrame, prefix: str = "b") -> str:
    """Deterministic id of a set of files (order-free hash of their keys).

    One aggregate row reaches the driver; the file list itself does not."""
    h = files.select(F.xxhash64("rig_id", "file_name", "file_id").alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor("h").alias("x")
    ).collect()[0]
    return f"{prefix}{h['n']}x{(h['x'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"
