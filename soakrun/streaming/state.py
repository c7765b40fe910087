"""Append-only micro-batch outputs with a commit table.

Every output of micro-batch ``e`` goes to a fresh ``epoch=e/attempt=a``
folder; a final commit record makes the attempt visible. A replayed batch
whose epoch is committed writes nothing; one that failed before its commit
writes a new attempt, and the unfinished one is never read.

Rows that later micro-batches read again are kept in buckets of their series key
(rig or file), so a micro-batch reads the buckets that it touches and skips the
folders of all others.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from soakrun.operators.blocks import block_of

PARTS = [StructField("epoch", LongType()), StructField("attempt", StringType())]
BUCKET = StructField("bucket", IntegerType())
# A micro-batch for one series reads about this fraction of the rows kept.
BUCKETS = 256


def bucket_of(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(BUCKETS)).alias("bucket")


@dataclass(frozen=True)
class EpochStore:
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def write(self, df: DataFrame, table: str, epoch: int, attempt: str) -> None:
        df.write.mode("errorifexists").parquet(f"{self.path(table)}/epoch={epoch}/attempt={attempt}")

    def new_attempt(self) -> str:
        return "a" + uuid.uuid4().hex

    def add_series_rows(
        self, rows: DataFrame, table: str, epoch: int, attempt: str, key: str, pos: str, block: int
    ) -> None:
        """Write series rows in buckets of ``key``. Blocks of ``pos`` go to separate
        tasks, so one long series does not fill a single one."""
        dealt = rows.withColumn("bucket", bucket_of(key)).repartition("bucket", block_of(F.col(pos), block))
        dealt.write.mode("errorifexists").partitionBy("bucket").parquet(
            f"{self.path(table)}/epoch={epoch}/attempt={attempt}"
        )

    def series_rows(
        self, spark: SparkSession, table: str, schema: StructType, epoch: int, attempt: str, key: str
    ) -> tuple[DataFrame, DataFrame]:
        """The keys that an attempt's rows touch, and all rows of these series so far:
        those of committed attempts and its own."""
        stored = self._stored(spark, table, StructType([*schema.fields, BUCKET]))
        own = (F.col("epoch") == epoch) & (F.col("attempt") == attempt)
        touched = stored.filter(own).select(key, "bucket").distinct()
        buckets = [row.bucket for row in touched.select("bucket").distinct().collect()]
        done = self.commits(spark).unionByName(spark.createDataFrame([(epoch, attempt)], StructType(PARTS)))
        keys = touched.select(key)
        # broadcast, since a shuffle would bring all rows of an attempt or series to one task
        rows = stored.filter(F.col("bucket").isin(buckets)).join(F.broadcast(done), ["epoch", "attempt"], "left_semi")
        return keys, rows.join(F.broadcast(keys), [key], "left_semi").select(*schema.fieldNames())

    def commit(self, spark: SparkSession, epoch: int, attempt: str) -> None:
        done = spark.createDataFrame([(epoch, attempt)], StructType(PARTS))
        done.coalesce(1).write.mode("append").parquet(self.path("commits"))

    def commits(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(StructType(PARTS)).parquet(self.path("commits"))
        except AnalysisException:
            return spark.createDataFrame([], StructType(PARTS))

    def committed(self, spark: SparkSession, epoch: int) -> bool:
        return bool(self.commits(spark).filter(F.col("epoch") == epoch).limit(1).count())

    def _stored(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        full = StructType([*schema.fields, *PARTS])
        try:
            return spark.read.schema(full).parquet(self.path(table))
        except AnalysisException:
            return spark.createDataFrame([], full)

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Rows of committed attempts of ``table``."""
        return self._stored(spark, table, schema).join(
            F.broadcast(self.commits(spark)), ["epoch", "attempt"], "left_semi"
        )
