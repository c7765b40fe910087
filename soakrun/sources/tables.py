"""Parquet table scans by name from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``{folder}/{name}.parquet``; filters and projections push down."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """A path for ``readStream`` over the same table, whether it is one file or
    a folder of part files. A stream refuses the plain path of a single file;
    a pattern that only the table's name matches takes both."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"
