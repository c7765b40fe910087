"""Published outputs: each has a lasting home folder that readers know.

Every run writes a new version below the home and then records it in the
home's ``published`` table. Readers take the version recorded last, so a rerun
replaces what they see, a run that fails changes nothing, and no earlier
version is deleted under a reader.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from soakrun.operators.series import samples_in_order
from soakrun.session import run_dir, shared_dir
from soakrun.sources.warehouse import MASTER_SCHEMA


#: Bytes that a task holds while it strings parts of a file together.
COPIED_BYTES = 8 << 20


def export_home(spark: SparkSession, name: str, folder: str) -> str:
    """Where the export ``name`` of the tables in ``folder`` is published."""
    return f"{shared_dir(spark)}/soakrun/exports/{name}/{re.sub('[^A-Za-z0-9.]+', '-', folder).strip('-')}"


def new_version(home: str) -> str:
    """A fresh folder for one run's output."""
    return f"{home}/versions/{uuid.uuid4().hex}"


def publish(spark: SparkSession, home: str, version: str) -> None:
    """Make a version that is fully written the one that readers see."""
    record = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    record.write.mode("append").parquet(f"{home}/published")


def current_version(spark: SparkSession, home: str) -> str:
    """The folder published last."""
    return spark.read.parquet(f"{home}/published").agg(F.max_by("version", "published_at")).first()[0]


def export_master_csv(samples: DataFrame, home: str) -> str:
    """Publish the master series of stored master rows as CSVs with a header, a
    folder ``rig_id=<id>`` for each rig; returns the version folder.

    Rows are range-partitioned by (rig, index_sample), so a long rig is written
    by several tasks as consecutive part files, each in sample order."""
    version = new_version(home)
    samples_in_order(samples).write.partitionBy("rig_id").option("header", True).csv(version)
    publish(samples.sparkSession, home, version)
    return version


def read_master_csv(spark: SparkSession, version: str) -> DataFrame:
    """Read an export version, or a home of one CSV per rig, with its header and
    the master schema."""
    body = StructType([f for f in MASTER_SCHEMA.fields if f.name != "rig_id"] + [MASTER_SCHEMA["rig_id"]])
    df = spark.read.schema(body).option("header", True).csv(version)
    return df.select(*MASTER_SCHEMA.fieldNames())


def replace_rig_csvs(samples: DataFrame, home: str) -> None:
    """Write each rig's master series, from stored master rows, as one CSV file with
    a header, ``{home}/rig_id=<id>/master_logs.csv``, in sample order.

    Several tasks write compressed parts of a long series. One task per rig then strings
    them together beside the known file and moves the whole over it in one step,
    so a reader finds either the earlier export or this one. A run that fails or
    is repeated leaves every file whole. ``home`` must be reachable under the
    same path by all executors.
    """
    spark = samples.sparkSession
    parts = run_dir(spark, "csv-parts")
    samples_in_order(samples).write.partitionBy("rig_id").option("compression", "gzip").csv(parts)
    header = ",".join(c for c in MASTER_SCHEMA.fieldNames() if c != "rig_id") + "\n"

    def assemble(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rig in batch["rig_id"].tolist():
                store, folder = fs.FileSystem.from_uri(f"{parts}/rig_id={rig}")
                files = [f.path for f in store.get_file_info(fs.FileSelector(folder)) if f.base_name.endswith(".csv.gz")]
                store, folder = fs.FileSystem.from_uri(f"{home}/rig_id={rig}")
                store.create_dir(folder)
                unfinished = f"{folder}/_{uuid.uuid4().hex}"
                with store.open_output_stream(unfinished) as out:
                    out.write(header.encode())
                    for path in sorted(files):
                        with store.open_input_stream(path, compression="gzip") as part:
                            while chunk := part.read(COPIED_BYTES):
                                out.write(chunk)
                store.move(unfinished, f"{folder}/master_logs.csv")
            yield batch

    # The rigs are known from the paths alone, so no part is opened for them.
    paths = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(parts).select("path")
    rigs = paths.select(F.regexp_extract("path", "/rig_id=([^/]+)/[^/]+$", 1).cast("long").alias("rig_id")).distinct()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rigs.repartition(tasks, "rig_id").mapInPandas(assemble, "rig_id long").count()
