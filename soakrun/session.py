"""Session settings and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

BLOCK_ROWS_KEY = "soakrun.block.rows"
DEFAULT_BLOCK_ROWS = 1 << 16


def block_rows(spark: SparkSession, override: int | None = None) -> int:
    """Rows per series block for blocked window evaluation.

    A block is the unit of parallelism for row windows along one rig's
    series. Large blocks amortise the halo copies; small blocks spread a
    single long series over more tasks.
    """
    if override is not None:
        value = int(override)
    else:
        value = int(spark.conf.get(BLOCK_ROWS_KEY, str(DEFAULT_BLOCK_ROWS)))
    if value < 1:
        raise ValueError("block size must be at least 1 row")
    return value


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must survive executor loss write intermediate tables and
    streaming checkpoints below this folder. It is read from the session;
    this library never invents a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jsc = spark.sparkContext._jsc.sc()
        opt = jsc.getCheckpointDir()
        value = opt.get() if opt.isDefined() else None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/soakrun/{purpose}/{uuid.uuid4().hex}"



class persisted:
    """Keep a frame that several branches of a job read in memory (spilling
    to disk) for the duration of a ``with`` block, then release it."""

    def __init__(self, *frames):
        self.frames = frames

    def __enter__(self):
        from pyspark import StorageLevel

        for f in self.frames:
            f.persist(StorageLevel.MEMORY_AND_DISK)
        return self.frames[0] if len(self.frames) == 1 else self.frames

    def __exit__(self, *exc):
        for f in self.frames:
            f.unpersist()
        return False


def written(spark: SparkSession, df, purpose: str):
    """Write a job's result below the shared folder and return it read back.

    Jobs that keep an intermediate frame in memory finish their work here,
    so the frame can be released and the returned result does not depend on
    it (nor on its lineage)."""
    path = run_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
