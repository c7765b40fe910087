"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakrun.session import written


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every node
    in ``edges`` (columns ``a`` and ``b``, whole numbers).

    Each round a node takes the smallest root among its neighbours, then that
    root's own root, so chains shrink by half or more. The edges and each
    round's roots are written to the shared folder, where joins can split a node
    with many neighbours and lost executors lose no progress.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = written(spark, both.distinct(), "component-links")
    roots = written(
        spark,
        links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")),
        "component-roots",
    )
    while True:
        near = (
            links.join(roots, F.col("b") == F.col("node"))
            .groupBy("a")
            .agg(F.min("root").alias("near"))
        )
        closer = roots.join(near, F.col("a") == F.col("node")).select(
            "node", F.col("root").alias("before"), F.least("root", "near").alias("root")
        )
        further = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found = closer.join(further, "root").select("node", "before", F.least("root", "next").alias("root"))
        found = written(spark, found, "component-roots")
        roots = found.select("node", "root")
        if found.where("root != before").isEmpty():
            return roots
