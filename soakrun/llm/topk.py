"""Exact nearest vectors by inner product for a set of queries.

All vectors are dealt at random into shards, each searched through a metric
tree of its own (:mod:`soakrun.llm.mtree`). Queries go in blocks to every shard
and the shards' best are merged, so no task holds more than a shard and a block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soakrun.llm.mtree import MTree
from soakrun.sources.tables import table

SHARD_VECTORS = 8_192
BLOCK_QUERIES = 4_096


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(scale * x). Rows
    without an id, and vectors that are null or hold a null or non-finite
    component, are left out."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("bigint")).alias("vector")
    )


def best_matches(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and whole-number ``vector``; of vectors of
    different lengths, the shorter is filled up with zeros. A query's own id is
    no match for it. Ties go to the smaller id; repeated queries count once,
    repeated vectors each. Ranks start at 1; a query has fewer rows if there are
    fewer vectors.
    """
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    queries = queries.distinct()
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    number = lambda n: F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks))).select(
        "*", each(shards).alias("shard")
    )
    held = vectors.withColumn("shard", number(shards)).select("*", each(blocks).alias("block"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame(columns=["query_id", "vec_id", "score"], dtype="int64")
        width = max(asked["vector"].map(len).max(), held["vector"].map(len).max())
        tree = MTree(held["vec_id"].to_numpy(), _matrix(held["vector"], width))
        numbers = asked["vec_id"].to_numpy()
        query, found, score = tree.search(_matrix(asked["vector"], width), k, without=numbers)
        return pd.DataFrame({"query_id": numbers[query], "vec_id": found, "score": score})

    found = (
        asked.groupBy("block", "shard")
        .cogroup(held.groupBy("block", "shard"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all ``embeddings``."""
    vectors = whole_vectors(table(spark, folder, "embeddings"), scale=64)
    return best_matches(vectors.where("vec_id % 20 = 0"), vectors, k=20)
