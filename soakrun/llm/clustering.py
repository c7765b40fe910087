"""Cluster vectors around centroids (k-means) in whole numbers.

Every round builds a vantage-point tree over the centroids
(:mod:`soakrun.llm.vptree`) and broadcasts it; tasks assign their vectors and
return one row of sums per centroid. All sums and distances are whole numbers,
so the result doesn't depend on how the vectors lie in partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakrun.llm.vectors import floor_means, whole_matrix
from soakrun.llm.vptree import VantageTree
from soakrun.sources.tables import table

#: Vectors times centroids whose bounds a task holds at once.
SLICE_BOUNDS = 1 << 22
LONG_MAX = (1 << 63) - 1


def cluster_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: int = 3,
) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and
    ``centroid_sha256`` for each vector of ``embedding``.

    Components count as ``floor(scale * x)``. Centroids start as the vectors with
    the smallest SHA-256 of ``<seed>:<vec_id>``, fewer if there are fewer. In each
    round every vector goes to the nearest centroid, ties to the smaller number,
    and a centroid with vectors moves to their mean, rounded down. ``distance`` is
    squared; the inertias add it up over the cluster and over all, at most to the
    largest long. ``centroid_sha256`` hashes the centroid's components.

    Left out are vectors that are null, of another length than ``dimensions``, or
    with a null or non-finite component. Repeated rows count each; a null id is
    kept and starts a centroid last. An empty table gives an empty result. Other
    columns are ignored.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    kept = vectors.where(F.size("embedding") == dimensions).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    )

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in batches:
            step = max(1, SLICE_BOUNDS // clusters)
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                rows, matrix = whole_matrix(part.column("embedding"), dimensions, scale)
                yield part.column("vec_id").take(pa.array(rows)), matrix

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in whole(batches):
            yield pa.RecordBatch.from_pydict({"vec_id": ids, "vector": pa.array(list(matrix), pa.list_(pa.int64()))})

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = (
        kept.mapInArrow(listed, f"vec_id {kind}, vector array<long>")
        .orderBy(drawn.asc_nulls_last(), "vector")
        .limit(clusters)
        .collect()
    )
    schema = (
        f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    if not first:
        return spark.createDataFrame([], schema)
    centroids = [row["vector"] for row in first]

    def tallied(centroids: list[list[int]]) -> list:
        """Vectors, summed distance and summed components of each centroid."""
        tree = spark.sparkContext.broadcast(VantageTree(np.array(centroids)))

        def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count = np.zeros(len(centroids), np.int64)
            sums = np.zeros((len(centroids), dimensions), np.int64)
            away = [0] * len(centroids)
            for _, matrix in whole(batches):
                number, distance = tree.value.nearest(matrix)
                for at in np.unique(number).tolist():
                    mine = number == at
                    count[at] += mine.sum()
                    sums[at] += matrix[mine].sum(axis=0)
                    away[at] += int(distance[mine].sum(dtype=object))
            yield pa.RecordBatch.from_pydict(
                {
                    "cluster": pa.array(range(len(centroids)), pa.int32()),
                    "n": count,
                    "distance": pa.array([Decimal(x) for x in away], pa.decimal128(38, 0)),
                    "sums": pa.array(list(sums), pa.list_(pa.int64())),
                }
            )

        parts = kept.mapInArrow(tally, "cluster int, n long, distance decimal(38,0), sums array<long>")
        sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(dimensions)])
        totals = parts.groupBy("cluster").agg(
            F.sum("n").alias("n"), F.sum("distance").alias("distance"), sums.alias("sums")
        )
        rows = totals.orderBy("cluster").collect()
        tree.destroy()
        return rows

    for _ in range(rounds):
        centroids = [
            floor_means(row["sums"], row["n"]) if row["n"] else old
            for old, row in zip(centroids, tallied(centroids), strict=True)
        ]
    inertias = [int(row["distance"]) for row in tallied(centroids)]
    inertia = min(sum(inertias), LONG_MAX)
    inertias = np.array([min(x, LONG_MAX) for x in inertias])
    hashes = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids])
    tree = spark.sparkContext.broadcast(VantageTree(np.array(centroids)))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in whole(batches):
            number, distance = tree.value.nearest(matrix)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": ids,
                    "cluster": number.astype(np.int32),
                    "distance": distance,
                    "cluster_inertia": inertias[number],
                    "inertia": np.full(len(number), inertia),
                    "centroid_sha256": hashes.take(pa.array(number)),
                }
            )

    return kept.mapInArrow(assign, schema)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all ``embeddings`` after ten rounds."""
    return cluster_vectors(spark, table(spark, folder, "embeddings"))
