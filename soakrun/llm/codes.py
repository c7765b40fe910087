"""Compress vectors to short codes, one codebook index per part.

Vectors of whole numbers take few different values in each dimension. So a task
first lists a dimension's distinct values and tabulates their squared
differences to all codebook entries. A part's distances to the entries are then
looked up by value and added over the part's dimensions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakrun.llm.vectors import floor_means, whole_matrix
from soakrun.session import written
from soakrun.sources.tables import table

SLICE_VECTORS = 2_048


def part_distances(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``part`` to every row of ``entries``."""
    distances = np.zeros((len(part), len(entries)), dtype=np.int64)
    for column, components in zip(part.T, entries.T, strict=True):
        coded = pa.array(column).dictionary_encode()
        squares = (np.asarray(coded.dictionary)[:, None] - components) ** 2
        distances += squares[np.asarray(coded.indices)]
    return distances


def encode(matrix: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the nearest entry of every part's codebook, ties to the
    smaller index, and the squared distances to these, summed over the parts."""
    parts, _, size = codebooks.shape
    codes = np.zeros((len(matrix), parts), dtype=np.uint8)
    errors = np.zeros(len(matrix), dtype=np.int64)
    for p, entries in enumerate(codebooks):
        distances = part_distances(matrix[:, p * size : (p + 1) * size], entries)
        codes[:, p] = distances.argmin(axis=1)
        errors += distances.min(axis=1)
    return codes, errors


def compress_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` for
    each vector of ``embedding``.

    Components count as ``floor(scale * x)``, and vectors are cut into ``parts``
    of equal length. Each part's codebook starts as that part of the ``entries``
    vectors (at most 256) with the smallest ids. In each round every part goes to
    its nearest entry, and every entry with parts moves to their mean, rounded
    down. ``code`` has two hex digits per part. ``error`` is the squared distance
    to the coded vector, and ``label_error`` its sum over all rows with the same
    ``label``, nulls together; it is null if it exceeds a long.

    Left out are vectors that are null or hold a null or non-finite component.
    Shorter vectors are filled up with zeros to the longest, and that to a
    multiple of ``parts``. Repeated rows count each; a null id sorts last. An
    empty table gives an empty result. Other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    kinds = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    kept = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    size = max(1, -(-longest // parts))

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_VECTORS):
                part = batch.slice(at, SLICE_VECTORS)
                rows, matrix = whole_matrix(part.column("embedding"), parts * size, scale)
                yield part.select(["vec_id", "label"]).take(pa.array(rows)), matrix

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in whole(batches):
            vector = pa.array(list(matrix), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"vec_id": rows.column("vec_id"), "vector": vector})

    first = (
        kept.mapInArrow(listed, f"vec_id {kinds['vec_id']}, vector array<long>")
        .orderBy(F.col("vec_id").asc_nulls_last(), "vector")
        .limit(entries)
        .collect()
    )
    if not first:
        return spark.createDataFrame(
            [], f"vec_id {kinds['vec_id']}, code string, error long, label_error long, codebooks_sha256 string"
        )
    start = np.array([row["vector"] for row in first]).reshape(len(first), parts, size)
    codebooks = start.transpose(1, 0, 2).copy()

    for _ in range(rounds):

        def tally(batches: Iterable[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            """Parts and summed components of every entry, codebook after codebook."""
            cells = parts * codebooks.shape[1]
            count, sums = np.zeros(cells, np.int64), np.zeros((cells, size), np.int64)
            for _, matrix in whole(batches):
                codes, _ = encode(matrix, codebooks)
                cell = (codes + np.arange(parts) * codebooks.shape[1]).ravel()
                order = np.argsort(cell, kind="stable")
                used, starts = np.unique(cell[order], return_index=True)
                if len(used):
                    count[used] += np.diff(np.append(starts, len(cell)))
                    sums[used] += np.add.reduceat(matrix.reshape(-1, size)[order], starts)
            yield pa.RecordBatch.from_pydict(
                {"cell": np.arange(cells), "n": count, "sums": pa.array(list(sums), pa.list_(pa.int64()))}
            )

        tallies = kept.mapInArrow(tally, "cell long, n long, sums array<long>").where("n > 0")
        sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(size)])
        moved = codebooks.reshape(-1, size).copy()
        for row in tallies.groupBy("cell").agg(F.sum("n").alias("n"), sums.alias("sums")).collect():
            moved[row["cell"]] = floor_means(row["sums"], row["n"])
        codebooks = moved.reshape(codebooks.shape)

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in whole(batches):
            codes, errors = encode(matrix, codebooks)
            digits = codes.tobytes().hex()
            code = [digits[at : at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": rows.column("vec_id"),
                    "label": rows.column("label"),
                    "code": pa.array(code, pa.string()),
                    "error": errors,
                }
            )

    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    compressed = written(spark, kept.mapInArrow(coded, schema), "vector-codes")
    by_label = compressed.groupBy(F.col("label").alias("of")).agg(
        F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long").alias("label_error")
    )
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return compressed.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of 16 bytes for all ``embeddings``."""
    return compress_vectors(spark, table(spark, folder, "embeddings"))
