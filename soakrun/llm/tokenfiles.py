"""Write token ids of a corpus as compressed binary files, and read them back.

Documents are sorted by id across the cluster and encoded in blocks of whole
documents. A corpus folder holds ``table`` (the frequency table, from the ids
of all documents) and ``blocks`` (one row per block: its place, documents and
coded bytes). Spark's own writer commits the blocks, so lost
executors leave no half-written files, on any file system Spark can reach.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soakrun.llm import rans
from soakrun.llm.batches import text_slices
from soakrun.llm.tokens import default_tokenizer, word_tokenizer
from soakrun.session import run_dir
from soakrun.sources.tables import table

#: A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 20


def token_ids(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Each document's ids with the end id, as little-endian 16-bit integers.

    A null text has the end id alone. Rows are in ascending order of doc_id
    over the partitions ``part``, nulls first, equal ids by text."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, row = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        if len(encoder.ends_word) > 1 << 16:
            raise ValueError("the vocabulary has more than 65,536 ids")
        for batch in text_slices(batches):
            ids, bounds = encoder.encode(batch.column("text"))
            narrow = pa.py_buffer(ids.astype("<u2"))
            offsets = pa.py_buffer((2 * bounds).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, offsets, narrow])
            yield pa.RecordBatch.from_pydict(
                {
                    "part": np.full(batch.num_rows, part, np.int32),
                    "row": row + np.arange(batch.num_rows),
                    "doc_id": batch.column("doc_id"),
                    "ids": packed,
                }
            )
            row += batch.num_rows

    ordered = (
        documents.select("doc_id", F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    return ordered.mapInArrow(encode, f"part int, row long, doc_id {kind}, ids binary")


def count_ids(ids: DataFrame) -> DataFrame:
    """How often each id occurs in all documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            joined = b"".join(batch.column("ids").to_pylist())
            total += np.bincount(np.frombuffer(joined, "<u2"), minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": seen, "n": total[seen]})

    return ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_corpus(spark: SparkSession, documents: DataFrame, folder: str, tokenizer: str) -> None:
    """Write ``documents`` below ``folder``, which must not hold a corpus yet."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    scratch = run_dir(spark, "token-ids")
    token_ids(documents, tokenizer).write.parquet(scratch, compression="zstd")
    ids = spark.read.parquet(scratch)
    count_ids(ids).coalesce(1).write.parquet(f"{folder}/table")
    shares = read_table(spark, folder)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                follows = held and row[:2] == (held[-1][0], held[-1][1] + 1)
                if held and (not follows or size >= BLOCK_IDS):
                    yield coded(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3]) // 2
        if held:
            yield coded(held)

    def coded(rows: list[tuple]) -> pa.RecordBatch:
        flat = np.frombuffer(b"".join(r[3] for r in rows), "<u2")
        return pa.RecordBatch.from_pylist(
            [
                {
                    "part": rows[0][0],
                    "row": rows[0][1],
                    "n_ids": len(flat),
                    "documents": [{"doc_id": r[2], "n_ids": len(r[3]) // 2} for r in rows],
                    "coded": rans.encode(flat, shares),
                }
            ],
            schema=layout,
        )

    doc_type = spark.createDataFrame([], f"doc_id {kind}").toArrow().schema.field("doc_id").type
    entry = pa.struct([("doc_id", doc_type), ("n_ids", pa.int64())])
    layout = pa.schema(
        [
            ("part", pa.int32()),
            ("row", pa.int64()),
            ("n_ids", pa.int64()),
            ("documents", pa.list_(entry)),
            ("coded", pa.binary()),
        ]
    )
    ids.mapInArrow(
        blocks,
        f"part int, row long, n_ids long, documents array<struct<doc_id:{kind},n_ids:bigint>>, coded binary",
    ).write.parquet(f"{folder}/blocks", compression="none")


def read_table(spark: SparkSession, folder: str) -> rans.FrequencyTable:
    """The corpus's frequency table; it has at most 65,536 rows."""
    rows = spark.read.parquet(f"{folder}/table").toArrow()
    counts = np.zeros(1 << 16, dtype=np.int64)
    counts[np.asarray(rows.column("id"))] = np.asarray(rows.column("n"))
    return rans.FrequencyTable.from_counts(counts)


def read_corpus(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Decode all blocks in parallel: one row per document with the number of
    ids of all documents before it, its own and their checksum (as unsigned
    little-endian 32-bit integers); ``with_ids`` adds the ids in that form."""
    shares = read_table(spark, folder)
    stored = spark.read.parquet(f"{folder}/blocks")
    kind = stored.schema["documents"].dataType.elementType["doc_id"].dataType.simpleString()

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                wide = rans.decode(block["coded"], shares).astype("<u4").tobytes()
                sizes = np.array([d["n_ids"] for d in block["documents"]], dtype=np.int64)
                starts = np.cumsum(sizes) - sizes
                each = [wide[4 * a : 4 * (a + n)] for a, n in zip(starts, sizes, strict=True)]
                entry = batch.schema.field("documents").type.value_type
                ids = pa.array([d["doc_id"] for d in block["documents"]], entry.field("doc_id").type)
                out = {
                    "doc_id": ids,
                    "start": block["before"] + starts,
                    "n_tokens": sizes,
                    "ids_crc32": np.array([zlib.crc32(x) for x in each], dtype=np.int64),
                }
                yield pa.RecordBatch.from_pydict(out | ({"ids": each} if with_ids else {}))

    # Ids before each part from a table with a row per part, then before each
    # block within its part.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        stored.select("part", "row", "n_ids")
        .withColumn("within", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
        .join(earlier, "part")
        .select("part", "row", (F.col("earlier") + F.col("within")).alias("before"))
    )
    return (
        stored.join(places, ["part", "row"])
        .select("before", "documents", "coded")
        .mapInArrow(
            documents,
            f"doc_id {kind}, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids,
        )
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table as token files in the shared folder, read
    them back and return what they hold of each document."""
    corpus = run_dir(spark, "token-files")
    write_corpus(spark, table(spark, folder, "documents"), corpus, default_tokenizer())
    return read_corpus(spark, corpus)
