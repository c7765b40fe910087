"""Pack token ids of documents into training sequences of a fixed length.

Documents are dealt out at random into groups, and every group is packed on
its own: longest first, each into the first sequence with room for it. A
tournament tree over the sequences' free space finds that one in logarithmic
time. What first-fit leaves free is then filled by cutting up the documents of
the emptiest sequences. The last sequence of a group is cut at powers of two,
which need no padding, so no sequence holds any.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakrun.llm.batches import text_slices
from soakrun.llm.tokens import default_tokenizer, word_tokenizer
from soakrun.sources.tables import table

SEQUENCE_TOKENS = 2048

Piece = tuple[int, int, int]  # document, its first token here, tokens


class FreeSpace:
    """Free tokens of a row of sequences as a tournament tree: every node holds
    the larger of its two children, the leaves hold the sequences."""

    def __init__(self, sequences: int, capacity: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.best = [capacity] * (2 * self.leaves)

    def take(self, tokens: int) -> int:
        """Put ``tokens`` into the first sequence with room; return which."""
        best, node = self.best, 1
        while node < self.leaves:
            node *= 2
            if best[node] < tokens:
                node += 1
        taken = node - self.leaves
        best[node] -= tokens
        while node > 1:
            node //= 2
            best[node] = max(best[2 * node], best[2 * node + 1])
        return taken


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of whole documents; no length may exceed ``capacity``."""
    space = FreeSpace(len(lengths), capacity)
    sequences: list[list[Piece]] = []
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        at = space.take(lengths[doc])
        if at == len(sequences):
            sequences.append([])
        sequences[at].append((doc, 0, lengths[doc]))
    return sequences


def pack(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences without padding: each is full, or as long as a power of two."""
    packed = first_fit_decreasing(lengths, capacity)
    packed.sort(key=lambda s: -sum(p[2] for p in s))
    full, emptiest = [], len(packed) - 1
    for at, sequence in enumerate(packed):
        if at > emptiest:
            break
        free = capacity - sum(p[2] for p in sequence)
        while free and emptiest > at:
            sequence.append(_cut(packed[emptiest], free))
            free -= sequence[-1][2]
            emptiest -= not packed[emptiest]
        full += [sequence] if not free else _powers_of_two(sequence)
    return full


def _cut(sequence: list[Piece], most: int) -> Piece:
    """Take the last piece of ``sequence``, or as much of it as ``most``."""
    doc, start, length = sequence.pop()
    if length > most:
        sequence.append((doc, start + most, length - most))
    return doc, start, min(length, most)


def _powers_of_two(sequence: list[Piece]) -> list[list[Piece]]:
    left, out = sum(p[2] for p in sequence), []
    while left:
        size = 1 << left.bit_length() - 1
        left -= size
        out.append([])
        while size:
            out[-1].append(_cut(sequence, size))
            size -= out[-1][-1][2]
    return out


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: which tokens of which document lie where.

    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's. ``ids_crc32`` is the checksum of the piece's ids as unsigned
    little-endian 32-bit integers; ``with_ids`` adds those as ``ids``. A null
    or empty text has its end id alone; repeated rows are packed each for
    itself; other columns are ignored.
    """
    if sequence_tokens < 1 or sequence_tokens & (sequence_tokens - 1):
        raise ValueError("the sequence length must be a power of two")
    kind = documents.schema["doc_id"].dataType.simpleString()

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Full sequences' worth of each document, and what is left of it."""
        encoder, row = word_tokenizer(tokenizer), TaskContext.get().partitionId() << 40
        for batch in text_slices(batches):
            ids, bounds = encoder.encode(batch.column("text"))
            sizes = np.diff(bounds)
            parts = -(-sizes // sequence_tokens)
            doc = np.repeat(np.arange(len(sizes)), parts)
            first = np.cumsum(parts) - parts
            start = (np.arange(len(doc)) - first[doc]) * sequence_tokens
            length = np.minimum(sizes[doc] - start, sequence_tokens)
            wide = ids.astype("<u4").tobytes()
            at = 4 * (bounds[doc] + start)
            yield pa.RecordBatch.from_pydict(
                {
                    "row": row + np.arange(len(doc)),
                    "doc_id": batch.column("doc_id").take(pa.array(doc)),
                    "start": start,
                    "doc_tokens": sizes[doc],
                    "length": length,
                    "ids": [wide[a:b] for a, b in zip(at, at + 4 * length, strict=True)],
                }
            )
            row += len(doc)

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            packed = pack(batch.column("length").to_pylist(), sequence_tokens)
            pieces = np.array([p for s in packed for p in s], dtype=np.int64).reshape(-1, 3)
            counts = np.array([len(s) for s in packed], dtype=np.int64)
            doc, skipped, length = pieces.T
            before = np.cumsum(length) - length
            firsts = np.cumsum(counts) - counts
            ids = batch.column("ids").to_pylist()
            cut = [ids[d][4 * a : 4 * (a + n)] for d, a, n in pieces.tolist()]
            rows = batch.select(["doc_id", "start", "doc_tokens"]).take(pa.array(doc))
            out = {
                "doc_id": rows.column("doc_id"),
                "start": np.asarray(rows.column("start")) + skipped,
                "length": length,
                "ids_crc32": np.array([zlib.crc32(x) for x in cut], dtype=np.int64),
                "doc_tokens": rows.column("doc_tokens"),
                "sequence_id": sequence + np.repeat(np.arange(len(packed)), counts),
                "offset": before - np.repeat(before[firsts], counts),
            }
            yield pa.RecordBatch.from_pydict(out | ({"ids": cut} if with_ids else {}))
            sequence += len(packed)

    split_rows = documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        split,
        f"row long, doc_id {kind}, start long, doc_tokens long, length long, ids binary",
    )
    groups = split_rows.repartition(F.xxhash64("row")).drop("row")
    return groups.mapInArrow(
        fill,
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long" + ", ids binary" * with_ids,
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of the ``documents`` table into sequences of 2048."""
    return pack_documents(table(spark, folder, "documents"), default_tokenizer())
