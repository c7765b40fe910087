"""Pack whole documents into as few training sequences as possible.

Sequences are filled one after another, each as full as the lengths at hand
allow (minimum bin slack). The longest piece left opens a sequence. A bitset then
holds every total that a choice of the other lengths can reach, built up length
by length, and the best total is traced back to its lengths. Such a combination
stays the best while its lengths last, so it fills many sequences at once. Several
choices are often equally full: one plan prefers long pieces, another short ones,
and the plan with fewer sequences is kept.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakrun.llm.batches import text_slices
from soakrun.llm.bytetokens import byte_tokenizer, default_byte_tokenizer
from soakrun.sources.tables import table

SEQUENCE_TOKENS = 1024
#: Pieces and bytes that a task packs together.
GROUP_PIECES, GROUP_BYTES = 1 << 19, 128 << 20


def fullest(counts: list[int], room: int, prefer_long: bool) -> list[int]:
    """Lengths that add up to as much of ``room`` as any choice does;
    ``counts[n]`` pieces of length n are at hand."""
    within = (1 << room + 1) - 1
    reached, steps = 1, []
    for length in range(room, 0, -1) if prefer_long else range(1, room + 1):
        for _ in range(min(counts[length], room // length)):
            more = reached | reached << length & within
            if more == reached:
                break
            steps.append((length, reached))
            reached = more
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def combinations(lengths: np.ndarray, capacity: int, prefer_long: bool) -> Iterator[tuple[list[int], int]]:
    """Lengths that share a sequence and how many sequences hold them, until
    every piece is used; no length may exceed ``capacity``."""
    counts = np.bincount(lengths, minlength=capacity + 1).tolist()
    longest = capacity
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return
        counts[longest] -= 1
        chosen = [longest, *fullest(counts, capacity - longest, prefer_long)]
        counts[longest] += 1
        used = Counter(chosen)
        times = min(counts[length] // n for length, n in used.items())
        for length, n in used.items():
            counts[length] -= n * times
        yield chosen, times


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The sequence of each piece, its place there, and how many sequences there are."""
    order = np.argsort(lengths, kind="stable")
    following = np.searchsorted(lengths[order], np.arange(capacity + 1))
    sequence, offset, packed = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    plans = [list(combinations(lengths, capacity, prefer_long)) for prefer_long in (True, False)]
    for chosen, times in min(plans, key=lambda plan: sum(times for _, times in plan)):
        used = 0
        for length in chosen:
            pieces = order[following[length] : following[length] + times]
            following[length] += times
            sequence[pieces], offset[pieces] = np.arange(packed, packed + times), used
            used += length
        packed += times
    return sequence, offset, packed


def pack_whole_documents(
    documents: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """One row per piece: which tokens of which document lie where.

    Documents of up to ``sequence_tokens`` stay whole; only the first piece of a
    longer one may be shorter. ``piece`` numbers a document's pieces from 0,
    ``start`` counts its tokens before the piece, ``offset`` the sequence's.
    ``ids_crc32`` is the checksum of the piece's ids as unsigned little-endian
    32-bit integers; ``with_ids`` adds those as ``ids``. Pieces are dealt at random
    into groups of bounded size, each packed by one task. A null or empty text has
    its end id alone; repeated rows are packed each for itself; other columns are
    ignored; an empty table gives no rows.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence has at least one token")
    kind = documents.schema["doc_id"].dataType.simpleString()
    piece_schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = byte_tokenizer(tokenizer), TaskContext.get().partitionId() << 40
        for batch in text_slices(batches):
            ids, bounds = encoder.encode(batch.column("text"))
            sizes = np.diff(bounds)
            parts = -(-sizes // sequence_tokens)
            doc = np.repeat(np.arange(len(sizes)), parts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            stop = sizes[doc] - (parts[doc] - 1 - piece) * sequence_tokens
            start = np.maximum(stop - sequence_tokens, 0)
            wide = ids.astype("<u4").tobytes()
            at, to = 4 * (bounds[doc] + start), 4 * (bounds[doc] + stop)
            cut = [wide[a:b] for a, b in zip(at.tolist(), to.tolist(), strict=True)]
            out = {
                "row": row + np.arange(len(doc)),
                "doc_id": batch.column("doc_id").take(pa.array(doc)),
                "piece": piece.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids_crc32": np.array([zlib.crc32(x) for x in cut], dtype=np.int64),
            }
            yield pa.RecordBatch.from_pydict(out | ({"ids": pa.array(cut, pa.binary())} if with_ids else {}))
            row += len(doc)

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = TaskContext.get().partitionId() << 40
        for group in _groups(batches):
            sequence, offset, count = pack_lengths(np.asarray(group.column("length")), sequence_tokens)
            group = group.append_column("sequence_id", pa.array(packed + sequence))
            yield from group.append_column("offset", pa.array(offset)).to_batches()
            packed += count

    pieces = documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        split, f"row long, {piece_schema}"
    )
    # The order within a task is fixed, so a task that runs again packs alike.
    dealt = pieces.withColumn("row", F.xxhash64("row")).repartition("row").sortWithinPartitions("row").drop("row")
    return dealt.mapInArrow(fill, f"{piece_schema}, sequence_id long, offset long")


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    group: list[pa.RecordBatch] = []
    for batch in batches:
        group.append(batch)
        if sum(b.num_rows for b in group) >= GROUP_PIECES or sum(b.nbytes for b in group) >= GROUP_BYTES:
            yield pa.Table.from_batches(group)
            group = []
    if group:
        yield pa.Table.from_batches(group)


def tightly_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of the ``documents`` table into sequences of 1024."""
    return pack_whole_documents(table(spark, folder, "documents"), default_byte_tokenizer())
