"""Group near-duplicate documents by exact similarity of their shingle sets.

Candidates come from a multi-index join on MinHash signatures. A signature has
``CHUNKS`` chunks of ``CHUNK`` symbols of 16 bits. Two signatures that differ in
fewer than 2 * CHUNKS symbols differ in at most one symbol of some chunk
(pigeonhole), so each chunk is filed under every choice of all symbols but one,
and such a pair always meets. At 80 % similarity a pair is missed about once in
thirty thousand.

Texts that meet form clusters. Within a cluster, exact intersections of the full
sets confirm the links: a large cluster is cut into blocks, every two blocks
meet in one task, and each task returns a spanning forest of its links, never
all pairs. Documents with equal sets travel as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakrun.llm.batches import text_slices
from soakrun.llm.components import components
from soakrun.llm.shingles import mix, shingle_sets, signature
from soakrun.session import written
from soakrun.sources.tables import table

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
CHUNKS, CHUNK = 12, 7
SLICE_BYTES = 1 << 20
#: Sets and shingles that a block may hold.
BLOCK_SETS, BLOCK_SHINGLES = 1_024, 1_000_000
#: Sets of small clusters that share a task's group.
SHARED_SETS = 256

_RANDOM = np.random.default_rng(20)
_SALTS, _FACTORS, _WEIGHTS, _PLACES = (
    _RANDOM.integers(1, 1 << 63, CHUNKS * CHUNK, dtype=np.uint64) | np.uint64(1) for _ in range(4)
)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature and chunk, a key for every choice of CHUNK - 1 symbols."""
    symbols = (mix(signatures) & np.uint64(0xFFFF)) + np.uint64(1)
    terms = (symbols * _WEIGHTS).reshape(-1, CHUNKS, CHUNK)
    keys = terms.sum(axis=2, keepdims=True, dtype=np.uint64) - terms
    return mix(keys.reshape(-1, CHUNKS * CHUNK) + _PLACES)


def set_id(shingles: np.ndarray) -> int:
    """One number for a whole set, signed as Spark wants it."""
    whole = np.array([shingles.sum(dtype=np.uint64)]) ^ mix(mix(shingles).sum(dtype=np.uint64, keepdims=True))
    return int(mix(whole).astype(np.int64)[0])


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it is linked with, directly or through
    others. Intersections are exact: shingles in many sets are counted by a
    matrix product, the others pair by pair."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    lengths = np.diff(np.append(starts, len(shingles)))
    common = np.zeros((n, n), dtype=np.float32)
    frequent = np.flatnonzero(lengths > 32)
    for at in range(0, len(frequent), 2048):
        part = frequent[at : at + 2048]
        held = np.zeros((n, len(part)), dtype=np.float32)
        column = np.repeat(np.arange(len(part)), lengths[part])
        place = np.concatenate([np.arange(starts[i], starts[i] + lengths[i]) for i in part])
        held[owner[place], column] = 1
        common += held @ held.T
    for length in range(2, 33):
        rows = owner[starts[lengths == length][:, None] + np.arange(length)]
        if len(rows):
            a, b = np.triu_indices(length, 1)
            pairs = (rows[:, a] * n + rows[:, b]).ravel()
            pairs, times = np.unique(pairs, return_counts=True)
            common[pairs // n, pairs % n] += times
            common[pairs % n, pairs // n] += times
    union = sizes[:, None] + sizes[None, :] - common.astype(np.int64)
    a, b = np.nonzero(100 * common.astype(np.int64) >= percent * union)
    first = np.arange(n)
    while True:
        least = first.copy()
        np.minimum.at(least, a, first[b])
        least = least[least]
        if (least == first).all():
            return first
        first = least


def near_duplicates(
    spark: SparkSession,
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = LEAST_PERCENT,
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` per
    document.

    Documents are linked if their sets of word shingles have at least ``percent``
    % of their union in common. ``component_id`` is the smallest doc_id reachable
    over links; ``kept`` marks that document. A null text or one without words is
    linked with nothing. Rows that repeat an id are each judged by their text.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), shingle_words)
            keys = index_keys(np.array([signature(s, _SALTS, _FACTORS) for s in sets]))
            bounds = np.arange(len(sets) + 1, dtype=np.int32) * CHUNKS * CHUNK
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "text_hash": batch.column("text_hash"),
                    "n_shingles": np.array([len(s) for s in sets], dtype=np.int64),
                    "set_id": pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                    "keys": pa.ListArray.from_arrays(bounds, keys.astype(np.int64).ravel()),
                }
            )

    described = written(
        spark,
        texts.withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit("")))).mapInArrow(
            describe,
            f"doc_id {kind}, text_hash long, n_shingles long, set_id long, keys array<long>",
        ),
        "shingle-sets",
    )
    filled = described.where(F.col("set_id").isNotNull())

    # Sets that share a key meet at the key's smallest set.
    filed = filled.select("set_id", F.explode("keys").alias("key"))
    meeting = filed.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last"))
    meeting = written(spark, meeting.where("a != last").select("key", "a"), "shared-keys")
    met = filed.join(meeting, "key").groupBy("set_id").agg(F.collect_set("a").alias("met"))
    # A set and all it met are linked through the smallest of them. In a large
    # group most sets then share the same few links.
    least = F.array_min("met")
    others = F.array_remove(F.array_union("met", F.array("set_id")), least)
    stars = met.select(least.alias("a"), F.explode(others).alias("b")).distinct()
    clusters = components(spark, stars).select(
        F.col("node").alias("set_id"), F.col("root").alias("cluster")
    )

    # One document stands for each set; equal ids with other texts drop out below.
    one = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    one = written(spark, one, "distinct-sets")
    members = one.join(clusters, "set_id")
    links = components(spark, _confirmed_links(texts, members, shingle_words, percent))
    linked_sets = written(
        spark, one.join(links.withColumnRenamed("node", "set_id"), "set_id", "left"), "linked-sets"
    )
    root = F.coalesce("root", "set_id")
    smallest = linked_sets.groupBy(root.alias("root")).agg(F.min("doc_id").alias("component_id"))
    placed = written(
        spark,
        linked_sets.select("set_id", root.alias("root")).join(smallest, "root").select("set_id", "component_id"),
        "set-components",
    )
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        described.drop("keys")
        .join(placed, "set_id", "left")
        .withColumn("component_id", component)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", "kept", "text_hash")
    )


def _confirmed_links(texts: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Edges ``a`` and ``b`` between sets, enough to connect all that are linked."""

    def full_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), shingle_words)
            same = [set_id(s) == i for s, i in zip(sets, batch.column("set_id").to_pylist(), strict=True)]
            out = batch.select(["set_id", "group"]).append_column(
                "shingles", pa.array([s.tobytes() for s in sets], pa.binary())
            )
            yield out.filter(pa.array(same))

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by("set_id")
        ids = np.asarray(group.column("set_id"))
        _, once = np.unique(ids, return_index=True)
        shingles = group.column("shingles")
        first = linked([np.frombuffer(shingles[i].as_py(), np.uint64) for i in once.tolist()], percent)
        ids = ids[once]
        joined = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": ids[first[joined]], "b": ids[joined]})

    sizes = members.groupBy("cluster").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES))
    groups = max(1, members.count() // SHARED_SETS)
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    every_block = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
        lambda other: F.xxhash64("cluster", F.least(own, other), F.greatest(own, other)),
    )
    shared = F.array(F.pmod(F.xxhash64("cluster"), F.lit(groups)))
    dealt = members.join(sizes.select("cluster", blocks.alias("blocks")), "cluster").select(
        "doc_id", "set_id", F.when(F.col("blocks") == 1, shared).otherwise(every_block).alias("groups")
    )
    kept = dealt.withColumnRenamed("doc_id", "member")
    with_text = texts.join(kept, F.col("doc_id").eqNullSafe(F.col("member")))
    sets = with_text.select("text", "set_id", "groups").withColumnRenamed("groups", "group")
    return (
        sets.mapInArrow(full_sets, "set_id long, group array<long>, shingles binary")
        .withColumn("group", F.explode("group"))
        .groupBy("group")
        .applyInArrow(link, "a long, b long")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, over shingles of 4 words."""
    return near_duplicates(spark, table(spark, folder, "documents"), shingle_words=4)
