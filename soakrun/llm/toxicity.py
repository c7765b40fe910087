"""Score texts for toxicity by their nearest labelled examples.

Every text becomes a vector over all its words: TF-IDF weights, raised for words
that tell toxic from clean examples, and normalised over the whole text. A
block-max inverted index of the examples finds the nearest by exact cosine:
examples lie in blocks, each term knows its largest weight per block, and blocks
that can't reach the nearest found so far are skipped. The neighbours vote,
nearer ones more; votes are calibrated on the examples themselves, each left out
in turn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soakrun.llm.batches import text_slices
from soakrun.llm.shingles import shingle_sets, word_hashes
from soakrun.session import written
from soakrun.sources.tables import table

#: Labelled examples of each class that the index holds at most.
EXAMPLES = 3_000
#: Words are numbered by a hash below this, which bounds the term weights
#: (8 MB); words that share a number count as one term.
TERMS = 1 << 20
#: How much more a term weighs that tells the classes apart without fail.
TELLING = 30.0
NEIGHBOURS = 15
BLOCK = 128
#: Blocks searched before the others are held against the nearest found.
FIRST_BLOCKS = 2
TEST_FOLDS = 5

_NO_LETTERS = r"[^\pL\p{Nl}\p{No}]+"


def term_counts(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text the numbers of its words and how often each occurs."""
    letters = pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), _NO_LETTERS, " ")
    words, bounds = word_hashes(letters)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    held, counts = np.unique(text * TERMS + (words % np.uint64(TERMS)).astype(np.int64), return_counts=True)
    cuts = np.searchsorted(held, np.arange(1, len(texts)) * TERMS)
    return list(zip(np.split(held % TERMS, cuts), np.split(counts.astype(float), cuts), strict=True))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start to before its end, in a row."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


class ExampleIndex:
    """Examples' unit vectors as postings by term, cut into one run for each
    block of examples, with the run's largest weight. ``shares`` weighs each
    example by how many labelled texts it stands for; ``vectors`` are pairs of
    term numbers and weights; ``common`` ranks terms, and ``order`` tells which
    of the given examples has each place."""

    def __init__(self, ids: list[int], toxic: np.ndarray, shares: np.ndarray, vectors: list, common: np.ndarray):
        # Texts with the same most common words, so of one language, lie together.
        lead = [t[np.argsort(-common[t], kind="stable")[:3]].tolist() for t, _ in vectors]
        order = sorted(range(len(ids)), key=lambda i: (-toxic[i], lead[i], ids[i]))
        self.order, self.ids = order, [ids[i] for i in order]
        self.toxic, self.shares = toxic[order].astype(float), shares[order]
        self.blocks = -(-len(ids) // BLOCK)
        sizes = [len(vectors[i][0]) for i in order]
        terms = np.concatenate([np.zeros(0, np.int64), *(vectors[i][0] for i in order)])
        by_term = np.argsort(terms, kind="stable")
        self.example = np.repeat(np.arange(len(order), dtype=np.int32), sizes)[by_term]
        self.weight = np.concatenate([np.zeros(0), *(vectors[i][1] for i in order)])[by_term].astype(np.float32)
        run = terms[by_term] * max(self.blocks, 1) + self.example // BLOCK
        starts = np.flatnonzero(np.diff(run, prepend=-1))
        self.starts = np.append(starts, len(run))
        self.block = self.example[starts] // BLOCK
        self.largest = np.maximum.reduceat(self.weight, starts) if len(starts) else self.weight
        self.runs = np.searchsorted(terms[by_term][starts], np.arange(TERMS + 1)).astype(np.int32)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples that share a term;
        equally near ones in the index's order."""
        first, last = self.runs[terms], self.runs[terms + 1]
        runs, weight = _ranges(first, last), np.repeat(weights, last - first)
        block = self.block[runs]
        reach = np.bincount(block, weight * self.largest[runs], self.blocks)
        order = np.argsort(-reach, kind="stable")
        places, cosines, worst = np.zeros(0, np.int64), np.zeros(0), 0.0
        for some in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            wanted = np.zeros(self.blocks, dtype=bool)
            wanted[some] = (reach[some] > 0) & (reach[some] >= worst - 1e-6)
            if not wanted.any():
                break
            chosen = wanted[block]
            start, end = self.starts[runs[chosen]], self.starts[runs[chosen] + 1]
            at = _ranges(start, end)
            found = np.bincount(self.example[at], np.repeat(weight[chosen], end - start) * self.weight[at], len(self.ids))
            if without >= 0:
                found[without] = 0.0
            least = max(worst, np.partition(found, -k)[-k] if len(found) > k else 0.0)
            near = np.flatnonzero((found > 0) & (found >= least - 1e-6))
            places, cosines = np.append(places, near), np.append(cosines, found[near])
            top = np.lexsort((places, -cosines.round(6)))[:k]
            places, cosines = places[top], cosines[top]
            worst = cosines[-1] if len(top) == k else 0.0
        return places, cosines

    def vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        """Toxic share of the neighbours, weighted by nearness."""
        weight = self.shares[places] / (1.1 - cosines)
        return float(weight @ self.toxic[places] / weight.sum())


def telling(terms: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How well each term's presence tells the classes apart: the root of its
    chi-square value per example, from 0 to 1."""
    n, t = float(len(toxic)), float(toxic.sum())
    held = np.zeros((2, TERMS))
    for kind in (0, 1):
        of_kind = [x for x, k in zip(terms, toxic, strict=True) if k == kind]
        held[kind] = np.bincount(np.concatenate([np.zeros(0, np.int64), *of_kind]), minlength=TERMS)
    every = held.sum(axis=0)
    spread = np.sqrt(every * (n - every) * t * (n - t))
    return np.abs(held[1] * n - every * t) / np.where(spread > 0, spread, np.inf)


class ToxicityModel:
    """An example index with its term weights and calibration. ``idf`` holds the
    inverse document frequency of every term number, ``labelled`` the number of
    labelled texts of each class, which its examples stand for in equal shares."""

    def __init__(self, idf: np.ndarray, examples: pd.DataFrame, labelled: dict[int, int]):
        toxic = examples["toxic"].to_numpy(dtype=int)
        shares = np.array([labelled[t] / (toxic == t).sum() for t in (0, 1) if t in toxic])[
            np.unique(toxic, return_inverse=True)[1]
        ]
        terms = [np.asarray(t, dtype=np.int64) for t in examples["terms"]]
        self.weights = idf * (1 + TELLING * telling(terms, toxic))
        vectors = [self.vector(t, n) for t, n in zip(terms, examples["counts"], strict=True)]
        worded = np.array([len(t) > 0 for t in terms], dtype=bool)
        # Texts without any word get the toxic share among such examples.
        bare = shares[~worded]
        self.bare = float((bare @ toxic[~worded] + 0.01) / (bare.sum() + 0.1)) if len(examples) else 0.0
        rows = np.flatnonzero(worded)
        ids = [int(examples["doc_id"].iloc[i]) for i in rows]
        vectors = [vectors[i] for i in rows]
        self.index = ExampleIndex(ids, toxic[rows], shares[rows], vectors, -idf)
        self.votes, self.levels = self._calibrate(vectors)

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = (1 + np.log(np.asarray(counts, dtype=float))) * self.weights[terms]
        return terms, weights / max(np.sqrt(weights @ weights), 1e-12)

    def _calibrate(self, vectors: list, bins: int = 10) -> tuple[np.ndarray, np.ndarray]:
        """Toxic share among examples by vote; it never falls as votes rise."""
        index, votes = self.index, []
        for at, example in enumerate(index.order):
            near = index.nearest(*vectors[example], NEIGHBOURS, without=at)
            votes.append(index.vote(*near) if len(near[0]) else self.bare)
        votes = np.array(votes)
        edges = np.linspace(0, 1, bins + 1)
        which = np.clip(np.digitize(votes, edges) - 1, 0, bins - 1)
        middle = (edges[1:] + edges[:-1]) / 2
        weight = np.bincount(which, index.shares, bins)
        toxic = np.bincount(which, index.shares * index.toxic, bins)
        unit = index.shares.min(initial=1.0)
        return middle, np.maximum.accumulate((toxic + unit * middle) / (weight + unit))

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[dict]]:
        """Calibrated score, and the nearest examples as evidence."""
        near = self.index.nearest(*self.vector(terms, counts), NEIGHBOURS) if len(terms) else ([], [])
        if not len(near[0]):
            return self.bare, []
        evidence = [
            {"example": self.index.ids[i], "toxic": int(self.index.toxic[i]), "cosine": float(c)}
            for i, c in zip(near[0][:3], near[1][:3], strict=True)
        ]
        return float(np.interp(self.index.vote(*near), self.votes, self.levels)), evidence


def choose_examples(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Up to ``EXAMPLES`` labelled texts of each class, drawn by a hash of their
    id, and the number of labelled texts of each class."""
    labelled = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = labelled.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    drawn = [
        labelled.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
        for toxic in (0, 1)
    ]
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(drawn[0].union(drawn[1]), "doc_id"), sizes


def without_copies(examples: DataFrame) -> DataFrame:
    """One of the examples whose smallest shingle is the same. Most near copies
    go that way; their words would pass for signs of their common label. Texts
    without words all stay, as only their share of toxic ones counts."""

    def smallest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text")
            found = zip(term_counts(texts), shingle_sets(texts, 5), strict=True)
            least = [int(s.min().astype(np.int64)) if len(terms) else None for (terms, _), s in found]
            yield batch.select(["doc_id"]).append_column("least", pa.array(least, pa.int64()))

    kind = examples.schema["doc_id"].dataType.simpleString()
    least = examples.select("doc_id", "text").mapInArrow(smallest, f"doc_id {kind}, least long")
    first = least.where("least IS NOT NULL").groupBy("least").agg(F.min("doc_id").alias("doc_id"))
    kept = first.select("doc_id").union(least.where("least IS NULL").select("doc_id")).distinct()
    return examples.join(kept, "doc_id")


def count_terms(examples: DataFrame) -> DataFrame:
    """``examples`` with ``terms``, the numbers of their words, and ``counts``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = term_counts(batch.column("text"))
            out = batch.select(["doc_id", "toxic"])
            out = out.append_column("terms", pa.array([f[0] for f in found], pa.list_(pa.int64())))
            yield out.append_column("counts", pa.array([f[1] for f in found], pa.list_(pa.float64())))

    kinds = ", ".join(f"{c} {examples.schema[c].dataType.simpleString()}" for c in ("doc_id", "toxic"))
    return examples.select("doc_id", "toxic", "text").mapInArrow(
        count, f"{kinds}, terms array<long>, counts array<double>"
    )


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Logarithm of all texts' number over that of the texts with each term."""

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(TERMS, np.int64), 0
        for batch in text_slices(batches):
            found = [terms for terms, _ in term_counts(batch.column("text"))]
            held += np.bincount(np.concatenate(found), minlength=TERMS)
            rows += batch.num_rows
        terms = np.flatnonzero(held)
        # The number of texts goes along as term -1.
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(terms, -1)), pa.array(np.append(held[terms], rows))], ["term", "texts"]
        )

    counts = texts.select("text").mapInArrow(frequencies, "term long, texts long")
    counts = counts.groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    terms, held = (counts.column(c).to_numpy() for c in ("term", "texts"))
    total = held[terms < 0].sum()
    idf = np.full(TERMS, np.log(1.0 + total))
    idf[terms[terms >= 0]] -= np.log(held[terms >= 0])
    return idf


def score_toxicity(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``score`` from 0 to 1, ``predicted`` (1 from 0.5
    on) and ``evidence``, the nearest examples, for every row of ``documents``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored, of
    several the highest counts). A text without words gets the toxic
    share of such examples. Without labels all scores are 0. Document frequencies
    come from all documents.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    examples, labelled = choose_examples(documents, labels)
    examples = written(spark, examples, "labelled-texts")
    examples = count_terms(without_copies(examples)).toPandas()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    model = ToxicityModel(inverse_frequencies(texts), examples, labelled)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [shared.value.score(*text) for text in term_counts(batch.column("text"))]
            scores = np.array([f[0] for f in found], dtype=float)
            out = batch.select(["doc_id", "text_hash"]).append_column("score", pa.array(scores))
            out = out.append_column("predicted", pa.array((scores >= 0.5).astype(np.int32)))
            yield out.append_column("evidence", pa.array([f[1] for f in found], EVIDENCE))

    return texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        score,
        f"doc_id {kind}, text_hash long, score double, predicted int, "
        "evidence array<struct<example:bigint,toxic:int,cosine:double>>",
    )


EVIDENCE = pa.list_(pa.struct([("example", pa.int64()), ("toxic", pa.int32()), ("cosine", pa.float64())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that labels aren't learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % TEST_FOLDS == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels`` outside the held-out
    fold of every fifth document."""
    labels = table(spark, folder, "labels").where(~held_out())
    scored = score_toxicity(spark, table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")
