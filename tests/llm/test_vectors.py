"""Clustering and compression of vectors against plain loops over all vectors.

The vectors are made up here, with nulls, non-finite values, repeated rows and
columns whose names clash with the operators' own.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from soakrun.llm.clustering import cluster_vectors
from soakrun.llm.codes import compress_vectors
from soakrun.llm.vptree import VantageTree

SCHEMA = "vec_id long, embedding array<float>, label int, error string, cluster string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(5, 8)) * 0.3
    rows = [(i, (centres[i % 5] + draw.normal(size=8) * 0.05).astype("f4").tolist(), i % 3 or None) for i in range(300)]
    rows += [rows[7], (400, [0.25] * 8, 1), (401, [0.25] * 8, 1), (402, None, 2), (403, [float("nan")] + [0.0] * 7, 2)]
    rows += [(404, [float("inf")] * 8, 2), (405, [None] + [0.0] * 7, 2), (None, [0.5] * 8, None), (406, [1e30] * 8, 9)]
    return [(*row, "x", "y") for row in rows]


def whole(rows: list[tuple], scale: int) -> list[tuple]:
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    return [(r[0], [int(np.floor(min(max(x * scale, -(2**27)), 2**27))) for x in r[1]], r[2]) for r in kept]


def nearest(vector: list[int], points: list[list[int]]) -> tuple[int, int]:
    return min((sum((a - b) ** 2 for a, b in zip(vector, p, strict=True)), i) for i, p in enumerate(points))


def mean(vectors: list[list[int]]) -> list[int]:
    return [sum(x) // len(vectors) for x in zip(*vectors, strict=True)]


def sha(numbers: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def test_tree_finds_what_a_full_scan_finds():
    draw = np.random.default_rng(1)
    for count in (1, 2, 7, 90):
        points, vectors = draw.integers(-4, 5, (count, 3)), draw.integers(-5, 6, (500, 3))
        distances = ((vectors[:, None] - points) ** 2).sum(axis=2)
        number, distance = VantageTree(points).nearest(vectors)
        assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_clusters_match_a_plain_loop(spark, rows):
    vectors = whole(rows, 1024)
    drawn = sorted(vectors, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [r[1] for r in drawn[:6]]
    for _ in range(4):
        groups = defaultdict(list)
        for _, vector, _ in vectors:
            groups[nearest(vector, centroids)[1]].append(vector)
        centroids = [mean(groups[i]) if groups[i] else c for i, c in enumerate(centroids)]
    found = [(i, *nearest(vector, centroids)) for i, vector, _ in vectors]
    inertia = defaultdict(int)
    for _, distance, number in found:
        inertia[number] += distance
    expected = [(i, n, d, inertia[n], sum(inertia.values()), sha(centroids[n])) for i, d, n in found]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = cluster_vectors(spark, table, clusters=6, rounds=4, dimensions=8)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_codes_match_a_plain_loop(spark, rows):
    vectors = whole(rows, 256)
    parts = lambda v: [v[i : i + 3] for i in range(0, 9, 3)]
    cut = [(i, parts([*v, 0]), label) for i, v, label in vectors]
    start = sorted(cut, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:20]
    books = [[r[1][p] for r in start] for p in range(3)]
    for _ in range(2):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for _, v, _ in cut:
                groups[nearest(v[p], book)[1]].append(v[p])
            books[p] = [mean(groups[i]) if groups[i] else e for i, e in enumerate(book)]
    expected, by_label = [], defaultdict(int)
    for i, v, label in cut:
        found = [nearest(v[p], books[p]) for p in range(3)]
        error = sum(d for d, _ in found)
        by_label[label] += error
        expected.append((i, "".join(f"{e:02x}" for _, e in found), error, label))
    digest = sha([x for book in books for entry in book for x in entry])
    expected = [(i, code, error, by_label[label], digest) for i, code, error, label in expected]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = compress_vectors(spark, table, parts=3, entries=20)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_tables_without_complete_vectors_give_no_rows(spark, rows):
    for part in ([], [rows[303], rows[304]]):
        table = spark.createDataFrame(part, SCHEMA)
        assert cluster_vectors(spark, table, dimensions=8).count() == 0
        assert compress_vectors(spark, table).count() == 0
