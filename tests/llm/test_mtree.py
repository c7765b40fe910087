"""The metric tree against a full scan."""

from __future__ import annotations

import numpy as np
import pytest

from soakrun.llm.mtree import MTree


@pytest.mark.parametrize(("size", "width", "clusters"), [(1, 2, 1), (3, 4, 1), (3000, 8, 3), (3000, 3, 40), (2000, 16, 0)])
def test_search_equals_full_scan(size, width, clusters):
    """Spread, clustered and (without clusters) mostly equal vectors."""
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(max(clusters, 1), width)) * 100
    spread = 10 if clusters else 0.01
    vectors = np.floor(centres[rng.integers(0, len(centres), size)] + rng.normal(size=(size, width)) * spread)
    ids = rng.permutation(size * 3)[:size]
    query, found, score = MTree(ids, vectors).search(vectors[:50], 7, without=ids[:50])
    want = set()
    for i, (vector, own) in enumerate(zip(vectors[:50], ids[:50], strict=True)):
        scores = vectors @ vector
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != own][:7]
        want |= {(i, ids[j], scores[j]) for j in order}
    assert set(zip(query, found, score, strict=True)) == want
