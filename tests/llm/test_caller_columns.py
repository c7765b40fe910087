"""Columns of the caller that are named like working columns, on rows made up for
the test, and empty tables."""

from __future__ import annotations

import pytest

from soakrun.llm.passages import cut_repeated_passages
from soakrun.llm.pii import mask_personal_data
from soakrun.llm.syncmers import with_fingerprint

NAMES = ["_doc", "_units", "_DOC_", "personal_data", "_inner", "_anchors"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, *NAMES) for i, text in enumerate(["write to a@b.org now\nmore", None, "", "write to a@b.org now\n"])]
    return spark.createDataFrame(rows, f"doc_id long, text string, {', '.join(f'{n} string' for n in NAMES)}")


def passages(spark, frame):
    return cut_repeated_passages(spark, frame).drop("removed_spans")


def personal(spark, frame):
    return mask_personal_data(frame)


def fingerprints(spark, frame):
    return with_fingerprint(frame, "text", "fingerprint").drop("fingerprint")


@pytest.mark.parametrize(
    "operator,texts",
    [
        (passages, ["write to a@b.org now\nmore", None, "", ""]),
        (personal, ["write to [email] now\nmore", None, "", "write to [email] now\n"]),
        (fingerprints, ["write to a@b.org now\nmore", None, "", "write to a@b.org now\n"]),
    ],
)
def test_callers_columns_come_back_unchanged(spark, documents, operator, texts):
    found = operator(spark, documents)
    assert found.columns == documents.columns
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == [(i, t, *NAMES) for i, t in enumerate(texts)]
    assert operator(spark, documents.limit(0)).count() == 0
