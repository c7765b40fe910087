"""Whole documents in few sequences, and the byte-level ids they hold.

All texts are made up here, with nulls, empty and long texts, repeated rows and
columns whose names clash with the operator's own.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations as choices

import numpy as np
import pyarrow as pa
import pytest

from soakrun.llm.bytetokens import byte_tokenizer, default_byte_tokenizer
from soakrun.llm.packing import first_fit_decreasing
from soakrun.llm.slackpacking import fullest, pack_lengths, pack_whole_documents

TEXTS = [
    None, "", " ", "a b", "a  b", "a \n b", "x\n y", "x \ny", "end ", "end  ", "\n ", "a  b", "a 　b",
    "it's we'll, don't. ok", "日本 語. 。", "<|endoftext|> a<|endoftext|>b", " lead. , .", " .", "a\tb\n\nc d\n",
    "é. É, ß", "x1. y2, z", "a \x1f b", "\x1c \x1d", " ſ ʼn ǅ. 𝔘𝔫", "٣ ٤. x", "a\r\n b", "1 2 3.", "word " * 3000,
]


def library_ids(text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(default_byte_tokenizer()).encode(text or "", add_special_tokens=False).ids, 2]


def test_ids_equal_those_of_whole_texts():
    for texts in (TEXTS, TEXTS[::-1], TEXTS[:1], []):
        ids, bounds = byte_tokenizer(default_byte_tokenizer()).encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [library_ids(t) for t in texts]


def test_fullest_choice_is_as_full_as_any():
    pick = random.Random(2)
    for _ in range(300):
        lengths = [pick.randint(1, 30) for _ in range(pick.randint(0, 9))]
        room = pick.randint(0, 60)
        counts = [lengths.count(n) for n in range(61)]
        best = max(sum(c) for k in range(len(lengths) + 1) for c in choices(lengths, k) if sum(c) <= room)
        for prefer_long in (True, False):
            chosen = fullest(counts, room, prefer_long)
            assert sum(chosen) == best and not Counter(chosen) - Counter(lengths)


def test_sequences_are_few_and_hold_each_piece_once():
    lengths = np.random.default_rng(3).integers(1, 1025, 20_000)
    sequence, offset, count = pack_lengths(lengths, 1024)
    order = np.lexsort([offset, sequence])
    inside = sequence[order][1:] == sequence[order][:-1]
    assert (offset[order][1:] == np.where(inside, offset[order][:-1] + lengths[order][:-1], 0)).all()
    assert np.bincount(sequence, lengths).max() <= 1024 and sequence.max() + 1 == count
    assert count <= len(first_fit_decreasing(lengths.tolist(), 1024)) and count < 1.005 * lengths.sum() / 1024


@pytest.mark.parametrize("size", [64, 1000])
def test_only_longer_documents_are_cut(spark, size):
    rows = [(i, t, 0, 7) for i, t in enumerate(TEXTS)] + [(3, "a b", 0, 7), (None, "no id", 0, 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, piece int, offset int")
    packed = pack_whole_documents(documents, default_byte_tokenizer(), size, with_ids=True).collect()
    filled, found = defaultdict(list), defaultdict(list)
    for r in packed:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
        found[r["doc_id"]].append((r["piece"], r["start"], r["length"], bytes(r["ids"])))
    for pieces in filled.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= size
    for doc, text in enumerate(TEXTS):
        pieces, ids = sorted(found[doc]), np.array(library_ids(text), dtype="<u4").tobytes()
        if doc == 3:
            assert pieces == [(0, 0, 3, ids)] * 2
            continue
        assert b"".join(p[3] for p in pieces) == ids and [p[0] for p in pieces] == list(range(len(pieces)))
        assert all(p[2] == size for p in pieces[1:]) and len(pieces) == -(-len(ids) // 4 // size)
    assert len(found[None]) == 1


def test_no_documents_give_no_pieces(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_whole_documents(empty, default_byte_tokenizer()).count() == 0
