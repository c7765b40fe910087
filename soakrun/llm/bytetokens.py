"""Token ids of whole texts under a byte-level vocabulary, at the cost of their
distinct words.

Such a tokenizer reads a text in units that don't reach across a single space,
which belongs to the word after it. So " word" has the same ids wherever it
stands, and each distinct word of a batch is looked up once. A space next to other
white space may join it in one unit; texts that hold such are encoded whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 2
#: Words and ids that a worker remembers before it starts afresh.
REMEMBERED_WORDS, REMEMBERED_IDS = 400_000, 4_000_000
_GAP = r"[\s\pZ\x0b\x1c-\x1f\x{85}]"


def default_byte_tokenizer() -> str:
    """The vocabulary file used unless a job is given another."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ByteTokenizer:
    """Encodes Arrow text arrays with a byte-level tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        # "Ġ" stands for the space that a word starts with.
        self.starts_word = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (uint32), each text's ids followed by the end id,
        and each text's bounds there. A null text is empty."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, f"{_GAP} | {_GAP}")
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        at = np.asarray(lists.offsets, dtype=np.int64)
        at = at - at[0]
        words = lists.flatten()
        first = np.zeros(len(words), dtype=bool)
        first[at[:-1]] = True
        words = pc.if_else(pa.array(first), words, pc.binary_join_element_wise(" ", words, ""))
        unsplit = np.zeros(len(words), dtype=bool)
        unsplit[at[:-1][np.asarray(whole)]] = True
        words = pc.replace_with_mask(words, pa.array(unsplit), texts.filter(whole))

        coded = words.dictionary_encode()
        known = self._distinct(coded.dictionary)
        # One more "word" after each text stands for its end id.
        which = np.insert(np.asarray(coded.indices), at[1:], len(known) - 1)
        ids = known.take(pa.array(which))
        ends = np.asarray(ids.offsets)[at[1:] + np.arange(1, len(at))]
        return np.asarray(ids.flatten()), np.append(0, ends)

    def _distinct(self, words: pa.Array) -> pa.ListArray:
        """Ids of distinct words, and last the end id. A stop or comma after
        letters is a unit of its own, so such a word is put together."""
        stems = pc.utf8_slice_codeunits(words, 0, -1)
        letters = pc.utf8_is_alpha(pc.utf8_ltrim(stems, " "))
        marks = [pc.and_(pc.ends_with(words, mark), letters) for mark in ".,"]
        stems = pc.if_else(pc.or_(*marks), stems, words)
        coded = pa.concat_arrays([stems, pa.array(["", ".", ","], stems.type)]).dictionary_encode()
        which = self._look_up(coded.dictionary.to_pylist())[np.asarray(coded.indices)]
        nothing, stop, comma = which[-3:]
        tails = np.where(marks[0], stop, np.where(marks[1], comma, nothing))
        parts = pa.ListArray.from_arrays(pa.array(self.bounds), pa.array(self.ids))
        parts = parts.take(pa.array(np.column_stack([which[:-3], tails]).ravel()))
        bounds = np.asarray(parts.offsets)[::2]
        ids = np.append(np.asarray(parts.flatten()), np.uint32(END_ID))
        return pa.ListArray.from_arrays(pa.array(np.append(bounds, bounds[-1] + 1)), pa.array(ids))

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int32)

    def _look_up(self, words: list[str]) -> np.ndarray:
        """The number of each word among those remembered."""
        if len(self.known) > REMEMBERED_WORDS or len(self.ids) > REMEMBERED_IDS:
            self._forget()
        known = self.known
        new = [w for w in words if w not in known]
        # Words of letters share calls, as their first ids tell them apart.
        spaced = [w for w in new if w[:1] == " " and w[1:].isalpha()]
        others = [w for w in new if w[:1] != " " or not w[1:].isalpha()]
        lines = ["".join(spaced[i : i + 500]) for i in range(0, len(spaced), 500)]
        ids = np.array([i for x in self._encode(lines) for i in x.ids], dtype=np.uint32)
        ends = np.append(np.flatnonzero(self.starts_word[ids]), len(ids))[1:]
        rest = [x.ids for x in self._encode(others)]
        ends = np.concatenate([ends, len(ids) + np.cumsum([len(x) for x in rest], dtype=np.int64)])
        if len(ends) != len(new):
            raise ValueError("the tokenizer doesn't mark the starts of words")
        known.update(zip(spaced + others, range(len(known), len(known) + len(new)), strict=True))
        self.bounds = np.append(self.bounds, (ends + len(self.ids)).astype(np.int32))
        self.ids = np.concatenate([self.ids, ids, np.array([i for x in rest for i in x], np.uint32)])
        return np.fromiter(map(known.__getitem__, words), np.int32, len(words))

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer, with the words it remembers, per Python worker."""
    return ByteTokenizer(path)
