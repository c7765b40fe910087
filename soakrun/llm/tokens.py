"""Token ids of whole texts, at the cost of their distinct words.

A tokenizer that drops white space treats each white-space separated word on
its own, so a word has the same ids wherever it stands. Every batch is split
into words in Arrow, each distinct word is looked up once, and the ids of the
texts are gathered from there. Words not met before by this Python worker are
encoded by the ``tokenizers`` library, many in one call.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 1
#: Words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


def default_tokenizer() -> str:
    """The vocabulary file used unless a job is given another."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Encodes Arrow text arrays with a tokenizer file that drops white space
    and lower-cases ASCII letters."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.ends_word = np.array(
            [(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (uint32), each text's ids followed by the end id,
        and each text's bounds there. A null text is empty."""
        texts = pc.replace_substring(texts.fill_null(""), "\n", " ")
        lists = pc.split_pattern(texts, " ")
        words = lists.flatten()
        lower = pc.ascii_lower(words)
        special = pc.match_substring(words, "<|")
        words = pc.if_else(special, words, lower) if pc.any(special).as_py() else lower
        coded = words.dictionary_encode()
        ids, bounds = self._distinct(coded.dictionary)

        # One more "word" after each text stands for its end id.
        at = np.asarray(lists.offsets, dtype=np.int32)
        at = at - at[0]
        which = np.insert(np.asarray(coded.indices), at[1:], len(bounds) - 1)
        ids = np.append(ids, np.uint32(END_ID))
        out, ends = _gather(ids, np.append(bounds, len(ids)), which)
        return out, np.append(0, ends[at[1:] + np.arange(len(texts))])

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and bounds of distinct words. A stop or comma that ends a word
        of letters is a token of its own, so such a word is put together."""
        stems = pc.utf8_slice_codeunits(words, 0, -1)
        parts = [
            pc.and_(pc.ends_with(words, mark), pc.utf8_is_alpha(stems)) for mark in ".,"
        ]
        stems = pc.if_else(pc.or_(*parts), stems, words)
        coded = pa.concat_arrays([stems, pa.array(["", ".", ","], stems.type)]).dictionary_encode()
        which = self._look_up(coded.dictionary.to_pylist())[np.asarray(coded.indices)]
        nothing, stop, comma = which[-3:]
        tails = np.where(parts[0], stop, np.where(parts[1], comma, nothing))
        both = np.column_stack([which[:-3], tails]).ravel()
        ids, ends = _gather(self.ids, self.bounds, both)
        return ids, np.append(0, ends[1::2])

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _look_up(self, words: list[str]) -> np.ndarray:
        """The number of each word among those remembered."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        known = self.known
        new = [w for w in words if w not in known]
        letters = [w for w in new if w.lower().isalpha()]
        others = [w for w in new if not w.lower().isalpha()]
        # Letters alone make one unit of the tokenizer, whose last id is marked
        # as a word's end; so many words can share one call.
        lines = [" ".join(letters[i : i + 500]) for i in range(0, len(letters), 500)]
        ids = np.array([i for x in self._encode(lines) for i in x.ids], dtype=np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        rest = [x.ids for x in self._encode(others)]
        ends = np.concatenate([ends, len(ids) + np.cumsum([len(x) for x in rest], dtype=np.int64)])
        if len(ends) != len(new):
            raise ValueError("the tokenizer doesn't mark the ends of words")
        known.update(zip(letters + others, range(len(known), len(known) + len(new)), strict=True))
        self.bounds = np.append(self.bounds, ends + len(self.ids))
        self.ids = np.concatenate([self.ids, ids, np.array([i for x in rest for i in x], np.uint32)])
        return np.fromiter(map(known.__getitem__, words), np.int32, len(words))

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def _gather(ids: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words ``which``, one after another, and where each ends."""
    firsts, counts = bounds[:-1].astype(np.int32), np.diff(bounds).astype(np.int32)
    counts = counts[which]
    ends = np.cumsum(counts, dtype=np.int32)
    at = np.repeat(firsts[which] - ends + counts, counts)
    at += np.arange(len(at), dtype=np.int32)
    return ids[at], ends


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer, with the words it remembers, per Python worker."""
    return WordTokenizer(path)
