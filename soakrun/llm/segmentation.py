"""Encode texts into the N best segmentations of a SentencePiece vocabulary.

Every way to cut a text into pieces is a path through a lattice. A forward
Viterbi pass gives the best score of reaching each position; a backward A* search
from the end uses these as exact heuristics, so complete paths come out best
first and no other is opened.

No piece reaches from a word into the space after it, so a text's lattice falls
into its words, each with the run of spaces before it. The forward pass runs once
for each distinct word of a Python worker and also tells how much the word's second
best path loses. A text's N best depart from the best only in the N - 1 words that
lose least, so the backward search runs for these alone.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakrun.llm.batches import text_slices
from soakrun.sources.tables import table

SPACE = "▁"
BEST = 3
#: Score of a byte that stands in for part of a character without a piece.
BYTE_SCORE = -20.0
REMEMBERED_WORDS = 200_000
#: Words of up to this length are searched many at once.
SHORT_WORD = 24
_SPACED_WORD = re.compile(" ( *[^ ]*)")

Path = tuple[float, bytes]  # score, ids as little-endian 32-bit integers


class Segmenter:
    """N-best encoder and decoder over a model file's pieces.

    The file ranks its pieces instead of giving probabilities; a piece of rank r
    scores -log(r + 2), as word frequencies fall with rank."""

    def __init__(self, path: str, best: int = BEST):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.best = best
        self.scores: dict[str, tuple[float, bytes]] = {}
        surface: list[bytes] = []
        self.bytes: list[bytes] = [b""] * 256
        for i in range(model.get_piece_size()):
            piece, code = model.id_to_piece(i), np.array([i], "<u4").tobytes()
            if model.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = code
                surface.append(bytes([int(piece[3:-1], 16)]))
                continue
            surface.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.encode())
            if surface[i]:
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"piece {piece!r} reaches across the end of a word")
                self.scores[piece] = (-math.log(2 - model.get_score(i)), code)
        self.surface = pa.array(surface, pa.binary())
        pieces = {piece: code for piece, code in self.scores.items() if len(piece) <= SHORT_WORD}
        self.pieces = pa.array(pieces)
        self.piece_scores = np.array([score for score, _ in pieces.values()])
        self.piece_ids = np.frombuffer(b"".join(code for _, code in pieces.values()), "<u4")
        self.longest = max(map(len, pieces))
        # Beginnings of pieces that are no pieces themselves have no score.
        self.lattice: dict[str, tuple[float, bytes] | None] = {
            piece[:i]: None for piece in self.scores for i in range(1, len(piece))
        } | self.scores
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, tuple[float, bytes, float]] = {}
        self.choices: dict[str, list[Path]] = {}

    def encode(self, text: str) -> list[Path]:
        """The N best segmentations, best first; fewer if there are no more."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[list[Path]]:
        """The N best segmentations of each text."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        split = []
        for text in texts:
            text = " " + text.replace(SPACE, " ")
            split.append(_SPACED_WORD.findall(text) if "  " in text else text[1:].split(" "))
        self._learn({word for words in split for word in words if word not in self.known})
        return [self._paths(words) if text else [(0.0, b"")] for text, words in zip(texts, split, strict=True)]

    def _paths(self, words: list[str]) -> list[Path]:
        scores, ids, losses = zip(*map(self.known.__getitem__, words), strict=True)
        losses, free = list(losses), []
        for _ in range(self.best - 1):
            least = min(losses)
            if least == math.inf:
                break
            free.append(losses.index(least))
            losses[free[-1]] = math.inf
        return self._combine(words, sum(scores), list(ids), sorted(free))

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation."""
        pieces = self.surface.take(pa.array(np.frombuffer(ids, "<u4")))
        joined = pieces.buffers()[2]
        return joined.to_pybytes().decode().replace(SPACE, " ")[1:] if joined else ""

    def _combine(self, words: list[str], score: float, ids: list[bytes], free: list[int]) -> list[Path]:
        """N best of a row of words that depart from their best in ``free`` only."""
        paths = [self._choices(words[i]) for i in free]
        choices = [
            (score + sum(p[c][0] - p[0][0] for p, c in zip(paths, chosen, strict=True)), chosen)
            for chosen in product(*(range(len(p)) for p in paths))
        ]
        choices.sort(key=lambda c: (-c[0], c[1]))
        out = []
        for total, chosen in choices[: self.best]:
            for i, p, c in zip(free, paths, chosen, strict=True):
                ids[i] = p[c][1]
            out.append((total, b"".join(ids)))
        return out

    def _learn(self, words: Iterable[str]) -> None:
        """Remember each word's best path with the space before it: score, ids and
        how much less the second best scores. Further spaces before the word stand
        at its start."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        for length, some in by_length.items():
            rest = self._learn_together(some, length + 1) if length < SHORT_WORD and len(some) > 50 else some
            for word in rest:
                self._learn_word(word)

    def _learn_together(self, words: list[str], size: int) -> list[str]:
        """The forward pass over many words of one length, each with its space.
        Returns the words that hold a character without a piece."""
        texts = pc.binary_join_element_wise(SPACE, pc.replace_substring(pa.array(words), " ", SPACE), "")
        best = np.full((size + 1, len(words)), -math.inf)
        second, came, piece = best.copy(), np.zeros(best.shape, np.int64), np.zeros(best.shape, np.int64)
        best[0], whole = 0.0, np.ones(len(words), dtype=bool)
        steps = [(a, b) for a in range(size) for b in range(a + 1, min(size, a + self.longest) + 1)]
        parts = pa.concat_arrays([pc.utf8_slice_codeunits(texts, start, end) for start, end in steps])
        found_at = pc.index_in(parts, self.pieces).fill_null(-1).to_numpy().reshape(len(steps), -1)
        for (start, end), found in zip(steps, found_at, strict=True):
            if end == start + 1:
                whole &= found >= 0
            some = np.flatnonzero(found >= 0)
            score, before = self.piece_scores[found[some]], best[end, some]
            total = best[start, some] + score
            better = total > before
            second[end, some] = np.where(
                better, np.maximum(before, second[start, some] + score), np.maximum(second[end, some], total)
            )
            best[end, some] = np.maximum(before, total)
            some = some[better]
            came[end, some], piece[end, some] = start, found[some]
        rows, at, codes = np.arange(len(words)), np.full(len(words), size), []
        while at.any():
            codes.append(np.where(at > 0, piece[at, rows], -1))
            at = came[at, rows]
        codes = np.array(codes[::-1]).T
        used = codes >= 0
        ids, ends = self.piece_ids[codes[used]].tobytes(), 4 * np.cumsum(used.sum(axis=1))
        starts = np.append(0, ends[:-1])
        best, loss = best[size], np.where(whole, best[size], 0.0) - second[size]
        paths = zip(best.tolist(), starts.tolist(), ends.tolist(), loss.tolist(), strict=True)
        self.known.update(
            (word, (score, ids[a:b], loss))
            for word, known, (score, a, b, loss) in zip(words, whole.tolist(), paths, strict=True)
            if known
        )
        return [word for word, known in zip(words, whole.tolist(), strict=True) if not known]

    def _learn_word(self, word: str) -> None:
        text = SPACE + word.replace(" ", SPACE)
        size, lattice = len(text), self.lattice
        best, second = [0.0] + [-math.inf] * size, [-math.inf] * (size + 1)
        came: list[tuple[int, bytes]] = [(0, b"")] * (size + 1)
        for start in range(size):
            so_far, next_best = best[start], second[start]
            if text[start] not in self.scores:
                score, code = self._bytes(text[start])
                steps = [(start + 1, score, code)]
            else:
                steps = []
            for end in range(start + 1, size + 1):
                piece = lattice.get(text[start:end], 0)
                if piece:
                    steps.append((end, *piece))
                elif piece == 0:
                    break
            for end, score, code in steps:
                total = so_far + score
                if total > best[end]:
                    second[end] = max(best[end], next_best + score)
                    best[end], came[end] = total, (start, code)
                elif total > second[end]:
                    second[end] = total
        codes, at = [], size
        while at:
            at, code = came[at]
            codes.append(code)
        self.known[word] = best[size], b"".join(reversed(codes)), best[size] - second[size]

    def _bytes(self, character: str) -> tuple[float, bytes]:
        """Score and ids of a character without a piece."""
        raw = character.encode("utf-8", "replace")
        return BYTE_SCORE * len(raw), b"".join([self.bytes[b] for b in raw])

    def _choices(self, word: str) -> list[Path]:
        if word not in self.choices:
            self.choices[word] = self._search(SPACE + word.replace(" ", SPACE))
        return self.choices[word]

    def _search(self, text: str) -> list[Path]:
        """The N best paths: forward Viterbi, then backward A* over the pieces."""
        size, lattice = len(text), self.lattice
        reach = [0.0] + [-math.inf] * size
        arriving: list[list[tuple[int, float, bytes]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            if text[start] not in self.scores:
                arriving[start + 1].append((start, *self._bytes(text[start])))
            for end in range(start + 1, size + 1):
                piece = lattice.get(text[start:end], 0)
                if piece:
                    arriving[end].append((start, *piece))
                elif piece == 0:
                    break
            reach[start + 1] = max(reach[at] + score for at, score, _ in arriving[start + 1])
        queue, found, pushed = [(-reach[size], 0, size, 0.0, b"")], [], 0
        # No position lies on more than N of the N best paths. Long runs of spaces
        # have very many equally good ones.
        left = [self.best] * (size + 1)
        while queue and len(found) < self.best:
            _, _, at, score, ids = heapq.heappop(queue)
            if not at:
                found.append((score, ids))
                continue
            if not left[at]:
                continue
            left[at] -= 1
            for start, more, code in arriving[at]:
                pushed += 1
                heapq.heappush(queue, (-(score + more + reach[start]), pushed, start, score + more, code + ids))
        return found


@lru_cache(maxsize=2)
def segmenter(path: str, best: int) -> Segmenter:
    """One segmenter, with the words it remembers, per Python worker."""
    return Segmenter(path, best)


def default_vocabulary() -> str:
    """The vocabulary file used unless a job is given another."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segment_documents(
    documents: DataFrame, vocabulary: str, best: int = BEST, with_ids: bool = False
) -> DataFrame:
    """A row for each document and ``rank`` (from 1) of its ``best`` segmentations.

    ``score`` is the sum of its pieces' scores, ``ids_crc32`` the checksum of its
    ids as little-endian 32-bit integers (``with_ids`` adds them), and
    ``restored`` tells whether they decode to the text. A null or empty text has
    one segmentation without pieces. The character U+2581 stands for a space in
    the vocabulary and comes back as one.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def segment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = segmenter(vocabulary, best)
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            rows = [
                (i, rank, score, ids, coder.decode(ids) == texts[i])
                for i, paths in enumerate(coder.encode_all(texts))
                for rank, (score, ids) in enumerate(paths, 1)
            ]
            doc, rank, score, ids, restored = zip(*rows, strict=True)
            out = {
                "doc_id": batch.column("doc_id").take(pa.array(doc)),
                "rank": pa.array(rank, pa.int32()),
                "score": pa.array(score, pa.float64()),
                "n_pieces": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                "restored": pa.array(restored),
            }
            yield pa.RecordBatch.from_pydict(out | ({"ids": pa.array(ids, pa.binary())} if with_ids else {}))

    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(
        segment,
        f"doc_id {kind}, rank int, score double, n_pieces long, ids_crc32 long, restored boolean"
        + ", ids binary" * with_ids,
    )


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The three best segmentations of every text in ``documents``."""
    return segment_documents(table(spark, folder, "documents"), default_vocabulary())
