"""Range asymmetric numeral system coder for token ids, vectorised over lanes.

A block of ids is dealt over many interleaved lanes, each with a 64-bit state;
one numpy step codes a token on every lane. All blocks share one static
frequency table. A block holds a checksum, and checkpoints from which decoding
can start, so that parts of a block can be read in parallel.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LOW = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
LANES = 1024
CHECKPOINT_STEPS = 256
_HEADER = struct.Struct("<4sIIIII")
_MAGIC = b"RNS1"


@dataclass(frozen=True)
class FrequencyTable:
    """Share of each id in units of 2**-SCALE_BITS; ids of share 0 can't be coded."""

    shares: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Round counts to shares of at least one unit for every id that occurs."""
        total, scale = int(counts.sum()), 1 << SCALE_BITS
        present = counts > 0
        if int(present.sum()) > scale // 2:
            raise ValueError("too many distinct ids for the table's precision")
        spare = scale - int(present.sum())
        shares = np.where(present, 1 + (counts.astype(float) * spare // max(total, 1)), 0)
        shares = shares.astype(np.uint64)
        if total:
            shares[int(np.argmax(shares))] += np.uint64(scale - int(shares.sum()))
        return cls(shares)

    @property
    def firsts(self) -> np.ndarray:
        return np.cumsum(self.shares) - self.shares

    @property
    def owners(self) -> np.ndarray:
        """The id that each unit of the scale belongs to."""
        return np.repeat(np.arange(len(self.shares), dtype=np.uint32), self.shares.astype(np.int64))


def encode(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """A self-contained block. The last step may use fewer lanes."""
    bits, lanes = np.uint64(SCALE_BITS), LANES
    shares, firsts = table.shares[ids], table.firsts[ids]
    if len(ids) and not shares.all():
        raise ValueError("an id is missing from the frequency table")
    state = np.full(lanes, LOW, dtype=np.uint64)
    words, checkpoints = [], []
    steps = -(-len(ids) // lanes)
    for step in range(steps - 1, -1, -1):
        share = shares[step * lanes : (step + 1) * lanes]
        first = firsts[step * lanes : (step + 1) * lanes]
        x = state[: len(share)]
        full = x >= share << np.uint64(63 - SCALE_BITS)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> WORD_BITS, x)
        times = x // share
        state[: len(share)] = (times << bits) + (x - times * share) + first
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append((sum(map(len, words)), state.copy()))
    stream = np.concatenate([*words[::-1], np.zeros(0, np.uint32)])
    marks = b"".join(
        struct.pack("<I", len(stream) - written) + lanes_state.tobytes()
        for written, lanes_state in checkpoints[::-1]
    )
    body = marks + stream.tobytes()
    header = _HEADER.pack(_MAGIC, len(ids), lanes, CHECKPOINT_STEPS, len(checkpoints), zlib.crc32(body))
    return header + body


def decode(block: bytes, table: FrequencyTable, checkpoint: int = 0, count: int | None = None) -> np.ndarray:
    """Ids from a checkpoint on: all that follow it, or those of the next
    ``count`` checkpoints. Raises ValueError if the block is damaged."""
    magic, total, lanes, every, marks, checksum = _HEADER.unpack_from(block)
    if magic != _MAGIC or zlib.crc32(block[_HEADER.size :]) != checksum:
        raise ValueError("damaged block")
    if not total:
        return np.zeros(0, np.uint32)
    size = 4 + 8 * lanes
    mark = _HEADER.size + checkpoint * size
    at = struct.unpack_from("<I", block, mark)[0]
    state = np.frombuffer(block, np.uint64, lanes, mark + 4).copy()
    stream = np.frombuffer(block, np.uint32, offset=_HEADER.size + marks * size).astype(np.uint64)
    shares, firsts, owners = table.shares, table.firsts, table.owners
    first = checkpoint * every * lanes
    last = total if count is None else min(total, first + count * every * lanes)
    out = np.empty(last - first, dtype=np.uint32)
    bits, mask = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
    for begin in range(0, len(out), lanes):
        part = out[begin : begin + lanes]
        x = state[: len(part)]
        unit = x & mask
        part[:] = owners[unit]
        x = shares[part] * (x >> bits) + unit - firsts[part]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD_BITS) | stream[at : at + len(low)]
        at += len(low)
        state[: len(part)] = x
    return out
