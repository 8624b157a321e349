"""Vectorised word handling for Arrow batches.

A word is a run of bytes other than the ASCII white space 0x09-0x0D and 0x20.
Words are identified by a 64-bit hash, so that a batch of texts becomes a few
numpy arrays and no Python object per word is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


@dataclass
class Block:
    """Neighbouring texts of a batch: their bytes one after the other, and
    where each text starts (with the end of the last one)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of about ``limit`` bytes.  A null
    counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(n, max(stop, start + 1))
        yield Block(start, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start])
        start = stop


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_bounds(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in the block's bytes, and the index of each
    text's first word (with the number of words at the end)."""
    inside = np.zeros(len(block.data) + 1, bool)
    np.logical_not(_SPACE[block.data], out=inside[:-1])
    edge = np.zeros(len(inside), bool)  # a text's first byte starts anew
    edge[block.offsets] = True
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~inside))
    return starts, ends, np.searchsorted(starts, block.offsets)


def _tables(n: int) -> None:
    global _powers, _inverse
    if len(_powers) < n:
        n = max(n, BLOCK_BYTES + 1)
        for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; equal spans have equal hashes."""
    _tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * _inverse[starts])


def runs(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words that lies in one text, and the index
    of each text's first run.  A text of fewer words, but one at least, has a
    single run of all its words."""
    counts = np.diff(first)
    have = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    begin = np.zeros(len(first), np.int64)
    np.cumsum(have, out=begin[1:])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], have)
    last = np.repeat(first[1:], have)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    for k in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + np.where(at + k < last, padded[at + k], np.uint64(0))
    return mix(out), begin
