"""Words of many texts at once, as positions and 64-bit hashes in numpy arrays.

A batch of texts is one run of UTF-8 bytes; every word delimiter is a single
ASCII byte, so words are found bytewise whatever the language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_CHUNK = 1 << 20

SPACES = [32, *range(9, 14)]
NOT_ALPHANUMERIC = [b for b in range(128) if not chr(b).isalnum()]


def byte_classes(delimiters: list[int]) -> np.ndarray:
    """True for each byte value that belongs to a word."""
    table = np.ones(256, bool)
    table[delimiters] = False
    return table


def lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole value (one multiply-xorshift round)."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


@dataclass
class Words:
    data: np.ndarray      # bytes of all texts
    offsets: np.ndarray   # text i is data[offsets[i]:offsets[i + 1]]
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    bounds: np.ndarray    # text i has the words bounds[i]:bounds[i + 1]
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in runs of about ``size`` bytes of text, so that long texts don't add up in memory."""
    for batch in batches:
        if batch.num_rows:
            part = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
            for a, b in zip(edges, edges[1:], strict=False):
                yield batch.slice(a, b - a)


def find_words(column: pa.Array | pa.ChunkedArray, classes: np.ndarray,
               fold: np.ndarray | None = None) -> Words:
    """Words are maximal runs of bytes that ``classes`` marks; ``fold`` maps bytes before hashing."""
    data, offsets = text_bytes(column)
    if fold is not None:
        data = fold[data]
    inside = classes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), _hash(data, starts, ends))


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(n, _BASE, _U)), np.cumprod(np.full(n, _INVERSE, _U))


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte range, from prefix sums over pieces of the data."""
    out = np.empty(len(starts), _U)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _CHUNK, "right")))
        piece = data[base:ends[j - 1]].astype(_U)
        powers, back = _powers(max(_CHUNK, len(piece)))
        sums = np.concatenate([np.zeros(1, _U), np.cumsum((piece + _U(1)) * powers[:len(piece)])])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mixed((sums[e] - sums[s]) * back[s] + (e - s).astype(_U))
        i = j
    return out


def windows(words: Words, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` consecutive words within one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    at = np.flatnonzero(np.repeat(words.bounds[1:], words.counts)[:n] - np.arange(n) >= size)
    factor, h = _U(0xC2B2AE3D27D4EB4F + 2 * seed), np.zeros(n, _U)
    for k in range(size):
        h = h * factor + words.hashes[k:k + n]
    return at, mixed(h[at])
