"""Whole batches of texts as flat numpy arrays.

The text operators that need hashing at every word or byte work on Arrow string
columns without a Python object per text or word: the UTF-8 bytes of a slice of
rows lie in one array, and words, shingles and windows are index arrays into it.
Slices hold about a megabyte, so a task's memory depends on its longest text and
not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class TextSlice:
    """Rows ``first`` to ``last`` of a batch; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The column's UTF-8 bytes in slices of whole texts; a null is an empty text."""
    if len(column) == 0:
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, len(column))
        yield TextSlice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the hash base and of its inverse, modulo 2**64."""
    n = 1 << bits
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, b, np.uint64))]) for b in (_BASE, _BASE_INVERSE))


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    powers, inverses = _powers(max(20, int(len(data) + 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    return sums, inverses


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every ``data[start:end]``; equal bytes give equal hashes anywhere."""
    sums, inverses = _prefix_sums(data)
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of the ``size`` bytes from every position on, as far as they fit."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    sums, inverses = _prefix_sums(data)
    return mix((sums[size:] - sums[:-size]) * inverses[:len(data) - size + 1])


@dataclass
class Words:
    """All words of a slice in order: byte range, row within the slice, and word count per row."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def words(part: TextSlice, between: np.ndarray = IS_SPACE) -> Words:
    """Words are runs of bytes not in ``between``: by default space, tab, newline, vertical tab, form feed and return."""
    inside = np.zeros(len(part.data) + 2, bool)
    inside[1:-1] = ~between[part.data]
    edge = np.zeros(len(part.data) + 1, bool)
    edge[part.offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    counts = np.diff(np.searchsorted(starts, part.offsets))
    return Words(starts, ends, np.repeat(np.arange(len(counts)), counts), counts)


def word_runs(hashes: np.ndarray, found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and the index of its first word."""
    n = len(hashes)
    rolled = np.zeros(n, np.uint64)
    for j in range(min(size, n)):
        rolled *= _BASE
        rolled[:n - j] += hashes[j:]
    first = np.flatnonzero(np.arange(n) <= np.cumsum(found.counts)[found.rows] - size) if n else np.zeros(0, np.int64)
    return mix(rolled[first]), first


def word_shingles(hashes: np.ndarray, found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``size`` words; a shorter text gives its whole sequence as one."""
    shingles, first = word_runs(hashes, found, size)
    rows = found.rows[first]
    short = np.flatnonzero((found.counts > 0) & (found.counts < size))
    if len(short):
        begin = np.cumsum(found.counts)[short] - found.counts[short]
        single = np.array([_sequence_hash(hashes[a:a + c]) for a, c in zip(begin, found.counts[short])], np.uint64)
        shingles, rows = np.concatenate([shingles, single]), np.concatenate([rows, short])
    return shingles, rows


def _sequence_hash(hashes: np.ndarray) -> np.uint64:
    out = np.array([len(hashes)], np.uint64)
    for h in hashes:
        out = mix(out * _BASE + h)
    return out[0]
