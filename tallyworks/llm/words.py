"""Words and word windows of whole texts as NumPy arrays, read straight from Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. These separators are single bytes in UTF-8, so texts are cut without decoding them.
Words and windows are compared by 64-bit hashes that depend only on the bytes, never on where a
text lies, so every task on every machine gives equal words equal hashes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SEPARATORS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE_CODES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


Result = TypeVar("Result")
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def tidied(result: Result) -> Result:
    """Pass on a task's result, once all memory freed by the work before it is given back.

    Workers wait for their next task for a minute; else each would keep some 60 MB meanwhile.
    """
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)
    return result


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; one-to-one."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        length = max(size, SLICE_BYTES + 1)
        table = np.full(length, base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:size]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes between each start and end."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 2**64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of some consecutive texts: where each lies in ``data``, and its hash.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Word index at which each window of ``size`` words inside one text starts, and its hash."""
        hashes = np.zeros(max(0, len(self.hashes) - size + 1), dtype=np.uint64)
        for place in range(size):
            hashes += self.hashes[place:place + len(hashes)] * _PLACE_CODES[place % 64]
        last = np.repeat(self.first[1:], self.counts())[:len(hashes)]
        inside = np.flatnonzero(np.arange(len(hashes)) + size <= last)
        return inside, mix(hashes[inside] + np.uint64(size))


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = column.chunk(0) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    return np.frombuffer(data, dtype=np.uint8), offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts between the offsets; ``lower`` folds A-Z only."""
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    solid = ~_IS_SPACE[data]
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = ~solid
    starts = np.flatnonzero(solid & (gap[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid & (gap[2:] | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), span_hashes(data, starts, ends))


def word_slices(column: pa.Array | pa.ChunkedArray, lower: bool = False,
                limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes: (from, to, words)."""
    data, offsets = text_buffers(column)
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(rows, max(start + 1, stop))
        yield start, stop, find_words(data, offsets[start:stop + 1], lower)
        start = stop


def all_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Words of a whole column at once; ``data`` is the column's own bytes, never lower-cased."""
    data, offsets = text_buffers(column)
    data, begin = data[offsets[0]:offsets[-1]], 0
    starts, ends, hashes = ([np.zeros(0, dtype=kind)] for kind in (np.int64, np.int64, np.uint64))
    first, total = [np.zeros(1, dtype=np.int64)], 0
    for _, stop, words in word_slices(column, lower):
        starts.append(words.starts + begin)
        ends.append(words.ends + begin)
        hashes.append(words.hashes)
        first.append(words.first[1:] + total)
        begin, total = int(offsets[stop] - offsets[0]), total + len(words.hashes)
    return Words(data, np.concatenate(starts), np.concatenate(ends), np.concatenate(first), np.concatenate(hashes))
