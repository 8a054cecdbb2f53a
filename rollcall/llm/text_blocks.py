"""Vectorised work on text columns inside Spark tasks.

A task sees its rows as Arrow batches. ``blocks`` cuts a batch into short runs of whole
texts, so the memory of a task depends on the block size and on its longest text, never on
the table. A ``Block`` finds words and hashes any span of bytes without a Python loop over rows.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A worker needs up to a hundred bytes for each byte of its block, and an executor has many workers.
BLOCK_BYTES = 1 << 19
# Counts that are shuffled are first summed over a block, so larger ones send fewer rows.
COUNTING_BLOCK_BYTES = 2 << 20
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    out = []
    for base in (_ODD, inverse):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def release_memory() -> None:
    """Give freed memory back to the system: Spark keeps its workers, and with them their peaks."""
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def byte_class(pattern: bytes) -> np.ndarray:
    """A table that is true for the byte values in ``pattern``."""
    table = np.zeros(256, bool)
    table[np.frombuffer(pattern, np.uint8)] = True
    return table


SPACE = byte_class(b" \t\n\x0b\x0c\r")
LETTERS_AND_DIGITS = byte_class(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B),
                                       *range(0x80, 0x100)]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Block:
    """Some whole texts, end to end: ``data`` holds their UTF-8 bytes, ``offsets`` their bounds."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True):
        self.data, self.offsets, self.lower = data, offsets, lower
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that holds each byte position."""
        return np.searchsorted(self.offsets[1:], positions, "right")

    def words(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of bytes in ``table``; none crosses two texts."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = table[self.data]
        before, after = inside[:-2].copy(), inside[2:].copy()
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        before[inner], after[inner - 1] = False, False
        here = inside[1:-1]
        return np.flatnonzero(here & ~before), np.flatnonzero(here & ~after) + 1

    def joined(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The words with A-Z as a-z and one space after each: (bytes, starts, ends, text of each word)."""
        starts, ends = self.words(table)
        size = ends - starts
        stops = np.cumsum(size + 1) - 1
        data = np.full(int((size + 1).sum()), 0x20, np.uint8)
        data[ranges(stops - size, size)] = LOWER[self.data[ranges(starts, size)]]
        return data, stops - size, stops, self.text_of(starts)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans, never 0; A-Z count as a-z if the block is ``lower``."""
        powers, inverse = _powers(1 << max(BLOCK_BYTES.bit_length() - 1, int(len(self.data) + 1).bit_length()))
        if self._sums is None:
            values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
            values = values[LOWER] if self.lower else values
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(values[self.data] * powers[:len(self.data)], out=self._sums[1:])
        raw = (self._sums[ends] - self._sums[starts]) * inverse[starts]
        return mix(raw + (ends - starts).astype(np.uint64)) | np.uint64(1)


def as_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a binary or string column; a null counts as an empty text."""
    kind = pa.large_string() if pa.types.is_string(column.type) else pa.large_binary()
    column = column.cast(kind) if not pa.types.is_large_string(column.type) else column
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_large_string(column.type) else b"")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES, lower: bool = True) -> Iterator[tuple[int, int, Block]]:
    """(first row, row after the last, block) for runs of texts that hold about ``size`` bytes."""
    release_memory()
    data, offsets = as_arrays(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        end = min(end, len(column))
        low = offsets[first]
        yield first, end, Block(data[low:offsets[end]], offsets[first:end + 1] - low, lower)
        first = end
    release_memory()


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, ``counts`` of them, one range after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType,
          missing: np.ndarray | None = None) -> pa.Array:
    """A list column that deals ``values`` out in order, ``counts`` to each row."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    mask = None if missing is None or not missing.any() else pa.array(missing)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind), mask=mask)
