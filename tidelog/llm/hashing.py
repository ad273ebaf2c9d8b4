"""Hashes of words, and of runs of bytes or words, over whole Arrow columns.

A column of texts is one buffer of bytes with offsets, so words and hashes are
found for many documents at once. ``slices`` bounds how much is held at a time;
a document is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_RANDOM = np.random.Generator(np.random.PCG64(20_240_229))
_SYMBOL = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[list(WHITE_SPACE)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, 1 << 20)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every prefix of a sequence of 64-bit symbols."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers_of_base(len(symbols))[0][: len(symbols)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run [start, end) of the symbols behind ``sums``."""
    return mix((sums[ends] - sums[starts]) * _powers_of_base(len(sums))[1][starts])


def gram_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` symbols, by its first position."""
    n = max(0, len(symbols) - size + 1)
    sums = prefix_sums(symbols)
    return mix((sums[size:size + n] - sums[:n]) * _powers_of_base(len(sums))[1][:n])


def byte_symbols(data: np.ndarray) -> np.ndarray:
    """A random 64-bit symbol for each byte."""
    return _SYMBOL[data]


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and where each begins (one offset more
    than rows). A null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if not len(offsets):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Row ranges that hold up to ``most`` bytes each, or one longer document."""
    at, rows = 0, len(offsets) - 1
    while at < rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, min(to, rows)
        at = to


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and where each document's words begin.

    Words are runs of bytes other than WHITE_SPACE; they end with the document.
    """
    inside = _WORD_BYTE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    first[offsets[:-1][full]] = inside[offsets[:-1][full]]
    last[offsets[1:][full] - 1] = inside[offsets[1:][full] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of each word; ``lower`` takes A to Z as a to z first."""
    return run_hashes(prefix_sums(_SYMBOL[_LOWER[data] if lower else data]), starts, ends)
