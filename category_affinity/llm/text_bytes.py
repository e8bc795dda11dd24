"""Vectorised work on the UTF-8 bytes of many texts at once, inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes handled at a time; a longer text is handled whole, on its own.
CHUNK_BYTES = 1 << 21

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Hash values of single bytes and the base of the rolling hash, all odd 64-bit numbers.
_BYTE = np.random.Generator(np.random.PCG64(20_240_401)).integers(1 << 63, size=256, dtype=np.uint64) * 2 + 1
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

# The same table with A-Z hashed as a-z.
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]


@dataclass
class Texts:
    """Texts laid end to end with a space before, between and after them."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a column of texts into pieces of about ``chunk_bytes``.  Null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        sizes = np.diff(offsets[row : last + 1])
        starts = np.cumsum(sizes + 1) - sizes
        joined = np.full(int(sizes.sum()) + last - row + 1, 0x20, np.uint8)
        for i, start in enumerate(starts):
            joined[start : start + sizes[i]] = data[offsets[row + i] : offsets[row + i + 1]]
        yield Texts(row, joined, starts, starts + sizes)
        row = last


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than ASCII white space."""
    space = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    return edges[::2], edges[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def prefix_hashes(data: np.ndarray, ignore_case: bool = False) -> np.ndarray:
    """Running polynomial hash from which ``span_hashes`` takes differences."""
    if len(_powers[0]) <= len(data):
        n = max(len(data) + 1, CHUNK_BYTES + 4096)
        for k, base in enumerate((_BASE, pow(_BASE, -1, _MASK + 1))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_BYTE if ignore_case else _BYTE)[data] * _powers[0][: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from ``starts`` to ``ends``, equal for equal bytes anywhere."""
    return mix((prefix[ends] - prefix[starts]) * _powers[1][starts])
