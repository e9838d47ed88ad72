"""Text columns of Arrow batches as numpy byte arrays, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def byte_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, data, ends)`` for runs of rows holding about ``most`` bytes.

    ``data`` is the UTF-8 of the run's texts one after another and ``ends`` has
    one more entry than the run has rows: row ``i`` is ``data[ends[i]:ends[i + 1]]``.
    A null counts as an empty text. A single longer text is a run of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a finalizer of xor-shifts and multiplications)."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def row_of(ends: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The row of ``ends`` that each position falls in."""
    return np.searchsorted(ends, positions, "right") - 1
