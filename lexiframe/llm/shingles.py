"""Word n-grams of texts as 64-bit hashes, computed on the UTF-8 bytes of Arrow batches.

Words are runs of characters other than space, tab, LF, VT, FF and CR; A-Z
count as a-z. A hash stands for its n-gram: two different n-grams share one with
a chance of 2^-64, which at 10^13 n-grams touches about one in ten million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lexiframe.llm.arrow_text import byte_slices, mixed

_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate((np.ones(1, np.uint64), np.full(n, base, np.uint64).cumprod(dtype=np.uint64)))


_FORTH, _BACK = _powers(_BASE, 1 << 21), _powers(_INVERSE, 1 << 21)


def word_spans(data: np.ndarray, ends: np.ndarray, is_gap: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one byte of every word; no word runs over the end of its text."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~is_gap[data]
    starts, stops = inside.copy(), inside[:-1].copy()
    starts[1:] &= ~inside[:-1]
    edges = ends[(ends > 0) & (ends < len(data))]
    starts[edges] = inside[edges]
    stops &= ~inside[1:] | starts[1:]
    return np.flatnonzero(starts), np.flatnonzero(stops) + 1


def byte_sums(data: np.ndarray, values: np.ndarray = _BYTE) -> np.ndarray:
    """Running sums from which :func:`byte_hashes` takes the hash of any stretch of ``data``."""
    forth = _FORTH if len(data) < len(_FORTH) else _powers(_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * forth[: len(data)], out=sums[1:])
    return sums


def byte_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each stretch's bytes, the same wherever the stretch stands."""
    back = _BACK if len(sums) <= len(_BACK) else _powers(_INVERSE, len(sums))
    return mixed((sums[stops] - sums[starts]) * back[starts] + (stops - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each word; A-Z count as a-z."""
    return byte_hashes(byte_sums(data, _LOWER), starts, stops)


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` words, or of the whole sequence when it is shorter."""
    n = min(n, len(words))
    total = np.full(len(words) - n + 1 if n else 0, n, np.uint64)
    for i in range(n):
        total = total * _STEP + words[i : len(words) - n + 1 + i]
    return mixed(total)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct word n-grams as sorted hashes; nothing for a text without words."""
    for _, data, ends in byte_slices(texts):
        starts, stops = word_spans(data, ends)
        words = word_hashes(data, starts, stops)
        bounds = np.searchsorted(starts, ends)
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(ngrams(words[first:last], n))
