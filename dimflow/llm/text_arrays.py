"""Texts of an Arrow batch as flat byte arrays, with words and their hashes found by array operations.

Texts are UTF-8 bytes laid one after the other.  A null text counts as an empty
one.  Nothing here looks across the border between two texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of text worked on at once; a longer text is taken whole.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def text_slices(batch: pa.RecordBatch, column: str | int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The batch in slices of about ``SLICE_BYTES``, each with its text bytes and row bounds."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    groups = (np.cumsum(lengths) - lengths) // SLICE_BYTES
    edges = np.flatnonzero(np.diff(groups, prepend=-1, append=-1)) if len(groups) else []
    for first, last in zip(edges[:-1], edges[1:]):
        part = texts.slice(first, last - first)
        _, offsets, data = part.buffers()
        bounds = np.frombuffer(offsets, np.int64, last - first + 1, part.offset * 8)
        size = int(bounds[-1] - bounds[0])
        flat = np.frombuffer(data, np.uint8, size, int(bounds[0])) if size else np.zeros(0, np.uint8)
        yield batch.slice(first, last - first), flat, bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, _BASE_INVERSE):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _power_table(1 << max(21, int(size).bit_length()))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class SpanHasher:
    """Hashes of any spans of one byte array, from one running sum over it."""

    def __init__(self, flat: np.ndarray):
        up, self._down = _powers(len(flat) + 1)
        self._sums = np.zeros(len(flat) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[flat] * up[: len(flat)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(raw + (ends - starts).astype(np.uint64))


def word_spans(flat: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row numbers of the words; ``separators`` flags the 256 byte values between words."""
    inside = ~separators[flat]
    if not inside.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = bounds[1:-1]
    borders = borders[(borders > 0) & (borders < len(flat))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(bounds, starts, side="right") - 1


def byte_flags(values: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(values)] = True
    return flags


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of the same row, and their rows.

    A row with fewer words, but at least one, gets one shingle of all its words.
    """
    n = len(words)
    if not n:
        return words, rows
    total = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        total[: n - k] += mix(words[k:] + np.uint64(k + 1)) * np.uint64(2 * k + 1)
    whole = np.zeros(n, bool)
    if n >= size:
        whole[: n - size + 1] = rows[size - 1 :] == rows[: n - size + 1]
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    short = first[~whole[first]]
    if len(short):
        counts = np.diff(np.append(first, n))[~whole[first]]
        for at, count in zip(short, counts):
            total[at] = mix(np.cumsum(mix(words[at : at + count] + np.arange(1, count + 1, dtype=np.uint64)))[-1:])[0]
        whole[short] = True
    return mix(total[whole]), rows[whole]
