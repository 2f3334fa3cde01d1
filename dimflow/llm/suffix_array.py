"""Suffix arrays by prefix doubling, whole or up to a given number of bytes."""

from __future__ import annotations

import numpy as np

#: Bytes that fit one sort key with nine bits each; a zero stands for the end of the text.
_FIRST_BYTES = 7


def sorted_prefixes(text: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes in the order of their first ``depth`` bytes, and the rank of each such prefix.

    Equal prefixes have the same rank.  Ranks of prefixes of some length, taken
    at two places, order prefixes of up to twice that length.
    """
    flat = np.frombuffer(text, np.uint8)
    size = len(flat)
    known = min(_FIRST_BYTES, depth)
    keys = np.zeros(size, np.uint64)
    for at in range(known):
        keys <<= np.uint64(9)
        keys[: max(size - at, 0)] |= flat[at:].astype(np.uint64) + np.uint64(1)
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        ranks = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])[:size])
        if known >= depth or not size or ranks[-1] == size:
            return order, ranks
        step = min(known, depth - known)
        by_place = np.zeros(size + step, np.uint64)
        by_place[order] = ranks
        keys = by_place[:size] << np.uint64(32) | by_place[step:]
        known += step


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes in the order of their bytes."""
    return sorted_prefixes(text, len(text))[0].tolist()
