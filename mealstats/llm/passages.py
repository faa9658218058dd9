"""Passages of PASSAGE words or more that stand in several texts, wherever they start and end.

Every run of GRAM words has a hash, and of every WINDOW neighbouring runs the one with the smallest
hash is an anchor (winnowing). A passage of PASSAGE words holds a whole window, so it has the same
anchor in every text. From there two texts are compared in both directions, up to the first difference.
"""

from __future__ import annotations

from functools import cache

import numpy as np

PASSAGE = 50
GRAM = 25
WINDOW = PASSAGE - GRAM + 1
BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2**bits powers of `base` modulo 2**64."""
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end, in bytes."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], data > 32, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places (in bytes) and hashes of a text's anchors."""
    starts, ends = _words(data)
    if len(starts) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bits = max(16, len(data).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * _powers(BASE, bits)[: len(data)]))
    first, last = starts[: len(starts) - GRAM + 1], ends[GRAM - 1 :]
    hashes = (sums[last] - sums[first]) * _powers(pow(BASE, -1, 2**64), bits)[first]
    hashes ^= hashes >> np.uint64(32)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    at = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    # Of one word over and over, the first run is enough.
    at = at[(at == 0) | (hashes[at] != hashes[at - 1])]
    return first[at], hashes[at].view(np.int64)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many bytes two texts share from their start."""
    size, at, step = min(len(a), len(b)), 0, 512
    while at < size:
        stop = min(at + step, size)
        differs = a[at:stop] != b[at:stop]
        if differs.any():
            return at + int(differs.argmax())
        at, step = stop, step * 4
    return size


def shared_ranges(a: np.ndarray, b: np.ndarray, places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges of `a` (in bytes) with whole words that `b` has too, around places in both."""
    starts, ends = _words(a)
    other_starts, other_ends = _words(b)
    found, reached = [], {}
    for x, y in sorted(places):
        if x < reached.get(x - y, 0):
            continue
        low, high = x - _agreeing(a[:x][::-1], b[:y][::-1]), x + _agreeing(a[x:], b[y:])
        reached[x - y] = high
        # Only words that start and end at the same places in both.
        i, j = np.searchsorted(starts, low), np.searchsorted(ends, high, "right")
        if i < j and starts[i] - x + y not in other_starts[np.searchsorted(other_starts, starts[i] - x + y) :][:1]:
            i += 1
        if i < j and ends[j - 1] - x + y not in other_ends[np.searchsorted(other_ends, ends[j - 1] - x + y) :][:1]:
            j -= 1
        if j - i >= PASSAGE:
            found.append((int(starts[i]), int(ends[j - 1])))
    return found
