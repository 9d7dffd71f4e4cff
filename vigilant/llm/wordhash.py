"""Hashes of all words of a text at once, with array operations only."""

from __future__ import annotations

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240611)
LETTER = _random.integers(0, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)

_powers = {BASE: np.ones(1, np.uint64), UNBASE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; kept up to 4 million of them."""
    known = _powers[base]
    if len(known) < n:
        steps = np.full(max(n, 1 << 12), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if len(known) <= 1 << 22:
            _powers[base] = known
    return known[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit values that spreads small differences over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def windows(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive values: a polynomial in ``BASE``."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, len(values)))))
    return mixed((sums[width:] - sums[:-width]) * powers(UNBASE, n))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end; words are runs without ASCII white space."""
    edges = np.flatnonzero(np.diff(WHITE[np.frombuffer(text, np.uint8)], prepend=True, append=True))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word, in order."""
    if not text:
        return np.zeros(0, np.uint64)
    starts, ends = word_spans(text)
    data = np.frombuffer(text, np.uint8)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(LETTER[data] * powers(BASE, len(data)))))
    unshift = powers(UNBASE, len(data))
    return mixed((sums[ends] - sums[starts]) * unshift[starts])
