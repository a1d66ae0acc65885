"""Hashes of all words of a text in a few array operations."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20)
_BYTE = _random.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers of the base, or of its inverse modulo 2**64."""
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, 1 << 17), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread differences in any bit over all 64."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def lowest_positions(values: np.ndarray, window: int) -> np.ndarray:
    """Where the lowest of each ``window`` neighbouring values stands; the first one of equals."""
    low, width = np.arange(len(values)), 1
    while width < window:
        step = min(width, window - width)
        left, right = low[:-step], low[step:]
        low, width = np.where(values[right] < values[left], right, left), width + step
    return low


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair of bounds; equal stretches have equal hashes.

    It is the difference of two running sums over the values, moved to the start.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _power("up", len(values)))])
    return mix((sums[ends] - sums[starts]) * _power("down", len(values))[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None, fold_case: bool = True) -> np.ndarray:
    """A hash for each word in order, with A-Z lower-cased unless told otherwise; none for null."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edge = np.flatnonzero(np.diff(np.concatenate([[True], gap, [True]]).astype(np.int8)))
    low = np.where((raw >= 65) & (raw <= 90), raw + 32, raw) if fold_case else raw
    return span_hashes(_BYTE[low], edge[::2], edge[1::2])
