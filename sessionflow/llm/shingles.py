"""Vectorised hashes of a text's words and word shingles, for use inside tasks."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_random = np.random.default_rng(20240607)
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = _random.integers(1, 1 << 62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _grown(name: str, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers[name]) < size:
        steps = np.full(2 * size, base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hash of every word; words are runs of bytes other than ASCII space characters."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _grown("up", _BASE, len(data) + 1)[: len(data)], dtype=np.uint64, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _grown("down", _BASE_INVERSE, len(data) + 1)[starts])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles, letters A-Z in lower case.

    A text of fewer words is one shingle; one without words, or null, has none.
    """
    words = word_hashes((text or "").encode().lower())
    count = len(words) - SHINGLE_WORDS + 1
    if not len(words):
        return words
    if count < 1:
        return mixed(np.array([(words * _PLACES[: len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))]))
    total = np.zeros(count, np.uint64)
    for place, factor in enumerate(_PLACES):
        total += words[place : place + count] * factor
    return np.unique(mixed(total))
