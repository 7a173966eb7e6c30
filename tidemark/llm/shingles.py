"""Hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd constants that spread 64-bit values (from the public splitmix64 and xxHash designs).
STEP = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(31))) * SPREAD
    return (values ^ (values >> np.uint64(29))) * STEP ^ (values >> np.uint64(32))


def word_hashes(text: str | None, lower: bool = True) -> np.ndarray:
    """64-bit hash of each word; words lie between ASCII white space, and only A-Z are put in lower case."""
    data = (text or "").encode()
    words = (data.lower() if lower else data).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, by its first word; none if there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:n].copy()
    for i in range(1, width):
        total = total * STEP + words[i:i + n]
    return mix(total)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Distinct shingles in ascending order; a shorter text is one shingle, and one without words has none."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words
