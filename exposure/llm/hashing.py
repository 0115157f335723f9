"""64-bit fingerprints of words and word sequences, computed for whole texts at once."""

from __future__ import annotations

import numpy as np

_LOWER = bytes(range(256)).lower()
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 2 * len(_powers), 64), _BASE, dtype=np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A fingerprint of each word, in order: words are runs of characters other than
    ASCII white space, with A-Z lower-cased."""
    data = np.frombuffer(text.translate(_LOWER), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    inside = ~_BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    data, inside = data[starts[0]:], inside[starts[0]:]
    starts = starts - starts[0]
    sizes = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    terms = (data.astype(np.uint64) + np.uint64(1)) * inside * powers(int(sizes.max()))[place]
    return mix(np.add.reduceat(terms, starts))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct fingerprints of all runs of ``size`` words; a shorter text is one run."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs = mix(runs * np.uint64(3) + words[i:len(words) - size + 1 + i])
    return np.unique(runs)
