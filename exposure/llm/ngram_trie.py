"""A compact trie of word sequences in memory-mapped levels.

The first level holds words, the second the words that followed each of them, the third
those that followed each pair. Sorted numbers are Elias-Fano coded: low bits as they are
(in whole bytes), high bits as unary gaps. Pointers to successors only grow, so they are
coded the same way. Smoothed probabilities take one byte each.
"""

from __future__ import annotations

import tempfile

import numpy as np

DISCOUNT = 0.75
#: A successor is told from the others of its context by so many bits of its fingerprint.
SUCCESSOR_BITS = np.uint64(32)


def quantise(probability: np.ndarray, decades: float) -> np.ndarray:
    """One byte for each probability from ``10**-decades`` to 1; zero means absent."""
    return (np.rint(254 * (1 + np.log10(probability) / decades)) + 1).astype(np.uint8)


def dequantised(decades: float) -> np.ndarray:
    """Probability of each code."""
    return np.concatenate([[0.0], 10 ** (decades * (np.arange(255) / 254 - 1))])


class MonotoneLevel:
    """A non-decreasing sequence of unsigned numbers in Elias-Fano code."""

    def __init__(self, values: np.ndarray, file):
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.shift = np.uint64(max(0, (top // max(1, self.size)).bit_length() - 1))
        self.width = (int(self.shift) + 7) // 8
        high = (values >> self.shift).astype(np.int64) + np.arange(self.size)
        bits = np.zeros(int(high[-1]) + 1 if self.size else 0, dtype=np.bool_)
        bits[high] = True
        low = (values & ((np.uint64(1) << self.shift) - np.uint64(1))).astype("<u8")
        self.low = mapped(low.view(np.uint8).reshape(-1, 8)[:, :self.width], file)
        packed = mapped(np.packbits(bits), file)
        self.ones = np.flatnonzero(np.unpackbits(packed)).astype(np.uint32 if len(bits) < 2 ** 32 else np.int64)

    def get(self, at: np.ndarray) -> np.ndarray:
        value = (self.ones[at].astype(np.int64) - at).astype(np.uint64) << self.shift
        for byte in range(self.width):
            value |= self.low[at, byte].astype(np.uint64) << np.uint64(8 * byte)
        return value

    def search(self, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First places in [low, high) whose value is not below the wanted one, and whether it is equal."""
        low, end = low.copy(), high
        high = high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below = self.get(middle) < wanted[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        found = low < end
        found[found] = self.get(low[found]) == wanted[found]
        return low, found


def mapped(values: np.ndarray, file) -> np.ndarray:
    """The array written to the file and mapped back from there."""
    if not values.size:
        return values
    file.seek(0, 2)
    start = file.tell()
    file.write(np.ascontiguousarray(values).tobytes())
    file.flush()
    return np.memmap(file, dtype=values.dtype, mode="r", offset=start, shape=values.shape)


class Successors:
    """A level below another one: the words that followed each entry there.

    Built from the place above, the fingerprint and the count of each successor, sorted
    by place and fingerprint. Counts are positive.
    """

    def __init__(self, above: int, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, decades: float, file):
        self.degrees = np.bincount(contexts, minlength=above)
        self.followed = np.bincount(contexts, weights=counts, minlength=above)
        self.pointers = MonotoneLevel(np.concatenate([[0], np.cumsum(self.degrees)]).astype(np.uint64), file)
        # Successors grow along the whole level once their context's number stands in front.
        self.words = MonotoneLevel((contexts.astype(np.uint64) << SUCCESSOR_BITS) | words, file)
        # An entry without successors leaves everything to shorter contexts.
        backoff = np.where(self.followed > 0, DISCOUNT * self.degrees / np.maximum(self.followed, 1), 1.0)
        self.backoff = mapped(quantise(backoff, decades), file)
        self.probability = mapped(quantise((counts - DISCOUNT) / self.followed[contexts], decades), file)

    def follow(self, contexts: np.ndarray, known: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of words after contexts, and whether they were seen there; ``known`` tells which contexts exist."""
        at, found = np.zeros(len(contexts), dtype=np.int64), known.copy()
        contexts = contexts[known]
        low, high = (self.pointers.get(contexts + step).astype(np.int64) for step in (0, 1))
        at[known], found[known] = self.words.search((contexts.astype(np.uint64) << SUCCESSOR_BITS) | words[known], low, high)
        return at, found


class NgramTrie:
    """Built from sorted distinct words with their counts, and for pairs and triples the
    place of their context in the level above, the last word's fingerprint and the count."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, pairs: tuple[np.ndarray, ...], triples: tuple[np.ndarray, ...]):
        self.file = tempfile.TemporaryFile()
        self.words = MonotoneLevel(words, self.file)
        self.counts = mapped(counts, self.file)
        # The codes reach down to the smallest share that the most frequent context can give away.
        most = np.bincount(pairs[0], weights=pairs[2]).max(initial=1)
        self.decades = float(np.log10(most / min(DISCOUNT, 1 - DISCOUNT)))
        self.pairs = Successors(len(words), *pairs, self.decades, self.file)
        self.triples = Successors(len(pairs[0]), *triples, self.decades, self.file)

    def close(self) -> None:
        self.file.close()

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of words, and whether they are known."""
        return self.words.search(words, np.zeros(len(words), np.int64), np.full(len(words), self.words.size))


def looked_up(codes: np.ndarray, at: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The codes at the places found, 0 elsewhere."""
    result = np.zeros(len(at), dtype=codes.dtype)
    result[found] = codes[at[found]]
    return result
