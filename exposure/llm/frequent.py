"""Words so frequent that what follows them is dealt over several tries.

A word with more than one in ``SHARES`` of all tokens gets as many slices as it has such
shares; a successor's fingerprint decides its slice. There are fewer than two slices for
each of the ``SHARES``, however large the corpus is, so their totals fit every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure.llm.batches import limit_batches
from exposure.llm.hashing import mix
from exposure.session import materialize

SHARES = 2000


class FrequentWords:
    """Sorted fingerprints of frequent words, each with its number of slices."""

    def __init__(self, words: np.ndarray, slices: np.ndarray):
        order = np.argsort(words)
        self.words, self.slices = words[order], slices[order].astype(np.uint64)

    def nodes(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        """What each pair hangs on: its first word, or one slice of it."""
        nodes = firsts.copy()
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, firsts), len(self.words) - 1)
            cut = np.flatnonzero(self.words[at] == firsts)
            number = ((seconds[cut] & np.uint64(0xFFFFFFFF)) * self.slices[at[cut]]) >> np.uint64(32)
            nodes[cut] = self._slice(firsts[cut], number)
        return nodes

    def all_slices(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted fingerprints of all slices, and the place of the word that each belongs to."""
        owner = np.repeat(np.arange(len(self.words)), self.slices.astype(np.int64))
        first = np.cumsum(self.slices) - self.slices
        nodes = self._slice(self.words[owner], np.arange(len(owner), dtype=np.uint64) - first[owner])
        order = np.argsort(nodes)
        return nodes[order], owner[order]

    @staticmethod
    def _slice(words: np.ndarray, number: np.ndarray) -> np.ndarray:
        return mix(words + number + np.uint64(1))


def frequent_words(texts: DataFrame, fingerprints) -> FrequentWords:
    """The frequent words of a one-column table of texts; ``fingerprints`` gives the tokens of a list of texts.

    A word with a share of all tokens has at least that share in some batch, so each batch
    names only its own frequent words, at most ``2 * SHARES`` of them.
    """
    limit_batches(texts.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                words, counts = np.unique(fingerprints([text or b"" for text in batch.iloc[:, 0]]), return_counts=True)
                often = counts * 2 * SHARES >= counts.sum()
                yield pd.DataFrame({"word": pd.array([None, *words[often].view(np.int64)], dtype="Int64"),
                                    "n": [counts.sum(), *counts[often]]})

    counted = materialize(texts.mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "frequent-words")
    total = counted.where("word is null").first()
    found = counted.where(F.col("word").isNotNull() & (F.col("n") * SHARES > total.n)).collect() if total else []
    return FrequentWords(np.array([r.word for r in found], dtype=np.int64).view(np.uint64),
                         np.array([-(-r.n * SHARES // total.n) for r in found], dtype=np.int64))
