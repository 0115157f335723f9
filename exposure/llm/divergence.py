"""How the sources of a language differ in their words.

Each source's word counts form a segment tree over term numbers. Equal subtrees are one node
with one number (hash-consing), also across sources: rare words leave most sources with the
same few patterns of zeros and ones. Two sources are compared by walking both trees at once,
level by level. A pair of nodes that occurs again is carried once, with the number of times it
occurs, so that its terms are priced once.

Terms are dealt into blocks with a tree each, and a language's sources into tiles, so that a
task holds the counts of at most two tiles in one block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure.llm.batches import map_rows
from exposure.session import materialize

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
MIN_DOCS = 30
#: Terms of a block, and sources of a tile, on average.
BLOCK_TERMS, TILE_SOURCES = 4096, 128
SCALE, PRIOR = 1_000_000_000, 5
#: Distinct terms that a task counts before it passes them on.
HELD_TERMS = 200_000


def _count(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(lang, source, term, occurrences, documents), summed over stretches of the input."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def passed_on() -> Iterator[tuple]:
        for (lang, source), (uses, docs) in counts.items():
            for term, n in uses.items():
                yield lang, source, term.decode(), n, docs[term]
        counts.clear()

    for text, lang, source in rows:
        uses, docs = counts.setdefault((lang, source), (Counter(), Counter()))
        terms = Counter(TERM.findall(text.encode().lower()))
        held -= len(uses)
        uses.update(terms)
        docs.update(terms.keys())
        held += len(uses)
        if held > HELD_TERMS:
            yield from passed_on()
            held = 0
    yield from passed_on()


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) and documents (``docs``) of each term per language and source.

    Terms are runs of ASCII letters, lower-cased, and of all characters beyond ASCII. NULL
    texts, languages and sources read as ''.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    found = map_rows(rows, _count, "lang string, source string, term string, n long, docs long", 10_000)
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def probability(count: str, total: str) -> Column:
    """Smoothed share of a term in billionths, plus one, by whole-number division.

    ``total`` is the number of occurrences of all kept terms, and 5 for each of these terms.
    """
    share = (F.col(count).cast("decimal(27,0)") + PRIOR) * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", share, F.col(total).cast("decimal(27,0)")) + 1


def _shares(counts: np.ndarray, total: int) -> np.ndarray:
    """:func:`probability` of many counts."""
    return np.array([1 + SCALE * (int(c) + PRIOR) // total for c in counts], dtype=np.int64)


def _trees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Segment trees over the rows of ``counts``: the roots, and per level from the top the
    two children of each distinct node. The children of the lowest level are counts."""
    nodes, levels = counts, []
    while nodes.shape[1] > 1:
        pairs = np.stack([nodes[:, ::2].ravel(), nodes[:, 1::2].ravel()], axis=1)
        distinct, numbers = np.unique(pairs, axis=0, return_inverse=True)
        levels.append((distinct[:, 0], distinct[:, 1]))
        nodes = numbers.reshape(nodes.shape[0], -1)
    return nodes[:, 0], levels[::-1]


def _distances(mine: int, others: np.ndarray, roots: np.ndarray, levels: list, totals: list[int]) -> np.ndarray:
    """Summed difference of one tree's shares to those of each of the others."""
    other, a, b = np.arange(len(others)), np.repeat(roots[mine], len(others)), roots[others]
    times = np.ones(len(others), dtype=np.int64)
    for left, right in levels:
        other, times = np.tile(other, 2), np.tile(times, 2)
        a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
        order = np.lexsort((b, a, other))
        other, a, b, times = other[order], a[order], b[order], times[order]
        first = np.flatnonzero(np.r_[True, (other[1:] != other[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        times, other, a, b = np.add.reduceat(times, first), other[first], a[first], b[first]
    counts, place = np.unique(a, return_inverse=True)
    own = _shares(counts, totals[mine])[place]
    sums = np.zeros(len(others), dtype=np.int64)
    bounds = np.searchsorted(other, np.arange(len(others) + 1))
    for k, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        counts, place = np.unique(b[lo:hi], return_inverse=True)
        sums[k] = (np.abs(own[lo:hi] - _shares(counts, totals[others[k]])[place]) * times[lo:hi]).sum()
    return sums


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    """Differences between all sources of two tiles within one block of terms."""
    sources = block[block.term.isna()].sort_values("source").reset_index(drop=True)
    found = block[block.term.notna()]
    # Rare terms next to each other leave more equal subtrees.
    order = found.groupby("term")["n"].sum().reset_index().sort_values(["n", "term"])["term"]
    # Terms of the block that only other tiles use come first, with a count of 0.
    size = int(sources.n.iloc[0])
    number = pd.Series(np.arange(size - len(order), size), index=order.to_numpy())
    counts = np.zeros((len(sources), 1 << (size - 1).bit_length()), dtype=np.int64)
    counts[np.searchsorted(sources.source.to_numpy(), found.source.to_numpy()), number[found.term.to_numpy()].to_numpy()] = found.n
    # Places beyond the last term hold -5, so that their share is the same everywhere.
    counts[:, size:] = -PRIOR
    roots, levels = _trees(counts)
    totals, tiles = [int(t) for t in sources.total], sources.tile.to_numpy()
    names, low, high = sources.source.to_numpy(), int(block.low.iloc[0]), int(block.high.iloc[0])
    left, right, values = [], [], []
    for mine in np.flatnonzero(tiles == low):
        others = np.flatnonzero(tiles == high)
        others = others[others > mine] if low == high else others
        if len(others):
            left += [names[mine]] * len(others)
            right += list(names[others])
            values += _distances(mine, others, roots, levels, totals).tolist()
    return pd.DataFrame({"lang": block.lang.iloc[0], "source": left, "other": right, "value": values}, dtype=object)


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, other, value): summed differences of the sources' shares, each pair once.

    ``kept`` has the counts of the kept terms, ``groups`` each source's ``total`` and the
    language's ``blocks`` and ``tiles``.
    """
    tile = F.pmod(F.xxhash64("source"), "tiles")
    placed = groups.withColumn("tile", tile)
    # A source takes part in every pair of tiles with its own.
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("partner")
    places = placed.select("*", partner).select(
        "lang", "source", "total", "tile", "blocks", F.least("tile", "partner").alias("low"), F.greatest("tile", "partner").alias("high"))
    counts = kept.join(places, ["lang", "source"]).select(
        "lang", "source", "total", "tile", "low", "high", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "term", "n")
    # A row without a term tells that the source exists, which may use none of the block's terms, and
    # has the number of these terms.
    blocks = counts.select("lang", "block", "term").distinct().groupBy("lang", "block").agg(F.count("*").alias("n"))
    every = places.join(blocks, "lang").select(
        "lang", "source", "total", "tile", "low", "high", "block", F.lit(None).cast("string").alias("term"), "n")
    parts = every.unionByName(counts).groupBy("lang", "block", "low", "high").applyInPandas(
        _compare, "lang string, source string, other string, value long")
    return parts.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = 50) -> DataFrame:
    """What sets each source apart within its language.

    A language's terms are those in at least ``min_docs`` of its documents. One row per source
    and other source (``part`` 'pair', all of them) with the summed difference of their shares,
    and per source and term that it uses more than its language does ('term', the ``top_terms``
    largest), ranked by value and then by item. A source without terms still takes part.
    """
    counts = materialize(term_counts(docs), "term-counts")
    vocabulary = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(
        F.col("docs") >= min_docs).drop("docs")
    kept = materialize(counts.join(vocabulary, ["lang", "term"]), "kept-terms")
    groups = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    terms = kept.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(terms, "lang", "left").fillna(0)
    prior = F.col("terms") * PRIOR
    groups = groups.join(kept.groupBy("lang", "source").agg(F.sum("n").alias("used")), ["lang", "source"], "left").join(sizes, "lang")
    groups = materialize(groups.select(
        "lang", "source", (F.coalesce("used", F.lit(0)) + prior).alias("total"), (F.col("lang_total") + prior).alias("lang_total"),
        F.ceil(F.col("terms") / BLOCK_TERMS).alias("blocks"), F.ceil(F.col("sources") / TILE_SOURCES).alias("tiles")), "term-sources")

    distances = source_distances(kept.select("lang", "source", "term", "n"), groups.where("blocks > 0"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    both = distances.select("lang", "source", F.col("other").alias("item"), "value").unionByName(
        distances.select("lang", F.col("other").alias("source"), F.col("source").alias("item"), "value"))
    pairs = pairs.join(both, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))

    over = probability("n", "total") - probability("lang_n", "lang_total")
    used = kept.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                         over.cast("long").alias("value")).where("value > 0")
    ranked = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", ranked).unionByName(used.withColumn("rank", ranked).where(F.col("rank") <= top_terms))
