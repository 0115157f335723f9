"""Benchmark decontamination with one Aho-Corasick automaton.

The automaton holds every run of ``window`` consecutive words of the normalised test
items (an item with fewer words is one run). Each document is normalised the same way
and scanned once; the words inside any occurrence are hits, and their places are mapped
back to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure.llm.batches import limit_batches

#: Bytes that separate words become blanks, A-Z become lower case; all bytes of non-ASCII characters stay.
_NORMAL = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Characters of test items that one automaton takes; more items mean more automatons.
MAX_ITEM_CHARS = 2_000_000
HITS = "n_words long, hit_words long, items array<string>, spans array<struct<start:long,end:long>>"


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, as UTF-8."""
    return (text or "").encode().translate(_NORMAL).split()


def build_automaton(items: list[tuple], window: int):
    """Automaton over the word runs of (item_id, text) pairs; each run leads to (number of
    words, item ids). None if no item has a word."""
    import ahocorasick

    runs: dict[str, tuple[int, set]] = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            run = words[i:i + window]
            # One character per byte, so that ends are counted in bytes of the normalised text.
            key = b" %b " % b" ".join(run)
            runs.setdefault(key.decode("latin-1"), (len(run), set()))[1].add(item_id)
    if not runs:
        return None
    automaton = ahocorasick.Automaton()
    for key, value in runs.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton


def find_hits(text: str | None, automatons: list) -> tuple[int, list[tuple[int, int]], set]:
    """(number of words, merged word ranges that are hit, ids of the items found)."""
    words = words_of(text)
    ranges, items = [], set()
    if words:
        line = b" %b " % b" ".join(words)
        scanned = line.decode("latin-1")
        for automaton in automatons:
            at = seen = 0
            for end, (n, ids) in automaton.iter(scanned):
                seen += line.count(b" ", at, end)
                at = end
                ranges.append((seen - n, seen))
                items |= ids
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return len(words), merged, items


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``n_words``, ``hit_words``, ``items`` and ``spans``, which
    replace any of that name.

    ``items`` are the ids, sorted as strings, of test items that occur; ``spans`` are the
    hit passages as code points of the original text, end exclusive. Null and empty
    texts have no words. Test sets are far smaller than a corpus; each block of at most
    ``MAX_ITEM_CHARS`` characters gets an automaton of its own.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    blocks: list[list[tuple]] = [[]]
    room = MAX_ITEM_CHARS
    items = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col)).where(F.col(item_text_col).isNotNull())
    for item_id, text in items.toLocalIterator():
        if room < len(text) and blocks[-1]:
            blocks.append([])
            room = MAX_ITEM_CHARS
        blocks[-1].append((item_id, text))
        room -= len(text)
    shared = spark.sparkContext.broadcast(blocks)

    @F.pandas_udf(HITS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automatons = [a for block in shared.value if (a := build_automaton(block, window)) is not None]
        for texts in batches:
            rows = []
            for text in texts:
                n, ranges, found = find_hits(text, automatons)
                spans = []
                if ranges:
                    places = [m.span() for m in _ORIGINAL_WORD.finditer(text)]
                    spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in ranges]
                rows.append((n, sum(b - a for a, b in ranges), sorted(i for i in found if i is not None), spans))
            yield pd.DataFrame(rows, columns=["n_words", "hit_words", "items", "spans"])

    found = docs.withColumn("_hits", scan(F.col(text_col)))
    columns = {name: F.col(f"_hits.{name}") for name in ("n_words", "hit_words", "items", "spans")}
    return found.withColumns(columns).drop("_hits")
