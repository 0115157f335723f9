"""The audit of sources against plain counting."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from exposure.llm import divergence
from exposure.llm.divergence import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def expected(rows, min_docs: int, top: int = 50) -> set[tuple]:
    used, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(lower(text or ""))
        used[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = {s: c for (of, s), c in used.items() if of == lang}
        whole = sum(sources.values(), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(whole)
        for s in sources:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(p[s][t] - q[t], t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:limit]
                out |= {(lang, s, part, item, value, n) for n, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("sizes", [(4096, 128), (16, 3)])
def test_audit_matches_plain_counting(spark, odd, sizes, monkeypatch):
    """Also with so many blocks and tiles that every pair of tiles and empty blocks occur."""
    monkeypatch.setattr(divergence, "BLOCK_TERMS", sizes[0])
    monkeypatch.setattr(divergence, "TILE_SOURCES", sizes[1])
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("n", F.lit("clash")).withColumn("total", F.lit(1))
    got = [tuple(r) for r in audit_sources(docs, 10).collect()]
    assert len(got) == len(set(got)) and set(got) == expected([(r.text, r.lang, r.source) for r in docs.collect()], 10)


def test_odd_documents(spark):
    rows = [("Ärger ÄRGER aa", "de", "x"), ("aa bb", "de", "y"), ("aa 12 bb", "de", None), (None, "de", "empty"), ("", None, "only"),
            ("word " * 200_000, "en", "long"), ("word aa", "en", "y")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    for min_docs in (1, 2, 30):
        got = [tuple(r) for r in audit_sources(docs, min_docs).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows, min_docs)
    assert audit_sources(docs.limit(0)).count() == 0
