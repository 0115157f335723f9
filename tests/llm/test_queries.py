"""The corpus queries against plain Python, column by column, on tables with nulls and repeated rows."""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from exposure.llm import queries
from tests.llm.test_divergence import expected as expected_divergence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, odd):
    return [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "lang", "source").collect()]


def bag(df, *columns) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def test_languages(spark, odd, docs):
    rows = queries.document_languages(spark, odd).collect()
    truth = {d[0]: d for d in docs}
    assert len(rows) == len(docs)
    asked = [r for r in rows if r.held_out and truth[r.doc_id][2] and r.lang_pred != "und"]
    assert sum(r.lang_pred == truth[r.doc_id][2] for r in asked) >= 0.95 * len(asked) > 0
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in truth[r.doc_id][1] or ""))


def test_repeats(spark, odd, docs):
    data = [(d[0], (d[1] or "").encode()) for d in docs]
    starts = Counter(hash(b[i:i + 200]) for _, b in data for i in range(len(b) - 199))
    want = Counter()
    for doc_id, b in data:
        gone = np.zeros(len(b) + 1, dtype=bool)
        for i in range(len(b) - 199):
            if starts[hash(b[i:i + 200])] > 1:
                gone[i:i + 200] = True
        kept = bytes(np.frombuffer(b, dtype=np.uint8)[~gone[:-1]])
        want[doc_id, len(b), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), sha(kept)] += 1
    assert bag(queries.repeat_free_documents(spark, odd), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_packing(spark, odd, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = f"{os.environ.get('TOKENIZER_DIR', '')}/byte_bpe_50k.json"
    if not os.path.exists(path):
        pytest.skip("no tokenizer")
    coder = tokenizers.Tokenizer.from_file(path)
    ids = {d[0]: [*coder.encode(d[1] or "", add_special_tokens=False).ids, 1] for d in docs}
    rows = queries.packed_sequences(spark, odd).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], dtype="<u4")
        assert (zlib.crc32(piece.tobytes()), len(piece), r.doc_tokens) == (r.ids_crc32, r.length, len(ids[r.doc_id]))
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and sum(r.length for r in rows) == sum(len(ids[d[0]]) for d in docs)


def test_nearest(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet")
    vector = next(c for c in table.columns if c != "vec_id")
    rows = {r.vec_id: np.array(r[vector], dtype=np.float64) for r in table.collect()
            if r[vector] is not None and None not in r[vector] and np.isfinite(r[vector]).all() and np.any(r[vector])}
    found = queries.nearest_vectors(spark, odd).collect()
    ids, data = np.array(list(rows)), np.stack(list(rows.values()))
    hits = total = 0
    for query in (i for i in rows if i % 20 == 0):
        scores = data @ rows[query]
        best = [int(ids[i]) for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        got = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in got] == list(range(1, len(best) + 1))
        assert all(r.score == pytest.approx(float(rows[r.vec_id] @ rows[query]), rel=1e-9) for r in got)
        hits, total = hits + len({r.vec_id for r in got} & set(best)), total + len(best)
    assert hits >= 0.9 * total > 0


def test_near_duplicates(spark, odd, docs):
    sets = {}
    for doc_id, text, *_ in docs:
        words = WORD.findall(lower(text))
        sets[doc_id] = {tuple(words)} if len(words) == 1 else set(zip(words, words[1:]))
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    order = sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    for n, a in enumerate(order):
        for b in order[n + 1:]:
            if 100 * len(sets[a]) < 80 * len(sets[b]):
                break
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    want = {(i, len(sets[i]), top(i), top(i) == i) for i in sets}
    assert set(bag(queries.near_duplicate_documents(spark, odd), "doc_id", "n_shingles", "component_id", "kept")) == want


def test_secrets(spark, odd, docs):
    rules = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
             ("access", re.compile("AKIA[A-Z0-9]+"), 20), ("hex", re.compile("[0-9a-f]+"), 24)]
    want = Counter()
    for doc_id, text, *_ in docs:
        spans = [(m.start(), n, kind, m.end()) for n, (kind, rule, least) in enumerate(rules)
                 for m in rule.finditer(text or "") if len(m[m.re.groups]) >= least]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        want[doc_id, *(sum(s[1] == n for s in spans) for n in range(3)), sha(joined)] += 1
    assert bag(queries.document_secrets(spark, odd), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_contamination(spark, odd, docs):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item, text in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect():
        words = word.findall(lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item))
    sizes, want = {len(w) for w in windows}, Counter()
    for doc_id, text, *_ in docs:
        words, hit, items = word.findall(lower(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        want[doc_id, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)] += 1
    got = bag(queries.benchmark_contamination(spark, odd), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == want


def test_archived_pages(spark, odd):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    holder: dict[bytes, int] = {}
    for page, text in pages:
        holder[text] = max(page, holder.get(text, page))
    want = Counter()
    for page, text in pages:
        refers = holder[text] if len(text) >= 1000 and holder[text] != page else None
        want[page, len(text), hashlib.sha1(text).hexdigest(), "revisit" if refers is not None else "response", refers] += 1
    assert bag(queries.archived_pages(spark, odd), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_source_divergence(spark, odd, docs):
    got = bag(queries.source_divergence(spark, odd), "lang", "source", "part", "item", "value", "rank")
    assert got == Counter(expected_divergence([d[1:] for d in docs], 30))


def test_url_verdicts(spark, odd):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    for r in queries.url_verdicts(spark, odd).collect():
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (lower(match[1]), match[2]) if match else ("", "")
        fitting = [(len(rule), rule, verdict) for rule, verdict in rules for of, _, rest in [rule.partition("/")]
                   if (host == of or host.endswith("." + of)) and path.startswith("/" + rest)]
        _, rule, verdict = max(fitting, default=(0, None, r.verdict))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict), json.dumps(urls[r.page_id])
