"""The corpus operators against brute force, on small made-up rows that include odd ones."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from exposure.llm.decontaminate import find_contamination
from exposure.llm.language import identify, train
from exposure.llm.lines import drop_boilerplate
from exposure.llm.near_duplicates import near_duplicates
from exposure.llm.neighbours import nearest
from exposure.llm.ngram_trie import NgramTrie, dequantised
from exposure.llm.packing import END_OF_DOCUMENT, pack, tokenizer
from exposure.llm.repeats import LENGTH, remove_repeats
from exposure.llm.scoring import score_texts
from exposure.llm.secrets import BASE_RULES, find_secrets, trigram_query
from exposure.llm.url_filter import filter_urls

DOCS = "doc_id long, text string, lang string, source string, id string, component int"
WORDS = ["the", "of", "river", "stone", "été", "über", "light", "walk", "seven", "Garden", "x", "42"]


def text(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(40)) for _ in range(n))


def near(seed: int, n: int) -> str:
    """A text of which the last word alone differs from ``text(seed, n)``."""
    return text(seed, n).rsplit(" ", 1)[0] + " changed"


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, empty, null, long, equal and similar texts, with columns named like the operators' own."""
    texts = [text(1, 120), text(1, 120), near(1, 120), text(2, 60), "", None, "   \n\t ", "one", "ONE", "a" * 900,
             text(3, 5000), text(4, 50) + text(1, 120), "### 123", text(5, 90) + "\n" + text(6, 40), text(6, 40)]
    rows = [(i, t, "en" if i % 2 else None, None if i == 4 else "s", "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, text(7, 30), "en", "s", "x", 7)], DOCS)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_repeats_match_brute_force(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    starts = Counter(d[i:i + LENGTH] for d in data.values() for i in range(len(d) - LENGTH + 1))
    got = {r.id: r for r in remove_repeats(docs).collect()}
    assert set(got) == set(data)
    for i, d in data.items():
        hit = np.zeros(len(d), dtype=bool)
        for at in range(len(d) - LENGTH + 1):
            if starts[d[at:at + LENGTH]] > 1:
                hit[at:at + LENGTH] = True
        assert bytes(got[i].kept) == bytes(b for b, h in zip(d, hit, strict=True) if not h)
        assert got[i].n_removed == hit.sum()


def test_near_duplicates_match_brute_force(docs, texts):
    def shingles(t):
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items() if i is not None}
    first = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    first[a] = min(first[a], first[b])
    got = {r.id: r for r in near_duplicates(docs).collect()}
    assert {i: got[i].component for i in sets} == first
    assert got[None].kept and got[None].component is None


def test_scores_match_counts(docs, texts):
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")) + [None]
              for i, t in texts.items()}
    counts = Counter(w for i, words in tokens.items() if i is not None and i % 3 for w in words)
    total = sum(counts.values())
    for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        words = tokens[r.id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert r.score <= 0


def test_probabilities_after_a_very_frequent_word_sum_to_one():
    """Most of its pairs were seen once among 10**11."""
    words, n = np.arange(1, 50_001, dtype=np.uint64), 50_000
    pairs = np.ones(n)
    pairs[0] = 1e11
    none = np.zeros(0, dtype=np.int64)
    trie = NgramTrie(words, np.ones(n, dtype=np.int64), (np.zeros(n, dtype=np.int64), words, pairs), (none, none.astype(np.uint64), none))
    at, known = trie.find(words[:1])
    places, found = trie.pairs.follow(np.repeat(at, n), np.repeat(known, n), words)
    codes = trie.pairs.probability[places]
    values = dequantised(trie.decades)
    assert found.all() and (codes > 0).all() and values[codes][1:].max() < 1e-11
    assert values[codes].sum() + values[trie.pairs.backoff[at[0]]] == pytest.approx(1, abs=0.05)
    trie.close()


def test_scores_of_repeated_rows_and_of_a_very_long_text(spark):
    long = "one two three " * 200_000
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one two"), (2, long), (3, None), (3, "")], "doc_id long, text string")
    rows = [(r.id, r.n_tokens, r.train_tokens, round(r.score, 6)) for r in score_texts(docs).collect()]
    total = 3 * 3 + 600_001 + 2
    counts = Counter(rows)
    assert sorted(counts.values()) == [1, 1, 2, 2] and {r[2] for r in rows} == {total}
    assert {(r[0], r[1]) for r in rows} == {(1, 3), (None, 3), (2, 600_001), (3, 1)}
    assert len({r[3] for r in rows if r[1] == 3}) == 1


def test_scores_match_a_model_of_counted_triples(spark, monkeypatch):
    """Common words have several slices here, spread over the shards; a quarter of the texts is not learned."""
    monkeypatch.setattr("exposure.llm.parts.PART_BYTES", 20_000)
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"w{int(w)}" for w in rng.zipf(1.3, rng.integers(0, 60)) % 3000)) for i in range(600)]
    texts = {i: [*text.split(), None] for i, text in rows}
    single, pairs, triples = Counter(), Counter(), Counter()
    for i, words in texts.items():
        if i % 4:
            padded = [None, *words]
            single.update(words)
            pairs.update(zip(padded, words))
            triples.update(zip(padded, words, words[1:]))
    total, rest = sum(single.values()), Counter(single.values())
    discount = rest[1] / (rest[1] + 2 * rest[2])
    after, after_pair = Counter(a for a, _ in pairs), Counter((a, b) for a, b, _ in triples)

    def probability(context, word):
        if not context:
            return (single[word] - discount) / total if single[word] else discount * len(single) / total
        seen, count, kinds = ((single[context[0]], pairs[*context, word], after[context[0]]) if len(context) == 1 else
                              (pairs[context], triples[*context, word], after_pair[context]))
        shorter = probability(context[1:], word)
        return (max(count - 0.75, 0) + 0.75 * kinds * shorter) / seen if seen else shorter

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: r for r in score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    for i, words in texts.items():
        padded = [None, *words]
        want = math.log10(probability((None,), words[0])) + sum(
            math.log10(probability((padded[j - 1], padded[j]), padded[j + 1])) for j in range(1, len(words)))
        assert got[i].score == pytest.approx(want, abs=0.01 * len(words))


def test_scripts_without_blanks_are_learned(spark):
    rnd = random.Random(1)
    # Made-up runs of letters from two alphabets that overlap.
    rows = [(i, "".join(rnd.choice("あいうえおかき" if i % 2 else "あいうさしすせ") for _ in range(300)), "x" if i % 2 else "y") for i in range(20)]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "かきえおかきえ" * 9), (2, "すせしさすせし" * 9)], "doc_id long, text string")
    assert [r.lang_pred for r in identify(asked, model).orderBy("doc_id").collect()] == ["x", "y"]


def test_packing_is_an_exact_round_trip(docs, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encode = tokenizer(file.read())
    pieces = pack(docs, size=64).toPandas()
    for i, t in texts.items():
        own = pieces[pieces.doc_id.isna() if i is None else pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), dtype="<u4").tolist()
        assert ids == [*encode(t or ""), END_OF_DOCUMENT]
        assert (own.doc_tokens == len(ids)).all() and own.start.iloc[0] == 0
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        n = int(window.length.sum())
        assert window.offset.tolist() == (window.length.cumsum() - window.length).tolist()
        assert n <= 64 and n & (n - 1) == 0


def test_tokens_equal_those_of_the_json_vocabulary():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        encode = tokenizer(file.read())
    blanks = " " * 1_200_000
    for t in ("It's 12 o'clock   now \n\n", "漢字 и кириллица ½²", "a<|endoftext|>b", "\x85 \x1c\t", "🙂" * 9, " " * 300 + "x",
              f"a{blanks}b", f"{blanks}\n", f"é\n{blanks}\n7{blanks}<|endoftext|>{blanks}\x1c."):
        assert encode(t) == reference.encode(t, add_special_tokens=False).ids


def test_secrets_match_python(spark):
    # Credentials made up for this test.
    samples = ["password=abc123x and token: 'zz'", 'API_KEY = "Q1w2e3r4"', "AKIA" + "B7" * 8 + " secret=token:abcdef9",
               "é password:short1 " + "0a" * 12 + "g", "passwd=a token=b", None, "", "ghp_" + "a1B2" * 9]
    rules = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    frame = spark.createDataFrame(list(enumerate(samples)), "doc_id long, text string")
    got = {r.id: [(s.start, s.kind, s.end) for s in r.secrets] for r in find_secrets(frame).collect()}
    for i, t in enumerate(samples):
        found = [(m.start(), kind, m.end()) for kind, (p, g, least) in rules.items()
                 for m in re.finditer(p, t or "") if len(m[g]) >= least]
        assert sorted(s for s in got[i] if s[1] in rules) == sorted(found)
    assert [s[1] for s in got[7]] == ["repository_token"]


def test_a_text_with_very_many_secrets(spark):
    # Made-up passwords.
    text = " ".join(f"password=abcdef{i:05d}" for i in range(30_000))
    started = time.monotonic()
    (row,) = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(s.start, s.end) for s in row.secrets if s.kind == "assign"] == [(21 * i, 21 * i + 20) for i in range(30_000)]
    assert time.monotonic() - started < 30


def test_trigram_queries():
    assert trigram_query("AKIA[A-Z0-9]+") == [frozenset({"aki", "kia"})]
    assert trigram_query("[0-9a-f]{24,}") == []
    assert len(trigram_query(BASE_RULES[0].pattern)) == 6


def test_contamination_maps_to_the_original(spark):
    item = "One, two THREE four five six seven eight nine ten eleven"
    rows = [(1, "Intro é: one two; three four five six seven eight nine TEN! end"), (2, "short item here"), (3, None),
            (4, "one two three four five six seven eight nine"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(8, item), (10, "Short-Item"), (11, None), (12, "...")], "item_id long, text string")
    got = {r.doc_id: r for r in find_contamination(docs, items).collect()}
    assert (got[1].n_words, got[1].hit_words, got[1].items) == (13, 10, ["8"])
    start, end = got[1].spans[0]
    assert rows[0][1][start:end] == "one two; three four five six seven eight nine TEN"
    assert (got[2].hit_words, got[2].items) == (2, ["10"])
    assert [got[i].hit_words for i in (3, 4, 5)] == [0, 0, 0]
    assert find_contamination(docs, items.limit(0)).where("hit_words > 0").count() == 0


def test_boilerplate_lines_go(spark):
    pages = [(i, f"Menu\nown line {i}\n\nFooter", "site") for i in range(9)] + [(20, "Menu\nonly", None), (21, None, "site")]
    got = {r.doc_id: r for r in drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert got[3].text == "own line 3\n" and got[3].n_dropped == 2
    assert got[20].text == "Menu\nonly" and got[21].text is None


def test_short_lines_by_chance_stay_and_columns_may_clash(spark):
    pages = [(i, f"page {i} of many\n{'Yes.' if i % 50 == 0 else 'No.' if i == 3 else 'Maybe ' + str(i)}\nAll rights are reserved" if i % 2
              else f"page {i} of many\nYes.", "s", 1, 2, 3, 4) for i in range(0, 400, 1) if i % 2 or i % 50 == 0]
    columns = "doc_id long, text string, source string, _site int, _kept int, lines int, n_lines int"
    rows = drop_boilerplate(spark.createDataFrame(pages, columns)).collect()
    assert {r.doc_id: r.text for r in rows} == {p[0]: p[1].removesuffix("\nAll rights are reserved") for p in pages}
    assert {(r._site, r._kept, r.lines) for r in rows} == {(1, 2, 3)} and rows[0].n_lines in (2, 3)


def test_lines_of_one_language_go_from_a_mixed_source(spark):
    notes = {"en": "All rights reserved.", "fr": "Tous droits réservés.", "de": "Alle Rechte vorbehalten."}
    pages = [(i, f"page {i}\n{notes[lang]}" if i % 25 == 0 else f"page {i}", "s")
             for i, lang in enumerate(["en", "fr", "de"] * 200)]
    kept = drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in kept} == {i: f"page {i}" for i, _, _ in pages}


def test_copies_of_a_page_are_no_boilerplate(spark):
    pages = [(i, "first line\nsecond line", "s") for i in range(9)] + [(i, f"page {i}\nFooter", "s") for i in range(10, 14)]
    kept = drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in kept} == {i: t.removesuffix("\nFooter") for i, t, _ in pages}


def test_languages_of_held_out_texts(spark):
    # Invented sentences, enough to tell two languages apart.
    en, de = ["the house and the garden are here", "there is the light of the morning"], ["das haus und der garten sind hier", "da ist das licht des morgens"]
    rows = [(i, t, lang) for i, (t, lang) in enumerate([(t, "en") for t in en * 4] + [(t, "de") for t in de * 4])]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the mornings and gardens", 0), (2, "der morgen und das gartenhaus", 0), (3, "12 ##", 0),
                                   (4, None, 0), (5, "漢字", 0)], "doc_id long, text string, score int")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(asked, model).collect()}
    assert [got[i][0] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= score <= 1 for _, score in got.values()) and got[5][0] != "und"


def test_nearest_vectors(spark):
    data = np.random.default_rng(3).normal(size=(300, 16)).astype(np.float32)
    data[7] = data[8] = data[9]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(frame, F.col("vec_id") % 10 == 0, k=5).toPandas().sort_values(["query_id", "rank"])
    scores, hits = data.astype(float) @ data.T.astype(float), 0
    for query, rows in found.groupby("query_id"):
        order = [i for i in np.lexsort((np.arange(300), -scores[query])) if i != query][:5]
        hits += len(set(order) & set(rows.id))
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 5 * 30
    assert nearest(frame.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_of_uneven_length(spark):
    data = np.random.default_rng(4).normal(size=(4000, 64))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    data[:3] *= 3
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = nearest(frame, F.col("vec_id") % 40 == 7, k=10).toPandas()
    scores, hits = data @ data.T, 0
    np.fill_diagonal(scores, -np.inf)
    for query, rows in found.groupby("query_id"):
        hits += len(set(np.argsort(-scores[query])[:10]) & set(rows.id))
    assert hits >= 0.9 * 10 * 100


def test_url_rules_and_templates(spark):
    urls = ["HTTP://WWW.Example.COM/en/1?x", "http://a.example.com/en/2", "https://b.net/fr/3#t", "http://c.org/x/1", "no scheme", None,
            "http://plain.com", "http://notexample.com/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages).collect()}
    assert got[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[1][2:] == ("example.com/en/", "block") and got[2][2:] == ("net/fr/", "block")
    assert got[3] == ("c.org", "/x/1", None, "allow")
    assert got[4][:3] == ("", "", None) and got[5][:3] == ("", "", None)
    assert got[6] == ("plain.com", "", None, "allow") and got[7][2] == "com/"


def test_urls_without_a_rule_follow_labelled_templates(spark):
    urls = [f"http://{host}/{top}/{i}" for i in range(9) for host, top in
            [("a.shop.net", "fr"), ("b.com", "en"), ("c.org", "fr"), ("c.org", "en"), ("d.shop.net", "new/in/stock")]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {(r.host, r.template): (r.rule, r.verdict) for r in filter_urls(pages).collect()}
    assert got == {("a.shop.net", "/fr/*"): ("net/fr/", "block"), ("b.com", "/en/*"): ("com/", "allow"),
                   ("c.org", "/fr/*"): (None, "block"), ("c.org", "/en/*"): (None, "allow"),
                   ("d.shop.net", "/new/in/stock/*"): (None, "block")}


@pytest.mark.parametrize("run", [remove_repeats, near_duplicates, score_texts, pack, find_secrets, drop_boilerplate,
                                 lambda d: identify(d, train(d))])
def test_empty_tables_give_empty_results(docs, run):
    assert run(docs.limit(0)).count() == 0
