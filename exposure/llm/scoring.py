"""Language-model scores of texts from an n-gram trie of the corpus itself.

The model interpolates triples of words with pairs and single words by absolute
discounting; it is kept in tries (:mod:`exposure.llm.ngram_trie`), one for each range of
first words. Parts of the corpus send their distinct n-grams with counts to the tries'
tasks, which build the tries from all counts and answer each part's n-grams; the parts
then add up their documents' scores. What follows a frequent word is dealt over several
tries (:mod:`exposure.llm.frequent`); its totals are joined back before scoring.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.llm.frequent import FrequentWords, frequent_words
from exposure.llm.hashing import word_hashes
from exposure.llm.ngram_trie import DISCOUNT, SUCCESSOR_BITS, NgramTrie, dequantised, looked_up
from exposure.llm.parts import count_parts, pack_parts, read_part, shard_bounds
from exposure.session import materialize

#: Stands for the end of a text; these bytes never occur in UTF-8.
_END = b" \xff "
_CHUNK = 1 << 20
#: What a part asks of a shard: nodes (words, or slices of frequent ones), the pairs that
#: hang on them and the triples that hang on those, each with its count.
ASKED = {"nodes": np.uint64, "counts": np.uint32, "degrees": np.uint32, "seconds": np.uint32, "pairs": np.uint32,
         "followers": np.uint32, "thirds": np.uint32, "triples": np.uint32}
#: The shard's answer, entry by entry: counts of nodes, codes of what they and pairs leave
#: to shorter contexts, codes of the probabilities of pairs and triples.
ANSWERS = {"counts": np.int64, "node_left": np.uint8, "pairs": np.uint8, "pair_left": np.uint8, "triples": np.uint8}
TOTALS = ("tokens", "known", "once", "twice")
SLICE = np.dtype([("node", np.uint64), ("followed", np.float64), ("degree", np.int64)])
SCORES = ("id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _binary(names) -> str:
    return "".join(f", {name} binary" for name in names)


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, dtype) -> np.ndarray:
    with pa.input_stream(pa.py_buffer(data), compression="zstd") as stream:
        return np.frombuffer(stream.read(), dtype=dtype)


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """All tokens of the texts in order, an end after each text."""
    chunks, waiting, size = [], [], 0
    for text in texts:
        waiting.append(text)
        size += len(text)
        if size > _CHUNK:
            chunks.append(word_hashes(_END.join(waiting) + _END))
            waiting, size = [], 0
    if waiting:
        chunks.append(word_hashes(_END.join(waiting) + _END))
    return np.concatenate(chunks)


class PartGrams:
    """The tokens of a part's texts and its distinct words, pairs and triples.

    ``words`` and ``nodes`` are sorted. Pairs are sorted by the node they hang on, triples
    by their first pair, so that each range of nodes has its n-grams together.
    """

    def __init__(self, texts: list[bytes], frequent: FrequentWords):
        tokens = fingerprints(texts)
        end = word_hashes(_END)[0]
        self.ends = np.flatnonzero(tokens == end)
        self.words, self.token_word = np.unique(tokens, return_inverse=True)
        # The first word of a text follows the end of another.
        token_first = np.empty_like(self.token_word)
        token_first[1:] = self.token_word[:-1]
        token_first[0] = np.searchsorted(self.words, end)
        keys, token_pair = np.unique((token_first << 32) | self.token_word, return_inverse=True)
        second = keys & 0xFFFFFFFF
        hangs_on = frequent.nodes(self.words[keys >> 32], self.words[second])
        self.nodes = np.union1d(self.words, hangs_on)
        node = np.searchsorted(self.nodes, hangs_on)
        order = np.argsort(node, kind="stable")
        self.pair_node, self.pair_second = node[order], second[order]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.token_pair = place[token_pair]
        # A text's first word has only the end before it, so triples begin with the second.
        inner = np.ones(len(tokens), dtype=np.bool_)
        inner[np.concatenate([[0], self.ends[:-1] + 1])] = False
        self.inner = np.flatnonzero(inner)
        keys, seen, self.inner_triple = np.unique((self.token_pair[self.inner - 1] << 32) | self.token_word[self.inner],
                                                  return_index=True, return_inverse=True)
        self.triple_pair, self.triple_third = keys >> 32, keys & 0xFFFFFFFF
        self.triple_shorter = self.token_pair[self.inner[seen]]

    def document_of_token(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=-1))


def _ask(shards: int, frequent: FrequentWords):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, learn, texts = read_part(rows)
        grams = PartGrams(texts, frequent)
        weight = learn[grams.document_of_token()].astype(np.float64)
        last = (grams.words >> (np.uint64(64) - SUCCESSOR_BITS)).astype(np.uint32)
        counts = np.zeros(len(grams.nodes))
        counts[np.searchsorted(grams.nodes, grams.words)] = np.bincount(grams.token_word, weights=weight)
        of_nodes = {"nodes": grams.nodes, "counts": counts, "degrees": np.bincount(grams.pair_node, minlength=len(grams.nodes))}
        of_pairs = {"seconds": last[grams.pair_second], "pairs": np.bincount(grams.token_pair, weights=weight),
                    "followers": np.bincount(grams.triple_pair, minlength=len(grams.pair_node))}
        of_triples = {"thirds": last[grams.triple_third], "triples": np.bincount(grams.inner_triple, weights=weight[grams.inner])}
        nodes = shard_bounds(grams.nodes, shards)
        pairs = np.searchsorted(grams.pair_node, nodes)
        triples = np.searchsorted(grams.triple_pair, pairs)
        levels = [(name, values.astype(ASKED[name]), bounds) for columns, bounds in
                  ((of_nodes, nodes), (of_pairs, pairs), (of_triples, triples)) for name, values in columns.items()]
        return pd.DataFrame([{"shard": shard, "part": key[0]} | {name: _packed(values[b[shard]:b[shard + 1]]) for name, values, b in levels}
                             for shard in range(shards) if nodes[shard + 1] > nodes[shard]])
    return run


def _merge(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Sum the parts' counts of equal (context, word). Gives the place of each entry in the
    merged ones, and those: context, word, count."""
    keys, place = np.unique((contexts.astype(np.uint64) << SUCCESSOR_BITS) | words, return_inverse=True)
    return place, ((keys >> SUCCESSOR_BITS).astype(np.int64), keys & ((np.uint64(1) << SUCCESSOR_BITS) - np.uint64(1)),
                   np.bincount(place, weights=counts, minlength=len(keys)))


def _learned(level: tuple[np.ndarray, ...], above: np.ndarray) -> tuple[np.ndarray, ...]:
    """The entries that training texts hold, with contexts counted among the learned ones above."""
    contexts, words, counts = (values[level[2] > 0] for values in level)
    return (np.cumsum(above) - 1)[contexts], words, counts


def _answer(frequent: FrequentWords):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Build one shard's trie from all parts' counts and look every part's n-grams up."""
        asked = {name: [_unpacked(data, dtype) for data in rows[name]] for name, dtype in ASKED.items()}
        every = {name: np.concatenate(values) for name, values in asked.items()}
        nodes, place = np.unique(every["nodes"], return_inverse=True)
        total = np.bincount(place, weights=every["counts"]).astype(np.int64)
        place, pairs = _merge(np.repeat(place, every["degrees"]), every["seconds"], every["pairs"])
        _, triples = _merge(np.repeat(place, every["followers"]), every["thirds"], every["triples"])
        # Slices of frequent words have successors, but no count of their own.
        learned = (total > 0) | (np.bincount(pairs[0], weights=pairs[2], minlength=len(nodes)) > 0)
        trie = NgramTrie(nodes[learned], total[learned], _learned(pairs, learned), _learned(triples, pairs[2] > 0))
        slices, _ = frequent.all_slices()
        at, found = trie.find(slices)
        at = at[found]
        slices = np.rec.fromarrays([slices[found], trie.pairs.followed[at], trie.pairs.degrees[at]], dtype=SLICE)
        answers = []
        for i, part in enumerate(rows["part"]):
            mine = {name: values[i] for name, values in asked.items()}
            node, in_trie = trie.find(mine["nodes"])
            pair, pair_found = trie.pairs.follow(*(np.repeat(a, mine["degrees"]) for a in (node, in_trie)), mine["seconds"])
            triple, triple_found = trie.triples.follow(*(np.repeat(a, mine["followers"]) for a in (pair, pair_found)), mine["thirds"])
            answers.append({
                "part": part, "shard": key[0], "decades": trie.decades,
                "counts": _packed(looked_up(trie.counts, node, in_trie)),
                "node_left": _packed(looked_up(trie.pairs.backoff, node, in_trie)),
                "pairs": _packed(looked_up(trie.pairs.probability, pair, pair_found)),
                "pair_left": _packed(looked_up(trie.triples.backoff, pair, pair_found)),
                "triples": _packed(looked_up(trie.triples.probability, triple, triple_found)),
                "slices": None if i else slices.tobytes(),
                **dict(zip(TOTALS, (0,) * 4 if i else map(int, (total.sum(), (total > 0).sum(), (total == 1).sum(), (total == 2).sum())),
                           strict=True))})
        trie.close()
        return pd.DataFrame(answers)
    return run


class SliceTotals:
    """For each slice of a frequent word its share of what follows the word, and what the
    word leaves to single words."""

    def __init__(self, frequent: FrequentWords, found: np.ndarray):
        self.nodes, owner = frequent.all_slices()
        followed, degree = np.zeros(len(self.nodes)), np.zeros(len(self.nodes))
        at = np.searchsorted(self.nodes, found["node"])
        followed[at], degree[at] = found["followed"], found["degree"]
        total = np.maximum(np.bincount(owner, weights=followed), 1)[owner]
        self.share = followed / total
        self.left = DISCOUNT * np.bincount(owner, weights=degree)[owner] / total
        self.left[self.left == 0] = 1.0

    def correct(self, nodes: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Replace what slices leave by what their words leave; gives the share of each node."""
        share = np.ones(len(nodes))
        at = np.searchsorted(nodes, self.nodes)
        here = np.flatnonzero(at < len(nodes))
        here = here[nodes[at[here]] == self.nodes[here]]
        share[at[here]], left[at[here]] = self.share[here], self.left[here]
        return share


def _score(frequent: FrequentWords, slices: SliceTotals, tokens: int, known: int, once: int, twice: int):
    """Document scores of a part, given the corpus totals."""
    discount = once / (once + 2 * twice) if once and twice else 0.5

    def run(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        ids, _, texts = read_part(rows)
        grams = PartGrams(texts, frequent)
        answers = answers.sort_values("shard")
        counts = np.concatenate([_unpacked(data, ANSWERS["counts"]) for data in answers["counts"]])[np.searchsorted(grams.nodes, grams.words)]
        node_left, pair, pair_left, triple = (
            np.concatenate([dequantised(decades)[_unpacked(data, ANSWERS[name])]
                            for decades, data in zip(answers["decades"], answers[name], strict=True)])
            for name in ("node_left", "pairs", "pair_left", "triples"))
        single = np.where(counts > 0, (counts - discount) / max(tokens, 1), discount * known / max(tokens, 1)) if tokens \
            else np.ones(len(counts))
        # Contexts that were never met leave everything to shorter ones.
        node_left[node_left == 0] = 1.0
        pair_left[pair_left == 0] = 1.0
        share = slices.correct(grams.nodes, node_left)
        pair = pair * share[grams.pair_node] + node_left[grams.pair_node] * single[grams.pair_second]
        triple = triple + pair_left[grams.triple_pair] * pair[grams.triple_shorter]
        score = np.log10(pair)[grams.token_pair]
        score[grams.inner] = np.log10(triple)[grams.inner_triple]
        starts = np.concatenate([[0], grams.ends[:-1] + 1])
        seen = counts[grams.token_word]
        base = np.log10((counts + 1) / (tokens + known + 1))
        return pd.DataFrame({
            "id": ids, "n_tokens": np.diff(grams.ends, prepend=-1), "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts),
            "train_tokens": tokens, "base_score": np.add.reduceat(base[grams.token_word], starts),
            "score": np.add.reduceat(score, starts)})
    return run


def score_texts(docs: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score), one row per row of ``docs``.

    The model learns from the rows where ``learn_from`` holds (all by default). Words are
    runs of characters other than ASCII white space, A-Z lower-cased; the end of a text is
    a token too, so a null or empty text has one. ``score`` is the log10 probability of
    all tokens, ``base_score`` that of an add-one model of single words; an unknown word
    has the probability of meeting any new word. Without texts to learn from both are 0.
    Every row counts, also rows of equal id or text; texts are read whole, however long.
    """
    parts = count_parts(docs, text_col)
    frequent = frequent_words(docs.select(F.col(text_col).cast("binary")), fingerprints)
    packed = pack_parts(docs, parts, id_col, text_col, learn_from)
    asked = packed.groupBy("part").applyInPandas(_ask(parts, frequent), "shard int, part int" + _binary(ASKED))
    answers = materialize(asked.groupBy("shard").applyInPandas(
        _answer(frequent), "part int, shard int, decades double" + _binary([*ANSWERS, "slices"]) + "".join(f", {t} long" for t in TOTALS)),
        "ngram-answers")
    totals = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in TOTALS)).first()
    found = b"".join(r.slices for r in answers.where("slices is not null").select("slices").collect())
    slices = SliceTotals(frequent, np.frombuffer(found, dtype=SLICE))
    return (packed.groupBy("part").cogroup(answers.select("part", "shard", "decades", *ANSWERS).groupBy("part"))
            .applyInPandas(_score(frequent, slices, *totals), SCORES))
