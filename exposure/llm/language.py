"""Language identification by words first, character n-grams second.

A word seen in training scores by its log frequency in each language. An unseen word
falls back to its longest known character n-grams, from ``MAX_GRAM`` characters down
to one. The text's language is the one with the highest sum.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.llm.batches import limit_batches

MAX_GRAM = 4
UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")
_MEMORY = 300_000


class LanguageModel:
    """Log frequencies per language of words and of character n-grams.

    Words and n-grams are rows of one matrix with a column per language, found
    through one dictionary; n-grams carry their length as first character, so they
    never meet a word.
    """

    def __init__(self, languages: list[str], rows: dict[str, int], scores: np.ndarray):
        self.languages, self.rows, self.scores = languages, rows, scores

    @classmethod
    def from_counts(cls, counts: pd.DataFrame) -> LanguageModel:
        """From rows (lang, size, key, n); size 0 marks words, others n-grams of that size."""
        languages = sorted(counts["lang"].unique())
        rows: dict[str, int] = {}
        parts = []
        for size, group in counts.groupby("size", sort=True):
            table = group.pivot_table(index="key", columns="lang", values="n", aggfunc="sum", fill_value=0)
            table = table.reindex(columns=languages, fill_value=0)
            n = table.to_numpy(dtype=np.float64)
            prefix = str(size) if size else ""
            rows.update({prefix + key: len(rows) + i for i, key in enumerate(table.index)})
            parts.append(np.log((n + 0.5) / (n.sum(axis=0) + 0.5 * len(n))))
        return cls(languages, rows, np.vstack(parts) if parts else np.zeros((0, len(languages))))

    def evidence(self, word: str) -> list[int]:
        """Rows that score a word: its own, else those of its longest known n-grams."""
        row = self.rows.get(word)
        if row is not None:
            return [row]
        padded, rows = f" {word} ", self.rows
        for size in range(MAX_GRAM, 1, -1):
            prefix = str(size)
            found = [r for i in range(len(padded) - size + 1) if (r := rows.get(prefix + padded[i:i + size])) is not None]
            if found:
                return found
        return [r for c in word if (r := rows.get("1" + c)) is not None]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Scores of words in every language; the mean where several n-grams speak."""
        evidence = [self.evidence(word) for word in words]
        sizes = np.fromiter(map(len, evidence), dtype=np.int64, count=len(words))
        scores = np.zeros((len(words), len(self.languages)))
        some = sizes > 0
        if some.any():
            rows = np.fromiter((row for found in evidence for row in found), dtype=np.int64, count=int(sizes.sum()))
            starts = (np.cumsum(sizes) - sizes)[some]
            scores[some] = np.add.reduceat(self.scores[rows], starts) / sizes[some, None]
        return scores

    def predictor(self):
        """A function text -> (language, score) that remembers the words it has met."""
        known: dict[str, int] = {}
        table = np.zeros((_MEMORY, len(self.languages)))

        def predict(text: str | None) -> tuple[str, float]:
            nonlocal table
            words = Counter(_WORD.findall(text.lower())) if text else {}
            if not self.languages or not any(c.isalpha() for word in words for c in word):
                return UNDETERMINED, 0.0
            if len(known) + len(words) > len(table):
                known.clear()
                if len(words) > len(table):
                    table = np.zeros((len(words), len(self.languages)))
            if new := [word for word in words if word not in known]:
                table[len(known):len(known) + len(new)] = self.word_scores(new)
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            rows = np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))
            total = np.fromiter(words.values(), dtype=np.float64, count=len(words)) @ table[rows]
            best = int(total.argmax())
            return self.languages[best], float(1 / np.exp(total - total[best]).sum())

        return predict


def train(labelled: DataFrame, docs_per_language: int = 500, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> LanguageModel:
    """Learn from about ``docs_per_language`` documents of each language, chosen by a hash
    of their id; this bounds the model. Words and n-grams met once are left to the
    fallback. Rows without language are ignored; without any, the model knows none.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("lang is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("docs"))
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    sample = rows.join(F.broadcast(sizes), "lang").where(place < docs_per_language / F.col("docs"))
    # Scripts without blanks make very long words, which are learned in pieces.
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{1,40})"), F.lit(1))).alias("key"))
             .groupBy("lang", "key").agg(F.count("*").alias("n")))
    padded = F.concat(F.lit(" "), "key", F.lit(" "))

    def grams_of(size: int) -> Column:
        last = F.length("key") + 3 - size
        starts = F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(F.lit(size).alias("size"), F.substring(padded, i, F.lit(size)).alias("key")))

    grams = [grams_of(size) for size in range(1, MAX_GRAM + 1)]
    pieces = (words.select("lang", "n", F.explode(F.concat(*grams)).alias("gram"))
              .groupBy("lang", "gram.size", "gram.key").agg(F.sum("n").alias("n")))
    counts = words.select("lang", F.lit(0).alias("size"), "key", "n").unionByName(pieces).where("n > 1")
    return LanguageModel.from_counts(counts.toPandas())


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``, which replace any of that name.

    ``score`` is the chosen language's share of the likelihood, from 0 to 1. Texts that
    are null or hold no letter are ``und`` with score 0.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    shared = spark.sparkContext.broadcast((model.languages, model.rows, model.scores))

    @F.pandas_udf("lang_pred string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predict = LanguageModel(*shared.value).predictor()
        for texts in batches:
            yield pd.DataFrame([predict(text) for text in texts], columns=["lang_pred", "score"])

    found = docs.withColumn("_language", language(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
