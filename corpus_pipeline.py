"""Corpus cleaning from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir), works on all
that the step before kept, and returns a DataFrame; all but the last return the columns
of ``documents``. :func:`run` applies them, with each result written before the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.llm.decontaminate import find_contamination
from exposure.llm.language import identify, train
from exposure.llm.lines import drop_boilerplate
from exposure.llm.near_duplicates import near_duplicates
from exposure.llm.packing import pack
from exposure.session import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: A text is rejected when its best language is less likely than this.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those of no clear language."""
    found = identify(docs.select(*COLUMNS), train(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(*COLUMNS)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines out that many pages of a source share.

    A document of such lines alone stays whole: it may be one of many near copies, of which
    a later stage keeps one.
    """
    kept = drop_boilerplate(docs.select(*COLUMNS, F.col("text").alias("whole")))
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"\S")
    kept = kept.withColumn("text", F.when(emptied, F.col("whole")).otherwise(F.col("text")))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; rows that repeat
    a document under its own id go too."""
    dropped = near_duplicates(docs).where("not kept").select(F.col("id").alias("doc_id"))
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(*COLUMNS).distinct()


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_contamination(docs.select(*COLUMNS), benchmark).where("hit_words = 0").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the remaining documents, placed in training sequences."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_site_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to ``documents`` of the folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
