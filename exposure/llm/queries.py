"""The corpus operators applied to a folder of tables: ``function(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.llm.decontaminate import find_contamination
from exposure.llm.divergence import audit_sources
from exposure.llm.language import identify, train
from exposure.llm.lines import drop_boilerplate
from exposure.llm.near_duplicates import near_duplicates
from exposure.llm.neighbours import nearest
from exposure.llm.packing import pack
from exposure.llm.repeats import remove_repeats
from exposure.llm.scoring import score_texts
from exposure.llm.secrets import BASE_RULES, find_secrets
from exposure.llm.url_filter import filter_urls
from exposure.llm.warc import read_records, write_archives
from exposure.session import work_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _remainder(id_col: str, divisor: int) -> Column:
    """Stable split of documents by id."""
    return F.crc32(F.col(id_col).cast("string")) % divisor


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeat_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without byte strings that the corpus holds twice."""
    kept = remove_repeats(table(spark, tables_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that many of their source's pages share."""
    kept = drop_boilerplate(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "source", "text", "n_lines", "n_dropped")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    pieces = pack(table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    found = nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of them."""
    docs = table(spark, tables_dir, "documents")
    scores = score_texts(docs, F.coalesce(_remainder("doc_id", 7) != 2, F.lit(True)))
    return scores.select(F.col("id").alias("doc_id"), F.coalesce(_remainder("id", 7) == 2, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    found = near_duplicates(table(spark, tables_dir, "documents"), shingle_words=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of passwords, keys and tokens in each document."""
    found = find_secrets(table(spark, tables_dir, "documents"))
    base = [rule.kind for rule in BASE_RULES]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *map(count, base),
                        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    found = find_contamination(table(spark, tables_dir, "documents").select("doc_id", "text"),
                               table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.col("hit_words").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("hit_words") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each crawled page by its URL."""
    found = filter_urls(table(spark, tables_dir, "pages"))
    return found.withColumnRenamed("id", "page_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page as it stands in web archives written from the table."""
    index = write_archives(table(spark, tables_dir, "pages"), work_dir(spark, "archives"))
    return read_records(index, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the words of each source differ from the other sources of its language."""
    return audit_sources(table(spark, tables_dir, "documents"))
