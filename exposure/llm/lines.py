"""Boilerplate line removal by site-relative frequency.

A line is boilerplate on a site when more than a given share of the site's pages
contain it: navigation, licence notes, footers. Copies of one text count as a single
page, so a document is no boilerplate for being repeated. Pages are counted per (site, line
fingerprint) with map-side combination, so a very large site or a very common line
is never gathered in one task. A source that mixes languages or licences has a repeated
line on only about a hundredth of its pages, so the default share lies well below that.
Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.session import materialize


#: Lines of fewer words turn up by chance; they count as boilerplate only above ``SHORT_SHARE``.
SHORT_WORDS, SHORT_SHARE = 3, 0.05


def boilerplate_lines(docs: DataFrame, max_share: float, min_pages: int, site_col: str = "source",
                      text_col: str = "text") -> DataFrame:
    """(site, lines): fingerprints of the lines found on more than ``max_share`` of the
    site's distinct pages and on at least ``min_pages`` of them.

    A site has at most (mean distinct lines per page) / ``max_share`` such lines. Blank
    lines are never boilerplate. Rows without a site form one site of their own.
    """
    def fingerprint(line: Column) -> Column:
        short = F.size(F.split(F.trim(line), r"\s+")) < SHORT_WORDS
        return F.struct(F.xxhash64(line).alias("line"), short.alias("short"))

    found = F.array_distinct(F.transform(F.split(text_col, "\n", -1), fingerprint))
    pages = docs.select(F.col(site_col).alias("site"), F.xxhash64(text_col).alias("page"), found.alias("found"))
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    pages = pages.groupBy("site", "page").agg(F.first("found").alias("found"))
    counts = (pages.select("site", F.explode("found").alias("found")).select("site", "found.*")
              .groupBy("site", "line", "short").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    sites = totals.withColumnRenamed("site", "_site")
    needed = F.when(F.col("short"), max(SHORT_SHARE, max_share)).otherwise(max_share)
    return (counts.join(sites, F.col("site").eqNullSafe(F.col("_site")))
            .where(F.col("n") > needed * F.col("pages"))
            .groupBy("site").agg(F.collect_set("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, max_share: float = 0.002, min_pages: int = 3, site_col: str = "source",
                     text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with boilerplate lines taken out of the text, and the columns
    ``n_lines`` and ``n_dropped``, which replace any of that name.

    One row per input row. A null text stays null and has no lines; the other lines keep
    their order and their line breaks. A document of boilerplate alone becomes empty.
    """
    # Stored, so that the join is planned by the true size of this small table.
    common = materialize(boilerplate_lines(docs, max_share, min_pages, site_col, text_col), "boilerplate-lines")
    # The input's columns stay in one of their own, so that none can clash.
    rows = docs.select(F.struct("*").alias("doc"), F.col(site_col).alias("site"), F.col(text_col).alias("text"))
    common = common.select(F.col("site").alias("common_site"), "lines")
    joined = rows.join(common, F.col("site").eqNullSafe(F.col("common_site")), "left")
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains("lines", F.xxhash64(line)))
    touched = F.arrays_overlap(F.transform(lines, lambda line: F.xxhash64(line)), "lines")
    joined = joined.withColumn("kept", F.when(touched, kept).otherwise(lines))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(lines))
    n_dropped = F.when(F.col("text").isNull(), 0).otherwise(F.size(lines) - F.size("kept"))
    columns = [F.array_join("kept", "\n").alias(c) if c == text_col else F.col(f"doc.`{c}`")
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*columns, n_lines.alias("n_lines"), n_dropped.alias("n_dropped"))
