"""Landed API responses.

The agent answers with pages ``{"serverResponseCount": n, "serverResponseObject": [...]}``;
the scanner with ``{"assets": [...]}`` or, per asset, ``{"vulnerabilities": [...]}``
stored under ``asset_uuid=<id>/`` folders (a finding takes its asset id from
the request, not the body). Each reader returns one row per element, with the
source file and the element's position so keep-first rules are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.schemas import RAW_DDL


def _element_type(entity: str) -> str:
    return "STRUCT<" + ", ".join(
        f"{field.strip().split(' ', 1)[0]}: {field.strip().split(' ', 1)[1]}"
        for field in _split_top_level(RAW_DDL[entity])
    ) + ">"


def _split_top_level(ddl: str) -> list[str]:
    """Split a DDL column list on commas outside angle brackets."""
    parts, depth, current = [], 0, []
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(current))
            current = []
        else:
            current.append(ch)
    parts.append("".join(current))
    return [p for p in parts if p.strip()]


def scan_agent_pages(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """One row per element of ``serverResponseObject`` in the JSON pages at ``path``.

    ``entity`` names the element schema (a raw table name such as
    ``agent_endpoints`` or ``agent_events``). Adds ``_source_file`` and
    ``_position`` (0-based index within the page).
    """
    page_schema = (f"serverResponseCount BIGINT, "
                   f"serverResponseObject ARRAY<{_element_type(entity)}>")
    pages = (spark.read.schema(page_schema).json(path)
             .withColumn("_source_file", F.input_file_name()))
    return pages.select(
        "_source_file",
        F.posexplode("serverResponseObject").alias("_position", "_element"),
    ).select("_source_file", "_position", "_element.*")


def scan_page_texts(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """One row per landed page of the agent, readable or not: ``file_name``, the text as found
    (``page``), whether it is ``damaged``, and its ``rows`` (NULL if so). Pages are one line each."""
    schema = f"serverResponseObject ARRAY<{_element_type(entity)}>, _corrupt STRING"
    pages = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("page"),
        F.from_json("value", schema, {"columnNameOfCorruptRecord": "_corrupt"}).alias("_read"))
    damaged = F.col("_read._corrupt").isNotNull() | F.col("_read.serverResponseObject").isNull()
    return pages.select("file_name", "page", damaged.alias("damaged"),
                        F.when(~damaged, F.col("_read.serverResponseObject")).alias("rows"))


def announced_rows(spark: SparkSession, path: str) -> int | None:
    """The row count that the agent's pages at ``path`` state."""
    return spark.read.schema("serverResponseCount BIGINT").json(path).agg(F.max("serverResponseCount")).first()[0]


def scan_scanner_pages(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """One row per scanner asset (``entity='assets'``) or finding (``'vulnerabilities'``).

    A finding's ``asset_uuid`` comes from the request: either landed beside the answer
    as a field of that name, or the name of the page's ``asset_uuid=<id>/`` folder.
    """
    if entity == "assets":
        element = _element_type("scanner_assets")
    elif entity == "vulnerabilities":
        element = _element_type("scanner_findings").replace("asset_uuid: STRING, ", "")
    else:
        raise ValueError(f"unknown scanner entity: {entity}")
    schema = f"{entity} ARRAY<{element}>"
    if entity == "vulnerabilities":
        schema += ", asset_uuid STRING"
    pages = (spark.read.schema(schema).option("basePath", path).json(path)
             .withColumn("_source_file", F.input_file_name()))
    cols = ["_source_file", F.posexplode(entity).alias("_position", "_element")]
    if entity == "vulnerabilities":
        cols.insert(0, "asset_uuid")
    exploded = pages.select(*cols)
    keep = ["asset_uuid"] if entity == "vulnerabilities" else []
    return exploded.select(*keep, "_source_file", "_position", "_element.*")
