"""Load landed API responses into raw tables.

``pages_dir`` holds one folder of JSON pages per raw table, as both products answered
them. Each becomes the raw table of the same name, row for row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.schemas import raw_schema
from exposure.session import prepare
from exposure.sinks.warehouse import Warehouse
from exposure.sources.pages import announced_rows, scan_agent_pages, scan_page_texts, scan_scanner_pages

#: Tables whose pages each hold all rows of one group, endpoint or product.
INVENTORY_ENTITIES = ("agent_groups", "software_versions", "patch_buckets", "app_scores")
AGENT_ENTITIES = ("agent_endpoints", "open_vulns", "agent_events", "task_events")
#: Scanner tables and the field that holds their rows in an answer.
SCANNER_ENTITIES = {"scanner_assets": "assets", "scanner_findings": "vulnerabilities"}


def load_damaged_pages(spark: SparkSession, pages_dir: str, warehouse: str,
                       entities: Sequence[str] = INVENTORY_ENTITIES) -> DataFrame:
    """Write one raw table per entity from its readable pages, and keep the others.

    Pages that are not whole JSON go to the table ``page_rejects`` (entity, file name and
    text as found), and nothing is loaded from them. All tables become current together.
    One row per entity: its pages, the damaged ones and the rows stored.
    """
    wh = Warehouse(prepare(spark), warehouse)
    pages = {entity: scan_page_texts(spark, f"{pages_dir}/{entity}", entity) for entity in entities}
    with wh.release():
        for entity, found in pages.items():
            wh.overwrite(entity, found.where("not damaged").select(F.explode("rows").alias("row")).select("row.*"))
        wh.overwrite("page_rejects", reduce(DataFrame.unionByName, [
            found.where("damaged").select(F.lit(entity).alias("entity"), "file_name", "page") for entity, found in pages.items()]))
    none = F.lit(0).cast("long")
    counts = [wh.read("page_rejects").groupBy("entity").agg(none.alias("pages"), F.count("*").alias("damaged"), none.alias("loaded"))]
    for entity, found in pages.items():
        name = F.lit(entity).alias("entity")
        counts.append(found.agg(name, F.count("*").alias("pages"), none.alias("damaged"), none.alias("loaded")))
        counts.append(wh.read(entity).agg(name, none.alias("pages"), none.alias("damaged"), F.count("*").alias("loaded")))
    return reduce(DataFrame.unionByName, counts).groupBy("entity").agg(
        *[F.sum(c).alias(c) for c in ("pages", "damaged", "loaded")])


def load_landed_pages(spark: SparkSession, pages_dir: str, warehouse: str) -> DataFrame:
    """Write one raw table per entity from its landed pages and compare the row counts.

    One row per entity: the rows its source announced (NULL where it announces none),
    the rows stored, the distinct values of the table's first column, and whether
    announced and stored rows agree.
    """
    wh = Warehouse(prepare(spark), warehouse)
    reports = []
    for entity in (*AGENT_ENTITIES, *SCANNER_ENTITIES):
        path = f"{pages_dir}/{entity}"
        columns = raw_schema(entity).names
        if entity in SCANNER_ENTITIES:
            rows = scan_scanner_pages(spark, path, SCANNER_ENTITIES[entity])
            announced = None
        else:
            rows = scan_agent_pages(spark, path, entity)
            announced = announced_rows(spark, path)
        wh.overwrite(entity, rows.select(*columns))
        reports.append(wh.read(entity).agg(
            F.lit(entity).alias("entity"), F.lit(announced).cast("long").alias("announced"),
            F.count("*").alias("loaded"), F.count_distinct(columns[0]).alias("distinct_keys"),
        ).withColumn("complete", F.col("loaded") == F.col("announced")))
    result = reports[0]
    for report in reports[1:]:
        result = result.unionByName(report)
    return result
