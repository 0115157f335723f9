"""Whole sync runs published at once, and endpoints retired from all stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure.sinks.warehouse import Warehouse

#: Creation time (epoch ms) of the tables that :func:`published_tables` describes.
CREATED = {"open_vulns": "createdAt", "agent_events": "analyticsEventCreatedAt", "task_events": "analyticsEventCreatedAt"}
#: Column that names the endpoint in each raw table of the inventory.
ENDPOINT_KEYS = {
    "agent_endpoints": "endpointId", "group_members": "endpointId", "software_versions": "endpoint.endpointId",
    "open_vulns": "endpoint.endpointId", "patch_buckets": "endpointHash",
}


def publish_run(wh: Warehouse, run: int, tables: dict[str, DataFrame]) -> None:
    """Replace the given tables, all in one step; if one can't be written, none changes."""
    with wh.release():
        for name, rows in tables.items():
            wh.overwrite(name, rows)
            wh.replace_partitions("published_runs", wh.spark.createDataFrame([(name, run)], "table_name string, run int"),
                                  ["table_name"])


def published_tables(wh: Warehouse) -> DataFrame:
    """The tables as readers see them now: the run they come from, rows and newest creation time.

    The result stays on this release when later runs publish theirs.
    """
    runs = wh.read("published_runs").select("table_name", F.col("run").alias("visible_run"))
    stats = [wh.read(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"), F.max(created).alias("newest"))
             for name, created in CREATED.items()]
    return reduce(DataFrame.unionByName, stats).join(runs, "table_name").select("table_name", "visible_run", "rows", "newest")


def removed_endpoints(events: DataFrame) -> DataFrame:
    """Ids of endpoints whose last inventory event is their removal."""
    last = (events.where(F.col("incidentEventType").isin("NewEndpoint", "EndpointRemoved"))
            .groupBy(F.col("endpoint.endpointId").alias("endpoint_id"))
            .agg(F.max_by("incidentEventType", "analyticsEventCreatedAtNano").alias("last")))
    return last.where("endpoint_id is not null and last = 'EndpointRemoved'").select("endpoint_id")


def retire_endpoints(wh: Warehouse, removed: DataFrame) -> DataFrame:
    """Move all rows of removed endpoints from the stored raw tables to ``<table>_archive``.

    Stored files without such a row stay as they are. All tables change together, so a report
    never sees an endpoint in only some of them. Patch answers name endpoints by hash, which the
    inventory, or its archive, gives. One row per table: rows moved and left, and endpoints moved.
    """
    with wh.release():
        inventory = [t.select("endpointId", "endpointHash") for t in (wh.read("agent_endpoints"), wh.read("agent_endpoints_archive"))
                     if t is not None]
        hashes = reduce(DataFrame.union, inventory).join(removed.toDF("endpointId"), "endpointId", "left_semi").select("endpointHash")
        marks = {name: wh.mark(f"{name}_archive") for name in ENDPOINT_KEYS}
        for name, key in ENDPOINT_KEYS.items():
            wh.move_rows(name, F.col(key), hashes if key == "endpointHash" else removed, f"{name}_archive")
    none = F.lit(0).cast("long")
    report = []
    for name, key in ENDPOINT_KEYS.items():
        table = F.lit(name).alias("table_name")
        report.append(wh.read(name).agg(table, none.alias("archived"), F.count("*").alias("kept"), none.alias("endpoints")))
        moved = wh.added_since(f"{name}_archive", marks[name])
        if moved is not None:
            report.append(moved.agg(table, F.count("*").alias("archived"), none.alias("kept"), F.count_distinct(key).alias("endpoints")))
    return reduce(DataFrame.unionByName, report).groupBy("table_name").agg(
        *[F.sum(c).alias(c) for c in ("archived", "kept", "endpoints")])
