"""Readers and writers: JSON pages, CSV reports and the EPSS feed round-trip exactly."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from exposure.schemas import RAW_DDL
from exposure.session import work_dir
from exposure.sources import  scan_agent_pages, scan_scanner_pages


def test_agent_pages_unnest_to_the_raw_rows(spark, tiny):
    raw = spark.read.schema(RAW_DDL["agent_endpoints"]).parquet(f"{tiny}/agent_endpoints.parquet")
    path = work_dir(spark, "test-pages")
    pages = raw.withColumn("page", F.pmod(F.col("endpointId"), F.lit(4))).groupBy("page").agg(
        F.count(F.lit(1)).alias("serverResponseCount"),
        F.collect_list(F.struct(*raw.columns)).alias("serverResponseObject"))
    pages.drop("page").write.json(path)
    back = scan_agent_pages(spark, path, "agent_endpoints").drop("_source_file", "_position")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, raw.collect()))


def test_scanner_findings_take_the_asset_from_the_folder(spark):
    path = work_dir(spark, "test-scanner-pages")
    for asset in ("a1", "a2"):
        os.makedirs(f"{path}/asset_uuid={asset}", exist_ok=True)
        with open(f"{path}/asset_uuid={asset}/page.json", "w") as fh:
            fh.write('{"vulnerabilities": [{"plugin_id": 1, "cve": "CVE-1", "vulnerability_state": "OPEN"},'
                     '{"plugin_id": 2}]}\n')
    rows = scan_scanner_pages(spark, path, "vulnerabilities").collect()
    assert sorted((r.asset_uuid, r.plugin_id) for r in rows) == [("a1", 1), ("a1", 2), ("a2", 1), ("a2", 2)]


def test_scanner_asset_pages(spark):
    path = work_dir(spark, "test-asset-pages")
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/page-1.json", "w") as fh:
        fh.write('{"assets": [{"id": "a1", "hostname": ["h1"], "ipv4": ["10.0.0.1"], "last_seen": "2024-12-01T00:00:00.000Z"},'
                 '{"id": "a2", "fqdn": ["h2.corp.example"]}]}\n')
    rows = sorted(scan_scanner_pages(spark, path, "assets").collect(), key=lambda r: r.id)
    assert [(r.id, r.hostname, r.fqdn, r._position) for r in rows] == [("a1", ["h1"], None, 0),
                                                                       ("a2", None, ["h2.corp.example"], 1)]


def test_partitioned_jdbc_read_needs_bounds(spark):
    import pytest

    from exposure.sources import read_jdbc
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://unused", "t", partition_column="id")
