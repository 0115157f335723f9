"""Reports over the scanner's assets and findings, and the unified inventory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.operators import normalize as nz
from exposure.operators import reports as rp
from exposure.operators.identity import resolve_identities
from exposure.operators.merge import upsert_scanner_assets
from exposure.plans.inputs import DEFAULT_AS_OF, Inputs


def stored_assets(inputs: Inputs, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Scanner assets as one load of every row stores them."""
    return upsert_scanner_assets(None, nz.normalize_scanner_assets(inputs.scanner_assets), as_of)


def current_findings(inputs: Inputs) -> DataFrame:
    """One finding per (asset, plugin, CVE text), the latest winning, for listed assets."""
    ids = inputs.scanner_assets.select(F.col("id").alias("asset_uuid"))
    return rp.current_findings(nz.normalize_scanner_findings(inputs.scanner_findings), ids)


def severity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean CVSS of current findings per severity, in severity order."""
    return rp.severity_summary(current_findings(Inputs(spark, tables_dir)))


def critical_open_cves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical open CVEs with affected asset counts per CVE, plugin, score and host."""
    i = Inputs(spark, tables_dir)
    return rp.critical_open_cves(current_findings(i), stored_assets(i))


def top_vulnerable_assets(spark: SparkSession, tables_dir: str, *, k: int = 10) -> DataFrame:
    """The ``k`` assets with the most current findings."""
    i = Inputs(spark, tables_dir)
    return rp.top_vulnerable_assets(stored_assets(i), current_findings(i), k)


def unified(inputs: Inputs, as_of: dt.datetime = DEFAULT_AS_OF,
            scanner_assets: DataFrame | None = None) -> DataFrame:
    assets = stored_assets(inputs, as_of) if scanner_assets is None else scanner_assets
    return rp.unified_assets(inputs.agent_endpoints, assets, as_of)


def assets_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory assets per source."""
    return rp.assets_per_source(unified(Inputs(spark, tables_dir)))


def assets_in_both_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified asset ids reported by more than one source."""
    return rp.assets_in_both_sources(unified(Inputs(spark, tables_dir)))


def asset_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group agent endpoints and scanner assets that are the same machine."""
    i = Inputs(spark, tables_dir)
    return resolve_identities(i.agent_endpoints, i.scanner_assets)


def scanner_coverage_by_subnet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanner assets per /24 network and how many no agent endpoint covers."""
    i = Inputs(spark, tables_dir)
    return rp.scanner_coverage_by_subnet(stored_assets(i), i.agent_endpoints)
