"""Reports on exposure over time and on remediation that did not hold."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.operators import remediation as rm
from exposure.operators import software as sw
from exposure.plans.inputs import DEFAULT_AS_OF, Inputs
from exposure.session import materialize
from exposure.sinks.warehouse import Warehouse

#: Days covered by the backlog trend.
TREND_DAYS = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def exposure_periods(spark: SparkSession, tables_dir: str, *, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """When each endpoint was exposed to each CVE, recurrences included."""
    return rm.exposure_periods(rm.exposure_history(Inputs(spark, tables_dir).agent_events), as_of).select(
        "endpoint_id", "cve", "period", "opened_at", "closed_at", "detections", "hours_open")


def open_exposure_trend(spark: SparkSession, tables_dir: str, *, first: dt.date = TREND_DAYS[0],
                        last: dt.date = TREND_DAYS[1]) -> DataFrame:
    """Daily backlog of open exposures, with those opened, reopened and closed."""
    return rm.open_exposure_trend(exposure_periods(spark, tables_dir), first, last)


def restate_exposure_trend(wh: Warehouse, events: DataFrame, *, as_of: dt.datetime = DEFAULT_AS_OF,
                           first: dt.date = TREND_DAYS[0], last: dt.date = TREND_DAYS[1]) -> DataFrame:
    """Store a batch of events and correct the published backlog trend by it.

    Events stored before add nothing, and new ones go to files of their own. Only endpoints
    and CVEs with a new event are worked out again, as they were before and as they are now;
    the difference is added to the stored ``exposure_trend``. Returns the days whose figures
    changed, as published before and as restated.
    """
    figures = ("opened", "reopened", "closed", "open_at_end")
    with wh.release():
        mark, old = wh.mark("exposure_events"), wh.read("exposure_events")
        wh.insert_new_events("exposure_events", rm.exposure_history(events), "nano")
        new = wh.read("exposure_events")
        published = wh.read("exposure_trend")
        if new is None:
            new = rm.exposure_history(events)
            touched = new.select("endpoint_id", "cve")
        else:
            touched = wh.added_since("exposure_events", mark).select("endpoint_id", "cve").distinct()
        touched = materialize(touched, "restated-exposures")

        def trend(history: DataFrame, sign: int) -> DataFrame:
            periods = rm.exposure_periods(history.join(touched, ["endpoint_id", "cve"], "left_semi"), as_of)
            days = rm.open_exposure_trend(periods, first, last)
            return days.select("day", *[(F.col(c) * sign).alias(c) for c in figures])

        parts = [trend(new, 1)]
        if old is not None:
            parts.append(trend(old, -1))
        if published is not None:
            parts.append(published)
        total = reduce(DataFrame.unionByName, parts).groupBy("day").agg(*[F.sum(c).alias(c) for c in figures])
        wh.overwrite("exposure_trend", total)
        restated = wh.read("exposure_trend")
    before = restated.select("day", *[F.lit(0).cast("long").alias(c) for c in figures]) if published is None else published
    shown = [c for c in figures if c != "reopened"]
    pairs = before.alias("b").join(restated.alias("a"), "day")
    changed = reduce(lambda x, y: x | y, [F.col(f"b.{c}") != F.col(f"a.{c}") for c in shown])
    return pairs.where(changed).select("day", *[F.col(f"{side}.{c}").alias(f"{c}_{name}") for c in shown
                                                for side, name in (("b", "before"), ("a", "after"))])


def patch_rollout_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long patches take from their release to their installation on endpoints."""
    i = Inputs(spark, tables_dir)
    return rm.patch_rollout_lag(i.patch_buckets, i.task_events)


def outdated_software(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installed products older than the newest version of the product anywhere in the fleet."""
    return sw.outdated_software(Inputs(spark, tables_dir).software_versions)


def patch_impact_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every available patch by the open exposures that it would close."""
    i = Inputs(spark, tables_dir)
    return rm.patch_impact_ranking(i.open_vulns, i.epss_scores)


def remediation_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vulnerabilities fixed for one tool and still open for the other on the same host."""
    i = Inputs(spark, tables_dir)
    return rm.remediation_conflicts(i.scanner_assets, i.scanner_findings, i.agent_endpoints, i.agent_events)


def unverified_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patches reported as installed that the endpoint still lists as pending."""
    i = Inputs(spark, tables_dir)
    return rm.unverified_patches(i.task_events, i.patch_buckets)
