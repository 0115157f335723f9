"""Reports over the agent's tables: inventory, groups, software, vulnerabilities,
patches, apps, tasks and the event feed.

Each function takes ``(spark, tables_dir)`` and keyword parameters and returns
a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.functions.time import to_nanos
from exposure.operators import normalize as nz
from exposure.operators import reports as rp
from exposure.operators.incremental import DEFAULT_CURSOR_NANO, cursor_rows
from exposure.operators.merge import tag_rejects
from exposure.plans.inputs import DEFAULT_AS_OF, UTC, Inputs
from exposure.sources.files import read_epss_feed

# ----------------------------------------------------------------------------- inventory


def endpoints_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The endpoints snapshot table."""
    return nz.normalize_endpoints(Inputs(spark, tables_dir).agent_endpoints)


def endpoint_status_history(spark: SparkSession, tables_dir: str, *,
                            runtime: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The status rows one run appends to the liveness history."""
    return nz.endpoint_status(Inputs(spark, tables_dir).agent_endpoints, runtime)


def endpoint_attributes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each endpoint's external attributes, once per (endpoint, source name, external id)."""
    return nz.normalize_attributes(Inputs(spark, tables_dir).agent_endpoints)


def endpoint_exploitability_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per endpoint and exploitability factor term."""
    return nz.exploitability_factors(Inputs(spark, tables_dir).agent_endpoints)


def endpoint_impact_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per endpoint and impact factor term, score as text."""
    return nz.impact_factors(Inputs(spark, tables_dir).agent_endpoints)


def stale_endpoints(spark: SparkSession, tables_dir: str, *,
                    as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Endpoints not alive or silent for more than ``days`` days."""
    return rp.stale_endpoints(Inputs(spark, tables_dir).agent_endpoints, as_of, days)


# ----------------------------------------------------------------------------- groups


def groups_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups with team and member count."""
    i = Inputs(spark, tables_dir)
    return nz.normalize_groups(i.agent_groups, i.group_members)


def group_membership_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoints of each group, labelled with the group's id and name."""
    i = Inputs(spark, tables_dir)
    return nz.group_memberships(i.agent_groups, i.group_members, i.agent_endpoints)


def group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory endpoints per group, empty groups included."""
    i = Inputs(spark, tables_dir)
    return rp.group_sizes(i.agent_groups, i.group_members, i.agent_endpoints)


def endpoint_group_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint, 'AllAssets|' and its sorted group names."""
    i = Inputs(spark, tables_dir)
    members = nz.group_memberships(i.agent_groups, i.group_members, i.agent_endpoints)
    return rp.endpoint_group_labels(i.agent_endpoints, members)


def endpoint_groups_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group memberships plus an 'All Assets' membership for every endpoint."""
    i = Inputs(spark, tables_dir)
    members = nz.group_memberships(i.agent_groups, i.group_members, i.agent_endpoints)
    return rp.endpoint_groups_view(members, i.agent_endpoints)


# ----------------------------------------------------------------------------- software and apps


def software_inventory_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installed products per endpoint with cleaned names."""
    return nz.software_inventory(Inputs(spark, tables_dir).software_versions)


def apps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application risk records with level, score and factor flags."""
    return nz.normalize_apps(Inputs(spark, tables_dir).app_scores)


def apps_per_risk_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App counts per risk level, for all apps and for patchable apps only."""
    i = Inputs(spark, tables_dir)
    return rp.apps_per_risk_level(nz.normalize_apps(i.app_scores), i.software_versions)


def apps_by_risk_page(spark: SparkSession, tables_dir: str, *, level: str = "High",
                      offset: int = 20, size: int = 50) -> DataFrame:
    """One page of apps at a risk level, by descending score."""
    return rp.apps_by_risk_page(nz.normalize_apps(Inputs(spark, tables_dir).app_scores),
                                level, offset, size)


def patchable_apps(spark: SparkSession, tables_dir: str, *,
                   levels: Sequence[str] = ("High", "Medium")) -> DataFrame:
    """Apps at the given levels with a patch available on some endpoint."""
    i = Inputs(spark, tables_dir)
    return rp.patchable_apps(nz.normalize_apps(i.app_scores), i.software_versions, levels)


# ----------------------------------------------------------------------------- vulnerabilities

ACTIVE_COLUMNS = ["endpoint_id", "asset", "endpoint_hash", "product_name", "product_raw_entry_name",
                  "sensitivity_level_name", "cve", "vulid", "patchid", "patch_name",
                  "patch_release_timestamp", "created_at", "updated_at", "vulnerability_summary",
                  "vulnerability_v3_base_score", "vulnerability_v3_exploitability_level", "typecve"]

def active_reject_rules():
    """Rows the active-vulnerability table cannot take, with the reason recorded."""
    return (
        ("missing endpoint id", F.col("endpoint_id").isNull()),
        ("missing cve", F.col("cve").isNull()),
    )


def active_vulnerabilities(inputs: Inputs) -> DataFrame:
    return nz.normalize_active_vulns(inputs.open_vulns)


def active_vulnerabilities_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open vulnerabilities flattened to the active vulnerabilities table.

    Rows without an endpoint id or CVE are set aside by the load job
    (``exposure.plans.sync``); they carry no key, so the table never holds them.
    """
    tagged = tag_rejects(active_vulnerabilities(Inputs(spark, tables_dir)), active_reject_rules())
    return tagged.where(~F.col("rejected")).select(*ACTIVE_COLUMNS)


def os_exposure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open OS vulnerabilities per OS."""
    return rp.os_exposure_summary(active_vulnerabilities(Inputs(spark, tables_dir)))


def vulnerability_age_buckets(spark: SparkSession, tables_dir: str, *,
                              as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open endpoint-CVE exposures by age since first seen."""
    return rp.vulnerability_age_buckets(Inputs(spark, tables_dir).open_vulns, as_of)


def epss_prioritized_vulnerabilities(spark: SparkSession, tables_dir: str, *,
                                     top: int = 100) -> DataFrame:
    """Open CVEs ranked by latest exploit probability."""
    i = Inputs(spark, tables_dir)
    return rp.epss_prioritized(i.open_vulns, i.epss_scores, top)


def endpoint_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint exposure, critical exposure, EPSS, pending patches and groups."""
    i = Inputs(spark, tables_dir)
    return rp.endpoint_risk_profile(i.agent_endpoints, i.open_vulns, i.epss_scores,
                                    i.patch_buckets, i.group_members)


def vulns_per_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open-vulnerability rows and pending-patch rows per inventory endpoint."""
    i = Inputs(spark, tables_dir)
    return rp.vulns_per_endpoint(i.agent_endpoints, i.open_vulns, i.patch_buckets)


# ----------------------------------------------------------------------------- patches


def patches_report(spark: SparkSession, tables_dir: str, *,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per endpoint and pending patch."""
    return nz.flatten_patch_buckets(Inputs(spark, tables_dir).patch_buckets, as_of) \
        .select(*nz.PATCH_COLUMNS)


def pending_patch_summary(spark: SparkSession, tables_dir: str, *,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fleet-wide pending patches, most severe first."""
    return rp.pending_patch_summary(
        nz.flatten_patch_buckets(Inputs(spark, tables_dir).patch_buckets, as_of))


def patch_backlog_by_severity(spark: SparkSession, tables_dir: str, *,
                              as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pending patch backlog per severity."""
    return rp.patch_backlog_by_severity(
        nz.flatten_patch_buckets(Inputs(spark, tables_dir).patch_buckets, as_of))


# ----------------------------------------------------------------------------- tasks


def tasks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task versions flattened to the tasks table."""
    return nz.normalize_tasks(Inputs(spark, tables_dir).task_events).select(*nz.TASK_COLUMNS)


def automation_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per automation, how its runs ended and the success rate."""
    return rp.automation_outcomes(rp.run_states(Inputs(spark, tables_dir).task_events))


def waiting_automations(spark: SparkSession, tables_dir: str, *,
                        as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Automations with a recently created run still waiting."""
    return rp.waiting_automations(rp.run_states(Inputs(spark, tables_dir).task_events), as_of, days)


def pending_reboots(spark: SparkSession, tables_dir: str, *,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Hosts with a pending reboot, since when and for how many days."""
    i = Inputs(spark, tables_dir)
    return rp.pending_reboots(i.task_events, i.agent_endpoints, as_of)


# ----------------------------------------------------------------------------- event feed


def incidents(inputs: Inputs, columns: Sequence[str] | None = None) -> DataFrame:
    """The incident table, or only some of its columns (one row per key either way)."""
    rows = nz.incident_rows(inputs.agent_events)
    if columns is not None:
        rows = rows.select("create_at_nano", *[c for c in columns if c != "create_at_nano"])
    return nz.distinct_events(rows, "create_at_nano")


_VIEW_COLUMNS = ["endpoint_id", "asset", "cve", "event_type", "vulnerability_v3_base_score",
                 "created_at_milli", "updated_at_milli"]
_MITIGATION_COLUMNS = ["endpoint_id", "endpoint_hash", "asset", "cve", "cvss", "event_type",
                       "threat_level_id", "vulnerability_v3_exploitability_level",
                       "vulnerability_v3_base_score", "patch_id", "created_at_milli",
                       "mitigated_event_detected_at"]
_STACK_COLUMNS = ["endpoint_id", "endpoint_hash", "asset", "cve", "cvss", "product", "event_type",
                  "patch_id", "created_at_milli", "updated_at_milli"]


def incidents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections and mitigations, one row per nanosecond key."""
    return incidents(Inputs(spark, tables_dir))


def asset_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-product, new-OS, new-endpoint and removed-endpoint events."""
    return nz.normalize_asset_events(Inputs(spark, tables_dir).agent_events)


def impersonations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impersonation attempts."""
    return nz.normalize_impersonations(Inputs(spark, tables_dir).agent_events)


def incident_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents with readable times and a CVSS band."""
    return rp.incident_view(incidents(Inputs(spark, tables_dir), _VIEW_COLUMNS))


def mitigation_time_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mitigations with a known detection time and the hours between."""
    return rp.mitigation_time_view(incidents(Inputs(spark, tables_dir), _MITIGATION_COLUMNS)) \
        .drop("_mitigation_ms", "asset")


def mean_time_to_remediate_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and exact median hours from detection to mitigation per business group."""
    m = rp.with_group(rp.mitigation_time_view(incidents(Inputs(spark, tables_dir), _MITIGATION_COLUMNS)),
                      "asset")
    return rp.mean_time_to_remediate(m)


def approx_mitigation_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate mitigation-time percentiles per severity."""
    return rp.approx_mitigation_quantiles(
        rp.mitigation_time_view(incidents(Inputs(spark, tables_dir), _MITIGATION_COLUMNS)))


def daily_detection_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily detections and mitigations per business group."""
    return rp.daily_detection_trend(
        incidents(Inputs(spark, tables_dir), ["asset", "event_type", "created_at_milli"]))


def approx_hosts_per_cve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct endpoints per detected CVE."""
    return rp.approx_hosts_per_cve(Inputs(spark, tables_dir).agent_events)


def mitigation_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mitigations stacked with still-open vulnerabilities."""
    i = Inputs(spark, tables_dir)
    return rp.remediation_stack(incidents(i, _STACK_COLUMNS), active_vulnerabilities(i))


def mitigation_detection_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections and mitigations stacked with still-open vulnerabilities."""
    i = Inputs(spark, tables_dir)
    return rp.remediation_stack(incidents(i, _STACK_COLUMNS), active_vulnerabilities(i),
                                ("MitigatedVulnerability", "DetectedVulnerability"))


def incidents_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents labelled with each group of their endpoint."""
    i = Inputs(spark, tables_dir)
    members = nz.group_memberships(i.agent_groups, i.group_members, i.agent_endpoints)
    return rp.incidents_by_group(
        incidents(i, ["endpoint_id", "endpoint_hash", "asset", "cve", "cvss", "event_type",
                      "created_at_milli"]), members)


def new_software_by_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly newly seen products per publisher."""
    return rp.new_software_by_publisher(nz.normalize_asset_events(Inputs(spark, tables_dir).agent_events))


# Window of the event-count report: June 2024, both bounds exclusive.
COUNT_WINDOW = (dt.datetime(2024, 6, 1, tzinfo=UTC), dt.datetime(2024, 7, 1, tzinfo=UTC))


def event_counts_by_type(spark: SparkSession, tables_dir: str, *,
                         lo: dt.datetime = COUNT_WINDOW[0],
                         hi: dt.datetime = COUNT_WINDOW[1]) -> DataFrame:
    """Distinct agent events per type strictly inside a time window."""
    return rp.event_counts_by_type(Inputs(spark, tables_dir).agent_events, to_nanos(lo), to_nanos(hi))


# Event types routed to each event table.
EVENT_TABLES: dict[str, tuple[str, ...]] = {
    "incident": nz.VULNERABILITY_TYPES,
    "asset_events": nz.ASSET_EVENT_TYPES,
    "impersonations": nz.IMPERSONATION_TYPES,
}


def incident_high_water_mark(spark: SparkSession, tables_dir: str, *,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each event table's load cursor: latest nanosecond key not after ``as_of``, else 2022-01-01."""
    return cursor_rows(Inputs(spark, tables_dir).agent_events, EVENT_TABLES, as_of,
                       DEFAULT_CURSOR_NANO)


# Keyset page parameters: incidents after 2024-06-30 00:00 UTC, 500 per page.
PAGE_AFTER = 1_719_705_600_000_000_000
PAGE_SIZE = 500


def keyset_page(spark: SparkSession, tables_dir: str, *, after: int = PAGE_AFTER,
                size: int = PAGE_SIZE) -> DataFrame:
    """The next page of incidents after a nanosecond key, ascending."""
    ev = nz.events_between(Inputs(spark, tables_dir).agent_events, after, None, nz.VULNERABILITY_TYPES)
    rows = nz.distinct_events(ev.select("analyticsEventCreatedAtNano", "incidentEventType",
                                        F.col("endpoint.endpointId").alias("endpoint_id")))
    return (rows.orderBy("analyticsEventCreatedAtNano").limit(size)
            .select(F.col("analyticsEventCreatedAtNano").alias("create_at_nano"),
                    F.col("incidentEventType").alias("event_type"), "endpoint_id"))


def quarantine_invalid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with whether it is rejected and why."""
    tagged = tag_rejects(Inputs(spark, tables_dir).agent_events, nz.event_reject_rules())
    return tagged.select(F.col("analyticsEventCreatedAtNano").alias("create_at_nano"),
                         F.col("incidentEventType").alias("event_type"), "rejected", "reason")


# Score dates loaded by the daily feed job, in order; the last repeats a date.
EPSS_LOAD_DAYS: tuple[dt.date, ...] = (
    dt.date(2024, 12, 29), dt.date(2024, 12, 30), dt.date(2024, 12, 31), dt.date(2024, 12, 30))


def load_epss_day(wh, feed: DataFrame, day: dt.date) -> None:
    """Replace the stored scores of one date with that date's feed rows; other dates stay."""
    rows = (feed.where(F.to_date("score_date") == F.lit(day))
            .select("cve", "epss", "percentile", F.to_date("score_date").alias("score_date"))
            .dropDuplicates(["score_date", "cve"]))
    wh.replace_partitions("epss", rows, ["score_date"])


def load_epss_feed(wh, path: str) -> None:
    """Load the feed files below ``path`` into the score table, replacing the dates they cover."""
    rows = read_epss_feed(wh.spark, path).dropDuplicates(["score_date", "cve"])
    wh.replace_partitions("epss", rows, ["score_date"])


def epss_daily_load(spark: SparkSession, tables_dir: str, *,
                    days: Sequence[dt.date] = EPSS_LOAD_DAYS) -> DataFrame:
    """Load the exploit-probability feed day by day, idempotently, and return the stored table."""
    from exposure.session import work_dir
    from exposure.sinks.warehouse import Warehouse

    wh = Warehouse(spark, work_dir(spark, "epss"))
    feed = Inputs(spark, tables_dir).epss_scores
    for day in days:
        load_epss_day(wh, feed, day)
    return wh.read("epss").select("score_date", "cve", "epss", "percentile")
