"""Reports and dashboard views over the normalised tables.

All are DataFrame -> DataFrame functions built from joins, aggregations and
unions. Aggregations are partial (combined map-side) before their shuffle,
distinct counts go through Spark's two-level distinct aggregation, and
top-k reports sort only after the aggregation that bounds their input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure.functions import business_group, cvss_band, host_key, ms_to_ts
from exposure.functions.hosts import DEFAULT_GROUP, DEFAULT_GROUP_TOKENS
from exposure.functions.scores import scanner_severity_name
from exposure.functions.time import days_between, to_millis, ts_literal
from exposure.operators.joins import balanced_inner_join
from exposure.operators.merge import FINDING_KEY, FINDING_VALUES, first_per_key
from exposure.operators.stats import exact_median

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


# --------------------------------------------------------------------------- incident views

def incident_view(incidents: DataFrame) -> DataFrame:
    """Incidents with readable times and the CVSS band of their base score."""
    return incidents.select(
        "create_at_nano", "endpoint_id", "asset", "cve", "event_type",
        "vulnerability_v3_base_score",
        ms_to_ts(F.col("created_at_milli")).alias("created_at"),
        ms_to_ts(F.col("updated_at_milli")).alias("updated_at"),
        cvss_band(F.col("vulnerability_v3_base_score")).alias("cvss_band"),
    )


def mitigation_time_view(incidents: DataFrame) -> DataFrame:
    """Mitigations with a known detection time and the fractional hours between them."""
    m = incidents.where((F.col("event_type") == "MitigatedVulnerability")
                        & (F.col("mitigated_event_detected_at") > 0))
    return m.select(
        "create_at_nano", "endpoint_id", "endpoint_hash", "cve", "cvss",
        F.col("event_type").alias("detected_event_type"),
        F.col("event_type").alias("mitigated_event_type"),
        "threat_level_id", "vulnerability_v3_exploitability_level", "vulnerability_v3_base_score",
        "patch_id",
        F.col("created_at_milli").alias("mitigated_at_milli"),
        "mitigated_event_detected_at",
        ((F.col("created_at_milli") - F.col("mitigated_event_detected_at"))
         / F.lit(float(MS_PER_HOUR))).alias("mitigation_time_hours"),
        (F.col("created_at_milli") - F.col("mitigated_event_detected_at")).alias("_mitigation_ms"),
        "asset",
    )


def with_group(df: DataFrame, host_col: str, tokens: Sequence[str] = DEFAULT_GROUP_TOKENS,
               default: str = DEFAULT_GROUP) -> DataFrame:
    """Adds ``group_name``: the business group of a host name's key."""
    return df.withColumn("group_name", business_group(host_key(F.col(host_col)), tokens, default))


def mean_time_to_remediate(mitigations: DataFrame) -> DataFrame:
    """Per group: mitigations, mean hours and exact median hours (negatives included)."""
    stats = mitigations.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("mitigations"),
        F.avg("mitigation_time_hours").alias("mean_hours"))
    medians = exact_median(mitigations.select("group_name", "_mitigation_ms"), ["group_name"],
                           "_mitigation_ms")
    return stats.join(medians, "group_name").select(
        "group_name", "mitigations", "mean_hours",
        (F.col("median") / F.lit(float(MS_PER_HOUR))).alias("median_hours"))


def approx_mitigation_quantiles(mitigations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of mitigation hours per severity name."""
    q = F.percentile_approx("mitigation_time_hours", [0.5, 0.9, 0.99], accuracy)
    return mitigations.groupBy(F.col("cvss").alias("severity")).agg(
        F.count(F.lit(1)).alias("mitigations"), q.alias("_q")).select(
        "severity", "mitigations",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def daily_detection_trend(incidents: DataFrame) -> DataFrame:
    """Daily detections and mitigations per business group."""
    g = with_group(incidents, "asset")
    return g.groupBy(F.to_date(ms_to_ts(F.col("created_at_milli"))).alias("day"), "group_name").agg(
        F.count_if(F.col("event_type") == "DetectedVulnerability").alias("detected"),
        F.count_if(F.col("event_type") == "MitigatedVulnerability").alias("mitigated"))


def remediation_stack(incidents: DataFrame, active: DataFrame,
                      event_types: Sequence[str] = ("MitigatedVulnerability",)) -> DataFrame:
    """Incidents of the given types stacked with open vulnerabilities labelled 'DetectedActive'.

    Incident severity 'Error' becomes NULL. No de-duplication across the parts.
    """
    a = incidents.where(F.col("event_type").isin(list(event_types))).select(
        "endpoint_id", "endpoint_hash", "asset", "cve",
        F.nullif(F.col("cvss"), F.lit("Error")).alias("severity"),
        F.col("product").alias("product_name"),
        "event_type", "patch_id",
        ms_to_ts(F.col("created_at_milli")).alias("created_at"),
        ms_to_ts(F.col("updated_at_milli")).alias("updated_at"))
    b = active.select(
        "endpoint_id", "endpoint_hash", "asset", "cve",
        F.col("sensitivity_level_name").alias("severity"),
        "product_name", F.lit("DetectedActive").alias("event_type"),
        F.col("patchid").alias("patch_id"), "created_at", "updated_at")
    return a.unionByName(b)


def incidents_by_group(incidents: DataFrame, memberships: DataFrame) -> DataFrame:
    """Incidents labelled with each group of their endpoint (inner join on the hash)."""
    m = memberships.select("endpoint_hash", "groupname", "groupid")
    return incidents.join(m, "endpoint_hash").select(
        "create_at_nano", "endpoint_id", "endpoint_hash", "asset", "groupname", "groupid",
        "cve", "cvss", "event_type", "created_at_milli")


def new_software_by_publisher(asset_events: DataFrame) -> DataFrame:
    """Monthly count of newly seen products per publisher."""
    e = asset_events.where(F.col("event_type") == "NewPublisherProduct")
    month = F.trunc(F.to_date(ms_to_ts(F.col("created_at_milli"))), "month")
    return e.groupBy(month.alias("month"), "publisher").agg(F.count(F.lit(1)).alias("events"))


def mitigation_pairs(incidents: DataFrame) -> DataFrame:
    """Every (mitigation, detection) pair of the same endpoint and CVE, with the days between.

    The difference is fractional and negative when the detection came later.
    A busy endpoint makes a few (endpoint, CVE) keys produce most pairs; the
    balanced join splits those keys over several tasks.
    """
    m = incidents.where(F.col("eventType") == "MitigatedVulnerability").select(
        F.col("assetid").alias("endpoint_id"), "cve", "asset", "severity",
        F.col("nano").alias("mitigation_nano"), F.col("eventcreatedat").alias("mitigation_date"))
    d = incidents.where(F.col("eventType") == "DetectedVulnerability").select(
        F.col("assetid").alias("endpoint_id"), "cve",
        F.col("nano").alias("detection_nano"), F.col("eventcreatedat").alias("detection_date"))
    pairs = balanced_inner_join(m, d, ["endpoint_id", "cve"])
    return pairs.select(
        "endpoint_id", "asset", "cve", "severity", "mitigation_nano", "detection_nano",
        "mitigation_date", "detection_date",
        ((F.col("mitigation_date") - F.col("detection_date")) / F.lit(float(MS_PER_DAY)))
        .alias("mitigation_time"))


# --------------------------------------------------------------------------- endpoints and groups

def endpoint_groups_view(memberships: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Group memberships plus an 'All Assets' membership for every endpoint."""
    m = memberships.select("groupname", "endpointname", "endpoint_id", "endpoint_hash")
    every = endpoints.select(F.lit("All Assets").alias("groupname"),
                             F.col("endpointName").alias("endpointname"),
                             F.col("endpointId").alias("endpoint_id"),
                             F.col("endpointHash").alias("endpoint_hash"))
    return m.unionByName(every)


def endpoint_group_labels(endpoints: DataFrame, memberships: DataFrame,
                          all_label: str = "AllAssets", sep: str = "|") -> DataFrame:
    """Per endpoint, 'AllAssets|' followed by its group names sorted and joined by '|'.

    Membership is by exact endpoint id; each group id contributes its name once.
    """
    names = (memberships.select("endpoint_id", "groupid", "groupname").distinct()
             .groupBy("endpoint_id").agg(F.array_sort(F.collect_list("groupname")).alias("_names")))
    e = endpoints.select(F.col("endpointId").alias("endpoint_id"),
                         F.col("endpointName").alias("endpoint_name"))
    return e.join(names, "endpoint_id", "left").select(
        "endpoint_id", "endpoint_name",
        F.concat(F.lit(all_label + sep),
                 F.coalesce(F.array_join("_names", sep), F.lit(""))).alias("labels"))


def group_sizes(groups: DataFrame, members: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Inventory endpoints per group, empty groups included, with the owning team."""
    known = (members.select("groupId", "endpointId").distinct()
             .join(endpoints.select("endpointId"), "endpointId", "left_semi")
             .groupBy("groupId").agg(F.count(F.lit(1)).alias("assets")))
    return groups.join(known, "groupId", "left").select(
        F.col("groupId").alias("groupid"), F.col("groupName").alias("groupname"),
        F.col("organizationTeam.organizationTeamName").alias("team"),
        F.coalesce("assets", F.lit(0)).cast("long").alias("assets"))


def stale_endpoints(endpoints: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Endpoints not alive, or silent for more than ``days`` days."""
    cutoff = to_millis(as_of) - days * MS_PER_DAY
    s = endpoints.where(~F.col("alive") | (F.col("updatedAt") < F.lit(cutoff)))
    return s.select(
        F.col("endpointId").alias("endpoint_id"), F.col("endpointName").alias("endpoint_name"),
        "alive", ms_to_ts(F.col("updatedAt")).alias("last_contact"),
        F.floor((F.lit(to_millis(as_of)) - F.col("updatedAt")) / F.lit(MS_PER_DAY))
        .cast("long").alias("days_since_contact"))


def rows_per_endpoint(df: DataFrame, key: str, name: str) -> DataFrame:
    """Row counts (not distinct values) per endpoint key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def vulns_per_endpoint(endpoints: DataFrame, open_vulns: DataFrame, buckets: DataFrame) -> DataFrame:
    """Open-vulnerability rows and pending-patch rows per inventory endpoint (0 when absent)."""
    v = rows_per_endpoint(open_vulns.select(F.col("endpoint.endpointId").alias("endpointId")),
                          "endpointId", "vuln_rows")
    p = buckets.select("endpointHash", F.size("serverResponseObject").alias("patch_rows"))
    return (endpoints.select("endpointId", "endpointHash")
            .join(v, "endpointId", "left").join(p, "endpointHash", "left")
            .select(F.col("endpointId").alias("endpoint_id"),
                    F.col("endpointHash").alias("endpoint_hash"),
                    F.coalesce("vuln_rows", F.lit(0)).cast("long").alias("vuln_rows"),
                    F.greatest(F.coalesce("patch_rows", F.lit(0)), F.lit(0)).cast("long")
                    .alias("patch_rows")))


def count_drift(endpoints: DataFrame, stored: DataFrame, remote: DataFrame,
                key: str = "endpoint_id", content: Sequence[str] = ()) -> DataFrame:
    """Inventory endpoints whose stored and remote row counts differ (0 when absent).

    ``stored`` and ``remote`` carry one row per vulnerability row with ``key``. With
    ``content`` columns an endpoint also counts as changed when its rows differ in them:
    the sum of the rows' hashes does not depend on their order.
    """
    digest = F.sum(F.xxhash64(*content).cast("decimal(38,0)")) if content else F.lit(0)
    s = stored.groupBy(key).agg(F.count(F.lit(1)).alias("stored_count"), digest.alias("_stored"))
    r = remote.groupBy(key).agg(F.count(F.lit(1)).alias("remote_count"), digest.alias("_remote"))
    e = endpoints.select(F.col("endpointId").alias(key), F.col("endpointHash").alias("endpoint_hash"))
    stored_rows, remote_rows = (F.coalesce(c, F.lit(0)).cast("long") for c in ("stored_count", "remote_count"))
    return (e.join(s, key, "left").join(r, key, "left")
            .where((stored_rows != remote_rows) | (F.col("_stored") != F.col("_remote")))
            .select(key, "endpoint_hash", stored_rows.alias("stored_count"), remote_rows.alias("remote_count")))


# --------------------------------------------------------------------------- vulnerabilities

def latest_epss(epss: DataFrame) -> DataFrame:
    """Each CVE's score at its latest score date (rows of one CVE and date are copies)."""
    return first_per_key(
        epss.select("cve", F.to_date("score_date").alias("score_date"), "epss", "percentile"),
        ["cve"], ["score_date"], last=True)


def exposures(open_vulns: DataFrame) -> DataFrame:
    """Distinct (endpoint id, CVE) pairs of the open vulnerabilities, with first seen time
    and whether any row of the pair is 'Critical'."""
    return open_vulns.groupBy(
        F.col("endpoint.endpointId").alias("endpoint_id"),
        F.col("vulnerability.vulnerabilityExternalReference.externalReferenceExternalId").alias("cve"),
    ).agg(F.min("createdAt").alias("first_seen"),
          F.max(F.coalesce(F.col("vulnerability.vulnerabilitySensitivityLevel.sensitivityLevelName")
                           == "Critical", F.lit(False))).alias("critical"))


def epss_prioritized(open_vulns: DataFrame, epss: DataFrame, top: int = 100) -> DataFrame:
    """Open CVEs ranked by latest exploit probability, with exposed endpoint counts."""
    per_cve = exposures(open_vulns).groupBy("cve").agg(F.count(F.lit(1)).alias("endpoints"))
    return (latest_epss(epss).join(per_cve, "cve")
            .select("cve", "epss", "percentile", "score_date", "endpoints")
            .orderBy(F.desc("epss"), F.desc("endpoints"), F.asc("cve")).limit(top))


def vulnerability_age_buckets(open_vulns: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open endpoint-CVE exposures by whole days since first seen."""
    age = F.floor((F.lit(to_millis(as_of)) - F.col("first_seen")) / F.lit(MS_PER_DAY))
    bucket = (F.when(age <= 30, "0-30").when(age <= 90, "31-90")
              .when(age <= 180, "91-180").otherwise("181+"))
    return exposures(open_vulns).groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("exposures"))


def os_exposure_summary(active: DataFrame) -> DataFrame:
    """Open operating-system vulnerabilities per OS."""
    return active.where(F.col("typecve") == "SO").groupBy(
        F.col("product_name").alias("operating_system")).agg(
        F.countDistinct("endpoint_id").alias("endpoints"),
        F.countDistinct("cve").alias("cves"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sensitivity_level_name") == "Critical").alias("critical_rows"))


def endpoint_risk_profile(endpoints: DataFrame, open_vulns: DataFrame, epss: DataFrame,
                          buckets: DataFrame, members: DataFrame) -> DataFrame:
    """One row per endpoint: CVEs, critical CVEs, highest latest EPSS, pending patches, groups."""
    scored = exposures(open_vulns).join(latest_epss(epss).select("cve", "epss"), "cve", "left")
    per_endpoint = scored.groupBy("endpoint_id").agg(
        F.count("cve").alias("cves"),
        F.count_if(F.col("critical") & F.col("cve").isNotNull()).alias("critical_cves"),
        F.max("epss").alias("max_epss"))
    patches = buckets.select(F.col("endpointHash"), F.size("serverResponseObject").alias("pending"))
    groups = (members.select("groupId", "endpointId").distinct()
              .groupBy(F.col("endpointId").alias("endpoint_id")).agg(F.count(F.lit(1)).alias("groups")))
    e = endpoints.select(F.col("endpointId").alias("endpoint_id"),
                         F.col("endpointName").alias("endpoint_name"), "endpointHash")
    return (e.join(per_endpoint, "endpoint_id", "left")
            .join(patches, "endpointHash", "left")
            .join(groups, "endpoint_id", "left")
            .select("endpoint_id", "endpoint_name",
                    F.coalesce("cves", F.lit(0)).cast("long").alias("cves"),
                    F.coalesce("critical_cves", F.lit(0)).cast("long").alias("critical_cves"),
                    "max_epss",
                    F.greatest(F.coalesce("pending", F.lit(0)), F.lit(0)).cast("long")
                    .alias("pending_patches"),
                    F.coalesce("groups", F.lit(0)).cast("long").alias("groups")))


def clean_report_data(open_vulns: DataFrame) -> DataFrame:
    """One row per (endpoint hash, CVE) of the open-vulnerability export.

    asset, product name and creation time all come from the same source row
    (the earliest creation time, ties broken by the other values); ``rows``
    counts the key's source rows.
    """
    rows = open_vulns.select(
        F.col("endpoint.endpointHash").alias("endpoint_hash"),
        F.col("vulnerability.vulnerabilityExternalReference.externalReferenceExternalId").alias("cve"),
        F.col("endpoint.endpointName").alias("asset"),
        F.when(F.col("operatingSystem").isNotNull(), F.col("operatingSystem.operatingSystemName"))
        .when(F.col("product").isNotNull(), F.translate(F.col("product.productName"), ",;", ""))
        .otherwise(F.lit("")).alias("product_name"),
        F.col("createdAt"))
    return rows.groupBy("endpoint_hash", "cve").agg(
        F.min(F.struct("createdAt", "asset", "product_name")).alias("_first"),
        F.count(F.lit(1)).alias("rows")).select(
        "endpoint_hash", "cve", F.col("_first.asset").alias("asset"),
        F.col("_first.product_name").alias("product_name"),
        ms_to_ts(F.col("_first.createdAt")).alias("created_at"), "rows")


# --------------------------------------------------------------------------- patches

def _release_from_data() -> F.Column:
    return F.when(F.col("release_from_data"), F.col("patch_release_date"))


def pending_patch_summary(patches: DataFrame) -> DataFrame:
    """Fleet-wide pending patches, most severe first."""
    return patches.groupBy("patch_name").agg(
        F.countDistinct("endpoint_hash").alias("endpoints"),
        F.max(F.expr("try_cast(severity_level AS INT)")).alias("severity_rank"),
        F.max(_release_from_data()).alias("latest_release"),
    ).orderBy(F.desc_nulls_last("severity_rank"), F.desc("endpoints"), F.asc_nulls_last("patch_name"))


def patch_backlog_by_severity(patches: DataFrame) -> DataFrame:
    """Pending patch backlog per severity name."""
    return patches.groupBy("severity_name").agg(
        F.countDistinct("endpoint_hash").alias("endpoints"),
        F.count(F.lit(1)).alias("patches"),
        F.countDistinct("patch_name").alias("distinct_patches"),
        F.min(_release_from_data()).alias("oldest_release"))


# --------------------------------------------------------------------------- tasks

def run_states(task_events: DataFrame) -> DataFrame:
    """Current state of every task run: the values of its newest version."""
    v = task_events.select(
        F.col("analyticsEventCreatedAtNano").alias("createatnano"),
        F.col("analyticsEventUpdatedAtNano").alias("updateatnano"),
        F.col("analyticsEventCreatedAt").alias("created_at"),
        F.col("analyticsEventUpdatedAt").alias("updated_at"),
        F.col("task.taskId").alias("task_id"),
        F.col("endpoint.endpointId").alias("endpoint_id"),
        F.col("task.automation.automationId").alias("automation_id"),
        F.col("task.taskStatus.taskStatusName").alias("task_status"),
        F.col("patchPackages.actionStatus.actionStatusName").alias("action_status"))
    return first_per_key(v, ["createatnano"], ["updateatnano"], last=True)


def automation_outcomes(runs: DataFrame) -> DataFrame:
    """Per automation: how its runs ended and the success rate."""
    st = F.col("task_status")
    g = runs.where(F.col("automation_id").isNotNull()).groupBy("automation_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(st == "Succeeded").alias("succeeded"),
        F.count_if(st == "Failed").alias("failed"),
        F.count_if(st == "Canceled").alias("canceled"))
    return g.select(
        "automation_id", "runs", "succeeded", "failed", "canceled",
        (F.col("runs") - F.col("succeeded") - F.col("failed") - F.col("canceled")).alias("open"),
        F.when(F.col("succeeded") + F.col("failed") > 0,
               F.col("succeeded") / (F.col("succeeded") + F.col("failed"))).alias("success_rate"))


def waiting_automations(runs: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Automations with a run still 'Waiting' that was created in the last ``days`` days."""
    lo = to_millis(as_of - dt.timedelta(days=days))
    w = runs.where((F.col("task_status") == "Waiting") & F.col("automation_id").isNotNull()
                   & (F.col("created_at") >= F.lit(lo)) & (F.col("created_at") <= F.lit(to_millis(as_of))))
    return w.groupBy("automation_id").agg(F.count(F.lit(1)).alias("waiting_runs"))


def pending_reboots(task_events: DataFrame, endpoints: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Hosts with a pending reboot request, since when, and for how many whole days."""
    req = task_events.where(F.col("patchPackages.actionStatus.actionStatusName") == "PendingReboot")
    first = req.groupBy(F.col("endpoint.endpointId").alias("endpoint_id")).agg(
        F.min("analyticsEventUpdatedAt").alias("_since"))
    names = endpoints.select(F.col("endpointId").alias("endpoint_id"),
                             F.col("endpointName").alias("hostname"))
    since = ms_to_ts(F.col("_since"))
    return first.join(names, "endpoint_id", "left").select(
        "endpoint_id", "hostname", since.alias("pending_reboot_since"),
        days_between(since, ts_literal(as_of)).alias("days_pending"))


# --------------------------------------------------------------------------- apps

def patchable_hashes(software: DataFrame, tag: str = "#has_patch") -> DataFrame:
    """Product hashes carrying ``tag`` on at least one endpoint."""
    return (software.where(F.array_contains("hashtags", tag))
            .select(F.col("publisherProductHash").alias("publisherhash")).distinct())


def apps_per_risk_level(apps: DataFrame, software: DataFrame) -> DataFrame:
    """Counts of Low, Medium and High apps, for all apps and for patchable apps only."""
    tagged = apps.join(patchable_hashes(software).withColumn("_p", F.lit(True)),
                       "publisherhash", "left")

    def counts(df: DataFrame, mode: bool) -> DataFrame:
        level = F.col("risklevel")
        return df.agg(F.count_if(level == "Low").alias("low"),
                      F.count_if(level == "Medium").alias("medium"),
                      F.count_if(level == "High").alias("high")).select(
            F.lit(mode).alias("patchable_only"), "low", "medium", "high")

    return counts(tagged, False).unionByName(counts(tagged.where(F.col("_p")), True))


def apps_by_risk_page(apps: DataFrame, level: str, offset: int, size: int) -> DataFrame:
    """One page of apps at a risk level by descending score (NULL last), then hash."""
    order = [F.desc_nulls_last("riskscore"), F.asc("publisherhash")]
    page = (apps.where(F.col("risklevel") == level).orderBy(*order)
            .offset(offset).limit(size))
    w = Window.orderBy(*order)
    return page.select("publisherhash", "appname", "riskscore",
                       (F.row_number().over(w) + F.lit(offset)).cast("int").alias("position"))


def patchable_apps(apps: DataFrame, software: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Apps at the given risk levels with a patch available on at least one endpoint."""
    return (apps.where(F.col("risklevel").isin(list(levels)))
            .join(patchable_hashes(software), "publisherhash", "left_semi")
            .select("publisherhash", "appname", "productid", "risklevel", "riskscore"))


# --------------------------------------------------------------------------- scanner

def current_findings(findings: DataFrame, asset_ids: DataFrame) -> DataFrame:
    """Normalised findings, one per (asset, plugin, CVE text) with the latest last_found,
    for assets still listed."""
    latest = first_per_key(findings.select(*FINDING_KEY, *FINDING_VALUES), FINDING_KEY,
                           ["last_found"], last=True)
    return latest.join(asset_ids.select("asset_uuid").distinct(), "asset_uuid", "left_semi")


_SEVERITY_ORDER = ["Critical", "High", "Medium", "Low"]


def severity_summary(current: DataFrame) -> DataFrame:
    """Count and mean CVSS of current findings per severity name, in severity order."""
    named = current.withColumn("severity", scanner_severity_name(F.col("severity").cast("int")))
    rank = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in _SEVERITY_ORDER]),
                                       F.col("severity")), F.lit(0))
    rank = F.when(rank == 0, F.lit(len(_SEVERITY_ORDER) + 1)).otherwise(rank)
    return (named.groupBy("severity").agg(
        F.count(F.lit(1)).alias("findings"),
        F.round(F.avg("cvss"), 2).alias("avg_cvss"))
        .orderBy(rank, F.asc_nulls_last("severity"))
        .select("severity", "findings", "avg_cvss"))


def critical_open_cves(current: DataFrame, assets: DataFrame) -> DataFrame:
    """Critical open CVEs with the number of affected assets, per CVE, plugin, score and host."""
    crit = current.where((F.col("severity") == "4") & (F.col("state") == "OPEN")
                         & (F.col("cve") != "N/A"))
    return (crit.join(assets.select("asset_uuid", "hostname"), "asset_uuid")
            .groupBy("cve", "vulnerability_name", "cvss", "hostname")
            .agg(F.countDistinct("asset_uuid").alias("affected_assets"))
            .orderBy(F.desc_nulls_first("cvss"), F.desc("affected_assets"), F.asc_nulls_last("cve"),
                     F.asc_nulls_last("vulnerability_name"), F.asc_nulls_last("hostname")))


def top_vulnerable_assets(assets: DataFrame, current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` assets with the most current findings (clean assets count 0)."""
    per_asset = current.groupBy("asset_uuid").agg(
        F.count(F.lit(1)).alias("findings"), F.avg("cvss").alias("_avg"))
    return (assets.select("asset_uuid", "hostname").join(per_asset, "asset_uuid", "left")
            .select("asset_uuid", "hostname",
                    F.coalesce("findings", F.lit(0)).cast("long").alias("findings"),
                    F.round("_avg", 2).alias("avg_cvss"))
            .orderBy(F.desc("findings"), F.asc("asset_uuid")).limit(k))


def unified_assets(endpoints: DataFrame, scanner_assets: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Agent endpoints and stored scanner assets stacked into one inventory.

    The comparable id is the lower-cased, space-trimmed host name ('' stays
    ''), else the endpoint hash or IP address, else 'unknown'. Domains are
    not stripped.
    """
    now = ts_literal(as_of)
    agent = endpoints.select(
        F.lit("agent").alias("source"),
        F.col("endpointId").cast("string").alias("source_id"),
        F.col("endpointName").alias("hostname"),
        F.lit(None).cast("string").alias("ip_address"),
        F.col("operatingSystem.operatingSystemName").alias("operating_system"),
        F.lit(None).cast("string").alias("last_seen"),
        now.alias("created_at"), now.alias("updated_at"),
        F.col("endpointHash").alias("_fallback"))
    scanner = scanner_assets.select(
        F.lit("scanner").alias("source"),
        F.col("asset_uuid").alias("source_id"),
        "hostname", "ip_address", "operating_system", "last_seen", "created_at", "updated_at",
        F.col("ip_address").alias("_fallback"))
    both = agent.unionByName(scanner)
    uid = F.coalesce(F.lower(F.trim(F.col("hostname"))), F.col("_fallback"), F.lit("unknown"))
    return both.select(uid.alias("unified_asset_id"), "source", "source_id", "hostname",
                       "ip_address", "operating_system", "last_seen", "created_at", "updated_at")


def assets_per_source(unified: DataFrame) -> DataFrame:
    """Inventory rows per source, ordered by source."""
    return unified.groupBy("source").agg(F.count(F.lit(1)).alias("assets")).orderBy("source")


def assets_in_both_sources(unified: DataFrame) -> DataFrame:
    """Unified ids reported by more than one source, with the sources and row count."""
    return (unified.groupBy("unified_asset_id").agg(
        F.array_join(F.array_sort(F.collect_set("source")), ", ").alias("sources"),
        F.countDistinct("source").alias("_n"),
        F.count(F.lit(1)).alias("rows"))
        .where(F.col("_n") > 1).select("unified_asset_id", "sources", "rows")
        .orderBy("unified_asset_id"))


# --------------------------------------------------------------------------- event feed

def event_counts_by_type(events: DataFrame, lo_ns: int, hi_ns: int) -> DataFrame:
    """Distinct events per type with ``lo < key < hi``."""
    key = F.col("analyticsEventCreatedAtNano")
    w = events.where((key > F.lit(lo_ns)) & (key < F.lit(hi_ns))).select(
        "analyticsEventCreatedAtNano", "incidentEventType").dropDuplicates(["analyticsEventCreatedAtNano"])
    return w.groupBy(F.col("incidentEventType").alias("event_type")).agg(
        F.count(F.lit(1)).alias("events"))


def approx_hosts_per_cve(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per detected CVE: approximate distinct endpoints and exact distinct detections."""
    d = events.where((F.col("incidentEventType") == "DetectedVulnerability")).select(
        F.col("vulnerability.vulnerabilityExternalReference.externalReferenceExternalId").alias("cve"),
        F.col("endpoint.endpointId").alias("endpoint_id"),
        "analyticsEventCreatedAtNano").where(F.col("cve").isNotNull())
    # Rows sharing an event key are copies: after de-duplication each event is one row,
    # so detections is a plain count and no distinct-aggregate expansion is needed.
    events = d.distinct()
    return events.groupBy("cve").agg(
        F.approx_count_distinct("endpoint_id", rsd).alias("hosts"),
        F.count(F.lit(1)).alias("detections"))


# --------------------------------------------------------------------------- generic

def record_counts(df: DataFrame, where: F.Column | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Row count of a table, optionally filtered and grouped (one row per group)."""
    rows = df if where is None else df.where(where)
    if by:
        return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))
    return rows.agg(F.count(F.lit(1)).alias("rows"))


def keyset_slice(df: DataFrame, key: str, after, size: int, descending: bool = False) -> DataFrame:
    """The next ``size`` rows beyond ``after`` in key order (ascending, or descending).

    A top-k per partition and one merge: no global sort of the table.
    """
    if descending:
        rows = df if after is None else df.where(F.col(key) < F.lit(after))
        return rows.orderBy(F.desc(key)).limit(size)
    rows = df if after is None else df.where(F.col(key) > F.lit(after))
    return rows.orderBy(F.asc(key)).limit(size)


# The key of one incident in the incident export.
INCIDENT_EXPORT_KEY = ["assetid", "asset", "cve", "eventType", "publisher", "apporso", "eventcreatedat",
                       "eventupdatedat"]


def dedupe_incidents(export: DataFrame) -> DataFrame:
    """One row of each incident of the incident export (its eight-column key): the one whose
    other columns, from left to right, are smallest."""
    return first_per_key(export, INCIDENT_EXPORT_KEY, [c for c in export.columns if c not in INCIDENT_EXPORT_KEY])


def scanner_coverage_by_subnet(assets: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Stored scanner assets per /24 network of their address, and how many of them no
    agent endpoint covers (no endpoint shares the asset's host key).

    Assets without an IPv4 address form the NULL subnet. The agent side is
    reduced to its distinct host keys before the join.
    """
    from exposure.functions import link_key

    keys = (endpoints.select(link_key(F.col("endpointName")).alias("_key")).where(F.col("_key").isNotNull())
            .distinct().withColumn("_covered", F.lit(True)))
    prefix = F.regexp_extract(F.col("ip_address"), r"^(\d+\.\d+\.\d+)\.\d+$", 1)
    subnet = F.when(prefix != "", F.concat(prefix, F.lit(".0/24")))
    tagged = assets.select(subnet.alias("subnet"), link_key(F.col("hostname")).alias("_key"))
    return (tagged.join(keys, "_key", "left").groupBy("subnet").agg(
        F.count(F.lit(1)).alias("scanner_assets"),
        F.count_if(F.col("_covered").isNull()).alias("scanner_only_assets")))
