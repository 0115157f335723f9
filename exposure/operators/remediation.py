"""Exposure over time and whether remediation really closed it.

An exposure is an endpoint that has a CVE. Its history comes from the detections and
mitigations of the event feed; the other functions compare what tasks, patches and the
two tools say about the same exposure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure.functions import first_element, host_key, ms_to_ts
from exposure.functions.text import advisory_link
from exposure.functions.time import epoch_text_to_time, nanos_to_ts, ts_literal
from exposure.operators.normalize import VULNERABILITY_TYPES, distinct_events
from exposure.operators.reconcile import explode_cves
from exposure.operators.reports import latest_epss
from exposure.operators.stats import exact_median
from exposure.session import materialize

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
#: Length of the stretches in which the events of one endpoint and CVE are put in order.
STRETCH_NANOS = 7 * 86_400_000_000_000


def exposure_history(events: DataFrame) -> DataFrame:
    """(endpoint_id, cve, nano, detected), one row per event that has an endpoint and a CVE."""
    rows = events.where(F.col("incidentEventType").isin(list(VULNERABILITY_TYPES))).select(
        F.col("endpoint.endpointId").alias("endpoint_id"),
        F.col("vulnerability.vulnerabilityExternalReference.externalReferenceExternalId").alias("cve"),
        F.col("analyticsEventCreatedAtNano").alias("nano"),
        (F.col("incidentEventType") == "DetectedVulnerability").alias("detected"))
    return distinct_events(rows.where("endpoint_id is not null and cve is not null"), "nano")


def exposure_periods(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The periods during which each endpoint was exposed to each CVE, from its :func:`exposure_history`.

    A detection opens a period unless one is open, a mitigation closes the open one;
    the order of arrival does not matter. ``hours_open`` runs until ``as_of`` while open.

    Events are ordered within stretches of a week. One row per stretch then tells how
    many periods came before it and whether one was open, so a busy endpoint's history
    is dealt over as many tasks as it has weeks.
    """
    key = ["endpoint_id", "cve"]
    stretch = [*key, "stretch"]
    rows = history.withColumn(
        "stretch", F.floor(F.col("nano") / F.lit(STRETCH_NANOS)))
    in_stretch = Window.partitionBy(*stretch).orderBy("nano")
    starts = F.col("detected") & ~F.lag("detected", 1, False).over(in_stretch)
    ordered = rows.withColumn("_starts", starts).withColumn(
        "_started", F.count_if("_starts").over(in_stretch.rowsBetween(Window.unboundedPreceding, 0)))

    stretches = ordered.groupBy(*stretch).agg(
        F.max("_started").alias("_n"), F.min_by("detected", "nano").alias("_first"),
        F.max_by("detected", "nano").alias("_last"))
    over_time = Window.partitionBy(*key).orderBy("stretch")
    # A stretch that begins with a detection goes on with the period left open before it.
    resumes = (F.col("_first") & F.lag("_last", 1, False).over(over_time)).cast("long")
    stretches = stretches.withColumn("_resumes", resumes)
    before = F.sum(F.col("_n") - F.col("_resumes")).over(over_time.rowsBetween(Window.unboundedPreceding, -1))
    offsets = stretches.select(*stretch, (F.coalesce(before, F.lit(0)) - F.col("_resumes")).alias("_offset"))

    numbered = ordered.join(offsets, stretch).withColumn("period", F.col("_started") + F.col("_offset"))
    periods = numbered.where("period > 0").groupBy(*key, "period").agg(
        nanos_to_ts(F.min(F.when(F.col("detected"), F.col("nano")))).alias("opened_at"),
        nanos_to_ts(F.min(F.when(~F.col("detected"), F.col("nano")))).alias("closed_at"),
        F.count_if("detected").alias("detections"))
    end = F.coalesce("closed_at", ts_literal(as_of))
    hours = (F.unix_micros(end) - F.unix_micros("opened_at")) / F.lit(float(MICROS_PER_HOUR))
    return periods.withColumn("hours_open", hours)


def open_exposure_trend(periods: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Exposures opened, reopened and closed on each day, and the backlog at its end.

    Every day from ``first`` to ``last`` has a row. Changes are summed per day before
    the running total, which therefore only sees one row per day.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    again = (F.col("period") > 1).cast("long")
    changes = periods.select(F.explode(F.array(
        F.struct(F.to_date("opened_at").alias("day"), one.alias("opened"), again.alias("reopened"), zero.alias("closed")),
        F.struct(F.to_date("closed_at").alias("day"), zero.alias("opened"), zero.alias("reopened"), one.alias("closed")),
    )).alias("c")).select("c.*").where(F.col("day") <= F.lit(last))
    # Whatever happened earlier counts on the day before the first one.
    eve = first - dt.timedelta(days=1)
    changes = changes.withColumn("day", F.greatest("day", F.lit(eve)))
    days = periods.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"),
        zero.alias("opened"), zero.alias("reopened"), zero.alias("closed"))
    daily = changes.unionByName(days).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("opened", "reopened", "closed")])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = daily.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(running))
    return total.where(F.col("day") >= F.lit(first)).select("day", "opened", "reopened", "closed", "open_at_end")


def patch_impact_ranking(open_vulns: DataFrame, epss: DataFrame) -> DataFrame:
    """Available patches by the open exposures that installing each would close.

    ``only_fix`` counts the exposures no other patch covers. Rows without an endpoint
    or CVE are left out, and repeated rows change nothing.
    """
    rows = open_vulns.select(
        F.col("endpoint.endpointId").alias("endpoint_id"),
        F.col("vulnerability.vulnerabilityExternalReference.externalReferenceExternalId").alias("cve"),
        F.col("patch.patchId").alias("patch_id"), F.col("patch.patchName").alias("patch_name"),
    ).where("endpoint_id is not null and cve is not null and patch_id > 0")
    fixes = rows.groupBy("patch_id", "endpoint_id", "cve").agg(F.min("patch_name").alias("patch_name"))
    per_cve = fixes.groupBy("patch_id", "cve").agg(F.count("*").alias("exposures"), F.min("patch_name").alias("patch_name"))
    totals = per_cve.join(latest_epss(epss).select("cve", "epss"), "cve", "left").groupBy("patch_id").agg(
        F.min("patch_name").alias("patch_name"), F.sum("exposures").alias("exposures"),
        F.count("*").alias("cves"), F.max("epss").alias("max_epss"))
    endpoints = (fixes.select("patch_id", "endpoint_id").distinct()
                 .groupBy("patch_id").agg(F.count("*").alias("endpoints")))
    only = (fixes.groupBy("endpoint_id", "cve").agg(F.min("patch_id").alias("patch_id"), F.max("patch_id").alias("_other"))
            .where("patch_id = _other").groupBy("patch_id").agg(F.count("*").alias("only_fix")))
    return (totals.join(endpoints, "patch_id").join(only, "patch_id", "left")
            .select("patch_id", "patch_name", "exposures", F.coalesce("only_fix", F.lit(0)).cast("long").alias("only_fix"),
                    "endpoints", "cves", "max_epss")
            .orderBy(F.desc("exposures"), F.asc("patch_id")))


def exploit_probability_alerts(scores: DataFrame, open_vulns: DataFrame, advisories: str) -> DataFrame:
    """Open CVEs whose exploit probability rose between the last two dates that list them.

    With the endpoints exposed to each and the link to its advisory below ``advisories``.
    """
    newest_first = Window.partitionBy("cve").orderBy(F.desc("score_date"))
    dated = (scores.select("cve", "score_date", "epss").distinct().withColumn("_n", F.row_number().over(newest_first))
             .where("_n <= 2").groupBy("cve").agg(
                 F.max_by("epss", "score_date").alias("epss"), F.max("score_date").alias("score_date"),
                 F.max(F.when(F.col("_n") == 2, F.col("epss"))).alias("previous_epss")))
    rows = open_vulns.select(
        F.col("vulnerability.vulnerabilityExternalReference.externalReferenceExternalId").alias("cve"),
        F.col("endpoint.endpointId").alias("endpoint_id"), F.col("vulnerability.vulnerabilityId").alias("vulnerability_id"))
    per_endpoint = rows.groupBy("cve", "endpoint_id").agg(F.min("vulnerability_id").alias("vulnerability_id"))
    exposed = per_endpoint.groupBy("cve").agg(F.count("endpoint_id").alias("endpoints"),
                                              F.min("vulnerability_id").alias("vulnerability_id")).where("endpoints > 0")
    return dated.where("epss > previous_epss").join(exposed, "cve").select(
        "cve", "score_date", "epss", "previous_epss", "endpoints",
        advisory_link(advisories, F.col("vulnerability_id"), F.col("cve")).alias("advisory_link"))


def remediation_conflicts(scanner_assets: DataFrame, findings: DataFrame, endpoints: DataFrame,
                          events: DataFrame) -> DataFrame:
    """Vulnerabilities of a host that one tool reports as fixed and the other as open.

    Each tool's newest word per finding counts: the latest ``last_found`` of an asset,
    plugin and CVE text, and the latest event of an endpoint and CVE. A host is open if
    any of them says so. Hosts without a usable name are left out.
    """
    is_open = F.coalesce(F.col("vulnerability_state").isin("OPEN", "REOPENED"), F.lit(False))
    latest = (findings.where("cve is not null").groupBy("asset_uuid", "plugin_id", "cve")
              .agg(F.max(F.struct("last_found", is_open.alias("open"))).alias("state")))
    hosts = scanner_assets.select(F.col("id").alias("asset_uuid"),
                                  host_key(first_element(F.col("hostname"))).alias("hostname")).distinct()
    scanner = (latest.join(hosts.where("hostname != 'UNKNOWN'"), "asset_uuid")
               .select("hostname", "state", F.explode(explode_cves(F.col("cve"))).alias("cve")).where("cve != ''")
               .groupBy("hostname", "cve").agg(F.max("state.open").alias("_scanner"),
                                               F.max("state.last_found").alias("scanner_last_found")))

    names = endpoints.select(F.col("endpointId").alias("endpoint_id"), host_key(F.col("endpointName")).alias("hostname"))
    agent = (exposure_history(events).groupBy("endpoint_id", "cve")
             .agg(F.max(F.struct("nano", "detected")).alias("state"))
             .join(names.where("hostname != 'UNKNOWN'"), "endpoint_id")
             .groupBy("hostname", "cve").agg(F.max("state.detected").alias("_agent"),
                                             F.max("state.nano").alias("agent_last_event")))

    def state(flag: str) -> F.Column:
        return F.when(F.col(flag), "OPEN").otherwise("FIXED")

    return scanner.join(agent, ["hostname", "cve"]).where("_scanner != _agent").select(
        "hostname", "cve", state("_scanner").alias("scanner_state"), state("_agent").alias("agent_state"),
        "scanner_last_found", "agent_last_event")


def installations(task_events: DataFrame) -> DataFrame:
    """Task runs that installed a patch, judged by the newest version of each run."""
    runs = task_events.groupBy("analyticsEventCreatedAtNano").agg(F.max(F.struct(
        F.col("analyticsEventUpdatedAtNano"),
        F.col("endpoint.endpointHash").alias("endpoint_hash"),
        F.col("task.patch.patchName").alias("patch_name"),
        F.col("task.taskStatus.taskStatusName").alias("status"),
        F.col("analyticsEventUpdatedAt").alias("updated_at"),
        F.col("patchPackages.actionStatus.actionStatusName").alias("action"))).alias("run")).select("run.*")
    return runs.where("status = 'Succeeded' and patch_name is not null")


def patch_rollout_lag(buckets: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per patch, how long its installations came after its release.

    The release time is the earliest that any endpoint's answer states. Patches without a
    release time or an installation are left out.
    """
    nodes = buckets.select(F.explode("serverResponseObject").alias("node")).select(
        F.col("node.aggregationId").alias("patch_name"),
        F.explode(F.filter("node.aggregationAggregations", lambda n: n["aggregationName"].contains("patchReleaseDates"))
                  ["aggregationId"]).alias("released"))
    released = nodes.groupBy("patch_name").agg(F.min(epoch_text_to_time(F.col("released"))).alias("released_at"))
    runs = installations(task_events).join(released.where("released_at is not null"), "patch_name").select(
        "patch_name", "released_at", "endpoint_hash", ms_to_ts(F.col("updated_at")).alias("installed_at"))
    runs = materialize(runs.withColumn("lag", F.unix_micros("installed_at") - F.unix_micros("released_at")), "patch-lags")
    endpoints = runs.select("patch_name", "endpoint_hash").where("endpoint_hash is not null").distinct().groupBy("patch_name").agg(
        F.count("*").alias("endpoints"))
    totals = runs.groupBy("patch_name", "released_at").agg(
        F.count("*").alias("installs"), F.min("installed_at").alias("first_installed_at"))
    return (totals.join(endpoints, "patch_name", "left").join(exact_median(runs, ["patch_name"], "lag"), "patch_name").select(
        "patch_name", "released_at", "installs", F.coalesce("endpoints", F.lit(0)).cast("long").alias("endpoints"),
        "first_installed_at", (F.col("median") / F.lit(float(MICROS_PER_DAY))).alias("median_days")))


def unverified_patches(task_events: DataFrame, buckets: DataFrame) -> DataFrame:
    """Patches that a task reported as installed but that their endpoint still lists as pending.

    Only the newest version of a task run counts.
    """
    installed = installations(task_events).groupBy("endpoint_hash", "patch_name").agg(
        F.count("*").alias("runs"), ms_to_ts(F.max("updated_at")).alias("last_success_at"),
        F.max(F.coalesce(F.col("action") == "PendingReboot", F.lit(False))).alias("reboot_pending"))
    pending = buckets.select(
        F.col("endpointHash").alias("endpoint_hash"), F.col("endpointName").alias("asset"),
        F.explode(F.array_distinct(F.col("serverResponseObject.aggregationId"))).alias("patch_name"))
    return pending.join(installed, ["endpoint_hash", "patch_name"]).select(
        "endpoint_hash", "patch_name", "asset", "runs", "last_success_at", "reboot_pending")
