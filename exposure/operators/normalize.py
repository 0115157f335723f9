"""Normalisation jobs: nested agent and scanner records to flat, typed tables.

Every job is a whole-table projection (no per-record loop): struct paths,
``when``/``coalesce`` defaults and array higher-order functions, so each runs
map-side inside one code-generated stage. The only shuffles are the
de-duplications of event feeds by their nanosecond key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.functions import last_containing, ms_to_ts, nanos_to_ts, scrub
from exposure.functions.text import person_name
from exposure.functions.time import ts_literal
from exposure.session import partitions_for

VULNERABILITY_TYPES = ("DetectedVulnerability", "MitigatedVulnerability")
ASSET_EVENT_TYPES = (
    "NewPublisherProduct",
    "NewPublisherOperatingSystem",
    "NewEndpoint",
    "EndpointRemoved",
)
IMPERSONATION_TYPES = ("ImpersonationAttempt",)
KNOWN_EVENT_TYPES = VULNERABILITY_TYPES + ASSET_EVENT_TYPES + IMPERSONATION_TYPES


def _bool_text(flag: Column) -> Column:
    """A boolean as the text 'True' / 'False', '' when NULL."""
    return F.when(flag, "True").when(~flag, "False").otherwise("")


def _or_empty(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


# --------------------------------------------------------------------------- endpoints

def normalize_endpoints(raw: DataFrame) -> DataFrame:
    """Endpoint inventory snapshot: 13 columns, epochs as UTC timestamps.

    Sub-status and proxy flag default to ''; the alive flag never changes the
    last contact date, which is the record's update time.
    """
    return raw.select(
        F.col("endpointId").alias("endpoint_id"),
        F.col("endpointName").alias("endpoint_name"),
        F.col("endpointHash").alias("endpoint_hash"),
        F.col("alive"),
        F.col("operatingSystem.operatingSystemName").alias("operating_system_name"),
        F.col("version.versionName").alias("agent_version"),
        _or_empty(F.col("endpointSubStatus.endpointSubStatusName")).alias("substatus"),
        _bool_text(F.col("connectedByProxy")).alias("connectedbyproxy"),
        ms_to_ts(F.col("tokenGenerationTime")).alias("tokengentime"),
        F.col("createdAt").alias("deployed"),
        F.col("updatedAt").alias("last_connected"),
        ms_to_ts(F.col("createdAt")).alias("deploymentdate"),
        ms_to_ts(F.col("updatedAt")).alias("lastcontactdate"),
    )


def endpoint_status(raw: DataFrame, runtime: dt.datetime) -> DataFrame:
    """One liveness row per endpoint, stamped with the run time."""
    return raw.select(
        F.col("endpointId").alias("endpoint_id"),
        F.col("endpointName").alias("endpoint_name"),
        F.col("endpointHash").alias("endpoint_hash"),
        F.col("alive"),
        _bool_text(F.col("connectedByProxy")).alias("connectedbyproxy"),
        ms_to_ts(F.col("updatedAt")).alias("lastcontactdate"),
        ts_literal(runtime).alias("runtime"),
    )


def normalize_attributes(raw: DataFrame) -> DataFrame:
    """(endpoint, attribute source name, external id) rows; incomplete elements skipped.

    De-duplication happens inside each endpoint's array, so no shuffle is
    needed (endpoint ids are unique in the inventory).
    """
    pairs = F.array_distinct(F.transform(
        F.filter("attributes", lambda a: a["attributeSourceName"].isNotNull()
                 & a["attributeExternalId"].isNotNull()),
        lambda a: F.struct(a["attributeSourceName"].alias("attribute_name"),
                           a["attributeExternalId"].alias("attribute_value")),
    ))
    return raw.select(
        F.col("endpointId").alias("endpoint_id"),
        F.col("endpointName").alias("endpoint_name"),
        F.col("endpointHash").alias("endpoint_hash"),
        F.explode(pairs).alias("a"),
    ).select("endpoint_id", "endpoint_name", "endpoint_hash", "a.*")


def _first_per_term(arr: Column, term_field: str) -> Column:
    """Elements with a non-NULL term, keeping the earliest element of each term."""
    valid = F.filter(arr, lambda x: x[term_field].isNotNull())
    terms = F.array_distinct(F.transform(valid, lambda x: x[term_field]))
    return F.transform(
        terms, lambda t: F.element_at(F.filter(valid, lambda x: x[term_field] == t), 1))


def exploitability_factors(raw: DataFrame) -> DataFrame:
    """One row per endpoint and exploitability factor term, with its description."""
    factors = _first_per_term(F.col("endpointScores.exploitabilityRiskFactors"), "riskFactorTerm")
    return raw.select(
        F.col("endpointId").alias("endpoint_id"),
        F.col("endpointName").alias("endpoint_name"),
        F.explode(factors).alias("f"),
    ).select(
        "endpoint_id", "endpoint_name",
        F.col("f.riskFactorTerm").alias("risk_factor_term"),
        F.col("f.riskFactorDescription").alias("risk_factor_definition"),
    )


def impact_factors(raw: DataFrame) -> DataFrame:
    """One row per endpoint and impact factor term, with its score as text ('7.5', '3.0')."""
    factors = _first_per_term(F.col("endpointScores.impactRiskFactors"), "riskFactorTerm")
    return raw.select(
        F.col("endpointId").alias("endpoint_id"),
        F.col("endpointName").alias("endpoint_name"),
        F.explode(factors).alias("f"),
    ).select(
        "endpoint_id", "endpoint_name",
        F.col("f.riskFactorTerm").alias("risk_factor_term"),
        F.col("f.riskFactorScore").cast("string").alias("risk_factor_score"),
    )


# --------------------------------------------------------------------------- groups

def normalize_groups(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Groups with their owning team and distinct member count (0 when empty).

    Members missing from the inventory still count. The count is a two-level
    aggregation (distinct pairs, then per group), so a very large group is
    combined map-side instead of landing in one task.
    """
    counts = (members.select(F.col("groupId").alias("_gid"), "endpointId").distinct()
              .groupBy("_gid").agg(F.count(F.lit(1)).alias("groupassetcount")))
    base = groups.select(
        F.monotonically_increasing_id().alias("groupindex"),
        F.col("groupId").alias("groupid"),
        F.col("groupName").alias("groupname"),
        F.col("organizationTeam.organizationTeamName").alias("groupteamname"),
        F.col("organizationTeam.organizationTeamId").alias("groupteamid"),
    )
    return (base.join(counts, base["groupid"] == counts["_gid"], "left")
            .select("groupindex", "groupid", "groupname", "groupteamname", "groupteamid",
                    F.coalesce("groupassetcount", F.lit(0)).cast("long").alias("groupassetcount")))


def group_memberships(groups: DataFrame, members: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Endpoints of each known group, labelled with the group's id and name.

    Memberships of unknown groups or endpoints drop; repeated rows appear once.
    """
    pairs = members.select(F.col("groupId").alias("groupid"),
                           F.col("endpointId").alias("endpoint_id")).distinct()
    g = groups.select(F.col("groupId").alias("groupid"), F.col("groupName").alias("groupname"))
    e = endpoints.select(F.col("endpointId").alias("endpoint_id"),
                         F.col("endpointName").alias("endpointname"),
                         F.col("endpointHash").alias("endpoint_hash"))
    return (pairs.join(g, "groupid").join(e, "endpoint_id")
            .select("groupid", "groupname", "endpointname", "endpoint_id", "endpoint_hash"))


# --------------------------------------------------------------------------- software and apps

def software_inventory(raw: DataFrame) -> DataFrame:
    """Installed products per endpoint with cleaned names.

    The publisher falls back to the raw entry name, the version to '-', and the
    product id is 'p' + product id when the product is known, else 'a' +
    application id.
    """
    raw_name = F.col("productRawEntry.productRawEntryName")
    return raw.select(
        F.col("endpoint.endpointName").alias("asset"),
        scrub(F.col("application.applicationName"), "inventory_name").alias("productName"),
        scrub(raw_name, "inventory_name").alias("productRawEntryName"),
        F.coalesce(scrub(F.col("version.versionName"), "inventory_version"),
                   F.lit("-")).alias("productVersion"),
        F.when(F.col("publisher.publisherName").isNotNull(),
               scrub(F.col("publisher.publisherName"), "inventory_name"))
        .otherwise(scrub(raw_name, "inventory_publisher_fallback")).alias("publisherName"),
        F.col("operatingSystemFamily.operatingSystemFamilyName").alias("operatingSystemFamilyName"),
        F.col("endpoint.endpointId").alias("endpointId"),
        F.when(F.col("product").isNotNull(),
               F.concat(F.lit("p"), F.col("product.productId").cast("string")))
        .otherwise(F.concat(F.lit("a"), F.col("application.applicationId").cast("string")))
        .alias("productId"),
    )


def normalize_apps(raw: DataFrame) -> DataFrame:
    """Application risk: level, score and four factor flags.

    Each flag is the whole text of the last factor (in array order) containing
    its marker, else ''.
    """
    impact = F.col("scores.impactRiskFactors")
    exploit = F.col("scores.exploitabilityRiskFactors")

    def flag(arr: Column, field: str, marker: str) -> Column:
        return _or_empty(last_containing(arr, field, marker)[field])

    return raw.select(
        F.monotonically_increasing_id().alias("appindex"),
        F.col("product.productName").alias("appname"),
        F.col("product.productId").cast("string").alias("productid"),
        F.col("publisherProductHash").alias("publisherhash"),
        F.col("scores.sensitivityLevel.sensitivityLevelName").alias("risklevel"),
        F.col("scores.score").alias("riskscore"),
        flag(impact, "riskFactorTerm", "HighVulnerabilityCVSS").alias("vulriskfactor"),
        flag(impact, "riskFactorTerm", "HighPredictedAttackSurface").alias("predictedattacksurface"),
        flag(exploit, "riskFactorDescription", "#has_patch").alias("patch"),
        flag(exploit, "riskFactorDescription", "#new_vulnerability_published").alias("vulexploit"),
        ms_to_ts(F.col("updatedAt")).alias("productupdatedat"),
    )


# --------------------------------------------------------------------------- open vulnerabilities

def normalize_active_vulns(raw: DataFrame) -> DataFrame:
    """Open vulnerabilities per endpoint, one row per input row (repeats stay).

    An OS name beats a product name (``typecve`` 'SO', 'App' or ''). A patch id
    of 0 or below (or NULL) becomes 0 with name 'n\\a'; a release date below 1
    or missing falls back to the record's creation time. The summary is
    cleaned for CSV export.
    """
    os_name = F.col("operatingSystem.operatingSystemName")
    has_os = F.col("operatingSystem").isNotNull()
    has_product = F.col("product").isNotNull()
    patch_id = F.when(F.col("patch.patchId") > 0, F.col("patch.patchId")).otherwise(F.lit(0))
    release = F.col("patch.patchReleaseDate")
    return raw.select(
        F.col("endpoint.endpointId").alias("endpoint_id"),
        F.col("endpoint.endpointName").alias("asset"),
        F.col("endpoint.endpointHash").alias("endpoint_hash"),
        F.when(has_os, os_name)
        .when(has_product, scrub(F.col("product.productName"), "vuln_product"))
        .otherwise(F.lit("")).alias("product_name"),
        F.col("productRawEntry.productRawEntryName").alias("product_raw_entry_name"),
        F.col("vulnerability.vulnerabilitySensitivityLevel.sensitivityLevelName")
        .alias("sensitivity_level_name"),
        F.col("vulnerability.vulnerabilityExternalReference.externalReferenceExternalId").alias("cve"),
        F.col("vulnerability.vulnerabilityId").alias("vulid"),
        patch_id.cast("long").alias("patchid"),
        F.when(patch_id == 0, F.lit("n\\a")).otherwise(F.col("patch.patchName")).alias("patch_name"),
        F.when(release >= 1, ms_to_ts(release))
        .otherwise(ms_to_ts(F.col("createdAt"))).alias("patch_release_timestamp"),
        ms_to_ts(F.col("createdAt")).alias("created_at"),
        ms_to_ts(F.col("updatedAt")).alias("updated_at"),
        scrub(F.col("vulnerability.vulnerabilitySummary"), "vuln_summary").alias("vulnerability_summary"),
        F.col("vulnerability.vulnerabilityV3BaseScore").alias("vulnerability_v3_base_score"),
        F.col("vulnerability.vulnerabilityV3ExploitabilityLevel")
        .alias("vulnerability_v3_exploitability_level"),
        F.when(has_os, "SO").when(has_product, "App").otherwise("").alias("typecve"),
    )


# --------------------------------------------------------------------------- patch buckets

def _children(nodes: Column) -> Column:
    """Children of all nodes in one array; nodes without a list of children have none."""
    lists = F.transform(nodes, lambda c: c["aggregationAggregations"])
    return F.flatten(F.filter(lists, lambda children: children.isNotNull()))


def flatten_patch_buckets(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Grouped patch answer to one row per endpoint and pending patch.

    Level-2 children are picked by name substring and the last match wins. A
    release date counts only as a 13-character millisecond epoch, else the
    row falls back to ``as_of``; ``release_from_data`` tells the two apart.
    """
    def child_id(children: Column, marker: str) -> Column:
        return last_containing(children, "aggregationName", marker)["aggregationId"]

    nodes = raw.select(
        F.col("endpointHash").alias("endpoint_hash"),
        F.col("endpointName").alias("asset"),
        F.explode("serverResponseObject").alias("n"),
    )
    children = F.col("n.aggregationAggregations")
    reference_nodes = F.filter(children, lambda c: c["aggregationName"].contains("externalReferenceIds"))
    level3 = _children(reference_nodes)
    patch_id_nodes = F.filter(level3, lambda c: c["aggregationName"].contains("patchIds"))
    level4 = _children(patch_id_nodes)
    release_text = child_id(children, "patchReleaseDates")
    release = F.when(F.length(release_text) == 13,
                     ms_to_ts(F.expr("try_cast(release_text AS BIGINT)")))
    return (nodes.withColumn("release_text", release_text).select(
        "endpoint_hash",
        "asset",
        F.col("n.aggregationId").alias("patch_name"),
        F.try_element_at(patch_id_nodes, F.lit(-1))["aggregationId"].alias("patchid_text"),
        _or_empty(child_id(children, "sensitivityLevelRanks")).alias("severity_level"),
        _or_empty(child_id(children, "sensitivityLevelNames")).alias("severity_name"),
        _or_empty(child_id(children, "patchDescriptions")).alias("description"),
        F.coalesce(release, ts_literal(as_of)).alias("patch_release_date"),
        _or_empty(last_containing(level4, "aggregationName", "externalReferenceSourceIds")
                  ["aggregationId"]).alias("patch_id"),
        release.isNotNull().alias("release_from_data"),
    ).select(
        "endpoint_hash", "asset", "patch_name",
        F.expr("try_cast(patchid_text AS BIGINT)").alias("patchid"),
        "severity_level", "severity_name", "description", "patch_release_date", "patch_id",
        "release_from_data",
    ))


PATCH_COLUMNS = ["endpoint_hash", "asset", "patch_name", "patchid", "severity_level",
                 "severity_name", "description", "patch_release_date", "patch_id"]


# --------------------------------------------------------------------------- tasks

def normalize_tasks(raw: DataFrame) -> DataFrame:
    """Task event versions to the tasks table, one row per version key.

    Rows sharing a (run, version) key are copies, so the distinct rows are
    one per version.

    Status rules by task type: 'RunScript' types report the task status,
    'Activate' types the type name (both with an empty message); all others the
    patch package's action status and message, both '' if either is absent.
    OS-patch tasks report the OS name as their product.
    """
    t = F.col("task")
    task_type = t["taskType"]["taskTypeName"]
    action = F.col("patchPackages.actionStatus.actionStatusName")
    message = F.col("patchPackages.statusMessage")
    package_ok = action.isNotNull() & message.isNotNull()
    is_script = task_type.contains("RunScript")
    is_activate = task_type.contains("Activate")
    first = t["user"]["userFirstName"]
    last = t["user"]["userLastName"]
    return raw.select(
        F.col("analyticsEventUpdatedAtNano").alias("updateatnano"),
        F.col("analyticsEventCreatedAtNano").alias("createatnano"),
        F.col("endpoint.endpointId").alias("endpoint_id"),
        t["taskId"].alias("task_id"),
        t["automation"]["automationId"].alias("automation_id"),
        _or_empty(t["automation"]["automationName"]).alias("automation_name"),
        F.col("endpoint.endpointHash").alias("endpoint_hash"),
        F.col("endpoint.endpointName").alias("asset"),
        task_type.alias("task_type"),
        _or_empty(t["publisher"]["publisherName"]).alias("publisher_name"),
        _or_empty(F.when(task_type.contains("ApplyPublisherOperatingSystemVersionsPatchs"),
                         t["operatingSystem"]["operatingSystemName"])
                  .otherwise(t["product"]["productName"])).alias("path_or_product"),
        _or_empty(t["patch"]["patchName"]).alias("patch_name"),
        F.when(is_script, t["taskStatus"]["taskStatusName"])
        .when(is_activate, task_type)
        .when(package_ok, action).otherwise(F.lit("")).alias("action_status"),
        F.when(is_script | is_activate, F.lit(""))
        .when(package_ok, scrub(message, "task_message")).otherwise(F.lit(""))
        .alias("message_status"),
        person_name(first, last).alias("username"),
        _or_empty(t["automation"]["automationOrganizationTeam"]["organizationTeamName"]).alias("team"),
        _or_empty(t["automationRun"]["automationRunSequence"]).alias("run_sequence"),
        _or_empty(F.col("endpoint.endpointStatus.endpointStatusName")).alias("asset_status"),
        ms_to_ts(F.col("analyticsEventCreatedAt")).alias("hcreateat"),
        ms_to_ts(F.col("analyticsEventUpdatedAt")).alias("hupdateat"),
        t["taskStatus"]["taskStatusName"].alias("task_status"),
        F.col("analyticsEventCreatedAt").alias("created_at"),
        F.col("analyticsEventUpdatedAt").alias("updated_at"),
    ).distinct()


TASK_COLUMNS = ["updateatnano", "createatnano", "endpoint_id", "task_id", "automation_id",
                "automation_name", "endpoint_hash", "asset", "task_type", "publisher_name",
                "path_or_product", "patch_name", "action_status", "message_status", "username",
                "team", "run_sequence", "asset_status", "hcreateat", "hupdateat"]


# --------------------------------------------------------------------------- event feed

def events_between(events: DataFrame, lo_ns: int | None, hi_ns: int | None,
                   types: tuple[str, ...]) -> DataFrame:
    """Events with ``lo < key < hi`` (both strict, either bound optional) of the given types."""
    key = F.col("analyticsEventCreatedAtNano")
    cond = F.col("incidentEventType").isin(list(types))
    if lo_ns is not None:
        cond = cond & (key > F.lit(lo_ns))
    if hi_ns is not None:
        cond = cond & (key < F.lit(hi_ns))
    return events.where(cond)


def event_reject_rules():
    """Checks applied to every agent event before it is routed to a table, in priority order."""
    etype = F.col("incidentEventType")
    return (
        ("unknown type", ~F.coalesce(etype.isin(list(KNOWN_EVENT_TYPES)), F.lit(False))),
        ("missing endpoint", F.col("endpoint.endpointId").isNull()),
        ("missing cve", etype.isin(list(VULNERABILITY_TYPES))
         & F.col("vulnerability.vulnerabilityExternalReference.externalReferenceExternalId").isNull()),
    )


def event_load_reject_rules():
    """Checks that keep an event out of every event table: rows that cannot be stored.

    An incident without a CVE is still stored (its CVE reads 'Error'), so the
    missing-CVE check of :func:`event_reject_rules` only records it.
    """
    return event_reject_rules()[:2]


def distinct_events(events: DataFrame, key: str = "analyticsEventCreatedAtNano") -> DataFrame:
    """One row per nanosecond key.

    Feed rows sharing a key are copies, so the distinct projected rows are one
    per key; a plain ``distinct`` plans as a hash aggregation on the row
    (keeping one row per key with ``first`` values would need a sort-based
    one). Apply it after projecting, so only the fields a job uses are shuffled.
    Rows are dealt by ``key`` first: nearly all keys differ, so a task that reads a
    large file would else hold all its rows and combine next to none. A task holds its
    rows in memory, so the rows are counted and a large feed gets more tasks.
    """
    return events.repartition(*partitions_for(events), F.col(key)).distinct()


def _event_times() -> list[Column]:
    return [
        F.col("analyticsEventCreatedAt").alias("created_at_milli"),
        F.col("analyticsEventUpdatedAt").alias("updated_at_milli"),
        ms_to_ts(F.col("analyticsEventCreatedAt")).alias("h_created_at"),
        ms_to_ts(F.col("analyticsEventUpdatedAt")).alias("h_updated_at"),
    ]


def normalize_incidents(events: DataFrame) -> DataFrame:
    """Detections and mitigations to the incident table, one row per nanosecond key."""
    return distinct_events(incident_rows(events), "create_at_nano")


def incident_rows(events: DataFrame) -> DataFrame:
    """Incident table columns for every feed row of the two vulnerability types.

    Not yet de-duplicated: select the columns a report needs (with
    ``create_at_nano``) and apply :func:`distinct_events`, so unused fields
    such as the long summaries are never shuffled.

    The OS branch of the event is used when present, else the product branch;
    publisher is its name, else its id as text, else 'Error'. CVE and
    severity name default to 'Error'. The detection time is kept only for
    mitigations (else 0).
    """
    v = F.col("vulnerability")
    os_branch = F.col("organizationPublisherOperatingSystems")
    product_branch = F.col("organizationPublisherProducts")
    has_os = os_branch.isNotNull()
    publisher = F.when(has_os, os_branch["publisher"]).otherwise(product_branch["publisher"])
    product = F.when(has_os, os_branch["operatingSystem"]["operatingSystemName"]) \
        .otherwise(product_branch["product"]["productName"])
    incidents = events.where(F.col("incidentEventType").isin(list(VULNERABILITY_TYPES)))
    return incidents.select(
        F.col("analyticsEventCreatedAtNano").alias("create_at_nano"),
        F.col("endpoint.endpointId").alias("endpoint_id"),
        F.col("endpoint.endpointHash").alias("endpoint_hash"),
        F.col("endpoint.endpointName").alias("asset"),
        F.coalesce(v["vulnerabilityExternalReference"]["externalReferenceExternalId"],
                   F.lit("Error")).alias("cve"),
        F.coalesce(v["vulnerabilitySensitivityLevel"]["sensitivityLevelName"],
                   F.lit("Error")).alias("cvss"),
        F.col("incidentEventType").alias("event_type"),
        F.coalesce(publisher["publisherName"], publisher["publisherId"].cast("string"),
                   F.lit("Error")).alias("publisher"),
        F.coalesce(product, F.lit("Error")).alias("product"),
        F.coalesce(v["vulnerabilitySensitivityLevel"]["threatLevelId"], F.lit(0))
        .cast("int").alias("threat_level_id"),
        F.round(v["vulnerabilityV3ExploitabilityLevel"], 0).cast("int")
        .alias("vulnerability_v3_exploitability_level"),
        v["vulnerabilityV3BaseScore"].alias("vulnerability_v3_base_score"),
        F.coalesce(F.col("patchId"), F.lit(0)).cast("long").alias("patch_id"),
        scrub(v["vulnerabilitySummary"], "incident_summary").alias("vulnerability_summary"),
        *_event_times(),
        F.when(F.col("incidentEventType") == "MitigatedVulnerability",
               F.coalesce(F.col("detectedDate"), F.lit(0)))
        .otherwise(F.lit(0)).cast("long").alias("mitigated_event_detected_at"),
    )


def normalize_asset_events(events: DataFrame) -> DataFrame:
    """New-product, new-OS, new-endpoint and removed-endpoint events.

    Product events take publisher and product from their product branch, OS
    events from their OS branch (publisher name, else id as text, else
    'Error'). Endpoint events take the endpoint's external reference and OS
    name, each 'Error' when absent.
    """
    etype = F.col("incidentEventType")
    prod = F.col("organizationPublisherProducts")
    osb = F.col("organizationPublisherOperatingSystems")
    endpoint = F.col("endpoint")

    def publisher_of(branch: Column) -> Column:
        return F.coalesce(branch["publisher"]["publisherName"],
                          branch["publisher"]["publisherId"].cast("string"), F.lit("Error"))

    publisher = (
        F.when(etype == "NewPublisherProduct", publisher_of(prod))
        .when(etype == "NewPublisherOperatingSystem", publisher_of(osb))
        .otherwise(F.coalesce(
            endpoint["endpointEndpointExternalReferences"]
            ["endpointExternalReferencesExternalReference"]["externalReferenceExternalId"],
            F.lit("Error")))
    )
    product = (
        F.when(etype == "NewPublisherProduct", prod["product"]["productName"])
        .when(etype == "NewPublisherOperatingSystem", osb["operatingSystem"]["operatingSystemName"])
        .otherwise(endpoint["endpointOperatingSystem"]["operatingSystemName"])
    )
    rows = events.where(etype.isin(list(ASSET_EVENT_TYPES)))
    return distinct_events(rows.select(
        F.col("analyticsEventCreatedAtNano").alias("create_at_nano"),
        F.col("endpoint.endpointId").alias("endpoint_id"),
        F.col("endpoint.endpointName").alias("asset"),
        etype.alias("event_type"),
        publisher.alias("publisher"),
        F.coalesce(product, F.lit("Error")).alias("product"),
        *_event_times(),
    ), "create_at_nano")


def normalize_impersonations(events: DataFrame) -> DataFrame:
    """Impersonation attempts: victim product, parent process, process and user.

    Text is kept exactly; status is always 'N/A'.
    """
    rows = events.where(F.col("incidentEventType").isin(list(IMPERSONATION_TYPES)))
    return distinct_events(rows.select(
        F.col("analyticsEventCreatedAtNano").alias("create_at_nano"),
        F.col("endpoint.endpointId").alias("endpoint_id"),
        F.col("endpoint.endpointName").alias("asset"),
        F.col("incidentEventType").alias("event_type"),
        F.col("publisherProductProcesses.productName").alias("victim_process"),
        F.col("parentProcess.processName").alias("src_parent_process"),
        F.col("process.processName").alias("src_process"),
        F.col("attributes.attributeExternalId").alias("src_user"),
        F.lit("N/A").alias("status"),
        *_event_times(),
    ), "create_at_nano")


# --------------------------------------------------------------------------- scanner

def normalize_scanner_assets(raw: DataFrame) -> DataFrame:
    """Scanner assets: first host name ('' kept), else first FQDN, else 'Unknown Host';
    first IPv4 address and OS."""
    hostname = F.coalesce(
        F.when(F.size("hostname") > 0, F.try_element_at("hostname", F.lit(1))),
        F.when(F.size("fqdn") > 0, F.try_element_at("fqdn", F.lit(1))),
        F.lit("Unknown Host"),
    )
    return raw.select(
        F.col("id").alias("asset_uuid"),
        hostname.alias("hostname"),
        F.try_element_at("ipv4", F.lit(1)).alias("ip_address"),
        F.try_element_at("operating_system", F.lit(1)).alias("operating_system"),
        F.col("last_seen"),
    )


def normalize_scanner_findings(raw: DataFrame) -> DataFrame:
    """Scanner findings: CVSS is v3 unless missing or zero, else v2; CVE defaults
    to 'N/A'; plugin and severity ids as text."""
    return raw.select(
        F.col("asset_uuid"),
        F.col("plugin_id").cast("string").alias("plugin_id"),
        F.coalesce(F.col("cve"), F.lit("N/A")).alias("cve"),
        F.coalesce(F.nullif(F.col("v3_base_score"), F.lit(0.0)), F.col("v2_base_score")).alias("cvss"),
        F.col("severity_default_id").cast("string").alias("severity"),
        F.col("plugin_name").alias("vulnerability_name"),
        F.col("first_found"),
        F.col("last_found"),
        F.col("vulnerability_state").alias("state"),
    )


# --------------------------------------------------------------------------- group lists

def unpack_group_lists(df: DataFrame, names: str = "hostnames", ids: str = "endpoint_ids",
                       hashes: str = "endpoint_hashes", sep: str = "|") -> DataFrame:
    """Three parallel separator-joined lists to one row per member position.

    Elements pair by position and pairing stops at the shortest list.
    """
    pattern = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    h = F.split(F.col(names), pattern)
    i = F.split(F.col(ids), pattern)
    k = F.split(F.col(hashes), pattern)
    shortest = F.least(F.size(h), F.size(i), F.size(k))
    zipped = F.arrays_zip(F.slice(h, 1, shortest).alias("hostname"),
                          F.slice(i, 1, shortest).alias("endpoint_id"),
                          F.slice(k, 1, shortest).alias("endpoint_hash"))
    others = [c for c in df.columns if c not in (names, ids, hashes)]
    return (df.select(*others, F.posexplode(zipped).alias("position", "m"))
            .select(*others, (F.col("position") + 1).cast("int").alias("position"),
                    F.col("m.hostname").alias("hostname"),
                    F.expr("try_cast(m.endpoint_id AS BIGINT)").alias("endpoint_id"),
                    F.col("m.endpoint_hash").alias("endpoint_hash")))
