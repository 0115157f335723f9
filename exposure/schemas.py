"""Explicit read schemas of the raw inputs.

Each raw table is one element of an agent API page (nested as received) or one
scanner asset or finding. Readers never infer: a field missing from a file
reads as NULL, and nested-schema pruning lets Parquet scans fetch only the
leaves a job touches.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_VULN = (
    "STRUCT<vulnerabilityId: BIGINT, vulnerabilitySummary: STRING, "
    "vulnerabilityV3BaseScore: DOUBLE, vulnerabilityV3ExploitabilityLevel: DOUBLE, "
    "vulnerabilityExternalReference: STRUCT<externalReferenceExternalId: STRING>, "
    "vulnerabilitySensitivityLevel: STRUCT<sensitivityLevelName: STRING, threatLevelId: BIGINT>>"
)

_PUBLISHER = "STRUCT<publisherName: STRING, publisherId: BIGINT>"


def _bucket_node(depth: int) -> str:
    """Patch-bucket node type; the deepest level has no children."""
    if depth == 1:
        return "STRUCT<aggregationName: STRING, aggregationId: STRING>"
    child = _bucket_node(depth - 1)
    return (
        "STRUCT<aggregationName: STRING, aggregationId: STRING, "
        f"aggregationAggregations: ARRAY<{child}>>"
    )


RAW_DDL: dict[str, str] = {
    "agent_endpoints": (
        "endpointId BIGINT, endpointName STRING, endpointHash STRING, alive BOOLEAN, "
        "createdAt BIGINT, updatedAt BIGINT, tokenGenerationTime BIGINT, connectedByProxy BOOLEAN, "
        "operatingSystem STRUCT<operatingSystemName: STRING>, "
        "version STRUCT<versionName: STRING>, "
        "endpointSubStatus STRUCT<endpointSubStatusName: STRING>, "
        "endpointScores STRUCT<"
        "exploitabilityRiskFactors: ARRAY<STRUCT<riskFactorTerm: STRING, riskFactorDescription: STRING>>, "
        "impactRiskFactors: ARRAY<STRUCT<riskFactorTerm: STRING, riskFactorScore: DOUBLE>>>, "
        "attributes ARRAY<STRUCT<attributeExternalId: STRING, attributeSourceName: STRING>>"
    ),
    "agent_groups": (
        "groupId BIGINT, groupName STRING, "
        "organizationTeam STRUCT<organizationTeamId: BIGINT, organizationTeamName: STRING>"
    ),
    "group_members": "groupId BIGINT, endpointId BIGINT",
    "software_versions": (
        "endpoint STRUCT<endpointId: BIGINT, endpointName: STRING>, "
        "application STRUCT<applicationId: BIGINT, applicationName: STRING>, "
        "productRawEntry STRUCT<productRawEntryName: STRING>, "
        "operatingSystemFamily STRUCT<operatingSystemFamilyName: STRING>, "
        "product STRUCT<productId: BIGINT>, "
        "publisher STRUCT<publisherName: STRING>, "
        "version STRUCT<versionName: STRING>, "
        "publisherProductHash STRING, hashtags ARRAY<STRING>"
    ),
    "open_vulns": (
        "endpoint STRUCT<endpointId: BIGINT, endpointName: STRING, endpointHash: STRING>, "
        f"vulnerability {_VULN}, "
        "product STRUCT<productName: STRING>, "
        "operatingSystem STRUCT<operatingSystemName: STRING>, "
        "productRawEntry STRUCT<productRawEntryName: STRING>, "
        "version STRUCT<versionName: STRING>, "
        "subVersion STRUCT<subVersionName: STRING>, "
        "patch STRUCT<patchId: BIGINT, patchName: STRING, patchReleaseDate: BIGINT>, "
        "createdAt BIGINT, updatedAt BIGINT"
    ),
    "agent_events": (
        "analyticsEventCreatedAtNano BIGINT, incidentEventType STRING, "
        "analyticsEventCreatedAt BIGINT, analyticsEventUpdatedAt BIGINT, "
        "endpoint STRUCT<endpointId: BIGINT, endpointName: STRING, endpointHash: STRING, "
        "endpointOperatingSystem: STRUCT<operatingSystemName: STRING>, "
        "endpointEndpointExternalReferences: STRUCT<endpointExternalReferencesExternalReference: "
        "STRUCT<externalReferenceExternalId: STRING>>>, "
        f"vulnerability {_VULN}, "
        "detectedDate BIGINT, patchId BIGINT, "
        f"organizationPublisherOperatingSystems STRUCT<publisher: {_PUBLISHER}, "
        "operatingSystem: STRUCT<operatingSystemName: STRING>>, "
        f"organizationPublisherProducts STRUCT<publisher: {_PUBLISHER}, "
        "product: STRUCT<productName: STRING>>, "
        "publisherProductProcesses STRUCT<productName: STRING>, "
        "parentProcess STRUCT<processName: STRING>, "
        "process STRUCT<processName: STRING>, "
        "attributes STRUCT<attributeExternalId: STRING>"
    ),
    "task_events": (
        "analyticsEventCreatedAtNano BIGINT, analyticsEventUpdatedAtNano BIGINT, "
        "analyticsEventCreatedAt BIGINT, analyticsEventUpdatedAt BIGINT, "
        "endpoint STRUCT<endpointId: BIGINT, endpointName: STRING, endpointHash: STRING, "
        "endpointStatus: STRUCT<endpointStatusName: STRING>>, "
        "task STRUCT<taskId: BIGINT, taskType: STRUCT<taskTypeName: STRING>, "
        "taskStatus: STRUCT<taskStatusName: STRING>, "
        "automation: STRUCT<automationId: BIGINT, automationName: STRING, "
        "automationOrganizationTeam: STRUCT<organizationTeamName: STRING>>, "
        "automationRun: STRUCT<automationRunSequence: STRING>, "
        "user: STRUCT<userFirstName: STRING, userLastName: STRING>, "
        "publisher: STRUCT<publisherName: STRING>, "
        "product: STRUCT<productName: STRING>, "
        "operatingSystem: STRUCT<operatingSystemName: STRING>, "
        "patch: STRUCT<patchName: STRING, patchFileName: STRING, patchReleaseDate: BIGINT, "
        "patchDescription: STRING>>, "
        "patchPackages STRUCT<actionStatus: STRUCT<actionStatusName: STRING>, statusMessage: STRING>"
    ),
    "patch_buckets": (
        "endpointHash STRING, endpointName STRING, serverResponseCount BIGINT, "
        f"serverResponseObject ARRAY<{_bucket_node(4)}>"
    ),
    "app_scores": (
        "publisherProductHash STRING, updatedAt BIGINT, "
        "product STRUCT<productId: BIGINT, productName: STRING>, "
        "scores STRUCT<score: DOUBLE, sensitivityLevel: STRUCT<sensitivityLevelName: STRING>, "
        "impactRiskFactors: ARRAY<STRUCT<riskFactorTerm: STRING>>, "
        "exploitabilityRiskFactors: ARRAY<STRUCT<riskFactorDescription: STRING>>>"
    ),
    "scanner_assets": (
        "id STRING, hostname ARRAY<STRING>, fqdn ARRAY<STRING>, ipv4 ARRAY<STRING>, "
        "operating_system ARRAY<STRING>, last_seen STRING"
    ),
    "scanner_findings": (
        "asset_uuid STRING, plugin_id BIGINT, plugin_name STRING, cve STRING, "
        "v3_base_score DOUBLE, v2_base_score DOUBLE, severity_default_id INT, "
        "first_found STRING, last_found STRING, vulnerability_state STRING"
    ),
    "epss_scores": "cve STRING, epss DOUBLE, percentile DOUBLE, score_date STRING",
}

# The daily exploit-probability feed as published (CSV, one leading comment line).
EPSS_FEED_DDL = "cve STRING, epss DOUBLE, percentile DOUBLE"

# Column names of the incident report CSV, by position.
INCIDENT_CSV_DDL = (
    "assetid BIGINT, asset STRING, cve STRING, severity STRING, eventType STRING, "
    "publisher STRING, apporso STRING, threatLevelId INT, vulV3exploitlevel DOUBLE, "
    "vulv3basescore DOUBLE, patchId BIGINT, vulsummary STRING, eventcreatedat BIGINT, "
    "eventupdatedat BIGINT"
)


def raw_schema(name: str) -> StructType:
    """The explicit schema of one raw table."""
    return StructType.fromDDL(RAW_DDL[name])
