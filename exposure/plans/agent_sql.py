"""Reference SQL (DuckDB dialect) stating the results of the agent reports.

Each constant is one statement over the raw tables, registered as views under
their table names; the tests compare the Spark jobs with them. Times are
naive UTC timestamps, built from epoch microseconds.
"""

VULN_TYPES = "('DetectedVulnerability', 'MitigatedVulnerability')"

ENDPOINTS_SQL = """
SELECT endpointId AS endpoint_id, endpointName AS endpoint_name, endpointHash AS endpoint_hash, alive,
       operatingSystem.operatingSystemName AS operating_system_name, version.versionName AS agent_version,
       coalesce(endpointSubStatus.endpointSubStatusName, '') AS substatus,
       CASE WHEN connectedByProxy THEN 'True' WHEN NOT connectedByProxy THEN 'False' ELSE '' END AS connectedbyproxy,
       make_timestamp(tokenGenerationTime * 1000) AS tokengentime,
       createdAt AS deployed, updatedAt AS last_connected,
       make_timestamp(createdAt * 1000) AS deploymentdate, make_timestamp(updatedAt * 1000) AS lastcontactdate
FROM agent_endpoints
"""

ENDPOINT_STATUS_SQL = """
SELECT endpointId AS endpoint_id, endpointName AS endpoint_name, endpointHash AS endpoint_hash, alive,
       CASE WHEN connectedByProxy THEN 'True' WHEN NOT connectedByProxy THEN 'False' ELSE '' END AS connectedbyproxy,
       make_timestamp(updatedAt * 1000) AS lastcontactdate, TIMESTAMP '2025-01-01 00:00:00' AS runtime
FROM agent_endpoints
"""

ENDPOINT_ATTRIBUTES_SQL = """
SELECT DISTINCT e.endpointId AS endpoint_id, e.endpointName AS endpoint_name, e.endpointHash AS endpoint_hash,
       a.attributeSourceName AS attribute_name, a.attributeExternalId AS attribute_value
FROM agent_endpoints e, unnest(e.attributes) AS t(a)
WHERE a.attributeSourceName IS NOT NULL AND a.attributeExternalId IS NOT NULL
"""

EXPLOITABILITY_FACTORS_SQL = """
WITH f AS (
  SELECT e.endpointId AS endpoint_id, e.endpointName AS endpoint_name, x.f AS f, x.pos AS pos
  FROM agent_endpoints e,
       unnest(list_transform(e.endpointScores.exploitabilityRiskFactors, lambda v, i: {'f': v, 'pos': i})) AS t(x)
)
SELECT endpoint_id, endpoint_name, f.riskFactorTerm AS risk_factor_term,
       arg_min(f.riskFactorDescription, pos) AS risk_factor_definition
FROM f WHERE f.riskFactorTerm IS NOT NULL
GROUP BY endpoint_id, endpoint_name, f.riskFactorTerm
"""

GROUPS_SQL = """
SELECT g.groupId AS groupid, g.groupName AS groupname, g.organizationTeam.organizationTeamName AS groupteamname,
       g.organizationTeam.organizationTeamId AS groupteamid,
       (SELECT count(DISTINCT m.endpointId) FROM group_members m WHERE m.groupId = g.groupId) AS groupassetcount
FROM agent_groups g
"""

MEMBERSHIPS_SQL = """
SELECT DISTINCT m.groupId AS groupid, g.groupName AS groupname, e.endpointName AS endpointname,
       m.endpointId AS endpoint_id, e.endpointHash AS endpoint_hash
FROM group_members m JOIN agent_groups g ON g.groupId = m.groupId JOIN agent_endpoints e ON e.endpointId = m.endpointId
"""

GROUP_SIZES_SQL = """
SELECT g.groupId AS groupid, g.groupName AS groupname, g.organizationTeam.organizationTeamName AS team,
       (SELECT count(DISTINCT m.endpointId) FROM group_members m
        WHERE m.groupId = g.groupId AND m.endpointId IN (SELECT endpointId FROM agent_endpoints)) AS assets
FROM agent_groups g
"""

ENDPOINT_GROUP_LABELS_SQL = f"""
WITH m AS ({MEMBERSHIPS_SQL})
SELECT e.endpointId AS endpoint_id, e.endpointName AS endpoint_name,
       'AllAssets|' || coalesce((SELECT string_agg(groupname, '|' ORDER BY groupname COLLATE "C")
                                 FROM m WHERE m.endpoint_id = e.endpointId), '') AS labels
FROM agent_endpoints e
"""

ENDPOINT_GROUPS_VIEW_SQL = f"""
SELECT groupname, endpointname, endpoint_id, endpoint_hash FROM ({MEMBERSHIPS_SQL})
UNION ALL
SELECT 'All Assets', endpointName, endpointId, endpointHash FROM agent_endpoints
"""

SOFTWARE_INVENTORY_SQL = """
SELECT endpoint.endpointName AS asset,
       replace(application.applicationName, ',', ' ') AS productName,
       replace(productRawEntry.productRawEntryName, ',', ' ') AS productRawEntryName,
       coalesce(replace(version.versionName, ',', '.'), '-') AS productVersion,
       CASE WHEN publisher.publisherName IS NOT NULL THEN replace(publisher.publisherName, ',', ' ')
            ELSE replace(productRawEntry.productRawEntryName, ',', '') END AS publisherName,
       operatingSystemFamily.operatingSystemFamilyName AS operatingSystemFamilyName,
       endpoint.endpointId AS endpointId,
       CASE WHEN product IS NOT NULL THEN 'p' || CAST(product.productId AS VARCHAR)
            ELSE 'a' || CAST(application.applicationId AS VARCHAR) END AS productId
FROM software_versions
"""

ACTIVE_VULNS_SQL = """
SELECT endpoint.endpointId AS endpoint_id, endpoint.endpointName AS asset, endpoint.endpointHash AS endpoint_hash,
       CASE WHEN operatingSystem IS NOT NULL THEN operatingSystem.operatingSystemName
            WHEN product IS NOT NULL THEN translate(product.productName, ',;', '') ELSE '' END AS product_name,
       productRawEntry.productRawEntryName AS product_raw_entry_name,
       vulnerability.vulnerabilitySensitivityLevel.sensitivityLevelName AS sensitivity_level_name,
       vulnerability.vulnerabilityExternalReference.externalReferenceExternalId AS cve,
       vulnerability.vulnerabilityId AS vulid,
       CASE WHEN patch.patchId > 0 THEN patch.patchId ELSE 0 END AS patchid,
       CASE WHEN coalesce(patch.patchId, 0) <= 0 THEN 'n\\a' ELSE patch.patchName END AS patch_name,
       CASE WHEN patch.patchReleaseDate >= 1 THEN make_timestamp(patch.patchReleaseDate * 1000)
            ELSE make_timestamp(createdAt * 1000) END AS patch_release_timestamp,
       make_timestamp(createdAt * 1000) AS created_at, make_timestamp(updatedAt * 1000) AS updated_at,
       replace(translate(vulnerability.vulnerabilitySummary, chr(13) || ',;''"', ''), chr(10), '>>')
         AS vulnerability_summary,
       vulnerability.vulnerabilityV3BaseScore AS vulnerability_v3_base_score,
       vulnerability.vulnerabilityV3ExploitabilityLevel AS vulnerability_v3_exploitability_level,
       CASE WHEN operatingSystem IS NOT NULL THEN 'SO' WHEN product IS NOT NULL THEN 'App' ELSE '' END AS typecve
FROM open_vulns
WHERE endpoint.endpointId IS NOT NULL
  AND vulnerability.vulnerabilityExternalReference.externalReferenceExternalId IS NOT NULL
"""

OS_EXPOSURE_SQL = f"""
SELECT product_name AS operating_system, count(DISTINCT endpoint_id) AS endpoints, count(DISTINCT cve) AS cves,
       count(*) AS rows, count(*) FILTER (WHERE sensitivity_level_name = 'Critical') AS critical_rows
FROM ({ACTIVE_VULNS_SQL}) WHERE typecve = 'SO' GROUP BY product_name
"""

INCIDENTS_SQL = f"""
SELECT DISTINCT ON (analyticsEventCreatedAtNano)
  analyticsEventCreatedAtNano AS create_at_nano,
  endpoint.endpointId AS endpoint_id, endpoint.endpointHash AS endpoint_hash, endpoint.endpointName AS asset,
  coalesce(vulnerability.vulnerabilityExternalReference.externalReferenceExternalId, 'Error') AS cve,
  coalesce(vulnerability.vulnerabilitySensitivityLevel.sensitivityLevelName, 'Error') AS cvss,
  incidentEventType AS event_type,
  CASE WHEN organizationPublisherOperatingSystems IS NOT NULL THEN
         coalesce(organizationPublisherOperatingSystems.publisher.publisherName,
                  CAST(organizationPublisherOperatingSystems.publisher.publisherId AS VARCHAR), 'Error')
       ELSE coalesce(organizationPublisherProducts.publisher.publisherName,
                     CAST(organizationPublisherProducts.publisher.publisherId AS VARCHAR), 'Error') END AS publisher,
  coalesce(CASE WHEN organizationPublisherOperatingSystems IS NOT NULL
                THEN organizationPublisherOperatingSystems.operatingSystem.operatingSystemName
                ELSE organizationPublisherProducts.product.productName END, 'Error') AS product,
  CAST(coalesce(vulnerability.vulnerabilitySensitivityLevel.threatLevelId, 0) AS INTEGER) AS threat_level_id,
  CAST(round(vulnerability.vulnerabilityV3ExploitabilityLevel) AS INTEGER) AS vulnerability_v3_exploitability_level,
  vulnerability.vulnerabilityV3BaseScore AS vulnerability_v3_base_score,
  coalesce(patchId, 0) AS patch_id,
  translate(vulnerability.vulnerabilitySummary, ',;' || chr(13) || chr(10), '||') AS vulnerability_summary,
  analyticsEventCreatedAt AS created_at_milli, analyticsEventUpdatedAt AS updated_at_milli,
  make_timestamp(analyticsEventCreatedAt * 1000) AS h_created_at,
  make_timestamp(analyticsEventUpdatedAt * 1000) AS h_updated_at,
  CASE WHEN incidentEventType = 'MitigatedVulnerability' THEN coalesce(detectedDate, 0) ELSE 0 END
    AS mitigated_event_detected_at
FROM agent_events WHERE incidentEventType IN {VULN_TYPES}
"""

ASSET_EVENTS_SQL = """
SELECT DISTINCT ON (analyticsEventCreatedAtNano)
  analyticsEventCreatedAtNano AS create_at_nano, endpoint.endpointId AS endpoint_id, endpoint.endpointName AS asset,
  incidentEventType AS event_type,
  CASE incidentEventType
    WHEN 'NewPublisherProduct' THEN coalesce(organizationPublisherProducts.publisher.publisherName,
         CAST(organizationPublisherProducts.publisher.publisherId AS VARCHAR), 'Error')
    WHEN 'NewPublisherOperatingSystem' THEN coalesce(organizationPublisherOperatingSystems.publisher.publisherName,
         CAST(organizationPublisherOperatingSystems.publisher.publisherId AS VARCHAR), 'Error')
    ELSE coalesce(endpoint.endpointEndpointExternalReferences.endpointExternalReferencesExternalReference
                  .externalReferenceExternalId, 'Error') END AS publisher,
  coalesce(CASE incidentEventType
    WHEN 'NewPublisherProduct' THEN organizationPublisherProducts.product.productName
    WHEN 'NewPublisherOperatingSystem' THEN organizationPublisherOperatingSystems.operatingSystem.operatingSystemName
    ELSE endpoint.endpointOperatingSystem.operatingSystemName END, 'Error') AS product,
  analyticsEventCreatedAt AS created_at_milli, analyticsEventUpdatedAt AS updated_at_milli,
  make_timestamp(analyticsEventCreatedAt * 1000) AS h_created_at,
  make_timestamp(analyticsEventUpdatedAt * 1000) AS h_updated_at
FROM agent_events
WHERE incidentEventType IN ('NewPublisherProduct', 'NewPublisherOperatingSystem', 'NewEndpoint', 'EndpointRemoved')
"""

IMPERSONATIONS_SQL = """
SELECT DISTINCT ON (analyticsEventCreatedAtNano)
  analyticsEventCreatedAtNano AS create_at_nano, endpoint.endpointId AS endpoint_id, endpoint.endpointName AS asset,
  incidentEventType AS event_type, publisherProductProcesses.productName AS victim_process,
  parentProcess.processName AS src_parent_process, process.processName AS src_process,
  attributes.attributeExternalId AS src_user, 'N/A' AS status,
  analyticsEventCreatedAt AS created_at_milli, analyticsEventUpdatedAt AS updated_at_milli,
  make_timestamp(analyticsEventCreatedAt * 1000) AS h_created_at,
  make_timestamp(analyticsEventUpdatedAt * 1000) AS h_updated_at
FROM agent_events WHERE incidentEventType = 'ImpersonationAttempt'
"""

INCIDENT_VIEW_SQL = f"""
SELECT create_at_nano, endpoint_id, asset, cve, event_type, vulnerability_v3_base_score,
       make_timestamp(created_at_milli * 1000) AS created_at, make_timestamp(updated_at_milli * 1000) AS updated_at,
       CASE WHEN vulnerability_v3_base_score <= 3.9 THEN 'Low' WHEN vulnerability_v3_base_score <= 6.9 THEN 'Medium'
            WHEN vulnerability_v3_base_score <= 8.9 THEN 'High' ELSE 'Critical' END AS cvss_band
FROM ({INCIDENTS_SQL})
"""

MITIGATION_TIME_VIEW_SQL = f"""
SELECT create_at_nano, endpoint_id, endpoint_hash, cve, cvss, event_type AS detected_event_type,
       event_type AS mitigated_event_type, threat_level_id, vulnerability_v3_exploitability_level,
       vulnerability_v3_base_score, patch_id, created_at_milli AS mitigated_at_milli, mitigated_event_detected_at,
       (created_at_milli - mitigated_event_detected_at) / 3600000.0 AS mitigation_time_hours
FROM ({INCIDENTS_SQL})
WHERE event_type = 'MitigatedVulnerability' AND mitigated_event_detected_at > 0
"""

_GROUP_OF_ASSET = """
CASE WHEN hk LIKE '%NORTE%' THEN 'NORTE' WHEN hk LIKE '%SUR%' THEN 'SUR' WHEN hk LIKE '%ANDES%' THEN 'ANDES'
     WHEN hk LIKE '%COSTA%' THEN 'COSTA' ELSE 'OTHER' END
"""

_HOST_KEY_OF_ASSET = "CASE WHEN asset IS NULL OR asset = '' THEN 'UNKNOWN' ELSE upper(split_part(asset, '.', 1)) END"

MEAN_TIME_TO_REMEDIATE_SQL = f"""
WITH i AS ({INCIDENTS_SQL}),
m AS (SELECT {_HOST_KEY_OF_ASSET} AS hk, (created_at_milli - mitigated_event_detected_at) / 3600000.0 AS h
      FROM i WHERE event_type = 'MitigatedVulnerability' AND mitigated_event_detected_at > 0)
SELECT {_GROUP_OF_ASSET} AS group_name, count(*) AS mitigations, avg(h) AS mean_hours, median(h) AS median_hours
FROM m GROUP BY 1
"""

DAILY_DETECTION_TREND_SQL = f"""
WITH i AS ({INCIDENTS_SQL}),
g AS (SELECT CAST(make_timestamp(created_at_milli * 1000) AS DATE) AS day, {_HOST_KEY_OF_ASSET} AS hk, event_type FROM i)
SELECT day, {_GROUP_OF_ASSET} AS group_name,
       count(*) FILTER (WHERE event_type = 'DetectedVulnerability') AS detected,
       count(*) FILTER (WHERE event_type = 'MitigatedVulnerability') AS mitigated
FROM g GROUP BY 1, 2
"""

REMEDIATION_STACK_SQL = f"""
SELECT endpoint_id, endpoint_hash, asset, cve, nullif(cvss, 'Error') AS severity, product AS product_name,
       event_type, patch_id, make_timestamp(created_at_milli * 1000) AS created_at,
       make_timestamp(updated_at_milli * 1000) AS updated_at
FROM ({INCIDENTS_SQL}) WHERE event_type IN {{types}}
UNION ALL
SELECT endpoint_id, endpoint_hash, asset, cve, sensitivity_level_name, product_name, 'DetectedActive', patchid,
       created_at, updated_at
FROM ({ACTIVE_VULNS_SQL})
"""

MITIGATION_PERFORMANCE_SQL = REMEDIATION_STACK_SQL.replace("{types}", "('MitigatedVulnerability')")
MITIGATION_DETECTION_ACTIVE_SQL = REMEDIATION_STACK_SQL.replace("{types}", VULN_TYPES)

INCIDENTS_BY_GROUP_SQL = f"""
SELECT i.create_at_nano, i.endpoint_id, i.endpoint_hash, i.asset, m.groupname, m.groupid, i.cve, i.cvss,
       i.event_type, i.created_at_milli
FROM ({INCIDENTS_SQL}) i JOIN ({MEMBERSHIPS_SQL}) m ON i.endpoint_hash = m.endpoint_hash
"""

EVENT_COUNTS_BY_TYPE_SQL = """
SELECT incidentEventType AS event_type, count(DISTINCT analyticsEventCreatedAtNano) AS events
FROM agent_events
WHERE analyticsEventCreatedAtNano > 1717200000000000000 AND analyticsEventCreatedAtNano < 1719792000000000000
GROUP BY 1
"""

NEW_SOFTWARE_BY_PUBLISHER_SQL = f"""
SELECT CAST(date_trunc('month', make_timestamp(created_at_milli * 1000)) AS DATE) AS month, publisher,
       count(*) AS events
FROM ({ASSET_EVENTS_SQL}) WHERE event_type = 'NewPublisherProduct' GROUP BY 1, 2
"""

HIGH_WATER_MARK_SQL = """
WITH t(table_name, types) AS (VALUES
  ('incident', ['DetectedVulnerability', 'MitigatedVulnerability']),
  ('asset_events', ['NewPublisherProduct', 'NewPublisherOperatingSystem', 'NewEndpoint', 'EndpointRemoved']),
  ('impersonations', ['ImpersonationAttempt'])),
c AS (SELECT t.table_name,
        coalesce((SELECT max(analyticsEventCreatedAtNano) FROM agent_events
                  WHERE list_contains(t.types, incidentEventType)
                    AND analyticsEventCreatedAtNano <= 1735689600000000000), 1640995200000000000) AS cursor_nano
      FROM t)
SELECT table_name, cursor_nano, make_timestamp(cursor_nano // 1000) AS cursor_time FROM c
"""

KEYSET_PAGE_SQL = f"""
SELECT DISTINCT analyticsEventCreatedAtNano AS create_at_nano, incidentEventType AS event_type,
       endpoint.endpointId AS endpoint_id
FROM agent_events
WHERE incidentEventType IN {VULN_TYPES} AND analyticsEventCreatedAtNano > 1719705600000000000
ORDER BY create_at_nano LIMIT 500
"""

QUARANTINE_SQL = f"""
SELECT analyticsEventCreatedAtNano AS create_at_nano, incidentEventType AS event_type,
       reason IS NOT NULL AS rejected, reason
FROM (SELECT *, CASE
  WHEN incidentEventType IS NULL OR incidentEventType NOT IN ('DetectedVulnerability', 'MitigatedVulnerability',
       'NewPublisherProduct', 'NewPublisherOperatingSystem', 'NewEndpoint', 'EndpointRemoved',
       'ImpersonationAttempt') THEN 'unknown type'
  WHEN endpoint.endpointId IS NULL THEN 'missing endpoint'
  WHEN incidentEventType IN {VULN_TYPES}
       AND vulnerability.vulnerabilityExternalReference.externalReferenceExternalId IS NULL THEN 'missing cve'
  END AS reason FROM agent_events)
"""

APPROX_HOSTS_PER_CVE_SQL = """
SELECT vulnerability.vulnerabilityExternalReference.externalReferenceExternalId AS cve,
       count(DISTINCT endpoint.endpointId) AS hosts, count(DISTINCT analyticsEventCreatedAtNano) AS detections
FROM agent_events
WHERE incidentEventType = 'DetectedVulnerability'
  AND vulnerability.vulnerabilityExternalReference.externalReferenceExternalId IS NOT NULL
GROUP BY 1
"""

MITIGATION_TIME_REPORT_SQL = f"""
WITH i AS (
  SELECT DISTINCT ON (analyticsEventCreatedAtNano) analyticsEventCreatedAtNano AS nano,
         endpoint.endpointId AS endpoint_id, endpoint.endpointName AS asset,
         vulnerability.vulnerabilityExternalReference.externalReferenceExternalId AS cve,
         vulnerability.vulnerabilitySensitivityLevel.sensitivityLevelName AS severity,
         incidentEventType AS event_type, analyticsEventCreatedAt AS created
  FROM agent_events
  WHERE incidentEventType IN {VULN_TYPES}
    AND vulnerability.vulnerabilityExternalReference.externalReferenceExternalId IS NOT NULL
    AND endpoint.endpointId IN (SELECT endpointId FROM agent_endpoints))
SELECT m.endpoint_id, m.asset, m.cve, m.severity, m.nano AS mitigation_nano, d.nano AS detection_nano,
       m.created AS mitigation_date, d.created AS detection_date,
       (m.created - d.created) / 86400000.0 AS mitigation_time
FROM i m JOIN i d ON m.endpoint_id = d.endpoint_id AND m.cve = d.cve
WHERE m.event_type = 'MitigatedVulnerability' AND d.event_type = 'DetectedVulnerability'
"""

CLEAN_REPORT_DATA_SQL = """
WITH v AS (
  SELECT endpoint.endpointHash AS endpoint_hash,
         vulnerability.vulnerabilityExternalReference.externalReferenceExternalId AS cve,
         endpoint.endpointName AS asset,
         CASE WHEN operatingSystem IS NOT NULL THEN operatingSystem.operatingSystemName
              WHEN product IS NOT NULL THEN translate(product.productName, ',;', '') ELSE '' END AS product_name,
         createdAt
  FROM open_vulns)
SELECT DISTINCT ON (endpoint_hash, cve) endpoint_hash, cve, asset, product_name,
       make_timestamp(createdAt * 1000) AS created_at,
       count(*) OVER (PARTITION BY endpoint_hash, cve) AS rows
FROM v ORDER BY endpoint_hash, cve, createdAt NULLS FIRST, asset NULLS FIRST, product_name NULLS FIRST
"""

VULNS_PER_ENDPOINT_SQL = """
SELECT e.endpointId AS endpoint_id, e.endpointHash AS endpoint_hash,
       (SELECT count(*) FROM open_vulns v WHERE v.endpoint.endpointId = e.endpointId) AS vuln_rows,
       coalesce((SELECT len(b.serverResponseObject) FROM patch_buckets b WHERE b.endpointHash = e.endpointHash), 0)
         AS patch_rows
FROM agent_endpoints e
"""

STALE_ENDPOINTS_SQL = """
SELECT endpointId AS endpoint_id, endpointName AS endpoint_name, alive,
       make_timestamp(updatedAt * 1000) AS last_contact,
       CAST(floor((1735689600000 - updatedAt) / 86400000.0) AS BIGINT) AS days_since_contact
FROM agent_endpoints WHERE NOT alive OR updatedAt < 1735689600000 - 2592000000
"""

VULNERABILITY_AGE_BUCKETS_SQL = """
WITH x AS (SELECT endpoint.endpointId AS e, vulnerability.vulnerabilityExternalReference.externalReferenceExternalId AS c,
                  CAST(floor((1735689600000 - min(createdAt)) / 86400000.0) AS BIGINT) AS age
           FROM open_vulns GROUP BY 1, 2)
SELECT CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180' ELSE '181+' END
         AS bucket, count(*) AS exposures
FROM x GROUP BY 1
"""

_LATEST_EPSS = """
SELECT DISTINCT ON (cve) cve, epss, percentile, CAST(score_date AS DATE) AS score_date
FROM epss_scores ORDER BY cve, score_date DESC
"""

EPSS_PRIORITIZED_SQL = f"""
WITH l AS ({_LATEST_EPSS}),
x AS (SELECT vulnerability.vulnerabilityExternalReference.externalReferenceExternalId AS cve,
             count(DISTINCT endpoint.endpointId) AS endpoints
      FROM open_vulns GROUP BY 1)
SELECT l.cve, l.epss, l.percentile, l.score_date, x.endpoints
FROM l JOIN x ON l.cve = x.cve ORDER BY epss DESC, endpoints DESC, cve LIMIT 100
"""

ENDPOINT_RISK_PROFILE_SQL = f"""
WITH l AS ({_LATEST_EPSS}),
v AS (SELECT endpoint.endpointId AS endpoint_id,
             vulnerability.vulnerabilityExternalReference.externalReferenceExternalId AS cve,
             bool_or(coalesce(vulnerability.vulnerabilitySensitivityLevel.sensitivityLevelName = 'Critical', false))
               AS critical
      FROM open_vulns GROUP BY 1, 2),
p AS (SELECT v.endpoint_id, count(v.cve) AS cves, count(v.cve) FILTER (WHERE v.critical) AS critical_cves,
             max(l.epss) AS max_epss
      FROM v LEFT JOIN l ON v.cve = l.cve GROUP BY 1),
g AS (SELECT endpointId, count(DISTINCT groupId) AS groups FROM group_members GROUP BY 1)
SELECT e.endpointId AS endpoint_id, e.endpointName AS endpoint_name, coalesce(p.cves, 0) AS cves,
       coalesce(p.critical_cves, 0) AS critical_cves, p.max_epss,
       coalesce((SELECT len(b.serverResponseObject) FROM patch_buckets b WHERE b.endpointHash = e.endpointHash), 0)
         AS pending_patches,
       coalesce(g.groups, 0) AS groups
FROM agent_endpoints e LEFT JOIN p ON p.endpoint_id = e.endpointId LEFT JOIN g ON g.endpointId = e.endpointId
"""

PATCHES_SQL = """
WITH n AS (SELECT b.endpointHash AS endpoint_hash, b.endpointName AS asset, x AS node
           FROM patch_buckets b, unnest(b.serverResponseObject) AS t(x)),
f AS (SELECT endpoint_hash, asset, node.aggregationId AS patch_name, node.aggregationAggregations AS c FROM n),
g AS (SELECT *,
        list_filter(c, lambda y: contains(y.aggregationName, 'sensitivityLevelRanks'))[-1].aggregationId AS sl,
        list_filter(c, lambda y: contains(y.aggregationName, 'sensitivityLevelNames'))[-1].aggregationId AS sn,
        list_filter(c, lambda y: contains(y.aggregationName, 'patchDescriptions'))[-1].aggregationId AS de,
        list_filter(c, lambda y: contains(y.aggregationName, 'patchReleaseDates'))[-1].aggregationId AS rd,
        list_filter(flatten(list_transform(list_filter(c, lambda y: contains(y.aggregationName, 'externalReferenceIds')),
                    lambda y: y.aggregationAggregations)), lambda z: contains(z.aggregationName, 'patchIds')) AS l3
      FROM f)
SELECT endpoint_hash, asset, patch_name, TRY_CAST(l3[-1].aggregationId AS BIGINT) AS patchid,
       coalesce(sl, '') AS severity_level, coalesce(sn, '') AS severity_name, coalesce(de, '') AS description,
       CASE WHEN length(rd) = 13 AND TRY_CAST(rd AS BIGINT) IS NOT NULL THEN make_timestamp(CAST(rd AS BIGINT) * 1000)
            ELSE TIMESTAMP '2025-01-01 00:00:00' END AS patch_release_date,
       coalesce(list_filter(flatten(list_transform(l3, lambda z: z.aggregationAggregations)),
                lambda w: contains(w.aggregationName, 'externalReferenceSourceIds'))[-1].aggregationId, '') AS patch_id,
       length(rd) = 13 AND TRY_CAST(rd AS BIGINT) IS NOT NULL AS from_data
FROM g
"""

PENDING_PATCH_SUMMARY_SQL = f"""
SELECT patch_name, count(DISTINCT endpoint_hash) AS endpoints, max(TRY_CAST(severity_level AS INTEGER)) AS severity_rank,
       max(patch_release_date) FILTER (WHERE from_data) AS latest_release
FROM ({PATCHES_SQL}) GROUP BY patch_name
ORDER BY severity_rank DESC NULLS LAST, endpoints DESC, patch_name
"""

PATCH_BACKLOG_SQL = f"""
SELECT severity_name, count(DISTINCT endpoint_hash) AS endpoints, count(*) AS patches,
       count(DISTINCT patch_name) AS distinct_patches,
       min(patch_release_date) FILTER (WHERE from_data) AS oldest_release
FROM ({PATCHES_SQL}) GROUP BY severity_name
"""

APPS_SQL = """
SELECT product.productName AS appname, CAST(product.productId AS VARCHAR) AS productid,
       publisherProductHash AS publisherhash, scores.sensitivityLevel.sensitivityLevelName AS risklevel,
       scores.score AS riskscore,
       coalesce(list_filter(scores.impactRiskFactors, lambda f: contains(f.riskFactorTerm, 'HighVulnerabilityCVSS'))[-1]
                .riskFactorTerm, '') AS vulriskfactor,
       coalesce(list_filter(scores.impactRiskFactors, lambda f: contains(f.riskFactorTerm, 'HighPredictedAttackSurface'))[-1]
                .riskFactorTerm, '') AS predictedattacksurface,
       coalesce(list_filter(scores.exploitabilityRiskFactors, lambda f: contains(f.riskFactorDescription, '#has_patch'))[-1]
                .riskFactorDescription, '') AS patch,
       coalesce(list_filter(scores.exploitabilityRiskFactors,
                            lambda f: contains(f.riskFactorDescription, '#new_vulnerability_published'))[-1]
                .riskFactorDescription, '') AS vulexploit,
       make_timestamp(updatedAt * 1000) AS productupdatedat
FROM app_scores
"""

_PATCHABLE = "(SELECT publisherProductHash FROM software_versions WHERE list_contains(hashtags, '#has_patch'))"

APPS_PER_RISK_LEVEL_SQL = f"""
SELECT false AS patchable_only,
       count(*) FILTER (WHERE risklevel = 'Low') AS low, count(*) FILTER (WHERE risklevel = 'Medium') AS medium,
       count(*) FILTER (WHERE risklevel = 'High') AS high
FROM ({APPS_SQL})
UNION ALL
SELECT true, count(*) FILTER (WHERE risklevel = 'Low'), count(*) FILTER (WHERE risklevel = 'Medium'),
       count(*) FILTER (WHERE risklevel = 'High')
FROM ({APPS_SQL}) WHERE publisherhash IN {_PATCHABLE}
"""

APPS_BY_RISK_PAGE_SQL = f"""
SELECT publisherhash, appname, riskscore, position FROM (
  SELECT publisherhash, appname, riskscore,
         CAST(row_number() OVER (ORDER BY riskscore DESC NULLS LAST, publisherhash) AS INTEGER) AS position
  FROM ({APPS_SQL}) WHERE risklevel = 'High')
WHERE position > 20 AND position <= 70 ORDER BY position
"""

PATCHABLE_APPS_SQL = f"""
SELECT publisherhash, appname, productid, risklevel, riskscore FROM ({APPS_SQL})
WHERE risklevel IN ('High', 'Medium') AND publisherhash IN {_PATCHABLE}
"""

TASKS_SQL = """
SELECT DISTINCT ON (analyticsEventUpdatedAtNano)
  analyticsEventUpdatedAtNano AS updateatnano, analyticsEventCreatedAtNano AS createatnano,
  endpoint.endpointId AS endpoint_id, task.taskId AS task_id, task.automation.automationId AS automation_id,
  coalesce(task.automation.automationName, '') AS automation_name, endpoint.endpointHash AS endpoint_hash,
  endpoint.endpointName AS asset, task.taskType.taskTypeName AS task_type,
  coalesce(task.publisher.publisherName, '') AS publisher_name,
  coalesce(CASE WHEN contains(task.taskType.taskTypeName, 'ApplyPublisherOperatingSystemVersionsPatchs')
                THEN task.operatingSystem.operatingSystemName ELSE task.product.productName END, '') AS path_or_product,
  coalesce(task.patch.patchName, '') AS patch_name,
  CASE WHEN contains(task.taskType.taskTypeName, 'RunScript') THEN task.taskStatus.taskStatusName
       WHEN contains(task.taskType.taskTypeName, 'Activate') THEN task.taskType.taskTypeName
       WHEN patchPackages.actionStatus.actionStatusName IS NOT NULL AND patchPackages.statusMessage IS NOT NULL
         THEN patchPackages.actionStatus.actionStatusName ELSE '' END AS action_status,
  CASE WHEN contains(task.taskType.taskTypeName, 'RunScript') OR contains(task.taskType.taskTypeName, 'Activate')
         THEN ''
       WHEN patchPackages.actionStatus.actionStatusName IS NOT NULL AND patchPackages.statusMessage IS NOT NULL
         THEN replace(translate(patchPackages.statusMessage, chr(13) || '"', ''), chr(10), '>>')
       ELSE '' END AS message_status,
  CASE WHEN task.user.userFirstName IS NOT NULL AND task.user.userLastName IS NOT NULL
       THEN task.user.userFirstName || ' ' || task.user.userLastName ELSE '' END AS username,
  coalesce(task.automation.automationOrganizationTeam.organizationTeamName, '') AS team,
  coalesce(task.automationRun.automationRunSequence, '') AS run_sequence,
  coalesce(endpoint.endpointStatus.endpointStatusName, '') AS asset_status,
  make_timestamp(analyticsEventCreatedAt * 1000) AS hcreateat,
  make_timestamp(analyticsEventUpdatedAt * 1000) AS hupdateat
FROM task_events
"""

_RUNS = """
SELECT DISTINCT ON (analyticsEventCreatedAtNano) analyticsEventCreatedAtNano AS run,
       task.automation.automationId AS automation_id, task.taskStatus.taskStatusName AS state,
       analyticsEventCreatedAt AS created
FROM task_events ORDER BY analyticsEventCreatedAtNano, analyticsEventUpdatedAtNano DESC
"""

AUTOMATION_OUTCOMES_SQL = f"""
WITH r AS ({_RUNS})
SELECT automation_id, count(*) AS runs, count(*) FILTER (WHERE state = 'Succeeded') AS succeeded,
       count(*) FILTER (WHERE state = 'Failed') AS failed, count(*) FILTER (WHERE state = 'Canceled') AS canceled,
       count(*) FILTER (WHERE state IS NULL OR state NOT IN ('Succeeded', 'Failed', 'Canceled')) AS open,
       CASE WHEN count(*) FILTER (WHERE state IN ('Succeeded', 'Failed')) > 0 THEN
         count(*) FILTER (WHERE state = 'Succeeded') / count(*) FILTER (WHERE state IN ('Succeeded', 'Failed'))
       END AS success_rate
FROM r WHERE automation_id IS NOT NULL GROUP BY 1
"""

WAITING_AUTOMATIONS_SQL = f"""
WITH r AS ({_RUNS})
SELECT automation_id, count(*) AS waiting_runs FROM r
WHERE automation_id IS NOT NULL AND state = 'Waiting'
  AND created >= 1735689600000 - 604800000 AND created <= 1735689600000
GROUP BY 1
"""

PENDING_REBOOTS_SQL = """
WITH r AS (SELECT endpoint.endpointId AS endpoint_id, min(analyticsEventUpdatedAt) AS since
           FROM task_events WHERE patchPackages.actionStatus.actionStatusName = 'PendingReboot' GROUP BY 1)
SELECT r.endpoint_id, e.endpointName AS hostname, make_timestamp(r.since * 1000) AS pending_reboot_since,
       CAST(floor((1735689600000 - r.since) / 86400000.0) AS BIGINT) AS days_pending
FROM r LEFT JOIN agent_endpoints e ON e.endpointId = r.endpoint_id
"""

TASK_PURGE_SQL = f"""
SELECT updateatnano, createatnano, automation_id, hcreateat FROM ({TASKS_SQL}) t
WHERE NOT coalesce(hcreateat > TIMESTAMP '2024-12-01 00:00:00' AND (
  coalesce((SELECT task.taskStatus.taskStatusName FROM task_events x
            WHERE x.analyticsEventUpdatedAtNano = t.updateatnano LIMIT 1) = 'Waiting', false)
  OR coalesce(automation_id = 8001, false)), false)
"""

EPSS_DAILY_LOAD_SQL = """
SELECT DISTINCT CAST(score_date AS DATE) AS score_date, cve, epss, percentile FROM epss_scores
WHERE score_date IN ('2024-12-29', '2024-12-30', '2024-12-31')
"""

BACKFILL_WINDOWS_SQL = f"""
WITH w AS (SELECT i AS window_index,
                  TIMESTAMP '2024-07-01 00:00:00' + to_days(30 * i) AS lo,
                  least(TIMESTAMP '2024-07-01 00:00:00' + to_days(30 * (i + 1)), TIMESTAMP '2025-01-01 00:00:00') AS hi
           FROM range(7) t(i)),
e AS (SELECT DISTINCT analyticsEventCreatedAtNano AS k FROM agent_events
      WHERE incidentEventType IN {VULN_TYPES}
        AND analyticsEventCreatedAtNano > 1719792000000000000 AND analyticsEventCreatedAtNano < 1735689600000000000)
SELECT CAST(w.window_index AS INTEGER) AS window_index, w.lo AS window_start, w.hi AS window_end,
       (SELECT count(*) FROM e WHERE e.k >= epoch_us(w.lo) * 1000 AND e.k < epoch_us(w.hi) * 1000) AS events
FROM w ORDER BY window_index
"""
