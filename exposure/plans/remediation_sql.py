"""Reference SQL (DuckDB) of the exposure and remediation reports."""

from __future__ import annotations

EXPOSURE_PERIODS_SQL = """
WITH e AS (
  SELECT DISTINCT endpoint.endpointId AS endpoint_id,
         vulnerability.vulnerabilityExternalReference.externalReferenceExternalId AS cve,
         analyticsEventCreatedAtNano AS nano, incidentEventType = 'DetectedVulnerability' AS detected
  FROM agent_events WHERE incidentEventType IN ('DetectedVulnerability', 'MitigatedVulnerability')
), l AS (
  SELECT *, detected AND NOT lag(detected, 1, false) OVER w AS starts FROM e
  WHERE endpoint_id IS NOT NULL AND cve IS NOT NULL
  WINDOW w AS (PARTITION BY endpoint_id, cve ORDER BY nano)
), p AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY endpoint_id, cve ORDER BY nano) AS period FROM l
), g AS (
  SELECT endpoint_id, cve, period,
         make_timestamp(min(nano) FILTER (WHERE detected) // 1000) AS opened_at,
         make_timestamp(min(nano) FILTER (WHERE NOT detected) // 1000) AS closed_at,
         count(*) FILTER (WHERE detected) AS detections
  FROM p WHERE period > 0 GROUP BY ALL
)
SELECT *, (epoch_us(coalesce(closed_at, TIMESTAMP '2025-01-01')) - epoch_us(opened_at)) / 3.6e9 AS hours_open FROM g
"""

OPEN_EXPOSURE_TREND_SQL = f"""
WITH p AS ({EXPOSURE_PERIODS_SQL}),
d AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day)
SELECT day,
       count(*) FILTER (WHERE opened_at::DATE = day) AS opened,
       count(*) FILTER (WHERE opened_at::DATE = day AND period > 1) AS reopened,
       count(*) FILTER (WHERE closed_at::DATE = day) AS closed,
       count(*) FILTER (WHERE opened_at::DATE <= day AND (closed_at IS NULL OR closed_at::DATE > day)) AS open_at_end
FROM d LEFT JOIN p ON true GROUP BY day
"""

PATCH_IMPACT_RANKING_SQL = """
WITH r AS (
  SELECT endpoint.endpointId AS endpoint_id,
         vulnerability.vulnerabilityExternalReference.externalReferenceExternalId AS cve,
         patch.patchId AS patch_id, patch.patchName AS patch_name
  FROM open_vulns WHERE patch.patchId > 0
), f AS (
  SELECT *, count(DISTINCT patch_id) OVER (PARTITION BY endpoint_id, cve) AS fixes
  FROM r WHERE endpoint_id IS NOT NULL AND cve IS NOT NULL
), s AS (
  SELECT cve, arg_max(epss, score_date) AS epss FROM epss_scores GROUP BY cve
)
SELECT patch_id, min(patch_name) AS patch_name, count(DISTINCT (endpoint_id, f.cve)) AS exposures,
       count(DISTINCT (endpoint_id, f.cve)) FILTER (WHERE fixes = 1) AS only_fix,
       count(DISTINCT endpoint_id) AS endpoints, count(DISTINCT f.cve) AS cves, max(epss) AS max_epss
FROM f LEFT JOIN s ON f.cve = s.cve GROUP BY patch_id ORDER BY exposures DESC, patch_id
"""

UNVERIFIED_PATCHES_SQL = """
WITH v AS (
  SELECT DISTINCT analyticsEventCreatedAtNano AS run, analyticsEventUpdatedAtNano AS version,
         endpoint.endpointHash AS endpoint_hash, task.patch.patchName AS patch_name,
         task.taskStatus.taskStatusName AS status, analyticsEventUpdatedAt AS updated_at,
         patchPackages.actionStatus.actionStatusName AS action
  FROM task_events QUALIFY version = max(version) OVER (PARTITION BY run)
), p AS (
  SELECT DISTINCT endpointHash AS endpoint_hash, endpointName AS asset, node.aggregationId AS patch_name
  FROM (SELECT endpointHash, endpointName, unnest(serverResponseObject) AS node FROM patch_buckets)
)
SELECT endpoint_hash, patch_name, asset, count(*) AS runs, make_timestamp(max(updated_at) * 1000) AS last_success_at,
       bool_or(coalesce(action = 'PendingReboot', false)) AS reboot_pending
FROM v JOIN p USING (endpoint_hash, patch_name) WHERE status = 'Succeeded' GROUP BY ALL
"""

_HOST = "CASE WHEN {c} IS NULL OR {c} = '' THEN 'UNKNOWN' ELSE upper(split_part({c}, '.', 1)) END"

REMEDIATION_CONFLICTS_SQL = f"""
WITH f AS (
  SELECT asset_uuid, cve, last_found, coalesce(vulnerability_state IN ('OPEN', 'REOPENED'), false) AS open
  FROM scanner_findings QUALIFY last_found = max(last_found) OVER (PARTITION BY asset_uuid, plugin_id, cve)
), s AS (
  SELECT {_HOST.format(c='a.hostname[1]')} AS hostname, trim(p.piece) AS cve, bool_or(open) AS open,
         max(last_found) AS scanner_last_found
  FROM f JOIN scanner_assets a ON a.id = f.asset_uuid, unnest(string_split(f.cve, ',')) AS p(piece)
  WHERE trim(p.piece) != '' GROUP BY 1, 2
), v AS (
  SELECT endpoint.endpointId AS endpoint_id, analyticsEventCreatedAtNano AS nano,
         vulnerability.vulnerabilityExternalReference.externalReferenceExternalId AS cve,
         incidentEventType = 'DetectedVulnerability' AS open
  FROM agent_events WHERE incidentEventType IN ('DetectedVulnerability', 'MitigatedVulnerability')
  QUALIFY nano = max(nano) OVER (PARTITION BY endpoint_id, cve)
), a AS (
  SELECT {_HOST.format(c='e.endpointName')} AS hostname, cve, bool_or(open) AS open, max(nano) AS agent_last_event
  FROM v JOIN agent_endpoints e ON e.endpointId = v.endpoint_id GROUP BY 1, 2
)
SELECT hostname, cve, if(s.open, 'OPEN', 'FIXED') AS scanner_state, if(a.open, 'OPEN', 'FIXED') AS agent_state,
       scanner_last_found, agent_last_event
FROM s JOIN a USING (hostname, cve) WHERE s.open != a.open AND hostname != 'UNKNOWN'
"""

PATCH_ROLLOUT_LAG_SQL = """
WITH n AS (
  SELECT node.aggregationId AS patch_name, unnest(node.aggregationAggregations) AS child
  FROM (SELECT unnest(serverResponseObject) AS node FROM patch_buckets)
), t AS (
  SELECT patch_name, child.aggregationId AS text FROM n
  WHERE contains(child.aggregationName, 'patchReleaseDates') AND regexp_full_match(child.aggregationId, '[0-9]+')
), r AS (
  SELECT patch_name, min(CASE length(text) WHEN 10 THEN text::HUGEINT * 1000000 WHEN 13 THEN text::HUGEINT * 1000
                         WHEN 16 THEN text::HUGEINT WHEN 19 THEN text::HUGEINT // 1000 END) AS released
  FROM t GROUP BY 1 HAVING released IS NOT NULL
), v AS (
  SELECT DISTINCT analyticsEventCreatedAtNano AS run, analyticsEventUpdatedAtNano AS version, endpoint.endpointHash AS hash,
         task.patch.patchName AS patch_name, task.taskStatus.taskStatusName AS status, analyticsEventUpdatedAt * 1000 AS installed
  FROM task_events QUALIFY version = max(version) OVER (PARTITION BY run)
)
SELECT patch_name, make_timestamp(released::BIGINT) AS released_at, count(*) AS installs, count(DISTINCT hash) AS endpoints,
       make_timestamp(min(installed)) AS first_installed_at, median((installed - released)::DOUBLE) / 8.64e10 AS median_days
FROM v JOIN r USING (patch_name) WHERE status = 'Succeeded' GROUP BY patch_name, released
"""

OUTDATED_SOFTWARE_SQL = """
WITH r AS (
  SELECT endpoint.endpointId AS endpoint_id, publisherProductHash AS product_hash,
         replace(version.versionName, ',', '.') AS version
  FROM software_versions
), k AS (
  SELECT *, list_transform(string_split(regexp_replace(version, '([.]0+)+$', ''), '.'), lambda g: g::HUGEINT) AS place
  FROM r WHERE endpoint_id IS NOT NULL AND regexp_full_match(version, '[0-9]+([.][0-9]+)*')
), n AS (
  SELECT product_hash, min(version) AS newest_version, count(DISTINCT endpoint_id) AS newest_on, any_value(place) AS newest
  FROM (SELECT * FROM k QUALIFY place = max(place) OVER (PARTITION BY product_hash)) GROUP BY 1
), b AS (
  SELECT endpoint_id, product_hash, min(version) AS installed_version, any_value(place) AS place
  FROM (SELECT * FROM k QUALIFY place = max(place) OVER (PARTITION BY product_hash, endpoint_id)) GROUP BY 1, 2
)
SELECT endpoint_id, product_hash, installed_version, newest_version, newest_on FROM b JOIN n USING (product_hash) WHERE place < newest
"""
