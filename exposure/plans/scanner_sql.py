"""Reference SQL (DuckDB dialect) for the scanner reports and the unified inventory."""

# Current findings: the latest last_found per (asset, plugin, CVE text), assets still listed.
CURRENT_FINDINGS_SQL = """
SELECT * FROM (
  SELECT DISTINCT ON (asset_uuid, CAST(plugin_id AS VARCHAR), coalesce(cve, 'N/A'))
         asset_uuid, CAST(plugin_id AS VARCHAR) AS plugin_id, coalesce(cve, 'N/A') AS cve,
         coalesce(nullif(v3_base_score, 0), v2_base_score) AS cvss,
         CAST(severity_default_id AS VARCHAR) AS severity, plugin_name AS vulnerability_name,
         first_found, last_found, vulnerability_state AS state
  FROM scanner_findings
  ORDER BY asset_uuid, CAST(plugin_id AS VARCHAR), coalesce(cve, 'N/A'), last_found DESC,
           cvss DESC NULLS LAST, severity DESC NULLS LAST, vulnerability_name DESC NULLS LAST,
           first_found DESC NULLS LAST, state DESC NULLS LAST)
WHERE asset_uuid IN (SELECT id FROM scanner_assets)
"""

# Stored assets after loading every row: the latest last_seen per id wins.
STORED_ASSETS_SQL = """
SELECT DISTINCT ON (id) id AS asset_uuid,
       coalesce(CASE WHEN len(hostname) > 0 THEN hostname[1] END, CASE WHEN len(fqdn) > 0 THEN fqdn[1] END,
                'Unknown Host') AS hostname,
       ipv4[1] AS ip_address, operating_system[1] AS operating_system, last_seen
FROM scanner_assets
ORDER BY id, last_seen DESC NULLS LAST, hostname DESC NULLS LAST, ip_address DESC NULLS LAST,
         operating_system DESC NULLS LAST
"""

SEVERITY_SUMMARY_SQL = f"""
WITH c AS ({CURRENT_FINDINGS_SQL}),
n AS (SELECT CASE severity WHEN '4' THEN 'Critical' WHEN '3' THEN 'High' WHEN '2' THEN 'Medium'
                           WHEN '1' THEN 'Low' WHEN '0' THEN 'Info' END AS severity, cvss FROM c)
SELECT severity, count(*) AS findings, round(avg(cvss), 2) AS avg_cvss FROM n GROUP BY severity
ORDER BY CASE severity WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 WHEN 'Low' THEN 4 ELSE 5 END,
         severity NULLS LAST
"""

CRITICAL_OPEN_CVES_SQL = f"""
SELECT c.cve, c.vulnerability_name, c.cvss, a.hostname, count(DISTINCT c.asset_uuid) AS affected_assets
FROM ({CURRENT_FINDINGS_SQL}) c JOIN ({STORED_ASSETS_SQL}) a ON a.asset_uuid = c.asset_uuid
WHERE c.severity = '4' AND c.state = 'OPEN' AND c.cve <> 'N/A'
GROUP BY 1, 2, 3, 4
ORDER BY cvss DESC NULLS FIRST, affected_assets DESC, cve, vulnerability_name, hostname
"""

TOP_VULNERABLE_ASSETS_SQL = f"""
SELECT a.asset_uuid, a.hostname, count(c.asset_uuid) AS findings, round(avg(c.cvss), 2) AS avg_cvss
FROM ({STORED_ASSETS_SQL}) a LEFT JOIN ({CURRENT_FINDINGS_SQL}) c ON c.asset_uuid = a.asset_uuid
GROUP BY 1, 2 ORDER BY findings DESC, asset_uuid LIMIT 10
"""

UNIFIED_ASSETS_ROWS_SQL = f"""
SELECT coalesce(lower(trim(endpointName)), endpointHash, 'unknown') AS unified_asset_id, 'agent' AS source
FROM agent_endpoints
UNION ALL
SELECT coalesce(lower(trim(hostname)), ip_address, 'unknown'), 'scanner' FROM ({STORED_ASSETS_SQL})
"""

ASSETS_PER_SOURCE_SQL = f"""
SELECT source, count(*) AS assets FROM ({UNIFIED_ASSETS_ROWS_SQL}) GROUP BY source ORDER BY source
"""

ASSETS_IN_BOTH_SOURCES_SQL = f"""
SELECT unified_asset_id, string_agg(DISTINCT source, ', ' ORDER BY source) AS sources, count(*) AS rows
FROM ({UNIFIED_ASSETS_ROWS_SQL}) GROUP BY unified_asset_id HAVING count(DISTINCT source) > 1
ORDER BY unified_asset_id
"""

SCANNER_COVERAGE_BY_SUBNET_SQL = f"""
WITH a AS ({STORED_ASSETS_SQL}),
k AS (SELECT DISTINCT upper(split_part(endpointName, '.', 1)) AS key FROM agent_endpoints
      WHERE endpointName IS NOT NULL AND upper(split_part(endpointName, '.', 1)) <> ''),
t AS (SELECT CASE WHEN regexp_full_match(ip_address, '[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+')
                  THEN regexp_extract(ip_address, '^([0-9]+[.][0-9]+[.][0-9]+)[.]', 1) || '.0/24' END AS subnet,
             upper(split_part(hostname, '.', 1)) AS key FROM a)
SELECT subnet, count(*) AS scanner_assets,
       count(*) FILTER (WHERE t.key IS NULL OR t.key = '' OR t.key NOT IN (SELECT key FROM k)) AS scanner_only_assets
FROM t GROUP BY subnet
"""
