"""Reference SQL (DuckDB dialect) for the reconciliation of scanner and agent findings."""

_HOST_KEY = "CASE WHEN {c} IS NULL OR {c} = '' THEN 'UNKNOWN' ELSE upper(split_part({c}, '.', 1)) END"

_GROUP = """CASE WHEN hostname LIKE '%NORTE%' THEN 'NORTE' WHEN hostname LIKE '%SUR%' THEN 'SUR'
     WHEN hostname LIKE '%ANDES%' THEN 'ANDES' WHEN hostname LIKE '%COSTA%' THEN 'COSTA' ELSE 'OTHER' END"""

# Scanner side: recent asset rows x findings x CVE pieces; agent side: incidents of inventory endpoints.
SIDES_SQL = f"""
s AS (
  SELECT {_HOST_KEY.format(c='a.hostname[1]')} AS hostname,
         regexp_replace(p.piece, '^\\s+|\\s+$', '', 'g') AS cve_id,
         CAST(f.severity_default_id AS VARCHAR) AS severity, f.vulnerability_state AS status
  FROM scanner_assets a JOIN scanner_findings f ON f.asset_uuid = a.id,
       unnest(string_split(coalesce(f.cve, 'N/A'), ',')) AS p(piece)
  WHERE CAST(a.last_seen AS TIMESTAMPTZ) >= TIMESTAMPTZ '{{lo}}+00'
    AND CAST(a.last_seen AS TIMESTAMPTZ) <= TIMESTAMPTZ '{{as_of}}+00'
    {{scanner_filter}}),
ev AS (
  SELECT DISTINCT ON (analyticsEventCreatedAtNano) endpoint.endpointId AS endpoint_id,
         vulnerability.vulnerabilityExternalReference.externalReferenceExternalId AS cve_id,
         vulnerability.vulnerabilitySensitivityLevel.sensitivityLevelName AS severity,
         incidentEventType AS status
  FROM agent_events WHERE incidentEventType IN ('DetectedVulnerability', 'MitigatedVulnerability')
    {{agent_filter}}),
a AS (
  SELECT {_HOST_KEY.format(c='e.endpointName')} AS hostname, ev.cve_id, ev.severity, ev.status
  FROM ev JOIN agent_endpoints e ON e.endpointId = ev.endpoint_id)
"""


def _sides(lo: str = "2024-12-02 00:00:00", as_of: str = "2025-01-01 00:00:00",
           scanner_filter: str = "", agent_filter: str = "") -> str:
    return SIDES_SQL.format(lo=lo, as_of=as_of, scanner_filter=scanner_filter, agent_filter=agent_filter)


UNIFIED_FACT_SQL = f"""
WITH {_sides()},
j AS (
  SELECT coalesce(s.hostname, a.hostname) AS hostname, coalesce(s.cve_id, a.cve_id) AS cve_id,
         coalesce(s.severity, a.severity) AS severity,
         CASE WHEN s.hostname IS NOT NULL AND a.hostname IS NOT NULL THEN 'BOTH'
              WHEN s.hostname IS NOT NULL THEN 'SCANNER_ONLY' ELSE 'AGENT_ONLY' END AS source_detection,
         coalesce(s.status, a.status) AS status
  FROM s FULL OUTER JOIN a ON s.hostname = a.hostname AND s.cve_id = a.cve_id)
SELECT hostname, cve_id, severity, source_detection, status, {_GROUP} AS group_name FROM j
"""

SECURITY_GAP_SQL = f"""
SELECT hostname, cve_id, severity, source_detection FROM ({UNIFIED_FACT_SQL})
"""

MITIGATION_KPI_SQL = f"""
SELECT DATE '2025-01-01' AS snapshot_date, group_name, count(*) AS total_detected,
       count(*) FILTER (WHERE lower(status) IN ('mitigated', 'fixed', 'patched', 'resolved')) AS total_resolved,
       CAST(round(100.0 * count(*) FILTER (WHERE lower(status) IN ('mitigated', 'fixed', 'patched', 'resolved'))
                  / count(*), 2) AS DECIMAL(5, 2)) AS mitigation_percentage
FROM ({UNIFIED_FACT_SQL}) GROUP BY group_name
"""

COVERAGE_GAP_SQL = f"""
WITH f AS ({UNIFIED_FACT_SQL}),
h AS (SELECT group_name, hostname,
             bool_or(source_detection = 'SCANNER_ONLY') AND NOT bool_or(source_detection <> 'SCANNER_ONLY') AS blind
      FROM f GROUP BY 1, 2)
SELECT f.group_name,
       count(*) FILTER (WHERE source_detection = 'BOTH') AS both_rows,
       count(*) FILTER (WHERE source_detection = 'SCANNER_ONLY') AS scanner_only_rows,
       count(*) FILTER (WHERE source_detection = 'AGENT_ONLY') AS agent_only_rows,
       count(DISTINCT f.hostname) AS hosts,
       (SELECT count(*) FROM h WHERE h.group_name = f.group_name AND h.blind) AS agent_blind_hosts
FROM f GROUP BY f.group_name
"""

NO_CVE_COUNTS_SQL = f"""
SELECT severity, count(*) AS findings FROM ({UNIFIED_FACT_SQL})
WHERE cve_id IS NULL OR cve_id = 'N/A' GROUP BY severity
"""


EXPOSURE_BY_GROUP_SEVERITY_SQL = f"""
SELECT group_name, severity,
       count(*) FILTER (WHERE source_detection = 'BOTH') AS both_rows,
       count(*) FILTER (WHERE source_detection = 'SCANNER_ONLY') AS scanner_only_rows,
       count(*) FILTER (WHERE source_detection = 'AGENT_ONLY') AS agent_only_rows,
       count(*) AS total_rows
FROM ({UNIFIED_FACT_SQL}) GROUP BY group_name, severity
"""


def _kpi_before(day: str, lo: str) -> str:
    stamp = f"TIMESTAMPTZ '{day}+00'"
    fact = f"""
WITH {_sides(lo=lo, as_of=day, scanner_filter=f"AND CAST(f.first_found AS TIMESTAMPTZ) < {stamp}",
             agent_filter=f"AND analyticsEventCreatedAt < epoch_ms({stamp})")},
j AS (
  SELECT coalesce(s.hostname, a.hostname) AS hostname, coalesce(s.status, a.status) AS status
  FROM s FULL OUTER JOIN a ON s.hostname = a.hostname AND s.cve_id = a.cve_id)
SELECT {_GROUP} AS group_name, status FROM j"""
    return f"""
SELECT DATE '{day[:10]}' AS snapshot_date, group_name,
       CAST(round(100.0 * count(*) FILTER (WHERE lower(status) IN ('mitigated', 'fixed', 'patched', 'resolved'))
                  / count(*), 2) AS DECIMAL(5, 2)) AS mitigation_percentage
FROM ({fact}) GROUP BY group_name"""


MITIGATION_EVOLUTION_SQL = " UNION ALL ".join(
    f"({_kpi_before(day, lo)})" for day, lo in (
        ("2024-10-01 00:00:00", "2024-09-01 00:00:00"),
        ("2024-11-01 00:00:00", "2024-10-02 00:00:00"),
        ("2024-12-01 00:00:00", "2024-11-01 00:00:00"),
        ("2025-01-01 00:00:00", "2024-12-02 00:00:00"),
    )) + " ORDER BY snapshot_date, group_name"

UNIFIED_FACT_COPIES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY hostname, cve_id, severity, source_detection, status, group_name) AS copy
FROM ({UNIFIED_FACT_SQL})
"""
