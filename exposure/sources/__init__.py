"""Readers: stored Parquet tables, landed API pages, report CSVs, the EPSS feed, JDBC."""
from exposure.sources.pages import scan_agent_pages, scan_scanner_pages
from exposure.sources.tables import read_jdbc, read_raw

__all__ = [
    "read_jdbc",
    "read_raw",
    "scan_agent_pages",
    "scan_scanner_pages",
]
