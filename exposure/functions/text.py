"""Text clean-up profiles applied to free-text fields before they are stored.

The stored tables feed CSV exports and dashboards, so separators and line
breaks inside values are replaced or removed, per field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lf_to_marker(col: Column) -> Column:
    return F.regexp_replace(col, "\n", ">>")


def scrub(col: Column, profile: str) -> Column:
    """Apply one named clean-up profile.

    Profiles:

    * ``vuln_product``      drop commas and semicolons
    * ``vuln_summary``      LF -> '>>'; drop CR, commas, semicolons, single and double quotes
    * ``incident_summary``  commas and semicolons -> '|'; drop CR and LF
    * ``task_description``  comma -> space; LF -> '>>'; drop CR and double quotes
    * ``task_message``      LF -> '>>'; drop CR and double quotes
    * ``inventory_name``    comma -> space
    * ``inventory_publisher_fallback``  drop commas
    * ``inventory_version`` comma -> dot
    """
    if profile == "vuln_product":
        return F.translate(col, ",;", "")
    if profile == "vuln_summary":
        return _lf_to_marker(F.translate(col, "\r,;'\"", ""))
    if profile == "incident_summary":
        return F.translate(col, ",;\r\n", "||")
    if profile == "task_description":
        return _lf_to_marker(F.translate(col, ",\r\"", " "))
    if profile == "task_message":
        return _lf_to_marker(F.translate(col, "\r\"", ""))
    if profile == "inventory_name":
        return F.translate(col, ",", " ")
    if profile == "inventory_publisher_fallback":
        return F.translate(col, ",", "")
    if profile == "inventory_version":
        return F.translate(col, ",", ".")
    raise ValueError(f"unknown clean-up profile: {profile}")


def advisory_link(base_url: str, vulnerability_id: Column, cve: Column) -> Column:
    """Link to a vulnerability's advisory page: base URL, vulnerability id, '/', CVE.

    NULL when either part is missing, so a broken link is never stored.
    """
    return F.concat(F.lit(base_url), vulnerability_id.cast("string"), F.lit("/"), cve)


def person_name(first: Column, last: Column) -> Column:
    """'First Last', or '' when either part is missing."""
    return F.when(first.isNotNull() & last.isNotNull(), F.concat_ws(" ", first, last)).otherwise(F.lit(""))
