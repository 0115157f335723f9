"""Severity bands, names and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scanner severity ids and their names.
SCANNER_SEVERITY_NAMES = {4: "Critical", 3: "High", 2: "Medium", 1: "Low", 0: "Info"}


def cvss_band(score: Column) -> Column:
    """CVSS band with inclusive upper bounds; a NULL score is banded Critical."""
    return (
        F.when(score <= 3.9, "Low")
        .when(score <= 6.9, "Medium")
        .when(score <= 8.9, "High")
        .otherwise("Critical")
    )


def scanner_severity_name(severity_id: Column) -> Column:
    """Name of a scanner severity id; NULL stays NULL, unknown ids too."""
    expr = None
    for sid, name in SCANNER_SEVERITY_NAMES.items():
        expr = (F.when(severity_id == sid, name) if expr is None
                else expr.when(severity_id == sid, name))
    return expr
