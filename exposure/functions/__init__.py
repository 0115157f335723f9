"""Column expressions shared by the table jobs.

All are built from native Spark SQL functions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from exposure.functions.arrays import first_element, last_containing
from exposure.functions.scores import cvss_band, scanner_severity_name
from exposure.functions.text import advisory_link, person_name, scrub
from exposure.functions.time import (
    days_between,
    epoch_any_to_time,
    ms_to_ts,
    nanos_to_ts,
    to_nanos,
)

__all__ = [
    "advisory_link",
    "person_name",
    "cvss_band",
    "days_between",
    "epoch_any_to_time",
    "first_element",
    "last_containing",
    "ms_to_ts",
    "nanos_to_ts",
    "scanner_severity_name",
    "scrub",
    "to_nanos",
]
