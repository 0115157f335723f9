"""The fact kept up to date by batches, stable row ids, and drift by content."""

from __future__ import annotations

from collections import Counter

import pytest
from exposure.operators.reports import count_drift


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _counts(spark, *rows):
    return spark.createDataFrame(rows, "hostname string, cve_id string, severity string, status string, rows long")


def test_drift_by_content_finds_changed_rows_of_equal_number(spark):
    endpoints = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "endpointId long, endpointHash string")
    stored = spark.createDataFrame([(1, "x"), (1, "y"), (2, "x"), (3, None)], "endpoint_id long, v string")
    remote = spark.createDataFrame([(1, "y"), (1, "x"), (2, "z"), (3, None)], "endpoint_id long, v string")
    assert count_drift(endpoints, stored, remote).count() == 0
    assert [r.endpoint_id for r in count_drift(endpoints, stored, remote, content=["v"]).collect()] == [2]
