"""Exposure periods and backlog on small histories with expectations written by hand."""

from __future__ import annotations

import datetime as dt

from exposure.operators import remediation as rm

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("analyticsEventCreatedAtNano long, incidentEventType string, endpoint struct<endpointId: long>, "
          "vulnerability struct<vulnerabilityExternalReference: struct<externalReferenceExternalId: string>>")


def _events(spark, *history):
    """Events (day of 2024 from 0, 'D' or 'M') of one endpoint and CVE."""
    start = 1_704_067_200
    kinds = {"D": "DetectedVulnerability", "M": "MitigatedVulnerability"}
    rows = [((start + int(day * 86_400)) * 1_000_000_000, kinds[kind], (1,), (("CVE-1",),)) for day, kind in history]
    return spark.createDataFrame(rows, SCHEMA)


def _periods(spark, *history):
    rows = rm.exposure_periods(rm.exposure_history(_events(spark, *history)), AS_OF).orderBy("period").collect()
    return [(r.period, r.opened_at.timetuple().tm_yday - 1, r.closed_at and r.closed_at.timetuple().tm_yday - 1,
             r.detections, r.hours_open) for r in rows]


def test_periods_go_on_across_weeks_and_count_recurrences(spark):
    # Out of order, a repeated event, a mitigation with nothing open, and gaps of several weeks.
    got = _periods(spark, (90, "D"), (2, "D"), (2, "D"), (1, "M"), (30, "D"), (60, "M"), (61, "M"), (300, "D"))
    assert got == [(1, 2, 60, 2, 58 * 24.0), (2, 90, None, 2, (366 - 90) * 24.0)]


def test_mitigations_alone_open_nothing(spark):
    assert _periods(spark, (1, "M"), (20, "M")) == []


def test_backlog_counts_what_was_open_before_the_first_day(spark):
    periods = rm.exposure_periods(rm.exposure_history(_events(spark, (0, "D"), (5, "M"), (5.5, "D"), (6, "M"), (6.5, "D"), (6.7, "M"))), AS_OF)
    days = rm.open_exposure_trend(periods, dt.date(2024, 1, 5), dt.date(2024, 1, 8)).orderBy("day").collect()
    assert [tuple(d)[1:] for d in days] == [(0, 0, 0, 1), (1, 1, 1, 1), (1, 1, 2, 0), (0, 0, 0, 0)]
