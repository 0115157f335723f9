"""Column functions on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from exposure.functions import (
    cvss_band,
    epoch_any_to_time,
    last_containing,
    nanos_to_ts,
    scrub,
)


def test_cvss_band_bounds(spark):
    df = spark.createDataFrame([(0.0,), (3.9,), (3.95,), (6.9,), (8.9,), (9.0,), (None,)], "s double")
    got = [r[0] for r in df.select(cvss_band(F.col("s"))).collect()]
    assert got == ["Low", "Low", "Medium", "Medium", "High", "Critical", "Critical"]


def test_epoch_unit_by_size(spark):
    df = spark.createDataFrame([(10_000_000_000,), (10_000_000_001,), (None,)], "v long")
    got = [r[0] for r in df.select(epoch_any_to_time(F.col("v"))).collect()]
    assert got[0] == dt.datetime(2286, 11, 20, 17, 46, 40)
    assert got[1] == dt.datetime(1970, 4, 26, 17, 46, 40, 1000)
    assert got[2] is None


def test_nanos_keep_microsecond_precision(spark):
    df = spark.createDataFrame([(1704233096079007905,)], "n long")
    assert df.select(nanos_to_ts(F.col("n"))).first()[0] == dt.datetime(2024, 1, 2, 22, 4, 56, 79007)


def test_scrub_profiles(spark):
    # Made-up summary text with every separator the profiles touch.
    text = 'a,b;c\r\nd "e" \'f\''
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(scrub(F.col("t"), "vuln_summary"), scrub(F.col("t"), "incident_summary"),
                    scrub(F.col("t"), "task_message"), scrub(F.col("t"), "inventory_version")).first()
    assert row[0] == "abc>>d e f"
    assert row[1] == "a|b|cd \"e\" 'f'"
    assert row[2] == "a,b;c>>d e 'f'"
    assert row[3] == "a.b;c\r\nd \"e\" 'f'"


def test_last_containing_picks_last_match(spark):
    df = spark.createDataFrame([([("x1", "1"), ("patchIds", "7"), ("patchIds", "9")],), ([],), (None,)],
                               "a array<struct<n:string,i:string>>")
    got = [r[0] for r in df.select(last_containing(F.col("a"), "n", "patchIds")["i"]).collect()]
    assert got == ["9", None, None]


def test_advisory_link_and_person_name(spark):
    from exposure.functions.text import advisory_link, person_name
    df = spark.createDataFrame([(12, "CVE-1", "Ana", "Diaz"), (None, "CVE-2", "Ana", None)],
                               "v long, c string, f string, l string")
    rows = df.select(advisory_link("https://advisories.example/v/", F.col("v"), F.col("c")),
                     person_name(F.col("f"), F.col("l"))).collect()
    assert [tuple(r) for r in rows] == [("https://advisories.example/v/12/CVE-1", "Ana Diaz"), (None, "")]
