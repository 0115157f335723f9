"""Values of single columns against expectations written by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from exposure.operators import normalize as nz
from exposure.operators.identity import resolve_identities
from exposure.plans.sync import run_sync
from exposure.session import work_dir

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_task_times_come_from_the_millisecond_fields(spark, tiny):
    raw = spark.read.parquet(f"{tiny}/task_events.parquet").limit(1).select(
        "*").withColumn("analyticsEventCreatedAt", F.lit(1_704_067_200_123)) \
        .withColumn("analyticsEventUpdatedAt", F.lit(1_704_067_201_456))
    row = nz.normalize_tasks(raw).select(F.col("hcreateat").cast("string"), F.col("hupdateat").cast("string")).first()
    assert tuple(row) == ("2024-01-01 00:00:00.123", "2024-01-01 00:00:01.456")


def test_patch_ids_survive_a_reference_node_without_children(spark):
    leaf = "struct<aggregationName string, aggregationId string>"
    three = f"struct<aggregationName string, aggregationId string, aggregationAggregations array<{leaf}>>"
    two = f"struct<aggregationName string, aggregationId string, aggregationAggregations array<{three}>>"
    one = f"struct<aggregationName string, aggregationId string, aggregationAggregations array<{two}>>"
    schema = f"endpointHash string, endpointName string, serverResponseObject array<{one}>".replace(" string", ": string")
    schema = schema.replace("endpointHash: string", "endpointHash string").replace("endpointName: string", "endpointName string")
    schema = schema.replace("aggregationAggregations array", "aggregationAggregations: array")
    references = [("externalReferenceIds", "CVE-1", [("patchIds", "77", [("externalReferenceSourceIds", "9")])]),
                  ("externalReferenceIds", "CVE-2", None)]
    raw = spark.createDataFrame([("h1", "host", [("patches", "KB1", references)])], schema)
    rows = nz.flatten_patch_buckets(raw, AS_OF).collect()
    assert len(rows) == 1
    assert "77" in [str(v) for v in rows[0].asDict().values()]


def test_the_audit_log_keeps_whole_error_texts(spark, tiny):
    text = "first line\n" + "x" * 2000 + "\nlast line"

    def fail():
        raise ValueError(text)

    audit = run_sync(spark, tiny, work_dir(spark, "audit"), "scanner", steps={"broken": fail})
    assert any(text in str(r.asDict()) or text in "".join(map(str, r)) for r in audit.collect())


def test_impact_factors_keep_the_first_score_of_a_term_as_text(spark):
    raw = spark.createDataFrame(
        [(1, "web", ([("exposed", 7.5), ("server", 3.0), ("exposed", 1.0)],)), (2, "idle", (None,))],
        "endpointId long, endpointName string, "
        "endpointScores struct<impactRiskFactors: array<struct<riskFactorTerm: string, riskFactorScore: double>>>")
    assert sorted(map(tuple, nz.impact_factors(raw).collect())) == [(1, "web", "exposed", "7.5"), (1, "web", "server", "3.0")]


def test_group_lists_pair_by_position_up_to_the_shortest(spark):
    packed = spark.createDataFrame([("g", "a|b", "1|2|3", "x||z")],
                                   "groupname string, hostnames string, endpoint_ids string, endpoint_hashes string")
    assert [tuple(r) for r in nz.unpack_group_lists(packed).orderBy("position").collect()] == [
        ("g", 1, "a", 1, "x"), ("g", 2, "b", 2, "")]


def test_machines_link_through_host_names_and_shared_addresses(spark):
    endpoints = spark.createDataFrame([(1, "web01.corp.example"), (2, "db02"), (3, None)], "endpointId long, endpointName string")
    assets = spark.createDataFrame(
        [("s1", ["WEB01"], None, ["10.0.0.5"]), ("s2", None, ["files.corp.example"], ["10.0.0.5"]), ("s3", [""], None, None)],
        "id string, hostname array<string>, fqdn array<string>, ipv4 array<string>")
    groups = {r.label: (r.component, r.size) for r in resolve_identities(endpoints, assets).collect()}
    assert groups == {"agent:1": ("agent:1", 3), "scanner:s1": ("agent:1", 3), "scanner:s2": ("agent:1", 3),
                      "agent:2": ("agent:2", 1), "agent:3": ("agent:3", 1), "scanner:s3": ("scanner:s3", 1)}
