"""Physical plan checks: filters reach the scan, columns are pruned, no Python UDF
or cartesian product appears in the jobs."""

from __future__ import annotations

import pytest

from exposure.operators.normalize import distinct_events
from exposure.plans import agent, scanner


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [agent.incidents_report, agent.keyset_page, agent.event_counts_by_type,
                                   
                                   scanner.severity_summary,
                                   agent.endpoint_risk_profile])
def test_no_python_udf_or_cartesian(spark, tiny, query):
    plan = _plan(query(spark, tiny))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_event_filters_and_pruning_reach_the_scan(spark, tiny):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    try:
        plan = _plan(agent.keyset_page(spark, tiny))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: ")[1].split("ReadSchema:")[0]
    assert "GreaterThan(analyticsEventCreatedAtNano,1719705600000000000)" in pushed
    assert "In(incidentEventType" in pushed
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.startswith("struct<analyticsEventCreatedAtNano:bigint,incidentEventType:string,"
                             "endpoint:struct<endpointId:bigint>>")


def test_incidents_are_dealt_by_key_before_they_are_combined(spark, tiny):
    plan = agent.incidents_report(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange hashpartitioning(create_at_nano"):]


def test_more_events_get_more_tasks_to_drop_copies(spark, monkeypatch):
    monkeypatch.setattr("exposure.session.ROWS_PER_TASK", 100)
    events = spark.range(5000).selectExpr("id AS nano", "uuid() AS text")
    distinct = distinct_events(events, "nano")
    assert "hashpartitioning(nano" in _plan(distinct) and distinct.rdd.getNumPartitions() == 50
