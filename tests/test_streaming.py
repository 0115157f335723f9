"""Streams store each event once across restarts, replays and late arrivals."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from exposure.schemas import RAW_DDL
from exposure.session import work_dir
from exposure.streaming import run_incident_stream, run_task_state_stream


def _feed_parts(spark, tiny, name, key, parts):
    """Split a raw table into files that arrive one after another, later files
    repeating some earlier rows (replays) and carrying older keys (late rows)."""
    df = spark.read.schema(RAW_DDL[name]).parquet(f"{tiny}/{name}.parquet")
    ordered = df.withColumn("_b", F.pmod(F.xxhash64(key), F.lit(parts)))
    return df, [ordered.where(F.col("_b") == i).drop("_b") for i in range(parts)]


def test_incident_stream_restarts_without_loss_or_repeats(spark, tiny):
    root = work_dir(spark, "test-incident-stream")
    feed = f"{root}/feed"
    full, parts = _feed_parts(spark, tiny, "agent_events", "analyticsEventCreatedAtNano", 3)
    for i, part in enumerate(parts):
        part.unionByName(parts[0].limit(5)).write.parquet(f"{feed}/part={i}")
        os.makedirs(feed, exist_ok=True)
        wh = run_incident_stream(spark, f"{feed}/*", f"{root}/tables", f"{root}/checkpoint")
    wh = run_incident_stream(spark, f"{feed}/*", f"{root}/tables", f"{root}/checkpoint")
    log = wh.read("incident_log")
    expected = (full.where(F.col("incidentEventType").isin("DetectedVulnerability", "MitigatedVulnerability"))
                .select("analyticsEventCreatedAtNano").distinct().count())
    assert log.count() == expected
    assert log.select("create_at_nano").distinct().count() == expected


def test_task_state_keeps_newest_version(spark, tiny):
    root = work_dir(spark, "test-task-stream")
    feed = f"{root}/feed"
    full, parts = _feed_parts(spark, tiny, "task_events", "analyticsEventUpdatedAtNano", 3)
    for i, part in enumerate(reversed(parts)):
        part.write.parquet(f"{feed}/part={i}")
        wh = run_task_state_stream(spark, f"{feed}/*", f"{root}/tables", f"{root}/checkpoint")
    got = {r.createatnano: r.updateatnano for r in wh.read("task_state").collect()}
    expected = {r[0]: r[1] for r in full.groupBy("analyticsEventCreatedAtNano")
                .agg(F.max("analyticsEventUpdatedAtNano")).collect()}
    assert got == expected


def test_a_batch_is_stored_only_while_its_tables_are_written(spark, tiny, monkeypatch):
    from exposure.operators import normalize as nz
    from exposure.sinks.warehouse import Warehouse
    from exposure.streaming import incidents

    root, read = work_dir(spark, "test-batch"), []
    normalize = nz.normalize_incidents
    monkeypatch.setattr(incidents, "work_dir", lambda _spark, label: f"{root}/{label}", raising=False)
    monkeypatch.setattr(nz, "normalize_incidents", lambda events: read.extend(events.inputFiles()) or normalize(events))
    feed = spark.read.schema(RAW_DDL["agent_events"]).parquet(f"{tiny}/agent_events.parquet")
    incidents.route_batch(feed, Warehouse(spark, f"{root}/tables"), nz.event_reject_rules())
    assert read and all("/event-batch/" in name for name in read)
    assert not os.path.exists(f"{root.removeprefix('file:')}/event-batch")
