"""Load jobs: incremental loads add up to one full load, and repeating a load changes nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from exposure.plans.sync import AgentSync, run_sync
from exposure.session import work_dir

UTC = dt.timezone.utc


def _keys(df):
    return sorted(r[0] for r in df.select("create_at_nano").collect())


def test_incremental_incident_loads_equal_one_full_load(spark, tiny):
    split = AgentSync(spark, tiny, work_dir(spark, "test-inc-split"))
    split.incidents(end=dt.datetime(2024, 7, 1, tzinfo=UTC))
    first = split.wh.read("incident").count()
    split.incidents()
    split.incidents()
    full = AgentSync(spark, tiny, work_dir(spark, "test-inc-full"))
    full.incidents()
    got, expected = _keys(split.wh.read("incident")), _keys(full.wh.read("incident"))
    assert 0 < first < len(expected)
    assert got == expected and len(set(got)) == len(got)


def test_task_loads_are_idempotent(spark, tiny):
    sync = AgentSync(spark, tiny, work_dir(spark, "test-tasks"))
    sync.tasks()
    once = sorted(tuple(r) for r in sync.wh.read("tasks").collect())
    sync.tasks()
    sync.task_updates()
    again = sorted(tuple(r) for r in sync.wh.read("tasks").collect())
    assert once == again


def test_failed_step_is_audited_and_the_run_continues(spark, tiny):
    root = work_dir(spark, "test-audit")

    def broken() -> None:
        # A made-up failure, standing in for an unreachable source.
        raise RuntimeError("source unavailable")

    audit = run_sync(spark, tiny, root, "active", steps={"broken_step": broken})
    rows = audit.collect()
    assert len(rows) == 1 and rows[0].errors.startswith("broken_step: RuntimeError")
    endpoints = spark.read.parquet(f"{root}/endpoints")
    assert endpoints.count() > 0
    assert audit.where(F.col("errors") == "No Errors").count() == 0


def test_purge_and_reboot_audit_steps(spark, tiny):
    sync = AgentSync(spark, tiny, work_dir(spark, "test-purge"))
    sync.tasks()
    before = sync.wh.read("tasks")
    since = dt.datetime(2024, 12, 1, tzinfo=UTC)
    doomed = before.where((F.col("hcreateat") > F.lit(since.replace(tzinfo=None)))
                          & ((F.col("task_status") == "Waiting") | (F.col("automation_id") == 8001))).count()
    total = before.count()
    sync.purge_tasks(since, 8001)
    assert sync.wh.read("tasks").count() == total - doomed
    sync.reboot_audit()
    audit = sync.wh.read("reboot_audit")
    assert audit.columns == ["endpoint_id", "hostname", "pending_reboot_since", "days_pending"]


def test_month_scoped_task_updates_equal_whole_table_update(spark, tiny):
    from exposure.operators import normalize as nz
    from exposure.operators.merge import update_tasks

    sync = AgentSync(spark, tiny, work_dir(spark, "test-task-months"))
    tasks = nz.normalize_tasks(sync.inputs.task_events)
    stored = tasks.where(F.col("hupdateat") < F.lit(dt.datetime(2024, 10, 1)))
    sync.wh.insert_new_events("tasks", stored, key="updateatnano", partition_key="createatnano",
                              partition_col="created_month")
    sync.task_updates()
    got = sorted(tuple(r) for r in sync.wh.read("tasks").drop("created_month").select(*tasks.columns).collect())
    expected = sorted(tuple(r) for r in update_tasks(stored, tasks).select(*tasks.columns).collect())
    assert got == expected


def test_purge_that_empties_a_month(spark, tiny):
    sync = AgentSync(spark, tiny, work_dir(spark, "test-purge-all"))
    sync.tasks()
    since = dt.datetime(2024, 12, 1, tzinfo=UTC)
    sync.purge_tasks(since)
    sync.purge_tasks(since, None)
    left = sync.wh.read("tasks")
    assert left.where((F.col("hcreateat") > F.lit(dt.datetime(2024, 12, 1)))
                      & (F.col("task_status") == "Waiting")).count() == 0
    assert left.count() > 0


def test_incremental_runs_add_only_what_is_new(spark, tiny):
    root = work_dir(spark, "test-increment")
    half = dt.datetime(2024, 7, 1, tzinfo=UTC)
    first = AgentSync(spark, tiny, root, half)
    run_sync(spark, tiny, root, "incremental", as_of=half, steps={"tasks": lambda: first.tasks(half)})
    wh = first.wh
    tasks, cursor = wh.read("tasks").count(), wh.cursor("tasks")
    flagged = wh.read("event_quarantine").count()
    feed = spark.read.parquet(f"{tiny}/task_events.parquet").select("analyticsEventUpdatedAtNano",
                                                                  "analyticsEventCreatedAtNano").distinct()
    half_nano = int(half.timestamp()) * 10**9
    assert 0 < tasks == feed.where(F.col("analyticsEventUpdatedAtNano") < half_nano).count()
    assert cursor < half_nano
    for _ in range(2):
        audit = run_sync(spark, tiny, root, "incremental")
        assert wh.read("tasks").count() == feed.count() > tasks
    assert {r.errors for r in audit.collect()} == {"No Errors"}
    rejected = wh.read("event_quarantine")
    assert rejected.count() == rejected.distinct().count() >= flagged


def test_refreshing_waiting_tasks_does_not_hide_unread_versions(spark, tiny):
    root = work_dir(spark, "test-refresh-then-increment")
    AgentSync(spark, tiny, root).tasks(dt.datetime(2024, 12, 20, tzinfo=UTC))
    late = AgentSync(spark, tiny, root)
    late.waiting_tasks(days=30)
    late.tasks()
    runs = {r[0] for r in late.wh.read("tasks").select("createatnano").distinct().collect()}
    assert runs == {r[0] for r in late.inputs.task_events.select("analyticsEventCreatedAtNano").distinct().collect()}


def test_first_load_takes_the_given_months(spark, tiny):
    root = work_dir(spark, "test-first-load")
    audit = run_sync(spark, tiny, root, "initial", history_months=1)
    assert [r.errors for r in audit.collect()] == ["No Errors"]
    wh = AgentSync(spark, tiny, root).wh
    month = int(dt.datetime(2024, 12, 1, tzinfo=UTC).timestamp()) * 10**9
    first = wh.read("incident").agg(F.min("create_at_nano")).first()[0]
    assert month < first < month + 10 * 86_400 * 10**9
    assert wh.read("software_inventory").count() > 0 and wh.read("reboot_audit") is not None
