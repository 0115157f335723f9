"""Table maintenance functions on small hand-built tables, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from exposure.operators import merge as m
from exposure.sinks.warehouse import Warehouse
from exposure.session import work_dir

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 12, 15, tzinfo=UTC)
T1 = dt.datetime(2025, 1, 1, tzinfo=UTC)


def test_insert_new_keeps_stored_and_first_new(spark):
    stored = spark.createDataFrame([(1, "old")], "k long, v string")
    incoming = spark.createDataFrame([(1, "changed", 0), (2, "second", 2), (2, "first", 1), (3, None, 5)],
                                     "k long, v string, pos int")
    rows = m.insert_new(stored, incoming, ["k"], ["pos"]).orderBy("k").collect()
    assert [(r.k, r.v) for r in rows] == [(2, "first"), (3, None)]


def _assets(spark, rows):
    return spark.createDataFrame(rows, "asset_uuid string, hostname string, ip_address string, "
                                       "operating_system string, last_seen string")


def test_asset_upsert_overwrites_with_nulls_and_keeps_created(spark):
    first = m.upsert_scanner_assets(None, _assets(spark, [("a", "h1", "10.0.0.1", "linux", "2024-12-01")]), T0)
    second = m.upsert_scanner_assets(first, _assets(spark, [
        ("a", "h2", None, None, "2024-12-20"), ("a", "older", "x", "y", "2024-12-10"),
        ("b", "hb", None, None, None)]), T1)
    rows = {r.asset_uuid: r for r in second.collect()}
    assert (rows["a"].hostname, rows["a"].ip_address, rows["a"].operating_system) == ("h2", None, None)
    assert rows["a"].created_at == dt.datetime(2024, 12, 15) and rows["a"].updated_at == dt.datetime(2025, 1, 1)
    assert rows["b"].created_at == dt.datetime(2025, 1, 1)


def _findings(spark, rows):
    return spark.createDataFrame(rows, "asset_uuid string, plugin_id string, cve string, cvss double, "
                                       "severity string, vulnerability_name string, first_found string, "
                                       "last_found string, state string")


def test_finding_upsert_keeps_first_found_and_drops_unknown_assets(spark):
    ids = spark.createDataFrame([("a",)], "asset_uuid string")
    first = m.upsert_scanner_findings(None, _findings(spark, [
        ("a", "1", "N/A", 5.0, "2", "p", "2024-01-01", "2024-02-01", "OPEN")]), ids, T0)
    second = m.upsert_scanner_findings(first, _findings(spark, [
        ("a", "1", "N/A", 6.0, "3", "p", "2024-05-05", "2024-06-01", "FIXED"),
        ("gone", "1", "N/A", 1.0, "1", "p", "2024-01-01", "2024-01-02", "OPEN")]), ids, T1)
    rows = second.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.first_found, r.last_found, r.state, r.cvss) == ("2024-01-01", "2024-06-01", "FIXED", 6.0)


def _tasks(spark, rows):
    return spark.createDataFrame(rows, "createatnano long, updateatnano long, action_status string, "
                                       "task_status string, hcreateat timestamp, hupdateat timestamp, "
                                       "automation_id long")


def test_update_tasks_touches_only_newest_stored_version(spark):
    t = dt.datetime(2024, 1, 1)
    stored = _tasks(spark, [(1, 10, "Waiting", "Waiting", t, t, 5), (1, 20, "Running", "Running", t, t, 5),
                            (2, 30, "Running", "Running", t, t, None)])
    incoming = _tasks(spark, [(1, 40, "Succeeded", "Succeeded", t, t, 5), (1, 15, "Old", "Old", t, t, 5),
                              (2, 25, "Older", "Older", t, t, None), (9, 99, "Unknown", "Unknown", t, t, 1)])
    rows = {r.stored_updateatnano: r for r in m.update_tasks(stored, incoming).collect()}
    assert set(rows) == {10, 20, 30}
    assert (rows[20].updateatnano, rows[20].action_status) == (40, "Succeeded")
    assert (rows[10].updateatnano, rows[10].action_status) == (10, "Waiting")
    assert (rows[30].updateatnano, rows[30].action_status) == (30, "Running")


def test_replace_changed_endpoints(spark):
    stored = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], "endpoint_id long, v string")
    incoming = spark.createDataFrame([(1, "x"), (2, "c"), (4, "new")], "endpoint_id long, v string")
    changed = spark.createDataFrame([(1,), (3,)], "endpoint_id long")
    got = sorted(tuple(r) for r in m.replace_changed_endpoints(stored, incoming, changed).collect())
    assert got == [(1, "x"), (2, "c")]


def test_purge_null_tests_only_fail_themselves(spark):
    t_new, t_old = dt.datetime(2024, 12, 5), dt.datetime(2024, 11, 5)
    stored = _tasks(spark, [(1, 1, "", "Waiting", t_new, t_new, None), (2, 2, "", None, t_new, t_new, 7),
                            (3, 3, "", None, t_new, t_new, None), (4, 4, "", "Waiting", t_old, t_old, 7),
                            (5, 5, "", "Running", None, None, 7)])
    kept = m.purge_tasks(stored, dt.datetime(2024, 12, 1, tzinfo=UTC), 7)
    assert sorted(r.updateatnano for r in kept.collect()) == [3, 4, 5]


def test_run_audit_rows(spark):
    t = dt.datetime(2025, 1, 1)
    runs = spark.createDataFrame([(1, t, t, [], "a"), (2, t, t, ["x failed", "y failed"], "b")],
                                 "id long, starttime timestamp, endtime timestamp, errors array<string>, "
                                 "reports string")
    got = sorted((r.id, r.errors) for r in m.run_audit(runs).collect())
    assert got == [(1, "No Errors"), (2, "x failed"), (2, "y failed")]


def test_split_rejects_first_reason(spark):
    df = spark.createDataFrame([(None, None), (1, None), (2, "ok")], "id long, cve string")
    ok, bad = m.split_rejects(df, [("missing id", F.col("id").isNull()), ("missing cve", F.col("cve").isNull())])
    assert [r.id for r in ok.collect()] == [2]
    assert sorted((r.id or 0, r.reason) for r in bad.collect()) == [(0, "missing id"), (1, "missing cve")]


def test_replace_partitions_is_idempotent(spark):
    wh = Warehouse(spark, work_dir(spark, "test-partitions"))
    day = lambda d, v: spark.createDataFrame([(d, "CVE-1", v)], "score_date date, cve string, epss double")
    wh.replace_partitions("t", day(dt.date(2024, 12, 29), 0.1), ["score_date"])
    wh.replace_partitions("t", day(dt.date(2024, 12, 30), 0.2), ["score_date"])
    wh.replace_partitions("t", day(dt.date(2024, 12, 30), 0.3), ["score_date"])
    wh.replace_partitions("t", day(dt.date(2024, 12, 30), 0.3), ["score_date"])
    got = sorted((r.score_date, r.epss) for r in wh.read("t").collect())
    assert got == [(dt.date(2024, 12, 29), 0.1), (dt.date(2024, 12, 30), 0.3)]


def test_switch_keeps_readers_on_a_whole_version(spark):
    wh = Warehouse(spark, work_dir(spark, "test-switch"))
    wh.overwrite("t", spark.range(3))
    first = wh.read("t")
    wh.overwrite("t", spark.range(5))
    assert first.count() == 3 and wh.read("t").count() == 5


def test_evolving_append_reads_old_rows_with_nulls(spark):
    wh = Warehouse(spark, work_dir(spark, "test-evolve"))
    wh.append("t", spark.createDataFrame([(1, "a")], "k long, v string"))
    wh.append("t", spark.createDataFrame([(2, "b", "new")], "k long, v string, extra string"))
    table = wh.read("t")
    assert sorted(tuple(r) for r in table.select("k", "v", "extra").collect()) == [(1, "a", None), (2, "b", "new")]


def _months_of_keys(spark):
    """An event table of two months, with keys 1 and 2 in November and 3 in December."""
    wh = Warehouse(spark, work_dir(spark, "test-rewrite"))
    november, december = (int(dt.datetime(2024, m, 5, tzinfo=dt.timezone.utc).timestamp()) * 10**9 for m in (11, 12))
    rows = [(november, 1, "a"), (november + 1, 2, "b"), (december, 3, "c")]
    wh.insert_new_events("t", spark.createDataFrame(rows, "nano long, k long, v string"), "nano", partition_col="m")
    return wh, december


def _rows(wh):
    return sorted((r.k, r.v) for r in wh.read("t").collect())


def test_rewrite_partitions_touches_only_given_months(spark):
    wh, december = _months_of_keys(spark)
    before = set(wh.read("t").where("k = 3").inputFiles())
    wh.rewrite_partitions("t", "m", [dt.date(2024, 11, 1)], lambda part: part.withColumn("v", F.upper("v")))
    assert _rows(wh) == [(1, "A"), (2, "B"), (3, "c")]
    assert {r[0] for r in wh.read("t").where("k = 3").select(F.input_file_name()).collect()} <= before
    wh.rewrite_partitions("t", "m", [dt.date(2024, 12, 1)], lambda part: part.where(F.lit(False)))
    assert _rows(wh) == [(1, "A"), (2, "B")]
    later = spark.createDataFrame([(december + 7, 4, "d")], "nano long, k long, v string")
    wh.insert_new_events("t", later, "nano", partition_col="m")
    assert _rows(wh) == [(1, "A"), (2, "B"), (4, "d")]


def test_a_late_event_is_looked_up_in_bloom_filters(spark):
    wh = Warehouse(spark, work_dir(spark, "test-bloom"))
    start = int(dt.datetime(2024, 11, 5, tzinfo=UTC).timestamp()) * 10**9
    events = spark.range(20_000).select((F.col("id") * 1000 + start).alias("nano"), F.lit("old").alias("v"))
    wh.insert_new_events("t", events, "nano", partition_col="m")
    late = spark.createDataFrame([(start + 5000, "replayed"), (start + 5500, "late")], "nano long, v string")
    wh.insert_new_events("t", late, "nano", partition_col="m")
    assert wh.read("t").count() == 20_001 and [r.v for r in wh.read("t").where("v != 'old'").collect()] == ["late"]
    # Keys between stored ones, as in the lookup: their files are skipped, though the range covers them.
    for missing, rows_read in ((True, 0), (False, 20_000)):
        keys = [start + 1000 * n + (300 if missing else 0) for n in range(5, 30)]
        found = wh.read("t").where(F.col("nano").isin(keys))
        found.collect()
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        assert scan.metrics().apply("numOutputRows").value() == rows_read


def test_interrupted_rewrite_leaves_the_old_rows(spark, monkeypatch):
    wh, _ = _months_of_keys(spark)

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(wh.releases, "publish", stop)
        wh.rewrite_partitions("t", "m", [dt.date(2024, 11, 1), dt.date(2024, 12, 1)],
                              lambda part: part.withColumn("v", F.lit("new")))
    assert _rows(wh) == [(1, "a"), (2, "b"), (3, "c")]


def test_a_large_month_is_written_by_several_tasks(spark):
    wh = Warehouse(spark, work_dir(spark, "test-large-month"))
    first = 1_730_000_000_000_000_000
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        wh.insert_new_events("events", spark.range(200_000).select((F.col("id") + first).alias("create_at_nano"), F.uuid().alias("text")))
    finally:
        spark.conf.set(size, before)
    stored = wh.read("events")
    assert stored.count() == 200_000 and len(stored.inputFiles()) > 1
