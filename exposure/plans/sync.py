"""Sync profiles: which stored tables a run reloads, and how.

A run is a sequence of Spark jobs over one warehouse. Each step is isolated:
a failed step is recorded, its changes are taken back and the run carries on. After the steps the
dashboard views are registered as temporary views and the run is audited
(one row per error, or a single 'No Errors' row).

Load modes per table:

* snapshot tables (endpoints, groups, memberships, apps) are replaced;
  the endpoints snapshot keeps the previous table when the input is empty;
* the status history is appended, partitioned by run date, and never cleared;
* key-only tables (attributes, risk factors, events) get a primary-key
  insert: only keys not yet stored, the first row of each key;
* the tasks table is month-partitioned: versions are appended, updates
  rewrite only the months of the runs they touch;
* keyed tables (active vulnerabilities, patches, scanner tables) are split into
  buckets by endpoint or asset, and a merge rewrites only the buckets it changes.

All tables that a run changes become current together at its end; a run that is
stopped leaves readers on the whole run before.
"""

from __future__ import annotations

import datetime as dt
import traceback
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.functions.time import to_millis, to_nanos, ts_literal
from exposure.operators import normalize as nz
from exposure.operators import reports as rp
from exposure.operators.incremental import DEFAULT_CURSOR_NANO, high_water_mark, refresh_waiting_tasks
from exposure.operators.merge import (
    insert_new,
    purge_tasks,
    replace_changed_endpoints,
    run_audit,
    tag_rejects,
    update_tasks,
    upsert_scanner_assets,
    upsert_scanner_findings,
)
from exposure.plans.agent import ACTIVE_COLUMNS, active_reject_rules
from exposure.plans.inputs import DEFAULT_AS_OF, Inputs
from exposure.session import materialize, run_concurrently, work_dir
from exposure.sinks.tables import export_csv
from exposure.sinks.warehouse import Warehouse

UTC = dt.timezone.utc
TASK_PARTITION = "created_month"


class AgentSync:
    """Load steps of the agent's tables into one warehouse.

    An event table that holds nothing yet starts ``history_months`` before ``as_of``
    (None: with the first event). With ``drift_by_content`` an endpoint whose open
    vulnerabilities changed is reloaded even if their number did not.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, warehouse: str,
                 as_of: dt.datetime = DEFAULT_AS_OF, history_months: int | None = None,
                 drift_by_content: bool = False):
        self.spark = spark
        self.drift_by_content = drift_by_content
        self.inputs = Inputs(spark, tables_dir)
        self.wh = Warehouse(spark, warehouse)
        self.as_of = as_of
        self.first_nano = (DEFAULT_CURSOR_NANO if history_months is None
                           else to_nanos(months_before(as_of, history_months)))

    # -- inventory
    def endpoints(self) -> None:
        """Inventory snapshot, status history and the key-only endpoint tables, written concurrently."""
        raw = self.inputs.agent_endpoints
        status = nz.endpoint_status(raw, self.as_of).withColumn("run_date", F.to_date("runtime"))
        run_concurrently(
            lambda: self.wh.overwrite("endpoints", nz.normalize_endpoints(raw), skip_if_empty=True),
            lambda: self.wh.append("endpoints_status", status, ["run_date"]),
            lambda: self.wh.insert_new("endpoint_attributes", nz.normalize_attributes(raw),
                                       ["endpoint_id", "attribute_name", "attribute_value"]),
            lambda: self.wh.insert_new("endpoint_exploitability_factors", nz.exploitability_factors(raw),
                                       ["endpoint_id", "risk_factor_term"]),
            lambda: self.wh.insert_new("endpoint_impact_factors", nz.impact_factors(raw),
                                       ["endpoint_id", "risk_factor_term"]),
        )

    def groups(self) -> None:
        i = self.inputs
        run_concurrently(
            lambda: self.wh.overwrite("groups", nz.normalize_groups(i.agent_groups, i.group_members)),
            lambda: self.wh.overwrite("endpoint_groups",
                                      nz.group_memberships(i.agent_groups, i.group_members,
                                                           i.agent_endpoints)))

    def software(self) -> None:
        """Overwrite the installed-software table and export it as a quoted CSV with a header."""
        self.wh.overwrite("software_inventory", nz.software_inventory(self.inputs.software_versions))
        export_csv(self.wh.read("software_inventory"), self.wh.path("software_inventory_csv"))

    def apps(self) -> None:
        self.wh.overwrite("apps", nz.normalize_apps(self.inputs.app_scores))

    # -- vulnerabilities and patches
    def _active_incoming(self) -> DataFrame:
        tagged = tag_rejects(nz.normalize_active_vulns(self.inputs.open_vulns), active_reject_rules())
        rejected = tagged.where(F.col("rejected")).select(*ACTIVE_COLUMNS, "reason")
        self.wh.overwrite("active_vulnerabilities_rejects", rejected)
        return tagged.where(~F.col("rejected")).select(*ACTIVE_COLUMNS)

    def vulnerabilities(self) -> None:
        """Full reload of the active vulnerabilities."""
        self.wh.create_keyed("active_vulnerabilities", self._active_incoming(), ["endpoint_id"])

    def active_vulnerabilities(self) -> None:
        """Reload only endpoints whose rows drifted from the stored ones."""
        stored = self.wh.read("active_vulnerabilities")
        incoming = self._active_incoming()
        if stored is None:
            self.wh.create_keyed("active_vulnerabilities", incoming, ["endpoint_id"])
            return
        changed = materialize(rp.count_drift(
            self.inputs.agent_endpoints, stored, incoming,
            content=ACTIVE_COLUMNS if self.drift_by_content else ()).select("endpoint_id"), "drifted-endpoints")
        self.wh.merge("active_vulnerabilities", changed,
                      lambda rows: replace_changed_endpoints(rows, incoming, changed))

    def patches(self) -> None:
        """Replace the pending patches of every endpoint in the answer, keep the others."""
        incoming = nz.flatten_patch_buckets(self.inputs.patch_buckets, self.as_of)
        stored = self.wh.read("patches")
        if stored is None:
            self.wh.create_keyed("patches", incoming, ["endpoint_hash"])
            return
        refreshed = self.inputs.patch_buckets.select(F.col("endpointHash").alias("endpoint_hash"))
        self.wh.merge("patches", refreshed,
                      lambda rows: replace_changed_endpoints(rows, incoming, refreshed, key="endpoint_hash"))

    # -- tasks
    # The tasks table is partitioned by the month its run was created; all
    # versions of a run share that month, so a change to a run touches one
    # partition and only the months of changed runs are rewritten.

    def _task_months(self, stored: DataFrame, runs: DataFrame) -> list:
        """Partition values holding any of the given runs (a bounded list of months)."""
        return [r[0] for r in stored.join(runs.select("createatnano").distinct(), "createatnano",
                                          "left_semi").select(TASK_PARTITION).distinct().collect()]

    def tasks(self, end: dt.datetime | None = None) -> None:
        """Append task versions newer than those loaded before (one write, committed as a whole),
        or only those of them before ``end``.

        The cursor is the version key, since an old run may change late. It is kept apart
        from the table, whose newest key also moves when single runs are refreshed.
        """
        version = F.col("analyticsEventUpdatedAtNano")
        fresh = self.inputs.task_events.where(version > F.lit(max(self.wh.cursor("tasks"), self.first_nano)))
        if end is not None:
            fresh = fresh.where(version < F.lit(to_nanos(end)))
        newest = self.wh.insert_new_events("tasks", nz.normalize_tasks(fresh), key="updateatnano",
                                           partition_key="createatnano", partition_col=TASK_PARTITION)
        self.wh.save_cursor("tasks", newest)

    def waiting_tasks(self, days: int = 7) -> None:
        """Re-read the last ``days`` days for recently waiting automations and update their runs."""
        stored = self.wh.read("tasks")
        if stored is None:
            return
        start = self.as_of - dt.timedelta(days=days)
        # On the raw column, so that the scan skips older files.
        incoming = nz.normalize_tasks(self.inputs.task_events.where(F.col("analyticsEventCreatedAt") >= to_millis(start)))
        lo = ts_literal(start)
        recent = stored.where(F.col("hcreateat") >= lo)
        self.wh.rewrite_partitions(
            "tasks", TASK_PARTITION, self._task_months(stored, recent),
            lambda part: refresh_waiting_tasks(part, incoming, self.as_of, days)
            .drop("stored_updateatnano"))

    def task_updates(self) -> None:
        """Apply late status changes from the feed to the stored runs they concern."""
        stored = self.wh.read("tasks")
        if stored is None:
            return
        incoming = nz.normalize_tasks(self.inputs.task_events)
        self.wh.rewrite_partitions(
            "tasks", TASK_PARTITION, self._task_months(stored, incoming),
            lambda part: update_tasks(part, incoming).drop("stored_updateatnano"))

    def purge_tasks(self, since: dt.datetime, automation_id: int | None = None) -> None:
        """Rewrite the tasks table without tasks created after ``since`` that are still
        waiting or belong to ``automation_id`` (only months after ``since`` change)."""
        stored = self.wh.read("tasks")
        if stored is None:
            return
        later = stored.where(F.col("hcreateat") > ts_literal(since))
        self.wh.rewrite_partitions("tasks", TASK_PARTITION, self._task_months(stored, later),
                                   lambda part: purge_tasks(part, since, automation_id))

    def reboot_audit(self) -> None:
        """Replace the daily audit of hosts waiting for a reboot."""
        i = self.inputs
        self.wh.overwrite("reboot_audit", rp.pending_reboots(i.task_events, i.agent_endpoints, self.as_of))

    # -- event feed
    def _events_since(self, table: str, types: tuple[str, ...], start: dt.datetime | None,
                      end: dt.datetime | None, saved_cursor: int | None = None) -> DataFrame:
        hi = to_nanos(end or self.as_of)
        if start is not None:
            lo = to_nanos(start)
        else:
            lo = high_water_mark(self.wh.read(table), "create_at_nano", upper=hi,
                                 default=self.first_nano)
            if saved_cursor is not None:
                lo = max(lo, saved_cursor)
        return nz.events_between(self._loadable_events(), lo, hi, types)

    def _loadable_events(self) -> DataFrame:
        """The feed minus rows that no table can store."""
        tagged = tag_rejects(self.inputs.agent_events, nz.event_load_reject_rules())
        return tagged.where(~F.col("rejected")).drop("reason", "rejected")

    def quarantine(self) -> None:
        """Store each flagged feed row since the last run once, with the first reason that applies."""
        key = F.col("analyticsEventCreatedAtNano")
        lo = max(self.wh.cursor("event_quarantine"), self.first_nano)
        feed = self.inputs.agent_events.where((key > F.lit(lo)) & (key < F.lit(to_nanos(self.as_of))))
        newest = feed.agg(F.max(key)).first()[0]
        flagged = tag_rejects(feed, nz.event_reject_rules()).where(F.col("rejected"))
        self.wh.insert_new("event_quarantine", flagged.select(
            key.alias("create_at_nano"), F.col("incidentEventType").alias("event_type"), "reason"),
            ["create_at_nano", "reason"])
        self.wh.save_cursor("event_quarantine", newest)

    def incident_window(self, lo_ns: int, hi_ns: int, *, include_lo: bool = True) -> None:
        """Load the incidents of one backfill window ``[lo, hi)`` (``(lo, hi)`` without ``include_lo``)."""
        key = F.col("analyticsEventCreatedAtNano")
        feed = self._loadable_events()
        lower = key >= F.lit(lo_ns) if include_lo else key > F.lit(lo_ns)
        ev = feed.where(F.col("incidentEventType").isin(list(nz.VULNERABILITY_TYPES))
                        & lower & (key < F.lit(hi_ns)))
        self.wh.insert_new_events("incident", nz.normalize_incidents(ev))

    def incidents(self, start: dt.datetime | None = None, end: dt.datetime | None = None) -> None:
        ev = self._events_since("incident", nz.VULNERABILITY_TYPES, start, end)
        self.wh.insert_new_events("incident", nz.normalize_incidents(ev))

    def asset_events(self, start: dt.datetime | None = None, end: dt.datetime | None = None) -> None:
        ev = self._events_since("asset_events", nz.ASSET_EVENT_TYPES, start, end)
        self.wh.insert_new_events("asset_events", nz.normalize_asset_events(ev))

    def impersonations(self) -> None:
        """Load attempts after the stored ones and after the saved cursor, whichever is later."""
        ev = self._events_since("impersonations", nz.IMPERSONATION_TYPES, None, None, self.wh.cursor("impersonations"))
        self.wh.save_cursor("impersonations", self.wh.insert_new_events("impersonations", nz.normalize_impersonations(ev)))

    # -- scanner
    def _upsert(self, name: str, incoming: DataFrame, upsert: Callable[[DataFrame | None], DataFrame]) -> None:
        """Upsert into a table keyed by asset; only buckets of incoming assets are rewritten."""
        if self.wh.read(name) is None:
            self.wh.create_keyed(name, upsert(None), ["asset_uuid"])
        else:
            self.wh.merge(name, incoming, upsert)

    def scanner(self) -> None:
        """Upsert scanner assets and findings; findings of vanished assets go."""
        i = self.inputs
        assets = nz.normalize_scanner_assets(i.scanner_assets)
        self._upsert("scanner_assets", assets, lambda rows: upsert_scanner_assets(rows, assets, self.as_of))
        known = self.wh.read("scanner_assets").select("asset_uuid")
        findings = nz.normalize_scanner_findings(i.scanner_findings)
        self._upsert("scanner_findings", findings,
                     lambda rows: upsert_scanner_findings(rows, findings, known, self.as_of))
        self.wh.overwrite("unified_assets",
                          rp.unified_assets(i.agent_endpoints, self.wh.read("scanner_assets"),
                                            self.as_of))

    # -- views
    def register_views(self) -> list[str]:
        """Register the dashboard views over the stored tables as temporary views."""
        views: dict[str, Callable[[], DataFrame | None]] = {}
        incident = self.wh.read("incident")
        active = self.wh.read("active_vulnerabilities")
        members = self.wh.read("endpoint_groups")
        endpoints_raw = self.inputs.agent_endpoints
        if incident is not None:
            views["incident_view"] = lambda: rp.incident_view(incident)
            views["mitigation_time_view"] = lambda: rp.mitigation_time_view(incident)
            if active is not None:
                views["mitigation_performance"] = lambda: rp.remediation_stack(incident, active)
                views["mitigation_detection_active"] = lambda: rp.remediation_stack(
                    incident, active, ("MitigatedVulnerability", "DetectedVulnerability"))
            if members is not None:
                views["incidents_by_group"] = lambda: rp.incidents_by_group(incident, members)
        if members is not None:
            views["endpoint_groups_view"] = lambda: rp.endpoint_groups_view(members, endpoints_raw)
        fact, history = self.wh.read("unified_fact"), self.wh.read("mitigation_history")
        if fact is not None:
            views["security_gap"] = lambda: fact.select("hostname", "cve_id", "severity", "source_detection")
        if history is not None:
            views["mitigation_evolution"] = lambda: history.select("snapshot_date", "group_name", "mitigation_percentage")
        for stored in ("reboot_audit", "unified_assets"):
            views[stored] = partial(self.wh.read, stored)
        registered = []
        for name, build in views.items():
            df = build()
            if df is not None:
                df.createOrReplaceTempView(name)
                registered.append(name)
        return registered


# Steps of each profile, in order.
PROFILES: dict[str, tuple[str, ...]] = {
    "initial": ("endpoints", "groups", "software", "tasks", "vulnerabilities", "patches", "quarantine", "incidents",
                "asset_events", "impersonations", "apps", "reboot_audit"),
    "all": ("endpoints", "groups", "vulnerabilities", "tasks", "patches", "quarantine", "incidents", "apps"),
    "refresh": ("endpoints", "groups", "software", "patches", "apps", "waiting_tasks", "reboot_audit"),
    "active": ("endpoints", "active_vulnerabilities"),
    "incremental": ("tasks", "quarantine", "incidents"),
    "scanner": ("scanner",),
}


def run_sync(spark: SparkSession, tables_dir: str, warehouse: str, profile: str, *,
             as_of: dt.datetime = DEFAULT_AS_OF, history_months: int | None = None,
             steps: dict[str, Callable[[], None]] | None = None) -> DataFrame:
    """Run one profile; returns the audit rows of the run (also appended to ``run_audit``).

    Its tables become current together when all steps are done.

    ``steps`` may override or add named steps (used to run a custom step list).
    """
    sync = AgentSync(spark, tables_dir, warehouse, as_of, history_months)
    actions: dict[str, Callable[[], None]] = {name: getattr(sync, name) for name in PROFILES[profile]}
    if steps:
        actions.update(steps)
    started = dt.datetime.now(UTC)
    errors: list[str] = []
    with sync.wh.release():
        for name, action in actions.items():
            try:
                with sync.wh.step():
                    action()
            except Exception as exc:  # a failed step is recorded; the run carries on
                errors.append(f"{name}: {type(exc).__name__}: {exc}")
                traceback.print_exc()
        ended = dt.datetime.now(UTC)
        run = spark.createDataFrame(
            [(uuid.uuid4().int >> 65, started.replace(tzinfo=None), ended.replace(tzinfo=None), errors,
              ",".join(actions))],
            "id LONG, starttime TIMESTAMP_NTZ, endtime TIMESTAMP_NTZ, errors ARRAY<STRING>, reports STRING")
        audit = run_audit(run.select("id", F.col("starttime").cast("timestamp").alias("starttime"),
                                     F.col("endtime").cast("timestamp").alias("endtime"),
                                     "errors", "reports"))
        sync.wh.append("run_audit", audit)
    sync.register_views()
    return sync.wh.read("run_audit")


def table_counts(wh: Warehouse, names: list[str]) -> DataFrame:
    """Rows per stored table (0 for tables not written), as one small frame."""
    frames = []
    for name in names:
        df = wh.read(name)
        count = F.lit(0).cast("long") if df is None else None
        if df is None:
            frames.append(wh.spark.range(1).select(F.lit(name).alias("table_name"),
                                                   count.alias("rows")))
        else:
            frames.append(df.agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(name).alias("table_name"), "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


_TABLES_OF = {
    "initial": ("endpoints", "endpoints_status", "endpoint_attributes", "groups", "endpoint_groups",
                "software_inventory", "tasks", "active_vulnerabilities", "patches", "incident",
                "asset_events", "impersonations", "apps", "reboot_audit"),
    "all": ("endpoints", "groups", "endpoint_groups", "active_vulnerabilities", "tasks", "patches",
            "incident", "apps"),
    "refresh": ("endpoints", "groups", "software_inventory", "patches", "apps", "tasks", "reboot_audit"),
    "active": ("endpoints", "active_vulnerabilities"),
    "incremental": ("tasks", "incident"),
    "scanner": ("scanner_assets", "scanner_findings", "unified_assets"),
}


def stored_rows(spark: SparkSession, warehouse: str, profile: str) -> DataFrame:
    """Rows of each table that a profile maintains, and of the audit log."""
    return table_counts(Warehouse(spark, warehouse), [*_TABLES_OF[profile], "run_audit"])


def sync_initial_load(spark: SparkSession, tables_dir: str, *, as_of: dt.datetime = DEFAULT_AS_OF,
                      history_months: int = 6) -> DataFrame:
    """First load of every agent table with the last months of events; rows per table."""
    root = work_dir(spark, "sync-initial")
    run_sync(spark, tables_dir, root, "initial", as_of=as_of, history_months=history_months)
    return stored_rows(spark, root, "initial")


def sync_all_reports(spark: SparkSession, tables_dir: str, *, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Reload all reports in one run; rows per table."""
    root = work_dir(spark, "sync-all")
    run_sync(spark, tables_dir, root, "all", as_of=as_of)
    return stored_rows(spark, root, "all")


def sync_refresh(spark: SparkSession, tables_dir: str, *, as_of: dt.datetime = DEFAULT_AS_OF,
                 days: int = 3) -> DataFrame:
    """Refresh inventory, patches, apps and waiting tasks ``days`` after a first load; rows per table."""
    root = work_dir(spark, "sync-refresh")
    earlier = as_of - dt.timedelta(days=days)
    first = AgentSync(spark, tables_dir, root, earlier, history_months=6)
    run_sync(spark, tables_dir, root, "initial", as_of=earlier, history_months=6,
             steps={"tasks": partial(first.tasks, earlier)})
    run_sync(spark, tables_dir, root, "refresh", as_of=as_of)
    return stored_rows(spark, root, "refresh")


def sync_incremental(spark: SparkSession, tables_dir: str, *, as_of: dt.datetime = DEFAULT_AS_OF,
                     days: int = 30) -> DataFrame:
    """Add the last ``days`` of task versions and incidents to an earlier load; rows per table."""
    root = work_dir(spark, "sync-incremental")
    earlier = as_of - dt.timedelta(days=days)
    first = AgentSync(spark, tables_dir, root, earlier)
    run_sync(spark, tables_dir, root, "incremental", as_of=earlier, steps={"tasks": partial(first.tasks, earlier)})
    run_sync(spark, tables_dir, root, "incremental", as_of=as_of)
    return stored_rows(spark, root, "incremental")


def sync_scanner(spark: SparkSession, tables_dir: str, *, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Upsert scanner assets and findings and rebuild the unified inventory; rows per table."""
    root = work_dir(spark, "sync-scanner")
    run_sync(spark, tables_dir, root, "scanner", as_of=as_of)
    return stored_rows(spark, root, "scanner")


def task_purge(spark: SparkSession, tables_dir: str, *, since: dt.datetime = dt.datetime(2024, 12, 1, tzinfo=UTC),
               automation_id: int | None = 8001) -> DataFrame:
    """The stored tasks table after deleting waiting or one automation's tasks created after ``since``."""
    sync = AgentSync(spark, tables_dir, work_dir(spark, "task-purge"))
    sync.tasks()
    sync.purge_tasks(since, automation_id)
    return sync.wh.read("tasks").select("updateatnano", "createatnano", "automation_id", "hcreateat")


def run_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit log after two runs of the 'active' profile.

    One row per run and error, or one 'No Errors' row for a clean run.
    """
    root = work_dir(spark, "audit")
    run_sync(spark, tables_dir, root, "active")
    return run_sync(spark, tables_dir, root, "active")


def months_before(moment: dt.datetime, months: int) -> dt.datetime:
    """The same day and time ``months`` calendar months earlier (clamped to month end)."""
    import calendar
    total = moment.year * 12 + (moment.month - 1) - months
    year, month = divmod(total, 12)
    day = min(moment.day, calendar.monthrange(year, month + 1)[1])
    return moment.replace(year=year, month=month + 1, day=day)


def backfill_incident_windows(spark: SparkSession, tables_dir: str, *,
                              end: dt.datetime = DEFAULT_AS_OF, months: int = 6,
                              days: int = 30) -> DataFrame:
    """First load of ``months`` months of incidents in consecutive ``days``-day windows.

    Windows are anchored at the start, the last one clipped at ``end``; inner
    seams are half-open and both outer bounds exclusive, so every event strictly
    inside the range is loaded exactly once. Returns the stored incidents
    counted per window.
    """
    from exposure.operators.incremental import assign_windows, window_counts

    start = months_before(end, months)
    sync = AgentSync(spark, tables_dir, work_dir(spark, "backfill"), end)
    width = dt.timedelta(days=days)
    lo, k = start, 0
    while lo < end:
        hi = min(lo + width, end)
        sync.incident_window(to_nanos(lo), to_nanos(hi), include_lo=k > 0)
        lo, k = hi, k + 1
    stored = sync.wh.read("incident")
    tagged = assign_windows(stored, "create_at_nano", start, end, days)
    return window_counts(spark, tagged, start, end, days)
