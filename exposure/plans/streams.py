"""Streaming loads over the raw feeds, run to completion and restarted once.

Each function streams a feed into a fresh warehouse with a checkpoint, then
starts the same query again from the checkpoint (a restart that must neither
lose nor repeat anything) and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposure.plans.inputs import Inputs
from exposure.session import work_dir
from exposure.streaming.incidents import INCIDENT_LOG_COLUMNS, run_incident_stream
from exposure.streaming.tasks import STATE_COLUMNS, run_task_state_stream


def _table_glob(tables_dir: str, name: str) -> str:
    """A path pattern matching one raw table, whether it is a single file or a folder.

    Streaming file sources take folders or patterns, not single files.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def incident_stream_ingest(spark: SparkSession, tables_dir: str, *, restarts: int = 1) -> DataFrame:
    """Vulnerability incidents stored once each by a restartable stream over the feed."""
    Inputs(spark, tables_dir)
    root = work_dir(spark, "incident-stream")
    feed = _table_glob(tables_dir, "agent_events")
    for _ in range(1 + restarts):
        wh = run_incident_stream(spark, feed, f"{root}/tables", f"{root}/checkpoint")
    return wh.read("incident_log").select(*INCIDENT_LOG_COLUMNS)


def task_state_stream(spark: SparkSession, tables_dir: str, *, restarts: int = 1) -> DataFrame:
    """Current state of every task run, kept by a restartable stream over task versions."""
    Inputs(spark, tables_dir)
    root = work_dir(spark, "task-stream")
    feed = _table_glob(tables_dir, "task_events")
    for _ in range(1 + restarts):
        wh = run_task_state_stream(spark, feed, f"{root}/tables", f"{root}/checkpoint")
    return wh.read("task_state").select(*STATE_COLUMNS)
