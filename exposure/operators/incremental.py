"""Incremental loads: cursors, backfill windows and late task status changes.

A cursor is one aggregated value (the table's latest key), so reading it on
the driver moves a single row. Window assignment is a column expression, so
a backfill scans the feed once however many windows it spans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.functions.time import nanos_to_ts, to_nanos, ts_literal
from exposure.operators.merge import update_tasks

# Cursor of an event table that holds nothing yet: 2022-01-01 00:00 UTC.
DEFAULT_CURSOR_NANO = 1_640_995_200_000_000_000


def high_water_mark(df: DataFrame | None, col: str, *, upper: int | None = None,
                    lower: int | None = None, default: int = DEFAULT_CURSOR_NANO) -> int:
    """Latest value of ``col`` that is ``<= upper`` (and ``> lower``), else ``default``."""
    if df is None:
        return default
    cond = F.lit(True)
    if upper is not None:
        cond = cond & (F.col(col) <= F.lit(upper))
    if lower is not None:
        cond = cond & (F.col(col) > F.lit(lower))
    value = df.agg(F.max(F.when(cond, F.col(col)))).first()[0]
    return default if value is None else int(value)


def cursor_rows(events: DataFrame, tables: dict[str, Sequence[str]], as_of: dt.datetime,
                default: int = DEFAULT_CURSOR_NANO) -> DataFrame:
    """One cursor row per event table, computed in one pass over the feed.

    ``tables`` maps a table name to its event types. The cursor is the latest
    nanosecond key of the table's events not after ``as_of``, else ``default``.
    """
    upper = to_nanos(as_of)
    key = F.col("analyticsEventCreatedAtNano")
    etype = F.col("incidentEventType")
    aggs = [F.max(F.when(etype.isin(list(types)) & (key <= F.lit(upper)), key)).alias(name)
            for name, types in tables.items()]
    wide = events.agg(*aggs)
    stacked = F.stack(F.lit(len(tables)), *[x for name in tables for x in (F.lit(name), F.col(name))])
    cursors = wide.select(stacked.alias("table_name", "cursor_nano"))
    value = F.coalesce(F.col("cursor_nano"), F.lit(default)).cast("long")
    return cursors.select("table_name", value.alias("cursor_nano"),
                          nanos_to_ts(value).alias("cursor_time"))


def window_bounds(spark: SparkSession, start: dt.datetime, end: dt.datetime,
                  days: int = 30) -> DataFrame:
    """Consecutive windows of ``days`` days anchored at ``start``, the last clipped at ``end``."""
    width = days * 86_400 * 1_000_000_000
    lo, hi = to_nanos(start), to_nanos(end)
    count = max(0, -(-(hi - lo) // width))
    w = spark.range(count).select(F.col("id").cast("int").alias("window_index"))
    w_lo = F.lit(lo) + F.col("window_index").cast("long") * F.lit(width)
    w_hi = F.least(w_lo + F.lit(width), F.lit(hi))
    return w.select("window_index", w_lo.alias("lo_ns"), w_hi.alias("hi_ns"))


def assign_windows(events: DataFrame, key: str, start: dt.datetime, end: dt.datetime,
                   days: int = 30) -> DataFrame:
    """Tag events strictly between ``start`` and ``end`` with their window index.

    Inner seams are half-open (an event on a seam belongs to the later window),
    so every event lands in exactly one window.
    """
    width = days * 86_400 * 1_000_000_000
    lo, hi = to_nanos(start), to_nanos(end)
    t = F.col(key)
    inside = events.where((t > F.lit(lo)) & (t < F.lit(hi)))
    return inside.withColumn("window_index",
                             F.floor((t - F.lit(lo)) / F.lit(width)).cast("int"))


def window_counts(spark: SparkSession, tagged: DataFrame, start: dt.datetime, end: dt.datetime,
                  days: int = 30) -> DataFrame:
    """Rows per window (0 for empty windows), with window start and end as timestamps."""
    counts = tagged.groupBy("window_index").agg(F.count(F.lit(1)).alias("events"))
    return (window_bounds(spark, start, end, days).join(counts, "window_index", "left")
            .select("window_index", nanos_to_ts(F.col("lo_ns")).alias("window_start"),
                    nanos_to_ts(F.col("hi_ns")).alias("window_end"),
                    F.coalesce("events", F.lit(0)).cast("long").alias("events"))
            .orderBy("window_index"))


def waiting_runs(stored_tasks: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Stored runs whose newest version is 'Waiting' and that were created in the window."""
    lo = ts_literal(as_of - dt.timedelta(days=days))
    newest = stored_tasks.groupBy("createatnano").agg(
        F.max(F.struct("updateatnano", "task_status", "automation_id", "hcreateat")).alias("_n"))
    return newest.select("createatnano", "_n.*").where(
        (F.col("task_status") == "Waiting") & F.col("automation_id").isNotNull()
        & (F.col("hcreateat") >= lo) & (F.col("hcreateat") <= ts_literal(as_of)))


def refresh_waiting_tasks(stored_tasks: DataFrame, incoming_tasks: DataFrame, as_of: dt.datetime,
                          days: int = 7) -> DataFrame:
    """Bring stored runs of recently waiting automations up to date.

    Every waiting automation gets the same full window of incoming versions
    (created within ``days`` before ``as_of``); the update rules are those of
    :func:`exposure.operators.merge.update_tasks`. Returns the whole new
    tasks table (with ``stored_updateatnano``).
    """
    automations = waiting_runs(stored_tasks, as_of, days).select("automation_id").distinct()
    lo = ts_literal(as_of - dt.timedelta(days=days))
    window = incoming_tasks.where((F.col("hcreateat") >= lo) & (F.col("hcreateat") <= ts_literal(as_of)))
    refresh = window.join(automations, "automation_id", "left_semi")
    return update_tasks(stored_tasks, refresh)
