"""Table maintenance as pure functions ``(stored, incoming) -> rows``.

Parquet tables cannot be updated in place, so each load computes the rows
to append, or the whole new table, and a sink writes it (see
``exposure.sinks``). Keep-first and last-wins rules are aggregations with an
explicit order (``min_by`` / ``max`` of a struct), which combine map-side,
so a key with very many incoming copies never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.functions.time import ts_literal


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None,
                  *, last: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or, with ``last``, greatest) ``order``.

    Without an order the rows of a key must be copies of each other, and any
    one is kept. Ties on the order are broken by the remaining columns, so
    the choice is deterministic.
    """
    keys = list(keys)
    if not order:
        return df.dropDuplicates(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_row")
    agg = F.max(packed) if last else F.min(packed)
    return (df.groupBy(*keys).agg(agg.alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in list(order) + rest])
            .select(*df.columns))


def insert_new(stored: DataFrame, incoming: DataFrame, keys: Sequence[str],
               order: Sequence[str] | None = None) -> DataFrame:
    """Rows to append for a primary-key insert: the first incoming row of each key
    not yet stored. Stored rows are never touched."""
    fresh = first_per_key(incoming, keys, order)
    return fresh.join(stored.select(*keys).distinct(), list(keys), "left_anti")


def upsert_scanner_assets(stored: DataFrame | None, incoming: DataFrame,
                          as_of: dt.datetime) -> DataFrame:
    """Upsert normalised scanner assets on ``asset_uuid``.

    Within the batch the row with the greatest ``last_seen`` wins (NULL
    lowest). A matched asset takes every incoming value, NULLs included, and
    keeps its ``created_at``; ``updated_at`` is the load time.
    """
    value_cols = ["hostname", "ip_address", "operating_system", "last_seen"]
    batch = first_per_key(incoming.select("asset_uuid", *value_cols), ["asset_uuid"],
                          ["last_seen"], last=True)
    now = ts_literal(as_of)
    if stored is None:
        return batch.select("asset_uuid", *value_cols, now.alias("created_at"),
                            now.alias("updated_at"))
    s = stored.alias("s")
    b = batch.alias("b")
    matched = F.col("b.asset_uuid").isNotNull()
    return s.join(b, F.col("s.asset_uuid") == F.col("b.asset_uuid"), "full").select(
        F.coalesce("b.asset_uuid", "s.asset_uuid").alias("asset_uuid"),
        *[F.when(matched, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
          for c in value_cols],
        F.coalesce(F.col("s.created_at"), now).alias("created_at"),
        F.when(matched, now).otherwise(F.col("s.updated_at")).alias("updated_at"),
    )


FINDING_KEY = ["asset_uuid", "plugin_id", "cve"]
FINDING_VALUES = ["cvss", "severity", "vulnerability_name", "first_found", "last_found", "state"]


def upsert_scanner_findings(stored: DataFrame | None, incoming: DataFrame,
                            asset_ids: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Upsert normalised findings on (asset_uuid, plugin_id, cve).

    The latest ``last_found`` wins within the batch. A matched finding takes the
    incoming values but keeps its stored ``first_found``. Findings whose asset
    is not in ``asset_ids`` (one column, ``asset_uuid``) are dropped, stored
    ones included.
    """
    batch = first_per_key(incoming.select(*FINDING_KEY, *FINDING_VALUES), FINDING_KEY,
                          ["last_found"], last=True)
    now = ts_literal(as_of)
    if stored is None:
        merged = batch.select(*FINDING_KEY, *FINDING_VALUES, now.alias("created_at"),
                              now.alias("updated_at"))
    else:
        s = stored.alias("s")
        b = batch.alias("b")
        cond = [F.col(f"s.{k}") == F.col(f"b.{k}") for k in FINDING_KEY]
        matched = F.col("b.asset_uuid").isNotNull()
        known = F.col("s.asset_uuid").isNotNull()
        merged = s.join(b, cond, "full").select(
            *[F.when(matched, F.col(f"b.{k}")).otherwise(F.col(f"s.{k}")).alias(k)
              for k in FINDING_KEY],
            *[(F.when(known, F.col("s.first_found")).otherwise(F.col("b.first_found"))
               if c == "first_found" else
               F.when(matched, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}"))).alias(c)
              for c in FINDING_VALUES],
            F.coalesce(F.col("s.created_at"), now).alias("created_at"),
            F.when(matched, now).otherwise(F.col("s.updated_at")).alias("updated_at"),
        )
    ids = asset_ids.select("asset_uuid").distinct()
    return merged.join(ids, "asset_uuid", "left_semi")


# Task columns a late status change may overwrite; ids and creation times stay.
TASK_UPDATABLE = ["updateatnano", "hupdateat", "updated_at", "action_status", "message_status",
                  "task_status", "automation_name", "publisher_name", "path_or_product",
                  "patch_name", "username", "team", "run_sequence", "asset_status", "task_type"]


def update_tasks(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Apply late status changes to stored task versions (update only).

    For each stored run (``createatnano``) only its newest stored version can
    change, and only when the run's newest incoming version is newer still.
    Incoming runs that are not stored add nothing. The result keeps every
    stored row and adds ``stored_updateatnano``, the row's key before the update.
    """
    updatable = [c for c in TASK_UPDATABLE if c in stored.columns and c in incoming.columns]
    newest_in = first_per_key(incoming.select("createatnano", *updatable), ["createatnano"],
                              ["updateatnano"], last=True)
    newest_stored = stored.groupBy("createatnano").agg(F.max("updateatnano").alias("_stored_max"))
    s = stored.join(newest_stored, "createatnano")
    inc = newest_in.select("createatnano", *[F.col(c).alias(f"_in_{c}") for c in updatable])
    joined = s.join(inc, "createatnano", "left")
    takes = ((F.col("updateatnano") == F.col("_stored_max"))
             & F.col("_in_updateatnano").isNotNull()
             & (F.col("_in_updateatnano") > F.col("updateatnano")))
    out = joined.select(
        F.col("updateatnano").alias("stored_updateatnano"),
        *[(F.when(takes, F.col(f"_in_{c}")).otherwise(F.col(c)) if c in updatable else F.col(c))
          .alias(c) for c in stored.columns],
    )
    return out


def replace_changed_endpoints(stored: DataFrame, incoming: DataFrame, changed: DataFrame,
                              key: str = "endpoint_id") -> DataFrame:
    """New table for a count-drift reload.

    Endpoints listed in ``changed`` (one column, ``key``) lose their stored rows
    and take all their incoming rows (none, when the remote count is 0); every
    other endpoint keeps its stored rows unchanged.
    """
    ids = changed.select(key).distinct()
    kept = stored.join(ids, key, "left_anti")
    fresh = incoming.join(ids, key, "left_semi")
    return kept.unionByName(fresh)


def purge_tasks(stored: DataFrame, since: dt.datetime, automation_id: int | None = None,
                *, status_col: str = "task_status") -> DataFrame:
    """Stored tasks minus those created after ``since`` that are still 'Waiting'
    or belong to ``automation_id``. A NULL status or automation only fails its
    own test."""
    waiting = F.coalesce(F.col(status_col) == "Waiting", F.lit(False))
    of_automation = (F.coalesce(F.col("automation_id") == automation_id, F.lit(False))
                     if automation_id is not None else F.lit(False))
    doomed = F.coalesce(F.col("hcreateat") > ts_literal(since), F.lit(False)) & (waiting | of_automation)
    return stored.where(~doomed)


def run_audit(runs: DataFrame) -> DataFrame:
    """One row per error of each run, or one 'No Errors' row for a clean run.

    ``runs`` has ``id``, ``starttime``, ``endtime``, ``errors`` (array of text)
    and ``reports`` (text).
    """
    return runs.select(
        "id", "starttime", "endtime",
        F.explode_outer(F.when(F.size("errors") > 0, F.col("errors"))).alias("errors"),
        "reports",
    ).withColumn("errors", F.coalesce("errors", F.lit("No Errors")))


def split_rejects(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Set aside rows that break a rule instead of failing a load.

    ``rules`` are (reason, condition that marks a bad row), in priority order;
    a row's reason is the first that applies. Returns (accepted, rejected),
    the rejected rows carrying a ``reason`` column.
    """
    reason = F.lit(None).cast("string")
    for text, bad in reversed(list(rules)):
        reason = F.when(F.coalesce(bad, F.lit(False)), F.lit(text)).otherwise(reason)
    tagged = df.withColumn("reason", reason)
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return accepted, rejected


def tag_rejects(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Like :func:`split_rejects`, but one frame with ``reason`` and ``rejected`` columns."""
    reason = F.lit(None).cast("string")
    for text, bad in reversed(list(rules)):
        reason = F.when(F.coalesce(bad, F.lit(False)), F.lit(text)).otherwise(reason)
    return df.withColumn("reason", reason).withColumn("rejected", F.col("reason").isNotNull())
