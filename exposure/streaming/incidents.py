"""Stream the agent event feed into the event tables, storing each event once.

The feed is read with its explicit nested schema. Every micro-batch routes
vulnerability incidents, asset events and impersonation attempts to their
own tables and sets rejected rows aside, each with a primary-key insert on
the nanosecond key. The streaming checkpoint makes a restart resume after the
last committed batch; a replayed batch finds its keys already stored and adds
nothing, so no event is lost or repeated, however late it arrives. No
watermark is used, so no event is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.functions import ms_to_ts
from exposure.operators import normalize as nz
from exposure.operators.merge import tag_rejects
from exposure.schemas import RAW_DDL
from exposure.session import run_concurrently, work_dir
from exposure.sinks.warehouse import Warehouse

INCIDENT_LOG_COLUMNS = ["create_at_nano", "event_type", "endpoint_id", "endpoint_hash", "asset",
                        "cve", "created_at"]


def incident_log_rows(events: DataFrame) -> DataFrame:
    """Narrow incident rows: key, type, endpoint, CVE reference and creation time."""
    v = events.where(F.col("incidentEventType").isin(list(nz.VULNERABILITY_TYPES)))
    return v.select(
        F.col("analyticsEventCreatedAtNano").alias("create_at_nano"),
        F.col("incidentEventType").alias("event_type"),
        F.col("endpoint.endpointId").alias("endpoint_id"),
        F.col("endpoint.endpointHash").alias("endpoint_hash"),
        F.col("endpoint.endpointName").alias("asset"),
        F.col("vulnerability.vulnerabilityExternalReference.externalReferenceExternalId").alias("cve"),
        ms_to_ts(F.col("analyticsEventCreatedAt")).alias("created_at"),
    )


def route_batch(batch: DataFrame, wh: Warehouse, reject_rules) -> None:
    """Store one micro-batch: each table gets the keys it does not hold yet.

    The batch is stored while the five tables that it feeds are written, concurrently:
    each reads only its own columns, in parts of bounded size however large the
    feed's files are.
    """
    folder = work_dir(wh.spark, "event-batch")
    try:
        batch.write.option("compression", "zstd").parquet(folder)
        batch = wh.spark.read.schema(batch.schema).parquet(folder)
        tagged = tag_rejects(batch, reject_rules)
        rejected = tagged.where(F.col("rejected")).select(
            F.col("analyticsEventCreatedAtNano").alias("create_at_nano"),
            F.col("incidentEventType").alias("event_type"), "reason")
        loadable = tag_rejects(batch, nz.event_load_reject_rules())
        events = loadable.where(~F.col("rejected")).drop("reason", "rejected")
        run_concurrently(
            lambda: wh.insert_new("event_quarantine", rejected, ["create_at_nano", "reason"]),
            lambda: wh.insert_new_events("incident_log", incident_log_rows(events)),
            lambda: wh.insert_new_events("incident", nz.normalize_incidents(events)),
            lambda: wh.insert_new_events("asset_events", nz.normalize_asset_events(events)),
            lambda: wh.insert_new_events("impersonations", nz.normalize_impersonations(events)),
        )
    finally:
        wh.releases.delete(folder)


def run_incident_stream(spark: SparkSession, feed_path: str, warehouse: str, checkpoint: str,
                        *, max_files_per_trigger: int = 64) -> Warehouse:
    """Process everything available in the feed folder or file, then stop.

    Call again to resume: the checkpoint records which files were committed.
    """
    wh = Warehouse(spark, warehouse)
    feed = (spark.readStream.schema(RAW_DDL["agent_events"])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(feed_path))
    query = (feed.writeStream
             .foreachBatch(lambda df, _batch_id: route_batch(df, wh, nz.event_reject_rules()))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return wh
