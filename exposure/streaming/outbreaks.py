"""Stream that counts, per day and CVE, the endpoints on which it was detected.

Each (day, CVE, endpoint) is remembered until its day lies ``WATCH_DAYS`` behind the newest
event, so memory follows the busiest days and not the length of the feed. Each micro-batch
stores the endpoints that it saw first, under its own number: a batch that is run again
after a stop replaces its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.functions import ms_to_ts
from exposure.schemas import RAW_DDL
from exposure.sinks.warehouse import Warehouse

#: An event up to seven days old can fall on the eighth day before the newest one.
WATCH_DAYS = 8
TABLE = "outbreak_counts"


def detections(feed: DataFrame) -> DataFrame:
    """(day, cve, endpoint_id) of the detections that name an endpoint and a CVE."""
    return feed.where("incidentEventType = 'DetectedVulnerability'").select(
        F.date_trunc("day", ms_to_ts(F.col("analyticsEventCreatedAt"))).alias("day"),
        F.col("vulnerability.vulnerabilityExternalReference.externalReferenceExternalId").alias("cve"),
        F.col("endpoint.endpointId").alias("endpoint_id")).where("cve is not null and endpoint_id is not null")


def run_outbreak_stream(spark: SparkSession, feed_path: str, warehouse: str, checkpoint: str, *,
                        max_files_per_trigger: int = 32) -> Warehouse:
    """Process everything that has arrived in the feed folder, then stop; call again to resume."""
    wh = Warehouse(spark, warehouse)

    def store(batch: DataFrame, number: int) -> None:
        counts = batch.groupBy(F.to_date("day").alias("day"), "cve").agg(F.count("*").alias("endpoints"))
        wh.replace_partitions(TABLE, counts.withColumn("batch", F.lit(number)), ["batch"])

    feed = (spark.readStream.schema(RAW_DDL["agent_events"])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(feed_path))
    first_seen = detections(feed).withWatermark("day", f"{WATCH_DAYS} days").dropDuplicates(["day", "cve", "endpoint_id"])
    (first_seen.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return wh


def endpoints_per_day(wh: Warehouse) -> DataFrame:
    """The stream's result so far."""
    return wh.read(TABLE).groupBy("day", "cve").agg(F.sum("endpoints").alias("endpoints"))
