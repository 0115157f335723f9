"""Stream task event versions into the current state of every task run.

State is kept per run (``createatnano``), not per version, in a stored table
partitioned by the month of the run's creation. Each micro-batch is merged into
the months it touches: of a run's stored and new versions the one with the
greatest ``updateatnano`` stays, so an older version that arrives later, or a
replay, never replaces a newer one, and a restart from the checkpoint resumes
without loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.functions import ms_to_ts
from exposure.operators.merge import first_per_key
from exposure.schemas import RAW_DDL
from exposure.sinks.warehouse import Warehouse, month_of

STATE_COLUMNS = ["createatnano", "task_id", "endpoint_id", "automation_id", "task_status",
                 "action_status", "updateatnano", "updated_at"]
MONTH = "created_month"


def task_versions(feed: DataFrame) -> DataFrame:
    """Narrow rows of all task versions, with the month that their run belongs to."""
    created = F.col("analyticsEventCreatedAtNano")
    return feed.select(
        created.alias("createatnano"),
        F.col("task.taskId").alias("task_id"),
        F.col("endpoint.endpointId").alias("endpoint_id"),
        F.col("task.automation.automationId").alias("automation_id"),
        F.col("task.taskStatus.taskStatusName").alias("task_status"),
        F.col("patchPackages.actionStatus.actionStatusName").alias("action_status"),
        F.col("analyticsEventUpdatedAtNano").alias("updateatnano"),
        ms_to_ts(F.col("analyticsEventUpdatedAt")).alias("updated_at"),
        month_of(created).alias(MONTH))


def merge_changed_runs(batch: DataFrame, wh: Warehouse, table: str = "task_state") -> None:
    """Bring the stored state of the runs in this batch up to date, month by month."""
    versions = task_versions(batch)

    def newest(rows: DataFrame) -> DataFrame:
        return first_per_key(rows, ["createatnano", MONTH], ["updateatnano"], last=True)

    if wh.read(table) is None:
        wh.insert_new_events(table, newest(versions), "createatnano", partition_col=MONTH)
        return
    months = [row[0] for row in versions.select(MONTH).distinct().collect()]
    wh.rewrite_partitions(table, MONTH, months, lambda stored: newest(stored.unionByName(versions)))


def run_task_state_stream(spark: SparkSession, feed_path: str, warehouse: str, checkpoint: str,
                          *, max_files_per_trigger: int = 64) -> Warehouse:
    """Process everything available in the task feed, then stop; call again to resume."""
    wh = Warehouse(spark, warehouse)
    feed = (spark.readStream.schema(RAW_DDL["task_events"])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(feed_path))
    query = (feed.writeStream
             .foreachBatch(lambda df, _batch_id: merge_changed_runs(df, wh))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return wh
