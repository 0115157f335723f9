"""Session settings and the shared work folder.

Every job converts epochs in UTC, so :func:`prepare` pins the session time zone.
Jobs that must cut lineage or stage a table write below the folder the cluster
names in ``spark.checkpoint.dir``; :func:`work_dir` reads it from the session.
Only a local-mode session without that setting gets a private temporary folder,
which is how tests run.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession

_RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Rows that a task may have to sort or combine in memory.
ROWS_PER_TASK = 250_000


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC and adaptive execution on the session; returns it for chaining."""
    for key, value in _RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or the SparkContext. When neither is set
    and the master is local, a temporary folder is created and registered;
    on a cluster the setting is required, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by the cluster"
        )
    root = tempfile.mkdtemp(prefix="exposure-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/exposure/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table below the shared work folder and read it back.

    Cuts the lineage of an iterative job in one write (a reliable
    ``checkpoint()`` computes its input twice); a lost executor re-reads the
    files instead of recomputing earlier rounds.
    """
    path = work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def partitions_for(df: DataFrame) -> tuple[int, ...]:
    """The number to pass to ``repartition`` when tasks then hold all their rows in memory.

    It is left to Spark (an empty tuple) unless its usual number of partitions would give
    a task more than ``ROWS_PER_TASK`` rows. The rows of ``df`` are counted for it.
    """
    needed = -(-df.count() // ROWS_PER_TASK)
    return (needed,) if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else ()


def run_concurrently(*actions: Callable[[], object]) -> list[object]:
    """Run independent Spark actions (such as writes of different tables) at once.

    Each action submits its own jobs from its own thread, so small jobs share
    the cluster instead of waiting for each other. Results come back in
    order; the first error is raised after all actions have finished.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        wait(futures)
    return [f.result() for f in futures]
