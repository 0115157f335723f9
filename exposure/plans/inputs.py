"""Access to the raw input tables of one folder, and the default run parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from exposure.session import prepare
from exposure.sources.tables import read_raw

UTC = dt.timezone.utc

# The run time used when a job is not given one.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=UTC)


class Inputs:
    """Raw tables below one folder, read on first use with their explicit schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_raw(self.spark, self.root, name)
