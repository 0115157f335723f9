"""Stored tables: raw inputs in a folder of Parquet files, and JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposure.schemas import RAW_DDL


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root/name.parquet`` with its explicit schema."""
    return spark.read.schema(RAW_DDL[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a relational table, split into ranges of a numeric column when given.

    Without a partition column the whole table comes through one connection,
    which only suits small serving tables.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned JDBC read needs lower and upper bounds")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
