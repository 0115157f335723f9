"""Arrow batches of texts for operators that work on whole texts in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def limit_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python in small batches, so that a run of very long ones fits a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], ddl: str, size: int = 500) -> DataFrame:
    """The rows that ``function`` makes from those of each partition, taken and given in order.

    Rows are plain tuples. They stream through, ``size`` at a time.
    """
    limit_batches(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = function(chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches))
        while held := list(islice(rows, size)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

    return df.mapInArrow(run, ddl)
