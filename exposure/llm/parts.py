"""Parts of a corpus: documents dealt by a hash of their id into parts of bounded size.

Operators that look up what a text contains (n-grams, byte strings) in the whole corpus
do so per part: a part asks once for each distinct key it holds, however often the key
occurs, so the most common key costs one entry per part. Texts travel compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.llm.batches import limit_batches

PART_BYTES = 8 << 20
PACKED = "part int, ids binary, nulls binary, flags binary, sizes binary, texts binary"


def count_parts(docs: DataFrame, text_col: str) -> int:
    """How many parts keep the mean part near ``PART_BYTES``."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return total // PART_BYTES + 1


def pack_parts(docs: DataFrame, parts: int, id_col: str, text_col: str, flag: Column | None = None) -> DataFrame:
    """Rows (part, ...) that each hold some documents of one part; see :func:`read_part`."""
    limit_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"),
                       F.coalesce(flag if flag is not None else F.lit(True), F.lit(False)).alias("flag"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = []
            for part, group in batch.groupby("part", sort=False):
                texts = [text or b"" for text in group["text"]]
                ids = group["id"].astype("Int64")
                packed.append((part, ids.fillna(0).to_numpy(np.int64).tobytes(), ids.isna().to_numpy(np.bool_).tobytes(),
                               group["flag"].to_numpy(np.bool_).tobytes(),
                               np.array([len(text) for text in texts], dtype=np.int64).tobytes(),
                               pa.compress(b"".join(texts), codec="zstd", asbytes=True)))
            yield pd.DataFrame(packed, columns=["part", "ids", "nulls", "flags", "sizes", "texts"])

    return rows.mapInPandas(run, PACKED)


def read_part(rows: pd.DataFrame) -> tuple[pd.array, np.ndarray, list[bytes]]:
    """Ids, flags and texts of a part, ordered by id, so every reading gives the same order."""
    ids, nulls, flags, texts = [], [], [], []
    for row in rows.itertuples():
        ids.append(np.frombuffer(row.ids, dtype=np.int64))
        nulls.append(np.frombuffer(row.nulls, dtype=np.bool_))
        flags.append(np.frombuffer(row.flags, dtype=np.bool_))
        sizes = np.frombuffer(row.sizes, dtype=np.int64)
        data = pa.decompress(row.texts, decompressed_size=int(sizes.sum()), codec="zstd", asbytes=True)
        ends = np.cumsum(sizes)
        texts += [data[end - size:end] for end, size in zip(ends, sizes, strict=True)]
    ids, nulls, flags = map(np.concatenate, (ids, nulls, flags))
    order = sorted(range(len(ids)), key=lambda i: (nulls[i], ids[i], texts[i]))
    return pd.arrays.IntegerArray(ids[order], nulls[order]), flags[order], [texts[i] for i in order]


def shard_bounds(values: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range of fingerprints begins in sorted fingerprints."""
    edges = [(shard << 64) // shards for shard in range(1, shards)]
    return np.concatenate([[0], np.searchsorted(values, np.array(edges, dtype=np.uint64)), [len(values)]])
