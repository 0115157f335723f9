"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: signs after learned rotations, which are fitted on a bounded
sample so that few signs change between close vectors. The codes are cut into one-byte
substrings, each with an index of its own. Two codes within a given Hamming distance must
agree closely in at least one substring (pigeonhole), so probing the substring indexes
finds every code within the radius. The radius grows until enough codes are found, and
those are ranked by the inner products of the original vectors.

All rows are indexed, in blocks of bounded size; every query visits every block, and the
best of all blocks are merged. Within a block, vectors of similar length have an index of
their own, so that a few long ones do not blur the codes of the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 256
SAMPLE_ROWS = 10_000
BLOCK_ROWS, BLOCK_QUERIES = 8192, 4096
#: Codes that the growing radius has to reach in a block, per neighbour wanted.
RERANKED = 16
#: Ratio of the longest to the shortest vector of an index.
LENGTH_RATIO = 1.2
FOUND = "query_id long, id long, score double"


def learn_rotations(sample: np.ndarray, seed: int = 5, rounds: int = 20) -> np.ndarray:
    """Columns that turn vectors into ``BITS`` signs: orthogonal rotations, each adjusted
    in turns to the signs it gives."""
    generator, size = np.random.default_rng(seed), sample.shape[1]
    rotations = []
    for _ in range(-(-BITS // size)):
        rotation = np.linalg.qr(generator.normal(size=(size, size)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(sample.T @ np.where(sample @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        rotations.append(rotation)
    return np.hstack(rotations)[:, :BITS]


class SubstringIndex:
    """Codes (one row of bytes each), indexed by every byte column."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.wide = np.ascontiguousarray(codes).view(np.uint64)
        self.postings: dict[tuple[int, int, int], np.ndarray] = {}

    def probe(self, column: int, value: int, radius: int) -> np.ndarray:
        """Bitmap of the codes whose byte differs from ``value`` in at most ``radius`` bits."""
        key = (column, value, radius)
        if key not in self.postings:
            near = np.bitwise_count(self.codes[:, column] ^ np.uint8(value)) <= radius
            self.postings[key] = np.packbits(near)
        return self.postings[key]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes at most ``radius`` bits away."""
        # Were every column further off than its share, the distances would add up to more than the radius.
        share, rest = divmod(radius, len(code))
        found = np.zeros((len(self.codes) + 7) // 8, dtype=np.uint8)
        for column, value in enumerate(code.tolist()):
            allowed = share if column <= rest else share - 1
            if allowed >= 0:
                found |= self.probe(column, value, allowed)
        places = np.flatnonzero(np.unpackbits(found, count=len(self.codes)))
        distance = np.bitwise_count(self.wide[places] ^ code.view(np.uint64)).sum(axis=1)
        return places[distance <= radius]


def lifted(vectors: np.ndarray) -> np.ndarray:
    """One more component gives all rows the longest one's norm, so that angles rank as inner products do."""
    squares = (vectors * vectors).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(squares.max() - squares)])


def by_length(vectors: np.ndarray) -> list[np.ndarray]:
    """Places of the rows of each group of similar norm; norms near 1 share a group."""
    group = np.rint(np.log(np.linalg.norm(vectors, axis=1)) / np.log(LENGTH_RATIO))
    return [np.flatnonzero(group == one) for one in np.unique(group)]


def search_block(ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 query_codes: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best rows of one index for each query, other than the query itself."""
    index, enough, radius = SubstringIndex(codes), min(len(ids), RERANKED * k + 1), BITS * 3 // 8
    out = []
    for query_id, query, code in zip(query_ids, queries, query_codes, strict=True):
        reach = radius
        places = index.within(code, reach) if enough < len(ids) else np.arange(len(ids))
        while len(places) < enough:
            reach += BITS // 64
            places = index.within(code, reach)
        places = places[ids[places] != query_id]
        scores = (vectors[places] * query).sum(axis=1)
        best = np.lexsort((ids[places], -scores))[:k]
        out.append((np.full(len(best), query_id), ids[places[best]], scores[best]))
    return pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows with the largest inner product for each
    row where ``is_query`` holds, the row itself left out; ties go to the smaller id.

    Vectors that are null, all zero or of another length than most, and those with null or
    non-finite components, take no part. Ids are unique. With fewer than ``k`` other
    vectors, all are returned.
    """
    values = F.col("vector")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("query")).where(usable & F.col("id").isNotNull())
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.count(F.when(F.col("query"), 1)).alias("queries"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    rows = rows.where(F.size("vector") == most["size"])

    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    sample = np.stack(sample)
    sample = np.vstack([lifted(sample[places]) for places in by_length(sample)])
    rotations = learn_rotations(sample / np.linalg.norm(sample, axis=1, keepdims=True))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        asked, stored = cell[cell["query"]], cell[~cell["query"]]
        if asked.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        data, queries = np.stack(stored["vector"]), np.stack(asked["vector"])
        ids, query_ids = stored["id"].to_numpy(), asked["id"].to_numpy()
        query_codes = np.packbits(queries @ rotations[:-1] > 0, axis=1)
        found = []
        for places in by_length(data):
            codes = np.packbits(lifted(data[places]) @ rotations > 0, axis=1)
            found.append(search_block(ids[places], data[places], codes, query_ids, queries, query_codes, k))
        return pd.concat(found)

    def dealt(count: int, size: int, seed: int) -> tuple[Column, Column]:
        """A row's own block, and all blocks."""
        blocks = count // size + 1
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    block, blocks = dealt(most["n"], BLOCK_ROWS, 1)
    part, parts = dealt(most["queries"], BLOCK_QUERIES, 2)
    cells = rows.select("id", "vector", F.lit(False).alias("query"), block.alias("block"), parts.alias("part")).unionByName(
        rows.where("query").select("id", "vector", "query", part.alias("part"), blocks.alias("block")))
    found = cells.groupBy("block", "part").applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
