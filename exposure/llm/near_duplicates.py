"""Near-duplicate documents by min-max hashing.

A document is its set of word shingles. Under each permutation both the least and the
greatest value are kept, so half the hash evaluations fill a signature. Signatures are
cut into bands; documents that share a band are candidates. Candidates are confirmed on
their full sets, and duplicates are the connected components of the confirmed links.

Documents with equal sets count once, by their smallest id. Within a group of candidates
the most typical member is compared with all others first; only those that it does not
match are compared with the whole group, block by block, so a large group of copies
costs one comparison each and no link that joins two components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure.llm.batches import limit_batches
from exposure.llm.hashing import mix, shingle_set
from exposure.operators.identity import connected_components
from exposure.session import materialize

BANDS, ROWS_PER_BAND = 40, 6
#: Documents of a candidate group that one comparison block holds.
BLOCK = 256
_FACTORS = mix(np.arange(1, BANDS * ROWS_PER_BAND // 2 + 1, dtype=np.uint64)) | np.uint64(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the min-max signature of a non-empty shingle set."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(len(_FACTORS), dtype=np.uint64)
    for start in range(0, len(shingles), 1024):
        values = shingles[start:start + 1024, None] * _FACTORS
        np.minimum(low, values.min(axis=0), out=low)
        np.maximum(high, values.max(axis=0), out=high)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in np.concatenate([low, high]).reshape(ROWS_PER_BAND, BANDS):
        keys = mix(keys * np.uint64(3) + column)
    return keys.view(np.int64)


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(id, n_shingles, set_key, bands) of rows (id, text); null key and bands without words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"].astype("Int64"), batch["text"], strict=True):
                found = shingle_set((text or "").encode(), shingle_words)
                if len(found):
                    key = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                    rows.append((doc_id, len(found), key, band_keys(found)))
                else:
                    rows.append((doc_id, 0, None, None))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "set_key", "bands"]).astype({"id": "Int64"})

    return docs.mapInPandas(run, "id long, n_shingles long, set_key binary, bands array<long>")


def confirm(probes: list[tuple], targets: list[tuple], percent: int) -> list[tuple]:
    """Links between (id, shingles) of two lists whose similarity reaches ``percent``.

    Links that join nothing new among these documents are left out.
    """
    ids = [p[0] for p in probes] + [t[0] for t in targets]
    sets = [np.frombuffer(s, dtype=np.uint64) for _, s in targets]
    sizes = np.array([len(s) for s in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    node = {doc_id: i for i, doc_id in enumerate(dict.fromkeys(ids))}
    names = list(node)
    target_nodes = np.array([node[t[0]] for t in targets])
    label = np.arange(len(node))
    links = []
    for doc_id, data in probes:
        own = np.frombuffer(data, dtype=np.uint64)
        held = np.zeros(len(values), dtype=np.int64)
        at = np.searchsorted(values, own)
        at[at == len(values)] = 0
        held[at[values[at] == own]] = 1
        common = np.add.reduceat(held[places], starts)
        near = target_nodes[100 * common >= percent * (len(own) + sizes - common)]
        groups, first = np.unique(label[near], return_index=True)
        mine = label[node[doc_id]]
        for group, i in zip(groups, first, strict=True):
            if group != mine:
                links.append((doc_id, names[near[i]]))
        label[np.isin(label, groups)] = mine
    return links


def _compare(cells: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found in cells: rows (cell, id, probe, shingles), some of them probes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: list[tuple]) -> pd.DataFrame:
            probes = [(r[1], r[3]) for r in rows if r[2]]
            targets = [(r[1], r[3]) for r in rows if not r[2]]
            found = confirm(probes, targets, percent) if probes and targets else []
            return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

        cell, rows = None, []
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if row[0] != cell:
                    yield links(rows)
                    cell, rows = row[0], []
                rows.append(row)
        yield links(rows)

    placed = cells.select("cell", "id", "probe", "shingles").repartition("cell").sortWithinPartitions("cell")
    return placed.mapInPandas(run, "a long, b long")


def candidate_groups(sketches: DataFrame) -> DataFrame:
    """(id, grp, popularity) of documents that share a band with another one.

    ``grp`` joins all that bands connect; ``popularity`` adds up how many documents share
    each of a document's bands.
    """
    bands = sketches.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    members = materialize(bands.join(shared, "band").groupBy("id", "least").agg(F.sum("n").alias("n")), "shared-bands")
    popularity = members.groupBy("id").agg(F.sum("n").alias("popularity"))
    groups = connected_components(popularity.select(F.col("id").alias("label")),
                                  members.select(F.col("id").alias("label"), F.col("least").alias("key")))
    return groups.select(F.col("label").alias("id"), F.col("component").alias("grp")).join(popularity, "id")


def confirmed_links(docs: DataFrame, groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect every component of similar documents within the groups."""
    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["shingles"] = [shingle_set(text.encode(), shingle_words).tobytes() for text in batch["text"]]
            yield batch[["id", "grp", "popularity", "shingles"]]

    # Texts are always shuffled, so that the work grows evenly with the corpus.
    sets = docs.join(groups.hint("merge"), "id").select("id", "grp", "popularity", "text") \
        .mapInPandas(shingles, "id long, grp long, popularity long, shingles binary")
    sets = materialize(sets, "candidate-sets")
    sizes = sets.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                                    F.max(F.struct("popularity", -F.col("id"))).alias("top"))
    sizes = materialize(sizes.select("grp", "blocks", (-F.col("top.col2")).alias("hub")), "candidate-groups")
    placed = sets.join(sizes, "grp").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))

    def cells(probes: DataFrame) -> DataFrame:
        """Each group's blocks, every one with all probes of the group, split into blocks as well."""
        split = probes.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
        sides = F.struct("grp", "block", "part").alias("cell")
        targets = placed.join(split, "grp").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        asked = (placed.join(probes.select("id"), "id").drop("block").join(split, "grp")
                 .withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int"))
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
        both = targets.select(sides, "id", F.lit(False).alias("probe"), "shingles").unionByName(
            asked.select(sides, "id", F.lit(True).alias("probe"), "shingles"))
        return both.withColumn("cell", F.xxhash64("cell"))

    hubs = sizes.select("grp", F.col("hub").alias("id"))
    typical = materialize(_compare(cells(hubs), percent), "links-to-typical")
    others = (sets.select("grp", "id").join(hubs.select("id"), "id", "left_anti")
              .join(typical.select(F.col("b").alias("id")), "id", "left_anti"))
    others = materialize(others, "unlike-typical")
    return typical.unionByName(_compare(cells(others), percent))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component, kept), one row per row of ``docs``.

    Documents are linked when their shingle sets' intersection is at least ``percent`` of
    the union; ``component`` is the smallest id that links reach, and that document is
    ``kept``. A text with fewer than ``shingle_words`` words is one shingle. Texts without
    words, and rows without id, are linked with nothing and kept. Ids are unique.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(sketch(texts, shingle_words), "document-sketches")
    usable = sketches.where("id is not null and set_key is not null")
    same = usable.groupBy("set_key").agg(F.min("id").alias("first"))
    firsts = usable.join(same.select(F.col("first").alias("id")), "id", "left_semi")
    groups = materialize(candidate_groups(firsts), "candidate-members")
    links = materialize(confirmed_links(texts, groups, shingle_words, percent), "confirmed-links")
    edges = links.select(F.col("a").alias("label"), F.col("a").alias("key")).union(links.select("b", "a")).distinct()
    linked = connected_components(edges.select("label").distinct(), edges)
    linked = linked.select(F.col("label").alias("first"), "component")
    component = F.coalesce("component", "first", "id")
    return (sketches.join(same, "set_key", "left").join(linked, "first", "left")
            .select("id", "n_shingles", component.alias("component"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
