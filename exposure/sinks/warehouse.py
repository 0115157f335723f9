"""Named stored tables below one root folder.

Every change writes new files and then publishes a release (:mod:`exposure.sinks.releases`),
so a table is never seen half written. Within :meth:`Warehouse.release` all changes of a run
are published together.

Snapshots are replaced, logs are appended, events are inserted once per key into monthly
partitions, and keyed tables are split into buckets of which a merge rewrites only those
that its batch touches.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exposure.operators.incremental import high_water_mark
from exposure.operators.merge import first_per_key, insert_new
from exposure.sinks.releases import Entry, Releases

# Rows per event-table file.
ROWS_PER_FILE = 1_000_000
# Batches of up to this many events are looked up key by key.
LOOKUP_KEYS = 1000
# Folder level that keeps the files of different writes apart.
LOAD = "load"
# Partition column of keyed tables, and the rows that a bucket is made for.
BUCKET, ROWS_PER_BUCKET = "key_bucket", 250_000
MIN_BUCKETS, MAX_BUCKETS = 16, 8192


def month_of(nanos):
    """First day of the UTC month of a nanosecond epoch."""
    micros = F.floor(nanos.cast("decimal(20,0)") / F.lit(1000)).cast("long")
    return F.trunc(F.to_date(F.timestamp_micros(micros)), "month")


def _folder_of(column: str, value) -> str:
    """Name of the folder that holds a partition value."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def _widened(old: StructType, new: StructType) -> StructType:
    """The old columns, then those that only the new schema has."""
    return StructType([*old, *(f for f in new if f.name not in old.names)])


class Warehouse:
    """Stored tables of one deployment, each a folder ``root/name``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.releases = Releases(spark, self.root)
        self._lock = threading.RLock()
        # Inside release(): table -> (entry before, entry now); None outside.
        self._staged: dict[str, tuple[str | None, str]] | None = None
        self._written: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- releases
    @contextmanager
    def release(self) -> Iterator[None]:
        """Publish all changes made inside the block at once.

        Reads inside see them before; everybody else sees the release before until the
        block ends. If it fails, nothing is published and the files it wrote are removed.
        """
        if self._staged is not None:
            raise RuntimeError("a release is already open")
        self._staged, self._written = {}, []
        try:
            yield
            if self._staged:
                self.releases.publish(self._staged)
        except BaseException:
            self._forget(0)
            raise
        finally:
            self._staged = None

    @contextmanager
    def step(self) -> Iterator[None]:
        """Within a release: take back the changes of a step that fails, and keep the others."""
        before, written = dict(self._staged), len(self._written)
        try:
            yield
        except BaseException:
            self._staged = before
            self._forget(written)
            raise

    def _forget(self, written: int) -> None:
        """Remove what this run wrote after its first ``written`` files and folders."""
        for path in self._written[written:]:
            self.releases.delete(path)
        del self._written[written:]

    def _together(self):
        """The open release, or else one of its own for several changes."""
        return self.release() if self._staged is None else nullcontext()

    def _current(self, name: str) -> tuple[str | None, Entry | None]:
        staged = (self._staged or {}).get(name)
        entry = staged[1] if staged else self.releases.latest()[1].get(name)
        return entry, None if entry is None else self.releases.entry(entry)

    def _change(self, name: str, before: str | None, entry: Entry) -> None:
        after = self.releases.add_entry(name, entry)
        with self._lock:
            if self._staged is None:
                self.releases.publish({name: (before, after)})
            else:
                first = self._staged[name][0] if name in self._staged else before
                self._staged[name] = (first, after)
                self._written.append(self.releases.entry_path(after))

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str] = (), rows_per_file: int = 0,
               lookup: str | None = None) -> list[str]:
        """Write rows as new files of a table that nobody sees yet; returns the files.

        Files carry a Bloom filter of the column ``lookup``.
        """
        load = f"{LOAD}={uuid.uuid4().hex}"
        folder = f"{self.path(name)}/{load}"
        if self._staged is not None:
            self._written.append(folder)
        writer = df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).partitionBy(*partition_by)
        if lookup is not None:
            writer = writer.option(f"parquet.bloom.filter.enabled#{lookup}", True).option("parquet.bloom.filter.adaptive.enabled", True)
        writer.parquet(folder)
        return [f"{load}/{file}" for file in self.releases.data_files(folder)]

    # -- reading
    def _frame(self, name: str, entry: Entry, files: Sequence[str], *extra: Column) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], entry.schema)
        schema = StructType([*entry.schema]).add(LOAD, "string")
        table = (self.spark.read.schema(schema).option("basePath", self.path(name))
                 .parquet(*[f"{self.path(name)}/{file}" for file in files]))
        return table.select(*[F.col(f"`{c}`") for c in entry.schema.names], *extra)

    def read(self, name: str) -> DataFrame | None:
        """The stored table, or None if it was never written.

        The result stays on the files that are current now. Columns added by a later load
        are NULL in older rows.
        """
        _, entry = self._current(name)
        if entry is None:
            return None
        table = self._frame(name, entry, entry.files)
        return table.drop(BUCKET) if "keys" in entry.settings else table

    # -- whole tables and logs
    def overwrite(self, name: str, df: DataFrame, *, skip_if_empty: bool = False) -> bool:
        """Replace a table, also by rows computed from its old contents.

        With ``skip_if_empty`` an empty input keeps the old table. Returns True when replaced.
        """
        if skip_if_empty and df.isEmpty():
            return False
        before, _ = self._current(name)
        self._change(name, before, Entry(df.schema, tuple(self._write(name, df))))
        return True

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = (), rows_per_file: int = 0,
               lookup: str | None = None) -> None:
        """Append rows, which may bring new columns; old files stay as they are."""
        before, old = self._current(name)
        files = self._write(name, df, partition_by, rows_per_file, lookup)
        schema = df.schema if old is None else _widened(old.schema, df.schema)
        self._change(name, before, Entry(schema, (*(old.files if old else ()), *files), tuple(partition_by)))

    def replace_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Replace only the partitions present in ``df``."""
        before, old = self._current(name)
        files = self._write(name, df, partition_by)

        def place(file: str) -> str:
            return file.split("/", 1)[1].rpartition("/")[0]

        replaced = {place(file) for file in files}
        kept = [file for file in (old.files if old else ()) if place(file) not in replaced]
        self._change(name, before, Entry(df.schema, (*kept, *files), tuple(partition_by)))

    # -- rows inserted once per key
    def insert_new(self, name: str, df: DataFrame, keys: Sequence[str],
                   order: Sequence[str] | None = None) -> None:
        """Primary-key insert: append the first row of each key not yet stored."""
        stored = self.read(name)
        self.append(name, first_per_key(df, keys, order) if stored is None else insert_new(stored, df, keys, order))

    def insert_new_events(self, name: str, df: DataFrame, key: str = "create_at_nano",
                          partition_key: str | None = None,
                          partition_col: str = "event_month") -> int | None:
        """Primary-key insert into an event table partitioned by event month.

        Returns the greatest key of the batch, None if it is empty.

        One small aggregate of the batch (row count and key range, read on the
        driver) drives the load: the stored side of the anti-join is bounded
        to the batch's months and keys (partition pruning and row-group
        skipping, so an incremental load reads only the current month's keys,
        however long the history). A small month is written as one file, a
        large one by as many tasks as its bytes need. A batch of a
        few late events looks its keys up in the files' Bloom filters, and reads
        only files that may hold one.
        """
        pkey = partition_key or key
        batch = df.withColumn(partition_col, month_of(F.col(pkey))).persist()
        try:
            return self._insert_events(name, batch, key, pkey, partition_col)
        finally:
            batch.unpersist()

    def _insert_events(self, name: str, batch: DataFrame, key: str, pkey: str, pcol: str) -> int | None:
        nanos = F.col(key)
        lo, hi, plo, phi, count = batch.agg(F.min(key), F.max(key), F.min(pkey), F.max(pkey),
                                            F.count(F.lit(1))).first()
        if not count:
            return None
        stored = self.read(name)
        # Feed rows sharing an event key are copies: the distinct rows are one per key.
        rows = batch.distinct()
        if stored is not None:
            lo_month, hi_month = (month_of(F.lit(v)) for v in (plo, phi))
            window = stored.where(F.col(pcol).between(lo_month, hi_month)
                                  & nanos.between(F.lit(lo), F.lit(hi))).select(key)
            if count <= LOOKUP_KEYS:
                window = window.where(nanos.isin([row[0] for row in batch.select(key).distinct().collect()]))
            rows = rows.join(window, key, "left_anti")
        self.append(name, rows.select(*batch.columns).hint("rebalance", pcol), [pcol], ROWS_PER_FILE, key)
        return hi

    def cursor(self, name: str) -> int:
        """The key up to which table ``name`` was loaded from its feed."""
        saved = self.read("load_cursors")
        return high_water_mark(None if saved is None else saved.where(F.col("table_name") == name), "cursor_nano")

    def save_cursor(self, name: str, value: int | None) -> None:
        """Record how far a load came; call it once its rows are stored."""
        if value is not None:
            self.append("load_cursors", self.spark.createDataFrame([(name, value)], "table_name string, cursor_nano long"))

    # -- rewriting parts of a table
    def rewrite_partitions(self, name: str, partition_col: str, values: Sequence,
                           transform: Callable[[DataFrame], DataFrame]) -> None:
        """Recompute only the given partitions of a table, all of them at once.

        ``transform`` maps the stored rows of those partitions to their new
        rows (keeping ``partition_col``). The files of all others stay.
        """
        before, entry = self._current(name)
        if entry is None or not values:
            return
        folders = {_folder_of(partition_col, value) for value in values}
        touched = [f for f in entry.files if folders & set(f.split("/"))]
        rows = transform(self._frame(name, entry, touched)).select(*entry.schema.names)
        files = self._write(name, rows.hint("rebalance", partition_col), entry.partition_by, ROWS_PER_FILE)
        kept = set(entry.files) - set(touched)
        self._change(name, before, Entry(entry.schema, (*sorted(kept), *files), entry.partition_by, entry.settings))

    def create_keyed(self, name: str, df: DataFrame, keys: Sequence[str], buckets: int | None = None) -> None:
        """Write a table split into buckets by the hash of ``keys``, for :meth:`merge`.

        The number of buckets follows the rows unless given; it stays as it is from then on.
        """
        keys = list(keys)
        if buckets is None:
            buckets = min(MAX_BUCKETS, max(MIN_BUCKETS, -(-df.count() // ROWS_PER_BUCKET)))
        before, _ = self._current(name)
        rows = df.withColumn(BUCKET, self._bucket(keys, buckets))
        files = self._write(name, rows.hint("rebalance", BUCKET), [BUCKET], ROWS_PER_FILE)
        self._change(name, before, Entry(rows.schema, tuple(files), (BUCKET,), {"keys": keys, "buckets": buckets}))

    @staticmethod
    def _bucket(keys: Sequence[str], buckets: int):
        return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")

    def merge(self, name: str, touched: DataFrame, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Change the rows of some keys of a keyed table; returns how many buckets were rewritten.

        ``touched`` holds the key columns of every row that may be added, changed or removed.
        ``transform`` maps the stored rows of their buckets, which include other keys, to the
        new rows of these buckets. The files of all other buckets are neither read nor written.
        """
        _, entry = self._current(name)
        keys, buckets = entry.settings["keys"], entry.settings["buckets"]
        numbers = [r[0] for r in touched.select(self._bucket(keys, buckets).alias("b")).distinct().collect()]
        self.rewrite_partitions(name, BUCKET, numbers, lambda stored: transform(stored.drop(BUCKET)).withColumn(
            BUCKET, self._bucket(keys, buckets)))
        return len(numbers)

    def move_rows(self, name: str, key: Column, doomed: DataFrame, archive: str) -> None:
        """Move the rows whose ``key`` is in the one column of ``doomed`` to the table ``archive``.

        Only files that hold such a row are rewritten; rows with a NULL key stay.
        """
        before, entry = self._current(name)
        doomed = doomed.toDF("_key").distinct()
        stored = self._frame(name, entry, entry.files, F.col("_metadata.file_path").alias("_file"))
        hit = stored.select("_file", key.alias("_key")).join(doomed, "_key", "left_semi").select("_file").distinct()
        touched = {f"{LOAD}=" + row[0].rpartition(f"/{LOAD}=")[2] for row in hit.collect()}
        if not touched:
            return
        kept = [file for file in entry.files if file not in touched]
        rows = self._frame(name, entry, sorted(touched)).withColumn("_key", key)
        with self._together():
            self.append(archive, rows.join(doomed, "_key", "left_semi").select(*entry.schema.names))
            left = rows.join(doomed, "_key", "left_anti").select(*entry.schema.names)
            files = self._write(name, left, entry.partition_by)
            self._change(name, before, Entry(entry.schema, (*kept, *files), entry.partition_by, entry.settings))

    # -- what was added
    def mark(self, name: str) -> frozenset[str]:
        """The table's files now, to ask :meth:`added_since` later."""
        _, entry = self._current(name)
        return frozenset(entry.files if entry else ())

    def added_since(self, name: str, mark: frozenset[str]) -> DataFrame | None:
        """Rows in files that came after ``mark``: those appended or inserted since then."""
        _, entry = self._current(name)
        return None if entry is None else self._frame(name, entry, [f for f in entry.files if f not in mark])
