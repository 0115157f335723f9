"""Web archives with an index: pages written as WARC records, and read back by byte range.

Every record is a gzip member of its own. The index has a row per record (archive, offset,
length, URL and digest), so a selection is made on it, and only the byte ranges of the selected
records are read. Neighbouring ranges are read together.

Archives are written and read by the tasks themselves, on any file system that pyarrow knows
(local or mounted paths, HDFS, S3, GCS). A task that is run again writes a new archive;
the index names only those of tasks that succeeded.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure.llm.batches import map_rows
from exposure.session import materialize

#: Equal payloads of at least this many bytes are stored once.
MIN_SHARED = 1000
ARCHIVE_BYTES = 1 << 30
#: Selected records up to ``GAP`` bytes apart are read together, at most ``READ_BYTES`` at once.
GAP, READ_BYTES = 64 << 10, 8 << 20
#: Archive bytes that one reading task gets.
TASK_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_DDL = "archive string, offset long, length long, url string, digest string, record_type string"
RECORD_DDL = ("record_id string, url string, record_type string, refers_to string, payload_digest string, "
              "payload_bytes long, payload binary")


def _file_system(path: str) -> tuple[FileSystem, str]:
    """The file system and path that a Hadoop path stands for."""
    scheme, colon, rest = path.partition(":/")
    if not colon:
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{'' if rest.startswith('/') else '/'}{rest.removeprefix('/')}")


def _record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the answer's headers without its payload."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:record:{record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        # Blanks and control characters can't stand in a header.
        head.append("WARC-Target-URI: " + quote(url, safe="".join(map(chr, range(33, 127)))))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str, date: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Write archives of records; yields their index rows."""
    system, root = _file_system(folder)
    system.create_dir(root, recursive=True)
    out = name = None
    offset = 0
    for record_id, url, payload, digest, refers_to in rows:
        if out is None or offset >= ARCHIVE_BYTES:
            if out is not None:
                out.close()
            name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
            out = system.open_output_stream(f"{root}/{name}", compression=None)
        record = _record(record_id or "", url, payload, digest, refers_to, date)
        out.write(record)
        yield f"{folder}/{name}", offset, len(record), url, digest, "response" if refers_to is None else "revisit"
        offset += len(record)
    if out is not None:
        out.close()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
                   date: dt.datetime | None = None) -> DataFrame:
    """Write each page as a WARC record below ``folder``; returns the stored index.

    Of pages with an equal payload of ``MIN_SHARED`` bytes or more, the one with the largest
    id holds it and the others refer to that one. A NULL text is an empty payload, and a NULL
    URL is left out. Rows that repeat an id are all written.
    """
    payload = F.encode(F.coalesce(F.col(text_col), F.lit("")), "utf-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= MIN_SHARED).groupBy("digest").agg(
        F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Stored, so that the join knows its size: a small one is sent to all tasks, and with a
    # large one adaptive execution splits a digest that very many pages share.
    shared = materialize(shared, "shared-payloads")
    refers = F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder")).cast("string")
    records = rows.join(shared, "digest", "left").select(F.col("id").cast("string"), "url", "payload", "digest", refers.alias("refers_to"))
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(map_rows(records, partial(_write, folder, stamp), INDEX_DDL), "warc-index")


def _parse(record: bytes) -> tuple:
    """Fields of one record. A payload that doesn't match its digest is an error."""
    head, _, rest = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(answer.decode().rpartition("Content-Length: ")[2])
    kind, refers = fields["WARC-Type"], fields.get("WARC-Refers-To")
    if kind == "response" and (hashlib.sha1(payload).hexdigest() != digest or len(payload) != size):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def name(text: str | None) -> str | None:
        return text and text.removeprefix("<urn:record:").removesuffix(">")

    return (name(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, name(refers), digest, size,
            payload if kind == "response" else None)


def _read(payloads: bool, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Records of index rows in order of archive and offset, several per read."""
    name = source = None
    run: list[tuple[int, int]] = []

    def load() -> Iterator[tuple]:
        start = run[0][0]
        data = source.read_at(run[-1][0] + run[-1][1] - start, start)
        for offset, length in run:
            found = _parse(data[offset - start:offset - start + length])
            yield found if payloads else (*found[:-1], None)
        run.clear()

    for archive, offset, length in rows:
        if run and (archive != name or offset - sum(run[-1]) > GAP or offset + length - run[0][0] > READ_BYTES):
            yield from load()
        if archive != name:
            if source is not None:
                source.close()
            system, path = _file_system(archive)
            name, source = archive, system.open_input_file(path)
        run.append((offset, length))
    if run:
        yield from load()


def read_records(selected: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the given index rows, read by byte range.

    ``payload_digest`` (SHA-1, hex) and ``payload_bytes`` are those of the full payload, also for
    a revisit, whose ``refers_to`` names the record that holds it.
    """
    size = selected.agg(F.sum("length")).first()[0] or 0
    tasks = max(selected.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    places = selected.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return map_rows(places.sortWithinPartitions("archive", "offset"), partial(_read, payloads), RECORD_DDL)
