"""Web archives: what is written comes back, by the index alone."""

from __future__ import annotations

import gzip
import hashlib

from pyspark.sql import functions as F

from exposure.llm import warc
from exposure.llm.warc import read_records, write_archives
from exposure.session import work_dir

LONG = "ü<p>" * 400
PAGES = [(1, "https://a.example/x y\r\nz", LONG), (2, "https://a.example/2", LONG), (9, None, LONG), (9, None, LONG), (3, "", "short"), (4, "u", "short"),
         (5, "u", None), (6, "u", "a\r\n\r\nb\r\n\r\n"), (7, "u", "x" * 3_000_000), (None, "u", LONG)]


def test_records_come_back_whole(spark):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    folder = work_dir(spark, "test-warc")
    index = write_archives(pages, folder)
    rows = read_records(index).collect()
    texts = {p[0]: (p[2] or "").encode() for p in PAGES}
    assert sorted(r.record_id for r in rows) == sorted("" if p[0] is None else str(p[0]) for p in PAGES)
    for r in rows:
        text = texts[int(r.record_id) if r.record_id else None]
        assert (r.payload_bytes, r.payload_digest) == (len(text), hashlib.sha1(text).hexdigest())
        shared = r.record_id in ("1", "2", "")
        assert (r.record_type, r.refers_to) == (("revisit", "9") if shared else ("response", None))
        assert r.payload is None if shared else bytes(r.payload) == text
    assert {r.url for r in rows if r.record_id == "1"} == {"https://a.example/x%20y%0D%0Az"}
    archive = index.first().archive.removeprefix("file:")
    with gzip.open(archive) as file:
        assert file.read().startswith(b"WARC/1.1\r\nWARC-Type: ")
    assert read_records(write_archives(pages.limit(0), folder)).count() == 0


def test_only_selected_ranges_are_read(spark, monkeypatch):
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.lit("u").alias("url"),
                                    F.repeat(F.sha2(F.col("id").cast("string"), 512), 30).alias("html")).coalesce(1)
    index = write_archives(pages, work_dir(spark, "test-ranges"))
    places = [tuple(r) for r in index.orderBy("offset").select("archive", "offset", "length").collect()]
    reads = []

    class Source:
        def __init__(self, path):
            self.file = open(path, "rb")

        def read_at(self, size, offset):
            reads.append((offset, size))
            self.file.seek(offset)
            return self.file.read(size)

        def close(self):
            self.file.close()

    class System:
        open_input_file = staticmethod(Source)

    monkeypatch.setattr(warc, "GAP", 100)
    monkeypatch.setattr(warc, "_file_system", lambda path: (System, path.removeprefix("file:")))
    wanted = [places[i] for i in (3, 4, 5, 200)]
    found = list(warc._read(True, iter(wanted)))
    assert len(found) == 4
    assert reads == [(wanted[0][1], sum(p[2] for p in wanted[:3])), wanted[3][1:]]
