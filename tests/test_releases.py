"""Releases of stored tables: all or nothing, untouched files stay, readers keep what they began on."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from exposure.session import work_dir
from exposure.sinks.warehouse import Warehouse


def _files(root: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names}


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, work_dir(spark, "test-releases"))


def test_a_failed_release_changes_nothing_and_leaves_nothing(wh):
    wh.overwrite("a", wh.spark.range(3))
    before = _files(wh.root)
    with pytest.raises(RuntimeError), wh.release():
        wh.overwrite("a", wh.spark.range(9))
        wh.overwrite("b", wh.spark.range(9))
        assert wh.read("a").count() == 9
        raise RuntimeError("made up for the test")
    assert wh.read("a").count() == 3 and wh.read("b") is None
    assert _files(wh.root) == before


def test_a_stopped_process_leaves_readers_on_the_whole_run_before(wh):
    with wh.release():
        wh.overwrite("a", wh.spark.range(3))
        wh.overwrite("b", wh.spark.range(3))
    stopped = Warehouse(wh.spark, wh.root)
    run = stopped.release()
    run.__enter__()
    stopped.overwrite("a", wh.spark.range(9))
    seen = Warehouse(wh.spark, wh.root)
    assert seen.read("a").count() == seen.read("b").count() == 3


def test_a_failed_step_is_taken_back_and_the_others_are_published(wh):
    with wh.release():
        wh.overwrite("a", wh.spark.range(1))
        with pytest.raises(RuntimeError), wh.step():
            wh.overwrite("a", wh.spark.range(2))
            wh.overwrite("b", wh.spark.range(2))
            raise RuntimeError("made up for the test")
    assert wh.read("a").count() == 1 and wh.read("b") is None


def test_a_merge_leaves_other_buckets_alone(wh):
    table = wh.spark.range(2000).withColumn("v", F.lit("old"))
    wh.create_keyed("t", table, ["id"])
    before, reader = set(wh.read("t").inputFiles()), wh.read("t")
    batch = wh.spark.createDataFrame([(7, "new")], "id long, v string")
    assert wh.merge("t", batch, lambda rows: rows.join(batch.select("id"), "id", "left_anti").unionByName(batch)) == 1
    after = set(wh.read("t").inputFiles())
    assert len(before - after) == 1 and len(before) == 16
    assert [r.v for r in wh.read("t").where("id = 7").collect()] == ["new"] and wh.read("t").count() == 2000
    assert reader.where("v = 'new'").isEmpty()


def test_moved_rows_leave_other_files_alone(wh):
    wh.overwrite("t", wh.spark.range(100).withColumn("k", F.expr("if(id = 99, null, struct(id as n))")).repartitionByRange(4, "id"))
    before = set(wh.read("t").inputFiles())
    for moved in (3, 0):
        mark = wh.mark("gone")
        wh.move_rows("t", F.col("k.n"), wh.spark.createDataFrame([(1,), (2,), (2,), (3,), (500,)], "id long"), "gone")
        added = wh.added_since("gone", mark)
        assert added.count() == moved
    assert len(before & set(wh.read("t").inputFiles())) == 3
    assert wh.read("t").count() == 97 and wh.read("gone").columns == ["id", "k"]


def test_empty_tables_keep_their_columns(wh):
    wh.create_keyed("t", wh.spark.range(0), ["id"])
    wh.merge("t", wh.spark.range(5), lambda rows: rows.unionByName(wh.spark.range(5)))
    assert wh.read("t").count() == 5
    wh.append("p", wh.spark.range(0).withColumn("day", F.current_date()), ["day"])
    assert wh.read("p").columns == ["id", "day"] and wh.read("p").count() == 0


def test_stored_tables_are_compressed_with_zstd(wh):
    wh.overwrite("a", wh.spark.range(3))
    assert {name.rpartition("/")[2].split(".", 1)[1] for name in wh.read("a").inputFiles()} == {"zstd.parquet"}
