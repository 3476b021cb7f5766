"""Table versions: readers keep their rows, runs side by side, restarts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from faregrid.sources.catalog import Warehouse
from faregrid.sources.trip_csv import _split_fields


def test_reader_keeps_rows_of_replaced_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.write(spark.range(3), "v1", "t")
    before = wh.read("v1", "t")
    wh.write(spark.range(5), "v1", "t")
    assert before.count() == 3
    assert wh.read("v1", "t").count() == 5
    assert Warehouse(spark, str(tmp_path)).read("v1", "t").count() == 5
    assert spark.table("v1.t").count() == 5


def test_written_tables_are_counted_without_a_read(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    frames = {
        "some": spark.range(7), "none": spark.range(7).filter("false"), "nulls": spark.createDataFrame([(None,), (None,)], "a int"),
        "twice": spark.range(2).union(spark.range(2)), "top": spark.range(9).orderBy("id").limit(5),
    }
    for name, df in frames.items():
        wh.write(df, "v7", name, count=True)
    wh.add_batch(spark.range(3), "v7", "some", "1")
    assert wh.row_count("v7", "some") == 10  # a batch leaves the whole table uncounted
    monkeypatch.setattr(Warehouse, "read", None)
    for run in (wh, Warehouse(spark, str(tmp_path))):
        assert [run.row_count("v7", t) for t in ("none", "nulls", "twice", "top")] == [0, 2, 4, 5]


def test_failed_write_leaves_table_whole(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.write(spark.range(3), "v2", "t")
    with pytest.raises(Exception):
        wh.write(spark.range(3).selectExpr("raise_error('stopped') AS id"), "v2", "t")
    assert Warehouse(spark, str(tmp_path)).read("v2", "t").count() == 3


def test_runs_side_by_side_read_what_they_wrote(spark, tmp_path):
    def run(rows: int) -> int:
        wh = Warehouse(spark, str(tmp_path))
        wh.write(spark.range(rows), "v3", "t")
        return wh.read("v3", "t").count()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(run, range(1, 9))) == list(range(1, 9))


def test_old_versions_expire_but_the_newest_and_shared_folders_stay(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for day in range(1, 11):
        wh.write(spark.range(day), "v4", "t", dated=date(2015, 1, day))
    assert wh.expire_versions("v4", "t", date(2015, 1, 8)) == set()
    left = wh.versions("v4", "t")
    assert [(v.dated.day, wh.read("v4", "t", version=v).count()) for v in left] == [(8, 8), (9, 9), (10, 10)]
    assert len(wh.folder_names(f"{tmp_path}/v4.db")) == 4  # their folders, and the lists
    wh.expire_versions("v4", "t", date(2016, 1, 1))
    assert [v.dated.day for v in wh.versions("v4", "t")] == [10] and spark.table("v4.t").count() == 10
    wh.add_batch(spark.range(2), "v4", "t", "late", dated=date(2015, 2, 1))
    # A later run leaves what it did not store, and says where that is.
    other = Warehouse(spark, str(tmp_path))
    other.write(spark.range(1), "v4", "t", dated=date(2015, 3, 1))
    assert len(other.expire_versions("v4", "t", date(2015, 2, 2))) == 2 and len(other.versions("v4", "t")) == 3
    assert other.read("v4", "t", version=other.versions("v4", "t")[1]).count() == 12


def test_fields_split_outside_quotes(spark):
    # Lines made up for the test: stray quotes at the start, in the middle and at the end.
    lines = ['a,"b,c",d', 'a,b"', '"a,b', 'a,b"c,d', ",,", '"' * 100_000 + ",x"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = [r.f for r in df.select("i", _split_fields(df.line).alias("f")).orderBy("i").collect()]
    assert got[:5] == [["a", '"b,c"', "d"], ["a", 'b"'], ['"a,b'], ["a", 'b"c,d'], ["", "", ""]]
    assert got[5][1] == "x"
