"""Rebuilding one layer or table, one-pass checks, and lookups from CSV."""

from __future__ import annotations

import tempfile

import pytest

from faregrid.operators.quality import standard_checks
from faregrid.plans import refresh
from faregrid.plans.refresh import full_refresh
from faregrid.sources.catalog import Warehouse
from faregrid.sources.seeds import read_seed_csv
from faregrid.sources.tables import lookups
from tests.test_functions import raw_rows


def test_checks_of_a_table_share_one_scan(spark):
    rows = [(None, "x", 1), (3, "night", 2), (3, None, 3), (4, "y", 1)]
    damaged = spark.createDataFrame(rows, "vendorid int, time_of_day string, payment_type int")
    for column in ("tpep_pickup_datetime", "trip_distance", "total_amount", "pickup_location_id"):
        damaged = damaged.selectExpr("*", f"cast(null as int) as {column}")
    folder = tempfile.mkdtemp(prefix="faregrid-checks-") + "/t"
    damaged.write.parquet(folder)
    report = standard_checks()["silver"].report(spark, {"stg_trips": spark.read.parquet(folder)})
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
    got = {(r.check_name, r.column_name): r.failures for r in report.collect()}
    assert len(got) == 11
    assert got["not_null", "vendorid"] == 1 and got["accepted_values", "vendorid"] == 2
    assert got["accepted_values", "time_of_day"] == 2 and got["not_null", "trip_distance"] == 4
    assert got["accepted_values", "payment_type"] == 0


def test_failed_exact_build_writes_no_float_table_and_silver_check_errors_are_reported(spark, sf0001, monkeypatch):
    def broken(*_):
        raise RuntimeError("made up for the test")

    wh = Warehouse(spark, root=tempfile.mkdtemp(prefix="faregrid-wh-"))
    with monkeypatch.context() as m:
        m.setattr(refresh, "clean_exact", broken)
        result = full_refresh(wh, raw_rows(spark, {}), lookups(spark, sf0001))
    assert [t[1] for t in result.tables] == ["raw.taxi_trips"] and not wh.exists("silver", "stg_trips_spark")
    run = refresh.FullRefresh(wh, refresh.raw_from_dataframe(raw_rows(spark, {})), lookups(spark, sf0001))
    real = run.suites["silver"].report
    monkeypatch.setattr(run.suites["silver"], "report", lambda s, t: real(s, t) if None in t.values() else broken())
    result = run.run()
    assert result.verdict == "passed" and len(result.tables) == 12 and "did not run" in result.notes[0]


def test_seed_csv_keeps_labels_as_written(spark):
    folder = tempfile.mkdtemp(prefix="faregrid-seed-")
    with open(f"{folder}/v.csv", "w") as f:
        f.write('vendor_id,vendor_name\n1," a ""b"" \\"\n2,\n,""\n')
    rows = {tuple(r) for r in read_seed_csv(spark, folder, "vendor_lookup").collect()}
    assert rows == {(1, ' a "b" \\'), (2, None), (None, "")}
