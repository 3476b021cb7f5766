"""Jobs that load and count rows, and the floating-point projection, on made-up trips."""

from __future__ import annotations

import os
from datetime import datetime

from faregrid.plans import jobs
from faregrid.plans.batch_jobs import batch_refresh_job, version_expiry_job
from faregrid.plans.ingest import raw_ingest
from faregrid.schemas import RAW_COLUMNS
from faregrid.sources.catalog import Warehouse
from faregrid.sources.tables import lookups
from tests.test_functions import BASE, raw_rows
from tests.test_trip_csv import COLUMNS, GOOD


def test_float_projection_keeps_rows_and_doubles(spark, tmp_path):
    raw_rows(spark, {"trip_distance": 0.1}, {"VendorID": None, "passenger_count": 0}).coalesce(1).write.parquet(f"{tmp_path}/taxi_trips.parquet")
    out = jobs.project_float_job(spark, str(tmp_path))
    rows = {r.vendorid: r for r in out.collect()}
    assert len(rows) == 2 and rows[None].passenger_count == 0
    assert rows[1].trip_distance == 0.1 and rows[1].pickup_latitude == BASE["pickup_latitude"]
    assert {t for c, t in out.dtypes if c.endswith(("amount", "distance", "tude"))} == {"double"}


def test_row_counts_of_loaded_and_cleaned_trips(spark, tmp_path):
    raw_rows(spark, {}, {}, {"payment_type": 5}, {"passenger_count": 0}).write.parquet(f"{tmp_path}/taxi_trips.parquet")
    rows = jobs.row_count_job(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in rows} == {("raw.taxi_trips", 4), ("silver.stg_trips_spark", 3)}


def test_ingested_files_are_stored_and_counted(spark, tmp_path):
    os.makedirs(f"{tmp_path}/files")
    for name, lines in {"a": [GOOD, GOOD], "b": [GOOD, "no trip"]}.items():  # made-up trip files
        with open(f"{tmp_path}/files/{name}.csv", "w") as f:
            f.write("\n".join([COLUMNS, *lines]))
    wh = Warehouse(spark, f"{tmp_path}/wh")
    assert raw_ingest(wh, f"{tmp_path}/files") == 3
    assert raw_ingest(wh, f"{tmp_path}/files") == 3
    stored = wh.read("raw", "taxi_trips")
    assert stored.columns == RAW_COLUMNS and stored.count() == 3 and wh.row_count("quarantine", "bad_trip_lines") == 1


def test_monthly_exports_are_published_or_held_back_and_expire(spark, sf0001, tmp_path):
    for name, lookup in lookups(spark, sf0001).items():
        lookup.write.parquet(f"{tmp_path}/{name}.parquet")
    batches = [({}, "2015-01-01"), ({"VendorID": None}, "2015-02-01"), ({"tpep_dropoff_datetime": datetime(2015, 1, 15, 9)}, "2015-06-01")]
    for trip, month in batches:
        raw_rows(spark, trip).selectExpr(f"DATE '{month}' AS batch_month", "*").write.mode("append").parquet(f"{tmp_path}/trip_batches.parquet")
    rows = [(r.valid_rows, r.failed_gold_checks, r.published, r.fact_rows, r.monthly_rides) for r in batch_refresh_job(spark, str(tmp_path)).collect()]
    assert rows == [(1, 0, True, 1, 1), (1, 1, False, 1, 1), (1, 0, True, 2, 2)]
    left = [(r.table_name, r.version_date.month, r.row_count, r.is_current) for r in version_expiry_job(spark, str(tmp_path)).collect()]
    assert left[:2] == [("gold.fct_trips", 6, 3, True), ("mart.mart_monthly_summary", 6, 2, True)] and len(left) == 8
