"""Incremental runs: only new batches, late rows update their own month, replays add nothing."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from faregrid.operators.cleaning import clean_exact
from faregrid.operators.marts import mart_monthly_summary
from faregrid.plans.incremental import IncrementalRun
from faregrid.plans.refresh import full_refresh
from faregrid.schemas import RAW_COLUMNS
from faregrid.sources.catalog import Warehouse
from faregrid.sources.tables import lookups
from faregrid.streaming.jobs import clean_stream, ingest_file_stream
from tests.oracle import assert_same_rows
from tests.test_functions import raw_rows
from tests.test_trip_csv import COLUMNS, GOOD


def _land(raw, landing, batch):
    raw.withColumn("ingest_batch", F.lit(batch)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("ingest_batch").parquet(landing)


def test_batches_late_rows_and_replays(spark, sf0001):
    root = tempfile.mkdtemp(prefix="faregrid-inc-")
    landing = f"{root}/landing"
    lk = lookups(spark, sf0001)
    run = IncrementalRun(Warehouse(spark, root=f"{root}/wh"), landing, lk)
    january = raw_rows(spark, {}, {}, {"VendorID": 2})
    # The second batch brings a March trip and a late January trip.
    late = raw_rows(
        spark,
        {"tpep_pickup_datetime": datetime(2015, 3, 2, 9, 0), "tpep_dropoff_datetime": datetime(2015, 3, 2, 9, 20)},
        {"total_amount": 20.0},
        {"passenger_count": 0},
    )
    _land(january, landing, 0)
    assert [o.batch for o in run.run()] == ["0"]
    _land(late, landing, 1)
    assert [o.batch for o in run.run()] == ["1"]
    assert run.run() == []
    # A replay of batch 1 after a stop (before it was recorded) replaces its own rows.
    run.process(1)

    everything = january.unionByName(late)
    expected_fact = clean_exact(everything)
    assert_same_rows(run.fact().collect(), expected_fact.collect(), "fact")
    assert_same_rows(run.silver().collect(), expected_fact.collect(), "silver")
    expected_mart = mart_monthly_summary(expected_fact, lk["vendor_lookup"], lk["rate_lookup"])
    assert_same_rows(run.monthly_mart().collect(), expected_mart.collect(), "mart")
    months = {r.ride_month for r in run.monthly_mart().collect()}
    assert months == {datetime(2015, 1, 1), datetime(2015, 3, 1)}


def test_batches_after_a_full_refresh_add_to_its_rows(spark, sf0001):
    root = tempfile.mkdtemp(prefix="faregrid-inc-")
    lk = lookups(spark, sf0001)
    wh = Warehouse(spark, root=f"{root}/wh")
    refreshed, new = raw_rows(spark, {}, {}, {"VendorID": 2}), raw_rows(spark, {"total_amount": 20.0})
    full_refresh(wh, refreshed, lk)
    run = IncrementalRun(wh, f"{root}/landing", lk)
    _land(new, f"{root}/landing", 7)
    assert [o.batch for o in run.run()] == ["7"]
    run.process(7)
    expected = clean_exact(refreshed.union(new))
    assert_same_rows(spark.table("silver.stg_trips").collect(), expected.collect(), "silver by name")
    assert_same_rows(spark.table("gold.fct_trips").collect(), expected.collect(), "fact by name")
    mart = mart_monthly_summary(expected, lk["vendor_lookup"], lk["rate_lookup"])
    assert_same_rows(spark.table("mart.mart_monthly_summary").collect(), mart.collect(), "mart by name")


def test_streams_append_to_their_named_tables(spark, sf0001):
    root = tempfile.mkdtemp(prefix="faregrid-stream-")
    wh = Warehouse(spark, root=f"{root}/wh")
    first, second = raw_rows(spark, {"passenger_count": 0}), raw_rows(spark, {}, {})
    for part in (first, second, second):
        part.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        clean_stream(spark, f"{root}/landing", wh, f"{root}/checkpoint")
    assert_same_rows(spark.table("silver.stg_trips").collect(), clean_exact(second.union(second)).collect(), "silver")

    os.makedirs(f"{root}/files")
    for name in "ab":  # made-up trip files: one trip, and in the second also a line that is none
        with open(f"{root}/files/{name}.csv", "w") as f:
            f.write("\n".join([COLUMNS, GOOD] + ["no trip"] * (name == "b")))
        ingest_file_stream(spark, f"{root}/files", wh, f"{root}/ingest")
    assert spark.table("raw.taxi_trips").columns == RAW_COLUMNS and spark.table("raw.taxi_trips").count() == 2
    assert [tuple(r) for r in spark.table("quarantine.bad_trip_lines").collect()] == [("b.csv", 3, "no trip")]
