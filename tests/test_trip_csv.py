"""CSV trip files: header binding by name, strict parsing, line numbers, quarantine."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from faregrid.sources import trip_csv

COLUMNS = (
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,pickup_longitude,"
    "pickup_latitude,RateCodeID,store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,fare_amount,"
    "extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount"
)
REORDERED = (
    "RateCodeID,store_and_fwd_flag,VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,"
    "trip_distance,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,payment_type,fare_amount,"
    "extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount"
)
GOOD = "1,2015-01-01 02:00:22,2015-01-01 02:05:31,2,2.02,-73.77,40.64,1,N,-73.80,40.62,1,9,0.5,0.5,3.7,0,0.3,14"


def _write(folder: str, name: str, lines: list[str]) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines))


def test_files_with_odd_headers_and_damaged_lines(spark):
    folder = tempfile.mkdtemp(prefix="faregrid-csv-")
    # Made-up trip files: a byte-order mark with CRLF endings, spaced names, a reordered header.
    _write(
        folder,
        "a.csv",
        [
            "\ufeff" + COLUMNS + "\r",
            GOOD + "\r",
            GOOD + "\r",  # a repeated line stays twice
            "",
            "# export note, not a trip",
            GOOD + ",,",  # extra empty fields
            GOOD.replace("14", "$14.30") + "\r",
            "",
        ],
    )
    _write(
        folder,
        "b.csv",
        [
            ", ".join(COLUMNS.split(",")),
            ',"09/15/2015 12:04:45 AM","09/15/2015 12:15:25 PM", 1 ,0.49,-73.79,40.65,1,N,-73.78,40.65,1,7,0.5,0.5,1.73,0,0.3,10.03',
            '2,2015-01-01 00:00:00.5,2015-01-01 00:10:00,"1,0",1,-73.9,40.7,1,N,-73.9,40.7,1,7,0,0.5,1,0,0.3,9',
            "2,2015-02-30 00:00:00,2015-03-01 00:10:00,1,1,-73.9,40.7,1,N,-73.9,40.7,1,7,0,0.5,1,0,0.3,9",
            "2,2015-01-01",
        ],
    )
    _write(folder, "c.csv", [REORDERED, "5,Y,2,2015-06-01 10:00:00,2015-06-01 10:30:00,1,3.5,-73.9,40.7,-73.9,40.7,2,20,0,0.5,0,0,0.3,20.8"])

    rows, bad = trip_csv.parse_files(spark, folder)
    rows = rows.collect()
    assert len(rows) == 4
    b = [r for r in rows if r.VendorID is None][0]
    assert b.tpep_pickup_datetime == datetime(2015, 9, 15, 0, 4, 45)
    assert b.tpep_dropoff_datetime == datetime(2015, 9, 15, 12, 15, 25)
    assert b.passenger_count == 1
    c = [r for r in rows if r.RateCodeID == 5][0]
    assert c.VendorID == 2 and c.store_and_fwd_flag == "Y" and c.total_amount == 20.8
    assert sum(1 for r in rows if r.total_amount == 14.0) == 2
    got = sorted((r.file_name, r.line_no) for r in bad.collect())
    assert got == [("a.csv", 5), ("a.csv", 6), ("a.csv", 7), ("b.csv", 3), ("b.csv", 4), ("b.csv", 5)]


def test_line_numbers_hold_with_many_blocks_and_many_quotes(spark):
    folder = tempfile.mkdtemp(prefix="faregrid-csv-")
    # Made-up damaged lines: one with very many quotes, one with a stray quote in a number.
    lines = [COLUMNS] + [GOOD] * 300 + ['"' * 100_001, GOOD[:-2] + '1"4', GOOD + '"'] + [GOOD] * 50 + ["no trip"]
    _write(folder, "a.csv", lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows, bad = trip_csv.parse_files(spark, folder)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows.count() == 352
    assert sorted(r.line_no for r in bad.collect()) == [302, 355]
