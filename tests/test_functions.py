"""Edge rows for the column functions, cleaning rules and exact arithmetic."""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from faregrid.functions import (
    duration_minutes,
    duration_whole_seconds,
    exact_decimal,
    exact_mean,
    hour_of_day,
    month_start,
    time_of_day,
    zone_assignment,
)
from faregrid.functions.numeric import with_exact_decimals
from faregrid.operators.cleaning import clean_exact, clean_float
from faregrid.schemas import RAW_SCHEMA

# A made-up trip row for the tests; each case changes a few fields of it.
BASE = dict(
    VendorID=1,
    tpep_pickup_datetime=datetime(2015, 1, 15, 8, 0, 0),
    tpep_dropoff_datetime=datetime(2015, 1, 15, 8, 10, 0),
    passenger_count=1,
    trip_distance=2.0,
    pickup_longitude=-73.90,
    pickup_latitude=40.70,
    RateCodeID=1,
    store_and_fwd_flag="N",
    dropoff_longitude=-73.9,
    dropoff_latitude=40.7,
    payment_type=1,
    fare_amount=8.0,
    extra=0.5,
    mta_tax=0.5,
    tip_amount=1.0,
    tolls_amount=0.0,
    improvement_surcharge=0.3,
    total_amount=10.0,
)


def raw_rows(spark, *changes):
    rows = [Row(**{**BASE, **c}) for c in changes]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def times(spark, pairs):
    return spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")


def test_duration_counts_fractions_and_ignores_zones(spark):
    df = times(
        spark,
        [
            (datetime(2015, 1, 15, 8, 0, 0, 900000), datetime(2015, 1, 15, 8, 0, 1, 200000)),
            (datetime(2015, 3, 8, 1, 50), datetime(2015, 3, 8, 3, 10)),
            (datetime(2015, 3, 8, 1, 53, 9), datetime(2015, 3, 8, 2, 3, 45)),
            (datetime(2015, 1, 31, 23, 55), datetime(2015, 2, 1, 0, 5)),
            (datetime(2015, 1, 1, 0, 0, 0, 300000), datetime(2015, 1, 1, 0, 0, 0)),
            (None, datetime(2015, 1, 1)),
        ],
    )
    out = df.select(
        duration_minutes("a", "b").alias("exact"), duration_whole_seconds("a", "b").alias("whole")
    ).collect()
    assert [r.exact for r in out] == [
        Decimal("0.01"),
        Decimal("80.00"),
        Decimal("10.60"),
        Decimal("10.00"),
        Decimal("-0.01"),
        None,
    ]
    assert [r.whole for r in out] == [0.02, 80.0, 10.6, 10.0, 0.0, None]


def test_hour_bands_and_month(spark):
    stamps = [
        datetime(2015, 1, 1, 5, 59, 59),
        datetime(2015, 1, 1, 6, 0, 0),
        datetime(2015, 1, 1, 11, 59, 59),
        datetime(2015, 1, 1, 12, 0, 0),
        datetime(2015, 1, 1, 17, 59, 59),
        datetime(2015, 1, 1, 18, 0, 0),
        datetime(2015, 1, 1, 21, 59, 59),
        datetime(2015, 1, 31, 22, 0, 0),
        datetime(2008, 2, 29, 23, 59, 59, 999999),
        None,
    ]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz")
    out = df.select(time_of_day("t").alias("tod"), hour_of_day("t").alias("h"), month_start("t").alias("m")).collect()
    assert [r.tod for r in out] == [
        "night", "morning", "morning", "afternoon", "afternoon", "evening", "evening", "night", "night", "night"
    ]
    assert out[8].h == 23 and out[9].h is None
    assert out[7].m == datetime(2015, 1, 1) and out[8].m == datetime(2008, 2, 1) and out[9].m is None


def test_zone_edges_take_the_first_box(spark):
    points = [
        (40.50, -74.30, 1),
        (40.90, -73.70, 9),
        (40.65, -74.00, 1),
        (40.75, -73.85, 5),
        (40.75, -73.95, 5),
        (40.7501, -73.8499, 9),
        (40.4999, -73.90, 0),
        (40.70, -73.6999, 0),
        (0.0, 0.0, 0),
        (None, -73.9, 0),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in points], "lat double, lon double")
    got = [r[0] for r in df.select(zone_assignment("lat", "lon")).collect()]
    assert got == [z for _, _, z in points]


@pytest.mark.parametrize("scale,precision", [(13, 16), (6, 18)])
def test_exact_decimal_rounds_the_binary_value_half_away(spark, scale, precision):
    values = [
        -74.06793212890625,  # an exact tie at 13 places
        40.74517822265625,
        -73.97457122802734,
        1.0000005,
        0.125,
        -0.0000005,
        2.675,
        123.4567890123456,
        0.0,
        -0.0,
        5e-15,
    ]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    staged = with_exact_decimals(df, [("x", "y", precision, scale)]).collect()
    column = df.select(exact_decimal("x", precision, scale).alias("y")).collect()
    q = Decimal(1).scaleb(-scale)
    expected = [Decimal(v).quantize(q, ROUND_HALF_UP) for v in values]
    assert [r.y for r in staged] == expected
    assert [r.y for r in column] == expected


def test_exact_decimal_nan_null_and_overflow(spark):
    df = spark.createDataFrame([(float("nan"),), (None,)], "x double")
    assert [r.y for r in with_exact_decimals(df, [("x", "y", 18, 6)]).collect()] == [None, None]
    big = spark.createDataFrame([(1e12,)], "x double")
    with pytest.raises(Exception, match="out of range"):
        with_exact_decimals(big, [("x", "y", 18, 6)]).collect()


def test_exact_mean_is_exact_and_half_away(spark):
    df = spark.createDataFrame(
        [("a", Decimal("0.01")), ("a", Decimal("0.06")), ("b", Decimal("-0.005")), ("c", None)],
        "k string, v decimal(18,6)",
    )
    out = dict(
        df.groupBy("k")
        .agg(exact_mean(F.sum("v"), F.count("v"), 6).alias("m"))
        .collect()
    )
    assert out == {"a": Decimal("0.04"), "b": Decimal("-0.01"), "c": None}


def test_cleaning_rules_on_edge_rows(spark):
    raw = raw_rows(
        spark,
        {},
        {"passenger_count": 0},
        {"trip_distance": -1.0},
        {"total_amount": None},
        {"RateCodeID": 99},
        {"RateCodeID": None},
        {"RateCodeID": 7},
        {"payment_type": 5},
        {"payment_type": None},
        {"tpep_dropoff_datetime": datetime(2015, 1, 15, 8, 0, 0)},
        {"pickup_latitude": 0.0, "pickup_longitude": 0.0},
        {"pickup_latitude": 40.4999},
        {"VendorID": 3},
        {"VendorID": None},
        {"tip_amount": None},
    )
    exact = clean_exact(raw).collect()
    flt = clean_float(raw).collect()
    # base, rate 7, vendor 3, vendor NULL, tip NULL
    assert len(exact) == 5
    # plus payment 5 and payment NULL
    assert len(flt) == 7
    base = exact[0]
    assert base.trip_duration_minutes == Decimal("10.00")
    assert base.time_of_day == "morning" and base.pickup_location_id == 5
    assert base.pickup_latitude == Decimal("40.7000000000000")
    assert {r.ratecodeid for r in exact} == {1, 7}


def test_duplicate_report_counts_exact_copies(spark):
    from faregrid.operators.diagnostics import duplicate_trip_report

    raw = raw_rows(
        spark,
        {},
        {},
        {},
        {"tip_amount": None},
        {"tip_amount": None},
        {"extra": -0.0},
        {"extra": 0.0, "VendorID": 2},
        {"extra": -0.0, "VendorID": 2},
        {"VendorID": 3},
    )
    got = {(r.VendorID, r.tip_amount, r.copies) for r in duplicate_trip_report(raw).collect()}
    assert got == {(1, 1.0, 3), (1, None, 2), (2, 1.0, 2)}
