"""Zone flows, hourly demand, rejection map and late arrivals on hand-worked rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal as D

from pyspark.sql import functions as F

from faregrid.operators.cleaning import clean_exact
from faregrid.operators.diagnostics import rule_rejection_counts, zone_rejection_map
from faregrid.operators.late_arrivals import monthly_late_arrivals
from faregrid.operators.zone_demand import mart_hourly_demand, mart_zone_flows
from faregrid.sources.tables import lookups, raw_trips
from tests.test_functions import raw_rows


def test_flows_keep_trips_that_end_outside_the_grid(spark):
    zones = spark.createDataFrame([(5, " Centre "), (8, None)], "location_id int, zone_name string")
    end = lambda minutes: {"tpep_dropoff_datetime": datetime(2015, 1, 15, 8, minutes)}
    raw = raw_rows(spark, end(5), end(7), end(30), {"dropoff_latitude": None}, {"passenger_count": 0})
    rows = {r.dropoff_location_id: r for r in mart_zone_flows(raw, zones).collect()}
    assert set(rows) == {0, 5}
    assert (rows[5].trip_count, rows[5].pickup_share, rows[5].total_revenue) == (3, 0.75, D("30.00"))
    assert rows[5].median_duration_minutes == D("7.00") and rows[5].pickup_zone_name == " Centre "
    assert rows[0].trip_count == 1 and rows[0].dropoff_zone_name is None


def test_demand_looks_a_week_back_without_zone_rules(spark):
    # 02:30 on 8 March 2015 does not exist in New York, the session's zone.
    start = datetime(2015, 3, 8, 2, 30, 59, 900000)
    at = lambda t: {"tpep_pickup_datetime": t, "tpep_dropoff_datetime": t + timedelta(minutes=9)}
    last = start + timedelta(days=7)
    raw = raw_rows(spark, at(start), at(start), at(last), at(start + timedelta(days=3)))
    got = {r.pickup_hour: (r.pickup_count, r.week_earlier_count) for r in mart_hourly_demand(clean_exact(raw)).collect()}
    assert got == {datetime(2015, 3, 8, 2): (2, 0), datetime(2015, 3, 11, 2): (1, 0), datetime(2015, 3, 15, 2): (1, 2)}
    assert mart_hourly_demand(clean_exact(raw.limit(0))).count() == 0


def test_rejection_map_rounds_and_finds_swapped_points(spark, odd):
    raw = raw_rows(
        spark,
        {"pickup_latitude": -73.985, "pickup_longitude": 40.745},
        {"pickup_latitude": None},
        {"pickup_latitude": 4.0e9},
        {"pickup_latitude": float("nan")},
    )
    got = {tuple(r) for r in zone_rejection_map(raw).filter("rule = 'latitude'").collect()}
    east = D("-73.90")
    assert got == {("latitude", D("-73.99"), D("40.75"), 1, 1), ("latitude", None, east, 2, 0), ("latitude", D("4000000000.00"), east, 1, 0)}
    trips = raw_trips(spark, odd)
    cells = zone_rejection_map(trips).groupBy("rule").agg(F.sum("rejected_pickups")).collect()
    counts = rule_rejection_counts(trips).filter("failed_rows > 0").select("rule", "failed_rows").collect()
    assert {tuple(r) for r in cells} == {tuple(r) for r in counts}


def test_late_rows_change_their_own_month(spark, sf0001):
    lk = lookups(spark, sf0001)
    march = {"tpep_pickup_datetime": datetime(2015, 3, 2, 9), "tpep_dropoff_datetime": datetime(2015, 3, 2, 9, 10)}
    in_time = raw_rows(spark, {}, {}).withColumn("batch_month", F.lit(date(2015, 1, 31)))
    late = raw_rows(spark, {"total_amount": 13.0}, {"passenger_count": 0}, {"VendorID": 2}, march, {"tpep_pickup_datetime": None})
    rows = monthly_late_arrivals(in_time.union(late.withColumn("batch_month", F.lit(date(2015, 3, 1)))), lk["vendor_lookup"], lk["rate_lookup"])
    got = {r.ride_month.month: tuple(r)[1:] for r in rows.collect()}
    # Vendor 1 goes from a mean total of 10 to 11; vendor 2 is new.
    assert got == {1: (5, 3, 2, 4, 2, D("0.00"), D("1.00"), D("0.00")), 3: (1, 0, 1, 1, 0, D("0.00"), D("0.00"), D("0.00"))}
