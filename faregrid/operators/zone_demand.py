"""Marts about where and when trips start: flows between zones, and hourly demand against the week before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.functions import duration_minutes, round_half_up, zone_assignment
from faregrid.functions.numeric import with_exact_decimals
from faregrid.operators.joins import bounded_broadcast
from faregrid.operators.rules import canonical_rules, filter_rules
from faregrid.session import ensure_checkpoint_dir

#: Hours between a pickup hour and the one that it is compared with.
WEEK_HOURS = 168


def mart_zone_flows(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid trips per pickup and drop-off zone, with revenue, share of the pickup zone and median duration.

    Both zones come from the raw points; a point in no zone box is zone 0.
    The median is an approximate percentile, so a busy pair needs a small
    sketch per task instead of all its durations in one place.
    """
    valid = with_exact_decimals(filter_rules(raw, canonical_rules()), [("total_amount", "revenue", 18, 6)])
    trips = valid.select(
        zone_assignment("pickup_latitude", "pickup_longitude").alias("pickup_location_id"),
        zone_assignment("dropoff_latitude", "dropoff_longitude").alias("dropoff_location_id"),
        "revenue",
        duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("minutes"),
    )
    flows = trips.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count("*").alias("trip_count"),
        round_half_up(F.sum("revenue"), 2).cast("decimal(38,2)").alias("total_revenue"),
        F.percentile_approx("minutes", 0.5).cast("decimal(12,2)").alias("median_duration_minutes"),
    )
    for side in ("pickup", "dropoff"):
        names = zones.select(F.col("location_id").alias(f"{side}_location_id"), F.col("zone_name").alias(f"{side}_zone_name"))
        flows = flows.join(bounded_broadcast(names), f"{side}_location_id", "left")
    from_zone = F.sum("trip_count").over(Window.partitionBy("pickup_location_id"))
    return flows.select(
        "pickup_location_id", "dropoff_location_id", "pickup_zone_name", "dropoff_zone_name", "trip_count",
        (F.col("trip_count") / from_zone).alias("pickup_share"), "total_revenue", "median_duration_minutes",
    )


def hour_start(ts: str) -> Column:
    """The full hour of a wall-clock time, zone-less (``date_trunc`` would add a zone)."""
    return F.col(ts) - F.make_dt_interval(mins=F.minute(ts), secs=F.date_part(F.lit("SECOND"), ts))


def mart_hourly_demand(fact: DataFrame) -> DataFrame:
    """Pickups per zone and hour beside those of the same hour a week earlier.

    A zone has a row for an hour with a pickup, and for one whose hour a week
    earlier had any, up to the latest pickup hour of all trips.
    """
    hours = fact.groupBy("pickup_location_id", hour_start("tpep_pickup_datetime").alias("pickup_hour")).agg(F.count("*").alias("n"))
    ensure_checkpoint_dir(fact.sparkSession)
    hours = hours.checkpoint()  # a row per zone and hour, read three times below
    later = F.col("pickup_hour") + F.make_dt_interval(hours=F.lit(WEEK_HOURS))
    both = hours.select("pickup_location_id", "pickup_hour", F.col("n").alias("now"), F.lit(0).alias("before")).union(
        hours.select("pickup_location_id", later, F.lit(0), "n")
    )
    latest = hours.agg(F.max("pickup_hour")).first()[0]
    return both.filter(F.col("pickup_hour") <= F.lit(latest and latest.isoformat()).cast("timestamp_ntz")).groupBy("pickup_location_id", "pickup_hour").agg(
        F.sum("now").alias("pickup_count"), F.sum("before").alias("week_earlier_count")
    )
