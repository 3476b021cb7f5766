"""Per-code aggregates of the valid trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions import exact_mean, round_half_up
from faregrid.operators.marts import SCALES


def group_count(fact: DataFrame) -> DataFrame:
    """Trips per (vendorid, ratecodeid) code pair; NULL codes form their own groups."""
    return fact.groupBy("vendorid", "ratecodeid").agg(F.count(F.lit(1)).alias("trip_count"))


def group_avg(fact: DataFrame) -> DataFrame:
    """Trip count and exact mean duration, total, distance and tip per pickup zone."""
    measures = ["trip_duration_minutes", "total_amount", "trip_distance", "tip_amount"]
    aggs = [F.count(F.lit(1)).alias("trip_count")]
    for m in measures:
        aggs += [F.sum(m).alias(f"s_{m}"), F.count(m).alias(f"n_{m}")]
    grouped = fact.groupBy("pickup_location_id").agg(*aggs)
    return grouped.select(
        "pickup_location_id",
        "trip_count",
        *[exact_mean(F.col(f"s_{m}"), F.col(f"n_{m}"), SCALES[m]).alias(f"avg_{m}") for m in measures],
    )


def group_sum(fact: DataFrame) -> DataFrame:
    """Trip count and exact revenue (rounded to cents) per payment code."""
    grouped = fact.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("s")
    )
    return grouped.select(
        "payment_type", "trip_count", round_half_up(F.col("s"), 2).cast("decimal(38,2)").alias("total_revenue")
    )
