"""The three marts, in exact decimal arithmetic.

Each mart is split into a *partial* step (labels joined, then per-group row
count plus decimal sums and non-NULL counts) and a *finish* step (exact means
and rounding).  Partials merge by summing, so the same code serves a full
rebuild, month-by-month recomputation and streaming state, and a mean is
never a mean of means.  Spark runs the partial step as a map-side partial
aggregate followed by one small shuffle of groups, which also absorbs skew
towards a busy zone or month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.functions import exact_mean, month_start, round_half_up
from faregrid.operators.joins import join_location, join_payment, join_vendor_rate
from faregrid.schemas import ZONE_COLUMNS

# Scale of each measure's decimal type in the fact.
SCALES = {"trip_duration_minutes": 2, "total_amount": 6, "trip_distance": 6, "tip_amount": 6}

MONTHLY_KEYS = ["ride_month", "vendor_name", "rate_description"]
MONTHLY_MEASURES = ["trip_duration_minutes", "total_amount", "trip_distance"]
PAYMENT_KEYS = ["payment_method"]
PAYMENT_MEASURES = ["total_amount", "tip_amount"]
ZONE_KEYS = list(ZONE_COLUMNS)
ZONE_MEASURES = ["total_amount", "trip_distance"]

TOP_ZONES_K = 5


def partial_aggs(measures: list[str]) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in measures:
        aggs.append(F.sum(m).alias(f"sum_{m}"))
        aggs.append(F.count(m).alias(f"n_{m}"))
    return aggs


def merge_partials(partials: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Sum partial aggregates that share a group key."""
    aggs = [F.sum("rows").alias("rows")]
    for m in measures:
        aggs.append(F.sum(f"sum_{m}").alias(f"sum_{m}"))
        aggs.append(F.sum(f"n_{m}").alias(f"n_{m}"))
    return partials.groupBy(*keys).agg(*aggs)


def _mean(m: str) -> Column:
    return exact_mean(F.col(f"sum_{m}"), F.col(f"n_{m}"), SCALES[m])


# Monthly summary -------------------------------------------------------------


def monthly_labelled(fact: DataFrame, vendors: DataFrame, rates: DataFrame) -> DataFrame:
    joined = join_vendor_rate(fact, vendors, rates)
    return joined.withColumn("ride_month", month_start("tpep_pickup_datetime"))


def monthly_partials(fact: DataFrame, vendors: DataFrame, rates: DataFrame) -> DataFrame:
    return monthly_labelled(fact, vendors, rates).groupBy(*MONTHLY_KEYS).agg(*partial_aggs(MONTHLY_MEASURES))


def finish_monthly(partials: DataFrame) -> DataFrame:
    return partials.select(
        *MONTHLY_KEYS,
        F.col("rows").cast("bigint").alias("ride_count"),
        _mean("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        _mean("total_amount").alias("avg_total_amount"),
        _mean("trip_distance").alias("avg_trip_distance"),
    )


def mart_monthly_summary(fact: DataFrame, vendors: DataFrame, rates: DataFrame) -> DataFrame:
    """Rides and exact mean duration, total and distance per month, vendor name and rate label.

    Grouped by label, not code: unknown codes merge under a NULL label and
    codes sharing a label merge.  Ordered by month.
    """
    out = finish_monthly(monthly_partials(fact, vendors, rates))
    return out.orderBy(F.asc_nulls_last("ride_month"), F.asc_nulls_last("vendor_name"), F.asc_nulls_last("rate_description"))


# Payment breakdown -----------------------------------------------------------


def payment_partials(fact: DataFrame, payments: DataFrame) -> DataFrame:
    return join_payment(fact, payments).groupBy(*PAYMENT_KEYS).agg(*partial_aggs(PAYMENT_MEASURES))


def finish_payment(partials: DataFrame) -> DataFrame:
    return partials.select(
        "payment_method",
        F.col("rows").cast("bigint").alias("trip_count"),
        _mean("total_amount").alias("avg_total_amount"),
        _mean("tip_amount").alias("avg_tip_amount"),
        round_half_up(F.col("sum_total_amount"), 2).cast("decimal(38,2)").alias("total_revenue"),
    )


def mart_payment_breakdown(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Trips, exact mean total and tip, and revenue per payment method, busiest first."""
    out = finish_payment(payment_partials(fact, payments))
    return out.orderBy(F.desc("trip_count"), F.asc_nulls_last("payment_method"))


# Top zones -------------------------------------------------------------------


def zone_partials(fact: DataFrame, zones: DataFrame) -> DataFrame:
    return join_location(fact, zones).groupBy(*ZONE_KEYS).agg(*partial_aggs(ZONE_MEASURES))


def finish_zones(partials: DataFrame, k: int = TOP_ZONES_K) -> DataFrame:
    out = partials.select(
        *ZONE_KEYS,
        F.col("rows").cast("bigint").alias("pickup_count"),
        _mean("total_amount").alias("avg_total_amount"),
        _mean("trip_distance").alias("avg_trip_distance"),
    )
    # Ties on the count are broken on the zone columns so the cut is stable.
    order = [F.desc("pickup_count")] + [F.asc_nulls_last(c) for c in ZONE_KEYS]
    return out.orderBy(*order).limit(k)


def mart_top_zones(fact: DataFrame, zones: DataFrame, k: int = TOP_ZONES_K) -> DataFrame:
    """The ``k`` zones with the most pickups, with bounds, count and exact means.

    Sort plus limit, which Spark plans as a top-k (TakeOrderedAndProject)
    over the small grouped result, never a global window.
    """
    return finish_zones(zone_partials(fact, zones), k)


# All three marts from one pass ----------------------------------------------

CUBE_KEYS = ["ride_month", "vendorid", "ratecodeid", "payment_type", "pickup_location_id"]
CUBE_MEASURES = ["trip_duration_minutes", "total_amount", "trip_distance", "tip_amount"]


def trip_cube(fact: DataFrame) -> DataFrame:
    """Partial aggregates of the fact per month and code combination, in one pass.

    Months x vendor, rate, payment and zone codes are few, so this table is
    small however many trips there are.  Each mart is then a relabel and
    regroup of it: labels join onto codes (a key listed twice in a lookup
    repeats the partial row, as it would repeat each trip) and sums of sums
    stay exact.
    """
    keyed = fact.withColumn("ride_month", month_start("tpep_pickup_datetime"))
    return keyed.groupBy(*CUBE_KEYS).agg(*partial_aggs(CUBE_MEASURES))


def marts_from_cube(
    cube: DataFrame, vendors: DataFrame, rates: DataFrame, payments: DataFrame, zones: DataFrame, k: int = TOP_ZONES_K
) -> dict[str, DataFrame]:
    """The three marts from a :func:`trip_cube`, without another pass over the fact."""
    monthly = merge_partials(join_vendor_rate(cube, vendors, rates), MONTHLY_KEYS, MONTHLY_MEASURES)
    payment = merge_partials(join_payment(cube, payments), PAYMENT_KEYS, PAYMENT_MEASURES)
    zone = merge_partials(join_location(cube, zones), ZONE_KEYS, ZONE_MEASURES)
    return {
        "mart_monthly_summary": finish_monthly(monthly).orderBy(
            F.asc_nulls_last("ride_month"), F.asc_nulls_last("vendor_name"), F.asc_nulls_last("rate_description")
        ),
        "mart_payment_breakdown": finish_payment(payment).orderBy(F.desc("trip_count"), F.asc_nulls_last("payment_method")),
        "mart_top_zones": finish_zones(zone, k),
    }
