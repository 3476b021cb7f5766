"""Valid trips whose distance, duration or total is far from what is usual between their two zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.functions import zone_assignment
from faregrid.operators.cleaning import exact_silver_columns
from faregrid.operators.projections import with_exact_measures
from faregrid.operators.rules import canonical_rules, filter_rules

MEASURES = ["trip_distance", "trip_duration_minutes", "total_amount"]
#: A value is an outlier from so many interquartile ranges outside of the quartiles.
RANGES = 3
_ROUTE = ["pickup_location_id", "dropoff_location_id"]


def route_quartiles(trips: DataFrame) -> DataFrame:
    """Exact lower and upper quartile of each measure per pair of zones, as ``<measure>_low`` and ``<measure>_high``.

    Equal values are counted before they are ordered, so a busy pair brings
    its distinct values together and not its trips.
    """
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(18,6)").alias("value")) for m in MEASURES]))
    counts = trips.select(*_ROUTE, values.alias("m")).filter("m.value is not null").groupBy(*_ROUTE, "m.measure", "m.value").count()
    every = Window.partitionBy(*_ROUTE, "measure")
    counts = counts.withColumn("n", F.sum("count").over(every)).withColumn("up_to", F.sum("count").over(every.orderBy("value")))
    quartile = lambda m, k: F.min(F.when((F.col("measure") == m) & (4 * F.col("up_to") >= k * F.col("n")), F.col("value")))
    return counts.groupBy(*_ROUTE).agg(*[quartile(m, k).alias(f"{m}_{name}") for m in MEASURES for k, name in ((1, "low"), (3, "high"))])


def _is_outlier(measure: str) -> Column:
    value, low, high = F.col(measure), F.col(f"{measure}_low"), F.col(f"{measure}_high")
    return (value > high + RANGES * (high - low)) | (value < low - RANGES * (high - low))


def outlier_trips(raw: DataFrame) -> DataFrame:
    """Trips that canonical cleaning keeps and that have an outlying measure, with the names of these measures.

    Usual values are those of the trips between the same two zones; a point in
    no zone box is in zone 0.  Repeated trips all count and are all listed.
    """
    valid = with_exact_measures(filter_rules(raw, canonical_rules()))
    trips = valid.select(*exact_silver_columns(), zone_assignment("dropoff_latitude", "dropoff_longitude").alias("dropoff_location_id"))
    # At most one row per pair of zones of the fixed grid.
    compared = trips.join(F.broadcast(route_quartiles(trips)), _ROUTE)
    outlying = F.array_compact(F.array(*[F.when(_is_outlier(m), F.lit(m)) for m in MEASURES]))
    return compared.select(*trips.columns, outlying.alias("outlier_measures")).filter(F.size("outlier_measures") > 0)
