"""How many trips are under way at once, to see how many cabs the demand takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.operators.zone_demand import hour_start


def fleet_load(fact: DataFrame) -> DataFrame:
    """The most trips under way at once per vendor and day, and when that was first reached.

    A trip is under way from its pickup up to, but not including, its drop-off.
    Starts and ends become steps up and down.  Steps are summed per hour first:
    the load at the start of each hour comes from these few sums, and the steps
    within an hour are added up hour by hour, so no task holds a vendor's year.
    """
    step = lambda at, by: F.struct(F.col(at).alias("moment"), F.lit(by).cast("long").alias("step"))
    # Where a trip runs past midnight, the new day starts with it: a step of 0.
    last = F.to_date(F.col("tpep_dropoff_datetime"))
    first = F.date_add(F.to_date(F.col("tpep_pickup_datetime")), 1)
    days = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))
    midnights = F.transform(days, lambda d: F.struct(d.cast("timestamp_ntz").alias("moment"), F.lit(0).cast("long").alias("step")))
    steps = fact.select("vendorid", F.explode(F.concat(F.array(step("tpep_pickup_datetime", 1), step("tpep_dropoff_datetime", -1)), midnights)).alias("s"))
    moments = steps.groupBy("vendorid", F.col("s.moment").alias("moment")).agg(F.sum("s.step").alias("step"))
    moments = moments.withColumn("hour", hour_start("moment"))

    before = Window.partitionBy("vendorid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("vendorid", "hour").agg(F.sum("step").alias("step"))
    hours = hours.select(F.col("vendorid").alias("v"), F.col("hour").alias("h"), F.coalesce(F.sum("step").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("vendorid", "hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    loads = moments.withColumn("within", F.sum("step").over(within))
    loads = loads.join(hours, F.col("vendorid").eqNullSafe(F.col("v")) & (F.col("hour") == F.col("h")))
    loads = loads.select("vendorid", F.to_date("moment").alias("service_day"), (F.col("base") + F.col("within")).alias("load"), "moment")
    peaks = loads.filter("load > 0").groupBy("vendorid", "service_day").agg(F.min(F.struct((-F.col("load")).alias("below"), "moment")).alias("peak"))
    return peaks.select("vendorid", "service_day", (-F.col("peak.below")).alias("peak_trips"), F.col("peak.moment").alias("peak_start"))
