"""How much rows that arrive after their pickup month change the monthly ride summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions import month_start
from faregrid.operators import marts
from faregrid.operators.cleaning import exact_silver_columns
from faregrid.operators.projections import with_exact_measures
from faregrid.operators.rules import canonical_rules, filter_rules
from faregrid.session import ensure_checkpoint_dir

#: Means of the monthly summary, and the column with their largest change.
CHANGES = {
    "avg_trip_duration_minutes": "max_duration_change",
    "avg_total_amount": "max_total_change",
    "avg_trip_distance": "max_distance_change",
}


def monthly_late_arrivals(batches: DataFrame, vendors: DataFrame, rates: DataFrame) -> DataFrame:
    """Per pickup month: raw rows, late ones, and the monthly summary with them against without them.

    ``batches`` has the raw trip columns and ``batch_month``, a day of the
    month in which the row arrived.  A row is late if that is a later month
    than its pickup's.  One pass sums late and other trips apart; the summary
    before and after comes from these sums.  Rows without a pickup time are
    left out.
    """
    late = F.coalesce(F.trunc("batch_month", "MM") > F.trunc(F.to_date("tpep_pickup_datetime"), "MM"), F.lit(False))
    marked = batches.filter("tpep_pickup_datetime is not null").withColumn("late", late)
    months = marked.groupBy(month_start("tpep_pickup_datetime").alias("ride_month")).agg(
        F.count("*").alias("raw_rows"), F.count_if("late").alias("late_rows")
    )

    trips = with_exact_measures(filter_rules(marked, canonical_rules())).select(*exact_silver_columns(), "late")
    keys, measures = marts.MONTHLY_KEYS, marts.MONTHLY_MEASURES
    sums = marts.monthly_labelled(trips, vendors, rates).groupBy(*keys, "late").agg(*marts.partial_aggs(measures))
    ensure_checkpoint_dir(batches.sparkSession)
    sums = sums.checkpoint()  # a few rows per month
    after = marts.finish_monthly(marts.merge_partials(sums, keys, measures)).alias("a")
    before = marts.finish_monthly(marts.merge_partials(sums.filter("not late"), keys, measures)).alias("b")

    same_group = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    values = ["ride_count", *CHANGES]
    equal = F.struct(*[f"a.{v}" for v in values]).eqNullSafe(F.struct(*[f"b.{v}" for v in values]))
    moved = after.join(before, same_group, "left").groupBy("a.ride_month").agg(
        F.coalesce(F.sum("b.ride_count"), F.lit(0)).alias("rides_before"),
        F.sum("a.ride_count").alias("rides_after"),
        F.count_if(~equal).alias("changed_groups"),
        *[F.max(F.abs(F.col(f"a.{v}") - F.col(f"b.{v}"))).cast("decimal(38,2)").alias(name) for v, name in CHANGES.items()],
    )
    counts = ["rides_before", "rides_after", "changed_groups"]
    return months.join(moved, "ride_month", "left").fillna(0, counts).select("ride_month", "raw_rows", "late_rows", *counts, *CHANGES.values())
