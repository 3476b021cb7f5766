"""Raw-to-silver cleaning: rules, typed projection and derived columns.

Both cleanings are one ``filter`` followed by one ``select``: no shuffle, and
the rule comparisons reach the scan as pushed filters.  The derived columns
are computed from the raw values (zone on the raw doubles, durations on the
zone-less times).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions import duration_minutes, duration_whole_seconds, time_of_day, zone_assignment
from faregrid.operators.projections import exact_columns, float_columns, with_exact_measures
from faregrid.operators.rules import Rule, canonical_rules, filter_rules, float_rules


def _derived(duration) -> list:
    return [
        duration.alias("trip_duration_minutes"),
        time_of_day("tpep_pickup_datetime").alias("time_of_day"),
        zone_assignment("pickup_latitude", "pickup_longitude").alias("pickup_location_id"),
    ]


def exact_silver_columns() -> list:
    return exact_columns() + _derived(duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime"))


def float_silver_columns() -> list:
    return float_columns() + _derived(duration_whole_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime"))


def clean_exact(raw: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Canonical cleaning: eight rules, exact decimals, zone-less times.

    Repeated rows and unknown vendor or rate codes are kept.
    """
    kept = filter_rules(raw, rules or canonical_rules())
    return with_exact_measures(kept).select(*exact_silver_columns())


def clean_float(raw: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Floating-point cleaning: no payment-type rule, doubles, whole-second durations."""
    return filter_rules(raw, rules or float_rules()).select(*float_silver_columns())


def with_pass_flags(raw: DataFrame) -> DataFrame:
    """Raw rows with a ``kept_exact`` / ``kept_float`` flag per cleaning (no row dropped)."""
    exact = F.lit(True)
    for r in canonical_rules():
        exact = exact & r.passes
    flt = F.lit(True)
    for r in float_rules():
        flt = flt & r.passes
    return raw.withColumn("kept_exact", exact).withColumn("kept_float", flt)
