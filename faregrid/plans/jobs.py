"""Trip jobs over a folder of input tables.

Every job takes a SparkSession and the folder that holds the input Parquet
tables (``taxi_trips`` and the four lookups) and returns a DataFrame.  Jobs
that build a warehouse table store it in the session's catalog (see
:class:`~faregrid.sources.catalog.Warehouse`) and return the table as read
back.  Nothing is collected to the driver except check verdicts and row
counts, which are a few dozen numbers.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faregrid import schemas
from faregrid.functions import (
    duration_minutes,
    duration_whole_seconds,
    hour_of_day,
    month_start,
    time_of_day,
    zone_assignment,
)
from faregrid.operators import aggregates, diagnostics, joins, marts, quality, zone_demand
from faregrid.operators.cleaning import clean_exact, clean_float
from faregrid.operators.fleet_load import fleet_load
from faregrid.operators.late_arrivals import monthly_late_arrivals
from faregrid.operators.outlier_trips import outlier_trips
from faregrid.operators.projections import dimension_copy, fact_projection, project_exact, project_float
from faregrid.operators.rules import filter_rules, rules_named, canonical_rules
from faregrid.plans.refresh import full_refresh as run_full_refresh
from faregrid.sources.catalog import Warehouse
from faregrid.sources.seeds import SEED_TABLES, seed_load
from faregrid.sources.tables import lookups, raw_trips, read_table

log = logging.getLogger(__name__)

# -- inputs ------------------------------------------------------------------


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical silver rows of the folder's raw trips (the gold fact's content)."""
    return clean_exact(raw_trips(spark, folder))


def _lk(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return lookups(spark, folder)[name]


# -- projections and filters ---------------------------------------------------


def project_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    return project_exact(raw_trips(spark, folder))


def project_float_job(spark: SparkSession, folder: str) -> DataFrame:
    return project_float(raw_trips(spark, folder))


def fact_projection_job(spark: SparkSession, folder: str) -> DataFrame:
    return fact_projection(_fact(spark, folder))


def dimension_copy_job(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_copy(_lk(spark, folder, schemas.ZONE_LOOKUP))


def _filter_job(*rule_names: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return filter_rules(raw_trips(spark, folder), rules_named(*rule_names))

    job.__doc__ = f"Raw trips passing the rules {', '.join(rule_names)}; all 19 columns unchanged."
    return job


filter_positive_job = _filter_job("passenger_count", "trip_distance", "total_amount")
filter_sentinel_job = _filter_job("rate_code")
filter_in_list_job = _filter_job("payment_type")
filter_chronological_job = _filter_job("chronology")
filter_bounding_box_job = _filter_job("latitude", "longitude")


def filter_valid_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return filter_rules(raw_trips(spark, folder), canonical_rules())


# -- scalar functions ------------------------------------------------------------


def duration_minutes_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_trips(spark, folder)
    return raw.select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_duration_minutes"),
    )


def duration_whole_seconds_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_trips(spark, folder)
    return raw.select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        duration_whole_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_duration_minutes"),
    )


def hour_of_day_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_trips(spark, folder)
    return raw.select("tpep_pickup_datetime", hour_of_day("tpep_pickup_datetime").alias("pickup_hour"))


def time_of_day_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_trips(spark, folder)
    return raw.select("tpep_pickup_datetime", time_of_day("tpep_pickup_datetime").alias("time_of_day"))


def zone_assignment_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_trips(spark, folder)
    return raw.select(
        "pickup_latitude",
        "pickup_longitude",
        zone_assignment("pickup_latitude", "pickup_longitude").alias("pickup_location_id"),
    )


def month_truncation_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_trips(spark, folder)
    return raw.select("tpep_pickup_datetime", month_start("tpep_pickup_datetime").alias("ride_month"))


# -- joins ---------------------------------------------------------------------------


def join_vendor_job(spark: SparkSession, folder: str) -> DataFrame:
    return joins.join_vendor(_fact(spark, folder), _lk(spark, folder, schemas.VENDOR_LOOKUP))


def join_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    lk = lookups(spark, folder)
    return joins.join_vendor_rate(_fact(spark, folder), lk[schemas.VENDOR_LOOKUP], lk[schemas.RATE_LOOKUP])


def join_payment_job(spark: SparkSession, folder: str) -> DataFrame:
    return joins.join_payment(_fact(spark, folder), _lk(spark, folder, schemas.PAYMENT_LOOKUP))


def join_location_job(spark: SparkSession, folder: str) -> DataFrame:
    return joins.join_location(_fact(spark, folder), _lk(spark, folder, schemas.ZONE_LOOKUP))


def trip_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    lk = lookups(spark, folder)
    return joins.trip_enrichment(
        _fact(spark, folder),
        lk[schemas.VENDOR_LOOKUP],
        lk[schemas.RATE_LOOKUP],
        lk[schemas.PAYMENT_LOOKUP],
        lk[schemas.ZONE_LOOKUP],
    )


# -- aggregates ----------------------------------------------------------------------


def group_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.group_count(_fact(spark, folder))


def group_avg_job(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.group_avg(_fact(spark, folder))


def group_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.group_sum(_fact(spark, folder))


# -- silver, gold and marts (stored) -----------------------------------------------------


def stg_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical cleaning stored as ``silver.stg_trips``; returns the stored table."""
    wh = Warehouse(spark)
    wh.write(clean_exact(raw_trips(spark, folder)), "silver", "stg_trips")
    return wh.read("silver", "stg_trips")


def stg_trips_float_job(spark: SparkSession, folder: str) -> DataFrame:
    """Floating-point cleaning stored as ``silver.stg_trips_spark``; returns the stored table."""
    wh = Warehouse(spark)
    obs = Observation("stg_trips_spark")
    wh.write(clean_float(raw_trips(spark, folder)).observe(obs, F.count(F.lit(1)).alias("rows")), "silver", "stg_trips_spark")
    log.info("silver.stg_trips_spark: %d rows written", obs.get["rows"])
    return wh.read("silver", "stg_trips_spark")


def row_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded into ``raw.taxi_trips`` and written to ``silver.stg_trips_spark``.

    Counted while writing (``observe``), so no table is scanned a second time.
    """
    wh = Warehouse(spark)
    raw_obs, float_obs = Observation("raw"), Observation("float")
    wh.write(raw_trips(spark, folder).observe(raw_obs, F.count(F.lit(1)).alias("rows")), "raw", "taxi_trips")
    raw = wh.read("raw", "taxi_trips")
    wh.write(clean_float(raw).observe(float_obs, F.count(F.lit(1)).alias("rows")), "silver", "stg_trips_spark")
    rows = [("raw.taxi_trips", int(raw_obs.get["rows"])), ("silver.stg_trips_spark", int(float_obs.get["rows"]))]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def seed_load_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark)
    written = seed_load(wh, lookups(spark, folder))
    rows = [(name, wh.row_count(*name.split("."))) for name in written]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def star_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold fact and dimensions; returns ``gold.fct_trips`` read back."""
    wh = Warehouse(spark)
    seed_load(wh, lookups(spark, folder))
    wh.write(fact_projection(clean_exact(raw_trips(spark, folder))), "gold", "fct_trips")
    wh.write(dimension_copy(wh.read("gold", SEED_TABLES[schemas.ZONE_LOOKUP])), "gold", "dim_locations")
    return wh.read("gold", "fct_trips")


def mart_monthly_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    lk = lookups(spark, folder)
    wh = Warehouse(spark)
    mart = marts.mart_monthly_summary(_fact(spark, folder), lk[schemas.VENDOR_LOOKUP], lk[schemas.RATE_LOOKUP])
    wh.write(mart, "mart", "mart_monthly_summary")
    return wh.read("mart", "mart_monthly_summary").orderBy(F.asc_nulls_last("ride_month"))


def mart_payment_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark)
    mart = marts.mart_payment_breakdown(_fact(spark, folder), _lk(spark, folder, schemas.PAYMENT_LOOKUP))
    wh.write(mart, "mart", "mart_payment_breakdown")
    return wh.read("mart", "mart_payment_breakdown").orderBy(F.desc("trip_count"))


def mart_top_zones_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark)
    mart = marts.mart_top_zones(_fact(spark, folder), _lk(spark, folder, schemas.ZONE_LOOKUP))
    wh.write(mart, "mart", "mart_top_zones")
    return wh.read("mart", "mart_top_zones").orderBy(F.desc("pickup_count"))


def mart_zone_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips between pickup and drop-off zones, stored as ``mart.mart_zone_flows``."""
    wh = Warehouse(spark)
    wh.write(zone_demand.mart_zone_flows(raw_trips(spark, folder), _lk(spark, folder, schemas.ZONE_LOOKUP)), "mart", "mart_zone_flows")
    return wh.read("mart", "mart_zone_flows")


def mart_hourly_demand_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per zone and hour beside the week before, stored as ``mart.mart_hourly_demand``."""
    wh = Warehouse(spark)
    wh.write(zone_demand.mart_hourly_demand(_fact(spark, folder)), "mart", "mart_hourly_demand")
    return wh.read("mart", "mart_hourly_demand")


def fleet_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most trips under way at once, per vendor and day."""
    return fleet_load(_fact(spark, folder))


def top_zones_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest-zone ranking computed without writing anything."""
    return marts.mart_top_zones(_fact(spark, folder), _lk(spark, folder, schemas.ZONE_LOOKUP))


# -- refresh and checks ------------------------------------------------------------------


def full_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all layers from the folder's trips and lookups; one row per table written."""
    result = run_full_refresh(Warehouse(spark), raw_trips(spark, folder), lookups(spark, folder))
    return result.tables_df(spark)


def check_suite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full refresh and return the failures of its 30 checks."""
    result = run_full_refresh(Warehouse(spark), raw_trips(spark, folder), lookups(spark, folder))
    return result.checks_df(spark)


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_counts(raw_trips(spark, folder))


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    lk = lookups(spark, folder)
    pairs = [
        (schemas.VENDOR_LOOKUP, ["vendor_id", "vendor_name"]),
        (schemas.RATE_LOOKUP, ["rate_id", "rate_description"]),
        (schemas.PAYMENT_LOOKUP, ["payment_type_id", "payment_method"]),
        (schemas.ZONE_LOOKUP, ["location_id", "zone_name"]),
    ]
    parts = []
    for table, cols in pairs:
        for c in cols:
            parts.append(
                quality.duplicate_value_counts(lk[table], c).select(
                    F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "failures"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_accepted_values_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_trips(spark, folder)
    vendor = quality.values_outside(raw, "VendorID", (1, 2)).select(
        F.lit("VendorID").alias("column_name"), F.col("value").cast("int"), "row_count"
    )
    payment = quality.values_outside(raw, "payment_type", (1, 2, 3, 4)).select(
        F.lit("payment_type").alias("column_name"), F.col("value").cast("int"), "row_count"
    )
    return vendor.unionByName(payment)


def check_relationships_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_trips(spark, folder)
    lk = lookups(spark, folder)
    links = [
        (raw, "taxi_trips.VendorID", "VendorID", lk[schemas.VENDOR_LOOKUP], "vendor_lookup.vendor_id", "vendor_id"),
        (raw, "taxi_trips.RateCodeID", "RateCodeID", lk[schemas.RATE_LOOKUP], "rate_lookup.rate_id", "rate_id"),
        (
            raw,
            "taxi_trips.payment_type",
            "payment_type",
            lk[schemas.PAYMENT_LOOKUP],
            "payment_lookup.payment_type_id",
            "payment_type_id",
        ),
        (
            clean_exact(raw),
            "stg_trips.pickup_location_id",
            "pickup_location_id",
            lk[schemas.ZONE_LOOKUP],
            "zone_lookup.location_id",
            "location_id",
        ),
    ]
    parts = []
    for child, child_name, col, parent, parent_name, pcol in links:
        orphans = quality.orphan_rows(child, col, parent, pcol)
        parts.append(
            orphans.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
                F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"), "failures"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- diagnostics ---------------------------------------------------------------------------


def rejected_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips that canonical cleaning drops, stored as ``quarantine.rejected_trips``."""
    wh = Warehouse(spark)
    wh.write(diagnostics.rejected_trips(raw_trips(spark, folder)), "quarantine", "rejected_trips")
    return wh.read("quarantine", "rejected_trips")


def rule_rejection_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.rule_rejection_counts(raw_trips(spark, folder))


def duplicate_trip_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.duplicate_trip_report(raw_trips(spark, folder))


def zone_rejection_map_job(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.zone_rejection_map(raw_trips(spark, folder))


def outlier_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips that are far from what is usual between their two zones."""
    return outlier_trips(raw_trips(spark, folder))


def monthly_late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows per pickup month of ``trip_batches``, and how far they moved the monthly summary."""
    lk = lookups(spark, folder)
    return monthly_late_arrivals(read_table(spark, folder, schemas.TRIP_BATCHES), lk[schemas.VENDOR_LOOKUP], lk[schemas.RATE_LOOKUP])


def cleaner_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.cleaner_diff(raw_trips(spark, folder))
