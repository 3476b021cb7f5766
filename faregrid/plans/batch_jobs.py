"""Jobs over a table of monthly trip exports, ``trip_batches``, which arrive one after another."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid import schemas
from faregrid.plans.incremental import load_dimensions, publish_batch
from faregrid.plans.rebuild import MARTS
from faregrid.session import scratch_folder
from faregrid.sources.catalog import Warehouse
from faregrid.sources.seeds import SEED_TABLES
from faregrid.sources.tables import lookups, read_table

#: Days that old versions of the published tables stay readable.
KEEP_DAYS = 90

MART_COUNTS = {"mart_monthly_summary": "ride_count", "mart_payment_breakdown": "trip_count", "mart_top_zones": "pickup_count"}


def batch_months(trips: DataFrame) -> list[date]:
    """Months that have a batch, oldest first."""
    return sorted(r[0] for r in trips.select("batch_month").distinct().collect())


def batch_of(trips: DataFrame, month: date) -> DataFrame:
    """The raw trips that one month's export delivered."""
    return trips.filter(F.col("batch_month") == month).drop("batch_month")


def batch_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every monthly batch that passes the checks; one row per batch with its outcome and the tables after it."""
    wh = Warehouse(spark, f"{scratch_folder(spark, 'batch-refresh')}/warehouse")
    load_dimensions(wh, lookups(spark, folder))
    trips, rows = read_table(spark, folder, schemas.TRIP_BATCHES), []
    for month in batch_months(trips):
        done = publish_batch(wh, batch_of(trips, month), str(month), dated=month)
        counts = [wh.row_count("gold", "fct_trips") if wh.exists("gold", "fct_trips") else 0]
        for mart, column in MART_COUNTS.items():
            counts.append(wh.read("mart", mart).agg(F.coalesce(F.sum(column), F.lit(0))).first()[0] if wh.exists("mart", mart) else 0)
        rows.append((month, done.raw_rows, done.valid_rows, done.failed_silver_checks, done.failed_gold_checks, done.published, *counts))
    return spark.createDataFrame(
        rows,
        "batch_month date, raw_rows bigint, valid_rows bigint, failed_silver_checks bigint, failed_gold_checks bigint, "
        "published boolean, fact_rows bigint, monthly_rides bigint, payment_trips bigint, zone_pickups bigint",
    )


def version_expiry_job(spark: SparkSession, folder: str, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Publish every monthly batch, then remove old versions of the tables; one row per version left."""
    wh = Warehouse(spark, f"{scratch_folder(spark, 'version-expiry')}/warehouse")
    trips = read_table(spark, folder, schemas.TRIP_BATCHES)
    months = batch_months(trips)
    if months:
        load_dimensions(wh, lookups(spark, folder), months[0])
    for month in months:
        publish_batch(wh, batch_of(trips, month), str(month), hold_back=False, dated=month)
    rows = []
    for layer, name in [("gold", "fct_trips"), *[("mart", m) for m in MARTS], *[("gold", t) for t in SEED_TABLES.values()]]:
        if months:
            wh.expire_versions(layer, name, months[-1] - timedelta(days=keep_days))
        versions = wh.versions(layer, name)
        rows += [(f"{layer}.{name}", v.dated, wh.read(layer, name, version=v).count(), v is versions[-1]) for v in versions]
    return spark.createDataFrame(rows, "table_name string, version_date date, row_count bigint, is_current boolean")
