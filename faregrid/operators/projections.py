"""Typed projections of raw trips into the silver and gold column sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.functions import as_utc_instant
from faregrid.functions.numeric import with_exact_decimals
from faregrid.schemas import SILVER_COLUMNS, ZONE_COLUMNS


def _int(name: str) -> Column:
    return F.col(name).cast("int")


# Raw doubles stored as exact decimals: (column, precision, scale).
EXACT_DECIMALS = [
    ("trip_distance", 18, 6),
    ("total_amount", 18, 6),
    ("tip_amount", 18, 6),
    ("pickup_longitude", 16, 13),
    ("pickup_latitude", 16, 13),
]


def _exact(name: str) -> Column:
    return F.col(f"__exact_{name}")


def with_exact_measures(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``__exact_<column>`` decimals for the measures and coordinates."""
    return with_exact_decimals(raw, [(c, f"__exact_{c}", p, s) for c, p, s in EXACT_DECIMALS])


def exact_columns() -> list[Column]:
    """The 11 used raw columns with canonical types: ints, zone-less times, exact decimals.

    The decimal columns read the ``__exact_`` columns of :func:`with_exact_measures`.
    """
    return [
        _int("VendorID").alias("vendorid"),
        _int("RateCodeID").alias("ratecodeid"),
        F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.col("tpep_dropoff_datetime").cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        _int("passenger_count").alias("passenger_count"),
        _exact("trip_distance").alias("trip_distance"),
        _exact("total_amount").alias("total_amount"),
        _exact("tip_amount").alias("tip_amount"),
        _int("payment_type").alias("payment_type"),
        _exact("pickup_longitude").alias("pickup_longitude"),
        _exact("pickup_latitude").alias("pickup_latitude"),
    ]


def float_columns() -> list[Column]:
    """The same 11 columns with doubles and session timestamps read as UTC wall clocks."""
    return [
        _int("VendorID").alias("vendorid"),
        _int("RateCodeID").alias("ratecodeid"),
        as_utc_instant("tpep_pickup_datetime").alias("tpep_pickup_datetime"),
        as_utc_instant("tpep_dropoff_datetime").alias("tpep_dropoff_datetime"),
        _int("passenger_count").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        _int("payment_type").alias("payment_type"),
        F.col("pickup_longitude").cast("double").alias("pickup_longitude"),
        F.col("pickup_latitude").cast("double").alias("pickup_latitude"),
    ]


def project_exact(raw: DataFrame) -> DataFrame:
    return with_exact_measures(raw).select(*exact_columns())


def project_float(raw: DataFrame) -> DataFrame:
    return raw.select(*float_columns())


def fact_projection(silver: DataFrame) -> DataFrame:
    """The 14 silver columns, unchanged, as the gold fact."""
    return silver.select(*SILVER_COLUMNS)


def dimension_copy(zones: DataFrame) -> DataFrame:
    """Every zone column and row, unchanged, as the location dimension."""
    return zones.select(*ZONE_COLUMNS)
