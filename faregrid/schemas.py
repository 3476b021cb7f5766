"""Column names and types of the raw, silver and mart tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns of a raw trip record, in export order, with the types that
# inference gives them.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("RateCodeID", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]
RAW_COLUMNS: list[str] = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# Silver / gold fact columns, in stored order.
SILVER_COLUMNS: list[str] = [
    "vendorid",
    "ratecodeid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "total_amount",
    "tip_amount",
    "payment_type",
    "pickup_longitude",
    "pickup_latitude",
    "trip_duration_minutes",
    "time_of_day",
    "pickup_location_id",
]

# Exact decimal types of the canonical silver layer.
MEASURE_TYPE = T.DecimalType(18, 6)
COORDINATE_TYPE = T.DecimalType(16, 13)
DURATION_TYPE = T.DecimalType(12, 2)
MART_MEASURE_TYPE = T.DecimalType(38, 2)

ZONE_COLUMNS: list[str] = ["location_id", "zone_name", "lat_min", "lat_max", "lon_min", "lon_max"]

# Names of the project's input tables.
TRIPS = "taxi_trips"
TRIP_FILES = "trip_files"
TRIP_BATCHES = "trip_batches"
VENDOR_LOOKUP = "vendor_lookup"
RATE_LOOKUP = "rate_lookup"
PAYMENT_LOOKUP = "payment_lookup"
ZONE_LOOKUP = "zone_lookup"
