"""Static lookups ("seeds") loaded into the gold layer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid import schemas
from faregrid.sources.catalog import Warehouse

# Seed file -> gold table name.
SEED_TABLES = {
    schemas.VENDOR_LOOKUP: "dim_vendor",
    schemas.RATE_LOOKUP: "dim_rate",
    schemas.PAYMENT_LOOKUP: "payment_types",
    schemas.ZONE_LOOKUP: "taxi_zones",
}

SEED_SCHEMAS = {
    schemas.VENDOR_LOOKUP: T.StructType(
        [T.StructField("vendor_id", T.IntegerType()), T.StructField("vendor_name", T.StringType())]
    ),
    schemas.RATE_LOOKUP: T.StructType(
        [T.StructField("rate_id", T.IntegerType()), T.StructField("rate_description", T.StringType())]
    ),
    schemas.PAYMENT_LOOKUP: T.StructType(
        [T.StructField("payment_type_id", T.IntegerType()), T.StructField("payment_method", T.StringType())]
    ),
    schemas.ZONE_LOOKUP: T.StructType(
        [
            T.StructField("location_id", T.IntegerType()),
            T.StructField("zone_name", T.StringType()),
            *[T.StructField(c, T.DoubleType()) for c in ("lat_min", "lat_max", "lon_min", "lon_max")],
        ]
    ),
}


def read_seed_csv(spark: SparkSession, path: str, seed: str) -> DataFrame:
    """Read a seed CSV, typed by the seed's schema (labels kept as written).

    Columns are found by their names in the header row, in any order; further
    ones are left out.  An empty field is NULL, two quotes are an empty text.
    """
    fields = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "\0")  # what an empty field becomes; the default would also take quoted ones
        .csv(path)
    )
    return fields.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SEED_SCHEMAS[seed].fields])


def seed_load(warehouse: Warehouse, seeds: dict[str, DataFrame], layer: str = "gold", dated: date | None = None) -> list[str]:
    """Store each seed row for row as its gold table; returns the qualified names written."""
    written = []
    for seed, table in SEED_TABLES.items():
        written.append(warehouse.write(seeds[seed], layer, table, dated))
    return written
