"""Input tables stored as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, schemas.TRIPS)


def lookups(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four lookups keyed by table name."""
    names = [schemas.VENDOR_LOOKUP, schemas.RATE_LOOKUP, schemas.PAYMENT_LOOKUP, schemas.ZONE_LOOKUP]
    return {n: read_table(spark, folder, n) for n in names}
