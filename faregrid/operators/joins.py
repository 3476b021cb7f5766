"""Left outer joins from the trip fact to its lookups.

Lookups are tiny next to the fact, so each join broadcasts the lookup and
keeps the fact where it is (no shuffle).  The broadcast is only hinted after
the lookup's row count is checked against a bound; a lookup beyond the bound
is joined without the hint and Spark (with AQE) picks the strategy from
runtime sizes.  An unmatched or NULL key keeps the trip with NULL labels; a
key listed twice in a lookup repeats the trip, as an equi-join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.schemas import SILVER_COLUMNS, ZONE_COLUMNS

# Largest lookup, in rows, that is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the lookup has at most ``max_rows`` rows.

    The count runs on the lookup alone (for Parquet it is answered from file
    footers), so it costs one small job and never touches the fact.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def _left_join(fact: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str, labels: list[str]) -> DataFrame:
    side = bounded_broadcast(lookup.select(F.col(lookup_key).alias("__key"), *labels))
    joined = fact.join(side, fact[fact_key] == side["__key"], "left")
    return joined.drop("__key")


def join_vendor(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Fact rows plus ``vendor_name`` on ``vendorid = vendor_id``."""
    return _left_join(fact, vendors, "vendorid", "vendor_id", ["vendor_name"])


def join_rate(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Fact rows plus ``rate_description`` on ``ratecodeid = rate_id``."""
    return _left_join(fact, rates, "ratecodeid", "rate_id", ["rate_description"])


def join_vendor_rate(fact: DataFrame, vendors: DataFrame, rates: DataFrame) -> DataFrame:
    """Star join of the fact with the vendor and rate lookups."""
    return join_rate(join_vendor(fact, vendors), rates)


def join_payment(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Fact rows plus ``payment_method`` on ``payment_type = payment_type_id``."""
    return _left_join(fact, payments, "payment_type", "payment_type_id", ["payment_method"])


def join_location(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact rows plus the six zone columns on ``pickup_location_id = location_id``."""
    side = bounded_broadcast(zones.select(*ZONE_COLUMNS))
    return fact.join(side, fact["pickup_location_id"] == side["location_id"], "left")


def join_zone_name(fact: DataFrame, zones: DataFrame) -> DataFrame:
    return _left_join(fact, zones, "pickup_location_id", "location_id", ["zone_name"])


def trip_enrichment(
    fact: DataFrame, vendors: DataFrame, rates: DataFrame, payments: DataFrame, zones: DataFrame
) -> DataFrame:
    """Every fact row with vendor name, rate description, payment method and zone name."""
    wide = join_zone_name(join_payment(join_vendor_rate(fact, vendors, rates), payments), zones)
    return wide.select(*SILVER_COLUMNS, "vendor_name", "rate_description", "payment_method", "zone_name")
