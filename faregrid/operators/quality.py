"""Declarative data checks.

Four kinds, each counting failures the way warehouse column tests do:

* ``not_null``: one failure per row whose value is NULL.
* ``unique``: one failure per distinct non-NULL value that occurs twice or more.
* ``accepted_values``: one failure per distinct non-NULL value outside the list.
* ``relationships``: one failure per child row whose non-NULL key has no parent.

Not-null and accepted-values checks of one table share a single aggregate
pass; unique checks are one grouped aggregate each; relationships are a
left-anti join against the (small, distinct) parent keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.operators.joins import bounded_broadcast

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("blocking", T.BooleanType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class Check:
    layer: str
    table: str
    kind: str  # not_null | unique | accepted_values | relationships
    column: str
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None
    blocking: bool = True


# Column checks ---------------------------------------------------------------


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: ``column_name`` and its NULL count, in one pass."""
    columns = columns or df.columns
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns])
    return wide.unpivot([], columns, "column_name", "failures").select(
        "column_name", F.col("failures").cast("bigint")
    )


def duplicate_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Single-row count of distinct non-NULL values of ``column`` occurring two or more times."""
    c = F.col(column)
    repeated = df.filter(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def values_outside(df: DataFrame, column: str, accepted) -> DataFrame:
    """Rows ``(value, row_count)`` for each non-NULL value outside ``accepted``."""
    c = F.col(column)
    bad = df.filter(c.isNotNull() & ~c.isin(*accepted))
    return bad.groupBy(c.alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``parent_column`` value."""
    keys = bounded_broadcast(parent.select(F.col(parent_column).alias("__parent_key")).distinct())
    c = child.filter(F.col(column).isNotNull())
    return c.join(keys, c[column] == keys["__parent_key"], "left_anti")


# Check suites ----------------------------------------------------------------


@dataclass
class CheckSuite:
    """Checks grouped by table so each table is scanned as few times as possible."""

    checks: list[Check] = field(default_factory=list)

    def tables(self) -> list[str]:
        seen: list[str] = []
        for c in self.checks:
            if c.table not in seen:
                seen.append(c.table)
        return seen

    def report(self, spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
        """Failures per check; NULL failures for a table that was not built."""
        parts: list[DataFrame] = []
        for name in self.tables():
            checks = [c for c in self.checks if c.table == name]
            df = tables.get(name)
            if df is None:
                rows = [(c.layer, c.table, c.kind, c.column, None, c.blocking, None) for c in checks]
                parts.append(spark.createDataFrame(rows, REPORT_SCHEMA))
                continue
            parts.extend(_table_report(df, checks, tables))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _report(wide: DataFrame, checks: list[Check]) -> DataFrame:
    """One report row per check from a single row whose column ``f<i>`` has the failures of check i."""
    failures = [F.col(f"f{i}").cast("bigint") for i in range(len(checks))]
    rows = [
        F.struct(F.lit(c.layer), F.lit(c.table), F.lit(c.kind), F.lit(c.column), n, F.lit(c.blocking), n == 0)
        for c, n in zip(checks, failures)
    ]
    return wide.select(F.inline(F.array(*rows)).alias(*REPORT_SCHEMA.names))


def _column_failures(df: DataFrame, checks: list[Check]) -> DataFrame:
    """A single row with the failures of all not-null and accepted-values checks, from one scan.

    Rows are grouped by the columns with accepted values, which have few
    distinct ones, and carry NULL counts of the others.
    """
    codes = sorted({c.column for c in checks if c.kind == "accepted_values"})
    nulls = {f"f{i}": F.count_if(F.col(c.column).isNull()) for i, c in enumerate(checks) if c.kind == "not_null"}
    groups = df.groupBy(*codes).agg(F.count(F.lit(1)), *[n.alias(name) for name, n in nulls.items()])
    totals = []
    for i, c in enumerate(checks):
        outside = F.when(~F.col(c.column).isin(*c.values), F.col(c.column)) if c.kind == "accepted_values" else None
        total = F.coalesce(F.sum(f"f{i}"), F.lit(0)) if outside is None else F.count_distinct(outside)
        totals.append(total.alias(f"f{i}"))
    return groups.agg(*totals)


def _table_report(df: DataFrame, checks: list[Check], tables: dict[str, DataFrame | None]) -> list[DataFrame]:
    shared = [c for c in checks if c.kind in ("not_null", "accepted_values")]
    parts = [_report(_column_failures(df, shared), shared)] if shared else []
    for c in checks:
        if c.kind == "unique":
            parts.append(_report(duplicate_value_counts(df, c.column).toDF("f0"), [c]))
        elif c.kind == "relationships" and tables.get(c.parent) is not None:
            orphans = orphan_rows(df, c.column, tables[c.parent], c.parent_column)
            parts.append(_report(orphans.agg(F.count(F.lit(1)).alias("f0")), [c]))
    return parts


def standard_checks() -> dict[str, CheckSuite]:
    """The declared checks of each layer: silver advisory, gold and mart blocking."""
    silver = [
        *[
            Check("silver", "stg_trips", "not_null", c, blocking=False)
            for c in [
                "vendorid",
                "tpep_pickup_datetime",
                "trip_distance",
                "total_amount",
                "payment_type",
                "pickup_location_id",
                "time_of_day",
            ]
        ],
        Check("silver", "stg_trips", "accepted_values", "vendorid", (1, 2), blocking=False),
        Check("silver", "stg_trips", "accepted_values", "payment_type", (1, 2, 3, 4), blocking=False),
        Check("silver", "stg_trips", "accepted_values", "pickup_location_id", tuple(range(1, 10)), blocking=False),
        Check(
            "silver",
            "stg_trips",
            "accepted_values",
            "time_of_day",
            ("morning", "afternoon", "evening", "night"),
            blocking=False,
        ),
    ]
    gold = [
        *[Check("gold", "fct_trips", "not_null", c) for c in ["vendorid", "trip_distance", "total_amount", "pickup_location_id"]],
        Check("gold", "fct_trips", "relationships", "pickup_location_id", parent="dim_locations", parent_column="location_id"),
        Check("gold", "dim_locations", "unique", "location_id"),
        Check("gold", "dim_locations", "not_null", "location_id"),
        Check("gold", "dim_locations", "unique", "zone_name"),
        Check("gold", "dim_locations", "not_null", "zone_name"),
        Check("gold", "dim_vendor", "unique", "vendor_id"),
        Check("gold", "dim_vendor", "not_null", "vendor_id"),
        Check("gold", "dim_rate", "unique", "rate_id"),
        Check("gold", "dim_rate", "not_null", "rate_id"),
    ]
    mart = [
        Check("mart", "mart_monthly_summary", "not_null", "ride_month"),
        Check("mart", "mart_monthly_summary", "not_null", "ride_count"),
        Check("mart", "mart_top_zones", "not_null", "location_id"),
        Check("mart", "mart_top_zones", "not_null", "pickup_count"),
        Check("mart", "mart_payment_breakdown", "not_null", "payment_method"),
        Check("mart", "mart_payment_breakdown", "not_null", "trip_count"),
    ]
    return {"silver": CheckSuite(silver), "gold": CheckSuite(gold), "mart": CheckSuite(mart)}
