"""Row-level views of what cleaning does: rejects, rule counts, copies, cleaner agreement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.functions import duration_minutes, duration_whole_seconds
from faregrid.functions.numeric import with_exact_decimals
from faregrid.operators.cleaning import with_pass_flags
from faregrid.operators.rules import CITY_LAT, CITY_LON, Rule, all_pass, canonical_rules, failed_rule_names
from faregrid.schemas import RAW_COLUMNS


def rejected_trips(raw: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Raw rows failing at least one rule, unchanged, with the names of the failed rules."""
    rules = rules or canonical_rules()
    return raw.filter(~all_pass(rules)).select(*RAW_COLUMNS, failed_rule_names(rules).alias("failed_rules"))


def rule_rejection_counts(raw: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Per rule: rows failing it, and rows failing it and no other rule (one pass)."""
    rules = rules or canonical_rules()
    fails = [~r.passes for r in rules]
    n_failed = sum((f.cast("int") for f in fails), F.lit(0))
    aggs = []
    for i, f in enumerate(fails):
        aggs.append(F.count_if(f).alias(f"failed_{i}"))
        aggs.append(F.count_if(f & (n_failed == 1)).alias(f"only_{i}"))
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{r.name}', failed_{i}, only_{i}" for i, r in enumerate(rules))
    return wide.selectExpr(f"stack({len(rules)}, {stack}) as (rule, failed_rows, only_rule_rows)").select(
        "rule", F.col("failed_rows").cast("bigint"), F.col("only_rule_rows").cast("bigint")
    )


def duplicate_trip_report(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that occur more than once, with their number of copies.

    Grouping treats NULL as equal to NULL; a heavily repeated row is combined
    map-side and never loads one task.
    """
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")


def _cell(coordinate: str) -> Column:
    """A coordinate to two places, rounded from its exact 13 places; ones too large for these from their decimal text."""
    large = F.round(F.col(coordinate).try_cast("decimal(38,13)"), 2)
    return F.coalesce(F.round(f"exact_{coordinate}", 2).cast("decimal(18,2)"), large.try_cast("decimal(18,2)"))


def zone_rejection_map(raw: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Rejected pickups per failed rule and coordinate cell, and how many have swapped coordinates.

    A row counts under each rule it fails.  ``swapped_pickups`` are those that
    would lie in the city box with latitude and longitude exchanged.
    """
    rules = rules or canonical_rules()
    points = ["pickup_latitude", "pickup_longitude"]
    failed = raw.filter(~all_pass(rules)).select(*points, F.explode(failed_rule_names(rules)).alias("rule"))
    failed = failed.groupBy("rule", *points).agg(F.count("*").alias("n"))
    failed = failed.withColumns({f"near_{c}": F.when(F.abs(c) < 100_000, F.col(c)) for c in points})
    failed = with_exact_decimals(failed, [(f"near_{c}", f"exact_{c}", 18, 13) for c in points])
    swapped = F.col("pickup_longitude").between(*CITY_LAT) & F.col("pickup_latitude").between(*CITY_LON)
    return failed.groupBy("rule", *[_cell(c).alias(c.replace("pickup", "cell")) for c in points]).agg(
        F.sum("n").alias("rejected_pickups"), F.sum(F.when(swapped, F.col("n")).otherwise(0)).alias("swapped_pickups")
    )


def cleaner_diff(raw: DataFrame) -> DataFrame:
    """How the canonical and floating-point cleanings judge each raw row.

    Both cleanings are evaluated on the same row, so no join is needed.
    ``same_duration`` compares the two durations as numbers for rows both keep.
    """
    flagged = with_pass_flags(raw)
    exact = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    flt = duration_whole_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")
    same = F.when(F.col("kept_exact") & F.col("kept_float"), exact.cast("double") == flt)
    return (
        flagged.select("kept_exact", "kept_float", same.alias("same_duration"))
        .groupBy("kept_exact", "kept_float", "same_duration")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
