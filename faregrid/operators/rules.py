"""Trip validity rules.

Each rule is a named boolean column over the raw (uncast) values.  A rule
fails when its condition is false or NULL, so ``coalesce(cond, false)`` is its
pass flag.  Rule sets are plain lists, so a cleaning profile is a choice of
rules rather than a copy of the filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unknown-rate marker and the accepted payment codes.
UNKNOWN_RATE = 99
KNOWN_PAYMENT_TYPES = (1, 2, 3, 4)
# City box for pickups: latitude and longitude bounds, inclusive.
CITY_LAT = (40.5, 40.9)
CITY_LON = (-74.3, -73.7)


@dataclass(frozen=True)
class Rule:
    name: str
    condition: Column

    @property
    def passes(self) -> Column:
        """True when the condition holds; false when it is false or NULL."""
        return F.coalesce(self.condition, F.lit(False))


def positive(column: str, name: str | None = None) -> Rule:
    return Rule(name or column, F.col(column) > 0)


def not_sentinel(column: str, value: int = UNKNOWN_RATE, name: str = "rate_code") -> Rule:
    # Plain inequality: a NULL code fails, other unknown codes pass.
    return Rule(name, F.col(column) != F.lit(value))


def in_list(column: str, values=KNOWN_PAYMENT_TYPES, name: str = "payment_type") -> Rule:
    return Rule(name, F.col(column).isin(*values))


def chronological(start: str = "tpep_pickup_datetime", end: str = "tpep_dropoff_datetime") -> Rule:
    return Rule("chronology", F.col(end) > F.col(start))


def within(column: str, bounds: tuple[float, float], name: str) -> Rule:
    return Rule(name, F.col(column).between(F.lit(bounds[0]), F.lit(bounds[1])))


def canonical_rules() -> list[Rule]:
    """The eight rules of canonical cleaning, in report order."""
    return [
        positive("passenger_count"),
        positive("trip_distance"),
        positive("total_amount"),
        not_sentinel("RateCodeID"),
        in_list("payment_type"),
        chronological(),
        within("pickup_latitude", CITY_LAT, "latitude"),
        within("pickup_longitude", CITY_LON, "longitude"),
    ]


def float_rules() -> list[Rule]:
    """Rules of the floating-point cleaning: all canonical rules but the payment list."""
    return [r for r in canonical_rules() if r.name != "payment_type"]


def rules_named(*names: str) -> list[Rule]:
    by_name = {r.name: r for r in canonical_rules()}
    return [by_name[n] for n in names]


def all_pass(rules: list[Rule]) -> Column:
    """AND of the rules' pass flags (false or NULL drops the row)."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.passes
    return cond


def filter_rules(raw: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep the raw rows that pass every rule; columns and values unchanged.

    A single filter over raw columns, so Parquet and JDBC scans receive the
    comparisons with literals as pushed filters.
    """
    cond = None
    for r in rules:
        cond = r.condition if cond is None else cond & r.condition
    return raw.filter(cond) if cond is not None else raw


def failed_rule_names(rules: list[Rule]) -> Column:
    """Array of the names of the failed rules, in rule order."""
    return F.filter(
        F.array(*[F.when(~r.passes, F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull(),
    )
