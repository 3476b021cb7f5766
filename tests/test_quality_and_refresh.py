"""Checks fail on damaged rows, and the refresh gates the marts on the gold checks."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from faregrid.operators import quality
from faregrid.plans.refresh import FullRefresh, RefreshStopped, full_refresh, raw_from_dataframe, rerun_after_stop
from faregrid.sources.catalog import Warehouse
from faregrid.sources.tables import lookups, raw_trips
from tests.test_functions import raw_rows


def test_check_failure_counts_on_damaged_rows(spark):
    keys = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k int")
    assert quality.duplicate_value_counts(keys, "k").first().failures == 1
    vendors = spark.createDataFrame([(3,), (3,), (3,), (1,), (None,)], "v int")
    outside = quality.values_outside(vendors, "v", (1, 2)).collect()
    assert [(r.value, r.row_count) for r in outside] == [(3, 3)]
    fact = spark.createDataFrame([(0,), (0,), (0,), (5,), (None,)], "pickup_location_id int")
    zones = spark.createDataFrame([(5,), (5,)], "location_id int")
    assert quality.orphan_rows(fact, "pickup_location_id", zones, "location_id").count() == 3
    nulls = dict(quality.null_counts(vendors).collect())
    assert nulls == {"v": 1}


def _warehouse(spark) -> Warehouse:
    return Warehouse(spark, root=tempfile.mkdtemp(prefix="faregrid-wh-"))


def test_vendor_three_only_fails_silver_and_marts_are_built(spark, sf0001):
    raw = raw_rows(spark, {}, {"VendorID": 3}, {"VendorID": 3})
    result = full_refresh(_warehouse(spark), raw, lookups(spark, sf0001))
    assert len(result.tables) == 12
    failed = {(c[2], c[3]) for c in result.checks if c[6] is False}
    assert failed == {("accepted_values", "vendorid")}
    assert result.verdict == "passed"


def test_null_vendor_stops_before_the_marts(spark, sf0001):
    raw = raw_rows(spark, {}, {"VendorID": None})
    result = full_refresh(_warehouse(spark), raw, lookups(spark, sf0001))
    names = [t[1] for t in result.tables]
    assert not any(n.startswith("mart.") for n in names) and len(names) == 9
    assert result.verdict.startswith("stopped")
    mart_checks = [c for c in result.checks if c[0] == "mart"]
    assert len(mart_checks) == 6 and all(c[4] is None for c in mart_checks)


def test_no_valid_rows_gives_empty_tables_and_passing_checks(spark, sf0001):
    raw = raw_rows(spark, {"passenger_count": 0})
    result = full_refresh(_warehouse(spark), raw, lookups(spark, sf0001))
    assert result.verdict == "passed"
    counts = {t[1]: t[2] for t in result.tables}
    assert counts["silver.stg_trips"] == 0 and counts["mart.mart_top_zones"] == 0
    assert all(c[6] for c in result.checks)


def test_rerun_after_stop_equals_one_run(spark, sf0001):
    wh = _warehouse(spark)
    seeds = lookups(spark, sf0001)
    step = raw_from_dataframe(raw_trips(spark, sf0001))
    seen = []

    def stop(name):
        seen.append(name)
        if len(seen) == 5:
            raise RefreshStopped(name)

    try:
        FullRefresh(wh, step, seeds, on_table=stop).run()
    except RefreshStopped:
        pass
    again = rerun_after_stop(wh, step, seeds)
    once = full_refresh(_warehouse(spark), raw_trips(spark, sf0001), seeds)
    assert sorted(again.tables) == sorted(once.tables)
    assert sorted(again.checks) == sorted(once.checks)
    fact = wh.read("gold", "fct_trips")
    assert fact.exceptAll(wh.read("silver", "stg_trips")).count() == 0
    marts = wh.read("mart", "mart_payment_breakdown")
    assert marts.agg(F.sum("trip_count")).first()[0] == fact.count()
