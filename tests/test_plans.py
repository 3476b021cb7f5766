"""Physical plans: pushed filters, pruned scans, broadcast lookups, no shuffle in cleaning, no Python."""

from __future__ import annotations

import contextlib
import io

from faregrid.plans import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cleaning_pushes_rules_and_does_not_shuffle(spark, sf001):
    plan = _plan(jobs.fact_projection_job(spark, sf001))
    assert "Exchange" not in plan
    assert "GreaterThan(passenger_count,0)" in plan and "In(payment_type, [1,2,3,4])" in plan
    assert "EvalPython" not in plan


def test_mart_broadcasts_the_lookup_and_aggregates_partially(spark, sf001):
    df = jobs.top_zones_preview(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert plan.count("HashAggregate") >= 2
    assert "TakeOrderedAndProject" in plan
    assert "EvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.group_count_job(spark, sf001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0] if "ReadSchema: " in plan else plan
    assert "store_and_fwd_flag" not in read_schema and "fare_amount" not in read_schema
