"""Each job against an independently written DuckDB statement of its result."""

from __future__ import annotations

import pytest

from faregrid.plans import jobs, expected_sql as sql
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (jobs.project_exact_job, sql.EXACT_PROJECTION_SQL),
    (jobs.fact_projection_job, sql.CANONICAL_TRIPS_SQL),
    (jobs.dimension_copy_job, sql.LOCATION_DIMENSION_SQL),
    (jobs.filter_positive_job, sql.POSITIVE_TRIPS_SQL),
    (jobs.filter_sentinel_job, sql.KNOWN_RATE_TRIPS_SQL),
    (jobs.filter_in_list_job, sql.KNOWN_PAYMENT_TRIPS_SQL),
    (jobs.filter_chronological_job, sql.CHRONOLOGICAL_TRIPS_SQL),
    (jobs.filter_bounding_box_job, sql.CITY_BOX_TRIPS_SQL),
    (jobs.filter_valid_trips_job, sql.VALID_RAW_TRIPS_SQL),
    (jobs.duration_minutes_job, sql.DURATION_MINUTES_SQL),
    (jobs.duration_whole_seconds_job, sql.DURATION_WHOLE_SECONDS_SQL),
    (jobs.hour_of_day_job, sql.PICKUP_HOUR_SQL),
    (jobs.time_of_day_job, sql.TIME_OF_DAY_SQL),
    (jobs.zone_assignment_job, sql.ZONE_ASSIGNMENT_SQL),
    (jobs.month_truncation_job, sql.MONTH_START_SQL),
    (jobs.join_vendor_job, sql.TRIPS_WITH_VENDOR_SQL),
    (jobs.join_rate_job, sql.TRIPS_WITH_VENDOR_RATE_SQL),
    (jobs.join_payment_job, sql.TRIPS_WITH_PAYMENT_SQL),
    (jobs.join_location_job, sql.TRIPS_WITH_LOCATION_SQL),
    (jobs.trip_enrichment_job, sql.WIDE_TRIPS_SQL),
    (jobs.group_count_job, sql.TRIPS_PER_CODE_PAIR_SQL),
    (jobs.group_avg_job, sql.ZONE_MEANS_SQL),
    (jobs.group_sum_job, sql.REVENUE_PER_PAYMENT_CODE_SQL),
    (jobs.stg_trips_job, sql.CANONICAL_TRIPS_SQL),
    (jobs.star_schema_job, sql.CANONICAL_TRIPS_SQL),
    (jobs.mart_monthly_summary_job, sql.MONTHLY_SUMMARY_SQL),
    (jobs.mart_payment_breakdown_job, sql.PAYMENT_BREAKDOWN_SQL),
    (jobs.mart_top_zones_job, sql.TOP_ZONES_SQL),
    (jobs.check_not_null_job, sql.RAW_NULL_COUNTS_SQL),
    (jobs.check_unique_job, sql.LOOKUP_DUPLICATES_SQL),
    (jobs.check_accepted_values_job, sql.UNACCEPTED_CODES_SQL),
    (jobs.check_relationships_job, sql.ORPHAN_CODES_SQL),
    (jobs.rejected_trips_job, sql.REJECTED_TRIPS_SQL),
    (jobs.rule_rejection_counts_job, sql.RULE_FAILURE_COUNTS_SQL),
    (jobs.duplicate_trip_report_job, sql.REPEATED_RAW_ROWS_SQL),
    (jobs.cleaner_diff_job, sql.CLEANER_AGREEMENT_SQL),
    (jobs.fleet_load_job, sql.FLEET_LOAD_SQL),
    (jobs.outlier_trips_job, sql.OUTLIER_TRIPS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, statement, folder_name, request):
    folder = request.getfixturevalue("sf001" if folder_name == "sf0.01" else "odd")
    rows = job(spark, folder).collect()
    assert_same_rows(rows, duck_rows(folder, statement), job.__name__)


def test_marts_from_one_cube_match_sql(spark, sf001):
    from faregrid.operators.cleaning import clean_exact
    from faregrid.operators.marts import marts_from_cube, trip_cube
    from faregrid.sources.tables import lookups, raw_trips

    lk = lookups(spark, sf001)
    built = marts_from_cube(
        trip_cube(clean_exact(raw_trips(spark, sf001))),
        lk["vendor_lookup"],
        lk["rate_lookup"],
        lk["payment_lookup"],
        lk["zone_lookup"],
    )
    for name, statement in [
        ("mart_monthly_summary", sql.MONTHLY_SUMMARY_SQL),
        ("mart_payment_breakdown", sql.PAYMENT_BREAKDOWN_SQL),
        ("mart_top_zones", sql.TOP_ZONES_SQL),
    ]:
        assert_same_rows(built[name].collect(), duck_rows(sf001, statement), name)
