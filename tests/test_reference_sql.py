"""Every job with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from rentstar import jobs
from rentstar.plans import reference_sql

from .compare import assert_same, duck

# Reference relations that are building blocks rather than jobs.
HELPERS = {"listings_known", "fact_with_reservations", "dim_dates", "calendar", "answers"}

JOB_NAMES = [n for n in reference_sql.names() if n not in HELPERS]


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_reference_sql(spark, small_dir, con, name):
    job = getattr(jobs, name)
    assert_same(job(spark, small_dir), con, reference_sql.statement(name))


def test_answers_follow_the_period(spark, small_dir, con):
    sql = reference_sql.statement("answers").replace("2021-01-01", "2021-07-01").replace("2022-12-31", "2022-08-01")
    assert_same(jobs.answer_questions_for_period(spark, small_dir), con, sql)


# Jobs whose results are defined even when listing ids or calendar days hold
# differing copies; on the odd tables they must still match their SQL.
ODD_SAFE = [
    "validate_raw_sources",
    "duplicate_calendar_days",
    "duplicate_listing_ids",
    "invalid_review_scores",
    "orphan_listing_references",
    "inverted_night_limits",
    "calendar_date_gaps",
    "host_attribute_conflicts",
    "listing_review_metrics",
    "modal_night_limits",
    "dim_hosts",
    "dim_neighborhoods",
    "amenity_list_history",
    "amenity_change_diffs",
    "stream_latest_amenities",
    "stream_review_metrics",
    "stream_changelog_hourly_syncs",
    "booking_pace_by_month",
    "cancellation_rate_by_month",
    "ingest_raw_sources",
    "stage_listings",
    "stage_calendar",
    "stage_reviews",
    "stage_amenities_changelog",
]


@pytest.fixture(scope="module")
def odd_con():
    from .conftest import data_dir

    return duck(data_dir("odd"))
