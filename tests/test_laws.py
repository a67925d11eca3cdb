"""Laws that tie results to each other, checked on the sf0.001 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentstar import jobs
from rentstar.plans import marts, star
from rentstar.sources.raw import read_source


@pytest.fixture(scope="module")
def fact(spark, tiny_dir):
    return jobs._fact(spark, tiny_dir).cache()


def _one(df, expr):
    return df.agg(expr).first()[0]


def test_runs_cover_every_unreserved_day(fact):
    runs = marts.unreserved_runs(fact)
    assert _one(runs, F.sum("run_days")) == fact.filter("NOT has_reservation").count()


def test_mart_revenue_adds_up_to_the_fact(fact):
    mart = marts.mart_monthly_revenue(fact)
    assert _one(mart, F.sum("total_revenue_usd")) == _one(fact, F.sum("revenue_usd"))
    assert _one(mart, F.sum("total_days")) == fact.count()


def test_each_amenity_splits_the_same_days(fact):
    split = marts.monthly_revenue_share_by_each_amenity(fact)
    per = split.groupBy("amenity", "month").agg(F.sum("total_days").alias("d"))
    assert per.groupBy("month").agg(F.countDistinct("d").alias("n")).filter("n > 1").count() == 0


def test_stays_add_up(spark, tiny_dir):
    stays = jobs.reservation_stays(spark, tiny_dir)
    dist = jobs.stay_length_distribution(spark, tiny_dir)
    assert _one(dist, F.sum("stays")) == stays.count()


@pytest.mark.parametrize(
    "job, part", [("review_score_distribution_by_neighborhood", "share"), ("room_type_mix_by_neighborhood", "share")]
)
def test_shares_sum_to_one(spark, tiny_dir, job, part):
    df = getattr(jobs, job)(spark, tiny_dir)
    sums = df.groupBy("neighborhood").agg(F.sum(part).alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_history_syncs_count_every_timed_row(spark, tiny_dir):
    history = jobs.amenity_list_history(spark, tiny_dir)
    rows = read_source(spark, tiny_dir, "amenities_changelog").filter("change_at IS NOT NULL").dropDuplicates()
    assert _one(history, F.sum("syncs")) == rows.count()


def test_month_folders_add_up_to_the_fact(spark, tiny_dir, fact):
    months = jobs.publish_fact_partitioned_by_month(spark, tiny_dir)
    assert _one(months, F.sum("row_count")) == fact.count()


def test_partitioning_changes_no_result(spark, tiny_dir, fact):
    calendar = read_source(spark, tiny_dir, "calendar").repartition(7)
    changelog = read_source(spark, tiny_dir, "amenities_changelog").repartition(3, "amenities")
    listings = read_source(spark, tiny_dir, "listings").repartition(5)
    other = star.fct_listings_daily(calendar, changelog, listings)
    cols = [c for c in fact.columns if c != "updated_at"]
    assert fact.select(cols).exceptAll(other.select(cols)).count() == 0
    assert other.select(cols).exceptAll(fact.select(cols)).count() == 0
