"""Checks find planted faults, jobs stop on conflicting rows, estimates stay
within their bounds, and plans keep the properties that make them scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentstar import jobs
from rentstar.plans import build, checks, marts, staging, star
from rentstar.plans.contracts import ContractError

from . import fixtures
from .conftest import data_dir


def test_validation_counts_planted_faults(spark):
    src = fixtures.all_sources(spark)
    staged = {view: stage(src[s]) for view, (s, stage) in staging.STAGING.items()}
    got = {(r.table_name, r.column_name, r.check_name): r.failures for r in checks.validate_raw_sources(staged).collect()}
    assert len(got) == 12
    assert got[("listings", "id", "not_null")] == 1
    assert got[("listings", "host_id", "not_null")] == 1
    assert got[("generated_reviews", "review_score", "not_null")] == 1
    assert got[("generated_reviews", "review_date", "not_null")] == 1
    assert got[("generated_reviews", "review_score", "accepted_values")] == 1
    assert got[("amenities_changelog", "change_at", "not_null")] == 1
    assert got[("calendar", "listing_id,date", "unique")] == 0


def test_declared_tests_find_planted_faults_in_every_layer(spark):
    """A repeated mart row, a host missing from its dimension, and the sources' own faults."""
    sources = fixtures.all_sources(spark)
    tables = {}
    for name, builder in build.star_builders(spark, sources, tables).items():
        tables[name] = builder()
    assert all(r.passed for r in checks.run_declared_tests(tables).collect())

    fact_rows = tables["fct_listings_daily"].join(sources["listings"].where("host_id = 10"), F.col("listing_id") == F.col("id")).count()
    tables["dim_hosts"] = tables["dim_hosts"].where("host_id <> 10")
    tables["mart_max_stay"] = tables["mart_max_stay"].unionByName(tables["mart_max_stay"].where("listing_id = 1"))
    failed = {
        (r.layer, r.table_name, r.column_name, r.check_name): r.failures
        for r in checks.run_declared_tests({**sources, **tables}).where("not passed and layer <> 'seed'").collect()
    }
    assert failed == {
        ("source", "listings", "id", "not_null"): 1,
        ("source", "amenities_changelog", "change_at", "not_null"): 1,
        ("modelling", "dim_listings", "host_key", "relationships"): 3,
        ("modelling", "fct_listings_daily", "host_key", "relationships"): fact_rows,
        ("marts", "mart_max_stay", "listing_id", "unique"): 1,
    }
    with pytest.raises(ContractError, match="mart_max_stay listing_id unique: 1"):
        checks.stop_on_failures(tables, ["mart_max_stay"])


def test_audit_stops_when_revenue_is_lost(spark):
    src = fixtures.all_sources(spark)
    fact = star.fct_listings_daily(src["calendar"], src["amenities_changelog"], src["listings"])
    period = (star.ANALYSIS_START, star.ANALYSIS_END)

    def audit(fact, mart):
        return checks.revenue_audit(src["calendar"], src["listings"], fact, mart, *period).collect()

    mart = marts.mart_monthly_revenue(fact)
    july = next(r for r in audit(fact, mart) if str(r.month) == "2021-07-01")
    assert (july.raw_revenue_usd, july.unknown_listing_usd, july.mart_revenue_usd) == (1910, 500, 1410)
    with pytest.raises(Exception, match="lost or added"):
        audit(fact.where("listing_id <> 2"), mart)
    with pytest.raises(Exception, match="differs from the fact's"):
        audit(fact, mart.where("not has_air_conditioning"))


def test_orphans_and_duplicates_on_odd_tables(spark):
    odd = data_dir("odd")
    dups = jobs.duplicate_calendar_days(spark, odd)
    assert dups.filter("distinct_versions > 1").count() > 0
    assert jobs.duplicate_listing_ids(spark, odd).filter("distinct_versions > 1").count() > 0


def test_fact_stops_on_differing_calendar_rows(spark):
    odd = data_dir("odd")
    with pytest.raises(Exception, match="differing rows"):
        jobs.fct_listings_daily(spark, odd)


def test_fact_tolerates_whole_row_repeats(spark):
    src = fixtures.all_sources(spark)
    doubled = src["calendar"].unionByName(src["calendar"])
    fact = star.fct_listings_daily(doubled, src["amenities_changelog"], src["listings"].unionByName(src["listings"]))
    assert fact.count() == 16


def test_estimates_within_bounds(spark, small_dir):
    fact = jobs._fact(spark, small_dir)
    dim = jobs._dim_listings(spark, small_dir)
    est = {(r.neighborhood, r.month): r.reserved_listings for r in jobs.approx_reserved_listings_by_neighborhood_month(spark, small_dir).collect()}
    exact = (
        fact.filter("has_reservation")
        .join(dim.filter("neighborhood IS NOT NULL").select("listing_id", "neighborhood"), "listing_id")
        .groupBy("neighborhood", F.trunc("date", "month").alias("month"))
        .agg(F.count_distinct("listing_id").alias("n"))
    )
    exact = {(r.neighborhood, r.month): r.n for r in exact.collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n

    quant = {r.neighborhood: r for r in jobs.approx_price_quantiles_by_neighborhood(spark, small_dir).collect()}
    prices = (
        fact.filter("price_usd IS NOT NULL")
        .join(dim.filter("neighborhood IS NOT NULL").select("listing_id", "neighborhood"), "listing_id")
        .groupBy("neighborhood")
        .agg(F.sort_array(F.collect_list(F.col("price_usd").cast("double"))).alias("p"))
    )
    for r in prices.collect():
        p, n = r.p, len(r.p)
        got = quant[r.neighborhood]
        assert got.price_rows == n
        for q, est_value in ((0.5, got.p50), (0.9, got.p90)):
            exact_rank = next(i for i in range(n) if (i + 1) >= q * n)
            ranks = [i for i, v in enumerate(p) if v == est_value]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= max(1, 0.01 * n)


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_fact_plan_stays_in_the_jvm_and_prunes_the_scan(spark, small_dir):
    plan = _plan(jobs._fact(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(date), IsNotNull(listing_id)]" in plan
    assert "PushedFilters: [IsNotNull(change_at), IsNotNull(listing_id)]" in plan
    # The calendar scan reads only the columns the fact needs.
    assert "ReadSchema: struct<listing_id:bigint,date:string,available:string,reservation_id:bigint,price:string,minimum_nights:int,maximum_nights:int>" in plan


def test_reports_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.q2_neighborhood_price_change(spark, small_dir))
    # Prices between two dates never read the changelog at all.
    assert "amenities_changelog.parquet" not in plan
    assert "ReadSchema: struct<listing_id:bigint,date:string,available:string,reservation_id:bigint,price:string" in plan


@pytest.mark.parametrize("report", ["occupancy_by_neighborhood_month", "q2_neighborhood_price_change", "q3a_longest_stay"])
def test_reports_without_amenities_scan_no_amenity_lists(spark, small_dir, report):
    assert "amenities:string" not in _plan(getattr(jobs, report)(spark, small_dir))


def test_amenity_lists_are_never_broadcast(spark, small_dir):
    assert "Broadcast" not in _plan(jobs.amenities_in_force_daily(spark, small_dir))


def _conflicting_listing(spark):
    return fixtures.listings(spark).unionByName(
        fixtures.listings(spark).filter("id = 1").withColumn("name", F.lit("another title"))
    )


@pytest.mark.parametrize("columns", [["listing_id"], ["listing_key", "bedrooms"]])
def test_conflicting_listing_rows_stop_readers_of_any_column(spark, columns):
    dim = star.dim_listings(_conflicting_listing(spark), fixtures.calendar(spark), fixtures.reviews(spark))
    with pytest.raises(Exception, match="differing rows"):
        dim.select(*columns).collect()


def test_amenity_lists_that_differ_stop_their_readers_and_the_stored_dimension(spark):
    other = fixtures.listings(spark).filter("id = 1").withColumn("amenities", F.lit('["Moat"]'))
    listings = fixtures.listings(spark).unionByName(other)
    dim = star.dim_listings(listings, fixtures.calendar(spark), fixtures.reviews(spark))
    fact = star.fct_listings_daily(fixtures.calendar(spark), fixtures.changelog(spark), listings)
    for stopped in (dim.select("listing_id"), fact.select("has_lockbox"), star.known_listings(listings).select("amenities")):
        with pytest.raises(Exception, match="differing rows"):
            stopped.collect()
    assert star.known_listings(listings).count() == fixtures.listings(spark).filter("id IS NOT NULL").distinct().count()


@pytest.mark.parametrize("listing, stops", [(99, False), (1, True)])
def test_differing_calendar_rows_matter_only_for_known_listings(spark, listing, stops):
    calendar = fixtures.calendar(spark)
    other = calendar.filter(f"listing_id = {listing} AND date = '2021-07-12'").withColumn("price", F.lit("$7.00"))
    fact = star.fct_listings_daily(calendar.unionByName(other), fixtures.changelog(spark), fixtures.listings(spark))
    if stops:
        with pytest.raises(Exception, match="differing rows"):
            fact.select("date").collect()
    else:
        assert fact.count() > 0
