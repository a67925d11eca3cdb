"""The star schema and the four questions on a small hand-made data set."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentstar.plans import marts, star

from . import fixtures

D = datetime.date


@pytest.fixture(scope="module")
def src(spark):
    return fixtures.all_sources(spark)


@pytest.fixture(scope="module")
def fact(src):
    return star.fct_listings_daily(src["calendar"], src["amenities_changelog"], src["listings"]).cache()


@pytest.fixture(scope="module")
def dim(src):
    return star.dim_listings(src["listings"], src["calendar"], src["generated_reviews"]).cache()


def test_fact_drops_unknown_listings_and_days_outside_the_period(fact):
    assert fact.count() == 16
    assert fact.filter("listing_id = 99").count() == 0
    assert fact.filter("date = DATE'2022-12-31'").count() == 0


def test_flags_follow_the_list_in_force(fact):
    rows = {(r.listing_id, r.date): r for r in fact.collect()}
    # A change late on 07-17 covers the whole day; the day's last change wins.
    assert rows[(1, D(2021, 7, 17))].has_air_conditioning
    assert not rows[(1, D(2021, 7, 16))].has_air_conditioning
    # A NULL list falls back to the listing's own list, not to an older change.
    assert rows[(2, D(2021, 7, 14))].has_air_conditioning
    assert not rows[(2, D(2021, 7, 13))].has_air_conditioning
    assert rows[(2, D(2021, 7, 13))].has_lockbox
    # "Kitchenette" contains "Kitchen".
    kitchen = sorted(k for k, r in rows.items() if r.has_kitchen)
    assert kitchen == [(2, D(2021, 7, 12)), (2, D(2021, 7, 14))]


def test_q1(fact):
    got = [tuple(r) for r in marts.q1_amenity_revenue_share(marts.mart_monthly_revenue(fact)).collect()]
    assert got == [
        (D(2021, 7, 1), False, Decimal("100.00"), Decimal("1410.00"), Decimal("7.1"), 9, 1),
        (D(2021, 7, 1), True, Decimal("1310.00"), Decimal("1410.00"), Decimal("92.9"), 3, 2),
        (D(2022, 7, 1), False, Decimal("0.00"), Decimal("0.00"), None, 3, 0),
        (D(2022, 7, 1), True, Decimal("0.00"), Decimal("0.00"), None, 1, 0),
    ]


def test_q2(fact, dim):
    got = [tuple(r) for r in marts.q2_neighborhood_price_change(fact, dim).collect()]
    assert got == [("South", Decimal("15.500000"), 1), ("North", Decimal("-10.000000"), 2)]


def test_q3a_and_q3b(fact, dim):
    mart = marts.mart_max_stay(fact, dim)
    assert {tuple(r) for r in marts.q3a_longest_stay(mart).collect()} == {(1, 3), (2, 2), (4, 1)}
    assert {tuple(r) for r in marts.q3b_longest_stay_with_amenities(mart, fact).collect()} == {(1, 3), (4, 1)}


def test_dim_listings(dim):
    got = {
        r.listing_id: (r.minimum_nights, r.maximum_nights, r.avg_review_score, r.total_reviews)
        for r in dim.collect()
    }
    assert got == {
        1: (2, 3, 4.5, 3),
        2: (1, 30, 4.8, 7),
        3: (5, 30, None, 0),
        4: (1, 10, 6.0, 1),
        5: (None, None, 3.0, 1),
    }


def test_hosts_and_neighborhoods(src):
    hosts = {r.host_id: r.host_name for r in star.dim_hosts(src["listings"]).collect()}
    assert hosts == {10: "A2", 20: "B", 30: "C"}
    hoods = {r.neighborhood: (r.total_listings, r.avg_accommodates) for r in star.dim_neighborhoods(src["listings"]).collect()}
    assert hoods == {"North": (2, 4.0), "South": (2, 2.5)}


def test_tied_change_times_prefer_a_list_then_the_greatest_text(spark):
    from rentstar.sources.schemas import source_schema

    # Invented rows: three changes of one listing at the same instant.
    listings = spark.createDataFrame(
        [(7, 70, "Hood", '["Heating"]')], "id long, host_id long, neighborhood string, amenities string"
    )
    listings = listings.select(*[
        (listings[f.name] if f.name in listings.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in source_schema("listings").fields
    ])
    calendar = spark.createDataFrame(
        [(7, "2021-03-01", "t", None, "$10.00", 1, 5)], source_schema("calendar")
    )
    changelog = spark.createDataFrame(
        [
            (7, "2021-03-01 10:00:00", None),
            (7, "2021-03-01 10:00:00", '["Air conditioning"]'),
            (7, "2021-03-01 10:00:00", '["Wifi"]'),
        ],
        source_schema("amenities_changelog"),
    )
    day = star.amenities_in_force_daily(calendar, changelog, listings).first()
    assert day.amenities_array == '["Wifi"]'
    fact = star.fct_listings_daily(calendar, changelog, listings).first()
    assert fact.has_wifi and not fact.has_air_conditioning and not fact.has_heating
