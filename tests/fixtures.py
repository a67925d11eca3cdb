"""A small hand-made rental data set with deliberately odd rows.

All names, ids and values are invented for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentstar.sources.schemas import source_schema


def _frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = source_schema(name)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def listings(spark):
    return _frame(spark, "listings", [
        dict(id=1, host_id=10, host_name="A1", host_since="2015-01-01", neighborhood="North", accommodates=2,
             amenities='["Wifi"]', number_of_reviews=9, review_scores_rating="4.1"),
        dict(id=2, host_id=10, host_name="A2", host_since="2015-01-01", neighborhood="North", accommodates=4,
             amenities='["Air conditioning", "Kitchenette"]', number_of_reviews=7, review_scores_rating="4.8"),
        dict(id=3, host_id=10, host_name="A3", host_since="", neighborhood="South", accommodates=3,
             amenities=None, number_of_reviews=None, review_scores_rating=""),
        dict(id=4, host_id=20, host_name="B", host_since="2018-05-05", neighborhood=None, accommodates=1,
             amenities='["lockbox", "FIRST AID KIT"]', number_of_reviews=0, review_scores_rating=None),
        dict(id=5, host_id=30, host_name="C", host_since="2019-09-09", neighborhood="South", accommodates=2,
             amenities="[]", number_of_reviews=1, review_scores_rating="3.0"),
        dict(id=None, host_id=None, host_name=None, host_since=None, neighborhood="North", accommodates=6,
             amenities="[]", number_of_reviews=None, review_scores_rating=None),
    ])


def calendar(spark):
    rows = [
        (1, "2021-07-12", "f", 901, "$100.00", 2, 3),
        (1, "2021-07-13", "t", None, "$100.00", 2, 3),
        (1, "2021-07-14", "f", None, "$100.00", 2, 3),
        (1, "2021-07-15", "T", None, "$100.00", 2, 3),
        (1, "2021-07-16", "t", None, "$100.00", 2, 3),
        (1, "2021-07-17", "f", 902, "$110.00", 2, 3),
        (1, "2022-07-11", "t", None, "$130.00", 2, 3),
        (2, "2021-07-12", "f", 903, "$1,200.00", 1, 30),
        (2, "2021-07-13", "t", None, "$1,200.00", 3, 30),
        (2, "2021-07-14", "t", None, "$1,200.00", 3, 30),
        (2, "2022-07-11", "t", None, "$1,150.00", 1, 30),
        (3, "2021-07-12", "x", None, "$50.00", 5, 30),
        (3, "2022-12-31", "f", 904, "$50.00", 5, 30),
        (4, "2021-07-12", "t", None, "$80.00", 1, 10),
        (4, "2022-07-11", "t", None, "$90.00", 1, 10),
        (5, "2021-07-12", "t", None, "$60.00", 1, None),
        (5, "2022-07-11", "t", None, "$75.50", 1, None),
        (99, "2021-07-12", "f", 905, "$500.00", 1, 30),
    ]
    names = [f.name for f in source_schema("calendar").fields]
    return _frame(spark, "calendar", [dict(zip(names, r)) for r in rows])


def changelog(spark):
    rows = [
        (1, "2021-07-17 08:00:00", '["Heating"]'),
        (1, "2021-07-17 23:30:00", '["Air conditioning", "Lockbox", "First aid kit"]'),
        (1, "2022-01-01 00:00:00", '["Wifi"]'),
        (2, "2021-07-13 09:00:00", '["Lockbox"]'),
        (2, "2021-07-14 09:00:00", None),
        (2, "2022-01-01 00:00:00", '["Air conditioning", "First aid kit"]'),
        (3, None, '["Air conditioning"]'),
    ]
    return _frame(spark, "amenities_changelog", [dict(listing_id=a, change_at=b, amenities=c) for a, b, c in rows])


def reviews(spark):
    rows = [(1, 1, 5, "2021-08-01"), (2, 1, 4, "2021-09-01"), (3, 1, None, ""), (4, 4, 6, "2021-10-01")]
    return _frame(spark, "generated_reviews", [dict(id=a, listing_id=b, review_score=c, review_date=d) for a, b, c, d in rows])


def all_sources(spark):
    return {
        "listings": listings(spark),
        "calendar": calendar(spark),
        "generated_reviews": reviews(spark),
        "amenities_changelog": changelog(spark),
    }
