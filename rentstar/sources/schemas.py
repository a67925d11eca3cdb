"""Declared schemas of the raw sources and of the published tables.

Raw sources arrive as text where the feed sends text (prices, dates, flags and
JSON amenity lists); every raw column is nullable so that the data checks can
report bad rows instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The sources of the star schema.
SOURCE_NAMES = ("listings", "calendar", "generated_reviews", "amenities_changelog")

SOURCE_DDL = {
    "listings": (
        "id BIGINT, name STRING, host_id BIGINT, host_name STRING, host_since STRING, "
        "host_location STRING, host_verifications STRING, neighborhood STRING, "
        "property_type STRING, room_type STRING, accommodates INT, bathrooms_text STRING, "
        "bedrooms INT, beds INT, amenities STRING, price STRING, number_of_reviews BIGINT, "
        "first_review STRING, last_review STRING, review_scores_rating STRING"
    ),
    "calendar": (
        "listing_id BIGINT, date STRING, available STRING, reservation_id BIGINT, "
        "price STRING, minimum_nights INT, maximum_nights INT"
    ),
    "generated_reviews": "id BIGINT, listing_id BIGINT, review_score INT, review_date STRING",
    "amenities_changelog": "listing_id BIGINT, change_at STRING, amenities STRING",
    "calendar_snapshots": (
        "version_id BIGINT, listing_id BIGINT, date STRING, scraped_at STRING, available STRING, "
        "reservation_id BIGINT, price STRING, minimum_nights INT, maximum_nights INT"
    ),
}


def source_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(SOURCE_DDL[name])


# Published tables: column names and types, plus declared constraints.
# "not_null" and "unique" list columns; "references" maps a column to the
# (table, column) that must hold each of its non-null values.
TABLE_CONTRACTS = {
    "dim_dates": {
        "ddl": (
            "date_key STRING, date DATE, year DATE, quarter DATE, month DATE, week DATE, "
            "day_of_week INT, day_of_month INT, day_of_year INT, month_number INT, "
            "quarter_number INT, year_number INT, week_number INT, is_weekend BOOLEAN, "
            "updated_at TIMESTAMP"
        ),
        "not_null": ["date_key", "date"],
        "unique": [["date_key"]],
        "references": {},
    },
    "dim_hosts": {
        "ddl": (
            "host_key STRING, host_id BIGINT, host_name STRING, host_location STRING, "
            "host_since_date DATE, updated_at TIMESTAMP"
        ),
        "not_null": ["host_key", "host_id"],
        "unique": [["host_key"], ["host_id"]],
        "references": {},
    },
    "dim_neighborhoods": {
        "ddl": (
            "neighborhood_key STRING, neighborhood STRING, total_listings BIGINT, "
            "avg_accommodates DOUBLE, updated_at TIMESTAMP"
        ),
        "not_null": ["neighborhood_key", "neighborhood"],
        "unique": [["neighborhood_key"]],
        "references": {},
    },
    "dim_listings": {
        "ddl": (
            "listing_key STRING, listing_id BIGINT, host_key STRING, listing_name STRING, "
            "property_type STRING, room_type STRING, neighborhood STRING, accommodates INT, "
            "bedrooms INT, beds INT, bathrooms_text STRING, minimum_nights INT, "
            "maximum_nights INT, avg_review_score DOUBLE, total_reviews BIGINT, "
            "first_review_date DATE, last_review_date DATE, host_id BIGINT, "
            "updated_at TIMESTAMP"
        ),
        "not_null": ["listing_key", "listing_id"],
        "unique": [["listing_key"], ["listing_id"]],
        "references": {"host_key": ("dim_hosts", "host_key")},
    },
    "fct_listings_daily": {
        "ddl": (
            "listing_daily_key STRING, listing_key STRING, date_key STRING, host_key STRING, "
            "neighborhood_key STRING, listing_id BIGINT, date DATE, revenue_usd DECIMAL(10,2), "
            "price_usd DECIMAL(10,2), has_reservation BOOLEAN, has_air_conditioning BOOLEAN, "
            "has_lockbox BOOLEAN, has_keypad BOOLEAN, has_first_aid_kit BOOLEAN, "
            "has_wifi BOOLEAN, has_heating BOOLEAN, has_kitchen BOOLEAN, updated_at TIMESTAMP"
        ),
        "not_null": ["listing_daily_key", "listing_id", "date"],
        "unique": [["listing_daily_key"]],
        "references": {
            "listing_key": ("dim_listings", "listing_key"),
            "date_key": ("dim_dates", "date_key"),
            "host_key": ("dim_hosts", "host_key"),
            "neighborhood_key": ("dim_neighborhoods", "neighborhood_key"),
        },
    },
    "mart_monthly_revenue": {
        "ddl": (
            "month_amenity_key STRING, month DATE, has_air_conditioning BOOLEAN, "
            "total_revenue_usd DECIMAL(20,2), month_total_revenue_usd DECIMAL(20,2), "
            "revenue_percentage DECIMAL(10,1), total_days BIGINT, reserved_days BIGINT, "
            "updated_at TIMESTAMP"
        ),
        "not_null": ["month_amenity_key", "month", "has_air_conditioning"],
        "unique": [["month_amenity_key"]],
        "references": {},
    },
    "mart_max_stay": {
        "ddl": "listing_id BIGINT, max_possible_stay_days BIGINT, updated_at TIMESTAMP",
        "not_null": ["listing_id", "max_possible_stay_days"],
        "unique": [["listing_id"]],
        "references": {},
    },
}

# Build order: each table only references tables earlier in this list.
STAR_TABLES = (
    "dim_dates",
    "dim_hosts",
    "dim_neighborhoods",
    "dim_listings",
    "fct_listings_daily",
    "mart_monthly_revenue",
    "mart_max_stay",
)


def table_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(TABLE_CONTRACTS[name]["ddl"])
