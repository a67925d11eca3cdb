"""Staging: rename and parse each raw source, one output row per input row.

Nothing is dropped or deduplicated here; parsing is strict, so text that does
not parse stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import date_of, flag_of, float_of, money_of, timestamp_of
from ..sources.sinks import publish_view


def stage_listings(listings: DataFrame) -> DataFrame:
    return listings.select(
        F.col("id").alias("listing_id"),
        "host_id",
        F.col("name").alias("listing_name"),
        "host_name",
        "host_location",
        "neighborhood",
        "property_type",
        "room_type",
        "bathrooms_text",
        "accommodates",
        "bedrooms",
        "beds",
        money_of("price").alias("price_usd"),
        "number_of_reviews",
        float_of("review_scores_rating").alias("review_scores_rating"),
        date_of("host_since").alias("host_since_date"),
        date_of("first_review").alias("first_review_date"),
        date_of("last_review").alias("last_review_date"),
        F.col("amenities").alias("amenities_json"),
        F.col("host_verifications").alias("host_verifications_json"),
    )


def stage_calendar(calendar: DataFrame) -> DataFrame:
    date = F.col("date").cast("date")
    return calendar.select(
        "listing_id",
        "reservation_id",
        date.alias("date"),
        flag_of("available").alias("is_available"),
        F.col("reservation_id").isNotNull().alias("has_reservation"),
        money_of("price").alias("price_usd"),
        "minimum_nights",
        "maximum_nights",
        F.concat(F.col("listing_id").cast("string"), F.lit("_"), date.cast("string")).alias("primary_key"),
    )


def stage_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        F.col("id").alias("review_id"),
        "listing_id",
        "review_score",
        date_of("review_date").alias("review_date"),
    )


def stage_amenities_changelog(changelog: DataFrame) -> DataFrame:
    return changelog.select(
        "listing_id",
        timestamp_of("change_at").alias("change_at"),
        F.col("amenities").alias("amenities_json"),
        F.col("amenities").alias("amenities_array"),
    )


STAGING = {
    "stg_listings": ("listings", stage_listings),
    "stg_calendar": ("calendar", stage_calendar),
    "stg_generated_reviews": ("generated_reviews", stage_reviews),
    "stg_amenities_changelog": ("amenities_changelog", stage_amenities_changelog),
}


def publish_staging_views(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Stage every source and publish it as a session view named after it."""
    return {view: publish_view(stage(sources[src]), view) for view, (src, stage) in STAGING.items()}
