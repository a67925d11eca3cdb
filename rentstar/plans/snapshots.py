"""Reports over repeated calendar scrapes, where a listing-day has several versions.

The latest version of a listing-day is the one scraped last, then the one with the
greatest version id.  Each report sorts the versions of a listing-day once, in groups as
large as the number of scrapes that covered the day, however many days a listing has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import month_of, timestamp_of
from ..operators.relational import ratio_of

VERSION = ["scraped_at", "version_id"]


def _versions(snapshots: DataFrame) -> DataFrame:
    """Every version with its day and time, and the day's final reservation."""
    rows = snapshots.select(
        "listing_id",
        F.col("date").cast("date").alias("date"),
        timestamp_of("scraped_at").alias("scraped_at"),
        "version_id",
        "reservation_id",
    )
    whole_day = Window.partitionBy("listing_id", "date").orderBy(*VERSION).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumn("final_reservation", F.last("reservation_id").over(whole_day))


def booking_pace_by_month(snapshots: DataFrame) -> DataFrame:
    """Per month and number of weeks ahead: the listing-days seen that early, how many
    were reserved then, and how many were in the end.

    Weeks ahead fall as scrapes go on, so the latest version of a week is the one before
    the next week's first.  Versions scraped after their day only tell how it ended.
    """
    ahead = F.datediff("date", F.to_date("scraped_at"))
    weeks = F.when(ahead >= 0, F.floor(ahead / 7).cast("int"))
    in_order = Window.partitionBy("listing_id", "date").orderBy(*VERSION)
    latest = (
        _versions(snapshots)
        .withColumn("weeks_ahead", weeks)
        .withColumn("next_weeks", F.lead("weeks_ahead").over(in_order))
        .filter(F.col("weeks_ahead").isNotNull() & ~F.col("weeks_ahead").eqNullSafe(F.col("next_weeks")))
    )
    agg = latest.groupBy(month_of("date").alias("month"), "weeks_ahead").agg(
        F.count(F.lit(1)).alias("listing_days"),
        F.count("reservation_id").alias("reserved_days"),
        F.count("final_reservation").alias("_final"),
    )
    return agg.select(
        "month",
        "weeks_ahead",
        "listing_days",
        "reserved_days",
        ratio_of(F.col("reserved_days"), F.col("listing_days")).alias("occupancy_then"),
        ratio_of(F.col("_final"), F.col("listing_days")).alias("occupancy_final"),
    )


def cancellation_rate_by_month(snapshots: DataFrame) -> DataFrame:
    """Per check-in month, the stays seen and those that the latest versions of all their
    nights no longer show.  A shortened or moved stay isn't cancelled."""
    seen = _versions(snapshots).filter(F.col("reservation_id").isNotNull())
    stays = seen.groupBy("listing_id", "reservation_id").agg(
        F.min("date").alias("check_in"),
        F.max(F.col("reservation_id").eqNullSafe(F.col("final_reservation"))).alias("kept"),
    )
    agg = stays.groupBy(month_of("check_in").alias("month")).agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(~F.col("kept")).alias("cancelled_stays")
    )
    return agg.withColumn("cancellation_rate", ratio_of(F.col("cancelled_stays"), F.col("stays")))


def booking_lead_time_survival(snapshots: DataFrame, listings_dim: DataFrame) -> DataFrame:
    """Per neighborhood and number of days ahead, the share of nights still open (Kaplan-Meier).

    A night is watched from its first version, if that is open, until its first reservation.
    One that was never seen reserved counts as open until it was last seen, and not beyond.
    """
    seen = snapshots.select(
        "listing_id", F.col("date").cast("date").alias("date"), timestamp_of("scraped_at").alias("at"), "version_id", "reservation_id"
    ).filter(F.to_date("at") <= F.col("date"))
    # One shuffle serves both groupings.
    versions = seen.repartition("listing_id", "date").groupBy("listing_id", "date", "at").agg(
        F.max_by(F.col("reservation_id").isNotNull(), "version_id").alias("reserved")
    )
    nights = versions.groupBy("listing_id", "date").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min(F.when(F.col("reserved"), F.col("at"))).alias("booked")
    )

    def ahead(at: str | Column) -> Column:
        return F.datediff("date", F.to_date(at))

    watched = nights.select(
        "listing_id", ahead("first").alias("enters"), ahead(F.coalesce("booked", "last")).alias("leaves"), F.col("booked").isNotNull().cast("int").alias("booked")
    ).filter("enters > leaves")
    zero, one = F.lit(0), F.lit(1)
    events = F.array(
        F.struct(F.col("enters").alias("days_ahead"), one.alias("net"), zero.alias("booked")),
        F.struct(F.col("leaves").alias("days_ahead"), F.lit(-1).alias("net"), F.col("booked").alias("booked")),
    )
    totals = [F.sum("net").alias("net"), F.sum("booked").alias("booked")]
    by_listing = watched.select("listing_id", F.inline(events)).groupBy("listing_id", "days_ahead").agg(*totals)
    known = listings_dim.select("listing_id", "neighborhood").filter(F.col("neighborhood").isNotNull())
    days = by_listing.join(known, "listing_id").groupBy("neighborhood", "days_ahead").agg(*totals)

    earlier = Window.partitionBy("neighborhood").orderBy(F.desc("days_ahead"))
    at_risk = F.sum("net").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    steps = days.withColumn("nights_at_risk", at_risk).filter("booked > 0")
    still_open = F.product(1 - F.col("booked") / F.col("nights_at_risk")).over(earlier.rowsBetween(Window.unboundedPreceding, 0))
    return steps.select("neighborhood", "days_ahead", "nights_at_risk", F.col("booked").alias("nights_booked"), still_open.alias("share_open"))
