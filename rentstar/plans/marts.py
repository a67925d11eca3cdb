"""Marts and the four business questions.

* Q1: share of each month's revenue from listing-days with air conditioning.
* Q2: mean per-listing price change between two dates, by neighborhood.
* Q3a: the longest possible stay at each listing.
* Q3b: the same, for listings that had a lockbox and a first aid kit together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import month_of, surrogate_key_of
from ..operators.relational import share_of_total
from ..operators.temporal import consecutive_runs, value_change_between
from .star import FLAG_COLUMNS, build_time

Q2_DATES = ("2021-07-12", "2022-07-11")
REVENUE_FLAG = "has_air_conditioning"
STAY_FLAGS = ("has_lockbox", "has_first_aid_kit")


def monthly_revenue_split(fact: DataFrame, flag: str) -> DataFrame:
    """Per month and value of ``flag``: revenue, the month's total, the share of
    it, listing-days and reserved days.

    The fact is aggregated first (partial aggregation per task); the month
    totals are a window over the few aggregated rows.
    """
    if flag not in FLAG_COLUMNS:
        raise ValueError(f"unknown amenity flag {flag}")
    grouped = fact.groupBy(month_of("date").alias("month"), F.col(flag).alias("flag_value")).agg(
        F.sum("revenue_usd").alias("total_revenue_usd"),
        F.count(F.lit(1)).alias("total_days"),
        F.count_if("has_reservation").alias("reserved_days"),
    )
    # A month holds at most two rows here (the flag's two values).
    return share_of_total(
        grouped, ["month"], "total_revenue_usd", "month_total_revenue_usd", "revenue_percentage", bounded_groups=True
    ).select(
        "month",
        "flag_value",
        "total_revenue_usd",
        "month_total_revenue_usd",
        "revenue_percentage",
        "total_days",
        "reserved_days",
    )


def mart_monthly_revenue(fact: DataFrame, flag: str = REVENUE_FLAG, at: Column | None = None) -> DataFrame:
    """The monthly revenue split by one amenity flag.

    The stored table has one schema: its column ``has_air_conditioning`` holds the values of whichever ``flag`` was chosen.
    """
    split = monthly_revenue_split(fact, flag)
    return split.select(
        surrogate_key_of("month", "flag_value").alias("month_amenity_key"),
        "month",
        F.col("flag_value").alias("has_air_conditioning"),
        "total_revenue_usd",
        "month_total_revenue_usd",
        "revenue_percentage",
        "total_days",
        "reserved_days",
        build_time(at),
    )


def monthly_revenue_share_by_each_amenity(fact: DataFrame) -> DataFrame:
    """The monthly split for all seven flags in one pass over the fact.

    Each fact row is expanded into one row per flag (a narrow ``stack``) and
    aggregated once, instead of scanning the fact seven times.
    """
    pairs = ", ".join(f"'{f}', {f}" for f in FLAG_COLUMNS)
    long = fact.select(
        month_of("date").alias("month"),
        "revenue_usd",
        "has_reservation",
        F.expr(f"stack({len(FLAG_COLUMNS)}, {pairs}) AS (amenity, flag_value)"),
    )
    grouped = long.groupBy("amenity", "month", "flag_value").agg(
        F.sum("revenue_usd").alias("total_revenue_usd"),
        F.count(F.lit(1)).alias("total_days"),
        F.count_if("has_reservation").alias("reserved_days"),
    )
    return share_of_total(
        grouped,
        ["amenity", "month"],
        "total_revenue_usd",
        "month_total_revenue_usd",
        "revenue_percentage",
        bounded_groups=True,
    ).select(
        "amenity",
        "month",
        "flag_value",
        "total_revenue_usd",
        "month_total_revenue_usd",
        "revenue_percentage",
        "total_days",
        "reserved_days",
    )


def unreserved_runs(fact: DataFrame) -> DataFrame:
    """Every maximal run of consecutive unreserved fact days per listing.

    Blocked days without a reservation count as free; a reserved or absent
    date ends a run.
    """
    free = fact.filter(~F.col("has_reservation")).select("listing_id", "date")
    return consecutive_runs(free, ["listing_id"], "date").select(
        "listing_id", "start_date", "end_date", "run_days"
    )


def stay_allowance(run_days: Column, minimum: Column, maximum: Column) -> Column:
    """Nights a run allows: 0 below the minimum, the run up to the maximum,
    else the maximum; NULL when a limit is NULL."""
    return (
        F.when(minimum.isNull() | maximum.isNull(), F.lit(None))
        .when(run_days < minimum, F.lit(0))
        .when(run_days <= maximum, run_days)
        .otherwise(maximum)
        .cast("bigint")
    )


def mart_max_stay(fact: DataFrame, listings_dim: DataFrame, at: Column | None = None) -> DataFrame:
    """Per listing, the longest stay that fits one of its unreserved runs and
    its modal night limits; listings allowing no positive stay are absent."""
    return longest_stays(unreserved_runs(fact), listings_dim, at)


def longest_stays(runs: DataFrame, listings_dim: DataFrame, at: Column | None = None) -> DataFrame:
    """``mart_max_stay`` from unreserved runs.

    The limits are joined to the runs (one row per run), not to every day.
    """
    limits = listings_dim.select("listing_id", "minimum_nights", "maximum_nights")
    allowed = runs.join(limits, "listing_id", "inner").select(
        "listing_id", stay_allowance(F.col("run_days"), F.col("minimum_nights"), F.col("maximum_nights")).alias("stay")
    )
    return (
        allowed.filter(F.col("stay") > 0)
        .groupBy("listing_id")
        .agg(F.max("stay").alias("max_possible_stay_days"))
        .select("listing_id", "max_possible_stay_days", build_time(at))
    )


def q1_amenity_revenue_share(revenue_mart: DataFrame) -> DataFrame:
    return revenue_mart.select(
        "month",
        "has_air_conditioning",
        "total_revenue_usd",
        "month_total_revenue_usd",
        "revenue_percentage",
        "total_days",
        "reserved_days",
    ).orderBy("month", "has_air_conditioning")


def listing_price_change_between_dates(
    fact: DataFrame, listings_dim: DataFrame, d0: str = Q2_DATES[0], d1: str = Q2_DATES[1]
) -> DataFrame:
    """Per listing with a price on both dates: both prices and the change."""
    change = value_change_between(fact, ["listing_id"], "date", "price_usd", d0, d1)
    hoods = listings_dim.select("listing_id", "neighborhood")
    return change.join(hoods, "listing_id", "left").select(
        "listing_id",
        "neighborhood",
        F.col("value_d0").alias("price_d0"),
        F.col("value_d1").alias("price_d1"),
        (F.col("value_d1") - F.col("value_d0")).alias("price_change"),
    )


def q2_neighborhood_price_change(
    fact: DataFrame, listings_dim: DataFrame, d0: str = Q2_DATES[0], d1: str = Q2_DATES[1]
) -> DataFrame:
    """Mean per-listing dollar change between ``d0`` and ``d1`` per neighborhood,
    largest first.  The fact is scanned once, filtered to the two dates."""
    per_listing = listing_price_change_between_dates(fact, listings_dim, d0, d1).filter(
        F.col("neighborhood").isNotNull()
    )
    return (
        per_listing.groupBy("neighborhood")
        .agg(
            F.avg("price_change").alias("avg_price_increase"),
            F.count_distinct("listing_id").alias("listing_count"),
        )
        .select(
            "neighborhood",
            F.round("avg_price_increase", 6).cast("decimal(15,6)").alias("avg_price_increase"),
            "listing_count",
        )
        .orderBy(F.desc("avg_price_increase"))
    )


def q3a_longest_stay(stay_mart: DataFrame) -> DataFrame:
    return stay_mart.select("listing_id", "max_possible_stay_days").orderBy(F.desc("max_possible_stay_days"))


def q3b_longest_stay_with_amenities(
    stay_mart: DataFrame, fact: DataFrame, flags: Sequence[str] = STAY_FLAGS
) -> DataFrame:
    """Q3a for listings that had all ``flags`` true on one same fact day."""
    qualifying = fact.filter(_all_of(flags)).select("listing_id")
    return q3a_longest_stay(stay_mart.join(qualifying, "listing_id", "left_semi"))


def _all_of(flags: Sequence[str]) -> Column:
    return reduce(Column.__and__, [F.col(f) for f in flags])


def unreserved_runs_with(fact: DataFrame, flags: Sequence[str] = STAY_FLAGS) -> DataFrame:
    """The unreserved runs of the listings that had all ``flags`` true on one same day, reserved or not.

    The flags are reduced beside the runs, so the fact is computed, shuffled and sorted once.
    """
    free = ~F.col("has_reservation")
    free_so_far = F.count_if(free).over(Window.partitionBy("listing_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    days = fact.select("listing_id", "date", free.alias("free"), _all_of(flags).alias("had"), free_so_far.cast("int").alias("nth"))
    # A free day less the number of free days up to it is constant along a run; reserved days have no run.
    runs = days.groupBy("listing_id", F.when(F.col("free"), F.date_sub("date", F.col("nth"))).alias("run")).agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("run_days"), F.max("had").alias("had")
    )
    ever = runs.withColumn("had", F.max("had").over(Window.partitionBy("listing_id")))
    return ever.filter("had AND run IS NOT NULL").select("listing_id", "start_date", "end_date", "run_days")


def answers(
    tables: Mapping[str, DataFrame], d0: str = Q2_DATES[0], d1: str = Q2_DATES[1], stay_flags: Sequence[str] = STAY_FLAGS
) -> DataFrame:
    """The four questions answered from star tables, one row per answer: the question, what
    the answer is about (a month and flag, a neighborhood or a listing), and its value."""
    fact, stays = tables["fct_listings_daily"], tables["mart_max_stay"]
    month_and_flag = F.concat_ws(" ", F.col("month").cast("string"), F.col("has_air_conditioning").cast("string"))
    found = [
        ("q1", q1_amenity_revenue_share(tables["mart_monthly_revenue"]), month_and_flag, "revenue_percentage"),
        ("q2", q2_neighborhood_price_change(fact, tables["dim_listings"], d0, d1), F.col("neighborhood"), "avg_price_increase"),
        ("q3a", q3a_longest_stay(stays), F.col("listing_id"), "max_possible_stay_days"),
        ("q3b", q3b_longest_stay_with_amenities(stays, fact, stay_flags), F.col("listing_id"), "max_possible_stay_days"),
    ]
    rows = [
        df.select(
            F.lit(question).alias("question"),
            subject.cast("string").alias("subject"),
            F.col(value).cast("decimal(20,6)").alias("value"),
        )
        for question, df, subject, value in found
    ]
    return reduce(DataFrame.unionByName, rows)
