"""Reports over the daily fact and the dimensions.

Fact rows are first reduced per listing (and month where needed) before they
meet a dimension: the reduction runs as a partial aggregation on the fact's
own partitioning, and the joins then handle one row per listing-month rather
than one per listing-day.  Rankings keep only the top rows of each group
before any shuffle, and shares join a per-parent total back instead of
holding a whole parent group in one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import date_difference_of, month_of, shifted_date_of
from ..operators.relational import rank_within, ratio_of, share_of_total
from ..operators.temporal import with_previous
from .star import FLAG_COLUMNS

def _zero_money() -> Column:
    return F.lit(0).cast("decimal(20,2)")


def _listing_month_totals(fact: DataFrame) -> DataFrame:
    """Per listing and month: listing-days, reserved days and revenue."""
    return fact.groupBy("listing_id", month_of("date").alias("month")).agg(
        F.count(F.lit(1)).alias("listing_days"),
        F.count_if("has_reservation").alias("reserved_days"),
        F.sum("revenue_usd").alias("revenue_usd"),
    )


def _listing_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("listing_days"),
        F.count_if("has_reservation").alias("reserved_days"),
        F.sum("revenue_usd").alias("revenue_usd"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        ratio_of(F.sum("price_usd"), F.count("price_usd")).alias("avg_price_usd"),
    )


def _rollup(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("listing_days").alias("listing_days"),
        F.sum("reserved_days").alias("reserved_days"),
        F.sum("revenue_usd").cast("decimal(20,2)").alias("revenue_usd"),
    )


def occupancy_by_neighborhood_month(fact: DataFrame, listings_dim: DataFrame) -> DataFrame:
    hoods = listings_dim.filter(F.col("neighborhood").isNotNull()).select("listing_id", "neighborhood")
    rolled = _rollup(_listing_month_totals(fact).join(hoods, "listing_id", "inner"), ["neighborhood", "month"])
    return rolled.select(
        "neighborhood",
        "month",
        "listing_days",
        "reserved_days",
        ratio_of(F.col("reserved_days"), F.col("listing_days")).alias("occupancy_rate"),
        "revenue_usd",
    )


def revenue_by_room_type_month(fact: DataFrame, listings_dim: DataFrame) -> DataFrame:
    rooms = listings_dim.select("listing_id", "room_type")
    rolled = _rollup(_listing_month_totals(fact).join(rooms, "listing_id", "inner"), ["room_type", "month"])
    return rolled.select(
        "room_type",
        "month",
        "listing_days",
        "reserved_days",
        "revenue_usd",
        ratio_of(F.col("reserved_days"), F.col("listing_days")).alias("occupancy_rate"),
    )


def adr_revpar_by_month(fact: DataFrame) -> DataFrame:
    """Average daily rate (revenue per reserved day with revenue) and revenue
    per available listing-day, per month."""
    agg = fact.groupBy(month_of("date").alias("month")).agg(
        F.count(F.lit(1)).alias("listing_days"),
        F.count_if("has_reservation").alias("reserved_days"),
        F.sum("revenue_usd").alias("revenue_usd"),
        F.count_if(F.col("has_reservation") & F.col("revenue_usd").isNotNull()).alias("_paid_days"),
    )
    return agg.select(
        "month",
        "listing_days",
        "reserved_days",
        "revenue_usd",
        ratio_of(F.col("revenue_usd"), F.col("_paid_days")).alias("adr"),
        ratio_of(F.col("revenue_usd"), F.col("listing_days")).alias("revpar"),
    )


def blocked_days_by_month(calendar: DataFrame, listings: DataFrame, start: str, end: str) -> DataFrame:
    """Per month, listing-days of known listings, split into reserved, blocked
    without reservation, and days with no readable availability flag."""
    from ..functions.columns import flag_of
    from .star import in_period

    known = listings.filter(F.col("id").isNotNull()).select(F.col("id").alias("listing_id")).distinct()
    day = F.col("date").cast("date")
    # Whole-row repeats need no separate pass: the per listing-day maxima
    # below are the same with or without them.
    rows = (
        calendar.filter(in_period(day, start, end))
        .join(known, "listing_id", "left_semi")
        .select(
            "listing_id",
            day.alias("day"),
            F.col("reservation_id").isNotNull().alias("reserved"),
            ((flag_of("available") == F.lit(False)) & F.col("reservation_id").isNull()).alias("blocked"),
            flag_of("available").isNull().alias("unknown"),
        )
    )
    per_day = rows.groupBy("listing_id", "day").agg(
        F.max("reserved").alias("reserved"), F.max("blocked").alias("blocked"), F.max("unknown").alias("unknown")
    )
    return per_day.groupBy(month_of("day").alias("month")).agg(
        F.count(F.lit(1)).alias("listing_days"),
        F.count_if("reserved").alias("reserved_days"),
        F.count_if("blocked").alias("blocked_days"),
        F.count_if("unknown").alias("unknown_flag_days"),
    )


def top_listings_by_revenue_per_neighborhood(fact: DataFrame, listings_dim: DataFrame, k: int = 10) -> DataFrame:
    revenue = fact.groupBy("listing_id").agg(F.sum("revenue_usd").alias("earned"))
    hoods = listings_dim.filter(F.col("neighborhood").isNotNull()).select("listing_id", "neighborhood")
    per_listing = hoods.join(revenue, "listing_id", "left").select(
        "neighborhood", "listing_id", F.coalesce("earned", _zero_money()).cast("decimal(20,2)").alias("revenue_usd")
    )
    ranked = rank_within(
        per_listing, ["neighborhood"], [F.desc("revenue_usd"), F.asc("listing_id")], name="rank", k=k
    )
    return ranked.select("neighborhood", F.col("rank").cast("int").alias("rank"), "listing_id", "revenue_usd")


def host_portfolio_summary(fact: DataFrame, listings_dim: DataFrame) -> DataFrame:
    per_listing = fact.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("listing_days"),
        F.count_if("has_reservation").alias("reserved_days"),
        F.sum("revenue_usd").alias("revenue_usd"),
    )
    owned = listings_dim.filter(F.col("host_id").isNotNull()).select("listing_id", "host_id", "neighborhood")
    joined = owned.join(per_listing, "listing_id", "left")
    return joined.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("neighborhood").alias("neighborhoods"),
        F.coalesce(F.sum("listing_days"), F.lit(0)).cast("bigint").alias("listing_days"),
        F.coalesce(F.sum("reserved_days"), F.lit(0)).cast("bigint").alias("reserved_days"),
        F.coalesce(F.sum("revenue_usd"), _zero_money()).cast("decimal(20,2)").alias("revenue_usd"),
    )


def top_hosts_by_revenue(portfolio: DataFrame, hosts_dim: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts with the highest revenue (ties to the smaller id).

    A global top-k: each task keeps its best ``k`` rows and only those are
    merged, so nothing large meets in one place.
    """
    top = portfolio.orderBy(F.desc("revenue_usd"), F.asc("host_id")).limit(k)
    names = hosts_dim.select("host_id", "host_name")
    ranked = rank_within(top.join(names, "host_id", "left"), [], [F.desc("revenue_usd"), F.asc("host_id")])
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "host_id", "host_name", "listings", "revenue_usd"
    ).orderBy("rank")


def weekend_price_premium_by_neighborhood(fact: DataFrame, listings_dim: DataFrame) -> DataFrame:
    """Mean nightly price on Saturdays and Sundays against other days."""
    weekend = F.dayofweek("date").isin(1, 7)
    priced = fact.filter(F.col("price_usd").isNotNull())
    per_listing = priced.groupBy("listing_id").agg(
        F.sum(F.when(weekend, F.col("price_usd"))).alias("we_sum"),
        F.count_if(weekend).alias("we_n"),
        F.sum(F.when(~weekend, F.col("price_usd"))).alias("wd_sum"),
        F.count_if(~weekend).alias("wd_n"),
    )
    hoods = listings_dim.filter(F.col("neighborhood").isNotNull()).select("listing_id", "neighborhood")
    agg = per_listing.join(hoods, "listing_id", "inner").groupBy("neighborhood").agg(
        F.sum("we_sum").alias("we_sum"), F.sum("we_n").alias("we_n"),
        F.sum("wd_sum").alias("wd_sum"), F.sum("wd_n").alias("wd_n"),
    )
    we = ratio_of(F.col("we_sum"), F.col("we_n"))
    wd = ratio_of(F.col("wd_sum"), F.col("wd_n"))
    return agg.select(
        "neighborhood",
        we.alias("weekend_avg_price"),
        wd.alias("weekday_avg_price"),
        (we / F.nullif(wd, F.lit(0.0)) - 1).alias("premium"),
    )


def reservation_stays(fact_with_reservations: DataFrame) -> DataFrame:
    """Each reservation rebuilt as one stay from its fact days."""
    rows = fact_with_reservations.filter(F.col("reservation_id").isNotNull())
    agg = rows.groupBy("reservation_id", "listing_id").agg(
        F.min("date").alias("check_in"),
        F.max("date").alias("last_night"),
        F.count_distinct("date").alias("nights"),
        F.sum("revenue_usd").cast("decimal(20,2)").alias("revenue_usd"),
    )
    return agg.select(
        "reservation_id",
        "listing_id",
        "check_in",
        "last_night",
        "nights",
        ((F.datediff("last_night", "check_in") + 1) - F.col("nights")).cast("bigint").alias("gaps"),
        "revenue_usd",
    )


def stay_length_distribution(stays: DataFrame) -> DataFrame:
    return stays.groupBy(month_of("check_in").alias("month"), "nights").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("revenue_usd").cast("decimal(20,2)").alias("revenue_usd")
    )


def daily_price_changes(fact: DataFrame) -> DataFrame:
    prev = with_previous(fact.select("listing_id", "date", "price_usd"), ["listing_id"], "date", ["price_usd"])
    changed = prev.filter(
        F.col("price_usd").isNotNull()
        & F.col("previous_price_usd").isNotNull()
        & (F.col("price_usd") != F.col("previous_price_usd"))
    )
    return changed.select(
        "listing_id",
        "date",
        "previous_date",
        F.col("previous_price_usd").alias("previous_price"),
        F.col("price_usd").alias("price"),
        (F.col("price_usd") - F.col("previous_price_usd")).cast("decimal(11,2)").alias("change"),
    )


def price_change_year_over_year(fact: DataFrame) -> DataFrame:
    """Each priced listing-day against the same listing twelve months earlier.

    Every day is laid at its own date, where it offers its price, and at the date twelve
    months before, where it looks for one.  The fact is read once and stays partitioned by
    listing.
    """
    own, earlier = F.col("date"), shifted_date_of("date", -12, "month")
    laid = fact.filter(F.col("price_usd").isNotNull()).select(
        "listing_id",
        "date",
        F.col("price_usd").alias("price"),
        F.explode(
            F.array(F.struct(own.alias("at"), F.lit(False).alias("looks")), F.struct(earlier.alias("at"), F.lit(True).alias("looks")))
        ).alias("_laid"),
    ).select("listing_id", "date", "price", F.col("_laid.at").alias("prior_date"), F.col("_laid.looks").alias("looks"))
    offered = F.max(F.when(~F.col("looks"), F.col("price"))).over(Window.partitionBy("listing_id", "prior_date"))
    joined = laid.withColumn("prior_price", offered).filter(F.col("looks") & F.col("prior_price").isNotNull())
    change = (F.col("price") - F.col("prior_price")).cast("decimal(11,2)")
    return joined.select(
        "listing_id",
        "date",
        "prior_date",
        "prior_price",
        "price",
        change.alias("change"),
        ratio_of(change, F.col("prior_price")).alias("change_ratio"),
    )


def review_score_distribution_by_neighborhood(reviews: DataFrame, listings_dim: DataFrame) -> DataFrame:
    scored = reviews.dropDuplicates().filter(F.col("review_score").isNotNull())
    per_listing = scored.groupBy("listing_id", "review_score").agg(F.count(F.lit(1)).alias("reviews"))
    hoods = listings_dim.filter(F.col("neighborhood").isNotNull()).select("listing_id", "neighborhood")
    counts = per_listing.join(hoods, "listing_id", "inner").groupBy("neighborhood", "review_score").agg(
        F.sum("reviews").alias("reviews")
    )
    shared = share_of_total(counts, ["neighborhood"], "reviews", "_total")
    return shared.select("neighborhood", "review_score", "reviews", ratio_of(F.col("reviews"), F.col("_total")).alias("share"))


def listings_without_recent_reviews(listings_dim: DataFrame, as_of: str = "2022-12-31", days: int = 365) -> DataFrame:
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    last = F.col("last_review_date")
    stale = listings_dim.filter(last.isNull() | (last < cutoff))
    as_of_date = F.lit(as_of).cast("date")
    return stale.select(
        "listing_id",
        "last_review_date",
        date_difference_of(last, as_of_date, "day").cast("int").alias("days_since_last_review"),
        date_difference_of(last, as_of_date, "month").cast("int").alias("months_since_last_review"),
    )


def _flags_long(df: DataFrame, keep: list[str], flags: list[str] = FLAG_COLUMNS, value: str = "flag_value") -> DataFrame:
    pairs = ", ".join(f"'{f}', {f}" for f in flags)
    return df.select(*keep, F.expr(f"stack({len(flags)}, {pairs}) AS (amenity, {value})"))


def amenity_adoption_by_month(fact: DataFrame) -> DataFrame:
    per_listing = fact.groupBy("listing_id", month_of("date").alias("month")).agg(
        F.count(F.lit(1)).alias("listing_days"), *[F.count_if(f).alias(f) for f in FLAG_COLUMNS]
    )
    long = _flags_long(per_listing, ["listing_id", "month", "listing_days"], value="days_with")
    agg = long.groupBy("amenity", "month").agg(
        F.sum("listing_days").alias("listing_days"),
        F.sum("days_with").alias("days_with_amenity"),
        F.count_if(F.col("days_with") > 0).alias("listings_with_amenity"),
    )
    return agg.select(
        "amenity",
        "month",
        "listing_days",
        "days_with_amenity",
        ratio_of(F.col("days_with_amenity"), F.col("listing_days")).alias("share"),
        "listings_with_amenity",
    )


def room_type_mix_by_neighborhood(listings_dim: DataFrame) -> DataFrame:
    counts = (
        listings_dim.filter(F.col("neighborhood").isNotNull())
        .groupBy("neighborhood", "room_type")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    shared = share_of_total(counts, ["neighborhood"], "listings", "_total")
    return shared.select("neighborhood", "room_type", "listings", ratio_of(F.col("listings"), F.col("_total")).alias("share"))


def listing_lifetime_summary(fact: DataFrame, listings_dim: DataFrame) -> DataFrame:
    joined = listings_dim.select("listing_id").join(_listing_totals(fact), "listing_id", "left")
    return joined.select(
        "listing_id",
        "first_date",
        "last_date",
        F.coalesce("listing_days", F.lit(0)).cast("bigint").alias("listing_days"),
        F.coalesce("reserved_days", F.lit(0)).cast("bigint").alias("reserved_days"),
        F.coalesce("revenue_usd", _zero_money()).cast("decimal(20,2)").alias("revenue_usd"),
        ratio_of(F.col("reserved_days"), F.col("listing_days")).alias("occupancy_rate"),
        "avg_price_usd",
    )


def amenity_flag_transitions(fact: DataFrame) -> DataFrame:
    prev = with_previous(fact.select("listing_id", "date", *FLAG_COLUMNS), ["listing_id"], "date", FLAG_COLUMNS)
    pairs = ", ".join(f"'{f}', {f}, previous_{f}" for f in FLAG_COLUMNS)
    long = prev.filter(F.col("previous_date").isNotNull()).select(
        "listing_id", "date", "previous_date", F.expr(f"stack({len(FLAG_COLUMNS)}, {pairs}) AS (amenity, now_on, was_on)")
    )
    return long.filter(~F.col("now_on").eqNullSafe(F.col("was_on"))).select(
        "listing_id", "date", "previous_date", "amenity", "now_on"
    )


def host_share_of_neighborhood_revenue(fact: DataFrame, listings_dim: DataFrame) -> DataFrame:
    owners = listings_dim.filter(F.col("neighborhood").isNotNull() & F.col("host_id").isNotNull()).select(
        "listing_id", "neighborhood", "host_id"
    )
    per_listing = fact.groupBy("listing_id").agg(F.sum("revenue_usd").alias("revenue_usd"), F.count(F.lit(1)).alias("_n"))
    per_host = (
        per_listing.join(owners, "listing_id", "inner")
        .groupBy("neighborhood", "host_id")
        .agg(F.sum("revenue_usd").cast("decimal(20,2)").alias("revenue_usd"))
    )
    shared = share_of_total(per_host, ["neighborhood"], "revenue_usd", "neighborhood_revenue_usd", "revenue_percentage")
    return shared.select("neighborhood", "host_id", "revenue_usd", "neighborhood_revenue_usd", "revenue_percentage")


def neighborhood_revenue_rank_by_month(fact: DataFrame, listings_dim: DataFrame) -> DataFrame:
    hoods = listings_dim.filter(F.col("neighborhood").isNotNull()).select("listing_id", "neighborhood")
    monthly = (
        _listing_month_totals(fact)
        .join(hoods, "listing_id", "inner")
        .groupBy("neighborhood", "month")
        .agg(F.coalesce(F.sum("revenue_usd"), _zero_money()).cast("decimal(20,2)").alias("revenue_usd"))
    )
    ranked = rank_within(monthly, ["month"], [F.desc("revenue_usd"), F.asc("neighborhood")]).withColumn(
        "rank", F.col("rank").cast("int")
    )
    # A neighborhood's months are few (the calendar's span): the previous
    # row's rank counts only if it is the calendar month before.
    w = Window.partitionBy("neighborhood").orderBy("month")
    before = F.lag("month").over(w) == F.add_months("month", -1)
    return ranked.select(
        "neighborhood",
        "month",
        "revenue_usd",
        "rank",
        F.when(before, F.lag("rank").over(w)).alias("previous_rank"),
    )


def approx_reserved_listings_by_neighborhood_month(
    fact: DataFrame, listings_dim: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct reserved listings per neighborhood and
    month: mergeable sketches of bounded size, whatever the group's size."""
    hoods = listings_dim.filter(F.col("neighborhood").isNotNull()).select("listing_id", "neighborhood")
    reserved = fact.filter("has_reservation").select("listing_id", month_of("date").alias("month"))
    return (
        reserved.join(hoods, "listing_id", "inner")
        .groupBy("neighborhood", "month")
        .agg(F.approx_count_distinct("listing_id", relative_error).cast("double").alias("reserved_listings"))
    )


def approx_price_quantiles_by_neighborhood(
    fact: DataFrame, listings_dim: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Median and 90th percentile nightly price per neighborhood from
    mergeable quantile sketches (rank error at most 1 / ``accuracy``)."""
    hoods = listings_dim.filter(F.col("neighborhood").isNotNull()).select("listing_id", "neighborhood")
    priced = fact.filter(F.col("price_usd").isNotNull()).select("listing_id", "price_usd")
    agg = priced.join(hoods, "listing_id", "inner").groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.percentile_approx("price_usd", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "neighborhood",
        "price_rows",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def amenity_revenue_lift(fact: DataFrame) -> DataFrame:
    """Per amenity flag: listing-days with and without it, their occupancy and
    mean daily revenue, and the revenue lift of having it.

    Fact rows are reduced per listing and flag value first (partial
    aggregation on the fact's partitioning), then folded per flag.
    """
    per_listing = fact.groupBy("listing_id", *FLAG_COLUMNS).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("has_reservation").alias("reserved"),
        F.sum("revenue_usd").alias("revenue"),
        F.count("revenue_usd").alias("revenue_days"),
    )
    long = _flags_long(per_listing, ["days", "reserved", "revenue", "revenue_days"], value="has_it")
    agg = long.groupBy("amenity").agg(
        *[
            F.sum(F.when(F.col("has_it") == F.lit(v), F.col(c))).alias(f"{c}_{tag}")
            for v, tag in ((True, "with"), (False, "without"))
            for c in ("days", "reserved", "revenue", "revenue_days")
        ]
    )
    with_rev = ratio_of(F.col("revenue_with"), F.col("revenue_days_with"))
    without_rev = ratio_of(F.col("revenue_without"), F.col("revenue_days_without"))
    return agg.select(
        "amenity",
        F.coalesce("days_with", F.lit(0)).cast("bigint").alias("days_with"),
        F.coalesce("days_without", F.lit(0)).cast("bigint").alias("days_without"),
        ratio_of(F.col("reserved_with"), F.col("days_with")).alias("occupancy_with"),
        ratio_of(F.col("reserved_without"), F.col("days_without")).alias("occupancy_without"),
        with_rev.alias("avg_revenue_with"),
        without_rev.alias("avg_revenue_without"),
        (with_rev / F.nullif(without_rev, F.lit(0.0)) - 1).alias("revenue_lift"),
    )


def neighborhood_price_index_by_month(fact: DataFrame, listings_dim: DataFrame) -> DataFrame:
    """Per neighborhood and month: priced listing-days, mean nightly price, and
    that mean as an index (100 = the neighborhood's first month with prices).

    Prices are summed per listing and month before meeting the dimension; the
    index window holds one neighborhood's months (bounded by the calendar).
    """
    priced = fact.filter(F.col("price_usd").isNotNull())
    per_listing = priced.groupBy("listing_id", month_of("date").alias("month")).agg(
        F.sum("price_usd").alias("price_sum"), F.count(F.lit(1)).alias("price_days")
    )
    hoods = listings_dim.filter(F.col("neighborhood").isNotNull()).select("listing_id", "neighborhood")
    monthly = (
        per_listing.join(hoods, "listing_id", "inner")
        .groupBy("neighborhood", "month")
        .agg(F.sum("price_sum").alias("price_sum"), F.sum("price_days").cast("bigint").alias("price_days"))
        .withColumn("avg_price", ratio_of(F.col("price_sum"), F.col("price_days")))
    )
    first = F.first("avg_price").over(Window.partitionBy("neighborhood").orderBy("month"))
    return monthly.select(
        "neighborhood", "month", "price_days", "avg_price", (F.col("avg_price") / first * 100).alias("price_index")
    )


def listing_price_elasticity(fact: DataFrame, listings_dim: DataFrame) -> DataFrame:
    """Per neighborhood, how occupancy answers to changes of the nightly price.

    Every price change gives a point: the logarithm of the price ratio, and whether the
    day is reserved less whether the day before it was.  The response is the slope of the
    best line through zero.  Listings are summed up before they meet the dimension.
    """
    days = with_previous(
        fact.select("listing_id", "date", "price_usd", F.col("has_reservation").cast("int").alias("taken")),
        ["listing_id"],
        "date",
        ["price_usd", "taken"],
    )
    price, before = F.col("price_usd"), F.col("previous_price_usd")
    x = F.ln(price.cast("double") / before.cast("double"))
    per_listing = (
        days.filter((price > 0) & (before > 0) & (price != before))
        .groupBy("listing_id")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.sum(F.col("taken") + F.col("previous_taken")).alias("days_taken"),
            F.sum(x * (F.col("taken") - F.col("previous_taken"))).alias("xy"),
            F.sum(x * x).alias("xx"),
        )
    )
    hoods = listings_dim.filter(F.col("neighborhood").isNotNull()).select("listing_id", "neighborhood")
    fitted = per_listing.join(hoods, "listing_id", "inner").groupBy("neighborhood").agg(
        F.sum("changes").alias("price_changes"),
        ratio_of(F.sum("days_taken"), 2 * F.sum("changes")).alias("occupancy"),
        (F.sum("xy") / F.sum("xx")).alias("occupancy_response"),
    )
    return fitted.withColumn("elasticity", ratio_of(F.col("occupancy_response"), F.col("occupancy")))


def revenue_around_amenity_change(fact: DataFrame, days: int = 28) -> DataFrame:
    """Occupancy and revenue of listings in the ``days`` days before and after one of
    their amenities came or went.

    A change counts if the listing has all those days in the fact and the amenity stays
    as it is within each half.  Running totals per listing give the sums of both halves,
    so the cost doesn't depend on ``days``.
    """
    in_order = Window.partitionBy("listing_id").orderBy("date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    measures = {
        "reserved": F.count_if("has_reservation"),
        "revenue": F.sum(F.coalesce("revenue_usd", _zero_money())),
        "paid": F.count("revenue_usd"),
        **{flag: F.count_if(flag) for flag in FLAG_COLUMNS},
    }
    totals = fact.select("listing_id", "date", *[m.over(so_far).alias(name) for name, m in measures.items()])
    halves = {}
    for name in measures:
        start = F.lag(name).over(in_order)
        halves[f"{name}_before"] = start - F.coalesce(F.lag(name, days + 1).over(in_order), F.lit(0))
        halves[f"{name}_after"] = F.lead(name, days - 1).over(in_order) - start
    whole = (F.lag("date", days).over(in_order) == F.date_sub("date", days)) & (
        F.lead("date", days - 1).over(in_order) == F.date_add("date", days - 1)
    )
    around = totals.select(whole.alias("whole"), *[c.alias(name) for name, c in halves.items()]).filter("whole")
    sums = [f"{name}_{half}" for name in ("reserved", "revenue", "paid") for half in ("before", "after")]
    flags = ", ".join(f"'{f}', {f}_before, {f}_after" for f in FLAG_COLUMNS)
    changes = around.select(
        *sums, F.expr(f"stack({len(FLAG_COLUMNS)}, {flags}) AS (amenity, on_before, on_after)")
    ).filter((F.least("on_before", "on_after") == 0) & (F.greatest("on_before", "on_after") == days))
    pooled = changes.groupBy("amenity", (F.col("on_after") > 0).alias("now_on")).agg(
        F.count(F.lit(1)).alias("transitions"), *[F.sum(c).alias(c) for c in sums]
    )
    seen = F.col("transitions") * days
    return pooled.select(
        "amenity",
        "now_on",
        "transitions",
        ratio_of(F.col("reserved_before"), seen).alias("occupancy_before"),
        ratio_of(F.col("reserved_after"), seen).alias("occupancy_after"),
        ratio_of(F.col("revenue_before"), F.col("paid_before")).alias("revenue_before"),
        ratio_of(F.col("revenue_after"), F.col("paid_after")).alias("revenue_after"),
    ).withColumn("revenue_change", ratio_of(F.col("revenue_after"), F.col("revenue_before")) - 1)
