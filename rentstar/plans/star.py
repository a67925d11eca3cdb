"""The star schema: dates, hosts, neighborhoods and listings dimensions, and
the daily fact with one row per known listing and analysis day.

Design notes for large inputs:

* Every per-listing window is partitioned by listing id.  A listing holds at
  most one calendar row per day and, after the changelog is cut to one change
  per listing and day, at most one change per day, so each listing's window
  holds at most twice the days of the date span, however large the tables
  grow.
* The changelog (the largest source, with one listing owning a large share of
  it) is reduced to its latest change per listing and day by an aggregation
  with map-side partial results before anything is shuffled by listing.
* The amenity flags are computed from each list before the first shuffle, so
  only numbers travel instead of the list text.
* Host attributes come from a min-by aggregation (partial results per map
  task), so a property manager owning many listings does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    AMENITY_FLAGS,
    date_of,
    date_part_of,
    float_of,
    money_of,
    nullable_key_of,
    period_start_of,
    surrogate_key_of,
    timestamp_of,
)
from ..operators.relational import distinct_by_key, mode_by, row_hash, rows_like, same_or_stop
from ..operators.temporal import carry_forward, carry_many, date_spine, latest_per_key

# Analysis period: the spine runs from the start up to, not including, the end.
ANALYSIS_START = "2021-01-01"
ANALYSIS_END = "2022-12-31"

FLAG_COLUMNS = list(AMENITY_FLAGS)


def build_time(at: Column | None = None) -> Column:
    """The build time stamped on every published table."""
    return (at if at is not None else F.current_timestamp()).alias("updated_at")


def in_period(date: Column, start: str, end: str) -> Column:
    return (date >= F.lit(start).cast("date")) & (date < F.lit(end).cast("date"))


# --- listings ------------------------------------------------------------------


def known_listings(listings: DataFrame, whole: bool = False) -> DataFrame:
    """Listings rows with a non-null id, one per id: whole-row repeats collapse
    and an id with differing rows stops the job.

    The long amenity lists are scanned and compared only by those who read
    them, or by everyone if ``whole``."""
    apart = [] if whole else ["amenities"]
    return distinct_by_key(listings.filter(F.col("id").isNotNull()), ["id"], "listings", apart=apart)


# --- calendar ------------------------------------------------------------------


def daily_listing_revenue(calendar: DataFrame) -> DataFrame:
    """Per distinct listing and day: parsed price, reservation flag and revenue.

    Covers every date and listing id.  Whole-row repeats count once; differing
    rows for one listing and day stop the job.  Occupancy comes from the
    reservation id alone, so a blocked day without reservation earns 0.
    """
    revenue, price, reserved = _calendar_measures()
    days = calendar.withColumn("day", F.col("date").cast("date"))
    found = distinct_by_key(days, ["listing_id", "day"], "calendar", values=[reserved, price, revenue])
    return found.withColumnRenamed("day", "date")


def _calendar_measures(prefix: str = "") -> list[Column]:
    """``revenue_usd``, ``price_usd`` and ``has_reservation`` of a raw calendar row."""
    reserved = F.col(prefix + "reservation_id").isNotNull()
    price = money_of(prefix + "price")
    return [
        F.when(reserved, price).otherwise(F.lit(0).cast("decimal(10,2)")).alias("revenue_usd"),
        price.alias("price_usd"),
        reserved.alias("has_reservation"),
    ]


def modal_night_limits(calendar: DataFrame) -> DataFrame:
    """Per calendar listing, the most frequent minimum and maximum nights over
    its whole calendar (whole-row repeats once), the smaller value winning a
    tie; both NULL if either has no value.

    The calendar is hash-partitioned by listing once; the repeat removal and
    the per-listing modes then run without further shuffles.
    """
    rows = calendar.repartition("listing_id").dropDuplicates()
    return mode_by(rows, ["listing_id"], ["minimum_nights", "maximum_nights"], all_or_none=True)


# --- reviews -------------------------------------------------------------------


def listing_review_metrics(reviews: DataFrame) -> DataFrame:
    """Per reviewed listing: review rows, mean non-null score, and first and
    last review dates.  Whole-row repeats count once."""
    distinct = reviews.dropDuplicates()
    return distinct.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("review_score").alias("avg_review_score"),
        F.min(date_of("review_date")).alias("first_review_date"),
        F.max(date_of("review_date")).alias("last_review_date"),
    )


# --- dimensions ----------------------------------------------------------------


def dim_dates(spark: SparkSession, start: str = ANALYSIS_START, end: str = ANALYSIS_END) -> DataFrame:
    """One row per analysis day with its key, period starts and date parts.

    Weeks start on Monday and are numbered by ISO rules; day of week counts
    from Sunday as 0.
    """
    d = F.col("date")
    return date_spine(spark, start, end).select(
        surrogate_key_of(d).alias("date_key"),
        d,
        period_start_of(d, "year").alias("year"),
        period_start_of(d, "quarter").alias("quarter"),
        period_start_of(d, "month").alias("month"),
        period_start_of(d, "week").alias("week"),
        date_part_of(d, "dayofweek").alias("day_of_week"),
        date_part_of(d, "day").alias("day_of_month"),
        date_part_of(d, "dayofyear").alias("day_of_year"),
        date_part_of(d, "month").alias("month_number"),
        date_part_of(d, "quarter").alias("quarter_number"),
        date_part_of(d, "year").alias("year_number"),
        date_part_of(d, "week").alias("week_number"),
        date_part_of(d, "dayofweek").isin(0, 6).alias("is_weekend"),
        build_time(),
    )


def dim_hosts(listings: DataFrame) -> DataFrame:
    """One row per non-null host id, every attribute from one listing row: the
    latest host start date (NULL last), then the highest listing id (NULL
    last), then the smallest name, then the smallest location."""
    since = date_of("host_since")
    rows = listings.filter(F.col("host_id").isNotNull())
    # min-by with an order key that puts the wanted row first.
    order = F.struct(
        since.isNull(),
        -F.datediff(since, F.lit("1970-01-01").cast("date")),
        F.col("id").isNull(),
        -F.col("id"),
        F.col("host_name").isNull(),
        F.col("host_name"),
        F.col("host_location").isNull(),
        F.col("host_location"),
    )
    picked = rows.groupBy("host_id").agg(
        F.min_by(F.struct("host_name", "host_location", since.alias("host_since_date")), order).alias("_h")
    )
    return picked.select(
        nullable_key_of("host_id").alias("host_key"),
        "host_id",
        "_h.host_name",
        "_h.host_location",
        "_h.host_since_date",
        build_time(),
    )


def dim_neighborhoods(listings: DataFrame) -> DataFrame:
    """Per exact neighborhood text: distinct non-null listing ids and the mean
    capacity over its rows (whole-row repeats once, NULL ids included)."""
    distinct = listings.filter(F.col("neighborhood").isNotNull()).dropDuplicates()
    agg = distinct.groupBy("neighborhood").agg(
        F.count_distinct("id").alias("total_listings"),
        F.avg("accommodates").alias("avg_accommodates"),
    )
    return agg.select(
        nullable_key_of("neighborhood").alias("neighborhood_key"),
        "neighborhood",
        "total_listings",
        "avg_accommodates",
        build_time(),
    )


def dim_listings(listings: DataFrame, calendar: DataFrame, reviews: DataFrame, whole: bool = True) -> DataFrame:
    """Listing attributes, host key, modal night limits and review metrics.

    Review metrics computed from the reviews override the declared ones; the
    count falls back to the declared count and then 0, the mean to the
    declared rating, and the dates have no fallback.  An id with differing rows
    stops the job; those that differ in nothing but the amenity list, which isn't
    among the attributes, do so only if ``whole``.
    """
    base = known_listings(listings, whole)
    limits = modal_night_limits(calendar).withColumnRenamed("listing_id", "id")
    metrics = listing_review_metrics(reviews).withColumnRenamed("listing_id", "id")
    joined = base.join(limits, "id", "left").join(metrics, "id", "left")
    return joined.select(
        nullable_key_of("id").alias("listing_key"),
        F.col("id").alias("listing_id"),
        nullable_key_of("host_id").alias("host_key"),
        F.col("name").alias("listing_name"),
        "property_type",
        "room_type",
        "neighborhood",
        "accommodates",
        "bedrooms",
        "beds",
        "bathrooms_text",
        "minimum_nights",
        "maximum_nights",
        F.coalesce("avg_review_score", float_of("review_scores_rating")).alias("avg_review_score"),
        F.coalesce("total_reviews", "number_of_reviews", F.lit(0).cast("bigint")).alias("total_reviews"),
        "first_review_date",
        "last_review_date",
        "host_id",
        build_time(),
    )


# --- amenities in force ----------------------------------------------------------


def _changes(changelog: DataFrame) -> DataFrame:
    """Changelog rows with a time, read as UTC, and the calendar day they take effect."""
    ts = timestamp_of("change_at")
    return changelog.select(
        "listing_id",
        ts.alias("change_ts"),
        F.to_date(ts).alias("change_day"),
        "amenities",
    ).filter(F.col("change_ts").isNotNull())


def _change_rank() -> list[Column]:
    # Latest time first, then a list before a NULL list, then the greatest text.
    return [F.col("change_ts"), F.col("amenities").isNotNull().alias("has_list"), F.col("amenities")]


def amenities_in_force_daily(calendar: DataFrame, changelog: DataFrame, listings: DataFrame) -> DataFrame:
    """For every distinct calendar listing-day, the amenity list text in force.

    The latest change on or before that day applies (a change late in the day
    covers the whole day).  Before the first change, or when the latest change
    carries a NULL list, the listing's own list stands in; an older change
    never does.  ``amenities_effective_at`` is the applying change's time.
    """
    # Days, changes and own lists are scanned together, by listing and month.  A
    # listing's own list comes before all its days.
    moment, text = F.lit(None).cast("timestamp"), F.lit(None).cast("string")
    days = calendar.select("listing_id", F.col("date").cast("date").alias("date")).distinct()
    own = known_listings(listings).select(
        F.col("id").alias("listing_id"), F.lit("0001-01-01").cast("date"), F.lit(0), moment, "amenities"
    )
    changes = _changes(changelog).select("listing_id", "change_day", F.lit(1), "change_ts", "amenities")
    rows = (
        days.select("listing_id", "date", F.lit(2).alias("kind"), moment.alias("at"), text.alias("text"))
        .union(changes)
        .union(own)
        .withColumn("_month", F.trunc("date", "month"))
        .filter(F.col("listing_id").isNotNull() & F.col("_month").isNotNull())
        .repartition("listing_id", "_month")
    )
    order = F.struct("date", "kind", "at", F.col("text").isNotNull().alias("has_list"), "text")
    found = carry_many(
        rows,
        ["listing_id"],
        "_month",
        order,
        [
            (F.when(F.col("kind") == 1, F.struct("at", "text")), "change", False, False),
            (F.when(F.col("kind") == 0, F.col("text")), "own", False, False),
        ],
    )
    return found.filter(F.col("kind") == 2).select(
        "listing_id",
        "date",
        F.coalesce(F.col("change.text"), F.col("own")).alias("amenities_array"),
        F.col("change.at").alias("amenities_effective_at"),
    )


# --- fact -----------------------------------------------------------------------


def _flags_struct(upper_text: Column) -> Column:
    """The seven flags from upper-cased list text, plus whether a list exists.

    Callers upper-case the text once in a projection of its own; matching
    each term against the raw text would upper-case it once per term.
    """
    return F.struct(
        upper_text.isNotNull().alias("has_list"),
        *[
            F.coalesce(upper_text.contains(term.upper()), F.lit(False)).alias(name)
            for name, term in AMENITY_FLAGS.items()
        ],
    )


def _flag_bits(upper_text: Column) -> Column:
    """The seven flags from upper-cased list text as one number, NULL without a list."""
    bits = [F.when(upper_text.contains(t.upper()), F.lit(1 << i)).otherwise(F.lit(0)) for i, t in enumerate(AMENITY_FLAGS.values())]
    return F.when(upper_text.isNotNull(), sum(bits[1:], bits[0]))


def daily_change_flags(changelog: DataFrame, end: str = ANALYSIS_END) -> DataFrame:
    """The latest change per listing and day (greatest time, then a list
    before a NULL list, then the greatest text) as a ``flags`` struct: whether
    it carries a list, and the seven amenity flags of that list.

    Flags are computed before anything is shuffled, so no list text moves.  Only where
    several lists of a day's last moment differ in their flags are these lists
    read again to find the greatest.  The result is narrow and can be
    computed once and reused by every batch of an incremental build.
    """
    # Later joins ask for the listing; asked for here, both readers of ``latest`` share its shuffle.
    changes = _changes(changelog).filter(F.col("listing_id").isNotNull() & (F.col("change_day") < F.lit(end).cast("date")))
    day = ["listing_id", "change_day"]
    moments = (
        changes.select(*day, "change_ts", F.upper("amenities").alias("_upper"))
        .select(*day, "change_ts", _flag_bits(F.col("_upper")).alias("bits"))
        .repartition(*day)
        .groupBy(*day, "change_ts")
        .agg(F.min("bits").alias("low"), F.max("bits").alias("high"))
    )
    latest = latest_per_key(moments, day, [F.col("change_ts"), F.col("low"), F.col("high")], "_last").select(*day, "_last.*")
    unsure = latest.filter(F.col("low") != F.col("high"))
    lists = latest_per_key(rows_like(changes, unsure, ["listing_id", "change_ts"]), day, _change_rank(), "_best").select(
        *day, F.upper(F.col("_best.amenities")).alias("_upper")
    )
    greatest = lists.select(*day, _flag_bits(F.col("_upper")).alias("greatest"))
    bits = F.when(F.col("low") != F.col("high"), F.col("greatest")).otherwise(F.col("high"))
    flags = [
        F.coalesce(F.col("bits").bitwiseAND(F.lit(1 << i)) != 0, F.lit(False)).alias(name) for i, name in enumerate(FLAG_COLUMNS)
    ]
    return (
        latest.join(greatest.hint("merge"), day, "left")
        .select(*day, bits.alias("bits"))
        .select(*day, F.struct(F.col("bits").isNotNull().alias("has_list"), *flags).alias("flags"))
    )


def flag_switches(change_flags: DataFrame) -> DataFrame:
    """``daily_change_flags`` without the days whose flags repeat those of the listing's previous change.

    The same flags are in force every day.  Where many batches reuse the flags, each then
    shuffles the few switches only.
    """
    earlier = Window.partitionBy("listing_id").orderBy("change_day")
    before = change_flags.withColumn("_before", F.lag("flags").over(earlier))
    return before.filter(~F.col("flags").eqNullSafe(F.col("_before"))).drop("_before")


def listing_attributes(listings: DataFrame) -> DataFrame:
    """Per known listing: host, neighborhood and the flags of its own list
    (the fallback before its first change)."""
    return (
        known_listings(listings)
        .select(F.col("id").alias("listing_id"), "host_id", "neighborhood", F.upper("amenities").alias("_upper"))
        .select("listing_id", "host_id", "neighborhood", _flags_struct(F.col("_upper")).alias("own"))
    )


def fct_listings_daily(
    calendar: DataFrame,
    changelog: DataFrame | None,
    listings: DataFrame | None,
    start: str = ANALYSIS_START,
    end: str = ANALYSIS_END,
    at: Column | None = None,
    extra: tuple[str, ...] = (),
    change_flags: DataFrame | None = None,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """One row per known listing and analysis day: keys, revenue, price,
    reservation flag and the seven amenity flags in force that day.

    Calendar rows of unknown listings or outside the period drop silently;
    whole-row repeats count once and differing rows for one listing-day stop
    the job.  Plan: the calendar rows of the period and the per-day latest
    changes are unioned and shuffled once by listing; the as-of carry-forward,
    the repeat check and the join to the (co-partitioned) listings follow
    without another shuffle of the calendar.  ``extra`` names raw calendar
    columns to carry after the fact's own columns.  ``change_flags`` and
    ``attributes`` (from ``daily_change_flags`` and ``listing_attributes``)
    may be passed precomputed, so that batches of calendar rows reuse them.
    """
    day = F.col("date").cast("date")
    cal = calendar.filter(in_period(day, start, end)).select(
        "listing_id", day.alias("day"), F.struct(*dict.fromkeys(("reservation_id", "price", *extra))).alias("raw"), row_hash(*calendar.columns).alias("row")
    )
    if change_flags is None:
        change_flags = daily_change_flags(changelog, end)
    asof = carry_forward(cal, change_flags, ["listing_id"], "day", "change_day", "flags", "am")
    one_per_day = asof.groupBy("listing_id", "day").agg(
        F.first("raw").alias("raw"), F.min("row").alias("_lo"), F.max("row").alias("_hi"), F.first("am").alias("am")
    )
    own = attributes if attributes is not None else listing_attributes(listings)
    # Differing rows stop the job only for known listings.  The message names a
    # column of the listings, which keeps the check from moving below the join.
    differing = F.concat(
        F.lit("calendar holds differing rows for one listing-day of host "), F.coalesce(F.col("host_id").cast("string"), F.lit("-"))
    )
    joined = one_per_day.join(own, "listing_id", "inner").filter(same_or_stop(F.col("_lo"), F.col("_hi"), differing))
    flags = [
        F.when(F.col("am.has_list"), F.col("am." + name))
        .otherwise(F.coalesce(F.col("own." + name), F.lit(False)))
        .alias(name)
        for name in FLAG_COLUMNS
    ]
    return joined.select(
        surrogate_key_of("listing_id", "day").alias("listing_daily_key"),
        nullable_key_of("listing_id").alias("listing_key"),
        nullable_key_of("day").alias("date_key"),
        nullable_key_of("host_id").alias("host_key"),
        nullable_key_of("neighborhood").alias("neighborhood_key"),
        "listing_id",
        F.col("day").alias("date"),
        *_calendar_measures("raw."),
        *flags,
        build_time(at),
        *[F.col("raw." + c).alias(c) for c in extra],
    )
