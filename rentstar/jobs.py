"""Runnable jobs: each takes a Spark session and the folder holding the raw
sources (one Parquet table per source) and returns its result DataFrame.

Jobs that publish tables write them under ``tables_root(spark, source_dir)``
(inside the session's warehouse folder) and return the stored rows.
"""

from __future__ import annotations

import hashlib
import os
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from . import __version__, session
from .plans import amenities, build, checks, marts, pricing, reports, snapshots, staging, standing, star
from .plans.contracts import check_schema
from .sources.raw import read_source, read_sources
from .sources.schemas import STAR_TABLES
from .sources.sinks import publish_table, publish_view
from .streaming import jobs as streaming


def tables_root(spark: SparkSession, source_dir: str) -> str:
    """Where the tables built from ``source_dir`` are published.

    A local path counts from the working folder; a URI stands for itself."""
    source = source_dir if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", source_dir) else os.path.abspath(source_dir)
    warehouse = session.strip_scheme(spark.conf.get("spark.sql.warehouse.dir"))
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return os.path.join(warehouse, "rentstar", tag)


def _src(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    session.prepare(spark)
    return [read_source(spark, source_dir, n) for n in names]


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    calendar, changelog, listings = _src(spark, source_dir, "calendar", "amenities_changelog", "listings")
    return star.fct_listings_daily(calendar, changelog, listings)


def _dim_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    listings, calendar, reviews = _src(spark, source_dir, "listings", "calendar", "generated_reviews")
    return star.dim_listings(listings, calendar, reviews, whole=False)


def _publish(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    check_schema(df, name)
    return publish_table(df, os.path.join(tables_root(spark, source_dir), name))


# --- staging ---------------------------------------------------------------------


def stage_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings renamed and parsed into twenty typed columns; view stg_listings."""
    (listings,) = _src(spark, source_dir, "listings")
    return publish_view(staging.stage_listings(listings), "stg_listings")


def stage_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days parsed, with availability, reservation flag and composite key; view stg_calendar."""
    (calendar,) = _src(spark, source_dir, "calendar")
    return publish_view(staging.stage_calendar(calendar), "stg_calendar")


def stage_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with ids renamed and dates parsed; view stg_generated_reviews."""
    (reviews,) = _src(spark, source_dir, "generated_reviews")
    return publish_view(staging.stage_reviews(reviews), "stg_generated_reviews")


def stage_amenities_changelog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changelog times parsed to UTC timestamps, lists carried as text; view stg_amenities_changelog."""
    (changelog,) = _src(spark, source_dir, "amenities_changelog")
    return publish_view(staging.stage_amenities_changelog(changelog), "stg_amenities_changelog")


# --- intermediate models -----------------------------------------------------------


def daily_listing_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price, reservation flag and revenue per distinct calendar listing-day."""
    (calendar,) = _src(spark, source_dir, "calendar")
    return star.daily_listing_revenue(calendar)


def listing_review_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review count, mean score and first/last review date per reviewed listing."""
    (reviews,) = _src(spark, source_dir, "generated_reviews")
    return star.listing_review_metrics(reviews)


def modal_night_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent minimum and maximum nights per calendar listing."""
    (calendar,) = _src(spark, source_dir, "calendar")
    return star.modal_night_limits(calendar)


def amenities_in_force_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The amenity list in force on every calendar listing-day."""
    calendar, changelog, listings = _src(spark, source_dir, "calendar", "amenities_changelog", "listings")
    return star.amenities_in_force_daily(calendar, changelog, listings)


# --- dimensions, fact and marts -------------------------------------------------------


def dim_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the host dimension."""
    (listings,) = _src(spark, source_dir, "listings")
    return _publish(spark, source_dir, "dim_hosts", star.dim_hosts(listings))


def dim_neighborhoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the neighborhood dimension."""
    (listings,) = _src(spark, source_dir, "listings")
    return _publish(spark, source_dir, "dim_neighborhoods", star.dim_neighborhoods(listings))


def dim_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the listing dimension."""
    return _publish(spark, source_dir, "dim_listings", _dim_listings(spark, source_dir))


def fct_listings_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the daily fact after checking its columns and types."""
    return _publish(spark, source_dir, "fct_listings_daily", _fact(spark, source_dir))


def mart_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the monthly revenue split by air conditioning."""
    mart = marts.mart_monthly_revenue(_fact(spark, source_dir))
    return _publish(spark, source_dir, "mart_monthly_revenue", mart)


def mart_max_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the longest possible stay per listing."""
    mart = marts.mart_max_stay(_fact(spark, source_dir), _dim_listings(spark, source_dir))
    return _publish(spark, source_dir, "mart_max_stay", mart)


def q1_amenity_revenue_share(spark: SparkSession, source_dir: str, flag: str = marts.REVENUE_FLAG) -> DataFrame:
    """Q1: monthly revenue and its share with and without air conditioning, or the amenity of another ``flag``."""
    return marts.q1_amenity_revenue_share(marts.mart_monthly_revenue(_fact(spark, source_dir), flag))


def q2_neighborhood_price_change(
    spark: SparkSession, source_dir: str, d0: str = marts.Q2_DATES[0], d1: str = marts.Q2_DATES[1]
) -> DataFrame:
    """Q2: mean per-listing price change between two dates, per neighborhood."""
    return marts.q2_neighborhood_price_change(*_fact_and_dim(spark, source_dir), d0, d1)


def q3a_longest_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Q3a: each listing's longest possible stay, longest first."""
    mart = marts.mart_max_stay(_fact(spark, source_dir), _dim_listings(spark, source_dir))
    return marts.q3a_longest_stay(mart)


def q3b_longest_stay_with_lockbox_and_first_aid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Q3b: Q3a for listings that had a lockbox and a first aid kit on one day."""
    runs = marts.unreserved_runs_with(_fact(spark, source_dir))
    return marts.q3a_longest_stay(marts.longest_stays(runs, _dim_listings(spark, source_dir)))


def unreserved_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every maximal run of consecutive unreserved fact days per listing."""
    return marts.unreserved_runs(_fact(spark, source_dir))


def listing_price_change_between_dates(
    spark: SparkSession, source_dir: str, d0: str = marts.Q2_DATES[0], d1: str = marts.Q2_DATES[1]
) -> DataFrame:
    """Per listing, its price on two dates and the change."""
    return marts.listing_price_change_between_dates(*_fact_and_dim(spark, source_dir), d0, d1)


def monthly_revenue_share_by_each_amenity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly revenue split and share for each of the seven amenity flags."""
    return marts.monthly_revenue_share_by_each_amenity(_fact(spark, source_dir))


# --- reports ------------------------------------------------------------------------


def _fact_and_dim(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return _fact(spark, source_dir), _dim_listings(spark, source_dir)


def occupancy_by_neighborhood_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupancy and revenue per neighborhood and month."""
    return reports.occupancy_by_neighborhood_month(*_fact_and_dim(spark, source_dir))


def revenue_by_room_type_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing-days, reserved days, revenue and occupancy per room type and month."""
    return reports.revenue_by_room_type_month(*_fact_and_dim(spark, source_dir))


def adr_revpar_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average daily rate and revenue per available listing-day per month."""
    return reports.adr_revpar_by_month(_fact(spark, source_dir))


def blocked_days_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing-days blocked without a reservation, and unreadable flags, per month."""
    calendar, listings = _src(spark, source_dir, "calendar", "listings")
    return reports.blocked_days_by_month(calendar, listings, star.ANALYSIS_START, star.ANALYSIS_END)


def top_listings_by_revenue_per_neighborhood(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-earning listings in each neighborhood."""
    return reports.top_listings_by_revenue_per_neighborhood(*_fact_and_dim(spark, source_dir), k)


def host_portfolio_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per host: listings, neighborhoods, listing-days, reserved days and revenue."""
    return reports.host_portfolio_summary(*_fact_and_dim(spark, source_dir))


def top_hosts_by_revenue(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` hosts with the highest revenue."""
    (listings,) = _src(spark, source_dir, "listings")
    portfolio = reports.host_portfolio_summary(*_fact_and_dim(spark, source_dir))
    return reports.top_hosts_by_revenue(portfolio, star.dim_hosts(listings), k)


def weekend_price_premium_by_neighborhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend against weekday mean nightly price per neighborhood."""
    return reports.weekend_price_premium_by_neighborhood(*_fact_and_dim(spark, source_dir))


def _fact_with_reservations(spark: SparkSession, source_dir: str) -> DataFrame:
    calendar, changelog, listings = _src(spark, source_dir, "calendar", "amenities_changelog", "listings")
    return star.fct_listings_daily(calendar, changelog, listings, extra=("reservation_id",))


def reservation_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reservation rebuilt as one stay with check-in, nights and revenue."""
    return reports.reservation_stays(_fact_with_reservations(spark, source_dir))


def stay_length_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays per check-in month and length in nights."""
    return reports.stay_length_distribution(reports.reservation_stays(_fact_with_reservations(spark, source_dir)))


def daily_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a listing's price differs from its previous calendar day."""
    return reports.daily_price_changes(_fact(spark, source_dir))


def price_change_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each priced listing-day against the same listing twelve months earlier."""
    return reports.price_change_year_over_year(_fact(spark, source_dir))


def review_score_distribution_by_neighborhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """How reviews spread over score values per neighborhood."""
    (reviews,) = _src(spark, source_dir, "generated_reviews")
    return reports.review_score_distribution_by_neighborhood(reviews, _dim_listings(spark, source_dir))


def listings_without_recent_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings without a review in the last year, with the time since the last one."""
    return reports.listings_without_recent_reviews(_dim_listings(spark, source_dir))


def amenity_adoption_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per amenity flag and month, share of listing-days and listings having it."""
    return reports.amenity_adoption_by_month(_fact(spark, source_dir))


def room_type_mix_by_neighborhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and share of listings per room type in each neighborhood."""
    return reports.room_type_mix_by_neighborhood(_dim_listings(spark, source_dir))


def listing_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listing: span, reserved days, revenue, occupancy and mean price."""
    return reports.listing_lifetime_summary(*_fact_and_dim(spark, source_dir))


def amenity_flag_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which one of a listing's amenity flags switched on or off."""
    return reports.amenity_flag_transitions(_fact(spark, source_dir))


def host_share_of_neighborhood_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each host's share of every neighborhood's revenue."""
    return reports.host_share_of_neighborhood_revenue(*_fact_and_dim(spark, source_dir))


def neighborhood_revenue_rank_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Neighborhoods ranked by revenue per month, with last month's rank."""
    return reports.neighborhood_revenue_rank_by_month(*_fact_and_dim(spark, source_dir))


def approx_reserved_listings_by_neighborhood_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct reserved listings per neighborhood and month."""
    return reports.approx_reserved_listings_by_neighborhood_month(*_fact_and_dim(spark, source_dir))


def approx_price_quantiles_by_neighborhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 90th percentile nightly price per neighborhood."""
    return reports.approx_price_quantiles_by_neighborhood(*_fact_and_dim(spark, source_dir))


# --- amenity lists --------------------------------------------------------------------


def listing_amenities_exploded(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per element of each listing's amenity list, with its position."""
    (listings,) = _src(spark, source_dir, "listings")
    return amenities.listing_amenities_exploded(listings)


def amenity_name_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings offering each normalized amenity name, and their share."""
    (listings,) = _src(spark, source_dir, "listings")
    return amenities.amenity_name_frequency(listings)


def listings_matching_amenity_term(spark: SparkSession, source_dir: str, term: str = "pool") -> DataFrame:
    """Whether each listing's amenity text contains a term."""
    (listings,) = _src(spark, source_dir, "listings")
    return amenities.listings_matching_amenity_term(listings, term)


def amenity_list_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity periods of each listing's amenity list."""
    (changelog,) = _src(spark, source_dir, "amenities_changelog")
    return amenities.amenity_list_history(changelog)


def amenity_change_diffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names each changelog sync added to or removed from the previous list."""
    (changelog,) = _src(spark, source_dir, "amenities_changelog")
    return amenities.amenity_change_diffs(changelog)


# --- checks and audits ----------------------------------------------------------------


def validate_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve source and staging checks with their failure counts."""
    session.prepare(spark)
    staged = {view: stage(read_source(spark, source_dir, src)) for view, (src, stage) in staging.STAGING.items()}
    return checks.validate_raw_sources(staged)


def duplicate_calendar_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing-days delivered more than once, and whether the copies differ."""
    (calendar,) = _src(spark, source_dir, "calendar")
    return checks.duplicate_calendar_days(calendar)


def duplicate_listing_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing ids delivered more than once, and whether the copies differ."""
    (listings,) = _src(spark, source_dir, "listings")
    return checks.duplicate_listing_ids(listings)


def invalid_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review scores outside 1 to 5, with their counts."""
    (reviews,) = _src(spark, source_dir, "generated_reviews")
    return checks.invalid_review_scores(reviews)


def orphan_listing_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar, review and changelog rows naming unknown listings."""
    return checks.orphan_listing_references(
        *_src(spark, source_dir, "listings", "calendar", "generated_reviews", "amenities_changelog")
    )


def inverted_night_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days whose minimum nights exceed their maximum nights."""
    (calendar,) = _src(spark, source_dir, "calendar")
    return checks.inverted_night_limits(calendar)


def calendar_date_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar listing, its date range and missing days."""
    (calendar,) = _src(spark, source_dir, "calendar")
    return checks.calendar_date_gaps(calendar)


def review_count_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings whose declared review count differs from the reviews present."""
    return checks.review_count_mismatch(*_src(spark, source_dir, "listings", "generated_reviews"))


def host_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosts whose listings carry conflicting host names, locations or start dates."""
    (listings,) = _src(spark, source_dir, "listings")
    return checks.host_attribute_conflicts(listings)


def _star_plans(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All seven star tables as lazy plans over the raw sources."""
    session.prepare(spark)
    sources = read_sources(spark, source_dir)
    plans: dict[str, DataFrame] = {}
    builders = build.star_builders(spark, sources, plans)
    for name in STAR_TABLES:
        plans[name] = builders[name]()
    return plans


def _star_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All seven star tables computed once each (checkpointed, nothing
    published): the dimensions and the fact as concurrent jobs, then the
    marts from them.  The check reports read these instead of re-deriving
    the tables in every check."""
    session.prepare(spark)
    session.checkpoint_root(spark)
    sources = read_sources(spark, source_dir)
    tables: dict[str, DataFrame] = {}
    builders = build.star_builders(spark, sources, tables)
    for wave in (STAR_TABLES[:5], STAR_TABLES[5:]):
        with ThreadPoolExecutor(max_workers=len(wave)) as pool:
            tables.update(zip(wave, pool.map(lambda n: builders[n]().checkpoint(eager=True), wave)))
    return tables


def fact_foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five star-schema foreign keys and their orphan counts."""
    return checks.fact_foreign_key_orphans(_star_plans(spark, source_dir))


def enforce_output_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every star table's schema check and declared constraints, as a report."""
    return checks.contract_report(_star_tables(spark, source_dir))


def run_all_declared_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared test over sources, staging, dimensions, fact and marts."""
    session.prepare(spark)
    sources = read_sources(spark, source_dir)
    staged = {view: stage(sources[src]) for view, (src, stage) in staging.STAGING.items()}
    relations = {**sources, **staged, **_star_tables(spark, source_dir)}
    return checks.run_declared_tests(relations)


def audit_revenue_to_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reserved dollar per month, traced from the raw calendar to the revenue mart."""
    session.checkpoint_root(spark)
    calendar, listings = _src(spark, source_dir, "calendar", "listings")
    fact = _fact(spark, source_dir).checkpoint()
    tables = {
        "mart_monthly_revenue": marts.mart_monthly_revenue(fact).checkpoint(),
        "mart_max_stay": marts.mart_max_stay(fact, _dim_listings(spark, source_dir)).checkpoint(),
    }
    checks.stop_on_failures(tables, list(tables))
    return checks.revenue_audit(
        calendar, listings, fact, tables["mart_monthly_revenue"], star.ANALYSIS_START, star.ANALYSIS_END
    )


# --- building and publishing ------------------------------------------------------------


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full build publishes its seven tables under ``star/``, apart from
    the tables the single-table jobs publish, so neither replaces files that
    a DataFrame returned by the other still reads."""
    session.prepare(spark)
    root = os.path.join(tables_root(spark, source_dir), "star")
    return build.build_star_schema(spark, read_sources(spark, source_dir), root)


def answer_questions_for_period(
    spark: SparkSession,
    source_dir: str,
    start: str = "2021-07-01",
    end: str = "2022-08-01",
    d0: str = marts.Q2_DATES[0],
    d1: str = marts.Q2_DATES[1],
    flag: str = marts.REVENUE_FLAG,
    stay_flags: str = ",".join(marts.STAY_FLAGS),
) -> DataFrame:
    """The four business questions, answered from a star schema stored for a chosen period.

    The period runs from ``start`` up to, not including, ``end``.  ``flag`` splits the
    revenue, prices are compared between ``d0`` and ``d1``, and ``stay_flags`` (comma-joined)
    are the amenities wanted together."""
    session.prepare(spark)
    root = os.path.join(tables_root(spark, source_dir), f"star_{start}_{end}_{flag}")
    build.build_star_schema(spark, read_sources(spark, source_dir), root, start=start, end=end, flag=flag)
    return marts.answers(build.published_star(spark, root), d0, d1, stay_flags.split(","))


def publish_reports_from_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema once, then store every standing report from its stored tables.

    The star is stored in a folder of its own, with the reports under ``reports/``."""
    session.prepare(spark)
    root = os.path.join(tables_root(spark, source_dir), "star_with_reports")
    build.build_star_schema(spark, read_sources(spark, source_dir), root)
    return standing.publish_reports(spark, build.published_star(spark, root), os.path.join(root, "reports"))


def ingest_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the four raw sources unchanged as raw tables."""
    session.prepare(spark)
    return build.ingest_raw_sources(spark, read_sources(spark, source_dir), tables_root(spark, source_dir))


def publish_fact_partitioned_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily fact one folder per month."""
    session.checkpoint_root(spark)
    path = os.path.join(tables_root(spark, source_dir), "fct_listings_daily_by_month")
    return build.publish_by_month(_fact(spark, source_dir), path)


# --- streams --------------------------------------------------------------------------------


def _stream_paths(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """Checkpoint folder and result table of stream job ``name``.

    Both sit together under a folder named for the package version: a
    restart always resumes against its own output, and a release that
    changes a stream's state starts from a fresh checkpoint instead of
    failing on an old one.
    """
    base = os.path.join(tables_root(spark, source_dir), "streams", __version__, name)
    return os.path.join(base, "_checkpoint"), os.path.join(base, "table")


def source_stream_path(source_dir: str, name: str) -> str:
    """A file-stream path matching the files of source ``name``: its folder,
    or a pattern matching it when the source is a single file."""
    path = os.path.join(source_dir, f"{name}.parquet")
    return path if os.path.isdir(path) else path[:-1] + "[t]"


def stream_calendar_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly listing-days, reserved days and revenue kept current from a calendar stream."""
    session.prepare(spark)
    stream = streaming.read_stream(spark, source_stream_path(source_dir, "calendar"), "calendar")
    return streaming.run_calendar_monthly_revenue(stream, *_stream_paths(spark, source_dir, "stream_calendar_monthly_revenue"))


def stream_latest_amenities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listing's latest amenity list kept current from a changelog stream."""
    session.prepare(spark)
    stream = streaming.read_stream(spark, source_stream_path(source_dir, "amenities_changelog"), "amenities_changelog")
    return streaming.run_latest_amenities(stream, *_stream_paths(spark, source_dir, "stream_latest_amenities"))


def stream_review_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-listing review metrics kept current from a review stream."""
    session.prepare(spark)
    stream = streaming.read_stream(spark, source_stream_path(source_dir, "generated_reviews"), "generated_reviews")
    return streaming.run_review_metrics(stream, *_stream_paths(spark, source_dir, "stream_review_metrics"))


def stream_changelog_hourly_syncs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Syncs and distinct lists per listing and hour from a changelog stream."""
    session.prepare(spark)
    stream = streaming.read_stream(spark, source_stream_path(source_dir, "amenities_changelog"), "amenities_changelog")
    return streaming.run_changelog_hourly_syncs(stream, *_stream_paths(spark, source_dir, "stream_changelog_hourly_syncs"))


def stream_daily_fact_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily fact kept current by upserting a calendar stream."""
    session.prepare(spark)
    changelog, listings = _src(spark, source_dir, "amenities_changelog", "listings")
    stream = streaming.read_stream(spark, source_stream_path(source_dir, "calendar"), "calendar")
    return streaming.run_daily_fact_upserts(
        stream, changelog, listings, *_stream_paths(spark, source_dir, "stream_daily_fact_upserts")
    )


def stream_fact_from_calendar_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily fact kept at the latest version of each day from a stream of calendar scrapes."""
    changelog, listings = _src(spark, source_dir, "amenities_changelog", "listings")
    stream = streaming.read_stream(spark, source_stream_path(source_dir, "calendar_snapshots"), "calendar_snapshots")
    return streaming.run_fact_from_snapshots(
        stream, changelog, listings, *_stream_paths(spark, source_dir, "stream_fact_from_calendar_snapshots")
    )


def amenity_revenue_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupancy and daily revenue with and without each amenity, and the lift."""
    return reports.amenity_revenue_lift(_fact(spark, source_dir))


def neighborhood_price_index_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean nightly price per neighborhood and month, as an index."""
    return reports.neighborhood_price_index_by_month(*_fact_and_dim(spark, source_dir))


def listing_price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How occupancy answers to price changes, per neighborhood."""
    return reports.listing_price_elasticity(*_fact_and_dim(spark, source_dir))


def revenue_around_amenity_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupancy and revenue four weeks before and after an amenity came or went."""
    return reports.revenue_around_amenity_change(_fact(spark, source_dir))


def price_against_similar_listings(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Each listing's price against the ``k`` most similar listings around it."""
    return pricing.price_against_similar_listings(*_src(spark, source_dir, "listings"), k)


def best_value_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The listings that no other nearby beats on price, review score and capacity together."""
    return pricing.best_value_listings(*_src(spark, source_dir, "listings"), _dim_listings(spark, source_dir))


def cheapest_free_stays(spark: SparkSession, source_dir: str, nights: int = 7, guests: int = 4) -> DataFrame:
    """The cheapest listing that a party can book for a week, per neighborhood and check-in date."""
    return pricing.cheapest_free_stays(*_fact_and_dim(spark, source_dir), nights, guests)


def price_level_shifts(spark: SparkSession, source_dir: str, penalty: float = 0.5) -> DataFrame:
    """The days on which a listing's price level changed for good."""
    return pricing.price_level_shifts(_fact(spark, source_dir), penalty)


def amenity_price_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each amenity adds to the price, all else being equal."""
    return pricing.amenity_price_premium(*_src(spark, source_dir, "listings"))


# --- calendar snapshots -----------------------------------------------------------------------


def booking_pace_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How full each month was so many weeks ahead, and how full it ended."""
    return snapshots.booking_pace_by_month(*_src(spark, source_dir, "calendar_snapshots"))


def cancellation_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of stays per check-in month that later snapshots no longer show."""
    return snapshots.cancellation_rate_by_month(*_src(spark, source_dir, "calendar_snapshots"))


def booking_lead_time_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per neighborhood, the share of nights still open so many days ahead."""
    (seen,) = _src(spark, source_dir, "calendar_snapshots")
    return snapshots.booking_lead_time_survival(seen, _dim_listings(spark, source_dir))
