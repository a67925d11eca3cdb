"""The standing reports, each computed from the stored star schema and stored beside it."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import publish_table
from . import marts, reports

Star = Mapping[str, DataFrame]

# Reports whose jobs run at a time: enough to fill the gaps between one report's stages.
AT_ONCE = 4


def _of_fact(report: Callable[[DataFrame], DataFrame]) -> Callable[[Star], DataFrame]:
    return lambda star: report(star["fct_listings_daily"])


def _of_listings(report: Callable[[DataFrame], DataFrame]) -> Callable[[Star], DataFrame]:
    return lambda star: report(star["dim_listings"])


def _of_both(report: Callable[[DataFrame, DataFrame], DataFrame]) -> Callable[[Star], DataFrame]:
    return lambda star: report(star["fct_listings_daily"], star["dim_listings"])


def _top_hosts(star: Star) -> DataFrame:
    return reports.top_hosts_by_revenue(_of_both(reports.host_portfolio_summary)(star), star["dim_hosts"])


STANDING_REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "occupancy_by_neighborhood_month": _of_both(reports.occupancy_by_neighborhood_month),
    "adr_revpar_by_month": _of_fact(reports.adr_revpar_by_month),
    "revenue_by_room_type_month": _of_both(reports.revenue_by_room_type_month),
    "neighborhood_revenue_rank_by_month": _of_both(reports.neighborhood_revenue_rank_by_month),
    "monthly_revenue_share_by_each_amenity": _of_fact(marts.monthly_revenue_share_by_each_amenity),
    "amenity_adoption_by_month": _of_fact(reports.amenity_adoption_by_month),
    "amenity_flag_transitions": _of_fact(reports.amenity_flag_transitions),
    "revenue_around_amenity_change": _of_fact(reports.revenue_around_amenity_change),
    "host_portfolio_summary": _of_both(reports.host_portfolio_summary),
    "host_share_of_neighborhood_revenue": _of_both(reports.host_share_of_neighborhood_revenue),
    "top_hosts_by_revenue": _top_hosts,
    "top_listings_by_revenue_per_neighborhood": _of_both(reports.top_listings_by_revenue_per_neighborhood),
    "listing_lifetime_summary": _of_both(reports.listing_lifetime_summary),
    "listings_without_recent_reviews": _of_listings(reports.listings_without_recent_reviews),
    "room_type_mix_by_neighborhood": _of_listings(reports.room_type_mix_by_neighborhood),
    "unreserved_runs": _of_fact(marts.unreserved_runs),
    "daily_price_changes": _of_fact(reports.daily_price_changes),
    "price_change_year_over_year": _of_fact(reports.price_change_year_over_year),
    "weekend_price_premium_by_neighborhood": _of_both(reports.weekend_price_premium_by_neighborhood),
    "listing_price_elasticity": _of_both(reports.listing_price_elasticity),
}


def publish_reports(spark: SparkSession, star: Star, root: str) -> DataFrame:
    """Store every standing report as a table of its name under ``root``, replacing earlier copies.

    ``star`` holds the stored star tables; nothing else is read.  Returns one row per report
    with the rows of its stored table and the sum of its ``revenue_usd``, null without that
    column.  A rerun after a stop replaces whatever was stored.
    """

    def publish(name: str) -> tuple:
        stored = publish_table(STANDING_REPORTS[name](star), os.path.join(root, name))
        revenue = F.sum("revenue_usd") if "revenue_usd" in stored.columns else F.lit(None)
        return name, *stored.agg(F.count(F.lit(1)), revenue.cast("decimal(20,2)")).first()

    with ThreadPoolExecutor(max_workers=AT_ONCE) as pool:
        rows = list(pool.map(publish, STANDING_REPORTS))
    return spark.createDataFrame(rows, "report string, row_count bigint, revenue_usd decimal(20,2)")
