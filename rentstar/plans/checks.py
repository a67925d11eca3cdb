"""Declared data tests, source validation, contract reports and audits.

The declared tests are listed once, as data; ``run_declared_tests`` turns
each into a lazy aggregation and unions the one-row results, so a report
over all layers is one Spark job with a scan per table, not a driver loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import money_of, month_of, row_minimum_of
from ..operators import quality as q
from ..operators.relational import same_or_stop
from ..sources.schemas import STAR_TABLES, TABLE_CONTRACTS
from .contracts import ContractError, schema_differences
from .star import in_period, known_listings

ACCEPTED_SCORES = [1, 2, 3, 4, 5]

# Declared tests: (layer, relation, column or comma-joined columns, test, target).
# The target is the accepted values, or the (relation, column) a foreign key
# must find.
DECLARED_TESTS = [
    ("source", "listings", "id", "unique", None),
    ("source", "listings", "id", "not_null", None),
    ("source", "calendar", "listing_id", "not_null", None),
    ("source", "calendar", "date", "not_null", None),
    ("source", "generated_reviews", "listing_id", "not_null", None),
    ("source", "amenities_changelog", "listing_id", "not_null", None),
    ("source", "amenities_changelog", "change_at", "not_null", None),
    ("seed", "listings", "id", "unique", None),
    ("seed", "listings", "id", "not_null", None),
    ("seed", "calendar", "listing_id", "not_null", None),
    ("seed", "calendar", "date", "not_null", None),
    ("seed", "generated_reviews", "listing_id", "not_null", None),
    ("seed", "generated_reviews", "review_score", "not_null", None),
    ("seed", "generated_reviews", "review_score", "accepted_values", ACCEPTED_SCORES),
    ("seed", "amenities_changelog", "listing_id", "not_null", None),
    ("seed", "amenities_changelog", "change_at", "not_null", None),
    ("staging", "stg_listings", "listing_id", "unique", None),
    ("staging", "stg_listings", "listing_id", "not_null", None),
    ("staging", "stg_listings", "host_id", "not_null", None),
    ("staging", "stg_calendar", "listing_id", "not_null", None),
    ("staging", "stg_calendar", "date", "not_null", None),
    ("staging", "stg_calendar", "primary_key", "unique", None),
    ("staging", "stg_calendar", "primary_key", "not_null", None),
    ("staging", "stg_generated_reviews", "listing_id", "not_null", None),
    ("staging", "stg_generated_reviews", "review_score", "not_null", None),
    ("staging", "stg_generated_reviews", "review_score", "accepted_values", ACCEPTED_SCORES),
    ("staging", "stg_generated_reviews", "review_date", "not_null", None),
    ("staging", "stg_amenities_changelog", "listing_id", "not_null", None),
    ("staging", "stg_amenities_changelog", "change_at", "not_null", None),
    ("modelling", "dim_listings", "listing_key", "unique", None),
    ("modelling", "dim_listings", "listing_key", "not_null", None),
    ("modelling", "dim_listings", "listing_id", "unique", None),
    ("modelling", "dim_listings", "listing_id", "not_null", None),
    ("modelling", "dim_listings", "host_key", "relationships", ("dim_hosts", "host_key")),
    ("modelling", "dim_dates", "date_key", "unique", None),
    ("modelling", "dim_dates", "date_key", "not_null", None),
    ("modelling", "dim_dates", "date", "not_null", None),
    ("modelling", "dim_hosts", "host_key", "unique", None),
    ("modelling", "dim_hosts", "host_key", "not_null", None),
    ("modelling", "dim_hosts", "host_id", "unique", None),
    ("modelling", "dim_hosts", "host_id", "not_null", None),
    ("modelling", "dim_neighborhoods", "neighborhood_key", "unique", None),
    ("modelling", "dim_neighborhoods", "neighborhood_key", "not_null", None),
    ("modelling", "dim_neighborhoods", "neighborhood", "not_null", None),
    ("modelling", "fct_listings_daily", "listing_daily_key", "unique", None),
    ("modelling", "fct_listings_daily", "listing_daily_key", "not_null", None),
    ("modelling", "fct_listings_daily", "listing_key", "relationships", ("dim_listings", "listing_key")),
    ("modelling", "fct_listings_daily", "date_key", "relationships", ("dim_dates", "date_key")),
    ("modelling", "fct_listings_daily", "host_key", "relationships", ("dim_hosts", "host_key")),
    ("modelling", "fct_listings_daily", "neighborhood_key", "relationships", ("dim_neighborhoods", "neighborhood_key")),
    ("modelling", "fct_listings_daily", "listing_id", "not_null", None),
    ("modelling", "fct_listings_daily", "date", "not_null", None),
    ("marts", "mart_monthly_revenue", "month_amenity_key", "unique", None),
    ("marts", "mart_monthly_revenue", "month_amenity_key", "not_null", None),
    ("marts", "mart_monthly_revenue", "month", "not_null", None),
    ("marts", "mart_monthly_revenue", "has_air_conditioning", "not_null", None),
    ("marts", "mart_max_stay", "listing_id", "unique", None),
    ("marts", "mart_max_stay", "listing_id", "not_null", None),
    ("marts", "mart_max_stay", "max_possible_stay_days", "not_null", None),
]


def _one_test(relations: Mapping[str, DataFrame], table: str, column: str, test: str, target) -> DataFrame:
    df = relations[table]
    if test == "not_null":
        return q.check_not_null(df, [column])
    if test == "unique":
        return q.check_unique(df, column.split(","))
    if test == "accepted_values":
        return q.check_accepted_values(df, column, target)
    if test == "relationships":
        parent, key = target
        return q.check_relationships(df, column, relations[parent], key)
    raise ValueError(f"unknown test {test}")


def run_declared_tests(relations: Mapping[str, DataFrame], tests=DECLARED_TESTS) -> DataFrame:
    """Every declared test whose relation is given, one row each:
    layer, table_name, column_name, check_name, failures, passed.

    The not-null tests of one relation share a single scan; unique, accepted
    values and foreign-key tests are one aggregation each.
    """
    given = [t for t in tests if t[1] in relations]
    results = []
    grouped: dict[tuple[str, str], list[str]] = {}
    for layer, table, column, test, target in given:
        if test == "not_null":
            grouped.setdefault((layer, table), []).append(column)
        else:
            results.append(q.labelled(_one_test(relations, table, column, test, target), layer=layer, table_name=table))
    for (layer, table), columns in grouped.items():
        results.append(q.labelled(q.check_not_null(relations[table], columns), layer=layer, table_name=table))
    return q.with_passed(q.union_all(results)).select(
        "layer", "table_name", "column_name", "check_name", "failures", "passed"
    )


def constraint_tests(name: str) -> list[tuple]:
    """The declared not-null, unique and foreign-key tests of a star table."""
    contract = TABLE_CONTRACTS[name]
    tests = [("contract", name, c, "not_null", None) for c in contract["not_null"]]
    tests += [("contract", name, ",".join(cols), "unique", None) for cols in contract["unique"]]
    tests += [("contract", name, c, "relationships", ref) for c, ref in contract["references"].items()]
    return tests


def contract_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per star table: the schema check and every declared constraint, one
    row each (table_name, column_name, check_name, failures, passed)."""
    spark = next(iter(tables.values())).sparkSession
    schema_rows = [
        (name, "*", "schema", len(schema_differences(tables[name], name))) for name in STAR_TABLES if name in tables
    ]
    schema = spark.createDataFrame(schema_rows, "table_name string, column_name string, check_name string, failures bigint")
    tests = [t for name in STAR_TABLES if name in tables for t in constraint_tests(name)]
    constraints = run_declared_tests(tables, tests).select("table_name", "column_name", "check_name", "failures")
    return q.with_passed(schema.unionByName(constraints))


# --- source validation and audits ----------------------------------------------


def validate_raw_sources(staged: Mapping[str, DataFrame]) -> DataFrame:
    """The twelve source and staging checks on staged values, passed or not."""
    listings = staged["stg_listings"]
    calendar = staged["stg_calendar"]
    reviews = staged["stg_generated_reviews"]
    changes = staged["stg_amenities_changelog"]
    parts = [
        q.labelled(q.check_not_null(listings, ["listing_id", "host_id"]), table_name="listings"),
        q.labelled(q.check_unique(listings, ["listing_id"]), table_name="listings"),
        q.labelled(q.check_not_null(calendar, ["listing_id", "date"]), table_name="calendar"),
        q.labelled(q.check_unique(calendar, ["listing_id", "date"]), table_name="calendar"),
        q.labelled(q.check_not_null(reviews, ["listing_id", "review_score", "review_date"]), table_name="generated_reviews"),
        q.labelled(q.check_accepted_values(reviews, "review_score", ACCEPTED_SCORES), table_name="generated_reviews"),
        q.labelled(q.check_not_null(changes, ["listing_id", "change_at"]), table_name="amenities_changelog"),
    ]
    out = q.with_passed(q.union_all(parts))
    # Report source column names.
    renamed = F.when(
        (F.col("table_name") == "listings") & (F.col("column_name") == "listing_id"), F.lit("id")
    ).otherwise(F.col("column_name"))
    return out.select("table_name", renamed.alias("column_name"), "check_name", "failures", "passed")


def duplicate_calendar_days(calendar: DataFrame) -> DataFrame:
    """Listing-days (by date text) in more than one row, and how many distinct
    versions they hold.  Two aggregations: per whole row, then per key."""
    versions = calendar.filter(F.col("listing_id").isNotNull() & F.col("date").isNotNull()).groupBy(
        *calendar.columns
    ).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy("listing_id", "date").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions")
    )
    return per_key.filter("row_count > 1").select(
        "listing_id", F.col("date").cast("date").alias("date"), "row_count", "distinct_versions"
    )


def duplicate_listing_ids(listings: DataFrame) -> DataFrame:
    versions = listings.filter(F.col("id").isNotNull()).groupBy(*listings.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy("id").agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"))
    return per_key.filter("row_count > 1").select(F.col("id").alias("listing_id"), "row_count", "distinct_versions")


def invalid_review_scores(reviews: DataFrame) -> DataFrame:
    bad = reviews.filter(F.col("review_score").isNotNull() & ~F.col("review_score").isin(ACCEPTED_SCORES))
    return bad.groupBy("review_score").agg(F.count(F.lit(1)).alias("row_count"))


def orphan_listing_references(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame, changelog: DataFrame
) -> DataFrame:
    """Rows naming a listing id absent from listings, counted per table and id.

    Each table is first reduced to a count per listing id (partial
    aggregation absorbs a listing that owns a large share of rows), and only
    those counts meet the known ids.
    """
    known = listings.filter(F.col("id").isNotNull()).select(F.col("id").alias("listing_id")).distinct()
    parts = []
    for name, df in (("calendar", calendar), ("generated_reviews", reviews), ("amenities_changelog", changelog)):
        counts = df.filter(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.join(known, "listing_id", "left_anti").select(F.lit(name).alias("table_name"), "listing_id", "row_count"))
    return q.union_all(parts)


def fact_foreign_key_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    checks = [
        ("dim_listings", "host_key", "dim_hosts"),
        ("fct_listings_daily", "listing_key", "dim_listings"),
        ("fct_listings_daily", "date_key", "dim_dates"),
        ("fct_listings_daily", "host_key", "dim_hosts"),
        ("fct_listings_daily", "neighborhood_key", "dim_neighborhoods"),
    ]
    parts = [
        q.orphan_count(tables[child], col, tables[parent], col).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), F.lit(parent).alias("parent_table"), "orphans"
        )
        for child, col, parent in checks
    ]
    return q.union_all(parts).withColumn("passed", F.col("orphans") == 0)


def inverted_night_limits(calendar: DataFrame) -> DataFrame:
    rows = calendar.filter(
        F.col("minimum_nights").isNotNull()
        & F.col("maximum_nights").isNotNull()
        & (F.col("minimum_nights") > F.col("maximum_nights"))
    ).dropDuplicates()
    return rows.select(
        "listing_id",
        F.col("date").cast("date").alias("date"),
        "minimum_nights",
        "maximum_nights",
        row_minimum_of("minimum_nights", "maximum_nights").alias("smaller_limit"),
    )


def calendar_date_gaps(calendar: DataFrame) -> DataFrame:
    days = calendar.select("listing_id", F.col("date").cast("date").alias("date")).distinct()
    agg = days.groupBy("listing_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days_present")
    )
    return agg.withColumn(
        "days_missing", (F.datediff("last_date", "first_date") + 1 - F.col("days_present")).cast("bigint")
    )


def review_count_mismatch(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    counted = reviews.dropDuplicates().groupBy("listing_id").agg(F.count(F.lit(1)).alias("counted"))
    declared = known_listings(listings).select(F.col("id").alias("listing_id"), F.col("number_of_reviews").alias("declared_reviews"))
    joined = declared.join(counted, "listing_id", "left").withColumn(
        "counted_reviews", F.coalesce("counted", F.lit(0)).cast("bigint")
    )
    return joined.filter(
        F.col("declared_reviews").isNull() | (F.col("declared_reviews") != F.col("counted_reviews"))
    ).select(
        "listing_id",
        "declared_reviews",
        "counted_reviews",
        (F.col("counted_reviews") - F.col("declared_reviews")).alias("difference"),
    )


def _distinct_with_null(col: str):
    return F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))


def host_attribute_conflicts(listings: DataFrame) -> DataFrame:
    rows = listings.filter(F.col("host_id").isNotNull()).dropDuplicates()
    agg = rows.groupBy("host_id").agg(
        _distinct_with_null("host_name").alias("names"),
        _distinct_with_null("host_location").alias("locations"),
        _distinct_with_null("host_since").alias("since_values"),
        F.count(F.lit(1)).alias("listings"),
    )
    return agg.filter((F.col("names") > 1) | (F.col("locations") > 1) | (F.col("since_values") > 1)).select(
        "host_id",
        F.col("names").cast("bigint"),
        F.col("locations").cast("bigint"),
        F.col("since_values").cast("bigint"),
        "listings",
    )


def revenue_audit(calendar: DataFrame, listings: DataFrame, fact: DataFrame, revenue_mart: DataFrame, start: str, end: str) -> DataFrame:
    """Per calendar month, where the reserved revenue of the raw rows went: repeated rows,
    unknown listings, days outside the period, or the fact and the mart.

    The job stops when a month's parts don't add up, or the mart's revenue isn't the fact's.
    Whole rows are counted first, then summed per listing, before they meet the listings.
    """
    day = F.col("date").cast("date")
    copies = calendar.groupBy(*calendar.columns).agg(F.count(F.lit(1)).alias("copies"))
    price = F.when(F.col("reservation_id").isNotNull(), money_of("price")).cast("decimal(20,2)")
    per_listing = copies.groupBy("listing_id", month_of(day).alias("month"), in_period(day, start, end).alias("inside")).agg(
        F.sum(price).alias("once"), F.sum(price * (F.col("copies") - 1)).alias("repeated")
    )
    known = listings.filter(F.col("id").isNotNull()).select(F.col("id").alias("listing_id"), F.lit(True).alias("known")).distinct()
    traced = per_listing.join(known, "listing_id", "left")

    def total(amount, name: str):
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)").alias(name)

    raw = traced.groupBy("month").agg(
        total(F.col("once") + F.col("repeated"), "raw_revenue_usd"),
        total("repeated", "repeated_usd"),
        total(F.when(F.col("known").isNull(), F.col("once")), "unknown_listing_usd"),
        total(F.when(F.col("known") & ~F.col("inside"), F.col("once")), "outside_period_usd"),
    )
    in_fact = fact.groupBy(month_of("date").alias("month")).agg(total("revenue_usd", "fact_revenue_usd"))
    in_mart = revenue_mart.groupBy("month").agg(total("total_revenue_usd", "mart_revenue_usd"))
    nothing = F.lit(0).cast("decimal(20,2)")
    audit = raw.join(in_fact, "month", "left").join(in_mart, "month", "left").select(
        *raw.columns, *[F.coalesce(c, nothing).alias(c) for c in ("fact_revenue_usd", "mart_revenue_usd")]
    )
    parts = F.col("repeated_usd") + F.col("unknown_listing_usd") + F.col("outside_period_usd") + F.col("fact_revenue_usd")
    month = F.col("month").cast("string")
    return audit.filter(
        same_or_stop(F.col("raw_revenue_usd"), parts.cast("decimal(20,2)"), F.concat(F.lit("revenue is lost or added on the way to the fact in "), month))
    ).filter(
        same_or_stop(F.col("fact_revenue_usd"), F.col("mart_revenue_usd"), F.concat(F.lit("the mart's revenue differs from the fact's in "), month))
    )


def stop_on_failures(tables: Mapping[str, DataFrame], names: Sequence[str]) -> None:
    """Raise ``ContractError`` if a not-null or unique column of the named tables fails."""
    tests = [t for name in names for t in constraint_tests(name) if t[3] != "relationships"]
    failed = run_declared_tests(tables, tests).filter(~F.col("passed")).collect()
    if failed:
        raise ContractError("; ".join(f"{r.table_name} {r.column_name} {r.check_name}: {r.failures}" for r in failed))
