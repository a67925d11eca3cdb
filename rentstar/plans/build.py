"""Building and publishing: the star schema, raw ingest, and the fact stored
one folder per month with merges by listing and day.

Every write replaces whole tables or whole month folders through Spark's
commit protocol, so a rerun after a stop at any point converges to the same
stored rows.  Intermediate results that several steps read are cut from
their lineage with ``checkpoint()`` into the session's checkpoint folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as rs_session
from ..functions.columns import month_of
from ..operators.relational import row_hash
from ..sources.schemas import SOURCE_NAMES, STAR_TABLES, table_schema
from ..sources.sinks import CODEC, finish_stopped_merges, merge_into, publish_table
from . import marts, star
from .checks import constraint_tests, run_declared_tests
from .contracts import ContractError, check_schema
from .staging import publish_staging_views


def star_builders(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    published: Mapping[str, DataFrame],
    at: Column | None = None,
    start: str = star.ANALYSIS_START,
    end: str = star.ANALYSIS_END,
    flag: str = marts.REVENUE_FLAG,
) -> dict[str, Callable[[], DataFrame]]:
    """How each star table is computed for the days from ``start`` up to, not including,
    ``end``; marts read the published fact and listing dimension instead of recomputing
    them.  ``flag`` is the amenity by which the revenue mart is split."""
    listings, calendar = sources["listings"], sources["calendar"]
    reviews, changelog = sources["generated_reviews"], sources["amenities_changelog"]
    return {
        "dim_dates": lambda: star.dim_dates(spark, start, end),
        "dim_hosts": lambda: star.dim_hosts(listings),
        "dim_neighborhoods": lambda: star.dim_neighborhoods(listings),
        "dim_listings": lambda: star.dim_listings(listings, calendar, reviews),
        "fct_listings_daily": lambda: star.fct_listings_daily(calendar, changelog, listings, start, end, at=at),
        "mart_monthly_revenue": lambda: marts.mart_monthly_revenue(published["fct_listings_daily"], flag, at=at),
        "mart_max_stay": lambda: marts.mart_max_stay(published["fct_listings_daily"], published["dim_listings"], at=at),
    }


def build_star_schema(spark: SparkSession, sources: Mapping[str, DataFrame], root: str, **choices: str) -> DataFrame:
    """Stage the sources (as views), then check and publish the seven star
    tables in dependency order under ``root``.

    Each table is computed once and checkpointed; its schema, declared
    not-null and unique columns and foreign keys are verified on that
    checkpoint; only then is it written.  Tables that do not depend on each
    other (the four dimensions and the fact; then the two marts) are computed
    and checked as concurrent Spark jobs (the driver threads only submit
    jobs).  Publishing follows the dependency order: the first failing table
    raises ``ContractError`` and nothing from that table on is published.
    Returns one row per published table with its row count.  ``choices`` are the period
    and the flag of ``star_builders``.
    """
    rs_session.checkpoint_root(spark)
    publish_staging_views(dict(sources))
    published: dict[str, DataFrame] = {}
    builders = star_builders(spark, sources, published, **choices)

    def prepare(name: str) -> DataFrame:
        return check_schema(builders[name](), name).checkpoint(eager=True)

    def failures(name: str, parents: Mapping[str, DataFrame]) -> list:
        tests = constraint_tests(name)
        return run_declared_tests({**parents, name: prepared[name]}, tests).filter(~F.col("passed")).collect()

    def publish(name: str) -> tuple[str, int]:
        stored = publish_table(prepared[name], os.path.join(root, name))
        published[name] = stored
        return name, stored.count()

    counts = []
    prepared: dict[str, DataFrame] = {}
    for wave in (STAR_TABLES[:5], STAR_TABLES[5:]):
        with ThreadPoolExecutor(max_workers=len(wave)) as pool:
            prepared.update(zip(wave, pool.map(prepare, wave)))
            # Checks read the prepared (checkpointed) parents, so they can all
            # run at once; publishing still stops at the first failure in order.
            parents = {**published, **prepared}
            found = list(pool.map(lambda n: failures(n, parents), wave))
            stop = next((i for i, f in enumerate(found) if f), len(wave))
            counts += list(pool.map(publish, wave[:stop]))
        if stop < len(wave):
            detail = "; ".join(f"{r.column_name} {r.check_name}: {r.failures}" for r in found[stop])
            raise ContractError(f"{wave[stop]} refused: {detail}")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def published_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star tables that ``build_star_schema`` stored under ``root``."""
    return {name: spark.read.schema(table_schema(name)).parquet(os.path.join(root, name)) for name in STAR_TABLES}


def ingest_raw_sources(spark: SparkSession, sources: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Store each raw source unchanged as a raw table under ``root``; report
    rows read and rows written per table."""
    counts = []
    for name in SOURCE_NAMES:
        df = sources[name]
        stored = publish_table(df, os.path.join(root, "raw", name))
        counts.append((name, df.count(), stored.count()))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_written bigint")


def fact_columns() -> list[str]:
    return [f.name for f in table_schema("fct_listings_daily").fields]


def publish_by_month(fact: DataFrame, path: str) -> DataFrame:
    """Write fact rows into one folder per month, replacing only the months
    present in ``fact``; returns the months written and their stored row
    counts.  The rows are computed once (checkpointed) for the write and for
    the list of months."""
    rs_session.checkpoint_root(fact.sparkSession)
    monthly = fact.withColumn("month", month_of("date")).checkpoint(eager=True)
    publish_table(monthly, path, partition_by=["month"])
    months = monthly.select("month").distinct()
    stored = read_by_month(fact.sparkSession, path)
    return stored.join(months, "month", "left_semi").groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("month", F.col("month").cast("date"))


def merge_by_listing_day(fact_rows: DataFrame, path: str, newest_by: list[str] | None = None) -> None:
    """Merge fact rows into the month-partitioned fact at ``path`` by
    (listing_id, date); only the months the rows touch are rewritten."""
    merge_into(fact_rows.withColumn("month", month_of("date")), path, ["listing_id", "date"], "month", newest_by)


def stored_fact(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned fact read back with the fact's own columns."""
    return spark.read.parquet(path).select(*fact_columns())


def load_csv_seeds(
    spark: SparkSession, csv_root: str, sources: Mapping[str, DataFrame], root: str
) -> DataFrame:
    """Load each source from header CSV files under ``csv_root/<name>`` with
    its declared schema, store it as a raw table, and report rows loaded and
    how many of them equal a row of ``sources[name]`` (as multisets, NULL
    equal to NULL, ``''`` distinct from NULL).  Rows are compared by their hashes, so
    no long text is shuffled."""
    from ..sources.raw import read_csv_source

    report = []
    for name in SOURCE_NAMES:
        loaded = publish_table(read_csv_source(spark, os.path.join(csv_root, name), name), os.path.join(root, "seeds", name))
        row = row_hash(*loaded.columns).alias("row")
        both = loaded.select(row, F.lit(1).alias("is_loaded")).union(sources[name].select(row, F.lit(0)))
        copies = both.groupBy("row").agg(F.sum("is_loaded").alias("loaded"), F.count(F.lit(1)).alias("all"))
        found = copies.agg(F.sum("loaded"), F.sum(F.least(F.col("loaded"), F.col("all") - F.col("loaded")))).first()
        report.append((name, *(n or 0 for n in found)))
    return spark.createDataFrame(report, "table_name string, rows_loaded bigint, rows_matching bigint")


def _content(df: DataFrame) -> str:
    """A short text that tells whether a table holds the same rows as before."""
    flags = [F.col(c).isNull() for c in df.columns]  # hashes skip NULLs
    row = F.xxhash64(*df.columns, *flags)
    n, low, high = df.agg(F.count("*"), F.sum(row.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftright(row, 32))).first()
    return f"{n}:{low}:{high}"


def _completed_batches(spark: SparkSession, progress: str) -> list[str]:
    """What the tables and each merged batch held, in order."""
    try:
        return [r.content for r in spark.read.schema("number int, content string").json(progress).orderBy("number").collect()]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return []
        raise


def refresh_fact(
    spark: SparkSession,
    batches: list[DataFrame],
    changelog: DataFrame,
    listings: DataFrame,
    path: str,
) -> DataFrame:
    """Keep the month-partitioned fact at ``path`` current by merging calendar
    batches in order, each by (listing_id, date).

    After each merge, what the batch and the other two tables held is recorded beside
    the table.  A rerun skips recorded batches, and a batch interrupted before it was
    recorded is merged again, which changes nothing.  If there is no record, or a recorded
    batch, the changelog or the listings hold other rows than before, the fact is built anew.
    """
    progress = os.path.join(path, "_progress")
    done = _completed_batches(spark, progress)
    held = [f"{_content(changelog)} {_content(listings)}", *map(_content, batches)]
    # Without a record, nothing tells what a stored table holds.
    anew = not done or done != held[: len(done)]
    start = 0 if anew else max(len(done) - 1, 0)
    if start < len(batches):
        # The changelog reduction and the listing attributes do not depend on
        # the batch: compute them once and let every batch reuse them.
        rs_session.checkpoint_root(spark)
        change_flags = star.flag_switches(star.daily_change_flags(changelog)).checkpoint(eager=True)
        attributes = star.listing_attributes(listings).checkpoint(eager=True)
    for number, batch in enumerate(batches[start:], start + 1):
        fact = star.fct_listings_daily(batch, None, None, change_flags=change_flags, attributes=attributes)
        if anew:
            # Replaces the whole table and its record.
            finish_stopped_merges(spark, path, "month")
            months = fact.withColumn("month", month_of("date")).write.mode("overwrite").partitionBy("month")
            months = months.option("compression", CODEC)
            months.option("partitionOverwriteMode", "static").parquet(path)
            anew = False
        else:
            merge_by_listing_day(fact, path)
        rows = list(enumerate(held[: number + 1]))
        spark.createDataFrame(rows, "number int, content string").write.mode("overwrite").json(progress)
    return stored_fact(spark, path)
