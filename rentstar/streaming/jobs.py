"""Streaming versions of the revenue, amenity and review jobs.

Sources are file streams (new Parquet files in a folder).  Each job runs
until the files present are processed (``availableNow``) and keeps its
progress and operator state in a checkpoint folder, so a restart after a stop
resumes without losing or double-counting rows.  Results land in stored
tables through ``foreachBatch``: complete small results are overwritten,
keyed results are upserted into folders chosen by a hash of the key, so a
replayed micro-batch rewrites the same rows.

No job drops a row for arriving late, so the deduplication and aggregation
state covers every key seen; the RocksDB state store keeps that state on
local disk and in the checkpoint rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as rs_session
from ..functions.columns import date_of, money_of, month_of, timestamp_of
from ..plans import star
from ..operators.relational import rows_like, top_row_per_key
from ..operators.temporal import latest_per_key
from ..plans.build import fact_columns, merge_by_listing_day, stored_fact
from ..plans.snapshots import VERSION
from ..sources.schemas import source_schema
from ..sources.sinks import merge_into, publish_table

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
KEY_BUCKETS = 64


def read_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw source ``name`` as a stream of the Parquet files under ``path``."""
    reader = spark.readStream.schema(source_schema(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(df: DataFrame, mode: str, checkpoint: str, sink: Callable[[DataFrame, int], None]) -> None:
    spark = df.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != STATE_STORE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    query = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _key_bucket(*cols: str):
    return F.pmod(F.xxhash64(*cols), F.lit(KEY_BUCKETS)).cast("int")


def _upsert(path: str, keys: list[str], folder=None) -> Callable[[DataFrame, int], None]:
    """Merge each micro-batch into the table at ``path`` by ``keys``.

    Rows are stored one folder per ``folder`` value (a column expression of
    the key; by default a hash bucket of it), and a batch rewrites only the
    folders it touches.
    """

    def sink(batch: DataFrame, _epoch: int) -> None:
        part = folder if folder is not None else _key_bucket(*keys)
        merge_into(batch.withColumn("_bucket", part), path, keys, "_bucket")

    return sink


def _overwrite(path: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, _epoch: int) -> None:
        publish_table(batch, path)

    return sink


def _stored(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


# --- calendar: monthly reserved days and revenue ------------------------------------


def calendar_monthly_revenue(stream: DataFrame) -> DataFrame:
    """Per month: distinct listing-days, reserved ones and their revenue.

    Repeated listing-days are dropped by a streaming deduplication before the
    stateful aggregation, so late rows and repeats land exactly once.
    """
    day = F.col("date").cast("date")
    rows = stream.select("listing_id", day.alias("day"), "reservation_id", money_of("price").alias("price_usd"))
    distinct = rows.dropDuplicates(["listing_id", "day"])
    reserved = F.col("reservation_id").isNotNull()
    return distinct.groupBy(month_of("day").alias("month")).agg(
        F.count(F.lit(1)).alias("listing_days"),
        F.count_if(reserved).alias("reserved_days"),
        F.coalesce(F.sum(F.when(reserved, F.col("price_usd"))), F.lit(0).cast("decimal(20,2)"))
        .cast("decimal(20,2)")
        .alias("revenue_usd"),
    )


def run_calendar_monthly_revenue(stream: DataFrame, checkpoint: str, path: str) -> DataFrame:
    _run(calendar_monthly_revenue(stream), "complete", checkpoint, _overwrite(path))
    return _stored(stream.sparkSession, path, ["month", "listing_days", "reserved_days", "revenue_usd"])


# --- changelog: latest list per listing ------------------------------------------------


def latest_amenities(changes: DataFrame) -> DataFrame:
    """Per listing, its highest-ranked change: latest time, then a list
    before a NULL list, then the greatest text.  Only the lists of each listing's
    latest time are compared, so no task sorts all texts."""
    ts = timestamp_of("change_at")
    rows = changes.select("listing_id", ts.alias("change_at"), "amenities").filter(F.col("change_at").isNotNull())
    last = rows.groupBy("listing_id").agg(F.max("change_at").alias("change_at"))
    rank = [F.col("change_at"), F.col("amenities").isNotNull().alias("has_list"), F.col("amenities")]
    best = latest_per_key(rows_like(rows, last, ["listing_id", "change_at"]), ["listing_id"], rank, "_best")
    return best.select("listing_id", "_best.change_at", "_best.amenities")


def run_latest_amenities(stream: DataFrame, checkpoint: str, path: str) -> DataFrame:
    """The stored table is the only state: a late, older row never replaces a newer one, because a
    merge keeps the higher-ranked of the stored and the arriving change."""

    def sink(batch: DataFrame, _epoch: int) -> None:
        latest = latest_amenities(batch).withColumn("_bucket", _key_bucket("listing_id"))
        merge_into(latest, path, ["listing_id"], "_bucket", newest_by=["change_at", "amenities"])

    _run(stream, "append", checkpoint, sink)
    return _stored(stream.sparkSession, path, ["listing_id", "change_at", "amenities"])


# --- reviews: per-listing metrics ---------------------------------------------------------


def review_metrics(stream: DataFrame) -> DataFrame:
    """Per listing: distinct reviews (a repeated id is ignored), mean score
    and first and last review dates."""
    distinct = stream.dropDuplicates(["id"])
    return distinct.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("review_score").alias("avg_review_score"),
        F.min(date_of("review_date")).alias("first_review_date"),
        F.max(date_of("review_date")).alias("last_review_date"),
    )


def run_review_metrics(stream: DataFrame, checkpoint: str, path: str) -> DataFrame:
    _run(review_metrics(stream), "update", checkpoint, _upsert(path, ["listing_id"]))
    return _stored(
        stream.sparkSession,
        path,
        ["listing_id", "total_reviews", "avg_review_score", "first_review_date", "last_review_date"],
    )


# --- changelog: hourly sync windows -----------------------------------------------------------

def changelog_hourly_syncs(stream: DataFrame) -> DataFrame:
    """Per listing and UTC hour: distinct syncs and distinct non-null lists.

    A streaming aggregation keyed by listing and hour window whose state is
    the set of the hour's distinct rows, so exact distinct counts survive late
    rows and repeats.  Lists are told apart by their hashes, which are all that is
    shuffled and kept: two lists of one listing's hour share one once in 2^64.
    """
    ts = timestamp_of("change_at")
    list_hash = F.when(F.col("amenities").isNotNull(), F.xxhash64("amenities"))
    rows = stream.select("listing_id", ts.alias("change_at"), list_hash.alias("list")).filter(F.col("change_at").isNotNull())
    hourly = rows.groupBy("listing_id", F.window("change_at", "1 hour").alias("w")).agg(
        F.collect_set(F.struct("change_at", "list")).alias("_rows")
    )
    lists = F.array_distinct(F.array_compact(F.col("_rows.list")))
    return hourly.select(
        "listing_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.size("_rows").cast("bigint").alias("syncs"),
        F.size(lists).cast("bigint").alias("changed_lists"),
    )


def run_changelog_hourly_syncs(stream: DataFrame, checkpoint: str, path: str) -> DataFrame:
    # Windows are stored by month, so a micro-batch rewrites only the months
    # it touches rather than the whole table.
    by_month = F.trunc(F.to_date("window_start"), "month")
    _run(changelog_hourly_syncs(stream), "update", checkpoint, _upsert(path, ["listing_id", "window_start"], by_month))
    return _stored(
        stream.sparkSession, path, ["listing_id", "window_start", "window_end", "syncs", "changed_lists"]
    )


# --- calendar: daily fact upserts -------------------------------------------------------------------


def run_daily_fact_upserts(stream: DataFrame, changelog: DataFrame, listings: DataFrame, checkpoint: str, path: str) -> DataFrame:
    """Turn each arriving group of calendar rows into fact rows (listings and
    changelog read whole) and upsert them into the stored fact by listing
    and day; the stored table ends equal to the fact built in one go."""

    # The changelog reduction and the listing attributes are the same for
    # every micro-batch: compute them once, checkpointed, before the stream.
    rs_session.checkpoint_root(stream.sparkSession)
    change_flags = star.flag_switches(star.daily_change_flags(changelog)).checkpoint(eager=True)
    attributes = star.listing_attributes(listings).checkpoint(eager=True)

    def sink(batch: DataFrame, _epoch: int) -> None:
        fact = star.fct_listings_daily(batch, None, None, change_flags=change_flags, attributes=attributes)
        merge_by_listing_day(fact, path)

    _run(stream, "append", checkpoint, sink)
    return stored_fact(stream.sparkSession, path)


# --- calendar snapshots: daily fact with corrections -------------------------------------------------


def run_fact_from_snapshots(stream: DataFrame, changelog: DataFrame, listings: DataFrame, checkpoint: str, path: str) -> DataFrame:
    """Keep the stored fact at the latest version of every listing-day.

    Each arriving group is cut to its latest versions, and the merge keeps the newer of
    the stored and the arriving one.  So neither late versions nor groups that are merged
    again after a stop bring back older values.
    """
    rs_session.checkpoint_root(stream.sparkSession)
    change_flags = star.flag_switches(star.daily_change_flags(changelog)).checkpoint(eager=True)
    attributes = star.listing_attributes(listings).checkpoint(eager=True)

    def sink(batch: DataFrame, _epoch: int) -> None:
        versions = batch.withColumns({"scraped_at": timestamp_of("scraped_at"), "date": F.col("date").cast("date")})
        latest = top_row_per_key(versions, ["listing_id", "date"], [F.desc(c) for c in VERSION])
        fact = star.fct_listings_daily(latest, None, None, change_flags=change_flags, attributes=attributes, extra=tuple(VERSION))
        merge_by_listing_day(fact, path, newest_by=VERSION)

    _run(stream, "append", checkpoint, sink)
    *columns, updated_at = fact_columns()
    return _stored(stream.sparkSession, path, [*columns, "scraped_at", updated_at])
