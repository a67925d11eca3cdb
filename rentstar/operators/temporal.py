"""Time-ordered operators: as-of joins, runs of consecutive dates, date
spines, previous-row comparisons and two-date changes.

Most of them partition by an entity key and order by time inside it, which
suits entities whose history is bounded (a listing's calendar days).  Where
one entity may own a large share of all rows, ``latest_per_key`` reduces it
with map-side partial aggregation first, and ``carry_last`` scans it in
nested time buckets so that no group grows with that entity's share.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: str, end: str, name: str = "date") -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end``."""
    days = (datetime.date.fromisoformat(end) - datetime.date.fromisoformat(start)).days
    return spark.range(0, max(days, 0), numPartitions=1).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias(name)
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[Column], name: str) -> DataFrame:
    """Per key, the greatest ``rank`` tuple, as struct column ``name`` (the
    rank columns keep their names, so carry what you need inside it).

    One aggregation with map-side partial results: a key holding a large
    share of the rows is reduced in every task before it is shuffled.
    """
    return df.groupBy(*keys).agg(F.max(F.struct(*rank)).alias(name))


def carry_forward(
    left: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    left_on: str,
    event_on: str,
    value: str,
    name: str,
) -> DataFrame:
    """For each ``left`` row, the struct ``value`` of the latest event with the
    same ``by`` keys and ``event_on`` at or before its ``left_on``.

    ``events`` must hold at most one row per key and ``event_on``.  Both sides
    are unioned and the latest event value is carried forward over a running
    window per entity: rows in, rows out, one shuffle, and no pairing of
    every left row with every event.
    """
    by = list(by)
    left_cols = [c for c in left.columns if c not in by and c != left_on]
    value_type = events.schema[value].dataType
    rows = left.select(
        *by,
        F.col(left_on).alias("_on"),
        F.lit(1).alias("_kind"),
        F.struct(*left_cols).alias("_left"),
        F.lit(None).cast(value_type).alias("_value"),
    )
    marks = events.select(
        *by,
        F.col(event_on).alias("_on"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast(rows.schema["_left"].dataType).alias("_left"),
        F.col(value).alias("_value"),
    )
    w = (
        Window.partitionBy(*by)
        .orderBy(F.col("_on").asc(), F.col("_kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = rows.unionByName(marks).withColumn(name, F.last("_value", ignorenulls=True).over(w))
    # ``left_on`` comes back as the window's own ordering column, so later
    # operators keyed on (by, left_on) see the rows as already sorted.
    return carried.filter(F.col("_kind") == 1).select(
        *by, F.col("_on").alias(left_on), *[F.col("_left")[c].alias(c) for c in left_cols], name
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    rank: Sequence[Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Backward, inclusive as-of join.

    Each ``left`` row gets, as struct column ``name``, the ``value`` of the
    ``right`` row with the same ``by`` keys whose ``right_on`` is at most the
    left row's ``left_on``; among those the greatest ``right_on`` wins, then
    the greatest ``rank``.  NULL when nothing qualifies; right rows with a
    NULL ``right_on`` never apply.  The right side is first cut to its latest
    row per key and ``right_on`` (skew-safe), then carried forward.
    """
    by = list(by)
    ranked = right.filter(F.col(right_on).isNotNull()).select(
        *by,
        F.col(right_on).alias("_on"),
        F.struct(*rank).alias("_rank"),
        value.alias("_v"),
    )
    latest = latest_per_key(ranked, by + ["_on"], [F.col("_rank"), F.col("_v")], "_best").select(
        *by, "_on", F.col("_best._v").alias("_v")
    )
    return carry_forward(left, latest, by, left_on, "_on", "_v", name)


def consecutive_runs(df: DataFrame, by: Sequence[str], date: str) -> DataFrame:
    """Gaps and islands: one row per maximal run of consecutive dates per key,
    with ``start_date``, ``end_date`` and ``run_days``.

    Dates must be unique per key.  A date minus its rank within the key is
    constant along a run; the aggregation that follows reuses the window's
    partitioning, so there is one shuffle.
    """
    w = Window.partitionBy(*by).orderBy(date)
    grouped = df.select(*by, date).withColumn(
        "_island", F.date_sub(F.col(date), F.row_number().over(w).cast("int"))
    )
    return grouped.groupBy(*by, "_island").agg(
        F.min(date).alias("start_date"),
        F.max(date).alias("end_date"),
        F.count(F.lit(1)).alias("run_days"),
    ).drop("_island")


def with_previous(df: DataFrame, by: Sequence[str], order: str, cols: Sequence[str], prefix: str = "previous_") -> DataFrame:
    """Add the previous row's ``order`` and ``cols`` within each key (NULL for
    the first row), whatever the gap."""
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumns({prefix + c: F.lag(c).over(w) for c in [order, *cols]})


def value_change_between(
    df: DataFrame, keys: Sequence[str], date: str, value: str, d0: str, d1: str
) -> DataFrame:
    """Per entity, its ``value`` on ``d0`` and on ``d1`` (both non-null).

    One scan filtered to the two dates and one conditional aggregation.
    Columns: keys, ``value_d0``, ``value_d1``.
    """
    day0, day1 = F.lit(d0).cast("date"), F.lit(d1).cast("date")
    both = df.filter(F.col(date).isin(day0, day1) & F.col(value).isNotNull())
    agg = both.groupBy(*keys).agg(
        F.max(F.when(F.col(date) == day0, F.col(value))).alias("value_d0"),
        F.max(F.when(F.col(date) == day1, F.col(value))).alias("value_d1"),
    )
    return agg.filter(F.col("value_d0").isNotNull() & F.col("value_d1").isNotNull())


def carry_last(
    df: DataFrame,
    by: Sequence[str],
    bucket: str | Sequence[str],
    order: Column,
    value: Column,
    name: str,
    inclusive: bool = False,
    reverse: bool = False,
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` before each row (or at it, with
    ``inclusive``) in ``order`` within ``by``; with ``reverse`` the first one
    after it.  ``bucket`` names one column, or several nested ones from
    coarse to fine (such as day, then minute), each non-decreasing along
    ``order``.

    The scan runs in levels so that no task holds a whole key: rows are
    windowed per key and finest bucket; a summary with each bucket's last
    value is scanned the same way one level up (recursively), and carries
    values across buckets.  Each level's groups are bounded by its bucket
    width (a minute's rows, a day's minutes, the days in the span), however
    many rows one key holds.  With ``value`` a struct that is never NULL this
    is the previous (or next) row.
    """
    return carry_many(df, by, bucket, order, [(value, name, inclusive, reverse)])


def carry_many(
    df: DataFrame,
    by: Sequence[str],
    bucket: str | Sequence[str],
    order: Column,
    specs: Sequence[tuple[Column, str, bool, bool]],
) -> DataFrame:
    """Several ``carry_last`` scans of one ordering in the same stages.

    ``specs`` holds ``(value, name, inclusive, reverse)`` for each column to
    add.  The scans share the partitioning, the per-bucket summaries, the
    recursion and the join back, so adding a scan adds windows and aggregate
    columns, not shuffles.
    """
    by = list(by)
    buckets = [bucket] if isinstance(bucket, str) else list(bucket)
    # Order and values are computed where they are used: as columns they would
    # move copies of long texts.
    inside = df
    for i, (value, _name, inclusive, reverse) in enumerate(specs):
        ord_col = order.desc() if reverse else order.asc()
        stop = Window.currentRow if inclusive else -1
        w_in = Window.partitionBy(*by, *buckets).orderBy(ord_col).rowsBetween(Window.unboundedPreceding, stop)
        inside = inside.withColumn(f"_in{i}", F.last(value, ignorenulls=True).over(w_in))
    # Per finest bucket, its last (or, reversed, first) non-null value of each
    # scan: rows with a NULL value get a NULL ordering and are skipped.
    summary = df.groupBy(*by, *buckets).agg(
        *[
            (F.min_by if reverse else F.max_by)(value, F.when(value.isNotNull(), order)).alias(f"_edge{i}")
            for i, (value, _name, _inc, reverse) in enumerate(specs)
        ]
    )
    finest, coarser = buckets[-1], buckets[:-1]
    priors = [f"_prior{i}" for i in range(len(specs))]
    if coarser:
        prior = carry_many(
            summary,
            by,
            coarser,
            F.col(finest),
            [(F.col(f"_edge{i}"), priors[i], False, reverse) for i, (_v, _n, _inc, reverse) in enumerate(specs)],
        ).select(*by, *buckets, *priors)
    else:
        cols = []
        for i, (_value, _name, _inc, reverse) in enumerate(specs):
            b_col = F.col(finest).desc() if reverse else F.col(finest).asc()
            w_b = Window.partitionBy(*by).orderBy(b_col).rowsBetween(Window.unboundedPreceding, -1)
            cols.append(F.last(f"_edge{i}", ignorenulls=True).over(w_b).alias(priors[i]))
        prior = summary.select(*by, *buckets, *cols)
    # The bucket summaries grow with the data (and may carry wide values), so
    # they are never broadcast: the rows are already partitioned by key and
    # bucket, and a merge join shuffles only the summary.
    out = inside.join(prior.hint("merge"), [*by, *buckets], "left")
    return out.select(
        *df.columns,
        *[F.coalesce(F.col(f"_in{i}"), F.col(priors[i])).alias(name) for i, (_v, name, _inc, _rev) in enumerate(specs)],
    )
