"""Keyed deduplication, modes, top rows, shares and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class ConflictingRowsError(RuntimeError):
    """Raised (inside the job) when one key holds differing rows."""


def same_or_stop(first: Column, last: Column, message: Column | str) -> Column:
    """A filter condition: true when ``first`` and ``last`` are equal (NULL equal
    to NULL); otherwise it stops the job with ``message``.

    Unlike a guard on a value column, a filter stays in the plan when a consumer
    reads none of the compared columns."""
    message = F.lit(message) if isinstance(message, str) else message
    return F.when(first.eqNullSafe(last), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))


def row_hash(*columns: str) -> Column:
    """A 64-bit hash of a row, NULL apart from every value: two differing rows share one once in 2^64."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def distinct_by_key(
    df: DataFrame, key: Sequence[str], what: str, values: Sequence[Column] | None = None, apart: Sequence[str] = ()
) -> DataFrame:
    """One row per key: whole-row repeats collapse, differing rows stop the job.

    A single aggregation with map-side partial results.  Rows are compared by
    their hashes, so only the columns that the caller goes on to read are
    shuffled.  ``values`` are returned instead of the other columns; if all are
    numbers, dates or flags, nothing is sorted.  Columns named ``apart``
    (long texts) aren't even scanned unless they are read, and then stop the job if they differ.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key and c not in apart]
    message = f"{what} holds differing rows for one key"
    values = [F.col(c) for c in rest] if values is None else list(values)
    rows = df.select(*key, *values, *apart, row_hash(*rest).alias("_row"), *[row_hash(c).alias("_row_" + c) for c in apart])
    names = rows.columns[len(key) : len(key) + len(values)]
    agg = rows.groupBy(*key).agg(
        *[F.first(c).alias(c) for c in [*names, *apart]],
        *[f(c).alias(end + c) for c in rows.columns if c.startswith("_row") for f, end in ((F.min, "_lo"), (F.max, "_hi"))],
    )
    texts = [
        F.when(F.col("_lo_row_" + c) == F.col("_hi_row_" + c), F.col(c)).otherwise(F.raise_error(F.lit(message)).cast(df.schema[c].dataType)).alias(c)
        for c in apart
    ]
    return agg.filter(same_or_stop(F.col("_lo_row"), F.col("_hi_row"), message)).select(*key, *names, *texts)


# How many places the keys of ``rows_like`` are spread over.
PLACES = 1 << 22


def rows_like(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose ``keys`` are in ``wanted``, and a few others.

    Every task gets the hashes of the wanted keys, at most ``PLACES`` numbers however many
    keys there are.  So wide rows that an exact join would drop are not even shuffled.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(PLACES)).alias("_place")
    places = wanted.select(place).distinct()
    return df.select("*", place).join(F.broadcast(places), "_place", "left_semi").drop("_place")


def mode_by(df: DataFrame, by: Sequence[str], cols: Sequence[str], all_or_none: bool = False) -> DataFrame:
    """Most frequent non-null value of each column per key; the smallest value
    wins a tie.  With ``all_or_none`` a key missing any mode gets NULL for all."""
    agg = df.groupBy(*by).agg(*[F.mode(c, deterministic=True).alias(c) for c in cols])
    if not all_or_none:
        return agg
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return agg.select(*by, *[F.when(present, F.col(c)).alias(c) for c in cols])


def top_row_per_key(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one whole row per key: the first under ``order``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def rank_within(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank", k: int | None = None
) -> DataFrame:
    """Number rows from 1 within each group under a total ``order``; keep the
    first ``k`` when given (Spark limits each group before the shuffle)."""
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked.filter(F.col(name) <= k) if k is not None else ranked


def percentage_of(part: Column, total: Column, scale: int = 1) -> Column:
    """``part / total * 100`` rounded half away from zero; NULL on a zero or
    NULL total."""
    pct = part * 100 / F.nullif(total, F.lit(0))
    return F.round(pct, scale).cast(f"decimal(10,{scale})")


def share_of_total(
    df: DataFrame,
    parent: Sequence[str],
    measure: str,
    total_name: str,
    pct_name: str | None = None,
    bounded_groups: bool = False,
) -> DataFrame:
    """Add each row's parent total of ``measure`` and, optionally, its
    percentage of that total.

    By default the totals are a separate aggregation joined back on the parent
    key: one row per parent, which adaptive execution broadcasts when it is
    small, and no task has to hold a whole parent group.  With
    ``bounded_groups`` (each parent holds a few rows by construction, such as
    the two values of a flag) a window over the parent is used instead.
    """
    parent = list(parent)
    # The total keeps the measure's type (a sum of sums would widen it).
    total_type = df.schema[measure].dataType
    if bounded_groups:
        out = df.withColumn(total_name, F.sum(measure).over(Window.partitionBy(*parent)).cast(total_type))
    else:
        totals = df.groupBy(*parent).agg(F.sum(measure).cast(total_type).alias(total_name))
        out = df.join(totals, [df[c].eqNullSafe(totals[c]) for c in parent], "inner").select(
            df["*"], totals[total_name]
        )
    if pct_name:
        out = out.withColumn(pct_name, percentage_of(F.col(measure), F.col(total_name)))
    return out


def ratio_of(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return num.cast("double") / F.nullif(den, F.lit(0)).cast("double")
