"""Mix the sources of a corpus to target weights.

Word counts per source and the sources' weights give each source a target and a
repetition rate.  Every document is emitted floor(rate) times, plus one copy by a
Bernoulli draw seeded with its id whose probability is the rate's fraction.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import SMALL_ROWS, checkpoint

# The sources' weights, repeated over the sources in code point order.
WEIGHTS = (5, 2, 1)

# The mix's size against the corpus, and the most that a source is repeated.
SHARE = 1.5
MOST_REPEATS = 2.0

# Steps of the draw.  A source's draw is cut at the step that brings its words nearest to the target.
DRAWS = 4096


def word_count(text: str) -> Column:
    """The number of words, runs of characters other than ASCII white space (null: 0).

    Bytes are split at just those characters, which is several times faster than Spark's regular expressions.
    """

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: len(t.split()) if t else 0, na_action=None)

    return counted(F.col(text).cast("binary"))


def _draw() -> Column:
    """A document's draw, 0 to DRAWS - 1; repeated runs agree."""
    return F.pmod(F.xxhash64(F.col("doc_id"), F.lit("mixture")), F.lit(DRAWS)).cast("int")


def targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS
) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target``.

    The targets share ``share`` times all sizes by weight.  None is above ``most``
    times its source's size: what a source can't take is shared again among the
    others.  So each target is the lesser of that limit and weight times one
    common level, which the sources in the order of their limit per weight give.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    ranked = ranked.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # The level if this source and all after it stay below their limits.
    level = (
        F.sum("source_size").over(everything) * F.lit(float(share))
        - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(rest)
    ranked = ranked.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    ranked = ranked.withColumn("level", F.first(fits, ignorenulls=True).over(fill.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return ranked.select("source", "source_size", target.alias("target"))


def source_rates(docs: DataFrame, **settings) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``whole`` and ``cut``.

    Each of its documents is emitted ``whole`` times, and once more if its draw is
    below ``cut``.
    """
    drawn = checkpoint(
        docs.select("source", _draw().alias("draw"), word_count("text").alias("size"))
        .groupBy("source", "draw").agg(F.sum("size").alias("size"))
    )
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    goal = targets(sizes, **settings)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    goal = goal.withColumn("whole", F.floor(rate).cast("int"))
    goal = goal.withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
    # Words of a source with draws up to and including each step: DRAWS rows a source at most.
    steps = Window.partitionBy("source").orderBy("draw")
    reached = drawn.withColumn("reached", F.sum("size").over(steps))
    near = F.abs(F.col("reached") - F.col("extra"))
    cut = F.min_by(F.col("draw") + 1, F.struct(near, F.col("draw")))
    cuts = (
        reached.join(goal.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source", "source_size", "target", "whole", "extra")
        .agg(cut.alias("cut"), F.min(near).alias("missed"))
    )
    # Taking no extra copy at all may be nearer.
    none = F.col("extra") <= F.col("missed")
    return cuts.select("source", "source_size", "target", "whole", F.when(none, 0).otherwise(F.col("cut")).alias("cut"))


def _rated(docs: DataFrame, **settings) -> tuple[DataFrame, Column]:
    """``docs`` with the rates of each row's source, in one more column, and that column."""
    # Longer than every other name, so that none is the same.
    name = max(docs.columns, key=len) + "_"
    rate = F.col(f"`{name}`")
    rates = checkpoint(source_rates(docs, **settings).select(F.struct("*").alias(name)))
    if rates.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS:
        rates = F.broadcast(rates)
    return docs.join(rates, F.col("source").eqNullSafe(rate["source"])), rate


def _copies(rate: Column) -> Column:
    return rate["whole"] + (_draw() < rate["cut"]).cast("int")


def _all(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with how often the mix takes each row.

    Added columns (which replace columns of the same names): ``size``, its words;
    ``source_size`` and ``target``, those of its source; ``copies``, 0 to 2 with
    the default settings.  A null source is a source of its own, ordered last; null texts have
    size 0.  Rows that share an id share a draw.  Where no text has words, all targets and
    copies are 0.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    rated, rate = _rated(docs, **settings)
    return rated.select(
        *_all(docs), word_count("text").alias("size"), rate["source_size"].alias("source_size"), rate["target"].alias("target"),
        _copies(rate).alias("copies"),
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each row of ``docs``, unchanged, as often as it is taken."""
    rated, rate = _rated(docs, **settings)
    copy = max(rated.columns, key=len) + "_"
    taken = rated.where(_copies(rate) > 0)
    return taken.select(*_all(docs), F.explode(F.sequence(F.lit(1), _copies(rate))).alias(copy)).drop(copy)
