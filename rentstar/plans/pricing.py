"""What listings cost next to similar ones, and what each amenity adds to the price."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import session as rs_session
from ..functions.columns import decoded_list_of, money_of
from ..operators.relational import rank_within, ratio_of
from .amenities import normalized_name_of
from .star import known_listings

GROUP = ["neighborhood", "room_type", "accommodates"]

# Listings of a group are compared in blocks of about this many.
BLOCK_LISTINGS = 2000


def _amenity_set() -> Column:
    names = F.transform(decoded_list_of("amenities"), normalized_name_of)
    return F.array_distinct(F.coalesce(names, F.array().cast("array<string>")))


def _best_of_blocks(k: int):
    """A function that finds, for the asking listings of two blocks, the ``k`` most similar others."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asking, offered = rows[rows.asks], rows[~rows.asks].sort_values("listing_id")
        numbers = {name: i for i, name in enumerate(sorted({n for names in asking.names for n in names}))}

        def marks(part: pd.DataFrame) -> np.ndarray:
            found = np.zeros((len(part), len(numbers)), dtype=np.float32)
            for row, names in enumerate(part.names):
                found[row, [numbers[n] for n in names if n in numbers]] = 1
            return found

        both = (marks(asking) @ marks(offered).T).astype(np.float64)
        sizes = [part.names.map(len).to_numpy(dtype=np.float64) for part in (asking, offered)]
        either = sizes[0][:, None] + sizes[1][None, :] - both
        similarity = both / np.maximum(either, 1)
        ids = offered.listing_id.to_numpy()
        similarity[asking.listing_id.to_numpy()[:, None] == ids[None, :]] = -1
        # A stable order leaves ties to the smaller id.
        best = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
        row = np.repeat(np.arange(len(asking)), best.shape[1])
        column = best.ravel()
        found = pd.DataFrame({
            "listing_id": asking.listing_id.to_numpy()[row],
            "similar_id": ids[column],
            "similarity": similarity[row, column],
            "similar_price": offered.price_usd.to_numpy()[column],
        })
        return found[found.similarity >= 0]

    return compare


def price_against_similar_listings(listings: DataFrame, k: int = 10, block_listings: int = BLOCK_LISTINGS) -> DataFrame:
    """Each listing's price against the mean price of the ``k`` listings with the most
    similar amenities among those of its neighborhood, room type and capacity.

    Similarity is the share of common names among all names of both.  A group is cut into
    blocks by a hash of the id, and each pair of blocks is compared in a task of its own,
    which returns only its best ``k`` per listing: no task holds a large group.
    """
    known = known_listings(listings).select(
        F.col("id").alias("listing_id"), *GROUP, money_of("price").alias("price_usd"), _amenity_set().alias("names")
    )
    rows = known.dropna(subset=GROUP)
    sizes = rows.groupBy(*GROUP).agg(F.ceil(F.count(F.lit(1)) / block_listings).cast("int").alias("blocks"))
    placed = rows.join(sizes, GROUP).withColumn("own", F.pmod(F.xxhash64("listing_id"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asking = placed.select("*", others.alias("other"), F.lit(True).alias("asks"))
    offered = placed.filter(F.col("price_usd").isNotNull()).select("*", others.alias("other"), F.lit(False).alias("asks"))
    pairs = asking.withColumnsRenamed({"own": "block", "other": "against"}).unionByName(
        offered.withColumnsRenamed({"own": "against", "other": "block"})
    )
    found = pairs.groupBy(*GROUP, "block", "against").applyInPandas(
        _best_of_blocks(k), "listing_id bigint, similar_id bigint, similarity double, similar_price decimal(10,2)"
    )
    best = rank_within(found, ["listing_id"], [F.desc("similarity"), F.asc("similar_id")], k=k)
    means = best.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("similar_listings"),
        ratio_of(F.sum("similar_price"), F.count(F.lit(1))).alias("similar_price_usd"),
    )
    return known.select("listing_id", "price_usd").join(means, "listing_id").select(
        "listing_id",
        "price_usd",
        "similar_listings",
        "similar_price_usd",
        (ratio_of(F.col("price_usd"), F.col("similar_price_usd")) - 1).alias("price_gap"),
    )


@F.udf(VectorUDT())
def _indicator(size: int, places: list[float]):
    return Vectors.sparse(size, sorted(int(p) for p in places), [1.0] * len(places))


def amenity_price_premium(listings: DataFrame) -> DataFrame:
    """What each amenity multiplies a listing's price by, all else being equal.

    A ridge regression of the logarithm of the price on the listing's amenities,
    neighborhood, room type and capacity.  It minimizes the squared errors plus the squared
    weights, the base price's left out.  The driver holds one weight for each distinct
    name or category, as any such fit does; the listings stay in Spark.
    """
    rs_session.checkpoint_root(listings.sparkSession)
    used = known_listings(listings).filter(F.col("amenities").isNotNull() & (money_of("price") > 0))
    # A feature is a kind and a value; NULL is a value of its own.
    groups = [F.to_json(F.struct(F.lit(c).alias("kind"), F.col(c).cast("string").alias("value"))) for c in GROUP]
    names = F.transform(_amenity_set(), lambda n: F.concat(F.lit("amenity "), n))
    features = used.select(
        F.col("id").alias("listing_id"),
        F.ln(money_of("price").cast("double")).alias("label"),
        F.explode(F.concat(names, F.array(*groups))).alias("feature"),
    ).checkpoint()
    indexer = StringIndexer(inputCol="feature", outputCol="place", stringOrderType="alphabetAsc").fit(features)
    labels = indexer.labels
    points = (
        indexer.transform(features)
        .groupBy("listing_id", "label")
        .agg(F.collect_list("place").alias("places"))
        .select("label", _indicator(F.lit(len(labels)), "places").alias("features"))
        .checkpoint()
    )
    count, spread = points.agg(F.count(F.lit(1)), F.coalesce(F.stddev("label"), F.lit(0.0))).first()
    # The library averages the squared errors, and measures them in standard deviations of
    # the label; this penalty undoes both.
    penalty = spread / max(count, 1)
    fit = LinearRegression(solver="l-bfgs", regParam=penalty, standardization=False, maxIter=1000, tol=1e-13)
    weights = fit.fit(points).coefficients.toArray() if count else []
    learnt = listings.sparkSession.createDataFrame(
        [(label, float(w)) for label, w in zip(labels, weights)], "feature string, weight double"
    )
    offered = features.filter(F.col("feature").startswith("amenity ")).groupBy("feature").agg(F.count(F.lit(1)).alias("listings"))
    return offered.join(learnt, "feature").select(
        F.substring("feature", len("amenity ") + 1, 2**31 - 1).alias("amenity"), "listings", F.exp("weight").alias("price_ratio")
    )


# Listings of one neighborhood and capacity are first compared in so many parts.
VALUE_PARTS = 64


def _unbeaten(rows: DataFrame, group: list[str]) -> DataFrame:
    """Rows to which no other of their ``group`` is at most as dear and at least as well reviewed, and better in one."""
    up_to_price = Window.partitionBy(*group).orderBy("price_usd").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_score = Window.partitionBy(*group, "avg_review_score")
    marked = rows.withColumns({
        "_best": F.max("avg_review_score").over(up_to_price), "_least": F.min("price_usd").over(same_score),
    })
    return marked.filter("avg_review_score = _best AND price_usd = _least").drop("_best", "_least")


def best_value_listings(listings: DataFrame, listings_dim: DataFrame) -> DataFrame:
    """The listings that no other of their neighborhood beats on price, review score and capacity together.

    A listing beats another if it is no worse in any of the three and better in one, so equals stay together.  Listings without
    a neighborhood or one of the values are left out.  Each part of a neighborhood drops its beaten listings before the rest
    are compared, first with those of the same capacity and then with larger ones, so only the few left are ever paired.
    """
    rs_session.checkpoint_root(listings.sparkSession)
    prices = known_listings(listings).select(F.col("id").alias("listing_id"), money_of("price").alias("price_usd"))
    columns = ["neighborhood", "listing_id", "price_usd", "avg_review_score", "accommodates"]
    rows = listings_dim.join(prices, "listing_id").select(*columns).dropna()
    parts = _unbeaten(rows.withColumn("part", F.pmod(F.xxhash64("listing_id"), F.lit(VALUE_PARTS))), ["neighborhood", "accommodates", "part"])
    left = _unbeaten(parts.drop("part"), ["neighborhood", "accommodates"]).checkpoint()
    larger = left.drop("listing_id").distinct()
    larger = larger.toDF(*["o_" + c for c in larger.columns])
    beaten = "o_neighborhood = neighborhood AND o_accommodates > accommodates AND o_price_usd <= price_usd AND o_avg_review_score >= avg_review_score"
    return left.join(larger, F.expr(beaten), "left_anti").select(*columns)


def cheapest_free_stays(fact: DataFrame, listings_dim: DataFrame, nights: int = 7, guests: int = 4) -> DataFrame:
    """Per neighborhood and check-in date, the cheapest listing free for ``nights`` nights.

    A night is free without a reservation and with a price.  Listings too small for
    ``guests``, or whose night limits exclude the stay, are left out, as are those that don't
    state them.  Of equally cheap listings the least id is named.
    """
    fits = listings_dim.filter(
        F.col("neighborhood").isNotNull() & (F.col("accommodates") >= guests) & F.lit(nights).between(F.col("minimum_nights"), F.col("maximum_nights"))
    ).select("listing_id", "neighborhood")
    free = fact.filter(~F.col("has_reservation") & F.col("price_usd").isNotNull()).select("listing_id", "date", "price_usd")
    # The free nights among those of a stay that starts on the row's date.
    stay = Window.partitionBy("listing_id").orderBy(F.unix_date("date")).rangeBetween(0, nights - 1)
    offers = (
        free.join(fits, "listing_id")
        .withColumn("free_nights", F.count(F.lit(1)).over(stay))
        .withColumn("total_usd", F.sum("price_usd").over(stay))
        .filter(F.col("free_nights") == nights)
    )
    best = offers.groupBy("neighborhood", F.col("date").alias("check_in")).agg(
        F.count(F.lit(1)).alias("offers"),
        F.min(F.struct("total_usd", "listing_id")).alias("cheapest"),
        F.sum("total_usd").cast("double").alias("sum_usd"),
    )
    return best.select(
        "neighborhood", "check_in", "offers", "cheapest.listing_id", F.col("cheapest.total_usd").cast("decimal(20,2)").alias("total_usd"),
        (F.col("sum_usd") / F.col("offers")).alias("avg_total_usd"),
    )


def level_starts(values: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series into stretches so that the squared distances from each stretch's
    mean, plus ``penalty`` for each stretch, are least in total.

    The best cut up to each value extends the best cut up to some earlier one.  An earlier
    one that is already dearer without a new stretch can't win later, so it is dropped.
    """
    values = values - values[:1]
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    cost, start = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    open_starts = np.array([0])
    for end in range(1, len(values) + 1):
        inside = squares[end] - squares[open_starts] - (sums[end] - sums[open_starts]) ** 2 / (end - open_starts)
        total = cost[open_starts] + np.maximum(inside, 0)
        least = int(total.argmin())
        cost[end], start[end] = total[least] + penalty, open_starts[least]
        open_starts = np.append(open_starts[total <= cost[end]], end)
    cuts, at = [], len(values)
    while at > 0:
        at = int(start[at])
        cuts.append(at)
    return cuts[::-1]


def price_level_shifts(fact: DataFrame, penalty: float = 0.5) -> DataFrame:
    """The days on which a listing's price level changed for good, with the levels before and after.

    Levels are geometric means.  The higher the ``penalty``, the longer or larger a change
    must be to count.  One task holds a listing's days at a time, never more than the
    analysis period has.
    """

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        logs = rows["log_price"].to_numpy()
        cuts = level_starts(logs, penalty)
        levels = np.exp(np.add.reduceat(logs, cuts) / np.diff([*cuts, len(logs)]))
        return pd.DataFrame({
            "listing_id": rows["listing_id"].iloc[0], "day": rows["day"].to_numpy()[cuts[1:]], "level_before": levels[:-1], "level_after": levels[1:],
        })

    priced = fact.filter("price_usd > 0").select(
        "listing_id", F.unix_date("date").alias("day"), F.ln(F.col("price_usd").cast("double")).alias("log_price")
    )
    found = priced.groupBy("listing_id").applyInPandas(shifts, "listing_id bigint, day int, level_before double, level_after double")
    return found.select(
        "listing_id", F.date_from_unix_date("day").alias("date"), "level_before", "level_after",
        (F.col("level_after") / F.col("level_before") - 1).alias("change_ratio"),
    )
