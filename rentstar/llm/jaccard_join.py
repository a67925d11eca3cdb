"""Join documents whose sets of word n-grams are similar, and group them.

Texts with equal shingle sets form one class.  Classes that share a band of MinHash values
meet in a bucket.  There each pair's MinHash values are compared a few at a time, and the pair is
dropped as soon as the posterior probability that its similarity reaches the
threshold is below a tolerance.  The other pairs are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import checkpoint, distinct, prepare, shingle_hashes, small, word_hashes, words_of

SIMILARITY = 0.8

# A pair at the threshold meets in no band with probability (1 - 0.8 ** ROWS) ** BANDS, or 0.00005.
BANDS = 25
ROWS = 5
STEP = 25
TOLERANCE = 1e-6

# Classes of a bucket that are compared with each other in one task.
BLOCK = 256

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles."""
    return distinct(shingle_hashes(word_hashes(words_of(text))))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """BANDS * ROWS MinHash values of a set that isn't empty."""
    out = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(out, np.multiply.outer(_FACTORS, shingles[at : at + 2048]).min(axis=1), out=out)
    return (out >> np.uint64(16)).astype(np.uint32)


def band_keys(values: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of MinHash values."""
    return shingle_hashes(values.reshape(BANDS, ROWS).astype(np.uint64).ravel(), ROWS)[::ROWS].view(np.int64)


@lru_cache
def fewest_equal(threshold: float, tolerance: float) -> tuple[int, ...]:
    """How many of the first STEP, 2 * STEP... MinHash values must be equal for a pair to go on.

    With a uniform prior, the similarity after m of n equal values has the distribution
    Beta(m + 1, n - m + 1), which exceeds t with the probability that of n + 1 draws with
    chance t at most m succeed.
    """
    fewest = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        below = 0.0
        for m in range(n + 1):
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if below >= tolerance:
                fewest.append(m)
                break
    return tuple(fewest)


def _sketch(text: Column | str) -> Column:
    """Struct of a text's class (a digest of its shingle set; null without words) and its bands."""

    @F.pandas_udf("class binary, bands array<long>")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                shingles = shingle_set(text)
                rows.append((xxhash.xxh3_128_digest(shingles.tobytes()), band_keys(minhashes(shingles))) if len(shingles) else (None, None))
            yield pd.DataFrame(rows, columns=["class", "bands"])

    return sketched(text)


def _details(text: Column | str) -> Column:
    """Struct of a text's class, MinHash values and shingles."""

    @F.pandas_udf("class binary, minhashes binary, shingles binary")
    def detailed(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t) for t in texts]
        return pd.DataFrame({
            "class": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            "minhashes": [minhashes(s).tobytes() if len(s) else b"" for s in sets],
            "shingles": [s.tobytes() for s in sets],
        })

    # The class is compared after the call: as a plain function it would be called again for that.
    return detailed.asNondeterministic()(text)


def _compare(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compare the classes of a tile; per class: documents linked and a root that links it to others.

    A tile holds one block of a bucket, or two blocks whose classes are only compared across.
    A pair that met in an earlier band is left to the bucket of that band.
    """
    tile = tile.sort_values("rep", kind="stable").reset_index(drop=True)
    ids, copies, block = tile["rep"].to_numpy(), tile["copies"].to_numpy(), tile["block"].to_numpy()
    values = np.stack([np.frombuffer(v, np.uint32) for v in tile["minhashes"]])
    across, band, fewest = tile["across"].iloc[0], tile["band"].iloc[0], fewest_equal(threshold, TOLERANCE)
    sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"]]
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum([0, *map(len, sets)])
    sizes = np.diff(ends)
    own = np.zeros(numbers.max() + 1, bool)
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i in range(len(ids) - 1):
        others = np.arange(i + 1, len(ids))
        if across:
            others = others[block[others] != block[i]]
        equal = np.zeros(len(others), np.int64)
        for k, least in enumerate(fewest):
            part = slice(k * STEP, (k + 1) * STEP)
            equal = equal + (values[others, part] == values[i, part]).sum(axis=1)
            others, equal = others[equal >= least], equal[equal >= least]
        if band and len(others):
            same = (values[others, : band * ROWS] == values[i, : band * ROWS]).reshape(len(others), band, ROWS)
            others = others[~same.all(axis=2).any(axis=1)]
        if not len(others):
            continue
        own[numbers[ends[i] : ends[i + 1]]] = True
        shared = np.array([np.count_nonzero(own[numbers[ends[j] : ends[j + 1]]]) for j in others])
        own[numbers[ends[i] : ends[i + 1]]] = False
        others = others[shared >= threshold * (sizes[others] + sizes[i] - shared)]
        links[i] += copies[others].sum()
        links[others] += copies[i]
        joined = np.unique(root[[i, *others]])
        root[np.isin(root, joined)] = joined[0]
    linked = links > 0
    return pd.DataFrame({"rep": ids[linked], "links": links[linked], "root": ids[root[linked]]})


def _buckets(classes: DataFrame) -> DataFrame:
    """The buckets in which two or more classes meet: ``band``, ``key``, ``members``.

    Of buckets with the same members, that of the first band is kept.
    """
    members = classes.select(F.xxhash64("class").alias("h"), F.posexplode("bands").alias("band", "key"))
    met = members.groupBy("band", "key").agg(
        F.count("*").alias("members"),
        # Sums that wrap around would fail, so the halves of the hashes are added.
        F.sum(F.shiftright("h", 32)).alias("high"), F.sum(F.col("h").bitwiseAND(0xFFFFFFFF)).alias("low"),
    ).where("members > 1")
    first = F.min(F.struct("band", "key")).alias("first")
    return met.groupBy("members", "high", "low").agg(first).select("first.band", "first.key", "members")


def _tiles(classes: DataFrame) -> DataFrame:
    """The classes of each bucket, dealt into tiles that compare every pair of a bucket once."""
    members = classes.select("class", "rep", "copies", F.posexplode("bands").alias("band", "key"))
    met = members.join(small(checkpoint(_buckets(classes))), ["band", "key"])
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    met = met.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select(
        "class", "rep", "copies", "band", "key", "block", (F.col("block") != F.col("other")).alias("across"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )


def connected(edges: DataFrame) -> DataFrame:
    """The component of every id in ``edges`` (``a``, ``b``): ``id``, ``component``, its least id.

    Each round links all neighbours of an id to the least of them, first the larger ones and
    then the smaller ones, until every component is a star.  Rounds grow with the logarithm of
    a component's length.
    """
    def fingerprint(stars: DataFrame):
        return stars.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)))).first()

    stars = checkpoint(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = fingerprint(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        to_least = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = checkpoint(to_least.unionByName(least.withColumnRenamed("m", "b")).distinct())
        after = fingerprint(stars)
        if after == state:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = after


def similar_documents(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id``, ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of five-word shingles
    (letter case and punctuation aside) is at least ``threshold``.  ``n_links`` counts the other rows
    linked to a document, copies included.  ``class_id`` is the least id among the
    documents that links connect to it.

    A text with fewer than five words has one shingle.  A text that is null or has no word is linked to
    none.  Rows that share an id are in one class.  A row without an id counts as a link, and has a
    class only if a copy of its text has an id.
    """
    prepare(docs.sparkSession)
    sketches = checkpoint(docs.select("doc_id", _sketch("text").alias("s")).select("doc_id", "s.*"))
    known = sketches.where("class IS NOT NULL")
    classes = known.groupBy("class").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.min("bands").alias("bands"))
    classes = checkpoint(classes)
    tiles = checkpoint(_tiles(classes.where("rep IS NOT NULL")))
    wanted = checkpoint(tiles.select(F.col("rep").alias("doc_id"), F.col("class").alias("_class")).distinct())
    details = docs.select("doc_id", "text").join(small(wanted), "doc_id").select("_class", _details("text").alias("d"))
    details = details.where("_class = d.class").groupBy("_class").agg(F.first("d").alias("d"))
    details = details.select(F.col("_class").alias("class"), "d.minhashes", "d.shingles")
    found = (
        tiles.join(details, "class").groupBy("band", "key", "low", "high")
        .applyInPandas(lambda tile: _compare(tile, threshold), "rep long, links long, root long")
    )
    found = checkpoint(found.groupBy("rep", "root").agg(F.sum("links").alias("links")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    grouped = connected(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    named = (
        classes.select("class", "rep", "copies")
        .join(links, "rep", "left").join(grouped.withColumnRenamed("id", "rep"), "rep", "left")
        .select(
            "class", F.coalesce("component", "rep").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    return sketches.select("doc_id", "class").join(named, "class", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
