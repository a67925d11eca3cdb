"""Exact search for the vectors with the highest inner products.

Queries and vectors are packed into blocks.  Each pair of blocks is one tile: a matrix
product whose best scores per query are selected at once.  The tiles' lists are then
merged, on each task first and then per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import checkpoint, prepare

QUERY_BLOCK = 1024
VECTOR_BLOCK = 8192

# Sums of products below this are exact in doubles.
EXACT = 2.0**53


def scaled(vector: Column | str, factor: int = 64) -> Column:
    """A vector's components times ``factor``, rounded down; null if one is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def _packed(vectors: DataFrame, size: int, rows: int, name: str) -> DataFrame:
    """Blocks of about ``size`` vectors of one length: ``length``, ``name``, ``<name>_ids``, ``<name>_data``."""

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        data = np.stack(block["vector"].to_numpy()).astype(np.int64)
        return pd.DataFrame({
            "length": [block["length"].iloc[0]], name: [block["block"].iloc[0]],
            f"{name}_ids": [block["id"].to_numpy(np.int64).tobytes()], f"{name}_data": [data.tobytes()],
        })

    blocks = max(1, -(-rows // size))
    dealt = vectors.withColumns({"length": F.size("vector"), "block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")})
    schema = f"length int, {name} int, {name}_ids binary, {name}_data binary"
    return dealt.groupBy("length", "block").applyInPandas(pack, schema)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id; ``ids`` ascend."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.argsort(-scores[at], kind="stable")][:k]


def _tile(k: int):
    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tiles in batches:
            for tile in tiles.itertuples():
                query_ids, ids = (np.frombuffer(b, np.int64) for b in (tile.query_ids, tile.vector_ids))
                queries, vectors = (
                    np.frombuffer(b, np.int64).reshape(-1, tile.length) for b in (tile.query_data, tile.vector_data)
                )
                largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * tile.length
                if largest < EXACT:
                    queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
                products = queries @ vectors.T
                found = []
                for query, scores in zip(query_ids, products, strict=True):
                    others = np.flatnonzero(ids != query)
                    at = others[_best(scores[others], ids[others], k)]
                    found.append((np.full(len(at), query), ids[at], scores[at].astype(np.int64)))
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return select


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query its ``k`` best vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ``id`` and ``vector``, an array of integers; the score is their inner product, which must fit
    in 64 bits.  A query meets all vectors but those with its own id, and all of them are
    returned if they are fewer than ``k``.  Ties go to the smaller id.  Rows with a null id or
    vector take no part, repeated rows count once, and vectors of different lengths don't meet.
    """
    prepare(vectors.sparkSession)
    vectors, queries = (
        t.where("id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0").select("id", "vector").distinct() for t in (vectors, queries)
    )
    vectors, queries = checkpoint(vectors), checkpoint(queries)
    vector_rows, query_rows = vectors.count(), queries.count()
    left = _packed(queries, QUERY_BLOCK, query_rows, "query")
    right = _packed(vectors, VECTOR_BLOCK, vector_rows, "vector")
    # Every block is sent to each tile that it takes part in.
    left = left.withColumn("vector", F.explode(F.sequence(F.lit(0), F.lit(max(0, (vector_rows - 1) // VECTOR_BLOCK)))))
    right = right.withColumn("query", F.explode(F.sequence(F.lit(0), F.lit(max(0, (query_rows - 1) // QUERY_BLOCK)))))
    tiles = left.join(right, ["length", "query", "vector"])
    lists = tiles.mapInPandas(_tile(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
