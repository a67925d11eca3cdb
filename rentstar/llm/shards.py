"""Extendible hashing: cut a corpus into shards that each fit a byte limit.

Rows are placed by the leading bits of a hash.  A directory maps bit prefixes
to shards, and only a prefix that holds too many bytes is split on another
bit, so shards stay between about half the limit and the limit however the
corpus grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import checkpoint, small

SHARD_BYTES = 32 << 20

# Bits by which the cells of one counting pass refine the prefixes they split.
STEP_BITS = 12
HASH_BITS = 60


def _prefix(bits: int) -> Column:
    return F.substring("bits", 1, bits)


def directory(rows: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The shards of ``rows`` (``bits`` text of HASH_BITS, ``n_bytes``): one row per shard.

    Returns ``shard`` (the bit prefix), ``depth``, ``shard_rows``,
    ``shard_bytes`` and ``largest`` (its largest row).  Each pass counts bytes per
    cell, a prefix STEP_BITS longer than the last one, sums the cells up the
    tree and keeps the shortest prefixes that fit.  Cells that still hold
    too much go on to the next pass.  Rows with the same hash can't be
    separated: a prefix of full length is a shard whatever its size.
    """
    found = None
    open_rows, depth = rows, 0
    while True:
        last = min(depth + STEP_BITS, HASH_BITS)
        cells = open_rows.groupBy(_prefix(last).alias("cell")).agg(
            F.sum("n_bytes").alias("b"), F.count("*").alias("n"), F.max("n_bytes").alias("m")
        )
        levels = F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("depth")
        tree = (
            cells.select("*", levels)
            .groupBy("depth", F.expr("substring(cell, 1, depth)").alias("shard"))
            .agg(F.sum("b").alias("shard_bytes"), F.sum("n").alias("shard_rows"), F.max("m").alias("largest"))
        )
        tree = checkpoint(tree)
        full = (F.col("shard_bytes") > limit) & (F.col("shard_rows") > 1)
        splits = tree.where(full & (F.col("depth") < last)).select(
            F.explode(F.array(F.concat("shard", F.lit("0")), F.concat("shard", F.lit("1")))).alias("shard")
        )
        # A child of a split prefix is a shard if it fits; the root has no parent.
        leaves = tree.where(~full if last < HASH_BITS else ~full | (F.col("depth") == HASH_BITS))
        top = leaves.where(F.col("depth") == depth) if depth == 0 else leaves.limit(0)
        leaves = leaves.join(splits, "shard", "left_semi").unionByName(top)
        found = leaves if found is None else found.unionByName(leaves)
        if last == HASH_BITS:
            return found
        crowded = checkpoint(tree.where(full & (F.col("depth") == last)).select(F.col("shard").alias("cell")))
        if crowded.isEmpty():
            return found
        open_rows = open_rows.join(small(crowded), _prefix(last) == F.col("cell"), "left_semi")
        depth = last


def _cells(shards: DataFrame, limit: int, cell_bits: int) -> DataFrame:
    """The directory by prefixes of one length, each with the shards that it leads to.

    A shard with a shorter prefix fills several cells; shards with longer ones
    share a cell.
    """
    spare = f"greatest({cell_bits} - depth, 0)"
    below = F.expr(f"explode(sequence(0L, shiftleft(1L, {spare}) - 1))")
    tail = F.expr(f"if({spare} = 0, '', lpad(bin(below), {spare}, '0'))")
    per_page = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest("largest", F.lit(1))))
    leaf = F.struct("shard", "depth", "shard_bytes", per_page.alias("per_page"))
    return (
        shards.withColumn("below", below)
        .groupBy(F.substring(F.concat("shard", tail), 1, cell_bits).alias("_cell"))
        .agg(F.collect_list(leaf).alias("_leaves"))
    )


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with the shard of each row.

    Added columns (which replace columns of the same names): ``n_bytes``, the
    UTF-8 size of ``text`` (null: 0); ``shard``, the bits that name the shard
    (empty while everything fits in one), followed by ``+page`` on overflow pages;
    ``shard_bytes``, the bytes of the rows under those bits.

    A shard exceeds the limit only if it is one row that does so by itself.
    Rows are placed by ``doc_id`` and ``text`` (nulls included), so identical
    rows share a hash that no bit separates; where they outgrow a shard, they go to
    numbered overflow pages that each fit.  An empty table stays empty.
    """
    docs = docs.drop("n_bytes", "shard", "shard_bytes")
    # Two hashes: xxhash64 skips nulls, so null flags are hashed as well.
    h = F.xxhash64(F.col("doc_id"), F.col("text"), F.col("doc_id").isNull())
    bits = F.substring(F.lpad(F.bin(h), 64, "0"), 1, HASH_BITS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    placed = checkpoint(docs.select(bits.alias("bits"), size.alias("n_bytes")))
    shards = checkpoint(directory(placed, limit))
    cell_bits = min(HASH_BITS, max(shards.count(), 1).bit_length() + 2)
    out = docs.withColumns({"n_bytes": size, "_bits": bits, "_cell": F.substring(bits, 1, cell_bits)})
    out = out.join(small(checkpoint(_cells(shards, limit, cell_bits))), "_cell")
    out = out.withColumn("_leaf", F.expr("filter(_leaves, s -> startswith(_bits, s.shard))[0]"))
    leaf = {name: F.col(f"_leaf.{name}") for name in ("shard", "depth", "shard_bytes", "per_page")}
    crowded = (leaf["depth"] == HASH_BITS) & (leaf["shard_bytes"] > limit)
    page = F.floor(F.monotonically_increasing_id() / leaf["per_page"]).cast("string")
    shard = F.when(crowded, F.concat(leaf["shard"], F.lit("+"), page)).otherwise(leaf["shard"])
    return out.select(*docs.columns, "n_bytes", shard.alias("shard"), leaf["shard_bytes"].alias("shard_bytes"))


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` as Parquet with one folder for each shard."""
    laid = assign_shards(docs, limit).hint("rebalance", "shard")
    laid.write.mode("errorifexists").partitionBy("shard").parquet(path)
