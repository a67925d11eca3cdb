"""A Merkle manifest: one digest for a whole dataset, and for every row a proof that it is part of it.

The rows of a group (such as a language) are the leaves of a tree in the order of a key.  Each run of ``fan_out`` nodes
becomes a parent, the digest of their digests, until one node remains: the group's subroot.  The subroots, in the order
of their groups, make the root in the same way.

A level is built by joining its nodes with themselves: a node finds its siblings by their places, which follow from its
own, and the first node of each run then writes the parent.  So no task ever holds a group.

A proof is a text with one part for each level from leaf to root: the siblings before the node, a dot, those after it and a slash.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import session
from .common import prepare, small

# Levels with at most so many nodes, and proofs for them (some kilobytes each), are broadcast.
SMALL_LEVEL = 4096

# The bits of ``monotonically_increasing_id`` that number the rows of a partition.
ROW_BITS = 33


def digest_of(*columns: Column | str) -> Column:
    """The SHA-256, in lower-case hex, of values each written as its UTF-8 byte count, a colon and the value, or ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    levels = F.filter(F.split(proof, "/"), lambda level: level != "")

    def parent(node: Column, level: Column) -> Column:
        return F.sha2(F.concat(F.substring_index(level, ".", 1), node, F.substring_index(level, ".", -1)), 256)

    return F.aggregate(levels, F.col(leaf) if isinstance(leaf, str) else leaf, parent)


def digest_of_proof(proof: Column | str) -> Column:
    """The SHA-256 of a proof's siblings from leaf to root."""
    return F.sha2(F.translate(proof, "./", ""), 256)


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to a table of its own in the shared checkpoint folder, and read from there.

    A checkpoint would carry what the planner inferred about all levels before, which soon takes it minutes.
    """
    path = f"{session.checkpoint_root(df.sparkSession)}/manifest-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (``tree``, ``key``, ``node``, ``row``) with their ``place`` in their tree by key, and its ``size``.

    Rows are sorted over all partitions; a partition then adds the number of the tree's rows in those before it.
    """
    order = ["tree", "key", "node", "id"]
    # The id deals out rows that are equal in all else.
    rows = _stored(rows.withColumn("id", F.monotonically_increasing_id()))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = _stored(rows.select("tree", "node", "row", F.monotonically_increasing_id().alias("at")))
    part = F.shiftright("at", ROW_BITS).alias("part")
    parts = rows.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = _stored(parts.select("tree", "part", (F.col("first") - F.coalesce(before, F.lit(0))).alias("start"), F.sum("n").over(tree).alias("size")))
    placed = rows.withColumn("part", part).join(small(parts), ["tree", "part"])
    return placed.select("tree", (F.col("at") - F.col("start")).alias("place"), "size", "node", "row")


def _few(df: DataFrame, most_rows: int) -> DataFrame:
    return F.broadcast(df) if most_rows <= SMALL_LEVEL else df


def _with_siblings(nodes: DataFrame, fan_out: int, most_rows: int) -> DataFrame:
    """``nodes`` with the siblings ``before`` and ``after`` them in their runs."""
    slot = F.col("place") % fan_out
    others = nodes.select("tree", "place", "node")
    for k in range(1, fan_out):
        sibling = F.col("place").bitwiseXOR(F.lit(1)) if fan_out == 2 else F.col("place") - slot + (slot + k) % fan_out
        found = others.toDF("tree", f"place_{k}", f"node_{k}")
        nodes = nodes.withColumn(f"place_{k}", sibling).join(_few(found, most_rows), ["tree", f"place_{k}"], "left")
    wraps = [slot + k >= fan_out for k in range(1, fan_out)]
    sides = [F.concat(*[F.coalesce(F.when(w if first else ~w, F.col(f"node_{k}")), F.lit("")) for k, w in enumerate(wraps, 1)]) for first in (True, False)]
    return nodes.select("tree", "place", "size", "node", "row", sides[0].alias("before"), sides[1].alias("after"))


def _grow(leaves: DataFrame, fan_out: int) -> tuple[DataFrame, DataFrame]:
    """The ``proof`` of every leaf (``tree``, ``row``) within its tree, and the trees' roots (``tree``, ``node``)."""
    leaves = _stored(_placed(leaves))
    known = leaves.agg(F.count("*").alias("rows"), F.count_if(F.col("place") == 0).alias("trees"), F.max("size").alias("size")).first()
    nodes, size, most_rows, levels = leaves, known.size or 0, known.rows, []
    while True:
        levels.append((_stored(_with_siblings(nodes, fan_out, most_rows)) if size > 1 else nodes.select("*", F.lit("").alias("before"), F.lit("").alias("after")), most_rows))
        if size <= 1:
            break
        nodes = levels[-1][0].where((F.col("size") > 1) & (F.col("place") % fan_out == 0)).select(
            "tree", (F.col("place") / fan_out).cast("long").alias("place"), F.ceil(F.col("size") / fan_out).alias("size"),
            F.sha2(F.concat("node", "after"), 256).alias("node"), F.lit(None).cast(leaves.schema["row"].dataType).alias("row"),
        )
        size, most_rows = -(-size // fan_out), most_rows // fan_out + known.trees

    roots = reduce(DataFrame.unionByName, [level.where("size = 1").select("tree", "node") for level, _ in levels])
    own = F.when(F.col("size") > 1, F.concat("before", F.lit("."), "after", F.lit("/"))).otherwise("")
    proofs, rows_above = None, 0
    for level, most_rows in reversed(levels):
        level = level.select("tree", "place", "row", own.alias("proof"))
        if proofs is not None:
            above = _stored(proofs.select("tree", F.col("place").alias("parent"), F.col("proof").alias("above")))
            level = level.withColumn("parent", F.expr(f"place div {fan_out}")).join(_few(above, rows_above), ["tree", "parent"], "left")
            level = level.select("tree", "place", "row", F.concat("proof", F.coalesce("above", F.lit(""))).alias("proof"))
        proofs, rows_above = level, most_rows
    return proofs.select("tree", "row", "proof"), roots


def prove(rows: DataFrame, group: str, key: str, leaf: str, fan_out: int = 2) -> DataFrame:
    """``rows`` with the ``subroot`` of their ``group``, the ``root`` of all, and the ``proof`` of each row's ``leaf`` digest.

    Groups are ordered as text by their UTF-8 bytes and keys ascending, nulls first; rows with the same key are ordered by their
    digests, so repeated rows are leaves of their own.  A row alone in its group is the subroot itself.  Columns named like
    the three new ones are replaced.  An empty table gives no rows.
    """
    prepare(rows.sparkSession)
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "root", "proof")]
    # The names of groups with a mark before them, so that null comes before an empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.struct(*kept).alias("row"))
    proofs, subroots = _grow(leaves, fan_out)
    tops = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node", F.struct("tree", "node").alias("row"))
    upper, root = _grow(tops, fan_out)
    found = root.first()
    upper = _stored(upper.select("row.tree", F.col("row.node").alias("subroot"), F.col("proof").alias("above")))
    return proofs.join(small(upper, SMALL_LEVEL), "tree").select(
        "row.*", "subroot", F.lit(found and found.node).cast("string").alias("root"), F.concat("proof", "above").alias("proof")
    )
