"""Data checks that return their findings as DataFrames.

Each check is a lazy aggregation yielding one row per check with the number
of failing values; an empty violation set means it passed.  Several not-null
checks on one table share one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ["column_name", "check_name", "failures"]


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: how many of its values are NULL (one scan for all)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return counts.select(
        F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, failures)")
    ).select("column_name", F.lit("not_null").alias("check_name"), F.col("failures").cast("bigint"))


def repeated_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values (all parts non-null) that occur in more than one row."""
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).filter("row_count > 1")


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the number of distinct non-null key values occurring more than once."""
    return repeated_keys(df, cols).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(",".join(cols)).alias("column_name"), F.lit("unique").alias("check_name"), "failures"
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """One row: the number of non-null values outside ``values``."""
    bad = F.col(col).isNotNull() & ~F.col(col).isin(list(values))
    return df.agg(F.count_if(bad).alias("failures")).select(
        F.lit(col).alias("column_name"), F.lit("accepted_values").alias("check_name"), "failures"
    )


def orphan_count(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """One row with ``orphans``: child rows whose non-null ``col`` has no ``key`` in ``parent``.

    The child's rows are counted per key first, so a key that owns many of them meets the
    parent as one row.
    """
    keys = parent.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    counts = child.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    missing = counts.join(keys, F.col(col) == F.col("_k"), "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans"))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """One row: child rows with a non-null key absent from the parent."""
    return orphan_count(child, col, parent, key).select(
        F.lit(col).alias("column_name"), F.lit("relationships").alias("check_name"), F.col("orphans").alias("failures")
    )


def labelled(result: DataFrame, **labels: str) -> DataFrame:
    """Prefix a check result with constant label columns."""
    return result.select(*[F.lit(v).alias(k) for k, v in labels.items()], *result.columns)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_passed(df: DataFrame) -> DataFrame:
    return df.withColumn("passed", F.col("failures") == 0)
