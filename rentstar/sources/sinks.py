"""Publishing results: session views and tables stored as Parquet.

Writes go through Spark's commit protocol, so a stopped write leaves only
hidden temporary files and an overwrite rerun produces exactly one complete
copy.  Partitioned tables replace only the partitions present in the new rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import top_row_per_key


# Long texts that differ little take about a quarter of what Spark's default codec needs.
CODEC = "zstd"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` for the rest of the session."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table stored at ``path`` with ``df`` and return the stored rows.

    With ``partition_by`` the table holds one folder per partition value and
    only the partitions present in ``df`` are replaced (dynamic overwrite).
    """
    spark = df.sparkSession
    writer = df.write.format("parquet").mode("overwrite").option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.save(path)
    return spark.read.parquet(path)


def _table_exists(spark, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def merge_into(
    rows: DataFrame, path: str, keys: list[str], partition_by: str, newest_by: list[str] | None = None
) -> None:
    """Upsert ``rows`` into the table at ``path`` by ``keys``: a stored row
    with the same key is replaced, a new key is inserted, nothing is deleted.
    With ``newest_by`` the row that is greatest in those columns stays, stored or new.

    The table is stored one folder per ``partition_by`` value (a column of
    ``rows`` that is a function of the key), and only the folders ``rows``
    touch are read and rewritten.  ``rows`` must hold one row per key.

    The merged rows are first stored beside the table, under ``<path>_merges``,
    and stay there until its folders are replaced.  If a merge stops while it replaces
    them, the next one starts by doing that again, so no row is lost.  One merge
    at a time may run on a table.
    """
    spark = rows.sparkSession
    from .. import session as rs_session

    rs_session.checkpoint_root(spark)
    new = rows.checkpoint(eager=True)
    finish_stopped_merges(spark, path, partition_by)
    merged = new
    if _table_exists(spark, path):
        # As many values as folders, so Spark reads these folders only and shuffles no others.
        parts = [r[0] for r in new.select(partition_by).distinct().collect()]
        stored = spark.read.parquet(path)
        stored = stored.withColumn(partition_by, stored[partition_by].cast(new.schema[partition_by].dataType))
        touched = stored.filter(F.col(partition_by).isin(parts))
        arriving = new.select(*stored.columns)
        if newest_by:
            merged = top_row_per_key(touched.unionByName(arriving), keys, [F.desc(c) for c in newest_by])
        else:
            merged = touched.join(new.select(*keys), keys, "left_anti").unionByName(arriving)
    waiting = f"{path}_merges/{uuid.uuid4().hex}"
    merged.write.option("compression", CODEC).parquet(waiting)
    _replace_folders(spark, path, waiting, partition_by)
    files, _ = _file_system(spark, path)
    for own in (waiting, waiting + DONE):
        files.delete(_file_system(spark, own)[1], True)


# Marks merged rows that are in the table.
DONE = ".done"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _replace_folders(spark: SparkSession, path: str, waiting: str, partition_by: str) -> None:
    publish_table(spark.read.parquet(waiting), path, partition_by=[partition_by])
    files, done = _file_system(spark, waiting + DONE)
    files.create(done).close()


def finish_stopped_merges(spark: SparkSession, path: str, partition_by: str) -> None:
    """Replace the folders of a merge that stored all its rows but stopped before they were in place."""
    files, log = _file_system(spark, f"{path}_merges")
    if not files.exists(log):
        return
    for entry in files.listStatus(log):
        waiting = entry.getPath().toString()
        stored = files.exists(_file_system(spark, f"{waiting}/_SUCCESS")[1])
        if stored and not files.exists(_file_system(spark, waiting + DONE)[1]):
            _replace_folders(spark, path, waiting, partition_by)
