"""Session settings the jobs rely on, and where they keep durable scratch data."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Changelog times carry no zone and are read as UTC wall-clock times; dates
# derived from them, and the timestamps the jobs return, must not shift with
# the machine's zone.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Amenity lists and calendars take ten to fifty times their compressed size in
    # memory, so a task gets less of a file than by default.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Shuffled calendar days take many times their compressed size while they are
    # sorted and grouped, so parts are put together only up to a small size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
    # Upper-casing long amenity lists dominates the flag computation; Java's
    # Unicode case mapping is about twice as fast as ICU's here.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Spark puts small parts of a shuffle together but never cuts a large one that has to
# stay whole.  So shuffles of listing-days start in at least this many parts; with few
# ``spark.sql.shuffle.partitions`` a task's memory would grow as the tables do.
FIRST_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
LEAST_PARTS = 400


def prepare(spark: SparkSession, many_parts: bool = True) -> SparkSession:
    """Pin the session settings that the jobs' semantics depend on.

    Without ``many_parts`` shuffles start in as many parts as the session itself says."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    too_few = many_parts and int(spark.conf.get("spark.sql.shuffle.partitions")) < LEAST_PARTS
    parts = spark.conf.get(FIRST_PARTS, None)
    if too_few and parts is None:
        spark.conf.set(FIRST_PARTS, str(LEAST_PARTS))
    elif not too_few and parts == str(LEAST_PARTS):
        spark.conf.unset(FIRST_PARTS)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A session without one (a test or a laptop) gets a fresh folder under the
    warehouse directory, which the session also owns.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = os.path.join(strip_scheme(warehouse), "_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def strip_scheme(path: str) -> str:
    """A local path from a ``file:`` URI; other paths unchanged."""
    return path[len("file:"):] if path.startswith("file:") else path
