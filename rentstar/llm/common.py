"""Helpers that several corpus operators share."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session

SHINGLE_WORDS = 5

# Rows per Arrow batch: documents can be long, and a batch must fit in memory.
ARROW_ROWS = "500"

# A table of at most this many short rows (ids, hashes, counts) is broadcast.
SMALL_ROWS = 300_000

WORD = re.compile(r"\w+")


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings that the operators rely on."""
    session.prepare(spark, many_parts=False)
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", None) != ARROW_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` stored once in the shared checkpoint folder, its lineage cut."""
    session.checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """``df`` (already stored, with short rows), marked for broadcast if it has few rows.

    Beyond ``rows`` it is returned as it is, and the planner shuffles the join.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def words_of(text: str | None) -> list[str]:
    """The lower-cased words of a text, without punctuation."""
    return WORD.findall(text.lower()) if text else []


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _mixed(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` words, in text order.

    A text with fewer words has one shingle made of all of them; a text
    without words has none.
    """
    width = min(width, len(hashes))
    if not width:
        return hashes
    runs = len(hashes) - width + 1
    out = np.zeros(runs, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + runs]
    return _mixed(out)
