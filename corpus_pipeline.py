"""Prepare a corpus for training, stage by stage.

The documents are filtered by language, freed of near copies and of benchmark items, mixed
to target weights and cut into shards.  ``run`` applies the stages to the ``documents``
table of a folder and stores what each stage keeps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentstar import session
from rentstar.llm import decontaminate, jaccard_join, jobs, language, mixture, shards
from rentstar.llm.common import checkpoint, prepare, read_table, small


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language can be told, with that language in ``lang``."""
    prepare(spark)
    predicted = language.predict(jobs.fit_languages(docs), "text").alias("_language")
    told = docs.select("*", predicted).where("_language.known")
    return told.withColumn("lang", F.col("_language.lang_pred")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the least id, of each group of similar ones.

    Rows without an id stay, as no group can name them.  Of rows that share an id one stays.
    """
    groups = checkpoint(jaccard_join.similar_documents(docs))
    copies = checkpoint(groups.where("doc_id <> class_id").select("doc_id").distinct())
    repeated = checkpoint(groups.where("doc_id = class_id").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    kept = docs.join(small(copies), "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    once = kept.join(small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(small(repeated), "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    prepare(spark)
    return mixture.mix(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name the shard of every document, and lay the documents of a shard together."""
    prepare(spark)
    return shards.assign_shards(docs).hint("rebalance", "shard")


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents of a folder, each to what the one before has stored."""
    docs = read_table(spark, folder, "documents")
    root = f"{session.checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
