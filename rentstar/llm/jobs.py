"""The corpus operators applied to the tables of a folder.

Each job takes a Spark session and a folder that holds ``documents.parquet``,
``benchmark.parquet``, ``embeddings.parquet`` and ``pages.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from . import (
    decontaminate, html_text, jaccard_join, language, merkle, mixture, quality_rules, shards, spelling, suffix_tree, token_counts, top_k,
    warc,
)
from .common import checkpoint, read_table

# Of the documents, language identification holds back one in 4 and the language model one in 10.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
MODEL_FOLDS, MODEL_HELD_OUT = 10, 0


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document: its bits, and the bytes that the shard holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return shards.assign_shards(docs).select("doc_id", "n_bytes", "shard", "shard_bytes")


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def fit_languages(docs: DataFrame) -> language.LanguageModel:
    """A language model of the documents that aren't held back."""
    return language.fit(docs.where(F.coalesce(_fold(LANGUAGE_FOLDS) != LANGUAGE_HELD_OUT, F.lit(True))))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, folder, "documents")
    held_out = (_fold(LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT).alias("held_out")
    predicted = language.predict(fit_languages(docs), "text").alias("p")
    return docs.select("doc_id", held_out, predicted).select("doc_id", "held_out", "p.*")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token counts of every document, and where the token limit cuts it."""
    counted = token_counts.count_tokens("text").alias("c")
    docs = read_table(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    over = (F.col("c.n_tokens") > token_counts.TOKEN_LIMIT).alias("over_limit")
    return docs.select("doc_id", size, counted).select("doc_id", "n_bytes", "c.n_tokens", over, "c.kept_chars")


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document by a suffix tree and by word frequencies."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(MODEL_FOLDS) == MODEL_HELD_OUT
    return suffix_tree.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    taken = (F.col("copies") * F.col("size")).alias("taken")
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixture.mixed(docs).select("doc_id", "size", "source_size", "target", taken)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every 20th vector with all others."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), top_k.scaled("embedding").alias("vector"))
    return top_k.top_k(vectors, vectors.where("id % 20 = 0"), 20)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that every document is in, and its links."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, then find and read each by the capture index."""
    pages = read_table(spark, folder, "pages")
    root = f"{session.checkpoint_root(spark)}/captures-{uuid.uuid4().hex}"
    warc.write_archives(pages, f"{root}/archives")
    warc.build_index(spark, f"{root}/archives", f"{root}/index")
    captures = warc.find_captures(spark, f"{root}/index", pages.select("url"))
    return warc.read_captures(f"{root}/archives", captures).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    text = html_text.extract_text("html").alias("text")
    pages = read_table(spark, folder, "pages").select("page_id", "url", text)
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def group_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling variants among the frequent words of all documents."""
    return spelling.group_variants(read_table(spark, folder, "documents"))


def filter_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The text statistics of every document, and whether its quality keeps it."""
    return quality_rules.judge(read_table(spark, folder, "documents"))


def verify_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents by language, checked against rows of which some were changed.

    One row in seven is changed by adding one to its ``n_chars``, so its proof must fail.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    now = F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = docs.select("doc_id", "lang", merkle.digest_of(*docs.columns).alias("leaf"), merkle.digest_of("doc_id", "source", "lang", now, "text").alias("leaf_now"))
    return merkle.prove(leaves, "lang", "doc_id", "leaf").select(
        "doc_id", "leaf", "subroot", "root", merkle.digest_of_proof("proof").alias("proof_sha256"),
        merkle.fold("leaf_now", "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
