"""The training-data pipeline over a small corpus."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_keeps_what_it_should(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir).persist()
        counts.append(docs.count())
        if name != "shards":
            assert docs.columns == columns
    told, single, clean, mixed, sharded = counts[1:]
    assert counts[0] == told > single > clean and sharded == mixed > clean
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs.select(*columns).limit(0), small_dir).count()
