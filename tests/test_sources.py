"""Source readers: declared schemas are enforced, CSV quoting is kept whole."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rentstar.sources import sinks
from rentstar.sources.raw import SourceSchemaError, read_csv_source, read_source

from .conftest import data_dir


def test_source_with_missing_or_retyped_column_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="rentstar-src-")
    reviews = spark.read.parquet(os.path.join(data_dir("sf0.001"), "generated_reviews.parquet"))
    reviews.drop("review_date").write.parquet(os.path.join(folder, "generated_reviews.parquet"))
    with pytest.raises(SourceSchemaError, match="missing column review_date"):
        read_source(spark, folder, "generated_reviews")
    other = tempfile.mkdtemp(prefix="rentstar-src-")
    reviews.withColumn("review_score", F.col("review_score").cast("string")).write.parquet(
        os.path.join(other, "generated_reviews.parquet")
    )
    with pytest.raises(SourceSchemaError, match="review_score is string"):
        read_source(spark, other, "generated_reviews")


def test_csv_keeps_quoted_json_lists_and_empty_strings(spark):
    folder = tempfile.mkdtemp(prefix="rentstar-csv-")
    # Invented changelog rows: a list with commas and quotes, a multi-line
    # value, an empty quoted field ('') and an empty unquoted field (NULL).
    lines = [
        "listing_id,change_at,amenities",
        '1,"2021-01-01 10:00:00","[""Wifi"", ""Fast wifi, 512 Mbps""]"',
        '2,"2021-01-02 10:00:00","[""Line one\nline two""]"',
        '3,"2021-01-03 10:00:00",""',
        "4,,",
    ]
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = {r.listing_id: r for r in read_csv_source(spark, folder, "amenities_changelog").collect()}
    assert rows[1].amenities == '["Wifi", "Fast wifi, 512 Mbps"]'
    assert rows[2].amenities == '["Line one\nline two"]'
    assert rows[3].amenities == "" and rows[4].amenities is None and rows[4].change_at is None


def test_month_publishing_replaces_only_the_months_written(spark):
    from rentstar import jobs
    from rentstar.plans import build

    fact = jobs._fact(spark, data_dir("sf0.001")).drop("updated_at")
    path = os.path.join(tempfile.mkdtemp(prefix="rentstar-months-"), "fact")
    first = {r.month: r.row_count for r in build.publish_by_month(fact, path).collect()}
    july = fact.filter("date >= DATE'2021-07-01' AND date < DATE'2021-08-01'")
    # Rewrite one month with only its first week.
    written = build.publish_by_month(july.filter("date < DATE'2021-07-08'"), path).collect()
    assert [r.month.isoformat() for r in written] == ["2021-07-01"]
    after = {r.month: r.n for r in build.read_by_month(spark, path).groupBy("month").agg(F.count("*").alias("n")).collect()}
    for month, n in first.items():
        if month.isoformat() == "2021-07-01":
            assert after[month] == july.filter("date < DATE'2021-07-08'").count() < n
        else:
            assert after[month] == n


def test_a_merge_that_stops_while_it_replaces_folders_loses_nothing(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"

    def rows(ids, value):
        return spark.createDataFrame([(i, i % 2, value) for i in ids], "id long, part int, value string")

    sinks.merge_into(rows(range(10), "old"), path, ["id"], "part")
    publish = sinks.publish_table

    def stops_halfway(df, table, partition_by=None):
        # As between the two steps of an overwrite: the old folder is gone, the new one not yet there.
        os.rename(f"{table}/part=1", f"{tmp_path}/gone")
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "publish_table", stops_halfway)
    with pytest.raises(RuntimeError, match="stopped"):
        sinks.merge_into(rows([1, 11], "new"), path, ["id"], "part")
    monkeypatch.setattr(sinks, "publish_table", publish)
    sinks.merge_into(rows([2], "newer"), path, ["id"], "part")
    got = {r.id: r.value for r in spark.read.parquet(path).collect()}
    assert got == {**dict.fromkeys(range(10), "old"), 1: "new", 11: "new", 2: "newer"}


def test_a_merge_reads_only_the_folders_that_it_touches(spark, tmp_path):
    path = f"{tmp_path}/table"
    rows = spark.createDataFrame([(i, i % 3, "old") for i in range(9)], "id long, part int, value string")
    sinks.merge_into(rows, path, ["id"], "part")
    # Made up for the test: a file that can't be read, in a folder without new rows.
    for file in (tmp_path / "table" / "part=2").glob("*.parquet"):
        file.write_bytes(b"not a table")
    sinks.merge_into(spark.createDataFrame([(0, 0, "new"), (10, 1, "new")], rows.schema), path, ["id"], "part")
    got = {r.id: r.value for r in spark.read.parquet(path).filter("part < 2").collect()}
    assert got == {0: "new", 1: "old", 3: "old", 4: "old", 6: "old", 7: "old", 10: "new"}
