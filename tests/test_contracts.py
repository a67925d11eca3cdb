"""The contract gate refuses tables with the wrong shape or broken constraints,
and the star build publishes every table once the sources are clean."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rentstar.plans import build, checks, star
from rentstar.plans.contracts import ContractError, check_schema

from . import fixtures


def test_schema_check_refuses_renamed_or_retyped_columns(spark):
    src = fixtures.all_sources(spark)
    hosts = star.dim_hosts(src["listings"])
    check_schema(hosts, "dim_hosts")
    with pytest.raises(ContractError, match="columns"):
        check_schema(hosts.withColumnRenamed("host_name", "name"), "dim_hosts")
    with pytest.raises(ContractError, match="host_id is int"):
        check_schema(hosts.withColumn("host_id", F.col("host_id").cast("int")), "dim_hosts")


def test_constraint_checks_find_planted_faults(spark):
    src = fixtures.all_sources(spark)
    hosts = star.dim_hosts(src["listings"])
    # Invented faults: a repeated host row and a listing pointing at a missing host.
    broken_hosts = hosts.unionByName(hosts.limit(1))
    listings_dim = star.dim_listings(src["listings"], src["calendar"], src["generated_reviews"]).withColumn(
        "host_key", F.when(F.col("listing_id") == 4, F.md5(F.lit("nobody"))).otherwise(F.col("host_key"))
    )
    report = checks.contract_report({"dim_hosts": broken_hosts, "dim_listings": listings_dim})
    failed = {(r.table_name, r.column_name, r.check_name) for r in report.filter("NOT passed").collect()}
    assert ("dim_hosts", "host_key", "unique") in failed
    assert ("dim_hosts", "host_id", "unique") in failed
    assert ("dim_listings", "host_key", "relationships") in failed


def test_build_publishes_all_tables(spark):
    root = tempfile.mkdtemp(prefix="rentstar-build-")
    src = fixtures.all_sources(spark)
    # The invented listings hold a NULL id and a NULL host, which the star drops.
    result = {r.table_name: r.row_count for r in build.build_star_schema(spark, src, root).collect()}
    assert result == {
        "dim_dates": 729,
        "dim_hosts": 3,
        "dim_neighborhoods": 2,
        "dim_listings": 5,
        "fct_listings_daily": 16,
        "mart_monthly_revenue": 4,
        "mart_max_stay": 3,
    }
    assert sorted(os.listdir(root)) == sorted(result)


def test_build_stops_at_the_first_failing_table(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="rentstar-build-")
    src = fixtures.all_sources(spark)
    real = build.star_builders

    def corrupted(*args, **kwargs):
        builders = real(*args, **kwargs)
        good = builders["mart_monthly_revenue"]
        # An invented fault: every mart row delivered twice breaks its unique key.
        builders["mart_monthly_revenue"] = lambda: good().unionByName(good())
        return builders

    monkeypatch.setattr(build, "star_builders", corrupted)
    with pytest.raises(ContractError, match="mart_monthly_revenue refused"):
        build.build_star_schema(spark, src, root)
    published = set(os.listdir(root))
    assert {"dim_dates", "dim_hosts", "dim_neighborhoods", "dim_listings", "fct_listings_daily"} <= published
    assert "mart_monthly_revenue" not in published and "mart_max_stay" not in published


def test_reruns_leave_one_identical_copy(spark):
    root = tempfile.mkdtemp(prefix="rentstar-rerun-")
    src = fixtures.all_sources(spark)
    first = {r.table_name: (r.rows_read, r.rows_written) for r in build.ingest_raw_sources(spark, src, root).collect()}
    again = {r.table_name: (r.rows_read, r.rows_written) for r in build.ingest_raw_sources(spark, src, root).collect()}
    assert first == again and all(a == b for a, b in first.values())

    build.build_star_schema(spark, src, root)
    before = spark.read.parquet(os.path.join(root, "fct_listings_daily")).drop("updated_at").collect()
    build.build_star_schema(spark, src, root)
    after = spark.read.parquet(os.path.join(root, "fct_listings_daily")).drop("updated_at").collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after)) and len(after) == 16
