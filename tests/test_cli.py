"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

import pytest

from rentstar.__main__ import job_names, main


def test_lists_jobs():
    names = job_names()
    assert "q1_amenity_revenue_share" in names and "build_star_schema" in names
    assert "tables_root" not in names and "source_stream_path" not in names


def test_runs_a_job_into_parquet(spark, tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="rentstar-cli-"), "q2")
    assert main(["q2_neighborhood_price_change", tiny_dir, out]) == 0
    assert spark.read.parquet(out).columns == ["neighborhood", "avg_price_increase", "listing_count"]


def test_sets_parameters_of_a_job(spark, tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="rentstar-cli-"), "top")
    assert main(["top_hosts_by_revenue", tiny_dir, out, "--set", "k=3"]) == 0
    assert spark.read.parquet(out).count() == 3
    with pytest.raises(SystemExit, match="no parameter colour"):
        main(["top_hosts_by_revenue", tiny_dir, "--set", "colour=red"])
