"""Streams stopped part-way and restarted end with the whole-table result."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from rentstar.plans import reference_sql
from rentstar.sources.raw import read_source, source_path
from rentstar.streaming import jobs as streaming

from .compare import assert_same, duck

PARTS = 4


def _split(src: str, name: str, out: str) -> list[str]:
    """Cut a source table into ordered Parquet files (arrival order = file order)."""
    table = pq.read_table(source_path(src, name))
    step = -(-table.num_rows // PARTS)
    os.makedirs(out, exist_ok=True)
    files = []
    for i in range(PARTS):
        f = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), f)
        files.append(f)
    return files


def _run_in_two_halves(spark, src, name, run, newest_first=False):
    scratch = tempfile.mkdtemp(prefix="rentstar-stream-")
    staged = _split(src, name, os.path.join(scratch, "staged"))
    if newest_first:
        staged.reverse()
    arrive = os.path.join(scratch, "arrive")
    os.makedirs(arrive)
    checkpoint, out = os.path.join(scratch, "checkpoint"), os.path.join(scratch, "out")
    for f in staged[: PARTS // 2]:
        shutil.copy(f, arrive)
    run(streaming.read_stream(spark, arrive, name, files_per_batch=1), checkpoint, out)
    # Restart: the rest of the files arrive, the same checkpoint resumes.
    for f in staged[PARTS // 2 :]:
        shutil.copy(f, arrive)
    return run(streaming.read_stream(spark, arrive, name, files_per_batch=1), checkpoint, out)


@pytest.fixture(scope="module")
def con(tiny_dir):
    return duck(tiny_dir)


@pytest.mark.parametrize(
    "job, source, runner",
    [
        ("stream_calendar_monthly_revenue", "calendar", streaming.run_calendar_monthly_revenue),
        ("stream_latest_amenities", "amenities_changelog", streaming.run_latest_amenities),
        ("stream_review_metrics", "generated_reviews", streaming.run_review_metrics),
        ("stream_changelog_hourly_syncs", "amenities_changelog", streaming.run_changelog_hourly_syncs),
    ],
)
def test_restarted_stream_matches_whole_table(spark, tiny_dir, con, job, source, runner):
    result = _run_in_two_halves(spark, tiny_dir, source, runner)
    assert_same(result, con, reference_sql.statement(job))


def test_restarted_fact_upserts_match_the_fact(spark, tiny_dir, con):
    changelog = read_source(spark, tiny_dir, "amenities_changelog")
    listings = read_source(spark, tiny_dir, "listings")

    def run(stream, checkpoint, out):
        return streaming.run_daily_fact_upserts(stream, changelog, listings, checkpoint, out)

    result = _run_in_two_halves(spark, tiny_dir, "calendar", run)
    assert_same(result, con, reference_sql.statement("fct_listings_daily"))


def test_late_versions_do_not_replace_newer_ones(spark, tiny_dir, con):
    """The scrapes arrive newest files first, with a stop half-way."""
    changelog = read_source(spark, tiny_dir, "amenities_changelog")
    listings = read_source(spark, tiny_dir, "listings")

    def run(stream, checkpoint, out):
        return streaming.run_fact_from_snapshots(stream, changelog, listings, checkpoint, out)

    result = _run_in_two_halves(spark, tiny_dir, "calendar_snapshots", run, newest_first=True)
    assert_same(result, con, reference_sql.statement("stream_fact_from_calendar_snapshots"))
