"""Every lazily planned job stays in the JVM and pairs no rows blindly."""

from __future__ import annotations

import pytest

from rentstar import jobs
from rentstar.__main__ import job_names
from rentstar.plans import star
from rentstar.streaming import jobs as streaming

from . import fixtures

# Jobs that write tables or run streams before returning are covered elsewhere.
EAGER = {
    "build_star_schema",
    "publish_reports_from_star",
    "ingest_raw_sources",
    "publish_fact_partitioned_by_month",
    "dim_hosts",
    "dim_neighborhoods",
    "dim_listings",
    "fct_listings_daily",
    "mart_monthly_revenue",
    "mart_max_stay",
    "enforce_output_contracts",
    "run_all_declared_tests",
}
LAZY = [n for n in job_names() if n not in EAGER and not n.startswith("stream_")]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_python_or_pairing(spark, tiny_dir, name):
    plan = getattr(jobs, name)(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def _text_shuffles(df) -> int:
    """How many shuffles carried amenity lists while ``df`` was computed."""
    df.collect()
    found, nodes = 0, [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.getClass().getSimpleName().endswith("QueryStageExec"):
            nodes.append(node.plan())
            continue
        if node.nodeName() == "Exchange" and "amenities" in node.schema().catalogString():
            found += 1
        if node.nodeName() != "ReusedExchange":
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_flags_and_hourly_counts_shuffle_no_texts(spark):
    assert _text_shuffles(star.daily_change_flags(fixtures.changelog(spark))) == 0
    assert _text_shuffles(streaming.changelog_hourly_syncs(fixtures.changelog(spark))) == 0


def test_flags_that_repeat_are_not_shuffled_with_every_batch(spark):
    lists = ["[]", "[]", '["Wifi"]', '["Wifi", "Sauna"]', None, "[]"]
    rows = [(1, f"2021-01-0{day} 10:00:00", text) for day, text in enumerate(lists, 1)]
    changelog = spark.createDataFrame([*rows, (2, "2021-01-02 10:00:00", "[]")], "listing_id long, change_at string, amenities string")
    switches = star.flag_switches(star.daily_change_flags(changelog)).collect()
    assert sorted((r.listing_id, r.change_day.day) for r in switches) == [(1, 1), (1, 3), (1, 5), (1, 6), (2, 2)]
