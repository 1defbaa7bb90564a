"""Physical plans: only equi-joins, and Python only where pages are parsed or rows are
ordered per key (both Arrow-batched); no row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import data_dir
from sightings import jobs

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython")
ARROW_PYTHON = "PythonMapInArrow"
PARSES_PAGES_OR_ORDERS = {
    "html_option_rows", "html_table_rows", "browser_rendered_cells", "clean_options", "clean_cells",
    "natural_key", "option_id_fallbacks", "upsert_page_groups", "touch_members", "run_summary",
    "member_group_moves", "address_changes", "schedule_changes", "member_address_history",
}
NOT_LAZY = {
    "json_refresh_cycle", "json_refresh_replay", "refresh_restart", "html_refresh_cycle", "html_refresh_replay",
    "streaming_member_merge", "streaming_capture_merge", "streaming_outcome_counts", "typed_table_io",
    "localize_utc", "lookup_accounts_merge", "quarantine_bad_bodies", "response_dedupe", "member_merge_log",
    "streaming_response_landing", "page_history_migration", "parcel_irrigation_status", "duplicate_address_changes",
    "response_size_quantiles", "response_outcomes",
}
NAMES = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
    and n not in NOT_LAZY and n != "json_run_time"
)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)
    if ARROW_PYTHON in plan:
        assert name in PARSES_PAGES_OR_ORDERS, name


READS_BODIES = [
    "json_listing_rows", "json_nested_rows", "json_lookup_rows", "response_triage", "upsert_members", "mark_refreshed",
    "members_as_of", "vanished_members", "atomic_group_filter", "failing_groups", "parcel_member_match",
]


@pytest.mark.parametrize("name", READS_BODIES)
def test_bodies_are_parsed_once_per_scan(spark, name):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        getattr(jobs, name)(spark, data_dir("sf0.001")).explain(True)
    optimized = out.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    scans = sum("Relation" in line and "body" in line for line in optimized.splitlines())
    assert 0 < optimized.count("parseJson") <= scans


def test_responses_are_not_sorted_as_they_are_read(spark):
    """Sorting what a task reads, or whole responses by their group, takes memory in proportion to the bodies."""
    plan = _plan(jobs.json_nested_rows(spark, data_dir("sf0.001")))
    assert plan.rfind("Sort [") < plan.rfind("Exchange")  # deeper steps come later
    plan = _plan(jobs.atomic_group_filter(spark, data_dir("sf0.001")))
    assert "ShuffledHashJoin [subdivision_id" in plan and "SortMergeJoin" not in plan
