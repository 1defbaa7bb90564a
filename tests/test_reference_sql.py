"""Each job equals its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck, duck_rows, same_rows, spark_rows
from sightings import jobs
from sightings.operators import (
    deliveries,
    duplicates,
    history,
    lookups,
    merge,
    migration,
    monitoring,
    pages,
    parcels,
    quality,
    refresh,
    timetable,
)
from sightings.plans import json_refresh, member_log
from sightings.sources import payloads, tables
from sightings.streaming import jobs as streaming_jobs
from sightings.streaming import landing

CASES = [
    ("duplicate_values", jobs.duplicate_values, quality.DUPLICATE_VALUES_SQL, False),
    ("duplicate_rows", jobs.duplicate_rows, quality.DUPLICATE_ROWS_SQL, True),
    ("duplicate_min_ids", jobs.duplicate_min_ids, quality.DUPLICATE_MIN_IDS_SQL, False),
    ("dedupe_keep_min", jobs.dedupe_keep_min, quality.DEDUPE_KEEP_MIN_SQL, False),
    ("keep_duplicate_heads", jobs.keep_duplicate_heads, quality.KEEP_DUPLICATE_HEADS_SQL, False),
    ("ordered_scan", jobs.ordered_scan, quality.ORDERED_SCAN_SQL, True),
    ("short_values", jobs.short_values, quality.SHORT_VALUES_SQL, False),
    ("drop_short_values", jobs.drop_short_values, quality.DROP_SHORT_VALUES_SQL, False),
    ("orphan_rows", jobs.orphan_rows, quality.ORPHAN_ROWS_SQL, False),
    ("members_per_group", jobs.members_per_group, quality.MEMBERS_PER_GROUP_SQL, False),
    ("groups_without_members", jobs.groups_without_members, quality.GROUPS_WITHOUT_MEMBERS_SQL, False),
    ("group_name_mismatch", jobs.group_name_mismatch, quality.GROUP_NAME_MISMATCH_SQL, False),
    ("compose_address", jobs.compose_address, parcels.COMPOSE_ADDRESS_SQL, False),
    ("stale_groups", jobs.stale_groups, refresh.STALE_GROUPS_SQL, False),
    ("refresh_backlog", jobs.refresh_backlog, refresh.REFRESH_BACKLOG_SQL, False),
    ("capture_failures", jobs.capture_failures, pages.CAPTURE_FAILURES_SQL, False),
    ("json_listing_rows", jobs.json_listing_rows, payloads.JSON_LISTING_ROWS_SQL, False),
    ("json_nested_rows", jobs.json_nested_rows, payloads.JSON_NESTED_ROWS_SQL, False),
    ("json_lookup_rows", jobs.json_lookup_rows, payloads.JSON_LOOKUP_ROWS_SQL, False),
    ("response_triage", jobs.response_triage, payloads.RESPONSE_TRIAGE_SQL, False),
    ("response_volume_by_day", jobs.response_volume_by_day, monitoring.RESPONSE_VOLUME_BY_DAY_SQL, False),
    ("lookup_misses", jobs.lookup_misses, lookups.LOOKUP_MISSES_SQL, False),
    ("upsert_groups", jobs.upsert_groups, merge.UPSERT_GROUPS_SQL, False),
    ("upsert_members", jobs.upsert_members, merge.UPSERT_MEMBERS_SQL, False),
    ("mark_refreshed", jobs.mark_refreshed, merge.MARK_REFRESHED_SQL, False),
    ("failing_groups", jobs.failing_groups, refresh.FAILING_GROUPS_SQL, False),
    ("latest_listing", jobs.latest_listing, refresh.LATEST_LISTING_SQL, False),
    ("groups_left_listing", jobs.groups_left_listing, refresh.GROUPS_LEFT_LISTING_SQL, False),
    ("atomic_group_filter", jobs.atomic_group_filter, refresh.ATOMIC_GROUP_FILTER_SQL, False),
    ("lookup_accounts_merge", jobs.lookup_accounts_merge, lookups.LOOKUP_ACCOUNTS_MERGE_SQL, False),
    ("lookup_account_conflicts", jobs.lookup_account_conflicts, lookups.LOOKUP_ACCOUNT_CONFLICTS_SQL, False),
    ("quarantine_bad_bodies", jobs.quarantine_bad_bodies, payloads.QUARANTINE_BAD_BODIES_SQL, False),
    ("response_dedupe", jobs.response_dedupe, payloads.RESPONSE_DEDUPE_SQL, False),
    ("normalized_duplicate_addresses", jobs.normalized_duplicate_addresses, quality.NORMALIZED_DUPLICATE_ADDRESSES_SQL, False),
    ("cross_path_member_diff", jobs.cross_path_member_diff, quality.CROSS_PATH_MEMBER_DIFF_SQL, False),
    ("constraint_violations", jobs.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL, False),
    ("unmatched_parcels", jobs.unmatched_parcels, parcels.UNMATCHED_PARCELS_SQL, False),
    ("request_worklist", jobs.request_worklist, parcels.REQUEST_WORKLIST_SQL, False),
    ("member_group_moves", jobs.member_group_moves, history.MEMBER_GROUP_MOVES_SQL, False),
    ("address_changes", jobs.address_changes, history.ADDRESS_CHANGES_SQL, False),
    ("members_as_of", jobs.members_as_of, history.MEMBERS_AS_OF_SQL, False),
    ("new_members_by_week", jobs.new_members_by_week, history.NEW_MEMBERS_BY_WEEK_SQL, False),
    ("vanished_members", jobs.vanished_members, history.VANISHED_MEMBERS_SQL, False),
    ("localize_utc", jobs.localize_utc, pages.LOCALIZE_UTC_SQL, False),
    ("typed_table_io", jobs.typed_table_io, tables.TYPED_TABLE_IO_SQL, False),
    ("response_outcomes", jobs.response_outcomes, json_refresh.RESPONSE_OUTCOMES_SQL, False),
    ("json_refresh_cycle", jobs.json_refresh_cycle, json_refresh.JSON_REFRESH_CYCLE_SQL, False),
    ("schedule_changes", jobs.schedule_changes, history.SCHEDULE_CHANGES_SQL, False),
    ("streaming_outcome_counts", jobs.streaming_outcome_counts, streaming_jobs.STREAMING_OUTCOME_COUNTS_SQL, False),
    ("streaming_member_merge", jobs.streaming_member_merge, streaming_jobs.STREAMING_MEMBER_MERGE_SQL, False),
    ("member_address_history", jobs.member_address_history, history.MEMBER_ADDRESS_HISTORY_SQL, False),
    ("current_timetable", jobs.current_timetable, timetable.CURRENT_TIMETABLE_SQL, False),
    ("page_history_migration", jobs.page_history_migration, migration.PAGE_HISTORY_MIGRATION_SQL, False),
    ("delivery_lateness", jobs.delivery_lateness, deliveries.DELIVERY_LATENESS_SQL, False),
    ("streaming_response_landing", jobs.streaming_response_landing, landing.STREAMING_RESPONSE_LANDING_SQL, False),
    ("parcel_irrigation_status", jobs.parcel_irrigation_status, parcels.PARCEL_IRRIGATION_STATUS_SQL, False),
    ("group_refresh_latency", jobs.group_refresh_latency, refresh.GROUP_REFRESH_LATENCY_SQL, False),
    ("member_merge_log", jobs.member_merge_log, member_log.MEMBER_MERGE_LOG_SQL, False),
    ("duplicate_address_changes", jobs.duplicate_address_changes, duplicates.DUPLICATE_ADDRESS_CHANGES_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, sql, ordered):
    got = spark_rows(job(spark, data_dir(scale)))
    want = duck_rows(duck(scale), sql)
    assert len(got) == len(want), name
    assert same_rows(got, want, ordered), name
