"""Every job returns its documented columns, in order, with their Spark types."""

from __future__ import annotations

import pytest

from conftest import data_dir
from sightings import jobs

# Output columns of each job, as "name type" pairs in order.
COLUMNS = {
    "address_changes": "member_id string, old_address string, new_address string, changed_at timestamp, seq bigint, pos int, same_norm boolean",
    "address_preview": "apn string, address string",
    "approx_distinct_addresses": "subdivision_id string, n_distinct bigint",
    "atomic_group_filter": "seq bigint, request_key string, pos int, member_id string, subdivision_id string, address string, observed_at timestamp",
    "capture_failures": "run_id bigint, group_id string, n_attempts bigint",
    "clean_cells": "seq bigint, run_id bigint, group_id string, pos int, address string, observed_at timestamp",
    "clean_options": "seq bigint, run_id bigint, pos int, id string, name string, observed_at timestamp",
    "compose_address": "apn string, address string",
    "constraint_violations": "table_name string, column_name string, check string, n bigint",
    "cross_path_member_diff": "address_id string, side string",
    "dedupe_keep_min": "id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "drop_short_values": "id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "duplicate_min_ids": "address string, min_id string, n bigint",
    "duplicate_rows": "id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "duplicate_values": "address string, n bigint",
    "failing_groups": "run_id bigint, group_id string, n_attempts bigint, last_status int",
    "frequent_addresses": "address string, n bigint",
    "group_name_mismatch": "id string, json_name string, html_name string",
    "group_size_quantiles": "q double, size bigint",
    "groups_left_listing": "id string, last_listed_at timestamp",
    "groups_without_members": "id string, name string, last_scraped_at timestamp",
    "html_option_rows": "seq bigint, run_id bigint, pos int, text string, value string, observed_at timestamp",
    "html_refresh_cycle": "address_id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "html_refresh_replay": "address_id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "html_table_rows": "seq bigint, run_id bigint, group_id string, pos int, text string, observed_at timestamp",
    "json_listing_rows": "seq bigint, pos int, id string, name string, observed_at timestamp",
    "json_lookup_rows": "seq bigint, searched string, account string, complete_address string, subdivision_id string, observed_at timestamp",
    "json_nested_rows": "seq bigint, request_key string, pos int, member_id string, subdivision_id string, address string, observed_at timestamp",
    "json_refresh_cycle": "id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "json_refresh_replay": "id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "keep_duplicate_heads": "id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "latest_listing": "id string, name string",
    "localize_utc": "address_id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "lookup_account_conflicts": "account string, n_addresses bigint, n_groups bigint",
    "lookup_accounts_merge": "account string, complete_address string, subdivision_id string, searched string, first_seen_at timestamp, last_seen_at timestamp, n_lookups bigint",
    "lookup_misses": "searched string, n_attempts bigint, n_not_found bigint, last_observed_at timestamp",
    "mark_refreshed": "id string, name string, first_seen_at timestamp, last_seen_at timestamp, last_scraped_at timestamp",
    "member_group_moves": "member_id string, from_group string, to_group string, moved_at timestamp, seq bigint, pos int",
    "members_as_of": "id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "members_per_group": "subdivision_id string, n_members bigint, n_addresses bigint",
    "natural_key": "seq bigint, pos int, group_id string, address string, address_id string",
    "new_members_by_week": "week_start date, n_new bigint",
    "normalized_duplicate_addresses": "norm_address string, n_rows bigint, n_spellings bigint, spellings array<string>",
    "option_id_fallbacks": "id string, fallback string, n_options bigint, first_run bigint, last_run bigint",
    "ordered_scan": "id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "orphan_rows": "id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "quarantine_bad_bodies": "seq bigint, kind string, request_key string, observed_at timestamp, body string",
    "refresh_backlog": "status string, n bigint",
    "refresh_restart": "id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "request_worklist": "kind string, request_key string, url string",
    "response_dedupe": "seq bigint, run_id bigint, kind string, request_key string, status int, body string, observed_at timestamp",
    "response_outcomes": "seq bigint, group_id string, outcome string, reason string, n_rows bigint",
    "response_triage": "seq bigint, kind string, request_key string, observed_at timestamp, outcome string",
    "response_volume_by_day": "day date, kind string, status int, n bigint, body_bytes bigint",
    "run_summary": "successful bigint, failed bigint, total_addresses bigint",
    "schedule_changes": "group_id string, seq bigint, observed_at timestamp, member_id string, change string",
    "short_values": "id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "stale_groups": "id string, name string",
    "streaming_capture_merge": "address_id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "streaming_member_merge": "id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "streaming_outcome_counts": "run_id bigint, kind string, outcome string, n bigint",
    "touch_members": "address_id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "typed_table_io": "id string, name string, first_seen_at timestamp, last_seen_at timestamp, last_scraped_at timestamp",
    "unmatched_parcels": "apn string, address string",
    "upsert_groups": "id string, name string, first_seen_at timestamp, last_seen_at timestamp, last_scraped_at timestamp",
    "upsert_members": "id string, subdivision_id string, address string, first_seen_at timestamp, last_seen_at timestamp",
    "upsert_page_groups": "subdivision_id string, name string, first_seen_at timestamp, last_seen_at timestamp",
    "vanished_members": "id string, subdivision_id string, last_seen_at timestamp, last_scraped_at timestamp",
}


def _columns(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_output_columns(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    want = COLUMNS[name].replace("bigint", "bigint")
    assert _columns(df) == want
    df.limit(1).collect()
