"""Job entry points: each takes a SparkSession and the folder holding the tables
(`<root>/<name>.parquet`) and returns the job's result as a DataFrame.

Jobs that persist tables write them under a fresh folder in the session's shared work root
(`spark.checkpoint.dir`) unless `out_dir` is given, and return what they read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightings import schemas
from sightings.operators import deliveries, duplicates, history, lookups, migration, monitoring, pages, parcels, quality, refresh, sites, timetable
from sightings.operators.merge import accepted_member_rows, mark_refreshed as _mark, upsert_groups as _upsert_groups
from sightings.operators.merge import touch_members as _touch, upsert_members as _upsert_members
from sightings.operators.merge import upsert_page_groups as _upsert_page_groups
from sightings.plans import html_refresh, json_backfill, json_refresh, member_log, page_backfill
from sightings.session import new_output_dir
from sightings.sources import pages as page_src
from sightings.sources import payloads
from sightings.sources.landed import Tables
from sightings.sources.tables import RunLog, read_table, table_exists, write_table
from sightings.streaming.landing import stream_response_landing
from sightings.streaming.jobs import stream_capture_merge, stream_member_merge, stream_outcome_counts

UTC = dt.timezone.utc
# The first weekly JSON refresh; run R starts 7(R-1) days later.
FIRST_JSON_RUN_AT = dt.datetime(2026, 1, 5, 2, 0, tzinfo=UTC)
# Reference time of the stored state snapshots.
STATE_AT = dt.datetime(2026, 1, 5, 0, 0, tzinfo=UTC)
# Moment for the point-in-time member table.
AS_OF = dt.datetime(2026, 2, 15, 0, 0, tzinfo=UTC)
SCHEDULE_BASE = "https://host.invalid/schedule/subdivision"
SEARCH_BASE = "https://host.invalid/customer/address/search"
JSON_RUNS = range(1, 17)
PAGE_RUNS = range(1, 5)

REQUIRED = {
    "subdivision": ("id", "name", "first_seen_at", "last_seen_at"),
    "address": ("id", "address", "first_seen_at", "last_seen_at"),
    "subdivisions": ("subdivision_id", "name", "first_seen_at", "last_seen_at"),
    "addresses": ("address_id", "subdivision_id", "address", "first_seen_at", "last_seen_at"),
}
KEYS = {"subdivision": "id", "address": "id", "subdivisions": "subdivision_id", "addresses": "address_id"}


def json_run_time(run_id: int) -> dt.datetime:
    return FIRST_JSON_RUN_AT + dt.timedelta(days=7 * (run_id - 1))


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Flattening and triage of landed responses.


def json_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    return payloads.json_listing_rows(_t(spark, root).responses())


def json_nested_rows(spark: SparkSession, root: str) -> DataFrame:
    return payloads.json_nested_rows(_t(spark, root).responses())


def json_lookup_rows(spark: SparkSession, root: str) -> DataFrame:
    return payloads.json_lookup_rows(_t(spark, root).responses())


def response_triage(spark: SparkSession, root: str) -> DataFrame:
    return payloads.response_triage(_t(spark, root).responses())


def quarantine_bad_bodies(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    path = f"{out_dir or new_output_dir(spark, 'quarantine')}/quarantine"
    write_table(payloads.quarantine_bad_bodies(_t(spark, root).responses()), path)
    return spark.read.parquet(path)


def response_dedupe(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    path = f"{out_dir or new_output_dir(spark, 'landed')}/responses"
    landed = json_refresh.land_responses(_t(spark, root).responses(), path)
    return landed.select([f.name for f in schemas.RESPONSES.fields])


def response_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.response_volume_by_day(_t(spark, root).responses())


# Page extraction and cleaning.


def html_option_rows(spark: SparkSession, root: str) -> DataFrame:
    return page_src.html_option_rows(_t(spark, root).captures())


def html_table_rows(spark: SparkSession, root: str) -> DataFrame:
    return page_src.html_table_rows(_t(spark, root).captures())


def browser_rendered_cells(spark: SparkSession, root: str) -> DataFrame:
    return page_src.browser_rendered_cells(_t(spark, root).captures())


def clean_options(spark: SparkSession, root: str) -> DataFrame:
    return pages.clean_options(page_src.html_option_rows(_t(spark, root).captures()))


def clean_cells(spark: SparkSession, root: str) -> DataFrame:
    return pages.clean_cells(page_src.html_table_rows(_t(spark, root).captures()))


def natural_key(spark: SparkSession, root: str) -> DataFrame:
    cells = pages.clean_cells(page_src.html_table_rows(_t(spark, root).captures()))
    return pages.natural_key(cells).select("seq", "pos", "group_id", "address", "address_id")


def option_id_fallbacks(spark: SparkSession, root: str) -> DataFrame:
    return pages.option_id_fallbacks(page_src.html_option_rows(_t(spark, root).captures()))


def capture_failures(spark: SparkSession, root: str) -> DataFrame:
    return pages.capture_failures(_t(spark, root).captures())


def localize_utc(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, root)
    log = RunLog(spark, out_dir or new_output_dir(spark, "localize_utc"))
    if 1 not in log.completed():
        write_table(pages.localize_utc(t.subdivisions_stored()), log.table_path(1, "subdivisions"))
        write_table(pages.localize_utc(t.addresses_stored()), log.table_path(1, "addresses"))
        log.commit(1, ["subdivisions", "addresses"])
    return log.read(1, "addresses", schemas.ADDRESSES)


def page_history_migration(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the migrated member table, and the page addresses that match no member beside it."""
    t = _t(spark, root)
    out = out_dir or new_output_dir(spark, "migration")
    sources = (t.address(), pages.localize_utc(t.addresses_stored()), t.subdivision())
    write_table(migration.memberless_addresses(*sources), f"{out}/memberless")
    write_table(migration.migrated_members(*sources), f"{out}/members")
    return read_table(spark, f"{out}/members", schemas.ADDRESS)


# Merges.


def upsert_groups(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _upsert_groups(t.subdivision(), payloads.json_listing_rows(t.responses(), distinct=False))


def upsert_members(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _upsert_members(t.address(), payloads.schedule_member_rows(t.responses(), distinct=False))


def _done_responses(responses: DataFrame) -> DataFrame:
    triage = payloads.response_triage(responses.where(F.col("kind") == payloads.SCHEDULE), distinct=False)
    return triage.where(F.col("outcome").isin(payloads.OK, payloads.EMPTY)).select("request_key", "observed_at")


def mark_refreshed(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _mark(t.subdivision(), _done_responses(t.responses()))


def upsert_page_groups(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    options = pages.clean_options(page_src.html_option_rows(t.captures()))
    return _upsert_page_groups(pages.localize_utc(t.subdivisions_stored()), options)


def touch_members(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    keys = pages.natural_key(pages.clean_cells(page_src.html_table_rows(t.captures())))
    return _touch(pages.localize_utc(t.addresses_stored()), keys.where(F.col("address_id").isNotNull()))


def members_as_of(spark: SparkSession, root: str, at: dt.datetime = AS_OF) -> DataFrame:
    t = _t(spark, root)
    responses = t.responses().where(F.col("observed_at") <= F.lit(at))
    return _upsert_members(t.address(), payloads.schedule_member_rows(responses, distinct=False))


def lookup_accounts_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    path = f"{out_dir or new_output_dir(spark, 'accounts')}/accounts"
    rows = payloads.json_lookup_rows(_t(spark, root).responses())
    write_table(lookups.lookup_accounts_merge(rows), path)
    return read_table(spark, path, schemas.ACCOUNTS)


def typed_table_io(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    log = RunLog(spark, out_dir or new_output_dir(spark, "typed_table_io"))
    if 1 not in log.completed():
        write_table(_t(spark, root).subdivision(), log.table_path(1, "subdivision"))
        log.commit(1, ["subdivision"])
    return log.read(1, "subdivision", schemas.SUBDIVISION)


# Refresh selection and per-group application.


def stale_groups(spark: SparkSession, root: str, now: dt.datetime = STATE_AT) -> DataFrame:
    return refresh.stale_groups(_t(spark, root).subdivision(), now)


def refresh_backlog(spark: SparkSession, root: str, now: dt.datetime = STATE_AT) -> DataFrame:
    return refresh.refresh_backlog(_t(spark, root).subdivision(), now)


def atomic_group_filter(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    responses = t.responses()
    known = refresh.known_group_ids(t.subdivision(), payloads.json_listing_rows(responses, distinct=False))
    return payloads.explode_members(refresh.atomic_group_filter(_ok_schedules(responses), known)).drop("doc_has_null")


def _ok_schedules(responses: DataFrame) -> DataFrame:
    return payloads.parse_schedules(responses).where(F.col("outcome") == payloads.OK)


def _run_one_inputs(t: Tables, run_id: int) -> DataFrame:
    return t.responses().where(F.col("run_id") == run_id)


def response_outcomes(spark: SparkSession, root: str, out_dir: str | None = None, run_id: int = 1) -> DataFrame:
    t = _t(spark, root)
    path = f"{out_dir or new_output_dir(spark, 'outcomes')}/outcomes"
    plan = json_refresh.refresh_plan(_run_one_inputs(t, run_id), t.subdivision(), t.address(), json_run_time(run_id))
    try:
        write_table(plan.outcomes, path)
    finally:
        plan.release()
    return read_table(spark, path, schemas.OUTCOMES)


def json_refresh_cycle(spark: SparkSession, root: str, out_dir: str | None = None, run_id: int = 1) -> DataFrame:
    t = _t(spark, root)
    out = out_dir or new_output_dir(spark, "json_refresh")
    tables = json_refresh.run_json_refresh(
        spark, _run_one_inputs(t, run_id), t.subdivision(), t.address(), run_id=run_id, now=json_run_time(run_id), out_dir=out
    )
    return tables.members


def json_refresh_replay(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, root)
    out = out_dir or new_output_dir(spark, "json_replay")
    landed = json_refresh.landed_once(t.responses(), out)
    tables = json_backfill.backfill_json_refresh(
        spark, landed, t.subdivision(), t.address(), runs=list(JSON_RUNS), now_of=json_run_time, out_dir=out
    )
    return tables.members


def member_merge_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, root)
    return member_log.log_member_merges(spark, t.responses(), t.address(), out_dir or new_output_dir(spark, "member_log"))


def duplicate_address_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the changes of each run, and the duplicated addresses after each run beside them."""
    t = _t(spark, root)
    out = out_dir or new_output_dir(spark, "duplicates")
    runs = [r.run_id for r in t.responses().select("run_id").distinct().orderBy("run_id").collect()]
    write_table(duplicates.count_changes(t.address(), member_log.run_batches(t.responses())), f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    if runs:
        duplicates.duplicates_after_runs(t.address(), changes, runs).write.partitionBy("run_id").parquet(f"{out}/duplicates")
    return duplicates.duplicate_changes(changes)


def refresh_restart(spark: SparkSession, root: str, out_dir: str | None = None, run_id: int = 1) -> DataFrame:
    """Run (or resume) one JSON refresh in `out_dir`; an interrupted attempt left there is
    detected by its missing log row and completed from the same inputs."""
    return json_refresh_cycle(spark, root, out_dir=out_dir, run_id=run_id)


def html_refresh_cycle(spark: SparkSession, root: str, out_dir: str | None = None, run_id: int = 1) -> DataFrame:
    t = _t(spark, root)
    out = out_dir or new_output_dir(spark, "page_refresh")
    tables = html_refresh.run_page_refresh(
        spark,
        t.captures().where(F.col("run_id") == run_id),
        t.subdivisions_stored(),
        t.addresses_stored(),
        run_id=run_id,
        out_dir=out,
    )
    return tables.addresses


def html_refresh_replay(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, root)
    out = out_dir or new_output_dir(spark, "page_replay")
    tables = page_backfill.backfill_page_refresh(
        spark, t.captures(), t.subdivisions_stored(), t.addresses_stored(), runs=list(PAGE_RUNS), out_dir=out
    )
    return tables.addresses


def run_summary(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    run = _t(spark, root).captures().where(F.col("run_id") == run_id)
    listed = pages.clean_options(page_src.html_option_rows(run)).select("id").distinct()
    cells = pages.clean_cells(page_src.html_table_rows(run))
    return pages.run_summary(listed, pages.addresses_per_group(run, cells))


def failing_groups(spark: SparkSession, root: str) -> DataFrame:
    responses = _t(spark, root).responses().where(F.col("kind") == payloads.SCHEDULE)
    return refresh.failing_groups(payloads.response_triage(responses, carry=["run_id", "status"]))


def group_refresh_latency(spark: SparkSession, root: str) -> DataFrame:
    responses = _t(spark, root).responses()
    schedules = responses.where(F.col("kind") == payloads.SCHEDULE)
    return refresh.group_refresh_latency(responses, payloads.response_triage(schedules, distinct=False, carry=["run_id"]))


def current_timetable(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    responses = t.responses()
    parsed = payloads.parse_schedules(responses, schemas.TIMED_MEMBER)
    return timetable.current_timetable(parsed, t.subdivision(), payloads.json_listing_rows(responses, distinct=False))


def delivery_lateness(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return deliveries.delivery_lateness(t.deliveries(), t.responses())


def latest_listing(spark: SparkSession, root: str) -> DataFrame:
    return refresh.latest_listing(_listing_with_run(_t(spark, root).responses()))


def _listing_with_run(responses: DataFrame) -> DataFrame:
    return payloads.json_listing_rows(responses, distinct=False, carry=["run_id"])


def groups_left_listing(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return refresh.groups_left_listing(t.subdivision(), _listing_with_run(t.responses()))


def vanished_members(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    responses = t.responses()
    members = _upsert_members(t.address(), payloads.schedule_member_rows(responses, distinct=False))
    groups = _mark(t.subdivision(), _done_responses(responses))
    return refresh.vanished_members(members, groups)


# History.


def _sightings(t: Tables) -> DataFrame:
    rows = accepted_member_rows(payloads.schedule_member_rows(t.responses()))
    return history.member_sightings(t.address(), rows)


def member_group_moves(spark: SparkSession, root: str) -> DataFrame:
    return history.member_group_moves(_sightings(_t(spark, root)))


def address_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.address_changes(_sightings(_t(spark, root)))


def member_address_history(spark: SparkSession, root: str) -> DataFrame:
    rows = payloads.schedule_member_rows(_t(spark, root).responses())
    return history.member_address_history(accepted_member_rows(rows))


def schedule_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    responses = t.responses()
    known = refresh.known_group_ids(t.subdivision(), payloads.json_listing_rows(responses, distinct=False))
    accepted = payloads.explode_members(refresh.atomic_group_filter(_ok_schedules(responses), known))
    return history.schedule_changes(accepted)


def new_members_by_week(spark: SparkSession, root: str) -> DataFrame:
    return history.new_members_by_week(upsert_members(spark, root))


# Address-search results.


def lookup_account_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return lookups.lookup_account_conflicts(payloads.json_lookup_rows(_t(spark, root).responses()))


def lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    responses = _t(spark, root).responses().where(F.col("kind") == payloads.LOOKUP)
    return lookups.lookup_misses(payloads.response_triage(responses, carry=["status"]))


# Member-table quality.


def short_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.short_values(_t(spark, root).address())


def drop_short_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.drop_short_values(_t(spark, root).address())


def duplicate_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_values(_t(spark, root).address())


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_rows(_t(spark, root).address())


def duplicate_min_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_min_ids(_t(spark, root).address())


def dedupe_keep_min(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedupe_keep_min(_t(spark, root).address())


def keep_duplicate_heads(spark: SparkSession, root: str) -> DataFrame:
    return quality.keep_duplicate_heads(_t(spark, root).address())


def ordered_scan(spark: SparkSession, root: str) -> DataFrame:
    return quality.ordered_scan(_t(spark, root).address())


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.orphan_rows(t.address(), t.subdivision())


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    tables = {
        "subdivision": t.subdivision(),
        "address": t.address(),
        "subdivisions": t.subdivisions_stored(),
        "addresses": t.addresses_stored(),
    }
    return quality.constraint_violations(tables, REQUIRED, KEYS)


def normalized_duplicate_addresses(spark: SparkSession, root: str) -> DataFrame:
    return quality.normalized_duplicate_addresses(_t(spark, root).address())


def members_per_group(spark: SparkSession, root: str) -> DataFrame:
    return quality.members_per_group(_t(spark, root).address())


def groups_without_members(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.groups_without_members(t.subdivision(), t.address())


def group_name_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.group_name_mismatch(t.subdivision(), t.subdivisions_stored())


def cross_path_member_diff(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.cross_path_member_diff(t.address(), t.addresses_stored())


def approx_distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.approx_distinct_addresses(_t(spark, root).address())


def group_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.group_size_quantiles(_t(spark, root).address())


def frequent_addresses(spark: SparkSession, root: str) -> DataFrame:
    members = _t(spark, root).address()
    return monitoring.frequent_addresses(members, members.count())


def response_size_quantiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes a summary per run and kind and answers every span of runs from them."""
    path = f"{out_dir or new_output_dir(spark, 'sizes')}/summaries"
    write_table(monitoring.response_size_summaries(_t(spark, root).responses()), path)
    return monitoring.size_quantiles(spark.read.parquet(path))


# Parcels.


def compose_address(spark: SparkSession, root: str) -> DataFrame:
    return parcels.compose_address(_t(spark, root).parcel())


def address_preview(spark: SparkSession, root: str) -> DataFrame:
    return parcels.address_preview(_t(spark, root).parcel())


def unmatched_parcels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return parcels.unmatched_parcels(t.parcel(), t.address())


def request_worklist(spark: SparkSession, root: str, now: dt.datetime = STATE_AT) -> DataFrame:
    t = _t(spark, root)
    return parcels.request_worklist(t.subdivision(), t.parcel(), now, SCHEDULE_BASE, SEARCH_BASE)


def parcel_member_match(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """With `out_dir`, the address text of each parcel is written there, which leads from all parcels to their matches."""
    t = _t(spark, root)
    if out_dir:
        write_table(parcels.compose_address(t.parcel()).withColumnRenamed("address", "parcel_address"), f"{out_dir}/parcels")
    return parcels.parcel_member_match(t.parcel(), t.address(), payloads.json_lookup_rows(t.responses()))


def parcel_irrigation_status(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the status of each parcel, and the totals per ZIP and status beside it."""
    t = _t(spark, root)
    out = out_dir or new_output_dir(spark, "irrigation")
    write_table(parcels.irrigation_status(t.parcel(), payloads.parse_lookups(t.responses())), f"{out}/parcels")
    statuses = spark.read.parquet(f"{out}/parcels")
    write_table(parcels.irrigation_coverage(statuses), f"{out}/coverage")
    return statuses


def member_site_match(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sites.member_site_match(t.address(), t.sites())


def irrigation_reach(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the sites with the groups that serve them first."""
    t = _t(spark, root)
    path = f"{out_dir or new_output_dir(spark, 'reach')}/served_sites"
    write_table(sites.served_sites(t.address(), t.sites()), path)
    return sites.irrigation_reach(spark.read.parquet(path))


# Streaming.


def streaming_member_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, root)
    out = out_dir or new_output_dir(spark, "stream_members")
    return stream_member_merge(spark, t.path("responses"), t.address(), out)


def streaming_capture_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, root)
    out = out_dir or new_output_dir(spark, "stream_captures")
    return stream_capture_merge(spark, t.path("captures"), t.addresses_stored(), out)


def streaming_outcome_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "stream_counts")
    return stream_outcome_counts(spark, _t(spark, root).path("responses"), out)


def streaming_response_landing(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, root)
    return stream_response_landing(spark, t.path("deliveries"), t.responses(), out_dir or new_output_dir(spark, "stream_landing"))
