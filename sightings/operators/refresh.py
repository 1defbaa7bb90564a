"""Refresh selection and per-group all-or-nothing application of schedule responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightings.sources.payloads import EMPTY, ERROR, OK

# One refresh period: exactly 168 hours, independent of daylight-saving changes.
WEEK = dt.timedelta(hours=168)
REJECTED = "rejected"


def utc(ts: dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values are taken as UTC."""
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def stale_groups(groups: DataFrame, now: dt.datetime, period: dt.timedelta = WEEK) -> DataFrame:
    """(id, name) of groups never refreshed or refreshed strictly more than `period` before now.

    The cutoff is a literal, so the filter reaches the Parquet scan.
    """
    cutoff = utc(now) - period
    due = F.col("last_scraped_at").isNull() | (F.col("last_scraped_at") < F.lit(cutoff))
    return groups.where(due).select("id", "name")


def refresh_backlog(groups: DataFrame, now: dt.datetime, period: dt.timedelta = WEEK) -> DataFrame:
    """Number of groups per status: 'never', 'stale' (older than now - period) or 'fresh'."""
    cutoff = utc(now) - period
    status = (
        F.when(F.col("last_scraped_at").isNull(), F.lit("never"))
        .when(F.col("last_scraped_at") < F.lit(cutoff), F.lit("stale"))
        .otherwise(F.lit("fresh"))
    )
    return groups.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))


def known_group_ids(groups: DataFrame, listing_rows: DataFrame | None = None) -> DataFrame:
    """Distinct ids of the group table plus ids named by listings: column `id`."""
    ids = groups.select("id")
    if listing_rows is not None:
        ids = ids.unionByName(listing_rows.where(F.col("id").isNotNull()).select("id"))
    return ids.distinct()


def atomic_group_filter(parsed: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Parsed schedule responses that pass as a whole (see `parse_schedules`).

    A response is rejected when any of its members has a NULL id or address or when the group its
    document names is not a known group. This is decided before any member row is made. `known_ids` holds
    each id once. Tasks keep their share of these ids in memory and let the responses pass, which are too large to sort.
    """
    whole = parsed.where(~F.col("doc_has_null") & F.col("details").isNotNull())
    ids = known_ids.select(F.col("id").alias("_known")).hint("shuffle_hash")
    named = whole.join(ids, F.col("subdivision_id") == F.col("_known"), "left")
    return named.where(F.col("subdivision_id").isNull() | F.col("_known").isNotNull()).drop("_known")


def response_outcomes(parsed: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Outcome of each considered schedule response: seq, group_id, outcome, reason, n_rows.

    `parsed` has one row per seq with request_key, its triage `outcome`, subdivision_id,
    doc_has_null and n_members. Error and empty keep their triage outcome; an ok response is
    'rejected' when a member has a NULL id or address or the document names an unknown group.
    n_rows counts the members of ok responses (repeats included) and is 0 otherwise.
    """
    ids = known_ids.distinct().select(F.col("id").alias("_known"))
    j = parsed.join(ids, F.col("subdivision_id") == F.col("_known"), "left")
    unknown = F.col("subdivision_id").isNotNull() & F.col("_known").isNull()
    outcome = (
        F.when(F.col("outcome") != OK, F.col("outcome"))
        .when(F.col("doc_has_null") | unknown, F.lit(REJECTED))
        .otherwise(F.lit(OK))
    )
    reason = (
        F.when(F.col("outcome") == ERROR, F.lit("fetch or decode failed"))
        .when(F.col("outcome") == EMPTY, F.lit("no members"))
        .when(F.col("doc_has_null"), F.lit("member with null id or address"))
        .when(unknown, F.lit("unknown group"))
    )
    return j.select(
        "seq",
        F.col("request_key").alias("group_id"),
        outcome.alias("outcome"),
        reason.alias("reason"),
        F.when(outcome == OK, F.greatest("n_members", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_rows"),
    )


def failing_groups(schedule_triage: DataFrame) -> DataFrame:
    """(run_id, group_id) pairs whose schedule responses all failed.

    Input: one row per schedule seq with run_id, request_key, status, observed_at, outcome.
    Output: run_id, group_id, n_attempts, last_status (of the latest (observed_at, seq)).
    """
    ok = F.col("outcome").isin(OK, EMPTY)
    return (
        schedule_triage.groupBy("run_id", F.col("request_key").alias("group_id"))
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.max_by("status", F.struct("observed_at", "seq")).alias("last_status"),
            F.max(ok).alias("_any_ok"),
        )
        .where(~F.col("_any_ok"))
        .drop("_any_ok")
    )


def group_refresh_latency(responses: DataFrame, schedule_triage: DataFrame) -> DataFrame:
    """Hours from a run's first response to each group's first successful schedule: run_id, group_id,
    first_success_at, hours. The last two are NULL for a group that every attempt of the run failed."""
    starts = responses.groupBy("run_id").agg(F.min("observed_at").alias("started_at"))
    success = F.when(F.col("outcome").isin(OK, EMPTY), F.col("observed_at"))
    first = schedule_triage.groupBy("run_id", F.col("request_key").alias("group_id")).agg(F.min(success).alias("first_success_at"))
    hours = (F.unix_micros("first_success_at") - F.unix_micros("started_at")) / F.lit(3_600_000_000)
    return first.join(starts, "run_id").select("run_id", "group_id", "first_success_at", hours.alias("hours"))


def latest_listing(listing_rows: DataFrame) -> DataFrame:
    """Groups named by a successful listing of the last run: id and name of the latest element.

    The last run is one aggregated row, joined by broadcast (its size is one row).
    """
    rows = listing_rows.where(F.col("id").isNotNull())
    last = listing_rows.agg(F.max("run_id").alias("run_id"))
    in_last = rows.join(F.broadcast(last), "run_id")
    return in_last.groupBy("id").agg(F.max_by("name", F.struct("observed_at", "seq", "pos")).alias("name"))


def groups_left_listing(groups: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """Known ids that the last run's listing no longer names: id, last_listed_at.

    An id is gone when the last run that listed it isn't the last run of all. Stored ids that no
    listing names have neither run nor time.
    """
    listed = listing_rows.where(F.col("id").isNotNull()).select("id", "run_id", "observed_at")
    known = (
        listed.unionByName(groups.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(F.max("run_id").alias("run_id"), F.max("observed_at").alias("last_listed_at"))
    )
    last = listing_rows.agg(F.max("run_id").alias("run_id"))
    return known.join(F.broadcast(last), "run_id", "left_anti").select("id", "last_listed_at")


def vanished_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members whose group was refreshed after the member was last seen.

    Columns: id, subdivision_id, last_seen_at, last_scraped_at. Members with a NULL or unknown
    group are excluded.
    """
    marks = groups.where(F.col("last_scraped_at").isNotNull()).select(
        F.col("id").alias("_gid"), "last_scraped_at"
    )
    j = members.join(marks, F.col("subdivision_id") == F.col("_gid"))
    return j.where(F.col("last_scraped_at") > F.col("last_seen_at")).select(
        "id", "subdivision_id", "last_seen_at", "last_scraped_at"
    )


# Reference SQL (DuckDB) for refresh selection at 2026-01-05 00:00 UTC (cutoff 168 hours before).
STALE_GROUPS_SQL = """
SELECT id, name FROM subdivision
WHERE last_scraped_at IS NULL OR last_scraped_at < TIMESTAMPTZ '2025-12-29 00:00:00+00'
"""
REFRESH_BACKLOG_SQL = """
SELECT CASE WHEN last_scraped_at IS NULL THEN 'never'
            WHEN last_scraped_at < TIMESTAMPTZ '2025-12-29 00:00:00+00' THEN 'stale'
            ELSE 'fresh' END AS status,
       count(*) AS n
FROM subdivision GROUP BY 1
"""

_SCHEDULE_OUTCOME = """
CASE WHEN status = 404 THEN 'empty'
     WHEN status <> 200 OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'error'
     WHEN coalesce(json_type(body, '$.scheduleDetails'), 'NULL') = 'NULL' THEN 'empty'
     WHEN json_type(body, '$.scheduleDetails') <> 'ARRAY' THEN 'error'
     WHEN json_array_length(body, '$.scheduleDetails') = 0 THEN 'empty'
     ELSE 'ok' END
"""
FAILING_GROUPS_SQL = f"""
SELECT run_id, request_key AS group_id, count(*) AS n_attempts, arg_max(status, (observed_at, seq)) AS last_status
FROM (SELECT DISTINCT * FROM responses WHERE kind = 'schedule')
GROUP BY run_id, request_key
HAVING NOT bool_or(({_SCHEDULE_OUTCOME}) IN ('ok', 'empty'))
"""
GROUP_REFRESH_LATENCY_SQL = f"""
WITH starts AS (SELECT run_id, min(observed_at) AS t FROM responses GROUP BY run_id),
firsts AS (
  SELECT run_id, request_key AS group_id, min(observed_at) FILTER (({_SCHEDULE_OUTCOME}) IN ('ok', 'empty')) AS first_success_at
  FROM responses WHERE kind = 'schedule' GROUP BY run_id, request_key
)
SELECT run_id, group_id, first_success_at, (epoch_us(first_success_at) - epoch_us(t)) / 3600000000 AS hours
FROM firsts JOIN starts USING (run_id)
"""
_LISTING_ROWS_WITH_RUN = """
SELECT DISTINCT r.seq, r.run_id, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$.id') AS id,
       json_extract_string(e.value, '$.name') AS name, r.observed_at
FROM (SELECT DISTINCT * FROM responses) r, json_each(r.body) e
WHERE r.kind = 'listing' AND r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'ARRAY'
"""
LATEST_LISTING_SQL = f"""
WITH l AS ({_LISTING_ROWS_WITH_RUN})
SELECT id, arg_max({{'v': name}}, (observed_at, seq, pos)).v AS name
FROM l WHERE id IS NOT NULL AND run_id = (SELECT max(run_id) FROM l)
GROUP BY id
"""
GROUPS_LEFT_LISTING_SQL = f"""
WITH l AS ({_LISTING_ROWS_WITH_RUN}),
cur AS (SELECT DISTINCT id FROM l WHERE id IS NOT NULL AND run_id = (SELECT max(run_id) FROM l)),
known AS (SELECT id FROM subdivision UNION SELECT id FROM l WHERE id IS NOT NULL)
SELECT k.id, (SELECT max(observed_at) FROM l WHERE l.id = k.id) AS last_listed_at
FROM known k WHERE k.id NOT IN (SELECT id FROM cur)
"""
ATOMIC_GROUP_FILTER_SQL = """
WITH rows AS (
  SELECT DISTINCT r.seq, r.request_key, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$.memberId') AS member_id,
         json_extract_string(r.body, '$.subdivisionId') AS subdivision_id,
         json_extract_string(e.value, '$.address') AS address, r.observed_at
  FROM (SELECT DISTINCT * FROM responses) r, json_each(r.body, '$.scheduleDetails') e
  WHERE r.kind = 'schedule' AND r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
    AND json_type(r.body, '$.scheduleDetails') = 'ARRAY'
),
known AS (
  SELECT id FROM subdivision
  UNION
  SELECT json_extract_string(e.value, '$.id') FROM (SELECT DISTINCT * FROM responses) r, json_each(r.body) e
  WHERE r.kind = 'listing' AND r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'ARRAY'
),
bad AS (
  SELECT seq FROM rows
  WHERE member_id IS NULL OR address IS NULL
     OR (subdivision_id IS NOT NULL AND subdivision_id NOT IN (SELECT id FROM known WHERE id IS NOT NULL))
)
SELECT * FROM rows WHERE seq NOT IN (SELECT seq FROM bad)
"""
