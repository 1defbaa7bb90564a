"""The irrigation timetable in force."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightings.operators.merge import upsert_groups
from sightings.operators.refresh import known_group_ids
from sightings.sources.payloads import EMPTY, OK

_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$"


def schedules_in_force(parsed: DataFrame, known_ids: DataFrame) -> DataFrame:
    """The latest response per request_key that is empty or accepted as a whole: seq, has_members.

    Failed and rejected responses never replace an earlier schedule. Only a few narrow columns of `parsed` (see
    `parse_schedules`) are read; `known_ids` holds each id once.
    """
    ids = known_ids.select(F.col("id").alias("_known"))
    judged = parsed.where(F.col("outcome").isin(OK, EMPTY)).join(ids, F.col("subdivision_id") == F.col("_known"), "left")
    whole = ~F.col("doc_has_null") & (F.col("subdivision_id").isNull() | F.col("_known").isNotNull())
    counts = judged.where((F.col("outcome") == EMPTY) | whole)
    latest = F.max(F.struct("observed_at", "seq", (F.col("outcome") == OK).alias("has_members"))).alias("v")
    return counts.groupBy("request_key").agg(latest).select("v.seq", "v.has_members")


def utc_time(text: Column) -> Column:
    """A time of the form 2026-03-09T14:00:00 as UTC; NULL for any other text."""
    return F.when(text.rlike(_TIME), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def current_timetable(parsed: DataFrame, groups: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """Every member's turn in its group's schedule in force: seq, pos, member_id, subdivision_id, group_name,
    address, starts_at.

    `parsed` comes from `parse_schedules` with a startTime in each member. The responses in force are chosen on
    narrow rows first, and only their members are unfolded. A member that a schedule names twice has two rows;
    copies of a response count once.
    """
    chosen = schedules_in_force(parsed, known_group_ids(groups, listing_rows)).where("has_members").select("seq")
    members = parsed.join(chosen, "seq", "left_semi").select("seq", "subdivision_id", F.posexplode("details").alias("pos", "m"))
    names = upsert_groups(groups, listing_rows).select(F.col("id").alias("_id"), F.col("name").alias("group_name"))
    return members.dropDuplicates(["seq", "pos"]).join(names, F.col("subdivision_id") == F.col("_id"), "left").select(
        "seq",
        "pos",
        F.col("m.memberId").alias("member_id"),
        "subdivision_id",
        "group_name",
        F.col("m.address").alias("address"),
        utc_time(F.col("m.startTime")).alias("starts_at"),
    )


# Reference SQL (DuckDB).
CURRENT_TIMETABLE_SQL = """
WITH r AS (SELECT DISTINCT * FROM responses),
listed AS (
  SELECT r.seq, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$.id') AS id,
         json_extract_string(e.value, '$.name') AS name, r.observed_at
  FROM r, json_each(r.body) e WHERE r.kind = 'listing' AND r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'ARRAY'
),
names AS (
  SELECT id, name FROM subdivision WHERE id NOT IN (SELECT id FROM listed WHERE id IS NOT NULL)
  UNION ALL
  SELECT id, arg_max({'v': name}, (observed_at, seq, pos)).v FROM listed WHERE id IS NOT NULL GROUP BY id
),
judged AS (
  SELECT seq, request_key, observed_at, body,
    CASE WHEN status = 404 THEN 'empty' WHEN status <> 200 OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'error'
         WHEN coalesce(json_type(body, '$.scheduleDetails'), 'NULL') = 'NULL' THEN 'empty'
         WHEN json_type(body, '$.scheduleDetails') <> 'ARRAY' THEN 'error'
         WHEN json_array_length(body, '$.scheduleDetails') = 0 THEN 'empty' ELSE 'ok' END AS outcome
  FROM r WHERE kind = 'schedule'
),
members AS (
  SELECT j.seq, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$.memberId') AS member_id,
         json_extract_string(j.body, '$.subdivisionId') AS subdivision_id, json_extract_string(e.value, '$.address') AS address,
         json_extract_string(e.value, '$.startTime') AS starts
  FROM judged j, json_each(j.body, '$.scheduleDetails') e WHERE j.outcome = 'ok'
),
rejected AS (
  SELECT seq FROM members WHERE member_id IS NULL OR address IS NULL
    OR (subdivision_id IS NOT NULL AND subdivision_id NOT IN (SELECT id FROM names))
),
in_force AS (
  SELECT arg_max(seq, (observed_at, seq)) AS seq FROM judged
  WHERE outcome = 'empty' OR (outcome = 'ok' AND seq NOT IN (SELECT seq FROM rejected)) GROUP BY request_key
)
SELECT m.seq, m.pos, m.member_id, m.subdivision_id, n.name AS group_name, m.address,
  CASE WHEN regexp_full_match(m.starts, '\\d{4}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d') THEN try_cast(m.starts || '+00' AS TIMESTAMPTZ) END AS starts_at
FROM members m SEMI JOIN in_force f ON m.seq = f.seq LEFT JOIN names n ON n.id = m.subdivision_id
"""
