"""Weekly JSON refresh: merge the listing, pick due groups, apply each group's schedule
all-or-nothing and mark the groups that succeeded.

The per-request loop of a fetcher becomes one plan per run over the landed responses:

    listing rows -> upsert_groups -> stale_groups (due ids)
    schedule responses of due ids -> parse once (persisted) -> outcomes
    rows of 'ok' responses -> upsert_members;  'ok' and 'empty' responses -> mark_refreshed

Each run writes `groups`, `members` and `outcomes` into its own folder and is then appended to
the run log; a run missing from the log is incomplete and is written anew, never read. Re-running
a completed run reads its tables back and changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightings import schemas
from sightings.operators.merge import mark_refreshed, upsert_groups, upsert_members
from sightings.operators.refresh import response_outcomes, stale_groups, utc
from sightings.sources.payloads import (
    EMPTY,
    OK,
    explode_members,
    json_listing_rows,
    parse_schedules,
    response_triage,
)
from sightings.sources.tables import LISTING_FAILED, RunLog, read_table, table_exists, write_table

TABLES = ("groups", "members", "outcomes")
_SCHEMAS = {"groups": schemas.SUBDIVISION, "members": schemas.ADDRESS, "outcomes": schemas.OUTCOMES}


class ListingFailed(RuntimeError):
    """The run has no successful listing, so it must not change any table."""


@dataclass
class RunTables:
    groups: DataFrame
    members: DataFrame
    outcomes: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"groups": self.groups, "members": self.members, "outcomes": self.outcomes}


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _listing_succeeded(run_responses: DataFrame) -> bool:
    listings = run_responses.where(F.col("kind") == "listing")
    triaged = response_triage(listings, distinct=False)
    return triaged.where(F.col("outcome").isin(OK, EMPTY)).limit(1).count() > 0


class RunPlan:
    """The lazily planned tables of one run.

    `outcomes` is written first; `finish(outcomes)` then derives the group and member tables
    from the written outcomes, so no upstream work is repeated per table.
    """

    def __init__(self, run_responses: DataFrame, groups: DataFrame, members: DataFrame, now: dt.datetime):
        self.members_in = members
        self.groups = upsert_groups(groups, json_listing_rows(run_responses, distinct=False)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        due = stale_groups(self.groups, utc(now)).select(F.col("id").alias("request_key"))
        schedules = parse_schedules(run_responses).join(due, "request_key", "left_semi")
        self.parsed = schedules.persist(StorageLevel.MEMORY_AND_DISK)
        self.considered = self.parsed.select("seq", "request_key", "observed_at", "outcome").dropDuplicates(["seq"])
        judged = self.parsed.withColumn("n_members", F.size("details")).drop("details").dropDuplicates(["seq"])
        self.rows = explode_members(self.parsed.where(F.col("outcome") == OK), distinct=True)
        self.outcomes = response_outcomes(judged, self.groups.select("id"))

    def finish(self, outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(groups, members) of the run, given its outcomes table."""
        accepted = self.rows.join(outcomes.where(F.col("outcome") == OK).select("seq"), "seq", "left_semi")
        members = upsert_members(self.members_in, accepted)
        ok_seqs = outcomes.where(F.col("outcome").isin(OK, EMPTY)).select("seq")
        done = self.considered.join(ok_seqs, "seq", "left_semi").select("request_key", "observed_at")
        return mark_refreshed(self.groups, done), members

    def release(self) -> None:
        self.parsed.unpersist()
        self.groups.unpersist()


def refresh_plan(run_responses: DataFrame, groups: DataFrame, members: DataFrame, now: dt.datetime) -> RunPlan:
    """Plan one run. Raises ListingFailed when no listing of the run succeeded."""
    if not _listing_succeeded(run_responses):
        raise ListingFailed("no successful listing in this run")
    return RunPlan(run_responses, groups, members, now)


def run_json_refresh(
    spark: SparkSession,
    run_responses: DataFrame,
    groups: DataFrame,
    members: DataFrame,
    *,
    run_id: int,
    now: dt.datetime,
    out_dir: str,
    after_write: Callable[[str], None] | None = None,
) -> RunTables:
    """Apply one run and persist its tables under `out_dir`, resuming an interrupted attempt.

    A completed run is read back unchanged. An incomplete one (tables written but no log row)
    is computed again from the same inputs. `after_write` is called
    with each table name once that table is written. A run without a successful listing raises
    ListingFailed and changes nothing; it can be applied once a good listing has landed.
    """
    log = RunLog(spark, out_dir)

    def write(name: str, df: DataFrame) -> DataFrame:
        path = log.table_path(run_id, name)
        write_table(_conform(df, _SCHEMAS[name]), path)
        if after_write is not None:
            after_write(name)
        return read_table(spark, path, _SCHEMAS[name])

    if run_id not in log.completed():
        plan = refresh_plan(run_responses, groups, members, now)
        try:
            outcomes = write("outcomes", plan.outcomes)
            new_groups, new_members = plan.finish(outcomes)
            write("groups", new_groups)
            write("members", new_members)
        finally:
            plan.release()
        log.commit(run_id, list(TABLES))
    return RunTables(*[log.read(run_id, name, _SCHEMAS[name]) for name in TABLES])


def replay_json_refresh(
    spark: SparkSession,
    responses: DataFrame,
    groups: DataFrame,
    members: DataFrame,
    *,
    runs: Iterable[int],
    now_of: Callable[[int], dt.datetime],
    out_dir: str,
) -> RunTables:
    """Apply runs in order, each on the tables the previous run wrote.

    Resumes at the first open run in `out_dir`; one whose listing failed keeps the tables before it
    and stays open. `responses` should be laid out by
    run_id (see `land_responses`) so each run's scan is pruned to its own partition.
    """
    log = RunLog(spark, out_dir)
    last, pending = log.resume(list(runs))
    none = spark.createDataFrame([], schemas.OUTCOMES)
    current = RunTables(groups, members, none)
    if last is not None:
        current = RunTables(*[log.read(last, n, _SCHEMAS[n]) for n in TABLES])
    for run_id in pending:
        try:
            current = run_json_refresh(
                spark,
                responses.where(F.col("run_id") == run_id),
                current.groups,
                current.members,
                run_id=run_id,
                now=now_of(run_id),
                out_dir=out_dir,
            )
        except ListingFailed:
            current = RunTables(current.groups, current.members, none)
    return current


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write each seq once, laid out by run_id and kind, and return the landed table.

    Copies of a seq meet by its hash, which spreads evenly over all tasks. The rows are then
    gathered by folder, and a folder too large for one task is split by its size.
    """
    landed = responses.dropDuplicates(["seq"]).hint("rebalance", "run_id", "kind")
    landed.write.mode("errorifexists").partitionBy("run_id", "kind").parquet(path)
    return responses.sparkSession.read.schema(schemas.RESPONSES).parquet(path)


def landed_once(responses: DataFrame, out_dir: str) -> DataFrame:
    """The landed table of `out_dir`: an earlier attempt's if that was finished, else a new one.

    Each attempt lands in a folder of its own, which is recorded once it is whole. Runs left open
    by a failed listing need responses that came later, so these are landed again.
    """
    spark = responses.sparkSession
    record = f"{out_dir}/_landings"
    if table_exists(spark, record) and LISTING_FAILED not in RunLog(spark, out_dir).statuses().values():
        path = spark.read.parquet(record).orderBy(F.desc("landed_at")).first().path
        return spark.read.schema(schemas.RESPONSES).parquet(path)
    path = f"{out_dir}/_landed/{uuid.uuid4().hex}"
    landed = land_responses(responses, path)
    row = spark.createDataFrame([(path,)], "path string").withColumn("landed_at", F.current_timestamp())
    row.coalesce(1).write.mode("append").parquet(record)
    return landed


# Reference SQL (DuckDB) for run 1 at 2026-01-05 02:00 UTC (due: mark NULL or before 2025-12-29 02:00).
_RUN1 = "(SELECT DISTINCT * FROM responses WHERE run_id = 1)"
_CYCLE_CTES = f"""
WITH lrows AS (
  SELECT DISTINCT r.seq, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$.id') AS id,
         json_extract_string(e.value, '$.name') AS name, r.observed_at
  FROM {_RUN1} r, json_each(r.body) e
  WHERE r.kind = 'listing' AND r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'ARRAY'
),
lf AS (
  SELECT id, arg_max({{'v': name}}, (observed_at, seq, pos)).v AS name, max(observed_at) AS t_last, min(observed_at) AS t_first
  FROM lrows WHERE id IS NOT NULL GROUP BY id
),
g1 AS (
  SELECT coalesce(s.id, lf.id) AS id, CASE WHEN lf.id IS NOT NULL THEN lf.name ELSE s.name END AS name,
         CASE WHEN s.id IS NOT NULL THEN s.first_seen_at ELSE lf.t_first END AS first_seen_at,
         CASE WHEN lf.id IS NOT NULL THEN lf.t_last ELSE s.last_seen_at END AS last_seen_at, s.last_scraped_at
  FROM subdivision s FULL OUTER JOIN lf ON s.id = lf.id
),
due AS (SELECT id FROM g1 WHERE last_scraped_at IS NULL OR last_scraped_at < TIMESTAMPTZ '2025-12-29 02:00:00+00'),
sched AS (SELECT * FROM {_RUN1} WHERE kind = 'schedule' AND request_key IN (SELECT id FROM due)),
triaged AS (
  SELECT *, CASE WHEN status = 404 THEN 'empty'
     WHEN status <> 200 OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'error'
     WHEN coalesce(json_type(body, '$.scheduleDetails'), 'NULL') = 'NULL' THEN 'empty'
     WHEN json_type(body, '$.scheduleDetails') <> 'ARRAY' THEN 'error'
     WHEN json_array_length(body, '$.scheduleDetails') = 0 THEN 'empty'
     ELSE 'ok' END AS triage
  FROM sched
),
mrows AS (
  SELECT t.seq, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$.memberId') AS member_id,
         json_extract_string(t.body, '$.subdivisionId') AS subdivision_id,
         json_extract_string(e.value, '$.address') AS address, t.observed_at
  FROM triaged t, json_each(t.body, '$.scheduleDetails') e WHERE t.triage = 'ok'
),
bad AS (
  SELECT DISTINCT seq FROM mrows
  WHERE member_id IS NULL OR address IS NULL OR (subdivision_id IS NOT NULL AND subdivision_id NOT IN (SELECT id FROM g1))
),
outcomes AS (
  SELECT t.seq, t.request_key AS group_id,
         CASE WHEN t.triage <> 'ok' THEN t.triage WHEN t.seq IN (SELECT seq FROM bad) THEN 'rejected' ELSE 'ok' END AS outcome,
         t.observed_at
  FROM triaged t
),
accepted AS (SELECT * FROM mrows WHERE seq IN (SELECT seq FROM outcomes WHERE outcome = 'ok')),
mf AS (
  SELECT member_id AS id, arg_max({{'g': subdivision_id, 'a': address}}, (observed_at, seq, pos)) AS v,
         max(observed_at) AS t_last, min(observed_at) AS t_first
  FROM accepted GROUP BY member_id
)
"""
RESPONSE_OUTCOMES_SQL = _CYCLE_CTES + """
SELECT o.seq, o.group_id, o.outcome,
       CASE o.outcome WHEN 'error' THEN 'fetch or decode failed' WHEN 'empty' THEN 'no members'
            WHEN 'rejected' THEN CASE WHEN o.seq IN (SELECT seq FROM mrows WHERE member_id IS NULL OR address IS NULL)
                                      THEN 'member with null id or address' ELSE 'unknown group' END END AS reason,
       CASE WHEN o.outcome = 'ok' THEN (SELECT count(*) FROM mrows m WHERE m.seq = o.seq) ELSE 0 END AS n_rows
FROM outcomes o
"""
JSON_REFRESH_CYCLE_SQL = _CYCLE_CTES + """
SELECT coalesce(s.id, mf.id) AS id,
       CASE WHEN mf.id IS NOT NULL THEN mf.v.g ELSE s.subdivision_id END AS subdivision_id,
       CASE WHEN mf.id IS NOT NULL THEN mf.v.a ELSE s.address END AS address,
       CASE WHEN s.id IS NOT NULL THEN s.first_seen_at ELSE mf.t_first END AS first_seen_at,
       CASE WHEN mf.id IS NOT NULL THEN mf.t_last ELSE s.last_seen_at END AS last_seen_at
FROM address s FULL OUTER JOIN mf ON s.id = mf.id
"""
