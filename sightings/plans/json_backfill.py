"""Apply many weekly JSON refreshes in one pass, with the same tables as applying them in turn.

Run-by-run application costs one full rewrite of the state and one scan of the landed
responses per run. Here every pending run is planned at once:

1. Listing rows are folded per (group, run). A group exists from the start (stored) or from
   its first listing run; its name and last sighting at run R come from its latest fold at or
   before R (a window over at most one row per run and group).
2. Each schedule response gets its outcome: triage, then 'rejected' for a NULL member id or
   address or for a document naming a group not known by its run.
3. Refresh marks follow a per-group recurrence: due at R when the mark after R-1 is NULL or
   older than R's cutoff; the mark after R is the latest ok/empty response time of R when due.
   It is folded JVM-side with `aggregate` over the group's per-run array (one element per run).
4. Accepted member rows (ok responses of due groups) are folded per (member, run); a member's
   row in the table of run R is its latest fold at or before R, else its stored row.

Each table is written once, partitioned by run_id, into the layout of the run log, and every
run is committed in one append. Input responses must hold each seq once (see land_responses).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightings import schemas
from sightings.operators.merge import fold
from sightings.operators.refresh import REJECTED, WEEK, utc
from sightings.plans.json_refresh import TABLES, RunTables, _SCHEMAS
from sightings.plans.snapshots import BEFORE_ANY_RUN, latest_at_or_before, slots
from sightings.sources.payloads import EMPTY, ERROR, OK, explode_members, json_listing_rows, parse_schedules, response_triage
from sightings.sources.tables import APPLIED, LISTING_FAILED, RunLog

def _runs_frame(spark: SparkSession, runs: Sequence[int], now_of: Callable[[int], dt.datetime]) -> DataFrame:
    """One row per pending run: run_id, its index in run order, and its staleness cutoff."""
    rows = [(r, i, utc(now_of(r)) - WEEK) for i, r in enumerate(runs)]
    return spark.createDataFrame(rows, "run_id long, idx int, cutoff timestamp")


def backfill_json_refresh(
    spark: SparkSession,
    responses: DataFrame,
    groups: DataFrame,
    members: DataFrame,
    *,
    runs: Sequence[int],
    now_of: Callable[[int], dt.datetime],
    out_dir: str,
) -> RunTables:
    """Apply `runs` in order on (groups, members) and write every run's tables.

    Runs already in the log of `out_dir` are kept; the state of the last of them is the
    starting point for the rest. Returns the tables of the last run.
    """
    runs = sorted(runs)
    log = RunLog(spark, out_dir)
    last, pending = log.resume(runs)
    if last is not None and pending:
        groups = log.read(last, "groups", schemas.SUBDIVISION)
        members = log.read(last, "members", schemas.ADDRESS)
    if not pending:
        return RunTables(*[log.read(runs[-1], n, _SCHEMAS[n]) for n in TABLES])

    batch = responses.where(F.col("run_id").isin(pending))
    run_frame = F.broadcast(_runs_frame(spark, pending, now_of))

    # Runs whose listing failed change nothing (bounded by the number of runs).
    listing_triage = response_triage(batch.where(F.col("kind") == "listing"), distinct=False, carry=["run_id"])
    ok_runs = listing_triage.where(F.col("outcome").isin(OK, EMPTY)).select("run_id").distinct()
    applied = F.broadcast(run_frame.join(ok_runs, "run_id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK))

    # 1. Groups: listing folds per (id, run) and the first run that knows each id.
    listing = json_listing_rows(batch, distinct=False, carry=["run_id"]).where(F.col("id").isNotNull())
    listing = listing.join(applied, "run_id")
    lfold = listing.groupBy("id", "run_id", "idx").agg(
        F.max_by(F.struct("name", F.col("observed_at").alias("t")), F.struct("observed_at", "seq", "pos")).alias("v"),
        F.min("observed_at").alias("tmin"),
    )
    lfold = lfold.persist(StorageLevel.MEMORY_AND_DISK)
    stored_ids = groups.select("id", F.lit(BEFORE_ANY_RUN).alias("first_idx"))
    listed_first = lfold.groupBy("id").agg(F.min("idx").alias("first_idx"))
    known = stored_ids.unionByName(listed_first).groupBy("id").agg(F.min("first_idx").alias("first_idx"))
    known = known.persist(StorageLevel.MEMORY_AND_DISK)

    # 2. Outcomes of every schedule response of an applied run.
    parsed = parse_schedules(batch.where(F.col("kind") == "schedule")).join(F.broadcast(applied), "run_id")
    known_sid = known.select(F.col("id").alias("_sid"), F.col("first_idx").alias("_sid_idx"))
    parsed = parsed.join(known_sid, F.col("subdivision_id") == F.col("_sid"), "left")
    unknown_group = F.col("subdivision_id").isNotNull() & (F.col("_sid").isNull() | (F.col("_sid_idx") > F.col("idx")))
    outcome = (
        F.when(F.col("outcome") != OK, F.col("outcome"))
        .when(F.col("doc_has_null") | unknown_group, F.lit(REJECTED))
        .otherwise(F.lit(OK))
    )
    reason = (
        F.when(F.col("outcome") == ERROR, F.lit("fetch or decode failed"))
        .when(F.col("outcome") == EMPTY, F.lit("no members"))
        .when(F.col("doc_has_null"), F.lit("member with null id or address"))
        .when(unknown_group, F.lit("unknown group"))
    )
    decided = parsed.select(
        "seq", "run_id", "idx", "request_key", "observed_at", "subdivision_id", "details",
        outcome.alias("final"), reason.alias("reason"),
    ).persist(StorageLevel.MEMORY_AND_DISK)

    # 3. Refresh marks: a per-group fold over its runs.
    success = decided.where(F.col("final").isin(OK, EMPTY)).groupBy(F.col("request_key").alias("id"), "idx").agg(
        F.max("observed_at").alias("done_at")
    )
    exist = slots(known, "id", len(pending)).join(run_frame, "idx").select("id", "run_id", "idx", "cutoff")
    exist = exist.join(applied.select("idx", F.lit(True).alias("applied")), "idx", "left")
    steps = exist.join(success, ["id", "idx"], "left")
    start = groups.select("id", F.col("last_scraped_at").alias("mark0"))
    per_group = steps.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("idx", "cutoff", "done_at", "applied"))).alias("steps")
    ).join(start, "id", "left")

    def step(acc: Column, x: Column) -> Column:
        due = F.coalesce(x["applied"], F.lit(False)) & (acc["mark"].isNull() | (acc["mark"] < x["cutoff"]))
        mark = F.when(due & x["done_at"].isNotNull(), x["done_at"]).otherwise(acc["mark"])
        row = F.struct(x["idx"].alias("idx"), due.alias("due"), mark.alias("mark"))
        return F.struct(mark.alias("mark"), F.array_append(acc["out"], row).alias("out"))

    init = F.struct(
        F.col("mark0").alias("mark"),
        F.array().cast("array<struct<idx:int,due:boolean,mark:timestamp>>").alias("out"),
    )
    marks = per_group.select("id", F.explode(F.aggregate("steps", init, step)["out"]).alias("m")).select(
        "id", F.col("m.idx").alias("idx"), F.col("m.due").alias("due"), F.col("m.mark").alias("mark")
    ).persist(StorageLevel.MEMORY_AND_DISK)

    due = marks.where("due").select(F.col("id").alias("request_key"), "idx")
    considered = decided.join(due, ["request_key", "idx"], "left_semi")
    outcomes = considered.select(
        "run_id",
        "seq",
        F.col("request_key").alias("group_id"),
        F.col("final").alias("outcome"),
        "reason",
        F.when(F.col("final") == OK, F.coalesce(F.size("details"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_rows"),
    )

    # 4. Members: folds of accepted rows per (member, run), carried to each later run.
    whole = considered.where(F.col("final") == OK).withColumn("doc_has_null", F.lit(False))
    accepted = explode_members(whole, distinct=False, carry=["idx"]).withColumnRenamed("member_id", "id")
    mfold = fold(accepted.withColumn("_key", F.struct("id", "idx")), "_key", ["subdivision_id", "address"]).select(
        F.col("_key.id").alias("id"), F.col("_key.idx").alias("idx"), "subdivision_id", "address",
        F.col("_pick_time").alias("t"), F.col("_first").alias("tmin"),
    )
    member_first = mfold.groupBy("id").agg(F.min_by("tmin", "idx").alias("first_batch_time"))
    n = len(pending)
    mfolds = mfold.select("id", "idx", F.struct("subdivision_id", "address", "t").alias("_v"))
    present = members.select("id", F.lit(BEFORE_ANY_RUN).alias("from_idx")).unionByName(
        mfold.groupBy("id").agg(F.min("idx").alias("from_idx"))
    ).groupBy("id").agg(F.min("from_idx").alias("from_idx"))
    msnaps = present.select("id", F.explode(F.sequence(F.greatest(F.col("from_idx"), F.lit(0)), F.lit(n - 1))).alias("idx"))
    msnap = latest_at_or_before(mfolds, msnaps, "id")
    stored_m = members.select(
        "id", F.col("subdivision_id").alias("s_sid"), F.col("address").alias("s_addr"),
        F.col("first_seen_at").alias("s_first"), F.col("last_seen_at").alias("s_last"),
    )
    msnap = msnap.join(stored_m, "id", "left").join(member_first, "id", "left")
    from_batch = F.col("_at").isNotNull()
    member_tables = msnap.join(run_frame.select("idx", "run_id"), "idx").select(
        "run_id",
        "id",
        F.when(from_batch, F.col("_at.subdivision_id")).otherwise(F.col("s_sid")).alias("subdivision_id"),
        F.when(from_batch, F.col("_at.address")).otherwise(F.col("s_addr")).alias("address"),
        F.coalesce(F.col("s_first"), F.col("first_batch_time")).alias("first_seen_at"),
        F.when(from_batch, F.col("_at.t")).otherwise(F.col("s_last")).alias("last_seen_at"),
    )

    # Groups per run: names from listing folds, marks from the recurrence.
    gfolds = lfold.select("id", "idx", F.col("v").alias("_v"))
    gsnaps = known.select("id", F.explode(F.sequence(F.greatest(F.col("first_idx"), F.lit(0)), F.lit(n - 1))).alias("idx"))
    gsnap = latest_at_or_before(gfolds, gsnaps, "id")
    group_first = lfold.groupBy("id").agg(F.min_by("tmin", "idx").alias("first_listed_time"))
    stored_g = groups.select(
        "id", F.col("name").alias("s_name"), F.col("first_seen_at").alias("s_first"), F.col("last_seen_at").alias("s_last")
    )
    gsnap = gsnap.join(stored_g, "id", "left").join(group_first, "id", "left").join(marks, ["id", "idx"], "left")
    listed = F.col("_at").isNotNull()
    group_tables = gsnap.join(run_frame.select("idx", "run_id"), "idx").select(
        "run_id",
        "id",
        F.when(listed, F.col("_at.name")).otherwise(F.col("s_name")).alias("name"),
        F.coalesce(F.col("s_first"), F.col("first_listed_time")).alias("first_seen_at"),
        F.when(listed, F.col("_at.t")).otherwise(F.col("s_last")).alias("last_seen_at"),
        F.col("mark").alias("last_scraped_at"),
    )

    try:
        for name, df in (("outcomes", outcomes), ("groups", group_tables), ("members", member_tables)):
            schema = _SCHEMAS[name]
            typed = df.select("run_id", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
            typed.write.partitionBy("run_id").parquet(log.attempt_path(name))
    finally:
        for df in (lfold, known, decided, marks):
            df.unpersist()
    applied_runs = {r.run_id for r in applied.select("run_id").collect()}
    log.commit_many({r: APPLIED if r in applied_runs else LISTING_FAILED for r in pending}, list(TABLES))
    applied.unpersist()
    return RunTables(*[log.read(runs[-1], n_, _SCHEMAS[n_]) for n_ in TABLES])
