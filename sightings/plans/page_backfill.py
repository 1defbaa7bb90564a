"""Apply many page refreshes in one pass, with the same tables as applying them in turn.

Every pending run's listing and used schedule captures are parsed in one Python stage each.
Per run, a listed group succeeds when it has a non-NULL schedule capture in the run, and its
latest one is used. Then:

* group table of run R: stored row, or the latest option fold (name, last sighting) of a
  succeeded group at or before R; first sighting from the stored row or the group's first run;
* member table of run R: a key keeps the group, spelling and first sighting of the stored row
  or of its earliest sighting in its first run, and takes as last sighting the latest time of
  the most recent run at or before R that saw it;
* summary of run R: succeeded and failed listed groups and the cells of the used captures.

Each table is written once, partitioned by run_id, and all runs are committed in one append.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightings import schemas
from sightings.operators.merge import fold
from sightings.operators.pages import clean_cells, clean_options, localize_utc, natural_key
from sightings.plans.html_refresh import SUMMARY, TABLES, PageRunTables, _SCHEMAS
from sightings.plans.snapshots import BEFORE_ANY_RUN, latest_at_or_before, slots
from sightings.sources.pages import html_option_rows, html_table_rows
from sightings.sources.tables import APPLIED, RunLog


def backfill_page_refresh(
    spark: SparkSession,
    captures: DataFrame,
    groups: DataFrame,
    members: DataFrame,
    *,
    runs: Sequence[int],
    out_dir: str,
) -> PageRunTables:
    """Apply page refreshes `runs` in order and write every run's tables; resumes after the
    runs already in the log of `out_dir`. Returns the tables of the last run."""
    runs = sorted(runs)
    log = RunLog(spark, out_dir)
    last, pending = log.resume(runs)
    if last is not None and pending:
        groups = log.read(last, "subdivisions", schemas.SUBDIVISIONS)
        members = log.read(last, "addresses", schemas.ADDRESSES)
    if not pending:
        return PageRunTables(*[log.read(runs[-1], n, _SCHEMAS[n]) for n in TABLES])
    groups, members = localize_utc(groups), localize_utc(members)
    n = len(pending)
    run_frame = F.broadcast(spark.createDataFrame([(r, i) for i, r in enumerate(pending)], "run_id long, idx int"))
    caps = captures.where(F.col("run_id").isin(pending))

    options = clean_options(html_option_rows(caps)).join(run_frame, "run_id").persist(StorageLevel.MEMORY_AND_DISK)
    listed = options.select("id", "idx").distinct()
    latest = (
        caps.where((F.col("kind") == "schedule") & F.col("html").isNotNull())
        .groupBy("run_id", "group_id")
        .agg(F.max(F.struct("observed_at", "seq")).alias("c"))
        .join(run_frame, "run_id")
        .select("idx", F.col("group_id").alias("id"), F.col("c.seq").alias("seq"))
    )
    used = latest.join(listed, ["id", "idx"], "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    pages = caps.join(used.select("seq"), "seq", "left_semi")
    cells = clean_cells(html_table_rows(pages)).join(run_frame, "run_id").persist(StorageLevel.MEMORY_AND_DISK)

    # Members by natural key.
    keys = natural_key(cells).where(F.col("address_id").isNotNull()).withColumnRenamed("group_id", "subdivision_id")
    kfold = fold(keys.withColumn("_k", F.struct("address_id", "idx")), "_k", ["subdivision_id", "address"], pick="earliest")
    kfold = kfold.select(
        F.col("_k.address_id").alias("address_id"), F.col("_k.idx").alias("idx"),
        "subdivision_id", "address", "_first", "_last",
    )
    first_fold = kfold.groupBy("address_id").agg(F.min_by(F.struct("subdivision_id", "address", "_first"), "idx").alias("f"))
    stored = members.select(
        "address_id", F.struct("subdivision_id", "address", F.col("first_seen_at").alias("first"), F.col("last_seen_at").alias("last")).alias("s")
    )
    first_idx = stored.select("address_id", F.lit(BEFORE_ANY_RUN).alias("first_idx")).unionByName(
        kfold.groupBy("address_id").agg(F.min("idx").alias("first_idx"))
    ).groupBy("address_id").agg(F.min("first_idx").alias("first_idx"))
    seen = latest_at_or_before(kfold.select("address_id", "idx", F.struct("_last").alias("_v")), slots(first_idx, "address_id", n), "address_id")
    msnap = seen.join(stored, "address_id", "left").join(first_fold, "address_id", "left")
    from_stored = F.col("s").isNotNull()
    member_tables = msnap.join(run_frame, "idx").select(
        "run_id",
        "address_id",
        F.when(from_stored, F.col("s.subdivision_id")).otherwise(F.col("f.subdivision_id")).alias("subdivision_id"),
        F.when(from_stored, F.col("s.address")).otherwise(F.col("f.address")).alias("address"),
        F.when(from_stored, F.col("s.first")).otherwise(F.col("f._first")).alias("first_seen_at"),
        F.coalesce(F.col("_at._last"), F.col("s.last")).alias("last_seen_at"),
    )

    # Groups: options of succeeded groups, latest row per (id, run).
    succeeded = options.join(used.select("id", "idx"), ["id", "idx"], "left_semi")
    gfold = fold(succeeded.withColumn("_k", F.struct("id", "idx")), "_k", ["name"]).select(
        F.col("_k.id").alias("subdivision_id"), F.col("_k.idx").alias("idx"), "name", "_pick_time", "_first"
    )
    gfirst = gfold.groupBy("subdivision_id").agg(F.min_by("_first", "idx").alias("first_time"))
    gstored = groups.select("subdivision_id", F.struct("name", F.col("first_seen_at").alias("first"), F.col("last_seen_at").alias("last")).alias("s"))
    gfirst_idx = gstored.select("subdivision_id", F.lit(BEFORE_ANY_RUN).alias("first_idx")).unionByName(
        gfold.groupBy("subdivision_id").agg(F.min("idx").alias("first_idx"))
    ).groupBy("subdivision_id").agg(F.min("first_idx").alias("first_idx"))
    gseen = latest_at_or_before(
        gfold.select("subdivision_id", "idx", F.struct("name", "_pick_time").alias("_v")),
        slots(gfirst_idx, "subdivision_id", n),
        "subdivision_id",
    )
    gsnap = gseen.join(gstored, "subdivision_id", "left").join(gfirst, "subdivision_id", "left")
    listed_here = F.col("_at").isNotNull()
    group_tables = gsnap.join(run_frame, "idx").select(
        "run_id",
        "subdivision_id",
        F.when(listed_here, F.col("_at.name")).otherwise(F.col("s.name")).alias("name"),
        F.coalesce(F.col("s.first"), F.col("first_time")).alias("first_seen_at"),
        F.when(listed_here, F.col("_at._pick_time")).otherwise(F.col("s.last")).alias("last_seen_at"),
    )

    # Summary per run, stacked and summed in one aggregation.
    status = listed.join(used.select("id", "idx", F.lit(1).alias("_ok")), ["id", "idx"], "left")
    per_group = status.select("idx", F.coalesce("_ok", F.lit(0)).alias("ok"), (1 - F.coalesce("_ok", F.lit(0))).alias("bad"), F.lit(0).alias("cells"))
    per_cell = cells.select("idx", F.lit(0).alias("ok"), F.lit(0).alias("bad"), F.lit(1).alias("cells"))
    summary = run_frame.join(
        per_group.unionByName(per_cell).groupBy("idx").agg(
            F.sum("ok").alias("successful"), F.sum("bad").alias("failed"), F.sum("cells").alias("total_addresses")
        ),
        "idx",
        "left",
    ).select(
        "run_id",
        F.coalesce("successful", F.lit(0)).alias("successful"),
        F.coalesce("failed", F.lit(0)).alias("failed"),
        F.coalesce("total_addresses", F.lit(0)).alias("total_addresses"),
    )

    try:
        for name, df in (("subdivisions", group_tables), ("addresses", member_tables), ("summary", summary)):
            schema = _SCHEMAS[name]
            typed = df.select("run_id", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
            typed.write.partitionBy("run_id").parquet(log.attempt_path(name))
    finally:
        for df in (options, used, cells):
            df.unpersist()
    log.commit_many({r: APPLIED for r in pending}, list(TABLES))
    return PageRunTables(*[log.read(runs[-1], name, _SCHEMAS[name]) for name in TABLES])
