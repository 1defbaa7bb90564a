"""Duplicated addresses kept current from run to run, from what each run changed alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightings.plans.snapshots import BEFORE_ANY_RUN, latest_at_or_before


def count_changes(members: DataFrame, batches: DataFrame) -> DataFrame:
    """How many members hold an address before and after each run that changes the number: run_id, address,
    n_before, n_after.

    `batches` has the address of each member in each run (id, run_id, address), `members` those before all runs. A
    member that is new or moves adds one to its new address and takes one from its old. So a run costs as much as
    it changes, and a hot address is summed before it is shuffled. Windows hold one row per run at most.
    """
    steps = members.select("id", F.lit(None).cast("long").alias("run_id"), "address").unionByName(batches.select("id", "run_id", "address"))
    by_run = Window.partitionBy("id").orderBy(F.asc_nulls_first("run_id"))
    moved = steps.withColumn("old", F.lag("address").over(by_run)).where(
        F.col("run_id").isNotNull() & ~F.col("old").eqNullSafe(F.col("address"))
    )
    sign = lambda address, n: F.struct(F.col(address).alias("address"), F.lit(n).alias("change"))
    signed = moved.select("run_id", F.inline(F.array(sign("address", 1), sign("old", -1)))).where(F.col("address").isNotNull())
    changes = signed.groupBy("run_id", "address").agg(F.sum("change").alias("change")).where("change <> 0")
    stored = members.groupBy("address").agg(F.count("*").alias("n_stored"))
    so_far = F.sum("change").over(Window.partitionBy("address").orderBy("run_id"))
    counted = changes.join(stored, "address", "left").withColumn("n_after", F.coalesce("n_stored", F.lit(0)) + so_far)
    return counted.select("run_id", "address", (F.col("n_after") - F.col("change")).alias("n_before"), "n_after")


def duplicate_changes(changes: DataFrame) -> DataFrame:
    """The changes that concern an address held by two or more members before or after the run."""
    return changes.where(F.greatest("n_before", "n_after") >= 2)


def duplicates_after_runs(members: DataFrame, changes: DataFrame, runs: Sequence[int]) -> DataFrame:
    """The duplicated addresses after each of `runs`: run_id, address, n. `changes` comes from `count_changes`."""
    numbers = F.array(*[F.lit(run).cast("long") for run in runs])
    place: Column = (F.array_position(numbers, F.col("run_id")) - 1).cast("int")
    stored = members.groupBy("address").agg(F.count("*").alias("n")).select("address", F.lit(BEFORE_ANY_RUN).alias("idx"), "n")
    counts = stored.unionByName(changes.select("address", place.alias("idx"), F.col("n_after").alias("n")))
    ever = counts.groupBy("address").agg(F.max("n").alias("most")).where("most >= 2")
    slots = ever.select("address", F.explode(F.sequence(F.lit(0), F.lit(len(runs) - 1))).alias("idx"))
    latest = latest_at_or_before(counts.select("address", "idx", F.struct("n").alias("_v")), slots, "address")
    return latest.where(F.col("_at.n") >= 2).select(F.get(numbers, F.col("idx")).alias("run_id"), "address", F.col("_at.n").alias("n"))


# Reference SQL (DuckDB).
DUPLICATE_ADDRESS_CHANGES_SQL = """
WITH rows AS (
  SELECT DISTINCT r.seq, r.run_id, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$.memberId') AS id,
         json_extract_string(e.value, '$.address') AS a, r.observed_at
  FROM (SELECT DISTINCT * FROM responses) r, json_each(r.body, '$.scheduleDetails') e
  WHERE r.kind = 'schedule' AND r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
    AND json_type(r.body, '$.scheduleDetails') = 'ARRAY'
),
f AS (
  SELECT run_id, id, arg_max(a, (observed_at, seq, pos)) AS a FROM rows
  WHERE seq NOT IN (SELECT seq FROM rows WHERE id IS NULL OR a IS NULL) GROUP BY run_id, id
  UNION ALL SELECT 0, id, address FROM address
),
held AS (SELECT *, lead(run_id, 1, 1000000) OVER (PARTITION BY id ORDER BY run_id) AS until FROM f),
runs AS (SELECT DISTINCT run_id FROM responses),
counts AS (
  SELECT r.run_id, h.a AS address, count(*) FILTER (h.run_id <= r.run_id AND r.run_id < h.until) AS n_after,
         count(*) FILTER (h.run_id < r.run_id AND r.run_id <= h.until) AS n_before
  FROM runs r, held h GROUP BY r.run_id, h.a
)
SELECT run_id, address, n_before, n_after FROM counts WHERE n_before <> n_after AND greatest(n_before, n_after) >= 2
"""
