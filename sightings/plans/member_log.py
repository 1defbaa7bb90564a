"""The member table as a store with a version per run, and a log of what each run changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightings import schemas
from sightings.operators.merge import accepted_member_rows, fold, merge_sightings
from sightings.session import new_output_dir
from sightings.sources.buckets import BucketedTable
from sightings.sources.payloads import schedule_member_rows

VALUES = ["subdivision_id", "address"]


def run_batches(responses: DataFrame) -> DataFrame:
    """The latest accepted row of each member in each run, with the times of its first and last one."""
    rows = accepted_member_rows(schedule_member_rows(responses, distinct=False, carry=["run_id"]))
    keyed = rows.withColumn("_key", F.struct("run_id", F.col("member_id").alias("id")))
    return fold(keyed, "_key", VALUES).select("_key.*", *VALUES, "_pick_time", "_first", "_last")


def _apply(members: DataFrame, batch: DataFrame) -> DataFrame:
    """The members after a run, with `_old` (the values before it, NULL for new ones) and `_in_batch`."""
    before = members.withColumns({"_old": F.struct(*VALUES), "_in_batch": F.lit(False)})
    return merge_sightings(before, batch.withColumn("_in_batch", F.lit(True)), "id", [*VALUES, "_in_batch"])


def log_member_merges(spark: SparkSession, responses: DataFrame, members: DataFrame, out_dir: str, n_buckets: int = 16) -> DataFrame:
    """Merge every run into the member table in turn and report what it changed.

    `out_dir`/members keeps a version for each run, numbered by its run_id. A version without all required
    values or with a repeated id is not published. Started again, this goes on after the last published run.

    Returns for each run: run_id, n_new, n_changed (address or group differ from before), n_same (seen again
    unchanged) and n_members (after the run).
    """
    runs = [r.run_id for r in responses.select("run_id").distinct().orderBy("run_id").collect()]
    table = BucketedTable(spark, f"{out_dir}/members", schemas.ADDRESS, "id", n_buckets)
    if runs:
        table.create(members, version=runs[0] - 1)
        pending = [run for run in runs if run > table.newest()]
        # All runs are parsed at once; each then reads its own rows.
        path = new_output_dir(spark, "run_batches")
        run_batches(responses.where(F.col("run_id").isin(pending))).write.partitionBy("run_id").parquet(path)
        batches = spark.read.schema(_BATCHES).parquet(path) if pending else None
        changed = ~F.col("_old").eqNullSafe(F.struct(*VALUES))
        known = F.col("_in_batch") & F.col("_old").isNotNull()
        metrics = {
            "n_new": F.count_if(F.col("_in_batch") & F.col("_old").isNull()),
            "n_changed": F.count_if(known & changed),
            "n_same": F.count_if(known & ~changed),
        }
        for run in pending:
            table.merge(run, batches.where(F.col("run_id") == run).drop("run_id"), _apply, metrics)

    count = lambda name: F.coalesce(F.col("metrics")[name], F.lit(0))
    first = F.min("version").over(Window.partitionBy())
    log = table.versions().select("version", *[count(n).alias(n) for n in ("n_new", "n_changed", "n_same", "n_rows")], first.alias("first"))
    # The first version holds the rows that were there before any run.
    added = F.when(F.col("version") == F.col("first"), F.col("n_rows")).otherwise(F.col("n_new"))
    total = log.withColumn("n_members", F.sum(added).over(Window.orderBy("version")))
    return total.where("version > first").select(F.col("version").alias("run_id"), "n_new", "n_changed", "n_same", "n_members")


_BATCHES = "id string, subdivision_id string, address string, _pick_time timestamp, _first timestamp, _last timestamp, run_id long"

# Reference SQL (DuckDB): a member's values before a run are those of its last earlier run, else the stored ones.
MEMBER_MERGE_LOG_SQL = """
WITH rows AS (
  SELECT DISTINCT r.seq, r.run_id, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$.memberId') AS id,
         json_extract_string(r.body, '$.subdivisionId') AS g, json_extract_string(e.value, '$.address') AS a, r.observed_at
  FROM (SELECT DISTINCT * FROM responses) r, json_each(r.body, '$.scheduleDetails') e
  WHERE r.kind = 'schedule' AND r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
    AND json_type(r.body, '$.scheduleDetails') = 'ARRAY'
),
f AS (
  SELECT run_id, id, arg_max({'g': g, 'a': a}, (observed_at, seq, pos)) AS v FROM rows
  WHERE seq NOT IN (SELECT seq FROM rows WHERE id IS NULL OR a IS NULL) GROUP BY run_id, id
),
steps AS (
  SELECT run_id, id, v, lag(v) OVER (PARTITION BY id ORDER BY run_id) AS old FROM (
    SELECT run_id, id, v FROM f UNION ALL SELECT -1, id, {'g': subdivision_id, 'a': address} FROM address
  )
),
counts AS (
  SELECT run_id, count(*) FILTER (old IS NULL) AS n_new, count(*) FILTER (old IS NOT NULL AND old IS DISTINCT FROM v) AS n_changed,
         count(*) FILTER (old IS NOT NULL AND old IS NOT DISTINCT FROM v) AS n_same
  FROM steps WHERE run_id <> -1 GROUP BY run_id
)
SELECT run_id, coalesce(n_new, 0) AS n_new, coalesce(n_changed, 0) AS n_changed, coalesce(n_same, 0) AS n_same,
       CAST((SELECT count(*) FROM address) + sum(coalesce(n_new, 0)) OVER (ORDER BY run_id) AS BIGINT) AS n_members
FROM (SELECT DISTINCT run_id FROM responses) LEFT JOIN counts USING (run_id)
"""
