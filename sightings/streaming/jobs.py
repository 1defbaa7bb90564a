"""Streaming jobs: merge members and page addresses in event time, count outcomes.

Each runs with `trigger(availableNow=True)`: it processes every file present, records its
progress in the checkpoint, and stops. Started again with the same checkpoint and output
folder, it processes only files that arrived since, and replayed micro-batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightings import schemas
from sightings.operators.merge import accepted_member_rows
from sightings.operators.pages import clean_cells, localize_utc, natural_key
from sightings.sources.buckets import BucketedTable
from sightings.sources.pages import html_table_rows
from sightings.sources.payloads import response_triage, schedule_member_rows
from sightings.streaming.merges import BEFORE_STREAM, merge_event_time, seed, with_rank
from sightings.streaming.sources import file_stream
from sightings.streaming.state_table import VersionedTable

VALUES = ["subdivision_id", "address"]
MEMBERS = with_rank(schemas.ADDRESS)
PAGE_MEMBERS = with_rank(schemas.ADDRESSES)
COUNTS = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("outcome", T.StringType(), False),
        T.StructField("n", T.LongType(), False),
    ]
)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()


def stream_member_merge(
    spark: SparkSession,
    responses_path: str,
    members: DataFrame,
    out_dir: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge schedule members from a stream of landed response files into the member table.

    Batch rows are those of upsert_members (whole responses with a NULL member id or address
    are left out). Returns the member table after every available file is processed.
    """
    table = BucketedTable(spark, f"{out_dir}/members", MEMBERS, "id")
    table.create(seed(members), version=BEFORE_STREAM)

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = accepted_member_rows(schedule_member_rows(batch, distinct=False)).withColumnRenamed("member_id", "id")
        table.merge(epoch, rows, lambda state, rows: merge_event_time(state, rows, "id", VALUES, prefer="latest"))
        table.drop_replaced()

    stream = file_stream(spark, responses_path, schemas.RESPONSES, max_files_per_trigger)
    _run(stream, handle, f"{out_dir}/_checkpoint")
    return table.read().select(schemas.ADDRESS.fieldNames())


def stream_capture_merge(
    spark: SparkSession,
    captures_path: str,
    addresses: DataFrame,
    out_dir: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge page addresses from a stream of capture files into the natural-key table.

    Only successful schedule captures count; rows are stamped with their capture's time.
    Group and spelling come from the earliest sighting, the stored row first at equal time.
    """
    table = BucketedTable(spark, f"{out_dir}/addresses", PAGE_MEMBERS, "address_id")
    table.create(seed(localize_utc(addresses)), version=BEFORE_STREAM)

    def handle(batch: DataFrame, epoch: int) -> None:
        keys = natural_key(clean_cells(html_table_rows(batch)))
        rows = keys.withColumnRenamed("group_id", "subdivision_id")
        table.merge(epoch, rows, lambda state, rows: merge_event_time(state, rows, "address_id", VALUES, prefer="earliest"))
        table.drop_replaced()

    stream = file_stream(spark, captures_path, schemas.CAPTURES, max_files_per_trigger)
    _run(stream, handle, f"{out_dir}/_checkpoint")
    return table.read().select(schemas.ADDRESSES.fieldNames())


def stream_outcome_counts(
    spark: SparkSession,
    responses_path: str,
    out_dir: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running counts of response outcomes per (run_id, kind, outcome) over a response stream.

    A seq is counted once even when its copy arrives in a later micro-batch: the stream drops
    duplicates on seq with its state store before aggregating, once bodies are judged and gone. Each micro-batch writes the
    complete counts as a new version; the newest committed version is returned.
    """
    stream = file_stream(spark, responses_path, schemas.RESPONSES, max_files_per_trigger)
    triaged = response_triage(stream, carry=["run_id"])
    counts = triaged.groupBy("run_id", "kind", "outcome").agg(F.count(F.lit(1)).alias("n"))
    table = VersionedTable(spark, out_dir, "counts", COUNTS, spark.createDataFrame([], COUNTS))

    def handle(batch: DataFrame, epoch: int) -> None:
        table.apply(epoch, lambda _previous: batch)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.current()


# Reference SQL (DuckDB): the streamed results equal these batch answers over all files.
STREAMING_OUTCOME_COUNTS_SQL = """
SELECT run_id, kind,
  CASE
    WHEN kind = 'schedule' THEN CASE
      WHEN status = 404 THEN 'empty'
      WHEN status <> 200 OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'error'
      WHEN coalesce(json_type(body, '$.scheduleDetails'), 'NULL') = 'NULL' THEN 'empty'
      WHEN json_type(body, '$.scheduleDetails') <> 'ARRAY' THEN 'error'
      WHEN json_array_length(body, '$.scheduleDetails') = 0 THEN 'empty'
      ELSE 'ok' END
    WHEN kind = 'listing' THEN CASE
      WHEN status <> 200 OR NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'error'
      WHEN json_array_length(body) = 0 THEN 'empty'
      ELSE 'ok' END
    WHEN kind = 'lookup' THEN CASE
      WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' THEN 'ok' ELSE 'error' END
    ELSE 'error' END AS outcome,
  count(*) AS n
FROM (SELECT DISTINCT * FROM responses) GROUP BY ALL
"""
STREAMING_MEMBER_MERGE_SQL = """
WITH rows AS (
  SELECT DISTINCT r.seq, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$.memberId') AS id,
         json_extract_string(r.body, '$.subdivisionId') AS subdivision_id,
         json_extract_string(e.value, '$.address') AS address, r.observed_at
  FROM (SELECT DISTINCT * FROM responses) r, json_each(r.body, '$.scheduleDetails') e
  WHERE r.kind = 'schedule' AND r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
    AND json_type(r.body, '$.scheduleDetails') = 'ARRAY'
),
batch AS (SELECT * FROM rows WHERE seq NOT IN (SELECT seq FROM rows WHERE id IS NULL OR address IS NULL)),
sightings AS (
  SELECT id, subdivision_id, address, first_seen_at AS f, last_seen_at AS t, 0 AS src, -1 AS seq, -1 AS pos FROM address
  UNION ALL
  SELECT id, subdivision_id, address, observed_at, observed_at, 1, seq, pos FROM batch
)
SELECT id, v.g AS subdivision_id, v.a AS address, first_seen_at, last_seen_at FROM (
  SELECT id, arg_max({'g': subdivision_id, 'a': address}, (t, src, seq, pos)) AS v,
         min(f) AS first_seen_at, max(t) AS last_seen_at
  FROM sightings GROUP BY id
)
"""
