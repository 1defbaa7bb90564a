"""Change history reconstructed from the stored state and the landed sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightings.functions.text import norm_text
from sightings.functions.time import utc_week_start
from sightings.operators.ordering import equal_series, with_previous
from sightings.session import new_output_dir


def member_sightings(members: DataFrame, accepted_rows: DataFrame) -> DataFrame:
    """Sightings of each member: the stored row first (at its last_seen_at), then every
    accepted batch row. Columns: member_id, subdivision_id, address, time, src, seq, pos;
    `src` is 0 for the stored row and 1 for batch rows, and leads the ordering."""
    stored = members.select(
        F.col("id").alias("member_id"),
        "subdivision_id",
        "address",
        F.col("last_seen_at").alias("time"),
        F.lit(0).alias("src"),
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("int").alias("pos"),
    )
    batch = accepted_rows.select(
        "member_id",
        "subdivision_id",
        "address",
        F.col("observed_at").alias("time"),
        F.lit(1).alias("src"),
        "seq",
        "pos",
    )
    return stored.unionByName(batch)


def _with_previous(sightings: DataFrame, column: str) -> DataFrame:
    """Sightings that have a predecessor, with the predecessor's `column` as `_prev`.

    A hot group's members are sighted in every poll of it, so the rows of one member are
    split over tasks by range instead of gathered in one window partition.
    """
    p = with_previous(sightings, "member_id", ["src", "time", "seq", "pos"], [column])
    return p.where("_has_prev").withColumnRenamed(f"_prev_{column}", "_prev")


def member_group_moves(sightings: DataFrame) -> DataFrame:
    """Each consecutive pair of a member's sightings whose group differs, NULL counting as a
    value: member_id, from_group, to_group, and moved_at, seq, pos of the later sighting."""
    p = _with_previous(sightings, "subdivision_id")
    return p.where(~F.col("_prev").eqNullSafe(F.col("subdivision_id"))).select(
        "member_id",
        F.col("_prev").alias("from_group"),
        F.col("subdivision_id").alias("to_group"),
        F.col("time").alias("moved_at"),
        "seq",
        "pos",
    )


def address_changes(sightings: DataFrame) -> DataFrame:
    """Each consecutive pair of a member's sightings whose address text differs exactly.

    Columns: member_id, old_address, new_address, changed_at, seq, pos, same_norm (the two
    texts are equal ignoring case and spacing).
    """
    p = _with_previous(sightings, "address")
    return p.where(~F.col("_prev").eqNullSafe(F.col("address"))).select(
        "member_id",
        F.col("_prev").alias("old_address"),
        F.col("address").alias("new_address"),
        F.col("time").alias("changed_at"),
        "seq",
        "pos",
        F.coalesce(norm_text("_prev") == norm_text("address"), F.lit(False)).alias("same_norm"),
    )


def member_address_history(accepted_rows: DataFrame) -> DataFrame:
    """Every address and group that a member has had, with the first and last sighting of each.

    One row per unbroken series of a member's sightings with the same address text and group: member_id,
    version (from 1), address, subdivision_id, first_seen_at, last_seen_at, is_current. A return to an earlier
    address is a new version. `accepted_rows` has each sighting once.
    """
    series = equal_series(accepted_rows, "member_id", ["observed_at", "seq", "pos"], ["address", "subdivision_id"])
    return series.select(
        "member_id",
        "version",
        "address",
        "subdivision_id",
        F.col("_from").alias("first_seen_at"),
        F.col("_to").alias("last_seen_at"),
        F.col("is_last").alias("is_current"),
    )


def schedule_changes(accepted_rows: DataFrame) -> DataFrame:
    """Members added to or removed from a group's schedule between successive accepted
    responses: group_id, seq, observed_at (of the later response), member_id, change.

    Responses are ordered per group by (observed_at, seq) on one small row per response,
    range-partitioned so that a hot group's responses span several tasks; the member sets are
    then compared with a full outer join on (later seq, member_id). The narrow accepted rows
    feed both steps, so they are written once to the shared work folder.
    """
    spark = accepted_rows.sparkSession
    path = new_output_dir(spark, "accepted_members")
    accepted_rows.select("request_key", "seq", "observed_at", "member_id").write.parquet(path)
    accepted_rows = spark.read.parquet(path)
    docs = accepted_rows.select(F.col("request_key").alias("group_id"), "seq", "observed_at").distinct()
    pairs = (
        with_previous(docs, "group_id", ["observed_at", "seq"], ["seq"])
        .where("_has_prev")
        .select("group_id", "seq", "observed_at", F.col("_prev_seq").alias("prev_seq"))
    )
    members = accepted_rows.where(F.col("member_id").isNotNull()).select("seq", "member_id").distinct()
    cur = pairs.join(members, "seq").select("group_id", "seq", "observed_at", "member_id", F.lit(True).alias("_cur"))
    prev = (
        pairs.join(members.withColumnRenamed("seq", "prev_seq"), "prev_seq")
        .select("group_id", "seq", "observed_at", "member_id", F.lit(True).alias("_prev"))
    )
    both = cur.join(prev, ["group_id", "seq", "observed_at", "member_id"], "full")
    return both.where(F.col("_cur").isNull() | F.col("_prev").isNull()).select(
        "group_id",
        "seq",
        "observed_at",
        "member_id",
        F.when(F.col("_cur").isNotNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
    )


def new_members_by_week(members: DataFrame) -> DataFrame:
    """Members first seen per week (weeks start Monday 00:00 UTC): week_start, n_new."""
    return members.groupBy(utc_week_start("first_seen_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_new")
    )


# Reference SQL (DuckDB) for histories over the stored table and the accepted schedule rows.
_ACCEPTED_ROWS = """
WITH rows AS (
  SELECT DISTINCT r.seq, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$.memberId') AS member_id,
         json_extract_string(r.body, '$.subdivisionId') AS subdivision_id,
         json_extract_string(e.value, '$.address') AS address, r.observed_at
  FROM (SELECT DISTINCT * FROM responses) r, json_each(r.body, '$.scheduleDetails') e
  WHERE r.kind = 'schedule' AND r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
    AND json_type(r.body, '$.scheduleDetails') = 'ARRAY'
)
SELECT * FROM rows WHERE seq NOT IN (SELECT seq FROM rows WHERE member_id IS NULL OR address IS NULL)
"""
_SIGHTINGS = f"""
SELECT id AS member_id, subdivision_id, address, last_seen_at AS t, 0 AS src, NULL::BIGINT AS seq, NULL::INTEGER AS pos
FROM address
UNION ALL
SELECT member_id, subdivision_id, address, observed_at, 1, seq, pos FROM ({_ACCEPTED_ROWS})
"""
MEMBER_GROUP_MOVES_SQL = f"""
SELECT member_id, prev AS from_group, subdivision_id AS to_group, t AS moved_at, seq, pos FROM (
  SELECT *, lag(subdivision_id) OVER w AS prev, lag(src) OVER w AS prev_src
  FROM ({_SIGHTINGS}) WINDOW w AS (PARTITION BY member_id ORDER BY src, t, seq NULLS FIRST, pos NULLS FIRST)
) WHERE prev_src IS NOT NULL AND prev IS DISTINCT FROM subdivision_id
"""
ADDRESS_CHANGES_SQL = rf"""
SELECT member_id, prev AS old_address, address AS new_address, t AS changed_at, seq, pos,
  coalesce(
    trim(regexp_replace(upper(replace(prev, 'ß', 'SS')), '[\s\x{{A0}}\x{{2000}}-\x{{200A}}\x{{3000}}]+', ' ', 'g'), ' ')
    = trim(regexp_replace(upper(replace(address, 'ß', 'SS')), '[\s\x{{A0}}\x{{2000}}-\x{{200A}}\x{{3000}}]+', ' ', 'g'), ' '),
    false) AS same_norm
FROM (
  SELECT *, lag(address) OVER w AS prev, lag(src) OVER w AS prev_src
  FROM ({_SIGHTINGS}) WINDOW w AS (PARTITION BY member_id ORDER BY src, t, seq NULLS FIRST, pos NULLS FIRST)
) WHERE prev_src IS NOT NULL AND prev IS DISTINCT FROM address
"""
_UPSERTED_MEMBERS = """
WITH b AS ({batch}),
f AS (
  SELECT member_id AS id, arg_max({{'g': subdivision_id, 'a': address}}, (observed_at, seq, pos)) AS v,
         max(observed_at) AS t_last, min(observed_at) AS t_first
  FROM b GROUP BY member_id
)
SELECT coalesce(s.id, f.id) AS id,
       CASE WHEN f.id IS NOT NULL THEN f.v.g ELSE s.subdivision_id END AS subdivision_id,
       CASE WHEN f.id IS NOT NULL THEN f.v.a ELSE s.address END AS address,
       CASE WHEN s.id IS NOT NULL THEN s.first_seen_at ELSE f.t_first END AS first_seen_at,
       CASE WHEN f.id IS NOT NULL THEN f.t_last ELSE s.last_seen_at END AS last_seen_at
FROM address s FULL OUTER JOIN f ON s.id = f.id
"""
MEMBERS_AS_OF_SQL = _UPSERTED_MEMBERS.format(
    batch=f"SELECT * FROM ({_ACCEPTED_ROWS}) WHERE observed_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00'"
)
NEW_MEMBERS_BY_WEEK_SQL = f"""
SELECT CAST(date_trunc('week', timezone('UTC', first_seen_at)) AS DATE) AS week_start, count(*) AS n_new
FROM ({_UPSERTED_MEMBERS.format(batch=_ACCEPTED_ROWS)}) GROUP BY 1
"""
VANISHED_MEMBERS_SQL = f"""
WITH m AS ({_UPSERTED_MEMBERS.format(batch=_ACCEPTED_ROWS)}),
done AS (
  SELECT request_key, max(observed_at) AS t FROM (SELECT DISTINCT * FROM responses WHERE kind = 'schedule')
  WHERE status = 404 OR (status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND coalesce(json_type(body, '$.scheduleDetails'), 'NULL') IN ('NULL', 'ARRAY'))
  GROUP BY request_key
),
g AS (
  SELECT s.id, CASE WHEN d.request_key IS NOT NULL THEN d.t ELSE s.last_scraped_at END AS last_scraped_at
  FROM subdivision s LEFT JOIN done d ON s.id = d.request_key
)
SELECT m.id, m.subdivision_id, m.last_seen_at, g.last_scraped_at
FROM m JOIN g ON m.subdivision_id = g.id
WHERE g.last_scraped_at IS NOT NULL AND g.last_scraped_at > m.last_seen_at
"""
SCHEDULE_CHANGES_SQL = """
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
accepted AS (
  SELECT * FROM rows WHERE seq NOT IN (
    SELECT seq FROM rows WHERE member_id IS NULL OR address IS NULL
       OR (subdivision_id IS NOT NULL AND subdivision_id NOT IN (SELECT id FROM known WHERE id IS NOT NULL)))
),
docs AS (
  SELECT request_key AS group_id, seq, observed_at,
         lag(seq) OVER (PARTITION BY request_key ORDER BY observed_at, seq) AS prev_seq
  FROM (SELECT DISTINCT request_key, seq, observed_at FROM accepted)
),
members AS (SELECT DISTINCT seq, member_id FROM accepted WHERE member_id IS NOT NULL)
SELECT d.group_id, d.seq, d.observed_at, m.member_id, 'added' AS change
FROM docs d JOIN members m ON m.seq = d.seq
WHERE d.prev_seq IS NOT NULL AND m.member_id NOT IN (SELECT member_id FROM members p WHERE p.seq = d.prev_seq)
UNION ALL
SELECT d.group_id, d.seq, d.observed_at, m.member_id, 'removed'
FROM docs d JOIN members m ON m.seq = d.prev_seq
WHERE m.member_id NOT IN (SELECT member_id FROM members c WHERE c.seq = d.seq)
"""
MEMBER_ADDRESS_HISTORY_SQL = f"""
WITH marked AS (
  SELECT *, CASE WHEN lag(seq) OVER w IS NOT NULL AND lag(address) OVER w = address
                  AND lag(subdivision_id) OVER w IS NOT DISTINCT FROM subdivision_id THEN 0 ELSE 1 END AS starts
  FROM ({_ACCEPTED_ROWS}) WINDOW w AS (PARTITION BY member_id ORDER BY observed_at, seq, pos)
),
placed AS (SELECT *, sum(starts) OVER (PARTITION BY member_id ORDER BY observed_at, seq, pos) AS version FROM marked)
SELECT member_id, CAST(version AS BIGINT) AS version, any_value(address) AS address, any_value(subdivision_id) AS subdivision_id,
       min(observed_at) AS first_seen_at, max(observed_at) AS last_seen_at,
       version = max(version) OVER (PARTITION BY member_id) AS is_current
FROM placed GROUP BY member_id, version
"""
