"""Keyed merges that record first and last sighting.

Every merge has the same shape:

1. Fold the batch to one row per key with `groupBy(key)`: the chosen row's attributes via
   `max_by`/`min_by` over the full ordering `(observed_at, seq, pos)`, plus the earliest and
   latest observation time. This is a partial (map-side) aggregation, so repeated sightings
   of a hot key collapse before the shuffle.
2. Full outer join with the state on the key.
3. Pick each column by which side is present. Attributes are never coalesced: an incoming
   NULL group id overwrites a stored one.

Three policies exist. `batch_wins`: a known key takes the batch's attributes and last
sighting even if older than the stored one (a refresh replaces what it saw before).
`keep_state`: a known key only gets a new last sighting (the first spelling sticks).
`event_time`: first = least, last = greatest, attributes from the latest (or earliest) sighting
across state and batch, so arrival order does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = ("observed_at", "seq", "pos")


def fold(
    batch: DataFrame,
    key: str,
    values: Sequence[str],
    *,
    pick: str = "latest",
    order: Sequence[str] = ORDER,
    time: str = "observed_at",
) -> DataFrame:
    """One row per non-NULL key: `key`, the values of its latest (or earliest) row,
    `_first` and `_last` (earliest and latest `time`), and `_pick_time`, the chosen row's time."""
    by = F.struct(*[F.col(c) for c in order])
    chosen = F.struct(*[F.col(c) for c in values], F.col(time).alias("_pick_time"))
    agg = F.max_by if pick == "latest" else F.min_by
    folded = (
        batch.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(agg(chosen, by).alias("_v"), F.min(time).alias("_first"), F.max(time).alias("_last"))
    )
    return folded.select(key, *[F.col("_v")[c].alias(c) for c in values], "_v._pick_time", "_first", "_last")


def _joined(state: DataFrame, folded: DataFrame, key: str) -> DataFrame:
    b = folded.select([F.col(c).alias(f"_b_{c}") for c in folded.columns])
    return state.join(b, state[key] == b[f"_b_{key}"], "full")


def merge_sightings(
    state: DataFrame,
    folded: DataFrame,
    key: str,
    values: Sequence[str],
    *,
    policy: str = "batch_wins",
    prefer: str = "latest",
    first: str = "first_seen_at",
    last: str = "last_seen_at",
) -> DataFrame:
    """Merge a folded batch into a state table; returns the state's columns, one row per key.

    Columns of the state that are neither the key, `values`, `first` nor `last` are carried
    from the state (NULL for new keys).
    """
    j = _joined(state, folded, key)
    in_batch = F.col(f"_b_{key}").isNotNull()
    in_state = F.col(key).isNotNull()
    s = F.col

    def b(c: str) -> Column:
        return F.col(f"_b_{c}")

    if policy == "batch_wins":
        take_batch = in_batch
        new_first = F.when(in_state, s(first)).otherwise(b("_first"))
        new_last = F.when(in_batch, b("_pick_time")).otherwise(s(last))
    elif policy == "keep_state":
        take_batch = ~in_state
        new_first = F.when(in_state, s(first)).otherwise(b("_first"))
        new_last = F.when(in_batch, b("_last")).otherwise(s(last))
    elif policy == "event_time":
        if prefer == "latest":
            # A stored row ranks below batch rows at equal time.
            take_batch = in_batch & (~in_state | (b("_pick_time") >= s(last)))
        else:
            # A stored row ranks first at equal time.
            take_batch = in_batch & (~in_state | (b("_pick_time") < s(first)))
        new_first = F.when(~in_batch, s(first)).when(~in_state, b("_first")).otherwise(F.least(s(first), b("_first")))
        new_last = F.when(~in_batch, s(last)).when(~in_state, b("_last")).otherwise(F.greatest(s(last), b("_last")))
    else:
        raise ValueError(f"unknown merge policy {policy!r}")

    out: list[Column] = []
    for c in state.columns:
        if c == key:
            out.append(F.coalesce(s(key), b(key)).alias(key))
        elif c in values:
            out.append(F.when(take_batch, b(c)).otherwise(s(c)).alias(c))
        elif c == first:
            out.append(new_first.alias(first))
        elif c == last:
            out.append(new_last.alias(last))
        else:
            out.append(F.when(in_state, s(c)).alias(c))
    return j.select(*out)


def upsert_groups(groups: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """Merge listing rows (seq, pos, id, name, observed_at) into the JSON-path group table.

    New id: name of its latest row, both times from the batch, no refresh mark. Known id:
    name and last sighting from its latest row; first sighting and refresh mark kept.
    """
    folded = fold(listing_rows, "id", ["name"])
    return merge_sightings(groups, folded, "id", ["name"], policy="batch_wins")


def accepted_member_rows(member_rows: DataFrame) -> DataFrame:
    """Member rows minus every response that has a row with a NULL member id or address.

    Uses the per-document flag `doc_has_null` when present (computed before flattening, so
    no shuffle is needed); otherwise finds the defective responses with an anti join.
    """
    if "doc_has_null" in member_rows.columns:
        return member_rows.where(~F.col("doc_has_null")).drop("doc_has_null")
    bad = member_rows.where(F.col("member_id").isNull() | F.col("address").isNull()).select("seq").distinct()
    return member_rows.join(bad, "seq", "left_anti")


def upsert_members(members: DataFrame, member_rows: DataFrame) -> DataFrame:
    """Merge accepted schedule member rows into the member table, keyed by member id.

    The latest (observed_at, seq, pos) row of a member wins, so a member repeated in one
    document takes its later element. A known member takes group id (even NULL), address and
    last sighting from that row and keeps its first sighting.
    """
    rows = accepted_member_rows(member_rows).withColumnRenamed("member_id", "id")
    folded = fold(rows, "id", ["subdivision_id", "address"])
    return merge_sightings(members, folded, "id", ["subdivision_id", "address"], policy="batch_wins")


def mark_refreshed(groups: DataFrame, done: DataFrame) -> DataFrame:
    """Set `last_scraped_at` from successful schedule fetches.

    `done` has (request_key, observed_at) of responses whose outcome is ok or empty. Each
    group with a done response gets the latest such time; unknown ids change nothing.
    """
    marks = done.groupBy(F.col("request_key").alias("_done_id")).agg(F.max("observed_at").alias("_done_at"))
    j = groups.join(marks, groups["id"] == marks["_done_id"], "left")
    cols = [
        F.when(F.col("_done_id").isNotNull(), F.col("_done_at")).otherwise(F.col(c)).alias(c)
        if c == "last_scraped_at"
        else F.col(c)
        for c in groups.columns
    ]
    return j.select(*cols)


def upsert_page_groups(groups: DataFrame, option_rows: DataFrame) -> DataFrame:
    """Merge cleaned options (seq, pos, id, name, observed_at) into the page-path group table."""
    rows = option_rows.withColumnRenamed("id", "subdivision_id")
    folded = fold(rows, "subdivision_id", ["name"])
    return merge_sightings(groups, folded, "subdivision_id", ["name"], policy="batch_wins")


def touch_members(addresses: DataFrame, key_rows: DataFrame) -> DataFrame:
    """Merge page addresses by natural key; a known key only gets a new last sighting.

    `key_rows` has address_id, group_id, address, observed_at, seq, pos. A new key takes group
    and spelling from its earliest row, so case or spacing variants never replace it.
    """
    rows = key_rows.withColumnRenamed("group_id", "subdivision_id")
    folded = fold(rows, "address_id", ["subdivision_id", "address"], pick="earliest")
    return merge_sightings(addresses, folded, "address_id", ["subdivision_id", "address"], policy="keep_state")


# Reference SQL (DuckDB) for the merges of every landed listing and schedule into the state.
_LISTING_BATCH = """
SELECT DISTINCT r.seq, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$.id') AS id,
       json_extract_string(e.value, '$.name') AS name, r.observed_at
FROM (SELECT DISTINCT * FROM responses) r, json_each(r.body) e
WHERE r.kind = 'listing' AND r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'ARRAY'
"""
_MEMBER_BATCH = """
WITH rows AS (
  SELECT DISTINCT r.seq, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$.memberId') AS id,
         json_extract_string(r.body, '$.subdivisionId') AS subdivision_id,
         json_extract_string(e.value, '$.address') AS address, r.observed_at
  FROM (SELECT DISTINCT * FROM responses) r, json_each(r.body, '$.scheduleDetails') e
  WHERE r.kind = 'schedule' AND r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
    AND json_type(r.body, '$.scheduleDetails') = 'ARRAY'
)
SELECT * FROM rows WHERE seq NOT IN (SELECT seq FROM rows WHERE id IS NULL OR address IS NULL)
"""
UPSERT_GROUPS_SQL = f"""
WITH b AS ({_LISTING_BATCH}),
f AS (
  SELECT id, arg_max({{'v': name}}, (observed_at, seq, pos)).v AS name, max(observed_at) AS t_last,
         min(observed_at) AS t_first
  FROM b WHERE id IS NOT NULL GROUP BY id
)
SELECT coalesce(s.id, f.id) AS id,
       CASE WHEN f.id IS NOT NULL THEN f.name ELSE s.name END AS name,
       CASE WHEN s.id IS NOT NULL THEN s.first_seen_at ELSE f.t_first END AS first_seen_at,
       CASE WHEN f.id IS NOT NULL THEN f.t_last ELSE s.last_seen_at END AS last_seen_at,
       s.last_scraped_at
FROM subdivision s FULL OUTER JOIN f ON s.id = f.id
"""
UPSERT_MEMBERS_SQL = f"""
WITH b AS ({_MEMBER_BATCH}),
f AS (
  SELECT id, arg_max({{'g': subdivision_id, 'a': address}}, (observed_at, seq, pos)) AS v,
         max(observed_at) AS t_last, min(observed_at) AS t_first
  FROM b GROUP BY id
)
SELECT coalesce(s.id, f.id) AS id,
       CASE WHEN f.id IS NOT NULL THEN f.v.g ELSE s.subdivision_id END AS subdivision_id,
       CASE WHEN f.id IS NOT NULL THEN f.v.a ELSE s.address END AS address,
       CASE WHEN s.id IS NOT NULL THEN s.first_seen_at ELSE f.t_first END AS first_seen_at,
       CASE WHEN f.id IS NOT NULL THEN f.t_last ELSE s.last_seen_at END AS last_seen_at
FROM address s FULL OUTER JOIN f ON s.id = f.id
"""
MARK_REFRESHED_SQL = """
WITH r AS (SELECT DISTINCT * FROM responses WHERE kind = 'schedule'),
done AS (
  SELECT request_key, max(observed_at) AS t FROM r
  WHERE status = 404 OR (status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND coalesce(json_type(body, '$.scheduleDetails'), 'NULL') IN ('NULL', 'ARRAY'))
  GROUP BY request_key
)
SELECT s.id, s.name, s.first_seen_at, s.last_seen_at,
       CASE WHEN d.request_key IS NOT NULL THEN d.t ELSE s.last_scraped_at END AS last_scraped_at
FROM subdivision s LEFT JOIN done d ON s.id = d.request_key
"""
