"""Flatten landed JSON responses into rows and classify each response.

Bodies are parsed once into VARIANT with `try_parse_json`, which yields NULL for text that is
not JSON (error pages, truncated bodies), so nothing raises and shape checks stay JVM-side.

Re-delivered responses repeat their row exactly. Operators that report rows or counts take
`distinct=True` and drop copies on the narrowest projection, after flattening, so the shuffle
carries member rows rather than whole bodies. Merges pass `distinct=False`: folding a key with
min/max/max_by gives the same result whether a copy is present or not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightings import schemas

# Kinds of landed responses.
LISTING, SCHEDULE, LOOKUP = "listing", "schedule", "lookup"
# Outcomes of a response; the first two count as success.
OK, EMPTY, ERROR = "ok", "empty", "error"


def _first_char(body: Column) -> Column:
    """First character after JSON whitespace: '[' for an array, '{' for an object."""
    return F.regexp_extract(body, r"^[ \t\n\r]*(.)", 1)


def evaluated_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The same rows, with `columns` fixed before anything reads them.

    Spark moves a filter on a computed column below the computation by copying that into the filter, so
    each filter on a parsed body would parse it again. It moves none below a generator.
    """
    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, F.inline(F.array(F.struct(*columns))))


def with_doc(df: DataFrame) -> DataFrame:
    """Add `doc` (the parsed body, NULL when not JSON) and `shape` ('[' array, '{' object).

    The parser stops after the first value, so text behind it would go unnoticed. The body is therefore
    parsed as the first of two elements, and counts only if the second follows it. That one is the body's
    own hash, which no body contains.
    """
    body = F.col("body")
    mark = F.xxhash64(body)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.try_variant_get("_pair", "$[1]", "long") == mark
    doc = df.withColumn("_pair", pair).withColumn("doc", F.when(whole, F.try_variant_get("_pair", "$[0]", "variant")))
    shape = F.when(F.col("doc").isNotNull(), _first_char(body)).otherwise(F.lit(""))
    return evaluated_once(doc.drop("_pair"), ["doc"]).withColumn("shape", shape)


def _is_array() -> Column:
    return F.col("shape") == "["


def _is_object() -> Column:
    return F.col("shape") == "{"


def _details(doc: Column, member: str = schemas.SCHEDULE_MEMBER) -> Column:
    return F.try_variant_get(doc, "$.scheduleDetails", f"array<{member}>")


def _details_given(doc: Column) -> Column:
    """scheduleDetails is present and not JSON null."""
    raw = F.try_variant_get(doc, "$.scheduleDetails", "variant")
    return raw.isNotNull() & ~F.is_variant_null(raw)


def _distinct(df: DataFrame, keys: list[str], distinct: bool) -> DataFrame:
    """One row per key. Rows are dealt out before copies are dropped, since Spark would otherwise first sort all
    rows that a task has read, which takes memory in proportion to the bodies and finds few copies."""
    if not distinct:
        return df
    return (df if df.isStreaming else df.repartition(*keys)).dropDuplicates(keys)


def json_listing_rows(responses: DataFrame, *, distinct: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """One row per element of each successful listing: seq, pos, id, name, observed_at.

    Only status-200 listings whose body is a JSON array count. Ids are read as text (7 gives
    '7'); a missing or null name is NULL; an id listed twice gives two rows. Response columns
    named in `carry` are appended to each row.
    """
    src = responses.where((F.col("kind") == LISTING) & (F.col("status") == 200)).select(
        "seq", "body", "observed_at", *carry
    )
    items = F.try_variant_get(F.col("doc"), "$", f"array<{schemas.LISTING_ITEM}>")
    rows = (
        with_doc(src)
        .select("seq", "observed_at", *carry, F.posexplode(F.when(_is_array(), items)).alias("pos", "item"))
        .select(
            "seq",
            F.col("pos").cast("int").alias("pos"),
            F.col("item.id").alias("id"),
            F.col("item.name").alias("name"),
            "observed_at",
            *carry,
        )
    )
    return _distinct(rows, ["seq", "pos"], distinct)


def parse_schedules(responses: DataFrame, member: str = schemas.SCHEDULE_MEMBER) -> DataFrame:
    """One row per schedule response, parsed once.

    Columns: seq, run_id, request_key, status, observed_at, outcome (as in response_triage),
    subdivision_id (the document's, as text), details (the typed member array, NULL unless
    the body is an object with an array of members) and doc_has_null (an element has a NULL
    member id or address). Flattening, triage and rejection all read these columns. `member` is the type
    that elements of the member array are read as.
    """
    src = responses.where(F.col("kind") == SCHEDULE).select(
        "seq", "run_id", "kind", "request_key", "status", "body", "observed_at"
    )
    doc = F.when(_is_object() & (F.col("status") == 200), F.col("doc"))
    read = with_doc(src).select(
        "seq",
        "run_id",
        "request_key",
        "status",
        "observed_at",
        _is_object().alias("is_object"),
        F.try_variant_get(doc, "$.subdivisionId", "string").alias("subdivision_id"),
        F.coalesce(_details_given(doc), F.lit(False)).alias("given"),
        _details(doc, member).alias("details"),
    )
    read = evaluated_once(read, ["is_object", "subdivision_id", "given", "details"])
    outcome = schedule_outcome(F.col("is_object"), F.col("given"), F.col("details"))
    parsed = read.select(
        "seq", "run_id", "request_key", "status", "observed_at", outcome.alias("outcome"), "subdivision_id", "details"
    )
    has_null = F.exists("details", lambda m: m.isNull() | m["memberId"].isNull() | m["address"].isNull())
    return parsed.withColumn("doc_has_null", F.coalesce(has_null, F.lit(False)))


def explode_members(parsed: DataFrame, *, distinct: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Member rows of parsed schedules: seq, request_key, pos, member_id, subdivision_id,
    address, observed_at, doc_has_null, and the columns of `parsed` named in `carry`."""
    rows = parsed.select(
        "seq", "request_key", "observed_at", "subdivision_id", "doc_has_null", *carry, F.posexplode("details").alias("pos", "m")
    ).select(
        "seq",
        "request_key",
        F.col("pos").cast("int").alias("pos"),
        F.col("m.memberId").alias("member_id"),
        "subdivision_id",
        F.col("m.address").alias("address"),
        "observed_at",
        "doc_has_null",
        *carry,
    )
    return _distinct(rows, ["seq", "pos"], distinct)


def schedule_member_rows(responses: DataFrame, *, distinct: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """json_nested_rows plus `doc_has_null`: the row's document holds an element with a NULL
    member id or address. The flag is computed on the array before flattening, so rejecting
    whole responses needs no shuffle."""
    return explode_members(parse_schedules(responses.where(F.col("status") == 200)), distinct=distinct, carry=carry)


def json_nested_rows(responses: DataFrame, *, distinct: bool = True) -> DataFrame:
    """One row per member element of each schedule document.

    Columns: seq, request_key, pos, member_id, subdivision_id, address, observed_at. The group
    id is the one the document states, not the requested one. Empty, null, missing or
    non-array member lists, unparsable bodies and statuses other than 200 give no rows.
    """
    return schedule_member_rows(responses, distinct=distinct).drop("doc_has_null")


def parse_lookups(responses: DataFrame) -> DataFrame:
    """One row per address search, parsed once: seq, searched, status, observed_at, outcome (as in
    response_triage), account, complete_address, subdivision_id. The last three are NULL unless it is ok."""
    src = responses.where(F.col("kind") == LOOKUP).select("seq", "request_key", "kind", "status", "body", "observed_at")
    found = F.when(_is_object() & (F.col("status") == 200), F.try_variant_get(F.col("doc"), "$", schemas.LOOKUP_DOC))
    parsed = with_doc(src).select("seq", "request_key", "status", "observed_at", found.alias("d"))
    return evaluated_once(parsed, ["d"]).select(
        "seq",
        F.col("request_key").alias("searched"),
        "status",
        "observed_at",
        F.when(F.col("d").isNotNull(), F.lit(OK)).otherwise(F.lit(ERROR)).alias("outcome"),
        F.col("d.waterAccountNumber").alias("account"),
        F.col("d.completeAddress").alias("complete_address"),
        F.col("d.subdivisionId").alias("subdivision_id"),
    )


def json_lookup_rows(responses: DataFrame, *, distinct: bool = True) -> DataFrame:
    """One row per successful address search: seq, searched, account, complete_address,
    subdivision_id, observed_at. Only status 200 with a JSON object body counts."""
    rows = parse_lookups(responses.where(F.col("status") == 200)).where(F.col("outcome") == OK).select(
        "seq", "searched", "account", "complete_address", "subdivision_id", "observed_at"
    )
    return _distinct(rows, ["seq"], distinct)


def schedule_outcome(is_object: Column, given: Column, details: Column) -> Column:
    """Outcome of a schedule response: 404 is an empty schedule; another non-200 status, a body that is not a
    JSON object, or a non-array member list is an error; a missing, null or empty list is empty."""
    status = F.col("status")
    return (
        F.when(status == 404, F.lit(EMPTY))
        .when(status != 200, F.lit(ERROR))
        .when(~is_object, F.lit(ERROR))
        .when(~given, F.lit(EMPTY))
        .when(details.isNull(), F.lit(ERROR))
        .when(F.size(details) == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )


def outcome_expr() -> Column:
    """Outcome of a landed response from kind, status and the `doc`/`shape` of `with_doc`.

    Schedule: see `schedule_outcome`. Listing: a JSON array is ok (empty if it has no elements).
    Lookup: a JSON object is ok.
    """
    kind, status, doc = F.col("kind"), F.col("status"), F.col("doc")
    schedule = schedule_outcome(_is_object(), _details_given(doc), _details(doc))
    listing = (
        F.when((status != 200) | ~_is_array(), F.lit(ERROR))
        .when(F.size(F.try_variant_get(doc, "$", "array<variant>")) == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    lookup = F.when((status == 200) & _is_object(), F.lit(OK)).otherwise(F.lit(ERROR))
    return (
        F.when(kind == SCHEDULE, schedule)
        .when(kind == LISTING, listing)
        .when(kind == LOOKUP, lookup)
        .otherwise(F.lit(ERROR))
    )


def response_triage(responses: DataFrame, *, distinct: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """One row per response: seq, kind, request_key, observed_at, outcome, and the response
    columns named in `carry`."""
    rows = with_doc(responses).select(
        "seq", "kind", "request_key", "observed_at", outcome_expr().alias("outcome"), *carry
    )
    return _distinct(rows, ["seq"], distinct)


def quarantine_bad_bodies(responses: DataFrame, *, distinct: bool = True) -> DataFrame:
    """Status-200 responses whose body lacks the shape its kind requires.

    Listing: not a JSON array. Schedule: not a JSON object, or a member list that is present
    but neither an array nor null. Lookup: not a JSON object. Error statuses are not included.
    """
    kind, doc = F.col("kind"), F.col("doc")
    bad_schedule = ~_is_object() | (_details_given(doc) & _details(doc).isNull())
    bad = (
        F.when(kind == LISTING, ~_is_array())
        .when(kind == SCHEDULE, bad_schedule)
        .when(kind == LOOKUP, ~_is_object())
        .otherwise(F.lit(False))
    )
    src = responses.where(F.col("status") == 200).select("seq", "kind", "request_key", "observed_at", "body")
    flagged = with_doc(src).select("seq", "kind", "request_key", "observed_at", "body", bad.alias("bad"))
    rows = flagged.where("bad").drop("bad")
    return _distinct(rows, ["seq"], distinct)


# Reference SQL (DuckDB) for the flattening and triage of landed responses.
_DISTINCT_RESPONSES = "(SELECT DISTINCT * FROM responses)"

JSON_LISTING_ROWS_SQL = f"""
SELECT r.seq, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$.id') AS id,
       json_extract_string(e.value, '$.name') AS name, r.observed_at
FROM {_DISTINCT_RESPONSES} r, json_each(r.body) e
WHERE r.kind = 'listing' AND r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'ARRAY'
"""
JSON_NESTED_ROWS_SQL = f"""
SELECT r.seq, r.request_key, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$.memberId') AS member_id,
       json_extract_string(r.body, '$.subdivisionId') AS subdivision_id,
       json_extract_string(e.value, '$.address') AS address, r.observed_at
FROM {_DISTINCT_RESPONSES} r, json_each(r.body, '$.scheduleDetails') e
WHERE r.kind = 'schedule' AND r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
  AND json_type(r.body, '$.scheduleDetails') = 'ARRAY'
"""
JSON_LOOKUP_ROWS_SQL = f"""
SELECT seq, request_key AS searched, json_extract_string(body, '$.waterAccountNumber') AS account,
       json_extract_string(body, '$.completeAddress') AS complete_address,
       json_extract_string(body, '$.subdivisionId') AS subdivision_id, observed_at
FROM {_DISTINCT_RESPONSES} r
WHERE kind = 'lookup' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
"""
RESPONSE_TRIAGE_SQL = f"""
SELECT seq, kind, request_key, observed_at,
  CASE
    WHEN kind = 'schedule' THEN CASE
      WHEN status = 404 THEN 'empty'
      WHEN status <> 200 THEN 'error'
      WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'error'
      WHEN json_type(body, '$.scheduleDetails') IS NULL OR json_type(body, '$.scheduleDetails') = 'NULL' THEN 'empty'
      WHEN json_type(body, '$.scheduleDetails') <> 'ARRAY' THEN 'error'
      WHEN json_array_length(body, '$.scheduleDetails') = 0 THEN 'empty'
      ELSE 'ok' END
    WHEN kind = 'listing' THEN CASE
      WHEN status <> 200 OR NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'error'
      WHEN json_array_length(body) = 0 THEN 'empty'
      ELSE 'ok' END
    WHEN kind = 'lookup' THEN CASE
      WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' THEN 'ok' ELSE 'error' END
    ELSE 'error' END AS outcome
FROM {_DISTINCT_RESPONSES} r
"""
QUARANTINE_BAD_BODIES_SQL = f"""
SELECT seq, kind, request_key, observed_at, body FROM {_DISTINCT_RESPONSES} r
WHERE status = 200 AND CASE
  WHEN kind NOT IN ('listing', 'schedule', 'lookup') THEN false
  WHEN NOT json_valid(body) THEN true
  WHEN kind = 'listing' THEN json_type(body) <> 'ARRAY'
  WHEN json_type(body) <> 'OBJECT' THEN true
  WHEN kind = 'schedule' THEN coalesce(json_type(body, '$.scheduleDetails'), 'NULL') NOT IN ('NULL', 'ARRAY')
  ELSE false END
"""
RESPONSE_DEDUPE_SQL = """
SELECT DISTINCT seq, run_id, kind, request_key, status, body, observed_at FROM responses
"""
