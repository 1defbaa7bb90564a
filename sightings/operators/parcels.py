"""Parcel addresses: composition from street parts, matching to members, search work list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightings.functions.text import norm_text, percent_encode_path
from sightings.operators.refresh import stale_groups
from sightings.operators.sites import similar_texts
from sightings.sources.payloads import OK

PARTS = ("StreetNumb", "StreetDir", "StreetName", "StreetType")


def composed_address(parts=PARTS) -> Column:
    """The parts joined by single spaces; NULL if one of them is."""
    spaced = [c for p in parts for c in (F.lit(" "), F.col(p))]
    return F.concat(*spaced[1:])


def compose_address(parcels: DataFrame, parts=PARTS) -> DataFrame:
    """apn and the parts joined by single spaces, for parcels whose parts are all non-NULL.

    Parts are used exactly as stored: an empty part still gets its separator.
    """
    whole = parcels.select("apn", composed_address(parts).alias("address"))
    return whole.where(F.col("address").isNotNull())


def address_preview(parcels: DataFrame, n: int = 10) -> DataFrame:
    """Any `n` composed addresses; which ones is unspecified."""
    return compose_address(parcels).limit(n)


def unmatched_parcels(parcels: DataFrame, members: DataFrame) -> DataFrame:
    """Composed addresses whose normalised form equals that of no member address."""
    known = members.where(F.col("address").isNotNull()).select(norm_text("address").alias("_k"))
    composed = compose_address(parcels)
    return composed.join(known, norm_text(F.col("address")) == F.col("_k"), "left_anti")


def request_worklist(
    groups: DataFrame,
    parcels: DataFrame,
    now: dt.datetime,
    schedule_base: str,
    search_base: str,
) -> DataFrame:
    """URLs an outside fetcher should request next: kind, request_key, url.

    Schedules of the groups due at `now`, and one address search per distinct composed parcel
    address, percent-encoded as a URL path. Nothing is fetched.
    """
    schedules = stale_groups(groups, now).select(
        F.lit("schedule").alias("kind"),
        F.col("id").alias("request_key"),
        F.concat(F.lit(schedule_base.rstrip("/") + "/"), F.col("id")).alias("url"),
    )
    searches = (
        compose_address(parcels)
        .select(F.col("address").alias("request_key"))
        .distinct()
        .select(
            F.lit("lookup").alias("kind"),
            "request_key",
            F.concat(F.lit(search_base.rstrip("/") + "/"), percent_encode_path("request_key")).alias("url"),
        )
    )
    return schedules.unionByName(searches)


# Street words and their postal abbreviations, used to match spellings across sources.
STREET_WORDS = {
    "NORTH": "N", "SOUTH": "S", "EAST": "E", "WEST": "W",
    "STREET": "ST", "AVENUE": "AVE", "ROAD": "RD", "DRIVE": "DR", "LANE": "LN", "COURT": "CT",
    "CIRCLE": "CIR", "BOULEVARD": "BLVD", "PLACE": "PL", "TRAIL": "TRL", "WAY": "WAY",
    "PARKWAY": "PKWY", "TERRACE": "TER",
}


def standard_address(c: Column) -> Column:
    """Normalised address with punctuation dropped and street words abbreviated."""
    base = F.regexp_replace(norm_text(c), r"[^\p{L}\p{N} ]", " ")
    words = F.split(norm_text(base), " ")
    mapping = F.create_map(*[F.lit(x) for kv in STREET_WORDS.items() for x in kv])
    abbreviated = F.transform(words, lambda w: F.coalesce(F.element_at(mapping, w), w))
    return F.array_join(abbreviated, " ")


def _mistyped(parcels: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of parcels and members whose standard addresses `_std` differ by one typing error.

    Numbers, directions and street types must agree, since another one is another address.
    """
    abbreviations = F.array(*[F.lit(w) for w in STREET_WORDS.values()])
    fixed = lambda w: w.rlike("[0-9]") | F.array_contains(abbreviations, w)
    texts = lambda rows: (
        rows.select(F.col("_std").alias("text"))
        .distinct()
        .withColumn("digits", F.array_join(F.filter(F.split("text", " "), fixed), " "))
        .where("digits RLIKE '[0-9]'")
    )
    unmatched = parcels.join(members.select("_std"), "_std", "left_anti")
    pairs = similar_texts(texts(unmatched), texts(members), max_errors=1).select(F.col("text").alias("_std"), "other")
    return pairs.join(parcels, "_std").drop("_std").join(members.withColumnRenamed("_std", "other"), "other").drop("other")


def parcel_member_match(parcels: DataFrame, members: DataFrame, lookups: DataFrame) -> DataFrame:
    """Match parcel addresses to member accounts across spelling differences.

    Columns: parcel_address, n_parcels, apn, member_id, member_address, method, found_address.
    `method` is 'exact' (same text), 'normalized' (same text ignoring case and spacing),
    'standardized' (also ignoring punctuation and street-word abbreviations), 'lookup' (an
    address search for the parcel's text returned the member's account; `found_address` is the
    address that its latest result gave) or 'mistyped' (no member has the parcel's standardized
    text, and one typing error in a name explains the difference). Each (parcel_address, member_id) pair appears once,
    with its strictest method.

    Parcels that share an address text count as one: `n_parcels` of them, of which `apn` is the
    smallest. So an address with many parcels and many accounts costs a row for each account, not
    for each pair. `compose_address` leads from the text to all its parcels.
    """
    composed = (
        compose_address(parcels)
        .groupBy(F.col("address").alias("parcel_address"))
        .agg(F.count("*").alias("n_parcels"), F.min("apn").alias("apn"))
    )
    mem = members.where(F.col("address").isNotNull()).select(
        F.col("id").alias("member_id"), F.col("address").alias("member_address")
    )
    keyed_p = composed.select("*", standard_address(F.col("parcel_address")).alias("_std"))
    keyed_m = mem.select("*", standard_address(F.col("member_address")).alias("_std"))
    # Texts of punctuation alone have an empty form, which says nothing.
    by_std = keyed_p.where("_std <> ''").join(keyed_m, "_std").withColumn(
        "_rank",
        F.when(F.col("parcel_address") == F.col("member_address"), F.lit(1))
        .when(norm_text("parcel_address") == norm_text("member_address"), F.lit(2))
        .otherwise(F.lit(3)),
    )
    accounts = (
        lookups.where(F.col("account").isNotNull())
        .groupBy(
            F.col("searched").alias("parcel_address"),
            F.regexp_replace("account", r"^0+(?=\d)", "").alias("member_id"),
        )
        .agg(F.max_by("complete_address", F.struct("observed_at", "seq")).alias("found_address"))
    )
    by_lookup = composed.join(accounts, "parcel_address").join(mem, "member_id").withColumn("_rank", F.lit(4))
    methods = F.array(F.lit("exact"), F.lit("normalized"), F.lit("standardized"), F.lit("lookup"), F.lit("mistyped"))
    by_error = _mistyped(keyed_p, keyed_m).withColumn("_rank", F.lit(5))
    best = F.min(F.struct("_rank", "n_parcels", "apn", "member_address", "found_address")).alias("b")
    return (
        by_std.drop("_std")
        .unionByName(by_lookup, allowMissingColumns=True)
        .unionByName(by_error, allowMissingColumns=True)
        .groupBy("parcel_address", "member_id")
        .agg(best)
        .select(
            "parcel_address",
            "b.n_parcels",
            "b.apn",
            "member_id",
            "b.member_address",
            F.element_at(methods, F.col("b._rank")).alias("method"),
            "b.found_address",
        )
    )


def irrigation_status(parcels: DataFrame, searches: DataFrame) -> DataFrame:
    """Whether each parcel is irrigated, by what the searches for its address returned.

    `searches` comes from `parse_lookups`. Columns: apn, zip, address, status, account, subdivision_id,
    last_searched_at. The status is the first that applies: 'incomplete' (the parcel has no whole address),
    'unsearched', 'found', 'not_found' (a search ended with status 404) or 'failed'. Account and group come from
    the latest search that found one.

    Searches are reduced to one row per text before they meet parcels, so an address is judged once however
    many parcels share it.
    """
    ok = F.col("outcome") == OK
    found = F.max_by(F.when(ok, F.struct("account", "subdivision_id")), F.when(ok, F.struct("observed_at", "seq")))
    judged = searches.groupBy("searched").agg(
        found.alias("found"),
        F.max(ok).alias("any_ok"),
        F.max(F.col("status") == 404).alias("any_missing"),
        F.max("observed_at").alias("last_searched_at"),
    )
    composed = parcels.select("apn", "zip", composed_address().alias("address"))
    status = (
        F.when(F.col("address").isNull(), F.lit("incomplete"))
        .when(F.col("searched").isNull(), F.lit("unsearched"))
        .when(F.col("any_ok"), F.lit("found"))
        .when(F.col("any_missing"), F.lit("not_found"))
        .otherwise(F.lit("failed"))
    )
    return composed.join(judged, F.col("address") == F.col("searched"), "left").select(
        "apn", "zip", "address", status.alias("status"), "found.account", "found.subdivision_id", "last_searched_at"
    )


def irrigation_coverage(statuses: DataFrame) -> DataFrame:
    """Parcels per ZIP and status: zip, status, n."""
    return statuses.groupBy("zip", "status").agg(F.count("*").alias("n"))


# Reference SQL (DuckDB) for the parcel address composition.
COMPOSE_ADDRESS_SQL = """
SELECT apn, StreetNumb || ' ' || StreetDir || ' ' || StreetName || ' ' || StreetType AS address
FROM parcel
WHERE StreetNumb IS NOT NULL AND StreetDir IS NOT NULL AND StreetName IS NOT NULL AND StreetType IS NOT NULL
"""

_COMPOSED = "(" + COMPOSE_ADDRESS_SQL + ")"
UNMATCHED_PARCELS_SQL = rf"""
SELECT apn, address FROM {_COMPOSED} p
WHERE trim(regexp_replace(upper(replace(p.address, 'ß', 'SS')), '[\s\x{{A0}}\x{{2000}}-\x{{200A}}\x{{3000}}]+', ' ', 'g'), ' ')
  NOT IN (SELECT trim(regexp_replace(upper(replace(address, 'ß', 'SS')), '[\s\x{{A0}}\x{{2000}}-\x{{200A}}\x{{3000}}]+', ' ', 'g'), ' ')
          FROM address WHERE address IS NOT NULL)
"""
REQUEST_WORKLIST_SQL = f"""
SELECT 'schedule' AS kind, id AS request_key, 'https://host.invalid/schedule/subdivision/' || id AS url
FROM subdivision WHERE last_scraped_at IS NULL OR last_scraped_at < TIMESTAMPTZ '2025-12-29 00:00:00+00'
UNION ALL
SELECT DISTINCT 'lookup', address, 'https://host.invalid/customer/address/search/' || replace(url_encode(address), '%2F', '/')
FROM {_COMPOSED}
"""
PARCEL_IRRIGATION_STATUS_SQL = """
WITH s AS (
  SELECT *, status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AS ok
  FROM (SELECT DISTINCT * FROM responses WHERE kind = 'lookup')
),
j AS (
  SELECT request_key, bool_or(ok) AS any_ok, bool_or(status = 404) AS missing, max(observed_at) AS last_searched_at,
         arg_max({'a': json_extract_string(body, '$.waterAccountNumber'), 'g': json_extract_string(body, '$.subdivisionId')},
                 (observed_at, seq)) FILTER (ok) AS v
  FROM s GROUP BY request_key
),
p AS (SELECT apn, zip, StreetNumb || ' ' || StreetDir || ' ' || StreetName || ' ' || StreetType AS address FROM parcel)
SELECT apn, zip, address,
       CASE WHEN address IS NULL THEN 'incomplete' WHEN request_key IS NULL THEN 'unsearched' WHEN any_ok THEN 'found'
            WHEN missing THEN 'not_found' ELSE 'failed' END AS status,
       v.a AS account, v.g AS subdivision_id, last_searched_at
FROM p LEFT JOIN j ON j.request_key = p.address
"""
