"""Declared schemas of the landed inputs, the state tables and the JSON payloads.

Tables are always read with these schemas; types are never inferred.
"""

from pyspark.sql import types as T

STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
TS = T.TimestampType()
TS_NTZ = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


# Landed HTTP responses of the JSON path.
RESPONSES = _struct(
    ("seq", LONG, False),
    ("run_id", LONG, False),
    ("kind", STR, False),
    ("request_key", STR, False),
    ("status", INT, False),
    ("body", STR, False),
    ("observed_at", TS, False),
)

# Arrivals of landed responses, re-deliveries included.
DELIVERIES = _struct(("delivery_id", LONG, False), ("seq", LONG, False), ("landed_at", TS, True))

# Rendered HTML pages of the page path.
CAPTURES = _struct(
    ("seq", LONG, False),
    ("run_id", LONG, False),
    ("kind", STR, False),
    ("group_id", STR, True),
    ("html", STR, True),
    ("observed_at", TS, False),
)

# JSON-path group state.
SUBDIVISION = _struct(
    ("id", STR, False),
    ("name", STR, False),
    ("first_seen_at", TS, False),
    ("last_seen_at", TS, False),
    ("last_scraped_at", TS, True),
)

# JSON-path member state, keyed by member id.
ADDRESS = _struct(
    ("id", STR, False),
    ("subdivision_id", STR, True),
    ("address", STR, False),
    ("first_seen_at", TS, False),
    ("last_seen_at", TS, False),
)

# Page-path group state (zoned form; older writers stored naive times).
SUBDIVISIONS = _struct(
    ("subdivision_id", STR, False),
    ("name", STR, False),
    ("first_seen_at", TS, False),
    ("last_seen_at", TS, False),
)

# Page-path member state, keyed by the natural key.
ADDRESSES = _struct(
    ("address_id", STR, False),
    ("subdivision_id", STR, False),
    ("address", STR, False),
    ("first_seen_at", TS, False),
    ("last_seen_at", TS, False),
)

# County parcel extract.
PARCEL = _struct(
    ("apn", STR, False),
    ("StreetNumb", STR, True),
    ("StreetDir", STR, True),
    ("StreetName", STR, True),
    ("StreetType", STR, True),
    ("zip", STR, True),
)

# County address points on a flat grid in feet.
SITES = _struct(("site_id", LONG, False), ("address", STR, True), ("east_ft", LONG, True), ("north_ft", LONG, True))

# Outcome of one considered schedule response in a JSON refresh.
OUTCOMES = _struct(
    ("seq", LONG, False),
    ("group_id", STR, False),
    ("outcome", STR, False),
    ("reason", STR, True),
    ("n_rows", LONG, False),
)

# Current table of water accounts seen in address searches.
ACCOUNTS = _struct(
    ("account", STR, False),
    ("complete_address", STR, True),
    ("subdivision_id", STR, True),
    ("searched", STR, True),
    ("first_seen_at", TS, False),
    ("last_seen_at", TS, False),
    ("n_lookups", LONG, False),
)

# JSON payload shapes; ids arrive as integers and are read as text.
LISTING_ITEM = "struct<id string, name string>"
SCHEDULE_MEMBER = "struct<memberId string, address string>"
TIMED_MEMBER = "struct<memberId string, address string, startTime string>"
LOOKUP_DOC = "struct<waterAccountNumber string, completeAddress string, subdivisionId string>"

# Page-path tables as older versions wrote them: naive times holding UTC clock readings.
LEGACY_SUBDIVISIONS = _struct(
    ("subdivision_id", STR, False),
    ("name", STR, False),
    ("first_seen_at", TS_NTZ, False),
    ("last_seen_at", TS_NTZ, False),
)
LEGACY_ADDRESSES = _struct(
    ("address_id", STR, False),
    ("subdivision_id", STR, False),
    ("address", STR, False),
    ("first_seen_at", TS_NTZ, False),
    ("last_seen_at", TS_NTZ, False),
)

STATE_TABLES = {
    "subdivision": SUBDIVISION,
    "address": ADDRESS,
    "subdivisions": SUBDIVISIONS,
    "addresses": ADDRESSES,
}
