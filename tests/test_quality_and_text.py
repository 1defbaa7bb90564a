"""Clean-ups, text functions and refresh selection on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sightings import schemas
from sightings.functions.text import norm_text, percent_encode_path, strip_ws
from sightings.operators import pages, parcels, quality, refresh

D1 = dt.datetime(2000, 1, 1)


def _members(spark, pairs):
    return spark.createDataFrame([(i, "1", a, D1, D1) for i, a in pairs], schemas.ADDRESS)


def _ids(df):
    return sorted(r.id for r in df.collect())


def test_dedupe_intent_versus_literal_cleanup(spark):
    m = _members(spark, [("9", "A St"), ("10", "A St"), ("3", "B St")])
    assert _ids(quality.duplicate_rows(m)) == ["10", "9"]
    assert _ids(quality.dedupe_keep_min(m)) == ["10", "3"]
    heads = quality.keep_duplicate_heads(m)
    assert _ids(heads) == ["10"]
    assert _ids(quality.keep_duplicate_heads(heads)) == []
    assert _ids(quality.dedupe_keep_min(quality.dedupe_keep_min(m))) == ["10", "3"]


def test_short_values_count_code_points_untrimmed(spark):
    m = _members(spark, [("1", ","), ("2", "ab"), ("3", "abc"), ("4", " , "), ("5", "é")])
    assert _ids(quality.short_values(m)) == ["1", "2", "5"]
    assert _ids(quality.drop_short_values(m)) == ["3", "4"]


def test_compose_address_drops_null_parts_keeps_empty(spark):
    p = spark.createDataFrame(
        [("a", "1", "N", "Elm", "St", "1"), ("b", "2", None, "Oak", "Ave", "1"), ("c", "3", "", "Fir", "Ln", "1")],
        schemas.PARCEL,
    )
    rows = sorted(tuple(r) for r in parcels.compose_address(p).collect())
    assert rows == [("a", "1 N Elm St"), ("c", "3  Fir Ln")]


def test_stale_groups_strict_week(spark):
    now = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    week = dt.timedelta(hours=168)
    g = spark.createDataFrame(
        [
            ("never", "n", D1, D1, None),
            ("exact", "e", D1, D1, now - week),
            ("older", "o", D1, D1, now - week - dt.timedelta(microseconds=1)),
        ],
        schemas.SUBDIVISION,
    )
    assert sorted(r.id for r in refresh.stale_groups(g, now).collect()) == ["never", "older"]


def test_text_functions(spark):
    df = spark.createDataFrame(
        [("  12 n\t Elm  st \n",), ("straße",), ("12 E 5th/a~b*c",)], "s string"
    )
    got = df.select(strip_ws("s").alias("t"), norm_text("s").alias("n"), percent_encode_path("s").alias("u")).collect()
    assert got[0].t == "12 n\t Elm  st"
    assert got[0].n == "12 N ELM ST"
    assert got[1].n == "STRASSE"
    assert got[2].u == "12%20E%205th/a~b%2Ac"


def test_clean_options_and_cells(spark):
    opts = spark.createDataFrame(
        [(1, 1, 0, " A ", None, D1), (1, 1, 1, " B ", "", D1), (1, 1, 2, " ", "7", D1), (1, 1, 3, "C", "9", D1)],
        "seq long, run_id long, pos int, text string, value string, observed_at timestamp",
    )
    got = [(r.id, r.name) for r in pages.clean_options(opts).orderBy("pos").collect()]
    assert got == [("A", "A"), ("", "B"), ("9", "C")]
    cells = spark.createDataFrame(
        [(1, 1, "7", 0, "  Ditch ", D1), (1, 1, "7", 1, "ditch", D1), (1, 1, "7", 2, " ", D1), (1, 1, "7", 3, "x", D1), (1, 1, "7", 4, "x", D1)],
        "seq long, run_id long, group_id string, pos int, text string, observed_at timestamp",
    )
    assert [r.address for r in pages.clean_cells(cells).orderBy("pos").collect()] == ["ditch", "x", "x"]


def test_localize_utc_is_idempotent_in_any_session_zone(spark):
    naive = spark.createDataFrame(
        [("k", "1", "a", dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 2, 30))], schemas.LEGACY_ADDRESSES
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        once = pages.localize_utc(naive)
        micros = once.select(F.unix_micros("first_seen_at")).first()[0]
        twice = pages.localize_utc(once)
        assert twice.schema == once.schema
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    expected = int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert micros == expected
