"""Keyed merges on small tables built here: inserts, updates, ordering and policies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sightings import schemas
from sightings.operators import merge
from sightings.sources import payloads

D1, D2, D3 = (dt.datetime(2000, 1, d) for d in (1, 2, 3))


def _responses(spark, rows):
    """rows: (seq, kind, request_key, status, body, observed_at)."""
    full = [(seq, 1, kind, key, status, body, ts) for seq, kind, key, status, body, ts in rows]
    return spark.createDataFrame(full, schemas.RESPONSES)


def _sorted(df, key="id"):
    return [tuple(r) for r in df.orderBy(key).collect()]


def test_listed_groups_merge_into_stored_ones(spark):
    stored = spark.createDataFrame([("30", "Old Ditch", D1, D1, D1), ("31", "Unlisted", D1, D1, None)], schemas.SUBDIVISION)
    listings = _responses(
        spark,
        [
            (8, "listing", "false", 200, '[{"id": 44, "name": "Canal 44"}, {"id": 30, "name": null}, {"name": "no id"}]', D3),
            (7, "listing", "false", 200, '[{"id": 44, "name": "Canal"}, {"id": 30, "name": "Lateral"}]', D2),
            (9, "listing", "false", 500, '[{"id": 50, "name": "failed"}]', D3),
        ],
    )
    merged = merge.upsert_groups(stored, payloads.json_listing_rows(listings))
    assert _sorted(merged) == [
        ("30", None, D1, D3, D1),  # the latest listing has it without a name; its refresh mark stays
        ("31", "Unlisted", D1, D1, None),
        ("44", "Canal 44", D2, D3, None),
    ]


def test_scheduled_members_merge_into_stored_ones(spark):
    stored = spark.createDataFrame([("901", "30", "Gate 1", D1, D1), ("902", None, "Gate 2", D1, D2)], schemas.ADDRESS)
    moved = '{"subdivisionId": "44", "scheduleDetails": [{"memberId": 901, "address": "Gate 9"}, {"memberId": 77, "address": "Weir"}]}'
    broken = '{"subdivisionId": 44, "scheduleDetails": [{"memberId": 902, "address": null}, {"memberId": 78, "address": "Sluice"}]}'
    schedules = _responses(spark, [(5, "schedule", "44", 200, moved, D3), (6, "schedule", "44", 200, broken, D3)])
    accepted = payloads.schedule_member_rows(schedules).where("not doc_has_null")
    assert _sorted(merge.upsert_members(stored, accepted)) == [
        ("77", "44", "Weir", D3, D3),
        ("901", "44", "Gate 9", D1, D3),
        ("902", None, "Gate 2", D1, D2),
    ]


def test_older_batch_still_wins_and_first_seen_is_kept(spark):
    state = spark.createDataFrame([("7", "a", D3, D3, None)], schemas.SUBDIVISION)
    older = _responses(spark, [(1, "listing", "false", 200, '[{"id": 7, "name": "b"}]', D2)])
    out = merge.upsert_groups(state, payloads.json_listing_rows(older))
    assert _sorted(out) == [("7", "b", D3, D2, None)]


def test_repeated_member_in_one_document_takes_the_later_element(spark):
    empty = spark.createDataFrame([], schemas.ADDRESS)
    doc = '{"subdivisionId": 1, "scheduleDetails": [{"memberId": 9, "address": "first"}, {"memberId": 9, "address": "second"}]}'
    out = merge.upsert_members(empty, payloads.schedule_member_rows(_responses(spark, [(1, "schedule", "1", 200, doc, D1)])))
    assert _sorted(out) == [("9", "1", "second", D1, D1)]


def test_response_with_null_address_is_left_out_whole(spark):
    empty = spark.createDataFrame([], schemas.ADDRESS)
    bad = '{"subdivisionId": 1, "scheduleDetails": [{"memberId": 1, "address": "ok"}, {"memberId": 2, "address": null}]}'
    good = '{"subdivisionId": 2, "scheduleDetails": [{"memberId": 3, "address": "fine"}]}'
    rows = payloads.schedule_member_rows(
        _responses(spark, [(1, "schedule", "1", 200, bad, D1), (2, "schedule", "2", 200, good, D1)])
    )
    assert _sorted(merge.upsert_members(empty, rows)) == [("3", "2", "fine", D1, D1)]


def test_member_moves_group_then_loses_it(spark):
    state = spark.createDataFrame([("4", "1", "x", D1, D1)], schemas.ADDRESS)
    moved = '{"subdivisionId": 2, "scheduleDetails": [{"memberId": 4, "address": "x"}]}'
    orphaned = '{"scheduleDetails": [{"memberId": 4, "address": "x"}]}'
    rows = payloads.schedule_member_rows(
        _responses(spark, [(1, "schedule", "2", 200, moved, D2), (2, "schedule", "2", 200, orphaned, D3)])
    )
    assert _sorted(merge.upsert_members(state, rows)) == [("4", None, "x", D1, D3)]


def test_mark_refreshed_uses_requested_id_and_ignores_unknown(spark):
    groups = spark.createDataFrame([("1", "a", D1, D1, None), ("2", "b", D1, D1, D1)], schemas.SUBDIVISION)
    done = spark.createDataFrame([("1", D2), ("1", D3), ("99", D3)], "request_key string, observed_at timestamp")
    assert _sorted(merge.mark_refreshed(groups, done)) == [("1", "a", D1, D1, D3), ("2", "b", D1, D1, D1)]


def test_touch_members_keeps_first_spelling(spark):
    state = spark.createDataFrame([], schemas.ADDRESSES)
    rows = spark.createDataFrame(
        [("7:12 N ELM ST", "7", "12 n  Elm st", D1, 1, 0), ("7:12 N ELM ST", "7", "12 N ELM ST", D2, 2, 0)],
        "address_id string, group_id string, address string, observed_at timestamp, seq long, pos int",
    )
    once = merge.touch_members(state, rows)
    assert _sorted(once, "address_id") == [("7:12 N ELM ST", "7", "12 n  Elm st", D1, D2)]
    later = rows.where(F.col("seq") == 2).withColumn("observed_at", F.lit(D3))
    assert _sorted(merge.touch_members(once, later), "address_id") == [("7:12 N ELM ST", "7", "12 n  Elm st", D1, D3)]


def test_merge_is_idempotent_for_a_replayed_batch(spark):
    empty = spark.createDataFrame([], schemas.ADDRESS)
    doc = '{"subdivisionId": 1, "scheduleDetails": [{"memberId": 3, "address": "a"}]}'
    rows = payloads.schedule_member_rows(_responses(spark, [(1, "schedule", "1", 200, doc, D2)]))
    once = merge.upsert_members(empty, rows)
    assert _sorted(merge.upsert_members(once, rows)) == _sorted(once)


def test_run_without_successful_listing_changes_nothing(spark):
    import tempfile

    from sightings.plans import json_refresh
    from sightings.sources.tables import RunLog

    groups = spark.createDataFrame([("1", "a", D1, D1, None)], schemas.SUBDIVISION)
    members = spark.createDataFrame([("9", "1", "x", D1, D1)], schemas.ADDRESS)
    doc = '{"subdivisionId": 1, "scheduleDetails": [{"memberId": 9, "address": "new"}]}'
    run = _responses(spark, [(1, "listing", "false", 503, "Service Unavailable", D2), (2, "schedule", "1", 200, doc, D2)])
    out = tempfile.mkdtemp(prefix="failed-listing-")
    with pytest.raises(json_refresh.ListingFailed):
        json_refresh.run_json_refresh(spark, run, groups, members, run_id=1, now=D3, out_dir=out)
    assert RunLog(spark, out).completed() == []
    kept = json_refresh.replay_json_refresh(spark, run, groups, members, runs=[1], now_of=lambda r: D3, out_dir=out)
    assert _sorted(kept.members) == _sorted(members)
    good = run.unionByName(_responses(spark, [(3, "listing", "false", 200, '[{"id": 1, "name": "a"}]', D2)]))
    applied = json_refresh.replay_json_refresh(spark, good, groups, members, runs=[1], now_of=lambda r: D3, out_dir=out)
    assert [r.address for r in applied.members.collect()] == ["new"]
    assert RunLog(spark, out).completed() == [1]


@pytest.mark.parametrize(
    ("body", "shape"),
    [('{"a":1} xyz', ""), ('{"a":1}{"b":2}', ""), ("[1] []", ""), ("{}] [", ""), ('{"a":1},{"a":2}', ""), ('{}, "e": 1', "")]
    + [('{"a":1,"a":2}', "{"), (" [1, null] ", "["), ("", "")],
)
def test_only_one_whole_document_is_a_body(spark, body, shape):
    # Made-up bodies: text after the document, several documents, a repeated key.
    from sightings.sources.landed import Tables

    Tables(spark, "unused")
    assert payloads.with_doc(spark.createDataFrame([(body,)], "body string")).first().shape == shape


def test_missing_state_table_opens_empty_with_declared_schema(spark):
    import tempfile

    from sightings import jobs
    from sightings.sources.landed import Tables

    empty_root = tempfile.mkdtemp(prefix="no-tables-")
    groups = Tables(spark, empty_root).subdivision()
    assert groups.count() == 0
    assert groups.schema.fieldNames() == schemas.SUBDIVISION.fieldNames()
    out = jobs.typed_table_io(spark, empty_root)
    assert out.count() == 0
    assert [f.dataType for f in out.schema.fields] == [f.dataType for f in schemas.SUBDIVISION.fields]
