"""Refresh jobs end to end: run-by-run replay equals the one-pass backfill, restarts after an
interruption reach the same tables, and completed runs are never recomputed."""

from __future__ import annotations

import tempfile

import pytest

from conftest import data_dir
from sightings import jobs, schemas
from sightings.plans import html_refresh, json_backfill, json_refresh
from sightings.sources.landed import Tables
from sightings.sources.tables import RunLog


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def landed(spark):
    t = Tables(spark, data_dir("sf0.001"))
    path = tempfile.mkdtemp(prefix="landed-") + "/responses"
    return t, json_refresh.land_responses(t.responses(), path)


def test_backfill_equals_run_by_run_replay(spark, landed):
    t, responses = landed
    runs = list(range(1, 17))
    seq_dir, bulk_dir = tempfile.mkdtemp(prefix="seq-"), tempfile.mkdtemp(prefix="bulk-")
    json_refresh.replay_json_refresh(
        spark, responses, t.subdivision(), t.address(), runs=runs, now_of=jobs.json_run_time, out_dir=seq_dir
    )
    json_backfill.backfill_json_refresh(
        spark, responses, t.subdivision(), t.address(), runs=runs, now_of=jobs.json_run_time, out_dir=bulk_dir
    )
    a, b = RunLog(spark, seq_dir), RunLog(spark, bulk_dir)
    for run in runs:
        for name in json_refresh.TABLES:
            schema = json_refresh._SCHEMAS[name]
            assert _same(a.read(run, name, schema), b.read(run, name, schema)), (run, name)


def test_backfill_resumes_after_completed_runs(spark, landed):
    t, responses = landed
    out = tempfile.mkdtemp(prefix="resume-")
    json_backfill.backfill_json_refresh(
        spark, responses, t.subdivision(), t.address(), runs=[1, 2, 3], now_of=jobs.json_run_time, out_dir=out
    )
    resumed = json_backfill.backfill_json_refresh(
        spark, responses, t.subdivision(), t.address(), runs=list(range(1, 7)), now_of=jobs.json_run_time, out_dir=out
    )
    whole = json_backfill.backfill_json_refresh(
        spark, responses, t.subdivision(), t.address(), runs=list(range(1, 7)), now_of=jobs.json_run_time,
        out_dir=tempfile.mkdtemp(prefix="whole-"),
    )
    assert _same(resumed.members, whole.members)
    assert _same(resumed.groups, whole.groups)


class _Stop(Exception):
    pass


@pytest.mark.parametrize("stop_after", ["outcomes", "groups", "members"])
def test_interrupted_cycle_restarts_to_the_same_tables(spark, stop_after):
    root = data_dir("sf0.001")
    t = Tables(spark, root)
    run = t.responses().where("run_id = 1")
    out = tempfile.mkdtemp(prefix="restart-")

    def stop(name):
        if name == stop_after:
            raise _Stop(name)

    with pytest.raises(_Stop):
        json_refresh.run_json_refresh(
            spark, run, t.subdivision(), t.address(), run_id=1, now=jobs.json_run_time(1), out_dir=out, after_write=stop
        )
    assert RunLog(spark, out).completed() == []
    again = json_refresh.run_json_refresh(
        spark, run, t.subdivision(), t.address(), run_id=1, now=jobs.json_run_time(1), out_dir=out
    )
    clean = json_refresh.run_json_refresh(
        spark, run, t.subdivision(), t.address(), run_id=1, now=jobs.json_run_time(1), out_dir=tempfile.mkdtemp(prefix="clean-")
    )
    for name in json_refresh.TABLES:
        assert _same(getattr(again, name), getattr(clean, name)), name
    assert again.outcomes.count() == again.outcomes.select("seq").distinct().count()
    rerun = json_refresh.run_json_refresh(
        spark, run, t.subdivision(), t.address(), run_id=1, now=jobs.json_run_time(1), out_dir=out
    )
    assert _same(rerun.members, again.members)


def test_cycle_never_touches_input_state(spark):
    root = data_dir("sf0.001")
    before = Tables(spark, root).address().count()
    jobs.json_refresh_cycle(spark, root)
    assert Tables(spark, root).address().count() == before


def test_page_replay_resumes(spark):
    root = data_dir("sf0.001")
    t = Tables(spark, root)
    out = tempfile.mkdtemp(prefix="pages-")
    html_refresh.replay_page_refresh(
        spark, t.captures(), t.subdivisions_stored(), t.addresses_stored(), runs=[1, 2], out_dir=out
    )
    resumed = html_refresh.replay_page_refresh(
        spark, t.captures(), t.subdivisions_stored(), t.addresses_stored(), runs=[1, 2, 3, 4], out_dir=out
    )
    whole = jobs.html_refresh_replay(spark, root)
    assert _same(resumed.addresses, whole)
    keys = resumed.addresses.select("address_id")
    assert keys.count() == keys.distinct().count()
    assert RunLog(spark, out).completed() == [1, 2, 3, 4]
    assert schemas.ADDRESSES.fieldNames() == resumed.addresses.columns


def test_page_backfill_equals_run_by_run_replay(spark):
    from sightings.plans import page_backfill

    t = Tables(spark, data_dir("sf0.001"))
    seq_dir, bulk_dir = tempfile.mkdtemp(prefix="pseq-"), tempfile.mkdtemp(prefix="pbulk-")
    args = (spark, t.captures(), t.subdivisions_stored(), t.addresses_stored())
    html_refresh.replay_page_refresh(*args, runs=[1, 2, 3, 4], out_dir=seq_dir)
    page_backfill.backfill_page_refresh(*args, runs=[1, 2, 3, 4], out_dir=bulk_dir)
    a, b = RunLog(spark, seq_dir), RunLog(spark, bulk_dir)
    for run in [1, 2, 3, 4]:
        for name in html_refresh.TABLES:
            schema = html_refresh._SCHEMAS[name]
            assert _same(a.read(run, name, schema), b.read(run, name, schema)), (run, name)


def _late_listing(spark):
    """Made-up runs 1 to 3 of one group, and the listing of run 2 that lands only later.

    Run 1 lists the group but can't fetch it. With the late listing, run 2 fetches it, so that it isn't due in run 3.
    """
    at = lambda run: jobs.json_run_time(run)
    listing = '[{"id": 7, "name": "G"}]'
    schedule = '{"subdivisionId": 7, "scheduleDetails": [{"memberId": %d, "address": "%d A St"}]}'
    rows = [
        (1, 1, "listing", "false", 200, listing, at(1)), (2, 1, "schedule", "7", 500, "", at(1)),
        (3, 2, "listing", "false", 500, "", at(2)), (4, 2, "schedule", "7", 200, schedule % (1, 1), at(2)),
        (5, 3, "listing", "false", 200, listing, at(3)), (6, 3, "schedule", "7", 200, schedule % (2, 2), at(2)),
    ]
    before = spark.createDataFrame(rows, schemas.RESPONSES)
    return before, before.union(spark.createDataFrame([(9, 2, "listing", "false", 200, listing, at(3))], schemas.RESPONSES))


@pytest.mark.parametrize("replay", [json_refresh.replay_json_refresh, json_backfill.backfill_json_refresh])
def test_a_late_listing_leaves_nothing_of_the_first_attempt(spark, replay):
    before, after = _late_listing(spark)
    groups, members = spark.createDataFrame([], schemas.SUBDIVISION), spark.createDataFrame([], schemas.ADDRESS)
    out, fresh = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="fresh-")
    run = lambda responses, folder: replay(
        spark, responses, groups, members, runs=[1, 2, 3], now_of=jobs.json_run_time, out_dir=folder
    )
    run(before, out)
    assert 2 not in RunLog(spark, out).completed()
    run(after, out)
    run(after, fresh)
    a, b = RunLog(spark, out), RunLog(spark, fresh)
    assert a.completed() == b.completed() == [1, 2, 3]
    for n in [1, 2, 3]:
        for name, schema in json_refresh._SCHEMAS.items():
            assert _same(a.read(n, name, schema), b.read(n, name, schema)), (n, name)


def test_a_repair_that_stops_leaves_later_runs_open(spark, monkeypatch):
    before, after = _late_listing(spark)
    groups, members = spark.createDataFrame([], schemas.SUBDIVISION), spark.createDataFrame([], schemas.ADDRESS)
    out, fresh = tempfile.mkdtemp(prefix="stop-"), tempfile.mkdtemp(prefix="fresh-")
    run = lambda responses, folder: json_refresh.replay_json_refresh(
        spark, responses, groups, members, runs=[1, 2, 3], now_of=jobs.json_run_time, out_dir=folder
    )
    run(before, out)
    whole = json_refresh.run_json_refresh

    def stops_after_run_two(*args, run_id, **rest):
        if run_id == 3:
            raise _Stop()
        return whole(*args, run_id=run_id, **rest)

    monkeypatch.setattr(json_refresh, "run_json_refresh", stops_after_run_two)
    with pytest.raises(_Stop):
        run(after, out)
    monkeypatch.undo()
    assert _same(run(after, out).members, run(after, fresh).members)
