"""Streaming jobs give the same tables whatever the file arrival order or batch boundaries.

The landed tables are split into several files with rows assigned at random (so copies of a
re-delivered response land in different files) and written newest run first; the stream then
reads one file per micro-batch. Results are compared with a brute-force merge in Python.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from sightings.operators.merge import accepted_member_rows
from sightings.operators.pages import clean_cells, localize_utc, natural_key
from sightings.sources.landed import Tables
from sightings.sources.pages import html_table_rows
from sightings.sources.payloads import response_triage, schedule_member_rows
from sightings.streaming.jobs import stream_capture_merge, stream_member_merge, stream_outcome_counts


def _split(df, parts: int) -> str:
    folder = tempfile.mkdtemp(prefix="stream-src-")
    chunked = df.withColumn("_chunk", F.floor(F.rand(7) * parts).cast("int"))
    for chunk in reversed(range(parts)):
        part = chunked.where(F.col("_chunk") == chunk).drop("_chunk").orderBy(F.col("run_id").desc())
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0] or "")


def _brute_force(stored, sightings, key, prefer):
    """Event-time merge in plain Python: sightings are (key, values, time, seq, pos)."""
    table = {}
    for r in stored:
        table[r[0]] = {"v": r[1:-2], "first": r[-2], "last": r[-1], "rank": (r[-1 if prefer == "latest" else -2], -1, -1)}
    for k, values, t, seq, pos in sightings:
        rank = (t, seq, pos)
        cur = table.get(k)
        if cur is None:
            table[k] = {"v": values, "first": t, "last": t, "rank": rank}
            continue
        better = rank > cur["rank"] if prefer == "latest" else rank < cur["rank"]
        if better:
            cur["v"], cur["rank"] = values, rank
        cur["first"], cur["last"] = min(cur["first"], t), max(cur["last"], t)
    return sorted(((k, *e["v"], e["first"], e["last"]) for k, e in table.items()), key=lambda r: r[0] or "")


def test_member_stream_is_order_independent(spark):
    t = Tables(spark, data_dir("sf0.001"))
    src = _split(t.responses(), 4)
    got = stream_member_merge(spark, src, t.address(), tempfile.mkdtemp(prefix="sm-"), max_files_per_trigger=1)
    rows = accepted_member_rows(schedule_member_rows(t.responses(), distinct=True)).collect()
    sightings = [(r.member_id, (r.subdivision_id, r.address), r.observed_at, r.seq, r.pos) for r in rows]
    stored = [tuple(r) for r in t.address().collect()]
    assert _rows(got, "id") == _brute_force(stored, sightings, "id", "latest")


def test_capture_stream_is_order_independent(spark):
    t = Tables(spark, data_dir("sf0.001"))
    src = _split(t.captures(), 3)
    stored_df = localize_utc(t.addresses_stored())
    got = stream_capture_merge(spark, src, t.addresses_stored(), tempfile.mkdtemp(prefix="sc-"), max_files_per_trigger=1)
    keys = natural_key(clean_cells(html_table_rows(t.captures()))).where(F.col("address_id").isNotNull()).collect()
    sightings = [(r.address_id, (r.group_id, r.address), r.observed_at, r.seq, r.pos) for r in keys]
    stored = [tuple(r) for r in stored_df.collect()]
    assert _rows(got, "address_id") == _brute_force(stored, sightings, "address_id", "earliest")


def test_outcome_counts_count_each_seq_once(spark):
    t = Tables(spark, data_dir("sf0.001"))
    src = _split(t.responses(), 4)
    got = stream_outcome_counts(spark, src, tempfile.mkdtemp(prefix="so-"), max_files_per_trigger=1)
    triage = response_triage(t.responses()).join(t.responses().select("seq", "run_id").distinct(), "seq")
    want = triage.groupBy("run_id", "kind", "outcome").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_restart_with_new_files_counts_nothing_twice(spark):
    t = Tables(spark, data_dir("sf0.001"))
    responses = t.responses()
    early, late = responses.where("run_id <= 8"), responses.where("run_id > 4")
    src = tempfile.mkdtemp(prefix="stream-restart-")
    out = tempfile.mkdtemp(prefix="so-restart-")
    early.coalesce(1).write.mode("append").parquet(src)
    stream_outcome_counts(spark, src, out)
    late.coalesce(1).write.mode("append").parquet(src)
    again = stream_outcome_counts(spark, src, out)
    triage = response_triage(responses).join(responses.select("seq", "run_id").distinct(), "seq")
    want = triage.groupBy("run_id", "kind", "outcome").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in want.collect())

    members_out = tempfile.mkdtemp(prefix="sm-restart-")
    member_src = tempfile.mkdtemp(prefix="stream-members-")
    early.coalesce(1).write.mode("append").parquet(member_src)
    stream_member_merge(spark, member_src, t.address(), members_out)
    late.coalesce(1).write.mode("append").parquet(member_src)
    resumed = stream_member_merge(spark, member_src, t.address(), members_out)
    whole = stream_member_merge(spark, member_src, t.address(), tempfile.mkdtemp(prefix="sm-whole-"))
    assert resumed.exceptAll(whole).count() == 0 and whole.exceptAll(resumed).count() == 0
