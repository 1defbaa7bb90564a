"""Landing responses from their deliveries: copies, late arrivals and a restart."""

from __future__ import annotations

import datetime as dt

from sightings import schemas
from sightings.streaming.landing import landed_responses, set_apart, stream_response_landing

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def test_copies_count_once_across_files_and_a_restart(spark, tmp_path):
    fetched = [(i, 1, "lookup", f"{i} A St", 200, "{}", T0 + dt.timedelta(minutes=i)) for i in range(200)]
    responses = spark.createDataFrame(fetched + fetched[:5], schemas.RESPONSES)  # five of them twice
    after = lambda i, minutes: T0 + dt.timedelta(minutes=i + minutes)
    arrivals = [(i, after(i, 1)) for i in range(199)] + [(i, after(i, 50)) for i in range(0, 60, 2)]
    arrivals += [(7, after(7, 3000)), (8, None), (5000, after(1, 1)), (3, after(3, -1))]
    arrivals.sort(key=lambda a: (a[1] is None, a[1] or T0))
    rows = [(n, seq, at) for n, (seq, at) in enumerate(arrivals)]
    source, out = str(tmp_path / "deliveries"), str(tmp_path / "out")

    def arrive(part):
        spark.createDataFrame(part, schemas.DELIVERIES).coalesce(1).write.mode("append").parquet(source)

    arrive(rows[:90])
    stream_response_landing(spark, source, responses, out)
    arrive(rows[90:])
    landed = stream_response_landing(spark, source, responses, out).collect()

    on_time = {}
    for _, seq, at in rows:
        if at is not None and seq < 200 and at - fetched[seq][6] <= dt.timedelta(hours=1):
            on_time.setdefault(seq, []).append(at.replace(tzinfo=None))
    assert {r.seq: (r.landed_at, r.n_copies) for r in landed} == {s: (min(t), len(t) - 1) for s, t in on_time.items()}
    assert sorted(r.seq for r in landed_responses(spark, out).collect()) == sorted(on_time)
    assert sorted((r.seq for r in set_apart(spark, out).collect())) == [7, 8, 5000]
