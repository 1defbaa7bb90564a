"""Approximate reports stay within their stated bounds of the exact answers."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from sightings import jobs
from sightings.functions.text import norm_text
from sightings.sources.landed import Tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_addresses_within_bounds(spark, scale):
    members = Tables(spark, data_dir(scale)).address()
    exact = {
        r.subdivision_id: r.n
        for r in members.where(F.col("subdivision_id").isNotNull())
        .groupBy("subdivision_id")
        .agg(F.count_distinct(norm_text("address")).alias("n"))
        .collect()
    }
    est = {r.subdivision_id: r.n_distinct for r in jobs.approx_distinct_addresses(spark, data_dir(scale)).collect()}
    assert set(est) == set(exact)
    for gid, n in exact.items():
        if n < 100:
            assert est[gid] == n, gid
        else:
            assert abs(est[gid] - n) <= 0.05 * n, gid


def test_group_size_quantiles_rank_bound(spark):
    members = Tables(spark, data_dir("sf0.01")).address()
    sizes = sorted(
        r.n for r in members.where(F.col("subdivision_id").isNotNull()).groupBy("subdivision_id").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    count = len(sizes)
    for r in jobs.group_size_quantiles(spark, data_dir("sf0.01")).collect():
        lo = sum(1 for s in sizes if s < r.size)
        hi = sum(1 for s in sizes if s <= r.size)
        target = r.q * count
        assert lo - 0.01 * count <= target <= hi + 0.01 * count, r.q


def test_frequent_addresses_thresholds(spark):
    members = Tables(spark, data_dir("sf0.01")).address()
    total = members.count()
    exact = {r.address: r.n for r in members.where(F.col("address").isNotNull()).groupBy("address").count().withColumnRenamed("count", "n").collect()}
    got = {r.address: r.n for r in jobs.frequent_addresses(spark, data_dir("sf0.01")).collect()}
    for a, n in exact.items():
        if n >= 0.001 * total:
            assert a in got
        if n < 0.0005 * total:
            assert a not in got
    for a, n in got.items():
        assert abs(n - exact[a]) <= 0.01 * exact[a]


def test_size_quantiles_keep_within_their_rank_error(spark):
    responses = Tables(spark, data_dir("sf0.01")).responses()
    sizes = {}
    for r in responses.select("seq", "run_id", "kind", "body").distinct().collect():
        sizes.setdefault((r.run_id, r.kind), []).append(len(r.body.encode()))
    runs = sorted({run for run, _ in sizes})
    spans = {(a, b, kind) for a in runs for b in runs if a <= b for kind in ("listing", "schedule", "lookup")}
    held = {s: sorted(x for run in runs if s[0] <= run <= s[1] for x in sizes.get((run, s[2]), [])) for s in spans}
    found = jobs.response_size_quantiles(spark, data_dir("sf0.01")).collect()
    assert sorted((r.first_run, r.last_run, r.kind, r.pct) for r in found) == sorted(
        (*s, pct) for s, values in held.items() if values for pct in (1, 50, 99)
    )
    for r in found:
        values = held[r.first_run, r.last_run, r.kind]
        assert r.n == len(values)
        low, high = bisect_left(values, r.size) + 1, bisect_right(values, r.size)
        wanted, slack = r.n * r.pct / 100, 0.01 * r.n + 1
        assert low <= high and low - slack <= wanted <= high + slack
