"""Previous-row lookup across range partitions equals a window lag, hot keys included."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sightings.operators.ordering import equal_series, numbered, with_previous


@pytest.mark.parametrize("partitions", [5, 13, 29])
def test_with_previous_matches_window_lag(spark, partitions):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{rng.randrange(40)}"
        rows.append((key, rng.randrange(500), i, rng.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "k string, t int, seq int, v string")
    got = with_previous(df, "k", ["t", "seq"], ["v", "seq"], partitions=partitions)
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = df.select(
        "*",
        F.lag("v").over(w).alias("_prev_v"),
        F.lag("seq").over(w).alias("_prev_seq"),
        F.lag("seq").over(w).isNotNull().alias("_has_prev"),
    )
    cols = ["k", "t", "seq", "v", "_prev_v", "_prev_seq", "_has_prev"]
    assert sorted(tuple(r) for r in got.select(cols).collect()) == sorted(tuple(r) for r in want.select(cols).collect())


def test_series_cross_partitions_and_come_back(spark):
    rng = random.Random(5)
    rows = [("hot", t, rng.choice(["a", "a", "a", None, "b"]), rng.choice(["x", "x", None])) for t in range(300)]
    rows += [("still", t, "a", None) for t in range(200)]  # one series longer than a partition
    rows += [(f"k{i % 40}", t, "a" if t % 7 else "b", "x") for t, i in enumerate(range(400))] + [(None, 1, "a", "x")]
    want = []
    for key, group in groupby(sorted((r for r in rows if r[0]), key=lambda r: r[:2]), key=lambda r: r[0]):
        series = [list(g) for _, g in groupby(group, key=lambda r: r[2:])]
        want += [(key, *s[0][2:], i, s[0][1], s[-1][1], i == len(series)) for i, s in enumerate(series, 1)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t long, address string, part string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    try:
        for partitions in (1, 9):
            got = equal_series(df, "k", ["t"], ["address", "part"], partitions)
            found = [tuple(r) for r in got.select("k", "address", "part", "version", "_from", "_to", "is_last").collect()]
            assert sorted(found, key=repr) == sorted(want, key=repr)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_numbers_within_a_key(spark):
    rows = [("hot", i % 50, i) for i in range(400)] + [("b", None, 1), ("b", 1, 0), ("c", 5, 5)]
    got = numbered(spark.createDataFrame(rows, "k string, t long, i long"), "k", ["t", "i"]).collect()
    sizes = {"hot": 400, "b": 2, "c": 1}
    assert all(r.n == sizes[r.k] for r in got)
    for key in sizes:
        own = sorted((r for r in got if r.k == key), key=lambda r: r.pos)
        assert [r.pos for r in own] == list(range(sizes[key]))
        assert own == sorted(own, key=lambda r: (r.t is not None, r.t or 0, r.i))
