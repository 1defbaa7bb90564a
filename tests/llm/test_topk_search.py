"""Top-k search against all inner products."""

import contextlib
import io
import math
import re

import numpy as np

from sightings.llm import topk_search


def plain(rows, k):
    whole = {
        i: [math.floor(256 * x) for x in v]
        for i, v in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    for q in whole:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)[:k]
            yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1))


def search(spark, rows, k=5, block_rows=16):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = topk_search.whole_vectors(frame, "vec_id", "embedding")
    return sorted(tuple(r) for r in topk_search.top_k(vectors.where("id % 10 = 0"), vectors, k, block_rows).collect())


def test_equals_all_products_with_ties_and_gaps(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(0, 0.2, (90, 8)).astype(np.float32)
    values[40:60] = values[40]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(100, None), (110, [1.0, None]), (120, [float("nan")] * 8), (130, [float("inf")] * 8), (140, [-1.0] * 8)]
    assert search(spark, rows) == sorted(plain(rows, 5))


def test_fewer_vectors_than_asked_for(spark):
    rows = [(0, [1.0, -1.0]), (1, [0.5, 0.5]), (10, [-2.0, 1.0])]
    assert search(spark, rows) == sorted(plain(rows, 5))
    assert search(spark, rows[:1]) == []
    assert search(spark, []) == []


def test_repeated_blocks_are_not_broadcast(spark):
    """They are repeated for every block on the other side, so they outgrow the memory of the driver."""
    vectors = spark.range(100).selectExpr("id", "array(id, -id) AS vector")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        topk_search.top_k(vectors.where("id % 10 = 0"), vectors, 5, 16).explain()
    assert "SortMergeJoin [query_block" in out.getvalue()
    assert not re.search(r"BroadcastHashJoin \[(query_)?block#", out.getvalue())
