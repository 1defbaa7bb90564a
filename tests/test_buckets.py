"""A bucketed table rewrites what a merge touches, and readers see only what was published."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightings.sources.buckets import BucketedTable, InvalidRows

SCHEMA = T.StructType([T.StructField("k", T.StringType(), False), T.StructField("v", T.LongType(), True), T.StructField("w", T.LongType(), False)])


def _put(state, batch):
    return state.join(batch.select("k"), "k", "left_anti").unionByName(batch)


def _rows(df):
    return {r.k: r.v for r in df.collect()}


def test_merges_touch_their_buckets_only(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), SCHEMA, "k", n_buckets=8)
    assert table.newest() is None and table.read().count() == 0
    first = {f"k{i}": i for i in range(200)}
    frame = lambda rows: spark.createDataFrame([(k, v, 1) for k, v in rows.items()], SCHEMA)
    table.create(frame(first))
    before = table.folders(0)
    table.merge(3, frame({"k1": -1, "new": 7}), _put, {"n_negative": F.count_if(F.col("v") < 0)})
    after = table.folders(3)
    moved = {b for b in before if before[b] != after[b]}
    assert 1 <= len(moved) <= 2
    assert _rows(table.read()) == first | {"k1": -1, "new": 7}
    assert _rows(table.read(0)) == first
    assert {r.version: r.metrics.get("n_negative") for r in table.versions().collect()} == {0: None, 3: 1}

    # Applied again, or older than what is there: nothing happens.
    table.merge(3, frame({"k1": 5}), _put)
    # Made up: a version that repeats a key, and one that lacks a required value.
    with pytest.raises(InvalidRows):
        table.merge(4, frame({"k2": 5}), lambda state, batch: state.unionByName(batch))
    with pytest.raises(InvalidRows):
        table.merge(4, frame({"k2": 5}), lambda state, batch: _put(state, batch).withColumn("w", F.lit(None).cast("long")))
    # A manifest that lacks buckets was interrupted.
    lost = spark.createDataFrame([(9, 0, 8, None, {})], "version long, bucket int, n_buckets int, folder string, metrics map<string,long>")
    lost.write.mode("append").parquet(str(tmp_path / "t" / "manifest"))
    again = BucketedTable(spark, str(tmp_path / "t"), SCHEMA, "k", n_buckets=99)
    assert again.newest() == 3 and _rows(again.read())["k1"] == -1
    again.merge(4, frame({}), _put)
    assert again.folders(4) == after

    table.merge(5, frame({"k1": 8}), _put)
    table.merge(6, frame({"k1": 9}), _put)
    table.drop_replaced(keep=1)
    assert _rows(table.read())["k1"] == 9 and len(_rows(table.read())) == 201
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        table.read(5)
