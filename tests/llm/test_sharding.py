"""Shards of equal bytes by virtual slots."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sightings.llm import sharding

DOCS = "text string, shard int, doc_id long"  # `shard` is a column of the table that means something else


def shards(frame):
    return {r.slot: r.shard for r in frame.collect()}


def test_every_row_has_one_place_and_bytes_are_even(spark, tmp_path):
    rows = [("ü" * (i % 97), 7, i) for i in range(3000)] + [("copy " * 5, 7, 5000 + i) for i in range(1500)]
    rows += [(None, None, 9000), ("", 7, 9001), ("same", 7, 9002), ("same", 7, 9002), ("x", 7, None), ("y", 7, None)]
    docs = spark.createDataFrame(rows, DOCS)
    placed = sharding.shard_documents(docs, 7, str(tmp_path / "maps"), n_slots=512).collect()
    want = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for t, _, i in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in placed) == want
    positions, loads = defaultdict(list), Counter()
    for r in placed:
        positions[r.shard].append(r.position)
        loads[r.shard] += r["size"]
    assert sorted(positions) == list(range(7))
    assert all(sorted(p) == list(range(len(p))) for p in positions.values())
    assert max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values()) / 7


def test_an_empty_table_has_a_map_and_no_rows(spark, tmp_path):
    folder = str(tmp_path / "maps")
    assert sharding.shard_documents(spark.createDataFrame([], DOCS), 5, folder, n_slots=64).collect() == []
    assert Counter(shards(sharding.newest_map(spark, folder, 64)).values()) == {0: 13, 1: 13, 2: 13, 3: 13, 4: 12}


def test_edits_move_few_slots_and_keep_old_versions(spark, tmp_path):
    folder = str(tmp_path / "maps")
    records = spark.range(20_000).select((F.col("id") % 400).cast("int").alias("slot"), F.lit(10).cast("long").alias("size"))
    first = shards(sharding.rebalance(records, 4, folder, 400))
    again = shards(sharding.rebalance(records, 4, folder, 400))
    assert again == first
    grown = shards(sharding.rebalance(records, 5, folder, 400))
    assert Counter(grown.values()) == {s: 80 for s in range(5)}
    assert all(grown[s] in (first[s], 4) for s in first)  # slots move into the new shard only
    # A version that an interrupted writer left incomplete is passed over.
    spark.createDataFrame([(0, 0)], "slot int, shard int").write.parquet(f"{folder}/version=3")
    assert shards(sharding.newest_map(spark, folder, 400)) == grown
    heavier = records.withColumn("size", F.when(F.col("slot") == 1, F.lit(500)).otherwise(F.col("size")))
    new = sharding.rebalance(heavier, 5, folder, 400)
    assert new.first().version == 4
    moved = sum(shards(new)[s] != grown[s] for s in grown)
    assert 0 < moved < 100
