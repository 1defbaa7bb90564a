"""Deal records to shards of nearly equal bytes by way of fixed virtual slots.

A record's slot is a hash of its key and never changes. A small table says which shard holds each
slot. When sizes or the number of shards change, only that table is edited: most slots stay where
they are, and the records of the others move with them. Every edit is a new version of the table,
so a reader can tell by which version a shard was written.

Work on records is one narrow pass and one count per slot. The table itself has one row per slot,
some thousands, whatever the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightings.llm.staging import written
from sightings.sources.tables import table_exists

SLOTS = 4096
# Bytes that a record costs besides its text.
RECORD_BYTES = 16


def slot_of(key: Column, contents: Column, n_slots: int = SLOTS) -> Column:
    """The virtual slot of a record. Records without a key are spread by their contents."""
    return F.pmod(F.xxhash64(key, F.when(key.isNull(), contents)), F.lit(n_slots)).cast("int")


def slot_sizes(records: DataFrame, n_slots: int = SLOTS) -> DataFrame:
    """Bytes and number of the records in each slot, empty slots included.

    `records` has `slot` and `size`. Columns: slot, bytes, n_records.
    """
    found = records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n_records"))
    slots = records.sparkSession.range(n_slots).select(F.col("id").cast("int").alias("slot"))
    return slots.join(found, "slot", "left").na.fill(0, ["bytes", "n_records"])


def balanced_map(sizes: DataFrame, n_shards: int, current: DataFrame | None = None) -> DataFrame:
    """Assign every slot to a shard from 0 to `n_shards` - 1: columns slot, shard.

    Given a `current` map, each shard keeps its largest slots up to an equal share of all bytes, and
    only what exceeds the share moves. Moved slots go, largest first, to the shard with the fewest
    bytes. A shard number that no longer exists loses all its slots.
    """
    # An empty slot counts as one byte, so that empty slots are spread too.
    weighed = sizes.select("slot", (F.col("bytes") + 1).alias("weight"))
    if current is None:
        placed = weighed.withColumn("shard", F.lit(None).cast("int"))
    else:
        held = weighed.join(current.where(F.col("shard") < n_shards).select("slot", "shard"), "slot", "left")
        by_size = Window.partitionBy("shard").orderBy(F.desc("weight"), "slot")
        total = F.sum("weight").over(Window.partitionBy())
        keeps = (F.sum("weight").over(by_size) * n_shards <= total) | (F.row_number().over(by_size) == 1)
        placed = held.select("slot", "weight", F.when(keeps, F.col("shard")).alias("shard"))

    # One row holds all slots: their number is fixed.
    largest_first = F.struct((-F.col("weight")).alias("order"), "slot", "weight", "shard")
    slots = placed.agg(F.array_sort(F.collect_list(largest_first)).alias("slots"))
    kept, moved = F.filter("slots", lambda s: s["shard"].isNotNull()), F.filter("slots", lambda s: s["shard"].isNull())

    def least(loads: Column) -> Column:
        return (F.array_position(loads, F.array_min(loads)) - 1).cast("int")

    def add(loads: Column, shard: Column, weight: Column) -> Column:
        return F.transform(loads, lambda load, i: load + F.when(i == shard, weight).otherwise(F.lit(0)))

    def deal(state: Column, slot: Column) -> Column:
        loads = add(state["loads"], state["least"], slot["weight"])
        dealt = F.array_append(state["dealt"], F.struct(slot["slot"].alias("slot"), state["least"].alias("shard")))
        return F.struct(loads.alias("loads"), least(loads).alias("least"), dealt.alias("dealt"))

    none = F.array_repeat(F.lit(0).cast("long"), n_shards)
    loaded = slots.select(kept.alias("kept"), moved.alias("moved")).withColumn(
        "loads", F.aggregate("kept", none, lambda loads, s: add(loads, s["shard"], s["weight"]))
    )
    start = F.struct(
        F.col("loads"), least(F.col("loads")).alias("least"), F.array().cast("array<struct<slot:int,shard:int>>").alias("dealt")
    )
    stay = F.transform("kept", lambda s: F.struct(s["slot"].alias("slot"), s["shard"].alias("shard")))
    return loaded.select(F.inline(F.concat(stay, F.aggregate("moved", start, deal)["dealt"])))


def _stored_maps(spark: SparkSession, folder: str) -> DataFrame:
    schema = "slot int, shard int, version long"
    return spark.read.schema(schema).parquet(folder) if table_exists(spark, folder) else spark.createDataFrame([], schema)


def newest_map(spark: SparkSession, folder: str, n_slots: int = SLOTS) -> DataFrame | None:
    """The newest whole version of the map in `folder` (slot, shard, version); None without any.

    A version without a row for every slot was interrupted while it was written and doesn't count.
    """
    maps = _stored_maps(spark, folder)
    whole = maps.groupBy("version").count().where(F.col("count") == n_slots).agg(F.max("version").alias("newest")).first()
    return None if whole.newest is None else maps.where(F.col("version") == whole.newest)


def store_map(slot_map: DataFrame, folder: str) -> None:
    """Add `slot_map` to the maps in `folder` as a version of its own."""
    last = _stored_maps(slot_map.sparkSession, folder).agg(F.max("version").alias("version")).first().version
    version = 0 if last is None else last + 1
    slot_map.select("slot", "shard").coalesce(1).write.mode("append").parquet(f"{folder}/version={version}")


def rebalance(records: DataFrame, n_shards: int, folder: str, n_slots: int = SLOTS) -> DataFrame:
    """Weigh the slots, edit the newest map in `folder` and return the new version."""
    current = newest_map(records.sparkSession, folder, n_slots)
    store_map(balanced_map(slot_sizes(records, n_slots), n_shards, current), folder)
    return newest_map(records.sparkSession, folder, n_slots)


def with_positions(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add `shard` and `position`, the record's place in its shard, from 0 without gaps.

    Records are numbered within their slots, thousands of small groups, and each slot begins where
    the one before it in the same shard ends. So no task has to hold a whole shard.
    """
    counts = records.groupBy("slot").agg(F.count("*").alias("n")).join(slot_map.select("slot", "shard"), "slot")
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("slot").orderBy(*order)) - 1
    placed = records.withColumn("within", within).join(F.broadcast(starts), "slot")
    return placed.withColumn("position", F.col("start") + F.col("within")).drop("start", "within")


def shard_documents(docs: DataFrame, n_shards: int, folder: str, n_slots: int = SLOTS) -> DataFrame:
    """Shards of documents with nearly equal bytes: doc_id, size, text_crc32, slot, shard, position.

    `folder` keeps the versions of the slot map. `size` is the text's UTF-8 length plus 16; a NULL text
    counts as empty. A NULL doc_id is placed by the text's checksum. Repeated rows each get a place of
    their own. One document larger than an equal share fills a shard alone as far as slots allow.
    Columns other than doc_id and text are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    records = written(
        narrow.withColumn("slot", slot_of(F.col("doc_id"), F.struct("text_crc32", "size"), n_slots)), "shard-records"
    )
    return with_positions(records, rebalance(records, n_shards, folder, n_slots), ["doc_id", "text_crc32", "size"])
