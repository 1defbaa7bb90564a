"""Near-duplicate texts by SimHash, compared exactly.

Each text gets a 64-bit fingerprint of its word shingles. Cut into one block of bits more than the
radius, two fingerprints within the radius agree in some block, so only those that share a block's
bits need to meet. They are packed into tiles, where numpy compares them by exclusive-or and bit
counts. Fingerprints whose population counts differ by more than the radius can't be within it, so
tiles are sorted by that count and stretches too far apart are skipped. A pair of tiles returns
links that connect what it found connected, never all pairs, so a large group of near copies costs
a link for each member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightings.llm.arrow import per_value
from sightings.llm.components import connected, forest
from sightings.llm.staging import written
from sightings.session import ship_package

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
TILE_ROWS = 16384
KEY_BITS = 13
_CHUNK = 256


def simhash(raw: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if more than half of the shingles' hashes have it; 0 without words.

    A-Z count as a-z, ASCII white space separates words, and repeated shingles count each time.
    A text shorter than a shingle is one shingle.
    """
    words = (raw or b"").lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]).tolist()
    begins = [0, *ends[:-1]]
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a : b - 1], SEED) for a, b in zip(begins, ends[last:])], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].astype("<u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(spark: SparkSession, text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each whole text as a signed 64-bit number."""
    ship_package(spark)
    return per_value(lambda: lambda raw: simhash(raw, shingle_words), "long", pa.int64())(text.cast("binary"))


def _tile_links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, same in zip(batch.column("a"), batch.column("b"), batch.column("same").to_pylist()):
                a, b = (tile.values.to_numpy().view(np.uint64) for tile in (a, b))
                left, right = links_between(a, b, radius, same)
                if len(left):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(left.view(np.int64)), pa.array(right.view(np.int64))], names=["u", "v"]
                    )

    return run


def _by_ones(tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A tile sorted by population count, and the counts."""
    ones = np.bitwise_count(tile).astype(np.int64)
    order = np.argsort(ones)
    return tile[order], ones[order]


def links_between(a: np.ndarray, b: np.ndarray, radius: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles which chains within the radius connect."""
    a, ones = _by_ones(a)
    b, other_ones = (a, ones) if same else _by_ones(b)
    nodes = a if same else np.concatenate([a, b])
    offset = 0 if same else len(a)
    roots = np.arange(len(nodes))
    for at in range(0, len(a), _CHUNK):
        rows = a[at : at + _CHUNK]
        begin = np.searchsorted(other_ones, ones[at] - radius)
        end = np.searchsorted(other_ones, ones[at + len(rows) - 1] + radius, "right")
        begin = max(begin, at) if same else begin
        row, other = np.nonzero(np.bitwise_count(rows[:, None] ^ b[begin:end]) <= radius)
        other = other + begin + offset
        row = row + at
        new = roots[row] != roots[other]
        if new.any():
            roots = forest(roots, row[new], other[new])
    linked = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[linked], nodes[roots[linked]]


def _block_keys(value: Column, radius: int) -> Column:
    """One key for each of radius + 1 blocks of bits; what differs in at most `radius` bits shares one.

    A key has at most KEY_BITS bits of its block, which bounds the number of keys.
    """
    edges = np.linspace(0, 64, radius + 2).astype(int).tolist()
    keys = []
    for i, (begin, end) in enumerate(zip(edges[:-1], edges[1:])):
        bits = min(end - begin, KEY_BITS)
        part = F.shiftrightunsigned(value, begin).bitwiseAND(F.lit((1 << bits) - 1))
        keys.append((part + (i << KEY_BITS)).cast("int"))
    return F.array(*keys)


def near_pairs(fingerprints: DataFrame, radius: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (u, v) that connect all distinct `fingerprint` values which the radius connects.

    A key shared by more than `tile_rows` values is cut into several tiles, every two of which meet.
    """
    ship_package(fingerprints.sparkSession)
    keyed = fingerprints.select("fingerprint", F.explode(_block_keys(F.col("fingerprint"), radius)).alias("key"))
    parts = keyed.groupBy("key").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("parts"))
    tiles = written(
        keyed.join(F.broadcast(parts), "key")  # at most radius + 1 times 2 ** KEY_BITS rows
        .groupBy("key", "parts", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int").alias("part"))
        .agg(F.collect_list("fingerprint").alias("tile"))
        .where("parts > 1 or size(tile) > 1"),
        "tiles",
    )
    a = tiles.select("key", "part", F.explode(F.sequence("part", F.col("parts") - 1)).alias("other"), F.col("tile").alias("a"))
    b = tiles.select("key", F.col("part").alias("other"), F.col("tile").alias("b"))
    return (
        a.join(b, ["key", "other"])
        .repartition("key", "part", "other")
        .select((F.col("part") == F.col("other")).alias("same"), "a", "b")
        .mapInArrow(_tile_links(radius), "u long, v long")
    )


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id) for `documents` with doc_id and text.

    Texts are linked if their fingerprints differ in at most `radius` bits. component_id is the
    smallest doc_id that links reach. Texts without words (NULL included) have fingerprint 0 and
    are linked like others. Other columns are ignored; repeated rows come back repeated.
    """
    spark = documents.sparkSession
    prints = written(
        documents.select("doc_id", fingerprint(spark, F.col("text"), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected(near_pairs(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    components = members.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
