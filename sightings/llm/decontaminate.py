"""Benchmark passages inside documents.

Every stretch of a document as long as some benchmark item is a window; a document shorter than an
item is itself the one window for it. Its word shingles give a
SimHash, and an index over blocks of bits finds all items of that length within the radius: if
two fingerprints differ in at most `radius` bits, some block differs in at most radius / blocks.
What the index finds is verified by the weighted similarity of the shingles themselves.

A window that shares no shingle with any item has similarity 0. Fingerprints are therefore only
taken where a document has a shingle of the benchmark, which loses nothing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightings.llm.arrow import per_value
from sightings.llm.words import KeySet, fold, gram_keys
from sightings.session import ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Windows with a similarity of 0.8 differ in about 10 of 64 bits; 20 is over three deviations more.
RADIUS = 20
BLOCKS = 7
ITEMS_PER_PASS = 20_000

_FOUND = "array<struct<item_id:bigint,similarity:double,first_word:int,last_word:int>>"
_FOUND_ARROW = pa.list_(
    pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())])
)


def _bits(keys: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each key, one row per key."""
    bits = np.unpackbits(keys.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.astype(np.int32) * 2 - 1


def _pack(sums: np.ndarray) -> np.ndarray:
    """Fingerprints from the sums of bits: 1 where more shingles have the bit than not."""
    return np.packbits(sums > 0, axis=1, bitorder="little").view("<u8")[:, 0]


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Jaccard similarity of shingles weighted by how often each occurs."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


class HammingIndex:
    """All fingerprints within the radius of a query, by blocks of bits.

    A table per block says, for each value of the block, which items come within
    radius // blocks bits of it there.
    """

    def __init__(self, prints: np.ndarray, radius: int = RADIUS, blocks: int = BLOCKS):
        self.prints, self.radius = prints, radius
        edges = np.linspace(0, 64, blocks + 1).astype(int)
        self.blocks = []
        for begin, end in zip(edges[:-1], edges[1:]):
            shift, mask = np.uint64(begin), np.uint64((1 << int(end - begin)) - 1)
            values = np.arange(int(mask) + 1, dtype=np.uint64)
            near = np.bitwise_count(values[:, None] ^ ((prints >> shift) & mask)) <= radius // blocks
            self.blocks.append((shift, mask, near))

    def within(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions (query, item) of all pairs within the radius."""
        candidates = np.zeros((len(queries), len(self.prints)), bool)
        for shift, mask, near in self.blocks:
            candidates |= near[((queries >> shift) & mask).astype(np.int64)]
        query, item = np.nonzero(candidates)
        close = np.bitwise_count(queries[query] ^ self.prints[item]) <= self.radius
        return query[close], item[close]


class Benchmark:
    """Items by length, with the shingles that show where in a document to look."""

    def __init__(self, items: tuple[tuple[int, str], ...], similarity: float = SIMILARITY):
        self.similarity = similarity
        self.numbers: dict[bytes, int] = {}
        self.get = self.numbers.get
        by_length = defaultdict(list)
        for item, text in items:
            words = fold((text or "").lower().encode()).split()
            if words:
                ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int64)
                by_length[len(ids)].append((item, gram_keys(ids, min(SHINGLE_WORDS, len(ids)))))
        self.lengths = [
            (
                length,
                [(item, Counter(keys.tolist())) for item, keys in group],
                HammingIndex(np.concatenate([_pack(_bits(keys).sum(axis=0)[None]) for _, keys in group])),
            )
            for length, group in sorted(by_length.items())
        ]
        keys = defaultdict(list)
        for length, group in by_length.items():
            keys[min(SHINGLE_WORDS, length)] += [k for _, k in group]
        self.known = {k: KeySet(np.concatenate(found)) for k, found in keys.items()}

    def passages(self, text: str | None) -> list[dict]:
        """The best window of each item that the text contains."""
        words = fold((text or "").lower().encode()).split()
        if not words:
            return []
        ids = np.fromiter(map(self.get, words, repeat(0)), np.int64, len(words))
        best: dict[int, tuple[float, int, int]] = {}
        for k, known in self.known.items():
            keys = gram_keys(ids, k)
            hits = known.positions(keys)
            if len(hits):
                other = np.flatnonzero(ids == 0)
                ids[other] = -1 - other  # words outside the benchmark, each different from all
                keys = gram_keys(ids, k)
                for length, items, index in self.lengths:
                    # A document with too few shingles can't be similar enough.
                    if min(SHINGLE_WORDS, length) == k and len(keys) / (length - k + 1) >= self.similarity:
                        window = min(length, len(words))
                        self._search(keys, hits, window - k + 1, items, index, window, best)
        return [
            {"item_id": item, "similarity": s, "first_word": at, "last_word": at + length - 1}
            for item, (s, at, length) in sorted(best.items(), key=lambda found: (found[0] is not None, found[0] or 0))
        ]

    def _search(self, keys, hits, grams, items, index, length, best) -> None:
        """Look at all windows of `grams` shingles that hold one of the hits."""
        marks = np.zeros(len(keys) + 1, np.int64)
        np.add.at(marks, np.maximum(hits - grams + 1, 0), 1)
        np.add.at(marks, np.minimum(hits + 1, len(keys)), -1)
        starts = np.flatnonzero(np.cumsum(marks[: len(keys) - grams + 1]))
        for begin in range(0, len(starts), 2048):
            part = starts[begin : begin + 2048]
            # Stretches between far windows are left out of the running sums.
            needed = np.unique(part[:, None] + np.arange(grams))
            sums = np.zeros((len(needed) + 1, 64), np.int32)
            np.cumsum(_bits(keys[needed]), axis=0, out=sums[1:])
            at = np.searchsorted(needed, part)
            window, item = index.within(_pack(sums[at + grams] - sums[at]))
            for w, i in zip(part[window].tolist(), item.tolist()):
                number, shingles = items[i]
                similarity = weighted_similarity(Counter(keys[w : w + grams].tolist()), shingles)
                if similarity >= self.similarity and similarity > best.get(number, (0.0,))[0]:
                    best[number] = similarity, w, length


@lru_cache(maxsize=1)
def _benchmark(items: tuple[tuple[int, str], ...], similarity: float) -> Benchmark:
    """Built once per Python worker."""
    return Benchmark(items, similarity)


def passages(spark: SparkSession, text: Column, items: list[tuple[int, str]], similarity: float = SIMILARITY) -> Column:
    """Array of the benchmark items found in each text, with similarity and word positions."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tuple(items))
    return per_value(lambda: _benchmark(shared.value, similarity).passages, _FOUND, _FOUND_ARROW)(text)


def contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Rows (doc_id, item_id, similarity, first_word, last_word) for every item in a document.

    Items of fewer than five words are one shingle and match exactly; items without words and
    NULL texts match nothing. Items that share an id, NULL included, count as one, of which the best
    match is reported. Case and ASCII punctuation don't count. The benchmark is taken in
    passes of ITEMS_PER_PASS items, so what is broadcast stays bounded.
    """
    spark = documents.sparkSession
    found, items = None, []

    def search(items: list) -> DataFrame:
        rows = documents.select("doc_id", F.explode(passages(spark, F.col("text"), items, similarity)).alias("found"))
        return rows.select("doc_id", "found.*")

    for row in benchmark.select("item_id", "text").toLocalIterator():
        items.append((row.item_id, row.text))
        if len(items) == ITEMS_PER_PASS:
            found, items = search(items) if found is None else found.unionByName(search(items)), []
    return search(items) if found is None else found.unionByName(search(items)) if items else found
