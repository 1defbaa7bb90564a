"""Rank documents for short texts by the rare words they share, exactly and without scoring them all.

1. Documents are indexed in blocks: for each term, the documents of the block that hold it.
2. Corpus-wide counts give each term its weight and each document its length factor.
3. A block joins the terms of an item in pairs, common terms first, and keeps for each pair the largest
   impact that one document gets from both. This joint maximum is at most the sum of the two terms'
   own maxima, and mostly below it. A document can't score more than the sum over the pairs.
4. Pairs whose sum stays below the item's k-th best score so far can't bring in a document by
   themselves. Only documents from the lists of the other pairs are scored, and dropped as soon as the
   bounds of the remaining pairs no longer lift them to that score.

Pairs are joined once per block and serve all items that hold them. Every item meets every block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightings.llm.staging import written
from sightings.session import ship_package

# A term is a run of ASCII letters and digits and of characters beyond ASCII.
TERM = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Bytes of UTF-8 text with A-Z in lower case and everything between terms as a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Terms that tasks get to know beforehand, some 100 MB; with more, the index keeps all terms.
MAX_TERMS = 2_000_000
ITEMS_PER_BLOCK = 512
# Item blocks whose best documents a task remembers at a time.
OPEN_BLOCKS = 32
# Stands for a NULL doc_id, which sorts first.
NO_ID = -(2**63)

INDEX = "doc_ids array<long>, lengths array<long>, terms array<string>, starts array<int>, docs array<int>, counts array<int>"


def terms_of(text: Column) -> Column:
    """The distinct terms of a text; none for NULL."""
    return F.array_distinct(F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(TERM), 1))


def _index_block(wanted: dict[bytes, int] | None) -> Callable:
    """Index each batch of (doc_id, text): the postings of the wanted terms, or of all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if wanted is None:
                numbers: dict[bytes, int] = defaultdict()
                numbers.default_factory = numbers.__len__
            else:
                numbers = wanted
            ids, lengths, found = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                terms = (text.as_py() or b"").translate(_FOLD).split()
                if terms:
                    look_up = map(numbers.__getitem__, terms) if wanted is None else map(numbers.get, terms, repeat(-1))
                    found.append(np.fromiter(look_up, np.int64, len(terms)))
                    ids.append(doc_id)
                    lengths.append(len(terms))
            if not ids:
                continue
            doc = np.repeat(np.arange(len(ids)), lengths)
            term = np.concatenate(found)
            posting, count = np.unique((term * len(ids) + doc)[term >= 0], return_counts=True)
            term, doc = posting // len(ids), posting % len(ids)
            used, starts = np.unique(term, return_index=True)
            names = list(numbers)
            row = [ids, lengths, [names[t].decode() for t in used], starts.astype(np.int32), doc.astype(np.int32), count.astype(np.int32)]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([values], pa.list_(kind)) for values, kind in zip(row, types)],
                names=["doc_ids", "lengths", "terms", "starts", "docs", "counts"],
            )

    return run


def build_index(docs: DataFrame, terms: DataFrame | None = None, max_terms: int = MAX_TERMS) -> DataFrame:
    """Index doc_id and text in blocks, one row each, for the `term` values of `terms` or for all.

    Documents without a term are left out, so that the index alone gives the corpus statistics.
    """
    ship_package(docs.sparkSession)
    known = None if terms is None else terms.select("term").distinct().limit(max_terms + 1).collect()
    wanted = None if known is None or len(known) > max_terms else {r.term.encode(): i for i, r in enumerate(known)}
    narrow = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string"))
    return written(narrow.mapInArrow(_index_block(wanted), INDEX), "lexical-index")


class _Block:
    """One row of the index with the impact of each posting."""

    def __init__(self, row: dict, n_docs: int, n_terms: int):
        self.ids = row["doc_ids"].values.to_numpy()
        length = row["lengths"].values.to_numpy()
        self.docs, count = row["docs"].values.to_numpy(), row["counts"].values.to_numpy().astype(np.int64)
        starts = row["starts"].values.to_numpy()
        self.lists = dict(zip(row["terms"].as_py(), zip(starts, [*starts[1:], len(self.docs)])))
        factor = 50 + 50 * length * n_docs // n_terms
        self.shares = 1_000_000_000 * count // (1000 * count + 20 * factor[self.docs])
        self.held = np.zeros(len(self.ids), np.int64)
        self.pairs: dict[tuple[str, str | None], int] = {}

    def postings(self, term: str, weight: int) -> tuple[np.ndarray, np.ndarray]:
        start, end = self.lists[term]
        return self.docs[start:end], weight * self.shares[start:end]

    def joint_maximum(self, pair: list[tuple[str, int]]) -> int:
        """The most that a document of the block gets from the terms of a pair together."""
        key = tuple(term for term, _ in pair)
        if key not in self.pairs:
            docs, impacts = self.postings(*pair[0])
            most = impacts.max()
            if len(pair) == 2:
                self.held[docs] = impacts
                others, theirs = self.postings(*pair[1])
                most = max(most, (self.held[others] + theirs).max())
                self.held[docs] = 0
            self.pairs[key] = int(most)
        return self.pairs[key]

    def scores(self, terms: list[tuple[str, int]], cutoff: int) -> tuple[np.ndarray, np.ndarray]:
        """(document, score) of all that reach the cutoff, which is at least 1. Terms go from common to rare."""
        here = [t for t in terms if t[0] in self.lists]
        pairs = sorted((self.joint_maximum(here[i : i + 2]), here[i : i + 2]) for i in range(0, len(here), 2))
        rest, skipped = 0, 0
        while skipped < len(pairs) and rest + pairs[skipped][0] < cutoff:
            rest += pairs[skipped][0]
            skipped += 1
        lists = [self.postings(*term) for _, pair in pairs[skipped:] for term in pair]
        if not lists:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        # Sums stay far below 2^53, so doubles hold them exactly.
        sums = np.bincount(np.concatenate([d for d, _ in lists]), np.concatenate([i for _, i in lists]), len(self.ids))
        docs = np.flatnonzero(sums + rest >= cutoff)
        docs = docs[sums[docs] > 0]
        score = sums[docs].astype(np.int64)
        for bound, pair in reversed(pairs[:skipped]):
            for term in pair:
                others, impacts = self.postings(*term)
                place = np.minimum(np.searchsorted(others, docs), len(others) - 1)
                score += np.where(others[place] == docs, impacts[place], 0)
            rest -= bound
            near = score + rest >= cutoff
            docs, score = docs[near], score[near]
        return docs, score


def _best(ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, equal ones by ascending id."""
    if len(score) > k:
        near = score >= np.partition(score, len(score) - k)[len(score) - k]
        ids, score = ids[near], score[near]
    order = np.lexsort((ids, -score))[:k]
    return ids[order], score[order]


def _search(k: int, n_docs: int, n_terms: int) -> Callable:
    """The k best documents of each item among the blocks of one task."""

    def results(open_blocks: dict) -> Iterator[pa.RecordBatch]:
        for block, best in open_blocks.items():
            sizes = [len(ids) for ids, _ in best]
            columns = [np.full(sum(sizes), block), np.repeat(np.arange(len(best)), sizes), *map(np.concatenate, zip(*best))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.int32(), pa.int64(), pa.int64()])],
                names=["item_block", "place", "doc_id", "score"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        none = np.empty(0, np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                number, items = row["item_block"].as_py(), row["items"].as_py()
                if number not in best and len(best) == OPEN_BLOCKS:
                    yield from results(best)
                    best = {}
                kept = best.setdefault(number, [(none, none)] * len(items))
                block = _Block(row, n_docs, n_terms)
                for place, terms in enumerate(items):
                    ids, score = kept[place]
                    cutoff = int(score[-1]) if len(score) == k else 1
                    docs, found = block.scores([(t["term"], t["weight"]) for t in terms], cutoff)
                    if len(docs):
                        kept[place] = _best(np.concatenate([ids, block.ids[docs]]), np.concatenate([score, found]), k)
        yield from results(best)

    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, max_terms: int = MAX_TERMS) -> DataFrame:
    """The k documents that score highest for each item: item_id, rank (from 1), doc_id, score.

    `docs` has doc_id and text, `items` item_id and text; other columns are not read. Only scores above 0
    count, and equal scores go by ascending doc_id, NULL first. NULL texts and texts without a term match
    nothing. Rows with the same item_id, NULL included, are one item with the terms of all. Documents that
    share a doc_id or a text are ranked one by one.
    """
    asked = written(items.select("item_id", F.explode(terms_of(F.col("text"))).alias("term")).distinct(), "item-terms")
    index = build_index(docs, asked, max_terms)
    total = index.agg(
        F.sum(F.size("doc_ids").cast("long")).alias("docs"),
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("terms"),
    ).first()
    n_docs, n_terms = total.docs or 0, total.terms or 0

    # A list ends where the next one starts.
    ends = F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array(F.size("docs")))
    sizes = index.select(F.explode(F.arrays_zip("terms", "starts", ends.alias("ends"))).alias("t"))
    held = sizes.groupBy(F.col("t.terms").alias("term")).agg(F.sum(F.col("t.ends") - F.col("t.starts")).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    by_rarity = F.array_sort(F.collect_list(F.struct("weight", "term"))).alias("terms")
    weighted = asked.join(held.select("term", weight.alias("weight")), "term").groupBy("item_id").agg(by_rarity)

    weighted = written(weighted, "weighted-items")
    n_blocks = -(-weighted.count() // ITEMS_PER_BLOCK) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).cast("int").alias("item_block")
    blocks = weighted.groupBy(block).agg(F.array_sort(F.collect_list(F.struct("item_id", "terms"))).alias("items"))
    blocks = written(blocks, "item-blocks")
    pairs = index.withColumn("item_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).join(
        blocks.select("item_block", F.col("items.terms").alias("items")), "item_block"
    )
    found = pairs.mapInArrow(_search(k, n_docs, n_terms), "item_block int, place int, doc_id long, score long")
    ids = blocks.select("item_block", F.posexplode("items.item_id").alias("place", "item_id"))
    best = Window.partitionBy("item_block", "place").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(ids, ["item_block", "place"]).select(
        "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"
    )
