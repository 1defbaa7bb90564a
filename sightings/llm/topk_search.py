"""Exact top-k search by inner product over integer vectors, in three phases.

The dimensions are cut into slices, and each slice scores every vector on its own part. A total
score is the sum of the parts.

1. Every slice lists its k best vectors per query. Their totals give a k-th best score that the
   true result can't fall below: the cutoff.
2. A vector whose total reaches the cutoff must reach cutoff / slices in at least one slice.
   Each slice collects all entries that do, so no member of the result is missed.
3. The totals of the collected entries are computed exactly, and the k best remain.

Queries and vectors meet in blocks of bounded size, and a task gets a few pairs of blocks, however
many there are. The cutoffs of all blocks are joined into one per query between the first phase and
the second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sightings.llm.staging import written
from sightings.session import ship_package

SLICES = 4
BLOCK_ROWS = 2048
PAIRS_PER_TASK = 4


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """Rows of (id, vector) with each component x as floor(scale * x).

    Vectors that are NULL or hold a NULL or non-finite component are left out.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x)
    vector = F.col(vector_column)
    return rows.where(vector.isNotNull() & F.forall(vector, finite)).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")).alias("vector"),
    )


def _blocks(vectors: DataFrame, count: int) -> DataFrame:
    """Vectors packed into `count` rows of about equal size, dealt by a hash of the id."""
    return (
        vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
        .select("block", F.col("rows.id").alias("ids"), F.col("rows.vector").alias("vectors"))
    )


def _matrix(vectors: pa.ListScalar, width: int) -> np.ndarray:
    """A matrix of the given width; missing components count as zero."""
    lists = vectors.values
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a b' in whole numbers, by the fast floating-point routine where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _parts(row: dict) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ids of a pair of blocks, and each slice's scores; a query's own row scores the lowest."""
    ids, others = (row[name].values.to_numpy() for name in ("query_ids", "ids"))
    width = max(
        (max(row[name].values.value_lengths().to_pylist(), default=0) for name in ("query_vectors", "vectors"))
    )
    a, b = _matrix(row["query_vectors"], width), _matrix(row["vectors"], width)
    slices = np.array_split(np.arange(width), SLICES)
    return ids, others, [_product(a[:, s], b[:, s]) for s in slices]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _best(entries: tuple[np.ndarray, np.ndarray, np.ndarray], ids, others, k: int) -> pa.RecordBatch:
    """The k best (query, vector, score) of each query; ties go to the smaller id."""
    query, other, score = entries
    order = np.lexsort((others[other], -score, query))
    query, other, score = query[order], other[order], score[order]
    first = np.searchsorted(query, query, "left")
    keep = np.arange(len(query)) - first < k
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[query[keep]]), pa.array(others[other[keep]]), pa.array(score[keep])],
        names=["query_id", "vec_id", "score"],
    )


def _local_lists(k: int):
    """Phase 1: the totals of the vectors that some slice ranks among its k best."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids, others, parts = _parts(row)
            total, listed = sum(parts), np.zeros(parts[0].shape, bool)
            own = ids[:, None] == others
            top = min(k + 1, len(others))  # one more, as the query itself may be in the list
            for part in parts:
                np.put_along_axis(listed, np.argpartition(-part, top - 1, axis=1)[:, :top], True, axis=1)
            query, other = np.nonzero(listed & ~own)
            yield _best((query, other, total[query, other]), ids, others, k)

    return run


def _above_cutoff(k: int):
    """Phases 2 and 3: entries that reach their share of the cutoff in a slice, resolved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids, others, parts = _parts(row)
            cutoff = row["cutoffs"].values.to_numpy()[:, None]
            # cutoff <= total = sum of parts, so the largest part is at least the mean.
            collected = np.zeros(parts[0].shape, bool)
            for part in parts:
                collected |= part * SLICES >= cutoff
            query, other = np.nonzero(collected & (ids[:, None] != others))
            total = sum(part[query, other] for part in parts)
            reach = total >= cutoff[query, 0]
            yield _best((query[reach], other[reach], total[reach]), ids, others, k)

    return run


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k vectors with the highest inner product for each query, without the query's own id.

    Both inputs have `id` and `vector` (array<long>). Returns query_id, rank (from 1), vec_id
    and score. Ties go to the smaller vec_id; a query with fewer than k others gets them all. A
    repeated id in `vectors` counts once per row; queries should have distinct ids.
    """
    spark = queries.sparkSession
    ship_package(spark)
    vectors, queries = written(vectors, "vectors"), written(queries, "queries")
    count = lambda rows: max(1, -(-rows.count() // block_rows))
    n_vectors, n_queries = count(vectors), count(queries)
    blocks = written(_blocks(vectors, n_vectors), "vector-blocks")
    asked = written(
        _blocks(queries, n_queries).select(
            F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")
        ),
        "query-blocks",
    )

    pair = ["query_block", "block"]
    tasks = -(-n_vectors * n_queries // PAIRS_PER_TASK)

    def meet(asked: DataFrame) -> DataFrame:
        """Every block of queries with every block of vectors, one pair in each row.

        Spark judges a side by its file, which is far smaller than its repeated blocks, and would
        broadcast them through the driver. The hints here and below make it merge both sides.
        """
        numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        each = asked.withColumn("block", numbers(n_vectors)).repartition(tasks, *pair)
        others = blocks.withColumn("query_block", numbers(n_queries)).repartition(tasks, *pair)
        return each.hint("merge").join(others, pair)

    found = "query_id long, vec_id long, score long"
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    listed = ranked(meet(asked).mapInArrow(_local_lists(k), found))
    lowest = F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(-(2**62)))
    cutoffs = listed.groupBy("query_id").agg(lowest.alias("cutoff"))
    one = asked.select("query_block", F.posexplode("query_ids").alias("place", "query_id"))
    per_block = (
        one.join(cutoffs, "query_id", "left")
        .groupBy("query_block")
        .agg(F.sort_array(F.collect_list(F.struct("place", F.coalesce("cutoff", F.lit(-(2**62))).alias("cutoff")))).alias("c"))
        .select("query_block", F.col("c.cutoff").alias("cutoffs"))
    )
    final = ranked(meet(asked.hint("merge").join(per_block, "query_block")).mapInArrow(_above_cutoff(k), found))
    return final.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
