"""The previous row of the same key, a row's number within its key, and runs of equal rows, all without
one task per key.

A window partitioned by the key would place all rows of a hot key (a group polled far more
than the others) in one task. Instead the rows are range-partitioned on (key, order): Spark
samples the data and splits a hot key's rows over several partitions, in order. Each sorted
partition finds predecessors locally with Arrow; the first row of a key in a partition then
takes the last row of the nearest earlier non-empty partition when that row has the same key.
Those boundary rows number at most one per partition, so that table is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightings.session import new_output_dir, ship_package


def _local_previous(key: str, values: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for b in batches:
            n = b.num_rows
            if n == 0:
                continue
            keys = b.column(key)
            head = last if last is not None else {c: pa.nulls(1, type=b.schema.field(c).type) for c in [key, *values]}
            prev_key = pa.concat_arrays([head[key], keys.slice(0, n - 1)])
            same = pc.fill_null(pc.equal(keys, prev_key), False)
            cols = {name: b.column(name) for name in b.schema.names}
            for c in values:
                shifted = pa.concat_arrays([head[c], b.column(c).slice(0, n - 1)])
                cols[f"_prev_{c}"] = pc.if_else(same, shifted, pa.nulls(n, type=shifted.type))
            cols["_has_prev"] = same
            last = {c: b.column(c).slice(n - 1, 1) for c in [key, *values]}
            yield pa.RecordBatch.from_pydict(cols)

    return run


def with_previous(
    df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Adds `_has_prev` and `_prev_<c>` for each column in `values`: the values of the row
    of the same key that precedes it in `order` (which must be a total order within a key)."""
    spark = df.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The input is read three times (range sampling, partition tails, the pass itself), so it
    # is written once as a table in the shared work folder rather than recomputed.
    path = new_output_dir(spark, "ordered_input")
    df.write.parquet(path)
    base = spark.read.schema(df.schema).parquet(path)
    ranged = (
        base.repartitionByRange(n, key, *order)
        .sortWithinPartitions(key, *order)
        .withColumn("_pid", F.spark_partition_id())
    )
    fields = list(ranged.schema.fields)
    by_name = {f.name: f for f in fields}
    out = T.StructType(
        fields
        + [T.StructField(f"_prev_{c}", by_name[c].dataType, True) for c in values]
        + [T.StructField("_has_prev", T.BooleanType(), False)]
    )
    # Partition ids and local predecessors are written together, so the boundary rows below
    # come from exactly the partitions the local pass saw (range bounds are sampled per plan).
    local_path = new_output_dir(spark, "ordered_local")
    ranged.mapInArrow(_local_previous(key, list(values)), out).write.parquet(local_path)
    local = spark.read.schema(out).parquet(local_path)

    ordering = F.struct(*[F.col(c) for c in [key, *order]])
    tails = local.groupBy("_pid").agg(F.max_by(F.struct(*[F.col(c) for c in [key, *values]]), ordering).alias("t"))
    w = Window.orderBy("_pid")
    carry = tails.select("_pid", F.lag("t").over(w).alias("p")).where(F.col("p").isNotNull())
    carry = carry.select(
        F.col("_pid").alias("_b_pid"),
        F.col(f"p.{key}").alias("_b_key"),
        *[F.col(f"p.{c}").alias(f"_b_{c}") for c in values],
    )
    j = local.join(F.broadcast(carry), (F.col("_pid") == F.col("_b_pid")) & ~F.col("_has_prev") & (F.col(key) == F.col("_b_key")), "left")
    fixed = F.col("_b_key").isNotNull()
    return j.select(
        *[F.col(c) for c in df.columns],
        *[F.when(fixed, F.col(f"_b_{c}")).otherwise(F.col(f"_prev_{c}")).alias(f"_prev_{c}") for c in values],
        (F.col("_has_prev") | fixed).alias("_has_prev"),
    )


def numbered(rows: DataFrame, key: str, order: Sequence[str], name: str = "numbered") -> DataFrame:
    """Add `pos`, the row's place among those of its key from 0, and `n`, their number. NULL sorts first.

    A row's place is its place in its range partition, less where its key begins there, plus what earlier
    partitions hold of the key. A NULL key gives no rows.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = [F.asc_nulls_first(c) for c in (key, *order)]
    # Ids that Spark gives out rise by one within a partition, and start at a multiple of 2^33.
    ordered = rows.repartitionByRange(parts, *by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id())
    path = new_output_dir(spark, name)
    ordered.write.parquet(path)
    stored = spark.read.schema(ordered.schema).parquet(path).withColumn("_part", F.shiftright("_row", 33))
    counts = stored.groupBy(key, "_part").agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
    whole = Window.partitionBy(key)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        key,
        "_part",
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("n"),
    )
    return stored.join(starts, [key, "_part"]).withColumn("pos", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _equals_next(column: pa.ChunkedArray) -> np.ndarray:
    """For each row but the last, whether the next one has the same value; NULL equals NULL."""
    a, b = column.slice(0, len(column) - 1), column.slice(1)
    same = pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(pc.is_null(a), pc.is_null(b)))
    return same.to_numpy()


def _local_series(key: str, values: Sequence[str], time: str):
    """Fold each run of equal rows of a sorted partition into one: its place `_n` among those of the key, the
    times `_from` and `_to` of its first and last row, and whether it ends the key here."""
    parts = [key, *values]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = None, 1  # the last series so far, which the next batch may continue, and its place
        for batch in (b for b in batches if b.num_rows):
            rows = pa.Table.from_batches([batch])
            rows = rows.select([*parts, "_pid"]).append_column("_from", rows[time]).append_column("_to", rows[time])
            rows = (rows if held is None else pa.concat_tables([held, rows])).combine_chunks()
            same = {c: _equals_next(rows[c]) for c in parts}
            starts = np.flatnonzero(np.append(True, ~np.logical_and.reduce(list(same.values()))))
            ends = np.append(starts[1:], len(rows)) - 1
            new_key = np.append(True, ~same[key])[starts]
            place = np.arange(len(starts))
            begins = np.maximum.accumulate(np.where(new_key, place, 0))
            number = place - begins + np.where(begins == 0, count, 1)
            series = rows.drop_columns("_to").take(starts).append_column("_to", rows["_to"].take(ends))
            done = series.append_column("_n", pa.array(number)).append_column("_ends_key", pa.array(np.append(new_key[1:], True)))
            yield from done.slice(0, len(done) - 1).to_batches()
            held, count = series.slice(len(series) - 1), int(number[-1])
        if held is not None:
            yield from held.append_column("_n", pa.array([count])).append_column("_ends_key", pa.array([True])).to_batches()

    return run


def equal_series(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], partitions: int | None = None) -> DataFrame:
    """One row per unbroken series of a key's rows with equal `values`, NULL being equal to NULL.

    Columns: key, values, version (1 for the key's first series), `_from` and `_to` (the first `order` column
    of the series' first and last row) and is_last. `order` must be a total order within a key; rows with a
    NULL key are left out.

    Each range partition folds its rows into series. Where a key goes on in the next partition, its open
    series there are joined and the later ones renumbered. At most one key per partition border is concerned.
    """
    spark = df.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written first, as range partitioning reads its input twice.
    path = new_output_dir(spark, "series_input")
    df.where(F.col(key).isNotNull()).select(key, *order, *values).write.parquet(path)
    base = spark.read.parquet(path)
    ranged = base.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order).withColumn("_pid", F.spark_partition_id())
    types = ranged.schema
    time = types[order[0]].dataType
    out = T.StructType([T.StructField(c, types[c].dataType) for c in [key, *values, "_pid"]])
    out = out.add("_from", time).add("_to", time).add("_n", "long").add("_ends_key", "boolean")
    local_path = new_output_dir(spark, "series_local")
    ranged.mapInArrow(_local_series(key, list(values), order[0]), out).write.parquet(local_path)
    local = spark.read.parquet(local_path)

    bounds = local.groupBy("_pid").agg(F.min(key).alias("low"), F.max(key).alias("high"))
    goes_on = bounds.select(F.col("low").alias(key), (F.lag("high").over(Window.orderBy("_pid")) == F.col("low")).alias("on"))
    split_keys = goes_on.where("on").select(key).distinct()
    value = F.struct(*values)
    edges = local.join(F.broadcast(split_keys), key).groupBy(key, "_pid").agg(
        F.max("_n").alias("n"), F.min_by(value, "_n").alias("head"), F.max_by(value, "_n").alias("tail")
    )
    by_part = Window.partitionBy(key).orderBy("_pid")
    edges = edges.withColumn("joined", F.lag("tail").over(by_part).eqNullSafe(F.col("head")).cast("long"))
    shifts = edges.select(
        key,
        "_pid",
        (F.sum("n").over(by_part) - F.col("n") - F.sum("joined").over(by_part)).alias("shift"),
        F.lead("_pid").over(by_part).isNull().alias("last_part"),
    )
    placed = local.join(F.broadcast(shifts), [key, "_pid"], "left").select(
        key,
        *values,
        (F.col("_n") + F.coalesce("shift", F.lit(0))).alias("version"),
        "_from",
        "_to",
        (F.col("_ends_key") & F.coalesce("last_part", F.lit(True))).alias("is_last"),
        F.col("shift").isNotNull().alias("_split"),
    )
    stitched = placed.where("_split").groupBy(key, "version", *values).agg(
        F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.max("is_last").alias("is_last")
    )
    return placed.where("NOT _split").drop("_split").unionByName(stitched)
