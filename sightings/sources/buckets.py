"""A keyed table cut into buckets by a hash of its key, of which a merge rewrites only those it touches.

Rows live in `<path>/data/<write>/bucket=<n>`. A version is a small manifest that names, for every bucket,
the write that holds its rows. It is published once its rows are written and checked, and readers trust
only whole manifests. So a version shares with the one before it the files of every bucket that it left
alone, and whatever an interrupted merge wrote is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightings.sources.tables import read_table

_MANIFEST = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("bucket", T.IntegerType(), False),
        T.StructField("n_buckets", T.IntegerType(), False),
        T.StructField("folder", T.StringType(), True),
        T.StructField("metrics", T.MapType(T.StringType(), T.LongType()), True),
    ]
)
_BUCKET = T.StructField("bucket", T.IntegerType())


class InvalidRows(ValueError):
    """A version would repeat a key or hold NULL in a required column. It was written but not published."""


class BucketedTable:
    """`schema` says which columns may be NULL. The number of buckets is fixed when the table is created; a
    bucket should fit a few tasks."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, n_buckets: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.n_buckets = n_buckets
        self._made: list[str] = []  # bucket folders that this object wrote
        self._published: tuple[int, dict[int, str | None]] | None = None  # the version it published last

    def _manifests(self) -> DataFrame:
        return read_table(self.spark, f"{self.path}/manifest", _MANIFEST, missing_ok=True)

    def versions(self) -> DataFrame:
        """Published versions with their metrics: version, metrics."""
        counted = self._manifests().groupBy("version").agg(
            F.count("*").alias("n"), F.max("n_buckets").alias("n_buckets"), F.first("metrics").alias("metrics")
        )
        return counted.where("n = n_buckets").select("version", "metrics")

    def newest(self) -> int | None:
        """The newest published version. An object that has published one takes itself for the only writer."""
        if self._published is not None:
            return self._published[0]
        return self.versions().agg(F.max("version").alias("version")).first().version

    def folders(self, version: int) -> dict[int, str | None]:
        """The folder of each bucket; None where it has no rows."""
        if self._published is not None and self._published[0] == version:
            return self._published[1]
        rows = self._manifests().where(F.col("version") == version).select("bucket", "folder").collect()
        return {r.bucket: r.folder for r in rows}

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default of the newest; none if nothing is published."""
        version = self.newest() if version is None else version
        return self._rows([] if version is None else list(self.folders(version).values()))

    def _rows(self, folders: list[str | None]) -> DataFrame:
        paths = [f for f in folders if f is not None]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(n_buckets)).cast("int").alias("bucket")

    def create(self, rows: DataFrame, version: int = 0) -> None:
        """Publish the first version, unless there is one already."""
        if self.newest() is None:
            self._publish(version, rows, dict.fromkeys(range(self.n_buckets)), {})

    def merge(
        self,
        version: int,
        batch: DataFrame,
        update: Callable[[DataFrame, DataFrame], DataFrame],
        metrics: Mapping[str, Column] | None = None,
    ) -> None:
        """Publish `version`: the newest one with `update(rows, batch)` in place of the buckets that have keys of
        `batch`. Nothing happens if the version is published already.

        `metrics` are aggregates over the updated rows, whose columns may exceed the schema. They are kept with
        the version. `update` must not take rows out of the table or change their keys.
        """
        newest = self.newest()
        if newest is None:
            raise ValueError("the table has no first version")
        if newest >= version:
            return
        current = self.folders(newest)
        batch = batch.where(F.col(self.key).isNotNull()).persist()
        try:
            touched = [r.bucket for r in batch.select(self._bucket(len(current))).distinct().collect()]
            rows = update(self._rows([current[b] for b in touched]), batch)
            self._publish(version, rows, current, metrics or {})
        finally:
            batch.unpersist()

    def _publish(self, version: int, rows: DataFrame, current: dict[int, str | None], metrics: Mapping[str, Column]) -> None:
        """Write `rows`, check them, and publish the current buckets with theirs in place."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        required = [f.name for f in self.schema.fields if not f.nullable]
        lacks = F.lit(False)
        for column in required:
            lacks = lacks | F.col(column).isNull()
        counts = {"n_rows": F.count("*"), "n_lacking": F.count_if(lacks), **metrics}
        # The tasks that write also count, so the rows aren't read again for it.
        seen = Observation()
        laid_out = rows.withColumn("bucket", self._bucket(len(current))).hint("rebalance", "bucket")
        counted = laid_out.observe(seen, *[F.coalesce(c.cast("long"), F.lit(0)).alias(name) for name, c in counts.items()])
        counted.select(*self.schema.fieldNames(), "bucket").write.partitionBy("bucket").parquet(folder)
        found = seen.get

        places = dict(current)
        if found["n_rows"]:
            stored = self.spark.read.schema(T.StructType([*self.schema.fields, _BUCKET])).parquet(folder)
            per_bucket = stored.groupBy("bucket").agg(F.count("*").alias("n"), F.count_distinct(self.key).alias("keys")).collect()
            if found["n_lacking"] or any(row.n != row["keys"] for row in per_bucket):
                raise InvalidRows(f"version {version} in {self.path} repeats a key or lacks a value in {required}")
            for row in per_bucket:
                places[row.bucket] = f"{folder}/bucket={row.bucket}"
                self._made.append(places[row.bucket])
        kept = {name: found[name] for name in metrics} | {"n_rows": found["n_rows"]}
        manifest = self.spark.createDataFrame([(version, b, len(places), f, kept) for b, f in places.items()], _MANIFEST)
        manifest.coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")
        self._published = (version, places)

    def drop_replaced(self, keep: int = 2) -> None:
        """Delete the buckets that this object has written and that none of the newest `keep` versions holds."""
        newest = self.versions().orderBy(F.desc("version")).limit(keep).collect()
        held = {folder for row in newest for folder in self.folders(row.version).values()}
        for folder in [f for f in self._made if f not in held]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._made.remove(folder)
