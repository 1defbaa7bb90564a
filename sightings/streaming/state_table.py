"""A small streamed result written whole: one version per micro-batch.

Micro-batch N reads the newest committed version older than N (or the initial table), merges
its rows and writes version N, then appends N to the run log. A micro-batch that Spark replays
after a failure finds N committed and does nothing, or rewrites its own unfinished version
from the same inputs, so no row is counted twice. Versions are never overwritten once
committed, and no version is written while a reader uses it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sightings.sources.tables import RunLog, write_table


class VersionedTable:
    def __init__(self, spark: SparkSession, out_dir: str, name: str, schema: T.StructType, initial: DataFrame):
        self.spark = spark
        self.log = RunLog(spark, out_dir)
        self.name = name
        self.schema = schema
        self.initial = initial

    def current(self, before: int | None = None) -> DataFrame:
        newest = self.log.newest(before)
        return self.initial if newest is None else self.log.read(newest, self.name, self.schema)

    def apply(self, version: int, update: Callable[[DataFrame], DataFrame]) -> None:
        newest = self.log.newest()
        if newest is not None and newest >= version:
            return
        new = update(self.current())
        write_table(new.select([f.name for f in self.schema.fields]), self.log.table_path(version, self.name), replace=True)
        self.log.commit(version, [self.name])
