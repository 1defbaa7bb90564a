"""Typed state-table IO and a commit log so a run is read only once all its tables are written.

Parquet has no row-level updates, so every run writes new tables into a folder of its own, then
appends one row to the run log. Readers trust only what the log names.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("tables", T.ArrayType(T.StringType()), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("attempt", T.StringType(), True),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)
# Run statuses in the log: applied, left open because the run's listing failed, or to be applied again.
APPLIED, LISTING_FAILED, REOPENED = "applied", "listing_failed", "reopened"


def table_exists(spark: SparkSession, path: str) -> bool:
    """False when nothing is at `path`. A folder without a readable table is an error: it may be
    what an interrupted write left of a table, and must not pass for an empty one."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def read_table(spark: SparkSession, path: str, schema: T.StructType, *, missing_ok: bool = False) -> DataFrame:
    """Read a table with its declared schema; an absent table is empty when `missing_ok`."""
    if missing_ok and not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema written in the table's Parquet footers (no type inference from data)."""
    return spark.read.parquet(path).schema


def write_table(df: DataFrame, path: str, *, replace: bool = False) -> None:
    """Write a table to a location; an existing location is an error unless `replace`.

    `replace` is only for a job that writes its own output again, never for a table that the same
    plan reads.
    """
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)


class RunLog:
    """Append-only log of runs under `out_dir/_runs`; the last entry of a run counts.

    Every attempt writes to folders of its own, `out_dir/<table>/<attempt>/run_id=<n>`, the layout that a
    writer partitioned by run_id produces. The log names the attempt whose tables are a run's. So what an
    interrupted or outdated attempt left is never read, and never has to be replaced.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.log_path = f"{self.out_dir}/_runs"
        self.attempt = uuid.uuid4().hex

    def attempt_path(self, table: str) -> str:
        """Where this attempt writes the rows of all its runs, partitioned by run_id."""
        return f"{self.out_dir}/{table}/{self.attempt}"

    def table_path(self, run_id: int, table: str) -> str:
        """Where this attempt writes one run's rows."""
        return f"{self.attempt_path(table)}/run_id={run_id}"

    def _rows(self) -> DataFrame:
        """The log; an append that was interrupted leaves no rows."""
        return read_table(self.spark, self.log_path, _LOG_SCHEMA, missing_ok=True)

    def _entries(self) -> dict[int, Row]:
        """The last entry of each run."""
        last = self._rows().groupBy("run_id").agg(F.max_by(F.struct("status", "attempt"), "committed_at").alias("entry"))
        return {r.run_id: r.entry for r in last.collect()}

    def statuses(self) -> dict[int, str]:
        return {run: entry.status for run, entry in self._entries().items()}

    def completed(self) -> list[int]:
        """Runs that were applied. One whose listing failed stays open until a good one lands."""
        return sorted(run for run, status in self.statuses().items() if status == APPLIED)

    def newest(self, before: int | None = None) -> int | None:
        """The highest applied run, or the highest below `before`."""
        rows = self._rows().where(F.col("status") == APPLIED)
        return (rows if before is None else rows.where(F.col("run_id") < before)).agg(F.max("run_id").alias("run")).first().run

    def resume(self, runs: Sequence[int]) -> tuple[int | None, list[int]]:
        """The last run before the first open one, and all runs from that one on.

        Runs after an open one rest on tables that it will change. They are reopened first, so that none
        of them counts as applied if this attempt stops half-way.
        """
        done, runs = set(self.completed()), sorted(runs)
        first = next((i for i, run in enumerate(runs) if run not in done), len(runs))
        outdated = [run for run in runs[first:] if run in done]
        if outdated:
            self.commit_many({run: REOPENED for run in outdated}, [])
        return (runs[first - 1] if first else None), runs[first:]

    def commit(self, run_id: int, tables: list[str], status: str = APPLIED) -> None:
        self.commit_many({run_id: status}, tables)

    def commit_many(self, statuses: dict[int, str], tables: list[str]) -> None:
        """Record the tables of this attempt as those of several runs, each with its status, in one append."""
        rows = self.spark.createDataFrame(
            [(r, tables, st, self.attempt) for r, st in statuses.items()],
            "run_id long, tables array<string>, status string, attempt string",
        )
        rows = rows.withColumn("committed_at", F.current_timestamp())
        rows.coalesce(1).write.mode("append").parquet(self.log_path)

    def read(self, run_id: int, table: str, schema: T.StructType) -> DataFrame:
        """A run's rows of a table; a run without rows has no folder, and none are returned."""
        entry = self._entries().get(run_id)
        if entry is None:
            return self.spark.createDataFrame([], schema)
        return read_table(self.spark, f"{self.out_dir}/{table}/{entry.attempt}/run_id={run_id}", schema, missing_ok=True)


# Reference SQL (DuckDB): a typed round trip returns the stored group rows unchanged.
TYPED_TABLE_IO_SQL = """
SELECT id, name, first_seen_at, last_seen_at, last_scraped_at FROM subdivision
"""
