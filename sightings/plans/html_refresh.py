"""Full page refresh: merge each captured group together with its addresses, all-or-nothing.

For one run: the listing captures give the listed groups; a listed group succeeds when it has
a non-NULL schedule capture in the run, and its latest such capture is used. Only succeeded
groups are merged (their option into the group table, their cells by natural key into the
member table); failed groups are neither inserted nor touched. Only the captures in use are
sent to the HTML parser.

Each run writes `subdivisions`, `addresses` and `summary` into its own folder and is then
appended to the run log, as in the JSON refresh.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightings import schemas
from sightings.operators.merge import touch_members, upsert_page_groups
from sightings.operators.pages import (
    addresses_per_group,
    clean_cells,
    clean_options,
    latest_good_captures,
    localize_utc,
    natural_key,
    run_summary,
)
from sightings.sources.pages import html_option_rows, html_table_rows
from sightings.sources.tables import RunLog, write_table

TABLES = ("subdivisions", "addresses", "summary")
SUMMARY = T.StructType(
    [
        T.StructField("successful", T.LongType(), False),
        T.StructField("failed", T.LongType(), False),
        T.StructField("total_addresses", T.LongType(), False),
    ]
)
_SCHEMAS = {"subdivisions": schemas.SUBDIVISIONS, "addresses": schemas.ADDRESSES, "summary": SUMMARY}


@dataclass
class PageRunTables:
    subdivisions: DataFrame
    addresses: DataFrame
    summary: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"subdivisions": self.subdivisions, "addresses": self.addresses, "summary": self.summary}


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def page_refresh_plan(run_captures: DataFrame, groups: DataFrame, members: DataFrame) -> tuple[PageRunTables, list[DataFrame]]:
    """Plan one page refresh; returns its tables and the persisted page contents to release later."""
    groups, members = localize_utc(groups), localize_utc(members)
    options = clean_options(html_option_rows(run_captures)).persist(StorageLevel.MEMORY_AND_DISK)
    listed = options.select("id").distinct()
    good = latest_good_captures(run_captures).join(listed, F.col("group_id") == F.col("id"), "left_semi")
    pages = run_captures.join(good.select("seq"), "seq", "left_semi")
    cells = clean_cells(html_table_rows(pages)).persist(StorageLevel.MEMORY_AND_DISK)

    succeeded = good.select(F.col("group_id").alias("id")).distinct()
    new_groups = upsert_page_groups(groups, options.join(succeeded, "id", "left_semi"))
    new_members = touch_members(members, natural_key(cells).where(F.col("address_id").isNotNull()))
    summary = run_summary(listed, addresses_per_group(run_captures, cells))
    return PageRunTables(new_groups, new_members, summary), [options, cells]


def run_page_refresh(
    spark: SparkSession,
    run_captures: DataFrame,
    groups: DataFrame,
    members: DataFrame,
    *,
    run_id: int,
    out_dir: str,
) -> PageRunTables:
    """Apply one page refresh and persist its tables, resuming an interrupted attempt."""
    log = RunLog(spark, out_dir)
    if run_id not in log.completed():
        tables, persisted = page_refresh_plan(run_captures, groups, members)
        try:
            for name, df in tables.as_dict().items():
                write_table(_conform(df, _SCHEMAS[name]), log.table_path(run_id, name))
        finally:
            for rows in persisted:
                rows.unpersist()
        log.commit(run_id, list(TABLES))
    return PageRunTables(*[log.read(run_id, n, _SCHEMAS[n]) for n in TABLES])


def replay_page_refresh(
    spark: SparkSession,
    captures: DataFrame,
    groups: DataFrame,
    members: DataFrame,
    *,
    runs: Iterable[int],
    out_dir: str,
) -> PageRunTables:
    """Apply page refreshes in order, each on the tables the previous one wrote; resumes
    after the last completed run in `out_dir`."""
    log = RunLog(spark, out_dir)
    done = set(log.completed())
    current = PageRunTables(groups, members, spark.createDataFrame([], SUMMARY))
    for run_id in runs:
        if run_id in done:
            current = PageRunTables(*[log.read(run_id, n, _SCHEMAS[n]) for n in TABLES])
            continue
        current = run_page_refresh(
            spark,
            captures.where(F.col("run_id") == run_id),
            current.subdivisions,
            current.addresses,
            run_id=run_id,
            out_dir=out_dir,
        )
    return current
