"""Page-path operators: cleaning extracted options and cells, natural keys, legacy times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightings.functions.text import norm_text, strip_ws
from sightings.functions.time import naive_as_utc

# Schedule rows that name the ditch rather than an address (exact, case-sensitive).
DITCH_SENTINELS = ("Ditch",)


def _named_options(option_rows: DataFrame) -> DataFrame:
    """Options with a name, and the id that stands for each."""
    named = option_rows.withColumn("name", strip_ws("text")).where(F.col("name") != "")
    return named.withColumn("id", F.coalesce("value", "name"))


def clean_options(option_rows: DataFrame) -> DataFrame:
    """Extracted options to groups: seq, run_id, pos, id, name, observed_at.

    The name is stripped of Unicode whitespace and blank names are dropped. The id is the
    value attribute when present, even if '', else the name. Repeats are all kept.
    """
    return _named_options(option_rows).select("seq", "run_id", "pos", "id", "name", "observed_at")


def clean_cells(cell_rows: DataFrame, sentinels: Sequence[str] = DITCH_SENTINELS) -> DataFrame:
    """Extracted cells to addresses: seq, run_id, group_id, pos, address, observed_at.

    Stripped of Unicode whitespace; blanks and the exact sentinels are dropped; repeats kept.
    """
    stripped = cell_rows.select(
        "seq", "run_id", "group_id", "pos", strip_ws("text").alias("address"), "observed_at"
    )
    return stripped.where(~F.col("address").isin("", *sentinels))


def natural_key(address_rows: DataFrame) -> DataFrame:
    """Adds address_id = group id, ':', the address upper-cased with whitespace collapsed."""
    return address_rows.withColumn(
        "address_id", F.concat(F.col("group_id"), F.lit(":"), norm_text("address"))
    )


def localize_utc(df: DataFrame, columns: Sequence[str] = ("first_seen_at", "last_seen_at")) -> DataFrame:
    """Read naive time columns as UTC instants with the same clock reading.

    Columns that are already zoned, or absent, are left alone, so it is idempotent.
    """
    naive = {
        f.name
        for f in df.schema.fields
        if f.name in columns and isinstance(f.dataType, T.TimestampNTZType)
    }
    if not naive:
        return df
    return df.withColumns({c: naive_as_utc(c) for c in naive})


def option_id_fallbacks(option_rows: DataFrame) -> DataFrame:
    """Options whose id fell back to the name ('name') or whose value was '' ('empty').

    Columns: id, fallback, n_options, first_run, last_run.
    """
    fallback = F.when(F.col("value").isNull(), F.lit("name")).when(F.col("value") == "", F.lit("empty"))
    return (
        _named_options(option_rows)
        .select("id", "run_id", fallback.alias("fallback"))
        .where(F.col("fallback").isNotNull())
        .groupBy("id", "fallback")
        .agg(
            F.count(F.lit(1)).alias("n_options"),
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
        )
    )


def capture_failures(captures: DataFrame) -> DataFrame:
    """(run_id, group_id) schedule pairs where every capture failed: n_attempts."""
    return (
        captures.where(F.col("kind") == "schedule")
        .groupBy("run_id", "group_id")
        .agg(F.count(F.lit(1)).alias("n_attempts"), F.count("html").alias("_ok"))
        .where(F.col("_ok") == 0)
        .drop("_ok")
    )


def latest_good_captures(captures: DataFrame) -> DataFrame:
    """Per (run_id, group_id): seq and observed_at of the latest non-NULL schedule capture."""
    return (
        captures.where((F.col("kind") == "schedule") & F.col("html").isNotNull())
        .groupBy("run_id", "group_id")
        .agg(F.max(F.struct("observed_at", "seq")).alias("c"))
        .select("run_id", "group_id", F.col("c.seq").alias("seq"), F.col("c.observed_at").alias("observed_at"))
    )


def addresses_per_group(captures: DataFrame, cell_rows: DataFrame) -> DataFrame:
    """Addresses on the latest good schedule capture of each group that has one: id, n_addresses.

    `captures` is one run; `cell_rows` holds the cleaned cells of these captures at least. Pages
    themselves are never shuffled: captures and cells meet as counts.
    """
    key = ["group_id", "seq", "observed_at"]
    good = captures.where((F.col("kind") == "schedule") & F.col("html").isNotNull())
    counted = good.select(*key, F.lit(0).alias("n")).unionByName(cell_rows.select(*key, F.lit(1).alias("n")))
    per_capture = counted.groupBy(*key).agg(F.sum("n").alias("n"))
    latest = F.max_by("n", F.struct("observed_at", "seq")).alias("n_addresses")
    return per_capture.groupBy(F.col("group_id").alias("id")).agg(latest)


def run_summary(listed_ids: DataFrame, group_addresses: DataFrame) -> DataFrame:
    """Totals of one page refresh: successful, failed, total_addresses (0 when none).

    `listed_ids` holds the distinct listed ids (column `id`) of the run; `group_addresses` comes
    from `addresses_per_group`. A listed group without a good capture has failed.
    """
    return listed_ids.join(group_addresses, "id", "left").agg(
        F.count("n_addresses").alias("successful"),
        F.count_if(F.col("n_addresses").isNull()).alias("failed"),
        F.coalesce(F.sum("n_addresses"), F.lit(0)).cast("long").alias("total_addresses"),
    )


# Reference SQL (DuckDB) for failed page captures.
CAPTURE_FAILURES_SQL = """
SELECT run_id, group_id, count(*) AS n_attempts FROM captures
WHERE kind = 'schedule' GROUP BY run_id, group_id HAVING count(html) = 0
"""
LOCALIZE_UTC_SQL = """
SELECT address_id, subdivision_id, address, timezone('UTC', first_seen_at) AS first_seen_at,
       timezone('UTC', last_seen_at) AS last_seen_at
FROM addresses
"""
