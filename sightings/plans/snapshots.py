"""Per-run snapshots of keyed tables from per-(key, run) folds, in one pass.

A key's row in the table of run R is its latest fold at or before R. Folds and snapshot slots
are stacked and ordered per key by run index, and `last(..., ignorenulls)` carries the latest
fold forward; each window partition holds at most two rows per run for one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEFORE_ANY_RUN = -1


def latest_at_or_before(folds: DataFrame, snapshots: DataFrame, key: str) -> DataFrame:
    """For each snapshot row (key, idx), `_at`: the struct `_v` of the key's latest fold at or
    before idx, NULL when there is none. The fold struct itself is never NULL, so NULL values
    inside it are carried as they are."""
    rows = folds.select(key, "idx", F.lit(0).alias("kind"), "_v").unionByName(
        snapshots.select(key, "idx", F.lit(1).alias("kind"), F.lit(None).cast(folds.schema["_v"].dataType).alias("_v"))
    )
    w = Window.partitionBy(key).orderBy("idx", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = rows.select(key, "idx", "kind", F.last("_v", ignorenulls=True).over(w).alias("_at"))
    return carried.where(F.col("kind") == 1).select(key, "idx", "_at")


def slots(first_idx: DataFrame, key: str, n_runs: int) -> DataFrame:
    """(key, idx) for every run index from the key's first run (or the start) to the last."""
    start = F.greatest(F.col("first_idx"), F.lit(0))
    return first_idx.select(key, F.explode(F.sequence(start, F.lit(n_runs - 1))).alias("idx"))
