"""Event-time merges of streamed sightings into keyed tables.

Arrival order and micro-batch boundaries do not matter: first sighting is the least time,
last sighting the greatest, and attributes come from the sighting that ranks highest (or
lowest) by (time, seq, pos) across the stored table and every batch. The stored table keeps
the rank of its chosen sighting in `_seq` and `_pos`, so ties across micro-batches resolve
exactly as in one batch. Re-delivered copies are the same sighting and change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightings.operators.merge import fold

# The version of a table that holds what was there before the first micro-batch, which is number 0.
BEFORE_STREAM = -1
RANK_FIELDS = [T.StructField("_seq", T.LongType(), True), T.StructField("_pos", T.IntegerType(), True)]


def with_rank(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + RANK_FIELDS)


def seed(state: DataFrame) -> DataFrame:
    """A stored table as streaming state: rank columns NULL (below any batch sighting)."""
    return state.select("*", F.lit(None).cast("long").alias("_seq"), F.lit(None).cast("int").alias("_pos"))


def merge_event_time(
    state: DataFrame,
    batch: DataFrame,
    key: str,
    values: Sequence[str],
    *,
    prefer: str,
    first: str = "first_seen_at",
    last: str = "last_seen_at",
) -> DataFrame:
    """Merge batch sightings (key, values, observed_at, seq, pos) into `state`.

    prefer='latest': attributes of the greatest (time, seq, pos); a stored row's time is its
    last sighting and it ranks below batch rows at equal time. prefer='earliest': attributes
    of the least (time, seq, pos); a stored row's time is its first sighting and it ranks first
    at equal time. Struct comparison orders a NULL rank field first, which gives stored rows
    exactly those tie rules.
    """
    ranked = batch.withColumns({"_seq": F.col("seq"), "_pos": F.col("pos")})
    folded = fold(ranked, key, [*values, "_seq", "_pos"], pick=prefer)
    b = folded.select([F.col(c).alias(f"_b_{c}") for c in folded.columns])
    j = state.join(b, state[key] == b[f"_b_{key}"], "full")
    in_b, in_s = F.col(f"_b_{key}").isNotNull(), F.col(key).isNotNull()
    b_rank = F.struct(F.col("_b__pick_time"), F.col("_b__seq"), F.col("_b__pos"))
    if prefer == "latest":
        s_rank = F.struct(F.col(last), F.col("_seq"), F.col("_pos"))
        take_b = in_b & (~in_s | (b_rank > s_rank))
    else:
        s_rank = F.struct(F.col(first), F.col("_seq"), F.col("_pos"))
        take_b = in_b & (~in_s | (b_rank < s_rank))
    new_first = F.when(~in_b, F.col(first)).when(~in_s, F.col("_b__first")).otherwise(F.least(F.col(first), F.col("_b__first")))
    new_last = F.when(~in_b, F.col(last)).when(~in_s, F.col("_b__last")).otherwise(F.greatest(F.col(last), F.col("_b__last")))
    cols = []
    for c in state.columns:
        if c == key:
            cols.append(F.coalesce(F.col(key), F.col(f"_b_{key}")).alias(key))
        elif c in (*values, "_seq", "_pos"):
            cols.append(F.when(take_b, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c))
        elif c == first:
            cols.append(new_first.alias(first))
        elif c == last:
            cols.append(new_last.alias(last))
        else:
            cols.append(F.when(in_s, F.col(c)).alias(c))
    return j.select(*cols)
