"""Carry the page path's sighting times over to the member table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightings.functions.text import norm_text, strip_ws


def resolved_groups(addresses: DataFrame, groups: DataFrame) -> DataFrame:
    """Page addresses with `group_id`: the group of that id, else the only group whose trimmed name is the
    reference. NULL if there is no such name, or more than one."""
    ids = groups.select(F.col("id").alias("_id"))
    names = groups.groupBy(strip_ws("name").alias("_name")).agg(F.count("*").alias("_n"), F.min("id").alias("_named"))
    by_id = addresses.join(ids, F.col("subdivision_id") == F.col("_id"), "left")
    by_name = by_id.join(names.where("_n = 1"), F.col("subdivision_id") == F.col("_name"), "left")
    return by_name.withColumn("group_id", F.coalesce("_id", "_named")).drop("_id", "_name", "_n", "_named")


def _keyed(addresses: DataFrame, groups: DataFrame) -> DataFrame:
    return resolved_groups(addresses, groups).withColumn("_norm", norm_text("address"))


def migrated_members(members: DataFrame, addresses: DataFrame, groups: DataFrame) -> DataFrame:
    """The member table with the earliest and latest sighting of each member or its page addresses.

    A page address belongs to every member of its group with the same text, case and spacing aside. Sightings are
    folded per group and text before the join, so a text that many members share costs a row for each member.
    Doing it again changes nothing.
    """
    seen = _keyed(addresses, groups).where(F.col("group_id").isNotNull()).groupBy("group_id", "_norm").agg(
        F.min("first_seen_at").alias("_first"), F.max("last_seen_at").alias("_last")
    )
    same = (F.col("subdivision_id") == F.col("group_id")) & (norm_text("address") == F.col("_norm"))
    joined = members.join(seen, same, "left")
    times = {"first_seen_at": F.least("first_seen_at", "_first"), "last_seen_at": F.greatest("last_seen_at", "_last")}
    return joined.withColumns(times).select(members.columns)


def memberless_addresses(members: DataFrame, addresses: DataFrame, groups: DataFrame) -> DataFrame:
    """Page addresses that belong to no member, once each, with the group they were resolved to."""
    known = members.select(F.col("subdivision_id").alias("_group"), norm_text("address").alias("_text"))
    same = (F.col("group_id") == F.col("_group")) & (F.col("_norm") == F.col("_text"))
    return _keyed(addresses, groups).join(known, same, "left_anti").drop("_norm")


# Reference SQL (DuckDB).
_NORM = r"trim(regexp_replace(upper(replace({0}, 'ß', 'SS')), '[\s\x{{A0}}\x{{2000}}-\x{{200A}}\x{{3000}}]+', ' ', 'g'), ' ')"
PAGE_HISTORY_MIGRATION_SQL = f"""
WITH names AS (SELECT trim(name, ' \t\n\r' || chr(160)) AS name, min(id) AS id FROM subdivision GROUP BY 1 HAVING count(*) = 1),
seen AS (
  SELECT coalesce(g.id, n.id) AS group_id, {_NORM.format("a.address")} AS norm,
         min(timezone('UTC', a.first_seen_at)) AS f, max(timezone('UTC', a.last_seen_at)) AS l
  FROM addresses a LEFT JOIN subdivision g ON g.id = a.subdivision_id LEFT JOIN names n ON n.name = a.subdivision_id
  GROUP BY 1, 2
)
SELECT m.id, m.subdivision_id, m.address, least(m.first_seen_at, s.f) AS first_seen_at, greatest(m.last_seen_at, s.l) AS last_seen_at
FROM address m LEFT JOIN seen s ON s.group_id = m.subdivision_id AND s.norm = {_NORM.format("m.address")}
"""
