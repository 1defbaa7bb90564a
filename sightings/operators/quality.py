"""Member-table checks and clean-ups: junk values, duplicates, keys and references.

Every duplicate test is a `groupBy` on the address with partial aggregation, so a junk value
held by a large share of rows (a hot key) is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightings.functions.text import is_short, norm_text, strip_ws


def short_values(members: DataFrame, column: str = "address", min_chars: int = 3) -> DataFrame:
    """Rows whose text has fewer than `min_chars` code points, untrimmed."""
    return members.where(is_short(column, min_chars))


def drop_short_values(members: DataFrame, column: str = "address", min_chars: int = 3) -> DataFrame:
    """The table without `short_values`; as with a SQL DELETE, a NULL text keeps its row."""
    return members.where(~F.coalesce(is_short(column, min_chars), F.lit(False)))


def duplicate_values(members: DataFrame, column: str = "address") -> DataFrame:
    """Each exact text held by two or more rows, with its row count `n`. NULL is not counted."""
    return (
        members.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def duplicate_rows(members: DataFrame, column: str = "address", key: str = "id") -> DataFrame:
    """Every row whose exact text occurs more than once, ordered by text then key.

    A semi join against the duplicated values, not a count window, so a hot value is split by
    adaptive skew handling instead of landing in one window partition.
    """
    dups = duplicate_values(members, column).select(column)
    return members.join(dups, column, "left_semi").select(*members.columns).orderBy(column, key)


def duplicate_min_ids(members: DataFrame, column: str = "address", key: str = "id") -> DataFrame:
    """Per duplicated text: `min_id` (smallest key in text order, so '10' < '9') and `n`."""
    return (
        members.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.min(key).alias("min_id"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def _head_rows(members: DataFrame, column: str, key: str, *, only_duplicated: bool) -> DataFrame:
    """Per text, the whole row with the smallest key; rows with a NULL text stay one per key."""
    others = [c for c in members.columns if c != key]
    row = F.struct(F.col(key), *[F.col(c) for c in others])
    lone = F.when(F.col(column).isNull(), F.col(key))
    heads = members.groupBy(F.col(column).alias("_g"), lone.alias("_lone")).agg(
        F.min(row).alias("_r"), F.count(F.lit(1)).alias("_n")
    )
    if only_duplicated:
        heads = heads.where(F.col("_g").isNotNull() & (F.col("_n") > 1))
    return heads.select([F.col("_r")[c].alias(c) for c in members.columns])


def dedupe_keep_min(members: DataFrame, column: str = "address", key: str = "id") -> DataFrame:
    """One row per distinct text, the one with the smallest key; unique texts keep their row.

    Idempotent. Rows with a NULL text are all kept.
    """
    return _head_rows(members, column, key, only_duplicated=False)


def keep_duplicate_heads(members: DataFrame, column: str = "address", key: str = "id") -> DataFrame:
    """The clean-up as literally written: only the smallest-key row of each duplicated text
    survives; every other row is deleted, including every row whose text is unique."""
    return _head_rows(members, column, key, only_duplicated=True)


def ordered_scan(members: DataFrame, column: str = "address", key: str = "id") -> DataFrame:
    """The whole table in ascending binary text order, ties broken by key."""
    return members.orderBy(column, key)


def orphan_rows(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members whose non-NULL group id equals no group id (exact text)."""
    ids = groups.select(F.col("id").alias("_gid"))
    return members.where(F.col("subdivision_id").isNotNull()).join(
        ids, F.col("subdivision_id") == F.col("_gid"), "left_anti"
    )


def constraint_violations(
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Sequence[str]],
    keys: Mapping[str, str],
) -> DataFrame:
    """One row per check: table_name, column_name, check ('not_null' or 'unique'), n.

    not_null: rows where a required column is NULL. unique: distinct non-NULL key values that
    occur more than once. Checks with n = 0 are reported too.
    """
    parts = []
    for name, df in tables.items():
        cols = list(required.get(name, ()))
        if cols:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
            stack = ", ".join(f"'{c}', `{c}`" for c in cols)
            parts.append(
                counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, n)").select(
                    F.lit(name).alias("table_name"),
                    "column_name",
                    F.lit("not_null").alias("check"),
                    F.col("n").cast("long").alias("n"),
                )
            )
        key = keys.get(name)
        if key:
            repeated = (
                df.where(F.col(key).isNotNull())
                .groupBy(key)
                .agg(F.count(F.lit(1)).alias("c"))
                .agg(F.count_if(F.col("c") > 1).alias("n"))
            )
            parts.append(
                repeated.select(
                    F.lit(name).alias("table_name"),
                    F.lit(key).alias("column_name"),
                    F.lit("unique").alias("check"),
                    F.col("n").cast("long").alias("n"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalized_duplicate_addresses(members: DataFrame, column: str = "address") -> DataFrame:
    """Normalised values shared by two or more distinct exact spellings.

    Columns: norm_address, n_rows, n_spellings, spellings (sorted). The set of spellings per
    value is deduplicated map-side, so it stays as small as the number of variants.
    """
    return (
        members.where(F.col(column).isNotNull())
        .groupBy(norm_text(column).alias("norm_address"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set(column)).alias("spellings"))
        .select("norm_address", "n_rows", F.size("spellings").cast("long").alias("n_spellings"), "spellings")
        .where(F.col("n_spellings") >= 2)
    )


def members_per_group(members: DataFrame) -> DataFrame:
    """Per group id (NULL forming its own row): n_members rows, n_addresses distinct texts."""
    return members.groupBy("subdivision_id").agg(
        F.count(F.lit(1)).alias("n_members"), F.count_distinct("address").alias("n_addresses")
    )


def groups_without_members(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Groups whose id equals no non-NULL member group id: id, name, last_scraped_at."""
    used = members.where(F.col("subdivision_id").isNotNull()).select(F.col("subdivision_id").alias("_gid"))
    return groups.join(used, F.col("id") == F.col("_gid"), "left_anti").select("id", "name", "last_scraped_at")


def group_name_mismatch(json_groups: DataFrame, page_groups: DataFrame) -> DataFrame:
    """Groups known to both paths whose names differ once stripped (case-sensitive)."""
    j = json_groups.select("id", F.col("name").alias("json_name")).join(
        page_groups.select(F.col("subdivision_id").alias("id"), F.col("name").alias("html_name")), "id"
    )
    return j.where(strip_ws("json_name") != strip_ws("html_name"))


def cross_path_member_diff(members: DataFrame, page_members: DataFrame) -> DataFrame:
    """Natural keys known to only one path: address_id, side ('json_only' or 'html_only').

    The JSON-path key is group id, ':', normalised address. One union and one grouping; the
    map-side combine removes repeated keys before the shuffle.
    """
    json_keys = members.where(F.col("subdivision_id").isNotNull() & F.col("address").isNotNull()).select(
        F.concat(F.col("subdivision_id"), F.lit(":"), norm_text("address")).alias("address_id"),
        F.lit(True).alias("j"),
        F.lit(False).alias("h"),
    )
    page_keys = page_members.where(F.col("address_id").isNotNull()).select(
        "address_id", F.lit(False).alias("j"), F.lit(True).alias("h")
    )
    sides = json_keys.unionByName(page_keys).groupBy("address_id").agg(F.max("j").alias("j"), F.max("h").alias("h"))
    return sides.where(F.col("j") != F.col("h")).select(
        "address_id", F.when(F.col("j"), F.lit("json_only")).otherwise(F.lit("html_only")).alias("side")
    )


# Reference SQL (DuckDB, over tables registered under their names) for the member checks.
DUPLICATE_VALUES_SQL = """
SELECT address, count(*) AS n FROM address WHERE address IS NOT NULL GROUP BY address HAVING count(*) > 1
"""
DUPLICATE_ROWS_SQL = """
SELECT * FROM address
WHERE address IN (SELECT address FROM address WHERE address IS NOT NULL GROUP BY address HAVING count(*) > 1)
ORDER BY address COLLATE "C", id COLLATE "C"
"""
DUPLICATE_MIN_IDS_SQL = """
SELECT address, min(id COLLATE "C") AS min_id, count(*) AS n
FROM address WHERE address IS NOT NULL GROUP BY address HAVING count(*) > 1
"""
DEDUPE_KEEP_MIN_SQL = """
SELECT * FROM address
WHERE address IS NULL OR id IN (SELECT min(id COLLATE "C") FROM address WHERE address IS NOT NULL GROUP BY address)
"""
KEEP_DUPLICATE_HEADS_SQL = """
SELECT * FROM address
WHERE id IN (SELECT min(id COLLATE "C") FROM address WHERE address IS NOT NULL GROUP BY address HAVING count(*) > 1)
"""
ORDERED_SCAN_SQL = """
SELECT * FROM address ORDER BY address COLLATE "C", id COLLATE "C"
"""
SHORT_VALUES_SQL = """
SELECT * FROM address WHERE length(address) < 3
"""
DROP_SHORT_VALUES_SQL = """
SELECT * FROM address WHERE NOT coalesce(length(address) < 3, false)
"""
ORPHAN_ROWS_SQL = """
SELECT * FROM address a
WHERE a.subdivision_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subdivision s WHERE s.id = a.subdivision_id)
"""
MEMBERS_PER_GROUP_SQL = """
SELECT subdivision_id, count(*) AS n_members, count(DISTINCT address) AS n_addresses FROM address GROUP BY subdivision_id
"""
GROUPS_WITHOUT_MEMBERS_SQL = """
SELECT id, name, last_scraped_at FROM subdivision s
WHERE NOT EXISTS (SELECT 1 FROM address a WHERE a.subdivision_id = s.id)
"""
GROUP_NAME_MISMATCH_SQL = """
SELECT s.id, s.name AS json_name, p.name AS html_name
FROM subdivision s JOIN subdivisions p ON s.id = p.subdivision_id
WHERE trim(s.name) <> trim(p.name)
"""

# Normalised address form in DuckDB: full upper case ('ß' as 'SS'), whitespace runs as one space.
_NORM = r"""trim(regexp_replace(upper(replace({c}, 'ß', 'SS')),
  '[\s\x{{1C}}-\x{{1F}}\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+', ' ', 'g'),
  ' ')"""
NORMALIZED_DUPLICATE_ADDRESSES_SQL = f"""
SELECT norm_address, count(*) AS n_rows, count(DISTINCT address) AS n_spellings,
       list_sort(list(DISTINCT address)) AS spellings
FROM (SELECT {_NORM.format(c='address')} AS norm_address, address FROM address WHERE address IS NOT NULL)
GROUP BY norm_address HAVING count(DISTINCT address) >= 2
"""
CROSS_PATH_MEMBER_DIFF_SQL = f"""
WITH j AS (SELECT DISTINCT subdivision_id || ':' || {_NORM.format(c='address')} AS k FROM address
           WHERE subdivision_id IS NOT NULL AND address IS NOT NULL),
     h AS (SELECT DISTINCT address_id AS k FROM addresses WHERE address_id IS NOT NULL)
SELECT k AS address_id, 'json_only' AS side FROM j WHERE k NOT IN (SELECT k FROM h)
UNION ALL
SELECT k AS address_id, 'html_only' AS side FROM h WHERE k NOT IN (SELECT k FROM j)
"""
CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'subdivision' AS table_name, c AS column_name, 'not_null' AS "check", n FROM (
  SELECT 'id' AS c, count(*) FILTER (WHERE id IS NULL) AS n FROM subdivision UNION ALL
  SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM subdivision UNION ALL
  SELECT 'first_seen_at', count(*) FILTER (WHERE first_seen_at IS NULL) FROM subdivision UNION ALL
  SELECT 'last_seen_at', count(*) FILTER (WHERE last_seen_at IS NULL) FROM subdivision)
UNION ALL SELECT 'address', c, 'not_null', n FROM (
  SELECT 'id' AS c, count(*) FILTER (WHERE id IS NULL) AS n FROM address UNION ALL
  SELECT 'address', count(*) FILTER (WHERE address IS NULL) FROM address UNION ALL
  SELECT 'first_seen_at', count(*) FILTER (WHERE first_seen_at IS NULL) FROM address UNION ALL
  SELECT 'last_seen_at', count(*) FILTER (WHERE last_seen_at IS NULL) FROM address)
UNION ALL SELECT 'subdivisions', c, 'not_null', n FROM (
  SELECT 'subdivision_id' AS c, count(*) FILTER (WHERE subdivision_id IS NULL) AS n FROM subdivisions UNION ALL
  SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM subdivisions UNION ALL
  SELECT 'first_seen_at', count(*) FILTER (WHERE first_seen_at IS NULL) FROM subdivisions UNION ALL
  SELECT 'last_seen_at', count(*) FILTER (WHERE last_seen_at IS NULL) FROM subdivisions)
UNION ALL SELECT 'addresses', c, 'not_null', n FROM (
  SELECT 'address_id' AS c, count(*) FILTER (WHERE address_id IS NULL) AS n FROM addresses UNION ALL
  SELECT 'subdivision_id', count(*) FILTER (WHERE subdivision_id IS NULL) FROM addresses UNION ALL
  SELECT 'address', count(*) FILTER (WHERE address IS NULL) FROM addresses UNION ALL
  SELECT 'first_seen_at', count(*) FILTER (WHERE first_seen_at IS NULL) FROM addresses UNION ALL
  SELECT 'last_seen_at', count(*) FILTER (WHERE last_seen_at IS NULL) FROM addresses)
UNION ALL SELECT 'subdivision', 'id', 'unique', count(*) FROM (
  SELECT id FROM subdivision WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'address', 'id', 'unique', count(*) FROM (
  SELECT id FROM address WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'subdivisions', 'subdivision_id', 'unique', count(*) FROM (
  SELECT subdivision_id FROM subdivisions WHERE subdivision_id IS NOT NULL GROUP BY subdivision_id HAVING count(*) > 1)
UNION ALL SELECT 'addresses', 'address_id', 'unique', count(*) FROM (
  SELECT address_id FROM addresses WHERE address_id IS NOT NULL GROUP BY address_id HAVING count(*) > 1)
"""
