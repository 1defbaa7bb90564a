"""Place members on county address points whose texts may have typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightings.functions.text import norm_text
from sightings.operators.nearest import nearest_points

MAX_ERRORS = 2


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _letter_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring characters."""
    letters = F.split(text, "")
    n = F.size(letters)
    return F.array_distinct(F.zip_with(F.slice(letters, 1, n - 1), F.slice(letters, 2, n), lambda a, b: F.concat(a, b)))


def _keys(texts: DataFrame, frequency: DataFrame, max_errors: int) -> DataFrame:
    """The rarest letter pairs of each text, one more than errors can change: text, digits, key.

    An error changes two pairs at most. So of two texts within the limit, each has an unchanged pair among
    these, and as both take the rarest by one order, they share a key. Texts with too few pairs for that get an
    empty key besides, which they share with each other.
    """
    count = 2 * max_errors + 1
    single = texts.select("text", "digits", F.explode_outer(_letter_pairs(F.col("text"))).alias("pair"))
    by_rarity = F.array_sort(F.collect_list(F.when(F.col("pair").isNotNull(), F.struct(F.coalesce("n", F.lit(0)).alias("n"), "pair"))))
    rarest = single.join(frequency, "pair", "left").groupBy("text", "digits").agg(by_rarity.alias("pairs"))
    few = F.when(F.size("pairs") < count, F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    return rarest.select("text", "digits", F.explode(F.concat(F.slice("pairs.pair", 1, count), few)).alias("key"))


def similar_texts(left: DataFrame, right: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Pairs of texts with the same digits in the same order that few insertions, deletions or replacements of a
    character turn into each other: text, other, distance.

    Both sides have distinct `text` and its `digits`. Only texts that share a rare letter pair and all digits are
    compared, which misses none.
    """
    frequency = right.select(F.explode(_letter_pairs(F.col("text"))).alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    others = _keys(right, frequency, max_errors).withColumnRenamed("text", "other")
    met = _keys(left, frequency, max_errors).join(others, ["digits", "key"])
    close = met.where(F.abs(F.length("text") - F.length("other")) <= max_errors)
    distance = F.levenshtein("text", "other", max_errors)
    return close.select("text", "other", distance.alias("distance")).where("distance >= 0").dropDuplicates(["text", "other"])


def member_site_match(members: DataFrame, sites: DataFrame) -> DataFrame:
    """The address point of each member: id, site_id, distance, n_sites.

    Case and spacing don't count. A site fits if two errors at most explain the difference and both texts hold the
    same digits, at least one, as another number is another home. Of the nearest sites the smallest site_id is
    taken, and `n_sites` tells how many there are. Members without a fitting site have NULL, NULL and 0.

    Each text is matched once, however many members or sites share it, and only texts without an exact match are
    compared with similar ones.
    """
    texts = lambda rows: rows.withColumn("digits", _digits(F.col("text"))).where("digits <> ''")
    placed = members.select("id", norm_text("address").alias("text"))
    known = texts(
        sites.select("site_id", norm_text("address").alias("text")).groupBy("text").agg(F.min("site_id").alias("site_id"), F.count("*").alias("n"))
    )
    asked = texts(placed.select("text").distinct())
    exact = asked.join(known.drop("digits"), "text").select("text", F.lit(0).alias("distance"), "site_id", "n")
    pairs = similar_texts(asked.join(known, "text", "left_anti"), known.select("text", "digits"))
    near = pairs.join(known.select(F.col("text").alias("other"), "site_id", "n"), "other").select("text", "distance", "site_id", "n")
    per_distance = exact.unionByName(near).groupBy("text", "distance").agg(F.min("site_id").alias("site_id"), F.sum("n").alias("n"))
    best = per_distance.groupBy("text").agg(F.min(F.struct("distance", "site_id", "n")).alias("best"))
    return placed.join(best, "text", "left").select(
        "id", "best.site_id", "best.distance", F.coalesce("best.n", F.lit(0).cast("long")).alias("n_sites")
    )


def served_sites(members: DataFrame, sites: DataFrame) -> DataFrame:
    """Every site with the groups of the members placed on it: site_id, x, y, groups.

    `groups` is sorted, empty if the members have no group, and NULL for a site without members.
    """
    placed = member_site_match(members, sites).where("site_id IS NOT NULL").select("id", "site_id")
    groups = placed.join(members.select("id", "subdivision_id"), "id").groupBy("site_id").agg(F.sort_array(F.collect_set("subdivision_id")).alias("groups"))
    return sites.select("site_id", F.col("east_ft").alias("x"), F.col("north_ft").alias("y")).join(groups, "site_id", "left")


def irrigation_reach(served: DataFrame) -> DataFrame:
    """The nearest irrigated site of each site without irrigation: site_id, near_site_id, distance_ft, groups.

    Takes the rows of `served_sites`, best from a written table, as each grid of the search reads them. Of equally
    near sites the smallest site_id is taken. Sites without a position are neither asked for nor found. If no irrigated
    site has a position, near_site_id and distance_ft are NULL and groups is empty.
    """
    located = served.where("x IS NOT NULL AND y IS NOT NULL")
    asked, irrigated = located.where("groups IS NULL"), located.where("groups IS NOT NULL")
    heads = irrigated.groupBy("x", "y").agg(F.min("site_id").alias("near_site_id"))
    nearest = nearest_points(asked.select("x", "y").distinct(), heads.select("x", "y"))
    each = nearest.select(F.col("x").alias("from_x"), F.col("y").alias("from_y"), "squared", F.explode("near").alias("near"))
    chosen = (
        each.select("from_x", "from_y", "squared", "near.*")
        .join(heads, ["x", "y"])
        .groupBy(F.col("from_x").alias("x"), F.col("from_y").alias("y"))
        .agg(F.min("near_site_id").alias("near_site_id"), F.sqrt(F.first("squared")).alias("distance_ft"))
    )
    groups = irrigated.select(F.col("site_id").alias("near_site_id"), "groups")
    return (
        asked.select("site_id", "x", "y")
        .join(chosen, ["x", "y"], "left")
        .join(groups, "near_site_id", "left")
        .select("site_id", "near_site_id", "distance_ft", F.coalesce("groups", F.array().cast("array<string>")).alias("groups"))
    )
